"""Text quality scores: kernel ridge on document statistics, calibrated.

Random Fourier features approximate a Gaussian kernel over standardized
statistics of a text.  Each partition sums its part of the normal equations,
Spark adds them up, and one small system gives the ridge weights.  Isotonic
regression over binned scores then turns them into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.words import Words, mix, slices
from pricelake.session import cut_lineage

STATISTICS = ("log_words", "word_length", "long_words", "upper", "digits", "symbols", "stops", "non_ascii", "lines",
              "distinct_words", "distinct_pairs", "symbol_words")
FEATURES = 200
BANDWIDTH = 2.5
RIDGE = 1.0
MIN_SCORE = 0.7
_CLASSES = {
    "upper": list(range(0x41, 0x5B)), "digits": list(range(0x30, 0x3A)), "stops": [0x2E, 0x2C], "lines": [0x0A],
    "symbols": [c for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) not in ".,'"],
    "non_ascii": list(range(0x80, 0x100)),
}


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; null and empty texts have zeros."""
    words = Words(texts)
    n, data = words.counts, words.data
    sizes = np.asarray(pc.binary_length(texts.cast(pa.large_binary())).fill_null(0).to_numpy(zero_copy_only=False), np.int64)
    text_ends, word_ends = np.cumsum(sizes), np.cumsum(n)
    each = lambda values, ends, counts: np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][np.r_[0, ends]])
    length, some, chars = words.ends - words.starts, np.maximum(n, 1), np.maximum(sizes, 1)
    of = np.repeat(np.arange(len(n)), n).astype(np.uint64)
    out = {"log_words": np.log1p(n), "word_length": each(length, word_ends, n) / some,
           "long_words": each(length > 12, word_ends, n) / some}
    for name, members in _CLASSES.items():
        table = np.zeros(256, bool)
        table[members] = True
        out[name] = each(table[data], text_ends, sizes) / chars
        if name == "symbols":
            out["symbol_words"] = each(table[data[words.ends - 1]], word_ends, n) / some
    own = words.hashes ^ mix(of + np.uint64(1))  # equal words of different texts differ
    inner = of[1:] == of[:-1]  # pairs do not reach over the end of a text
    pairs = (mix(own[:-1]) ^ own[1:])[inner]
    for name, keys, texts_of in (("distinct_words", own, of), ("distinct_pairs", pairs, of[1:][inner])):
        first = np.unique(keys, return_index=True)[1]
        out[name] = np.bincount(texts_of[first].astype(np.int64), minlength=len(n)) / some
    return np.stack([out[s] for s in STATISTICS], axis=1)


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, one column per statistic) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                values = statistics(part)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), *map(pa.array, values.T)],
                                                 ["id", *STATISTICS])
                at += len(part)

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, "id long, " + ", ".join(f"{s} double" for s in STATISTICS))


@dataclass
class QualityModel:
    """Everything a score needs; a few thousand numbers."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, values: np.ndarray) -> np.ndarray:
        near = np.clip((values - self.mean) / self.scale, -8, 8)
        waves = np.cos(near @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate([waves, np.ones((len(values), 1))], axis=1)

    def raw(self, values: np.ndarray) -> np.ndarray:
        return self.features(values) @ self.weights

    def score(self, values: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(values), self.steps, self.levels), 0.0, 1.0)


def isotonic(labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-decreasing means nearest to ``labels`` / ``counts`` (pool adjacent violators)."""
    pools: list[list[float]] = []
    for total, n in zip(labels, counts):
        pools.append([total, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(size), total / n) for total, n, size in pools])


def _values(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(s).to_numpy(zero_copy_only=False) for s in STATISTICS], axis=1)


def fit_quality(labelled: DataFrame, label_col: str = "label", *, features: int = FEATURES, bandwidth: float = BANDWIDTH,
                ridge: float = RIDGE, seed: int = 0) -> QualityModel:
    """Fit on all rows of ``labelled``: the statistics and a 0/1 label.

    The driver gets sums only, whose number does not depend on the rows.
    Without any row every text scores one half.
    """
    moments = labelled.agg(F.count("*").alias("n"), *[F.avg(s).alias(f"m_{s}") for s in STATISTICS],
                           *[F.stddev_pop(s).alias(f"s_{s}") for s in STATISTICS]).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.array([moments[f"m_{s}"] or 0.0 for s in STATISTICS]), np.array([moments[f"s_{s}"] or 1.0 for s in STATISTICS]),
        rng.normal(0, 1 / bandwidth, (len(STATISTICS), features)), rng.uniform(0, 2 * np.pi, features),
        np.zeros(features + 1), np.array([0.0]), np.array([0.5]))
    if not moments["n"]:
        return model
    size = features + 2  # the last column is the label

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = np.column_stack([model.features(_values(batch)), batch.column(label_col).to_numpy(zero_copy_only=False)])
            total += rows.T @ rows
        at = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(at[0] * size + at[1], pa.int32()), pa.array(total[at])], ["cell", "value"])

    cells = labelled.mapInArrow(sums, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(size * size)
    total[[c["cell"] for c in cells]] = [c["value"] for c in cells]
    total = total.reshape(size, size)
    total = total + np.triu(total, 1).T
    penalty = np.diag([ridge] * features + [0.0])
    model.weights = np.linalg.lstsq(total[:-1, :-1] + penalty, total[:-1, -1], rcond=None)[0]

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.clip(np.round(model.raw(_values(batch)) * 500), -500, 1000).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column(label_col)], ["bin", "label"])

    bins = labelled.mapInArrow(raw, "bin int, label double").groupBy("bin").agg(
        F.sum("label").alias("ones"), F.count("*").alias("n")).orderBy("bin").collect()  # at most 1,501 bins
    model.steps = np.array([b["bin"] for b in bins]) / 500
    model.levels = isotonic(np.array([b["ones"] for b in bins]), np.array([b["n"] for b in bins], float))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", *, min_score: float = MIN_SCORE, **options) -> DataFrame:
    """id, score (0 to 1) and predicted (score of at least ``min_score``) of every text.

    ``labels`` holds ids and 0/1 labels; of these, rows meeting ``learns`` (a
    condition on the id) are learned from.  Null labels teach nothing.  Null
    and empty texts are scored like any other, repeated rows each.
    """
    measured = cut_lineage(document_statistics(docs, id_col, text_col))
    taught = labels.where(learns & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("_id"), F.col(label_col).cast("double").alias("label"))
    labelled = cut_lineage(measured.join(taught, F.col("id") == F.col("_id")).select(*STATISTICS, "label"))
    model = fit_quality(labelled, **options)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(_values(batch))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score), pa.array((score >= min_score).astype(np.int32))],
                                             ["id", "score", "predicted"])

    return measured.mapInArrow(run, "id long, score double, predicted int").withColumnRenamed("id", id_col)
