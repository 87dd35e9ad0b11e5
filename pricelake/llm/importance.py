"""Importance resampling towards a target text distribution, on bit planes.

Words (and runs of words) hash into buckets.  A bucket's gain says how much
more often it occurs in the target texts than in the documents, as a scaled
logarithm; a document's weight is the mean gain of its features.  Documents
are then drawn without replacement by weight plus Gumbel noise.

The sum of gains is exact integer arithmetic on bits.  A document's bucket
counts are cut into planes, one bit of every bucket's count each, and so are
the signed gains.  Each pair of planes is combined by AND; its population
count, times a power of two, is its part of the sum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.ordering import global_row_number
from pricelake.session import cut_lineage

BUCKETS = 10_000
RUN_WORDS = 1
GAIN_SCALE = 1000
DRAWN_PERCENT = 10
MIN_WORDS = 20
SEED = 2024
# A-Z become a-z, other ASCII characters than letters and digits separate words.
_LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
_BYTES_AT_ONCE = 1 << 22
_ROWS_AT_ONCE = 512


def feature_buckets(text: bytes | None, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words of a UTF-8 text, and the bucket of each of its features:
    every run of 1 to ``run_words`` words, joined by one space."""
    text, at, count, found, carried = text or b"", 0, 0, [], []
    while at < len(text):
        end = min(at + _BYTES_AT_ONCE, len(text))
        while end < len(text) and _LETTERS[text[end]] != 32:  # long texts are cut between words
            end += 1
        words = text[at:end].translate(_LETTERS).split()
        at, count = end, count + len(words)
        both = carried + words
        for run in range(1, run_words + 1):
            new = both[max(0, len(carried) - run + 1) :]
            runs = new if run == 1 else [b" ".join(new[i : i + run]) for i in range(len(new) - run + 1)]
            found.append(np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets)
        carried = both[max(0, len(both) - run_words + 1) :] if run_words > 1 else []
    return count, np.concatenate(found) if found else np.empty(0, np.int64)


def _to_buckets(run_words: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [feature_buckets(t, run_words, buckets) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([len(b) for _, b in found], pa.int64()),
                 pa.array([b.astype(np.uint32).tobytes() for _, b in found], pa.binary())],
                ["id", "n_words", "n_features", "buckets"])

    return run


def _joined(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32)


def _bucketed(texts: DataFrame, run_words: int, buckets: int) -> DataFrame:
    return texts.mapInArrow(_to_buckets(run_words, buckets), "id long, n_words long, n_features long, buckets binary")


def bucket_counts(bucketed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features fall into each bucket; tasks count, the driver gets one row per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_joined(batch.column(0)), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for r in bucketed.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Scaled logarithm of how much likelier each bucket is in the target, rounded down."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(GAIN_SCALE * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(factor, plane) of each bit of the gains in two's complement; the sign's factor is negative."""
    width = int(np.abs(gains).max(initial=0)).bit_length() + 1
    factors = [1 << j for j in range(width - 1)] + [-(1 << (width - 1))]
    return [(factor, _packed((gains >> j & 1).astype(bool))) for j, factor in enumerate(factors)]


def gain_sums(counts: np.ndarray, planes: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Sum of count times gain for every row of bucket counts."""
    sums = np.zeros(len(counts), np.int64)
    largest = counts.max(axis=1, initial=0)
    for i in range(int(largest.max(initial=0)).bit_length()):
        rows = np.flatnonzero(largest >> i)  # few documents have high counts
        plane = _packed((counts[rows] >> i & 1).astype(bool))
        for factor, gain in planes:
            sums[rows] += (factor << i) * np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64)
    return sums


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = gain_planes(gains)
        for batch in batches:
            sums = []
            for first in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(first, _ROWS_AT_ONCE)
                row = np.repeat(np.arange(part.num_rows), part.column(2).to_numpy())
                place = row * len(gains) + _joined(part.column(3))
                counts = np.bincount(place, minlength=part.num_rows * len(gains)).reshape(part.num_rows, -1)
                sums.append(gain_sums(counts, planes))
            mean = np.concatenate([np.empty(0, np.int64), *sums]) // np.maximum(batch.column(2).to_numpy(), 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(mean)], ["id", "n_words", "n_features", "weight"])

    return run


def importance_sample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      target_text_col: str = "text", *, run_words: int = RUN_WORDS, buckets: int = BUCKETS,
                      percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Weight, score and rank of every document; ranked ones are the sample.

    Of the documents with ``min_words`` words or more, ``percent`` in a
    hundred (rounded down) are drawn, best scores first and ties to the
    smaller id; the others' rank is null.  The noise in a score depends on
    the seed and id alone, so equal ids draw equal noise.

    Null and empty texts have no features and weight 0.  Rows without an id
    have no score and are drawn last.  Repeated rows are drawn one by one.  An
    empty target makes rare words gain; an empty table gives an empty result.
    """
    narrow = lambda df, i, t: df.select(i.cast("long").alias("id"), F.col(t).cast("string").alias("text"))
    bucketed = cut_lineage(_bucketed(narrow(docs, F.col(id_col), text_col), run_words, buckets))
    wanted = bucket_counts(_bucketed(narrow(target, F.lit(None), target_text_col), run_words, buckets), buckets)
    gains = bucket_gains(bucket_counts(bucketed, buckets), wanted)
    weighed = bucketed.mapInArrow(_weigh(gains), "id long, n_words long, n_features long, weight long")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-GAIN_SCALE * F.log(-F.log(uniform)))
    scored = cut_lineage(weighed.select("id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                                        (F.col("n_words") >= min_words).alias("long_enough")))
    drawn = scored.where("long_enough").count() * percent // 100
    order = [F.desc("long_enough"), F.desc_nulls_last("score"), F.asc("id"), F.asc("weight"), F.asc("n_features")]
    ranked = global_row_number(scored, order, "place")
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
