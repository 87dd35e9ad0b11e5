"""Interpolated modified Kneser-Ney n-gram model for perplexity.

Tokens are 64-bit word hashes, and an n-gram is known by a hash of them.  Spark
counts the longest n-grams in buckets of that hash, so a frequent word is
spread over all buckets; counts travel as packed arrays.  Each bucket becomes a
file of sorted hashes with counts, and passes on what its n-grams say of the
n-grams one word shorter: how many words stand before them, and how often and
by how many words they are followed.  Every length is stored in this way down
to single words.  Workers map the files and look n-grams up by binary search.

A bucket's files have a fixed name and depend on the counts alone.  A task that
runs again replaces them by equal ones, and the driver needs no list of them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.shared import mounted_folder
from pricelake.llm.words import Words, mix, slices

ORDER = 2
END = np.uint64(0x454E44)  # ends every text; no word hashes to it but by chance
START = np.uint64(0x535441525400)  # stands before the first token, and is never predicted
TOKENS_PER_BUCKET = 2_000_000
_TOKENS_AT_ONCE = 4_000_000
# Per n-gram: how often it occurs; its count in the model (the distinct words
# before it); as a context, the sum of the counts of what follows it, and how
# many words follow it with a count of one, two and more.
_COLUMNS = 6
# Per length: occurrences, n-grams that occur, the sum of their counts, and how
# many have a count of one, two, three, four and more.
_SUMS = 8
# A block of n-grams: its distinct words, each n-gram as places among them, and its values.
_ROWS = "bucket int, grams int, words binary, places binary, width int, values binary, sums array<long>"
_BLOCK = ["grams", "words", "places", "width", "values"]
_ARROW_ROWS = pa.schema([("bucket", pa.int32()), ("grams", pa.int32()), ("words", pa.binary()), ("places", pa.binary()),
                         ("width", pa.int32()), ("values", pa.binary()), ("sums", pa.list_(pa.int64()))])


def text_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram ending at every token, as ``order`` rows of words, and the number of tokens per text."""
    words = Words(texts, lower=True)
    token, lengths = np.insert(words.hashes, np.cumsum(words.counts), END), words.counts + 1
    place = np.arange(len(token)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.stack([np.where(place < back, START, np.roll(token, back)) for back in range(order - 1, -1, -1)]), lengths


def gram_hash(words: np.ndarray) -> np.ndarray:
    out = words[0]
    for word in words[1:]:
        out = mix(mix(out) + word)
    return out


def _bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def _merged(words: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, words and summed values of the distinct n-grams, ascending by hash."""
    hashes = gram_hash(words)
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    kind = np.uint32 if values.sum(dtype=np.uint64) < 1 << 32 else np.uint64
    return hashes[first], words[:, order[first]], np.stack([np.add.reduceat(v[order], first, dtype=kind) for v in values])


def _pressed(numbers: np.ndarray, width: int) -> bytes:
    """Unsigned integers of ``width`` bytes, compressed with their first bytes together, then the second ones."""
    planes = np.ascontiguousarray(numbers, f"<u{width}").view(np.uint8).reshape(-1, width).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _restored(packed: bytes, width: int, rows: int, columns: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, width * rows * columns, "zstd"), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{width}").reshape(rows, columns)


def _packed(words: np.ndarray, values: np.ndarray, bits: int, sums: list[int] | None = None) -> Iterator[pa.RecordBatch]:
    """One row per bucket with its n-grams; the first row also carries ``sums``."""
    hashes, words, values = _merged(words, values)
    cuts = np.searchsorted(_bucket(hashes, bits), np.arange((1 << bits) + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        at = cuts[b] + np.lexsort(words[::-1, cuts[b] : cuts[b + 1]])  # equal words together compress well
        distinct, places = np.unique(words[:, at], return_inverse=True)
        frequent = np.argsort(-np.bincount(places.ravel()), kind="stable")
        rank = np.empty(len(distinct), np.uint32)
        rank[frequent] = np.arange(len(distinct))  # frequent words get small numbers
        mine = values[:, at]
        width = np.min_scalar_type(mine.max()).itemsize
        row = ([b], [len(at)], [distinct[frequent].tobytes()], [_pressed(rank[places.reshape(len(words), -1)], 4)],
               [width], [_pressed(mine, width)], [sums])
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(row, _ARROW_ROWS)], schema=_ARROW_ROWS)
        sums = None


def _count(order: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            return _packed(np.concatenate(held, axis=1), np.ones((1, size), np.uint8), bits)

        for batch in batches:
            for part in slices(batch.column(0)):
                held.append(text_grams(part, order)[0])
                size += held[-1].shape[1]
                if size >= _TOKENS_AT_ONCE:
                    yield from counted()
                    held, size = [], 0
        if size:
            yield from counted()

    return run


def _save(path: str, values: np.ndarray) -> None:
    draft = f"{path}-{TaskContext.get().taskAttemptId()}"
    values.tofile(draft)
    os.replace(draft, path)


def _store(folder: str, length: int, order: int, bits: int):
    """Merge a bucket's n-grams, write its files, and pass on what they say of shorter ones."""
    columns = 1 if length == order else _COLUMNS

    def run(table: pa.Table) -> pa.Table:
        words, values = [], []
        for n, distinct, places, width, packed in zip(*(table.column(c).to_pylist() for c in _BLOCK)):
            words.append(np.frombuffer(distinct, np.uint64)[_restored(places, 4, length, n)])
            values.append(_restored(packed, width, columns, n))
        hashes, words, values = _merged(np.concatenate(words, axis=1), np.concatenate(values, axis=1))
        path = os.path.join(folder, f"{length}-{table.column('bucket')[0].as_py()}")
        _save(path + ".hashes", hashes)
        _save(path + ".values", np.minimum(values, 255).astype(np.uint8).T)
        many = np.flatnonzero((values >= 255).any(axis=0))  # values that do not fit a byte
        _save(path + ".many", np.concatenate([many[None], values[:, many]]).astype(np.int64))

        occurs, count = values[0], values[min(1, columns - 1)]
        sums = np.zeros((order, _SUMS), np.int64)
        for longer in filter(None, table.column("sums").to_pylist()):
            sums += np.reshape(longer, sums.shape)
        sums[length - 1] = [occurs.sum(), (occurs > 0).sum(), count.sum(), *[(count == i).sum() for i in range(1, 5)], (count > 4).sum()]
        sums = sums.ravel().tolist()
        if length == 1:
            return pa.Table.from_pylist([{"sums": sums}], _ARROW_ROWS)
        told = np.flatnonzero(count)
        words, occurs, count = words[:, told], occurs[told], count[told]
        shorter = np.zeros((_COLUMNS, 2 * len(told)), np.min_scalar_type(max(occurs.max(), count.max())))
        shorter[:2, : len(told)] = occurs, np.ones_like(count)
        shorter[2:, len(told) :] = count, count == 1, count == 2, count > 2
        return pa.Table.from_batches(_packed(np.concatenate([words[1:], words[:-1]], axis=1), shorter, bits, sums), _ARROW_ROWS)

    return run


def discounts(found: np.ndarray) -> np.ndarray:
    """Amounts taken off counts of 0, 1, 2 and 3 or more, from how many items
    were counted once to four times.  Corpora too small to tell get fixed ones."""
    n1, n2, n3, n4 = (float(x) for x in found[:4])
    if not (n1 and n2 and n3):
        return np.array([0.0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0.1] * 3, [1, 2, 3])])


@lru_cache(maxsize=4096)
def _mapped(path: str, kind: str) -> np.ndarray:
    return np.memmap(path, kind, "r") if os.path.exists(path) and os.path.getsize(path) else np.empty(0, kind)


@dataclass
class LanguageModel:
    """Folder and totals of a trained model; the counts stay in the files."""

    folder: str
    order: int
    bits: int
    sums: np.ndarray  # a row per length, from 1

    @property
    def tokens(self) -> int:
        return int(self.sums[0, 0])

    def values(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """What is stored of each n-gram of ``length`` words, a column each; zeros if it is new."""
        columns = 1 if length == self.order else _COLUMNS
        distinct, which = np.unique(hashes, return_inverse=True)
        out = np.zeros((len(distinct), columns), np.int64)
        bucket = _bucket(distinct, self.bits)
        for b in np.unique(bucket):
            path = os.path.join(self.folder, f"{length}-{b}")
            stored = _mapped(path + ".hashes", "u8")
            if not len(stored):
                continue
            start, end = np.searchsorted(bucket, [b, b + 1])
            at = np.minimum(np.searchsorted(stored, distinct[start:end]), len(stored) - 1)
            hit = np.flatnonzero(stored[at] == distinct[start:end])
            found = _mapped(path + ".values", "u1").reshape(-1, columns)[at[hit]].astype(np.int64)
            many = _mapped(path + ".many", "i8").reshape(columns + 1, -1)
            large = np.flatnonzero((found == 255).any(axis=1))
            found[large] = many[1:, np.searchsorted(many[0], at[hit][large])].T
            out[start + hit] = found
        return out[which].T

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Per text: tokens, known tokens, base score and score (log10)."""
        words, lengths = text_grams(texts, self.order)
        starts, size = np.cumsum(lengths) - lengths, words.shape[1]
        types, total = self.sums[0, 1], max(self.sums[0, 2], 1)
        for length in range(1, self.order + 1):
            own = gram_hash(words[-length:])
            off = discounts(self.sums[length - 1, 3:])
            if length > 1:
                context = after
            if length < self.order:  # looked up together: as n-grams, and as contexts of longer ones
                both = self.values(length, np.concatenate([own, gram_hash(words[-length - 1 : -1])]))
                occurs, count, after = both[0, :size], both[1, :size], both[2:, size:]
            else:
                (count,) = self.values(length, own)
            if length == 1:
                known = occurs > 0
                base = np.log10((occurs + 0.5) / (self.tokens + 0.5 * (types + 1)))
                once, twice, *more = self.sums[0, 3:]
                spare = off[1:] @ [once, twice, sum(more)] / total if self.tokens else 1.0
                chance = (count - off[np.minimum(count, 3)]) / total + spare / (types + 1)
            else:
                follows = np.maximum(context[0], 1)
                shared = (count - off[np.minimum(count, 3)] + off[1:] @ context[1:] * chance) / follows
                chance = np.where(context[0] > 0, shared, chance)
        return [lengths, np.add.reduceat(known.astype(np.int64), starts), np.add.reduceat(base, starts),
                np.add.reduceat(np.log10(chance), starts)]


def train_language_model(texts: DataFrame, text_col: str = "text", order: int = ORDER,
                         tokens_per_bucket: int = TOKENS_PER_BUCKET) -> LanguageModel:
    """Count all n-grams of up to ``order`` words (2 or more) and write the model to the shared folder.

    Null texts are empty ones, and very long ones are counted whole.  The
    driver gets one row of totals; files grow in number, not in size, with the
    texts.
    """
    if order < 2:
        raise ValueError("the model needs an order of at least 2")
    folder = mounted_folder(texts.sparkSession, "language_model")
    column = texts.select(F.col(text_col).cast("string").alias("text"))
    size = column.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, int(np.ceil(np.log2(max(size / 6 / tokens_per_bucket, 1)))))
    grams = column.mapInArrow(_count(order, bits), _ROWS)
    for length in range(order, 0, -1):
        grams = grams.groupBy("bucket").applyInArrow(_store(folder, length, order, bits), _ROWS)
    sums = grams.agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(order * _SUMS)]).first()
    return LanguageModel(folder, order, bits, np.array([s or 0 for s in sums], np.int64).reshape(order, _SUMS))


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER,
                tokens_per_bucket: int = TOKENS_PER_BUCKET) -> DataFrame:
    """Learn from the rows meeting ``learns`` and score every whole text.

    Returns the id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (smoothed single-word counts) and
    score (the model), both log10 probabilities of the text.  Null and empty
    texts hold the end alone; with nothing to learn from, all tokens are new.
    Repeated rows are scored each.
    """
    model = train_language_model(docs.where(learns), text_col, order, tokens_per_bucket)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                values = model.score(part)
                tokens = pa.array(np.full(len(part), model.tokens))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), *map(pa.array, values[:2]), tokens, *map(pa.array, values[2:])],
                    ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
                at += len(part)

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(
        run, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumnRenamed("id", id_col)
