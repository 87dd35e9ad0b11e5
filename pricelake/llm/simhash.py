"""SimHash near-duplicate groups by anchor-point covering.

A document's 64-bit fingerprint keeps, per bit, the majority over the XXH64
hashes of its word shingles.  Fingerprints within ``max_distance`` bits are
linked, and documents reachable over links form one group.

Candidate search: 64 bits hold ``max_distance // 2 + 1`` disjoint blocks, so
two linked fingerprints differ by at most one bit in at least one block.  The
anchors of a block are the words of a Hamming code, which lie within one bit
of every value.  A fingerprint goes to its nearest anchor, and those of odd
parity also to all anchors at two bits: covering radius one plus threshold
one.  Two values one bit apart have unequal parity, so they always meet at an
anchor.  Fingerprints are compared only there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.components import connected_components
from pricelake.llm.shared import without
from pricelake.session import cut_lineage, release, write_scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Fingerprints compared in one piece of an anchor; larger anchors are split
# into pieces that are compared pair by pair of pieces.
PIECE_ROWS = 20_000
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned SimHash of a UTF-8 text; 0 for a text without words.

    Only A-Z are lower-cased and only ASCII white space separates words.  A
    text of fewer words than a shingle holds is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0] + [e + 1 for e in ends[:-1]]
    ends = ends[shingle_words - 1 :] or ends[-1:]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(ends), _HASHES_AT_ONCE):
        spans = zip(starts[i : i + _HASHES_AT_ONCE], ends[i : i + _HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp): the fingerprint of every document as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, "u8").view("i8"))], ["id", "fp"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, "id long, fp long")


def anchors(fps: np.ndarray, max_distance: int = MAX_DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) pairs: the anchors at which each fingerprint is compared."""
    blocks = max_distance // 2 + 1
    width = 2 ** int(np.log2(64 // blocks + 1)) - 1
    rows, keys = [], []
    for b in range(blocks):
        value = (fps >> np.uint64(b * width)) & np.uint64(2**width - 1)
        # The syndrome is the XOR of the 1-based positions of the set bits.
        syndrome = np.zeros(len(fps), np.int64)
        for j in range(width.bit_length()):
            mask = np.uint64(sum(1 << (p - 1) for p in range(1, width + 1) if p >> j & 1))
            syndrome |= (np.bitwise_count(value & mask).astype(np.int64) & 1) << j
        flip = lambda p: np.where(p > 0, np.uint64(1) << np.maximum(p - 1, 0).astype(np.uint64), np.uint64(0))
        rows.append(np.arange(len(fps)))
        keys.append((value ^ flip(syndrome)) | np.uint64(b << width))
        visitors = np.flatnonzero((np.bitwise_count(value) & 1 == 1) & (syndrome > 0))
        for p in range(1, width + 1):
            other = syndrome[visitors] ^ p
            at = other > p
            rows.append(visitors[at])
            keys.append((value[visitors[at]] ^ flip(np.int64(p)) ^ flip(other[at])) | np.uint64(b << width))
    return np.concatenate(rows), np.concatenate(keys)


def _to_anchors(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False).astype("i8").view("u8")
            rows, keys = anchors(fps, max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view("i8")), pa.array(fps[rows].view("i8"))], ["anchor", "fp"])

    return run


def _forest(fps: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """(member, root) pairs that connect the fingerprints linked within ``fps``.

    Each fingerprint is compared with those not reached yet only, so a dense
    group costs little more than one pass and never yields all its pairs.
    """
    pairs, left = [], np.unique(fps)
    while len(left) > 1:
        root, left = left[0], left[1:]
        open_ = [root]
        while open_ and len(left):
            near = np.bitwise_count(left ^ open_.pop()) <= max_distance
            if near.any():
                pairs += [(int(x), int(root)) for x in left[near]]
                open_ += list(left[near])
                left = left[~near]
    return pairs


def _link(max_distance: int):
    """Links within each (anchor, a, b) group of a stream sorted by these."""
    few = 16  # up to this size, a group is compared by shifts over the whole batch first

    def links(keys: np.ndarray, fps: np.ndarray) -> list[tuple[int, int]]:
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        ends = np.r_[starts[1:], len(fps)]
        group = np.repeat(np.arange(len(starts)), ends - starts)
        linked = ends - starts > few
        for shift in range(1, few):
            same = group[shift:] == group[:-shift]
            if not same.any():
                break
            near = same & (np.bitwise_count(fps[shift:] ^ fps[:-shift]) <= max_distance)
            linked[group[shift:][near]] = True
        return [p for g in np.flatnonzero(linked) for p in _forest(fps[starts[g] : ends[g]], max_distance)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps = np.empty((0, 3), np.int64), np.empty(0, np.uint64)
        for batch in batches:
            cols = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]
            keys, fps = np.concatenate([keys, np.stack(cols[:3], axis=1)]), np.concatenate([fps, cols[3].view("u8")])
            if not len(fps) or (keys[0] == keys[-1]).all():
                continue
            cut = np.flatnonzero((keys != keys[-1]).any(axis=1))[-1] + 1  # the last group may go on
            yield from emit(links(keys[:cut], fps[:cut]))
            keys, fps = keys[cut:], fps[cut:]
        if len(fps):
            yield from emit(links(keys, fps))

    def emit(pairs: list[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
        if pairs:
            both = np.array(pairs, "u8").view("i8")
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    return run


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``distinct`` (column fp)
    within ``max_distance`` bits of each other.

    Anchors holding one fingerprint are dropped before the comparison.  An
    anchor of more than ``piece_rows`` is split into pieces, and every pair of
    pieces is compared in a group of its own, so no task ever gathers more.
    """
    at = distinct.select("fp").mapInArrow(_to_anchors(max_distance), "anchor long, fp long")
    sizes = at.groupBy(F.col("anchor").alias("key")).agg(F.count("*").alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / F.lit(piece_rows)).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("k")).cast("int")
    paired = (
        at.join(sizes, F.col("anchor") == F.col("key"))
        .select("anchor", "fp", pieces.alias("k"))
        .select("anchor", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("other"))
        .select("anchor", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "fp")
    )
    return (
        paired.repartition("anchor", "a", "b")
        .sortWithinPartitions("anchor", "a", "b")
        .mapInArrow(_link(max_distance), "a long, b long")
    )


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                   shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Near-duplicate group of every document: ``id_col``, fingerprint, component_id.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` the smallest id
    reachable over links, the document's own included.  Null and empty texts
    and texts of white space have fingerprint zero and are linked like any
    other.  Repeated rows give repeated results, an empty table an empty one,
    and a group without any id has a null ``component_id``.
    """
    marked = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = cut_lineage(marked.groupBy("fp").agg(F.min("id").alias("first_id")))
    links, folder = write_scratch(fingerprint_links(distinct, max_distance).distinct())
    roots = connected_components(links, "a", "b")
    release(folder)
    placed = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        F.col("fp").alias("own_fp"), "first_id", F.coalesce("root", "fp").alias("root"))
    first = placed.groupBy(F.col("root").alias("top")).agg(F.min("first_id").alias("component_id"))
    groups = placed.join(first, F.col("root") == F.col("top")).select("own_fp", "component_id")
    return marked.join(groups, F.col("fp") == F.col("own_fp")).select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents whose group holds a smaller id.

    All columns and rows of kept ids stay as they are; rows without an id are kept.
    """
    extra = simhash_groups(docs, id_col, text_col, **options).where(F.col(id_col) != F.col("component_id"))
    return without(docs, id_col, extra.select(id_col))
