"""Cost-balanced packing of documents into training sequences.

A piece of n tokens costs ``linear * n + quadratic * n * n``: attention within
a piece grows with its square.  Documents are encoded and packed where they
lie, in groups of bounded size, without a shuffle.  Full sequences are cut off
long documents first.  What remains is placed in descending length, each piece
in the sequence of lowest cost that has room for it; when none has, the piece
is cut to fill the sequence with the most room.  Every group opens just enough
sequences for its tokens, so only its last tokens can leave padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.tokens import text_encoder

SEQUENCE_TOKENS = 2048
GROUP_TOKENS = 4_000_000
LINEAR_COST, QUADRATIC_COST = 1.0, 1.0 / 2048


def pack(lengths: list[int], room: int = SEQUENCE_TOKENS, linear: float = LINEAR_COST,
         quadratic: float = QUADRATIC_COST) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) pieces covering all tokens."""
    pieces, rest, full = [], [], 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - n % room, room):
            pieces.append((doc, start, room, full, 0))
            full += 1
        if n % room:
            rest.append((n % room, doc, n - n % room))
    count = -(-sum(r[0] for r in rest) // room)
    used, cost = np.zeros(count, np.int64), np.zeros(count)
    for n, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while n:
            at = int(np.where(used + n <= room, cost, np.inf).argmin())
            if used[at] + n > room:
                at = int(used.argmin())
            part = min(n, room - int(used[at]))
            pieces.append((doc, start, part, full + at, int(used[at])))
            used[at] += part
            cost[at] += linear * part + quadratic * part * part
            n, start = n - part, start + part
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", *,
                   sequence_tokens: int = SEQUENCE_TOKENS, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """One row per piece: id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers; ``start`` counts the document's ids before the piece, ``offset``
    those of its sequence.  Each document ends with ``end_id``; null and empty
    texts have only that.  Sequence ids are unique, not consecutive.  Repeated
    rows are packed each, and an empty table gives no pieces.
    """
    schema = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.uint32(end_id).astype("<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        keys, ids, tokens = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, keys, ids, tokens
            pieces = pack([len(x) // 4 for x in ids], sequence_tokens)
            if pieces:
                doc, start, length, place, offset = zip(*pieces)
                yield pa.RecordBatch.from_arrays([
                    pa.array([keys[d] for d in doc], pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                    pa.array([ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc, start, length)], pa.binary()),
                    pa.array([len(ids[d]) // 4 for d in doc], pa.int64()),
                    pa.array([sequence + p for p in place], pa.int64()), pa.array(offset, pa.int64()),
                ], ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
                sequence += max(place) + 1
            keys, ids, tokens = [], [], 0

        for batch in batches:
            for key, found in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                keys.append(key)
                ids.append(found.astype("<u4").tobytes() + end)
                tokens += len(ids[-1]) // 4
                if tokens >= group_tokens:
                    yield from flush()
        yield from flush()

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, schema).withColumnRenamed("id", id_col)
