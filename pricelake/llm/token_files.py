"""Token ids as flat binary files with 64-bit document offsets.

Documents are range-partitioned by id; each partition writes one shard of
three flat little-endian files:

* ``.tokens``: the ids of all its documents, 16 bits each where the vocabulary
  fits, else 32;
* ``.offsets``: for each document the unsigned 64-bit position of its first id
  in the shard, and the shard's length last;
* ``.documents``: the documents' ids as signed 64-bit integers.

The manifest has one row per shard; prefix sums over it give the position of
each shard's first token in the whole corpus.  Files carry the number of the
task attempt, and only finished attempts appear in the manifest, so a repeated
task never spoils a shard.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.shared import mounted_folder
from pricelake.llm.tokens import text_encoder
from pricelake.session import cut_lineage

_NO_ID = np.iinfo(np.int64).min
_MANIFEST = "shard int, path string, width int, n_documents long, n_tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id``, write the files; the manifest.

    Null and empty texts have only the end id; null document ids come first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder = TaskContext.get(), text_encoder(tokenizer)
        width = 2 if max(encoder.vocabulary - 1, end_id) < 1 << 16 else 4
        kind, end = f"<u{width}", end_id.to_bytes(width, "little")
        path = os.path.join(folder, f"{task.partitionId():06d}-{task.taskAttemptId()}")
        count = total = 0
        with open(path + ".tokens", "wb") as tokens, open(path + ".offsets", "wb") as offsets, \
                open(path + ".documents", "wb") as documents:
            for batch in batches:
                lengths = []
                for ids in encoder.encode(batch.column(1)):
                    tokens.write(ids.astype(kind).tobytes() + end)
                    lengths.append(len(ids) + 1)
                ends = total + np.cumsum(lengths, dtype=np.uint64)
                offsets.write((ends - np.array(lengths, np.uint64)).astype("<u8").tobytes())
                documents.write(batch.column(0).fill_null(_NO_ID).to_numpy().astype("<i8").tobytes())
                count, total = count + len(lengths), int(ends[-1]) if lengths else total
            offsets.write(np.uint64(total).astype("<u8").tobytes())
        if count:
            yield pa.RecordBatch.from_pylist([{"shard": task.partitionId(), "path": path, "width": width,
                                               "n_documents": count, "n_tokens": total}],
                                             pa.schema([("shard", pa.int32()), ("path", pa.string()), ("width", pa.int32()),
                                                        ("n_documents", pa.int64()), ("n_tokens", pa.int64())]))

    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = ordered.repartitionByRange(ranges, "id").sortWithinPartitions("id")
    return cut_lineage(ordered.mapInArrow(run, _MANIFEST))


def read_token_files(manifest: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document of the files: its id, start, n_tokens and ids_crc32.

    ``start`` counts the tokens of all documents before it; the checksum is
    taken over the ids as little-endian unsigned 32-bit integers.
    """
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    based = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).cast("long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            tokens = np.memmap(row["path"] + ".tokens", f"<u{row['width']}", "r")
            offsets = np.fromfile(row["path"] + ".offsets", "<u8").astype(np.int64)
            documents = np.fromfile(row["path"] + ".documents", "<i8")
            sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(documents, mask=documents == _NO_ID), pa.array(offsets[:-1] + row["base"]),
                 pa.array(np.diff(offsets)), pa.array(sums, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])

    shards = max(1, manifest.count())
    return based.repartitionByRange(shards, "shard").mapInArrow(
        run, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)


def token_file_index(docs: DataFrame, tokenizer: str, end_id: int = 1, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Write token files for ``docs`` in the shared folder and read them back."""
    folder = mounted_folder(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, folder, tokenizer, end_id, id_col, text_col), id_col)
