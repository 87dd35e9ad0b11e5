"""What several text operators share: files that tasks write and map, and joins that leave a user's columns alone."""

from __future__ import annotations

import os
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.session import scratch_folder


def mounted_folder(spark: SparkSession, kind: str) -> str:
    """A new folder for memory-mapped files under the shared checkpoint folder.

    Memory mapping needs a path, so the shared folder must be mounted on every
    machine (a network or FUSE mount); other stores are refused.
    """
    folder = scratch_folder(spark, kind)
    parsed = urlparse(folder)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped files need spark.checkpoint.dir on a mounted file system, not {folder}")
    path = unquote(parsed.path)
    os.makedirs(path, exist_ok=True)
    return path


def free_names(rows: DataFrame, count: int) -> list[str]:
    """Column names that ``rows`` does not have, in any case."""
    taken, names = {c.lower() for c in rows.columns}, []
    i = 0
    while len(names) < count:
        if f"_own{i}" not in taken:
            names.append(f"_own{i}")
        i += 1
    return names


def without(rows: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """``rows`` whose id is not in the only column of ``ids``; rows without an id stay."""
    (name,) = free_names(rows, 1)
    return rows.join(ids.toDF(name).distinct(), F.col(id_col) == F.col(name), "left_anti")
