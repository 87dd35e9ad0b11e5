"""Catalog registration of the stored run outputs.

Each output is an external table of a database in the session catalog.  Its
partitions point at the folders in which the current snapshots lie, so
registering moves no data.  Snapshots that are new, changed or gone since the
last time are added, moved and dropped; repeating changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.sources import lake as L
from pricelake.sources.versions import current_partitions


def _plain(path: str) -> str:
    p = str(path)
    if p.startswith("file:"):
        p = p[len("file:"):]
        while p.startswith("//"):
            p = p[1:]
    return p.rstrip("/")


def _location(spark: SparkSession, qualified: str) -> str | None:
    """The registered location of a table, or None when it does not exist."""
    db, table = [x.strip("`") for x in qualified.split(".", 1)]
    if not spark.catalog.tableExists(table, db):
        return None
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect():
        if r["col_name"] == "Location":
            return _plain(r["data_type"])
    return None


def _stored_as(spark: SparkSession, qualified: str) -> dict[str, str]:
    """The registered folder of every partition, from the table's properties."""
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}
    return {k.split(":", 1)[1]: v for k, v in found.items() if k.startswith("folder:")}


def register_snapshots(spark: SparkSession, path: str, schema: T.StructType, qualified: str) -> None:
    """Register the versioned table at ``path`` as ``qualified``, partitioned by dt.

    A table of the same name that lies elsewhere is left alone and reported as
    an error.  Register again after new snapshots; retired versions stay in
    storage for a grace period, so queries meanwhile still find their files.
    """
    location = _location(spark, qualified)
    if location is not None and location != _plain(path):
        raise ValueError(f"{qualified} is registered at {location}; choose another database for {path}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != "dt")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}, `dt` string) "
              f"USING parquet PARTITIONED BY (dt) LOCATION '{path}'")
    current, known = current_partitions(spark, path), _stored_as(spark, qualified)
    listed = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {qualified}").collect()}
    part = lambda day: f"PARTITION (dt = '{day}')"
    if gone := sorted(listed - current.keys()):
        spark.sql(f"ALTER TABLE {qualified} DROP IF EXISTS {', '.join(map(part, gone))}")
    if new := sorted(current.keys() - listed):
        spark.sql(f"ALTER TABLE {qualified} ADD IF NOT EXISTS " + " ".join(f"{part(d)} LOCATION '{current[d]}'" for d in new))
    for day in sorted(listed & current.keys()):
        if known.get(day) != current[day]:
            spark.sql(f"ALTER TABLE {qualified} {part(day)} SET LOCATION '{current[day]}'")
    if changed := {d: f for d, f in current.items() if known.get(d) != f}:
        spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES (" + ", ".join(f"'folder:{d}' = '{f}'" for d, f in changed.items()) + ")")
    spark.catalog.refreshTable(qualified)


def register_tables(spark: SparkSession, lake: str, tables: dict[str, DataFrame], database: str | None = None) -> list[str]:
    """Store what changed of each frame as snapshots of ``<lake>/catalog/<table>`` and
    register it as ``database.table``; returns the qualified names.

    Each lake has a database of its own by default.
    """
    database = database or "gold_" + hashlib.sha1(_plain(lake).encode()).hexdigest()[:10]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table, df in tables.items():
        L.write_changed(df, lake, f"catalog/{table}")
        register_snapshots(spark, L.dataset_path(lake, f"catalog/{table}"), df.schema, f"`{database}`.`{table}`")
    return [f"{database}.{table}" for table in tables]


def partition_sizes(spark: SparkSession, qualified_names: list[str]) -> DataFrame:
    """Rows per (table_name, dt), queried through the catalog."""
    parts = []
    for q in qualified_names:
        table = q.split(".", 1)[1]
        parts.append(
            spark.table(q).groupBy("dt").agg(F.count("*").alias("rows")).select(F.lit(table).alias("table_name"), "dt", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "dt")
