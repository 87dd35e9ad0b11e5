"""Declared-schema readers of the landed tables.

``root`` is the folder holding one Parquet dataset per table
(``<root>/<name>.parquet``); it can be any URI Spark's file sources accept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake import schemas


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    schema = schemas.LANDED[name]
    return spark.read.schema(schema).parquet(f"{str(root).rstrip('/')}/{name}.parquet")


class Landed:
    """Lazy handles on the landed tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def quotes(self) -> DataFrame:
        return read_landed(self.spark, self.root, "quotes")

    def fetch_batches(self) -> DataFrame:
        return read_landed(self.spark, self.root, "fetch_batches")

    def symbol_profiles(self) -> DataFrame:
        return read_landed(self.spark, self.root, "symbol_profiles")

    def watchlist_entries(self) -> DataFrame:
        return read_landed(self.spark, self.root, "watchlist_entries")

    def score_log(self) -> DataFrame:
        return read_landed(self.spark, self.root, "score_log")

    def metric_log(self) -> DataFrame:
        return read_landed(self.spark, self.root, "metric_log")
