"""Versioned tables: stopped writes, emptied partitions, overlapping readers, and streams that stop midway."""

import os
import tempfile

import pytest

from pricelake.functions.columns import clean_symbol
from pricelake.operators import bars as B
from pricelake.sources import catalog as C
from pricelake.sources.landed import Landed
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("x", T.LongType()), T.StructField("dt", T.StringType())])


def stored(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_table_registered_elsewhere_is_left_alone(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a")], SCHEMA)
    C.register_tables(spark, str(tmp_path / "one"), {"scores": rows}, "shared_for_test")
    with pytest.raises(ValueError, match="registered"):
        C.register_tables(spark, str(tmp_path / "two"), {"scores": rows}, "shared_for_test")
    assert spark.table("shared_for_test.scores").count() == 1


def test_symbols_lose_all_white_space_around_them(spark):
    df = spark.createDataFrame([("aaa\t",), (" AAA \n",), ("a b",)], "s string")
    assert [r[0] for r in df.select(clean_symbol("s")).collect()] == ["AAA", "AAA", "A B"]
