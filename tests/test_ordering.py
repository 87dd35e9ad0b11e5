"""Range-split numbering equals row_number(), whatever the group sizes."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pricelake.operators.ordering import global_row_number, grouped_row_number


def test_grouped_and_global_numbering(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None, "hot", "hot", "hot"]), rng.random(), i) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, s double, id long")
    w = Window.partitionBy("g").orderBy(F.desc("s"), F.asc("id"))
    a = grouped_row_number(df, ["g"], [F.desc("s"), F.asc("id")], "rn", running={"ids": "id"})
    b = df.select("id", F.row_number().over(w).alias("rn2"),
                  F.coalesce(F.sum("id").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ids2"))
    assert a.count() == 5000
    assert a.join(b, "id").where((F.col("rn") != F.col("rn2")) | (F.col("ids") != F.col("ids2"))).count() == 0
    c = global_row_number(df, [F.asc("s"), F.asc("id")])
    d = df.withColumn("seq2", F.row_number().over(Window.orderBy("s", "id")))
    assert c.join(d, "id").where(F.col("seq") != F.col("seq2")).count() == 0
    assert c.count() == 5000


def test_large_groups_with_extra_columns_are_gapless(spark):
    df = spark.range(0, 450_000, 1, 8).select(
        (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("s"), "id", F.hex("id").alias("extra"))
    got = grouped_row_number(df, ["g"], [F.asc("s"), F.asc("id")], "rn").groupBy("g").agg(
        F.count("*").alias("n"), F.count_distinct("rn").alias("d"), F.min("rn").alias("lo"), F.max("rn").alias("hi"),
        F.count("extra").alias("x"))
    assert {tuple(r)[1:] for r in got.collect()} == {(150_000, 150_000, 1, 150_000, 150_000)}


def test_empty_input(spark):
    assert grouped_row_number(spark.createDataFrame([], "g string, id long"), ["g"], [F.asc("id")]).count() == 0


def test_few_groups_need_one_shuffle_after_the_layout(spark):
    rows = [(g, s, i, i % 7 / 2) for i, (g, s) in enumerate([("a", "x"), ("a", None), (None, "x"), ("b", "y")] * 50)]
    df = spark.createDataFrame(rows, "g string, s string, id long, v double")
    number = lambda few: grouped_row_number(df, ["g"], [F.desc("v"), F.asc("id")], "rn", within={"in_s": ["s"]}, few_groups=few)
    few = number(True)
    assert sorted(few.collect(), key=str) == sorted(number(False).collect(), key=str)
    assert "SortMergeJoin" not in few._jdf.queryExecution().executedPlan().toString()
