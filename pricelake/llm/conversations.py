"""Collapse of logged conversation snapshots, and chat rendering.

Chat logs often store a conversation anew after every turn, so that one is a
prefix of the next.  A rolling hash over the turns names every prefix; a
conversation whose full hash is a proper prefix of a longer one is dropped,
and of equal ones the smallest id stays.  DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.session import cut_lineage

TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"


def maximal_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                          text_col: str = "text", turn_format: str = TURN_FORMAT) -> DataFrame:
    """conv_id, n_turns and rendered text of each conversation that no longer one begins with.

    Turns are ordered by their number; turns sharing one are ordered by role
    and text, and repeated rows count once.  A null role or text is an empty
    one.  Rows without a conversation id belong to none and are left out; an
    empty table gives an empty result.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        empty(role_col).alias("role"), empty(text_col).alias("said")).distinct()
    in_order = Window.partitionBy("conv").orderBy("turn", "role", "said")
    placed = rows.withColumn("n", F.row_number().over(in_order))
    # Two 64-bit hashes of every turn and its place, rolled up by exclusive or.
    for name, seed in (("h1", 1), ("h2", 2)):
        placed = placed.withColumn(name, F.bit_xor(F.xxhash64(F.lit(seed), "n", "role", "said")).over(in_order))
    last = F.max("n").over(Window.partitionBy("conv")) == F.col("n")
    prefixes = cut_lineage(placed.select("conv", "n", "h1", "h2", last.alias("whole")))

    key = ["n", "h1", "h2"]
    whole = prefixes.where("whole").groupBy(*key).agg(F.min("conv").alias("conv"))
    longer = prefixes.where(~F.col("whole")).select(*key).distinct()
    kept = whole.join(longer, key, "left_anti").select(F.col("conv").alias("kept"), F.col("n").cast("long").alias("n_turns"))

    said = F.struct("turn", "role", "said")
    rendered = F.transform(F.sort_array(F.collect_list(said)), lambda t: F.format_string(turn_format, t["role"], t["said"]))
    return rows.join(kept, F.col("conv") == F.col("kept")).groupBy("conv", "n_turns").agg(
        F.array_join(rendered, "").alias("text")).select(F.col("conv").alias(conv_col), "n_turns", "text")
