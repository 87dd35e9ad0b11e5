"""Resharding: the flow's cost, equal sizes, gapless slots and whole texts."""

import random
import zlib

from pyspark.sql import functions as F

from pricelake.llm.resharding import plan_transfers, reshard


def test_fewest_bytes_move():
    old, capacities = {0: 90, 1: 10, 2: 30, 7: 20, None: 6}, [40, 40, 40, 36]
    plan = plan_transfers(old, capacities)
    into = [sum(b for _, t, b in plan if t == i) for i in range(4)]
    assert into == capacities and {s: sum(b for o, _, b in plan if o == s) for s in old} == old
    stays = sum(min(old.get(i, 0), c) for i, c in enumerate(capacities))
    assert sum(b for o, t, b in plan if o != t) == 156 - stays
    assert plan_transfers({}, [0, 0]) == []


def test_rows_are_whole_and_sizes_near_equal(make_docs):
    rng = random.Random(2)
    rows = [(i, "wört " * rng.randint(0, 60)) for i in range(1500)] + [(2000, None), (2001, ""), (7, "again"), (None, "no id")]
    docs = make_docs(rows)
    got = reshard(docs, F.when(F.col("doc_id") % 3 == 0, 0).otherwise(F.col("doc_id") % 40), 8).collect()
    crc = lambda t: zlib.crc32((t or "").encode())
    size = lambda t: len((t or "").encode()) + 1
    key = lambda r: (str(r[0]), r[1], r[2])
    assert sorted(((r["doc_id"], r["size"], r["text_crc32"]) for r in got), key=key) == sorted(
        ((i, size(t), crc(t)) for i, t in rows), key=key)
    sums = [sum(r["size"] for r in got if r["shard"] == s) for s in range(8)]
    assert max(sums) - min(sums) <= 361  # the largest document
    for s in range(8):
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(sum(r["shard"] == s for r in got)))
    assert reshard(docs.where(F.lit(False)), F.lit(0), 4).count() == 0
