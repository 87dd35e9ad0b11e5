"""Snapshot collapse against a comparison of all conversations.  The turns are made up for the test."""

import random

from pricelake.llm.conversations import TURN_FORMAT, maximal_conversations

SCHEMA = "conv_id long, turn long, role string, text string, n int, h1 string"


def test_keeps_maximal_conversations(spark):
    rng = random.Random(6)
    rows = []
    for c in range(120):
        turns = [(t, "user" if t % 2 == 0 else "assistant", rng.choice(["hi", "yes", None])) for t in range(rng.randint(1, 5))]
        rows += [(c, *t) for t in turns]
    rows += rows[:40] + [(500, 1, None, ""), (501, None, "user", "hi"), (None, 0, "user", "hi"), (502, 0, "user", "b"), (502, 0, "user", "a")]
    rng.shuffle(rows)
    said = {}
    for c, t, r, x in set((c, t, r or "", x or "") for c, t, r, x in rows if c is not None):
        said.setdefault(c, []).append((-1 if t is None else t, r, x))
    said = {c: [t[1:] for t in sorted(v)] for c, v in said.items()}
    want = {}
    for c, v in said.items():
        if not any(o[: len(v)] == v and (len(o) > len(v) or d < c) for d, o in said.items() if d != c):
            want[c] = (len(v), "".join(TURN_FORMAT % t for t in v))
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    assert {r["conv_id"]: (r["n_turns"], r["text"]) for r in maximal_conversations(df).collect()} == want
    assert maximal_conversations(df.where("false")).count() == 0
