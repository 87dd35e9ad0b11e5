"""Filter audit: tries against plain sets, and all orders against filtering step by step."""

import random
from collections import defaultdict
from itertools import permutations

import duckdb

from pricelake.llm import filter_audit as A
from pricelake.llm.queries import FILTER_OVERLAP_SQL
from pricelake.llm.tries import RadixTrie

LABELS = "doc_id long, quality int, toxic int, text string, mask int, n long"


def odd_docs():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghéß", k=5))
    long = [" ".join(word() for _ in range(n)) for n in (99, 100, 150, 220)]
    texts = long + [t.upper() for t in long] + [t + " #1" for t in long] + ["a b " * 80, "", None, " \n", "x y", "$", "AB" + "c" * 18, "ABc" * 7]
    texts += [long[1] + str(i) for i in range(30)] + ["w" * 300_000, "W " * 150_000]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", "", None])) for i in range(400)]
    rng.shuffle(rows)
    return rows, [(i, rng.choice([0, 1, None]), rng.choice([0, 0, 1])) for i in range(0, 400, 3)]


def step_by_step(docs, labels):
    first = {}
    for i, t, _ in docs:
        first[t or ""] = min(i, first.get(t or "", i))
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, x in labels if x == 1}
    fails = defaultdict(list)
    for i, t, part in docs:
        t = t or ""
        words = t.encode().split()
        fails[part or ""].append((i, "".join(f for f, bad in zip("ABCDE", [
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * sum("A" <= c <= "Z" for c in t) > 10 * len(t),
            any(c in "#$%&*|" for c in t), first[t] < i]) if bad)))
    out, removals = [], defaultdict(int)
    for part, rows in fails.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [i for i, bad in left if f in bad]
                left = [r for r in left if f not in r[1]]
                removals[part, f] += len(gone)
                out.append([part, "".join(order), step, len(left), len(gone), sum(f in bad for _, bad in rows) - len(gone),
                            sum(bad == f for _, bad in rows), len(good & {*gone}), len(toxic & {*gone})])
    return sorted((*r, removals[r[0], r[1][r[2] - 1]]) for r in out)


def make(spark, docs, labels):
    return (spark.createDataFrame([(i, t, p, 0, "x") for i, t, p in docs], "doc_id long, text string, lang string, mask int, part string"),
            spark.createDataFrame([(*r, "x", 0, 0) for r in labels], LABELS))


def test_all_orders_equal_filtering_step_by_step(spark, monkeypatch):
    docs, labels = odd_docs()
    expected = step_by_step(docs, labels)
    for size in (A.TRIE_BYTES, 100):  # the small one empties tries all the time
        monkeypatch.setattr(A, "TRIE_BYTES", size)
        monkeypatch.setattr(A, "_BYTES_AT_ONCE", size)
        frames = make(spark, docs, labels)
        assert sorted(tuple(r) for r in A.filter_interactions(frames[0].repartition(5), frames[1]).collect()) == expected
    con = duckdb.connect()
    con.register("documents", frames[0].toPandas())
    con.register("labels", frames[1].toPandas())
    assert sorted(con.execute(FILTER_OVERLAP_SQL).fetchall()) == expected


def test_tries_hold_the_smallest_id_of_each_text():
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(3000)]
    trie, least = RadixTrie(), {}
    ends = [trie.insert(t, i) for i, t in reversed(list(enumerate(texts)))][::-1]
    for i, t in enumerate(texts):
        least.setdefault(t, i)
    assert [e.least for e in ends] == [least[t] for t in texts]


def test_rows_without_or_with_shared_ids(spark):
    docs, labels = make(spark, [(None, "a", "en")] * 3 + [(5, "a", "en")] * 2 + [(6, "a", "en")], [(5, 1, 0)] * 2)
    rows = A.filter_masks(docs).collect()
    assert sorted((r["id"] or 0, bool(r["mask"] & A.COPY)) for r in rows) == [(0, False)] * 3 + [(5, False)] * 2 + [(6, True)]
    total = {r["kept"] + r["removed"] for r in A.filter_interactions(docs, labels).where("step = 1").collect()}
    assert total == {6}
    assert A.filter_interactions(docs.limit(0), labels).collect() == []
