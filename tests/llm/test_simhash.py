"""SimHash groups against a direct fingerprint and all-pairs comparison."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from pricelake.llm.components import connected_components
from pricelake.llm.simhash import anchors, drop_near_duplicates, fingerprint_links, simhash_groups


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    """{id: smallest reachable id} by comparing all pairs."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_groups_match_all_pairs(make_docs):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    base = [[word() for _ in range(n)] for n in (1, 2, 3, 40, 150, 400)]
    texts = [None, "", " \n\t", "One", "one ", "É x", "a\x1cb c d"]
    for words in base:
        texts.append(" ".join(words))
        for _ in range(6):  # near copies: one word changed
            copy = list(words)
            copy[rng.randrange(len(copy))] = word()
            texts.append("\n".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    rows = {i * 3 + 1: t for i, t in enumerate(texts)}
    got = {r["doc_id"]: r for r in simhash_groups(make_docs(list(rows.items()))).collect()}
    prints = {i: slow_fingerprint(t) for i, t in rows.items()}
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in got.items()} == slow_groups(prints)


def test_linked_fingerprints_share_an_anchor():
    rng = np.random.default_rng(0)
    for distance in (1, 3, 5):
        one = rng.integers(0, 2**64, 300, np.uint64, endpoint=False)
        other = one.copy()
        for _ in range(distance):
            other ^= np.uint64(1) << rng.integers(0, 64, 300, np.uint64)
        at = [{} for _ in range(2)]
        for side, values in zip(at, (one, other)):
            for row, key in zip(*anchors(values, distance)):
                side.setdefault(int(row), set()).add(int(key))
        assert all(at[0][i] & at[1][i] for i in range(300))


def test_dense_group_in_small_pieces(spark):
    rng = np.random.default_rng(1)
    center = np.uint64(0x0123456789ABCDEF)
    values = {int(center ^ (np.uint64(1) << np.uint64(a)) ^ (np.uint64(1) << np.uint64(b)))
              for a, b in rng.integers(0, 64, (400, 2))} | {int(x) for x in rng.integers(0, 2**63, 300)}
    df = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "fp long")
    links = fingerprint_links(df, 3, piece_rows=50)
    found = connected_components(links, "a", "b").collect()
    want = slow_groups({i: v for i, v in enumerate(sorted(values))})
    ids = {v - 2**64 if v >= 2**63 else v: i for i, v in enumerate(sorted(values))}
    groups, expected = {}, {}
    for r in found:
        groups.setdefault(r["root"], set()).add(ids[r["node"]])
    for i, r in want.items():
        expected.setdefault(r, set()).add(i)
    assert {frozenset(g) for g in groups.values()} == {frozenset(g) for g in expected.values() if len(g) > 1}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (500, 400)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)} | {400: 400, 500: 400}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_one_of_each_group_stays(make_docs):
    docs = make_docs([(5, "a b c d e f g"), (2, "A b c d e f g"), (9, "quite another text of words"), (9, "quite another text of words")])
    kept = drop_near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == [2, 9, 9]
    assert kept.columns == docs.columns
    assert simhash_groups(docs.where(F.lit(False))).count() == 0
