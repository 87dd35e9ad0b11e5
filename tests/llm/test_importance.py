"""Importance resampling: exact weights and draws against a plain computation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from pricelake.llm import importance as I


def plain(docs, target, run_words=1, buckets=10_000, percent=10, min_words=20):
    words = lambda t: [w.encode() for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]

    def features(t):
        w = words(t)
        return [zlib.crc32(b" ".join(w[i : i + n])) % buckets for n in range(1, run_words + 1) for i in range(len(w) - n + 1)]

    of = [(i, len(words(t)), features(t)) for i, t in docs]
    s, t = Counter(b for _, _, f in of for b in f), Counter(b for x in target for b in features(x))
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets))))
    rows = []
    for i, n, f in of:
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n >= min_words))
    drawn = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k for k, r in enumerate(drawn[: len(drawn) * percent // 100], 1)}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


def some_docs():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéжz9", k=rng.randint(1, 6))) for _ in range(300)]
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choices(vocabulary, k=n)).title()
    docs = [(i, text(rng.randint(1, 60))) for i in range(200)] + [(300 + i, "Same words here " * 12) for i in range(40)]
    docs += [(900, None), (901, ""), (902, "?!"), (903, "word " * 70_000), (904, "x" * 500_000), (905, "  ٣ ß")]
    return docs, [text(30) for _ in range(8)] + [None, ""]


def test_weights_and_draws_equal_a_plain_computation(spark, make_docs):
    docs, target = some_docs()
    wanted = make_docs([(0, t) for t in target])
    got = sorted(tuple(r) for r in I.importance_sample(make_docs(docs), wanted).collect())
    assert got == plain(docs, target) and sum(r[4] is not None for r in got) > 10


def test_runs_of_words_are_features_too(spark, make_docs, monkeypatch):
    docs, target = some_docs()
    monkeypatch.setattr(I, "_BYTES_AT_ONCE", 50)  # so that texts are cut within runs
    assert [len(I.feature_buckets(t.encode(), 3)[1]) for t in ("", "a", "a b", "a b c d")] == [0, 1, 3, 9]
    got = sorted(tuple(r) for r in I.importance_sample(
        make_docs(docs[:230]), make_docs([(0, t) for t in target]), run_words=3, buckets=777, percent=50, min_words=5).collect())
    assert got == plain(docs[:230], target, 3, 777, 50, 5)
    for run in (2, 4):
        text = " ".join("abcdefgh" * 40).encode()
        assert Counter(I.feature_buckets(text, run)[1]) == Counter(
            zlib.crc32(b" ".join(text.split()[i : i + n])) % I.BUCKETS for n in range(1, run + 1) for i in range(len(text.split()) - n + 1))


def test_bit_planes_sum_exactly():
    rng = np.random.default_rng(0)
    for gains in (rng.integers(-9000, 9000, 1003), np.zeros(70, np.int64), np.array([-4, 3, -1])):
        counts = rng.integers(0, 3, (20, len(gains))) ** 9
        assert (I.gain_sums(counts, I.gain_planes(gains)) == counts @ gains).all()


def test_odd_tables(spark, make_docs):
    none = make_docs([])
    assert I.importance_sample(none, none).collect() == []
    repeated = make_docs([(1, "a b " * 20)] * 10 + [(None, "a b " * 20)] * 10)
    rows = I.importance_sample(repeated, none, percent=55).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 12)) and sum(r["score"] is None for r in rows) == 10
    assert all(r["rank"] for r in rows if r["doc_id"] == 1)
