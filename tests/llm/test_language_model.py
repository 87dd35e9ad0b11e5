"""The stored model against plain dictionaries of counts."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from pricelake.llm.language_model import discounts, score_texts


def slow_scores(train, texts, order):
    tokens = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").split() + ["</s>"]

    def grams(t):
        said = ["<s>"] * (order - 1) + tokens(t)
        return [tuple(said[i : i + order]) for i in range(len(tokens(t)))]

    count = Counter(w for t in train for w in tokens(t))
    n, types = sum(count.values()), len(count)
    counts = {order: Counter(g for t in train for g in grams(t))}
    for length in range(order - 1, 0, -1):  # shorter n-grams count the words before them
        counts[length] = Counter(g[1:] for g in counts[length + 1])
    off = {k: discounts([sum(c == i for c in counts[k].values()) for i in range(1, 5)]) for k in counts}
    after = defaultdict(list)
    for found in counts.values():
        for g, c in found.items():
            after[g[:-1]].append(c)

    @cache
    def chance(g):
        shorter = chance(g[1:]) if len(g) > 1 else 1 / (types + 1)
        follows = after[g[:-1]]
        if not follows:
            return shorter
        own, c = off[len(g)], counts[len(g)][g]
        return (c - own[min(c, 3)] + sum(own[min(f, 3)] for f in follows) * shorter) / sum(follows)

    for before in ("<s>", "a", "b"):  # chances add up to one over all words and one unknown word
        assert sum(chance((before,) * (order - 1) + (w,)) for w in [*count, "never seen"]) == pytest.approx(1)
    return [(len(tokens(t)), sum(count[w] > 0 for w in tokens(t)), n,
             sum(math.log10((count[w] + 0.5) / (n + 0.5 * (types + 1))) for w in tokens(t)),
             sum(math.log10(chance(g)) for g in grams(t))) for t in texts]


@pytest.mark.parametrize("order, tokens_per_bucket", [(2, 2_000_000), (2, 300), (3, 2_000_000), (3, 300), (4, 1000)])
def test_scores_match_dictionaries(make_docs, order, tokens_per_bucket):
    rng = random.Random(4)
    word = lambda: rng.choice("abcde") if rng.random() < 0.7 else "".join(rng.choice("xyzÜ") for _ in range(rng.randint(1, 4)))
    texts = [" ".join(word() for _ in range(rng.randint(0, 80))) for _ in range(120)]
    texts += [None, "", " \n", "a", "A b\tc", "a " * 900, "long " * 200_000, "unseen words only", texts[0], texts[0]]
    learns = F.col("doc_id") % 3 != 0
    scored = score_texts(make_docs(list(enumerate(texts))), learns, order=order, tokens_per_bucket=tokens_per_bucket)
    got = {r["doc_id"]: tuple(r)[1:] for r in scored.collect()}
    want = slow_scores([t for i, t in enumerate(texts) if i % 3], texts, order)
    for i, w in enumerate(want):
        assert got[i] == pytest.approx(w), (i, (texts[i] or "")[:80])


def test_nothing_to_learn_from(make_docs):
    (row,) = score_texts(make_docs([(1, "a b")]), F.lit(False)).collect()
    assert tuple(row) == (1, 3, 0, 0, pytest.approx(0), pytest.approx(0))
