"""Quality scores: held-out accuracy, calibration and odd texts."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pricelake.llm.quality import STATISTICS, isotonic, score_quality, statistics


def test_statistics_of_single_and_joint_texts_agree():
    texts = ["One two, two.\nTWO!! 3", None, "", "été " * 50, "x", " \n"]
    joint = statistics(pa.array(texts))
    assert np.allclose(joint, np.concatenate([statistics(pa.array([t], pa.string())) for t in texts]))
    row = dict(zip(STATISTICS, joint[0]))
    assert np.isclose(row["log_words"], np.log(6)) and row["distinct_words"] == 1 and np.isclose(row["lines"], 1 / 21)
    assert not joint[1].any() and not joint[2].any()


def test_isotonic_pools_violators():
    assert isotonic(np.array([0, 2, 0, 3.0]), np.array([1, 2, 2, 3.0])).tolist() == [0, 0.5, 0.5, 1]


def test_held_out_accuracy(spark, make_docs):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 9)))
    rows, labels = [], []
    for i in range(600):
        good = rng.random() < 0.7
        words = [word() for _ in range(rng.randint(5, 120))]
        rows.append((i, " ".join(words) + "." if good else "!! ".join(w.upper() for w in words[:20] * 3)))
        labels.append((i, int(good), 1))
    rows += [(1000, None), (1001, ""), (1002, "a " * 100_000), (5, rows[5][1])]
    labels = spark.createDataFrame(labels + [(1001, None, 0)], "doc_id long, quality int, toxic int")
    got = score_quality(make_docs(rows), labels, F.col("doc_id") % 4 != 2).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in got)
    truth = {r["doc_id"]: r["quality"] for r in labels.collect()}
    held = [r for r in got if r["doc_id"] < 600 and r["doc_id"] % 4 == 2]
    assert np.mean([r["predicted"] == truth[r["doc_id"]] for r in held]) > 0.97


def test_without_labels_or_rows(spark, make_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in score_quality(make_docs([(1, "a b")]), none, F.lit(True)).collect()] == [0.5]
    assert score_quality(make_docs([(1, "a")]).where(F.lit(False)), none, F.lit(True)).count() == 0
