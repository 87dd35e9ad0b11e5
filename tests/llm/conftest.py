import os
import tempfile

import pytest

DOCS = "doc_id long, text string, lang string, text2 string, id long, k1 string"


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session", autouse=True)
def checkpoints(spark):
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with further columns whose names clash."""

    def make(rows):
        return spark.createDataFrame([(i, t, None, "x", 7, "y") for i, t in rows], DOCS)

    return make
