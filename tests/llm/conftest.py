import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string"


@pytest.fixture
def documents(spark):
    """Builds a documents table with two extra columns named like working columns."""

    def build(texts, ids=None):
        ids = list(range(len(texts))) if ids is None else ids
        rows = [(i, t, "en" if i else None, "web" if i else None, len(t or ""), "x", "y") for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture
def tokenizer_path():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
