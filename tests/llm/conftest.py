"""Documents that the tests of the corpus operators share."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, doc_text string, _text string, n_words string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents with further columns whose names clash with those that operators use."""
    def make(texts):
        return spark.createDataFrame([(i, t, "x", "y", None) for i, t in enumerate(texts)], COLUMNS)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank and very long texts, repeats, and signs that tokenizers treat differently."""
    rng = random.Random(5)
    signs = list(" '\n\tstrevldm1.é²漢́\U0001F600a,\xa0$ΣIİ.,")
    noise = ["".join(rng.choice(signs) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    return [None, "", " \n ", "one", "one", "It's  what they'll say\n\n  isn't it?", "word " * 9000, "x" * 3000, *noise]
