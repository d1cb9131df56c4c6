import random

import pytest


@pytest.fixture(autouse=True)
def own_random_numbers(request):
    """Texts that a test makes up don't depend on the tests before it."""
    random.seed(request.node.name)


@pytest.fixture(scope="session")
def corpus(spark):
    """Make documents from texts; ids count from 0, and an extra column clashes with names that operators use."""
    def make(texts, langs=None, sources=None):
        n = len(texts)
        rows = [(i, t, (langs or [None] * n)[i], (sources or [None] * n)[i], 0) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, block long")

    return make
