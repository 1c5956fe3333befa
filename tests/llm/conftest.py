"""Documents that the tests build themselves.  All texts, addresses and numbers
here are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, copy string"


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('lnrst')}{rng.randrange(vocabulary):x}"
                    for _ in range(n))


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from texts, with columns whose names operators also return."""
    def make(texts, sources=None):
        rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], None, "x", None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)
    return make


#: Missing, empty, blank and letterless texts, marks beyond ASCII, and one long word.
ODD_TEXTS = [None, "", " \n\t ", "123 !?", "…", "é", "x" * 50_000, "one", "one", "a\nb\nb\n"]
