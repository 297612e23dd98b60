"""Small tables of odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

# Names that the operators use for columns of their own.
CLASHING = "digest string, component_id bigint, run string, line string, length string, rank string, lang string"
SCHEMA = f"doc_id bigint, text string, {CLASHING}"
WORDS = "amber basil cedar dune ember fjord grove heath islet jetty knoll ledge marsh north oasis".split()


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def frame(spark, rows):
    """Documents with clashing extra columns from (doc_id, text) pairs."""
    return spark.createDataFrame([(i, t, "x", 7, None, "y", "z", "0", None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    rng = random.Random(3)
    long_text = "\n".join(words(rng, 40) for _ in range(1500))
    return [
        (1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, long_text), (6, long_text), (7, "one"), (7, "one"),
        (8, "Ünïcode 日本語 😀 text"), (9, "12 34 !!"), (10, "\n\n"), (None, "no id"), (11, "a\x00b"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return frame(spark, odd_rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
