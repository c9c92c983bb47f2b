"""Documents keep all their columns, whatever these are called, and only near-duplicates go. All rows are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobtables.llm import near_duplicates

NAMES = ["drop", "row_key", "_row_key", "rate", "parts", "steps", "rated", "rated_source", "leaked_id", "dropped_id", "node", "component", "kept", "length", "key"]


def prose(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """A repeated id with different texts, documents without an id, copies, and a repeated row."""
    rows = [(1, prose(1)), (1, prose(2)), (2, prose(1)), (None, prose(3)), (None, prose(4)), (None, prose(1)), (3, prose(5)), (3, prose(5)), (4, None)]
    table = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    return table.select("*", *(F.lit(n).alias(n) for n in NAMES))


def texts(df) -> Counter:
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_every_different_document_stays(docs):
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns and {r.rate for r in kept.collect()} == {"rate"}
    assert texts(kept) == Counter([(1, prose(1)), (1, prose(2)), (None, prose(3)), (None, prose(4)), (3, prose(5)), (4, None)])
