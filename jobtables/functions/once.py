"""Evaluate an expensive expression once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, computed exactly once per row.

    The optimizer copies a projected expression into every filter and
    projection that refers to it, so a parser such as ``from_json`` or
    ``from_csv`` referred to by several conditions would parse the same text
    several times.  Producing the value from a one-element ``inline`` makes it
    a generator output, which later operators read instead of recomputing.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
