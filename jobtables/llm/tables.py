"""Intermediate tables of the corpus jobs, and the bounded filter that prunes scans."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtables.session import fresh_dir

FILTER_BITS = 1 << 25
#: Bits in one of Spark's bitmaps.
_PART_BITS = 1 << 15


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs no more than its running tasks.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or one like it, for a further column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_key() -> Column:
    """64-bit hash of a document's text; a null text counts as empty."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def key_filter(df: DataFrame, column: str) -> np.ndarray:
    """A bit array of fixed size that holds every value of a 64-bit key column.

    A scan that meets a key without its bit can drop the row before any shuffle.
    Keys that share a bit pass as well, so an exact join must follow.  The array
    always has ``FILTER_BITS`` bits, however many keys there are: with very many
    keys it prunes less, and results stay the same.  It reaches the driver as about a
    thousand bitmaps, never as a row for every few keys.
    """
    slot = F.pmod(F.col(column), F.lit(FILTER_BITS)) + 1  # Spark numbers bits from 1
    rows = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.bitmap_bucket_number(slot).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()
    )
    bits = np.zeros((FILTER_BITS // _PART_BITS, _PART_BITS // 64), np.uint64)
    for row in rows:
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint64)
    return bits.reshape(-1)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be among those that the filter was built from."""
    slot = keys.view(np.uint64) & np.uint64(FILTER_BITS - 1)
    return (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def shared_value(spark: SparkSession, value):
    """Send a value of bounded size to every executor once."""
    return spark.sparkContext.broadcast(value)
