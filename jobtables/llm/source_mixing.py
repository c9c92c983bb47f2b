"""Mixing sources to target weights by repeating documents at random.

Each source has a mean number of repetitions that brings it to its target share.
A document's own number is drawn from the Poisson distribution with that mean by
inverting it at a uniform value hashed from the document, so a second run, or a
task that runs again, draws the same number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtables.functions.once import with_column_once
from jobtables.llm.tables import stored, unused_name
from jobtables.session import read_table

#: Without given weights, a source's share is its document count to this power.
SMOOTHING = 0.7
#: Means above this are drawn as a sum of several draws.
LARGEST_MEAN = 8.0


def uniform(*columns: Column | str) -> Column:
    """A value in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def poisson_steps(mean: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... of a Poisson distribution with a mean up to ``LARGEST_MEAN``."""
    start = F.exp(-mean)
    state = F.struct(start.alias("p"), start.alias("total"), F.array(start).alias("steps"))

    def step(s: Column, k: Column) -> Column:
        p = s["p"] * mean / k
        return F.struct(p.alias("p"), (s["total"] + p).alias("total"), F.array_append(s["steps"], s["total"] + p).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(60)), state, step, lambda s: s["steps"])


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, size: int | None = None) -> DataFrame:
    """(source, rate, parts, steps): mean repetitions of each source's documents.

    ``weights`` has ``source`` and ``weight`` (any positive scale); sources that it
    lacks get none.  ``size`` is the expected number of documents of the mixture,
    by default that of the input.
    """
    counts = stored(docs.groupBy("source").agg(F.count("*").alias("n")), "source-counts")
    if weights is None:
        weighted = counts.withColumn("weight", F.pow("n", F.lit(SMOOTHING)))
    else:
        given = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").alias("weight"))
        weighted = counts.join(given, F.col("source").eqNullSafe(F.col("named")), "left").select("source", "n", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    totals = weighted.agg(F.sum("n").alias("all_n"), F.sum("weight").alias("all_weight"))
    n, weight = totals.first()
    rate = F.col("weight") / F.lit(float(weight or 1)) * F.lit(float(size if size is not None else n or 0)) / F.col("n")
    rated = weighted.select("source", rate.alias("rate")).withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int"))
    return stored(rated.withColumn("steps", poisson_steps(F.col("rate") / F.col("parts"))), "repetition-rates")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, size: int | None = None, seed: int = 0) -> DataFrame:
    """The documents repeated to the target shares, in random order over the whole result.

    Returns all columns, ``copy`` (from 1) and ``position``, a random key: the result
    is dealt out by it and sorted by it inside each partition.  Columns of these
    names are replaced.  Documents without a source form a source of their own.
    Rows that repeat id and text draw the same number.  Null texts are repeated
    like others.
    """
    docs = docs.drop("copy", "position")
    rated = unused_name(docs, "rated")
    rates = repetition_rates(docs, weights, size).select(F.struct("*").alias(rated))
    joined = docs.join(rates, F.col("source").eqNullSafe(F.col(f"{rated}.source")))
    # drawn once per document and part, and then compared with every step
    values = F.transform(F.sequence(F.lit(1), F.col(f"{rated}.parts")), lambda part: uniform("doc_id", "text", F.lit(seed), part))
    drawn = unused_name(joined, "drawn")
    drawn_rows = with_column_once(joined, drawn, values)
    draws = F.transform(drawn, lambda value: F.size(F.filter(f"{rated}.steps", lambda step: step <= value)))
    times = F.aggregate(draws, F.lit(0), lambda total, n: total + n)
    copies = drawn_rows.withColumn("copy", F.explode(F.when(times > 0, F.sequence(F.lit(1), times)))).select(*docs.columns, "copy")
    placed = copies.withColumn("position", F.xxhash64("doc_id", "text", "copy", F.lit(seed + 1)))
    return placed.repartition("position").sortWithinPartitions("position")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents mixed to smoothed source shares."""
    return mix_sources(read_table(spark, data_dir, "documents"))
