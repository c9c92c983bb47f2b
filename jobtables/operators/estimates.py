"""Typical values of similar rows, in which a row's own subject never counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtables.operators.joins import join_null_safe
from jobtables.operators.tables import stage_snapshot

#: Logarithms are added up as whole millionths, so sums do not depend on the order of rows.
_SCALE = 1_000_000


def typical_values(rows: DataFrame, subject: str, value: str, levels: list[str], strength: float, name: str) -> DataFrame:
    """Add the column ``name``: the typical ``value`` of rows that agree in ``levels``.

    Starts from the geometric mean over all rows and refines it level by level: among
    the rows that agree in the first level, in the first two, and so on.  At each step
    the coarser mean weighs as much as ``strength`` rows, so small groups stay near it.

    Rows of the same ``subject`` are left out of every mean, which makes the errors on
    rows that have a value honest.  The result is NULL only where no other subject has a
    value, it is above 0 (values below 1 count as 1), and NULL levels are values.

    Rows are first reduced to one per subject and combination of levels.  All means come
    from that table, and the rows themselves are joined once.
    """
    log = F.round(F.log(F.greatest(F.col(value).cast("double"), F.lit(1.0))) * _SCALE).cast("long")
    cells = rows.groupBy(subject, *levels).agg(F.coalesce(F.sum(log), F.lit(0)).alias("__sum"), F.count(value).alias("__n"))
    cells = stage_snapshot(cells)
    total = cells.agg(F.coalesce(F.sum("__sum"), F.lit(0)).alias("sum"), F.coalesce(F.sum("__n"), F.lit(0)).alias("n")).first()

    def others(all_rows, own: str, keys: list[str]):
        return all_rows - F.sum(own).over(Window.partitionBy(subject, *keys))

    n = others(F.lit(total["n"]), "__n", [])
    found = cells.withColumn("__mean", F.when(n > 0, others(F.lit(total["sum"]), "__sum", []) / n))
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        groups = cells.groupBy(*keys).agg(F.sum("__sum").alias("__all"), F.sum("__n").alias("__count"))
        mean = (others(F.col("__all"), "__sum", keys) + strength * F.col("__mean")) / (others(F.col("__count"), "__n", keys) + strength)
        found = join_null_safe(found, groups, keys).withColumn("__mean", mean).drop("__all", "__count")
    estimates = found.select(subject, *levels, F.exp(F.col("__mean") / _SCALE).alias(name))
    return join_null_safe(rows, estimates, [subject, *levels], "left")
