"""Join helpers used across the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key.

    Group keys such as a missing region are values of their own, so the plain
    ``join(on=keys)`` (which never matches NULL) would lose them.  Spark plans
    ``<=>`` keys as an ordinary hash or sort-merge join.
    """
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    r = right
    renamed = {}
    for k in keys:
        tmp = f"__r_{k}"
        r = r.withColumnRenamed(k, tmp)
        renamed[k] = tmp
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[renamed[k]]) for k in keys])
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    if how in ("right", "right_outer", "rightouter"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(left[k], F.col(renamed[k])))
    elif how in ("full", "outer", "full_outer", "fullouter"):
        for k in keys:
            out = out.withColumn(k, F.when(left[k].isNull(), F.col(renamed[k])).otherwise(left[k]))
    return out.drop(*renamed.values())
