"""Exact quantiles of groups that may be too large for one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quantiles(rows: DataFrame, keys: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """One row per group of ``keys`` (null keys count as values) with a column for each of ``shares``.

    A quantile is the smallest value that at least that share of the group's values do not
    exceed.  ``value`` holds neither null nor NaN.  Equal values are counted first; ranks
    then come from the counts of whole-number cells and from an order within each cell,
    so no task sorts a whole group."""
    counts = (rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count"))
              .withColumn("_cell", F.floor(value)))
    cells = counts.groupBy(*keys, "_cell").agg(F.sum("_count").alias("_in_cell"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(
        *[F.col(key).alias(f"_of_{key}") for key in keys], F.col("_cell").alias("_of_cell"),
        F.coalesce(F.sum("_in_cell").over(earlier), F.lit(0)).alias("_before"), F.sum("_in_cell").over(group).alias("_total"))
    same = reduce(lambda a, b: a & b, [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in keys])
    within = Window.partitionBy(*keys, "_cell").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (counts.join(cells, same & (F.col("_cell") == F.col("_of_cell")))
              .withColumn("_rank", F.col("_before") + F.sum("_count").over(within)))
    return ranked.groupBy(*keys).agg(*[
        F.min(F.when(F.col("_rank") >= F.col("_total") * F.lit(share), F.col(value))).alias(name)
        for name, share in shares.items()])
