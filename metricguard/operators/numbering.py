"""Global row numbers without moving all rows into one task.

Rows are range-partitioned and sorted on the ordering columns; each row's
number is the count of rows in earlier partitions (a table with one row per
partition) plus its index inside its own partition.  The ordering should
include every column, so rows that tie are identical and their relative
order cannot change a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricguard.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order: list, out: str = "row_number") -> DataFrame:
    """Add ``out`` = 1-based position of each row in ``order``.

    A per-row id ends the ordering, so many identical rows can still be split
    over several range partitions."""
    order = list(order) + [F.col("_tie")]
    ranged = (df.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(*order).sortWithinPartitions(*order))
    if ensure_checkpoint_dir(df.sparkSession):
        # Fix partition contents so both uses below see the same rows, and cut
        # the lineage so a lost executor does not redo the sort.
        ranged = ranged.checkpoint(eager=True)
    indexed = ranged.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_mono"))
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    starts = sizes.select("_part", F.coalesce(
        F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_start"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (indexed.join(F.broadcast(starts), on="_part")
            .withColumn(out, F.col("_start") + local + F.lit(1))
            .drop("_part", "_mono", "_start", "_tie"))
