"""Dashboard views: latest gauges, recent history, message count and rate.

"Latest" and "last n" follow arrival order: offset, then partition.  Top-n
selections first drop copies of a record (removed inside each task before
the shuffle), then rank with ``row_number``; Spark keeps only the top n of
each task before the shuffle to the group, so a hot host costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricguard.functions.components import CPU_TOTAL, DISK, RAM
from metricguard.functions.text import rate_label

ARRIVAL = ("offset", "partition")


def _arrival() -> Column:
    return F.struct(*ARRIVAL)


def _latest(component: str, where: Column | None = None) -> Column:
    """Value of the last row for ``component`` in arrival order: null value kept,
    0.0 when there is no such row."""
    hit = F.col("component_id") == F.lit(component)
    last = F.max_by(F.when(hit, F.struct(F.col("value").alias("v"))), F.when(hit, _arrival()))
    return F.when(last.isNull(), F.lit(0.0)).otherwise(last["v"])


def latest_values(lenient: DataFrame) -> DataFrame:
    """One row: the latest RAM and DISK values, 0.0 until one arrives."""
    return lenient.agg(_latest(RAM).alias("ram"), _latest(DISK).alias("disk"))


def latest_values_by_host(lenient_with_host: DataFrame) -> DataFrame:
    """Per sending host: latest RAM and DISK values and its last record position."""
    last = F.max(_arrival())
    return (lenient_with_host.groupBy("host")
            .agg(_latest(RAM).alias("ram"), _latest(DISK).alias("disk"), last.alias("_last"))
            .select("host", "ram", "disk", F.col("_last.partition").alias("last_partition"),
                    F.col("_last.offset").alias("last_offset")))


def _last_n(rows: DataFrame, n: int, by: list[str]) -> DataFrame:
    # Copies of a record are removed first (pre-aggregated in each task), so
    # the ranking sees each position once and keeps exactly n per group.
    unique = rows.distinct()
    newest_first = Window.partitionBy(*by).orderBy(F.col("offset").desc(), F.col("partition").desc())
    kept = (unique.withColumn("_rank", F.row_number().over(newest_first))
            .where(F.col("_rank") <= n))
    oldest_first = Window.partitionBy(*by).orderBy("offset", "partition")
    return kept.withColumn("position", F.row_number().over(oldest_first)).drop("_rank")


def recent_samples(lenient: DataFrame, n: int = 60) -> DataFrame:
    """The last n CPU_TOTAL readings, position 1 oldest."""
    rows = lenient.where(F.col("component_id") == F.lit(CPU_TOTAL)).select("partition", "offset", "value")
    return _last_n(rows, n, []).select("position", "partition", "offset", "value")


def cpu_history_by_host(lenient_with_host: DataFrame, n: int = 60) -> DataFrame:
    """The last n CPU_TOTAL readings of each sending host, position 1 oldest."""
    rows = (lenient_with_host.where(F.col("component_id") == F.lit(CPU_TOTAL))
            .select("host", "partition", "offset", "value"))
    return _last_n(rows, n, ["host"]).select("host", "position", "partition", "offset", "value")


def record_positions(envelopes: DataFrame) -> DataFrame:
    """One row per distinct record position with its record time."""
    return (envelopes.groupBy("topic", "partition", "offset")
            .agg(F.min("timestamp").alias("timestamp")))


def message_count(envelopes: DataFrame) -> DataFrame:
    """Every distinct record, valid or not."""
    return record_positions(envelopes).agg(F.count(F.lit(1)).alias("messages"))


def throughput(envelopes: DataFrame, start=None, now=None) -> DataFrame:
    """Messages divided by the seconds between ``start`` and ``now`` (by default
    the first and last record time); 0.0 when no time has passed."""
    agg = record_positions(envelopes).agg(
        F.count(F.lit(1)).alias("messages"),
        (F.lit(start).cast("timestamp") if start is not None else F.min("timestamp")).alias("_start"),
        (F.lit(now).cast("timestamp") if now is not None else F.max("timestamp")).alias("_now"))
    return rate_columns(agg)


def rate_columns(agg: DataFrame) -> DataFrame:
    """messages, elapsed_seconds, throughput, label from messages/_start/_now."""
    elapsed = F.coalesce((F.unix_micros("_now") - F.unix_micros("_start")) / F.lit(1e6), F.lit(0.0))
    rate = F.when(F.col("elapsed_seconds") > 0, F.col("messages") / F.col("elapsed_seconds")) \
        .otherwise(F.lit(0.0))
    return (agg.select("messages", elapsed.alias("elapsed_seconds"))
            .withColumn("throughput", rate)
            .withColumn("label", rate_label(F.col("throughput"))))
