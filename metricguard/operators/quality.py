"""Data-quality reports over the metrics topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricguard.functions.text import utf8_text


def duplicate_deliveries(envelopes: DataFrame) -> DataFrame:
    """Groups of identical (partition, key, value) records at two or more offsets.

    Copies at one offset are the same record, so distinct offsets are counted."""
    offsets = (envelopes.where(F.col("value").isNotNull())
               .select("partition", "key", "value", "offset").distinct())
    groups = (offsets.groupBy("partition", "key", "value")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")))
    return groups.where(F.col("copies") >= 2).select(
        "partition", utf8_text(F.col("key")).alias("record_key"),
        utf8_text(F.col("value")).alias("payload"), "copies", "first_offset", "last_offset")


def decode_quality_hourly(quarantine: DataFrame) -> DataFrame:
    """Records per hour and outcome ('valid' or the reject reason), with each
    outcome's share of the hour."""
    outcome = F.when(F.col("status") == "valid", F.lit("valid")).otherwise(F.col("reason"))
    counts = (quarantine.groupBy(F.date_trunc("hour", "record_time").alias("hour_start"),
                                 outcome.alias("outcome"))
              .agg(F.count(F.lit(1)).alias("records")))
    hour_total = F.sum("records").over(Window.partitionBy("hour_start"))
    return counts.withColumn("share", F.col("records") / hour_total)


def decode_quality_by_host(quarantine_with_sender: DataFrame) -> DataFrame:
    """Records per sending host, agent version and outcome, with the outcome's
    share of the host's records; finds agents that send malformed readings."""
    outcome = F.when(F.col("status") == "valid", F.lit("valid")).otherwise(F.col("reason"))
    counts = (quarantine_with_sender.groupBy("host", "agent", outcome.alias("outcome"))
              .agg(F.count(F.lit(1)).alias("records")))
    host_total = F.sum("records").over(Window.partitionBy("host"))
    return counts.withColumn("share", F.col("records") / host_total)
