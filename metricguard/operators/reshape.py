"""Snapshots to metric records, and encoding records for the topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricguard.operators.numbering import number_rows

TOPIC_PARTITIONS = 3


def key_partition(key: Column, partitions: int = TOPIC_PARTITIONS) -> Column:
    """Stable partition of a record key: unsigned CRC-32 of its UTF-8 bytes modulo n."""
    return F.pmod(F.crc32(key.cast("binary")), F.lit(partitions)).cast("int")


def snapshot_readings() -> Column:
    """Array of (component_id, value, seq) in emission order for one snapshot row."""
    cores = F.coalesce(F.col("cpu_cores"), F.array().cast("array<double>"))
    n = F.size(cores)
    per_core = F.transform(cores, lambda v, i: F.struct(
        F.concat(F.lit("CPU_"), i.cast("string")).alias("component_id"), v.alias("value"),
        (i + 1).alias("seq")))
    first = F.array(F.struct(F.lit("CPU_TOTAL").alias("component_id"), F.col("cpu_total").alias("value"),
                             F.lit(0).alias("seq")))
    last = F.array(
        F.struct(F.lit("RAM").alias("component_id"), F.col("ram").alias("value"), (n + 1).alias("seq")),
        F.struct(F.lit("DISK").alias("component_id"), F.col("disk").alias("value"), (n + 2).alias("seq")))
    return F.filter(F.concat(first, per_core, last), lambda r: r["value"].isNotNull())


def snapshots_to_metrics(snapshots: DataFrame) -> DataFrame:
    """One metric row per non-null reading of each snapshot, numbered by snapshot."""
    order = [F.col(c).asc_nulls_first() for c in
             ("host", "timestamp", "cpu_total", "ram", "disk", "cpu_cores")]
    numbered = number_rows(snapshots, order, out="snapshot_row")
    return numbered.select("host", "timestamp", "snapshot_row",
                           F.inline(snapshot_readings())).select(
        "host", "timestamp", "snapshot_row", F.col("seq").cast("int").alias("seq"), "component_id",
        "value", F.lit("%").alias("unit"))


def _json_string(c: Column) -> Column:
    """A JSON string literal for text (quoted and escaped)."""
    wrapped = F.to_json(F.struct(c.alias("s")))
    return F.when(c.isNotNull(), F.substring(wrapped, F.lit(6), F.length(wrapped) - 6))


def metric_payload(timestamp: Column, component: Column, value: Column, unit: Column,
                   non_finite: str = "literal") -> Column:
    """JSON text {"timestamp", "component_id", "value", "unit"}.

    ``non_finite='literal'`` writes NaN / Infinity as bare literals (what a
    Python encoder emits); ``'json'`` writes NaN as null and infinities as
    out-of-range numbers, which strict readers decode back to the same values.
    """
    def number(x: Column) -> Column:
        if non_finite == "literal":
            special = (F.when(F.isnan(x), F.lit("NaN")).when(x == float("inf"), F.lit("Infinity"))
                       .when(x == float("-inf"), F.lit("-Infinity")))
        else:
            special = (F.when(F.isnan(x), F.lit("null")).when(x == float("inf"), F.lit("1e400"))
                       .when(x == float("-inf"), F.lit("-1e400")))
        return F.coalesce(special, x.cast("string"), F.lit("null"))
    return F.concat(F.lit('{"timestamp": '), number(timestamp), F.lit(', "component_id": '),
                    F.coalesce(_json_string(component), F.lit("null")),
                    F.lit(', "value": '), number(value), F.lit(', "unit": '),
                    F.coalesce(_json_string(unit), F.lit("null")), F.lit("}"))


def ingest_snapshots(metrics: DataFrame) -> DataFrame:
    """Keyed metric records for the metrics topic, one per reading."""
    return metrics.select(
        "snapshot_row", "seq", "host", F.col("component_id").alias("key"),
        key_partition(F.col("component_id")).alias("partition"),
        metric_payload(F.col("timestamp"), F.col("component_id"), F.col("value"), F.lit("%")).alias("payload"))


def encode_metrics(decoded: DataFrame) -> DataFrame:
    """Decoded readings re-encoded as keyed records with a stable target partition."""
    return decoded.select(
        "topic", "partition", "offset", F.col("component_id").alias("key"),
        key_partition(F.col("component_id")).alias("target_partition"),
        metric_payload(F.col("event_time"), F.col("component_id"), F.col("value"), F.col("unit"),
                       non_finite="json").alias("payload"))


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts as keyed compact JSON {timestamp (epoch ms), component_id, severity, message}.

    ``alerts`` needs an ``alert_time`` column (sample time or window end)."""
    return alerts.select("rule", "partition", "offset", "record_key", "window_start",
                         F.col("record_key").alias("key"), _alert_payload().alias("payload"))


def _alert_payload() -> Column:
    return F.to_json(F.struct(
        F.unix_millis("alert_time").alias("timestamp"), "component_id", "severity", "message"))


def alert_envelopes(alerts: DataFrame, batch_id: int, topic: str = "system_alerts") -> DataFrame:
    """Alerts of one micro-batch as records of a file-based alerts topic.

    Each task fills the topic partition of its number; later batches have larger
    offsets, with gaps between them."""
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return alerts.select(
        F.col("record_key").cast("binary").alias("key"), _alert_payload().cast("binary").alias("value"),
        F.lit(topic).alias("topic"), F.spark_partition_id().alias("partition"),
        (F.lit(batch_id << 33) + row).alias("offset"), F.col("alert_time").alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.lit(None).cast("array<struct<key:string,value:binary>>").alias("headers"))
