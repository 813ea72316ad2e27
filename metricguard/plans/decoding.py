"""Jobs that read and decode the metrics topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricguard.operators import decode as D
from metricguard.operators import quality as Q
from metricguard.operators.records import read_records
from metricguard.sources.tables import read_table


def metric_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_log")


def read_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics topic as text columns, one row per distinct record."""
    return read_records(metric_log(spark, tables_dir))


def decode_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly decoded readings; undecodable payloads dropped."""
    return D.decode_metrics(metric_log(spark, tables_dir))


def rejected_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records strict decoding rejects, with payload and reason."""
    return D.rejected_metrics(metric_log(spark, tables_dir))


def quarantine_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record once, valid (typed) or rejected (reason)."""
    return D.quarantine_metrics(metric_log(spark, tables_dir))


def decode_metrics_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings as the live dashboard decodes them."""
    return D.decode_metrics_lenient(metric_log(spark, tables_dir))


def classify_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of each decoded reading's record key and payload component."""
    return D.classify_components(D.decode_metrics(metric_log(spark, tables_dir)))


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded readings whose record key differs from their payload component."""
    return D.key_payload_mismatch(D.decode_metrics(metric_log(spark, tables_dir)))


def decode_quality_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings and rejects by reason, per hour, with shares."""
    return Q.decode_quality_hourly(D.quarantine_metrics(metric_log(spark, tables_dir)))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical records delivered at several offsets (producer retries)."""
    return Q.duplicate_deliveries(metric_log(spark, tables_dir))


def decode_quality_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoding outcomes per sending host and agent version."""
    return Q.decode_quality_by_host(D.quarantine_metrics(metric_log(spark, tables_dir), with_sender=True))


def write_quarantine(spark: SparkSession, tables_dir: str, readings_path: str, quarantine_path: str) -> None:
    """Write decoded readings to one table and rejected records, with payload
    and reason, to a quarantine table (both appended)."""
    log = metric_log(spark, tables_dir)
    D.decode_metrics(log).write.mode("append").parquet(readings_path)
    D.rejected_metrics(log).write.mode("append").parquet(quarantine_path)
