"""Jobs that look at each sending host by itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricguard.operators import host_reports as HR
from metricguard.operators import hosts as H
from metricguard.operators import replay as R
from metricguard.operators.decode import valid_readings
from metricguard.operators.records import materialize, with_record_text
from metricguard.operators.windows import window_stats
from metricguard.sources.tables import read_table


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_readings(read_table(spark, tables_dir, "metric_log"), with_host=True)


def reporting_gaps(spark: SparkSession, tables_dir: str, min_gap: float = 40.0) -> DataFrame:
    """Periods in which a host sent no records, valid or not."""
    records = with_record_text(read_table(spark, tables_dir, "metric_log")).select("host", "record_time")
    return H.reporting_gaps(records, min_gap)


def resource_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rise of RAM and disk use per host, with a forecast."""
    return H.resource_trends(_readings(spark, tables_dir))


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive alerting windows of each host and component as episodes."""
    return H.alert_episodes(H.alerting_windows(materialize(_readings(spark, tables_dir))))


def late_drop_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-dropped readings by the host whose clock made them late."""
    return R.late_drop_causes(_readings(spark, tables_dir))


def daily_host_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, memory, disk and alerts of each host and day, to plan capacity by."""
    return HR.daily_host_report(materialize(_readings(spark, tables_dir)))


def baseline_anomalies(spark: SparkSession, tables_dir: str, factor: float = 5.0, min_difference: float = 10.0) -> DataFrame:
    """Windows in which a host's use of a component was far from its own usual level."""
    windows = window_stats(_readings(spark, tables_dir), by=("host",), with_min_max=False)
    return HR.baseline_anomalies(materialize(windows), factor, min_difference)
