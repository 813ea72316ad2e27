"""Jobs behind the live dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricguard.operators import archive as A
from metricguard.operators import views as V
from metricguard.operators.decode import lenient_readings
from metricguard.operators.records import materialize
from metricguard.sources.tables import read_table

MESSAGE_COUNT_SQL = """
SELECT count(*) AS messages
FROM (SELECT DISTINCT topic, "partition", "offset" FROM metric_log) AS r
"""

THROUGHPUT_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset", min("timestamp") AS ts
  FROM metric_log GROUP BY topic, "partition", "offset"
), a AS (
  SELECT count(*) AS messages,
         coalesce((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6, 0.0) AS elapsed_seconds
  FROM r
)
SELECT messages, elapsed_seconds,
       CASE WHEN elapsed_seconds > 0 THEN messages / elapsed_seconds ELSE 0.0 END AS throughput,
       printf('%.1f msg/s', CASE WHEN elapsed_seconds > 0 THEN messages / elapsed_seconds ELSE 0.0 END) AS label
FROM a
"""


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "metric_log")


def latest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest RAM and DISK values (0.0 until one arrives)."""
    return V.latest_values(lenient_readings(_log(spark, tables_dir)))


def latest_values_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest RAM and DISK values of each sending host."""
    return V.latest_values_by_host(lenient_readings(_log(spark, tables_dir), with_host=True))


def recent_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last 60 CPU_TOTAL readings, oldest first."""
    return V.recent_samples(lenient_readings(_log(spark, tables_dir)))


def cpu_history_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last 60 CPU_TOTAL readings of each sending host."""
    return V.cpu_history_by_host(lenient_readings(_log(spark, tables_dir), with_host=True))


def message_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records on the metrics topic, valid or not."""
    return V.message_count(_log(spark, tables_dir))


def throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean message rate over the session (first to last record time)."""
    return V.throughput(_log(spark, tables_dir))


def dashboard_state(envelopes: DataFrame, archive_lines: DataFrame) -> DataFrame:
    """One row with everything the dashboard shows."""
    spark = envelopes.sparkSession
    # Both the chart and the gauges read the decoded rows: decode them once.
    lenient = materialize(lenient_readings(envelopes).select("partition", "offset", "component_id", "value"))
    history = V.recent_samples(lenient).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("position", "value"))), lambda s: s["value"]))
    gauges = V.latest_values(lenient).select(F.struct("ram", "disk"))
    rate = V.throughput(envelopes).select(F.struct("messages", "throughput"))
    alerts = A.recent_alerts(A.clean_alert_lines(archive_lines)).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "line"))), lambda s: s["line"]))
    g, r = gauges.scalar(), rate.scalar()
    return spark.range(1).select(
        history.scalar().cast("array<double>").alias("cpu_history"),
        g["ram"].alias("ram"), g["disk"].alias("disk"),
        r["messages"].alias("total_messages"), r["throughput"].alias("throughput"),
        alerts.scalar().alias("recent_alerts"))


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's full state in one row."""
    return dashboard_state(_log(spark, tables_dir), read_table(spark, tables_dir, "archive_lines"))
