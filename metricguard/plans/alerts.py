"""Alerting jobs: the five rules, their union, the rule table and the full job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricguard.operators import replay as R
from metricguard.operators import rules as RU
from metricguard.operators import windows as W
from metricguard.operators.archive import decode_alerts
from metricguard.operators.cutover import compare_alerts
from metricguard.operators.decode import decode_metrics, valid_readings
from metricguard.operators.host_reports import host_alerts
from metricguard.operators.notifications import alert_notifications as notify
from metricguard.operators.records import materialize
from metricguard.operators.reshape import encode_alerts
from metricguard.schemas import ALERT_COLUMNS
from metricguard.sources.tables import read_table


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "metric_log")


def alert_instant_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRITICAL for each DISK or RAM reading above 95."""
    return RU.instant_alerts(decode_metrics(_log(spark, tables_dir)))


def _stats40(spark, tables_dir):
    return W.window_stats(valid_readings(_log(spark, tables_dir)), 40)


def alert_cpu_overload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRITICAL for each 40 s CPU_TOTAL window averaging above 85."""
    return RU.window_alerts(_stats40(spark, tables_dir), RU.CPU_OVERLOAD)


def alert_core_saturation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WARNING for each 40 s core window averaging above 90."""
    return RU.window_alerts(_stats40(spark, tables_dir), RU.CORE_SATURATION)


def alert_core_flapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WARNING for each 40 s core window whose range exceeds 80."""
    return RU.window_alerts(_stats40(spark, tables_dir), RU.CORE_FLAPPING)


def alert_memory_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WARNING for each hour whose RAM average exceeds 80."""
    hourly = W.hourly_mean(valid_readings(_log(spark, tables_dir)))
    return RU.window_alerts(hourly, RU.MEMORY_PRESSURE)


def evaluate_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three 40 s rules in one pass over the windows."""
    return RU.evaluate_rules(_stats40(spark, tables_dir))


def all_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union of the five rules' alerts over all windows, duplicates kept."""
    readings = R.distinct_readings(valid_readings(_log(spark, tables_dir)))
    instant = RU.instant_alerts(readings)
    windowed = RU.evaluate_rules(W.window_stats(readings, 40), with_order=False)
    hourly = RU.window_alerts(W.hourly_mean(readings), RU.MEMORY_PRESSURE)
    return RU.union_all([instant, windowed, hourly])


def evaluate_rule_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of the enabled rules in the rule table, instead of fixed rules."""
    readings = R.distinct_readings(valid_readings(_log(spark, tables_dir)))
    return RU.evaluate_rule_table(readings, read_table(spark, tables_dir, "alert_rules"))


def rule_threshold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and hosts of every rule at each whole threshold, to choose thresholds by."""
    return RU.threshold_curve(_readings_by_host(spark, tables_dir), read_table(spark, tables_dir, "alert_rules"))


def _readings_by_host(spark, tables_dir):
    return R.distinct_readings(valid_readings(_log(spark, tables_dir), with_host=True))


def alert_notifications(spark: SparkSession, tables_dir: str, quiet_period: float = 300.0) -> DataFrame:
    """One notification when a problem starts, then none for a quiet period."""
    alerts = host_alerts(_readings_by_host(spark, tables_dir))
    return notify(alerts.withColumn("alert_time", F.coalesce("record_time", "window_end")), quiet_period)


def alerts_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert counts per sending host and rule, windows grouped by host."""
    alerts = host_alerts(_readings_by_host(spark, tables_dir))
    return (alerts.groupBy("host", "rule")
            .agg(F.first("severity").alias("severity"), F.count(F.lit(1)).alias("alerts"),
                 F.min(F.coalesce("window_start", "record_time")).alias("first_window_or_record_time")))


def job_alerts(envelopes: DataFrame) -> DataFrame:
    """The alerting job over a topic dump: instant alerts for every valid record,
    window rules on closed windows only (40 s with 15 s grace, 1 h with 1 s),
    with an ``alert_time`` column (sample time or window end)."""
    readings = R.distinct_readings(valid_readings(envelopes))
    instant = RU.instant_alerts(readings, extra=("record_time",)) \
        .withColumnRenamed("record_time", "alert_time")
    replayed = R.replay(readings, distinct=True)
    closed40 = R.closed_windows(replayed, 40, 15)
    closed_hour = R.closed_windows(replayed, 3600, 1, with_min_max=False)
    windowed = RU.evaluate_rules(closed40, with_order=False)
    hourly = RU.window_alerts(closed_hour, RU.MEMORY_PRESSURE)
    windows = RU.union_all([windowed, hourly]).withColumn("alert_time", F.col("window_end"))
    return RU.union_all([instant, windows])


def alerting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts as the running alerting job emits them (closed windows only)."""
    return job_alerts(_log(spark, tables_dir)).select(*ALERT_COLUMNS)


def write_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job's alerts as keyed compact JSON records for the alerts topic."""
    return encode_alerts(job_alerts(_log(spark, tables_dir)))


def cutover_check(spark: SparkSession, tables_dir: str, max_distance: float = 60.0) -> DataFrame:
    """This job's alerts against those already on the alerts topic, per component and severity."""
    found = decode_alerts(read_table(spark, tables_dir, "alert_log"))
    return compare_alerts(materialize(job_alerts(_log(spark, tables_dir)).select("component_id", "severity", "alert_time")),
                          found, max_distance)
