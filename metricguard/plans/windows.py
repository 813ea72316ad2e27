"""Window statistics and per-partition replay jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricguard.operators import replay as R
from metricguard.operators import windows as W
from metricguard.operators.decode import decode_metrics, valid_readings
from metricguard.sources.tables import read_table


def _readings(spark: SparkSession, tables_dir: str, with_host: bool = False) -> DataFrame:
    return valid_readings(read_table(spark, tables_dir, "metric_log"), with_host=with_host)


def assign_windows(spark: SparkSession, tables_dir: str, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    """Each decoded reading in its epoch-aligned window."""
    return W.assign_windows(decode_metrics(read_table(spark, tables_dir, "metric_log")), seconds)


def window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40-second statistics per record key, all windows."""
    return W.window_stats(_readings(spark, tables_dir), W.WINDOW_SECONDS)


def hourly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly count, sum and average per record key."""
    return W.hourly_mean(_readings(spark, tables_dir))


def window_stats_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40-second statistics per sending host and record key."""
    return W.window_stats(_readings(spark, tables_dir, with_host=True), W.WINDOW_SECONDS, by=("host",))


def replayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.replay(_readings(spark, tables_dir))


def drop_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late readings for the 40 s / 15 s and 1 h / 1 s branches."""
    return R.drop_late(replayed(spark, tables_dir))


def closed_windows(spark: SparkSession, tables_dir: str, seconds: int = 40) -> DataFrame:
    """Window statistics as emitted by the alerting job (late rows dropped, closed windows only)."""
    return R.closed_windows(replayed(spark, tables_dir), seconds)


def late_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and late readings per window size, partition and hour."""
    return R.late_records_report(replayed(spark, tables_dir))
