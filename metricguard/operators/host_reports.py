"""Reports on each sending host: its alerts, its day, and windows unlike its usual ones.

A null host is a host of its own everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricguard.functions.components import CPU_TOTAL, DISK, RAM
from metricguard.operators import rules as RU
from metricguard.operators.quantiles import quantiles
from metricguard.operators.windows import hourly_mean, window_stats

#: Differences below this are rounding, not use of a resource.
ROUNDING = 0.000001


def host_alerts(readings: DataFrame) -> DataFrame:
    """Alerts of the five rules with windows grouped by ``host``; instant alerts have a
    ``record_time``, window alerts their window."""
    no_time = F.lit(None).cast("timestamp")
    instant = RU.instant_alerts(readings, extra=("host", "record_time"))
    windowed = RU.evaluate_rules(window_stats(readings, 40, by=("host",)), extra=("host",), with_order=False)
    hourly = RU.window_alerts(hourly_mean(readings, by=("host",)), RU.MEMORY_PRESSURE, extra=("host",))
    return RU.union_all([instant, windowed.withColumn("record_time", no_time), hourly.withColumn("record_time", no_time)])


def daily_host_report(readings: DataFrame) -> DataFrame:
    """One row per host and UTC day with readings other than NaN.

    ``minutes`` counts the minutes with a reading, ``disk_last`` is the day's last disk
    reading, and ``critical`` and ``warnings`` count the day's alerts.  ``readings`` is read
    several times, so it should be materialized."""
    rows = readings.where(~F.isnan("value")).withColumn("day", F.to_date("record_time"))
    latest = F.max(F.when(F.col("record_key") == DISK, F.struct("record_time", "offset", "partition", "value")))
    days = rows.groupBy("host", "day").agg(
        F.count_distinct(F.date_trunc("minute", "record_time")).alias("minutes"), latest["value"].alias("disk_last"))
    levels = quantiles(rows.where(F.col("record_key").isin(CPU_TOTAL, RAM)), ["host", "day", "record_key"], "value",
                       {"median": 0.5, "p95": 0.95})
    loads = levels.groupBy("host", "day").agg(
        F.max(F.when(F.col("record_key") == CPU_TOTAL, F.col("median"))).alias("cpu_median"),
        F.max(F.when(F.col("record_key") == CPU_TOTAL, F.col("p95"))).alias("cpu_p95"),
        F.max(F.when(F.col("record_key") == RAM, F.col("p95"))).alias("ram_p95"))
    alerts = host_alerts(readings).groupBy("host", F.to_date(F.coalesce("record_time", "window_start")).alias("day")).agg(
        F.count_if(F.col("severity") == "CRITICAL").alias("critical"), F.count_if(F.col("severity") == "WARNING").alias("warnings"))
    # Each part has at most one row per host and day; grouping puts them together, null hosts included.
    parts = days.unionByName(loads, allowMissingColumns=True).unionByName(alerts, allowMissingColumns=True)
    measures = ["minutes", "cpu_median", "cpu_p95", "ram_p95", "disk_last"]
    counts = ["critical", "warnings"]
    return (parts.groupBy("host", "day").agg(
        *[F.max(name).alias(name) for name in measures], *[F.coalesce(F.max(name), F.lit(0)).alias(name) for name in counts])
        .where("minutes is not null"))


def baseline_anomalies(windows: DataFrame, factor: float = 5.0, min_difference: float = 10.0) -> DataFrame:
    """Windows whose average is far from what is usual for their host and component.

    ``usual`` is the median of the component's window averages and ``spread`` the median of
    their distances from it.  A window is unusual if it is more than ``min_difference`` and
    more than ``factor`` times ``spread`` away.  ``windows`` is read several times."""
    keys = ["host", "record_key"]
    rows = windows.where(~F.isnan("average")).select(*keys, "window_start", "average")

    def with_median(table: DataFrame, value: str, name: str) -> DataFrame:
        medians = quantiles(table, keys, value, {name: 0.5}).withColumnsRenamed({"host": "_host", "record_key": "_key"})
        return table.join(medians, F.col("host").eqNullSafe(F.col("_host")) & (F.col("record_key") == F.col("_key"))) \
            .drop("_host", "_key")

    # Equal values are at distance 0 even if both are infinite.
    away = F.when(F.col("average") == F.col("usual"), 0.0).otherwise(F.abs(F.col("average") - F.col("usual")))
    judged = with_median(with_median(rows, "average", "usual").withColumn("away", away), "away", "spread")
    limit = F.greatest(F.lit(float(min_difference)), F.col("spread") * F.lit(float(factor)))
    return judged.where(F.col("away") > limit + F.lit(ROUNDING)).select(*keys, "window_start", "average", "usual", "spread")
