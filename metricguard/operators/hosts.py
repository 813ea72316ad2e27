"""Views of a fleet by sending host: silence, trends and alert episodes.

A single host name can send a large part of all records, so no step gathers a
host's rows in one task: rows are reduced per task first, and what needs an order
within a host goes through the bucketed running maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricguard.operators.replay import prefix_max
from metricguard.operators.rules import MEMORY_PRESSURE, WINDOW_RULES_40S, evaluate_rules
from metricguard.operators.windows import HOUR_SECONDS, window_end, window_start, window_stats

#: Enough for milliseconds since 1970, the finest division of time used here.
_ORDER_BITS = 42


def reporting_gaps(records: DataFrame, min_gap: float = 40.0, as_of: Column | None = None) -> DataFrame:
    """Periods longer than ``min_gap`` seconds in which a host sent nothing.

    ``records`` has ``host`` and ``record_time``; rows without a host are left out, and
    repeated rows change nothing.  A host silent since its last record has a row
    without ``next_seen``, up to ``as_of`` (the latest record time of all).

    Times are cut into cells of ``min_gap``: two times in one cell are too close for a
    gap, so each cell only needs its first and last time."""
    size = F.lit(round(min_gap * 1_000_000))
    micros = F.unix_micros("record_time")
    end = as_of if as_of is not None else records.agg(F.max("record_time")).scalar()
    cell = ((micros - F.pmod(micros, size)) / size).cast("long")
    cells = (records.where("host is not null").groupBy("host", cell.alias("cell"))
             .agg(F.min(micros).alias("first"), F.max(micros).alias("last")))
    seen = prefix_max(cells, ["host"], "cell", "last", "before", inclusive=False, bits=_ORDER_BITS)
    between = seen.where(F.col("first") - F.col("before") > size).select(
        "host", F.col("before").alias("last_seen"), F.col("first").alias("next_seen"), F.col("first").alias("until"))
    silent = (cells.groupBy("host").agg(F.max("last").alias("last_seen")).withColumn("until", F.unix_micros(end))
              .where(F.col("until") - F.col("last_seen") > size)
              .select("host", "last_seen", F.lit(None).cast("long").alias("next_seen"), "until"))
    return between.unionByName(silent).select(
        "host", F.timestamp_micros("last_seen").alias("last_seen"), F.timestamp_micros("next_seen").alias("next_seen"),
        ((F.col("until") - F.col("last_seen")) / F.lit(1e6)).alias("gap_seconds"))


def resource_trends(readings: DataFrame, components: tuple[str, ...] = ("RAM", "DISK")) -> DataFrame:
    """Least-squares slope of each host's resource use per hour, and its forecast.

    ``forecast`` is the line's value one hour after the window's end.  Both are null
    when a window's readings share one time.  Times are counted from the start of their
    hour, which keeps the sums small whatever the date."""
    start = window_start(F.col("record_time"), HOUR_SECONDS)
    rows = readings.where(F.col("record_key").isin(*components) & ~F.isnan("value")).select(
        "host", "record_key", "record_time", "value", start.alias("window_start"))
    hours = (F.unix_micros("record_time") - F.unix_micros("window_start")) / F.lit(HOUR_SECONDS * 1e6)
    sums = rows.withColumn("x", hours).groupBy("host", "record_key", "window_start").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("average"),
        F.regr_slope("value", "x").alias("slope"), F.avg("x").alias("middle"),
        (F.min("record_time") < F.max("record_time")).alias("sloped"))
    slope = F.when(F.col("sloped"), F.col("slope"))
    forecast = F.col("average") + slope * (F.lit(2.0) - F.col("middle"))
    # Adding zero turns a negative zero into a plain one.
    return sums.select("host", "record_key", "window_start", window_end(F.col("window_start"), HOUR_SECONDS).alias("window_end"),
                       "readings", "average", (F.round(slope, 4) + F.lit(0.0)).alias("slope_per_hour"),
                       (F.round(forecast, 4) + F.lit(0.0)).alias("forecast"))


def alerting_windows(readings: DataFrame) -> DataFrame:
    """Windows of single hosts on which at least one window rule fires, with the
    distinct ``rules`` that fired and the window's largest reading, ``peak``."""
    fired = None
    for seconds, rules in ((40, WINDOW_RULES_40S), (HOUR_SECONDS, (MEMORY_PRESSURE,))):
        found = evaluate_rules(window_stats(readings, seconds, by=("host",)), rules, extra=("host", "max"), with_order=False)
        fired = found if fired is None else fired.unionByName(found)
    return fired.groupBy("host", "record_key", "severity", "window_start", "window_end").agg(
        F.collect_set("rule").alias("rules"), F.max("max").alias("peak"))


def alert_episodes(windows: DataFrame) -> DataFrame:
    """Alerting windows merged into episodes: each window starts when the one before ends.

    A window begins an episode if no alerting window of its component ends at its
    start; every other one belongs to the latest such beginning before it."""
    keys = ["series", "record_key"]
    # A null host is a host of its own, which joins would drop.
    windows = windows.withColumn("series", F.concat_ws("=", F.lit("host"), "host"))
    own = windows.select(*keys, "window_start", F.struct("host", "severity", "window_end", "rules", "peak").alias("w"))
    ends = windows.select(*keys, F.col("window_end").alias("window_start"), F.lit(None).cast(own.schema["w"].dataType).alias("w"))
    linked = own.unionByName(ends).groupBy(*keys, "window_start").agg(
        F.max("w").alias("w"), (F.count_if(F.col("w").isNull()) > 0).alias("continues")).where("w is not null")
    start = F.unix_micros("window_start")
    number = (start / (F.unix_micros("w.window_end") - start)).cast("long")
    placed = prefix_max(linked.select(*keys, "w.*", "window_start", number.alias("number"),
                                      F.when(~F.col("continues"), number).alias("begin")),
                        keys, "number", "begin", "episode", bits=_ORDER_BITS)
    return placed.groupBy("host", "record_key", "episode").agg(
        F.min("severity").alias("severity"), F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"), F.count(F.lit(1)).alias("windows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("rules")))).alias("rules"),
        F.max("peak").alias("peak")).drop("episode").select(
            "host", "record_key", "severity", "episode_start", "episode_end", "windows", "rules", "peak")
