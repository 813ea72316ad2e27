"""Epoch-aligned tumbling windows and their statistics.

A window of S seconds is [start, start + S) with start = floor(t / S) * S,
counted in microseconds from the Unix epoch (so times before 1970 floor the
same way).  Statistics follow IEEE rules for NaN: one NaN reading makes the
window's sum, min, max and average NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


WINDOW_SECONDS = 40
HOUR_SECONDS = 3600


def window_start(ts: Column, seconds: int) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def window_end(start: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(seconds * 1_000_000))


def assign_windows(decoded: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Each reading with a record key, placed in its window by record time."""
    start = window_start(F.col("record_time"), seconds)
    return (decoded.where(F.col("record_key").isNotNull())
            .select("topic", "partition", "offset", "record_key", "record_time",
                    start.alias("window_start"))
            .withColumn("window_end", window_end(F.col("window_start"), seconds)))


def stats_aggregates(value: str = "value", with_min_max: bool = True) -> list[Column]:
    """count, sum, [min, max,] average with NaN propagation.

    Spark orders NaN above every number, so ``max`` already returns NaN; ``min``
    is forced to NaN when any reading is NaN.
    """
    v = F.col(value)
    out = [F.count(F.lit(1)).alias("count"), F.sum(v).alias("sum")]
    if with_min_max:
        any_nan = F.max(F.isnan(v).cast("int")) == 1
        out += [F.when(any_nan, F.lit(float("nan"))).otherwise(F.min(v)).alias("min"),
                F.max(v).alias("max")]
    return out


def _finish(df: DataFrame, seconds: int, keys: list[str], with_min_max: bool) -> DataFrame:
    cols = keys + ["window_start", window_end(F.col("window_start"), seconds).alias("window_end"),
                   "count", "sum"]
    if with_min_max:
        cols += ["min", "max"]
    return df.select(*cols, (F.col("sum") / F.col("count")).alias("average"))


def window_stats(readings: DataFrame, seconds: int = WINDOW_SECONDS, by: tuple[str, ...] = (),
                 with_min_max: bool = True) -> DataFrame:
    """Statistics per (by..., record_key, window), all windows, late readings included.

    ``readings`` has one row per record.  Windows are aggregated partially in
    every task before the shuffle on the window key, so a hot key or hour costs
    no single task more than its share.
    """
    keys = list(by) + ["record_key"]
    rows = (readings.where(F.col("record_key").isNotNull())
            .select(*keys, "value",
                    window_start(F.col("record_time"), seconds).alias("window_start")))
    agg = rows.groupBy(*keys, "window_start").agg(*stats_aggregates(with_min_max=with_min_max))
    return _finish(agg, seconds, keys, with_min_max)


def hourly_mean(readings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """count, sum and average per record key and hour, for every key."""
    return window_stats(readings, HOUR_SECONDS, by=by, with_min_max=False)
