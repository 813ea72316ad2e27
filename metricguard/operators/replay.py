"""Per-partition replay: stream time, late readings and closed windows.

An alerting consumer reads each topic partition in offset order.  Its stream
time at a record is the largest record time seen so far in that partition; a
reading is late (dropped) when its window ended at least ``grace`` seconds
before the stream time, and a window is emitted once the stream time passes
its end plus grace.

The running maximum is computed without one task per partition: offsets are
cut into buckets of 2**21 offsets, each bucket takes its local running
maximum, and the maxima of earlier buckets come from the same computation one
level up (buckets of buckets).  Every window group therefore holds at most
2**21 rows, however large a partition grows, and the levels above the first
are small tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricguard.operators.records import materialize
from metricguard.operators.windows import stats_aggregates, window_end, window_start

BUCKET_BITS = 21
BUCKET = "_bucket"
GRACES = {40: 15, 3600: 1}


def bucket_of(position: Column) -> Column:
    return F.shiftright(position, BUCKET_BITS)


def _exclusive_prefix(table: DataFrame, keys: list[str], pos: str, value: str,
                      bits: int, out: str, total: str) -> DataFrame:
    """keys, pos, out = max(value) over rows of the same keys with a smaller pos,
    total = max(value) over all rows of the keys.  ``pos`` is unique within keys."""
    if bits <= BUCKET_BITS:
        ordered = Window.partitionBy(*keys).orderBy(pos)
        return table.select(
            *keys, pos,
            F.max(value).over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias(out),
            F.max(value).over(Window.partitionBy(*keys)).alias(total))
    up_pos, up_val, up_out, up_total = f"{pos}_u", f"{value}_u", f"{out}_u", f"{total}_u"
    t = table.withColumn(up_pos, bucket_of(F.col(pos)))
    local = Window.partitionBy(*keys, up_pos).orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn(out + "_local", F.max(value).over(local))
    upper = t.groupBy(*keys, up_pos).agg(F.max(value).alias(up_val))
    upper = _exclusive_prefix(upper, keys, up_pos, up_val, bits - BUCKET_BITS, up_out, up_total)
    t = t.join(upper, on=[*keys, up_pos], how="inner")
    return t.select(*keys, pos, F.greatest(out + "_local", up_out).alias(out),
                    F.col(up_total).alias(total))


def prefix_max(rows: DataFrame, keys: list[str], pos: str, value: str, out: str,
               total: str | None = None, inclusive: bool = True, bits: int = 63) -> DataFrame:
    """Add ``out`` = max(value) over rows of the same ``keys`` whose ``pos`` is
    at most (``inclusive``) or below this row's, and optionally ``total`` =
    max(value) over all rows of the keys.

    ``pos`` is a long of ``bits`` significant bits, unique within ``keys``
    for inclusive use.  ``rows`` may already carry the ``BUCKET`` column
    (``bucket_of(pos)``).
    """
    if BUCKET not in rows.columns:
        rows = rows.withColumn(BUCKET, bucket_of(F.col(pos)))
    frame = (Window.partitionBy(*keys, BUCKET).orderBy(pos)
             .rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    rows = rows.withColumn("_pm_local", F.max(value).over(frame))
    buckets = rows.groupBy(*keys, BUCKET).agg(F.max(value).alias("_pm_bucket_max"))
    upper = _exclusive_prefix(buckets, keys, BUCKET, "_pm_bucket_max", bits - BUCKET_BITS,
                              "_pm_before", "_pm_total")
    rows = rows.join(upper, on=[*keys, BUCKET], how="inner")
    result = rows.withColumn(out, F.greatest("_pm_local", "_pm_before"))
    if total:
        result = result.withColumn(total, F.col("_pm_total"))
    return result.drop("_pm_local", "_pm_before", "_pm_total", BUCKET)


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Readings computed once (the replay reads them twice:
    for bucket maxima and for the rows themselves)."""
    rows = readings.withColumn(BUCKET, bucket_of(F.col("offset")))
    return materialize(rows)


def replay(readings: DataFrame, distinct: bool = False) -> DataFrame:
    """Distinct readings with a record key, plus ``stream_time`` (running max of
    record_time in offset order within the partition) and ``final_time`` (the
    partition's last stream time).  Invalid and null-key records never move time.

    ``distinct=True`` says ``readings`` came from ``distinct_readings``.
    """
    rows = readings if distinct else distinct_readings(readings)
    rows = rows.where(F.col("record_key").isNotNull())
    return prefix_max(rows, ["topic", "partition"], "offset", "record_time", "stream_time",
                      total="final_time")


def is_late(seconds: int, grace: int) -> Column:
    end_plus_grace = F.unix_micros(window_start(F.col("record_time"), seconds)) \
        + F.lit((seconds + grace) * 1_000_000)
    return end_plus_grace <= F.unix_micros(F.col("stream_time"))


def drop_late(replayed: DataFrame, sizes: dict[int, int] | None = None) -> DataFrame:
    """Readings that arrive too late for their window, one row per window size."""
    sizes = sizes or GRACES
    parts = []
    for seconds, grace in sizes.items():
        parts.append(replayed.where(is_late(seconds, grace)).select(
            F.lit(seconds).alias("window_seconds"), "topic", "partition", "offset",
            "record_key", "record_time",
            window_end(window_start(F.col("record_time"), seconds), seconds).alias("window_end"),
            "stream_time"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_drop_causes(readings: DataFrame, sizes: dict[int, int] | None = None) -> DataFrame:
    """Late readings by the host whose record had set the stream time that dropped them.

    The running maximum carries the record that set it: the largest record time, of
    equal ones the first.  ``readings`` has ``host``; a null one is a host of its own.
    Counts are added up per pair of hosts first, so a host behind most late readings
    costs no task more than its share."""
    rows = distinct_readings(readings).where(F.col("record_key").isNotNull())
    setter = F.struct("record_time", (-F.col("offset")).alias("order"), "host")
    replayed = prefix_max(rows.select("topic", "partition", "offset", "record_time", "host", BUCKET, setter.alias("setter")),
                          ["topic", "partition"], "offset", "setter", "cause") \
        .withColumn("stream_time", F.col("cause.record_time")).withColumn("cause_host", F.col("cause.host"))
    lateness = (F.unix_micros("stream_time") - F.unix_micros("record_time")) / F.lit(1e6)
    late = F.array_compact(F.array(*[F.when(is_late(seconds, grace), F.lit(seconds))
                                     for seconds, grace in (sizes or GRACES).items()]))
    pairs = (replayed.withColumn("window_seconds", F.explode(late))
             .groupBy("window_seconds", "cause_host", "host")
             .agg(F.count(F.lit(1)).alias("late"), F.max(lateness).alias("lateness")))
    own = F.col("host").eqNullSafe(F.col("cause_host"))
    return pairs.groupBy("window_seconds", "cause_host").agg(
        F.sum("late").alias("late"), F.sum(F.when(own, F.col("late")).otherwise(0)).alias("late_own"),
        F.count_if(~own).alias("hosts_hit"), F.max("lateness").alias("max_lateness_seconds"))


def closed_windows(replayed: DataFrame, seconds: int = 40, grace: int | None = None,
                   with_min_max: bool = True) -> DataFrame:
    """Window statistics as the alerting job emits them: late readings removed,
    and only windows whose end plus grace is at or before the partition's final
    stream time."""
    grace = GRACES.get(seconds, 0) if grace is None else grace
    rows = (replayed.where(~is_late(seconds, grace))
            .withColumn("window_start", window_start(F.col("record_time"), seconds)))
    agg = rows.groupBy("partition", "record_key", "window_start").agg(
        *stats_aggregates(with_min_max=with_min_max),
        F.max("final_time").alias("_final"))
    closed = F.unix_micros("window_start") + F.lit((seconds + grace) * 1_000_000) \
        <= F.unix_micros("_final")
    cols = ["partition", "record_key", "window_start",
            window_end(F.col("window_start"), seconds).alias("window_end"), "count", "sum"]
    if with_min_max:
        cols += ["min", "max"]
    return agg.where(closed).select(*cols, (F.col("sum") / F.col("count")).alias("average"))


def late_records_report(replayed: DataFrame, sizes: dict[int, int] | None = None) -> DataFrame:
    """Readings and late readings per window size, partition and hour."""
    sizes = sizes or GRACES
    hour = F.date_trunc("hour", F.col("record_time")).alias("hour_start")
    lateness = (F.unix_micros("stream_time") - F.unix_micros("record_time")) / F.lit(1e6)
    aggs = [F.count(F.lit(1)).alias("readings")]
    for seconds, grace in sizes.items():
        late = is_late(seconds, grace)
        aggs += [F.sum(late.cast("long")).alias(f"late_{seconds}"),
                 F.max(F.when(late, lateness)).alias(f"lat_{seconds}")]
    agg = replayed.groupBy("partition", hour).agg(*aggs)
    parts = [agg.select(F.lit(s).alias("window_seconds"), "partition", "hour_start", "readings",
                        F.col(f"late_{s}").alias("late"),
                        F.col(f"lat_{s}").alias("max_lateness_seconds")) for s in sizes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
