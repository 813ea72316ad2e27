"""Few notifications for on-call staff from many repeated alerts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ["host", "rule", "severity", "component_id"]
_SERIES_TYPES = "host string, rule string, severity string, component_id string"
#: Quiet periods in one stretch of time, the part of a series that one task takes at once.
STRETCH = 64
_NEVER = -(1 << 62)


def alert_notifications(alerts: DataFrame, quiet_period: float = 300.0) -> DataFrame:
    """The first alert of each series, then the first one ``quiet_period`` seconds or more
    after the last that notified, and so on; the rest are held back.

    ``alerts`` has the columns of a series (a null host is a host of its own), ``alert_time``
    and ``observed``.  Which alerts notify depends on all earlier ones, yet a long series
    must not fill one task.  It is cut into stretches of time: each works out, for every
    alert that could be its first to notify, which one would then be its last.  Only
    these few pairs are followed in order, after which every stretch knows where to begin."""
    quiet = max(round(quiet_period * 1_000_000), 1)
    stretch = max(quiet, 1_000_000) * STRETCH
    micros = F.unix_micros("alert_time")
    times = (alerts.groupBy(*SERIES, micros.alias("time")).agg(F.count(F.lit(1)).alias("alerts"), F.max("observed").alias("highest"))
             .withColumn("stretch", ((F.col("time") - F.pmod("time", F.lit(stretch))) / stretch).cast("long")))

    def passages(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        time = np.sort(rows["time"].to_numpy())
        following = np.searchsorted(time, time + quiet)
        last = np.where(following == len(time), np.arange(len(time)), following)
        while (last[last] != last).any():
            last = last[last]
        # An earlier notification can silence no more than the first quiet period.
        possible = np.searchsorted(time, key[-1] * stretch + quiet) + 1
        return _with_key(key, first=time[:possible], last=time[last[:possible]])

    def follow(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        before, found = _NEVER, []
        for number, pairs in rows.sort_values(["stretch", "first"]).groupby("stretch"):
            found.append((number, before))
            at = np.searchsorted(pairs["first"].to_numpy(), before + quiet)
            before = pairs["last"].iloc[at] if at < len(pairs) else before
        numbers, befores = zip(*found)
        return _with_key(key, stretch=numbers, before=befores)

    def assign(key: tuple, rows: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("time")
        time, notified = rows["time"].to_numpy(), [start["before"].iloc[0]]
        while (at := np.searchsorted(time, notified[-1] + quiet)) < len(time):
            notified.append(time[at])
        place = np.searchsorted(notified, time, side="right") - 1
        sums = rows.groupby(np.array(notified)[place]).agg({"alerts": "sum", "highest": "max"})
        return _with_key(key[:-1], notified=sums.index, alerts=sums["alerts"].to_numpy(), highest=sums["highest"].to_numpy())

    by_stretch = [*SERIES, "stretch"]
    pairs = times.groupBy(*by_stretch).applyInPandas(passages, f"{_SERIES_TYPES}, stretch long, first long, last long")
    starts = pairs.groupBy(*SERIES).applyInPandas(follow, f"{_SERIES_TYPES}, stretch long, before long")
    parts = times.groupBy(*by_stretch).cogroup(starts.groupBy(*by_stretch)).applyInPandas(
        assign, f"{_SERIES_TYPES}, notified long, alerts long, highest double")
    return parts.groupBy(*SERIES, "notified").agg(F.sum("alerts").alias("alerts"), F.max("highest").alias("highest")).select(
        "host", "rule", "severity", "component_id", F.timestamp_micros("notified").alias("notified_at"),
        (F.col("alerts") - 1).alias("held_back"), "highest")


def _with_key(key: tuple, **columns) -> pd.DataFrame:
    """Rows that begin with the values of their group's key."""
    rows = pd.DataFrame(columns)
    for place, (name, value) in enumerate(zip([*SERIES, "stretch"], key)):
        rows.insert(place, name, [value] * len(rows))
    return rows
