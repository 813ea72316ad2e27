"""Comparison of two alert systems before one replaces the other."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["component_id", "severity"]
#: Microseconds of a series that one task compares at once.
STRETCH = 3600 * 1_000_000
_NO_WAY = -(1 << 60)


def compare_alerts(expected: DataFrame, found: DataFrame, max_distance: float = 60.0) -> DataFrame:
    """Counts of expected, found, matched, missing and extra alerts per component and severity.

    Both tables have ``component_id``, ``severity`` and ``alert_time``.  Two alerts can pair up
    if their times are at most ``max_distance`` seconds apart, and each is in one pair at most;
    ``matched`` is the largest number of pairs.  By Hall's theorem, the alerts that must stay
    without a partner are the largest surplus, over all sets of separate periods, of expected
    alerts in the periods over found alerts in reach of them.  A period that begins at a and
    ends at b has the surplus ``gain(b) - price(a)``, both differences of running counts.  The
    best set is therefore a series of purchases and sales, and stretches of time can be
    searched apart from each other: each reports its best result for every way to enter and leave it."""
    reach = round(max_distance * 1_000_000)
    time = F.unix_micros("alert_time")

    def events(alerts: DataFrame, at, name: str) -> DataFrame:
        return alerts.groupBy(*SERIES, at.alias("time")).agg(F.count(F.lit(1)).alias(name))

    # A found alert is in reach of a period from ``opens`` on, and no longer after ``ends``.
    names = ["expected", "opens", "ends"]
    rows = events(expected, time, "expected").unionByName(events(found, time - reach, "opens"), allowMissingColumns=True) \
        .unionByName(events(found, time + reach, "ends"), allowMissingColumns=True)
    rows = rows.groupBy(*SERIES, "time").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]) \
        .withColumn("stretch", ((F.col("time") - F.pmod("time", F.lit(STRETCH))) / STRETCH).cast("long"))
    before = Window.partitionBy(*SERIES).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*SERIES, "stretch").agg(*[F.sum(name).alias(name) for name in names]).select(
        *SERIES, "stretch", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before") for name in names])
    by_stretch = [*SERIES, "stretch"]
    ways = rows.groupBy(*by_stretch).cogroup(totals.groupBy(*by_stretch)).applyInPandas(
        _ways_through, "component_id string, severity string, stretch long, expected long, found long, "
                       "out_out long, out_in long, in_out long, in_in long")
    return ways.groupBy(*SERIES).applyInPandas(
        _follow, "component_id string, severity string, expected long, found long, matched long, missing long, extra long")


def _ways_through(key: tuple, rows: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
    """Best surplus of a stretch for each state (outside or inside a period) before and after it."""
    rows, start = rows.sort_values("time"), start.iloc[0]
    expected = rows["expected"].cumsum() + start["expected_before"]
    price = expected - rows["expected"] - (rows["ends"].cumsum() - rows["ends"] + start["ends_before"])
    gain = expected - (rows["opens"].cumsum() + start["opens_before"])
    points = rows["expected"] > 0
    best = []
    for outside, inside in ((0, _NO_WAY), (_NO_WAY, 0)):
        for cost, worth in zip(price[points].tolist(), gain[points].tolist()):
            inside = max(inside, outside - cost)
            outside = max(outside, inside + worth)
        best += [outside, inside]
    return pd.DataFrame([[*key, rows["expected"].sum(), rows["ends"].sum(), *best]], columns=[
        *SERIES, "stretch", "expected", "found", "out_out", "out_in", "in_out", "in_in"])


def _follow(key: tuple, ways: pd.DataFrame) -> pd.DataFrame:
    """The best surplus over all stretches of a series, and the counts that follow from it."""
    outside, inside = 0, _NO_WAY
    for way in ways.sort_values("stretch").itertuples():
        outside, inside = (max(outside + way.out_out, inside + way.in_out), max(outside + way.out_in, inside + way.in_in))
    expected, found = ways["expected"].sum(), ways["found"].sum()
    matched = expected - outside
    return pd.DataFrame([[*key, expected, found, matched, outside, found - matched]], columns=[
        *SERIES, "expected", "found", "matched", "missing", "extra"])
