import datetime as dt
import math
import random

from pyspark.sql import functions as F

import brute
from conftest import arrow_rows
from helpers import envelopes, payload
from metricguard.operators import replay as R
from metricguard.operators import windows as W
from metricguard.operators.decode import valid_readings
from metricguard.plans import windows as plans


def _us(ts):
    return brute.micros(ts)


def test_window_stats_match_brute_force(spark, tables_dir):
    readings = brute.decoded_readings(arrow_rows(tables_dir, "metric_log"))
    for seconds, fn in ((40, plans.window_stats), (3600, plans.hourly_mean)):
        exp = brute.window_stats(readings, seconds)
        got = {}
        for r in fn(spark, tables_dir).collect():
            assert r["window_end"] - r["window_start"] == dt.timedelta(seconds=seconds)
            vals = (r["count"], r["sum"]) + ((r["min"], r["max"]) if seconds == 40 else ()) + (r["average"],)
            got[(r["record_key"], _us(r["window_start"]))] = vals
        exp = {k: (v if seconds == 40 else (v[0], v[1], v[4])) for k, v in exp.items()}
        assert got.keys() == exp.keys()
        for k in got:
            assert brute.same(got[k], exp[k]), (k, got[k], exp[k])


def test_window_stats_by_host(spark, tables_dir):
    readings = brute.decoded_readings(arrow_rows(tables_dir, "metric_log"))
    exp = brute.window_stats(readings, 40, by_host=True)
    got = {(r["host"], r["record_key"], _us(r["window_start"])): (r["count"], r["sum"], r["min"], r["max"], r["average"])
           for r in plans.window_stats_by_host(spark, tables_dir).collect()}
    assert got.keys() == exp.keys()
    assert all(brute.same(got[k], exp[k]) for k in got)


def test_windows_before_1970_and_nan(spark):
    rows = [("RAM", payload("RAM", 10), 0, 1, -(54 * 365 * 86400) - 1),
            ("RAM", payload("RAM", 20), 0, 2, -(54 * 365 * 86400) - 1),
            ("DISK", payload("DISK", None), 0, 3, 5),
            ("DISK", payload("DISK", 1), 0, 4, 6)]
    stats = W.window_stats(valid_readings(envelopes(spark, rows)), 40).collect()
    by_key = {r["record_key"]: r for r in stats}
    ram = by_key["RAM"]
    assert _us(ram["window_start"]) % 40_000_000 == 0
    assert _us(ram["window_start"]) <= _us(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)) - (54 * 365 * 86400 + 1) * 10**6
    assert ram["count"] == 2 and ram["average"] == 15.0
    disk = by_key["DISK"]
    assert all(math.isnan(disk[c]) for c in ("sum", "min", "max", "average"))


def test_window_stats_pre_aggregate_before_shuffles(spark, small_dir):
    plan = plans.window_stats(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    # Copies are removed on the position, then windows are summed partially
    # in every task before the shuffle on the window key.
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert "partial_sum" in plan


def test_heavily_copied_record_counts_once(spark):
    # One record copied thousands of times across input partitions.
    rows = [("RAM", payload("RAM", 50), 0, 1, 0)] * 3000 + [("RAM", payload("RAM", 70), 0, 2, 1)]
    env = envelopes(spark, rows).repartition(8)
    stats = W.window_stats(valid_readings(env), 40).collect()
    assert [(r["count"], r["sum"]) for r in stats] == [(2, 120.0)]


def test_prefix_max_matches_brute_force_across_bucket_levels(spark):
    rng = random.Random(7)
    rows = []
    for part in range(3):
        offs = sorted(rng.sample(range(0, 1 << 50), 300)) + [rng.randrange(1 << 62) for _ in range(20)]
        for off in set(offs):
            rows.append((part, off, rng.randrange(-1000, 1000)))
    df = spark.createDataFrame(rows, "p int, off long, v long")
    got = {(r["p"], r["off"]): (r["m"], r["b"], r["t"]) for r in
           R.prefix_max(R.prefix_max(df, ["p"], "off", "v", "m", total="t"), ["p"], "off", "v", "b",
                        inclusive=False).collect()}
    for (p, off), (m, b, t) in got.items():
        mine = [v for (pp, o, v) in rows if pp == p and o <= off]
        before = [v for (pp, o, v) in rows if pp == p and o < off]
        assert m == max(mine)
        assert b == (max(before) if before else None)
        assert t == max(v for (pp, o, v) in rows if pp == p)


def test_replay_matches_brute_force(spark, tables_dir):
    readings = brute.decoded_readings(arrow_rows(tables_dir, "metric_log"))
    late_rows = plans.drop_late(spark, tables_dir).collect()
    for seconds, grace in ((40, 15), (3600, 1)):
        late, closed = brute.replay(readings, seconds, grace)
        exp = {(r["partition"], r["offset"]): t for r, t in late}
        got = {(r["partition"], r["offset"]): _us(r["stream_time"]) for r in late_rows
               if r["window_seconds"] == seconds}
        assert got == exp
        got_closed = {(r["partition"], r["record_key"], _us(r["window_start"])):
                      (r["count"], r["sum"]) + ((r["min"], r["max"]) if seconds == 40 else ()) + (r["average"],)
                      for r in R.closed_windows(plans.replayed(spark, tables_dir), seconds, grace,
                                                with_min_max=seconds == 40).collect()}
        exp_closed = {k: (v if seconds == 40 else (v[0], v[1], v[4])) for k, v in closed.items()}
        assert got_closed.keys() == exp_closed.keys()
        assert all(brute.same(got_closed[k], exp_closed[k]) for k in got_closed)


def test_lateness_sequence(spark):
    # One key, 40 s windows, 15 s grace: arrival order and record times.
    times = [0, 39, 54, 5, 55, 6, 200]
    rows = [("CPU_0", payload("CPU_0", 50), 0, i + 1, t) for i, t in enumerate(times)]
    rep = R.replay(valid_readings(envelopes(spark, rows)))
    late = [r["offset"] for r in R.drop_late(rep, {40: 15}).collect()]
    assert late == [6]
    closed = {r["window_start"].second + 60 * r["window_start"].minute: r["count"]
              for r in R.closed_windows(rep, 40, 15).collect()}
    assert closed == {0: 3, 40: 2}


def test_late_records_report(spark, tables_dir):
    report = plans.late_records_report(spark, tables_dir).collect()
    readings = brute.decoded_readings(arrow_rows(tables_dir, "metric_log"))
    keyed = [r for r in readings if r["record_key"] is not None]
    assert sum(r["readings"] for r in report if r["window_seconds"] == 40) == len(keyed)
    late40, _ = brute.replay(readings, 40, 15)
    assert sum(r["late"] for r in report if r["window_seconds"] == 40) == len(late40)
    for r in report:
        assert (r["late"] == 0) == (r["max_lateness_seconds"] is None)
