import collections
import datetime as dt

import brute
from conftest import arrow_rows
from metricguard.plans import alerts, decoding, positions, windows


def _text(b):
    return None if b is None else b.decode("utf-8", errors="replace")


def test_read_metrics_matches_brute_force(spark, tables_dir):
    rows = brute.distinct_positions(arrow_rows(tables_dir, "metric_log"))
    exp = {(r["partition"], r["offset"]): (_text(r["key"]), _text(r["value"]), brute.host_of(r["headers"]))
           for r in rows}
    got = {(r["partition"], r["offset"]): (r["record_key"], r["payload"], r["host"])
           for r in decoding.read_metrics(spark, tables_dir).collect()}
    assert got == exp


def test_read_metrics_live_matches_brute_force(spark, tables_dir):
    commits = [c for c in arrow_rows(tables_dir, "offset_commits")
               if c["group_id"] == "dashboard-live" and c["topic"] == "system_metrics" and c["committed_offset"] >= 0]
    saved = {}
    for c in sorted(commits, key=lambda c: (c["commit_time"], c["committed_offset"])):
        saved[c["partition"]] = c["committed_offset"]
    rows = brute.distinct_positions(arrow_rows(tables_dir, "metric_log"))
    exp = {(r["partition"], r["offset"]) for r in rows
           if r["partition"] in saved and r["offset"] >= saved[r["partition"]]}
    got = {(r["partition"], r["offset"]) for r in positions.read_metrics_live(spark, tables_dir).collect()}
    assert got == exp


def test_assign_windows_and_evaluate_rules_law(spark, tables_dir):
    readings = [r for r in brute.decoded_readings(arrow_rows(tables_dir, "metric_log")) if r["record_key"] is not None]
    got = {(r["partition"], r["offset"]): (brute.micros(r["window_start"]), brute.micros(r["window_end"]))
           for r in windows.assign_windows(spark, tables_dir).collect()}
    exp = {(r["partition"], r["offset"]): (brute.window_start_us(r["record_us"], 40),
                                           brute.window_start_us(r["record_us"], 40) + 40_000_000) for r in readings}
    assert got == exp
    together = collections.Counter((r["rule"], r["record_key"], r["window_start"])
                                   for r in alerts.evaluate_rules(spark, tables_dir).collect())
    apart = collections.Counter()
    for fn in (alerts.alert_cpu_overload, alerts.alert_core_saturation, alerts.alert_core_flapping):
        apart.update((r["rule"], r["record_key"], r["window_start"]) for r in fn(spark, tables_dir).collect())
    assert together == apart


def test_duplicate_deliveries_matches_brute_force(spark, tables_dir):
    groups = collections.defaultdict(set)
    for r in brute.distinct_positions(arrow_rows(tables_dir, "metric_log")):
        if r["value"] is not None:
            groups[(r["partition"], r["key"], r["value"])].add(r["offset"])
    exp = {(p, min(o)): (len(o), max(o), _text(v)) for (p, k, v), o in groups.items() if len(o) >= 2}
    got = {(r["partition"], r["first_offset"]): (r["copies"], r["last_offset"], r["payload"])
           for r in decoding.duplicate_deliveries(spark, tables_dir).collect()}
    assert got == exp


def test_decode_quality_hourly_matches_brute_force(spark, tables_dir):
    counts = collections.Counter()
    for r in brute.distinct_positions(arrow_rows(tables_dir, "metric_log")):
        hour = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        counts[(brute.micros(hour), brute.strict_metric(r["value"])[0] or "valid")] += 1
    rows = decoding.decode_quality_hourly(spark, tables_dir).collect()
    assert {(brute.micros(r["hour_start"]), r["outcome"]): r["records"] for r in rows} == dict(counts)
    per_hour = collections.defaultdict(float)
    for r in rows:
        per_hour[r["hour_start"]] += r["share"]
    assert all(abs(v - 1) < 1e-9 for v in per_hour.values())
    assert isinstance(rows[0]["hour_start"], dt.datetime)
