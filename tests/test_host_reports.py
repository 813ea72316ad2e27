"""Reports by host, notifications and threshold curves against plain-Python versions."""

import collections
import math
import random

import brute
from conftest import arrow_rows
from helpers import at, envelopes, payload
from metricguard.operators import rules as RU
from metricguard.operators.decode import valid_readings
from metricguard.operators.host_reports import baseline_anomalies
from metricguard.operators.notifications import alert_notifications
from metricguard.operators.quantiles import quantiles
from metricguard.plans import alerts, hosts

DAY, MINUTE, SECOND = 86_400_000_000, 60_000_000, 1_000_000


def quantile(values, share):
    ordered = sorted(values)
    return ordered[math.ceil(len(ordered) * share - 1e-9) - 1]


def us(time):
    return None if time is None else brute.micros(time)


def expected_alerts(rows):
    """(host, rule, severity, component, time, start, observed) of all alerts with windows by host."""
    out = [(r["host"], "capacity_instant", "CRITICAL", r["component_id"], r["record_us"], r["record_us"], r["value"])
           for r in rows if r["component_id"] in ("RAM", "DISK") and r["value"] > 95]
    for seconds in (40, 3600):
        for (host, key, start), (_, _, low, high, average) in brute.window_stats(rows, seconds, by_host=True).items():
            core, end = key.startswith("CPU_") and key != "CPU_TOTAL", start + seconds * SECOND
            rules = [("memory_pressure", "WARNING", key == "RAM" and average > 80, average)] if seconds == 3600 else [
                ("cpu_overload", "CRITICAL", key == "CPU_TOTAL" and average > 85, average),
                ("core_saturation", "WARNING", core and average > 90, average),
                ("core_flapping", "WARNING", core and high - low > 80, high - low)]
            out += [(host, rule, severity, key, end, start, seen) for rule, severity, fires, seen in rules if fires]
    return out


def test_quantiles_match_sorting(spark):
    rng = random.Random(5)
    rows = [(key, rng.choice([rng.uniform(-3, 3), rng.randint(0, 3) * 1.0, 1e300]))
            for key in (None, "a", "b") for _ in range({None: 200, "a": 61, "b": 1}[key])]
    got = quantiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", {"half": 0.5, "most": 0.95}).collect()
    groups = collections.defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    assert {(r["k"], r["half"], r["most"]) for r in got} == {
        (key, quantile(values, 0.5), quantile(values, 0.95)) for key, values in groups.items()} and len(got) == 3


def test_daily_host_report(spark, tables_dir):
    readings = brute.decoded_readings(arrow_rows(tables_dir, "metric_log"))
    days, counts = collections.defaultdict(list), collections.Counter()
    for r in readings:
        if r["value"] == r["value"]:
            days[r["host"], r["record_us"] // DAY].append(r)
    for host, _, severity, _, _, start, _ in expected_alerts(readings):
        counts[host, start // DAY, severity] += 1
    expected = {}
    for (host, day), rows in days.items():
        of = {key: [r for r in rows if r["record_key"] == key] for key in ("CPU_TOTAL", "RAM", "DISK")}
        level = lambda key, share: quantile([r["value"] for r in of[key]], share) if of[key] else None
        last = max(of["DISK"], key=lambda r: (r["record_us"], r["offset"], r["partition"]), default={"value": None})
        expected[host, day] = (len({r["record_us"] // MINUTE for r in rows}), level("CPU_TOTAL", 0.5), level("CPU_TOTAL", 0.95),
                               level("RAM", 0.95), last["value"], counts[host, day, "CRITICAL"], counts[host, day, "WARNING"])
    got = hosts.daily_host_report(spark, tables_dir).selectExpr("host", "unix_date(day) as number", "*").collect()
    assert len(got) == len(expected)
    assert {(r[0], r[1]): tuple(r)[4:] for r in got} == expected


def test_baseline_anomalies(spark, tables_dir):
    groups, expected = collections.defaultdict(dict), {}
    for (host, key, start), stats in brute.window_stats(
            brute.decoded_readings(arrow_rows(tables_dir, "metric_log")), 40, by_host=True).items():
        if stats[4] == stats[4]:
            groups[host, key][start] = stats[4]
    for (host, key), averages in groups.items():
        usual = quantile(averages.values(), 0.5)
        spread = quantile([abs(a - usual) for a in averages.values()], 0.5)
        expected |= {(host, key, start): (a, usual, spread) for start, a in averages.items()
                     if abs(a - usual) > max(10, 5 * spread) + 1e-6}
    got = hosts.baseline_anomalies(spark, tables_dir).collect()
    assert len(got) == len(expected) > 0
    for r in got:
        assert brute.same((r["average"], r["usual"], r["spread"]), expected[r["host"], r["record_key"], us(r["window_start"])], 1e-7)


def test_unchanging_and_infinite_use_is_usual(spark):
    rows = [(None, "RAM", at(40 * i), 7.0) for i in range(5)] + [("a", "RAM", at(40 * i), float("inf")) for i in range(3)] \
        + [("a", "RAM", at(900), 3.0), ("a", "RAM", at(940), float("nan"))]
    windows = spark.createDataFrame(rows, "host string, record_key string, window_start timestamp, average double")
    assert [(r["average"], r["spread"]) for r in baseline_anomalies(windows).collect()] == [(3.0, 0.0)]
    assert baseline_anomalies(windows.limit(0)).count() == 0


def notified(found, quiet):
    """Notifications by walking through each series in order of time."""
    series, out = collections.defaultdict(list), {}
    for host, rule, severity, component, time, _, seen in found:
        series[host, rule, severity, component].append((time, seen))
    for key, rows in series.items():
        last = None
        for time, seen in sorted(rows):
            if last is None or time >= last + quiet:
                last = time
                out[key, last] = [-1, seen]
            out[key, last] = [out[key, last][0] + 1, max(out[key, last][1], seen)]
    return out


def as_notified(frame):
    rows = frame.collect()
    out = {((r["host"], r["rule"], r["severity"], r["component_id"]), us(r["notified_at"])): [r["held_back"], r["highest"]] for r in rows}
    assert len(out) == len(rows)
    return out


def test_alert_notifications(spark, tables_dir):
    found = expected_alerts(brute.decoded_readings(arrow_rows(tables_dir, "metric_log")))
    got, expected = as_notified(alerts.alert_notifications(spark, tables_dir)), notified(found, 300 * SECOND)
    assert got.keys() == expected.keys()
    assert all(brute.same(got[key], expected[key]) for key in got)


def test_notifications_over_many_stretches(spark):
    rng = random.Random(11)
    found = []
    for host, count, span in ((None, 3000, 4000), ("a", 300, 90_000), ("", 2, 1)):
        found += [(host, "r", "WARNING", "c", us(at(rng.randint(-span, span) / 4)), 0, float(rng.randint(0, 99))) for _ in range(count)]
    rows = spark.createDataFrame([(*f[:4], f[4], f[6]) for f in found],
                                 "host string, rule string, severity string, component_id string, us long, observed double")
    rows = rows.selectExpr("*", "timestamp_micros(us) as alert_time")
    for quiet in (0, 0.5, 3, 7.25):
        assert as_notified(alert_notifications(rows, quiet)) == notified(found, max(quiet * SECOND, 1))
    assert alert_notifications(rows.limit(0)).count() == 0


def test_rule_threshold_curve(spark, tables_dir):
    readings, seen = brute.decoded_readings(arrow_rows(tables_dir, "metric_log")), collections.defaultdict(list)
    rules = arrow_rows(tables_dir, "alert_rules")
    windows = {s: brute.window_stats(readings, s, by_host=True) for s in {r["window_seconds"] for r in rules} if s > 0}
    for rule in rules:
        def covered(component):
            named = rule["components"] is not None and component in rule["components"].split(",")
            prefix = rule["component_prefix"]
            return named or (prefix is not None and component.startswith(prefix) and component != rule["component_except"])
        if rule["window_seconds"] == 0:
            seen[rule["rule_name"]] = [(r["host"], r["value"]) for r in readings if covered(r["component_id"])]
        else:
            seen[rule["rule_name"]] = [(host, s[3] - s[2] if rule["statistic"] == "range" else s[4])
                                       for (host, key, _), s in windows[rule["window_seconds"]].items() if covered(key)]
    expected = {(name, t): (len(over), len(set(over))) for name, values in seen.items() for t in range(101)
                for over in [[host for host, value in values if value - t >= 1e-6]]}
    got = alerts.rule_threshold_curve(spark, tables_dir).collect()
    assert len(got) == len(expected) == 101 * len(rules)
    assert {(r["rule"], r["threshold"]): (r["alerts"], r["hosts"]) for r in got} == expected


def test_curve_without_readings_is_zero(spark, small_dir):
    rules = spark.read.parquet(f"{small_dir}/alert_rules.parquet")
    rows = [("RAM", payload("RAM", None), 0, 0, 0)]
    got = RU.threshold_curve(valid_readings(envelopes(spark, rows), with_host=True), rules).collect()
    assert len(got) == 101 * rules.count() and {(r["alerts"], r["hosts"]) for r in got} == {(0, 0)}
