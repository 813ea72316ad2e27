from pyspark.sql import functions as F

import brute
from conftest import arrow_rows
from helpers import envelopes, payload
from metricguard.operators import rules as RU
from metricguard.operators import windows as W
from metricguard.operators.decode import valid_readings
from metricguard.operators.records import distinct_records
from metricguard.plans import alerts


def _fire(spark, key, values, comp=None):
    rows = [(key, payload(comp or key, v), 0, i + 1, i) for i, v in enumerate(values)]
    readings = valid_readings(envelopes(spark, rows))
    instant = [r["rule"] for r in RU.instant_alerts(distinct_records(readings)).collect()]
    windowed = [r["rule"] for r in RU.evaluate_rules(W.window_stats(readings, 40)).orderBy("rule_order").collect()]
    hourly = [r["rule"] for r in RU.window_alerts(W.hourly_mean(readings), RU.MEMORY_PRESSURE).collect()]
    return instant + windowed + hourly


def test_rule_boundaries(spark):
    assert _fire(spark, "DISK", [95]) == []
    assert _fire(spark, "DISK", [95.5]) == ["capacity_instant"]
    assert _fire(spark, "RAM", [96, 96]) == ["capacity_instant", "capacity_instant", "memory_pressure"]
    assert _fire(spark, "CPU_TOTAL", [80, 90]) == []
    assert _fire(spark, "CPU_TOTAL", [80, 91]) == ["cpu_overload"]
    assert _fire(spark, "CPU_TOTAL", [0, 100]) == []
    assert _fire(spark, "CPU_0", [90]) == []
    assert _fire(spark, "CPU_0", [90.5]) == ["core_saturation"]
    assert _fire(spark, "CPU_1", [10, 90]) == []
    assert _fire(spark, "CPU_1", [10, 90.5]) == ["core_flapping"]
    assert _fire(spark, "CPU_2", [100] * 9 + [10]) == ["core_saturation", "core_flapping"]
    assert _fire(spark, "CPU_TEMP", [99]) == ["core_saturation"]
    assert _fire(spark, "CPUX", [99]) == []
    assert _fire(spark, "RAM", [80]) == []
    assert _fire(spark, "RAM", [80.5]) == ["memory_pressure"]
    assert _fire(spark, "ram", [99]) == []
    assert _fire(spark, "CPU_TOTAL", [99, None]) == []
    assert _fire(spark, "CPU_0", [99], comp="DISK") == ["capacity_instant", "core_saturation"]
    assert _fire(spark, None, [99], comp="RAM") == ["capacity_instant"]


def _count(rows, rule):
    return sum(1 for r in rows if r["rule"] == rule)


def test_all_alerts_match_brute_force(spark, tables_dir):
    readings = brute.decoded_readings(arrow_rows(tables_dir, "metric_log"))
    s40 = brute.window_stats(readings, 40)
    s3600 = brute.window_stats(readings, 3600)

    def gt(x, t):
        return x == x and x > t
    exp = {
        "capacity_instant": sum(1 for r in readings if r["component_id"] in ("DISK", "RAM") and gt(r["value"], 95)),
        "cpu_overload": sum(1 for (k, _), v in s40.items() if k == "CPU_TOTAL" and gt(v[4], 85)),
        "core_saturation": sum(1 for (k, _), v in s40.items()
                               if k.startswith("CPU_") and k != "CPU_TOTAL" and gt(v[4], 90)),
        "core_flapping": sum(1 for (k, _), v in s40.items()
                             if k.startswith("CPU_") and k != "CPU_TOTAL" and gt(v[3] - v[2], 80)),
        "memory_pressure": sum(1 for (k, _), v in s3600.items() if k == "RAM" and gt(v[4], 80)),
    }
    rows = alerts.all_alerts(spark, tables_dir).collect()
    assert {k: _count(rows, k) for k in exp} == exp
    assert len(rows) == sum(exp.values())
    table = alerts.evaluate_rule_table(spark, tables_dir).collect()
    assert {k: _count(table, k) for k in exp} == exp
    for name, fn in (("capacity_instant", alerts.alert_instant_capacity), ("cpu_overload", alerts.alert_cpu_overload),
                     ("core_saturation", alerts.alert_core_saturation), ("core_flapping", alerts.alert_core_flapping),
                     ("memory_pressure", alerts.alert_memory_pressure)):
        assert fn(spark, tables_dir).count() == exp[name]


def _expected_job_alerts(rows):
    """(rule, partition, offset, record key, window start, observed) of every alert of the job."""
    readings = brute.decoded_readings(rows)
    found = [("capacity_instant", r["partition"], r["offset"], r["record_key"], None, r["value"])
             for r in readings if r["component_id"] in ("DISK", "RAM") and r["value"] > 95]
    for seconds, grace in ((40, 15), (3600, 1)):
        for (partition, key, start), (_, _, low, high, average) in brute.replay(readings, seconds, grace)[1].items():
            core = key.startswith("CPU_") and key != "CPU_TOTAL"
            tests = [("memory_pressure", key == "RAM", average, 80)] if seconds == 3600 else [
                ("cpu_overload", key == "CPU_TOTAL", average, 85), ("core_saturation", core, average, 90),
                ("core_flapping", core, high - low, 80)]
            found += [(rule, partition, None, key, start, observed)
                      for rule, concerned, observed, threshold in tests if concerned and observed > threshold]
    return sorted(found, key=str)


def _job_alerts(df):
    return sorted(((r["rule"], r["partition"], r["offset"], r["record_key"],
                    r["window_start"] and brute.micros(r["window_start"]), r["observed"]) for r in df.collect()), key=str)


def test_alerting_job_matches_brute_force(spark, tables_dir):
    exp = _expected_job_alerts(arrow_rows(tables_dir, "metric_log"))
    rows = _job_alerts(alerts.alerting_job(spark, tables_dir))
    assert [r[:5] for r in rows] == [r[:5] for r in exp]
    assert all(brute.same(a[5], b[5]) for a, b in zip(rows, exp))
    encoded = alerts.write_alerts(spark, tables_dir)
    assert encoded.count() == len(rows)
    from metricguard.functions.json import with_alert_decoded
    bad = with_alert_decoded(encoded.select(F.col("payload").cast("binary").alias("bytes")), "bytes", "a") \
        .where("a is null")
    assert bad.count() == 0


def test_partitions_that_share_a_key_alert_apart(spark):
    rows = [("CPU_TOTAL", payload("CPU_TOTAL", 90 + p), p, i, s) for p in (0, 1) for i, s in enumerate((0, 10, 100))]
    log = envelopes(spark, rows)
    got = _job_alerts(alerts.job_alerts(log))
    assert [(r[1], r[3], r[5]) for r in got] == [(0, "CPU_TOTAL", 90.0), (1, "CPU_TOTAL", 91.0)]
    assert len({r[:5] for r in got}) == len(got)


def test_alerts_by_host_totals(spark, tables_dir):
    per_host = alerts.alerts_by_host(spark, tables_dir).collect()
    readings = brute.decoded_readings(arrow_rows(tables_dir, "metric_log"))
    instant = sum(1 for r in readings if r["component_id"] in ("DISK", "RAM") and r["value"] == r["value"] and r["value"] > 95)
    assert sum(r["alerts"] for r in per_host if r["rule"] == "capacity_instant") == instant
