import math

import brute
from conftest import arrow_rows
from helpers import envelopes, payload
from metricguard.operators import views as V
from metricguard.operators.decode import lenient_readings
from metricguard.plans import dashboard


def _lenient_rows(tables_dir):
    out = []
    for r in brute.distinct_positions(arrow_rows(tables_dir, "metric_log")):
        d = brute.lenient_metric(r["value"])
        if d is not None:
            out.append({"partition": r["partition"], "offset": r["offset"], "component_id": d[0],
                        "value": d[1], "host": brute.host_of(r["headers"])})
    out.sort(key=lambda r: (r["offset"], r["partition"]))
    return out


def test_latest_and_recent_match_brute_force(spark, tables_dir):
    rows = _lenient_rows(tables_dir)
    latest = dashboard.latest_values(spark, tables_dir).collect()[0]
    for comp, col in (("RAM", "ram"), ("DISK", "disk")):
        hits = [r for r in rows if r["component_id"] == comp]
        exp = hits[-1]["value"] if hits else 0.0
        assert brute.same(latest[col], exp) or (latest[col] is None and exp is None)
    cpu = [r for r in rows if r["component_id"] == "CPU_TOTAL"][-60:]
    got = dashboard.recent_samples(spark, tables_dir).orderBy("position").collect()
    assert [(r["position"], r["partition"], r["offset"]) for r in got] == \
        [(i + 1, r["partition"], r["offset"]) for i, r in enumerate(cpu)]


def test_by_host_views_match_brute_force(spark, tables_dir):
    rows = _lenient_rows(tables_dir)
    hosts = {r["host"] for r in rows}
    got = {(r["host"], r["position"]): r["offset"] for r in dashboard.cpu_history_by_host(spark, tables_dir).collect()}
    exp = {}
    for h in hosts:
        cpu = [r for r in rows if r["host"] == h and r["component_id"] == "CPU_TOTAL"][-60:]
        exp.update({(h, i + 1): r["offset"] for i, r in enumerate(cpu)})
    assert got == exp
    latest = {r["host"]: r for r in dashboard.latest_values_by_host(spark, tables_dir).collect()}
    assert set(latest) == hosts
    for h in hosts:
        mine = [r for r in rows if r["host"] == h]
        assert latest[h]["last_offset"] == mine[-1]["offset"]
        ram = [r for r in mine if r["component_id"] == "RAM"]
        exp_ram = ram[-1]["value"] if ram else 0.0
        assert (latest[h]["ram"] is None and exp_ram is None) or brute.same(latest[h]["ram"], exp_ram)


def test_dashboard_fixtures(spark):
    rows = [("CPU_TOTAL", payload("CPU_TOTAL", v), 0, v, v) for v in range(1, 66)]
    rows += [("RAM", payload("RAM", 40), 1, 100, 0), ("RAM", payload("RAM", 30), 1, 101, 1)]
    env = envelopes(spark, rows)
    lenient = lenient_readings(env)
    samples = V.recent_samples(lenient).orderBy("position").collect()
    assert [r["value"] for r in samples] == [float(v) for v in range(6, 66)]
    latest = V.latest_values(lenient).collect()[0]
    assert (latest["ram"], latest["disk"]) == (30.0, 0.0)
    # Nine valid records and one malformed one over four seconds.
    ten = [("RAM", payload("RAM", 1), 0, i, i * 4 / 9) for i in range(9)] + [("RAM", b"{", 0, 9, 4)]
    rate = V.throughput(envelopes(spark, ten)).collect()[0]
    assert rate["messages"] == 10 and math.isclose(rate["throughput"], 2.5) and rate["label"] == "2.5 msg/s"
    still = V.throughput(envelopes(spark, [("RAM", payload("RAM", 1), 0, 1, 0)])).collect()[0]
    assert still["throughput"] == 0.0 and still["label"] == "0.0 msg/s"
