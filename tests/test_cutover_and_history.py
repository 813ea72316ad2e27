"""Comparing two alert systems, and the hourly history over several runs."""

import collections
import random

import pytest

import brute
from conftest import arrow_rows
from helpers import at, envelopes, payload
from metricguard.operators import cutover
from metricguard.plans import alerts
from metricguard.streaming import runs
from metricguard.streaming.history import MetricHistory


def pairs(expected, found, distance):
    """Most pairs possible: each expected alert in order takes the earliest free one in reach."""
    found, count = sorted(found), 0
    for time in sorted(expected):
        while found and found[0] < time - distance:
            found.pop(0)
        if found and found[0] <= time + distance:
            found.pop(0)
            count += 1
    return count


def check(got, expected, found, distance):
    sides = [collections.defaultdict(list), collections.defaultdict(list)]
    for side, rows in zip(sides, (expected, found)):
        for component, severity, time in rows:
            side[component, severity].append(brute.micros(time))
    exp = {}
    for key in sides[0].keys() | sides[1].keys():
        e, f = sides[0][key], sides[1][key]
        matched = pairs(e, f, distance * 1_000_000)
        exp[key] = (len(e), len(f), matched, len(e) - matched, len(f) - matched)
    rows = got.collect()
    assert len(rows) == len(exp)
    assert {(r["component_id"], r["severity"]): tuple(r)[2:] for r in rows} == exp


@pytest.mark.parametrize("distance", [0, 3, 40])
def test_most_pairs(spark, monkeypatch, distance):
    # Short stretches, so that each series spans many of them.
    monkeypatch.setattr(cutover, "STRETCH", 20_000_000)
    rng = random.Random(distance)
    make = lambda n: [(rng.choice(["a", "a ", "b"]), rng.choice(["x", "X"]), at(rng.randint(-300, 300))) for _ in range(n)]
    expected, found = make(400), make(300) + [("only found", "x", at(0))] * 2
    schema = "component_id string, severity string, alert_time timestamp"
    frames = [spark.createDataFrame(rows, schema) for rows in (expected, found)]
    check(cutover.compare_alerts(*frames, distance), expected, found, distance)
    assert cutover.compare_alerts(frames[0].limit(0), frames[1].limit(0)).count() == 0


def expected_history(rows):
    first = {}
    for r in sorted(brute.distinct_positions(rows), key=lambda r: r["offset"]):
        first.setdefault((r["topic"], r["partition"], r["key"], r["value"]), r)
    hours = collections.defaultdict(list)
    for r in brute.decoded_readings(list(first.values())):
        if r["record_key"] is not None and r["value"] == r["value"]:
            hours[r["host"], r["record_key"], brute.window_start_us(r["record_us"], 3600)].append(r["value"])
    return {key: (len(v), min(v), max(v), sum(v) / len(v)) for key, v in hours.items()}


def check_history(frame, expected):
    got = {(r["host"], r["record_key"], brute.micros(r["hour_start"])): tuple(r)[3:] for r in frame.collect()}
    assert got.keys() == expected.keys()
    assert all(brute.same(got[key], expected[key]) for key in got)


def test_metric_history_job(spark, tables_dir):
    check_history(runs.metric_history_job(spark, tables_dir), expected_history(arrow_rows(tables_dir, "metric_log")))


def test_runs_add_up_even_if_one_fails(spark, tables_dir, scratch, monkeypatch):
    log = spark.read.parquet(f"{tables_dir}/metric_log.parquet")
    history, expected = MetricHistory(scratch), expected_history(arrow_rows(tables_dir, "metric_log"))
    third = log.selectExpr("percentile(offset, 0.3)").first()[0]
    history.run(log.where(f"offset < {third}"))
    with monkeypatch.context() as broken:
        broken.setattr(history.positions, "write", lambda *_: 1 / 0)
        before = history.history(spark).count()
        with pytest.raises(ZeroDivisionError):
            history.run(log.where(f"offset < {2 * third}"))
        assert history.history(spark).count() == before
    # The topic has dropped its oldest records by the next run.
    MetricHistory(scratch).run(log.where(f"offset >= {third}"))
    MetricHistory(scratch).run(log)
    check_history(MetricHistory(scratch).history(spark), expected)


def test_record_sent_again_in_a_later_run(spark, scratch):
    rows = [("RAM", payload("RAM", 5), 0, 0, 0), ("RAM", payload("RAM", 5), 0, 1, 4000), ("RAM", payload("RAM", 5), 1, 0, 10)]
    history = MetricHistory(scratch)
    history.run(envelopes(spark, rows[:1]))
    history.run(envelopes(spark, rows))
    history.run(envelopes(spark, []))
    assert [(brute.micros(r["hour_start"]) - brute.micros(at(0)), r["readings"]) for r in history.history(spark).collect()] == [(0, 2)]
