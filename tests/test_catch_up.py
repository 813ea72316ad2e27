"""Alerting in several runs raises each alert once, whatever fails in between."""

import pytest
from pyspark.sql import functions as F

import brute
from conftest import arrow_rows
from metricguard.plans import alerts
from metricguard.plans.positions import ALERTING_GROUP, METRICS_TOPIC
from metricguard.operators.positions import group_positions
from metricguard.sources.tables import read_table
from metricguard.streaming.catch_up import CatchUp

IDENTITY = ["rule", "partition", "offset", "record_key", "window_start"]


def _identities(df):
    return sorted(map(str, df.select(*IDENTITY).collect()))


def _positions(spark, share, log):
    ends = log.groupBy("topic", "partition").agg(F.percentile("offset", F.lit(share)).cast("long").alias("position"))
    return ends.where("partition <> 1")


@pytest.mark.parametrize("share", [0.0, 0.6])
def test_runs_add_up_to_the_whole_job(spark, odd_dir, scratch, share):
    log = read_table(spark, odd_dir, "metric_log").cache()
    positions = _positions(spark, share, log)
    before = log.join(positions, ["topic", "partition"]).where("offset < position").select(*log.columns)
    first_end = log.groupBy("partition").agg(F.percentile("offset", F.lit(0.8)).alias("until"))
    part = log.join(first_end, "partition").where("offset < until").select(*log.columns)

    job = CatchUp(scratch)
    report = {r["partition"]: r for r in job.run(part, positions).collect()}
    job.run(log, positions)
    last = job.run(log, positions).collect()
    assert all(r["records"] == r["alerts"] == 0 and r["old_position"] == r["new_position"] for r in last)

    raised = job.job.result(spark)
    assert _identities(raised.unionByName(alerts.job_alerts(before).select(*raised.columns))) == \
        _identities(alerts.job_alerts(log))
    assert job.alert_records(spark).count() == raised.count()
    assert report[1]["old_position"] is None
    assert report[1]["records"] == part.where("partition = 1").select("offset").distinct().count()


def test_a_failed_run_is_repeated(spark, odd_dir, scratch, monkeypatch):
    log = read_table(spark, odd_dir, "metric_log").cache()
    half = log.join(log.groupBy("partition").agg(F.median("offset").alias("m")), "partition").where("offset < m").select(*log.columns)
    nowhere = _positions(spark, 0.0, log).limit(0)
    job = CatchUp(scratch)

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(job.job.marks, "write", lambda run, df: fail() if run else type(job.job.marks).write(job.job.marks, run, df))
        with pytest.raises(OSError):
            job.run(half, nowhere)
    assert job.alert_records(spark).count() > 0
    again = CatchUp(scratch)
    # More records have come meanwhile; the repeated run leaves them to the next one.
    repeated = again.run(log, nowhere)
    assert repeated.agg(F.sum("records")).first()[0] == half.select("partition", "offset").distinct().count()
    again.run(log, nowhere)
    assert _identities(again.job.result(spark)) == _identities(alerts.job_alerts(log))
    assert again.alert_records(spark).count() == again.job.result(spark).count()


def test_report_of_a_first_run(spark, tables_dir, scratch):
    log = read_table(spark, tables_dir, "metric_log")
    positions = group_positions(read_table(spark, tables_dir, "offset_commits"), ALERTING_GROUP, METRICS_TOPIC)
    got = {r["partition"]: r for r in CatchUp(scratch).run(log, positions).collect()}
    saved = {r["partition"]: r["position"] for r in positions.collect()}
    rows = brute.distinct_positions(arrow_rows(tables_dir, "metric_log"))
    earlier = log.join(positions, ["topic", "partition"]).where("offset < position").select(*log.columns)
    new = alerts.job_alerts(log).groupBy("partition").count().collect()
    old = {r["partition"]: r["count"] for r in alerts.job_alerts(earlier).groupBy("partition").count().collect()}
    raised = {r["partition"]: r["count"] - old.get(r["partition"], 0) for r in new}
    assert set(got) == {r["partition"] for r in rows} | set(saved)
    for partition, row in got.items():
        todo = [r for r in rows if r["partition"] == partition and r["offset"] >= saved.get(partition, -1)]
        assert row["old_position"] == saved.get(partition)
        assert row["records"] == len(todo)
        assert row["rejected"] == sum(brute.strict_metric(r["value"])[0] is not None for r in todo)
        assert row["new_position"] == (max(r["offset"] for r in todo) + 1 if todo else saved[partition])
        assert row["alerts"] == raised.get(partition, 0)
