"""Streams must end with exactly the batch jobs' results, also when stopped
and restarted part-way (input split into files in offset order)."""

import collections
import contextlib
import math
import os
import threading
import time

import pyarrow.parquet as pq
import pytest

import brute
from metricguard.plans import alerts, dashboard, windows
from metricguard.streaming import jobs, runs


def _rows(df):
    # Messages embed unrounded averages, whose last digits depend on summation order.
    df = df.drop("message")

    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 6)
        if isinstance(v, dict):
            return tuple(sorted(v.items()))
        return v
    return sorted(tuple(norm(r[c]) for c in df.columns) for r in df.collect())


def _split(src: str, dest: str, parts: int, order: list[str]) -> list[str]:
    """Write the table as ``parts`` files in ``order`` (one offset range each)."""
    table = pq.read_table(src).sort_by([(c, "ascending") for c in order])
    step = math.ceil(table.num_rows / parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        # Streams take files by their time of change, which could be equal.
        os.utime(path, (time.time() - parts + i,) * 2)
        paths.append(path)
    return paths


def _staged(scratch, tables_dir, name, order, parts=4):
    staging = os.path.join(scratch, "staging")
    live = os.path.join(scratch, "live")
    os.makedirs(staging)
    os.makedirs(live)
    files = _split(os.path.join(tables_dir, f"{name}.parquet"), staging, parts, order)
    return files, live


def _run_in_two_legs(spark, scratch, files, live, reader, handler_factory):
    """Process the first half of the files, stop, then resume with the rest."""
    work = os.path.join(scratch, "work")
    half = len(files) // 2
    for leg in (files[:half], files[half:]):
        for f in leg:
            os.link(f, os.path.join(live, os.path.basename(f)))
        handler = handler_factory(work)
        runs.run_to_end(reader(spark, live, 1), handler, work)
    return handler


def _host_alerts(rows):
    """Alerts by host and rule: windows of single hosts under the partition's stream time."""
    times, readings = collections.defaultdict(list), brute.decoded_readings(rows)
    for r in readings:
        if r["value"] > 95 and r["component_id"] in ("RAM", "DISK"):
            times[r["host"], "capacity_instant"].append(r["record_us"])
    names = {r["record_key"] for r in readings}
    # A key that carries the host keeps hosts apart without touching stream time.
    apart = [r | {"record_key": None if r["record_key"] is None else (r["host"], r["record_key"])} for r in readings]
    assert None in names
    for seconds, grace in ((40, 15), (3600, 1)):
        for (_, (host, key), start), (_, _, low, high, average) in brute.replay(apart, seconds, grace)[1].items():
            core = key.startswith("CPU_") and key != "CPU_TOTAL"
            tests = {"memory_pressure": key == "RAM" and average > 80} if seconds == 3600 else {
                "cpu_overload": key == "CPU_TOTAL" and average > 85, "core_saturation": core and average > 90,
                "core_flapping": core and high - low > 80}
            for rule in tests:
                if tests[rule]:
                    times[host, rule].append(start)
    return {key: (len(found), min(found)) for key, found in times.items()}


@pytest.mark.parametrize("interrupted", ["alerting", "archive"])
def test_metrics_to_archive_after_a_failure(spark, odd_dir, scratch, monkeypatch, interrupted):
    """Either stage fails at the end of a batch, with all its output written, and starts again."""
    handler = {"alerting": jobs.AlertingHandler, "archive": jobs.ArchiveHandler}[interrupted]
    with monkeypatch.context() as broken:
        def fail(self, spark, fresh, batch_id, process=handler.process):
            process(self, spark, fresh, batch_id)
            raise OSError("made up for the test")
        broken.setattr(handler, "process", fail)
        with pytest.raises(Exception, match="made up"):
            runs.stream_metrics_to_archive(spark, odd_dir, scratch)
    archived = runs.stream_metrics_to_archive(spark, odd_dir, scratch)
    expected = alerts.alerting_job(spark, odd_dir)
    fields = ["record_key", "component_id", "severity"]
    assert _rows(archived.select(*fields).fillna("-")) == _rows(expected.select(*fields).fillna("-"))
    assert {r["source"] for r in archived.collect()} == {"fleet-monitor"}


def test_rows_below_the_mark_are_counted(spark, odd_dir, scratch):
    batch = spark.read.parquet(os.path.join(odd_dir, "metric_log.parquet"))
    handler = jobs.DashboardHandler(scratch, views=("counts",))
    handler(batch, 0)
    assert {row["skipped"] for row in handler.skipped(spark).collect()} == {0}
    handler(batch, 1)
    assert sum(row["skipped"] for row in handler.skipped(spark).collect()) == batch.count()
    assert _rows(handler.throughput(spark)) == _rows(dashboard.throughput(spark, odd_dir))


@pytest.mark.parametrize("stream,batch", [
    (runs.stream_hourly_memory, lambda s, d: alerts.alerting_job(s, d).where("rule = 'memory_pressure'")),
    (runs.stream_instant_alerts, alerts.alert_instant_capacity),
    (runs.stream_message_count, dashboard.throughput),
])
def test_single_pass_streams(spark, small_dir, stream, batch):
    assert _rows(stream(spark, small_dir)) == _rows(batch(spark, small_dir))
