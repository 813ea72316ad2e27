import math

from pyspark.sql import functions as F

import brute
from conftest import arrow_rows
from helpers import envelopes
from metricguard.operators import decode as D
from metricguard.plans import decoding
from metricguard.functions.json import with_metric_decoded, with_metric_decoded_leniently

BASE = b'{"timestamp":1.5,"component_id":"RAM","value":96.0,"unit":"%"}'

# Made-up payloads covering every acceptance rule of the strict and lenient readers.
CASES = [
    BASE,
    b'{"timestamp":1.5,"component_id":"RAM","value":96.0,"unit":"%","extra":{"a":[1]}}',
    b'{"timestamp":1.5,"component_id":"RAM","value":96,"unit":"%"}',
    b'{"timestamp":1.5,"component_id":"RAM","value":96.0}',
    b'{"timestamp":1.5,"component_id":"RAM","unit":"%"}',
    b'{"timestamp":1.5,"component_id":"RAM","value":"96.0","unit":"%"}',
    b'{"timestamp":"1.5","component_id":"RAM","value":"1e2","unit":"%"}',
    b'{"timestamp":1.5,"component_id":"RAM","value":"high","unit":"%"}',
    b'{"timestamp":1.5,"component_id":"RAM","value":null,"unit":"%"}',
    b'{"timestamp":1.5,"component_id":"RAM","value":NaN,"unit":"%"}',
    b'{"timestamp":1.5,"component_id":"RAM","value":-Infinity,"unit":"%"}',
    b'{"timestamp":1.5,"component_id":7,"value":96.0,"unit":"%"}',
    b'{"timestamp":1.5,"component_id":"RAM","value":1.0,"value":96.5,"unit":"%"}',
    b"{'timestamp':1.5,'component_id':'RAM','value':96.0,'unit':'%'}",
    BASE + b" x",
    BASE + b"]",
    BASE + b"  \n",
    BASE + b"{}",
    b"[" + BASE + b"]",
    BASE[:20],
    b"",
    None,
    b'{"timestamp":1.5,"component_id":"\xff\xfeRAM","value":1.0,"unit":"%"}',
    b'{"timestamp":true,"component_id":"RAM","value":96.0,"unit":"%"}',
    b'{"timestamp":1.5,"component_id":"RAM","value":[1],"unit":"%"}',
    b'{"timestamp":1.5,"component_id":"RAM","value":96.0,"unit":5}',
    b'{"timestamp":1.5,"component_id":null,"value":96.0,"unit":"%"}',
    b'  {"timestamp":1.5,"component_id":" RAM","value":96.0,"unit":"%"}',
    b'{"timestamp":1.5,"component_id":"RAM","value":"NaN","unit":"%"}',
    b'{"timestamp":1.5,"component_id":"s: NaN, x","value":2,"unit":"%"}',
]


def test_strict_and_lenient_match_plain_python(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(CASES)], "i int, v binary")
    rows = with_metric_decoded_leniently(with_metric_decoded(df, "v", "d"), "v", "l").orderBy("i").collect()
    for r in rows:
        reason, fields = brute.strict_metric(r["v"])
        assert r["d"]["reason"] == reason, (r["v"], r["d"])
        if reason is None:
            got = (r["d"]["event_time"], r["d"]["component_id"], r["d"]["value"], r["d"]["unit"])
            exp = (fields["event_time"], fields["component_id"], fields["value"], fields["unit"])
            assert brute.same(got, exp), (r["v"], got, exp)
        exp_l = brute.lenient_metric(r["v"])
        got_l = None if r["l"] is None else (r["l"]["component_id"], r["l"]["value"], r["l"]["has_value"])
        assert (exp_l is None and got_l is None) or brute.same(tuple(got_l), tuple(exp_l)), (r["v"], got_l, exp_l)


def test_strict_reasons(spark):
    df = spark.createDataFrame([(c,) for c in CASES], "v binary")
    reasons = {r["v"]: r["reason"] for r in
               with_metric_decoded(df, "v", "d").select("v", "d.reason").collect()}
    assert reasons[BASE] is None
    assert reasons[None] == "null"
    assert reasons[b""] == "empty"
    assert reasons[CASES[22]] == "not_utf8"
    assert reasons[BASE + b" x"] == "syntax"
    assert reasons[BASE + b"]"] == "syntax"
    assert reasons[b"[" + BASE + b"]"] == "syntax"
    assert reasons[CASES[3]] == "missing_field"
    assert reasons[CASES[11]] == "wrong_type"
    assert reasons[BASE + b"  \n"] is None


def test_decode_tables_match_brute_force(spark, tables_dir):
    rows = arrow_rows(tables_dir, "metric_log")
    distinct = brute.distinct_positions(rows)
    valid = decoding.decode_metrics(spark, tables_dir).collect()
    rejected = decoding.rejected_metrics(spark, tables_dir).collect()
    exp_valid = {(r["topic"], r["partition"], r["offset"]) for r in distinct
                 if brute.strict_metric(r["value"])[0] is None}
    got_valid = {(r["topic"], r["partition"], r["offset"]) for r in valid}
    assert got_valid == exp_valid
    assert len(valid) == len(got_valid)
    exp_rej = {(r["topic"], r["partition"], r["offset"]): brute.strict_metric(r["value"])[0]
               for r in distinct if brute.strict_metric(r["value"])[0] is not None}
    assert {(r["topic"], r["partition"], r["offset"]): r["reason"] for r in rejected} == exp_rej
    # Law: the two outputs partition the distinct records.
    assert len(valid) + len(rejected) == len(distinct)


def test_quarantine_and_lenient_counts(spark, tables_dir):
    distinct = brute.distinct_positions(arrow_rows(tables_dir, "metric_log"))
    q = decoding.quarantine_metrics(spark, tables_dir)
    counts = {r["status"]: r["n"] for r in q.groupBy("status").agg(F.count("*").alias("n")).collect()}
    assert sum(counts.values()) == len(distinct)
    assert q.where("record_time is null").count() == 0
    lenient = decoding.decode_metrics_lenient(spark, tables_dir).collect()
    exp = {(r["partition"], r["offset"]): brute.lenient_metric(r["value"]) for r in distinct}
    exp = {k: v for k, v in exp.items() if v is not None}
    got = {(r["partition"], r["offset"]): (r["component_id"], r["value"], r["has_value"]) for r in lenient}
    assert got.keys() == exp.keys()
    assert all(brute.same(tuple(got[k]), tuple(exp[k])) for k in got)


def test_classify_and_mismatch(spark):
    rows = [("CPU_TOTAL", b'{"timestamp":1,"component_id":"CPU_TOTAL","value":1,"unit":"%"}', 0, 1, 0),
            ("CPU_TEMP", b'{"timestamp":1,"component_id":"CPUX","value":1,"unit":"%"}', 0, 2, 0),
            ("ram", b'{"timestamp":1,"component_id":"RAM","value":1,"unit":"%"}', 0, 3, 0),
            ("RAM ", b'{"timestamp":1,"component_id":"RAM","value":1,"unit":"%"}', 0, 4, 0),
            (None, b'{"timestamp":1,"component_id":"DISK","value":1,"unit":"%"}', 0, 5, 0),
            ("DISK", b'{"timestamp":1,"component_id":"DISK","value":1,"unit":"%"}', 0, 6, 0)]
    decoded = D.decode_metrics(envelopes(spark, rows))
    classes = {r["offset"]: (r["key_class"], r["payload_class"])
               for r in D.classify_components(decoded).collect()}
    assert classes == {1: ("cpu_total", "cpu_total"), 2: ("core", "other"), 3: ("other", "ram"),
                       4: ("other", "ram"), 5: ("other", "disk"), 6: ("disk", "disk")}
    kinds = {r["offset"]: r["kind"] for r in D.key_payload_mismatch(decoded).collect()}
    assert kinds == {2: "other", 3: "case_or_space", 4: "case_or_space", 5: "null_key"}


def test_no_trailing_text_is_accepted_even_after_a_closing_bracket(spark):
    df = spark.createDataFrame([(BASE + b'],"x"]',), (BASE + b"\t",)], "v binary")
    got = [r[0] for r in with_metric_decoded(df, "v", "d").select("d.reason").collect()]
    assert got == ["syntax", None]
    assert not math.isnan(1.0)


def test_decode_quality_by_host(spark, tables_dir):
    rows = decoding.decode_quality_by_host(spark, tables_dir).collect()
    distinct = brute.distinct_positions(arrow_rows(tables_dir, "metric_log"))
    assert sum(r["records"] for r in rows) == len(distinct)
    by_host = {}
    for r in rows:
        by_host.setdefault(r["host"], 0.0)
        by_host[r["host"]] += r["share"]
    assert all(abs(v - 1.0) < 1e-9 for v in by_host.values())
    exp = {}
    for r in distinct:
        reason = brute.strict_metric(r["value"])[0] or "valid"
        key = (brute.host_of(r["headers"]), reason)
        exp[key] = exp.get(key, 0) + 1
    got = {}
    for r in rows:
        got[(r["host"], r["outcome"])] = got.get((r["host"], r["outcome"]), 0) + r["records"]
    assert got == exp


def test_write_quarantine_splits_every_record(spark, tables_dir, scratch):
    import os
    readings, quarantine = os.path.join(scratch, "readings"), os.path.join(scratch, "quarantine")
    decoding.write_quarantine(spark, tables_dir, readings, quarantine)
    distinct = brute.distinct_positions(arrow_rows(tables_dir, "metric_log"))
    n_readings = spark.read.parquet(readings).count()
    rejected = spark.read.parquet(quarantine)
    assert rejected.where("reason is null").count() == 0
    assert n_readings + rejected.count() == len(distinct)
