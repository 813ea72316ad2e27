import os

from pyspark.sql import functions as F

import brute
from metricguard.functions.json import with_metric_decoded
from metricguard.plans import ingest, retention
from metricguard.operators import reshape as RS


def test_snapshot_fixture(spark):
    df = spark.createDataFrame([("h", 10.0, 50.0, [10.0, 90.0], 60.0, 70.0),
                                ("h", 11.0, None, None, 1.0, None),
                                ("g", 12.0, float("nan"), [None, -1.0], None, 2.0)],
                               "host string, timestamp double, cpu_total double, cpu_cores array<double>, ram double, disk double")
    rows = RS.snapshots_to_metrics(df).orderBy("snapshot_row", "seq").collect()
    got = [(r["snapshot_row"], r["seq"], r["component_id"]) for r in rows]
    assert got == [(1, 0, "CPU_TOTAL"), (1, 2, "CPU_1"), (1, 4, "DISK"),
                   (2, 0, "CPU_TOTAL"), (2, 1, "CPU_0"), (2, 2, "CPU_1"), (2, 3, "RAM"), (2, 4, "DISK"),
                   (3, 1, "RAM")]


def test_ingest_round_trip(spark, tables_dir):
    records = ingest.ingest_snapshots(spark, tables_dir)
    metrics = ingest.snapshots_to_metrics(spark, tables_dir)
    decoded = with_metric_decoded(records.select("snapshot_row", "seq", "partition", "key",
                                                 F.col("payload").cast("binary").alias("bytes")), "bytes", "d")
    joined = decoded.join(metrics, on=["snapshot_row", "seq"])
    bad = joined.where(F.col("d.reason").isNull() & (
        (F.col("d.value") != F.col("value")) | (F.col("d.component_id") != F.col("component_id"))
        | (F.col("d.event_time") != F.col("timestamp"))))
    assert bad.count() == 0
    # Law: strict decoding keeps every reading except NaN ones.
    rejected = joined.where(F.col("d.reason").isNotNull())
    assert rejected.where(~F.isnan("value")).count() == 0
    assert records.where(F.col("partition") != F.pmod(F.crc32(F.col("key").cast("binary")), F.lit(3))).count() == 0


def test_write_metrics_round_trip(spark, tables_dir):
    encoded = ingest.write_metrics(spark, tables_dir)
    back = with_metric_decoded(encoded.select("partition", "offset", F.col("payload").cast("binary").alias("bytes")),
                               "bytes", "d")
    from metricguard.plans import decoding
    original = decoding.decode_metrics(spark, tables_dir)
    joined = back.join(original, on=["partition", "offset"])
    assert joined.count() == original.count()
    assert joined.where(F.col("d.reason").isNotNull()).count() == 0
    differs = joined.where(~F.col("d.value").eqNullSafe(F.col("value")) | ~F.col("d.event_time").eqNullSafe(F.col("event_time"))
                           | (F.col("d.component_id") != F.col("component_id")))
    assert differs.count() == 0


def test_purge_writes_retained_records_once(spark, tables_dir, scratch):
    out = os.path.join(scratch, "metric_log.parquet")
    summary = retention.purge_table(spark, tables_dir, out).collect()[0]
    assert spark.read.parquet(out).count() == summary["kept"]
    again = retention.retention_purge(spark, scratch).collect()[0]
    assert again["removed"] == 0 and again["kept"] == summary["kept"]
    assert brute.same(float(summary["kept"] + summary["removed"]),
                      float(spark.read.parquet(os.path.join(tables_dir, "metric_log.parquet"))
                            .select("topic", "partition", "offset").distinct().count()))
