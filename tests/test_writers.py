import os

from pyspark.sql import functions as F

from metricguard.functions.json import with_alert_decoded, with_metric_decoded
from metricguard.plans import alerts, ingest
from metricguard.sources.tables import read_table
from metricguard.streaming.catch_up import CatchUp


def test_record_writers_round_trip(spark, small_dir, scratch):
    records = ingest.write_metrics(spark, small_dir)
    folder = os.path.join(scratch, "metrics")
    ingest.write_records(records, folder, "target_partition")
    stored = spark.read.parquet(folder)
    assert stored.count() == records.count()
    decoded = with_metric_decoded(stored.select(F.col("payload").cast("binary").alias("b")), "b", "d")
    assert decoded.where(F.col("d.reason").isNotNull()).count() == 0
    log = read_table(spark, small_dir, "metric_log")
    nowhere = spark.createDataFrame([], "topic string, partition int, position long")
    job = CatchUp(os.path.join(scratch, "alerting"))
    job.run(log, nowhere)
    sent = job.alert_records(spark)
    assert sent.count() == alerts.alerting_job(spark, small_dir).count()
    valid = with_alert_decoded(sent.select(F.col("value").cast("binary").alias("b")), "b", "a")
    assert valid.where(F.col("a").isNull()).count() == 0
