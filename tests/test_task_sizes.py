"""Rows of a topic must stay spread over tasks, also if it has a single partition."""

import pytest
from pyspark.sql import functions as F

from helpers import envelopes, payload
from metricguard.sources.tables import read_table
from metricguard.streaming import history, jobs


@pytest.fixture
def log(spark):
    return envelopes(spark, [("RAM", payload("RAM", n), 0, n, n) for n in range(40)]).repartition(4)


def _tasks(rows):
    return rows.select(F.spark_partition_id()).distinct().count()


def test_rows_beyond_the_marks_stay_spread_out(spark, log):
    fresh = jobs.fresh_rows(log, spark.createDataFrame([], jobs.MARKS), ["topic", "partition"], "offset")
    assert fresh.count() == 40 and _tasks(fresh) == 4


def test_unread_records_of_the_history_stay_spread_out(spark, log):
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end")).checkpoint()
    unread = history._unread(log, spark.createDataFrame([], history._POSITIONS), ends)
    assert unread.count() == 40 and _tasks(unread) == 4


def test_tasks_take_a_bounded_part_of_a_topic(spark, scratch):
    files = 40  # each counts as 4 MB at least
    rows = envelopes(spark, [("RAM", payload("RAM", n), 0, n, n) for n in range(files)])
    rows.repartitionByRange(files, "offset").write.parquet(f"{scratch}/metric_log.parquet")
    assert read_table(spark, scratch, "metric_log").rdd.getNumPartitions() >= files * 4 / 16
