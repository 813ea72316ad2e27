"""Batch runs of the alerting job that take up where the last run stopped.

A job folder holds saved positions, stream time and open windows, versioned by
run.  A run first writes down up to which offset it will read, and its new
positions last: a run without them has not happened, and the next one repeats it
over the same records.  It then replaces whatever the failed run wrote, except
alerts that already are on the alerts topic, which stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricguard.streaming.jobs import AlertingHandler
from metricguard.streaming.state import VersionedTable

ENDS = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                     T.StructField("end", T.LongType())])
_PARTITION = ["topic", "partition"]


class CatchUp:
    """The alerting job run now and then over a growing topic dump.

    ``alerts_topic`` is the folder that gets each alert once, as a keyed JSON
    record; by default it lies in the job folder ``work_dir``, which only one run
    at a time may use."""

    def __init__(self, work_dir: str, alerts_topic: str | None = None):
        self.work_dir = work_dir.rstrip("/")
        self.job = AlertingHandler(self.work_dir, alerts_topic=alerts_topic or f"{self.work_dir}/out/topic")
        self.ends = VersionedTable(f"{self.work_dir}/state/ends", ENDS)

    def run(self, log: DataFrame, first_positions: DataFrame) -> DataFrame:
        """Process the records of ``log`` that no earlier run has, and report on them.

        ``first_positions`` (topic, partition, position) says where the first run
        begins; a partition without one begins at its earliest record.  Records before
        the positions raise no alert again, but count towards windows and stream time.

        The report has a row for each partition with records or a position:
        ``old_position``, ``records``, ``rejected``, ``alerts`` and ``new_position``."""
        spark = log.sparkSession
        done = self.job.marks.last_version(spark)
        if done is None:
            self._begin(log, first_positions)
            done = 0
        run = done + 1
        old = self.job.marks.read(spark, run).select(*_PARTITION, (F.col("mark") + 1).alias("old_position"))
        if self.ends.last_version(spark) != run:
            self.ends.write(run, log.groupBy(*_PARTITION).agg((F.max("offset") + 1).alias("end")))
        pending = (log.join(F.broadcast(self.ends.read(spark, run + 1)), _PARTITION).join(F.broadcast(old), _PARTITION, "left")
                   .where((F.col("offset") >= F.coalesce("old_position", "offset")) & (F.col("offset") < F.col("end"))))
        self.job(pending.select(*log.columns), run)
        return self._report(pending, old, run)

    def _begin(self, log: DataFrame, positions: DataFrame) -> None:
        """Save the state that the records before ``positions`` leave, as run 0."""
        positions = positions.select(*_PARTITION, "position")
        earlier = log.join(F.broadcast(positions), _PARTITION).where(F.col("offset") < F.col("position")).select(*log.columns)
        self.job.begin_after(earlier, 0)
        self.job.marks.write(0, positions.select(
            *_PARTITION, (F.col("position") - 1).alias("mark"), F.lit(0).cast("long").alias("skipped")))

    def _report(self, pending: DataFrame, old: DataFrame, run: int) -> DataFrame:
        spark = pending.sparkSession
        records = pending.select(*_PARTITION, "offset").distinct().groupBy("partition").agg(
            F.count(F.lit(1)).alias("records"))
        rejected = self.job.rejected.read_batch(spark, run, T.StructType([
            T.StructField("partition", T.IntegerType())])).groupBy("partition").agg(F.count(F.lit(1)).alias("rejected"))
        alerts = self.job.raised(spark, run).groupBy("partition").agg(F.count(F.lit(1)).alias("alerts"))
        new = self.job.marks.read(spark, run + 1).select("partition", (F.col("mark") + 1).alias("new_position"))
        rows = new.join(old.drop("topic"), "partition", "left")
        for counts in (records, rejected, alerts):
            rows = rows.join(counts, "partition", "left")
        return rows.select("partition", "old_position", *[
            F.coalesce(name, F.lit(0)).alias(name) for name in ("records", "rejected", "alerts")], "new_position")

    def alert_records(self, spark) -> DataFrame:
        """All records this job has put on the alerts topic: key and JSON value."""
        return spark.read.parquet(self.job.topic.root).select(
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
