"""An hourly history of readings that outlives the topic's retention.

A history folder holds what each run has added: counts and sums by host, component and
hour, and fingerprints of the records behind them.  The new read positions are written
last.  A run without them has not happened: its additions are not read, and the next
run replaces them.  Late readings add to hours that earlier runs have stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricguard.operators.decode import valid_readings
from metricguard.operators.records import materialize
from metricguard.streaming.state import BatchOutput, VersionedTable

_PARTITION = ["topic", "partition"]
_POSITIONS = T.StructType().add("topic", "string").add("partition", "integer").add("position", "long")
_HOURS = (T.StructType().add("host", "string").add("record_key", "string").add("hour_start", "timestamp").add("readings", "long")
          .add("sum", "double").add("min", "double").add("max", "double").add("batch", "long"))
_SEEN = (T.StructType().add("topic", "string").add("partition", "integer").add("second", "long")
         .add("fingerprint", "string").add("batch", "long"))


class MetricHistory:
    """The history in the folder ``work_dir``, which only one run at a time may use."""

    def __init__(self, work_dir: str):
        work_dir = work_dir.rstrip("/")
        self.positions = VersionedTable(f"{work_dir}/positions", _POSITIONS)
        self.hours = BatchOutput(f"{work_dir}/hours")
        self.seen = BatchOutput(f"{work_dir}/seen")

    def run(self, log: DataFrame) -> None:
        """Add the records of ``log`` that no earlier run has taken.

        A record sent again, with the key and value of an earlier one in its partition, is
        the same reading, also if an earlier run took the first one."""
        spark = log.sparkSession
        run = (self.positions.last_version(spark) or 0) + 1
        old = self.positions.read(spark, run)
        ends = materialize(log.groupBy(*_PARTITION).agg((F.max("offset") + 1).alias("end")))
        fresh = materialize(self._unseen(_first_sent(_unread(log, old, ends)), run))
        hour = F.date_trunc("hour", "record_time").alias("hour_start")
        self.hours.write(run, fresh.groupBy("host", "record_key", hour).agg(
            F.count(F.lit(1)).alias("readings"), F.sum("value").alias("sum"), F.min("value").alias("min"), F.max("value").alias("max")))
        # In order of time, so that later runs can skip most of these files' row groups.
        self.seen.write(run, fresh.select(*_PARTITION, "second", "fingerprint").sortWithinPartitions("second"))
        self.positions.write(run, old.join(ends, _PARTITION, "full").select(
            *_PARTITION, F.greatest("position", "end").alias("position")))

    def _unseen(self, readings: DataFrame, run: int) -> DataFrame:
        if run == 1:
            return readings
        readings = materialize(readings)
        # Equal payloads have equal sample times.
        first, last = readings.agg(F.min("second"), F.max("second")).first()
        seen = self.seen.read(readings.sparkSession, _SEEN).where(
            (F.col("batch") < run) & F.col("second").between(F.lit(first), F.lit(last)))
        return readings.join(seen, [*_PARTITION, "second", "fingerprint"], "left_anti")

    def history(self, spark: SparkSession) -> DataFrame:
        """Readings, min, max and average per host, record key and hour."""
        done = self.positions.last_version(spark) or 0
        return (self.hours.read(spark, _HOURS).where(F.col("batch") <= done).groupBy("host", "record_key", "hour_start")
                .agg(F.sum("readings").alias("readings"), F.min("min").alias("min"), F.max("max").alias("max"),
                     (F.sum("sum") / F.sum("readings")).alias("average")))


def _unread(log: DataFrame, positions: DataFrame, ends: DataFrame) -> DataFrame:
    """Records from their partition's position, if it has one, up to its end.

    A topic has few partitions.  A shuffle by them would put all records into as few
    tasks, so the small tables are sent to the records."""
    return log.join(F.broadcast(ends), _PARTITION).join(F.broadcast(positions), _PARTITION, "left").where(
        (F.col("offset") >= F.coalesce("position", "offset")) & (F.col("offset") < F.col("end")))


def _first_sent(records: DataFrame) -> DataFrame:
    """Valid readings other than NaN with a record key; of records sent again, the first."""
    first = F.min(F.struct("offset", "timestamp", "headers")).alias("first")
    sent = records.groupBy(*_PARTITION, "key", "value").agg(first).select(*_PARTITION, "key", "value", "first.*")
    key = F.sha2("key", 256).cast("binary")
    sent = sent.where("key is not null and value is not null").withColumn("fingerprint", F.sha2(F.concat(key, "value"), 256))
    second = F.coalesce(F.floor("event_time"), F.lit(0)).alias("second")
    return valid_readings(sent, with_host=True, extra=("fingerprint",)).where(~F.isnan("value")).select(
        *_PARTITION, "host", "record_key", "record_time", "value", second, "fingerprint")
