"""Consumer-group positions: saved positions, lag, restart and live reads.

A group's saved position on a partition is the committed offset of its
latest commit (by commit time, ties by the larger offset); commits below 0
mean "no position" and are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricguard.operators.records import distinct_records, read_records
from metricguard.operators.replay import prefix_max

GROUP_KEYS = ["group_id", "topic", "partition"]


def saved_positions(commits: DataFrame) -> DataFrame:
    """Position, its commit time, commit count and whether the group ever moved back."""
    valid = commits.where(F.col("committed_offset") >= 0).select(
        *GROUP_KEYS, "committed_offset", "commit_time",
        F.unix_micros("commit_time").alias("_t"))
    # Highest offset committed strictly earlier: a commit below it moved back.
    earlier = (valid.groupBy(*GROUP_KEYS, "_t")
               .agg(F.min("committed_offset").alias("_low"), F.max("committed_offset").alias("_high")))
    earlier = prefix_max(earlier, GROUP_KEYS, "_t", "_high", "_before", inclusive=False, bits=64)
    moved = earlier.groupBy(*GROUP_KEYS).agg(
        F.max((F.col("_low") < F.col("_before")).cast("int")).alias("_moved"))
    latest = valid.groupBy(*GROUP_KEYS).agg(
        F.max_by(F.struct("committed_offset", "commit_time"),
                 F.struct("commit_time", "committed_offset")).alias("_last"),
        F.count(F.lit(1)).alias("commits"))
    return latest.join(moved, on=GROUP_KEYS, how="inner").select(
        *GROUP_KEYS, F.col("_last.committed_offset").alias("position"),
        F.col("_last.commit_time").alias("commit_time"), "commits",
        (F.coalesce("_moved", F.lit(0)) == 1).alias("moved_back"))


def group_positions(commits: DataFrame, group_id: str, topic: str | None = None) -> DataFrame:
    """topic, partition, position for one consumer group."""
    rows = commits.where(F.col("group_id") == F.lit(group_id))
    if topic is not None:
        rows = rows.where(F.col("topic") == F.lit(topic))
    return (rows.where(F.col("committed_offset") >= 0)
            .groupBy("topic", "partition")
            .agg(F.max_by("committed_offset", F.struct("commit_time", "committed_offset")).alias("position")))


def pending(envelopes: DataFrame, positions: DataFrame, from_earliest: bool) -> DataFrame:
    """Records at or after their partition's position, copies included.

    Partitions without a position start at the earliest record when
    ``from_earliest``, else at the end (no rows).
    """
    how = "left" if from_earliest else "inner"
    joined = envelopes.join(positions, on=["topic", "partition"], how=how)
    return joined.where(F.col("position").isNull() | (F.col("offset") >= F.col("position")))


def read_from_positions(envelopes: DataFrame, positions: DataFrame, from_earliest: bool) -> DataFrame:
    """Distinct records at or after their partition's position."""
    return read_records(pending(envelopes, positions, from_earliest), extra=("position",))


def consumer_lag(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Per saved position: records at or after it, the oldest of their times and
    the partition's end offset.  ``records`` holds topic, partition, offset,
    timestamp of every topic involved."""
    distinct = distinct_records(records.select("topic", "partition", "offset", "timestamp"))
    pos = positions.select(*GROUP_KEYS, "position")
    behind = (distinct.join(pos, on=["topic", "partition"])
              .where(F.col("offset") >= F.col("position"))
              .groupBy(*GROUP_KEYS)
              .agg(F.count(F.lit(1)).alias("behind"), F.min("timestamp").alias("oldest_unprocessed")))
    ends = distinct.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    return (pos.join(behind, on=GROUP_KEYS, how="left")
            .join(ends, on=["topic", "partition"], how="left")
            .select(*GROUP_KEYS, "position", F.coalesce("behind", F.lit(0)).alias("behind"),
                    "oldest_unprocessed", "end_offset"))
