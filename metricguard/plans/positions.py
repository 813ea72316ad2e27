"""Jobs over consumer-group commits: positions, lag, restart and live reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricguard.operators import positions as P
from metricguard.operators.records import distinct_records
from metricguard.sources.tables import read_table

METRICS_TOPIC = "system_metrics"
ALERTING_GROUP = "alert-engine"
DASHBOARD_GROUP = "dashboard-live"

SAVED_POSITIONS_SQL = """
WITH c AS (
  SELECT * FROM offset_commits WHERE committed_offset >= 0
), o AS (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                        ORDER BY commit_time, committed_offset) AS prev,
         row_number() OVER (PARTITION BY group_id, topic, "partition"
                            ORDER BY commit_time DESC, committed_offset DESC) AS rn
  FROM c
)
SELECT group_id, topic, "partition",
       max(CASE WHEN rn = 1 THEN committed_offset END) AS position,
       max(CASE WHEN rn = 1 THEN commit_time END) AS commit_time,
       count(*) AS commits,
       coalesce(bool_or(committed_offset < prev), false) AS moved_back
FROM o GROUP BY group_id, topic, "partition"
"""

ALERTING_RESTART_SQL = """
WITH p AS (
  SELECT "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS position
  FROM offset_commits
  WHERE group_id = 'alert-engine' AND topic = 'system_metrics' AND committed_offset >= 0
  GROUP BY "partition"
), r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM metric_log
)
SELECT r."partition", r."offset", r."timestamp" AS record_time, p.position
FROM r LEFT JOIN p ON r."partition" = p."partition"
WHERE r.topic = 'system_metrics' AND (p.position IS NULL OR r."offset" >= p.position)
"""

CONSUMER_LAG_SQL = """
WITH c AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (commit_time, committed_offset)) AS position
  FROM offset_commits WHERE committed_offset >= 0
  GROUP BY group_id, topic, "partition"
), r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM metric_log
  UNION
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM alert_log
), e AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM r GROUP BY topic, "partition"
)
SELECT c.group_id, c.topic, c."partition", c.position,
       (SELECT count(*) FROM r WHERE r.topic = c.topic AND r."partition" = c."partition"
                                 AND r."offset" >= c.position) AS behind,
       (SELECT min(r."timestamp") FROM r WHERE r.topic = c.topic AND r."partition" = c."partition"
                                          AND r."offset" >= c.position) AS oldest_unprocessed,
       e.end_offset
FROM c LEFT JOIN e ON c.topic = e.topic AND c."partition" = e."partition"
"""


def _commits(spark, tables_dir):
    return read_table(spark, tables_dir, "offset_commits")


def saved_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current position of every consumer group and partition."""
    return P.saved_positions(_commits(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unprocessed records and the oldest of their times, per saved position."""
    records = read_table(spark, tables_dir, "metric_log").unionByName(
        read_table(spark, tables_dir, "alert_log"))
    return P.consumer_lag(P.saved_positions(_commits(spark, tables_dir)), records)


def read_metrics_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the dashboard reads from its own saved positions (none where unsaved)."""
    positions = P.group_positions(_commits(spark, tables_dir), DASHBOARD_GROUP, METRICS_TOPIC)
    rows = P.read_from_positions(read_table(spark, tables_dir, "metric_log")
                                 .where(F.col("topic") == METRICS_TOPIC), positions, from_earliest=False)
    return rows.select("partition", "offset", "record_time", "record_key", "payload")


def alerting_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the alerting group still has to process (from the earliest where unsaved)."""
    positions = P.group_positions(_commits(spark, tables_dir), ALERTING_GROUP, METRICS_TOPIC)
    rows = P.pending(read_table(spark, tables_dir, "metric_log")
                     .where(F.col("topic") == METRICS_TOPIC), positions, from_earliest=True)
    return distinct_records(rows.select(
        "topic", "partition", "offset", F.col("timestamp").alias("record_time"), "position")).drop("topic")
