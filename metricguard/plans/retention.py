"""Retention jobs for the stored metrics topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricguard.operators import retention as RT
from metricguard.sources.tables import read_table

RETAIN_RECENT_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset", min("timestamp") AS "timestamp"
  FROM metric_log GROUP BY topic, "partition", "offset"
)
SELECT * FROM r
WHERE "timestamp" >= (SELECT max("timestamp") FROM metric_log) - INTERVAL 24 HOUR
"""

RETENTION_PURGE_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset", min("timestamp") AS "timestamp"
  FROM metric_log GROUP BY topic, "partition", "offset"
), a AS (SELECT max("timestamp") AS as_of FROM metric_log)
SELECT a.as_of, a.as_of - INTERVAL 24 HOUR AS cutoff,
       count(*) FILTER (WHERE r."timestamp" >= a.as_of - INTERVAL 24 HOUR) AS kept,
       count(*) FILTER (WHERE r."timestamp" < a.as_of - INTERVAL 24 HOUR) AS removed
FROM r, a GROUP BY a.as_of
"""


def retain_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records of the last 24 hours before the newest record."""
    return RT.retain_recent(read_table(spark, tables_dir, "metric_log"))


def retention_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What 24-hour retention keeps and removes (one row)."""
    return RT.retention_summary(read_table(spark, tables_dir, "metric_log"))


def purge_table(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Write the retained metric records (one per position) to ``output_path``
    and return the summary of the purge.  Writing the retained rows to a new
    location and swapping it in is how a file-based topic store is purged."""
    log = read_table(spark, tables_dir, "metric_log")
    summary = RT.retention_summary(log)
    RT.retained_rows(log).write.mode("errorifexists").parquet(output_path)
    return summary
