"""Jobs that turn snapshots and readings into keyed topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricguard.operators import reshape as RS
from metricguard.operators.decode import decode_metrics
from metricguard.sources.tables import read_table

SNAPSHOTS_TO_METRICS_SQL = """
WITH s AS (
  SELECT *, row_number() OVER (ORDER BY host NULLS FIRST, "timestamp" NULLS FIRST,
                                         cpu_total NULLS FIRST, ram NULLS FIRST, disk NULLS FIRST,
                                         cpu_cores NULLS FIRST) AS snapshot_row,
         coalesce(len(cpu_cores), 0) AS n
  FROM host_snapshots
), readings AS (
  SELECT host, "timestamp", snapshot_row, 0 AS seq, 'CPU_TOTAL' AS component_id, cpu_total AS value FROM s
  UNION ALL
  SELECT host, "timestamp", snapshot_row, i AS seq, 'CPU_' || CAST(i - 1 AS VARCHAR), cpu_cores[i]
  FROM s, range(1, n + 1) AS t(i)
  UNION ALL
  SELECT host, "timestamp", snapshot_row, n + 1, 'RAM', ram FROM s
  UNION ALL
  SELECT host, "timestamp", snapshot_row, n + 2, 'DISK', disk FROM s
)
SELECT host, "timestamp", snapshot_row, CAST(seq AS INTEGER) AS seq, component_id, value, '%' AS unit
FROM readings WHERE value IS NOT NULL
"""


def snapshots_to_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One metric reading per component of each host snapshot."""
    return RS.snapshots_to_metrics(read_table(spark, tables_dir, "host_snapshots"))


def ingest_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot readings as keyed records for the metrics topic."""
    return RS.ingest_snapshots(snapshots_to_metrics(spark, tables_dir))


def write_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded readings re-encoded as keyed records with a stable partition."""
    return RS.encode_metrics(decode_metrics(read_table(spark, tables_dir, "metric_log")))


def write_records(records: DataFrame, folder: str, partition_column: str) -> None:
    """Append keyed records to a folder partitioned like the topic."""
    records.write.mode("append").partitionBy(partition_column).parquet(folder)
