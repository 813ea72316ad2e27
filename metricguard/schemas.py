"""Declared schemas of every input table and of the main outputs.

Nothing is inferred: readers pass these to ``spark.read.schema``.
"""

from pyspark.sql import types as T

HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

# A topic dump: the columns of Spark's Kafka source.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])

HOST_SNAPSHOT = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("cpu_total", T.DoubleType()),
    T.StructField("cpu_cores", T.ArrayType(T.DoubleType())),
    T.StructField("ram", T.DoubleType()),
    T.StructField("disk", T.DoubleType()),
])

ARCHIVE_LINE = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("line", T.StringType()),
])

OFFSET_COMMIT = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_time", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

ALERT_RULE = T.StructType([
    T.StructField("rule_name", T.StringType()),
    T.StructField("components", T.StringType()),
    T.StructField("component_prefix", T.StringType()),
    T.StructField("component_except", T.StringType()),
    T.StructField("statistic", T.StringType()),
    T.StructField("window_seconds", T.IntegerType()),
    T.StructField("grace_seconds", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("severity", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
])

TABLE_SCHEMAS = {
    "metric_log": ENVELOPE,
    "alert_log": ENVELOPE,
    "host_snapshots": HOST_SNAPSHOT,
    "archive_lines": ARCHIVE_LINE,
    "offset_commits": OFFSET_COMMIT,
    "alert_rules": ALERT_RULE,
}

# One row per alert, whatever rule raised it.
ALERT_COLUMNS = ["rule", "severity", "partition", "offset", "record_key", "component_id",
                 "window_start", "window_end", "observed", "message"]
