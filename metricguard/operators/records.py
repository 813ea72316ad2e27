"""Topic records: one row per (topic, partition, offset), with text columns.

Dumps of a topic can hold the same record more than once at one position (a
mirror re-export); such rows are exact copies and count once.  Retried sends
are different records at new offsets and are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricguard.functions.text import header_value, utf8_text
from metricguard.session import ensure_checkpoint_dir

POSITION = ["topic", "partition", "offset"]


def _groupable(dt: T.DataType) -> bool:
    if isinstance(dt, (T.MapType, T.VariantType)):
        return False
    if isinstance(dt, T.StructType):
        return all(_groupable(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _groupable(dt.elementType)
    return True


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one row per topic position.

    Rows at one position are exact copies, so when every column can be a
    grouping key the whole row is de-duplicated (a hash aggregate); otherwise
    one row is kept per position.  Either way Spark removes copies inside
    each task before the shuffle, so even a record copied a great many times
    sends at most one row per task across the network.
    """
    if all(_groupable(f.dataType) for f in df.schema.fields):
        return df.distinct()
    return df.dropDuplicates(POSITION)


def record_key(df: DataFrame) -> Column:
    return utf8_text(df["key"])


def with_record_text(df: DataFrame) -> DataFrame:
    """Add record_key, payload, record_time and host to envelope rows."""
    return df.select(
        "*",
        utf8_text(F.col("key")).alias("record_key"),
        utf8_text(F.col("value")).alias("payload"),
        F.col("timestamp").alias("record_time"),
        header_value(F.col("headers"), "host").alias("host"),
    )


def read_records(envelopes: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct record with its envelope as text.

    Columns: topic, partition, offset, record_time, record_key, payload, host and ``extra``.
    """
    rows = with_record_text(envelopes).select(
        "topic", "partition", "offset", "record_time", "record_key", "payload", "host", *extra)
    return distinct_records(rows)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for a job that reads it in several passes.

    Written to the shared checkpoint folder (``spark.checkpoint.dir``), which
    cuts the lineage, so a lost executor does not re-run the scan and JSON
    decoding; kept in memory and on local disk if no such folder is set.
    """
    if ensure_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist()
