"""Decoding metric records: strict (alerting), lenient (dashboard), quarantine.

Copied records are removed before they are decoded: the shuffle this takes also
spreads the decoding over the cluster, however the topic's files are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricguard.functions.components import component_class
from metricguard.functions.json import keep_rows, with_metric_decoded, with_metric_decoded_leniently
from metricguard.functions.text import header_value, strip_white_space, utf8_text
from metricguard.operators.records import distinct_records
from metricguard.session import last_duplicate_key_wins

DECODED_COLUMNS = ["topic", "partition", "offset", "record_key", "record_time",
                   "event_time", "component_id", "value", "unit"]


def _strict(envelopes: DataFrame, with_host: bool = False, extra: list[str] | None = None) -> DataFrame:
    spark = envelopes.sparkSession
    host = [header_value(F.col("headers"), "host").alias("host")] if with_host else []
    rows = distinct_records(envelopes.select(
        "topic", "partition", "offset", "value",
        utf8_text(F.col("key")).alias("record_key"),
        F.col("timestamp").alias("record_time"),
        *host, *(extra or []),
    ))
    with last_duplicate_key_wins(spark):
        return with_metric_decoded(rows, "value", "d")


def valid_readings(envelopes: DataFrame, with_host: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Strictly decoded readings, one per valid record, with ``extra`` columns of the envelopes."""
    cols = DECODED_COLUMNS + (["host"] if with_host else []) + list(extra)
    d = F.col("d")
    rows = _strict(envelopes, with_host, list(extra)).select(
        *extra,
        *[c for c in ("topic", "partition", "offset", "record_key", "record_time", "host") if c in cols],
        keep_rows(F.when(d["reason"].isNull(), F.struct(
            d["event_time"].alias("event_time"), d["component_id"].alias("component_id"),
            d["value"].alias("value"), d["unit"].alias("unit")))))
    return rows.select(*cols)


def readings_and_rejects(envelopes: DataFrame, with_host: bool = False) -> DataFrame:
    """Every record once: the columns of a reading, and for records strict decoding
    rejects ``reason`` and ``payload`` (both null for readings)."""
    reason = F.col("d.reason")
    return _strict(envelopes, with_host).select(
        "topic", "partition", "offset", "record_key", "record_time", *(["host"] if with_host else []),
        "d.event_time", "d.component_id", F.col("d.value").alias("value"), "d.unit", reason.alias("reason"),
        F.when(reason.isNotNull(), utf8_text(F.col("value"))).alias("payload"))


def decode_metrics(envelopes: DataFrame) -> DataFrame:
    """One row per record whose payload is a valid metric, typed; others dropped."""
    return valid_readings(envelopes)


def rejected_metrics(envelopes: DataFrame) -> DataFrame:
    """One row per record strict decoding rejects: payload text and the first reason."""
    rows = _strict(envelopes).select("topic", "partition", "offset", keep_rows(F.when(
        F.col("d.reason").isNotNull(),
        F.struct(utf8_text(F.col("value")).alias("payload"), F.col("d.reason").alias("reason")))))
    return rows


def quarantine_metrics(envelopes: DataFrame, with_sender: bool = False) -> DataFrame:
    """Every record once, with status 'valid' (typed fields) or 'rejected' (reason).

    ``with_sender`` adds the sending host and agent version from the headers."""
    sender = [header_value(F.col("headers"), "host").alias("host"),
              header_value(F.col("headers"), "agent").alias("agent")] if with_sender else []
    source = envelopes.select("*", *sender) if with_sender else envelopes
    rows = _strict(source, extra=["host", "agent"] if with_sender else []).select(
        "topic", "partition", "offset",
        F.when(F.col("d.reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
        F.col("d.reason").alias("reason"),
        F.when(F.col("d.reason").isNull(), F.col("record_key")).alias("record_key"),
        "d.component_id", "d.value", "d.event_time", "record_time",
        *(["host", "agent"] if with_sender else []),
    )
    return rows


def lenient_readings(envelopes: DataFrame, with_host: bool = False) -> DataFrame:
    """Dashboard-style decoded rows, one per record."""
    spark = envelopes.sparkSession
    extra = [header_value(F.col("headers"), "host").alias("host")] if with_host else []
    rows = distinct_records(envelopes.select("topic", "partition", "offset", "value", *extra))
    with last_duplicate_key_wins(spark):
        rows = with_metric_decoded_leniently(rows, "value", "d")
    return rows.select("topic", "partition", "offset", *(["host"] if with_host else []),
                       keep_rows(F.col("d")))


def decode_metrics_lenient(envelopes: DataFrame) -> DataFrame:
    """One row per record the dashboard reader can decode, with its defaults applied."""
    return lenient_readings(envelopes)


def classify_components(decoded: DataFrame) -> DataFrame:
    """Route each decoded reading by record key and by payload component."""
    return decoded.select(
        "topic", "partition", "offset", "record_key", "component_id",
        component_class(F.col("record_key")).alias("key_class"),
        component_class(F.col("component_id")).alias("payload_class"),
    )


def key_payload_mismatch(decoded: DataFrame) -> DataFrame:
    """Readings whose record key is null or is not exactly the payload's component."""
    key, comp = F.col("record_key"), F.col("component_id")
    loose_equal = F.upper(strip_white_space(key)) == F.upper(strip_white_space(comp))
    kind = (F.when(key.isNull(), F.lit("null_key"))
            .when(loose_equal, F.lit("case_or_space"))
            .otherwise(F.lit("other")))
    return (decoded.where(key.isNull() | (key != comp))
            .select("topic", "partition", "offset", "record_key", "component_id", kind.alias("kind")))
