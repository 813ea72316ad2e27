"""Alert topic and archive files: decoding, archiving, tailing, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricguard.functions.json import (field, json_type, keep_rows, object_fields_as_text,
                                        with_alert_decoded, with_object_text, with_single_object)
from metricguard.functions.text import is_utf8, strip_white_space, utf8_text
from metricguard.operators.records import distinct_records
from metricguard.session import last_duplicate_key_wins

DEFAULT_SOURCE = "fleet-monitor"
ARCHIVED_NAMES = ("component_id", "severity", "message", "source")


def decode_alerts(envelopes: DataFrame) -> DataFrame:
    """Valid alert records, typed; others dropped."""
    rows = distinct_records(envelopes.select(
        "topic", "partition", "offset", "value", utf8_text(F.col("key")).alias("record_key")))
    with last_duplicate_key_wins(envelopes.sparkSession):
        rows = with_alert_decoded(rows, "value", "a")
    rows = rows.select("topic", "partition", "offset", "record_key", keep_rows(F.col("a")))
    rows = rows.select("topic", "partition", "offset", "record_key", "alert_time", "component_id",
                       "severity", "message")
    return rows.drop("topic")


def read_alerts(envelopes: DataFrame) -> DataFrame:
    """Each alert record as a string key and a map of its JSON fields (null if not an object)."""
    rows = distinct_records(envelopes.select(
        "topic", "partition", "offset", "value", utf8_text(F.col("key")).alias("record_key")))
    with last_duplicate_key_wins(envelopes.sparkSession):
        rows = with_object_text(rows, "value", "obj", as_spelled=True)
    rows = rows.select("topic", "partition", "offset", "record_key",
                       object_fields_as_text(F.col("obj")).alias("fields"))
    return rows.drop("topic")


def archive_alerts(envelopes: DataFrame, source: str = DEFAULT_SOURCE,
                   with_key: bool = False) -> tuple[DataFrame, DataFrame]:
    """(archived, quarantine) for the alert archive.

    Archived: one row per record whose value is one JSON object: its fields
    without ``timestamp``, plus ``source``.  Quarantine: the other records
    with their position, payload text and reason.  ``with_key`` adds the record
    key to archived rows.
    """
    key = [utf8_text(F.col("key")).alias("record_key")] if with_key else []
    rows = distinct_records(envelopes.select("topic", "partition", "offset", "value", *key))
    with last_duplicate_key_wins(envelopes.sparkSession):
        rows = with_object_text(rows, "value", "obj", as_spelled=True)
    fields = object_fields_as_text(F.col("obj"))
    kept = F.map_filter(fields, lambda k, _v: ~k.isin("timestamp", "source"))
    archived = rows.select("topic", "partition", "offset", *(["record_key"] if with_key else []), keep_rows(F.when(
        F.col("obj").isNotNull(),
        F.struct(F.map_concat(kept, F.create_map(F.lit("source"), F.lit(source))).alias("fields")))))
    reason = (F.when(F.col("value").isNull(), F.lit("null"))
              .when(F.octet_length("value") == 0, F.lit("empty"))
              .when(~is_utf8(F.col("value")), F.lit("not_utf8"))
              .otherwise(F.lit("not_json_object")))
    quarantine = rows.select("topic", "partition", "offset", keep_rows(F.when(
        F.col("obj").isNull(),
        F.struct(utf8_text(F.col("value")).alias("payload"), reason.alias("reason")))))
    return archived.drop("topic"), quarantine.drop("topic")


def archive_text_lines(archived: DataFrame) -> DataFrame:
    """Render archived maps as ``{name=value, ...}`` lines (entries sorted by name)."""
    entries = F.array_sort(F.map_entries("fields"))
    parts = F.transform(entries, lambda e: F.concat(e["key"], F.lit("="),
                                                    F.coalesce(e["value"], F.lit("null"))))
    line = F.concat(F.lit("{"), F.array_join(parts, ", "), F.lit("}"))
    return archived.select("partition", "offset", line.alias("line"))


def clean_alert_lines(lines: DataFrame) -> DataFrame:
    """Lines stripped of surrounding Unicode white space; blank lines dropped."""
    stripped = strip_white_space(F.col("line"))
    return lines.select("file", "pos", stripped.alias("line")).where(F.length("line") > 0)


def recent_alerts(clean: DataFrame, n: int = 15) -> DataFrame:
    """The last n lines of the archive read as files in name order, each in pos order."""
    newest = clean.orderBy(F.col("file").desc(), F.col("pos").desc()).limit(n)
    return newest.select(
        F.row_number().over(Window.orderBy(F.col("file").desc(), F.col("pos").desc())).alias("rank"),
        "file", "pos", "line")


def tail_archive(lines: DataFrame, positions: DataFrame | None = None) -> DataFrame:
    """Lines at or after the saved read position of their file (0 if none saved),
    with the position to save next.  ``positions`` has columns file, position."""
    rows = lines
    if positions is not None:
        saved = positions.select("file", F.col("position").alias("_from"))
        rows = rows.join(saved, on=["file"], how="left") \
            .where(F.col("pos") >= F.coalesce("_from", F.lit(0)))
    return rows.select("file", "pos", "line",
                       (F.col("pos") + F.octet_length("line") + F.lit(1)).alias("next_position"))


_NAMES = "|".join(ARCHIVED_NAMES)


def _map_style_field(name: str):
    pattern = rf"(?s)(?:^\{{|, ){name}=(.*?)(?=, (?:{_NAMES})=|\}}\z)"
    present = F.col("line").rlike(rf"(?:^\{{|, ){name}=")
    return F.when(present, F.regexp_extract("line", pattern, 1))


def parse_archive_lines(clean: DataFrame) -> DataFrame:
    """(component_id, severity, message) of each archive line that parses as a
    JSON object or as a ``{name=value, ...}`` map; other lines are dropped."""
    names = ("component_id", "severity", "message")
    with last_duplicate_key_wins(clean.sparkSession):
        rows = with_single_object(clean.select("line"), F.col("line"), "obj")
    obj = F.col("obj")
    json_fields = [F.when(json_type(field(obj, n)) == "STRING", F.try_variant_get(field(obj, n), "$", "string"))
                   for n in names]
    map_style = F.col("line").rlike(rf"(?s)^\{{(?:{_NAMES})=.*\}}\z")
    triple = F.struct(*[F.when(obj.isNotNull(), j).when(map_style, _map_style_field(n)).alias(n)
                        for j, n in zip(json_fields, names)])
    complete = F.col("t.component_id").isNotNull() & F.col("t.severity").isNotNull() \
        & F.col("t.message").isNotNull()
    return (rows.select(triple.alias("t"))
            .select(keep_rows(F.when(complete, F.col("t")))))


def load_archive(clean: DataFrame) -> DataFrame:
    """Archive lines as typed rows: ``file``, ``pos``, ``format`` and the fields of ARCHIVED_NAMES.

    ``format`` is 'json' for one JSON object, 'map' for ``{name=value, ...}`` and
    'unparsed', without fields, for anything else.  A map's value runs to the next
    ``, name=`` of a known name or to the last brace, so it may hold commas, braces
    and line breaks; a line that names a field twice is unparsed."""
    with last_duplicate_key_wins(clean.sparkSession):
        rows = with_object_text(clean.withColumn("_bytes", F.col("line").cast("binary")), "_bytes", "_obj", as_spelled=True)
    inner = F.substring("line", F.lit(2), F.length("line") - 2)
    begins = F.col("line").rlike(rf"(?s)\A\{{(?:{_NAMES})=.*\}}\z")
    parts = F.transform(F.split(inner, f", (?=(?:{_NAMES})=)"), lambda part: F.struct(
        F.substring_index(part, "=", 1).alias("name"),
        F.substring(part, F.locate("=", part) + 1, F.length(part)).alias("value")))
    rows = rows.select("file", "pos", object_fields_as_text(F.col("_obj")).alias("json"), F.when(begins, parts).alias("parts"))
    names = F.transform("parts", lambda part: part["name"])
    is_map = F.coalesce(F.size(F.array_distinct(names)) == F.size("parts"), F.lit(False))
    fields = F.coalesce("json", F.when(is_map, F.map_from_entries("parts")))
    kind = F.when(F.col("json").isNotNull(), "json").when(is_map, "map").otherwise("unparsed")
    return rows.select("file", "pos", kind.alias("format"), fields.alias("fields")).select(
        "file", "pos", "format", *[F.col("fields")[name].alias(name) for name in ARCHIVED_NAMES])


def archive_reconciliation(decoded_alerts: DataFrame, archive_triples: DataFrame) -> DataFrame:
    """Triples whose count on the alerts topic differs from the archive's."""
    keys = ["component_id", "severity", "message"]
    topic = decoded_alerts.groupBy(*keys).agg(F.count(F.lit(1)).alias("in_topic"))
    archive = archive_triples.groupBy(*keys).agg(F.count(F.lit(1)).alias("in_archive"))
    cond = [topic[k].eqNullSafe(archive[k]) for k in keys]
    joined = topic.join(archive, on=cond, how="full_outer")
    return joined.select(
        *[F.coalesce(topic[k], archive[k]).alias(k) for k in keys],
        F.coalesce("in_topic", F.lit(0)).alias("in_topic"),
        F.coalesce("in_archive", F.lit(0)).alias("in_archive"),
    ).where(F.col("in_topic") != F.col("in_archive"))


def alert_counts_hourly(decoded_alerts: DataFrame) -> DataFrame:
    """Alerts and distinct message texts per hour, severity and component (exact)."""
    return (decoded_alerts
            .groupBy(F.date_trunc("hour", "alert_time").alias("hour_start"), "severity", "component_id")
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("message").alias("distinct_messages")))
