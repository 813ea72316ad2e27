"""JSON decoding as JVM-side Column expressions.

Decoders add columns to a DataFrame in a few projections: the parsed
VARIANT, then its fields, then their types, then the result.  Spark keeps an
expensive expression in its own projection when later ones read it more than
once, so the JSON is parsed once per row.  Rows are then kept or dropped with
``keep_rows`` (a generator) rather than a filter, because Catalyst would push a
filter below the projections and copy the parse into it.

Spark's JSON-to-VARIANT parser rejects single quotes, NaN literals and
truncated text, but it stops after the first complete value and ignores what
follows.  To also reject trailing text, a payload is parsed inside a two
element array whose second element is a marker string: ``[payload,"marker"]``.
Any trailing text either breaks the syntax or changes the array, so a payload
is "one JSON object and nothing else" exactly when the array has two elements,
the first an object and the second the marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricguard.functions.text import is_utf8

# Second array element used to detect text after the payload's object.
_MARKER = "\u0001metricguard-end-of-payload"
_MARKER_JSON = '"\\u0001metricguard-end-of-payload"'

# A JSON number (RFC 8259), used for numbers sent as strings.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"

# Non-standard number literals that a lenient reader accepts, and the marker
# strings they are rewritten to before parsing.  A literal is only rewritten
# where an even number of unescaped quotes follows it, i.e. outside strings.
_OUTSIDE_STRINGS = r'(?=(?:[^"\\]|\\.)*+(?:"(?:[^"\\]|\\.)*+"(?:[^"\\]|\\.)*+)*+$)'
_NON_NUMERIC_LITERAL = r"(?s)([\[:,]\s*)(NaN|-?Infinity)(?=\s*[,\]}])" + _OUTSIDE_STRINGS
_NON_NUMERIC_MARK = "\u0002"
_NON_NUMERIC_REPLACEMENT = r'$1"\\u0002$2"'

# Numbers whose spelling a parser would change, marked in the same way.
_SPELLED_NUMBER = (r"(?s)([\[:,]\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,\]}])"
                   + _OUTSIDE_STRINGS)
_SPELLED_MARK = "\u0003"
_SPELLED_REPLACEMENT = r'$1"\\u0003$2"'


def _with_spelled_numbers(text: Column) -> Column:
    """JSON text with its numbers as marked strings, if one has a fraction or exponent."""
    return F.when(text.rlike("[0-9][.eE]"), F.regexp_replace(text, _SPELLED_NUMBER, _SPELLED_REPLACEMENT)).otherwise(text)


def _value_text(value: Column, kind: Column) -> Column:
    """Text of a VARIANT value: strings as they are, others as compact JSON."""
    text = F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
    plain = F.when(F.startswith(text, F.lit(_SPELLED_MARK)), F.substring(text, 2, 1 << 30)).otherwise(text)
    return F.when(kind == "STRING", plain).otherwise(F.regexp_replace(F.to_json(value), r'"\\u0003([^"]*)"', "$1"))


def with_single_object(df: DataFrame, text: Column, out: str) -> DataFrame:
    """Add ``out``: VARIANT object when ``text`` is one standard JSON object, else null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n," + _MARKER_JSON + "]")))
    # Once the array parses, its first element starts at the payload's first
    # non-blank character, so a leading '{' means that element is an object.
    starts_object = F.startswith(F.ltrim(text, F.lit(" \t\n\r")), F.lit("{"))
    df = df.withColumn("_json_wrapped", F.when(starts_object, wrapped))
    w = F.col("_json_wrapped")
    ok = (F.try_variant_get(w, "$[1]", "string") == F.lit(_MARKER)) & F.variant_get(w, "$[2]", "variant").isNull()
    return df.withColumn(out, F.when(ok, F.variant_get(w, "$[0]", "variant"))).drop("_json_wrapped")


def field(obj: Column, name: str) -> Column:
    """A top-level field as VARIANT: SQL null when absent, VARIANT null for JSON null."""
    return F.variant_get(obj, f"$.{name}" if name.isidentifier() else f"$['{name}']", "variant")


def json_type(value: Column) -> Column:
    """Spark's type name for a VARIANT value: STRING, BIGINT, DECIMAL(p,s), VOID, OBJECT<..> ..."""
    return F.schema_of_variant(value)


def _with_fields(df: DataFrame, obj: str, names: tuple[str, ...], prefix: str) -> DataFrame:
    """Add ``prefix+name`` (VARIANT) and ``prefix+name+'_t'`` (its type) per field."""
    df = df.select("*", *[field(F.col(obj), n).alias(prefix + n) for n in names])
    return df.select("*", *[json_type(F.col(prefix + n)).alias(prefix + n + "_t") for n in names])


def _drop_helpers(df: DataFrame, prefix: str) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])


def _number_or_numeric_string(value: Column, kind: Column) -> tuple[Column, Column]:
    """(acceptable, as double) for a field that must be a number, numeric string or null."""
    as_text = F.try_variant_get(value, "$", "string")
    numeric = kind.rlike(_NUMERIC_TYPES)
    numeric_text = (kind == "STRING") & as_text.rlike(JSON_NUMBER)
    is_null = kind == "VOID"
    number = (
        F.when(is_null, F.lit(float("nan")))
        .when(numeric, F.try_variant_get(value, "$", "double"))
        .when(numeric_text, as_text.cast("double"))
    )
    return numeric | numeric_text | is_null, number


_METRIC_FIELDS = ("timestamp", "component_id", "value", "unit")


def with_metric_decoded(df: DataFrame, payload: str = "value", out: str = "d") -> DataFrame:
    """Add ``out``: the strictly decoded metric payload of binary column ``payload``.

    Struct fields: ``reason`` (null when valid, else one of null, empty,
    not_utf8, syntax, missing_field, wrong_type, the first that applies),
    ``event_time``, ``component_id``, ``value`` and ``unit`` (null unless
    valid).  ``timestamp`` and ``value`` may be JSON numbers, strings holding
    a JSON number, or null (read as NaN); ``component_id`` and ``unit`` must
    be strings.
    """
    raw = F.col(payload)
    df = with_single_object(df, raw.cast("string"), "_m_obj")
    df = _with_fields(df, "_m_obj", _METRIC_FIELDS, "_m_")
    f = {n: F.col("_m_" + n) for n in _METRIC_FIELDS}
    t = {n: F.col("_m_" + n + "_t") for n in _METRIC_FIELDS}
    ts_ok, ts_num = _number_or_numeric_string(f["timestamp"], t["timestamp"])
    val_ok, val_num = _number_or_numeric_string(f["value"], t["value"])
    missing = f["timestamp"].isNull() | f["component_id"].isNull() | f["value"].isNull() | f["unit"].isNull()
    wrong = ~ts_ok | ~val_ok | (t["component_id"] != "STRING") | (t["unit"] != "STRING")
    reason = (
        F.when(raw.isNull(), F.lit("null"))
        .when(F.octet_length(raw) == 0, F.lit("empty"))
        .when(~is_utf8(raw), F.lit("not_utf8"))
        .when(F.col("_m_obj").isNull(), F.lit("syntax"))
        .when(missing, F.lit("missing_field"))
        .when(wrong, F.lit("wrong_type"))
    )
    df = df.withColumn("_m_reason", reason)
    valid = F.col("_m_reason").isNull()
    decoded = F.struct(
        F.col("_m_reason").alias("reason"),
        F.when(valid, ts_num).alias("event_time"),
        F.when(valid, F.try_variant_get(f["component_id"], "$", "string")).alias("component_id"),
        F.when(valid, val_num).alias("value"),
        F.when(valid, F.try_variant_get(f["unit"], "$", "string")).alias("unit"),
    )
    return _drop_helpers(df.withColumn(out, decoded), "_m_")


def with_metric_decoded_leniently(df: DataFrame, payload: str = "value", out: str = "d") -> DataFrame:
    """Add ``out``: the payload decoded the way a forgiving dashboard reader does.

    NaN and Infinity literals are accepted; anything that is not UTF-8 text
    holding one JSON object is an error (null result).  ``component_id``
    defaults to '' and is rendered as text whatever its type; ``value``
    defaults to 0.0 when absent, a numeric string gives its number, other
    non-numbers give null.  ``has_value`` tells whether the field was present.
    """
    raw = F.col(payload)
    marked = F.regexp_replace(raw.cast("string"), _NON_NUMERIC_LITERAL, _NON_NUMERIC_REPLACEMENT)
    df = with_single_object(df, marked, "_l_obj")
    df = _with_fields(df, "_l_obj", ("component_id", "value"), "_l_")
    # Only an id that is a number needs its spelling, from a second look at the payload.
    spelled = F.when(F.col("_l_component_id_t").rlike(_NUMERIC_TYPES), _with_spelled_numbers(marked))
    df = with_single_object(df, spelled, "_l_spelled")
    cid, val = F.col("_l_component_id"), F.col("_l_value")
    cid_kind, val_kind = F.col("_l_component_id_t"), F.col("_l_value_t")
    df = df.withColumn("_l_cid_text", F.try_variant_get(cid, "$", "string")) \
        .withColumn("_l_val_text", F.try_variant_get(val, "$", "string"))
    cid_text, val_text = F.col("_l_cid_text"), F.col("_l_val_text")
    special = (F.when(val_text == F.lit(_NON_NUMERIC_MARK + "NaN"), F.lit(float("nan")))
               .when(val_text == F.lit(_NON_NUMERIC_MARK + "Infinity"), F.lit(float("inf")))
               .when(val_text == F.lit(_NON_NUMERIC_MARK + "-Infinity"), F.lit(float("-inf"))))
    component = (
        F.when(cid.isNull(), F.lit(""))
        .when(cid_kind == "VOID", F.lit(None).cast("string"))
        .when((cid_kind == "STRING") & F.startswith(cid_text, F.lit(_NON_NUMERIC_MARK)),
              F.substring(cid_text, 2, 1 << 30))
        .when(cid_kind == "STRING", cid_text)
        .when(cid_kind.rlike(_NUMERIC_TYPES), _value_text(
            field(F.col("_l_spelled"), "component_id"), json_type(field(F.col("_l_spelled"), "component_id"))))
        .otherwise(F.to_json(cid))
    )
    value = (
        F.when(val.isNull(), F.lit(0.0))
        .when(val_kind.rlike(_NUMERIC_TYPES), F.try_variant_get(val, "$", "double"))
        .when((val_kind == "STRING") & special.isNotNull(), special)
        .when((val_kind == "STRING") & val_text.rlike(JSON_NUMBER), val_text.cast("double"))
    )
    ok = raw.isNotNull() & is_utf8(raw) & F.col("_l_obj").isNotNull()
    decoded = F.when(ok, F.struct(component.alias("component_id"), value.alias("value"),
                                  val.isNotNull().alias("has_value")))
    return _drop_helpers(df.withColumn(out, decoded), "_l_")


_ALERT_FIELDS = ("timestamp", "component_id", "severity", "message")


def with_alert_decoded(df: DataFrame, payload: str = "value", out: str = "a") -> DataFrame:
    """Add ``out``: the strictly decoded alert, null unless valid.

    Valid: one standard JSON object with an integer ``timestamp`` (epoch
    milliseconds) and string ``component_id``, ``severity`` and ``message``.
    """
    df = with_object_text(df, payload, "_a_obj")
    df = _with_fields(df, "_a_obj", _ALERT_FIELDS, "_a_")
    f = {n: F.col("_a_" + n) for n in _ALERT_FIELDS}
    t = {n: F.col("_a_" + n + "_t") for n in _ALERT_FIELDS}
    millis = F.try_variant_get(f["timestamp"], "$", "bigint")
    ok = (F.col("_a_obj").isNotNull() & t["timestamp"].rlike(_INTEGER_TYPES) & millis.isNotNull()
          & (t["component_id"] == "STRING") & (t["severity"] == "STRING") & (t["message"] == "STRING"))
    decoded = F.when(ok, F.struct(
        F.timestamp_millis(millis).alias("alert_time"),
        millis.alias("epoch_millis"),
        F.try_variant_get(f["component_id"], "$", "string").alias("component_id"),
        F.try_variant_get(f["severity"], "$", "string").alias("severity"),
        F.try_variant_get(f["message"], "$", "string").alias("message"),
    ))
    return _drop_helpers(df.withColumn(out, decoded), "_a_")


def object_fields_as_text(obj: Column) -> Column:
    """map<string,string> of a VARIANT object's top-level fields.

    Strings are unquoted and unescaped, JSON null becomes null, other values
    become their compact JSON text.
    """
    as_map = F.variant_get(obj, "$", "map<string,variant>")
    return F.transform_values(
        as_map,
        lambda _k, v: F.when(json_type(v) == "VOID", F.lit(None).cast("string"))
        .otherwise(_value_text(v, json_type(v))),
    )


def with_object_text(df: DataFrame, payload: str, out: str, as_spelled: bool = False) -> DataFrame:
    """Add ``out``: VARIANT object when binary ``payload`` is UTF-8 text of one
    JSON object, else null.

    ``as_spelled`` keeps numbers as they are written for ``object_fields_as_text``."""
    raw = F.col(payload)
    text = F.when(raw.isNotNull() & is_utf8(raw), raw.cast("string"))
    text = _with_spelled_numbers(text) if as_spelled else text
    return with_single_object(df, text, out)


def keep_rows(struct_or_null: Column) -> Column:
    """A generator giving the struct's fields as one row, or no row when it is
    null: a filter that later predicates cannot be pushed beneath."""
    return F.inline(F.filter(F.array(struct_or_null), lambda d: d.isNotNull()))
