"""Values that a parser or a pattern could change on their way through a job.

All payloads here are made up for the tests."""

from helpers import at

from metricguard.operators import archive, decode, reshape, rules
from metricguard.schemas import ENVELOPE, TABLE_SCHEMAS


def records(spark, payloads, key="RAM"):
    rows = [(key.encode(), payload.encode(), "t", 0, i, at(i), 0, None) for i, payload in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


def metric(component="RAM", value="1", unit="%"):
    return f'{{"timestamp": 1, "component_id": "{component}", "value": {value}, "unit": "{unit}"}}'


def test_alert_numbers_keep_their_spelling(spark):
    payloads = ['{"a": 1.50, "b": 1e5, "c": "x, 2.50, y", "d": [1.0, {"e": 2.50}], "f": 7}', '{"a": 01.5}']
    found = archive.read_alerts(records(spark, payloads)).orderBy("offset").collect()
    assert found[0]["fields"] == {"a": "1.50", "b": "1e5", "c": "x, 2.50, y", "d": '[1.0,{"e":2.50}]', "f": "7"}
    assert found[1]["fields"] is None


def test_lenient_ids_that_are_numbers_keep_their_spelling(spark):
    rows = decode.decode_metrics_lenient(records(spark, ['{"component_id": 1.50, "value": 2.5}'])).collect()
    assert [(row["component_id"], row["value"]) for row in rows] == [("1.50", 2.5)]


def test_numeric_string_with_line_end_is_rejected(spark):
    rows = records(spark, [metric(value='"85.3\\n"'), metric(value='"85.3"')])
    assert [row["offset"] for row in decode.decode_metrics(rows).collect()] == [1]
    assert [row["reason"] for row in decode.rejected_metrics(rows).collect()] == ["wrong_type"]


def test_written_metrics_decode_to_the_same_readings(spark):
    readings = decode.decode_metrics(records(spark, [metric("a b\u0085c", unit="C"), metric()]))
    payloads = [row["payload"] for row in reshape.encode_metrics(readings).orderBy("offset").collect()]
    again = decode.decode_metrics(records(spark, payloads))
    columns = ["offset", "component_id", "value", "unit", "event_time"]
    assert sorted(again.select(columns).collect()) == sorted(readings.select(columns).collect())


def test_keys_equal_but_for_white_space(spark):
    readings = decode.decode_metrics(records(spark, [metric()], key="ram\t "))
    assert [row["kind"] for row in decode.key_payload_mismatch(readings).collect()] == ["case_or_space"]


def test_archive_line_with_inner_line_ends(spark):
    lines = spark.createDataFrame([("{component_id=RAM, severity=WARNING, message=a\rb\u0085c}",)], "line string")
    assert [tuple(row) for row in archive.parse_archive_lines(lines).collect()] == [("RAM", "WARNING", "a\rb\u0085c")]


def test_more_than_a_thousand_rules(spark):
    schema = TABLE_SCHEMAS["alert_rules"]
    row = {"components": "RAM", "component_prefix": None, "component_except": None, "statistic": "value",
           "window_seconds": 0, "grace_seconds": 0, "severity": "WARNING", "enabled": True}
    table = [[({**row, "rule_name": f"above {n}", "threshold": float(n)})[field.name] for field in schema.fields]
             for n in range(1001)]
    readings = decode.decode_metrics(records(spark, [metric(value="999.5")]))
    found = rules.evaluate_rule_table(readings, spark.createDataFrame(table, schema))
    assert found.count() == 1000
