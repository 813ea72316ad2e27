"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

from metricguard.schemas import ENVELOPE

EPOCH_2024 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return EPOCH_2024 + dt.timedelta(seconds=seconds)


def payload(component: str, value, ts: float = 1.5, unit: str = "%") -> bytes:
    v = "null" if value is None else repr(float(value)) if not isinstance(value, str) else value
    return ('{"timestamp": %s, "component_id": "%s", "value": %s, "unit": "%s"}'
            % (ts, component, v, unit)).encode()


def envelopes(spark, rows):
    """rows: (key, value_bytes, partition, offset, seconds_after_2024[, headers])."""
    data = []
    for r in rows:
        key, value, part, off, secs = r[:5]
        headers = r[5] if len(r) > 5 else None
        data.append((key.encode() if isinstance(key, str) else key, value, "system_metrics",
                     part, off, at(secs), 0, headers))
    return spark.createDataFrame(data, ENVELOPE)
