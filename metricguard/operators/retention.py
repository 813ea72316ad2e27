"""Topic retention: keep the records of the last 24 hours before a reference time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RETENTION_SECONDS = 24 * 3600


def _as_of(envelopes: DataFrame, as_of) -> Column:
    if as_of is not None:
        return F.lit(as_of).cast("timestamp")
    return envelopes.select(F.max("timestamp")).scalar()


def _cutoff(as_of: Column, retention_seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(as_of) - F.lit(retention_seconds * 1_000_000))


def retain_recent(envelopes: DataFrame, as_of=None, retention_seconds: int = RETENTION_SECONDS) -> DataFrame:
    """Distinct records whose time is at or after ``as_of`` minus the retention
    (``as_of`` defaults to the newest record time)."""
    cutoff = _cutoff(_as_of(envelopes, as_of), retention_seconds)
    return (envelopes.where(F.col("timestamp") >= cutoff)
            .groupBy("topic", "partition", "offset").agg(F.min("timestamp").alias("timestamp")))


def retained_rows(envelopes: DataFrame, as_of=None, retention_seconds: int = RETENTION_SECONDS) -> DataFrame:
    """Full envelope rows kept by retention, one per record."""
    cutoff = _cutoff(_as_of(envelopes, as_of), retention_seconds)
    return envelopes.where(F.col("timestamp") >= cutoff).dropDuplicates(["topic", "partition", "offset"])


def retention_summary(envelopes: DataFrame, as_of=None, retention_seconds: int = RETENTION_SECONDS) -> DataFrame:
    """One row: as_of, cutoff, and how many distinct records are kept and removed."""
    positions = (envelopes.groupBy("topic", "partition", "offset")
                 .agg(F.min("timestamp").alias("timestamp")))
    as_of_value = _as_of(envelopes, as_of)
    cut = _cutoff(as_of_value, retention_seconds)
    kept = F.col("timestamp") >= cut
    return positions.agg(
        F.count_if(kept).alias("kept"),
        F.count_if(~kept).alias("removed"),
    ).select(as_of_value.alias("as_of"), cut.alias("cutoff"), "kept", "removed")
