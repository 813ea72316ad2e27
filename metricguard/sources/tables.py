"""Batch readers with declared schemas.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricguard.schemas import TABLE_SCHEMAS
from metricguard.session import prepare_for_records


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (never inferred)."""
    schema = TABLE_SCHEMAS[name]
    return prepare_for_records(spark).read.schema(schema).parquet(table_path(tables_dir, name))
