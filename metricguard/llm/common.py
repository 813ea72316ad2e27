"""Session set-up and table reading shared by the corpus jobs."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import metricguard
from metricguard import session

_SHIPPED: set[str] = set()

# Spark sends 10,000 rows at a time to Python, whatever their size: of long texts that is
# much memory in every worker, and in the executor beside it.
TEXT_BATCH_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def prepare(spark: SparkSession) -> SparkSession:
    """Set the session up and make the package importable in its Python workers."""
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        root = os.path.dirname(metricguard.__file__)
        archive = os.path.join(tempfile.mkdtemp(prefix="run-"), "metricguard_workers.zip")
        with zipfile.ZipFile(archive, "w") as out:
            for folder, _, names in os.walk(root):
                for name in names:
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        out.write(path, os.path.relpath(path, os.path.dirname(root)))
        context.addPyFile(archive)
        _SHIPPED.add(context.applicationId)
    name, size = TEXT_BATCH_CONF
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, size)
    return session.prepare(spark)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps read
    columns of files instead of repeating the work, whoever is lost meanwhile."""
    spark = prepare(df.sparkSession)
    path = session.work_folder(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_BITMAP = 1 << 15  # bits of one value of bitmap_construct_agg
_MOST_BITMAPS = 1 << 12


def with_likely_member(df: DataFrame, key: str, members: DataFrame, out: str) -> DataFrame:
    """Add ``out``: true if ``key`` is in ``members`` (one column), and false for nearly all other rows.

    Rows ask a small table of 16 bits per member, so before a join with few of the rows the
    others, with their texts, need no shuffle.  With more than 8 million members the
    table stays as it is, and more rows pass."""
    bitmaps = min(_MOST_BITMAPS, members.count() * 16 // _BITMAP + 1)
    place = F.pmod(F.xxhash64(members.columns[0]), F.lit(bitmaps * _BITMAP))
    table = (members.select(F.floor(place / _BITMAP).alias("_map"), (place % _BITMAP).alias("_bit"))
             .groupBy("_map").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    own = F.pmod(F.xxhash64(key), F.lit(bitmaps * _BITMAP))
    bit = own % _BITMAP
    byte = F.conv(F.hex(F.substr("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, (bit % 8).cast("int")) == 1
    return (df.withColumn("_map", F.floor(own / _BITMAP)).join(F.broadcast(table), "_map", "left")
            .select(*[df[name] for name in df.columns], F.coalesce(found, F.lit(False)).alias(out)))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of one cut hold ``max_bytes`` or are
    a single row; bounds the temporary arrays of vectorised code."""
    for batch in batches:
        start = size = 0
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        for row, length in enumerate(lengths):
            if size and size + length > max_bytes:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if start < len(lengths):
            yield batch.slice(start)


def affordable(rows: list, group: str, budget: int) -> list:
    """Texts to learn from: of each group those that, taken in order, fit into ``budget``
    bytes whole, or its smallest where none does.  ``rows`` have a ``size``."""
    taken, spent, smallest = [], {}, {}
    for row in rows:
        name = row[group]
        if spent.get(name, 0) + row["size"] <= budget:
            spent[name] = spent.get(name, 0) + row["size"]
            taken.append(row)
        elif name not in smallest or row["size"] < smallest[name]["size"]:
            smallest[name] = row
    return taken + [row for name, row in smallest.items() if name not in spent]
