"""Mixing the sources of a corpus to target weights.

Each text has a place given by its hash, and a source contributes the texts
below a place of its own, so a larger budget only ever adds texts.  That place
is found from sums by source and range of places: first over 1,024 ranges, then
over the 1,024 parts of the one range in which the budget ends, and so on.
Nothing is sorted, and only rows in such a range are read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricguard.llm.common import read, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
_STEP_BITS, _STEPS = 10, 4


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from a table of ``source`` and ``size``.

    Sources in code-point order (null last) weigh 5, 2, 1 and so on again, and
    share 150 % of all sizes.  No target exceeds twice its source's size; what
    exceeds it goes to the others by weight."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.asc_nulls_last("source"))
    weights = F.array(*[F.lit(float(weight)) for weight in WEIGHTS])
    weighted = sources.select("source", "source_size", F.get(
        weights, F.pmod(F.row_number().over(order) - 1, F.lit(len(WEIGHTS)))).alias("weight"),
        (F.col("source_size") * float(MOST_REPEATS)).alias("most"))
    # Sources reach their limit in the order of limit to weight; the level at which
    # the others stop follows from the first one that doesn't reach it.
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "source")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * SHARE - full) / open_weight
    below_limit = F.when(F.col("level") * F.col("weight") <= F.col("most"),
                         F.struct(F.col("most") / F.col("weight"), "source", "level"))
    levels = weighted.withColumn("level", level).withColumn("level", F.min(below_limit).over(everything)["level"])
    return levels.select("source", "source_size", F.least("most", F.coalesce(
        F.col("level") * F.col("weight"), "most")).alias("target"))


def thresholds(placed: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source`` and ``below``: the texts whose place is under it come nearest to
    the source's ``budget``.  ``placed`` has ``source``, ``place`` and ``size``."""
    bits = _STEP_BITS * _STEPS
    same_source = F.col("source").eqNullSafe(F.col("of"))
    ends = budgets.select("source", F.lit(0).cast("long").alias("range"), F.col("budget").alias("rest"))
    for step in range(1, _STEPS + 1):
        shift = bits - step * _STEP_BITS
        rows = placed.withColumn("outer", F.shiftright("place", shift + _STEP_BITS))
        ends = ends.withColumnRenamed("source", "of")
        if step > 1:
            rows = rows.join(ends.select("of", "range"), same_source & (F.col("outer") == F.col("range")))
        sums = rows.groupBy("source", F.shiftright("place", shift).alias("part")).agg(F.sum("size").alias("size"))
        found = sums.join(ends, same_source)
        so_far = F.sum("size").over(Window.partitionBy("source").orderBy("part"))
        # At the last step a part counts if the budget ends in its second half.
        fits = F.col("so_far") - (F.col("size") / 2 if step == _STEPS else F.lit(0)) <= F.col("rest")
        ends = found.withColumn("so_far", so_far).groupBy("source").agg(
            F.min(F.when(~fits, F.col("part"))).alias("next"), F.max("part").alias("last"),
            F.first("rest").alias("rest"), F.coalesce(F.max(F.when(fits, F.col("so_far"))), F.lit(0)).alias("taken")) \
            .select("source", F.coalesce("next", F.col("last") + 1).alias("range"),
                    (F.col("rest") - F.col("taken")).alias("rest"))
        ends = ends.checkpoint()
    return ends.select("source", F.col("range").alias("below"))


def _placed(documents: DataFrame) -> DataFrame:
    bits = _STEP_BITS * _STEPS
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - bits)
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.withColumns({"size": words, "place": place,
                                  "row_part": F.shiftright(place, bits - _STEP_BITS).cast("int")})


def _limits(placed: DataFrame) -> DataFrame:
    """For each source (``of``) and each first range of places (``part``): the source's
    size and target, how often it gives every text, and the place ``below`` which it
    gives one more.  The ranges spread a large source over the tasks of a join."""
    targets = source_targets(placed).withColumn(
        "whole", F.least(F.floor(F.col("target") / F.greatest("source_size", F.lit(1))), F.lit(MOST_REPEATS))).checkpoint()
    budgets = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    below = thresholds(placed, budgets).withColumnRenamed("source", "of")
    limits = targets.join(below, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").withColumnRenamed("source", "of")
    # A budget that no range exceeds, as of a source without words, covers all places.
    limits = limits.withColumn("below", F.coalesce("below", F.lit(1 << _STEP_BITS * _STEPS)))
    return stored(limits.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit((1 << _STEP_BITS) - 1)))), "limits")


def _with_copies(placed: DataFrame, limits: DataFrame) -> DataFrame:
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("row_part") == F.col("part"))
    once_more = F.when(F.col("place") < F.col("below"), 1).otherwise(0)
    return placed.join(limits, same).withColumn("copies", (F.col("whole") + once_more).cast("int"))


def mix(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (words), ``source_size``, ``target`` and ``copies``: how
    often the mix takes each document, 0 to 2 times.

    A null or blank text has size 0.  Equal rows are taken equally often.  The
    same documents always give the same mix, however they are stored."""
    placed = stored(_placed(documents.select("doc_id", "source", "text")).drop("text"), "mixing")
    return _with_copies(placed, _limits(placed)).select("doc_id", "size", "source_size", "target", "copies")


def mixture(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` as often as ``mix`` takes them, with their columns."""
    columns = [F.col(name) for name in ("doc_id", "source", "text")]
    placed = stored(_placed(documents.select(*columns)).drop("text"), "mixing")
    whole = _placed(documents.select(*columns, F.struct("*").alias("row")))
    taken = _with_copies(whole, _limits(placed)).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with weights 5, 2, 1 takes from each document."""
    return mix(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
