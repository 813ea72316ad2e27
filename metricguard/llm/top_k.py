"""Exact search for the vectors of highest inner product.

Every task builds KD-trees over its shares of the vectors: median splits down
to small leaves with tight bounding boxes.  A query visits leaves in the order
of the highest score that their box allows and stops below its ``k``-th best
score, which starts at the one it has in a sample of all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricguard.llm.common import prepare, read, stored

#: Vectors in a leaf, in a tree, in the sample for first bounds, and queries in a pass.
LEAF, SHARD, SAMPLE, QUERIES = 256, 1 << 16, 4096, 8192
_NONE = np.iinfo(np.int64).max


class Best:
    """The ``k`` best scores of each query so far, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), _NONE)
        self.least = np.full(len(queries), -np.inf)  # no lower score can be among the best

    def offer(self, which: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.queries[which] @ vectors.T
        scores[self.ids[which][:, None] == ids] = -np.inf
        hopeful = (scores >= self.least[which][:, None]).any(1)
        which, scores = which[hopeful], scores[hopeful]
        everyone = np.concatenate([self.scores[which], scores], 1)
        names = np.concatenate([self.found[which], np.broadcast_to(ids, scores.shape)], 1)
        names = np.where(np.isneginf(everyone), _NONE, names)
        order = np.lexsort((names, -everyone), axis=1)[:, :self.k]
        self.scores[which] = np.take_along_axis(everyone, order, 1)
        self.found[which] = np.take_along_axis(names, order, 1)
        self.least[which] = np.maximum(self.least[which], self.scores[which, -1])


def leaves(vectors: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf of a KD-tree that halves the widest side of its boxes."""
    done, open_ = [], [np.arange(len(vectors))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        side = np.ptp(vectors[rows], axis=0).argmax()
        half = len(rows) // 2
        order = np.argpartition(vectors[rows, side], half)
        open_ += [rows[order[:half]], rows[order[half:]]]
    return done


def search(best: Best, ids: np.ndarray, vectors: np.ndarray) -> None:
    boxes = leaves(vectors)
    low = np.array([vectors[rows].min(0) for rows in boxes])
    high = np.array([vectors[rows].max(0) for rows in boxes])
    bounds = np.maximum(best.queries, 0) @ high.T + np.minimum(best.queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1)
    open_ = np.arange(len(best.queries))
    for step in range(len(boxes)):
        leaf = order[open_, step]
        hopeful = bounds[open_, leaf] >= best.least[open_]
        open_, leaf = open_[hopeful], leaf[hopeful]
        if not len(open_):
            return
        by = np.argsort(leaf, kind="stable")
        edges = np.flatnonzero(np.diff(leaf[by])) + 1
        for group in np.split(by, edges):
            rows = boxes[leaf[group[0]]]
            best.offer(open_[group], ids[rows], vectors[rows])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _search(ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
    def found(best: Best) -> pa.RecordBatch:
        at, place = np.nonzero(best.found != _NONE)
        return pa.RecordBatch.from_arrays([
            pa.array(best.ids[at]), pa.array(best.found[at, place]), pa.array(best.scores[at, place].astype(np.int64))],
            ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(ids, queries, k)
        best.least = least.copy()
        held, count = [], 0
        for batch in batches:
            held.append((batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"))))
            count += len(batch)
            if count >= SHARD:
                search(best, *map(np.concatenate, zip(*held)))
                held, count = [], 0
        if count:
            search(best, *map(np.concatenate, zip(*held)))
        yield found(best)
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` vectors with
    the highest inner product with each vector that ``is_query`` chooses.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers whose inner
    products stay below 2**53.  Equal scores rank by ``vec_id``.  A query is never its
    own result, and is compared with vectors of its length; rows with a null take no
    part.  A repeated row is one query (the smallest vector, if they differ), but as many
    results as it has copies.  Queries are searched for QUERIES at a time, each time in all vectors."""
    prepare(vectors.sparkSession)
    usable = stored(vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)
        & ~F.exists("vector", lambda x: x.isNull())).withColumn("length", F.size("vector")), "vectors")
    queries = usable.where(is_query).groupBy("vec_id", "length").agg(F.min("vector").alias("vector"))
    results = None
    for row in queries.groupBy("length").count().orderBy("length").collect():
        same = usable.where(F.col("length") == row["length"])
        blocks = -(-row["count"] // QUERIES)
        sample = same.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "vector").toArrow().combine_chunks()
        for block in range(blocks):
            part = queries.where((F.col("length") == row["length"]) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block))
            table = part.select("vec_id", "vector").toArrow().combine_chunks()
            first = Best(table.column("vec_id").to_numpy(), _matrix(table.column("vector").combine_chunks()), k)
            if len(table):
                search(first, sample.column("vec_id").to_numpy(), _matrix(sample.column("vector").combine_chunks()))
            found = same.select("vec_id", "vector").mapInArrow(
                _search(first.ids, first.queries, first.least, k), "query_id long, vec_id long, score long")
            results = found if results is None else results.unionByName(found)
    if results is None:
        return usable.where("false").select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                                            F.lit(0).cast("long").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth of them."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    embeddings = read(spark, tables_dir, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    return nearest(embeddings, F.col("vec_id") % 50 == 0)
