"""Mining hard negatives: vectors of another label that score almost like a positive.

Scores are exact inner products of whole numbers.  Two or more vectors are packed into
one: their components, moved to be positive, lie in separate fields of one wide number.
One multiplication by an anchor's component then serves all of them, and the fields of
the sum hold the scores.  Numbers of up to 53 bits are exact in double precision, where
matrix products are fastest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricguard.llm.common import prepare, stored

#: Vectors of each side that one task compares, and anchors that it takes at a time.
BLOCK, ANCHORS = 16384, 256
_WIDE = 53


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of every anchor with every row, as exact whole numbers.

    Both hold whole numbers as doubles.  Sums over positive components must stay below
    ``2**53``."""
    low_a, low_r = anchors.min(), rows.min()
    up_a, up_r = anchors - low_a, rows - low_r
    width = anchors.shape[1]
    bits = max(1, int(up_a.max() * up_r.max() * width).bit_length())
    if bits > _WIDE:
        raise ValueError(f"scores need {bits} bits; components are too large for exact scores")
    fields = _WIDE // bits
    count = -(-len(rows) // fields)
    packed = np.zeros((count, width))
    for field in range(fields):
        part = up_r[field * count:(field + 1) * count]
        packed[:len(part)] += part * 2.0 ** (bits * field)
    sums = up_a @ packed.T
    scores = np.empty((len(anchors), count * fields))
    for field in reversed(range(fields)):
        field_sums = np.floor(sums * 2.0 ** (-bits * field))
        scores[:, field * count:(field + 1) * count] = field_sums
        sums -= field_sums * 2.0 ** (bits * field)
    scores = scores[:, :len(rows)]
    # What moving the components has added.
    scores += low_a * up_r.sum(1)
    scores += (low_r * up_a.sum(1) + width * low_a * low_r)[:, None]
    return scores


def _highest(scores: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, columns, scores) of each row's next highest score, of equal ones the first;
    ``-inf`` stands for none.  Overwrites ``scores``."""
    every = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        at = scores.argmax(1)
        best = scores[every, at]
        some = np.flatnonzero(best > -np.inf)
        if not len(some):
            return
        yield some, at[some], best[some]
        scores[every, at] = -np.inf


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _compare(find: Callable, names: list[str]):
    """Run ``find`` on the scores of ANCHORS anchors of a block at a time."""
    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((0, len(names)), np.int64)]
        if len(anchors) and len(rows):
            rows = rows.sort_by("vec_id")
            ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"])
            for start in range(0, len(anchors), ANCHORS):
                part = anchors.slice(start, ANCHORS)
                scores = packed_scores(_matrix(part["vector"]), vectors)
                found += find(part, scores, part["label"].to_numpy()[:, None] == labels, ids)
        columns = np.concatenate(found).T
        return pa.table([pa.array(column) for column in columns], names)
    return compare


def _positives(count: int):
    def find(part, scores, alike, ids):
        anchors = part["vec_id"].to_numpy()
        scores[~alike | (anchors[:, None] == ids)] = -np.inf
        return [np.column_stack([anchors[at], ids[column], best.astype(np.int64)]) for at, column, best in _highest(scores, count)]
    return find


def _negatives(count: int, low: int, high: int):
    def find(part, scores, alike, ids):
        scores[alike] = -np.inf
        anchors, found = part["vec_id"].to_numpy(), []
        positives = part["positives"].to_pylist()
        for place in range(max(map(len, positives))):
            some = np.array([i for i, p in enumerate(positives) if place < len(p)])
            ids_p = np.array([positives[i][place]["positive_id"] for i in some], np.int64)
            limit = np.array([positives[i][place]["positive_score"] for i in some], np.int64)
            least, most = -(-low * limit // 100), high * limit // 100
            own = scores[some]
            own[(own < least[:, None]) | (own > most[:, None])] = -np.inf
            found += [np.column_stack([anchors[some[at]], ids_p[at], ids[column], limit[at], best.astype(np.int64)])
                      for at, column, best in _highest(own, count)]
        return found
    return find


def _best(found: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """The hardest negatives for each anchor and each of its nearest positives.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers; rows
    with a null in any of them take no part, and of rows with one ``vec_id`` the one of
    the smallest label and vector.  ``is_anchor`` chooses the anchors.  An anchor's
    positives are the ``positives`` other vectors of its label with the highest inner
    products; the negatives of a positive are the ``negatives`` highest-scoring vectors of
    other labels between ``low`` and ``high`` percent of the positive's score.  Ties go to
    the smaller ``vec_id``; fewer are returned where there are no more.  Only vectors of
    one length are compared.

    Anchors and vectors are dealt into blocks by hash, and each task compares one block
    of anchors with one of vectors, so no label or value makes a task larger."""
    prepare(vectors.sparkSession)
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
                           & ~F.exists("vector", lambda x: x.isNull()))
    usable = stored(usable.select(F.col("vec_id").cast("long"), F.struct(
        F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector")).alias("v"))
                    .groupBy("vec_id").agg(F.min("v").alias("v")).select("vec_id", "v.*", F.size("v.vector").alias("length")), "vectors")
    anchors = usable.where(is_anchor).toDF(*usable.columns)  # columns of their own, to meet the others by name
    n_rows, n_anchors = (max(1, -(-frame.count() // BLOCK)) for frame in (usable, anchors))

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    keys = ["length", "i", "j"]
    rows = usable.withColumn("j", block(n_rows)).withColumn("i", every(n_anchors)).groupBy(*keys)

    def against_all(asked: DataFrame, find: Callable, names: list[str]) -> DataFrame:
        return asked.withColumn("i", block(n_anchors)).withColumn("j", every(n_rows)).groupBy(*keys).cogroup(rows).applyInArrow(
            _compare(find, names), ", ".join(f"{name} long" for name in names))

    near = against_all(anchors, _positives(positives), ["vec_id", "positive_id", "positive_score"])
    chosen = _best(near, ["vec_id"], "positive_score", "positive_id", positives).groupBy("vec_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    hard = against_all(anchors.join(stored(chosen, "positives"), "vec_id"), _negatives(negatives, low, high),
                       ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])
    return _best(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
