"""Similarity join of texts on the Jaccard distance of their word shingles.

The Jaccard distance is a metric.  Texts of one neighbourhood are divided into
Voronoi regions around pivot texts; by the triangle inequality a text within
``r`` of a region's text is at most ``2 r`` farther from that region's pivot
than from its own, so copying the texts inside this window to the region loses
no pair.  Regions are divided again in the same way until they are small.

Unrelated texts all lie at distance 1 from each other, where no pivot can
tell them apart.  Neighbourhoods are therefore found first, exactly: two sets
that differ in at most ``k`` shingles, cut into ``k + 1`` parts by hash value,
agree in one whole part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricguard.llm.common import read, slices, stored, with_likely_member
from metricguard.llm.components import components
from metricguard.llm.words import U64, mix, shingle_sets

#: Set sizes from one bound up to the next share their number of parts.
_BOUNDS = np.unique(np.floor(1.2 ** np.arange(4, 200)).astype(np.int64))
_BOUNDS = np.concatenate([[1, 2], _BOUNDS[_BOUNDS > 2]])
#: Shingles that one task compares at a time, and texts small enough to compare directly.
BLOCK_SHINGLES = 2_000_000
_LEAF = 48
#: Shingles that are looked up at once, so that a lookup needs little memory beside the texts.
_AT_ONCE = 1 << 18
_PIVOTS = 8


def _parts(size_class: int, threshold: Fraction) -> int:
    """More than the shingles in which two sets may differ whose smaller one is of
    this size class, by a few for parts that stay empty."""
    smaller = int(_BOUNDS[size_class + 1]) - 1
    return int(1.06 * _differing(smaller, smaller / threshold, threshold)) + 1


def _differing(size: int, other: Fraction | int, threshold: Fraction) -> int:
    """The most shingles that only one of two linked sets has."""
    return int((size + other) * (1 - threshold) / (1 + threshold))


def signatures(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Hashes of the parts of a sorted set.  Two sets of at least ``threshold``
    similarity have one in common."""
    size = len(shingles)
    if not size:
        return np.zeros(0, np.int64)
    own = int(np.searchsorted(_BOUNDS, size, "right")) - 1
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(mix(shingles))])
    # Two sets may agree in empty parts only, if they differ in as many shingles as they
    # have other parts.  They still share one of their few smallest shingles.
    smallest = mix(shingles[:size - int(-(-threshold * size // 1)) + 1])
    out = []
    for size_class in range(own, -1, -1):  # a partner may be of a smaller class
        if (int(_BOUNDS[size_class + 1]) - 1) < threshold * size:
            break
        parts = _parts(size_class, threshold)
        cuts = (np.arange(1, parts, dtype=np.float64) * (2.0**64 / parts)).astype(U64)
        at = np.concatenate([[0], np.searchsorted(shingles, cuts), [size]])
        tag = mix(np.arange(parts, dtype=U64) + U64(size_class << 32))
        full = at[1:] > at[:-1]
        out.append(mix((sums[at[1:]] - sums[at[:-1]]) ^ tag)[full])
        top = int(_BOUNDS[size_class + 1]) - 1
        if full.sum() <= _differing(size, top if size > top else size / threshold, threshold):
            out += [mix(smallest ^ empty) for empty in tag[~full]]
    return np.concatenate(out).view(np.int64)


def _print(shingles: np.ndarray) -> int:
    """A hash of a whole set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _describe(width: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), width)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_print, sets), pa.int64())],
                ["doc_id", "n_shingles", "print"])
    return describe


def _signed(width: int, threshold: Fraction):
    """Each set's parts, once for all copies of a set that a task meets."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            sets = {_print(s): s for s in shingle_sets(batch.column("text"), width)}
            new = sorted(sets.keys() - seen)
            seen.update(new)
            parts = [signatures(sets[p], threshold) for p in new]
            if parts:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(parts)), pa.array(np.repeat(np.array(new, np.int64), [len(p) for p in parts]))],
                    ["part", "print"])
    return signed


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets that have a part in common, each with the part's first one, from rows in order of part."""
    part = first = None
    for batch in batches:
        parts, prints = (batch.column(name).to_numpy() for name in ("part", "print"))
        if not len(parts):
            continue
        begins = np.concatenate([[first is None or parts[0] != part], parts[1:] != parts[:-1]])
        firsts = prints[np.maximum.accumulate(np.where(begins, np.arange(len(parts)), 0))]
        if not begins[0]:  # the last batch's part goes on
            firsts[:np.append(np.flatnonzero(begins), len(begins))[0]] = first
        pairs = np.unique(np.column_stack([prints, firsts])[prints != firsts], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
        part, first = parts[-1], firsts[-1]


class Neighbourhood:
    """Links between the sets of one neighbourhood, as labels of linked groups."""

    def __init__(self, sets: list[np.ndarray], threshold: Fraction):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        # In few steps that hold few copies: tasks of many texts need much memory here.
        shingles = np.concatenate(sets)
        shingles.sort()
        shingles = shingles[np.append(True, shingles[1:] != shingles[:-1])]
        self.values = np.empty(self.starts[-1], np.int32)
        for start, own in zip(self.starts, sets):
            self.values[start:start + len(own)] = np.searchsorted(shingles, own)
        self.marked = np.zeros(len(shingles), bool)
        self.over, self.under = threshold.numerator, threshold.denominator
        self.radius = 1 - float(threshold) + 1e-9
        self.group = np.arange(len(sets))

    def apart(self) -> list[np.ndarray]:
        """Divide the sets into groups of at least two that no link crosses.

        Of their first few shingles, rare ones first, linked sets share one."""
        counts = np.bincount(self.values)
        shared = -(-self.over * self.sizes // self.under)  # with any linked set, at least
        rarest = []
        for start, size, few in zip(self.starts, self.sizes, self.sizes - shared + 1):
            own = self.values[start:start + size]
            own = own[np.argsort(counts[own], kind="stable")[:few]]
            rarest.append(own[counts[own] > 1])
        shingle, owner = np.concatenate(rarest), np.repeat(np.arange(len(rarest)), [len(own) for own in rarest])
        label = np.arange(len(self.sizes))
        if len(shingle):
            order = np.argsort(shingle, kind="stable")
            shingle, owner = shingle[order], owner[order]
            begins = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
            runs = np.diff(np.append(begins, len(shingle)))
            while True:
                least = np.repeat(np.minimum.reduceat(label[owner], begins), runs)
                new = label.copy()
                np.minimum.at(new, label[owner], least)
                np.minimum.at(new, owner, least)
                new = new[new]
                if (new == label).all():
                    break
                label = new
        order = np.argsort(label, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(label[order])) + 1)
        return [group for group in groups if len(group) > 1]

    def compare(self, one: int, others: np.ndarray) -> np.ndarray:
        """Distances of a set to others; those within the radius are linked."""
        own = self.values[self.starts[one]:self.starts[one + 1]]
        self.marked[own] = True
        sizes = self.sizes[others]
        ends = np.cumsum(sizes)
        common, begin = [], 0
        while begin < len(others):
            done = ends[begin] - sizes[begin]
            end = max(int(np.searchsorted(ends, done + _AT_ONCE, "right")), begin + 1)
            lengths, starts = sizes[begin:end], ends[begin:end] - sizes[begin:end] - done
            at = np.arange(ends[end - 1] - done) + np.repeat(self.starts[others[begin:end]] - starts, lengths)
            common.append(np.add.reduceat(self.marked[self.values[at]].astype(np.int32), starts))
            begin = end
        common = np.concatenate(common)
        self.marked[own] = False
        union = sizes + len(own) - common
        for group in np.unique(self.group[others[self.under * common >= self.over * union]]):
            self.group[self.group == group] = self.group[one]
        return 1 - common / union

    def join(self, members: np.ndarray, guests: np.ndarray) -> None:
        """Link ``members`` with each other and with ``guests``."""
        everyone = np.concatenate([members, guests])
        if len(np.unique(self.group[everyone])) < 2:
            return
        # Pivots far from each other, and everyone's distance to each.
        pivot, distances, nearest = members[0], [], np.full(len(everyone), np.inf)
        for _ in range(min(_PIVOTS, len(members))):
            distances.append(self.compare(pivot, everyone))
            nearest = np.minimum(nearest, distances[-1])
            pivot = members[np.argmax(nearest[:len(members)])]
        distances = np.array(distances)
        home = distances.argmin(0)
        if len(members) > _LEAF:
            regions = []
            for region in range(len(distances)):
                window = distances[region] <= nearest + 2 * self.radius
                own = home[:len(members)] == region
                later = window & (home > region)
                later[len(members):] = window[len(members):]
                regions.append((members[own], everyone[later]))
            work = sum(len(own) * (len(own) / 2 + len(more)) for own, more in regions)
            if work < 0.7 * len(members) * (len(members) / 2 + len(guests)):
                for own, more in regions:
                    if len(own):
                        self.join(own, more)
                return
        # Too close together to divide: compare what no pivot tells apart.
        for i, member in enumerate(members):
            rest = everyone[i + 1:]
            near = (np.abs(distances[:, i + 1:] - distances[:, i:i + 1]) <= self.radius).all(0)
            near &= self.group[rest] != self.group[member]
            if near.any():
                self.compare(member, rest[near])


_TASK = ["region", "band", "i", "j"]


def _once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that are copies of each other, one for each task that reads them."""
    seen: set[tuple] = set()
    for batch in batches:
        rows = zip(*(batch.column(name).to_pylist() for name in [*_TASK, "print", "hash"]))
        yield batch.filter(pa.array([row not in seen and not seen.add(row) for row in rows], pa.bool_())).select([*_TASK, "print", "text"])


def _link(width: int, threshold: Fraction):
    def link(rows: pa.Table) -> pa.Table:
        sets = {}
        for batch in slices(iter(rows.to_batches())):
            for expected, found in zip(batch.column("print").to_pylist(), shingle_sets(batch.column("text"), width)):
                if _print(found) == expected:  # another text may have the same doc_id
                    sets[expected] = found
        prints = np.array(list(sets), np.int64)
        near = Neighbourhood(list(sets.values()), threshold)
        del sets
        for group in near.apart():
            near.join(group, np.zeros(0, np.int64))
        linked = prints != prints[near.group]
        return pa.table({"a": prints[linked], "b": prints[near.group][linked]})
    return link


def _tasks(members: DataFrame, threshold: Fraction) -> DataFrame:
    """``region``, ``band``, ``i`` and ``j`` of the tasks that compare a set of ``members``
    (``print``, ``region``, ``size``) with others.

    A region too large for a task is cut into bands of two neighbouring size classes,
    as linked sets differ little in size, and a band still too large into blocks, of
    which every two meet."""
    def blocks(*keys: str) -> DataFrame:
        return cut.groupBy(*keys).agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    cut = members
    # A little more than the ratio of linked sizes, so that rounding does not matter.
    size_class = F.floor(F.log("size") / F.lit(np.log(1.0001 / float(threshold)))).cast("int")
    bands = F.when(F.col("blocks") > 1, F.array(size_class - 1, size_class)).otherwise(F.array(F.lit(-2)))
    cut = members.join(blocks("region"), "region").select("print", "doc_id", "region", "size", F.explode(bands).alias("band"))
    own = F.pmod(F.xxhash64("print"), "blocks").cast("int")
    return (cut.join(blocks("region", "band"), ["region", "band"]).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("print", "doc_id", "region", "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))


def linked_documents(documents: DataFrame, threshold: str = "0.8", width: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    Two texts link when their sets of ``width``-word shingles (words: runs of
    anything but ASCII white space, A-Z lower-cased) have a Jaccard similarity
    of at least ``threshold``; ``component_id`` is the smallest ``doc_id`` that
    links reach.  A text of fewer words is one shingle; a null or blank text has
    none and links with nothing.  Rows with a null ``doc_id`` take part in no
    group and keep a null component.

    Equal sets are one class throughout, and neighbourhoods of many texts are
    compared block by block in separate tasks.
    """
    limit = Fraction(threshold)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(texts.mapInArrow(_describe(width), "doc_id long, n_shingles long, print long"), "shingles")
    classes = (described.where("n_shingles > 0 and doc_id is not null")
               .groupBy("print").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("size")))

    # Parts are shuffled once and never stored: there are many more of them than texts.
    parts = texts.where("doc_id is not null").mapInArrow(_signed(width, limit), "part long, print long")
    regions = components(parts.repartition("part").sortWithinPartitions("part", "print").mapInArrow(_neighbours, "a long, b long"))

    # One text of each class in a neighbourhood travels to the tasks that compare it.
    members = stored(classes.join(regions.withColumnRenamed("node", "print"), "print").withColumnRenamed("component", "region"), "members")
    compared = with_likely_member(texts, "doc_id", members.select("doc_id"), "likely").where("likely")
    links = (compared.withColumn("hash", F.xxhash64("text")).join(_tasks(members, limit), "doc_id")
             .select(*_TASK, "print", "text", "hash").mapInArrow(_once, "region long, band int, i int, j int, print long, text string")
             .groupBy(*_TASK).applyInArrow(_link(width, limit), "a long, b long"))

    groups = components(links).withColumnRenamed("node", "print")
    named = classes.join(groups, "print", "left").select(
        "print", "doc_id", F.coalesce("component", "print").alias("component"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = named.join(least, "component").select("print", "component_id")
    return described.join(found, "print", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 % the same."""
    return linked_documents(read(spark, tables_dir, "documents"), threshold="0.9", width=3)
