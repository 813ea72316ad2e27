"""The prefix tree of conversations: what they share from their first turn on.

``ROLLUP`` over columns that hold one turn each counts all prefixes of a
conversation at once.  Conversations longer than one set of columns go on in
further rows, each keyed by the node that the row before it ended at.  A node's key
is made of its turns alone, so all rows are counted together, whatever their length.

The smallest conversation of a node is also the smallest of one of its children, if
it goes on.  The tree thus falls into chains, one per such conversation, and totals
of subtrees are totals of chains, added up by doubling jumps from chain to chain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricguard.llm.common import prepare, stored
from metricguard.operators.numbering import number_rows

#: Turns that one row holds.
WIDTH = 4
_TURNS = [f"t{i}" for i in range(WIDTH)]
_KEY = ["depth", "k0", "k1"]
#: Rows of one conversation that a window orders at a time, and numbers in one piece of a list.
_SHELF_BITS = 12


def _hashes(turn: Column, position: Column) -> list[Column]:
    return [F.xxhash64(F.lit(seed), position, turn["id"]) for seed in (0, 1)]


def _deeper(rows: DataFrame, key: str, order: Column, sums: dict[str, str], total: Callable, add: Callable) -> DataFrame:
    """Add to each row the ``total`` of columns over rows of its key that come earlier in
    ``order`` (unique in the key), in windows of bounded size."""
    rows = rows.withColumn("_at", order).withColumn("_shelf", F.shiftright("_at", _SHELF_BITS))
    inner = Window.partitionBy(key, "_shelf").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy(key).orderBy("_shelf").rowsBetween(Window.unboundedPreceding, -1)
    shelves = rows.groupBy(key, "_shelf").agg(*[total(name).alias(name) for name in sums]).select(
        key, "_shelf", *[F.coalesce(total(name).over(outer), F.lit(0)).alias(f"_{name}") for name in sums])
    joined = rows.select("*", *[F.coalesce(total(name).over(inner), F.lit(0)).alias(out) for name, out in sums.items()]).join(
        shelves, [key, "_shelf"])
    return joined.withColumns({out: add(F.col(out), F.col(f"_{name}")) for name, out in sums.items()}).drop(
        "_at", "_shelf", *[f"_{name}" for name in sums])


def _numbered(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 0) and ``turn`` (id and words) of every turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text))).alias("id"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").alias("at"), role.alias("role"), turn.alias("turn"))
    ordered = number_rows(rows, [F.col("conv_id"), F.col("at").asc_nulls_first(), F.col("role"), F.col("turn")], out="number")
    shelf = F.shiftright("number", _SHELF_BITS)
    # A conversation's first number is looked up by pieces, however many turns it has.
    spans = ordered.groupBy("conv_id").agg(F.min("number").alias("first"), F.max(shelf).alias("last")).withColumn(
        "shelf", F.explode(F.sequence(F.shiftright("first", _SHELF_BITS), "last")))
    return ordered.withColumn("shelf", shelf).join(spans, ["conv_id", "shelf"]).select(
        "conv_id", (F.col("number") - F.col("first")).alias("position"), "turn")


def _rows_of_turns(numbered: DataFrame) -> DataFrame:
    """WIDTH turns in a row: ``conv_id``, ``row``, the turns, and the key of the node before them."""
    slots = F.collect_list(F.struct("position", "turn"))
    k0, k1 = _hashes(F.col("turn"), F.col("position"))
    rows = numbered.withColumn("row", F.floor(F.col("position") / WIDTH).cast("long")).groupBy("conv_id", "row").agg(
        F.array_sort(slots).alias("slots"), F.bit_xor(k0).alias("x0"), F.bit_xor(k1).alias("x1"))
    keyed = _deeper(rows, "conv_id", F.col("row"), {"x0": "k0", "x1": "k1"}, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    return keyed.select("conv_id", "row", "k0", "k1", "x0", "x1",
                        *[F.get("slots", F.lit(i))["turn"].alias(name) for i, name in enumerate(_TURNS)])


def _prefixes(rows: DataFrame) -> DataFrame:
    """Each node below the root: its key, its parent's, ``conv_id`` and ``n_convs``, and the words of its turn."""
    turns = ", ".join(_TURNS)
    counted = rows.sparkSession.sql(
        f"SELECT `row`, k0, k1, {turns}, {WIDTH} - bit_count(grouping_id()) AS filled, min(conv_id) AS conv_id, "
        f"count(*) AS n_convs FROM {{rows}} GROUP BY `row`, k0, k1, ROLLUP ({turns})", rows=rows)
    slots = F.array(*_TURNS)
    # Shorter prefixes than their row's turns have been counted by other grouping sets.
    nodes = counted.where("filled > 0").withColumn("last", F.get(slots, F.col("filled") - 1)).where("last is not null")
    position = F.col("row") * WIDTH
    for name, seed in (("k0", 0), ("k1", 1)):
        def below(count: Column, name=name, seed=seed) -> Column:
            return F.aggregate(F.sequence(F.lit(1), F.lit(WIDTH)), F.col(name), lambda key, i: F.when(
                i <= count, key.bitwiseXOR(_hashes(F.get(slots, i - 1), position + i - 1)[seed])).otherwise(key))
        nodes = nodes.withColumn(f"own_{name}", below(F.col("filled"))).withColumn(f"up_{name}", below(F.col("filled") - 1))
    return nodes.select((position + F.col("filled")).alias("depth"), F.col("own_k0").alias("k0"), F.col("own_k1").alias("k1"),
                        "up_k0", "up_k1", "conv_id", "n_convs", F.col("last.words").cast("long").alias("words"))


def _chain_totals(chains: DataFrame) -> DataFrame:
    """``leaves`` and ``saved`` of each chain with all that hangs below it.

    In round ``n`` a chain holds the sums of those fewer than ``2**n`` chains below it."""
    sums = ["leaves", "saved"]
    chains = chains.select("conv_id", F.col("parent_conv_id").alias("up"), *sums).checkpoint()
    while not chains.where("up is not null").isEmpty():
        below = chains.where("up is not null").groupBy(F.col("up").alias("conv_id")).agg(*[F.sum(s).alias(f"_{s}") for s in sums])
        jumps = chains.where("up is not null").select(F.col("conv_id").alias("up"), F.col("up").alias("next"))
        chains = chains.join(below, "conv_id", "left").join(jumps, "up", "left").select(
            "conv_id", F.col("next").alias("up"), *[(F.col(s) + F.coalesce(f"_{s}", F.lit(0))).alias(s) for s in sums]).checkpoint()
    return chains


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``: turns are taken by number,
    a missing number first and equal ones by role and then in an order of their own; a
    null role or text is an empty one, and rows without a ``conv_id`` take no part.
    ``conversations`` may name conversations (``conv_id``) without any turn.  No
    conversations give no row.

    A node is known by its ``depth`` and its smallest conversation ``conv_id``; with
    ``parent_conv_id``, ``n_convs`` (conversations that begin so), ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_tokens`` (words that need not be repeated where conversations share turns,
    over the subtree) and ``ends_sha256``, a digest of the numbers of the conversations
    that end there."""
    prepare(turns.sparkSession)
    rows = stored(_rows_of_turns(_numbered(turns)), "turns")
    named = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"))
    named = (named.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))) if conversations is not None else named).distinct()
    root = named.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        *[F.lit(0).cast("long").alias(name) for name in _KEY], *[F.lit(None).cast("long").alias(name) for name in ("up_k0", "up_k1")],
        "conv_id", "n_convs", F.lit(0).cast("long").alias("words"))
    nodes = stored(_prefixes(rows).unionByName(root), "nodes")

    saved = (F.col("n_convs") - 1) * F.col("words")
    tops = nodes.groupBy("conv_id").agg(
        F.min_by(F.struct("depth", "up_k0", "up_k1"), "depth").alias("top"), F.max("depth").alias("bottom"), F.sum(saved).alias("saved"))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k0").alias("up_k0"), F.col("k1").alias("up_k1"),
                         F.col("conv_id").alias("parent_conv_id"))
    chains = stored(tops.select("conv_id", "top.*", "bottom", "saved").join(above, ["depth", "up_k0", "up_k1"], "left").select(
        "conv_id", "parent_conv_id", F.col("depth").alias("top"), "bottom", "saved"), "chains")
    place = [F.col("parent_conv_id").alias("conv_id"), (F.col("top") - 1).alias("depth")]
    hung = chains.where("parent_conv_id is not null").groupBy(*place).agg(F.count(F.lit(1)).alias("n_hung"))
    ends = chains.select("*", F.col("bottom").alias("depth")).join(hung, ["conv_id", "depth"], "left").withColumn(
        "leaves", F.col("n_hung").isNull().cast("long"))
    totals = _chain_totals(ends)

    below = chains.where("parent_conv_id is not null").join(totals.select("conv_id", "leaves", F.col("saved").alias("all_saved")), "conv_id") \
        .groupBy(*place).agg(F.count(F.lit(1)).alias("n_hung"), F.sum("leaves").alias("leaves"), F.sum("all_saved").alias("all_saved"))
    last = ends.select("conv_id", "depth", F.col("leaves").alias("leaf"))
    up = chains.select("conv_id", F.col("top").alias("depth"), F.struct("parent_conv_id").alias("up"))
    at = ["conv_id", "depth"]
    full = nodes.join(below, at, "left").join(last, at, "left").join(up, at, "left").select(
        *_KEY, "conv_id", F.when(F.col("up").isNull(), F.col("conv_id")).otherwise(F.col("up.parent_conv_id")).alias("parent_conv_id"),
        "n_convs", (F.coalesce("n_hung", F.lit(0)) + F.col("leaf").isNull().cast("long")).alias("n_children"),
        (F.coalesce("leaves", F.lit(0)) + F.coalesce("leaf", F.lit(0))).alias("leaves"),
        (saved + F.coalesce("all_saved", F.lit(0))).alias("saved"))
    summed = _deeper(full, "conv_id", -F.col("depth"), {"leaves": "more_leaves", "saved": "more_saved"}, F.sum, lambda a, b: a + b)

    return summed.join(_endings(rows, named), _KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("leaves") + F.col("more_leaves")).alias("n_leaves"),
        (F.col("saved") + F.col("more_saved")).alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _endings(rows: DataFrame, named: DataFrame) -> DataFrame:
    """``sha256`` of the numbers of the conversations that end at a node, by node key.

    Lists are put together in pieces and read by the digest piece by piece."""
    filled = F.size(F.array_compact(F.array(*_TURNS)))
    last = rows.groupBy("conv_id").agg(F.max_by(F.struct(
        (F.col("row") * WIDTH + filled).alias("depth"), F.col("k0").bitwiseXOR(F.col("x0")).alias("k0"),
        F.col("k1").bitwiseXOR(F.col("x1")).alias("k1")), "row").alias("end"))
    zero = F.lit(0).cast("long")
    ends = named.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(F.col("end")[name], zero).alias(name) for name in _KEY])
    pieces = ends.groupBy(*_KEY, F.shiftright("conv_id", _SHELF_BITS).alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("numbers"))
    return pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "piece").mapInArrow(
        _digests, "depth long, k0 long, k1 long, sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None

    def batch_of(found: list) -> pa.RecordBatch:
        depth, k0, k1, sha256 = zip(*found)
        return pa.RecordBatch.from_arrays([pa.array(depth, pa.int64()), pa.array(k0, pa.int64()), pa.array(k1, pa.int64()),
                                           pa.array(sha256, pa.string())], [*_KEY, "sha256"])
    for batch in batches:
        found = []
        keys = zip(*(batch.column(name).to_pylist() for name in _KEY))
        for key, numbers in zip(keys, batch.column("numbers")):
            if key != node:
                if node is not None:
                    found.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(numbers.as_py().encode())
        if found:
            yield batch_of(found)
    if node is not None:
        yield batch_of([(*node, digest.hexdigest())])
