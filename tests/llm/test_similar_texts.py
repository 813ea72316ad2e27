import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from metricguard.llm import common, jaccard_join
from metricguard.llm.components import components
from metricguard.llm.jaccard_join import linked_documents


def brute(rows, words, width, percent):
    sets = {}
    for i, text in rows:
        w = words(text)
        sets[i] = {tuple(w[k:k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("block", [jaccard_join.BLOCK_SHINGLES, 60])
def test_groups_are_those_of_all_pairs(documents, words, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    rng = random.Random(1)
    texts = [None, "", " \n", "one", "ONE", "one two", "x" * 5000]
    for _ in range(12):
        base = [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(rng.randint(3, 90))]
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice("klmnop")
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    for width, percent in ((3, 90), (5, 80), (1, 50)):
        found = linked_documents(documents(rows), f"{percent / 100}", width).collect()
        assert set(map(tuple, found)) == brute(rows, words, width, percent)


@pytest.mark.parametrize("threshold", ["0.8", "0.9", "0.5"])
def test_no_link_crosses_the_groups_of_a_neighbourhood(threshold):
    """Many sets hold a common passage; some are changed copies of others."""
    rng, limit = np.random.default_rng(3), Fraction(threshold)
    sets = []
    for _ in range(60):
        base = np.concatenate([rng.integers(1000, 9000, rng.integers(1, 60)), np.arange(rng.integers(0, 40))])
        for _ in range(rng.integers(1, 5)):
            sets.append(np.unique(np.where(rng.random(len(base)) < 0.05, rng.integers(1000, 9000, len(base)), base)).astype(np.uint64))
    near = jaccard_join.Neighbourhood(sets, limit)
    for group in near.apart():
        near.join(group, np.zeros(0, np.int64))
    expected = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            common = len(np.intersect1d(one, sets[j]))
            if common >= limit * (len(one) + len(sets[j]) - common):
                old, new = max(expected[i], expected[j]), min(expected[i], expected[j])
                expected = [new if g == old else g for g in expected]
    least = {g: int(np.flatnonzero(near.group == g)[0]) for g in set(near.group.tolist())}
    assert [least[g] for g in near.group.tolist()] == expected


def test_texts_that_share_a_number(documents):
    """Which text stands for a number must not depend on the order of the rows."""
    base = [f"w{i}" for i in range(40)]
    rows = [(1, " ".join(base)), (2, " ".join([*base[:-1], "x"])), (2, "something else altogether"), (5, "something else altogether y")]
    found = [sorted(map(tuple, linked_documents(documents(order), "0.8", 3).collect())) for order in (rows, rows[::-1])]
    assert found[0] == found[1] == [(1, 38, 1), (2, 1, 2), (2, 38, 1), (5, 2, 5)]


def test_no_documents(documents):
    assert linked_documents(documents([])).collect() == []


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (60, 61), (61, 60)], "a long, b long")
    found = dict(map(tuple, components(edges).collect()))
    assert found == {**dict.fromkeys(range(41), 0), 60: 60, 61: 60}


@pytest.mark.parametrize("most", [common._MOST_BITMAPS, 1])
def test_few_rows_pass_for_members(spark, monkeypatch, most):
    """Rows that no join needs are left out before it, and none that it needs."""
    monkeypatch.setattr(common, "_MOST_BITMAPS", most)
    rows = spark.range(-20000, 20000).selectExpr("id", "string(id) as text")
    found = common.with_likely_member(rows, "id", spark.range(-20000, 20000, 8).select("id"), "likely")
    assert found.columns == ["id", "text", "likely"] and found.count() == 40000
    likely = {row.id for row in found.where("likely").collect()}
    assert likely >= set(range(-20000, 20000, 8))
    assert len(likely) < (8000 if most > 1 else 11000)


def test_texts_without_similar_ones_are_not_sent_to_be_compared(spark, documents, monkeypatch):
    sent = []
    mark = jaccard_join.with_likely_member

    def spy(*args):
        sent.append(mark(*args))
        return sent[-1]
    monkeypatch.setattr(jaccard_join, "with_likely_member", spy)
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(20))) for i in range(300)]
    same = " ".join(f"v{k}" for k in range(40))
    found = linked_documents(documents([*rows, (900, same), (901, same + " more")]), "0.8", 3)
    assert found.where("component_id <> doc_id").count() == 1
    assert 2 <= sent[0].where("likely").count() < 30


def test_long_texts_reach_python_few_at_a_time(spark, scratch):
    spark.range(40).selectExpr("id as doc_id", "repeat('text ', 200000) as text").coalesce(1).write.parquet(f"{scratch}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    rows = common.read(spark, scratch, "documents").mapInArrow(sizes, "size long").collect()
    assert sum(row["size"] for row in rows) >= 40_000_000
    assert max(row["size"] for row in rows) < 8_000_000


def test_lookups_in_parts_find_the_same_distances(monkeypatch):
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, size)).astype(np.uint64) for size in rng.integers(1, 50, 40)]
    others = rng.permutation(np.arange(1, 40))
    expected = [1 - len(np.intersect1d(sets[0], sets[i])) / len(np.union1d(sets[0], sets[i])) for i in others]
    for at_once in (1, 100, 1 << 18):
        monkeypatch.setattr(jaccard_join, "_AT_ONCE", at_once)
        near = jaccard_join.Neighbourhood(sets, Fraction("0.8"))
        assert near.compare(0, others) == pytest.approx(expected)
