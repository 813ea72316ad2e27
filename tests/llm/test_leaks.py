import numpy as np
import pytest

from metricguard.llm import decontamination
from metricguard.llm.fm_index import FmIndex, suffix_array

ITEM = "one two three four five six seven eight nine ten eleven twelve"


def test_suffix_array_and_search():
    rng = np.random.default_rng(0)
    text = rng.integers(1, 4, 300)
    text[150:] = text[:150]
    assert suffix_array(np.append(text, 0)).tolist() == sorted(range(301), key=lambda i: [*text[i:], 0])
    index = FmIndex(text)
    low, high = index.search(np.array([[0, 1, 2], [3, 3, 3]]), np.array([2, 3]))
    for phrase, a, b in (([1, 2], low[0], high[0]), ([3, 3, 3], low[1], high[1])):
        expected = [i for i in range(300) if text[i:i + len(phrase)].tolist() == phrase]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == expected


@pytest.mark.parametrize("pass_bytes", [8_000_000, 40])
def test_passages_and_spans(spark, documents, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    benchmark = spark.createDataFrame([(1, ITEM), (2, "Short item"), (3, None), (None, "alpha"), (4, ""), (5, ITEM)],
                                      "item_id long, text string")
    rows = [(1, "é " + ITEM.upper() + "! end"), (2, "one two three four five six seven eight nine"), (3, None), (4, ""),
            (5, "a short-item short item"), (6, "alpha"), (7, "eight nine ten"), (8, "x " * 3000 + ITEM)]
    found = {row["doc_id"]: row for row in decontamination.find_leaks(documents(rows), benchmark).collect()}
    assert {i: row["n_hit"] for i, row in found.items()} == {1: 12, 2: 0, 3: 0, 4: 0, 5: 4, 6: 1, 7: 0, 8: 12}
    assert found[1]["items"] == ["1", "5"] and found[5]["items"] == ["2"] and found[6]["items"] == []
    assert [(s["start"], s["end"]) for s in found[1]["spans"]] == [(2, 2 + len(ITEM))]


def test_no_benchmark(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [row["n_hit"] for row in decontamination.find_leaks(documents([(1, "a")]), benchmark).collect()] == [0]
