"""Corpus jobs over whole tables against plain-Python versions of what they compute."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from conftest import arrow_rows
from metricguard.llm import decontamination, mixing, personal_data, top_k
from metricguard.llm.html_text import visible_text
from metricguard.llm.token_files import WordIds


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_random_texts_have_the_tokenizer_s_ids():
    words = WordIds.of(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(3)
    texts = ["BELKİ, İKİ. |İ| İ"] + ["".join(rng.choices("abİIıßéÉ̇́ǅΣς漢١²1 .,|'-_\n", k=rng.randint(1, 12))) for _ in range(6000)]
    ids, lengths = words.encode(texts)
    for text, found in zip(texts, np.split(ids, np.cumsum(lengths)[:-1]), strict=True):
        assert found.tolist()[:-1] == words.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_contaminated_documents(spark, small_dir):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = {}
    for item in arrow_rows(small_dir, "benchmark"):
        words = split(item["text"])
        for i in range(max(len(words) - 9, min(len(words), 1))):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(str(item["item_id"]))
    sizes, expected = {len(w) for w in windows}, {}
    for doc in arrow_rows(small_dir, "documents"):
        words, hit, items = split(doc["text"]), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        names = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected[doc["doc_id"]] = (len(words), len(hit), len(items), names, bool(hit))
    got = {row["doc_id"]: tuple(row)[1:6] for row in decontamination.contaminated_documents(spark, small_dir).collect()}
    assert got == expected and any(row[4] for row in expected.values())


def test_mixed_documents(spark, small_dir):
    sizes, sources = {}, {}
    for doc in arrow_rows(small_dir, "documents"):
        sizes[doc["doc_id"]] = (doc["source"], len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"] or "")))
    for source, size in sizes.values():
        sources[source] = sources.get(source, 0) + size
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(order)}
    # Share out by weight; sources that get too much keep twice their size, the others share the rest.
    targets, left = {}, 1.5 * sum(sources.values())
    while open_ := [s for s in order if s not in targets]:
        unit = left / sum(weights[s] for s in open_)
        above = [s for s in open_ if unit * weights[s] > 2 * sources[s]]
        for s in above or open_:
            targets[s] = 2.0 * sources[s] if above else unit * weights[s]
        left -= sum(targets[s] for s in above)
    taken, largest = dict.fromkeys(order, 0), max(size for _, size in sizes.values())
    rows = mixing.mixed_documents(spark, small_dir).collect()
    assert len(rows) == len(sizes)
    for row in rows:
        source, size = sizes[row["doc_id"]]
        assert (row["size"], row["source_size"]) == (size, sources[source]) and row["taken"] in (0, size, 2 * size)
        assert row["target"] == pytest.approx(targets[source])
        taken[source] += row["taken"]
    assert all(abs(taken[s] - targets[s]) <= largest for s in order)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_private_documents(spark, small_dir):
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    rows = {row["doc_id"]: row for row in personal_data.private_documents(spark, small_dir).collect()}
    for doc in arrow_rows(small_dir, "documents"):
        spans = []
        for kind, pattern in enumerate(patterns):
            for match in re.finditer(pattern, doc["text"] or ""):
                digits = re.sub("[^0-9]", "", match[0])
                if (kind == 0 or kind == 1 and all(int(part) < 256 for part in match[0].split("."))
                        or kind == 2 and 14 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 10 <= len(digits) <= 15):
                    spans.append((match.start(), kind, match.end()))
        row, names = rows.pop(doc["doc_id"]), [f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans)]
        assert [row[f"n_{kind}"] for kind in personal_data.KINDS] == [sum(s[1] == k for s in spans) for k in range(4)]
        assert row["base_sha256"] == hashlib.sha256(",".join(names).encode()).hexdigest()
        found = row["spans"].split(",") if row["spans"] else []
        assert set(names) <= set(found)
    assert not rows


def test_trees_add_what_the_strict_patterns_miss(documents):
    # Made-up numbers and addresses: cards whose check digit is wrong are no personal data.
    rng = random.Random(1)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    rows = [(i, f"Call +1 (555) {number(3)}-{number(4)} or mail a{number(3)}@b.example now. Order {number(4)} {number(4)} {number(4)} {number(4)} sent.")
            for i in range(600)]
    rows += [(1000, "Call (555) 010-9999 or mail a123@b.example now.")]
    found = {row["doc_id"]: row["added"] for row in personal_data.personal_data(documents(rows)).collect()}
    assert [(personal_data.KINDS[s["kind"]], rows[-1][1][s["start"]:s["end"]]) for s in found[1000]] == [("phone", "(555) 010-9999")]
    assert all(personal_data.KINDS[s["kind"]] != "card" for added in found.values() for s in added)


def test_similar_vectors_with_odd_and_repeated_rows(spark, scratch):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=4) * (1 + i % 3)).tolist()) for i in range(260)]
    rows += [rows[50], rows[7], rows[7], (300, None), (350, [1.0, None, 0.0, 0.0]), (400, [float("nan")] * 4), (450, [float("inf")] * 4)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    whole = [(i, np.floor(np.array(v) * 256)) for i, v in rows[:263]]
    expected = []
    for query, vector in dict(whole).items():
        if query % 50 == 0:
            scores = sorted((-int(vector @ other), i) for i, other in whole if i != query)[:5]
            expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, top_k.similar_vectors(spark, scratch).collect())) == sorted(expected)


def test_cells_that_span_columns_and_rows():
    html = """<table><tr><th colspan=2>Both<th>C<tr><td rowspan=2>tall<td>b1<td>c1<tr><td>b2<td>c2
              <tr><td colspan=3>a line as wide as all<tr><td>x<td colspan=nonsense>y<td colspan=99999>z<td>w</table>"""
    assert visible_text(html).split("\n") == [
        "Both      C", "tall  b1  c1", "      b2  c2", "a line as wide as all", "x     y   z            w"]
