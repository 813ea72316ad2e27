import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from metricguard.llm import warc
from metricguard.llm.html_text import visible_text
from metricguard.llm.top_k import nearest
from metricguard.llm.warc import archive_and_describe

INNER = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello"


def test_archives_give_back_every_page(spark):
    texts = ["", None, "x", INNER, "a" + INNER, "WARC/1.0\r\n" * 9, INNER + "\r\n\r\n" + INNER, "é\r\n\r\n", "x", INNER]
    pages = spark.createDataFrame([(i, None if i % 2 else "http://a/ b", text) for i, text in enumerate(texts)],
                                  "page_id long, url string, html string").repartition(2)
    found = {row["page_id"]: row for row in archive_and_describe(pages).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        first = next(k for k, other in enumerate(texts) if (other or "") == (text or ""))
        data = (text or "").encode()
        assert found[i]["payload_bytes"] == len(data)
        assert found[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert found[i]["refers_to"] == (None if first == i else first)
    assert archive_and_describe(pages.limit(0)).collect() == []


def test_pages_without_a_number_are_archived(spark):
    pages = spark.createDataFrame([(1, "x"), (None, "x"), (None, "yy")], "page_id long, html string").selectExpr("*", "'' as url")
    found = [(row["page_id"], row["payload_bytes"], row["record_type"]) for row in archive_and_describe(pages).collect()]
    assert sorted(found, key=str) == [(1, 1, "response"), (None, 1, "response"), (None, 2, "response")]


def test_pages_that_share_a_number_keep_their_payloads(spark):
    rows = [(1, "same"), (1, "first"), (2, "same"), (2, "other text"), (3, "other text"), (4, "first"), (2, "same")]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'' as url")
    found = sorted((row["page_id"], row["payload_bytes"], str(row["refers_to"])) for row in archive_and_describe(pages).collect())
    assert found == [(1, 4, "None"), (1, 5, "None"), (2, 4, "1"), (2, 4, "1"), (2, 10, "None"), (3, 10, "2"), (4, 5, "1")]


def test_archives_do_not_depend_on_how_files_are_split(spark, monkeypatch, scratch):
    texts = [f"{i} {INNER} {'x' * 300}" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(texts)), "page_id long, html string").selectExpr("*", "'' as url").coalesce(1)
    warc.write_archives(pages, f"{scratch}/archives", "2026-01-01T00:00:00Z")
    stored, setting = warc.stored, "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)

    def split_anew(df, purpose):
        found = stored(df, purpose)
        spark.conf.set(setting, "3000")
        return found

    monkeypatch.setattr(warc, "stored", split_anew)
    try:
        found = {row["page_id"]: row["payload"] for row in warc.read_pages(spark, f"{scratch}/archives").collect()}
    finally:
        spark.conf.set(setting, before)
    assert found == dict(enumerate(texts))


def test_layout_of_visible_text():
    html = """<head><title>no</title></head><h1>Head</h1><p>One<p>Two <b>bo</b>ld &amp;<br>next<ul><li>a<li>b</ul>
        <table><tr><th>Name<th>N<tr><td>long name<td>1</table><p hidden>no</p><script>"</p>no"</script><div>end"""
    assert visible_text(html) == "Head\n\nOne\n\nTwo bold &\nnext\n\n- a\n- b\n\nName       N\nlong name  1\n\nend"
    assert visible_text(None) == visible_text("") == ""
    assert visible_text("<b>" * 3000 + "x") == "x"


def test_text_after_tags_left_out_or_closed_at_once():
    assert visible_text("<head><title>T</title><p>Hello") == visible_text("<head><title>T</title>Hello") == "Hello"
    assert visible_text("<head><meta name=a><script>x</script><style>y</style></head>Hello") == "Hello"
    assert visible_text("<div>a <svg/>b <math/>c<svg><svg/><path/></svg> d</div>") == "a b c d"
    assert visible_text("<table><tr>one<td>a<td>b</td>two<tr><td>c</tr>three</table>") == "one\ntwo\nthree\na  b\nc"
    assert visible_text("<tr><td>a<td>b") == "a  b"
    assert visible_text("<p>Pick <select><option>A<option selected>B</select> now") == "Pick\nA\nB\nnow"
    assert visible_text("<p>Say <textarea>x  <b>y</b>\n z</textarea> now") == "Say\nx  <b>y</b>\n z\nnow"


def test_nearest_vectors_are_exact(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-9, 9, (700, 3))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [1, None, 2])]
    found = nearest(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0, 5).collect()
    expected = set()
    for query in range(0, 700, 50):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:5]
        expected |= {(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert set(map(tuple, found)) == expected
