import os

import pyarrow as pa
from pyspark.sql import functions as F

from metricguard.llm import language, personal_data, quality
from metricguard.llm.common import affordable


def test_language_codes_and_odd_texts():
    model = language.fit(pa.array(["the cat and the dog", "le chat et la souris", "der hund und die katze"] * 5), ["en", "fr", "de"] * 5)
    names, score, ambiguous = language.identify(pa.array(["the dog", "la souris", None, "", "12 !", "Ж"]), model)
    assert names[:5] == ["en", "fr", "und", "und", "und"] and names[5] != "und"
    assert ((score >= 0) & (score <= 1)).all()
    assert language.identify(pa.array(["a"]), language.fit(pa.array([], pa.string()), []))[0] == ["und"]


def test_held_out_languages_and_quality(spark, small_dir):
    languages = language.languages_of_documents(spark, small_dir)
    known = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "lang")
    rows = languages.join(known, "doc_id").where("held_out and lang is not null").collect()
    assert sum(row["lang"] == row["lang_pred"] for row in rows) >= 0.95 * len(rows)
    labels = spark.read.parquet(os.path.join(small_dir, "labels.parquet"))
    rows = quality.documents_by_quality(spark, small_dir).join(labels, "doc_id").where("held_out").collect()
    assert sum(row["quality"] == row["predicted"] for row in rows) >= 0.9 * len(rows)


def test_quality_of_odd_texts(documents):
    model = quality.fit(pa.array(["A plain line.\nAnd another one here.", "XX!! YY!! ZZ!!\nQQ### ###"] * 9), pa.array([1, 0] * 9).to_numpy())
    rows = documents([(1, None), (2, ""), (3, "\n\n"), (4, "A plain line, again."), (5, "AA!! BB!!"), (6, "A line.\n" * 3000)])
    found = {row["doc_id"]: row["score"] for row in quality.score_quality(rows, model).collect()}
    assert found[1] == found[2] == found[3] == 0 and found[4] > 0.5 > found[5] and len(found) == 6


def test_personal_data_spans(documents):
    # Made-up addresses and numbers.
    text = "é a.b@c.example_d@e.org 10.0.0.1 10.0.0.999 4111111111111111 4111111111111112 +1 (555) 010-9999 x"
    found = {row["doc_id"]: row for row in personal_data.personal_data(documents([(1, text), (2, None), (3, "")])).collect()}
    spans = [(personal_data.KINDS[s["kind"]], text[s["start"]:s["end"]]) for s in found[1]["base"]]
    assert spans == [("email", "a.b@c.example"), ("email", "_d@e.org"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-9999")]
    assert found[2]["base"] == found[3]["base"] == []
    assert personal_data.personal_data(documents([])).collect() == []


def test_a_rare_kind_of_personal_data_has_its_threshold(spark):
    # Made-up proposals: very many of one kind, two of another, which the training leaves out.
    rare = F.col("id") < 2
    proposals = spark.range(400_000).select(
        F.col("id").alias("row"), F.when(rare, 3).otherwise(0).alias("kind"), F.lit(0).alias("start"), F.lit("").alias("before"),
        F.when(rare, "uncommon").otherwise(F.concat(F.lit("m"), F.col("id") % 1000)).alias("match"),
        F.when(rare, 1.0).otherwise((F.col("id") % 2).cast("double")).alias("label")).withColumn("form", F.col("label"))
    limits = personal_data._train(proposals, ["form"])[1]
    assert limits[0] <= 1 and limits[3] <= 1 and limits[1] == limits[2] == 1.01


def test_long_texts_are_learned_from(spark, documents):
    plain, noisy = "A plain line of words.\n" * 1000, "XX!! 99## YY!!\n" * 2000
    rows = documents([(i, noisy if i % 2 else plain) for i in range(12)])
    labels = rows.selectExpr("doc_id", "1 - doc_id % 2 as quality")
    model = quality.learn_quality(rows, labels)
    found = {row["doc_id"]: row["score"] for row in quality.score_quality(rows, model).collect()}
    assert model.learned and all(score < 0.5 if i % 2 else score > quality.GOOD for i, score in found.items())
    in_two = rows.selectExpr("doc_id", "if(doc_id % 2 = 0, 'aa', 'bb') as lang", "text")
    assert language.learn_languages(in_two).languages == ["aa", "bb"]


def test_whole_texts_within_a_byte_limit():
    rows = [{"lang": lang, "size": size} for lang, size in [("a", 5), ("a", 9), ("a", 4), ("b", 30), ("b", 20), ("b", 25)]]
    assert [(r["lang"], r["size"]) for r in affordable(rows, "lang", 10)] == [("a", 5), ("a", 4), ("b", 20)]
    assert affordable([], "lang", 10) == []
