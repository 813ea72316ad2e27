"""Language identification with error-correcting output codes.

Every language has a codeword of bits, far from all others.  For each bit a
linear classifier over letter n-grams says which half of the languages a text
belongs to; the nearest codeword wins even where a few bits are wrong.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricguard.llm.common import affordable, prepare, read, slices
from metricguard.llm.quality import held_out
from metricguard.llm.words import LETTERS_AND_DIGITS, utf8

#: The classifiers learn from at most so many texts and bytes of each language.
TEXTS_PER_LANGUAGE = 900
BYTES_PER_LANGUAGE = 1 << 23
UNKNOWN = "und"
#: Least lead of the best language over the second, as a share of probability.
CLEAR_LEAD = 0.2
_BUCKETS = 2048
_LETTERS = np.where(LETTERS_AND_DIGITS, np.arange(256), 32).astype(np.uint8)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[48:58] = 32


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # n-gram buckets and a constant x bits
    trust: np.ndarray  # of each bit's classifier


def ngram_shares(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed one- to three-byte sequences in each
    text, lower-cased, with anything but letters as blanks."""
    data, offsets = utf8(texts)
    data = _LETTERS[data]
    capital = np.flatnonzero((data[1:] < 0x9F) & (data[1:] >= 0x80) & (data[:-1] == 0xC3)) + 1
    data[capital] += 32  # accented capitals of Latin-1
    code = data.astype(np.uint32)
    two = code.copy()
    two[1:] += code[:-1] * np.uint32(257)
    three = two.copy()
    three[2:] += code[:-2] * np.uint32(66049)
    hashed = [(x * np.uint32(2654435761) >> np.uint32(21)).astype(np.int64) for x in (two, three + np.uint32(1 << 30))]
    out = np.zeros((len(texts), _BUCKETS + 1), np.float32)
    for row, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if end > begin:
            counts = np.bincount(hashed[0][begin:end], minlength=_BUCKETS) + np.bincount(
                hashed[1][begin:end], minlength=_BUCKETS)
            out[row, :_BUCKETS] = np.sqrt(counts / (2.0 * (end - begin)))
    out[:, _BUCKETS] = 1
    return out


def codewords(languages: int) -> np.ndarray:
    """Codewords of -1 and 1 whose least distance is the largest of many random codes."""
    random = np.random.default_rng(0)
    bits = 6 + 3 * max(1, (languages - 1).bit_length())
    best, distance = None, -1
    for _ in range(100):
        codes = random.choice([-1.0, 1.0], (languages, bits))
        apart = (bits - codes @ codes.T) / 2 + np.eye(languages) * bits
        if apart.min() > distance:
            best, distance = codes, apart.min()
    return best


def fit(texts: pa.Array, names: list[str]) -> Model:
    languages = sorted(set(names))
    number = np.array([languages.index(name) for name in names], np.int64)
    if not names:
        return Model([], *[np.zeros((0, 0))] * 3)
    codes = codewords(len(languages))
    shares = np.concatenate([ngram_shares(part.column("text")) for part in slices(
        [pa.record_batch([texts], ["text"])], max_bytes=1 << 21)])
    share_of = 1 / np.bincount(number)[number] / len(languages)
    targets = codes[number]
    weights = np.zeros((shares.shape[1], codes.shape[1]))
    speed = np.zeros_like(weights)
    for _ in range(150):
        off = targets / (1 + np.exp(np.clip(targets * (shares @ weights), -30, 30))) * share_of[:, None]
        speed = 0.9 * speed + shares.T @ off - 1e-5 * weights
        weights += 8 * speed
    right = (share_of[:, None] * (np.sign(shares @ weights) == targets)).sum(0)
    return Model(languages, codes, weights, np.clip(right, 0.5, 1) - 0.49)


def identify(texts: pa.Array, model: Model) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, probability and whether another language comes close, of each text."""
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
    bits = ngram_shares(texts) @ model.weights
    loss = np.stack([np.logaddexp(0, -bits * code) @ model.trust for code in model.codes], 1) / model.trust.mean()
    chance = np.exp(loss.min(1, keepdims=True) - loss)
    chance /= chance.sum(1, keepdims=True)
    best = chance.argmax(1)
    names, score = [model.languages[i] for i in best], chance.max(1)
    second = np.partition(chance, -2, 1)[:, -2] if len(model.languages) > 1 else np.zeros(len(texts))
    ambiguous = score - second < CLEAR_LEAD
    data, offsets = utf8(texts)
    plain = np.concatenate([[0], np.cumsum((data | 32) - 97 < 26)])  # a-z; other values wrap around
    for row in np.flatnonzero(plain[offsets[1:]] == plain[offsets[:-1]]):
        if not any(map(str.isalpha, texts[row].as_py() or "")):
            names[row], score[row], ambiguous[row] = UNKNOWN, 0.0, False
    return names, score, ambiguous


def learn_languages(documents: DataFrame) -> Model:
    """Fit the model to ``doc_id``, ``text`` and ``lang``; rows with a null are passed over.

    It learns from TEXTS_PER_LANGUAGE whole texts of each language at most, chosen by
    the hash of their number."""
    spark = prepare(documents.sparkSession)
    known = documents.where("doc_id is not null and lang is not null and text <> ''").select("doc_id", "lang", "text")
    sizes = known.select("doc_id", "lang", F.octet_length("text").alias("size"), F.xxhash64("doc_id").alias("hash"))
    # Of a language with many texts only those of low hashes are ordered, twice as many as needed.
    share = sizes.groupBy("lang").agg((F.lit(2.0 * TEXTS_PER_LANGUAGE) / F.count(F.lit(1))).alias("share"))
    low = sizes.join(share, "lang").where(F.pmod("hash", F.lit(1 << 40)) < F.ceil(F.col("share") * (1 << 40)))
    by_hash = low.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy(F.pmod("hash", F.lit(1 << 40)), "doc_id"))).where(
        F.col("n") <= TEXTS_PER_LANGUAGE)
    chosen = affordable(by_hash.orderBy("lang", "n").collect(), "lang", BYTES_PER_LANGUAGE)
    # As many rows as languages times the limit.
    rows = known.join(F.broadcast(spark.createDataFrame(chosen, by_hash.schema).select("doc_id", "lang").distinct()), ["doc_id", "lang"]).select("text", "lang").toArrow()
    return fit(rows.column("text").combine_chunks(), rows.column("lang").to_pylist())


def identify_languages(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` of every document.

    Null texts and texts without a letter are UNKNOWN with score 0."""
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1 << 21):
            names, score, ambiguous = identify(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(ambiguous)],
                ["doc_id", "lang_pred", "score", "ambiguous"])

    prepare(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        label, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents."""
    documents = read(spark, tables_dir, "documents")
    model = learn_languages(documents.where(~held_out()))
    return identify_languages(documents, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
