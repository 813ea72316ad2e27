"""Scoring text quality with a linear-chain conditional random field over lines.

Each line of a text is good or bad.  What speaks for bad is the form of the
line and of its neighbours; lines next to each other tend to be alike.  The
chance of each line to be good, weighted by its length, gives the text's score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricguard.llm.common import affordable, prepare, read, slices
from metricguard.llm.words import NOT_SPACE, hash_words, mix, split_words, utf8

#: The model learns from at most so many labelled texts, and from so many bytes of good and of bad ones.
TRAINING_TEXTS = 6_000
TRAINING_BYTES = 1 << 24
GOOD = 0.7

_UPPER, _LETTER, _DIGIT, _SPACE, _POINT, _SYMBOL = range(6)
_CLASS = np.full(256, _SYMBOL, np.int64)
_CLASS[65:91], _CLASS[97:123], _CLASS[128:], _CLASS[48:58] = _UPPER, _LETTER, _LETTER, _DIGIT
_CLASS[[32, *range(9, 14)]] = _SPACE
_CLASS[[ord(c) for c in ".,;:'\"()-?"]] = _POINT


class Model(NamedTuple):
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray  # for the log odds that a line is bad: own, previous, next line, constant
    alike: float  # how much adjacent lines tend to be of one sort
    slope: float
    middle: float
    learned: bool  # whether there were both good and bad texts to learn from


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Form of every line that isn't empty, its length, and where each text's lines begin."""
    data, offsets = utf8(texts)
    breaks = data == 10
    begins = np.zeros(len(data), bool)
    begins[1:] = breaks[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins & ~breaks)
    if not len(starts):
        return np.zeros((0, 11)), np.zeros(0), np.zeros(len(offsets), np.int64)
    line_of = np.cumsum(begins & ~breaks) - 1
    counts = np.bincount(line_of * 6 + _CLASS[data], minlength=len(starts) * 6)[:len(starts) * 6].reshape(-1, 6)
    lengths = counts.sum(1).astype(float)
    _, word_starts, word_ends, _ = split_words(texts, NOT_SPACE)
    words = hash_words(data, word_starts, word_ends)
    at = line_of[word_starts]
    n_words = np.maximum(np.bincount(at, minlength=len(starts)), 1)
    again = np.concatenate([[False], (words[1:] == words[:-1]) & (at[1:] == at[:-1])]) if len(words) else words > 0
    symbols_end = _CLASS[data[word_ends - 1]] == _SYMBOL
    first = np.searchsorted(starts, offsets)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    # Lines with the same words in one text.
    sums = np.zeros(len(starts), np.uint64)
    if len(words):
        full = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        sums[at[full]] = np.add.reduceat(mix(words), full)
    _, which, copies = np.unique(mix(sums + text_of.astype(np.uint64)), return_inverse=True, return_counts=True)
    share = counts / lengths[:, None]
    features = np.column_stack([
        share, np.log1p(lengths), np.log1p(lengths / n_words), np.bincount(at, again, len(starts)) / n_words,
        np.bincount(at, symbols_end, len(starts)) / n_words, copies[which] > 1])
    return features, lengths, first


def _with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it in its text."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    full = first[:-1] < first[1:]
    before[first[:-1][full]] = 0
    after[first[1:][full] - 1] = 0
    return np.hstack([features, before, after, np.ones((len(features), 1))])


def _messages(odds: np.ndarray, first: np.ndarray, alike: float) -> tuple[np.ndarray, np.ndarray]:
    """For each line, the log odds of bad from the lines up to it and from those after it."""
    forward, backward = odds.copy(), np.zeros_like(odds)
    lengths = np.diff(first)
    order = np.argsort(-lengths)
    lengths, begin, end = lengths[order], first[:-1][order], first[1:][order]

    def passed(value: np.ndarray) -> np.ndarray:
        return np.logaddexp(value, -alike) - np.logaddexp(value - alike, 0)

    for step in range(1, int(lengths[0]) if len(lengths) else 0):
        longer = np.searchsorted(-lengths, -step)  # texts of more than ``step`` lines
        at = begin[:longer] + step
        forward[at] += passed(forward[at - 1])
        at = end[:longer] - 1 - step
        backward[at] = passed(odds[at + 1] + backward[at + 1])
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def _good_share(bad: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Share of each text's length in good lines; 0 for texts without lines."""
    def total(x: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(x)])[first])
    return total(lengths * (1 - bad)) / np.maximum(total(lengths), 1)


class _Adam:
    def __init__(self, size: int, rate: float):
        self.rate, self.mean, self.square, self.steps = rate, np.zeros(size), np.zeros(size), 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.99 * self.square + 0.01 * gradient**2
        mean, square = self.mean / (1 - 0.9**self.steps), self.square / (1 - 0.99**self.steps)
        return self.rate * mean / (np.sqrt(square) + 1e-8)


def fit(texts: pa.Array, good: np.ndarray) -> Model:
    """Learn from texts marked good (1) or bad (0).

    A bad text may hold good lines.  Its lines start out as bad; those that the
    model then finds to be good count as good in the next round."""
    found = [line_features(part.column("text")) for part in slices([pa.record_batch([texts], ["text"])])] or [line_features(texts)]
    features, lengths = np.concatenate([part[0] for part in found]), np.concatenate([part[1] for part in found])
    first = np.cumsum(np.concatenate([[0], *[np.diff(part[2]) for part in found]])).astype(np.int64)
    mean, spread = (features.mean(0), features.std(0) + 1e-3) if len(features) else (np.zeros(11), np.ones(11))
    inputs = _with_neighbours((features - mean) / spread, first)
    bad_text = np.repeat(good == 0, np.diff(first))
    labels = bad_text.astype(float)
    parameters = np.zeros(inputs.shape[1] + 1)
    inner = np.ones(max(len(inputs) - 1, 0), bool)
    inner[first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(inputs))] - 1] = False
    bad = labels
    for _ in range(3):
        adam = _Adam(len(parameters), 0.1)
        for _ in range(60 if len(inputs) else 0):
            odds = inputs @ parameters[:-1]
            forward, backward = _messages(odds, first, parameters[-1])
            bad = _sigmoid(forward + backward)
            one, two = forward[:-1][inner], (odds + backward)[1:][inner]
            same = np.logaddexp(0, one + two)
            differ = np.logaddexp(one, two) - parameters[-1]
            gradient = np.append((labels - bad) @ inputs, np.sum(
                (labels[1:] == labels[:-1])[inner] - _sigmoid(same - differ))) / len(inputs) - 1e-3 * parameters
            parameters += adam.step(gradient)
        labels = (bad_text & (bad > 0.5)).astype(float)
    # The share of good lines at which texts are as often good as bad.
    share = _good_share(bad, lengths, first)
    line, adam = np.array([5.0, -2.5]), _Adam(2, 0.2)
    for _ in range(300):
        off = good - _sigmoid(line[0] * share + line[1])
        line += adam.step(np.array([off @ share, off.sum()]) / max(len(good), 1) - 1e-4 * line)
    return Model(mean, spread, parameters[:-1], float(parameters[-1]), float(line[0]), float(line[1]),
                 len(np.unique(good[np.diff(first) > 0])) == 2)


def scores(texts: pa.Array, model: Model) -> np.ndarray:
    features, lengths, first = line_features(texts)
    odds = _with_neighbours((features - model.mean) / model.spread, first) @ model.weights
    forward, backward = _messages(odds, first, model.alike)
    share = _good_share(_sigmoid(forward + backward), lengths, first)
    return np.where(np.diff(first) > 0, _sigmoid(model.slope * share + model.middle), 0.0)


def learn_quality(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit the model to ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``documents``.

    It learns from TRAINING_TEXTS whole texts at most, chosen by the hash of their
    number among those that aren't empty.  Null labels, and labels without a text,
    are passed over."""
    spark = prepare(documents.sparkSession)
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    texts = documents.where("text <> ''").select("doc_id", "text")
    by_hash = (texts.select("doc_id", F.octet_length("text").alias("size")).join(known, "doc_id")
               .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("size").alias("size"))
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS))
    chosen = affordable(by_hash.collect(), "quality", TRAINING_BYTES)
    # No more rows than the limit, with one text for each number.
    rows = (texts.join(F.broadcast(spark.createDataFrame(chosen, by_hash.schema)), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.min("quality").alias("quality")).toArrow())
    return fit(rows.column("text").combine_chunks(), rows.column("quality").to_numpy().astype(float))


def score_quality(documents: DataFrame, model: Model, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document with its ``score`` from 0 (bad) to 1.

    Null and empty texts, and texts of line breaks only, score 0."""
    keep = list(keep)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1 << 21):  # features take many times the size of the texts
            columns = [batch.column(name) for name in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores(batch.column("text"), model))], [*keep, "score"])

    prepare(documents.sparkSession)
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in documents.select(*keep).schema.fields)
    return documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(score, kept + "score double")


def held_out() -> Column:
    """The quarter of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def documents_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels of three quarters of them."""
    documents = read(spark, tables_dir, "documents")
    model = learn_quality(documents, read(spark, tables_dir, "labels").where(~held_out()))
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
