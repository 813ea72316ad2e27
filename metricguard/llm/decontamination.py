"""Finding benchmark passages in training texts.

Each task indexes its share of the training words and looks up every test
phrase in that index, so one pass over the texts answers any number of phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricguard.llm.common import prepare, read, slices, stored
from metricguard.llm.fm_index import FIRST, OTHER, FmIndex
from metricguard.llm.words import LETTERS_AND_DIGITS, hash_words, split_words, utf8

#: Words in one index, and bytes of test texts that are searched for in one pass.
SHARD_WORDS = 1 << 19
PASS_BYTES = 8_000_000
_AT_ONCE = 1 << 20

#: Column with what earlier passes have found.
EARLIER = "_earlier"
FOUND = ("n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>")


class Phrases:
    """The distinct windows of test texts, and the items each belongs to."""

    def __init__(self, items: list[tuple[str | None, str]], width: int):
        data, starts, ends, first = split_words(pa.array([text for _, text in items], pa.string()),
                                                LETTERS_AND_DIGITS)
        self.words, symbols = np.unique(hash_words(data, starts, ends), return_inverse=True)
        symbols = symbols.astype(np.int32) + FIRST
        owners: dict[tuple[int, ...], set[str]] = {}
        for (name, _), begin, end in zip(items, first[:-1], first[1:]):
            for at in range(begin, max(end - width, begin) + 1 if end > begin else begin):
                owners.setdefault(tuple(symbols[at:min(at + width, end)].tolist()), set()).update([name] if name is not None else [])
        self.lengths = np.array([len(phrase) for phrase in owners], np.int64)
        self.symbols = np.zeros((len(owners), width), np.int32)
        for i, phrase in enumerate(owners):
            self.symbols[i, width - len(phrase):] = phrase
        self.owners = list(owners.values())
        self.width = width

    def occurrences(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in a sequence of word hashes (0: between texts) where a phrase
        begins, and the phrases' numbers; a bounded number at a time."""
        at = np.searchsorted(self.words, words)
        known = (self.words[np.minimum(at, len(self.words) - 1)] == words) & (words != 0)
        keep = np.flatnonzero(known | np.concatenate([[True], known[:-1]]))  # one OTHER for a run of them
        index = FmIndex(np.where(known[keep], at[keep] + FIRST, OTHER))
        low, high = index.search(self.symbols, self.lengths)
        found = np.flatnonzero(high > low)
        counts = (high - low)[found]
        ends = np.cumsum(counts)
        for begin in range(0, int(ends[-1]) if len(ends) else 0, _AT_ONCE):
            number = np.arange(begin, min(begin + _AT_ONCE, int(ends[-1])))
            which = np.searchsorted(ends, number, "right")
            rows = low[found[which]] + number - (ends - counts)[which]
            yield keep[index.locate(rows)], found[which]


def _characters(text: np.ndarray, bytes_at: np.ndarray) -> list[int]:
    """Code points before each byte position of a UTF-8 text."""
    return np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])[bytes_at].tolist()


def _search(phrases: Phrases, carried: Sequence[str]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield find(batch)

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, starts, ends, first = split_words(batch.column("text"), LETTERS_AND_DIGITS)
        rows = np.repeat(np.arange(len(batch)), np.diff(first))
        # A gap after each text keeps phrases from reaching into the next one.
        words = np.zeros(len(starts) + len(batch), np.uint64)
        place = np.arange(len(starts)) + rows
        words[place] = np.maximum(hash_words(data, starts, ends), 1)
        row_of = np.zeros(len(words), np.int64)
        row_of[place] = rows
        covered = np.zeros(len(words) + 1, np.int32)
        pairs = [np.zeros(0, np.int64)]
        for begin in range(0, len(words) if len(phrases.lengths) else 0, SHARD_WORDS):
            shard = words[begin:begin + SHARD_WORDS + phrases.width - 1]
            for at, phrase in phrases.occurrences(shard):
                np.add.at(covered, at + begin, 1)
                np.add.at(covered, at + begin + phrases.lengths[phrase], -1)
                pairs.append(np.unique(row_of[at + begin] * len(phrases.lengths) + phrase))
        hit = (np.cumsum(covered)[:-1] > 0)[place]
        names: list[set[str]] = [set() for _ in range(len(batch))]
        for pair in np.unique(np.concatenate(pairs)).tolist():
            names[pair // len(phrases.lengths)].update(phrases.owners[pair % len(phrases.lengths)])
        offsets = utf8(batch.column("text"))[1]
        earlier = batch.column(EARLIER).to_pylist() if EARLIER in batch.schema.names else []
        for row, found in enumerate(earlier):
            names[row].update(found["items"])
            if found["spans"]:
                begins = _characters(data[offsets[row]:offsets[row + 1]], starts[first[row]:first[row + 1]] - offsets[row])
                for span in found["spans"]:
                    low, high = np.searchsorted(begins, [span["start"], span["end"]]) + first[row]
                    hit[low:high] = True
        n_hit = np.bincount(rows[hit], minlength=len(batch))
        spans: list[list[dict]] = [[] for _ in range(len(batch))]
        for row in np.flatnonzero(n_hit):
            own = hit[first[row]:first[row + 1]].astype(np.int8)
            edge = np.diff(np.concatenate([[0], own, [0]]))
            text = data[offsets[row]:offsets[row + 1]]
            begins = _characters(text, starts[first[row] + np.flatnonzero(edge > 0)] - offsets[row])
            stops = _characters(text, ends[first[row] + np.flatnonzero(edge < 0) - 1] - offsets[row])
            spans[row] = [{"start": a, "end": b} for a, b in zip(begins, stops)]
        columns = [batch.column(name) for name in carried] + [
            pa.array(np.diff(first), pa.int64()), pa.array(n_hit, pa.int64()), pa.array(map(sorted, names), pa.list_(pa.string())),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
        return pa.RecordBatch.from_arrays(columns, [*carried, "n_words", "n_hit", "items", "spans"])
    return search


def find_leaks(documents: DataFrame, benchmark: DataFrame, keep: Sequence[str] = ("doc_id",),
               width: int = 10) -> DataFrame:
    """The columns ``keep`` of every document with ``n_words``, ``n_hit`` (words
    inside a passage shared with the benchmark), ``items`` (sorted names of the
    items that share one) and ``spans`` (the passages, overlapping ones merged,
    as code points from start to before end).

    A passage is ``width`` consecutive words of an item, or the whole item if it
    has fewer.  Words are runs of letters and digits, A-Z lower-cased.  Null and
    blank texts have no words and no hits, and such items are never found.  Items
    without an ``item_id`` count as hits, but have no name to list.  Equal rows give equal results.

    Test texts are held in memory ``PASS_BYTES`` at a time; more of them take more
    passes over the documents.
    """
    prepare(documents.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), "text").where(
        "text is not null").distinct()
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES) or 1
    found = documents.select(*dict.fromkeys([*keep, "text"]))
    for number in range(passes):
        if number:
            found = stored(found, "leaks").select(
                *dict.fromkeys([*keep, "text"]), F.struct("items", "spans").alias(EARLIER))
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == number)
        phrases = Phrases([(row["name"], row["text"]) for row in part.collect()], width)
        carried = list(dict.fromkeys([*keep, "text"])) if number < passes - 1 else list(keep)
        kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in found.select(*carried).schema.fields)
        found = found.mapInArrow(_search(phrases, carried), kept + FOUND)
    return found


def without_passages(found: DataFrame) -> DataFrame:
    """``found``, which has ``text`` and ``spans``, with the spans cut out of the texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                if spans:
                    begins, ends = [0, *[s["end"] for s in spans]], [*[s["start"] for s in spans], len(text)]
                    text = "".join(text[a:b] for a, b in zip(begins, ends))
                texts.append(text)
            columns = [pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return found.mapInArrow(cut, found.schema)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark passages of ten words that it holds."""
    found = find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans")
