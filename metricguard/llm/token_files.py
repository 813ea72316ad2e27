"""Token ids of a corpus in compact binary files.

Ids are replaced by their frequency rank, so that the commonest take one byte,
and stored in blocks of many texts.  A block's control bytes hold the byte
length of four ranks each, two bits a rank, apart from the bytes of the ranks;
a table from control byte to lengths then decodes a whole block at once.

A folder of token files has ``ranks`` (``rank``, ``id``) and ``blocks``, in
ascending order of document number: a folder ``part=N`` for each range of
documents, and in it blocks of ``part_start`` (the ids before the block in that
range), ``doc_ids``, ``lengths`` (ids of each document), ``control`` and ``data``.
"""

from __future__ import annotations

import os
import string
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricguard.llm.common import prepare, read, slices, stored
from metricguard.session import work_folder

END_ID = 1
_CACHED_WORDS = 1 << 19
_TEXT_AT_ONCE = 4 << 20  # bytes of text whose words are looked up together
_PUNCTUATION = string.punctuation.encode()
_LATIN_END = "\u0180"
_BYTE_COUNTS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1

_PLACE = "part int, part_start long, doc_ids array<long>, lengths array<long>"
BLOCK = f"{_PLACE}, control binary, data binary"


class WordIds(dict):
    """Token ids, as bytes, of pieces of text without white space.

    Most words of a corpus are repetitions, and most others are plain letters,
    which only the tokenizer's merges concern."""

    _loaded: dict[str, WordIds] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes_of = {code: as_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(128, ord(_LATIN_END))}
        probe = "Some  words\té,\nöd."
        whole = np.array(self.tokenizer.encode(probe, add_special_tokens=False).ids, "<u4").tobytes()
        if b"".join(self[piece] for piece in probe.encode().split()) != whole:
            raise ValueError(f"{path} is not a tokenizer that encodes words independently of white space")

    @classmethod
    def of(cls, path: str) -> WordIds:
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def __missing__(self, piece: bytes) -> bytes:
        stem = piece.rstrip(_PUNCTUATION)
        if piece.isalpha():
            ids = self._letters(piece.lower().decode())
        elif stem != piece and stem.isalpha():
            found = self[piece] = self[stem] + self[piece[len(stem):]]
            return found
        else:
            text = piece.decode()
            lower = text.lower()
            if text.isalpha() and lower.isalpha() and max(text) < _LATIN_END:
                ids = self._letters(lower.translate(self.bytes_of))
            elif stem != piece and (word := stem.decode()).isalpha() and word.lower().isalpha():
                # Capital I with a dot becomes a letter and a mark, which the tokenizer joins to punctuation.
                found = self[piece] = self[stem] + self[piece[len(stem):]]
                return found
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        found = self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def _letters(self, word: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(word)]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, each with END_ID at its end, and their lengths."""
        return next(self.encode_parts([pa.array(texts, pa.large_string())]))

    def encode_parts(self, parts: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``encode`` for each array of texts; a word is looked up once, however often it stands in any of them."""
        counts, places = [], []
        for part in parts:
            words = pc.ascii_split_whitespace(part.cast(pa.large_string()).fill_null(""))
            counts.append(pc.list_value_length(words).to_numpy())
            places.append(words.flatten().dictionary_encode())
        places = pa.chunked_array(places).unify_dictionaries().chunks
        different = places[0].dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        if len(self) + len(different) > _CACHED_WORDS:
            self.clear()
        ids_of = pa.array(list(map(self.__getitem__, different)), pa.large_binary())
        for count, place in zip(counts, places):
            found = ids_of.take(place.indices)
            _, offsets, ids = found.buffers()
            offsets = np.frombuffer(offsets, np.int64, len(found) + 1) // 4
            ends = offsets[np.cumsum(count)]
            ids = np.frombuffer(ids, "<u4", offsets[-1]) if offsets[-1] else np.zeros(0, "<u4")
            yield np.insert(ids, ends, END_ID), np.diff(ends, prepend=0) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    four = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    four[:len(values)] = extra
    four = four.reshape(-1, 4)
    control = four[:, 0] | four[:, 1] << 2 | four[:, 2] << 4 | four[:, 3] << 6
    width = 2 if extra.max(initial=0) < 2 else 4
    used = np.arange(width, dtype=np.uint8) <= extra[:, None]
    return control.tobytes(), values.astype(f"<u{width}").view(np.uint8).reshape(-1, width)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    lengths = _BYTE_COUNTS[np.frombuffer(control, np.uint8)].ravel()[:count]
    data = np.frombuffer(data + bytes(3), np.uint8)
    start = np.cumsum(lengths) - lengths
    values = data[start].astype(np.uint32)
    for byte in (1, 2, 3):
        more = np.flatnonzero(lengths > byte)
        if not len(more):
            break
        values[more] |= data[start[more] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return values


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Batches whose texts hold _TEXT_AT_ONCE bytes together."""
    group, size = [], 0
    for batch in batches:
        group.append(batch)
        size += batch.column("text").nbytes
        if size >= _TEXT_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def _encode(tokenizer: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for group in _groups(slices(batches)):
            encoded = WordIds.of(tokenizer).encode_parts([batch.column("text") for batch in group])
            for batch, (ids, lengths) in zip(group, encoded):
                narrow = ids.astype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4")
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "part_start": start, "doc_ids": batch.column("doc_id").to_pylist(),
                    "lengths": lengths.tolist(), "ids": narrow.tobytes()}], schema=pa.schema([
                        ("part", pa.int32()), ("part_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())]))
                start += len(ids)
            # Several workers share a machine; Arrow would keep what it freed.
            pa.default_memory_pool().release_unused()
    return encode


def _ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The ids of each block, in as many bytes as its largest one needs."""
    for ids, lengths in zip(batch.column("ids"), batch.column("lengths")):
        ids = ids.as_py()
        yield np.frombuffer(ids, f"<u{len(ids) // pc.sum(lengths.values).as_py()}")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids in _ids(batch):
            new = np.bincount(ids)
            if len(new) > len(counts):
                counts, new = new, counts
            counts[:len(new)] += new
    ids = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], ["id", "n"])


def _rank(rank_of: np.ndarray):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            control, data = zip(*[pack(rank_of[ids]) for ids in _ids(batch)]) if len(batch) else ((), ())
            kept = ["part", "part_start", "doc_ids", "lengths"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(control, pa.binary()), pa.array(data, pa.binary())],
                [*kept, "control", "data"])
    return rank


def write_token_files(documents: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every whole text and write a folder of token files.

    ``tokenizer`` is the file of a tokenizer that encodes words independently
    of the white space between them; END_ID follows each text.  Null and blank
    texts have that id only.  Documents of one number follow each other in the
    order of their texts, those without a number come first."""
    spark = prepare(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Texts are encoded once; ranks are known when all are.
    blocks = stored(texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                    .mapInArrow(_encode(tokenizer), f"{_PLACE}, ids binary"), "ids")
    counts = (blocks.select("ids", "lengths").mapInArrow(_count, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")))
    # As many rows as the tokenizer has ids.
    ids = [row["id"] for row in counts.orderBy(F.desc("n"), "id").collect()]
    spark.createDataFrame(list(enumerate(ids)), "rank long, id long").write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max(ids, default=0) + 1, np.uint32)
    rank_of[ids] = np.arange(len(ids))
    (blocks.mapInArrow(_rank(rank_of), BLOCK).sortWithinPartitions("part", "part_start")
     .write.partitionBy("part").parquet(f"{path}/blocks"))


def _decode(id_of: np.ndarray):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(len(batch)):
                row = {name: batch.column(name)[block].as_py() for name in batch.schema.names}
                lengths = np.array(row["lengths"], np.int64)
                ids = id_of[unpack(row["control"], row["data"], int(lengths.sum()))].tobytes()
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(ends - lengths + row["start"]), pa.array(lengths),
                    pa.array([ids[4 * (end - n):4 * end] for end, n in zip(ends.tolist(), lengths.tolist())], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])
    return decode


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers) of every document in a folder."""
    ranks = {row["rank"]: row["id"] for row in spark.read.parquet(f"{path}/ranks").collect()}
    id_of = np.array([ranks[rank] for rank in range(len(ranks))], "<u4")
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    # One row for each range of documents.
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(starts), "part").select(
        (F.col("before") + F.col("part_start")).alias("start"), "doc_ids", "lengths", "control", "data")
    return placed.mapInArrow(_decode(id_of), "doc_id long, start long, n_tokens long, ids binary")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents as token files, described from what the files hold."""
    documents = read(spark, tables_dir, "documents")
    return encode_and_describe(documents, tokenizer_dir)


def encode_and_describe(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``documents`` to a new folder of token files and return each one's
    place, number of ids and their checksum as read back."""
    spark = prepare(documents.sparkSession)
    path = work_folder(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(documents, path, tokenizer)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
