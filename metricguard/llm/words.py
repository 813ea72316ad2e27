"""Splitting UTF-8 texts into words and hashing the words, for whole batches at once."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

U64 = np.uint64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=U64)
_LONG_WORD = 256

#: Bytes that belong to words, after A-Z became a-z.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, *range(9, 14)]] = False
LETTERS_AND_DIGITS = np.zeros(256, dtype=bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return h ^ (h >> U64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column (null: empty) and the offsets of its rows."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, word_bytes: np.ndarray):
    """Lower-cased bytes, starts and ends of all words, and where each row's words begin.

    Rows ``i`` has words ``first[i]:first[i + 1]``."""
    data, offsets = utf8(column)
    data = _LOWER[data]
    inside = word_bytes[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return data, none, none, np.zeros(len(offsets), np.int64)
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return data, starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, eight bytes of every word at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    out = mix(lengths.astype(U64) + U64(1))
    rows = np.flatnonzero(lengths <= _LONG_WORD)
    done = 0
    while len(rows):
        chunk = eight[starts[rows] + done] & _KEEP_BYTES[np.minimum(lengths[rows] - done, 8)]
        out[rows] = mix(out[rows] * U64(31) + chunk)
        done += 8
        rows = rows[lengths[rows] > done]
    for i in np.flatnonzero(lengths > _LONG_WORD):
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Each row's sorted distinct hashes of ``width`` consecutive words.

    A row of fewer words has one shingle, its whole sequence; a row of none
    has an empty set.  Words are runs of anything but ASCII white space."""
    data, starts, ends, first = split_words(column, NOT_SPACE)
    words = hash_words(data, starts, ends)
    if len(words) >= width:
        count = len(words) - width + 1
        grams = np.full(count, width, dtype=U64)
        for i in range(width):
            grams = mix(grams * U64(0x9E3779B97F4A7C15) + words[i:i + count])
    sets = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= width:
            found = np.sort(grams[begin:end - width + 1])
            keep = np.empty(len(found), bool)
            keep[0], keep[1:] = True, found[1:] != found[:-1]
            sets.append(found[keep])
        elif end > begin:
            whole = hashlib.blake2b(words[begin:end].tobytes(), digest_size=8).digest()
            sets.append(np.frombuffer(whole, U64))
        else:
            sets.append(np.zeros(0, U64))
    return sets
