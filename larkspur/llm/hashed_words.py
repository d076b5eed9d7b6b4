"""Words and word shingles of many texts at once, as 64-bit hashes.

The texts of an Arrow column are one run of UTF-8 bytes.  A running polynomial
hash over that run gives the hash of any word from two of its values, so a batch
is split and hashed with a few numpy passes and no Python object per word.
Upper-case A-Z hash as a-z unless asked otherwise; all other characters hash as
they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time: the working arrays then stay in the CPU cache.
CHUNK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _LETTERS.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]
_STEPS = np.random.default_rng(20_021).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table over byte values: True inside any of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: ASCII white space, and everything in ASCII that is neither letter nor digit.
WHITE_SPACE = byte_class((0x09, 0x0D), (0x20, 0x20))
NOT_ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

#: Ways to cut a text: a word is a longest run of bytes of one class that is not 0.
BETWEEN_SPACES = (~WHITE_SPACE).astype(np.uint8)
ALPHANUMERIC = (~NOT_ALPHANUMERIC).astype(np.uint8)
WORDS_AND_MARKS = BETWEEN_SPACES + ALPHANUMERIC


class Words(NamedTuple):
    """Words of some texts; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (null: empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of about ``max_bytes``; no text is ever cut."""
    _, offsets = utf8(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, texts.slice(start, end - start)
        start = end


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values in which every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        if size > 8 * CHUNK_BYTES:  # one very long text: do not keep its tables
            return tables[0], tables[1]
        _powers = (tables[0], tables[1])
    return _powers


def hash_words(texts: pa.Array, classes: np.ndarray = BETWEEN_SPACES, fold_case: bool = True) -> Words:
    """Hash the words of each text, cut by the byte ``classes``."""
    data, offsets = utf8(texts)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    kind = classes[data]
    edges = offsets[:-1][(offsets[:-1] > 0) & (offsets[:-1] < len(data))]
    changes = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=changes[1:-1])
    changes[edges] = True
    starts = np.flatnonzero(changes[:-1] & (kind > 0))
    ends = np.flatnonzero(changes[1:] & (kind > 0))
    powers, inverses = _power_tables(len(data))
    running = (_FOLDED if fold_case else _LETTERS)[data]
    running *= powers[:len(data)]
    letters = running[starts]
    np.cumsum(running, out=running)
    hashes = mixed((running[ends] - running[starts] + letters) * inverses[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def shingles(words: Words, width: int) -> Words:
    """Every run of ``width`` words; a shorter text is one run of all its words."""
    counts = np.diff(words.first)
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(per_text)))
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], per_text)
    padded = np.concatenate((words.hashes, np.zeros(width, np.uint64)))
    total = padded[at] * _STEPS[0]
    for j in range(1, width):
        total += padded[at + j] * _STEPS[j]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        total[first[short]] = sum(
            np.where(j < counts[short], padded[words.first[short] + j], 0).astype(np.uint64) * _STEPS[j]
            for j in range(width))
    return Words(mixed(total), first)
