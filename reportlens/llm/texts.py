"""Words of whole texts: the Spark expression, and 64-bit hashes of all words of an Arrow batch at once.

A word is a maximal run of characters other than the space and U+0009 to
U+000D. These separators are single bytes in UTF-8 that occur inside no other
character, so words can be found in the encoded bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = r"[\x20\x09-\x0D]+"
# White space, punctuation and symbols: ASCII, Latin-1, general and CJK.
NOT_LETTERS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\xA9\xAB-\xB4\xB6-\xB9\xBB-\xBF\xD7\xF7\u2000-\u206F\u3000-\u3020]+"
ODD = 0x9E3779B97F4A7C15
BYTES_AT_ONCE = 1 << 21


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def plain_words(text: Column) -> Column:
    """The words of ``text`` in lower case without punctuation; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_LETTERS), "")


def hashed_pairs(values: Column, apart: int) -> Column:
    """For each element of an array of hashes, the hash of it and the one ``apart`` places on."""
    size = F.greatest(F.size(values) - apart, F.lit(0))
    return F.zip_with(F.slice(values, 1, size), F.slice(values, apart + 1, size), lambda a, b: F.xxhash64(a, b))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` refers to it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count``."""
    out = np.full(count, base & 0xFFFFFFFFFFFFFFFF, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes every word of many texts with array operations only.

    A word's hash is a polynomial of its bytes taken as a difference of running
    sums, then scrambled. Equal words hash alike in every task.
    """

    def __init__(self) -> None:
        byte = np.arange(256, dtype=np.uint64)
        self.value = mixed(byte + np.uint64(ODD))
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32
        self.blank = np.zeros(256, bool)
        self.blank[[9, 10, 11, 12, 13, 32]] = True
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, bounds: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words in ``data`` and, per text (``bounds`` of n + 1 byte offsets), the first word's index.

        ``self.spans`` then has the words' byte offsets.
        """
        n = len(data)
        if len(self.up) < n + 1:
            self.up, self.down = powers(ODD, n + 1), powers(pow(ODD, -1, 1 << 64), n + 1)
        gap = np.ones(n + 1, bool)
        gap[:n] = self.blank[data]
        first = np.empty(n + 1, bool)  # a word starts here
        first[0], first[1:] = True, gap[:-1]
        inner = bounds[(bounds > 0) & (bounds < n)]
        first[inner] = True
        first &= ~gap
        starts = np.flatnonzero(first)
        stops = gap.copy()
        stops[inner] = True
        stops[0] = False
        stops[1:] &= ~gap[:-1]
        ends = np.flatnonzero(stops)
        self.spans = starts, ends
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.value[self.lower[data] if fold_case else data] * self.up[:n], out=total[1:])
        hashes = mixed((total[ends] - total[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
        return hashes, np.searchsorted(starts, bounds)


def text_slices(texts: pa.Array, most: int = BYTES_AT_ONCE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a string array with at most ``most`` bytes of text, or one row that is longer.

    Yields the first row, the row after the last, their UTF-8 bytes and each
    text's byte offsets in them. A null is an empty text.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        yield row, stop, raw[at[row] : at[stop]], at[row : stop + 1] - at[row]
        row = stop
