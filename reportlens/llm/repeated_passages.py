"""Removal of long passages that repeat across documents, found by recompression of the word sequences.

Recompression shortens a text in rounds: a run of equal symbols becomes one
symbol, then neighbouring symbols of two random classes are joined in pairs.
A new symbol's name is a hash of what it replaces, so all tasks name equal
parts alike without exchanging a table of names. Each symbol also carries the
stretch of words that decided its making. Two documents that share such a
stretch share the symbol, whatever stands around it.

Every window of ``WINDOW`` words is represented by the smallest symbol whose
stretch lies inside the window (by the window itself if there is none, as in
periodic text), so equal windows have equal representatives. Only windows
whose representative occurs in two documents are compared word by word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlens.llm.storage import saved
from reportlens.llm.texts import ODD, WordHasher, mixed, powers, text_slices

WINDOW = 50
ROUNDS = 5
# A symbol is told apart by so many words on either side, too: short symbols of frequent words repeat by chance.
FLANK = 8
SECOND = 0xC2B2AE3D27D4EB4F
ONE = np.uint64(1)


class Symbols:
    """The word sequences of several texts, with a wall (name 0) before, between and after them, in one array."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray) -> None:
        self.walls = first + np.arange(len(first))
        self.words = np.zeros(len(hashes) + len(first), np.uint64)
        inside = np.ones(len(self.words), bool)
        inside[self.walls] = False
        self.words[inside] = hashes
        self.name = self.words
        self.start = np.arange(len(self.words))
        self.end = self.start + 1
        self.low, self.high = self.start, self.end  # the words that decided the symbol's making

    def join_runs(self) -> None:
        """Each maximal run of equal symbols becomes one symbol."""
        new = np.ones(len(self.name), bool)
        new[1:] = (self.name[1:] != self.name[:-1]) | (self.name[1:] == 0)
        at = np.flatnonzero(new)
        last = np.append(at[1:], len(new)) - 1
        count = (last - at + 1).astype(np.uint64)
        # That the run ends here shows in the next word, or else in the whole neighbour.
        before, after = np.maximum(at - 1, 0), np.minimum(last + 1, len(new) - 1)
        told = self.words[self.start[before + (at > 0)] - (at > 0)] != self.words[self.end[at] - 1]
        low = np.where(told, np.minimum(self.low[at], self.start[at] - 1), self.low[before])
        told = self.words[self.start[after]] != self.words[self.start[last]]
        high = np.where(told, np.maximum(self.high[last], self.end[last] + 1), self.high[after])
        self.name = np.where(count > 1, mixed(self.name[at] * np.uint64(ODD) + count), self.name[at])
        self.start, self.end, self.low, self.high = self.start[at], self.end[last], low, high

    def join_pairs(self, salt: int) -> None:
        """Each symbol of the left class joins a following one of the right class."""
        real = self.name != 0
        left = (mixed(self.name + np.uint64(salt)) & ONE).astype(bool)
        joins = np.zeros(len(self.name), bool)
        joins[:-1] = left[:-1] & ~left[1:] & real[:-1] & real[1:]
        at = np.flatnonzero(~np.append(False, joins[:-1]))
        both = joins[at]
        after, before = np.minimum(at + 1, len(real) - 1), np.maximum(at - 1, 0)
        name = np.where(both, mixed(self.name[at] * np.uint64(ODD) + self.name[after]), self.name[at])
        low = np.where(both | left[at], self.low[at], self.low[before])
        high = np.where(both | left[at], self.high[after], self.high[at])
        self.start, self.end, self.name = self.start[at], np.where(both, self.end[after], self.end[at]), name
        self.low, self.high = low, high


def rolling(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and factors with which ``(sums[e] - sums[s]) * factors[s]`` is a hash of the words from s to e."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(base, n), out=sums[1:])
    return sums, powers(pow(base, -1, 1 << 64), n + 1)


def representatives(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each window within one text: its text, the index of its first word there, and its representative."""
    texts = np.repeat(np.arange(len(first) - 1), np.maximum(np.diff(first) - window + 1, 0))
    if not len(texts):
        return texts, texts, np.zeros(0, np.uint64)
    symbols = Symbols(hashes, first)
    for salt in range(1, ROUNDS + 1):
        symbols.join_runs()
        symbols.join_pairs(salt)
    n = len(symbols.words)
    sums, factors = rolling(symbols.words, ODD)
    real = symbols.name != 0
    start, stop = symbols.start[real] - FLANK, symbols.end[real] + FLANK
    low, high = np.minimum(symbols.low[real], start), np.maximum(symbols.high[real], stop)
    start, stop = np.clip(start, 0, n), np.clip(stop, 0, n)
    least = [mixed((sums[stop] - sums[start]) * factors[start] + symbols.name[real])]

    position = np.arange(len(texts)) - np.searchsorted(texts, np.arange(len(first) - 1))[texts]
    begin = first[texts] + texts + 1 + position
    a, b = np.searchsorted(low, begin, "left"), np.searchsorted(high, begin + window, "right")
    wide = np.maximum(b - a, 0)
    while 2 ** len(least) <= wide.max(initial=0):  # minima of 2, 4, 8... symbols in a row
        half, known = 2 ** (len(least) - 1), least[-1]
        least.append(np.minimum(known, np.append(known[half:], known[-half:])[: len(known)]))
    out = mixed((sums[begin + window] - sums[begin]) * factors[begin] + ONE)
    some = np.flatnonzero(wide)
    level = np.frexp(wide[some].astype(float))[1] - 1
    table = np.stack(least)
    out[some] = np.minimum(table[level, a[some]], table[level, b[some] - (1 << level)])
    return texts, position, out


def _lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values, kind))


def _profiles(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for lo, hi, data, bounds in text_slices(batch.column(2)):
                hashes, first = hasher(data, bounds, False)
                texts, _, marks = representatives(hashes, first, window)
                order = np.lexsort((marks, texts))
                texts, marks = texts[order], marks[order]
                new = np.ones(len(marks), bool)
                new[1:] = (marks[1:] != marks[:-1]) | (texts[1:] != texts[:-1])
                raw = data.tobytes()
                whole = [hashlib.sha256(b" ".join(raw[a:b].split())).hexdigest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), batch.column(1).slice(lo, hi - lo), pa.array(np.diff(first), pa.int64()), pa.array(whole),
                     _lists(marks[new].view(np.int64), np.bincount(texts[new], minlength=hi - lo), pa.int64())],
                    ["doc_id", "version", "n_words", "sha256", "marks"])

    return run


def _windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            ids, versions = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for lo, hi, data, bounds in text_slices(batch.column(2)):
                hashes, first = hasher(data, bounds, False)
                texts, position, marks = representatives(hashes, first, window)
                shared = batch.column(3).slice(lo, hi - lo)
                owner = np.repeat(np.arange(hi - lo), shared.value_lengths().to_numpy())
                wanted = shared.flatten().to_numpy().view(np.uint64)
                salt = np.uint64(SECOND)
                found = np.flatnonzero(np.isin(mixed(marks + texts.astype(np.uint64) * salt), mixed(wanted + owner.astype(np.uint64) * salt)))
                texts, position = texts[found], position[found]
                begin = first[texts] + position
                keys = [((s[begin + window] - s[begin]) * f[begin]).view(np.int64) for s, f in (rolling(hashes, ODD), rolling(hashes, SECOND))]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, keys), pa.array(ids[lo + texts]), pa.array(versions[lo + texts]), pa.array(position, pa.int32())],
                    ["key_a", "key_b", "doc_id", "version", "start"])

    return run


def _without(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch.column(2), batch.column(3), strict=True):
                words = (text.as_py() or "").encode().split()
                edge = np.zeros(len(words) + 1, np.int64)
                at = starts.values.to_numpy()
                np.add.at(edge, at, 1)
                np.add.at(edge, at + window, -1)
                gone = np.cumsum(edge)[:-1] > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                kept = b" ".join(w for w, out in zip(words, gone.tolist(), strict=True) if not out)
                rows.append({"n_removed": int(gone.sum()), "kept_sha256": hashlib.sha256(kept).hexdigest(),
                             "removed": [{"start": a, "stop": b} for a, b in turns.reshape(-1, 2).tolist()]})
            out = pa.Table.from_pylist(rows, pa.schema([
                ("n_removed", pa.int64()), ("kept_sha256", pa.string()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))]))
            yield from out.add_column(0, "version", batch.column(1)).add_column(0, "doc_id", batch.column(0)).to_batches()

    return run


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which words of each document repeat a passage of an earlier one.

    A word is removed if it is covered by a window of ``window`` consecutive
    words whose word sequence also starts in a document with a smaller doc_id;
    all documents are judged as they came in. Returns per row of ``docs``
    (``doc_id``, ``text``): ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_sha256`` (of the kept words joined by one space) and ``removed``,
    the removed stretches as word positions (stop exclusive).

    Null texts have no words. Rows without doc_id keep all words and count for
    no other row. Rows that repeat a doc_id are judged one by one, not against
    each other. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    profiles = saved(docs.mapInArrow(_profiles(window), "doc_id long, version long, n_words long, sha256 string, marks array<long>"), "profiles")
    long = profiles.where(F.col("doc_id").isNotNull() & (F.col("n_words") >= window))
    firsts = long.groupBy("sha256").agg(F.min("doc_id").alias("first_id"))

    row = ["doc_id", "version"]
    # Later copies of a whole text lose every word and add no window that the first one lacks.
    marks = long.join(firsts, "sha256").where("doc_id = first_id").select(*row, F.explode("marks").alias("mark"))
    shared = marks.groupBy("mark").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("mark")
    wanted = marks.join(shared, "mark").groupBy(row).agg(F.collect_set("mark").alias("shared"))
    texts = saved(docs.join(wanted, row).dropDuplicates(row), "passages")

    windows = texts.select(*row, "text", "shared").mapInArrow(_windows(window), "key_a long, key_b long, doc_id long, version long, start int")
    earliest = windows.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    starts = windows.join(earliest, ["key_a", "key_b"]).where("doc_id > a").groupBy(row).agg(F.collect_list("start").alias("starts"))
    cut = texts.join(starts, row).select(*row, "text", "starts").mapInArrow(
        _without(window), "doc_id long, version long, n_removed long, kept_sha256 string, removed array<struct<start:int,stop:int>>")

    copy = F.coalesce((F.col("n_words") >= window) & (F.col("doc_id") > F.col("first_id")), F.lit(False))
    everything = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").cast("int").alias("stop")))
    nothing = F.slice(everything, 1, 0)
    return profiles.drop("marks").join(firsts, "sha256", "left").join(cut, row, "left").select(
        "doc_id", "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0).cast("long"))).alias("n_removed"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
        F.when(copy, everything).otherwise(F.coalesce("removed", nothing)).alias("removed"))
