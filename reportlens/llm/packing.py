"""Packing tokenised documents into training sequences by the sum-of-squares rule.

Documents arrive one by one. Each goes where it makes the sum of squared
counts of partly filled sequences, per fill level, smallest: that keeps many
different levels open, so that later documents find an exact fit. Levels are
counted in one array. What is still open at the end of a task is laid end to
end, and the last rest is cut into sequences whose lengths are powers of two,
which need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlens.llm.texts import text_slices
from reportlens.llm.tokens import encoder

MAX_TOKENS = 4096
# Partly filled sequences that a task keeps in memory before it lays them end to end.
MOST_OPEN = 2000
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

Piece = tuple[int | None, int, int, np.ndarray]  # doc_id, ids of the document before it, ids of the document, its own


class Packer:
    """Places pieces of documents; ``done`` has rows of finished sequences."""

    def __init__(self, size: int, first_id: int) -> None:
        self.size, self.next_id = size, first_id
        self.count = np.zeros(size + 1, np.int64)  # open sequences per fill level
        self.open: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.done: list[tuple] = []

    def close(self, pieces: list[Piece]) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            self.done.append((doc_id, start, len(ids), total, self.next_id, offset, ids.tobytes()))
            offset += len(ids)
        self.next_id += 1

    def level_for(self, length: int) -> int:
        """The fill level to add ``length`` ids to; 0 opens a sequence. Of equal levels, the fullest."""
        count = self.count
        change = 2 * count[length:] - 2 * count[: self.size + 1 - length]  # from the level left to the level reached
        change[[0, -1]] -= 1  # opening one takes none from a level; a full one is no longer counted
        change[1:][count[1 : self.size + 1 - length] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(change[::-1].argmin())

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self.close([(doc_id, start, len(ids), ids[start : start + self.size])])
        if rest := len(ids) - whole:
            self.place([(doc_id, whole, len(ids), ids[whole:])], rest)

    def place(self, pieces: list[Piece], length: int) -> None:
        level = self.level_for(length)
        if level:
            self.count[level] -= 1
            pieces = self.open[level].pop() + pieces
        if level + length == self.size:
            self.close(pieces)
        else:
            self.count[level + length] += 1
            self.open[level + length].append(pieces)
            if self.count.sum() > MOST_OPEN:
                self.settle()

    def settle(self, last: bool = False) -> None:
        """Lay all open sequences end to end, cutting where one is full; keep the rest open unless it is the ``last`` time."""
        rest = [piece for level in reversed(self.open) for pieces in level for piece in pieces]
        left = sum(len(piece[3]) for piece in rest)
        self.count[:] = 0
        self.open = [[] for _ in range(self.size)]
        now: list[Piece] = []
        room = want = self._next_length(left, last)
        for doc_id, start, total, ids in rest:
            while len(ids):
                part, ids = ids[:room], ids[room:]
                now.append((doc_id, start, total, part))
                start, room, left = start + len(part), room - len(part), left - len(part)
                if not room:
                    self.close(now)
                    now, room = [], (want := self._next_length(left, last))
        if now:
            self.count[want - room] += 1
            self.open[want - room].append(now)

    def _next_length(self, left: int, last: bool) -> int:
        return self.size if left >= self.size or not last or not left else 1 << (left.bit_length() - 1)

    def rows(self) -> Iterator[pa.RecordBatch]:
        if self.done:
            kinds = [pa.int64()] * 6 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*self.done, strict=True), kinds, strict=True)],
                                             ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            self.done = []


def _pack(tokenizer, end_id: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer.value), Packer(size, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for lo, hi, data, bounds in text_slices(batch.column(1)):
                for doc_id, ids in zip(batch.column(0).slice(lo, hi - lo).to_pylist(), encode(data, bounds, end_id), strict=True):
                    packer.add(doc_id, ids)
                yield from packer.rows()
        packer.settle(last=True)
        yield from packer.rows()

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = MAX_TOKENS) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as pieces of sequences of at most ``size`` ids (a power of two).

    Each id of each document, ``end_id`` last, is in exactly one piece. Every
    sequence has ``size`` ids or a smaller power of two, so nothing is padded.
    Returns per piece ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence)
    and ``ids`` (little-endian unsigned 32-bit integers). Documents are packed
    where they are read; nothing is shuffled.

    A null or empty text is ``end_id`` alone. Rows without doc_id or with a
    repeated one are packed like others. Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_pack(shared, end_id, size), SCHEMA)
