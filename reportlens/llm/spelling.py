"""Spelling variants: words of a corpus that differ by one letter, traced to the form they most likely stand for.

Near words are found by pivotal grams. All bigrams have one order, rare ones
first. A word picks two disjoint bigrams, its pivots, of its three rarest.
One edit leaves one of them whole: the first with all letters before it, or
the second with all letters after it. The other word then has that bigram
among its own rarest (its gram prefix), at a place that the edit fixes. So
words are indexed under the bigrams of their gram prefix, each together with
its side of the word, looked up by their pivots, and verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlens.llm.storage import saved

LETTERS = re.compile("[a-zÀ-ÿ]+")
LEAST_LETTERS = 5
LEAST_COUNT = 3
# One more letter in common leaves about so many of the candidates.
SHARE = 0.2
COUNTED_AT_ONCE = 500_000
INDEXED = "word string, n long, letters long, rarity long, pivots array<struct<key:long,head:int>>, grams array<long>"


def words_of(text: str | None) -> list[str]:
    """The runs of letters in ``text``, A-Z lower-cased and all other letters as they are."""
    return LETTERS.findall((text or "").encode().lower().decode())


def bigrams(word: str) -> list[str]:
    return [word[i : i + 2] for i in range(len(word) - 1)]


def _counts(items: Callable[[str | None], Iterable[str]]):
    """Counts of the items of all texts, added up within a task as far as memory allows."""

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(items(text.as_py()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield batch_of(counts)
                    counts = Counter()
        yield batch_of(counts)

    return run


def counted(texts: DataFrame, items: Callable[[str | None], Iterable[str]]) -> DataFrame:
    """How often each item occurs in the single column of ``texts``: ``word`` and ``n``."""
    return texts.mapInArrow(_counts(items), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def indexed(word: str, ranks: dict[str, tuple[int, int]]) -> tuple[int, int, list[tuple[int, int]], list[int]]:
    """The letters that occur an odd number of times, the rank of the third rarest bigram, pivots and indexed bigrams.

    ``ranks`` has each bigram's place in the order, and its count. A key stands for a bigram, its side of the word and
    the length of the indexed word. A pivot has a key for each length that one edit can give, and the number of letters
    up to the first pivot (0 with the keys of that one).
    """

    def key(piece: str, side: int, length: int) -> int:
        value = xxhash.xxh64_intdigest(piece.encode(), 2 * length + side)
        return value - (value >> 63 << 64)

    n = len(word)
    places = sorted((ranks[gram][0], i) for i, gram in enumerate(bigrams(word)))
    rarity = places[2][0]
    # An edit can put two more copies of a repeated bigram before a pivot, so up to five copies of the last one count.
    prefix = [i for rank, i in places[:7] if rank <= rarity]
    count = {i: ranks[word[i : i + 2]][1] for _, i in places[:3]}
    _, first, second = min((count[i] * SHARE**i + count[j] * SHARE ** (n - 2 - j), i, j)
                           for i, j in combinations(sorted(count), 2) if j >= i + 2)
    letters = 0
    for letter in word:
        letters ^= 1 << (ord(letter) % 63)
    return letters, rarity, [
        (key(piece, side, length), head) for length in (n - 1, n, n + 1)
        for piece, side, head in ((word[: first + 2], 0, 0), (word[second:], 1, first + 2))
    ], [key(piece, side, n) for i in prefix for piece, side in ((word[: i + 2], 0), (word[i:], 1))]


def _indexed(ranks: dict[str, tuple[int, int]]):
    types = pa.schema([("word", pa.string()), ("n", pa.int64()), ("letters", pa.int64()), ("rarity", pa.int64()),
                       ("pivots", pa.list_(pa.struct([("key", pa.int64()), ("head", pa.int32())]))), ("grams", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [indexed(word.as_py(), ranks) for word in batch.column(0)]
            letters, rarity, pivots, grams = zip(*rows, strict=True) if rows else ([], [], [], [])
            pivots = [[{"key": key, "head": head} for key, head in keys] for keys in pivots]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(v, t.type) for v, t in zip((letters, rarity, pivots, grams), list(types)[2:], strict=True))], schema=types)

    return run


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Each two words of ``vocabulary`` (``word``, ``n``; four letters or more) one edit apart, once: structs ``a`` and ``b``.

    An edit inserts, deletes or replaces one code point.
    """
    # The alphabet has 90 letters, so at most 8,100 bigrams come to the driver.
    order = sorted((r.n, r.word) for r in counted(vocabulary.select("word"), bigrams).collect())
    ranks = {gram: (rank, count) for rank, (count, gram) in enumerate(order)}
    words = saved(vocabulary.select("word", "n").mapInArrow(_indexed(ranks), INDEXED), "words")
    a = words.select(F.struct("word", "n").alias("a"), F.col("letters").alias("a_letters"), F.struct("rarity", "word").alias("a_order"), F.explode("pivots").alias("pivot"))
    a = a.select("a", "a_letters", "a_order", "pivot.*")
    b = words.select(F.struct("word", "n").alias("b"), F.col("letters").alias("b_letters"), F.struct("rarity", "word").alias("b_order"), F.explode("grams").alias("key"))
    # The word with the more common third bigram indexes the pair. A pair that the first pivot finds isn't one of the second.
    found = (
        (F.col("a_order") < F.col("b_order"))
        & (F.bit_count(F.col("a_letters").bitwiseXOR(F.col("b_letters"))) <= 2)
        & (F.levenshtein("a.word", "b.word", 1) == 1)
        & ((F.col("head") == 0) | (F.left("a.word", "head") != F.left("b.word", "head"))))
    return a.join(b, "key").where(found).select("a", "b")


def last_forms(forms: DataFrame) -> DataFrame:
    """Per ``word`` the last of the forms (``form``) that it leads to, as ``root``. Forms must not lead back."""
    roots = saved(forms.select("word", F.col("form").alias("root"), F.lit(False).alias("done")), "roots")
    while not roots.where("not done").isEmpty():  # each step doubles how many forms are followed
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("then"), F.col("done").alias("last"))
        moved = roots.where("not done").join(ahead, "root", "left").select(
            "word", F.coalesce("then", "root").alias("root"), F.coalesce("last", F.lit(True)).alias("done"))
        roots = saved(roots.where("done").unionByName(moved), "roots")
    return roots.select("word", "root")


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The words of all texts with their near words and the form that each most likely stands for.

    A word is a run of letters (A-Z lower-cased, U+00C0 to U+00FF as they are)
    of at least ``least_letters`` (4 or more) code points that occurs ``least_count``
    times or more. Near words are one edit apart. A word's ``form`` is its most frequent near
    word (of equals the first in code-point order) if that one is at least
    twice as frequent, else null; ``root`` is where the forms lead to, or the
    word itself. Also returns ``n``, ``n_near`` and ``form_n``. Null and empty texts
    have no words; repeated rows count again; columns other than ``text`` are ignored.
    """
    if least_letters < 4:
        raise ValueError("least_letters must be 4 or more")
    # An octet is at most one letter, so the first condition spares most words the second.
    words = counted(docs.select("text"), words_of).where(
        (F.col("n") >= least_count) & (F.octet_length("word") >= least_letters) & (F.length("word") >= least_letters))
    words = saved(words, "vocabulary")
    pairs = near_words(words)
    near = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"))
    near = near.groupBy(F.col("pair.a.word").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("pair.b.n")).alias("less"), F.col("pair.b.word").alias("form"))).alias("best"))
    common = -F.col("best.less") >= 2 * F.col("n")
    words = saved(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")), "forms")
    roots = last_forms(words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
