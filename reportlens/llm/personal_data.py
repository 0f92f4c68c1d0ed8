"""Personal data in texts: exact forms by pattern, and looser ones by a character tagger trained on labelled spans.

All four kinds contain a digit or an at sign. The tagger therefore reads the
stretches around these characters and no other text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportlens.llm.tagger import WINDOW, Tagger, codes
from reportlens.llm.texts import text_slices

KINDS = ("email", "ip", "card", "phone")
# An address is found from its at sign, and a number from its first digit, so long runs of letters or digits are read once.
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
FORMS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
SIGNS = r"[0-9@]"
# Characters that the tagger sees on either side of a digit or at sign.
MARGIN = 24
# Longer runs of digits and at signs are no personal data.
LONGEST_RUN = 40
# The tagger is fitted on at most so many labelled stretches of each kind, and of none, chosen by hash of their text.
MOST_EXAMPLES = 150
SPAN = "kind string, start int, stop int, by string"

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(int(part[-400:]) <= 255 and not part[:-400].strip("0") for part in value.split("."))
    digits = re.sub(r"[^0-9]", "", value)
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Where ``text`` has e-mail addresses: leftmost first, each as long as it can be."""
    begin, at = 0, text.find("@")
    while at >= 0:
        before, domain = text[begin:at], DOMAIN.match(text, at)
        start = begin + len(before.rstrip(LOCAL_PART))
        begin = at + 1
        if domain and start < at:
            yield start, domain.end()
            begin = domain.end()
        at = text.find("@", begin)


def exact_spans(text: str) -> list[Span]:
    """Spans of the exact forms, by kind, then start; matches that fail their test are dropped."""
    return [("email", start, stop) for start, stop in addresses(text)] + [
        (kind, m.start(), m.end()) for kind, form in FORMS.items() for m in form.finditer(text) if passes(kind, m[0])]


def plausible(kind: str, value: str) -> bool:
    """Whether a loosely written ``value`` can be what the tagger takes it for. Addresses of machines have one form only."""
    digits = re.sub(r"[^0-9]", "", value)
    if kind == "email":
        return re.search(r"\w\x20?@\x20?\w", value) is not None
    return kind == "card" and 13 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """The parts of ``text`` within ``MARGIN`` characters of a digit or at sign."""
    start = stop = None
    for m in re.finditer(SIGNS + "+", text):
        if m.end() - m.start() > LONGEST_RUN:
            continue
        if stop is None or m.start() - MARGIN > stop:
            if stop is not None:
                yield start, stop
            start = max(0, m.start() - MARGIN)
        stop = min(len(text), m.end() + MARGIN)
    if stop is not None:
        yield start, stop


def labelled_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(0):
            text = text.as_py() or ""
            labels, inner = np.zeros(len(text), np.uint8), np.zeros(len(text) + 1, bool)
            for kind, start, stop in exact_spans(text):
                labels[start:stop] = 1 + KINDS.index(kind)
                inner[start + 1 : stop] = True
            for at, stop in stretches(text):
                while at < stop:
                    end = min(at + WINDOW, stop)
                    while end > at and inner[end]:  # never cut within a span
                        end -= 1
                    if end > at and not inner[at]:
                        rows.append((text[at:end], labels[at:end].tobytes(), int(labels[at:end].max())))
                    at = end if end > at else at + WINDOW
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], ["part", "labels", "kind"])


def variants(text: str, labels: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
    """The example, and how people also write such data: no plus, dots in card numbers, blanks around the at sign.

    Other digits would break the check digit of a card number, so they are tried on the rest only.
    """
    yield text, labels
    email, card, phone = (1 + KINDS.index(kind) for kind in ("email", "card", "phone"))
    if not (labels == card).any():
        yield "".join(str((int(c) * 7 + 3) % 10) if c.isascii() and c.isdigit() else c for c in text), labels
    loose = []
    for c, label in zip(text, labels.tolist(), strict=True):
        new = "" if label == phone and c == "+" else "." if label == card and c in " -" else " @ " if label == email and c == "@" else c
        loose += [(x, label) for x in new]
    if "".join(x for x, _ in loose) != text and len(loose) <= WINDOW:
        yield "".join(x for x, _ in loose), np.array([label for _, label in loose])


def fit_tagger(examples: list[tuple[str, np.ndarray]]) -> Tagger:
    """A tagger for texts of at most ``WINDOW`` characters, each with a label per character (0, or 1 + kind)."""
    tagger = Tagger(1 + len(KINDS))
    more = [v for text, labels in examples for v in variants(text, labels)]
    chars, labels = np.full((len(more), WINDOW), 131), np.zeros((len(more), WINDOW), np.int64)
    for row, (text, own) in enumerate(more):
        chars[row, : len(text)], labels[row, : len(text)] = codes(text), own
    if len(more):
        tagger.fit(chars, labels)
    return tagger


def learn_from(docs: DataFrame) -> Tagger:
    """A tagger fitted on stretches of ``docs``, at most ``MOST_EXAMPLES`` per kind, labelled by the exact forms in them."""
    parts = docs.where(F.col("text").rlike(SIGNS)).select("text").mapInArrow(labelled_examples, "part string, labels binary, kind long")
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("part"), "part"))
    some = parts.dropDuplicates(["part"]).withColumn("place", place).where(F.col("place") <= MOST_EXAMPLES).orderBy("kind", "place").collect()
    return fit_tagger([(r.part, np.frombuffer(r.labels, np.uint8).astype(np.int64)) for r in some])


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """What the tagger finds in each text."""
    parts = [(i, a, b) for i, text in enumerate(texts) for a, b in stretches(text)]
    out: list[list[Span]] = [[] for _ in texts]
    for low in range(0, len(parts), 2000):
        some = parts[low : low + 2000]
        for (i, start, _), labels in zip(some, tagger.label([codes(texts[i][a:b]) for i, a, b in some]), strict=True):
            turns = np.flatnonzero(np.diff(np.concatenate([[-1], labels, [-1]])))
            for a, b in zip(turns[:-1].tolist(), turns[1:].tolist(), strict=True):
                value = texts[i][start + a : start + b]
                if labels[a] and plausible(KINDS[labels[a] - 1], value):
                    out[i].append((KINDS[labels[a] - 1], start + a + len(value) - len(value.lstrip()), start + b - len(value) + len(value.rstrip())))
    return out


def _find(tagger):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("by", pa.string())]))
        for batch in batches:
            column = batch.num_columns - 1
            for lo, hi, _, _ in text_slices(batch.column(column)):
                texts = [t or "" for t in batch.column(column).slice(lo, hi - lo).to_pylist()]
                rows = []
                for text, tagged in zip(texts, tagged_spans(tagger.value, texts), strict=True):
                    exact = exact_spans(text) if text else []
                    added = [s for s in tagged if not any(s[1] < b and a < s[2] for _, a, b in exact)]
                    spans = [(*s, "form") for s in exact] + [(*s, "tagger") for s in added]
                    rows.append([dict(zip(("kind", "start", "stop", "by"), s, strict=True)) for s in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:]))])
                part = batch.slice(lo, hi - lo)
                columns = [pa.array(rows, kind) if i == column else c for i, c in enumerate(part.columns)]
                yield pa.RecordBatch.from_arrays(columns, part.schema.names)

    return run


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``docs`` (``text`` and any other columns) with a column ``personal``: the spans found, by kind and start.

    A span has ``kind`` (email, ip, card or phone), ``start`` and ``stop``
    (code points, stop exclusive) and ``by``: ``form`` for exact forms, which
    may overlap those of another kind, or ``tagger`` for what the tagger adds
    elsewhere. Without a ``tagger``, one is fitted on ``docs``.

    Null and empty texts have no spans. Each row is judged by itself, so
    repeated rows return equal rows. An existing column ``personal`` is
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger or learn_from(docs))
    docs = docs.drop("personal")
    # Texts without any sign of personal data are not searched.
    signs = docs.withColumn("personal", F.when(F.col("text").rlike(SIGNS), F.col("text")))
    schema = T.StructType([*docs.schema.fields, T.StructField("personal", T.ArrayType(T.StructType.fromDDL(SPAN)))])
    return signs.mapInArrow(_find(shared), schema)


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans, the first one's kind stands."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))

    def step(state: Column, s: Column) -> Column:
        between = F.when(s["start"] >= state["at"], F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], s["stop"]).alias("at"), F.concat(state["out"], between).alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, lambda state: F.concat(
        state["out"], F.substring(text, state["at"] + 1, F.length(text))))).otherwise(text)
