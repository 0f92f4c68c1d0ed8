"""Credentials in texts: known forms by pattern, and other random-looking strings by sliding-window entropy.

Runs in DataFrame expressions. Positions of pattern matches follow from the
lengths of the matches and of the text between them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlens.llm.texts import let

# Kind, pattern, and the group and length that a match must have.
FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
# A shorter hexadecimal run can't pass; saying so in the pattern saves keeping all short runs.
FAST = {"hex": r"[0-9a-f]{32,}"}
WINDOW = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# Harmless strings that look random enough: words, numbers, dates, UUIDs, placeholders.
ALLOWED = (
    r"[A-Za-z+/_=-]+", r"[0-9+/_=-]+",
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"(?i).*(example|placeholder|changeme|xxxx).*",
)
# Bits per character that some window must reach, per character class.
LEAST_BITS = ((r"[0-9a-fA-F]+", 3.0), (r"[0-9A-Za-z]+", 3.7), (r".+", 3.8))
SPAN = "array<struct<start:int,stop:int,value:string>>"


def matches(text: Column, pattern: str, passes) -> Column:
    """The matches of ``pattern`` that pass, leftmost first and not overlapping, with start and stop in code points."""

    def placed(found: Column) -> Column:
        between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

        def step(state: Column, x: Column) -> Column:
            begin = state["at"] + x["gap"]
            stop = begin + F.length(x["value"])
            span = F.struct(begin.alias("start"), stop.alias("stop"), x["value"].alias("value"))
            return F.struct(stop.alias("at"), F.when(passes(x["value"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

        steps = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda v, gap: F.struct(v.alias("value"), gap.alias("gap")))
        return F.aggregate(steps, start, step, lambda state: state["spans"])

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.exists(found, passes), placed(found)).otherwise(F.array().cast(SPAN)))


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    The window slides over the string; only the counts of the entering and the
    leaving character change.
    """
    parts = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    part = F.split(F.lit(",".join(map(repr, parts))), ",").cast("array<double>")
    code = F.transform(F.split(value, ""), F.ascii)  # all characters in one pass

    def slide(codes: Column) -> Column:
        start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(float(window * window)).alias("least"))

        def step(state: Column, i: Column) -> Column:
            counts, new, old = state["counts"], F.get(codes, i), F.get(codes, i - window)  # old is null at first
            same = F.coalesce(new == old, F.lit(False))
            more, less = F.get(counts, new), F.get(counts, old)
            total = F.when(same, state["total"]).otherwise(
                state["total"] + F.get(part, more + 1) - F.get(part, more) + F.coalesce(F.get(part, less - 1) - F.get(part, less), F.lit(0.0)))
            counts = F.transform(counts, lambda c, k: c + F.when(k == new, 1).otherwise(0) - F.when(k == old, 1).otherwise(0))
            return F.struct(counts.alias("counts"), total.alias("total"), F.when(i >= window - 1, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

        # The first window fills up: until then more characters enter than leave.
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda state: F.lit(math.log2(window)) - state["least"] / window)

    return let(code, slide)


def long_enough(pattern: str, group: int, least: int):
    """The test whether a match of ``pattern`` has ``least`` characters in ``group``."""
    return lambda value: F.length(F.regexp_extract(value, pattern, group) if group else value) >= least


def looks_random(value: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed |= value.rlike(f"^(?:{pattern})$")
    bits = F.when(F.lit(False), 0.0)
    for pattern, least in LEAST_BITS:
        bits = bits.when(value.rlike(f"^(?:{pattern})$"), least)
    return F.when(allowed, False).otherwise(highest_entropy(value) >= bits)


def labelled(rank: int, kind: str):
    return lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), x["stop"].alias("stop"), x["value"].alias("value"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` (``text`` and any other columns) with a column ``secrets``: the spans found, by start, then kind.

    Each has ``start``, ``rank``, ``kind`` (assign, access, hex or entropy),
    ``stop`` (exclusive; both in code points) and ``value``. Spans of the first
    three kinds may overlap each other; an entropy span that touches one of
    them is left out. Null and empty texts have none. Rows are judged one by
    one. An existing column named ``secrets`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs
    for kind, pattern, group, least in FORMS:
        found = found.withColumn(f"_{kind}", matches(text, FAST.get(kind, pattern), long_enough(pattern, group, least)))
    found = found.withColumn("_entropy", matches(text, CANDIDATE, looks_random))
    base = F.concat(*(F.col(f"_{kind}") for kind, *_ in FORMS))
    kinds = {kind: F.col(f"_{kind}") for kind, *_ in FORMS}
    kinds["entropy"] = F.filter("_entropy", lambda x: ~F.exists(base, lambda y: (x["start"] < y["stop"]) & (y["start"] < x["stop"])))
    spans = [F.transform(column, labelled(rank, kind))
        for rank, (kind, column) in enumerate(kinds.items())]
    return found.withColumn("secrets", F.sort_array(F.concat(*spans))).drop(*(f"_{kind}" for kind in kinds))
