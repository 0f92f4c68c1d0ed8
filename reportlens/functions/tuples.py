"""Tuple text, the list format of the stored report table: ``()``, ``('a',)``, ``('a', 'b')``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_tuple_text(text: Column) -> Column:
    """Quoted items of a tuple text, in order; never null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(r"'([^']*)'"), 1), F.array().cast("array<string>"))


def tuple_text(items: Column) -> Column:
    """Array to tuple text, with the trailing comma of a one-element tuple."""
    quoted = F.transform(items, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return (F.when(F.size(items) == 0, F.lit("()"))
            .when(F.size(items) == 1, F.concat(F.lit("("), F.get(quoted, 0), F.lit(",)")))
            .otherwise(F.concat(F.lit("("), F.array_join(quoted, ", "), F.lit(")"))))


def csv_field(value: Column, sep: str) -> Column:
    """One field of a delimited line: quoted, with inner quotes doubled, when it needs it."""
    v = F.coalesce(value, F.lit(""))
    needs = v.contains(sep) | v.contains('"') | v.contains("\n") | v.contains("\r")
    return F.when(needs, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)
