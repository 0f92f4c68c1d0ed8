"""Date parsing: page dates in their several spellings, and the stored day-first dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of advisory release and last-updated dates, tried in this order.
PAGE_DATE_FORMATS = ("MMMM d, yyyy", "MMM d, yyyy", "yyyy-MM-dd", "d MMMM yyyy")
DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_page_date(text: Column, formats=PAGE_DATE_FORMATS) -> Column:
    """First format that parses the text exactly; null when none does."""
    return F.coalesce(*[F.try_to_date(text, f) for f in formats])


def parse_day_first(text: Column) -> Column:
    """``d/M/yyyy`` text to a date; empty, malformed or impossible dates give null."""
    return F.when(text.rlike(DAY_FIRST), F.try_to_date(text, "d/M/yyyy"))


def format_day_first(date: Column) -> Column:
    """Date to ``dd/mm/yyyy`` text, empty when null."""
    return F.coalesce(F.date_format(date, "dd/MM/yyyy"), F.lit(""))


def year_range(date: Column, year: int) -> Column:
    """Half-open range test for one calendar year, which Parquet can push down."""
    return (date >= F.lit(f"{year:04d}-01-01").cast("date")) & (date < F.lit(f"{year + 1:04d}-01-01").cast("date"))
