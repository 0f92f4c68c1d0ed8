"""The stored report table: its ';'-separated text, typed on read and rendered on write."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportlens.functions.dates import format_day_first, parse_day_first
from reportlens.functions.tuples import csv_field, parse_tuple_text, tuple_text
from reportlens.session import materialize
from reportlens.sources.tables import ARCHIVE_TEXT_COLUMNS, REPORT_ARCHIVE
from reportlens.sources.versions import complete_versions, next_version, version_path

LIST_COLUMNS = [
    "tactics_enterprise", "tactics_ics", "tactics_mobile",
    "techniques_enterprise", "techniques_ics", "techniques_mobile",
]
LAYER_COLUMNS = ["layer_enterprise", "layer_ics", "layer_mobile"]
TABLE_COLUMNS = ["code", "title", "report_date", "url", "matrices", *LIST_COLUMNS]
FULL_COLUMNS = [*TABLE_COLUMNS, *LAYER_COLUMNS]
# Header of the ';' interchange file, one name per output column above.
CSV_HEADER = [
    "Code", "Title", "Date", "URL", "Matrix",
    "Tactics (Enterprise)", "Tactics (ICS)", "Tactics (Mobile)",
    "Techniques (Enterprise)", "Techniques (ICS)", "Techniques (Mobile)",
    "Layer (Enterprise)", "Layer (ICS)", "Layer (Mobile)",
]


def read_archive_csv(spark, path: str) -> DataFrame:
    """Read a ';' report table, one file or a folder of numbered parts, into the all-string archive layout.

    ``line_no`` ascends in file order, parts by their number. The header is
    recognised by its content, as only the first part has one.
    """
    schema = ", ".join(f"{c} string" for c in ARCHIVE_TEXT_COLUMNS)
    raw = (spark.read.schema(schema).option("sep", ";").option("quote", '"').option("escape", '"')
           .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path))
    # A file that may hold quoted line breaks is read by one task, so running ids ascend within a part.
    part = F.coalesce(F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("bigint"), F.lit(0))
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    header = F.array(*[F.coalesce(c, F.lit("")) for c in ARCHIVE_TEXT_COLUMNS]) == F.array(*map(F.lit, CSV_HEADER))
    return (raw.withColumn("line_no", F.shiftleft(part, 33) + place).where(~header)
            .select(REPORT_ARCHIVE.fieldNames()))


def read_report_archive(archive: DataFrame) -> DataFrame:
    """Typed view of the archive rows: dates, tuple lists and layers (empty text -> null)."""
    return archive.select(
        "line_no", "code", "title", parse_day_first(F.col("date_text")).alias("report_date"), "url",
        parse_tuple_text(F.col("matrix_text")).alias("matrices"),
        *[parse_tuple_text(F.col(c)).alias(c) for c in LIST_COLUMNS],
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in LAYER_COLUMNS],
    )


def rendered_rows(table: DataFrame, sep: str = ";") -> DataFrame:
    """The table's rows as lines of the interchange file, in range partitions sorted by code, stored once."""
    line = F.concat_ws(sep, *[
        csv_field(F.col("code"), sep), csv_field(F.col("title"), sep),
        format_day_first(F.col("report_date")), csv_field(F.col("url"), sep),
        csv_field(tuple_text(F.col("matrices")), sep),
        *[csv_field(tuple_text(F.col(c)), sep) for c in LIST_COLUMNS],
        *[csv_field(F.col(c), sep) for c in LAYER_COLUMNS],
    ])
    # The id has the partition's number above 33 bits and the place in it below.
    return materialize(table.select("code", line.alias("line")).orderBy("code")
                       .select("line", F.monotonically_increasing_id().alias("id")))


def _header(spark, sep: str) -> DataFrame:
    return spark.createDataFrame([(1, sep.join(CSV_HEADER))], "line_no bigint, line string")


def numbered_lines(rendered: DataFrame, sep: str = ";") -> DataFrame:
    """The interchange file as numbered lines: header first, then ``rendered_rows`` in their order.

    A line's number is its place in its partition plus the sizes of the
    partitions before, of which there are few.
    """
    body = rendered.select("line", F.shiftright("id", 33).alias("part"), F.col("id").bitwiseAND((1 << 33) - 1).alias("place"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = body.groupBy("part").agg(F.count("*").alias("n")).select("part", before.alias("before"))
    rows = body.join(F.broadcast(starts), "part").select((F.col("before") + F.col("place") + 2).alias("line_no"), "line")
    return _header(rendered.sparkSession, sep).unionByName(rows)


def csv_lines(table: DataFrame, sep: str = ";") -> DataFrame:
    """The interchange file of a report table as numbered lines."""
    return numbered_lines(rendered_rows(table, sep), sep)


def write_csv_parts(rendered: DataFrame, root: str, sep: str = ";") -> str:
    """Write ``rendered_rows`` as a new version of the interchange file below ``root``; returns its folder.

    Every task writes its own part. The parts' names ascend in line order and
    the first starts with the header, so joined by name they are the one
    ';' file. Earlier versions stay as they are.
    """
    folder = next_version(rendered.sparkSession, root)
    _header(rendered.sparkSession, sep).select("line").unionByName(rendered.select("line")).write.text(folder)
    return folder


def latest_csv_parts(spark, root: str) -> str | None:
    """Folder of the newest complete version below ``root``, or None."""
    done = complete_versions(spark, root)
    return version_path(root, done[-1]) if done else None


# DuckDB statement of read_report_archive over ``report_archive``; a test oracle.
def _tuple_sql(col: str) -> str:
    return f"coalesce(regexp_extract_all({col}, '''([^'']*)''', 1), []::VARCHAR[])"


TYPED_ARCHIVE_CTE = """
typed_archive AS (
  SELECT line_no, code, title,
         CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) END AS report_date,
         url, """ + _tuple_sql("matrix_text") + " AS matrices, " + ", ".join(
    f"{_tuple_sql(c)} AS {c}" for c in LIST_COLUMNS) + ", " + ", ".join(
    f"nullif({c}, '') AS {c}" for c in LAYER_COLUMNS) + """
  FROM report_archive
)"""

READ_REPORT_ARCHIVE_SQL = "WITH " + TYPED_ARCHIVE_CTE + "\nSELECT * FROM typed_archive"
