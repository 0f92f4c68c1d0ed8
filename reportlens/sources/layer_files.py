"""Stored navigator layer documents: read them back, and write one document per layer."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportlens.session import materialize

_LAYER_READ = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("techniques", T.ArrayType(T.StructType([T.StructField("techniqueID", T.StringType())]))),
])


def read_layer_files(layer_files: DataFrame) -> DataFrame:
    """Name, matrix, report code and technique list of each stored layer; nulls for broken documents."""
    valid = is_json_object(F.col("json_text"))
    parsed = F.from_json(F.col("json_text"), _LAYER_READ)
    code = F.regexp_extract(F.col("file_name"), r"^(.*)-(enterprise|ics|mobile)\.json$", 1)
    return layer_files.select(
        "file_name", valid.alias("valid"),
        F.when(valid, parsed.getField("name")).alias("layer_name"),
        F.when(valid, F.regexp_replace(parsed.getField("domain"), r"-attack$", "")).alias("matrix"),
        F.when(valid & (code != ""), code).alias("code"),
        F.when(valid, F.array_sort(F.array_distinct(F.filter(
            F.transform(F.coalesce(parsed.getField("techniques"), F.array()), lambda t: t.getField("techniqueID")),
            lambda x: x.isNotNull())))).alias("technique_ids"),
    )


def is_json_object(text):
    """True when the whole text parses as one JSON object.

    Only an object has a key list, but anything may follow it. What follows
    would have to begin with the end of an object when the text is the single
    value of another object, and with the end of an array when it is the
    single element of one, so nothing does.
    """
    alone = F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}"))) == F.array(F.lit("x"))
    return F.coalesce(
        F.json_object_keys(text).isNotNull() & alone & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1), F.lit(False))


def layer_documents(layers: DataFrame) -> DataFrame:
    """``(file_name, json_text)``: each layer as its own document named after the layer."""
    return layers.select(F.concat(F.col("layer_name"), F.lit(".json")).alias("file_name"),
                         F.col("layer_json").alias("json_text"))


def write_documents(docs: DataFrame, out_dir: str) -> DataFrame:
    """Write each row's ``json_text`` to ``out_dir``/``file_name``; returns ``file_name`` and ``n_bytes`` per file.

    The tasks write the files themselves, so neither the driver nor a single
    task handles all of them; a task that runs again writes the same files
    again. A ``/`` in a file name makes a folder.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = FileSystem.from_uri(out_dir)
        for batch in batches:
            names, sizes = batch.column(0).to_pylist(), []
            for name, text in zip(names, batch.column(1).to_pylist(), strict=True):
                path, data = f"{top}/{name}", (text or "").encode()
                files.create_dir(path.rpartition("/")[0], recursive=True)
                with files.open_output_stream(path, compression=None) as out:
                    out.write(data)
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(sizes, pa.int64())], ["file_name", "n_bytes"])

    return materialize(docs.select("file_name", "json_text").mapInArrow(write, "file_name string, n_bytes long"))


def write_layer_files(layers: DataFrame, out_dir: str) -> DataFrame:
    """Write one loadable ``<layer_name>.json`` document per layer below ``out_dir``; returns the files written."""
    return write_documents(layer_documents(layers), out_dir)


# DuckDB statement of read_layer_files with DuckDB's JSON functions; a test oracle.
_LAYER_FILE_NAME = r"^(.*)-(enterprise|ics|mobile)\.json$"

READ_LAYER_FILES_CTE = r"""
checked_layer_files AS (
  SELECT file_name, valid, CASE WHEN valid THEN json_text END AS doc FROM (
    SELECT file_name, json_text,
           CASE WHEN coalesce(json_valid(json_text), false) THEN json_type(json_text) = 'OBJECT' ELSE false END AS valid
    FROM layer_files)
),
read_layer_files AS (
  SELECT file_name, valid,
    CASE WHEN valid THEN json_extract_string(doc, '$.name') END AS layer_name,
    CASE WHEN valid THEN regexp_replace(json_extract_string(doc, '$.domain'), '-attack$', '') END AS matrix,
    CASE WHEN valid THEN nullif(regexp_extract(file_name, '""" + _LAYER_FILE_NAME + r"""', 1), '') END AS code,
    CASE WHEN valid THEN coalesce(list_sort(list_distinct(list_filter(
      json_extract_string(doc, '$.techniques[*].techniqueID'), lambda x: x IS NOT NULL))), []) END AS technique_ids
  FROM checked_layer_files
)"""

READ_LAYER_FILES_SQL = "WITH " + READ_LAYER_FILES_CTE + "\nSELECT * FROM read_layer_files"
