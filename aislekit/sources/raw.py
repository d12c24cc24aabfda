"""Scan the raw exports with declared schemas.

A raw table named ``name`` is looked up under a folder as ``name.parquet``
(a file or a folder of part files), ``name`` (a folder) or ``name.csv``.
Columns are selected and cast to the declared schema, so the scan reads
only the columns a job needs and types never depend on inference.
"""

from __future__ import annotations

import re
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislekit import schemas
from aislekit.sources.tables import list_files, path_exists

LINE_KEY = "line_key"


def locate(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Path and format of a raw table, on any file system that Spark reads."""
    base = data_dir.rstrip("/")
    candidates = [(f"{base}/{name}.parquet", "parquet"), (f"{base}/{name}", "parquet"),
                  (f"{base}/{name}.csv", "csv")]
    return next((c for c in candidates if path_exists(spark, c[0])), candidates[0])


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """A hash of the raw exports' file names, sizes and modification times: it changes when an input file does."""
    files = [f for f in list_files(spark, data_dir) if re.split("[./]", f[0])[0] in schemas.RAW_TABLES]
    return sha256(repr(sorted(files)).encode()).hexdigest()[:16]


# Quotes inside quoted fields are doubled, and an unquoted empty field is null while ``""`` is empty text: Spark
# takes both for null unless null is read as something that no field holds.
CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "\0", "emptyValue": ""}


def csv_options(schema: T.StructType | None) -> dict:
    """Options to read a CSV export.  Names may hold line breaks, so files with names are read whole, one per task;
    files of ids, numbers and codes can be split."""
    return CSV_OPTIONS | {"multiLine": schema is None or any(f.name in schemas.NAME_COLUMNS for f in schema)}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Header CSV scan of a file or a folder of files, each with a header.  Without a schema the types are
    inferred (an extra pass over the file)."""
    reader = spark.read.options(**csv_options(schema))
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_raw(spark: SparkSession, data_dir: str, name: str, with_line_key: bool = False) -> DataFrame:
    """One raw table with its declared schema.

    ``with_line_key`` adds ``line_key``: a stable identity of the row made of the
    file name and the row's position in it.  Seeded samples hash it, so they do
    not change with partitioning, shuffles or the order rows arrive in.  CSV files
    have no row positions; there the key is the row's values and, as equal rows
    are interchangeable, a number among the rows equal to it.
    """
    schema = schemas.RAW_TABLES[name]
    path, fmt = locate(spark, data_dir, name)
    if fmt == "csv":
        df = read_csv(spark, path, schema)
    else:
        df = spark.read.parquet(path)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if with_line_key:
        if fmt == "csv":
            copy = F.row_number().over(Window.partitionBy(*df.columns).orderBy(df.columns[0]))
            identity = (F.to_json(F.struct(*df.columns)), copy.cast("string"))
        else:
            identity = (F.col("_metadata.file_name"), F.col("_metadata.row_index").cast("string"))
        cols.append(F.concat_ws(":", F.lit(name), *identity).alias(LINE_KEY))
    return df.select(*cols)


def read_order_lines(spark: SparkSession, data_dir: str, with_source: bool = False,
                     with_line_key: bool = False) -> DataFrame:
    """Prior and train lines as one table, repeats kept.

    ``source_file`` names the table each row came from.  The union is by
    name, so column order in the files does not matter.
    """
    parts = []
    for name in schemas.LINE_TABLES:
        part = read_raw(spark, data_dir, name, with_line_key=with_line_key)
        if with_source:
            part = part.withColumn("source_file", F.lit(name))
        parts.append(part)
    return union_parts(*parts)


def union_parts(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables with the same columns, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def add_lineage(df: DataFrame, source: str | Column | None = None, **constants) -> DataFrame:
    """Audit columns of the raw layer: load time, source table and any constants
    (for example the seed and fraction of a sample)."""
    cols = {"ingestion_time": F.current_timestamp()}
    if source is not None:
        cols["source_file"] = source if isinstance(source, Column) else F.lit(source)
    for key, value in constants.items():
        cols[key] = F.lit(value)
    return df.withColumns(cols)


def file_manifest(spark: SparkSession, data_dir: str, expected: list[str]) -> DataFrame:
    """Raw files under a folder with their size in MB, the total, and missing inputs.

    One row per expected table name and per other file or table folder found
    (its base name without extension; part files of a folder are summed), plus
    a ``TOTAL`` row.  Only the file system's listing is read, so empty files count as present.
    Names that start with ``_`` or ``.`` are skipped.
    """
    found = (spark.createDataFrame(list_files(spark, data_dir), "path string, length long, modified long")
             .withColumn("file_name", F.regexp_replace(F.split("path", "/").getItem(0), r"\.[^.]*$", ""))
             .groupBy("file_name")
             .agg(F.sum("length").alias("bytes")))
    wanted = spark.createDataFrame([(n,) for n in expected], "file_name string")
    rows = (found.join(wanted, "file_name", "full")
            .select("file_name",
                    (F.col("bytes") / F.lit(1024.0 * 1024.0)).alias("size_mb"),
                    F.col("bytes").isNotNull().alias("present")))
    total = rows.agg(F.sum("size_mb").alias("size_mb")).select(
        F.lit("TOTAL").alias("file_name"), F.coalesce("size_mb", F.lit(0.0)).alias("size_mb"),
        F.lit(True).alias("present"))
    return rows.unionByName(total)
