"""Layer tables, versioned snapshots and clustered rewrites, stored as Parquet.

A ``TableStore`` keeps tables at ``<root>/<layer>/<name>/<version>``.  Every
write makes a new version, and readers take the newest one with a ``_SUCCESS``
marker, which Spark writes last.  The marker thus publishes the whole table in
one switch: a failed write leaves the version before it readable, and results
still being read from that version stay valid.  Versions that nobody reads any
more may be deleted.  Build markers (``_BUILD_<run id>``) let a stopped build
resume at the first table it had not finished.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislekit.session import writing_folder


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (file-system metadata only)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()
                  and not s.getPath().getName().startswith(("_", ".")))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Files below ``path`` as relative paths with their sizes and modification times (file-system metadata
    only), without those that have a part starting with ``_`` or ``.``."""
    fs, p = _fs(spark, path)
    root, out, files = fs.makeQualified(p).toUri().getPath(), [], fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath().toUri().getPath()[len(root):].strip("/")
        if not any(part.startswith(("_", ".")) for part in name.split("/")):
            out.append((name, status.getLen(), status.getModificationTime()))
    return out


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


# When a row of a cleaned or feature table was made.
PROCESSING_TIME = "processing_time"


class TableStore:
    """Parquet tables grouped in layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        """Folder of all versions of a table."""
        return f"{self.root}/{layer}/{name}"

    def new_version(self, layer: str, name: str) -> str:
        """Folder for a version that is newer than all before it."""
        return f"{self.path(layer, name)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def current(self, layer: str, name: str) -> str | None:
        """Folder of the newest finished version, if there is one."""
        base = self.path(layer, name)
        versions = (f"{base}/{v}" for v in reversed(list_dirs(self.spark, base)) if re.match(r"v\d{20}-", v))
        return next((v for v in versions if path_exists(self.spark, f"{v}/_SUCCESS")), None)

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None,
              run_id: str | None = None) -> DataFrame:
        """Replace ``layer.name`` with ``df`` and return the stored table."""
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = self.new_version(layer, name)
        with writing_folder(self.spark, path):
            writer.parquet(path)
        if run_id:
            touch(self.spark, f"{path}/_BUILD_{run_id}")
        return self.spark.read.parquet(path)

    def write_processed(self, df: DataFrame, layer: str, name: str, run_id: str | None = None) -> DataFrame:
        """``write`` with a column ``processing_time``, which the returned table leaves out."""
        return self.write(df.withColumn(PROCESSING_TIME, F.current_timestamp()), layer, name, run_id=run_id).drop(PROCESSING_TIME)

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.current(layer, name)
        if path is None:
            raise FileNotFoundError(f"no finished version of {layer}.{name} under {self.root}")
        return self.spark.read.parquet(path)

    def is_complete(self, layer: str, name: str, run_id: str | None = None) -> bool:
        """Whether the table has a finished version, made by build ``run_id`` if given."""
        path = self.current(layer, name)
        return path is not None and (run_id is None or path_exists(self.spark, f"{path}/_BUILD_{run_id}"))

    def tables(self, layer: str) -> list[str]:
        return [t for t in list_dirs(self.spark, f"{self.root}/{layer}") if self.is_complete(layer, t)]

    def register(self, layer: str, database: str | None = None) -> list[str]:
        """Expose the finished tables of a layer in the session catalog as
        ``<database>.<table>`` (database ``<layer>_db`` by default), created if
        absent and pointing at the stored files, so SQL users can query them."""
        db = database or f"{layer}_db"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{layer}'")
        names = []
        for t in self.tables(layer):
            full = f"`{db}`.`{t}`"
            self.spark.sql(f"DROP TABLE IF EXISTS {full}")
            self.spark.catalog.createTable(f"{db}.{t}", path=self.current(layer, t), source="parquet")
            names.append(f"{db}.{t}")
        return names


def layer_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns per table of a layer, and a TOTAL row.  The per-table
    counts are one union of global aggregates, so a single job scans them."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"))
        for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    total = out.agg(F.sum("row_count").cast("long").alias("row_count")).select(
        F.lit("TOTAL").alias("table_name"), "row_count", F.lit(None).cast("int").alias("column_count"))
    return out.unionByName(total)


# ---------------------------------------------------------------- snapshots

def write_snapshot(df: DataFrame, path: str, version: int) -> None:
    """Store ``df`` as snapshot ``version``.  Only that version's partition is
    replaced (dynamic partition overwrite); earlier versions stay as they were."""
    with writing_folder(df.sparkSession, snapshot_folder(path, version)):
        (df.withColumn("loaded_at", F.current_timestamp())
         .withColumn("snapshot_version", F.lit(int(version)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_version").parquet(path))


def snapshot_folder(path: str, version: int) -> str:
    return f"{path}/snapshot_version={int(version)}"


def read_snapshot(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Rows of one snapshot version, or of the latest when ``version`` is None.
    The version filter prunes partitions, so only that version's files are read."""
    df = spark.read.parquet(path)
    if version is None:
        latest = df.agg(F.max("snapshot_version")).scalar()
        return df.filter(F.col("snapshot_version") == latest).drop("snapshot_version", "loaded_at")
    return df.filter(F.col("snapshot_version") == int(version)).drop("snapshot_version", "loaded_at")


def snapshot_history(spark: SparkSession, path: str) -> DataFrame:
    """Version, row count and load time per stored snapshot."""
    return (spark.read.parquet(path).groupBy("snapshot_version")
            .agg(F.count(F.lit(1)).alias("row_count"), F.max("loaded_at").alias("loaded_at"))
            .select(F.col("snapshot_version").cast("int"), "row_count", "loaded_at"))


# ---------------------------------------------------------------- clustering

def _scaled_bits(df: DataFrame, col: str, bits: int) -> tuple[DataFrame, str]:
    """Map ``col`` to an integer in [0, 2^bits): numbers by their min-max position,
    strings by the rank of their distinct value (the distinct table is small)."""
    name = f"_z_{col}"
    dtype = dict(df.dtypes)[col]
    if dtype == "string":
        values = df.select(col).distinct()
        ranked = values.withColumn("_r", F.dense_rank().over(Window.orderBy(F.col(col).asc_nulls_first())) - 1)
        top = ranked.agg(F.max("_r")).scalar()
        scaled = F.floor(F.col("_r") * F.lit(2 ** bits) / (top + 1)).cast("long")
        df = df.join(ranked.withColumn(name, scaled).drop("_r"), col, "left")
        return df.withColumn(name, F.coalesce(F.col(name), F.lit(0))), name
    lo = df.agg(F.min(col)).scalar()
    hi = df.agg(F.max(col)).scalar()
    span = (hi.cast("double") - lo.cast("double") + F.lit(1.0))
    scaled = F.floor((F.col(col).cast("double") - lo.cast("double")) * F.lit(float(2 ** bits)) / span).cast("long")
    return df.withColumn(name, F.coalesce(scaled, F.lit(0))), name


def zorder_key(x: str, y: str, bits: int = 20) -> F.Column:
    """Interleave the low ``bits`` bits of two non-negative integer columns
    (bit i of x goes to 2i, of y to 2i + 1), so both keys weigh alike."""
    key = F.lit(0).cast("long")
    for i in range(bits):
        key = key.bitwiseOR(F.shiftleft(F.col(x).bitwiseAND(F.lit(1 << i)), i)) \
                 .bitwiseOR(F.shiftleft(F.col(y).bitwiseAND(F.lit(1 << i)), i + 1))
    return key


def clustered_write(df: DataFrame, cols: tuple[str, str], path: str, files: int, bits: int = 20,
                    names: DataFrame | None = None) -> None:
    """Rewrite ``df`` into ``files`` files clustered on two columns by Z-order.

    Rows are range-partitioned on the interleaved key and sorted within each
    file, so each file holds a narrow box of both keys and Parquet min/max
    statistics let a lookup on either key skip most files.  Rows are unchanged.
    ``names`` may give columns of ``df`` that depend on one key alone, one row per value of it: its first column is
    the key.  Those columns are left out while rows are moved and sorted, and looked up afterwards.
    """
    original = df.columns
    if names is not None:
        df = df.drop(*names.columns[1:])
    df1, xa = _scaled_bits(df, cols[0], bits)
    df2, xb = _scaled_bits(df1, cols[1], bits)
    keyed = df2.withColumn("_zkey", zorder_key(xa, xb, bits))
    moved = keyed.repartitionByRange(files, "_zkey").sortWithinPartitions("_zkey")
    if names is not None:
        moved = moved.join(names, names.columns[0], "left")
    (moved.select(*original).write.mode("overwrite").parquet(path))
