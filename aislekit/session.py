"""Spark session settings and the shared folder for written tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are written for: adaptive execution re-plans joins and
# partition counts at runtime, splits skewed shuffle partitions, and Arrow
# carries the few pandas hand-offs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Remove checkpoint files of intermediate tables once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "aislekit",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster, leave ``master`` to spark-submit and size
    ``shuffle_partitions`` so one partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or a directory already given to
    ``SparkContext.setCheckpointDir``).  Jobs never fall back to a local
    temporary folder: on a cluster that would not be visible to executors.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            value = current.rsplit("/", 1)[0]
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs "
            "that write tables")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared folder of the session."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def dataset_tag(data_dir: str) -> str:
    """A folder-safe name for an input folder: its last part, for readers, and a hash of the whole path,
    so outputs of different inputs never mix."""
    path = data_dir.rstrip("/")
    name = re.sub(r"[^A-Za-z0-9.-]+", "_", path.rsplit("/", 1)[-1]).strip("_") or "data"
    return f"{name[-60:]}-{sha256(path.encode()).hexdigest()[:16]}"


WORKSPACE_CONF = "spark.aislekit.workspace"
INTERMEDIATES = "intermediates"


def workspace(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder where jobs over ``data_dir`` write their tables, checkpoints and models.

    ``<spark.checkpoint.dir>/aislekit/<input tag>/...`` unless the session sets
    ``spark.aislekit.workspace`` to another shared folder.  Jobs rerun over the
    same input reuse it: tables are replaced and streams resume.
    """
    return "/".join([_workspace_root(spark), dataset_tag(data_dir), *parts])


def _workspace_root(spark: SparkSession) -> str:
    return (spark.conf.get(WORKSPACE_CONF, None) or f"{checkpoint_root(spark)}/aislekit").rstrip("/")


_NOTES: list[list[str]] = []


@contextmanager
def noting_folders() -> Iterator[list[str]]:
    """A list of the folders that this process writes meanwhile: table versions, snapshots and intermediate copies."""
    notes: list[str] = []
    _NOTES.append(notes)
    try:
        yield notes
    finally:
        _NOTES[:] = [n for n in _NOTES if n is not notes]


# Whether Spark removes a query's shuffle files when the query ends, not some time after its last reference has gone.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def writing_folder(spark: SparkSession, path: str) -> Iterator[None]:
    """Notes a new folder once its write has ended or failed.

    The write's shuffle files go when it ends, since later steps start from the folder.  A job of many steps thus
    takes the disk of its largest step, not of all together.
    """
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
        for notes in _NOTES:
            notes.append(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared workspace and read back.

    Later steps start from these files, also after an executor is lost, read only the columns they need,
    and know the table's size, so that Spark's own threshold decides whether joins broadcast it.  The
    folders, ``intermediates/<name>-<id>``, may be deleted once the job's result has been read; builds of stored
    tables remove their own (see ``sources.retention``).
    """
    path = f"{_workspace_root(df.sparkSession)}/{INTERMEDIATES}/{name}-{new_run_id()}"
    with writing_folder(df.sparkSession, path):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Lines that one task sorts and groups in memory; a few hundred bytes each.
ROWS_PER_TASK = 1_000_000


def parts_for(spark: SparkSession, rows: int) -> int | None:
    """In how many parts to deal out ``rows`` so that each is sorted and grouped in memory, or None if Spark's own
    choice does.

    Spark merges small parts by their compressed size, and ids and counts take ten times that in memory: merged
    parts of a large table are written to disk and read again at every sort.
    """
    parts = -(-rows // ROWS_PER_TASK)
    if parts <= spark.sparkContext.defaultParallelism:
        return None
    return max(parts, int(spark.conf.get("spark.sql.shuffle.partitions")))


def dealt_by(df: DataFrame, key: str, parts: int | None = None) -> DataFrame:
    """``df`` dealt out by ``key``, in ``parts`` parts if given (see ``parts_for``)."""
    return df.repartition(parts, key) if parts else df.repartition(key)


def stored_by(df: DataFrame, name: str, key: str, parts: int | None = None) -> DataFrame:
    """``stored``, in buckets of ``key``: later groups, windows and joins by that column need no shuffle.

    Rows that were dealt out in a given number of parts are stored in as many buckets.

    Spark writes buckets through its catalog only.  The entry is removed at once; the files stay, as the entry
    only points at them.
    """
    spark, run = df.sparkSession, new_run_id()
    path, table = f"{_workspace_root(spark)}/{INTERMEDIATES}/{name}-{run}", f"{name}_{run}"
    buckets = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with writing_folder(spark, path):
        df.write.bucketBy(buckets, key).sortBy(key).option("path", path).format("parquet").saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE `{table}`")
    return rows


# Size up to which a lookup table is sent to every executor: millions of products' ids, or a million with all names.
LOOKUP_BYTES = 256_000_000


def lookup(df: DataFrame) -> DataFrame:
    """A stored table of ids or names, sent to every executor that joins it unless it is too large, whatever the
    session's threshold.

    The rows that it is joined to then stay where they are, which is worth more than the copies cost.  Pass only
    the columns that are needed, as the size is reckoned from them.
    """
    width = 16 + sum(24 if kind == "string" else 8 for _, kind in df.dtypes)
    return F.broadcast(df) if df.count() * width <= LOOKUP_BYTES else df


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
