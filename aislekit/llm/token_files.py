"""Token-id files: flat unsigned integers with 64-bit document offsets, ready for memory mapping.

A folder of token files holds, for each part, ``NAME.tokens`` (the ids of its documents one after
another, 16 bits each where the vocabulary allows, else 32), ``NAME.offsets`` (64-bit: where each
document starts in the part, and the part's end) and ``NAME.docs`` (64-bit document ids).  The table
``manifest`` lists the parts that count, with the position of each in the whole sequence of ids.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislekit.llm.common import slices
from aislekit.llm.encoding import encoder

MANIFEST = "first_id long, name string, width int, n_docs long, n_tokens long"


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int, wide: bool = False) -> DataFrame:
    """Encodes ``docs`` (doc_id, text) into ``folder`` in ascending doc_id order; returns the manifest.

    ``end_id`` closes every document; a null text has only that id.  ``wide`` asks for 32-bit ids, needed
    by vocabularies of more than 65,536 entries.  Documents are dealt by ranges of doc_id, so the parts
    follow each other and no task sees more than its range.  A retried task writes new files; only those
    named in the manifest count.  Parts start where the sum of the earlier parts' lengths ends.  An empty
    table gives an empty manifest.  Other columns of ``docs`` are ignored; ids must not be null.
    """
    kind = "<u4" if wide else "<u2"

    def write(batches):
        name, store, path = uuid.uuid4().hex, *fs.FileSystem.from_uri(folder)
        ends, ids, out = [np.zeros(1, np.int64)], [], None
        for batch in slices(batches, most=1 << 20):
            if out is None:
                store.create_dir(path)
                out = store.open_output_stream(f"{path}/{name}.tokens")
            coded = [np.append(np.frombuffer(x, "<u4"), np.uint32(end_id)) for x in encoder(vocabulary).encode(batch["text"].to_pylist())]
            for x in coded:
                if x.max() > np.iinfo(kind).max:
                    raise ValueError(f"id {x.max()} needs 32-bit files; pass wide=True")
                out.write(x.astype(kind).tobytes())
            ends.append(ends[-1][-1] + np.cumsum([len(x) for x in coded]))
            ids.append(batch["doc_id"].to_numpy())
        if out is not None:
            out.close()
            for what, data in (("offsets", ends), ("docs", ids)):
                with store.open_output_stream(f"{path}/{name}.{what}") as f:
                    f.write(np.concatenate(data).astype("<i8").tobytes())
            row = [int(ids[0][0]), name, np.dtype(kind).itemsize, sum(map(len, ids)), int(ends[-1][-1])]
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row[:2]] + [pa.array([row[2]], pa.int32())] + [pa.array([v]) for v in row[3:]],
                                             ["first_id", "name", "width", "n_docs", "n_tokens"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The parts with ``base``, the number of ids before each; one row per part, so one task may order them."""
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    return parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _open(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's numbers: mapped into memory where the store is a mounted file system, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), kind)


def read_token_files(spark: SparkSession, folder: str, keep_ids: bool = False) -> DataFrame:
    """One row per document: doc_id, start, n_tokens, ids_crc32 and, if asked for, its ``ids``.

    ``start`` counts the ids of all documents before it; the checksum is taken over 32-bit ids.
    """
    columns = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * keep_ids

    def read(batches):
        store, path = fs.FileSystem.from_uri(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            at = f"{path}/{part['name']}"
            tokens, ends, ids = _open(store, at + ".tokens", f"<u{part['width']}"), _open(store, at + ".offsets", "<i8"), _open(store, at + ".docs", "<i8")
            step = 10_000 if not keep_ids else 200
            for k in range(0, len(ids), step):
                spans = list(zip(ends[k:k + step], ends[k + 1:k + 1 + step]))
                arrays = [pa.array(np.array(ids[k:k + step])), pa.array([int(a) + part["base"] for a, _ in spans]), pa.array([int(b - a) for a, b in spans]),
                          pa.array([zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in spans], pa.int64())]
                if keep_ids:
                    arrays.append(pa.array([tokens[a:b].astype("i8") for a, b in spans], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in columns.split(", ")])

    parts = read_manifest(spark, folder)
    return parts.repartition(max(1, spark.read.parquet(f"{folder}/manifest").count())).mapInArrow(read, columns)
