"""Helpers shared by the corpus operators: reading tables, bounded Arrow slices and word hashing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.session import checkpoint_root, new_run_id

# Text bytes handled at once inside a task; one longer document is handled alone.
SLICE_BYTES = 4 << 20
# Bytes whose words are hashed together, small enough to stay in the processor's cache.
HASH_BYTES = 1 << 19

# Size of the bitmap by which rows are sifted before a join.
FILTER_BITS = 1 << 26

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters and digits, for words without their punctuation.
_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Cuts the lineage, so a lost executor costs a re-read and not a recomputation, and gives Spark the
    true size of the table for its join choices.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/aislekit-{name}-{new_run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def likely_among(df: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows of ``df`` that may have one of the ``ids``; some others stay, so a join must follow.

    Spares the join the shuffle of most large rows.  The ids become a bitmap of at most FILTER_BITS
    (8 MB), whatever their number; with very many ids it merely lets more rows through.
    """
    bit = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(FILTER_BITS))
    bits = ids.select(bit.alias("_bit")).groupBy(F.floor(F.col("_bit") / 32768).alias("_part")).agg(F.bitmap_construct_agg(F.col("_bit") % 32768).alias("_map"))
    marked = df.withColumn("_bit", bit).withColumn("_part", F.floor(F.col("_bit") / 32768)).join(F.broadcast(bits), "_part")
    byte = F.conv(F.hex(F.expr("substring(_map, cast(_bit % 32768 div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return marked.where(byte.bitwiseAND(F.expr("shiftleft(1, cast(_bit % 8 as int))")) != 0).select(df.columns)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES, rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` text bytes (or one row) and, if given, at most ``rows`` rows."""
    for batch in batches:
        sizes = np.cumsum(_lengths(batch.column(text)))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
            stop = min(stop, start + rows) if rows else stop
            yield batch.slice(start, stop - start)
            start = stop


def _lengths(column: pa.Array) -> np.ndarray:
    offsets = _offsets(column)
    return np.diff(offsets)


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    if not len(column):
        return np.zeros(1, np.int64)
    return np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without copying, and each row's offsets; nulls are empty."""
    offsets = _offsets(column)
    data = column.buffers()[2] if len(column) else None
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)
    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


@lru_cache(2)
def _letters(fold_case: bool) -> np.ndarray:
    """A random 64-bit value for each byte; upper-case ASCII letters share their lower-case value if asked."""
    out = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        out[65:91] = out[97:123]
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a text column, and the word offsets of each row.

    Words are runs of bytes other than ASCII white space, or if ``plain`` of bytes other than ASCII marks
    and white space.  The hash is a polynomial in the bytes,
    taken from running sums, so no Python code runs per word.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~(_MARK if plain else _SPACE)[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1] | cut[1:-1]
    last[:-1] &= ~word[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    out = np.empty(len(starts), np.uint64)
    letters = _letters(fold_case)
    k = 0
    while k < len(starts):
        lo = starts[k]
        stop = max(k + 1, int(np.searchsorted(ends, lo + HASH_BYTES, "right")))
        hi = ends[stop - 1]
        power, inverse = _powers(max(HASH_BYTES, 1 << int(hi - lo - 1).bit_length()))
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(letters[data[lo:hi]] * power[:hi - lo], out=sums[1:])
        s, e = starts[k:stop] - lo, ends[k:stop] - lo
        out[k:stop] = (sums[e] - sums[s]) * inverse[s]
        k = stop
    return mix(out), np.searchsorted(starts, offsets)


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words; shorter by ``size - 1`` than ``words``."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + words[i:i + n]
    return mix(out)
