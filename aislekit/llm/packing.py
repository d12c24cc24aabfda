"""Packing documents into fixed-length training sequences by exact complements, then best fit.

Where a piece goes depends only on its length and on how many pieces have each length.  The plan is
therefore made from a histogram of at most ``capacity`` lengths, however many documents there are, and
Spark gives each piece its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislekit.llm.common import slices, stored
from aislekit.llm.encoding import CACHE_WORDS, encoder

CAPACITY = 2048


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = CAPACITY, keep_ids: bool = False,
                 remembered: int = CACHE_WORDS) -> DataFrame:
    """Documents as token pieces of at most ``capacity``: doc_id, piece, start, length, ids_crc32 (and ids).

    Every document ends with ``end_id``; a null text has only that.  Longer documents are cut into full
    pieces behind a first one that takes the rest.  Other columns are ignored.  Workers that remember fewer
    words (``remembered``) take less memory, some 0.2 KB a word, and more time.
    """
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * keep_ids
    end = np.uint32(end_id).tobytes()

    def cut(batches):
        for batch in slices(batches, most=1 << 20):
            rows: list[list] = [[] for _ in range(5 + keep_ids)]
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder(vocabulary, remembered).encode(batch["text"].to_pylist())):
                ids += end
                n, start, piece = len(ids) // 4, 0, 0
                while start < n:
                    size = (n - start) % capacity or capacity
                    part = ids[4 * start:4 * (start + size)]
                    for out, v in zip(rows, (doc, piece, start, size, zlib.crc32(part), np.frombuffer(part, "<u4"))):
                        out.append(v)
                    start, piece = start + size, piece + 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows, types)], [c.split()[0] for c in columns.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, columns)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: (length, first rank, last rank, first sequence, offset).

    The pieces of that length with these ranks go to consecutive sequences, all at the same offset.
    From the longest length down, the gap it leaves is looked up among the sums of one, two and three
    available lengths, and each combination that fills it exactly is used as often as the counts allow.
    What finds no exact complement goes, longest first, where it leaves the smallest gap.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used, slots, sequences = Counter(), [], 0

    def place(length: int, n: int, first: int, offset: int) -> None:
        slots.append((length, used[length], used[length] + n - 1, first, offset))
        used[length] += n

    pair_sums = None
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1  # its own first piece is not a complement
            if pair_sums is None:
                there = np.fft.rfft(left > 0, 4 * capacity)
                pair_sums = np.fft.irfft(there * there, 4 * capacity)[:capacity + 1] > 0.5
            parts = _complement(left, pair_sums, capacity - longest)
            left[longest] += 1
            if parts is None:
                break
            need = Counter((longest, *parts))
            n = int(min(left[k] // v for k, v in need.items()))
            if not n:  # a length would be needed more often than it is left
                break
            offset = 0
            for k in (longest, *parts):
                place(k, n, sequences, offset)
                offset += k
            for k, v in need.items():
                left[k] -= n * v
                if left[k] <= v:
                    pair_sums = None
            sequences += n

    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by gap: first sequence and number
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                each = min(n, capacity // length)
                new = n // each
                for k in range(each):
                    place(length, new, sequences, k * length)
                gaps[capacity - each * length].append((sequences, new))
                sequences, n = sequences + new, n - each * new
                continue
            first, there = gaps[gap].pop()
            fit = min(n, there)
            place(length, fit, first, capacity - gap)
            gaps[gap - length].append((first, fit))
            if there > fit:
                gaps[gap].append((first + fit, there - fit))
            if not gaps[gap]:
                del gaps[gap]
            n -= fit
    return slots


def _complement(left: np.ndarray, pair_sums: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths with the sum ``gap``."""
    if not gap:
        return ()
    if left[gap]:
        return (gap,)
    pair = _pair(left, gap)
    if pair:
        return pair
    for a in np.flatnonzero((left[1:gap] > 0) & pair_sums[gap - 1:0:-1])[::-1] + 1:
        left[a] -= 1
        pair = _pair(left, gap - int(a))
        left[a] += 1
        if pair:
            return (int(a), *pair)
    return None


def _pair(left: np.ndarray, total: int) -> tuple[int, int] | None:
    low = left[1:total // 2 + 1]
    found = np.flatnonzero((low > 0) & (left[total - 1:total - 1 - len(low):-1] > 0)) + 1 if len(low) else []
    for a in found:
        if 2 * a != total or left[a] > 1:
            return int(total - a), int(a)
    return None


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (a stored table with doc_id, piece, length) with sequence_id and offset.

    Ranks within a length are counted in salted groups, so a length shared by a third of all pieces is
    numbered by many tasks.  The plan has a few rows for each possible length and is small at any size
    of input.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    groups = salted.groupBy("length", "_salt").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    slots = plan_sequences(counts, capacity)
    plan = spark.createDataFrame(slots, "length long, _first long, _last long, _sequence long, offset long")
    order = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    ranked = salted.withColumn("_rank", F.row_number().over(order) - 1).join(groups, ["length", "_salt"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    placed = ranked.join(F.broadcast(plan), (ranked.length == plan.length) & ranked["_rank"].between(plan["_first"], plan["_last"])).drop(plan.length)
    return placed.withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_first")).select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = CAPACITY, remembered: int = CACHE_WORDS) -> DataFrame:
    """Token pieces of whole documents with their places in sequences of at most ``capacity`` ids."""
    return pack(stored(token_pieces(docs, vocabulary, end_id, capacity, remembered=remembered), "pieces"), capacity)
