"""Near-duplicate vectors by collision counting on one-dimensional projections.

Two close vectors have close shadows on nearly every random line, two unrelated ones only on some.
A pair is therefore checked exactly when it meets inside query-centred windows on enough lines.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.common import stored
from aislekit.llm.components import connected_components, spanning_links

LINES = 16
# Vectors compared with each other at once; larger groups are dealt out as pairs of blocks.
BLOCK = 1024
# A linked pair is missed with at most this probability.
MISS = 1e-4


def calibrate(least_cosine: float, lines: int = LINES, miss: float = MISS) -> tuple[float, int]:
    """Window half-width and number of collisions that every pair at the threshold reaches, but for ``miss``.

    On a random line, the shadows of two unit vectors differ by a normal variable with the standard
    deviation of their distance.  The width is chosen so that unrelated vectors reach the count least often.
    """
    def at_least(k: int, p: float) -> float:
        return sum(math.comb(lines, i) * p**i * (1 - p) ** (lines - i) for i in range(k, lines + 1))

    near, far = math.sqrt(2 * (1 - least_cosine)), math.sqrt(2)
    best = (2.0, 0.0, 0)
    for step in range(4, 40):
        width = near * step / 10
        p, q = math.erf(width / near / math.sqrt(2)), math.erf(width / far / math.sqrt(2))
        count = max((k for k in range(lines + 1) if at_least(k, p) >= 1 - miss), default=0)
        best = min(best, (at_least(count, q), width, count))
    return best[1], best[2]


def link_vectors(vectors: DataFrame, least_cosine: float = 0.93, lines: int = LINES, seed: int = 17) -> DataFrame:
    """Every vector (vec_id, embedding, label) with n_links, component_id and kept.

    Vectors of one label link if their cosine in double precision is at least ``least_cosine``.  Null
    labels, and vectors that are null, zero or hold null or non-finite components, link with nothing;
    so do vectors of different lengths.  Equal vectors are compared once and counted as often as they
    occur.  No pair leaves its task: tasks return numbers of links and the few links that hold their
    groups together.  Within a label the windows of all lines bound the work only by a constant factor,
    so its growth is that of pairs of blocks; a finer label keeps it small.
    """
    ids = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("v"))
    sound = F.expr("size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(v, x -> x <> 0)")
    valid = ids.where("label is not null and v is not null").where(sound)
    distinct = valid.groupBy("label", "v").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("size", F.size("v")), "vectors")
    # Blocks of about equal size by a hash; every two blocks of a label and length meet in one task.
    groups = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = distinct.join(groups, ["label", "size"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = dealt.select("label", "size", "block", "vec_id", "copies", "v", other)
    met = met.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    width, count = calibrate(least_cosine, lines)

    def compare(table: pa.Table) -> pa.Table:
        v = table["v"].combine_chunks()
        x = v.flatten().to_numpy().reshape(len(v), -1)
        x = x / np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        order = np.argsort(table["block"].to_numpy(), kind="stable")
        x, number, copies = x[order], table["vec_id"].to_numpy()[order], table["copies"].to_numpy()[order]
        blocks = table["block"].to_numpy()[order]
        inner = blocks[0] == blocks[-1]
        same = table["low"][0].as_py() == table["high"][0].as_py()
        if inner and not same:  # the other block is empty
            return _links([], [], [], [])
        half = 0 if same else int(np.searchsorted(blocks, blocks[-1]))
        directions = np.random.default_rng(seed).standard_normal((x.shape[1], lines))
        a, b = collisions(x @ directions, half, width, count)
        cosine = np.einsum("ij,ij->i", x[a], x[b])
        a, b = a[cosine >= least_cosine], b[cosine >= least_cosine]
        n = np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
        linked = np.flatnonzero(n)
        u, w = spanning_links(number, a, b)
        return _links(number[linked], n[linked].astype("i8"), u, w)

    found = stored(met.groupBy("label", "size", "low", "high").applyInArrow(compare, "vec_id long, n long, other long"), "vector-links")
    copied = distinct.select("label", "v", F.col("vec_id").alias("first_id"), "copies")
    to_first = valid.join(copied.where("copies > 1"), ["label", "v"]).select("vec_id", "first_id", F.col("copies") - 1)
    alone = distinct.where("copies = 1").select("vec_id", F.col("vec_id").alias("first_id"), F.lit(0).cast("long").alias("own"))
    members = stored(to_first.toDF("vec_id", "first_id", "own").union(alone), "vector-copies")
    degree = found.where("n is not null").groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("other is not null"), "vec_id", "other").withColumnRenamed("id", "first_id")
    linked = members.join(degree, "first_id", "left").join(groups, "first_id", "left")
    linked = linked.select("vec_id", (F.col("own") + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    out = ids.select("vec_id").join(linked, "vec_id", "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
                      (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def collisions(shadows: np.ndarray, half: int, width: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that meet in the windows of at least ``count`` lines.

    ``half`` parts two blocks that are compared with each other; 0 compares all rows.  On each line the
    rows are sorted, and the window around a query is a stretch of that order, found by bisection.
    """
    n, lines = shadows.shape
    queries = half or n
    left, right = [], []
    lows = []
    for k in range(lines):
        line = shadows[half:, k]
        order = np.argsort(line)
        mine = shadows[:queries, k]
        lows.append((order, np.searchsorted(line[order], mine - width), np.searchsorted(line[order], mine + width, "right")))
    met = np.empty(n - half, np.uint8)
    for q in range(queries):
        met[:] = 0
        for order, low, high in lows:
            met[order[low[q]:high[q]]] += 1
        hits = np.flatnonzero(met >= count)
        if not half:
            hits = hits[hits > q]
        if len(hits):
            left.append(np.full(len(hits), q))
            right.append(hits + half)
    none = np.zeros(0, np.int64)
    return np.concatenate(left or [none]), np.concatenate(right or [none])


def _links(number, n, u, w) -> pa.Table:
    return pa.table({"vec_id": pa.array([*number, *u], pa.int64()), "n": pa.array([*map(int, n), *[None] * len(u)], pa.int64()),
                     "other": pa.array([*[None] * len(number), *map(int, w)], pa.int64())})
