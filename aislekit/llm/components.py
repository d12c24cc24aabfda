"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.common import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Every linked id with the smallest id reachable from it: columns ``id`` and ``component_id``.

    Each round hangs the larger neighbours of every id below its smallest neighbour, then the smaller
    ones; the links end as stars around the smallest ids.  The number of rounds grows with the
    logarithm of the number of ids.  Minima are pre-aggregated before the shuffle, joins on a hub are
    split by adaptive execution, and nothing but a row count and a checksum reaches the driver.
    Null ids and links of an id with itself are ignored; no links give an empty table.
    """
    edges = links.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v")).where("u <> v")
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = stored(edges, "links")
    seen = _state(edges)
    while seen[0]:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = stored(small.select("e.*").where("u <> v").distinct(), "links")
        now = _state(edges)
        if now == seen:
            break
        seen = now
    stars = edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    return stars.union(edges.select("v", "v").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def spanning_links(number: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the links between rows ``a`` and ``b`` of one task, as few as hold their groups together:
    from each row's ``number`` to the smallest of its group."""
    order = np.argsort(number)
    group = np.argsort(order)
    while len(a):
        low = np.minimum(group[a], group[b])
        before = group.copy()
        np.minimum.at(group, a, low)
        np.minimum.at(group, b, low)
        group = group[order][group]  # jump to what the smallest member has reached
        if (group == before).all():
            break
    smallest = number[order][group]
    apart = smallest != number
    return number[apart], smallest[apart]
