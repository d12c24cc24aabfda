"""Approximate profiles for very large loads: HyperLogLog++ distinct counts and
Greenwald-Khanna percentiles, both merged from per-partition sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches; 1% keeps
# estimates well inside a 5% error bound.
DEFAULT_RSD = 0.01


# Log2 of the buckets in a product's sketch: errors of about 1%, and little memory for rare products.
REACH_BITS = 14


def product_reach(lines_enriched: DataFrame, bits: int = REACH_BITS) -> DataFrame:
    """Exact lines and estimated distinct users and orders per product.
    Estimates are capped at the line count, which bounds them from above."""
    agg = lines_enriched.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", bits)).alias("_u"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", bits)).alias("_o"))
    return agg.select("product_id", "lines", F.least("_u", "lines").alias("approx_users"),
                      F.least("_o", "lines").alias("approx_orders"))


def cardinality_profile(orders: DataFrame, lines: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Exact row counts and estimated distinct orders, users and products."""
    o = orders.agg(F.count(F.lit(1)).alias("row_count"),
                   F.approx_count_distinct("order_id", rsd).alias("distinct_orders"),
                   F.approx_count_distinct("user_id", rsd).alias("distinct_users")).select(
        F.lit("grocery_orders").alias("table_name"), "row_count", "distinct_orders", "distinct_users",
        F.lit(None).cast("long").alias("distinct_products"))
    ln = lines.agg(F.count(F.lit(1)).alias("row_count"),
                   F.approx_count_distinct("order_id", rsd).alias("distinct_orders"),
                   F.approx_count_distinct("product_id", rsd).alias("distinct_products")).select(
        F.lit("order_lines").alias("table_name"), "row_count", "distinct_orders",
        F.lit(None).cast("long").alias("distinct_users"), "distinct_products")
    return o.unionByName(ln)


def percentiles(measures: dict[str, DataFrame], probs: Sequence[float] = (0.5, 0.9, 0.99),
                accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of one numeric column per input (``measure -> df``
    with a single column).  Rank error is at most n / ``accuracy``, and every
    answer is a value of the column."""
    parts = []
    for name, df in measures.items():
        c = df.columns[0]
        q = df.agg(F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias("_q"))
        parts.append(q.select(F.lit(name).alias("measure"),
                              F.posexplode("_q").alias("_i", "value"))
                     .select("measure", F.element_at(F.array(*[F.lit(float(p)) for p in probs]),
                                                     F.col("_i") + 1).alias("percentile"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
