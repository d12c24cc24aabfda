"""Seeded samples and splits, and checks of a shopper sample.

Every draw hashes a stable key with the seed and a salt (see
``expressions.hash_unit``), so a sample does not change with partitioning
or reruns, and different salts give independent draws: the 10% line sample
is not confined to one side of the 80/20 split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.functions import expressions as X


def sampled_users(orders: DataFrame, fraction: float = 0.21, seed: int = 42) -> DataFrame:
    """Distinct ``user_id`` values (null is one value), each kept with probability ``fraction``."""
    users = orders.select("user_id").distinct()
    return users.filter(X.keep_with_probability(fraction, seed, "users", "user_id"))


def sample_by_user(orders: DataFrame, lines: DataFrame, fraction: float = 0.21, seed: int = 42,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Cluster sample: every line of every order of a random set of shoppers.

    Orders are kept by hashing their user, so no set of users is collected or
    joined; a semi-join keeps lines once however often their header repeats.
    Lines of orders without a header are dropped.  ``keep`` names further columns
    of the lines to carry along.
    """
    keep_orders = (orders.filter(X.keep_with_probability(fraction, seed, "users", "user_id"))
                   .select("order_id"))
    return (lines.join(keep_orders, "order_id", "left_semi")
            .select("order_id", "product_id", "add_to_cart_order", "reordered",
                    F.lit(int(seed)).alias("sampling_seed"), F.lit(float(fraction)).alias("sampling_fraction"), *keep))


def sample_size(sample: DataFrame, users: DataFrame) -> DataFrame:
    """One row: sampled shoppers, and the orders and lines kept for them."""
    return sample.agg(F.count_distinct("order_id").alias("sampled_orders"), F.count(F.lit(1)).alias("sampled_lines")) \
        .select(users.agg(F.count(F.lit(1))).scalar().alias("sampled_users"), "sampled_orders", "sampled_lines")


def sampling_plan(orders: DataFrame, lines: DataFrame, ideal: float = 7e6, low: float = 5e6,
                  high: float = 1e7, retry_factor: float = 1.1) -> DataFrame:
    """Shopper fraction that would give about ``ideal`` lines; retried with
    ``retry_factor * ideal`` when the expected size falls below ``low``."""
    total_lines = lines.agg(F.count(F.lit(1))).scalar()
    base = orders.agg(F.count_distinct("user_id").alias("total_users")).select(
        total_lines.alias("total_lines"), "total_users")
    mean = X.ratio("total_lines", "total_users", None)

    def plan(target: float):
        frac = F.least(F.lit(1.0), X.ratio(F.lit(target), "total_lines", 1.0))
        users = F.floor(F.col("total_users") * frac).cast("long")
        return frac, users, users * mean

    f1, u1, e1 = plan(ideal)
    f2, u2, e2 = plan(ideal * retry_factor)
    retry = e1 < F.lit(low)
    out = base.select("total_lines", "total_users", mean.alias("mean_lines_per_user"),
                      F.when(retry, f2).otherwise(f1).alias("fraction"),
                      F.when(retry, u2).otherwise(u1).alias("users_to_sample"),
                      F.when(retry, e2).otherwise(e1).alias("expected_lines"))
    return out.withColumn("within_target", F.col("expected_lines").between(low, high))


def user_sample_checks(orders: DataFrame, lines: DataFrame, sample: DataFrame, users: DataFrame,
                       low: float = 5e6, high: float = 1e7) -> DataFrame:
    """Size, user and product coverage, complete histories and basket drift of a sample.

    ``users`` are the shoppers that were drawn.  An order id whose headers name several shoppers counts
    for each of them, and once in the numbers of lines and orders.
    """
    order_users = orders.select("order_id", "user_id").dropna().distinct()
    all_orders = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    smp_orders = sample.groupBy("order_id").agg(F.count(F.lit(1)).alias("_slines"))
    per_order = all_orders.join(smp_orders, "order_id", "left")
    per_user = per_order.join(order_users, "order_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.count("_slines").alias("_sorders"))
    drawn = users.dropna().select("user_id", F.lit(True).alias("_drawn"))
    shoppers = per_user.join(drawn, "user_id", "left").agg(F.struct(
        F.count(F.lit(1)).alias("users_with_lines"), F.count("_drawn").alias("sampled_users"),
        F.count_if(F.col("_drawn") & (F.col("_sorders") == F.col("_orders"))).alias("complete_users"))).scalar()
    totals = per_order.agg(
        F.sum("_lines").alias("lines"), F.coalesce(F.sum("_slines"), F.lit(0)).alias("sampled_lines"),
        F.count(F.lit(1)).alias("orders"), F.count("_slines").alias("sampled_orders"))
    totals = totals.withColumn("_shoppers", shoppers).select("*", "_shoppers.*")
    products = lines.agg(F.count_distinct("product_id")).scalar()
    sampled_products = sample.agg(F.count_distinct("product_id")).scalar()
    drift = F.abs(X.ratio("sampled_lines", "sampled_orders", 0.0) - X.ratio("lines", "orders", 0.0))
    complete = X.pct("complete_users", "sampled_users")
    checks = [
        ("line_reduction_pct", X.pct(F.col("lines") - F.col("sampled_lines"), "lines"),
         F.col("sampled_lines").between(low, high)),
        ("user_coverage_pct", X.pct("sampled_users", "users_with_lines"), F.lit(True)),
        ("product_coverage_pct", X.pct(sampled_products, products), F.lit(True)),
        ("journey_completeness_pct", complete, complete == 100.0),
        ("basket_size_drift", drift, drift < 1.0),
    ]
    pairs = []
    for name, value, passed in checks:
        pairs += [F.lit(name), value.cast("double"), passed]
    return totals.select(F.stack(F.lit(len(checks)), *pairs).alias("check_name", "value", "passed"))


def line_sample(df: DataFrame, key: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (lines, not orders)."""
    return df.filter(X.keep_with_probability(fraction, seed, "rows", key))


def split(df: DataFrame, key: str, weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
          names: Sequence[str] = ("train", "test")) -> DataFrame:
    """Assign every row to one part at random with the given weights (not
    stratified, not grouped by shopper); adds a ``split`` column."""
    total = float(sum(weights))
    u = X.hash_unit(seed, "split", key)
    expr = None
    edge = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        edge += w / total
        expr = F.when(u < edge, name) if expr is None else expr.when(u < edge, name)
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])
    return df.withColumn("split", expr)
