"""Feature layer: shopper, product and shopper-by-product tables, and RFM scores.

Lines are dealt out by shopper once and reduced there, first to the (order,
product) grain and then to (user, product).  Every user- and
product-level measure is a roll-up of those two tables, so the full line table
is shuffled only once more, and distinct counts become plain counts of grouped rows.  Aggregation buffers
hold numbers only (names are attached afterwards from the catalogue), which
keeps every aggregate hash-based with map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislekit.functions import expressions as X
from aislekit.functions import ranking

USER_RFM_COLUMNS = ["user_id", "days_since_last_order", "recency_days", "total_orders",
                    "avg_days_between_orders", "total_items_ever_ordered", "avg_basket_size",
                    "rfm_recency_score", "rfm_frequency_score", "rfm_monetary_score", "rfm_segment"]

USER_FEATURE_COLUMNS = USER_RFM_COLUMNS + [
    "total_products_ordered", "unique_products_ordered", "unique_aisles_shopped",
    "unique_departments_shopped", "product_diversity_score", "total_reorders", "total_items",
    "user_reorder_ratio", "favorite_department", "favorite_aisle", "avg_order_dow", "avg_order_hour",
    "preferred_order_day_type", "preferred_order_time"]

PRODUCT_FEATURE_COLUMNS = ["product_id", "product_name", "aisle_name", "department_name",
                           "total_times_ordered", "unique_users_ordered", "unique_orders_with_product",
                           "times_reordered", "total_orders", "product_reorder_rate", "avg_cart_position",
                           "first_order_ratio", "first_order_count", "popularity_rank"]

USER_PRODUCT_FEATURE_COLUMNS = ["product_id", "user_id", "user_product_order_count", "user_product_reorders",
                                "user_product_avg_cart_position", "user_product_last_order_number",
                                "user_product_reorder_rate", "product_rank_for_user", "is_favorite_product",
                                "product_name", "aisle_name", "department_name", "product_reorder_rate"]


def order_product_facts(lines_enriched: DataFrame, order: Sequence[str] = ("order_id",)) -> DataFrame:
    """One row per (order, product): the basket as a set, with line measures.

    Everything is grouped by ``order`` first, so enriched lines that are still together by order are not
    shuffled, and stored ones are shuffled once.  Lines that lie together by shopper stay where they are with
    ``order`` user_id and order_id, as each order has one shopper.
    ``order_credit`` is 1 on exactly one product row of each order (the
    smallest id), so summing it counts distinct orders at any coarser grain.
    """
    first = F.min("product_id").over(Window.partitionBy(*order))
    shopper = [] if "user_id" in order else [F.max("user_id").alias("user_id")]
    return lines_enriched.withColumn("_first", first).groupBy(*order, "product_id").agg(
        *shopper,
        F.max("order_number").alias("order_number"),
        F.max("order_dow").alias("order_dow"),
        F.max("aisle_id").alias("aisle_id"),
        F.max("department_id").alias("department_id"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("reordered").alias("reorders"),
        F.sum("add_to_cart_order").alias("cart_sum"),
        F.count("add_to_cart_order").alias("cart_n"),
        (F.max("_first") == F.col("product_id")).cast("long").alias("order_credit"),
    )


def order_baskets(order_products: DataFrame) -> DataFrame:
    """One row per order with lines: its user, line count and distinct products."""
    return order_products.groupBy("order_id").agg(
        F.max("user_id").alias("user_id"),
        F.sum("lines").alias("basket_lines"),
        F.count(F.lit(1)).alias("distinct_products"),
    )


def user_product_facts(order_products: DataFrame, by_shopper: bool = False) -> DataFrame:
    """One row per (user, product) bought, with counts over its lines and orders.

    A shopper rarely buys a product twice within one task's orders, so combining before the shuffle would save
    nothing.  The baskets are dealt out by shopper instead, unless they lie so already (``by_shopper``), and every
    later step per shopper needs no shuffle.
    """
    dealt = order_products if by_shopper else order_products.repartition("user_id")
    return dealt.groupBy("user_id", "product_id").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("reorders").alias("reorders"),
        F.sum("cart_sum").alias("cart_sum"),
        F.sum("cart_n").alias("cart_n"),
        F.max("order_number").alias("last_order_number"),
        F.sum(F.when(F.col("order_number") == 1, F.col("lines")).otherwise(0)).alias("first_order_lines"),
        F.sum("order_credit").alias("order_credit"),
    )


def _heaviest(lines: str, name: str) -> Column:
    """The name with the most ``lines``; ties go to the smallest name and a null name competes like any value,
    ranked last."""
    return F.min(F.struct((-F.col(lines)).alias("w"), F.col(name).isNull().alias("n"), F.col(name).alias("v"))).getField("v")


def user_line_stats(user_products: DataFrame, products_enriched: DataFrame) -> DataFrame:
    """Per user with enriched lines: basket size, variety, reorders and favourites.

    Rows that are dealt out by shopper (see ``user_product_facts``) stay where they are: they are summed up by
    aisle and department, windows add the lines of each name, and one row per shopper is read off.  The
    only sets kept are a shopper's aisles and departments, of which there are few.
    """
    names = products_enriched.select("product_id", "department_name", "aisle_name", "aisle_id", "department_id")
    shelves = (user_products.join(names, "product_id", "left")
               .groupBy("user_id", "department_name", "aisle_name", "aisle_id", "department_id")
               .agg(F.sum("lines").alias("_lines"), F.count(F.lit(1)).alias("_products"),
                    F.sum("reorders").alias("_reorders"), F.sum("order_credit").alias("_orders")))
    for name in ("department_name", "aisle_name"):
        shelves = shelves.withColumn(f"_{name}_lines", F.sum("_lines").over(Window.partitionBy("user_id", name)))
    agg = shelves.groupBy("user_id").agg(
        F.sum("_lines").alias("total_items"),
        F.sum("_orders").alias("orders_with_lines"),
        F.sum("_products").alias("unique_products_ordered"),
        F.sum("_reorders").alias("total_reorders"),
        F.size(F.collect_set("aisle_id")).cast("long").alias("unique_aisles_shopped"),
        F.size(F.collect_set("department_id")).cast("long").alias("unique_departments_shopped"),
        _heaviest("_department_name_lines", "department_name").alias("favorite_department"),
        _heaviest("_aisle_name_lines", "aisle_name").alias("favorite_aisle"))
    return (agg
            .select("user_id",
                    F.col("total_items").alias("total_items_ever_ordered"),
                    X.ratio("total_items", "orders_with_lines", None).alias("avg_basket_size"),
                    F.col("total_items").alias("total_products_ordered"),
                    "unique_products_ordered", "unique_aisles_shopped", "unique_departments_shopped",
                    X.ratio("unique_products_ordered", "total_items", None).alias("product_diversity_score"),
                    F.coalesce(F.col("total_reorders"), F.lit(0)).cast("long").alias("total_reorders"),
                    "total_items",
                    X.ratio(F.coalesce(F.col("total_reorders"), F.lit(0)), "total_items", None)
                    .alias("user_reorder_ratio"),
                    "favorite_department", "favorite_aisle"))


def rfm_scores(order_stats: DataFrame, line_stats: DataFrame,
               recency_cuts: Sequence[float] = X.RECENCY_CUTS,
               frequency_cuts: Sequence[float] = X.FREQUENCY_CUTS,
               monetary_cuts: Sequence[float] = X.MONETARY_CUTS,
               recency_default: float = 7.0) -> DataFrame:
    """Recency, frequency and basket-size scores on fixed cut-offs, and the segment.

    Recency is the gap before the user's last order (not time since it).
    Frequency counts all cleaned orders, with or without lines; basket size
    averages over orders with lines.  The inner join keeps users with lines.
    Returns the RFM columns plus ``avg_order_dow`` and ``avg_order_hour``.
    """
    joined = order_stats.join(line_stats, "user_id")
    recency = F.coalesce(F.col("last_gap"), F.lit(float(recency_default)))
    r = X.score_ladder(recency, recency_cuts, higher_is_better=False)
    f = X.score_ladder("total_orders", frequency_cuts)
    m = X.score_ladder("avg_basket_size", monetary_cuts)
    return (joined.withColumns({
        "days_since_last_order": F.col("last_gap"),
        "recency_days": recency,
        "rfm_recency_score": r,
        "rfm_frequency_score": f,
        "rfm_monetary_score": m})
        .withColumn("rfm_segment", X.rfm_segment("rfm_recency_score", "rfm_frequency_score",
                                                 "rfm_monetary_score")))


def user_rfm_segments(scored: DataFrame) -> DataFrame:
    return scored.select(*USER_RFM_COLUMNS)


def user_features(scored: DataFrame) -> DataFrame:
    """The shopper feature table: RFM, variety, reorders, favourites and habits."""
    return (scored.withColumns({
        "preferred_order_day_type": X.day_type("avg_order_dow"),
        "preferred_order_time": X.time_of_day("avg_order_hour")})
        .select(*USER_FEATURE_COLUMNS))


def product_features(user_products: DataFrame, products_enriched: DataFrame) -> DataFrame:
    """The product feature table: one row per product with enriched lines.

    ``unique_users_ordered`` counts (user, product) rows and
    ``unique_orders_with_product`` sums distinct orders per user, so no
    distinct aggregate is needed.  ``popularity_rank`` numbers products by line
    count descending, ties by product id.
    """
    agg = user_products.groupBy("product_id").agg(
        F.sum("lines").alias("total_times_ordered"),
        F.count(F.lit(1)).alias("unique_users_ordered"),
        F.sum("orders").alias("unique_orders_with_product"),
        F.coalesce(F.sum("reorders"), F.lit(0)).cast("long").alias("times_reordered"),
        F.sum("cart_sum").alias("_cart_sum"),
        F.sum("cart_n").alias("_cart_n"),
        F.sum("first_order_lines").alias("first_order_count"),
    )
    names = products_enriched.select("product_id", "product_name", "aisle_name", "department_name")
    feats = (agg.join(names, "product_id")
             .withColumns({
                 "total_orders": F.col("total_times_ordered"),
                 "product_reorder_rate": X.ratio("times_reordered", "total_times_ordered"),
                 "avg_cart_position": X.ratio("_cart_sum", "_cart_n", None),
                 "first_order_ratio": X.ratio("first_order_count", "total_times_ordered")}))
    return ranking.global_rank(feats, "total_times_ordered", "product_id", "popularity_rank") \
        .select(*PRODUCT_FEATURE_COLUMNS)


def user_product_features(user_products: DataFrame, product_feats: DataFrame, k: int = 3) -> DataFrame:
    """The shopper-by-product table with each product's rank within the shopper
    (by line count, ties by product id) and a top-``k`` favourite flag.

    A user's rows are bounded by the catalogue size, so the per-user window
    stays small even for the heaviest shopper.
    """
    ranked = ranking.rank_within(user_products, ["user_id"],
                                 [F.col("lines").desc(), F.col("product_id").asc()], "product_rank_for_user")
    prod = product_feats.select("product_id", "product_name", "aisle_name", "department_name",
                                "product_reorder_rate")
    return (ranked.join(prod, "product_id", "left")
            .select("product_id", "user_id",
                    F.col("lines").alias("user_product_order_count"),
                    F.coalesce(F.col("reorders"), F.lit(0)).cast("long").alias("user_product_reorders"),
                    X.ratio("cart_sum", "cart_n", None).alias("user_product_avg_cart_position"),
                    F.col("last_order_number").alias("user_product_last_order_number"),
                    X.ratio(F.coalesce(F.col("reorders"), F.lit(0)), "lines").alias("user_product_reorder_rate"),
                    "product_rank_for_user",
                    F.when(F.col("product_rank_for_user") <= k, 1).otherwise(0).alias("is_favorite_product"),
                    "product_name", "aisle_name", "department_name", "product_reorder_rate"))


def favorite_products(user_product_features: DataFrame) -> DataFrame:
    """Every shopper's favourites from the shopper-by-product table."""
    return user_product_features.filter(F.col("is_favorite_product") == 1).select(
        "user_id", "product_id", "product_name", "user_product_order_count", "product_rank_for_user")
