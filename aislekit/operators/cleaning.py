"""Cleaned layer: order headers, product catalogue and the order-line fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.functions import expressions as X

ORDER_COLUMNS = ["order_id", "user_id", "eval_set", "order_number", "order_dow",
                 "order_hour_of_day", "days_since_prior_order"]

ENRICHED_LINE_COLUMNS = ["order_id", "user_id", "product_id", "product_name", "aisle_id", "aisle_name",
                         "department_id", "department_name", "add_to_cart_order", "reordered",
                         "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order"]

PRODUCT_ATTRIBUTES = ["product_id", "product_name", "aisle_id", "aisle_name", "department_id", "department_name"]


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null ``key``: the smallest by the other columns in
    order, nulls first.  An aggregate rather than a window, so repeats of a hot
    key are combined map-side before the shuffle."""
    others = [c for c in df.columns if c != key]
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min(F.struct(*others)).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in others]))


def order_validity():
    """Row checks of cleaning: required ids present, day 0..6 and hour 0..23.
    A null day or hour makes the check null, which a filter treats as failing."""
    return (F.col("user_id").isNotNull() & F.col("order_number").isNotNull()
            & F.col("order_dow").between(0, 6) & F.col("order_hour_of_day").between(0, 23))


def order_groups(orders: DataFrame) -> DataFrame:
    """One row per order id, null included: the row that cleaning keeps, and ``row_count``, the rows with that id."""
    others = [c for c in ORDER_COLUMNS if c != "order_id"]
    return (orders.select(*ORDER_COLUMNS).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("row_count"), F.min(F.struct(*others)).alias("_row"))
            .select("order_id", *[F.col(f"_row.{c}").alias(c) for c in others], "row_count"))


def clean_orders(orders: DataFrame) -> DataFrame:
    """Order headers, cleaned in this order: one row per order id; required
    fields present; day and hour in range; a missing gap becomes 0.0.

    Dedupe runs before validation, so an invalid twin can displace a valid
    row.  The zero fill lowers mean gaps (first orders count as 0 days), as
    downstream features expect.
    """
    return clean_order_groups(order_groups(orders))


def clean_order_groups(groups: DataFrame) -> DataFrame:
    """``clean_orders`` from a stored ``order_groups`` table."""
    return (groups.filter(F.col("order_id").isNotNull() & order_validity())
            .withColumn("days_since_prior_order", F.coalesce("days_since_prior_order", F.lit(0.0)))
            .withColumn("quality_status", F.lit("CLEAN"))
            .select(*ORDER_COLUMNS, "quality_status"))


def enrich_products(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per product id with a space-trimmed name and its aisle and department names.

    Only U+0020 is trimmed; no-break spaces, case and accents stay.  Unknown or
    null aisle and department ids give null names.
    """
    one = one_row_per_key(products.select("product_id", "product_name", "aisle_id", "department_id"),
                          "product_id")
    aisle_names = aisles.select("aisle_id", F.col("aisle").alias("aisle_name"))
    dept_names = departments.select("department_id", F.col("department").alias("department_name"))
    return (one.withColumn("product_name_clean", F.btrim("product_name", F.lit(" ")))
            .join(aisle_names, "aisle_id", "left")
            .join(dept_names, "department_id", "left")
            .select("product_id", "product_name", "product_name_clean", "aisle_id", "aisle_name",
                    "department_id", "department_name"))


def user_order_stats(orders_cleaned: DataFrame) -> DataFrame:
    """Every per-user measure of cleaned orders in one aggregate (one shuffle).

    ``last_gap`` is the gap of the order with the highest ``order_number``.
    """
    return (orders_cleaned.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.max("order_number").alias("max_order_number"),
        F.min("order_dow").alias("first_order_dow"),
        F.max("order_dow").alias("last_order_dow"),
        F.avg("order_dow").alias("avg_order_dow"),
        F.avg("order_hour_of_day").alias("avg_order_hour"),
        F.max("days_since_prior_order").alias("max_days_between_orders"),
        F.avg("days_since_prior_order").alias("avg_days_between_orders"),
        F.max_by("days_since_prior_order", "order_number").alias("last_gap"),
    ))


def user_order_history(orders_cleaned: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Per user: order count, highest order number, weekday range (min and max,
    not chronological), mean hour, gaps, activity level and time-of-day preference.
    Covers every user with cleaned orders, with or without lines."""
    s = stats if stats is not None else user_order_stats(orders_cleaned)
    return s.select(
        "user_id", "total_orders", "max_order_number", "first_order_dow", "last_order_dow",
        "avg_order_hour", "max_days_between_orders", "avg_days_between_orders",
        X.activity_level("total_orders").alias("user_activity_level"),
        X.time_of_day("avg_order_hour").alias("ordering_preference"))


def enrich_order_lines(lines: DataFrame, orders_cleaned: DataFrame, products_enriched: DataFrame,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """The order-line fact: each line of a cleaned order and a known product,
    with order and product attributes.  No dedupe: repeated lines stay.

    The join to orders shuffles both sides on ``order_id`` and the catalogue is
    joined after it, so the big shuffle carries ids only; a catalogue passed
    with a broadcast hint (when its size check allows) attaches names map-side.  The result stays hash-partitioned by ``order_id``, which
    per-order aggregates reuse.
    ``keep`` passes extra line columns through (such as a line key).  Product attributes that the catalogue
    lacks are left out.
    """
    order_cols = orders_cleaned.select("order_id", "user_id", "order_number", "order_dow",
                                       "order_hour_of_day", "days_since_prior_order")
    product_cols = products_enriched.select(*[c for c in PRODUCT_ATTRIBUTES if c in products_enriched.columns])
    missing = set(PRODUCT_ATTRIBUTES) - set(product_cols.columns)
    return (lines.join(order_cols, "order_id")
            .join(product_cols, "product_id")
            .select(*[c for c in ENRICHED_LINE_COLUMNS if c not in missing], *keep))


def rejected_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every line that ``enrich_order_lines`` leaves out, with the first ``reason`` that applies.

    ``orders`` and ``products`` are the raw tables.  One aggregate over the orders tells both whether an order
    is known and whether the row that cleaning keeps of it is valid.  Repeated lines stay; repeated orders and
    products add none.
    """
    known = order_groups(orders.where("order_id is not null")).select(
        "order_id", F.coalesce(order_validity(), F.lit(False)).alias("_valid"))
    sold = products.select("product_id").where("product_id is not null").distinct().withColumn("_sold", F.lit(True))
    reason = (F.when(F.col("_valid").isNull(), "missing_order").when(~F.col("_valid"), "rejected_order")
              .when(F.col("_sold").isNull(), "unknown_product"))
    return (lines.join(known, "order_id", "left").join(sold, "product_id", "left")
            .withColumn("reason", reason).where("reason is not null").select(*lines.columns, "reason"))
