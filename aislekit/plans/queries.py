"""Named jobs over a folder of raw exports: each takes ``(spark, data_dir)``
and returns a DataFrame.

They build the layers lazily through ``RetailData`` and run the operators on
the whole tables.  Jobs whose purpose is to store a table write it under the
session's shared folder (see ``session.workspace``) and return the stored copy;
reports on it are stored beside it, as ``<table>_report`` or under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit import schemas
from aislekit.functions import ranking
from aislekit.operators import approx, basket, cleaning, dashboard, features, reorder, sampling, validation
from aislekit.plans.context import RetailData
from aislekit.session import dealt_by, stored, workspace
from aislekit.sources import raw
from aislekit.sources.tables import TableStore

# Search terms of the rule-based recommendation report.
RECOMMENDATION_TERMS = ("Granola", "Café", "Smoky", "Carrier Bag")

MIN_PAIR_SUPPORT = basket.MIN_PAIR_SUPPORT
RULE_MIN_SUPPORT = basket.RULE_MIN_SUPPORT
RULE_MIN_CONFIDENCE = basket.RULE_MIN_CONFIDENCE
RULE_MIN_LIFT = basket.RULE_MIN_LIFT


def _data(spark: SparkSession, data_dir: str) -> RetailData:
    return RetailData(spark, data_dir, materialize=True)


def store_for(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore(spark, workspace(spark, data_dir, "tables"))


# ------------------------------------------------------------ cleaned layer


def silver_user_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return store_for(spark, data_dir).write_processed(d.user_order_history, "silver", "user_order_history")


def rejected_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines that enrichment drops, stored with their number per reason."""
    store = store_for(spark, data_dir)
    lines = raw.read_order_lines(spark, data_dir, with_source=True)
    rejected = store.write(cleaning.rejected_lines(lines, raw.read_raw(spark, data_dir, "grocery_orders"), raw.read_raw(spark, data_dir, "products")),
                           "silver", "rejected_order_lines")
    store.write(rejected.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("lines")), "silver", "rejected_order_lines_report")
    return rejected


# ------------------------------------------------------------ feature layer

def user_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return RetailData(spark, data_dir).user_rfm_segments


def gold_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    d = RetailData(spark, data_dir)
    return store_for(spark, data_dir).write_processed(d.user_features, "gold", "user_features")


def gold_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    d = RetailData(spark, data_dir)
    return store_for(spark, data_dir).write_processed(d.product_features, "gold", "product_features")


def gold_user_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopper-by-product features, stored with a report of every shopper's favourites."""
    store = store_for(spark, data_dir)
    table = store.write_processed(_data(spark, data_dir).user_product_features, "gold", "user_product_features")
    store.write(features.favorite_products(table), "gold", "user_product_features_report")
    return table


def top_users_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _data(spark, data_dir).user_order_history
    return ranking.top_n(h, [F.col("total_orders").desc(), "user_id"], 10) \
        .select("user_id", "total_orders", "user_activity_level")


def top_products_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    p = RetailData(spark, data_dir).product_features
    return ranking.top_n(p, [F.col("total_times_ordered").desc(), "product_id"], 20).select(
        "product_id", "product_name", "department_name", "total_times_ordered", "unique_users_ordered",
        "product_reorder_rate")


def user_favorite_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.favorite_products(_data(spark, data_dir).user_product_features)


def department_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _data(spark, data_dir).products_enriched
    total = p.agg(F.count(F.lit(1))).scalar()
    counts = p.groupBy("department_name").agg(F.count(F.lit(1)).alias("products"))
    top = ranking.top_n(counts, [F.col("products").desc(), F.col("department_name").asc_nulls_last()], 10)
    return top.select("department_name", "products", (F.col("products") * 100.0 / total).alias("share_pct"))


# ------------------------------------------------------------ segments


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by segment, department and weekday with every subtotal, stored for the sales dashboard."""
    d = RetailData(spark, data_dir)
    d.order_products = stored(d.order_products, "basket_items")  # read for the sales and for the segments
    sales = d.order_products.select("user_id", "order_id", "order_dow", "product_id", "lines", "reorders")
    items = (dealt_by(sales, "user_id", d.shopper_parts)
             .join(d.catalogue.select("product_id", "department_name"), "product_id"))
    return store_for(spark, data_dir).write(dashboard.sales_cube(items, d.user_rfm_segments), "gold", "sales_dashboard")


# ------------------------------------------------------------ market basket

def basket_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.basket_arrays(_data(spark, data_dir).lines_enriched)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.basket_size_distribution(RetailData(spark, data_dir).baskets)


def multi_item_basket_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.multi_item_basket_share(RetailData(spark, data_dir).baskets)


def product_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return basket.pair_counts(d.order_products, d.baskets, d.products_enriched)


def _frequent_pairs(d: RetailData) -> DataFrame:
    return basket.pair_counts(d.order_products, d.baskets, d.products_enriched, min_support=MIN_PAIR_SUPPORT)


def frequent_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent pairs, stored as the pair table of the feature layer."""
    d = _data(spark, data_dir)
    return store_for(spark, data_dir).write(_frequent_pairs(d), "gold", "product_pairs")


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return basket.item_support(d.order_products, d.baskets, d.products_enriched)


def _all_rules(d: RetailData) -> DataFrame:
    return basket.association_rules(_frequent_pairs(d), d.order_products, d.baskets)


def _actionable(d: RetailData) -> DataFrame:
    return basket.actionable_rules(_all_rules(d), RULE_MIN_SUPPORT, RULE_MIN_CONFIDENCE, RULE_MIN_LIFT)


def association_rules_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return _all_rules(_data(spark, data_dir))


def market_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market-basket run: store frequent pairs, the summary of all rules with
    the share kept, and the actionable rules, which are returned."""
    d = _data(spark, data_dir)
    store = store_for(spark, data_dir)
    pairs = store.write(_frequent_pairs(d), "gold", "product_pairs")
    rules = basket.association_rules(pairs, d.order_products, d.baskets)
    store.write(basket.rule_summary(rules, RULE_MIN_SUPPORT, RULE_MIN_CONFIDENCE, RULE_MIN_LIFT), "gold", "rule_summary")
    actionable = basket.actionable_rules(rules, RULE_MIN_SUPPORT, RULE_MIN_CONFIDENCE, RULE_MIN_LIFT)
    return store.write(actionable, "gold", "association_rules")


def top_rules_by_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.top_rules(_actionable(_data(spark, data_dir)), "lift", 20)


def top_rules_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.top_rules(_actionable(_data(spark, data_dir)), "confidence_a_to_b", 20)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.recommend(_actionable(_data(spark, data_dir)), RECOMMENDATION_TERMS, 5)


def bundle_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.bundle_candidates(_actionable(_data(spark, data_dir)))


def placement_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.placement_suggestions(_actionable(_data(spark, data_dir)))


def cross_sell_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.cross_sell_candidates(_actionable(_data(spark, data_dir)))


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.rule_summary(_all_rules(_data(spark, data_dir)), RULE_MIN_SUPPORT, RULE_MIN_CONFIDENCE,
                               RULE_MIN_LIFT)


def user_rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    rules = _actionable(d)  # stores the baskets that the shoppers' products then come from
    return basket.user_rule_recommendations(d.user_products, rules, d.products_enriched)


def department_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return basket.department_pair_affinity(d.order_products, d.raw("departments"))


def aisle_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aisles shopped in the same order, with support and lift: a finer
    store-layout view than departments."""
    d = _data(spark, data_dir)
    return basket.aisle_pair_affinity(d.order_products, d.raw("aisles"))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders and their enriched lines per day of week and hour of day,
    with each slot's share of all orders, for staffing and delivery slots."""
    d = RetailData(spark, data_dir)
    lines = d.baskets.select("order_id", "basket_lines")
    slots = (d.orders_cleaned.select("order_id", "order_dow", "order_hour_of_day")
             .join(lines, "order_id", "left")
             .groupBy("order_dow", "order_hour_of_day")
             .agg(F.count(F.lit(1)).alias("orders"),
                  F.coalesce(F.sum("basket_lines"), F.lit(0)).cast("long").alias("lines")))
    total = d.orders_cleaned.agg(F.count(F.lit(1))).scalar()
    return slots.withColumn("order_share_pct", F.col("orders") * 100.0 / total)


def top_pairs_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _frequent_pairs(_data(spark, data_dir))
    return ranking.top_n(pairs, [F.col("pair_count").desc(), "product_a_id", "product_b_id"], 20)


# ------------------------------------------------------------ quality


def data_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks all raw tables against the declared rules before a build.

    Stores the failing rows of each table, with the rule that they break, in the layer ``quarantine``.
    """
    store = store_for(spark, data_dir)
    tables = {name: raw.read_raw(spark, data_dir, name) for name in schemas.RAW_TABLES}
    failures = {name: store.write(validation.failing_rows(tables, name), "quarantine", name) for name in tables}
    return store.write(validation.rule_results(tables, failures), "bronze", "data_quality_results")


# ------------------------------------------------------------ sampling

def sampling_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return sampling.sampling_plan(d.orders, d.lines)


def user_sample(d: RetailData, fraction: float = 0.21, seed: int = 42) -> DataFrame:
    return sampling.sample_by_user(d.orders, d.lines, fraction, seed)


def bronze_user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of 21% of shoppers (seed 42), stored in the raw layer with the sample's size."""
    d, store = _data(spark, data_dir), store_for(spark, data_dir)
    sample = store.write(user_sample(d), "bronze", "order_products_sampled")
    store.write(sampling.sample_size(sample, sampling.sampled_users(d.orders)), "bronze", "order_products_sampled_report")
    return sample


def user_sample_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return sampling.user_sample_checks(d.orders, d.lines, user_sample(d), sampling.sampled_users(d.orders))


def planned_user_sample(spark: SparkSession, data_dir: str, ideal_lines: float = 7e6) -> DataFrame:
    """Lines of as many shoppers as give about ``ideal_lines``, whatever the size of the load.

    Stored in the raw layer with the plan that gave the fraction and the checks of the sample.
    """
    d, store = RetailData(spark, data_dir), store_for(spark, data_dir)
    low, high = ideal_lines * 5 / 7, ideal_lines * 10 / 7
    plan = store.write(sampling.sampling_plan(d.orders, d.lines, ideal_lines, low, high), "bronze", "order_products_planned_plan")
    fraction = plan.first()["fraction"]
    sample = store.write(sampling.sample_by_user(d.orders, d.lines, fraction), "bronze", "order_products_planned")
    checks = sampling.user_sample_checks(d.orders, d.lines, sample, sampling.sampled_users(d.orders, fraction), low, high)
    store.write(checks, "bronze", "order_products_planned_report")
    return sample


def line_sample_tenth(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return sampling.line_sample(d.lines_enriched_keyed, "line_key", 0.1, 42).drop("line_key")


# ------------------------------------------------------------ approximate

def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.product_reach(_data(spark, data_dir).lines_enriched)


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return approx.cardinality_profile(d.orders, d.lines)


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    d = RetailData(spark, data_dir)
    return approx.percentiles({
        "basket_size": d.baskets.select("basket_lines"),
        "orders_per_user": d.user_order_history.select("total_orders")})


# ------------------------------------------------------------ reorder prediction


# ------------------------------------------------------------ layers and storage


# ------------------------------------------------------------ streaming

def _stream_paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = workspace(spark, data_dir, "streams", name)
    return f"{base}/table", f"{base}/checkpoint"
