"""Market-basket analysis: baskets, pair counts, item support and one-way rules.

A basket is the set of distinct products of an order.  ``N`` is the number
of orders with enriched lines, single-item orders included; it enters the
plans as a scalar subquery, never through the driver.

Pair counting is a self-join of (order, product) rows on the order with
``a < b``.  Work is the sum of squared basket sizes, so two things keep it in
check at scale:

* frequent-item pruning: a pair can only reach ``min_support`` if both of
  its items do, so items below it are dropped before pairing (exact);
* hot-basket splitting: an order with more than ``block_size`` distinct
  products has its items spread over ``ceil(size / block_size)`` hash blocks
  and is joined block by block, so one giant basket is paired by many tasks
  instead of one.  Ordinary baskets join on ``order_id`` alone and reuse the
  order partitioning of the fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislekit.functions import expressions as X
from aislekit.functions import ranking

PAIR_COLUMNS = ["product_a_id", "product_a", "product_b_id", "product_b", "pair_count", "support"]
RULE_COLUMNS = PAIR_COLUMNS + ["product_a_count", "product_a_support", "confidence_a_to_b",
                               "product_b_support", "lift"]

DEFAULT_BLOCK_SIZE = 2048

# Association-rule thresholds: frequent pairs, then actionable rules.
MIN_PAIR_SUPPORT = 0.001
RULE_MIN_SUPPORT = 0.0005
RULE_MIN_CONFIDENCE = 0.2
RULE_MIN_LIFT = 1.5


def basket_arrays(lines_enriched: DataFrame) -> DataFrame:
    """One row per order: product ids and names of its lines, position by
    position (repeated lines included), and the basket size."""
    items = lines_enriched.groupBy("order_id").agg(
        F.collect_list(F.struct("product_id", "product_name")).alias("_items"))
    return items.select("order_id",
                        F.col("_items.product_id").alias("products"),
                        F.col("_items.product_name").alias("product_names"),
                        F.size("_items").alias("basket_size"))


def order_count(baskets: DataFrame) -> Column:
    """``N``, the number of orders with lines, as a scalar subquery column."""
    return baskets.agg(F.count(F.lit(1))).scalar()


def basket_size_distribution(baskets: DataFrame) -> DataFrame:
    """Orders per basket size (lines per order), smallest first."""
    return (baskets.groupBy(F.col("basket_lines").cast("int").alias("basket_size"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .orderBy("basket_size"))


def multi_item_basket_share(baskets: DataFrame) -> DataFrame:
    """One row: orders with two or more lines versus single-line orders."""
    c = baskets.agg(F.count(F.lit(1)).alias("total_orders"),
                    F.count_if(F.col("basket_lines") >= 2).alias("multi_item_orders"),
                    F.count_if(F.col("basket_lines") == 1).alias("single_item_orders"))
    return c.select("total_orders", "multi_item_orders", "single_item_orders",
                    X.pct("multi_item_orders", "total_orders").alias("multi_item_pct"),
                    X.pct("single_item_orders", "total_orders").alias("single_item_pct"))


def item_counts(order_products: DataFrame) -> DataFrame:
    """Orders holding each product (``product_count``)."""
    return order_products.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_count"))


def item_support(order_products: DataFrame, baskets: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: orders holding it and their share of all orders."""
    n = order_count(baskets)
    names = products.select("product_id", "product_name")
    return (item_counts(order_products)
            .join(names, "product_id", "left")
            .select("product_id", "product_name", "product_count",
                    (F.col("product_count") / n).alias("product_support")))


def pair_rows(items: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """(product_a_id, product_b_id) once per basket holding both, a < b."""
    # Basket sizes come from a window on order_id: the rows are then hash
    # partitioned and sorted by order, which the self-join below reuses as is.
    size = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    blocks = F.greatest(F.lit(1), F.ceil(size / F.lit(block_size))).cast("int")
    tagged = items.withColumn("_nb", blocks)

    normal = tagged.filter(F.col("_nb") == 1).select("order_id", "product_id")
    left = normal.select("order_id", F.col("product_id").alias("product_a_id"))
    right = normal.select("order_id", F.col("product_id").alias("product_b_id"))
    plain = (left.join(right, "order_id")
             .filter(F.col("product_a_id") < F.col("product_b_id"))
             .select("product_a_id", "product_b_id"))

    hot = (tagged.filter(F.col("_nb") > 1)
           .withColumn("_blk", F.pmod(F.xxhash64("product_id"), F.col("_nb")).cast("int")))
    fan = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    hot_left = hot.select("order_id", F.col("product_id").alias("product_a_id"),
                          F.col("_blk").alias("_bi"), fan.alias("_bj"))
    hot_right = hot.select("order_id", F.col("product_id").alias("product_b_id"),
                           fan.alias("_bi"), F.col("_blk").alias("_bj"))
    split = (hot_left.join(hot_right, ["order_id", "_bi", "_bj"])
             .filter(F.col("product_a_id") < F.col("product_b_id"))
             .select("product_a_id", "product_b_id"))
    return plain.unionByName(split)


def pair_counts(order_products: DataFrame, baskets: DataFrame, products: DataFrame,
                min_support: float | None = None, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Orders holding both products, per pair with ``product_a_id < product_b_id``.

    With ``min_support`` only pairs with ``pair_count / N >= min_support`` are
    returned, and items below the threshold are pruned before pairing.
    """
    n = order_count(baskets)
    items = order_products.select("order_id", "product_id")
    if min_support is not None:
        frequent = item_counts(order_products).filter(F.col("product_count") / n >= F.lit(min_support))
        # At most (mean basket size / min_support) products can be this frequent, however many orders there are.
        items = items.join(F.broadcast(frequent.select("product_id")), "product_id", "left_semi")
    counts = (pair_rows(items, block_size)
              .groupBy("product_a_id", "product_b_id")
              .agg(F.count(F.lit(1)).alias("pair_count"))
              .withColumn("support", F.col("pair_count") / n))
    if min_support is not None:
        counts = counts.filter(F.col("support") >= F.lit(min_support))
    names = products.select("product_id", "product_name")
    a = names.select(F.col("product_id").alias("product_a_id"), F.col("product_name").alias("product_a"))
    b = names.select(F.col("product_id").alias("product_b_id"), F.col("product_name").alias("product_b"))
    return counts.join(a, "product_a_id", "left").join(b, "product_b_id", "left").select(*PAIR_COLUMNS)


def association_rules(pairs: DataFrame, order_products: DataFrame, baskets: DataFrame,
                      both_directions: bool = False) -> DataFrame:
    """One-way rules a -> b (smaller id first) with confidence and lift.

    ``confidence = pair_count / count(a)``; ``lift = confidence / support(b)``.
    ``both_directions`` also forms b -> a.  The item table has one row per
    product, and adaptive execution broadcasts it when its measured size allows.
    """
    n = order_count(baskets)
    items = item_counts(order_products)
    rules = pairs
    if both_directions:
        flipped = pairs.select(F.col("product_b_id").alias("product_a_id"), F.col("product_b").alias("product_a"),
                               F.col("product_a_id").alias("product_b_id"), F.col("product_a").alias("product_b"),
                               "pair_count", "support")
        rules = pairs.unionByName(flipped)
    a = items.select(F.col("product_id").alias("product_a_id"), F.col("product_count").alias("product_a_count"))
    b = items.select(F.col("product_id").alias("product_b_id"), F.col("product_count").alias("_b_count"))
    return (rules.join(a, "product_a_id").join(b, "product_b_id")
            .withColumns({
                "product_a_support": F.col("product_a_count") / n,
                "confidence_a_to_b": F.col("pair_count") / F.col("product_a_count"),
                "product_b_support": F.col("_b_count") / n})
            .withColumn("lift", F.col("confidence_a_to_b") / F.col("product_b_support"))
            .select(*RULE_COLUMNS))


def actionable_rules(rules: DataFrame, min_support: float = 0.0005, min_confidence: float = 0.2,
                     min_lift: float = 1.5) -> DataFrame:
    """Rules passing all three inclusive thresholds, compared unrounded."""
    return rules.filter(is_actionable(min_support, min_confidence, min_lift))


def top_rules(rules: DataFrame, by: str, n: int = 20) -> DataFrame:
    """The ``n`` rules with the largest ``by``; ties by ids."""
    return ranking.top_n(rules, [F.col(by).desc(), "product_a_id", "product_b_id"], n)


def bundle_candidates(rules: DataFrame, min_confidence: float = 0.30, min_lift: float = 2.0,
                      n: int = 10) -> DataFrame:
    """Strong bundles: confidence and lift at least the given values, by confidence."""
    strong = rules.filter((F.col("confidence_a_to_b") >= min_confidence) & (F.col("lift") >= min_lift))
    return top_rules(strong, "confidence_a_to_b", n)


def placement_suggestions(rules: DataFrame, n: int = 10) -> DataFrame:
    """Rules with the most support, for shelf placement."""
    return top_rules(rules, "support", n)


def cross_sell_candidates(rules: DataFrame, low: float = 0.25, high: float = 0.40, min_lift: float = 2.0,
                          n: int = 5) -> DataFrame:
    """Moderate-confidence, high-lift rules, by lift."""
    mid = rules.filter(F.col("confidence_a_to_b").between(low, high) & (F.col("lift") >= min_lift))
    return top_rules(mid, "lift", n)


def is_actionable(min_support: float = 0.0005, min_confidence: float = 0.2, min_lift: float = 1.5) -> Column:
    return ((F.col("support") >= min_support) & (F.col("confidence_a_to_b") >= min_confidence)
            & (F.col("lift") >= min_lift))


def rule_summary(all_rules: DataFrame, min_support: float = 0.0005, min_confidence: float = 0.2,
                 min_lift: float = 1.5) -> DataFrame:
    """One row: frequent and actionable rule counts, the share kept and the
    means over actionable rules, in a single pass over all rules."""
    ok = is_actionable(min_support, min_confidence, min_lift)
    c = all_rules.agg(
        F.count(F.lit(1)).alias("frequent_rules"),
        F.count_if(ok).alias("actionable_rules"),
        F.avg(F.when(ok, F.col("confidence_a_to_b"))).alias("avg_confidence"),
        F.avg(F.when(ok, F.col("lift"))).alias("avg_lift"),
        F.avg(F.when(ok, F.col("support"))).alias("avg_support"))
    return c.select("frequent_rules", "actionable_rules", X.pct("actionable_rules", "frequent_rules").alias("kept_pct"),
                    "avg_confidence", "avg_lift", "avg_support")


def recommend(rules: DataFrame, terms: Sequence[str], k: int = 5) -> DataFrame:
    """For each term, the ``k`` rules with the largest lift whose ``product_a``
    contains the term (case-sensitive substring of the untrimmed name).

    Terms are a short caller-supplied list: each rule row is tagged with the
    terms its antecedent contains by one generator over that list, so the
    rules are read once and no join on a substring condition is needed.
    """
    term_list = F.array(*[F.lit(t) for t in terms]) if terms else F.array().cast("array<string>")
    matching = F.filter(term_list, lambda t: F.col("product_a").contains(t))
    matched = rules.select("*", F.explode(matching).alias("term"))
    top = ranking.top_n_within(matched, ["term"],
                               [F.col("lift").desc(), "product_a_id", "product_b_id"], k, "rec_rank")
    return top.select("term", F.col("rec_rank").cast("int"), "product_b_id", "product_b",
                      "confidence_a_to_b", "lift")


def user_rule_recommendations(user_products: DataFrame, rules: DataFrame, products: DataFrame,
                              k: int = 5) -> DataFrame:
    """Per shopper, up to ``k`` never-bought products suggested by rules from
    products they bought; ``score`` is the best lift, ``support_orders`` the
    number of the shopper's products leading to it.

    ``user_products`` has one row per shopper and product.  Rules come from
    frequent pairs, of which there are at most (mean pairs per basket / minimum
    support) at any number of orders, so they are broadcast and a product that
    most shoppers buy is not gathered in one task.  Candidates per shopper are
    bounded by the catalogue, so the per-shopper ranking stays small.
    """
    bought = user_products.select("user_id", "product_id")
    r = rules.select(F.col("product_a_id").alias("product_id"), F.col("product_b_id").alias("candidate"), "lift")
    cand = (bought.join(F.broadcast(r), "product_id")
            .join(bought.select("user_id", F.col("product_id").alias("candidate")),
                  ["user_id", "candidate"], "left_anti")
            .groupBy("user_id", "candidate")
            .agg(F.max("lift").alias("score"), F.count("product_id").alias("support_orders")))
    top = ranking.top_n_within(cand, ["user_id"], [F.col("score").desc(), F.col("candidate").asc()], k, "rec_rank")
    names = products.select(F.col("product_id").alias("candidate"), "product_name")
    return (top.join(names, "candidate", "left")
            .select("user_id", F.col("rec_rank").cast("int"), F.col("candidate").alias("product_id"),
                    "product_name", "score", "support_orders"))


def category_pair_affinity(lines_enriched: DataFrame, names: DataFrame, id_col: str, name_col: str,
                           prefix: str) -> DataFrame:
    """Categories (departments, aisles) shopped in the same order: orders holding
    both, support and lift.

    An order's category set is bounded by the number of categories, so the
    per-order self-join stays small whatever the basket size; the set table is
    partitioned by order once and the join reuses it.
    """
    a_id, b_id = f"{prefix}_a_id", f"{prefix}_b_id"
    a_name, b_name = f"{prefix}_a", f"{prefix}_b"
    sets = (lines_enriched.filter(F.col(id_col).isNotNull())
            .select("order_id", id_col).distinct())
    n = lines_enriched.agg(F.count_distinct("order_id")).scalar()
    per_cat = sets.groupBy(id_col).agg(F.count(F.lit(1)).alias("_orders"))
    left = sets.select("order_id", F.col(id_col).alias(a_id))
    right = sets.select("order_id", F.col(id_col).alias(b_id))
    pairs = (left.join(right, "order_id")
             .filter(F.col(a_id) < F.col(b_id))
             .groupBy(a_id, b_id)
             .agg(F.count(F.lit(1)).alias("pair_orders")))
    a = per_cat.select(F.col(id_col).alias(a_id), F.col("_orders").alias("_a"))
    b = per_cat.select(F.col(id_col).alias(b_id), F.col("_orders").alias("_b"))
    an = names.select(F.col(id_col).alias(a_id), F.col(name_col).alias(a_name))
    bn = names.select(F.col(id_col).alias(b_id), F.col(name_col).alias(b_name))
    support = F.col("pair_orders") / n
    return (pairs.join(a, a_id).join(b, b_id)
            .join(an, a_id, "left").join(bn, b_id, "left")
            .select(a_id, a_name, b_id, b_name, "pair_orders", support.alias("support"),
                    (support / ((F.col("_a") / n) * (F.col("_b") / n))).alias("lift")))


def department_pair_affinity(lines_enriched: DataFrame, departments: DataFrame) -> DataFrame:
    """Departments shopped in the same order, with support and lift."""
    return category_pair_affinity(lines_enriched, departments, "department_id", "department", "department")


def aisle_pair_affinity(lines_enriched: DataFrame, aisles: DataFrame) -> DataFrame:
    """Aisles shopped in the same order, with support and lift."""
    return category_pair_affinity(lines_enriched, aisles, "aisle_id", "aisle", "aisle")
