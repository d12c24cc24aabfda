"""Properties that must hold whatever the data: exactness of the scale-out
paths (hot-basket splitting, item pruning, distributed ranking) and of the
seeded samples."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from aislekit.functions import ranking
from aislekit.operators import basket, sampling
from aislekit.plans.context import RetailData
from tests.compare import assert_same_rows


def test_hot_basket_splitting_is_exact(spark, sf001):
    d = RetailData(spark, sf001)
    plain = basket.pair_counts(d.order_products, d.baskets, d.products_enriched)
    split = basket.pair_counts(d.order_products, d.baskets, d.products_enriched, block_size=3)
    assert assert_same_rows(split, plain.toPandas()) > 0


def test_item_pruning_is_exact(spark, sf001):
    d = RetailData(spark, sf001)
    unpruned = basket.pair_counts(d.order_products, d.baskets, d.products_enriched)
    n = d.baskets.count()
    expected = unpruned.filter(F.col("pair_count") / F.lit(n) >= 0.01)
    pruned = basket.pair_counts(d.order_products, d.baskets, d.products_enriched, min_support=0.01)
    assert assert_same_rows(pruned, expected.toPandas()) > 0


def test_lift_is_symmetric_and_consistent(spark, sf001):
    d = RetailData(spark, sf001)
    pairs = basket.pair_counts(d.order_products, d.baskets, d.products_enriched, min_support=0.001)
    both = basket.association_rules(pairs, d.order_products, d.baskets, both_directions=True)
    rows = {(r.product_a_id, r.product_b_id): r for r in both.collect()}
    assert rows
    for (a, b), r in rows.items():
        assert a != b
        assert math.isclose(r.lift, rows[(b, a)].lift, rel_tol=1e-9)
        assert math.isclose(r.lift * r.product_a_support * r.product_b_support, r.support, rel_tol=1e-9)
        assert 0 < r.confidence_a_to_b <= 1


def test_global_rank_matches_single_window(spark):
    rows = [(i, (i * 7) % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, score long")
    got = ranking.global_rank(df, "score", "id", "rank")
    want = df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("score").desc(), "id")).cast("int"))
    assert assert_same_rows(got.select("id", "score", "rank"), want.toPandas()) == 200


def test_user_sample_keeps_whole_users(spark, sf01):
    d = RetailData(spark, sf01)
    sample = sampling.sample_by_user(d.orders, d.lines, 0.21, 42)
    order_user = d.orders.select("order_id", "user_id").distinct()
    kept_users = sample.join(order_user, "order_id").select("user_id").distinct()
    all_lines_of_kept = d.lines.join(order_user.join(kept_users, "user_id", "left_semi"), "order_id", "left_semi")
    assert sample.count() == all_lines_of_kept.count()
    users = d.orders.select("user_id").distinct().count()
    chosen = sampling.sampled_users(d.orders, 0.21, 42).count()
    assert abs(chosen / users - 0.21) <= 3 * math.sqrt(0.21 * 0.79 / users)


def test_samples_do_not_depend_on_partitioning(spark, sf001):
    d = RetailData(spark, sf001)
    keyed = d.lines_enriched_keyed
    a = sampling.line_sample(keyed, "line_key", 0.1, 42)
    b = sampling.line_sample(keyed.repartition(3), "line_key", 0.1, 42)
    assert assert_same_rows(a, b.toPandas()) > 0
    n = keyed.count()
    assert abs(a.count() / n - 0.1) <= 3 * math.sqrt(0.09 / n)


def test_split_is_disjoint_and_complete(spark, sf001):
    d = RetailData(spark, sf001)
    parts = sampling.split(d.lines_enriched_keyed, "line_key", (0.8, 0.2), 42)
    counts = {r.split: r["count"] for r in parts.groupBy("split").count().collect()}
    n = d.lines_enriched_keyed.count()
    assert sum(counts.values()) == n
    assert abs(counts["test"] / n - 0.2) <= 3 * math.sqrt(0.16 / n)
    again = sampling.split(d.lines_enriched_keyed.repartition(5), "line_key", (0.8, 0.2), 42)
    assert assert_same_rows(parts.select("line_key", "split"), again.select("line_key", "split").toPandas()) == n
