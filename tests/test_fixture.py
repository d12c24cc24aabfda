"""Hand-checked results on the tiny fixture of dirty rows, ties and orphans."""

import tempfile

import pytest

from aislekit.plans import queries as Q
from tests.fixture import write_fixture


@pytest.fixture(scope="module")
def fx():
    return write_fixture(tempfile.mkdtemp(prefix="aislekit-fixture-"))


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_user_features(spark, fx):
    u = by_key(Q.gold_user_features(spark, fx), "user_id")
    assert set(u) == {1, 2, 3}
    one = u[1]
    assert one["recency_days"] == 14 and one["total_orders"] == 3 and one["avg_days_between_orders"] == 7
    assert one["avg_basket_size"] == 2 and one["rfm_segment"] == "PROMISING"
    assert (one["rfm_recency_score"], one["rfm_frequency_score"], one["rfm_monetary_score"]) == (4, 1, 1)
    assert one["product_diversity_score"] == 0.5 and one["user_reorder_ratio"] == 0.5
    assert one["favorite_department"] == "chilled"
    assert (one["preferred_order_day_type"], one["preferred_order_time"]) == ("WEEKDAY", "MORNING")
    two = u[2]
    assert (two["recency_days"], two["avg_days_between_orders"], two["rfm_segment"]) == (30, 15, "HIBERNATING")
    assert two["product_diversity_score"] == 0.75 and two["user_reorder_ratio"] == 0.25
    assert (two["preferred_order_day_type"], two["preferred_order_time"]) == ("WEEKEND", "EVENING")
    three = u[3]
    assert (three["recency_days"], three["rfm_recency_score"], three["rfm_segment"]) == (0, 5, "PROMISING")
    assert three["favorite_department"] == "produce" and three["preferred_order_time"] == "AFTERNOON"


def test_user_order_history_keeps_users_without_lines(spark, fx):
    h = by_key(Q.silver_user_order_history(spark, fx), "user_id")
    assert set(h) == {1, 2, 3, 4}
    assert h[1]["first_order_dow"] == 0 and h[1]["last_order_dow"] == 2


def test_product_features(spark, fx):
    p = by_key(Q.gold_product_features(spark, fx), "product_id")
    assert set(p) == {10, 20, 30, 40}
    assert (p[10]["total_times_ordered"], p[10]["unique_users_ordered"], p[10]["popularity_rank"]) == (4, 2, 1)
    assert p[10]["product_reorder_rate"] == 0.5 and p[10]["first_order_ratio"] == 0.5
    assert p[20]["avg_cart_position"] == pytest.approx(5 / 3) and p[20]["popularity_rank"] == 2
    assert p[30]["first_order_ratio"] == pytest.approx(1 / 3) and p[30]["popularity_rank"] == 3
    assert p[40]["popularity_rank"] == 4 and p[40]["first_order_ratio"] == 0


def test_rules(spark, fx):
    rules = {(r.product_a_id, r.product_b_id): r for r in Q.association_rules_all(spark, fx).collect()}
    assert set(rules) == {(10, 20), (10, 30), (20, 30), (30, 40)}
    assert rules[(10, 20)].support == pytest.approx(1 / 3) and rules[(10, 20)].lift == pytest.approx(1)
    assert rules[(10, 30)].confidence_a_to_b == pytest.approx(1 / 4) and rules[(10, 30)].lift == pytest.approx(0.5)
    assert rules[(20, 30)].lift == pytest.approx(4 / 3)
    assert rules[(30, 40)].lift == pytest.approx(2)
    actionable = [(r.product_a_id, r.product_b_id) for r in Q.market_basket_rules(spark, fx).collect()]
    assert actionable == [(30, 40)]


def test_baskets(spark, fx):
    sizes = {r.basket_size: r.orders for r in Q.basket_size_distribution(spark, fx).collect()}
    assert sizes == {1: 2, 2: 3, 3: 1}
    arrays = {r.order_id: r for r in Q.basket_arrays(spark, fx).collect()}
    assert sorted(arrays[2].products) == [10, 20, 30] and arrays[2].basket_size == 3
    for r in arrays.values():
        assert len(r.products) == len(r.product_names) == r.basket_size


def test_user_rule_recommendations(spark, fx):
    recs = Q.user_rule_recommendations(spark, fx).collect()
    # Only rule 30 -> 40; user 1 bought 30 but not 40, user 2 already bought 40.
    assert [(r.user_id, r.product_id, r.rec_rank, r.support_orders) for r in recs] == [(1, 40, 1, 1)]


def test_csv_quotes_keep_columns(spark, tmp_path):
    from aislekit import schemas
    from aislekit.sources.raw import read_csv
    path = tmp_path / "products.csv"
    # Made-up row: a product name holding a doubled quote and a comma.
    path.write_text('product_id,product_name,aisle_id,department_id\n1,"Pie 9"", Frozen",3,4\n')
    r = read_csv(spark, str(path), schemas.PRODUCTS).collect()[0]
    assert (r.product_id, r.product_name, r.aisle_id, r.department_id) == (1, 'Pie 9", Frozen', 3, 4)
