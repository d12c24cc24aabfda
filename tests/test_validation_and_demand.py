"""Raw-data rules, planned samples and product demand."""

from aislekit import schemas
from aislekit.operators import demand, validation
from aislekit.plans import queries as Q


def test_failing_rows_are_kept_with_their_rule(spark):
    """Made-up orders: one sent three times, one id used twice, a late gap missing, a bad hour and a null id."""
    rows = [(1, 1, "prior", 1, 0, 8, None)] * 3 + [(2, 1, "prior", 2, 0, 8, 5.0), (2, 1, "prior", 2, 0, 25, 5.0),
                                                   (3, 1, "prior", 3, 0, 8, None), (None, 2, "prior", 1, 0, 8, float("nan"))]
    tables = {"grocery_orders": spark.createDataFrame(rows, schemas.ORDERS)}
    got = {(r.order_id, r.column_name, r.rule): r.rows_failed for r in validation.failing_rows(tables, "grocery_orders").collect()}
    assert got == {(1, "*", "not_repeated"): 2, (1, "order_id", "unique"): 2, (2, "order_id", "unique"): 1,
                   (2, "order_hour_of_day", "in_range"): 1, (3, "days_since_prior_order", "not_null"): 1,
                   (None, "order_id", "not_null"): 1, (None, "days_since_prior_order", "in_range"): 1}


def test_planned_sample_has_whole_shoppers(spark, sf001):
    store = Q.store_for(spark, sf001)
    sample = Q.planned_user_sample(spark, sf001, ideal_lines=8000)
    plan = store.read("bronze", "order_products_planned_plan").first()
    assert 0 < plan.fraction < 1 and sample.first().sampling_fraction == plan.fraction
    assert abs(sample.count() / plan.total_lines - plan.fraction) < 0.15
    checks = {r.check_name: r for r in store.read("bronze", "order_products_planned_report").collect()}
    assert checks["journey_completeness_pct"].passed
    assert abs(checks["user_coverage_pct"].value / 100 - plan.fraction) < 3 * (plan.fraction * (1 - plan.fraction) / plan.total_users) ** 0.5 + 0.02


def test_demand_in_plain_python(spark):
    """Three made-up shoppers: the first two came back, and the third has prior orders only."""
    orders = [(1, 1, "prior", 1), (2, 1, "prior", 2), (3, 1, "train", 3), (4, 2, "prior", 1), (5, 2, "train", 2), (6, 3, "prior", 1)]
    baskets = {1: [10, 20], 2: [10], 3: [20, 30], 4: [20], 5: [20], 6: [10]}
    number = {o: (u, n) for o, u, _, n in orders}
    items = [(o, p, *number[o], int(p == min(ps))) for o, ps in baskets.items() for p in ps]
    got = demand.product_demand(
        spark.createDataFrame(items, "order_id long, product_id long, user_id long, order_number int, order_credit long"),
        spark.createDataFrame(orders, "order_id long, user_id long, eval_set string, order_number int")).collect()
    assert {r.product_id: (r.actual_orders, r.backtest_orders, round(r.forecast_orders, 9), r.repeated_orders) for r in got} == {
        10: (0, 1.0, round(2 / 3 + 1, 9), 1), 20: (2, 1.5, round(2 / 3 + 1, 9), 1), 30: (1, 0.0, round(1 / 3, 9), 0)}
