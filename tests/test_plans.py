"""Physical plans: no Python evaluation or Cartesian product in the jobs,
filters and column pruning reach the Parquet scans."""

import re
import time

import pytest

from aislekit import session
from aislekit.operators import dashboard, features, reorder
from aislekit.plans.context import RetailData
from aislekit.session import lookup, stored
from aislekit.sources.raw import LINE_KEY
from tests.compare import assert_same_rows


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(df) -> list[str]:
    """The keys by which a plan deals out rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)]


def test_shopper_features_shuffle_baskets_once(spark, sf001):
    d = RetailData(spark, sf001, materialize=True)
    pairs = features.user_product_facts(d.order_products)
    assert shuffles(features.user_line_stats(pairs, d.products_enriched)) == ["user_id"]


def test_large_lookups_are_sent_to_every_task(spark):
    ids = spark.range(500_000).selectExpr("id as product_id", "id % 134 as aisle_id", "id % 21 as department_id")
    assert "strategy=broadcast" in lookup(ids)._jdf.queryExecution().analyzed().toString()
    assert "strategy=broadcast" not in lookup(spark.range(20_000_000))._jdf.queryExecution().analyzed().toString()


def test_training_rows_meet_by_shopper(spark, sf001):
    d = RetailData(spark, sf001, materialize=True)
    lines = d.lines_enriched.localCheckpoint()
    rows = reorder.training_set(lines, d.user_features, d.product_features, d.user_product_features)
    assert {keys for keys in shuffles(rows) if "product_id" in keys} == set()


def test_stored_pairs_stay_with_their_shopper(spark, sf001):
    d = RetailData(spark, sf001, materialize=True)
    assert shuffles(d.user_line_stats) == []
    assert shuffles(d.user_product_features) == []


def test_stored_lines_are_shuffled_by_shopper_only(spark, sf001):
    d = RetailData(spark, sf001)
    d.lines_enriched = stored(d.lines_enriched, "lines")
    assert shuffles(d.user_products) == ["user_id"]


def test_sales_are_shuffled_by_shopper_only(spark, sf001):
    d = RetailData(spark, sf001, materialize=True)
    items = (d.order_products.repartition("user_id")
             .join(d.products_enriched.select("product_id", "department_name"), "product_id"))
    segments = spark.createDataFrame([(1, "LOYAL")], "user_id long, rfm_segment string").repartition("user_id")
    dealt = shuffles(dashboard.sales_cube(items, segments))
    assert len(dealt) == 3 and dealt.count("user_id") == 2


def test_many_lines_are_dealt_out_in_parts_that_fit_into_memory(spark, sf001, monkeypatch):
    usual = RetailData(spark, sf001, materialize=True)
    assert usual.shopper_parts is None
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000)
    for materialize in (False, True):
        d = RetailData(spark, sf001, materialize=materialize)
        assert d.shopper_parts == -(-d.lines.count() // 1000) > 8
        assert_same_rows(d.user_features, usual.user_features.toPandas())
    plan = RetailData(spark, sf001).user_features._jdf.queryExecution().executedPlan().toString()
    assert f", {d.shopper_parts}), REPARTITION_BY_NUM" in plan  # Spark merges other parts by their compressed size
    assert d.user_products.select("user_id").distinct().count() == d.user_features.count()


def test_shuffle_files_go_with_the_write_that_made_them(spark):
    def files() -> int:
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return disk.getAllFiles().mkString(" ").count("/shuffle_")

    before = files()
    rows = session.stored(spark.range(1000).repartition(4, "id"), "numbers")
    for _ in range(50):  # they are removed in the background
        if files() <= before:
            break
        time.sleep(0.1)
    assert files() <= before and rows.count() == 1000
    assert spark.conf.get(session.FREE_SHUFFLES) == "false"
