"""Stored tables: snapshots, clustered rewrites, restartable builds, manifests."""

import os
import tempfile

from pyspark.sql import functions as F
from aislekit.plans.context import RetailData
from aislekit.session import stored
from aislekit.sources import raw
from aislekit.sources.tables import (TableStore, clustered_write, layer_summary, read_snapshot,
                                     snapshot_history, write_snapshot)
from tests.compare import assert_same_rows


def test_snapshots_keep_versions(spark, sf001):
    path = tempfile.mkdtemp(prefix="aislekit-snap-")
    orders = raw.read_raw(spark, sf001, "grocery_orders")
    write_snapshot(orders, path, 0)
    write_snapshot(orders.limit(10), path, 1)
    assert read_snapshot(spark, path, 0).count() == orders.count()
    assert read_snapshot(spark, path).count() == 10
    write_snapshot(orders.limit(5), path, 1)
    hist = {r.snapshot_version: r.row_count for r in snapshot_history(spark, path).collect()}
    assert hist == {0: orders.count(), 1: 5}
    plan = read_snapshot(spark, path, 0)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_version" in plan


def _files_covering(spark, path, col, value):
    df = spark.read.parquet(path).select(col, F.col("_metadata.file_name").alias("f"))
    ranges = df.groupBy("f").agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return ranges.filter((F.col("lo") <= value) & (F.col("hi") >= value)).count(), ranges.count()


def test_clustered_write_preserves_rows_and_narrows_files(spark, sf01):
    d = RetailData(spark, sf01)
    up = d.user_product_features
    base = tempfile.mkdtemp(prefix="aislekit-z-")
    clustered, plain = os.path.join(base, "z"), os.path.join(base, "plain")
    clustered_write(up, ("user_id", "product_id"), clustered, files=8)
    up.repartition(8).write.parquet(plain)
    z = spark.read.parquet(clustered)
    assert assert_same_rows(z, up.toPandas()) > 0
    uid = up.select(F.min("user_id")).first()[0] + 500
    pid = 13
    z_users, z_files = _files_covering(spark, clustered, "user_id", uid)
    p_users, _ = _files_covering(spark, plain, "user_id", uid)
    z_prod, _ = _files_covering(spark, clustered, "product_id", pid)
    p_prod, _ = _files_covering(spark, plain, "product_id", pid)
    assert z_files == 8
    assert z_users < p_users and z_prod < p_prod


def test_manifest_flags_missing_and_extra(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "aisles.csv").write_text("aisle_id,aisle\n1,fruit\n")
    (folder / "notes.txt").write_text("x" * 2048)
    rows = {r.file_name: r for r in raw.file_manifest(spark, str(folder), ["aisles", "products"]).collect()}
    assert rows["products"].present is False and rows["products"].size_mb is None
    assert rows["aisles"].present is True
    assert rows["notes"].size_mb == 2048 / 1024 / 1024
    assert abs(rows["TOTAL"].size_mb - (rows["aisles"].size_mb + rows["notes"].size_mb)) < 1e-12


def test_register_layer_in_catalog(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="aislekit-cat-"))
    d = RetailData(spark, sf001)
    store.write(d.orders_cleaned, "silver", "orders_cleaned")
    store.write(d.products_enriched, "silver", "products_enriched")
    names = store.register("silver", "silver_test_db")
    assert sorted(names) == ["silver_test_db.orders_cleaned", "silver_test_db.products_enriched"]
    assert spark.table("silver_test_db.orders_cleaned").count() == d.orders_cleaned.count()
    summary = {r.table_name: r.row_count for r in
               layer_summary({n: store.read("silver", n) for n in store.tables("silver")}).collect()}
    assert summary["TOTAL"] == summary["orders_cleaned"] + summary["products_enriched"]


def test_clustered_rewrite_looks_names_up_after_moving_rows(spark):
    rows = spark.createDataFrame([(u, p, f"name {p}" if p else None) for u in range(20) for p in range(5)], "u long, p long, name string")
    path = tempfile.mkdtemp(prefix="aislekit-cluster-")
    clustered_write(rows, ("u", "p"), path, 4, names=rows.select("p", "name").distinct())
    assert assert_same_rows(spark.read.parquet(path), rows.toPandas()) == 100
