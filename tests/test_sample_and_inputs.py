"""Sample checks, approximate reach, the file manifest and the separation of inputs."""

from aislekit.operators import approx, sampling
from aislekit.plans import queries as Q
from aislekit.session import workspace
from aislekit.sources.raw import file_manifest


def test_sampled_shoppers_have_complete_histories(spark):
    """Made-up orders, some with headers of two shoppers or none."""
    headers = [(o, o % 40) for o in range(400)] + [(o, (o + 7) % 40) for o in range(0, 400, 9)] + [(5, None), (None, 3)]
    orders = spark.createDataFrame(headers, "order_id long, user_id long")
    lines = spark.createDataFrame([(o, p, 1, 0) for o in range(410) for p in range(o % 5 + 1)],
                                  "order_id long, product_id long, add_to_cart_order int, reordered int")
    users = sampling.sampled_users(orders, 0.4)
    sample = sampling.sample_by_user(orders, lines, 0.4)
    checks = {r.check_name: r for r in sampling.user_sample_checks(orders, lines, sample, users).collect()}
    assert checks["journey_completeness_pct"].value == 100 and checks["journey_completeness_pct"].passed
    assert abs(checks["user_coverage_pct"].value - 100 * users.dropna().count() / 40) < 1e-9
    assert abs(checks["line_reduction_pct"].value - 100 * (1 - sample.count() / lines.count())) < 1e-9


def test_approximate_reach_is_within_five_percent(spark, sf01):
    products = Q._data(spark, sf01).lines_enriched.select("product_id").distinct().count()
    assert Q.approx_product_reach(spark, sf01).count() == products
    rows = spark.range(60_000).selectExpr("id % 3 as product_id", "id div 3 as order_id", "id % 9000 as user_id")
    for r in approx.product_reach(rows).collect():
        assert abs(r.approx_orders / 20_000 - 1) < 0.05 and abs(r.approx_users / 3_000 - 1) < 0.05


def test_empty_files_are_present(spark, tmp_path):
    (tmp_path / "aisles.csv").touch()
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / "part-0.csv").write_bytes(b"x" * 1048576)
    (tmp_path / "orders" / "_SUCCESS").touch()
    got = {r.file_name: (r.size_mb, r.present) for r in file_manifest(spark, str(tmp_path), ["aisles", "products"]).collect()}
    assert got == {"aisles": (0.0, True), "orders": (1.0, True), "products": (None, False), "TOTAL": (1.0, True)}


def test_inputs_have_workspaces_of_their_own(spark):
    paths = ["/data/a/b", "/data/a_b", "/x" * 100 + "/data/b", "/y" * 100 + "/data/b"]
    assert len({workspace(spark, p) for p in paths}) == 4
    assert workspace(spark, "/data/a/b/") == workspace(spark, "/data/a/b")
