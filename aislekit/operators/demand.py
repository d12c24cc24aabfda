"""How many of the shoppers' next orders will hold a product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_demand(order_products: DataFrame, orders: DataFrame) -> DataFrame:
    """Expected orders for each product sold, as of now and as of before the shoppers' latest ('train') order.

    A shopper's next order holds a product as often as their orders did so far, so the shares of orders that
    held it are summed over shoppers.  One latest order says less: it holds or lacks a product by chance.

    ``actual_orders`` are the latest orders that hold the product.  ``backtest_orders`` forecasts them from
    'prior' orders, and ``repeated_orders`` is the plain forecast that shoppers repeat their last prior order.
    ``forecast_orders`` looks at the orders to come, one for each shopper with order lines.  Latest orders of
    shoppers without prior lines add nothing to the back-test.
    """
    prior = F.col("eval_set").eqNullSafe("prior")
    bought = order_products.join(orders.select("order_id", "eval_set"), "order_id").groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(prior).alias("prior_orders"), F.count_if(F.col("eval_set") == "train").alias("latest_orders"),
        F.sum("order_credit").alias("order_credit"), F.sum(F.when(prior, F.col("order_credit"))).alias("prior_credit"),
        F.max(F.when(prior, F.col("order_number"))).alias("last_prior"))
    back = orders.where("eval_set = 'train'").select("user_id", F.lit(True).alias("came_back")).distinct()
    shopper = Window.partitionBy("user_id")
    shares = bought.select(
        "user_id", "product_id", "latest_orders",
        (F.col("orders") / F.sum("order_credit").over(shopper)).alias("share"),
        F.try_divide("prior_orders", F.sum("prior_credit").over(shopper)).alias("prior_share"),
        (F.col("last_prior") == F.max("last_prior").over(shopper)).alias("repeated"))

    return shares.join(back, "user_id", "left").groupBy("product_id").agg(
        F.sum("latest_orders").alias("actual_orders"),
        F.coalesce(F.sum(F.when(F.col("came_back"), F.col("prior_share"))), F.lit(0.0)).alias("backtest_orders"),
        F.sum("share").alias("forecast_orders"),
        F.count_if(F.col("came_back") & F.col("repeated")).alias("repeated_orders"))


def backtest_errors(demand: DataFrame) -> DataFrame:
    """One row: the absolute errors of the back-test and of plain repetition, summed over all products."""
    return demand.agg(*[F.sum(F.abs(F.col(c) - F.col("actual_orders"))).alias(f"{c}_error") for c in ("backtest_orders", "repeated_orders")])
