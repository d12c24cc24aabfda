"""Sales by segment, department and weekday, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislekit.functions import expressions as X

DIMENSIONS = ("rfm_segment", "department_name", "order_dow")


def sales_cube(items: DataFrame, segments: DataFrame) -> DataFrame:
    """Lines, distinct orders and shoppers, and reorders for each combination of the three dimensions and each subtotal.

    ``items`` holds parts of orders: order_id, user_id, order_dow, department_name, lines, reorders.  An order
    has one shopper and one weekday, and a shopper one segment.  So departments are summed up within orders,
    then orders within shoppers, where one department of each order stands for the order in the subtotals.
    Orders and shoppers are rows by then, and counting them needs no distinct counts.  Items that are dealt out by
    ``user_id`` are not shuffled again before few rows are left.  Without items there are no rows.
    """
    lines, reorders = F.sum("lines").alias("lines"), F.coalesce(F.sum("reorders"), F.lit(0)).cast("long").alias("reorders")
    departments = items.groupBy("user_id", "order_id", "order_dow", "department_name").agg(lines, reorders)
    place = F.row_number().over(Window.partitionBy("user_id", "order_id").orderBy("department_name"))
    cells = (departments.withColumn("_place", place).groupBy("user_id", "order_dow", "department_name")
             .agg(lines, reorders, F.count(F.lit(1)).alias("_parts"), F.count_if(F.col("_place") == 1).alias("_firsts")))
    subtotals = F.explode(F.array(*[F.struct(F.lit(d).alias("d"), F.lit(w).alias("w")) for d in (True, False) for w in (True, False)]))
    shoppers = (cells.withColumn("_by", subtotals)
                .select("user_id", "lines", "reorders", F.col("_by.d").alias("by_department_name"), F.col("_by.w").alias("by_order_dow"),
                        F.when(F.col("_by.d"), F.col("department_name")).alias("department_name"),
                        F.when(F.col("_by.w"), F.col("order_dow")).alias("order_dow"),
                        F.when(F.col("_by.d"), F.col("_parts")).otherwise(F.col("_firsts")).alias("orders"))
                .groupBy("user_id", "by_department_name", "department_name", "by_order_dow", "order_dow")
                .agg(lines, reorders, F.sum("orders").alias("orders")))
    keys = ["by_department_name", "department_name", "by_order_dow", "order_dow"]
    cube = (shoppers.join(segments.select("user_id", "rfm_segment"), "user_id", "left")
            .groupingSets([[*keys, "rfm_segment"], keys], *keys, "rfm_segment")
            .agg((F.grouping("rfm_segment") == 0).alias("by_rfm_segment"), lines, reorders,
                 F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("shoppers")))
    names = F.concat_ws(",", *[F.when(F.col(f"by_{d}"), d) for d in DIMENSIONS])
    return cube.select(F.when(names == "", "total").otherwise(names).alias("grouped_by"), *DIMENSIONS, "lines", "orders", "shoppers",
                       "reorders", X.ratio("reorders", "lines").alias("reorder_rate"))
