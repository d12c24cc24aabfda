"""Declared schemas of the six raw exports.

Ids are 64-bit; sequence numbers, day, hour, cart position and the reorder
flag are 32-bit; the gap between orders is a double.  Declaring the schema
avoids an inference pass over the data and pins types across file formats.
"""

from pyspark.sql import types as T

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department", T.StringType()),
])

AISLES = T.StructType([
    T.StructField("aisle_id", T.LongType()),
    T.StructField("aisle", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("aisle_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("eval_set", T.StringType()),
    T.StructField("order_number", T.IntegerType()),
    T.StructField("order_dow", T.IntegerType()),
    T.StructField("order_hour_of_day", T.IntegerType()),
    T.StructField("days_since_prior_order", T.DoubleType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("add_to_cart_order", T.IntegerType()),
    T.StructField("reordered", T.IntegerType()),
])

# Raw table name -> declared schema.  The two line tables share one schema.
RAW_TABLES = {
    "departments": DEPARTMENTS,
    "aisles": AISLES,
    "products": PRODUCTS,
    "grocery_orders": ORDERS,
    "order_products_prior": ORDER_LINES,
    "order_products_train": ORDER_LINES,
}

LINE_TABLES = ("order_products_prior", "order_products_train")

# Free text, which may hold any character.
NAME_COLUMNS = ("department", "aisle", "product_name")
