"""One declared set of rules for the raw exports, and the rows that break them.

Rules, each for one column or for whole rows (``*``):

* ``not_null``: the value is present; a shopper's first order needs no gap before it.
* ``not_repeated``: fails all but one of each set of equal rows.
* ``unique``: fails all but one row of each key; the smallest row stays.
* ``in_range``: the value lies within its bounds, which are included.  NaN fails.
* ``known``: the id occurs in the table it refers to.

Nulls break ``not_null`` alone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislekit import schemas
from aislekit.operators.quality import ORDER_RANGES

# Smallest and largest valid value; None is no bound.
RANGES = {**ORDER_RANGES, "order_number": (1, None), "days_since_prior_order": (0, 30), "add_to_cart_order": (1, None), "reordered": (0, 1)}

# Tables whose first column is a key.
KEYED_TABLES = ("departments", "aisles", "products", "grocery_orders")

# Table -> its id columns and the tables that define these ids.
_LINE_REFERENCES = {"order_id": "grocery_orders", "product_id": "products"}
REFERENCES = {"products": {"aisle_id": "aisles", "department_id": "departments"}, **{name: _LINE_REFERENCES for name in schemas.LINE_TABLES}}


def rules_for(name: str) -> list[tuple[str, str]]:
    """Column and rule of every check of a raw table."""
    columns = schemas.RAW_TABLES[name].names
    return [("*", "not_repeated"),
            *[(c, "not_null") for c in columns],
            *[(c, "in_range") for c in columns if c in RANGES],
            *[(c, "known") for c in REFERENCES.get(name, {})],
            *[(c, "unique") for c in columns[:1] if name in KEYED_TABLES]]


def _missing(column: str) -> Column:
    missing = F.col(column).isNull()
    return missing & ~F.col("order_number").eqNullSafe(1) if column == "days_since_prior_order" else missing


def _out_of_range(column: str) -> Column:
    low, high = RANGES[column]
    below = F.col(column) < low
    return below if high is None else below | (F.col(column) > high)


def failing_rows(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Rows of ``tables[name]`` that break a rule, once for each rule, with ``column_name``, ``rule`` and ``rows_failed``.

    Equal rows are one row here, and ``rows_failed`` tells how many of them fail: a row sent a million times
    takes no more room than any other.
    """
    columns = schemas.RAW_TABLES[name].names
    rows = tables[name].groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    failed = {}
    for column, rule in rules_for(name):
        if rule == "not_repeated":
            failed[column, rule] = copies - 1
        elif rule == "not_null":
            failed[column, rule] = F.when(_missing(column), copies)
        elif rule == "in_range":
            failed[column, rule] = F.when(_out_of_range(column), copies)
        elif rule == "known":
            ids = tables[REFERENCES[name][column]].select(column, F.lit(True).alias(f"_known_{column}")).distinct()
            rows = rows.join(ids, column, "left")
            failed[column, rule] = F.when(F.col(column).isNotNull() & F.col(f"_known_{column}").isNull(), copies)
        else:
            # Only keys with several different rows need to know which of these stays.
            row = F.struct(*columns)
            disputed = rows.groupBy(column).agg(F.min(row).alias("_kept"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
            rows = rows.join(disputed.select(column, "_kept"), column, "left")
            stays = F.col("_kept").isNull() | (F.col("_kept").eqNullSafe(row))
            failed[column, rule] = F.when(F.col(column).isNotNull(), F.when(stays, copies - 1).otherwise(copies))
    broken = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), n.alias("rows_failed")) for (c, r), n in failed.items()])
    return rows.select(*columns, F.inline(F.filter(broken, lambda b: b["rows_failed"] > 0)))


def rule_results(tables: Mapping[str, DataFrame], failures: Mapping[str, DataFrame]) -> DataFrame:
    """One row per rule: the rows checked and those that break it, from the ``failing_rows`` of each table."""
    spark = next(iter(tables.values())).sparkSession
    declared = spark.createDataFrame([(t, *rule) for t in tables for rule in rules_for(t)], "table_name string, column_name string, rule string")
    sizes = _union([df.agg(F.count(F.lit(1)).alias("rows_checked")).withColumn("table_name", F.lit(t)) for t, df in tables.items()])
    counts = _union([df.groupBy("column_name", "rule").agg(F.sum("rows_failed").alias("rows_failed")).withColumn("table_name", F.lit(t))
                     for t, df in failures.items()])
    return (declared.join(sizes, "table_name").join(counts, ["table_name", "column_name", "rule"], "left")
            .select("table_name", "column_name", "rule", "rows_checked", F.coalesce("rows_failed", F.lit(0).cast("long")).alias("rows_failed")))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
