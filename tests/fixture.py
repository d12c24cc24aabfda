"""A tiny hand-made set of raw exports with dirty rows, ties and orphan keys.

All rows are made up for the tests.  Cleaning keeps orders 1-7 minus the
dropped ones: 11 rows -> 10 after the dedupe -> 9 without the null user -> 7
in range.  Eleven lines in six orders survive enrichment.
"""

import os

import pandas as pd

AISLES = [(1, "fruit"), (2, "dairy")]
DEPARTMENTS = [(1, "produce"), (2, "chilled")]
PRODUCTS = [
    (10, " Apple ", 1, 1), (20, "Milk", 2, 2), (30, "Yogurt", 2, 2),
    (40, "Mystery", 9, 9),   # unknown aisle and department
    (50, "Unsold", 1, 1),    # never bought
]
ORDERS = [
    (1, 1, "prior", 1, 0, 8, None), (2, 1, "prior", 2, 1, 9, 7.0), (3, 1, "train", 3, 2, 10, 14.0),
    (3, 1, "train", 3, 2, 10, 14.0),   # exact repeat
    (4, 2, "prior", 1, 5, 17, None), (5, 2, "train", 2, 6, 19, 30.0), (6, 3, "train", 1, 3, 10, None),
    (7, 4, "train", 1, 3, 12, None),   # no lines
    (8, None, "train", 1, 3, 12, None),  # null user
    (9, 5, "prior", 1, 7, 12, None),   # day out of range
    (10, 5, "train", 2, None, 12, 3.0),  # null day
]
PRIOR_LINES = [
    (1, 10, 1, 0), (1, 20, 2, 0), (2, 10, 1, 1), (2, 20, 2, 1), (2, 30, 3, 0), (4, 20, 1, 0), (4, 30, 2, 0),
    (9, 10, 1, 0),   # its order is dropped by cleaning
]
TRAIN_LINES = [
    (3, 10, 1, 1), (5, 30, 1, 1), (5, 40, 2, 0), (6, 10, 1, 0),
    (6, 99, 2, 0),   # unknown product
]

TYPES = {
    "aisles": {"aisle_id": "int64", "aisle": "object"},
    "departments": {"department_id": "int64", "department": "object"},
    "products": {"product_id": "int64", "product_name": "object", "aisle_id": "int64", "department_id": "int64"},
    "grocery_orders": {"order_id": "int64", "user_id": "Int64", "eval_set": "object", "order_number": "Int32",
                       "order_dow": "Int32", "order_hour_of_day": "Int32", "days_since_prior_order": "float64"},
    "order_products_prior": {"order_id": "int64", "product_id": "int64", "add_to_cart_order": "int32",
                             "reordered": "int32"},
}
TYPES["order_products_train"] = TYPES["order_products_prior"]

ROWS = {"aisles": AISLES, "departments": DEPARTMENTS, "products": PRODUCTS, "grocery_orders": ORDERS,
        "order_products_prior": PRIOR_LINES, "order_products_train": TRAIN_LINES}


def write_fixture(folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, rows in ROWS.items():
        cols = list(TYPES[name])
        pdf = pd.DataFrame(rows, columns=cols).astype(TYPES[name])
        pdf.to_parquet(os.path.join(folder, f"{name}.parquet"), index=False)
    return folder
