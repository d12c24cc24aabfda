"""What a run leaves behind: reports beside tables, safe writes, fresh models, CSV input."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from aislekit.operators import reorder
from aislekit.sources import raw
from aislekit.sources.tables import TableStore


def test_failed_write_keeps_the_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    old = store.write(spark.range(5), "gold", "t")
    with pytest.raises(Exception, match="stop here"):
        store.write(spark.range(9).select(F.when(F.col("id") < 8, F.col("id"))
                                          .otherwise(F.raise_error(F.lit("stop here")).cast("long")).alias("id")), "gold", "t")
    assert store.read("gold", "t").count() == 5
    assert store.write(spark.range(7), "gold", "t").count() == 7
    assert store.read("gold", "t").count() == 7 and old.count() == 5


@pytest.mark.parametrize("n", [0, 7, 23, 100])
def test_lift_by_decile_equals_sorting(spark, n):
    rows = [((i * 7 % 11) / 11, float(i % 3 == 0)) for i in range(n)]
    got = sorted(reorder.lift_by_decile(spark.createDataFrame(rows, "probability double, label double")).collect())
    ordered, at, want = sorted(rows, reverse=True), 0, []
    for k in range(10):
        part = ordered[at:at + n // 10 + (k < n % 10)]
        at += len(part)
        if part:
            want.append((k + 1, len(part), sum(y for _, y in part), part[-1][0], part[0][0]))
    assert [(r.decile, r.rows, r.reorders, r.min_probability, r.max_probability) for r in got] == want
    if n:
        base = sum(y for _, y in rows) / n
        assert all(r.lift == pytest.approx(r.reorders / r.rows / base) for r in got)
