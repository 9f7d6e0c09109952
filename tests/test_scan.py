"""The bucketed running scan equals a plain per-key window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline.functions.scan import running


def test_running_matches_plain_window(spark):
    rnd = random.Random(7)
    # Made-up rows: a heavy key "hot" with many rows, light keys, NULL values
    # and repeated timestamps.
    rows = []
    for i in range(600):
        key = "hot" if i % 3 else f"k{i % 17}"
        t = rnd.randint(0, 500)
        value = None if i % 11 == 0 else rnd.randint(-5, 20)
        rows.append((key, t, i, value))
    df = spark.createDataFrame(rows, "key string, t int, id int, value int")
    order = [F.col("t"), F.col("id")]
    got = running(df, ["key"], order, F.floor(F.col("t") / 37), {
        "s": ("sum", F.col("value")),
        "mx": ("max", F.when(F.col("value").isNotNull(), F.struct("t", "id", "value"))),
        "mn": ("min", F.col("value")),
    }).select("id", "s", F.col("mx.value").alias("last_value"), "mn")
    w = Window.partitionBy("key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.select(
        "id", F.sum("value").over(w).alias("s"),
        F.last("value", ignorenulls=True).over(w).alias("last_value"),
        F.min("value").over(w).alias("mn"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_reverse_scan_with_negated_buckets(spark):
    rows = [("a", t, t, 1) for t in range(50)]
    df = spark.createDataFrame(rows, "key string, t int, id int, value int")
    got = running(df, ["key"], [F.col("t").desc()], -F.floor(F.col("t") / 7),
                  {"after": ("sum", F.col("value"))}).select("t", "after").collect()
    assert {r.t: r.after for r in got} == {t: 50 - t for t in range(50)}
