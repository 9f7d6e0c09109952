"""Stored tables are found through Spark, and no time zone moves a boundary."""

import datetime as dt
import os

from touchline.functions.parsing import wall_clock
from touchline.operators import creatives


def test_boundaries_are_wall_clock_times(spark):
    moment = dt.datetime(2025, 9, 1)
    row = spark.range(1).select(wall_clock(moment).alias("t"))
    assert row.schema["t"].dataType.simpleString() == "timestamp_ntz" and row.first().t == moment


def test_replayed_image_fetch_changes_nothing(spark):
    shape = "fetch_date date, image_hash string, original_url string, preview_url string, name string, type string, subtype string"
    old, new = (spark.createDataFrame([(dt.date(2025, m, 1), "h", "u", "p", n, "t", "s")], shape)
                for m, n in ((1, "old"), (2, "new")))
    table = creatives.upsert_images(creatives.latest_images(new, "fetch_date"), old)
    assert [r.name for r in table.collect()] == ["new"]
