"""Chosen metrics and creatives as of a click, on made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from touchline.operators import creatives, reports


def test_slice_metrics(spark):
    day = lambda n: dt.date(2025, 9, n)
    rows = [("1", "u", day(1), "Ads", "DE", 10.0, 4.0), ("2", "u", day(2), "Ads", None, 0.0, 6.0),
            ("3", None, day(2), "Mail", "DE", 5.0, 5.0), ("4", "v", day(3), None, "FR", 1.0, 1.0)]
    mart = spark.createDataFrame(rows, "visit_id string, identity string, dt date, last_channel string, country string, "
                                       "payments_approved_sum double, payments_approved_sum_linear double")
    value = lambda *args, **more: {r.dimension: r.value for r in reports.slice_metrics(mart, *args, **more).collect()}
    assert value("revenue", "source") == {"Ads": 10, "Mail": 5, None: 1}
    assert value("revenue", "source", model="linear") == {"Ads": 10, "Mail": 5, None: 1}
    assert value("revenue", "country", model="linear") == {"DE": 9, None: 6, "FR": 1}
    assert value("users", "source", {"country": ["DE", "FR"]}) == {"Ads": 1, "Mail": 1, None: 1}
    assert value("visits", "country", {"source": ["Ads", "Mail"]}, (day(2), day(3))) == {None: 1, "DE": 1}
    with pytest.raises(ValueError, match="unknown metric"):
        value("luck", "source")


def test_creative_as_of_click(spark):
    day = lambda n: dt.date(2025, 9, n)
    versions = spark.createDataFrame(
        [(7, day(1), day(5), "first", None, None, None, "ON"), (7, day(5), None, "second", None, None, None, "OFF")],
        "ad_id long, valid_from date, valid_to date, title string, body string, href string, image_hash string, state string")
    visits = spark.createDataFrame([("1", "7", day(4)), ("2", "7", day(5)), ("3", "7", dt.date(2025, 8, 31)),
                                    ("4", "9", day(5)), ("5", None, day(5))], "visit_id string, last_ad_id string, dt date")
    assert {r.visit_id: r.title for r in creatives.creative_as_of(visits, versions).collect()} == {
        "1": "first", "2": "second", "3": None, "4": None}
