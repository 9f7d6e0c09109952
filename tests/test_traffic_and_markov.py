"""Removal effects, odd days and rolling users on small made-up traffic, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from touchline.config import Settings
from touchline.operators import loading, markov, traffic
from touchline.sources.schemas import LANDED


def at(day, hour=0):
    return dt.datetime(2025, 9, day, hour)


@pytest.fixture(scope="module")
def journeys(spark):
    """Paid: A B, B. Lost: A, A A, and one that paid only before it began."""
    touches = [("u1", 1, at(1), "A"), ("u1", 2, at(2), "B"), ("u1", 3, at(9), "A"), ("u2", 4, at(1), "A"),
               ("u3", 5, at(1), "B"), ("u4", 6, at(2), "A"), ("u4", 7, at(2), "A"), (None, 8, at(1), "C")]
    visits = spark.createDataFrame([(i, str(v), t, c) for i, v, t, c in touches],
                                   "identity string, visit_id string, visit_ts timestamp_ntz, last_channel string")
    payments = spark.createDataFrame([("u1", at(3)), ("u1", at(20)), ("u3", at(1)), ("u4", at(1)), ("u9", at(1))],
                                     "identity string, conversion_ts timestamp_ntz")
    return visits, payments


def test_markov_chain_solved_by_hand(spark, journeys):
    # From A: to B 1/4, to A 1/4, lost 1/2, so A reaches a payment with 1/3 and the start with 3/4 * 1/3 + 1/4 = 1/2.
    # Without A only the 1/4 that begin with B are left, without B nothing.
    revenue = spark.createDataFrame([(60.0,), (30.0,)], "amount double")
    got = {tuple(r) for r in markov.markov_attribution(*journeys, revenue).collect()}
    assert got == {("A", 0.5, 0.333333, 30.0), ("B", 1.0, 0.666667, 60.0)}


def test_no_payment_has_no_effects(spark, journeys):
    visits, payments = journeys
    none = spark.createDataFrame([], "amount double")
    got = {tuple(r) for r in markov.markov_attribution(visits, payments.limit(0), none).collect()}
    assert got == {("A", None, None, None), ("B", None, None, None)}
    assert markov.markov_attribution(visits.limit(0), payments, none).count() == 0


def test_days_out_of_line_with_four_weeks(spark):
    start = dt.date(2025, 9, 1)
    counts = [10] * 28 + [14, 6, 13, 7]
    rows = [(c, start + dt.timedelta(days=k)) for k, n in enumerate(counts) for c in ("steady", None) for _ in range(n)]
    rows += [("once", start)]
    settings = Settings(report_start=start, as_of=dt.datetime(2025, 10, 3))
    got = {tuple(r) for r in traffic.traffic_anomalies(
        spark.createDataFrame(rows, "last_channel string, dt date"), settings).collect()}
    assert got == {(c, dt.date(2025, 9, d), n, 10.0, 0.0, way) for c in ("steady", None)
                   for d, n, way in ((29, 14, "spike"), (30, 6, "drop"))}


def test_rolling_users_from_stored_days(spark, tmp_path):
    settings = Settings(report_start=dt.date(2025, 9, 1), as_of=dt.datetime(2025, 9, 11))
    path = str(tmp_path / "parts")
    columns = "identity string, visit_id string, dt date, last_channel string"
    visits = [("u", "1", dt.date(2025, 9, 1), "A"), ("u", "2", dt.date(2025, 9, 2), "B"), (None, "3", dt.date(2025, 9, 2), "B"),
              (None, "4", dt.date(2025, 9, 2), "B"), ("v", "5", dt.date(2025, 9, 9), "A")]
    traffic.store_daily_users(spark.createDataFrame(visits, columns), path, traffic.next_night(spark, path))
    late = [*visits, ("w", "6", dt.date(2025, 9, 2), "B")]
    traffic.store_daily_users(spark.createDataFrame(late, columns), path, traffic.next_night(spark, path), {dt.date(2025, 9, 2)})
    assert spark.read.parquet(path).where("night = 2").select("dt").distinct().count() == 1  # other days stay as they are
    got = {(r.dt.day, r.last_channel, r.is_total): (r.users_1d, r.users_7d, r.users_30d) for r in
           traffic.rolling_active_users(traffic.stored_daily_users(spark, path), settings).collect()}
    assert got[1, "A", False] == got[1, None, True] == (1, 1, 1) and (1, "B", False) not in got
    assert got[2, "B", False] == (4, 4, 4) and got[2, None, True] == (4, 4, 4)  # u came by two channels
    assert got[9, "A", False] == (1, 1, 2) and got[9, "B", False] == (0, 0, 4) and got[9, None, True] == (1, 1, 5)
    assert len(got) == 10 + 9 + 10


def test_rejected_values(spark):
    schema = LANDED["ad_spend"]
    rows = [{"ingest_seq": 1, "day": "Total", "campaign_id": "--", "cost": "1e3", "clicks": "0"},
            {"ingest_seq": 2, "day": "2025-02-30", "campaign_id": "-5", "impressions": "99999999999", "clicks": " 3"},
            {"ingest_seq": 3, "day": "2025-02-28", "cost": "N/A", "clicks": "nan", "impressions": ""}]
    raw = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    got = {tuple(r)[1:] for r in loading.rejected_values(raw, "ad_spend").collect()}
    assert got == {(1, "day", "Total"), (1, "cost", "1e3"), (2, "day", "2025-02-30"), (2, "campaign_id", "-5"),
                   (2, "impressions", "99999999999"), (2, "clicks", " 3"), (3, "cost", "N/A")}
