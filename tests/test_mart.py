"""The mart of a job that reads few columns, against the whole mart."""

import datetime as dt

import pytest

from tests.landed import RULES, link, payment, visit, write_tables
from touchline.plans.mart import MartBuild

DAY = dt.datetime(2025, 9, 10, 12)


@pytest.mark.parametrize("columns", [("last_channel",), ("lsig_source",), ("country", "last_campaign", "is_new_user")])
def test_only_what_a_job_reads_is_carried_along(spark, tmp_path, columns):
    visits = [visit(str(i), DAY + dt.timedelta(days=i - 20), "ABC"[i % 3], country="DE", last_utm_campaign=f"sale {i % 4}",
                    last_traffic_source="organic" if i % 5 else "direct", start_url="https://made-up.example/") for i in range(40)]
    folder = write_tables(spark, str(tmp_path), visit_log=visits, channel_rules=RULES, visitor_params=[link("A", "a1")],
                          account_docs=[{"account_id": "a1", "created_at": DAY}],
                          payment_docs=[payment("p1", "a1", DAY + dt.timedelta(days=9), 70.0)])
    wanted = ["visit_id", "identity", *columns, "payments_approved_sum", "payments_approved_sum_time_decay"]
    whole, narrow = MartBuild(spark, folder), MartBuild(spark, folder, columns=columns)
    rows = sorted(map(tuple, whole.credited.select(*wanted).collect()), key=str)
    assert len(rows) == 29 and sum(r[-1] for r in rows) == pytest.approx(70)
    assert sorted(map(tuple, narrow.credited.select(*wanted).collect()), key=str) == rows
    # Neither keeps a wide copy of the exports, long addresses among them.
    assert not {"start_url", "watch_ids", "last_banner_name"} & {*whole.enriched.columns, *narrow.enriched.columns}
