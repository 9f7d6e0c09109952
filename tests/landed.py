"""Writes small hand-built landed tables for tests; every row is made up.

Rows are dicts; columns they omit are NULL. Tables not given are absent and
read as empty.
"""

from __future__ import annotations

import datetime as dt
import os

from touchline.sources.schemas import LANDED

_seq = [0]


def write_tables(spark, folder: str, **tables: list[dict]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        schema = LANDED[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def visit(visit_id: str, ts: dt.datetime, client: str, **fields) -> dict:
    """A landed visit row; ``fields`` uses visit_log column names."""
    _seq[0] += 1
    row = {"visit_id": visit_id, "visit_time": ts, "client_id": client,
           "batch_date": (ts + dt.timedelta(days=1)).date(), "ingest_seq": _seq[0]}
    row.update(fields)
    return row


def link(client: str, account: str, day: dt.date = dt.date(2025, 9, 1)) -> dict:
    return {"obs_date": day, "client_id": client, "param_key": "UserID", "param_value": account}


def payment(pid: str, account: str, local: dt.datetime, amount: float,
            status: str = "approved") -> dict:
    return {"payment_id": pid, "user": account, "amount": amount, "status": status,
            "provider": "card", "created_at": local - dt.timedelta(hours=3)}


# A small rule table in the shape of the shipped one: referral first, then
# paid channels, platform types, then traffic sources.
RULES = [
    {"rule_order": 1, "ref_known": True, "channel": "Referral programme", "is_significant": True,
     "is_paid_direct": False},
    {"rule_order": 2, "utm_source": "vk", "utm_medium": "paid", "channel": "VK Ads",
     "is_significant": True, "is_paid_direct": False},
    {"rule_order": 3, "platform_type": "Search", "channel": "Direct: Search",
     "is_significant": True, "is_paid_direct": True},
    {"rule_order": 4, "traffic_source": "organic", "channel": "Organic search",
     "is_significant": True, "is_paid_direct": False},
    {"rule_order": 5, "traffic_source": "direct", "channel": "Direct entry",
     "is_significant": False, "is_paid_direct": False},
]
