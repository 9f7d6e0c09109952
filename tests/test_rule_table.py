"""Editable rule tables may also test country, language and internal domains."""

from __future__ import annotations

import datetime as dt

import pytest
from touchline.operators import channels


def test_extra_rule_conditions(spark):
    # Made-up visits and rules.
    visits = spark.createDataFrame(
        [("1", None, "organic", "Germany", "de", None, None),
         ("2", None, "organic", "France", "fr", None, None),
         ("3", None, None, None, None, "app.shop.example", None),
         ("4", "TAG", "organic", "Germany", "de", None, None)],
        "visit_id string, ref_tag string, last_traffic_source string, country string, "
        "browser_language string, last_referrer_domain string, last_utm_source string")
    referrers = spark.createDataFrame([("TAG", "Partner")], "identifier string, ref_label string")
    rules = [
        {"rule_order": 1, "ref_known": True, "channel": "Referral", "is_significant": True,
         "is_paid_direct": False},
        {"rule_order": 2, "internal_domains": ["shop.example", "app.shop.example"],
         "channel": "Internal", "is_significant": False, "is_paid_direct": False},
        {"rule_order": 3, "traffic_source": "organic", "country": "Germany", "language": "de",
         "channel": "Organic DE", "is_significant": True, "is_paid_direct": False},
        {"rule_order": 4, "traffic_source": "organic", "channel": "Organic", "is_significant": True,
         "is_paid_direct": False},
    ]
    got = {r.visit_id: (r.channel, r.is_significant)
           for r in channels.classify_with_rules(visits, referrers, rules).collect()}
    assert got == {"1": ("Organic DE", True), "2": ("Organic", True),
                   "3": ("Internal", False), "4": ("Referral", True)}
