"""Referral networks against a plain walk over made-up invitations, circles included."""

from __future__ import annotations

import random
from decimal import Decimal

from touchline.operators import referrals
from touchline.operators.accounts import NO_REFERRER
from touchline.session import materialize


def networks(spark, inviters: dict[str, str | None], paid: dict[str, int]) -> dict[str, tuple]:
    accounts = spark.createDataFrame(list(inviters.items()), "account_id string, referrer string")
    payments = spark.createDataFrame([(a, Decimal(part)) for a, n in paid.items() for part in (n, 1)],
                                     "account_id string, amount decimal(18,6)")
    labels = spark.createDataFrame([("A", "label of A")], "identifier string, ref_label string")
    rows = referrals.referral_network(accounts, payments, labels, materialize).collect()
    assert len({r.inviter for r in rows}) == len(rows)
    return {r.inviter: (r.ref_label, r.direct, r.network, r.levels, r.payers, int(r.revenue)) for r in rows}


def walked(inviters: dict[str, str | None], paid: dict[str, int]) -> dict[str, tuple]:
    """Every network by breadth-first search."""
    invited: dict[str, list[str]] = {}
    for account, inviter in inviters.items():
        if inviter not in (None, NO_REFERRER):
            invited.setdefault(inviter, []).append(account)
    found = {}
    for top in invited:
        seen, level, levels = {top}, [top], 0
        while level := [b for a in level for b in invited.get(a, []) if b not in seen]:
            seen.update(level)
            levels += 1
        seen.remove(top)
        if seen:
            found[top] = ("label of A" if top == "A" else None, len(set(invited[top]) - {top}), len(seen), levels,
                          len(seen & paid.keys()), sum(paid[a] + 1 for a in seen & paid.keys()))
    return found


def test_a_circle_of_three(spark):
    got = networks(spark, {"A": "C", "B": "A", "C": "B", "alone": None, "none": NO_REFERRER, "self": "self"}, {"A": 5, "B": 7})
    assert got == {"A": ("label of A", 1, 2, 2, 1, 8), "B": (None, 1, 2, 2, 1, 6), "C": (None, 1, 2, 2, 2, 14)}


def test_chains_trees_and_circles(spark, monkeypatch):
    """A long chain, random trees under inviters without an account, and circles with trees below them."""
    monkeypatch.setattr(referrals, "STRETCH", 3)
    draw = random.Random(2)
    inviters = {f"chain{i}": f"chain{i - 1}" for i in range(1, 40)}
    inviters |= {f"tree{i}": f"tree{draw.randrange(-3, i)}" for i in range(60)}
    inviters |= {f"ring{i}": f"ring{(i + 1) % 11}" for i in range(11)}
    inviters |= {f"leaf{i}": f"ring{draw.randrange(11)}" if i < 4 else f"leaf{draw.randrange(i)}" for i in range(30)}
    inviters |= {"x": "y", "y": "x", "z": "z", "below z": "z"}
    paid = {a: draw.randrange(100) for a in inviters if draw.random() < 0.4}
    assert networks(spark, inviters, paid) == walked(inviters, paid)


def test_nobody_invited(spark):
    assert networks(spark, {"A": None}, {"A": 1}) == {}
