"""What the referral programme brings: everyone an account invited, directly and through others.

Invitations are walked in leaps that double in length, so the number of steps grows with the
logarithm of the longest chain, and no pairs of inviters and the accounts far below them are made.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.scan import running
from touchline.operators.accounts import NO_REFERRER

#: What is summed over a network.
SUMS = {"network": "long", "payers": "long", "revenue": "decimal(28,6)"}
#: Members of a circle that one task looks through.
STRETCH = 10_000

Keep = Callable[[DataFrame], DataFrame]


def invitations(account_docs: DataFrame) -> DataFrame:
    """(id, inviter) of every account that somebody else invited."""
    return account_docs.where((F.col("referrer") != NO_REFERRER) & (F.col("referrer") != F.col("account_id"))).select(
        F.col("account_id").alias("id"), F.col("referrer").alias("inviter"))


def _above(nodes: DataFrame, **columns: str) -> DataFrame:
    """What the account that a leap leads to has: its own next leap, and ``columns`` by new name."""
    return nodes.select(F.col("id").alias("inviter"), F.col("inviter").alias("_next"),
                        *[F.col(c).alias(name) for name, c in columns.items()])


def circle_members(invited: DataFrame, keep: Keep) -> DataFrame:
    """(id) of the accounts that are met again on the way from inviter to inviter.

    Leaps from accounts below a circle never end. Once longer leaps neither lose a start nor a
    target, all others have ended, and the targets left are the circles.
    """
    leaps, before = invited, None
    while (size := tuple(leaps.agg(F.count("*"), F.count_distinct("inviter")).first())) != before and size[0]:
        before = size
        leaps = keep(leaps.join(_above(leaps), "inviter").select("id", F.col("_next").alias("inviter")))
    return leaps.select(F.col("inviter").alias("id")).distinct()


def add_up(nodes: DataFrame, keep: Keep) -> DataFrame:
    """Sums of each account and all below it, and ``levels`` down to the farthest of them.

    ``nodes`` has id, inviter (null at the top) and ``SUMS`` of the account alone, without circles.
    """
    nodes, leap = nodes.withColumn("levels", F.lit(0)), 1
    while not (linked := nodes.where("inviter is not null")).isEmpty():
        below = linked.groupBy(F.col("inviter").alias("id")).agg(
            *[F.sum(c).alias(f"_{c}") for c in SUMS], (F.max("levels") + leap).alias("_levels"))
        nodes = keep(nodes.join(below, "id", "left").join(_above(nodes), "inviter", "left").select(
            "id", F.col("_next").alias("inviter"),
            *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).cast(kind).alias(c) for c, kind in SUMS.items()],
            F.greatest("levels", "_levels").alias("levels")))
        leap *= 2
    return nodes.drop("inviter")


def circle_places(ring: DataFrame, keep: Keep) -> DataFrame:
    """(id, circle, place): the smallest id of an account's circle, and the invitations from there to it.

    ``ring`` has the id and inviter of all members of circles.
    """
    named, changed = ring.withColumn("circle", F.col("id")), True
    while changed:
        step = keep(named.join(_above(named, _circle="circle"), "inviter").select(
            "id", F.col("_next").alias("inviter"), F.least("circle", "_circle").alias("circle"),
            (F.col("_circle") < F.col("circle")).alias("changed")))
        changed = not step.where("changed").isEmpty()
        named = step.drop("changed")
    first = F.col("id") == F.col("circle")
    placed = (ring.join(named.select("id", "circle"), "id")
              .select("id", F.when(~first, F.col("inviter")).alias("inviter"), "circle", F.when(first, 0).otherwise(1).alias("place")))
    while not placed.where("inviter is not null").isEmpty():
        placed = keep(placed.join(_above(placed, _place="place"), "inviter", "left").select(
            "id", F.col("_next").alias("inviter"), "circle", (F.col("place") + F.coalesce("_place", F.lit(0))).alias("place")))
    return placed.drop("inviter")


def _around(ring: DataFrame, below: DataFrame, keep: Keep) -> DataFrame:
    """The sums of circle members: everyone on their circle and below it is in their network.

    ``below`` has the sums of what hangs on each member. Somebody ``levels`` below the member at
    place q is levels + q - p invitations from the one at place p, or a whole round more if q < p.
    """
    members = keep(circle_places(ring, keep).join(below, "id"))
    far = F.col("levels") + F.col("place")
    stretch = F.floor(F.col("place") / STRETCH)
    seen = running(members, ["circle"], [F.col("place")], stretch, {"_upto": ("max", far)})
    seen = running(seen, ["circle"], [F.desc("place")], -stretch, {"_from": ("max", far)})
    earlier = seen.select("circle", (F.col("place") + 1).alias("place"), F.col("_upto").alias("_before"))
    whole = members.groupBy("circle").agg(F.count("*").alias("_round"), *[F.sum(c).cast(k).alias(c) for c, k in SUMS.items()])
    return (seen.drop(*SUMS).join(earlier, ["circle", "place"], "left").join(whole, "circle")
            .select("id", *SUMS, (F.greatest("_from", F.col("_before") + F.col("_round")) - F.col("place")).cast("int").alias("levels")))


def referral_network(account_docs: DataFrame, payments: DataFrame, referrers: DataFrame, keep: Keep) -> DataFrame:
    """Per inviter, the accounts invited directly and in all, how far down they go, and what they paid.

    ``payments`` are the approved ones (account_id, amount), ``referrers`` the referral
    dictionary. Invitations may run in a circle; nobody is in their own network.
    """
    invited = keep(invitations(account_docs))
    paid = payments.groupBy(F.col("account_id").alias("id")).agg(F.sum("amount").alias("revenue"))
    alone = keep(invited.join(paid, "id", "left").select(
        "id", F.lit(1).cast("long").alias("network"), F.when(F.col("revenue").isNull(), 0).otherwise(1).cast("long").alias("payers"),
        F.coalesce("revenue", F.lit(0)).cast(SUMS["revenue"]).alias("revenue")))
    circles = keep(circle_members(invited, keep))
    tops = invited.select(F.col("inviter").alias("id")).distinct().join(invited, "id", "left_anti").union(circles)
    nodes = (invited.join(circles, "id", "left_anti").unionByName(tops.withColumn("inviter", F.lit(None).cast("string")))
             .join(alone, "id", "left").select("id", "inviter", *[F.coalesce(c, F.lit(0)).cast(k).alias(c) for c, k in SUMS.items()]))
    totals = add_up(keep(nodes), keep)
    if not circles.isEmpty():
        around = _around(invited.join(circles, "id"), totals.join(circles, "id"), keep)
        totals = totals.join(circles, "id", "left_anti").unionByName(around)
    own = alone.select("id", *[F.col(c).alias(f"_{c}") for c in SUMS])
    direct = invited.groupBy(F.col("inviter").alias("id")).agg(F.count("*").alias("direct"))
    less = {c: (F.col(c) - F.coalesce(f"_{c}", F.lit(0))).cast(k).alias(c) for c, k in SUMS.items()}
    return (direct.join(totals, "id").join(own, "id", "left")
            .join(referrers.withColumnRenamed("identifier", "id"), "id", "left")
            .select(F.col("id").alias("inviter"), "ref_label", "direct", less["network"], "levels", less["payers"], less["revenue"]))
