"""Data-driven attribution: what would be lost if a channel vanished from all journeys.

Journeys are walks over channels that end in a payment or get lost. Counted over all
journeys, the steps make an absorbing Markov chain; a channel's removal effect is the part
of the conversions that the chain loses when every step into the channel gets lost instead.
Spark counts the steps; the chain has one state for each channel label and is solved at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT, Settings
from touchline.functions.parsing import numeric_id
from touchline.functions.scan import running, time_bucket

START, CHANNEL, CONVERTED, LOST = "start", "channel", "converted", "lost"


def journey_touches(visits: DataFrame, payments: DataFrame,
                    keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """(identity, visit_id, visit_ts, last_channel, converts) of all touches up to the first payment.

    ``payments`` (identity, conversion_ts) before an identity's first touch don't count. An identity
    without a payment keeps all touches. ``keep`` may write the payments: Spark splits a hot
    identity in the join only when the other side is read from files.
    """
    touches = visits.where(F.col("identity").isNotNull()).select("identity", "visit_id", "visit_ts", "last_channel")
    first = touches.groupBy("identity").agg(F.min("visit_ts").alias("_first"))
    paid = (payments.join(first, "identity").where(F.col("conversion_ts") >= F.col("_first"))
            .groupBy("identity").agg(F.min("conversion_ts").alias("_paid")))
    return (touches.join(keep(paid), "identity", "left")
            .where(F.col("_paid").isNull() | (F.col("visit_ts") <= F.col("_paid")))
            .withColumn("converts", F.col("_paid").isNotNull()).drop("_paid"))


def step_counts(touches: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """How often journeys go from one state to another: (left, right, n), states as (kind, channel).

    Touches are numbered along their journey, and each one is sent to the step before and the step
    after it. Steps are grouped by identity and number, so a long journey is spread over tasks.
    """
    order = [F.col("visit_ts"), numeric_id("visit_id"), F.col("visit_id")]
    numbered = running(touches, ["identity"], order, time_bucket(F.col("visit_ts"), settings.journey_bucket_seconds),
                       {"_at": ("sum", F.lit(1))})
    state = lambda kind, channel: F.struct(F.lit(kind).alias("kind"), channel.alias("channel"))
    nothing = F.lit(None).cast("string")
    own = state(CHANNEL, F.col("last_channel"))
    steps = numbered.select("identity", "converts", F.explode(F.array(
        F.struct((F.col("_at") - 1).alias("step"), F.lit(None).cast("struct<kind:string,channel:string>").alias("left"),
                 own.alias("right")),
        F.struct(F.col("_at").alias("step"), own.alias("left"),
                 F.lit(None).cast("struct<kind:string,channel:string>").alias("right")))).alias("_s"))
    ends = F.when(F.col("converts"), state(CONVERTED, nothing)).otherwise(state(LOST, nothing))
    return (steps.groupBy("identity", "_s.step").agg(
                F.max("_s.left").alias("left"), F.max("_s.right").alias("right"), F.first("converts").alias("converts"))
            .select(F.coalesce("left", state(START, nothing)).alias("left"), F.coalesce("right", ends).alias("right"))
            .groupBy("left", "right").agg(F.count("*").alias("n")))


def removal_effects(steps: dict[tuple, int]) -> dict[str | None, float | None]:
    """By channel: 1 - p(without it) / p, from counts of steps between (kind, channel) states.

    None for all when no journey converts.
    """
    channels = sorted({s[1] for pair in steps for s in pair if s[0] == CHANNEL}, key=lambda c: (c is not None, c or ""))
    row = {(START, None): 0} | {(CHANNEL, c): k for k, c in enumerate(channels, 1)}
    into = np.zeros((len(row), len(row)))
    converts = np.zeros(len(row))
    leaving = np.zeros(len(row))
    for (left, right), n in steps.items():
        leaving[row[left]] += n
        if right in row:
            into[row[left], row[right]] += n
        elif right[0] == CONVERTED:
            converts[row[left]] += n
    into /= np.maximum(leaving, 1)[:, None]
    converts /= np.maximum(leaving, 1)

    def reached(without: int | None = None) -> float:
        moves = into.copy()
        if without is not None:
            moves[:, without] = 0
        return float(np.linalg.solve(np.eye(len(row)) - moves, converts)[0])

    if not converts.any():
        return dict.fromkeys(channels)
    whole = reached()
    return {c: 1 - reached(k) / whole for k, c in enumerate(channels, 1)}


def markov_attribution(visits: DataFrame, payments: DataFrame, revenue: DataFrame, settings: Settings = DEFAULT,
                       keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Removal effect, share and revenue of each channel; ``revenue`` (amount) is shared out."""
    counts = step_counts(journey_touches(visits, payments, keep), settings)
    effects = removal_effects({(tuple(r.left), tuple(r.right)): r.n for r in counts.collect()})
    total = float(revenue.agg(F.coalesce(F.sum("amount"), F.lit(0))).first()[0])
    whole = sum(e for e in effects.values() if e is not None)
    rows = [(c, e, None if e is None else e / whole, None if e is None else e / whole * total) for c, e in effects.items()]
    return visits.sparkSession.createDataFrame(
        rows, "channel string, removal_effect double, share double, revenue double").select(
        "channel", F.round("removal_effect", 6).alias("removal_effect"), F.round("share", 6).alias("share"),
        F.round("revenue", 2).alias("revenue"))
