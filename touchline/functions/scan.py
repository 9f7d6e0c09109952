"""Skew-safe running aggregates along ordered timelines.

A plain ``Window.partitionBy(key).orderBy(ts)`` puts every row of a key into
one task. Journey keys are heavily skewed (one monitoring browser alone can
hold a tenth of all visits), so this module computes running aggregates as a
two-level prefix scan instead:

1. rows are split into (key, bucket) segments, where the bucket is derived
   from the ordering time and never decreases along the order;
2. inside each segment the running aggregate is an ordinary window;
3. each segment's total is aggregated (partial aggregation, no skew), the
   totals of earlier segments of the same key are combined with a small
   window over one row per segment, and joined back as a carry-in.

Only associative aggregates are offered: ``sum``, ``min`` and ``max``. "Last
non-NULL value so far" is ``max`` over ``struct(order..., value)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from touchline.functions.parsing import wall_clock

_AGGS = {"sum": F.sum, "min": F.min, "max": F.max}
_EPOCH = dt.datetime(1970, 1, 1)


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Bucket number of a naive timestamp: whole ``bucket_seconds`` since 1970."""
    secs = F.timestamp_diff("SECOND", wall_clock(_EPOCH), ts)
    return F.floor(secs / F.lit(bucket_seconds)).cast("long")


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    specs: Mapping[str, tuple[str, Column]],
) -> DataFrame:
    """Add one column per spec: the running aggregate up to and including the row.

    ``keys`` must be non-NULL columns of ``df``; ``bucket`` must never decrease
    along ``order`` within a key. ``specs`` maps an output name to
    ``(kind, expression)`` with kind ``sum``, ``min`` or ``max``.
    """
    keys = list(keys)
    b = "_scan_bucket"
    staged = df.withColumn(b, bucket)
    segment = (
        Window.partitionBy(*keys, b).orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    staged = staged.select(
        "*", *[_AGGS[k](e).over(segment).alias(f"_loc_{n}") for n, (k, e) in specs.items()]
    )
    totals = staged.groupBy(*keys, b).agg(
        *[_AGGS[k](e).alias(f"_tot_{n}") for n, (k, e) in specs.items()]
    )
    earlier = (
        Window.partitionBy(*keys).orderBy(b)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = totals.select(
        *keys, b,
        *[_AGGS[k](F.col(f"_tot_{n}")).over(earlier).alias(f"_in_{n}")
          for n, (k, _) in specs.items()],
    )
    out = staged.join(carry, on=[*keys, b], how="left")
    return out.select(
        *[F.col(c) for c in df.columns],
        *[_combine(k, F.col(f"_in_{n}"), F.col(f"_loc_{n}")).alias(n)
          for n, (k, _) in specs.items()],
    )
