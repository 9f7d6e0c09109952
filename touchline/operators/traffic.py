"""Traffic over the calendar: days out of line, and users over rolling periods.

Distinct users of a period can't be added up from its days, but sketches of them can be
united. Daily sketches are stored once, and any longer period comes from the stored ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.config import DEFAULT, Settings
from touchline.operators.channels import journey_key
from touchline.sources.landed import stored

#: Days before a day that say what is usual.
USUAL_DAYS = 28
#: Sketches have two to this power buckets: distinct users are off by 0.9% on average.
SKETCH_BITS = 13
PERIODS = (1, 7, 30)


def _calendar(settings: Settings) -> Column:
    """All days of the report window."""
    return F.explode(F.sequence(F.lit(settings.report_start), F.lit(settings.as_of_date - dt.timedelta(days=1))))


def traffic_anomalies(visits: DataFrame, settings: Settings = DEFAULT, limit: float = 3.0) -> DataFrame:
    """Days on which a channel's visits are out of line with the four weeks before.

    A day is compared with the median of those weeks, in units of their median deviation, which
    single odd days hardly move. Days without a visit count as 0. ``visits`` has dt and last_channel.
    """
    counts = visits.groupBy("last_channel", "dt").agg(F.count("*").alias("visits"))
    empty = counts.select("last_channel").distinct().select("last_channel", _calendar(settings).alias("dt"),
                                                            F.lit(0).cast("long").alias("visits"))
    daily = counts.union(empty).groupBy("last_channel", "dt").agg(F.sum("visits").alias("visits"))
    before = Window.partitionBy("last_channel").orderBy("dt").rowsBetween(-USUAL_DAYS, -1)

    def median(values: Column) -> Column:
        ordered = F.array_sort(values)
        return (F.get(ordered, F.lit((USUAL_DAYS - 1) // 2)) + F.get(ordered, F.lit(USUAL_DAYS // 2))) / F.lit(2.0)

    apart = F.col("visits") - F.col("expected")
    return (daily.withColumn("_before", F.collect_list("visits").over(before)).where(F.size("_before") == USUAL_DAYS)
            .withColumn("expected", median(F.col("_before")))
            .withColumn("spread", median(F.transform("_before", lambda v: F.abs(v - F.col("expected")))))
            .where(F.abs(apart) > limit * F.greatest(F.col("spread"), F.lit(1.0)))
            .select("last_channel", "dt", "visits", "expected", "spread",
                    F.when(apart > 0, "spike").otherwise("drop").alias("direction")))


def store_daily_users(visits: DataFrame, path: str, night: int, days: Collection[dt.date] | None = None) -> None:
    """Writes each day's and channel's sketch of users below ``path``, for ``days`` or all.

    Parts of a later ``night`` take the place of earlier ones of the same day, so a night writes
    only the days that changed. A visit without identity is a user of its own.
    """
    if days is not None:
        visits = visits.where(F.col("dt").isin(list(days)))
    (visits.groupBy("dt", "last_channel")
     .agg(F.hll_sketch_agg(journey_key(F.col("identity"), F.col("visit_id")), F.lit(SKETCH_BITS)).alias("users"))
     .withColumn("night", F.lit(night).cast("long")).write.mode("append").parquet(path))


def stored_daily_users(spark: SparkSession, path: str) -> DataFrame:
    """The latest parts (dt, last_channel, users) of each day."""
    parts = spark.read.parquet(path)
    latest = parts.groupBy("dt").agg(F.max("night").alias("night"))
    return parts.join(latest, ["dt", "night"]).select("dt", "last_channel", "users")


def next_night(spark: SparkSession, path: str) -> int:
    """A number above those of all stored parts."""
    return (spark.read.parquet(path).agg(F.max("night")).first()[0] or 0) + 1 if stored(spark, path) else 1


def rolling_active_users(parts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct users in the 1, 7 and 30 days up to each day, by channel and in total (``is_total``).

    Each stored part is sent to the days whose periods it belongs to; no visit is read.
    """
    longest = max(PERIODS)
    cubed = parts.select("dt", "users", F.explode(F.array(
        F.struct("last_channel", F.lit(False).alias("is_total")),
        F.struct(F.lit(None).cast("string").alias("last_channel"), F.lit(True).alias("is_total")))).alias("_of"))
    sent = cubed.select("users", "_of.*", F.posexplode(F.sequence("dt", F.date_add("dt", longest - 1))).alias("_age", "dt"))
    users = lambda days: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_age") < days, F.col("users")))),
                                    F.lit(0)).cast("double").alias(f"users_{days}d")
    return (sent.where(F.col("dt").between(F.lit(settings.report_start), F.lit(settings.as_of_date - dt.timedelta(days=1))))
            .groupBy("dt", "last_channel", "is_total").agg(*map(users, PERIODS)))
