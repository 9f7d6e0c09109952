"""Campaign dimension, cost per click and cost allocated to paid visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import DEFAULT, Settings
from touchline.functions.parsing import wall_clock

AUTOTARGETING_PHRASE = "Autotargeting"
AUTOTARGETING_CRITERION = "---autotargeting"
DISPLAY_CRITERIA_SUFFIX = " (ad display criteria)"


def campaign_names(ad_costs: DataFrame, keyword_costs: DataFrame) -> DataFrame:
    """Newest name per campaign id and the first day since which it holds.

    A day's name is the greatest name among that day's spend rows; renames
    are detected per day, so a campaign renamed back and forth gets the date
    of its last switch to the current name.
    """
    cols = ["date", "campaign_id", "campaign_name"]
    rows = ad_costs.select(*cols).unionByName(keyword_costs.select(*cols)).where(
        F.col("date").isNotNull() & F.col("campaign_id").isNotNull()
        & F.col("campaign_name").isNotNull())
    days = rows.groupBy("campaign_id", "date").agg(F.max("campaign_name").alias("day_name"))
    per_campaign = Window.partitionBy("campaign_id")
    days = days.withColumn("latest", F.max_by("day_name", "date").over(per_campaign))
    days = days.withColumn(
        "last_other", F.max(F.when(F.col("day_name") != F.col("latest"), F.col("date")))
        .over(per_campaign))
    return days.groupBy("campaign_id").agg(
        F.first("latest").alias("campaign_name"),
        F.min(F.when(F.col("last_other").isNull() | (F.col("date") > F.col("last_other")),
                     F.col("date"))).alias("name_since"),
    )


def upsert_campaign_names(existing: DataFrame, fresh: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Type-1 upsert of the campaign dimension; ``updated_at`` only moves on a rename."""
    old = existing.select("campaign_id", F.col("campaign_name").alias("old_name"),
                          F.col("updated_at").alias("old_at"))
    new = fresh.select("campaign_id", F.col("campaign_name").alias("new_name"))
    j = old.join(new, "campaign_id", "full")
    changed = ~F.col("old_name").eqNullSafe(F.col("new_name"))
    return j.select(
        "campaign_id",
        F.coalesce("new_name", "old_name").alias("campaign_name"),
        F.when(F.col("new_name").isNotNull() & (changed | F.col("old_at").isNull()),
               wall_clock(run_ts)).otherwise(F.col("old_at")).alias("updated_at"),
    )


def _cpc(costs: DataFrame, key: str, settings: Settings) -> DataFrame:
    rows = costs.where(F.col("date").isNotNull() & (F.col("date") < F.lit(settings.as_of_date))
                       & F.col(key).isNotNull())
    agg = rows.groupBy("date", key).agg(
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("cost").cast("decimal(20,6)").alias("_cost"),
    )
    ratio = F.col("_cost") / F.col("clicks").cast("decimal(10,0)")
    return agg.select(
        "date", key, "clicks",
        F.col("_cost").cast("decimal(18,6)").alias("cost"),
        F.when(F.col("clicks") != 0, F.round(ratio, 4)).cast("decimal(18,4)").alias("cpc"),
    )


def keyword_cpc(keyword_costs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Daily cost per click per keyword criterion, pooled over campaigns and groups."""
    return _cpc(keyword_costs, "criterion", settings)


def ad_cpc(ad_costs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Daily cost per click per ad."""
    return _cpc(ad_costs, "ad_id", settings)


def phrase_criterion(phrase) -> F.Column:
    """Keyword-report criterion of a tracked ad phrase."""
    return F.when(phrase == F.lit(AUTOTARGETING_PHRASE), F.lit(AUTOTARGETING_CRITERION)).otherwise(
        F.replace(phrase, F.lit(DISPLAY_CRITERIA_SUFFIX), F.lit("")))


def with_visit_cost(visits: DataFrame, kw_cpc: DataFrame, ad_cpc_: DataFrame) -> DataFrame:
    """Add ``ad_cost_per_visit``: for paid-search visits that day's keyword
    CPC of the phrase, else the ad's CPC; NULL for other visits.

    ``visits`` needs dt, is_paid_direct, last_ad_phrase and last_banner_id.
    Both CPC tables hold one row per key, so the lookups never multiply visits.
    """
    v = visits.withColumn(
        "_crit", F.when(F.col("is_paid_direct"), phrase_criterion(F.col("last_ad_phrase")))
    ).withColumn("_ad", F.when(F.col("is_paid_direct"), F.col("last_banner_id")))
    kw = kw_cpc.select(F.col("date").alias("dt"), F.col("criterion").alias("_crit"),
                       F.col("cpc").alias("_kw"))
    ad = ad_cpc_.select(F.col("date").alias("dt"), F.col("ad_id").alias("_ad"),
                        F.col("cpc").alias("_adc"))
    j = v.join(kw, ["dt", "_crit"], "left").join(ad, ["dt", "_ad"], "left")
    return j.select(*visits.columns,
                    F.coalesce("_kw", "_adc").cast("decimal(18,4)").alias("ad_cost_per_visit"))
