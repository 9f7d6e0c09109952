"""Cross-device identity: browser-account links, households and visitors.

Identity is resolved one hop only: a browser's household is the set of
accounts seen on that browser. Households are not merged transitively, so an
account on a private and on a shared browser sits in two identities and its
conversions are judged in both journeys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT, Settings
from touchline.functions.parsing import prefixed

ACCOUNT_PARAM = "UserID"


def observed_links(visitor_params: DataFrame) -> DataFrame:
    """(client_id, account_id, obs_date) of every signed-in visitor parameter."""
    return (
        visitor_params
        .where((F.col("param_key") == ACCOUNT_PARAM)
               & F.col("param_value").isNotNull() & (F.col("param_value") != "")
               & F.col("client_id").isNotNull() & (F.col("client_id") != ""))
        .select("client_id", F.col("param_value").alias("account_id"), "obs_date")
    )


def device_links(visitor_params: DataFrame) -> DataFrame:
    """Distinct (client_id, account_id) pairs from signed-in visitor parameters."""
    return observed_links(visitor_params).select("client_id", "account_id").distinct()


def link_scan_start(last_full_scan: dt.date | None, settings: Settings = DEFAULT) -> dt.date:
    """First observation day to rescan: recent days normally, everything when
    the last full scan is missing or too old."""
    today = settings.today
    if last_full_scan is None or (today - last_full_scan).days >= settings.links_full_scan_every_days:
        return settings.links_full_scan_start
    return today - dt.timedelta(days=settings.links_recent_days)


def household_ids(links: DataFrame) -> DataFrame:
    """Per linked browser: its accounts sorted by byte order joined by '|'."""
    return links.groupBy("client_id").agg(
        F.array_join(F.array_sort(F.collect_set("account_id")), "|").alias("household_id"),
        F.count_distinct("account_id").cast("int").alias("account_count"),
    )


def identity_members(links: DataFrame, households: DataFrame) -> DataFrame:
    """Bridge of (household identity, account); browsers with the same account
    set share one identity."""
    return (
        links.join(households.select("client_id", "household_id"), "client_id")
        .select(F.col("household_id").alias("identity"), "account_id")
        .distinct()
    )


def with_identity(visits: DataFrame, households: DataFrame) -> DataFrame:
    """Add identity and identity_source to every visit.

    identity = the browser's household, else 'h_' + user hash, else
    'c_' + client id. One lookup join on client_id; the household table
    has one row per linked browser, so visits are never multiplied.
    """
    h = households.select("client_id", F.col("household_id").alias("_household"),
                          F.col("account_count").alias("_accounts"))
    joined = visits.join(h, "client_id", "left")
    identity = F.coalesce(F.col("_household"), prefixed("h_", F.col("user_hash")),
                          prefixed("c_", F.col("client_id")))
    source = (
        F.when(F.col("_household").isNotNull() & (F.col("_accounts") > 1), "mongo_household")
        .when(F.col("_household").isNotNull(), "mongo")
        .when(F.col("user_hash").isNotNull(), "hash")
        .otherwise("client_id")
    )
    return joined.withColumn("identity", identity).withColumn(
        "identity_source", source).drop("_household", "_accounts")


def resolve_visitors(visits: DataFrame, households: DataFrame) -> DataFrame:
    """Identity per visit."""
    return with_identity(visits.select("visit_id", "client_id", "user_hash"), households).select(
        "visit_id", "identity", "identity_source")


def multi_identity_accounts(links: DataFrame, members: DataFrame) -> DataFrame:
    """Accounts in two or more identities, with their number of browsers."""
    multi = members.groupBy("account_id").agg(F.count("*").alias("identities")).where(
        F.col("identities") >= 2)
    browsers = links.groupBy("account_id").agg(F.count_distinct("client_id").alias("browsers"))
    return multi.join(browsers, "account_id", "left").select(
        "account_id", "identities", F.coalesce("browsers", F.lit(0)).alias("browsers"))
