"""Account and payment documents: snapshots and the referral dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT, Settings
from touchline.functions.parsing import local_time

NO_REFERRER = "000000000000000000000000"


def money(c) -> F.Column:
    """Amount as decimal(18,6), rounded half-up."""
    return F.col(c).try_cast("decimal(18,6)") if isinstance(c, str) else c.try_cast("decimal(18,6)")


def snapshot_accounts(account_docs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One registration per account document, with UTC and local creation times."""
    return account_docs.select(
        "account_id",
        F.col("created_at").alias("created_utc"),
        local_time("created_at", settings.utc_offset_hours).alias("created_ts"),
        F.coalesce("platform", F.lit("")).alias("platform"),
    )


def snapshot_payments(payment_docs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Flat payment rows; missing text becomes '', a missing amount 0."""
    return payment_docs.select(
        "payment_id",
        F.coalesce("user", F.lit("")).alias("account_id"),
        F.coalesce(money("amount"), F.lit(0).cast("decimal(18,6)")).alias("amount"),
        F.coalesce("status", F.lit("")).alias("status"),
        F.coalesce("provider", F.lit("")).alias("provider"),
        F.col("created_at").alias("created_utc"),
        local_time("created_at", settings.utc_offset_hours).alias("created_ts"),
    )


def _own_codes(account_docs: DataFrame) -> DataFrame:
    raw = F.col("affiliate_settings.ref_code")
    code = F.regexp_replace(raw, r"\A\s+|\s+\z", "")
    return account_docs.where(raw.isNotNull() & (raw != "")).select(
        "account_id", code.alias("code"))


def referrer_dictionary(account_docs: DataFrame) -> DataFrame:
    """Identifier -> display label for referral tags.

    Inviter account ids map to the inviter's own referral code (or to
    themselves when it has none); every referral code maps to itself unless
    it already is an inviter id.
    """
    codes = _own_codes(account_docs)
    inviters = (
        account_docs.where(F.col("referrer").isNotNull() & (F.col("referrer") != NO_REFERRER))
        .select(F.col("referrer").alias("identifier")).distinct()
    )
    by_inviter = (
        inviters.join(codes, inviters.identifier == codes.account_id, "left")
        .select("identifier", F.coalesce("code", "identifier").alias("ref_label"))
    )
    by_code = (
        codes.select(F.col("code").alias("identifier")).distinct()
        .join(inviters, "identifier", "left_anti")
        .select("identifier", F.col("identifier").alias("ref_label"))
    )
    return by_inviter.unionByName(by_code)
