"""Declared schemas of the landed inputs; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# The per-family fields the tracker supplies for the first touch of the
# browser and for the source of this visit.
TOUCH_FIELDS = [
    "traffic_source", "referrer_domain", "utm_source", "utm_medium", "utm_campaign",
    "utm_content", "utm_term", "platform_type", "ad_phrase", "order_id", "order_name",
    "banner_id", "banner_name",
]

VISIT_LOG = StructType(
    _s("visit_id", "watch_ids")
    + [StructField("visit_time", TimestampNTZType())]
    + _s("is_new_user", "start_url", "page_views", "visit_duration", "bounce", "country",
         "city", "client_id", "user_hash", "ref_tag")
    + _s(*[f"first_{f}" for f in TOUCH_FIELDS])
    + _s(*[f"last_{f}" for f in TOUCH_FIELDS])
    + _s("browser_language", "client_time_zone", "device_category", "browser",
         "cookie_enabled", "javascript_enabled", "goals_id")
    + [StructField("batch_date", DateType()), StructField("ingest_seq", LongType())]
)

HIT_LOG = StructType(
    _s("watch_id") + [StructField("hit_time", TimestampNTZType())]
    + _s("client_id", "url", "is_page_view", "not_bounce")
    + [StructField("batch_date", DateType()), StructField("ingest_seq", LongType())]
)

VISITOR_PARAMS = StructType(
    [StructField("obs_date", DateType())] + _s("client_id", "param_key", "param_value")
)

ACCOUNT_DOCS = StructType([
    StructField("account_id", StringType()),
    StructField("created_at", TimestampNTZType()),
    StructField("platform", StringType()),
    StructField("referrer", StringType()),
    StructField("affiliate_settings", StructType([StructField("ref_code", StringType())])),
])

PAYMENT_DOCS = StructType([
    StructField("payment_id", StringType()),
    StructField("user", StringType()),
    StructField("amount", DoubleType()),
    StructField("status", StringType()),
    StructField("provider", StringType()),
    StructField("created_at", TimestampNTZType()),
])

_SPEND_HEAD = _s("day", "campaign_id", "campaign_name", "ad_group_name")
_SPEND_TAIL = _s("impressions", "clicks", "cost") + [
    StructField("report_date", DateType()), StructField("ingest_seq", LongType())]

AD_SPEND = StructType(_SPEND_HEAD + _s("ad_id") + _SPEND_TAIL)
KEYWORD_SPEND = StructType(_SPEND_HEAD + _s("criterion", "criterion_type") + _SPEND_TAIL)

TEXT_AD = StructType(_s("title", "title2", "text", "href", "display_url_path", "ad_image_hash"))
DYNAMIC_TEXT_AD = StructType(_s("text"))

AD_SNAPSHOTS = StructType([
    StructField("snapshot_date", DateType()),
    StructField("ad_id", LongType()),
    StructField("campaign_id", LongType()),
    StructField("ad_group_id", LongType()),
    *_s("state", "status", "ad_type"),
    StructField("text_ad", TEXT_AD),
    StructField("dynamic_text_ad", DYNAMIC_TEXT_AD),
])

AD_CHECKS = StructType([
    StructField("check_date", DateType()),
    StructField("ad_id", LongType()),
    StructField("found", BooleanType()),
])

IMAGE_DOCS = StructType(
    [StructField("fetch_date", DateType())]
    + _s("image_hash", "original_url", "preview_url", "name", "type", "subtype")
)

CHANNEL_RULES = StructType([
    StructField("rule_order", IntegerType()),
    StructField("ref_known", BooleanType()),
    *_s("utm_source", "utm_medium", "platform_type", "referrer_domain", "traffic_source",
        "channel", "phrase_part", "country", "browser_language"),
    StructField("internal_domains", ArrayType(StringType())),
    StructField("is_significant", BooleanType()),
    StructField("is_paid_direct", BooleanType()),
])

RUN_LOG = StructType([
    StructField("job", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

QUALITY_HISTORY = StructType([
    StructField("run_ts", TimestampNTZType()),
    StructField("metric", StringType()),
    StructField("value", DoubleType()),
])

LANDED = {
    "visit_log": VISIT_LOG,
    "hit_log": HIT_LOG,
    "visitor_params": VISITOR_PARAMS,
    "account_docs": ACCOUNT_DOCS,
    "payment_docs": PAYMENT_DOCS,
    "ad_spend": AD_SPEND,
    "keyword_spend": KEYWORD_SPEND,
    "ad_snapshots": AD_SNAPSHOTS,
    "ad_checks": AD_CHECKS,
    "image_docs": IMAGE_DOCS,
    "channel_rules": CHANNEL_RULES,
    "run_log": RUN_LOG,
    "quality_history": QUALITY_HISTORY,
}
