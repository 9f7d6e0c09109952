"""Dashboard report views over the visit mart and the credit of each model.

Credit dated by the touch, model comparisons and KPI views read the per-visit
credit columns (one row per visit), so they never touch conversion pairs.
Only the event-dated view needs conversion times; it reads the single-touch
ledger, which has one row per conversion and model. Ratios are ratios of
sums and NULL on a zero denominator.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT, Settings
from touchline.operators.attribution import MODELS, SINGLE_TOUCH, SUFFIX
from touchline.operators.channels import journey_key

_LONG = {"conversions": "conversions_count", "registrations": "registrations_count",
         "approved_payments": "payments_approved_count", "revenue": "payments_approved_sum",
         "failed_payments": "payments_failed_count", "failed_amount": "payments_failed_sum"}
REPORT_MEASURES = ("registrations", "approved_payments", "revenue", "failed_payments",
                   "failed_amount")


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def user_key() -> Column:
    """Distinct-user key: the identity, or the visit itself when it has none."""
    return journey_key(F.col("identity"), F.col("visit_id"))


def credit_long(credited: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per (visit, model) with any credit: credited conversions and the five
    report measures, plus the ``keep`` columns of the visit."""
    parts = [F.struct(F.lit(m).alias("model"),
                      *[F.col(f"{src}{SUFFIX[m]}").alias(name) for name, src in _LONG.items()])
             for m in MODELS]
    return credited.select("visit_id", *keep, F.explode(F.array(*parts)).alias("_c")).select(
        "visit_id", *keep, "_c.*").where(F.col("conversions") > 0)


def _sum_measures() -> list[Column]:
    return [F.sum(m).alias(m) for m in REPORT_MEASURES]


def report_by_touch_date(credited: DataFrame) -> DataFrame:
    """Credit per (model, touch day, last channel), all five models."""
    c = credit_long(credited.withColumnRenamed("last_channel", "channel"), ("dt", "channel"))
    return c.groupBy("model", "dt", "channel").agg(*_sum_measures())


def report_by_event_date(single_touch: DataFrame, mart: DataFrame) -> DataFrame:
    """Credit per (model, conversion day, channel of the credited visit); only
    the single-touch models, since split credit has no single event date."""
    led = single_touch.where(F.col("model").isin(*SINGLE_TOUCH))
    is_pay = F.col("conversion_kind") == "payment"
    w = F.col("weight")
    j = led.join(mart.select("visit_id", F.col("last_channel").alias("channel")), "visit_id")
    return j.groupBy("model", F.to_date("conversion_ts").alias("dt"), "channel").agg(
        F.sum(F.when(F.col("conversion_kind") == "registration", w).otherwise(0.0))
        .alias("registrations"),
        F.sum(F.when(is_pay & F.col("is_approved"), w).otherwise(0.0)).alias("approved_payments"),
        F.sum(F.when(is_pay & F.col("is_approved"), w * F.col("amount").cast("double"))
              .otherwise(0.0)).alias("revenue"),
        F.sum(F.when(is_pay & F.col("is_failed"), w).otherwise(0.0)).alias("failed_payments"),
        F.sum(F.when(is_pay & F.col("is_failed"), w * F.col("amount").cast("double"))
              .otherwise(0.0)).alias("failed_amount"),
    )


def compare_models(credited: DataFrame) -> DataFrame:
    """Approved revenue per last channel under all five models side by side."""
    c = credited.withColumnRenamed("last_channel", "channel")
    credited = F.lit(0.0)
    for m in MODELS:
        credited = credited + F.col(f"conversions_count{SUFFIX[m]}")
    g = c.groupBy("channel").agg(
        F.sum(credited).alias("_credited"),
        *[F.sum(f"payments_approved_sum{SUFFIX[m]}").alias(f"revenue_{m}") for m in MODELS])
    return g.where(F.col("_credited") > 0).drop("_credited")


def revenue_kpis(credited: DataFrame) -> DataFrame:
    """Per (model, channel): conversions, revenue and average top-up."""
    c = credit_long(credited.withColumnRenamed("last_channel", "channel"), ("channel",))
    g = c.groupBy("model", "channel").agg(*_sum_measures())
    return g.withColumn("avg_topup", ratio(F.col("revenue"), F.col("approved_payments")))


def traffic_kpis(mart: DataFrame) -> DataFrame:
    """Per (day, last channel): visits, users, new users, duration, depth, bounce."""
    return mart.groupBy("dt", "last_channel").agg(
        F.count("*").alias("visits"),
        F.count_distinct(user_key()).alias("users"),
        F.sum("is_new_user").cast("bigint").alias("new_users"),
        F.avg("visit_duration").alias("mean_duration"),
        F.avg("page_views").alias("page_depth"),
        ratio(F.sum("bounce"), F.count("bounce")).alias("bounce_rate"),
    )


def conversion_funnel(credited: DataFrame) -> DataFrame:
    """Per (model, channel): user -> registration -> payment rates."""
    users = credited.groupBy(F.col("last_channel").alias("channel")).agg(
        F.count_distinct(user_key()).alias("users"))
    c = credited.withColumnRenamed("last_channel", "channel")
    parts = [F.struct(F.lit(m).alias("model"),
                      F.col(f"registrations_count{SUFFIX[m]}").alias("registrations"),
                      F.col(f"payments_approved_count{SUFFIX[m]}").alias("payments"),
                      F.col(f"conversions_count{SUFFIX[m]}").alias("conversions"))
             for m in MODELS]
    credit = c.select("channel", F.explode(F.array(*parts)).alias("_c")).select(
        "channel", "_c.*").groupBy("model", "channel").agg(
        F.sum("registrations").alias("registrations"), F.sum("payments").alias("payments"),
        F.sum("conversions").alias("_credited"))
    # A NULL channel is a group of its own, so match it null-safely.
    users = users.withColumnRenamed("channel", "_channel")
    out = credit.join(users, credit.channel.eqNullSafe(users._channel), "left").where(
        (F.col("users") > 0) | (F.col("_credited") > 0))
    return out.select(
        "model", "channel", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        "registrations", "payments",
        ratio(F.col("registrations"), F.col("users")).alias("user_to_reg"),
        ratio(F.col("payments"), F.col("registrations")).alias("reg_to_pay"),
        ratio(F.col("payments"), F.col("users")).alias("user_to_pay"),
    )


def ad_efficiency(ad_costs: DataFrame, single_touch: DataFrame, creative_levels: DataFrame,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Per ad: billed spend against last-click revenue and the usual ratios."""
    spend = ad_costs.where(
        (F.col("date") >= F.lit(settings.report_start)) & (F.col("date") < F.lit(settings.as_of_date))
        & F.col("ad_id").isNotNull()).groupBy("ad_id").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("cost").cast("decimal(18,6)").alias("spend"))
    led = single_touch.where((F.col("model") == "last_click")
                             & (F.col("conversion_kind") == "payment") & F.col("is_approved"))
    rev = led.join(creative_levels.select("visit_id", F.col("last_ad_id").alias("ad_id")),
                   "visit_id").where(F.col("ad_id").isNotNull()).groupBy("ad_id").agg(
        F.sum("amount").cast("decimal(18,6)").alias("revenue"))
    j = spend.join(rev, "ad_id", "full")
    zero = F.lit(0).cast("decimal(18,6)")
    j = j.select("ad_id", F.coalesce("impressions", F.lit(0).cast("bigint")).alias("impressions"),
                 F.coalesce("clicks", F.lit(0).cast("bigint")).alias("clicks"),
                 F.coalesce("spend", zero).alias("spend"),
                 F.coalesce("revenue", zero).alias("revenue"))
    return j.select(
        "*",
        ratio(F.col("revenue"), F.col("spend")).alias("roas"),
        ratio(F.col("spend"), F.col("revenue")).alias("drr"),
        ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
        ratio(F.col("spend"), F.col("clicks")).alias("cpc"),
        ratio(F.col("spend").cast("double") * 1000.0, F.col("impressions")).alias("cpm"),
        ratio(F.col("revenue") - F.col("spend"), F.col("spend")).alias("efficiency"),
    )


def unit_costs(credited: DataFrame) -> DataFrame:
    """Allocated cost per visit, registration, payment, user and new user of
    paid-search traffic, per last campaign (last-click credit)."""
    paid = credited.where("is_paid_direct")
    g = paid.groupBy("last_campaign").agg(
        F.sum(F.coalesce("ad_cost_per_visit", F.lit(0))).cast("decimal(18,4)").alias("cost"),
        F.count("*").alias("visits"),
        F.count_distinct(user_key()).alias("users"),
        F.sum("is_new_user").cast("bigint").alias("new_users"),
        F.sum(F.coalesce("registrations_count", F.lit(0.0))).alias("registrations"),
        F.sum(F.coalesce("payments_approved_count", F.lit(0.0))).alias("payments"),
    )
    c = F.col("cost")
    return g.select("*", *[ratio(c, F.col(d)).alias(f"cost_per_{n}") for n, d in (
        ("visit", "visits"), ("registration", "registrations"), ("payment", "payments"),
        ("user", "users"), ("new_user", "new_users"))])


def time_buckets(mart: DataFrame) -> DataFrame:
    """Visits and exact distinct users per day, ISO week and month."""
    grains = {"day": F.col("dt"), "week": F.date_trunc("week", "dt").cast("date"),
              "month": F.trunc("dt", "month")}
    out = None
    for grain, start in grains.items():
        part = mart.groupBy(start.alias("period_start")).agg(
            F.count("*").alias("visits"), F.count_distinct(user_key()).alias("users")
        ).select(F.lit(grain).alias("grain"), "period_start", "visits", "users")
        out = part if out is None else out.unionByName(part)
    return out


DRILL_LEVELS = ("last_channel", "last_campaign", "last_content", "last_phrase")


def utm_drilldown(credited: DataFrame) -> DataFrame:
    """Visit and last-click revenue totals for every prefix of channel ->
    campaign -> content -> phrase; ``level`` tells subtotals from NULL labels."""
    m = credited.select("visit_id", *DRILL_LEVELS, "payments_approved_sum")
    g = m.rollup(*DRILL_LEVELS).agg(
        F.grouping_id().alias("_gid"), F.count("*").alias("visits"),
        F.sum(F.coalesce("payments_approved_sum", F.lit(0.0))).alias("revenue"))
    level = F.lit(len(DRILL_LEVELS)) - F.bit_count("_gid")
    return g.select(level.cast("int").alias("level"), *DRILL_LEVELS, "visits", "revenue")


def distinct_user_sparkline(mart: DataFrame) -> DataFrame:
    """Exact distinct users per day plus one true period total."""
    g = mart.rollup("dt").agg(F.grouping_id().alias("_gid"),
                              F.count_distinct(user_key()).alias("users"))
    return g.select("dt", (F.col("_gid") == 1).alias("is_total"), "users")


def approx_daily_users(mart: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of daily distinct users (cheap at scale)."""
    return mart.groupBy("dt").agg(
        F.approx_count_distinct(user_key(), relative_sd).cast("double").alias("users_estimate"))


def approx_duration_quantiles(mart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 / p90 / p99 visit duration per last channel."""
    g = mart.where(F.col("visit_duration").isNotNull()).groupBy("last_channel").agg(
        F.count("*").alias("n"),
        F.percentile_approx("visit_duration", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("last_channel", "n", *[F.col("_q")[i].cast("int").alias(n)
                                           for i, n in enumerate(("p50", "p90", "p99"))])


def period_over_period(mart: DataFrame, single_touch: DataFrame,
                       settings: Settings = DEFAULT) -> DataFrame:
    """The month before ``as_of`` against the equally long period before it."""
    end = settings.as_of
    cur_start = dt.datetime.combine((end - dt.timedelta(days=1)).date().replace(day=1), dt.time())
    prev_start = cur_start - (end - cur_start)

    def within(c: Column, a: dt.datetime, b: dt.datetime) -> Column:
        return (c >= F.lit(a)) & (c < F.lit(b))

    ts = F.col("visit_ts")
    v = mart.agg(
        F.count_if(within(ts, cur_start, end)).cast("double").alias("visits_cur"),
        F.count_if(within(ts, prev_start, cur_start)).cast("double").alias("visits_prev"),
        F.count_distinct(F.when(within(ts, cur_start, end), user_key())).cast("double")
        .alias("users_cur"),
        F.count_distinct(F.when(within(ts, prev_start, cur_start), user_key())).cast("double")
        .alias("users_prev"),
    )
    led = single_touch.where((F.col("model") == "last_click")
                             & (F.col("conversion_kind") == "payment") & F.col("is_approved"))
    t = F.col("touch_ts")
    amt = F.col("amount").cast("double")
    r = led.agg(
        F.coalesce(F.sum(F.when(within(t, cur_start, end), amt)), F.lit(0.0)).alias("revenue_cur"),
        F.coalesce(F.sum(F.when(within(t, prev_start, cur_start), amt)), F.lit(0.0))
        .alias("revenue_prev"))
    def as_rows(frame: DataFrame, kpis: Sequence[str]) -> DataFrame:
        return frame.select(F.explode(F.array(*[
            F.struct(F.lit(k).alias("kpi"), F.col(f"{k}_cur").alias("current"),
                     F.col(f"{k}_prev").alias("previous")) for k in kpis])).alias("_k")
        ).select("_k.*")

    rows = as_rows(v, ("visits", "users")).unionByName(as_rows(r, ("revenue",)))
    change = F.col("current") - F.col("previous")
    return rows.select(
        "kpi", "current", "previous", change.alias("change"),
        ratio(change, F.col("previous")).alias("pct_change"),
        F.when(change > 0, "up").when(change < 0, "down").otherwise("flat").alias("direction"))


def mask_incompatible_metrics(mart: DataFrame) -> DataFrame:
    """Per last channel; cost metrics are NULL (not 0) without paid-search visits."""
    g = mart.groupBy("last_channel").agg(
        F.count("*").alias("visits"),
        F.bool_or("is_paid_direct").alias("has_spend"),
        F.sum(F.coalesce("ad_cost_per_visit", F.lit(0))).cast("decimal(18,4)").alias("_cost"))
    cost = F.when(F.col("has_spend"), F.col("_cost"))
    return g.select("last_channel", "visits", "has_spend", cost.alias("cost"),
                    F.when(F.col("has_spend"), ratio(F.col("_cost"), F.col("visits")))
                    .alias("cost_per_visit"))


def creative_gallery(versions: DataFrame, images: DataFrame, titles: DataFrame,
                     ad_costs: DataFrame, single_touch: DataFrame, creative_levels: DataFrame,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Per ad: latest creative, preview image, title history, spend, revenue, ROAS."""
    latest = versions.groupBy("ad_id").agg(
        F.max_by(F.struct("title", "body", "href", "image_hash",
                          F.col("valid_to").isNull().alias("is_open")), "valid_from").alias("_v"))
    latest = latest.select("ad_id", "_v.*")
    g = latest.join(images.select("image_hash", "preview_url"), "image_hash", "left").join(
        titles, "ad_id", "left")
    spend = ad_costs.where(
        (F.col("date") >= F.lit(settings.report_start)) & (F.col("date") < F.lit(settings.as_of_date))
        & F.col("ad_id").isNotNull()).groupBy(F.col("ad_id").alias("_ad")).agg(
        F.sum("cost").alias("_spend"))
    led = single_touch.where((F.col("model") == "last_click")
                             & (F.col("conversion_kind") == "payment") & F.col("is_approved"))
    rev = led.join(creative_levels.select("visit_id", F.col("last_ad_id").alias("_ad")),
                   "visit_id").where(F.col("_ad").isNotNull()).groupBy("_ad").agg(
        F.sum("amount").alias("_rev"))
    key = F.col("ad_id").cast("string")
    g = g.join(spend, key == spend._ad, "left").drop("_ad").join(rev, key == rev._ad, "left")
    zero = F.lit(0).cast("decimal(18,6)")
    s = F.coalesce(F.col("_spend"), zero).cast("decimal(18,6)")
    r = F.coalesce(F.col("_rev"), zero).cast("decimal(18,6)")
    return g.select("ad_id", "title", "body", "href", "image_hash", "is_open", "preview_url",
                    "title_history", s.alias("spend"), r.alias("revenue"),
                    ratio(r, s).alias("roas"))


# --- free slicing -------------------------------------------------------------
SLICE_FILTERS = {
    "source": "last_channel", "campaign": "last_campaign", "content": "last_content",
    "phrase": "last_phrase", "ad_title": "last_ad_title", "ad_id": "last_ad_id",
    "browser": "browser", "country": "country", "city": "city", "device": "device_category",
    "language": "browser_language",
}


def slice_metrics(credited: DataFrame, metric: str, dimension: str,
                  filters: Mapping[str, Sequence] | None = None,
                  period: tuple[dt.date, dt.date] | None = None, model: str = "last_click") -> DataFrame:
    """A chosen metric by a chosen dimension under any mix of filters.

    Revenue, payments and registrations are those that attribution ``model`` credits.

    ``dimension`` and filter keys are the names of ``SLICE_FILTERS`` (or mart
    columns); ``period`` is a half-open [start, end) date range.
    """
    m = credited
    if period is not None:
        m = m.where((F.col("dt") >= F.lit(period[0])) & (F.col("dt") < F.lit(period[1])))
    for name, values in (filters or {}).items():
        m = m.where(F.col(SLICE_FILTERS.get(name, name)).isin(list(values)))
    metrics = {
        "visits": F.count("*"),
        "users": F.count_distinct(user_key()),
        "new_users": F.sum("is_new_user"),
        "revenue": F.sum(f"payments_approved_sum{SUFFIX[model]}"),
        "payments": F.sum(f"payments_approved_count{SUFFIX[model]}"),
        "registrations": F.sum(f"registrations_count{SUFFIX[model]}"),
        "cost": F.sum("ad_cost_per_visit"),
        "bounce_rate": ratio(F.sum("bounce"), F.count("bounce")),
        "mean_duration": F.avg("visit_duration"),
    }
    if metric not in metrics:
        raise ValueError(f"unknown metric {metric!r}; choose from {sorted(metrics)}")
    dim = F.col(SLICE_FILTERS.get(dimension, dimension))
    return m.groupBy(dim.alias("dimension")).agg(metrics[metric].cast("double").alias("value")) \
        .select(F.lit(metric).alias("metric"), "dimension", "value")


def dashboard_rollups(credited: DataFrame) -> DataFrame:
    """Chart aggregates computed ahead of use: one pass of grouping sets over
    the mart, tagged with the grouping they belong to."""
    m = credited
    sets = [["dt", "last_channel"], ["dt"], ["last_channel"], ["last_channel", "last_campaign"],
            ["country"], ["device_category"]]
    cols = ["dt", "last_channel", "last_campaign", "country", "device_category"]
    g = m.groupingSets(sets, *cols).agg(
        F.grouping_id().alias("grouping"),
        F.count("*").alias("visits"),
        F.count_distinct(user_key()).alias("users"),
        F.sum("is_new_user").alias("new_users"),
        F.sum(F.coalesce("ad_cost_per_visit", F.lit(0))).alias("cost"),
        *[F.sum(f"payments_approved_sum{SUFFIX[mdl]}").alias(f"revenue_{mdl}") for mdl in MODELS],
        *[F.sum(f"registrations_count{SUFFIX[mdl]}").alias(f"registrations_{mdl}")
          for mdl in MODELS],
    )
    return g
