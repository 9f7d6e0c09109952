"""Channel classification and the campaign / content / phrase / creative levels.

Channels come from an ordered rule table: the first rule whose non-NULL
conditions all hold wins. The table is configuration (tens of rows), so it is
read once and folded into a single ``CASE WHEN`` chain that runs inside
whole-stage codegen; no join against the rules is needed per visit.

The ``with_*`` functions add columns to a visit frame, so the mart is built
as one chain of lookups over the visits instead of separate frames joined
back on the visit id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.parsing import blank_to_null, numeric_id

FAMILIES = ("last", "first")
RULE_FIELDS = ("utm_source", "utm_medium", "platform_type", "referrer_domain", "traffic_source")
# Extra visit fields an editable rule table may also test.
EXTRA_RULE_FIELDS = {"ad_phrase": "{f}_ad_phrase", "country": "country",
                     "language": "browser_language", "browser_language": "browser_language"}
PAID_PLATFORMS = ("Search", "Context")


def load_rules(rules: DataFrame) -> list[dict]:
    """The rule table, which is configuration, in rule order.

    A column that is no known condition would make its rules match too much, so it is refused.
    """
    known = {"rule_order", "ref_known", *RULE_FIELDS, *EXTRA_RULE_FIELDS, "phrase_part",
             "internal_domains", "channel", "is_significant", "is_paid_direct"}
    if unknown := set(rules.columns) - known:
        raise ValueError(f"channel rules have unknown conditions: {sorted(unknown)}")
    return [r.asDict() for r in rules.orderBy("rule_order").collect()]


def _rule_condition(rule: dict, family: str, ref_known: Column) -> Column:
    cond = F.lit(True)
    if rule.get("ref_known") is not None:
        cond = cond & (ref_known if rule["ref_known"] else ~ref_known)
    for field in RULE_FIELDS:
        value = rule.get(field)
        if value is not None:
            cond = cond & F.coalesce(F.col(f"{family}_{field}") == F.lit(value), F.lit(False))
    for field, template in EXTRA_RULE_FIELDS.items():
        value = rule.get(field)
        if value is not None:
            cond = cond & F.coalesce(F.col(template.format(f=family)) == F.lit(value), F.lit(False))
    if rule.get("phrase_part") is not None:
        phrase = content_phrase_columns()[f"{family}_phrase"]
        cond = cond & F.coalesce(F.contains(phrase, F.lit(rule["phrase_part"])), F.lit(False))
    domains = rule.get("internal_domains")
    if domains is not None:
        cond = cond & F.coalesce(F.col(f"{family}_referrer_domain").isin(list(domains)),
                                 F.lit(False))
    return cond


def rule_match(rules: list[dict], family: str, ref_known: Column) -> Column:
    """struct(channel, is_significant, is_paid_direct) of the first matching rule."""
    expr = None
    for rule in rules:
        cond = _rule_condition(rule, family, ref_known)
        value = F.struct(F.lit(rule["channel"]).alias("channel"),
                         F.lit(bool(rule["is_significant"])).alias("is_significant"),
                         F.lit(bool(rule["is_paid_direct"])).alias("is_paid_direct"))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return F.lit(None).cast(
            "struct<channel:string,is_significant:boolean,is_paid_direct:boolean>")
    return expr


def journey_key(identity: Column, visit_id: Column) -> Column:
    """Identity, or a key of its own for a visit without identity."""
    return F.coalesce(identity, F.concat(F.lit("\u0000v_"), visit_id))


def first_ref_tags(visits: DataFrame) -> DataFrame:
    """(_jkey, first_ref_tag): ref_tag of each identity's earliest visit over
    all history, NULL times last. A grouped min (partial aggregation, so a
    heavy identity does not skew a task) instead of a window."""
    order = F.struct(F.col("visit_ts").isNull().alias("no_ts"), F.col("visit_ts"),
                     numeric_id(F.col("visit_id")).alias("n"), F.col("visit_id"))
    return (
        visits.select("_jkey", order.alias("o"), "ref_tag")
        .groupBy("_jkey").agg(F.min_by("ref_tag", "o").alias("first_ref_tag"))
    )


def with_channels(visits: DataFrame, referrers: DataFrame, rules: list[dict],
                  keep=lambda df: df) -> DataFrame:
    """Add last/first referral labels, channels and the significance and
    paid-search flags to visits that already carry ``identity``.

    ``keep`` may write the first labels: Spark splits a hot identity's visits in
    the join only when the other side is read from files.
    """
    v = visits.withColumn("_jkey", journey_key(F.col("identity"), F.col("visit_id")))
    last_dict = referrers.select(F.col("identifier").alias("ref_tag"),
                                 F.col("ref_label").alias("last_ref_label"))
    first_dict = referrers.select(F.col("identifier").alias("first_ref_tag"),
                                  F.col("ref_label").alias("first_ref_label"))
    # Few identities came by a referral, so their labels are looked up before they meet the visits.
    first = first_ref_tags(v).join(first_dict, "first_ref_tag").select("_jkey", "first_ref_label")
    v = v.join(last_dict, "ref_tag", "left").join(keep(first), "_jkey", "left")
    v = v.withColumn("_last", rule_match(rules, "last", F.col("last_ref_label").isNotNull()))
    v = v.withColumn("_first", rule_match(rules, "first", F.col("first_ref_label").isNotNull()))
    return v.select(
        *[c for c in v.columns if c not in ("_jkey", "_last", "_first")],
        F.col("_last.channel").alias("last_channel"),
        F.col("_first.channel").alias("first_channel"),
        F.coalesce(F.col("_last.is_significant"), F.lit(False)).alias("is_significant"),
        F.coalesce(F.col("_last.is_paid_direct"), F.lit(False)).alias("is_paid_direct"),
        F.coalesce(F.col("_first.is_paid_direct"), F.lit(False)).alias("first_is_paid_direct"),
    )


CHANNEL_COLUMNS = ("visit_id", "last_channel", "first_channel", "is_significant",
                   "is_paid_direct", "first_is_paid_direct", "last_ref_label", "first_ref_label")


def _campaign_label(name: Column, cid: Column) -> Column:
    return F.concat(name, F.lit(" ("), cid.cast("string"), F.lit(")"))


def with_campaign(visits: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add level 2 per family: the referral label; else for paid search the
    campaign by click order id, then by the digits after the last '_' of the
    UTM campaign, then the UTM campaign, then the order name; else the UTM
    campaign. Ids compare as text, so 'sale_0101' does not match 101."""
    dim = campaigns.select(F.col("campaign_id").cast("string").alias("cid"),
                           _campaign_label(F.col("campaign_name"), F.col("campaign_id"))
                           .alias("label"))
    v = visits
    temp = []
    for f in FAMILIES:
        tail = F.nullif(F.regexp_extract(F.col(f"{f}_utm_campaign"), r"_([0-9]+)\z", 1), F.lit(""))
        v = v.withColumn(f"_{f}_order", blank_to_null(F.col(f"{f}_order_id")))
        v = v.withColumn(f"_{f}_tail", tail)
        by_order = dim.select(F.col("cid").alias(f"_{f}_order"), F.col("label").alias(f"_{f}_l1"))
        by_tail = dim.select(F.col("cid").alias(f"_{f}_tail"), F.col("label").alias(f"_{f}_l2"))
        v = v.join(by_order, f"_{f}_order", "left").join(by_tail, f"_{f}_tail", "left")
        temp += [f"_{f}_order", f"_{f}_tail", f"_{f}_l1", f"_{f}_l2"]
    out = []
    for f in FAMILIES:
        utm = blank_to_null(F.col(f"{f}_utm_campaign"))
        paid = F.col("is_paid_direct") if f == "last" else F.col("first_is_paid_direct")
        ref = blank_to_null(F.col(f"{f}_ref_label"))
        paid_campaign = F.coalesce(F.col(f"_{f}_l1"), F.col(f"_{f}_l2"), utm,
                                   blank_to_null(F.col(f"{f}_order_name")))
        out.append(F.coalesce(ref, F.when(paid, paid_campaign).otherwise(utm))
                   .alias(f"{f}_campaign"))
    return v.select(*[c for c in v.columns if c not in temp], *out)


def _paid_platform(f: str) -> Column:
    return F.coalesce(F.col(f"{f}_platform_type").isin(*PAID_PLATFORMS), F.lit(False))


def content_phrase_columns() -> dict[str, Column]:
    """Levels 3 and 4 per family, keyed by output name: UTM content / term,
    else banner name / ad phrase when the platform is Search or Context."""
    cols = {}
    for kind, utm, fallback in (("content", "utm_content", "banner_name"),
                                ("phrase", "utm_term", "ad_phrase")):
        for f in FAMILIES:
            cols[f"{f}_{kind}"] = F.coalesce(
                blank_to_null(F.col(f"{f}_{utm}")),
                F.when(_paid_platform(f), blank_to_null(F.col(f"{f}_{fallback}"))),
            )
    return cols


def with_content_phrase(visits: DataFrame) -> DataFrame:
    """Add levels 3 and 4 for both families."""
    return visits.select("*", *[c.alias(n) for n, c in content_phrase_columns().items()])


#: What ``with_campaign``, ``with_content_phrase`` and ``with_creative`` add.
LEVEL_COLUMNS = tuple(f"{f}_{level}" for level in ("campaign", "content", "phrase", "ad_id", "ad_title") for f in FAMILIES)


def clicked_ad(f: str) -> Column:
    """The ad id clicked on a paid-search visit; '' and '0' are no id."""
    paid = F.col("is_paid_direct") if f == "last" else F.col("first_is_paid_direct")
    banner = F.col(f"{f}_banner_id")
    return F.when(paid & banner.isNotNull() & ~banner.isin("", "0"), banner)


def with_creative(visits: DataFrame, titles: DataFrame) -> DataFrame:
    """Add level 5: the clicked ad id ('' and '0' are no id) and its title
    history, for paid-search visits of each family only."""
    t = titles.select(F.col("ad_id").cast("string").alias("tid"), "title_history")
    v = visits
    for f in FAMILIES:
        v = v.withColumn(f"{f}_ad_id", clicked_ad(f))
        v = v.join(t.select(F.col("tid").alias(f"{f}_ad_id"),
                            F.col("title_history").alias(f"{f}_ad_title")), f"{f}_ad_id", "left")
    return v


def classify_with_rules(visits: DataFrame, referrers: DataFrame, rules: list[dict]) -> DataFrame:
    """Last-touch channel from an editable rule table.

    Besides the standard conditions a rule may test ``ad_phrase``,
    ``country`` and ``language`` (exact match) and ``internal_domains`` (a
    list of referrer domains); rules without those keys behave as in
    ``with_channels``.
    """
    d = referrers.select(F.col("identifier").alias("ref_tag"),
                         F.col("ref_label").alias("_label"))
    v = visits.join(d, "ref_tag", "left")
    match = rule_match(rules, "last", F.col("_label").isNotNull())
    return v.select(
        "visit_id",
        match.channel.alias("channel"),
        F.coalesce(match.is_significant, F.lit(False)).alias("is_significant"),
        F.coalesce(match.is_paid_direct, F.lit(False)).alias("is_paid_direct"),
    )
