"""Landing of raw exports: typing, deduplication, high-water marks, reloads.

Visit and spend exports land as text. These operators type them strictly,
keep exactly one copy per declared key, and support the incremental pattern
of the nightly load: replace the (possibly partial) high-water day and append
everything after it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, StringType, StructField, StructType

from touchline.config import DEFAULT, Settings
from touchline.functions.parsing import blank_to_null, iso_day, signed_int, unsigned_int

VISIT_SMALLINTS = ("is_new_user", "bounce", "device_category", "client_time_zone",
                   "cookie_enabled", "javascript_enabled")
VISIT_INTS = ("page_views", "visit_duration")
_VISIT_PASS = ("batch_date", "ingest_seq", "visit_id")


def keep_latest(df: DataFrame, keys: Sequence[str], newest: Column, first: Column) -> DataFrame:
    """One row per key: the greatest ``newest``, then the smallest ``first``.

    Rows with a NULL key part are not deduplicated: each is its own group, so
    they all survive (ties need a unique ``first`` such as ``ingest_seq``).
    Ordering is explicit; physical row order never decides.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    group = [F.col(k) for k in keys] + [F.when(any_null, first)]
    w = Window.partitionBy(*group).orderBy(newest.desc(), first.asc())
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def type_visits(raw: DataFrame) -> DataFrame:
    """Type a landed visit export: strict integers, '' as NULL, visit_ts and dt."""
    cols = []
    for name in raw.columns:
        if name == "visit_time":
            cols.append(F.col(name).alias("visit_ts"))
            cols.append(F.to_date(F.col(name)).alias("dt"))
        elif name in VISIT_SMALLINTS:
            cols.append(signed_int(name, "smallint").alias(name))
        elif name in VISIT_INTS:
            cols.append(signed_int(name, "int").alias(name))
        elif name in _VISIT_PASS:
            cols.append(F.col(name))
        else:
            cols.append(blank_to_null(name).alias(name))
    return raw.select(*cols)


def load_visits(visit_log: DataFrame) -> DataFrame:
    """One typed row per visit id: the copy from the latest batch, then the
    earliest landed within it. Re-exports supersede earlier landings."""
    deduped = keep_latest(visit_log, ["visit_id"], F.col("batch_date"), F.col("ingest_seq"))
    return type_visits(deduped)


def load_page_views(hit_log: DataFrame) -> DataFrame:
    """One typed row per page view; copies supersede each other as those of visits do."""
    hits = keep_latest(hit_log, ["watch_id"], F.col("batch_date"), F.col("ingest_seq"))
    return hits.select(
        "watch_id", "hit_time", F.to_date("hit_time").alias("dt"),
        blank_to_null("client_id").alias("client_id"), blank_to_null("url").alias("url"),
        signed_int("is_page_view", "smallint").alias("is_page_view"),
        signed_int("not_bounce", "smallint").alias("not_bounce"), "batch_date", "ingest_seq")


def _type_spend(raw: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    micros = F.coalesce(signed_int("cost", "bigint"), F.lit(0).cast("bigint"))
    return raw.select(
        iso_day("day").alias("date"),
        unsigned_int("campaign_id", "bigint").alias("campaign_id"),
        *[blank_to_null(c).alias(c) for c in text_cols],
        F.coalesce(signed_int("impressions", "int"), F.lit(0)).alias("impressions"),
        F.coalesce(signed_int("clicks", "int"), F.lit(0)).alias("clicks"),
        micros.alias("cost_micros"),
        (micros.cast("decimal(20,0)") / F.lit(1_000_000)).try_cast("decimal(18,6)").alias("cost"),
        "report_date",
        "ingest_seq",
    )


AD_SPEND_KEY = ("date", "ad_id")
KEYWORD_SPEND_KEY = ("date", "campaign_name", "ad_group_name", "criterion")


def type_ad_spend(ad_spend: DataFrame) -> DataFrame:
    """Every landed copy of daily ad spend, typed."""
    return _type_spend(ad_spend, ["campaign_name", "ad_group_name", "ad_id"])


def type_keyword_spend(keyword_spend: DataFrame) -> DataFrame:
    """Every landed copy of daily keyword spend, typed."""
    return _type_spend(keyword_spend, ["campaign_name", "ad_group_name", "criterion", "criterion_type"])


def load_ad_spend(ad_spend: DataFrame) -> DataFrame:
    """Typed daily ad spend, one row per (date, ad_id); NULL-key rows all kept."""
    return keep_latest(type_ad_spend(ad_spend), AD_SPEND_KEY, F.col("report_date"), F.col("ingest_seq"))


def load_keyword_spend(keyword_spend: DataFrame) -> DataFrame:
    """Typed daily keyword spend, one row per (date, campaign, group, criterion)."""
    return keep_latest(type_keyword_spend(keyword_spend), KEYWORD_SPEND_KEY, F.col("report_date"), F.col("ingest_seq"))


#: Texts that stand for a missing value in exports.
MISSING_MARKS = ("", "nan", "NA", "n/a", "\\N", "-", "--")
#: By landed table: the columns that its load turns into numbers or dates, and how.
_SMALLINT, _INT, _BIGINT = (partial(signed_int, type_name=t) for t in ("smallint", "int", "bigint"))
_SPEND_PARSED = {"day": iso_day, "campaign_id": partial(unsigned_int, type_name="bigint"), "impressions": _INT,
                 "clicks": _INT, "cost": _BIGINT}
PARSED = {"visit_log": dict.fromkeys(VISIT_SMALLINTS, _SMALLINT) | dict.fromkeys(VISIT_INTS, _INT),
          "hit_log": dict.fromkeys(("is_page_view", "not_bounce"), _SMALLINT),
          "ad_spend": _SPEND_PARSED, "keyword_spend": _SPEND_PARSED}


def rejected_values(raw: DataFrame, table_name: str) -> DataFrame:
    """Every text in a landed table that its load has to drop, copies and superseded rows included.

    A missing-value mark is no loss.
    """
    lost = [F.when(F.col(c).isNotNull() & ~F.col(c).isin(*MISSING_MARKS) & parse(c).isNull(),
                   F.struct(F.lit(c).alias("column_name"), F.col(c).alias("lost_value")))
            for c, parse in PARSED[table_name].items()]
    return (raw.select("ingest_seq", F.explode(F.array_compact(F.array(*lost))).alias("_lost"))
            .select(F.lit(table_name).alias("table_name"), "ingest_seq", "_lost.column_name", "_lost.lost_value"))


def high_water_mark(df: DataFrame, date_col: str, default: dt.date) -> Column:
    """Aggregate expression: latest loaded date, or ``default`` when none."""
    return F.coalesce(F.max(date_col), F.lit(default))


def high_water_marks(visits: DataFrame, ad_costs: DataFrame, keyword_costs: DataFrame,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Restart point of each incrementally loaded table."""
    visits_default = settings.today - dt.timedelta(days=settings.visits_default_lookback_days)
    parts = [
        visits.agg(high_water_mark(visits, "dt", visits_default).alias("mark"))
        .select(F.lit("visits").alias("table_name"), "mark"),
        ad_costs.agg(high_water_mark(ad_costs, "date", settings.spend_default_start).alias("mark"))
        .select(F.lit("ad_spend").alias("table_name"), "mark"),
        keyword_costs.agg(
            high_water_mark(keyword_costs, "date", settings.spend_default_start).alias("mark"))
        .select(F.lit("keyword_spend").alias("table_name"), "mark"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_text(cols: Sequence[Column]) -> Column:
    """Key parts as text joined by '|', dates as YYYY-MM-DD."""
    return F.concat_ws("|", *[c.cast("string") for c in cols])


def duplicate_keys(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Key values found on more than one row; rows with a NULL key part skipped."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (
        df.where(not_null)
        .groupBy(*keys).count()
        .where(F.col("count") > 1)
        .select(F.lit(table_name).alias("table_name"),
                key_text([F.col(k) for k in keys]).alias("key_value"),
                F.col("count").alias("rows"))
    )


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """Fail fast when a declared key repeats, before a join can inflate totals."""
    bad = duplicate_keys(df, what, keys).limit(5).collect()
    if bad:
        raise ValueError(f"{what}: key {tuple(keys)} repeats, e.g. {[r.key_value for r in bad]}")
    return df


def _converted(field: StructField, stored_type: DataType) -> Column:
    """A stored column in its current type; NULL where the value has no place there."""
    if isinstance(stored_type, StringType) and isinstance(field.dataType, IntegralType):
        return signed_int(field.name, field.dataType.simpleString())
    if isinstance(stored_type, StringType) and isinstance(field.dataType, DateType):
        return iso_day(field.name)
    return F.col(field.name).try_cast(field.dataType)


def conform(df: DataFrame, target: StructType) -> DataFrame:
    """Bring a stored table to the current layout.

    Columns are retyped (texts by the strict rules of the loads) or added as NULL, and come in
    the target's order. Columns that the layout no longer has are left out.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        (_converted(f, have[f.name]) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in target.fields])


def lost_in_conform(df: DataFrame, target: StructType, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Every stored value that ``conform`` turns into NULL, with its row's key as text."""
    have = {f.name: f.dataType for f in df.schema.fields}
    retyped = [f for f in target.fields if f.name in have and have[f.name] != f.dataType]
    lost = [F.when(F.col(f.name).isNotNull() & _converted(f, have[f.name]).isNull()
                   & ~F.col(f.name).cast("string").isin(*MISSING_MARKS),
                   F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("lost_value")))
            for f in retyped] or [F.lit(None).cast("struct<column_name:string,lost_value:string>")]
    key = key_text([F.col(k) for k in keys if k in have])
    return (df.select(key.alias("key_value"), F.explode(F.array_compact(F.array(*lost))).alias("_lost"))
            .select(F.lit(table_name).alias("table_name"), "key_value", "_lost.column_name", "_lost.lost_value"))


def conform_report(stored: DataFrame, target, table_name: str) -> DataFrame:
    """How a stored table maps onto the current layout, column by column.

    One row per target column: the stored and current types, the action
    ('kept', 'retyped' or 'added'), the table's rows and how many non-NULL
    stored values the retyping turned into NULL.
    """
    have = {f.name: f.dataType for f in stored.schema.fields}
    lost = []
    for f in target.fields:
        if f.name in have and have[f.name] != f.dataType:
            lost.append(F.count_if(F.col(f.name).isNotNull() & _converted(f, have[f.name]).isNull())
                        .alias(f.name))
        else:
            lost.append(F.lit(0).cast("bigint").alias(f.name))
    counts = stored.agg(F.count("*").alias("_rows"), *lost)
    rows = []
    for f in target.fields:
        stored_type = have[f.name].simpleString() if f.name in have else None
        action = ("added" if f.name not in have
                  else "kept" if have[f.name] == f.dataType else "retyped")
        rows.append(F.struct(F.lit(f.name).alias("column_name"),
                             F.lit(stored_type).cast("string").alias("stored_type"),
                             F.lit(f.dataType.simpleString()).alias("current_type"),
                             F.lit(action).alias("action"),
                             F.col(f.name).cast("bigint").alias("values_lost")))
    return counts.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"),
                         F.explode(F.array(*rows)).alias("_c")).select(
        "table_name", "_c.column_name", "_c.stored_type", "_c.current_type", "_c.action",
        "rows", "_c.values_lost")
