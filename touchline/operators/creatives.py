"""Versioned ad creatives (SCD type 2), titles, images and campaign scope.

Replaying snapshots one date at a time would need one join per date. Instead
the replay is solved in closed form:

* each ad's versions depend only on its own snapshot appearances and on the
  deletions confirmed for it, so they follow from windows over the ad's own
  rows (an ad has at most one row per snapshot date);
* the truncation guard of a date needs the number of open versions, which
  depends on earlier guard decisions. Spark reduces that to a handful of
  counts per snapshot date; the Spark driver runs the recurrence over those counts
  (one loop step per snapshot date, no ad rows) and the decisions return to
  Spark as a tiny table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from touchline.config import DEFAULT, Settings
from touchline.functions.parsing import blank_to_null

CONTENT = ("title", "title2", "body", "href", "display_url_path", "image_hash")
VERSION_COLUMNS = ("ad_id", "valid_from", "valid_to", "campaign_id", "ad_group_id", "state",
                   "status", "ad_type", *CONTENT)
EM_DASH = "—"


def flatten_ads(ad_snapshots: DataFrame) -> DataFrame:
    """One row per (ad, snapshot date) with type-dependent content fields."""
    is_text = F.col("ad_type") == "TEXT_AD"
    is_dynamic = F.col("ad_type") == "DYNAMIC_TEXT_AD"

    def text(field: str) -> Column:
        return F.when(is_text, blank_to_null(F.col(f"text_ad.{field}")))

    body = F.when(is_text, blank_to_null(F.col("text_ad.text"))).when(
        is_dynamic, blank_to_null(F.col("dynamic_text_ad.text")))
    return ad_snapshots.select(
        "snapshot_date", "ad_id", "campaign_id", "ad_group_id", "state", "status", "ad_type",
        text("title").alias("title"), text("title2").alias("title2"), body.alias("body"),
        text("href").alias("href"), text("display_url_path").alias("display_url_path"),
        text("ad_image_hash").alias("image_hash"),
    ).dropDuplicates(["ad_id", "snapshot_date"])


def _appearances(flat: DataFrame) -> DataFrame:
    w = Window.partitionBy("ad_id").orderBy("snapshot_date")
    content = F.struct(F.col("ad_type"), *[F.col(c) for c in CONTENT])
    state = F.struct("state", "status")
    return flat.select(
        "*",
        content.alias("_content"),
        state.alias("_state"),
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lead("snapshot_date").over(w).alias("next_date"),
        F.lag(content).over(w).alias("_prev_content"),
        F.lag(state).over(w).alias("_prev_state"),
    )


def _missing_candidates(app: DataFrame, ad_checks: DataFrame) -> DataFrame:
    """Confirmed-missing checks that fall in an absence gap after an appearance.

    Returns (ad_id, gap_start = last appearance, check_date, gap_end = next
    appearance or NULL).
    """
    gone = ad_checks.where(F.col("found") == F.lit(False)).select(
        "ad_id", "check_date").distinct()
    gaps = app.select("ad_id", F.col("snapshot_date").alias("gap_start"),
                      F.col("next_date").alias("gap_end"))
    cond = ((gone.ad_id == gaps.ad_id) & (gone.check_date > gaps.gap_start)
            & (gaps.gap_end.isNull() | (gone.check_date < gaps.gap_end)))
    return gone.join(gaps, cond).select(gone.ad_id, "gap_start", "check_date", "gap_end")


def _guard_decisions(spark: SparkSession, flat: DataFrame, app: DataFrame,
                     candidates: DataFrame, coverage: float) -> DataFrame:
    """Per snapshot date, whether the snapshot is complete enough for deletions.

    open versions after the content steps = ads in the snapshot + ads seen
    before, absent now and not deleted since their last appearance. The last
    term depends on earlier decisions; it is tabulated as counts per (date,
    set of earlier candidate dates), so the recurrence runs on counts only.
    """
    per_date = flat.groupBy("snapshot_date").agg(F.count("*").alias("n_snap"))
    new = app.where(F.col("prev_date").isNull()).groupBy("snapshot_date").agg(
        F.count("*").alias("n_new"))
    stats = per_date.join(new, "snapshot_date", "left").fillna(0, ["n_new"])
    dates = flat.select(F.col("snapshot_date").alias("d")).distinct()
    per_gap = candidates.groupBy("ad_id", "gap_start", "gap_end").agg(
        F.array_sort(F.collect_set("check_date")).alias("checks"))
    cond = ((dates.d > F.element_at(per_gap.checks, 1))
            & (per_gap.gap_end.isNull() | (dates.d < per_gap.gap_end)))
    pending = per_gap.join(F.broadcast(dates), cond).select(
        "d", F.filter("checks", lambda x: x < F.col("d")).alias("earlier"))
    tab = pending.groupBy("d", "earlier").count().collect()
    stats_rows = sorted(stats.collect(), key=lambda r: r.snapshot_date)

    by_date: dict = {}
    for r in tab:
        by_date.setdefault(r.d, []).append((set(r.earlier), r["count"]))
    passed: dict = {}
    seen_before = 0
    for r in stats_rows:
        d = r.snapshot_date
        absent_seen = seen_before - (r.n_snap - r.n_new)
        gone = sum(n for earlier, n in by_date.get(d, []) if any(passed.get(e) for e in earlier))
        open_after = r.n_snap + absent_seen - gone
        passed[d] = r.n_snap >= coverage * open_after
        seen_before += r.n_new
    schema = StructType([StructField("check_date", DateType()),
                         StructField("guard_passed", BooleanType())])
    return spark.createDataFrame(list(passed.items()), schema)


class CreativeHistory:
    """Replay of all ad snapshots into versions, with per-date step counts."""

    def __init__(self, ad_snapshots: DataFrame, ad_checks: DataFrame,
                 settings: Settings = DEFAULT, keep=lambda df: df):
        self.settings = settings
        spark = ad_snapshots.sparkSession
        flat = keep(flatten_ads(ad_snapshots))
        app = _appearances(flat)
        candidates = _missing_candidates(app, ad_checks)
        guard = _guard_decisions(spark, flat, app, candidates, settings.snapshot_min_coverage)
        self.deletions = (
            candidates.join(F.broadcast(guard.where("guard_passed")), "check_date")
            .groupBy("ad_id", "gap_start").agg(F.min("check_date").alias("deleted_on"))
        )
        self.flat = flat
        self.dates = flat.select("snapshot_date").distinct()
        self._keep = keep
        self._build(app)

    def _build(self, app: DataFrame) -> None:
        s = self.settings
        dels = self.deletions
        gap_del = dels.select("ad_id", F.col("gap_start").alias("prev_date"),
                              F.col("deleted_on").alias("deleted_in_gap"))
        a = app.join(gap_del, ["ad_id", "prev_date"], "left")
        starts = (F.col("prev_date").isNull() | F.col("deleted_in_gap").isNotNull()
                  | ~F.col("_content").eqNullSafe(F.col("_prev_content")))
        a = a.withColumn("_starts", starts)
        a = a.withColumn("_state_change", ~F.col("_starts")
                         & ~F.col("_state").eqNullSafe(F.col("_prev_state")))
        w = Window.partitionBy("ad_id").orderBy("snapshot_date").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        a = a.withColumn("version_no", F.sum(F.col("_starts").cast("int")).over(w))
        self.appearances = a
        update = F.col("_starts") | F.col("_state_change")

        def last_set(c: str) -> Column:
            return F.max_by(c, F.when(update & F.col(c).isNotNull(), F.col("snapshot_date")))

        v = a.groupBy("ad_id", "version_no").agg(
            F.min("snapshot_date").alias("opened_on"),
            F.max("snapshot_date").alias("last_seen"),
            F.max_by("next_date", "snapshot_date").alias("next_seen"),
            F.min_by("_content", "snapshot_date").alias("_content"),
            F.max_by("state", "snapshot_date").alias("state"),
            F.max_by("status", "snapshot_date").alias("status"),
            last_set("campaign_id").alias("campaign_id"),
            last_set("ad_group_id").alias("ad_group_id"),
        )
        after = dels.select("ad_id", F.col("gap_start").alias("last_seen"), "deleted_on")
        v = v.join(after, ["ad_id", "last_seen"], "left")
        v = v.withColumn("valid_from", F.when(F.col("version_no") == 1,
                                              F.lit(s.creative_backfill_date))
                         .otherwise(F.col("opened_on")))
        v = v.withColumn("valid_to", F.coalesce("deleted_on", "next_seen"))
        self._versions = self._keep(v)

    @property
    def versions(self) -> DataFrame:
        """One row per (ad_id, valid_from); the open version has NULL valid_to."""
        v = self._versions
        return v.select("ad_id", "valid_from", "valid_to", "campaign_id", "ad_group_id",
                        "state", "status", F.col("_content.ad_type").alias("ad_type"),
                        *[F.col(f"_content.{c}").alias(c) for c in CONTENT])

    def summary(self) -> DataFrame:
        """Per snapshot date: versions closed, opened, updated in place, deleted,
        and the resulting total / open / historical counts."""
        v = self._versions
        closed = v.where(F.col("deleted_on").isNull() & F.col("next_seen").isNotNull()).groupBy(
            F.col("next_seen").alias("snapshot_date")).agg(F.count("*").alias("closed"))
        inserted = v.groupBy(F.col("opened_on").alias("snapshot_date")).agg(
            F.count("*").alias("inserted"))
        updated = self.appearances.where("_state_change").groupBy("snapshot_date").agg(
            F.count("*").alias("state_updated"))
        deleted = self.deletions.groupBy(F.col("deleted_on").alias("snapshot_date")).agg(
            F.count("*").alias("deleted"))
        out = self.dates
        for part in (closed, inserted, updated, deleted):
            out = out.join(part, "snapshot_date", "left")
        out = out.fillna(0, ["closed", "inserted", "state_updated", "deleted"])
        # One row per snapshot date: a tiny table, so a global running window is fine.
        w = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding,
                                                        Window.currentRow)
        total = F.sum("inserted").over(w)
        ended = F.sum(F.col("closed") + F.col("deleted")).over(w)
        return out.select(
            "snapshot_date",
            *[F.col(c).cast("bigint").alias(c) for c in ("closed", "inserted", "state_updated",
                                                          "deleted")],
            total.cast("bigint").alias("total"),
            (total - ended).cast("bigint").alias("open"),
            ended.cast("bigint").alias("historical"),
        )


def title_versions(versions: DataFrame) -> DataFrame:
    """Per (ad, title): first start, last end (NULL while open) and is-current."""
    return versions.where(F.col("title").isNotNull()).groupBy("ad_id", "title").agg(
        F.min("valid_from").alias("first_from"),
        F.max("valid_to").alias("last_to"),
        F.bool_or(F.col("valid_to").isNull()).alias("is_current"),
    )


def title_history(titles: DataFrame) -> DataFrame:
    """One readable string per ad: titles in first-seen order, past ones dated."""
    n = F.count("*").over(Window.partitionBy("ad_id"))
    stamp = F.concat(F.col("title"), F.lit(" ["), F.date_format("first_from", "dd.MM.yy"),
                     F.lit(EM_DASH), F.date_format("last_to", "dd.MM.yy"), F.lit("]"))
    labelled = titles.select(
        "ad_id", "first_from", "title",
        F.when((n == 1) | F.col("is_current"), F.col("title")).otherwise(stamp).alias("label"))
    return labelled.groupBy("ad_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("first_from", "title", "label"))),
                        lambda x: x["label"]),
            "\n").alias("title_history"))


def latest_images(image_docs: DataFrame, *also: str) -> DataFrame:
    """Per image hash, its fields from the latest fetch (greatest name on ties)."""
    w = Window.partitionBy("image_hash").orderBy(F.col("fetch_date").desc(),
                                                 F.col("name").desc_nulls_last())
    return (
        image_docs.where(F.col("image_hash").isNotNull())
        .withColumn("_r", F.row_number().over(w)).where("_r = 1")
        .select("image_hash", "name", "type", "subtype", "original_url", "preview_url", *also)
    )


def upsert_images(existing: DataFrame, fetched: DataFrame) -> DataFrame:
    """Type-1 upsert by hash; images that vanish upstream are kept.

    Both tables have ``fetch_date``: the newest fetch of an image wins, so fetches may be
    replayed in any order.
    """
    return latest_images(existing.unionByName(fetched), "fetch_date")


def campaign_scope(dimension: DataFrame, ad_costs: DataFrame, keyword_costs: DataFrame,
                   ad_snapshots: DataFrame) -> DataFrame:
    """Campaign ids to fetch creatives for, from the first non-empty source."""
    spend = ad_costs.select("campaign_id").unionByName(keyword_costs.select("campaign_id"))
    sources = [("dimension", dimension.select("campaign_id")), ("spend", spend),
               ("platform", ad_snapshots.select("campaign_id"))]
    for name, ids in sources:
        ids = ids.where(F.col("campaign_id").isNotNull()).distinct()
        if not ids.isEmpty():
            return ids.select("campaign_id", F.lit(name).alias("source"))
    return ids.select("campaign_id", F.lit("platform").alias("source"))


def creative_as_of(visits: DataFrame, versions: DataFrame) -> DataFrame:
    """The ad version live on each visit's date (valid_from <= dt < valid_to)."""
    v = visits.where(F.col("last_ad_id").isNotNull()).select("visit_id", "dt", "last_ad_id")
    ver = versions.select(F.col("ad_id").cast("string").alias("_ad"), "valid_from", "valid_to",
                          "title", "body", "href", "image_hash", "state")
    cond = ((v.last_ad_id == ver._ad) & (ver.valid_from <= v.dt)
            & (ver.valid_to.isNull() | (v.dt < ver.valid_to)))
    return v.join(ver, cond, "left").select("visit_id", "last_ad_id", "valid_from", "title",
                                            "body", "href", "image_hash", "state")
