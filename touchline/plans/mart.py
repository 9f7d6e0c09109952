"""The visit mart as one lazily built set of DataFrames.

``MartBuild`` wires the operators over one folder of landed tables. The
enriched visit table is built as a single chain -- identity, channels and
the five dimension levels are lookups against small dimension tables -- so
the fact table is scanned once and shuffled only where the semantics need it
(dedup by visit id, first referral tag and journey scans by identity).
Every stage is a cached property. The stages that later stages read more
than once (classified and enriched visits, per-conversion scan results) are written as Parquet under the session's checkpoint folder
and read back, which cuts lineage, keeps plans small and lets a lost
executor's work be re-read instead of recomputed.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import DEFAULT, Settings
from touchline.operators import accounts, attribution, channels, costs, creatives, identity
from touchline.operators import journeys, loading
from touchline.session import materialize
from touchline.sources.landed import LandedTables

#: Exported columns that no report reads, long page addresses among them. The visits table has them.
UNREPORTED = ("start_url", "goals_id", "client_time_zone", "cookie_enabled", "javascript_enabled")
#: What attribution and journeys read of a visit.
TOUCH_COLUMNS = ("visit_id", "visit_ts", "dt", "identity", "identity_source", "is_significant")


class MartBuild:
    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                 materialize: bool = True, columns: Collection[str] | None = None):
        """``columns`` are those of the mart that the job reads, if not all of them.

        Visits are then shuffled and written without the rest, and lookups for the rest are left out.
        """
        self.spark = spark
        self.columns = columns
        self.settings = settings
        self.raw = LandedTables(spark, folder)
        self._materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self._materialize else df

    def _reads(self, *columns: str) -> bool:
        return self.columns is None or any(c in self.columns for c in columns)

    def _in_window(self) -> F.Column:
        return journeys.in_report_window(F.col("visit_ts"), self.settings)

    # --- landing -----------------------------------------------------------
    @cached_property
    def visits(self) -> DataFrame:
        return loading.load_visits(self.raw.visit_log)

    @cached_property
    def page_views(self) -> DataFrame:
        return loading.load_page_views(self.raw.hit_log)

    @cached_property
    def ad_costs(self) -> DataFrame:
        return loading.load_ad_spend(self.raw.ad_spend)

    @cached_property
    def keyword_costs(self) -> DataFrame:
        return loading.load_keyword_spend(self.raw.keyword_spend)

    @cached_property
    def accounts(self) -> DataFrame:
        return accounts.snapshot_accounts(self.raw.account_docs, self.settings)

    @cached_property
    def payments(self) -> DataFrame:
        return accounts.snapshot_payments(self.raw.payment_docs, self.settings)

    @cached_property
    def referrers(self) -> DataFrame:
        return accounts.referrer_dictionary(self.raw.account_docs)

    @cached_property
    def campaigns(self) -> DataFrame:
        return costs.campaign_names(self.ad_costs, self.keyword_costs)

    # --- identity ----------------------------------------------------------
    @cached_property
    def links(self) -> DataFrame:
        return identity.device_links(self.raw.visitor_params)

    @cached_property
    def households(self) -> DataFrame:
        return identity.household_ids(self.links)

    @cached_property
    def members(self) -> DataFrame:
        return identity.identity_members(self.links, self.households)

    # --- creatives ---------------------------------------------------------
    @cached_property
    def creative_history(self) -> creatives.CreativeHistory:
        return creatives.CreativeHistory(self.raw.ad_snapshots, self.raw.ad_checks,
                                         self.settings, keep=self._keep)

    @cached_property
    def ad_versions(self) -> DataFrame:
        return self.creative_history.versions

    @cached_property
    def titles(self) -> DataFrame:
        return creatives.title_versions(self.ad_versions)

    @cached_property
    def title_history(self) -> DataFrame:
        return creatives.title_history(self.titles)

    @cached_property
    def images(self) -> DataFrame:
        return creatives.latest_images(self.raw.image_docs)

    @cached_property
    def quality_history(self) -> DataFrame:
        return self.raw.quality_history

    # --- the enriched visit ------------------------------------------------
    @cached_property
    def rules(self) -> list[dict]:
        """With the conditions that the stored table has, also those beyond the declared layout."""
        return channels.load_rules(self.raw.as_stored("channel_rules"))

    @cached_property
    def labelled(self) -> DataFrame:
        """Every visit with identity, referral labels, channels and flags, for a single reader."""
        # Spark splits a hot browser's visits in this join only if the other side is read from files.
        v = identity.with_identity(self.visits.drop(*UNREPORTED), self._keep(self.households))
        return channels.with_channels(v, self.referrers, self.rules, self._keep)

    @cached_property
    def classified(self) -> DataFrame:
        """The labelled visits, written once for all readers."""
        return self._keep(self.labelled)

    @cached_property
    def classified_in_window(self) -> DataFrame:
        return self.classified.where(self._in_window())

    @cached_property
    def traffic(self) -> DataFrame:
        """What traffic reports need of in-window visits; no creative or cost is looked up for them."""
        v = self._keep(self.labelled.where(self._in_window()).select(*journeys.TRAFFIC_COLUMNS))
        return journeys.with_new_user(v)

    def with_levels(self, visits: DataFrame) -> DataFrame:
        """Adds campaign, content, phrase and creative to classified visits."""
        v = channels.with_campaign(visits, self.campaigns)
        v = channels.with_content_phrase(v)
        return channels.with_creative(v, self.title_history)

    @cached_property
    def enriched(self) -> DataFrame:
        """The visits with what the mart adds to them, written once for all readers.

        Of the exported columns it has those in ``columns``. Visits outside the report window
        are only there if journeys carry their dimensions into it.
        """
        carried = {source for name, source in journeys.CARRIED if self._reads(f"lsig_{name}")}
        v = self.labelled if carried else self.labelled.where(self._in_window())
        if self._reads(*channels.LEVEL_COLUMNS) or carried.intersection(channels.LEVEL_COLUMNS):
            v = self.with_levels(v)
        if self._reads("ad_cost_per_visit"):
            v = costs.with_visit_cost(v, self.keyword_cpc, self.ad_cpc)
        wanted = set(v.columns) - set(self.visits.columns) if self.columns is None else set(self.columns)
        # The exported is_new_user is that of the browser.
        wanted = (wanted - {"is_new_user"}) | carried | set(TOUCH_COLUMNS)
        return self._keep(v.select(*[c for c in v.columns if c in wanted]))

    @cached_property
    def mart(self) -> DataFrame:
        """In-window visits with journey columns and allocated cost."""
        m = self.enriched
        if self.columns is None:
            exported = self.visits.drop(*UNREPORTED, "is_new_user", *[c for c in m.columns if c != "visit_id"])
            scanned = journeys.journey_dimensions(m.select(*journeys.SCANNED_COLUMNS), self.settings)
            return m.join(scanned.drop("identity"), "visit_id").join(exported, "visit_id")
        if self._reads(*journeys.LAST_SIGNIFICANT):
            return journeys.with_journey(m, self.settings)
        return journeys.with_new_user(m) if self._reads("is_new_user") else m

    # --- costs -------------------------------------------------------------
    @cached_property
    def keyword_cpc(self) -> DataFrame:
        return costs.keyword_cpc(self.keyword_costs, self.settings)

    @cached_property
    def ad_cpc(self) -> DataFrame:
        return costs.ad_cpc(self.ad_costs, self.settings)

    @cached_property
    def visit_costs(self) -> DataFrame:
        return self.mart.select("visit_id", "dt", "ad_cost_per_visit")

    # --- conversions and attribution ---------------------------------------
    @cached_property
    def failed_payments(self) -> DataFrame:
        return attribution.true_failed_payments(self.raw.payment_docs, self.settings)

    @cached_property
    def conversions(self) -> DataFrame:
        return attribution.conversions(self.raw.payment_docs, self.raw.account_docs,
                                       self.failed_payments, self.settings)

    @cached_property
    def conversions_by_identity(self) -> DataFrame:
        return attribution.conversions_by_identity(self.conversions, self.members)

    def attribution_over(self, mart: DataFrame) -> attribution.Attribution:
        return attribution.Attribution(mart, self.conversions_by_identity, self.settings,
                                       keep=self._keep)

    def _attribution_of(self, visits: DataFrame) -> attribution.Attribution:
        """Attribution over the narrow touch set (no report columns).

        Only identities made of accounts can convert, so other visits, most
        of the log, are left out of the journey scans.
        """
        linked = F.col("identity_source").isin("mongo", "mongo_household")
        return self.attribution_over(visits.where(self._in_window() & linked).select(
            "visit_id", "visit_ts", "identity", "is_significant"))

    @cached_property
    def attribution(self) -> attribution.Attribution:
        return self._attribution_of(self.classified if self.columns is None else self.enriched)

    @cached_property
    def credited(self) -> DataFrame:
        """The visit mart: every in-window visit with its dimensions, journey
        columns, cost and the credit of all five models."""
        return self._attribution_of(self.enriched).credited_mart(self.mart)

    @cached_property
    def ledger(self) -> DataFrame:
        return self.attribution.ledger()

    @cached_property
    def single_touch_ledger(self) -> DataFrame:
        return self.attribution.single_touch()

    @cached_property
    def last_click(self) -> DataFrame:
        return self.single_touch_ledger.where(F.col("model") == "last_click")
