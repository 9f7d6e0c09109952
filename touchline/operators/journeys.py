"""Per-identity journey columns: carried-forward last significant source and
the identity's first visit inside the report window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT, Settings
from touchline.functions.parsing import numeric_id, wall_clock
from touchline.functions.scan import running, time_bucket
from touchline.operators.channels import journey_key

CARRIED = (("source", "last_channel"), ("campaign", "last_campaign"),
           ("content", "last_content"), ("phrase", "last_phrase"),
           ("ad_title", "last_ad_title"), ("ad_id", "last_ad_id"))
LAST_SIGNIFICANT = tuple(f"lsig_{name}" for name, _ in CARRIED)


def in_report_window(ts, settings: Settings) -> F.Column:
    return (ts >= wall_clock(settings.report_start_ts)) & (ts < wall_clock(settings.as_of))


def with_journey(visits: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """In-window visits with the carried-forward last significant dimensions
    (``lsig_*``) and ``is_new_user``.

    The dimensions of the latest significant visit at or before each
    visit are carried along the identity's whole history, NULLs included;
    before any significant visit a visit keeps its own. Only then are visits
    outside the report window dropped, and is_new_user marks each identity's
    first remaining visit. ``visits`` needs visit_id, visit_ts, identity,
    is_significant and those of the six ``last_*`` dimension columns that are to be carried.
    """
    carried_dims = [(name, src) for name, src in CARRIED if src in visits.columns]
    dims = F.struct(*[F.col(src).alias(name) for name, src in carried_dims])
    v = visits.where(F.col("visit_ts").isNotNull()).select(
        "*",
        journey_key(F.col("identity"), F.col("visit_id")).alias("_jkey"),
        numeric_id(F.col("visit_id")).alias("_vnum"),
    )
    in_window = in_report_window(F.col("visit_ts"), settings)
    order = [F.col("visit_ts"), F.col("_vnum"), F.col("visit_id")]
    sig = F.when(F.col("is_significant"),
                 F.struct("visit_ts", "_vnum", "visit_id", dims.alias("dims")))
    scanned = running(
        v, ["_jkey"], order, time_bucket(F.col("visit_ts"), settings.journey_bucket_seconds),
        {"_lsig": ("max", sig), "_seen": ("sum", in_window.cast("long"))},
    )
    carried = F.when(F.col("_lsig").isNull(), dims).otherwise(F.col("_lsig.dims"))
    out = scanned.where(in_window).withColumn("_c", carried)
    # The computed flag replaces the tracker's own per-browser is_new_user.
    return out.select(
        *[c for c in visits.columns if c != "is_new_user"],
        *[F.col(f"_c.{name}").alias(f"lsig_{name}") for name, _ in carried_dims],
        (F.col("_seen") == 1).cast("smallint").alias("is_new_user"),
    )


TRAFFIC_COLUMNS = ("visit_id", "visit_ts", "dt", "identity", "last_channel", "page_views", "visit_duration", "bounce")
#: What the journey scan reads.
SCANNED_COLUMNS = ("visit_id", "visit_ts", "identity", "is_significant", *[source for _, source in CARRIED])


def with_new_user(visits: DataFrame) -> DataFrame:
    """Adds ``is_new_user``, which marks the first of each identity's ``visits``."""
    order = F.struct("visit_ts", numeric_id("visit_id"), "visit_id")
    first = visits.groupBy(journey_key(F.col("identity"), F.col("visit_id"))).agg(
        F.min_by("visit_id", order).alias("visit_id")).select("visit_id", F.lit(True).alias("_first"))
    return visits.join(first, "visit_id", "left").withColumn(
        "is_new_user", F.col("_first").isNotNull().cast("smallint")).drop("_first")


JOURNEY_COLUMNS = ("visit_id", "identity", *[f"lsig_{n}" for n, _ in CARRIED], "is_new_user")


def journey_dimensions(visits: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The journey columns of the in-window visits."""
    return with_journey(visits, settings).select(*JOURNEY_COLUMNS)
