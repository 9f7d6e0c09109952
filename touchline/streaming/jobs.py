"""Streaming landings with restartable, idempotent sinks.

Every micro-batch is written with ``foreachBatch`` into ``<root>/sink/epoch=<id>``
(overwritten on replay, so a restart after a stop neither loses nor duplicates
rows), and progress is kept in ``<root>/checkpoint``. ``run`` processes everything
available and stops; calling it again with the same root resumes from the last
processed input.

Visits keep no state at all: batches are appended, a reader takes the latest copy
of each visit, and now and then all copies so far are merged, so that superseded
ones are not read for ever. Payments and links keep one small state entry per key,
and readers take, per key, the row of the newest epoch.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.config import DEFAULT, Settings
from touchline.functions.parsing import local_time
from touchline.operators import accounts, channels, identity, loading
from touchline.session import checkpoint_dir
from touchline.sources.landed import stored
from touchline.sources.schemas import LANDED


def stream_source(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int = 100) -> DataFrame:
    """A landed table read as a stream of files, with its declared schema.

    A table landed as a directory of part files is watched as that
    directory; a table landed as one file is watched in its folder through a
    file-name filter.
    """
    path = os.path.join(folder, f"{name}.parquet")
    reader = (spark.readStream.schema(LANDED[name])
              .option("maxFilesPerTrigger", max_files_per_trigger))
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run(stream: DataFrame, root: str, output_mode: str = "update",
        transform: Callable[[DataFrame], DataFrame] | None = None,
        written: Callable[[int], None] | None = None) -> None:
    """Run ``stream`` over all available input into ``root``; resumable. ``written`` gets each epoch."""
    sink = os.path.join(root, "sink")

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(os.path.join(sink, f"epoch={epoch_id}"))
        if written:
            written(epoch_id)

    query = (stream.writeStream.outputMode(output_mode).foreachBatch(write_epoch)
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def newest_per_key(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the newest epoch."""
    sink = os.path.join(root, "sink")
    df = spark.read.parquet(sink)
    w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "epoch")


def fresh_root(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_dir(spark), "touchline-streams", f"{name}-{uuid.uuid4().hex}")


# --- visits -------------------------------------------------------------------
LANDING_COLUMNS = ("visit_id", "visit_ts", "dt", "client_id", "user_hash", "page_views",
                   "visit_duration", "batch_date", "ingest_seq")
#: So many micro-batches are merged by visit id.
MERGE_EVERY = 20


def latest_copies(copies: DataFrame) -> DataFrame:
    """Each visit's copy from the latest export, then the earliest landed."""
    return loading.keep_latest(copies, ["visit_id"], F.col("batch_date"), F.col("ingest_seq"))


def landed_visits(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """All visits in ``root``, from the last merge (one earlier than epoch ``before``) and the batches after it."""
    copies, merged_path = spark.read.parquet(os.path.join(root, "sink")), os.path.join(root, "merged")
    if stored(spark, merged_path):
        merged = spark.read.parquet(merged_path)
        if before is not None:
            merged = merged.where(F.col("upto") < before)
        last = merged.agg(F.max("upto")).first()[0]
        if last is not None:
            copies = copies.where(F.col("epoch") > last).drop("epoch").unionByName(
                merged.where(F.col("upto") == last).drop("upto"))
    return latest_copies(copies.drop("epoch"))


def append_visits(spark: SparkSession, folder: str, root: str, transform: Callable[[DataFrame], DataFrame],
                  max_files_per_trigger: int = 100) -> DataFrame:
    """Runs (or resumes) the visit stream: ``transform`` of each batch's latest copies is appended."""
    def merge(epoch_id: int) -> None:
        if (epoch_id + 1) % MERGE_EVERY == 0:
            landed_visits(spark, root, before=epoch_id).write.mode("overwrite").parquet(
                os.path.join(root, "merged", f"upto={epoch_id}"))

    run(stream_source(spark, folder, "visit_log", max_files_per_trigger), root, "append",
        lambda batch: transform(latest_copies(batch)), merge)
    return landed_visits(spark, root)


def land_visits(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Run (or resume) the visit landing stream; return the landed visits."""
    return append_visits(spark, folder, root, loading.type_visits, max_files_per_trigger)


def channel_visits(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Distinct visits per (day, last channel) of the visit stream.

    Each micro-batch is classified as it comes (last channel needs only the visit's own fields
    and the referral dictionary, a static side of the stream); a re-exported visit is classified
    again and moves to its latest copy's day and channel.
    """
    referrers = accounts.referrer_dictionary(
        spark.read.schema(LANDED["account_docs"]).parquet(
            os.path.join(folder, "account_docs.parquet")))
    rules = channels.load_rules(spark.read.schema(LANDED["channel_rules"]).parquet(
        os.path.join(folder, "channel_rules.parquet")))

    def classify(copies: DataFrame) -> DataFrame:
        v = loading.type_visits(copies)
        c = channels.classify_with_rules(v, referrers, rules)
        return v.select("visit_id", "dt", "batch_date", "ingest_seq").join(c.select("visit_id", "channel"), "visit_id")

    latest = append_visits(spark, folder, root, classify)
    return latest.groupBy("dt", F.col("channel").alias("last_channel")).agg(
        F.count("*").alias("visits"))


# --- payments -----------------------------------------------------------------
def payment_revenue(spark: SparkSession, folder: str, root: str,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Hourly payments, approvals and approved revenue (local time)."""
    src = stream_source(spark, folder, "payment_docs").where(F.col("created_at").isNotNull())
    once = src.dropDuplicates(["payment_id"])
    approved = F.col("status") == F.lit("approved")
    amount = F.coalesce(accounts.money("amount"), F.lit(0).cast("decimal(18,6)"))
    hourly = once.groupBy(
        F.date_trunc("hour", local_time("created_at", settings.utc_offset_hours))
        .cast("timestamp_ntz").alias("hour")
    ).agg(
        F.count("*").alias("payments"),
        F.count_if(approved).alias("approved"),
        F.sum(F.when(approved, amount).otherwise(F.lit(0).cast("decimal(18,6)")))
        .cast("decimal(18,6)").alias("revenue"),
    )
    run(hourly, root)
    return newest_per_key(spark, root, ["hour"])


# --- device links ----------------------------------------------------------------
def link_discovery(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """New browser-account links per first-seen day, with the running total."""
    src = stream_source(spark, folder, "visitor_params")
    links = src.where(
        (F.col("param_key") == identity.ACCOUNT_PARAM) & F.col("param_value").isNotNull()
        & (F.col("param_value") != "") & F.col("client_id").isNotNull()
        & (F.col("client_id") != ""))
    first_seen = links.groupBy("client_id", F.col("param_value").alias("account_id")).agg(
        F.min("obs_date").alias("first_date"))
    run(first_seen, root)
    firsts = newest_per_key(spark, root, ["client_id", "account_id"])
    daily = firsts.groupBy(F.col("first_date").alias("obs_date")).agg(
        F.count("*").alias("new_links"))
    # One row per calendar day with new links: a small table, ordered globally.
    w = Window.orderBy("obs_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("total_links", F.sum("new_links").over(w))
