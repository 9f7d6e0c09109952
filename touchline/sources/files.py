"""Readers for raw export payloads landed as files.

Analytics and ad platforms export tab-separated reports; the document store
and the ad API return JSON. These readers turn such files into the landed
tables of ``touchline.sources.schemas`` with declared schemas (no inference),
so the same jobs run on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from touchline.sources.schemas import (
    ACCOUNT_DOCS, AD_SPEND, DYNAMIC_TEXT_AD, KEYWORD_SPEND, PAYMENT_DOCS, TEXT_AD, VISIT_LOG,
)

# Tokens the exports use for a missing value.
MISSING_TOKENS = ("", "nan", "NaN", "NA", "N/A", "\\N", "null", "NULL", "None")


def _all_text(schema: StructType, drop: tuple[str, ...] = ()) -> StructType:
    return StructType([StructField(f.name, StringType()) for f in schema.fields
                       if f.name not in drop])


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A tab-separated export with a header row; every field read as text."""
    return (spark.read.option("sep", "\t").option("header", True).option("quote", "")
            .option("mode", "PERMISSIVE").schema(schema).csv(path))


def read_visit_export(spark: SparkSession, path: str, batch_date, first_seq: int = 0
                      ) -> DataFrame:
    """A visit log export (TSV) as ``visit_log`` rows of one landing batch.

    Missing tokens become NULL for the visit time; the other fields stay text
    and are typed by ``load_visits``. ``ingest_seq`` numbers the rows of the
    batch from ``first_seq`` in file order.
    """
    text = read_tsv(spark, path, _all_text(VISIT_LOG, ("batch_date", "ingest_seq")))
    ts = F.when(~F.col("visit_time").isin(*MISSING_TOKENS),
                F.try_to_timestamp("visit_time", F.lit("yyyy-MM-dd HH:mm:ss"))
                ).cast("timestamp_ntz")
    return text.withColumn("visit_time", ts).withColumn(
        "batch_date", F.lit(batch_date).cast("date")).withColumn(
        "ingest_seq", F.lit(first_seq) + F.monotonically_increasing_id())


def read_spend_export(spark: SparkSession, path: str, report_date, keyword: bool = False,
                      first_seq: int = 0) -> DataFrame:
    """A daily ad or keyword spend report (TSV) as ``ad_spend`` / ``keyword_spend`` rows."""
    schema = KEYWORD_SPEND if keyword else AD_SPEND
    text = read_tsv(spark, path, _all_text(schema, ("report_date", "ingest_seq")))
    return text.withColumn("report_date", F.lit(report_date).cast("date")).withColumn(
        "ingest_seq", F.lit(first_seq) + F.monotonically_increasing_id())


def read_account_documents(spark: SparkSession, path: str) -> DataFrame:
    """Account documents (JSON lines) with the declared nested schema."""
    return spark.read.schema(ACCOUNT_DOCS).option("timestampNTZFormat",
                                                  "yyyy-MM-dd'T'HH:mm:ss[.SSS]").json(path)


def read_payment_documents(spark: SparkSession, path: str) -> DataFrame:
    """Payment documents (JSON lines) with the declared schema."""
    return spark.read.schema(PAYMENT_DOCS).option("timestampNTZFormat",
                                                  "yyyy-MM-dd'T'HH:mm:ss[.SSS]").json(path)


_AD_ITEM = StructType([
    StructField("Id", LongType()), StructField("CampaignId", LongType()),
    StructField("AdGroupId", LongType()), StructField("State", StringType()),
    StructField("Status", StringType()), StructField("Type", StringType()),
    StructField("TextAd", StructType([
        StructField("Title", StringType()), StructField("Title2", StringType()),
        StructField("Text", StringType()), StructField("Href", StringType()),
        StructField("DisplayUrlPath", StringType()), StructField("AdImageHash", StringType())])),
    StructField("DynamicTextAd", StructType([StructField("Text", StringType())])),
])
_ADS_RESPONSE = StructType([StructField("result", StructType([
    StructField("Ads", ArrayType(_AD_ITEM))]))])


def read_ads_response(spark: SparkSession, path: str, snapshot_date) -> DataFrame:
    """Ad API responses (``result.Ads[]``) as ``ad_snapshots`` rows of one fetch."""
    ads = spark.read.schema(_ADS_RESPONSE).json(path).select(
        F.explode("result.Ads").alias("a"))
    t = "a.TextAd"
    return ads.select(
        F.lit(snapshot_date).cast("date").alias("snapshot_date"),
        F.col("a.Id").alias("ad_id"), F.col("a.CampaignId").alias("campaign_id"),
        F.col("a.AdGroupId").alias("ad_group_id"), F.col("a.State").alias("state"),
        F.col("a.Status").alias("status"), F.col("a.Type").alias("ad_type"),
        F.when(F.col(t).isNotNull(), F.struct(
            F.col(f"{t}.Title").alias("title"), F.col(f"{t}.Title2").alias("title2"),
            F.col(f"{t}.Text").alias("text"), F.col(f"{t}.Href").alias("href"),
            F.col(f"{t}.DisplayUrlPath").alias("display_url_path"),
            F.col(f"{t}.AdImageHash").alias("ad_image_hash"))).cast(TEXT_AD).alias("text_ad"),
        F.when(F.col("a.DynamicTextAd").isNotNull(), F.struct(
            F.col("a.DynamicTextAd.Text").alias("text"))).cast(DYNAMIC_TEXT_AD)
        .alias("dynamic_text_ad"),
    )


_IMAGES_RESPONSE = StructType([StructField("result", StructType([
    StructField("AdImages", ArrayType(StructType([
        StructField(n, StringType()) for n in ("AdImageHash", "OriginalUrl", "PreviewUrl",
                                               "Name", "Type", "Subtype")])))]))])


def read_images_response(spark: SparkSession, path: str, fetch_date) -> DataFrame:
    """Ad image API responses (``result.AdImages[]``) as ``image_docs`` rows."""
    imgs = spark.read.schema(_IMAGES_RESPONSE).json(path).select(
        F.explode("result.AdImages").alias("i"))
    return imgs.select(
        F.lit(fetch_date).cast("date").alias("fetch_date"),
        F.col("i.AdImageHash").alias("image_hash"), F.col("i.OriginalUrl").alias("original_url"),
        F.col("i.PreviewUrl").alias("preview_url"), F.col("i.Name").alias("name"),
        F.col("i.Type").alias("type"), F.col("i.Subtype").alias("subtype"))


_PARAMS_REPORT = StructType([StructField("data", ArrayType(StructType([
    StructField("dimensions", ArrayType(StructType([StructField("name", StringType())])))])))])


def read_visitor_param_report(spark: SparkSession, path: str, obs_date, client_id_of=None
                              ) -> DataFrame:
    """Visitor-parameter reports (``data[].dimensions[]``: client, key, value)
    as ``visitor_params`` rows observed on ``obs_date``."""
    rows = spark.read.schema(_PARAMS_REPORT).json(path).select(F.explode("data").alias("r"))
    dims = F.col("r.dimensions")
    return rows.select(
        F.lit(obs_date).cast("date").alias("obs_date"),
        F.element_at(dims, 1)["name"].alias("client_id"),
        F.element_at(dims, 2)["name"].alias("param_key"),
        F.element_at(dims, 3)["name"].alias("param_value"),
    )
