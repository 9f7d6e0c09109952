"""From raw documents to balanced shards of clean, mixed training text.

Each stage takes (spark, documents, folder of stored tables) and returns the
documents it keeps, with their columns; the last one returns their places in
shards. Between stages, documents are written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import line_quality, mixing, near_copies, phrases, sharding
from touchline.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that the line model rejects."""
    return line_quality.good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.one_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that contain benchmark passages."""
    return phrases.clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each document as often as its source's weight asks for."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every row in a shard."""
    return sharding.kd_shards(docs)


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the stored documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
