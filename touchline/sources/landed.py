"""Reader for the landed tables: one Parquet dataset per table in a folder."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.schemas import LANDED


def stored(spark: SparkSession, path: str) -> bool:
    """Whether the file system that Spark resolves ``path`` to has it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``folder`` with its declared schema.

    A table whose files are absent reads as an empty frame of the declared
    schema, so optional inputs never break a rebuild.
    """
    schema = LANDED[name]
    path = os.path.join(folder, f"{name}.parquet")
    if not stored(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class LandedTables:
    """All landed inputs of one folder, read lazily and at most once per plan."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.folder, name)

    def as_stored(self, name: str) -> DataFrame:
        """A table with all columns that its files have; empty as declared without files."""
        path = os.path.join(self.folder, f"{name}.parquet")
        return self.spark.read.parquet(path) if stored(self.spark, path) else self._read(name)

    @cached_property
    def visit_log(self) -> DataFrame:
        return self._read("visit_log")

    @cached_property
    def hit_log(self) -> DataFrame:
        return self._read("hit_log")

    @cached_property
    def visitor_params(self) -> DataFrame:
        return self._read("visitor_params")

    @cached_property
    def account_docs(self) -> DataFrame:
        return self._read("account_docs")

    @cached_property
    def payment_docs(self) -> DataFrame:
        return self._read("payment_docs")

    @cached_property
    def ad_spend(self) -> DataFrame:
        return self._read("ad_spend")

    @cached_property
    def keyword_spend(self) -> DataFrame:
        return self._read("keyword_spend")

    @cached_property
    def ad_snapshots(self) -> DataFrame:
        return self._read("ad_snapshots")

    @cached_property
    def ad_checks(self) -> DataFrame:
        return self._read("ad_checks")

    @cached_property
    def image_docs(self) -> DataFrame:
        return self._read("image_docs")

    @cached_property
    def channel_rules(self) -> DataFrame:
        return self._read("channel_rules")

    @cached_property
    def run_log(self) -> DataFrame:
        return self._read("run_log")

    @cached_property
    def quality_history(self) -> DataFrame:
        return self._read("quality_history")
