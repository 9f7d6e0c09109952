"""A bounded sample of labelled documents to fit a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A number below ``folds`` that depends on the id alone; rows of number 0 are held out."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int,
                    folds: int = 5) -> DataFrame:
    """Rows (doc_id, text, label) of at most ``most`` labelled documents that are not held out.

    Which documents is decided by a hash of their ids. A document with several labels has the
    largest. The join broadcasts no more than ``most`` ids.
    """
    chosen = (labels.where(F.col(label).isNotNull() & (fold(F.col("doc_id"), folds) != 0))
              .groupBy("doc_id").agg(F.max(F.col(label).cast("double")).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
