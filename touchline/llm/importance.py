"""Draw the documents that look most like a target collection.

Every run of words is hashed into one of a fixed number of buckets. A bucket that is
more frequent in the target than in the corpus gains, the others lose, and a document
weighs the sum of its gains. Noise that depends on the document's id turns picking the
highest scores into drawing without replacement, with chances in proportion to the
exponential of the weights.

Separators are collapsed to single spaces first. Then one scan for each length of run,
with overlapping matches, finds all runs as slices of the text that need no joining.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm import words as w
from touchline.session import materialize

#: Words in the longest runs that count.
LONGEST = 1
BUCKETS = 10_000
#: Gains and noise are whole thousandths of natural logarithms.
UNIT = 1000
PERCENT = 10
#: Shorter documents are never drawn.
LEAST_WORDS = 20
SEED = 2024

_HASHED = "doc_id long, n_words long, n_features long, buckets binary"


def _collapsed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in lower case with one space after each word; offsets; words of each text."""
    data, at = w.buffer_of(texts)
    data = w.LOWER[data]
    inside = w.ALNUM[data]
    _, _, first = w.spans(inside, at)
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    data[~inside] = 0x20
    total = np.concatenate([[0], np.cumsum(kept)])
    return data[kept], total[at], np.diff(first)


def hashed_runs(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """The buckets of all word runs of each row's text, packed as small integers, in ``buckets``."""
    kind = np.min_scalar_type(buckets - 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A space before the run and one after it mark its ends; neither belongs to the match.
        runs = [regex.compile(rb" \K[^ ]+(?: [^ ]+){%d}(?= )" % more) for more in range(longest)]
        for batch in w.slices(batches):
            data, at, words = _collapsed(batch.column(1))
            found = []
            for start, stop in zip(at[:-1], at[1:]):
                text = b" " + data[start:stop].tobytes() + b" "
                found.append(np.concatenate([np.fromiter(
                    (crc32(match[0]) for match in run.finditer(text, overlapped=True)), np.uint32)
                    for run in runs]) % np.uint32(buckets))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array([len(x) for x in found], pa.int64()),
                 pa.array([x.astype(kind).tobytes() for x in found], pa.binary())],
                names=[x.split()[0] for x in _HASHED.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, _HASHED)


def bucket_counts(hashed: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """How many runs fall into each bucket; a task sends no more than one row for each bucket."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(w.buffer_of(batch.column(0))[0].view(kind), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = [0] * buckets
    for row in (hashed.select("buckets").mapInArrow(count, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        counts[row.bucket] = row.n
    return counts


def gains(corpus: list[int], target: list[int], unit: int = UNIT) -> np.ndarray:
    """Of each bucket: by how much it is more frequent in the target, with one run added to each."""
    all_corpus, all_target = (float(sum(x) + len(x)) for x in (corpus, target))
    return np.array([math.floor(unit * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus, target)], np.int64)


def weighed(hashed: DataFrame, gain: np.ndarray) -> DataFrame:
    """Adds ``weight``, the sum of the gains of a row's runs."""
    kind = np.min_scalar_type(len(gain) - 1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = w.buffer_of(batch.column(3))
            total = np.concatenate([[0], np.cumsum(gain[data.view(kind)])])
            at = at // np.dtype(kind).itemsize
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(total[at[1:]] - total[at[:-1]], pa.int64())],
                names=["doc_id", "n_words", "n_features", "weight"])

    return hashed.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = LONGEST,
                      buckets: int = BUCKETS, least_words: int = LEAST_WORDS, unit: int = UNIT,
                      seed: int = SEED) -> DataFrame:
    """Weight, score and rank of each row of ``docs`` (doc_id, text), towards ``target`` (text).

    ``percent`` of the documents with ``least_words`` words or more are drawn, rounded down;
    their ``rank`` counts from 1 by falling score, then rising doc_id. It is null for all others.
    Words are lower-case ASCII letters, digits and all that is not ASCII. Null texts have no
    words, and a row without a word weighs 0. Equal rows count, and are drawn, one by one; an
    empty target makes frequent words lose. Other columns are ignored.
    """
    hashed = materialize(hashed_runs(docs, longest, buckets), "hashed-runs")
    wanted = hashed_runs(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    gain = gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets), unit)

    drawn_from = F.col("n_words") >= least_words
    share = hashed.where(drawn_from).count() * percent // 100
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    point = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-unit * F.log(-F.log((point + F.lit(0.5)) / F.lit(2.0**32))))
    # Rows are numbered inside the ranges of a distributed sort, then moved by the earlier ranges' rows.
    ordered = materialize(
        weighed(hashed, gain).withColumn("score", F.col("weight") + noise)
        .orderBy(drawn_from.desc(), F.desc("score"), "doc_id")
        .withColumn("_at", F.monotonically_increasing_id()), "scores")
    part = F.shiftright("_at", 33)
    moved = ordered.groupBy(part.alias("_part")).count().select("_part", (
        F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"))
    rank = F.col("_before") + F.col("_at").bitwiseAND(2**33 - 1) + 1
    return (ordered.withColumn("_part", part).join(moved, "_part")
            .select("doc_id", "n_features", "weight", "score", F.when(rank <= share, rank).alias("rank")))


def sample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draws a tenth of the stored documents towards the stored benchmark."""
    return importance_sample(spark.read.parquet(f"{folder}/documents.parquet"),
                             spark.read.parquet(f"{folder}/benchmark.parquet"))
