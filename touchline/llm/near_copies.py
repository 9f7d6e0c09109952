"""Groups of documents that share most of their word shingles.

A document is the set of its distinct runs of five words; two link when their
Jaccard similarity reaches a threshold, and linked documents form a component.
Equal sets are one class, and only classes are compared. Two linked sets must
share one of their first shingles in any common order (prefix filter). The few
classes of a rare shingle meet directly, those of a common one in tiles of the
shingle and one band of set sizes. The differing bits of two hashed bitmaps, and
the differing first shingles, are lower bounds of the differing shingles. Only
pairs within reach have their sorted shingles intersected.

Large groups are joined up first: each class is compared with one likely partner.
A second round then compares every remaining pair of different components, so
that no link between them is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm import words as w
from touchline.session import materialize

WORDS = 5
#: Least similarity in hundredths.
LIKE = 80
BITMAP_LONGS = 8
#: Classes of one shingle that are paired without their bitmaps, as so few pairs are smaller than these.
FEW = 8
#: Counters that tell common shingles from others; common ones come last in the order.
COUNTERS = 1 << 20
#: Places of the filter that picks the texts to compare. A larger corpus passes more, never less.
FILTER = 1 << 24

#: Parts of the order up to which a set counts its shingles, where its prefix goes so far.
PARTS = [int(x * 2**63) for x in (0.08, 0.12, 0.16, 0.19)]
UNKNOWN = -(1 << 40)

_SKETCH = "doc_id long, n long, low long, high long, prefix array<long>, bits array<long>, below array<long>"


def _common(docs: DataFrame) -> np.ndarray:
    """Marks the counters of shingles that are far more frequent than others in some task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int32)
        for batch in w.slices(batches):
            total += np.bincount((w.shingles(batch.column(0), WORDS)[0] % np.uint64(COUNTERS)).astype(np.int64),
                                 minlength=COUNTERS).astype(np.int32)
        often = np.flatnonzero(total > 32 + 4 * total.mean())
        yield pa.RecordBatch.from_arrays([pa.array(often)], names=["place"])

    return _marks(docs.select("text").mapInArrow(count, "place long"), COUNTERS)


def _marks(places: DataFrame, size: int) -> np.ndarray:
    """The distinct places as a bitmap of fixed size."""
    marks = np.zeros(size, bool)
    marks[places.distinct().toArrow()["place"].to_numpy()] = True
    return np.packbits(marks)


def _sketches(docs: DataFrame, like: int) -> DataFrame:
    """Size, two digests, prefix and bitmap of each document's set."""
    shared = docs.sparkSession.sparkContext.broadcast(_common(docs))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.unpackbits(shared.value)
        for batch in w.slices(batches):
            hashes, first = w.shingles(batch.column(1), WORDS)
            keys = (hashes >> np.uint64(1)) | (common[(hashes % np.uint64(COUNTERS)).astype(np.int64)]
                                               .astype(np.uint64) << np.uint64(63))
            spread = w.mixed(keys)
            n, low, high, prefix, bits, below = [], [], [], [], [], []
            for i in range(batch.num_rows):
                own, at = np.unique(keys[first[i]:first[i + 1]], return_index=True)
                mixed = spread[first[i]:first[i + 1]][at]
                n.append(len(own))
                low.append(np.add.reduce(mixed))
                high.append(np.bitwise_xor.reduce(w.mixed(mixed)) if len(own) else 0)
                prefix.append(own[:len(own) - (-(-like * len(own) // 100)) + 1])
                upto = np.searchsorted(own, np.array(PARTS, np.uint64))
                below.append(np.where(upto < len(prefix[-1]), upto, UNKNOWN))
                # Whether a bit has an odd number of shingles: that tells large sets apart, too.
                marks = np.bincount((mixed % np.uint64(64 * BITMAP_LONGS)).astype(np.int64), minlength=64 * BITMAP_LONGS) & 1
                bits.append(np.packbits(marks.astype(bool)).view(np.int64))
            lists = [pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(x) for x in part])]).astype(np.int32),
                                              np.concatenate(part).view(np.int64)) for part in (prefix, bits, below)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(n, pa.int64())]
                + [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (low, high)] + lists,
                names=[x.split()[0] for x in _SKETCH.split(", ")])

    return materialize(docs.select("doc_id", "text").mapInArrow(sketch, _SKETCH), "shingle-sketches")


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts (id, text) of the documents in ``wanted`` (id), and of a few others."""
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER))
    shared = docs.sparkSession.sparkContext.broadcast(_marks(wanted.select(place("id").alias("place")), FILTER))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(shared.value).view(bool)
        for batch in batches:
            yield batch.filter(pa.array(known[batch.column(2).to_numpy()])).select([0, 1])

    return (docs.where("doc_id is not null")
            .select(F.col("doc_id").cast("long").alias("id"), "text", place("doc_id").alias("place"))
            .mapInArrow(read, "id long, text string"))


def _sets(ids: pa.Array, texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted shingles of each text; those of a repeated id are found once."""
    _, at, of = np.unique(ids.to_numpy(), return_index=True, return_inverse=True)
    hashes, first = w.shingles(texts.take(pa.array(at)), WORDS)
    own = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
    return (own[k] for k in of)


def _linked(pairs: DataFrame, docs: DataFrame, like: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar, by exact intersection.

    Only the texts of these pairs are moved. A text compresses well and its shingles do not,
    so they are found where both texts have met.
    """
    pairs = materialize(pairs.select("a", "b"), "pairs")
    texts = _texts(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")))

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "x"):
            right = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(_sets(batch.column(0), batch.column(2)), _sets(batch.column(1), batch.column(3)))):
                common = len(np.intersect1d(x, y, assume_unique=True))
                right[i] = 100 * common >= like * (len(x) + len(y) - common)
            yield batch.select([0, 1]).filter(pa.array(right))

    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("x")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("y")), "b"))
    return materialize(both.select("a", "b", "x", "y").mapInArrow(intersect, "a long, b long"), "links")


def components(links: DataFrame) -> DataFrame:
    """(id, root) for each end of a link (a, b): the smallest id that links lead to.

    Each step gives every id the smallest root among its neighbours' and then that root's own
    root, so the number of steps grows with the logarithm of the longest chain.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "link-ends")
    roots = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("root")), "roots")
    while True:
        near = both.join(roots.select(F.col("id").alias("b"), "root"), "b").groupBy("a").agg(F.min("root").alias("near"))
        step = (roots.join(near, F.col("id") == F.col("a")).select("id", "root", F.least("root", "near").alias("to")))
        # A root may learn of a smaller one from any of its members.
        told = step.groupBy(F.col("root").alias("member")).agg(F.min("to").alias("told"))
        told = told.union(step.select(F.col("id").alias("member"), F.col("to").alias("told"))).groupBy(
            "member").agg(F.min("told").alias("told"))
        after = materialize(step.join(told, F.col("to") == F.col("member"), "left")
                            .select("id", "root", F.least("to", "told").alias("next")), "roots")
        if after.where("next != root").isEmpty():
            return roots
        roots = after.select("id", F.col("next").alias("root"))


def _may_link(like: int) -> Column:
    """Whether sizes and bitmaps of two classes (n, bits and other_n, other_bits) allow a link."""
    apart = sum((F.bit_count(F.col("bits")[k].bitwiseXOR(F.col("other_bits")[k])) for k in range(BITMAP_LONGS)),
                F.lit(0))
    total = F.col("n") + F.col("other_n")
    return ((100 * F.least("n", "other_n") >= like * F.greatest("n", "other_n"))
            & ((100 + like) * apart <= (100 - like) * total))


def _in_reach(met: DataFrame, traits: DataFrame, others: DataFrame, like: int) -> DataFrame:
    """Pairs of classes that may link, from one row for each shingle that both prefixes have.

    Up to the last such shingle, and up to each of ``PARTS`` that both prefixes reach, it is known
    how many shingles either set has and how many of them can be shared. The rest is a lower
    bound of what the sets do not share.
    """
    apart = F.col("_at") + F.col("_other_at") + 2 - 2 * F.col("_common")
    return (met.groupBy("id", "other_id", "n", "other_n").agg(
        F.count("*").alias("_common"), F.max("at").alias("_at"), F.max("other_at").alias("_other_at"))
        .where((100 + like) * apart <= (100 - like) * (F.col("n") + F.col("other_n")))
        .select("id", "other_id", "_common").join(traits, "id").join(others, "other_id")
        .where(_may_link(like) & ((100 + like) * (F.array_max(F.zip_with("below", "other_below", lambda x, y: x + y))
                                                  - 2 * F.col("_common")) <= (100 - like) * (F.col("n") + F.col("other_n"))))
        .select("id", "other_id", "_common"))


def near_copies(docs: DataFrame, like: int = LIKE) -> DataFrame:
    """The component of each row of ``docs`` (doc_id, text; others are ignored).

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links lead to. Words
    are compared in lower case (A-Z only). A text of fewer than five words is one shingle; a
    null text or one without words has none and is alone. Rows with one id are one document.
    """
    sketches = _sketches(docs, like)
    classes = materialize(sketches.where("n > 0 and doc_id is not null").groupBy("n", "low", "high").agg(
        F.min("doc_id").alias("id"), F.min_by("prefix", "doc_id").alias("prefix"),
        F.min_by("bits", "doc_id").alias("bits"), F.min_by("below", "doc_id").alias("below")), "shingle-classes")
    same = Window.partitionBy("shingle")
    met = materialize(classes.select("id", "n", F.posexplode("prefix").alias("at", "shingle"))
                      .withColumn("_count", F.count("*").over(same)).where("_count > 1").drop("_count"), "shared-shingles")
    traits = classes.select("id", "n", "bits", "below")
    others = traits.select(*[F.col(c).alias(f"other_{c}") for c in traits.columns])

    first = F.min(F.struct("id", "n", "at")).over(same)
    likely = (met.withColumn("_first", first).where("id != _first.id")
              .select("id", "n", "at", F.col("_first.id").alias("other_id"), F.col("_first.n").alias("other_n"),
                      F.col("_first.at").alias("other_at")))
    likely = (_in_reach(likely, traits, others, like)
              .groupBy("id").agg(F.max_by("other_id", F.struct("_common", -F.col("other_id"))).alias("b")))
    links = _linked(likely.select(F.col("id").alias("a"), "b"), docs, like)

    apart = _apart(met, components(links))
    # Tiles: a set meets those of its own band of sizes and of the next.
    left = apart.where(F.col("_count") > FEW).drop("_count").join(traits.select("id", "bits"), "id").withColumn(
        "tile", F.floor(F.log(F.col("n")) / F.log(F.lit(100 / like)) + 1e-9))
    right = left.select("shingle", F.explode(F.array("tile", F.col("tile") - 1)).alias("tile"),
                        *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "at", "root", "bits")])
    pairs = (left.join(right, ["shingle", "tile"])
             .where((F.col("root") != F.col("other_root")) & _may_link(like)
                    & (F.struct("n", "id") < F.struct("other_n", "other_id")))
             .select("id", "n", "at", "other_id", "other_n", "other_at"))
    pairs = _in_reach(pairs.union(_few_pairs(apart.where(F.col("_count") <= FEW), like)), traits, others, like).select(F.col("id").alias("a"), F.col("other_id").alias("b"))
    roots = components(links.union(_linked(pairs, docs, like)))
    named = classes.select("n", "low", "high", "id").join(roots, "id", "left").select(
        "n", "low", "high", F.coalesce("root", "id").alias("root"))
    return (sketches.select("doc_id", "n", "low", "high").join(named, ["n", "low", "high"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id")))


def _apart(met: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of ``met`` whose shingle stands in several components, with their ``root``.

    ``_count`` is the number of classes that have the shingle.
    """
    same = Window.partitionBy("shingle")
    return (met.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
            .withColumn("_several", F.min("root").over(same) != F.max("root").over(same))
            .withColumn("_count", F.count("*").over(same)).where("_several").drop("_several"))


def _few_pairs(apart: DataFrame, like: int) -> DataFrame:
    """The pairs of different components that meet at each shingle, if their sizes allow a link."""
    return (apart.groupBy("shingle").agg(F.sort_array(F.collect_list(F.struct("n", "id", "at", "root"))).alias("all"))
            .select("all", F.posexplode("all").alias("_place", "one"))
            .select("one", F.explode(F.slice("all", F.col("_place") + 2, FEW)).alias("other"))
            .where((F.col("one.root") != F.col("other.root")) & (100 * F.col("one.n") >= like * F.col("other.n")))
            .select("one.id", "one.n", "one.at", F.col("other.id").alias("other_id"), F.col("other.n").alias("other_n"),
                    F.col("other.at").alias("other_at")))


def one_of_each(docs: DataFrame, like: int = LIKE) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their component, with their columns.

    Rows without an id are all kept.
    """
    dropped = near_copies(docs, like).where("component_id != doc_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col("_copy"), "left_anti").select(*docs.columns)


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every stored document."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
