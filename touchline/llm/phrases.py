"""Find benchmark passages in a corpus through a positional inverted index.

The index is a stored table of segments. A segment holds a few megabytes of
documents and, for each term that some benchmark item uses, the sorted word
positions at which it stands. A search takes each window of an item, starts
from the term with the fewest postings in the segment, and keeps a posting only
if every other term stands at its own offset from it. Documents are never
shuffled, and every segment can be searched anew when an executor is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import words as w
from touchline.session import materialize

#: Words of a window; a shorter item is a window of its own.
WINDOW = 10
#: Proximity matches may be spread over so many words more.
SLACK = 5
#: Item text that one search holds in memory; more items are searched in further blocks.
BLOCK_BYTES = 16 << 20
#: The filter of item terms has 2**FILTER_BITS places, however many terms there are.
FILTER_BITS = 22

_INDEX = ("doc_ids array<long>, n_words array<int>, terms binary, counts binary, "
          "positions binary")
_FOUND = ("segment long, row int, doc_id long, n_words long, starts array<int>, ends array<int>, "
          "items array<string>, near array<string>")


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of the texts, and the number of the first word of each."""
    data, at = w.buffer_of(texts)
    data = w.LOWER[data]
    starts, ends, first = w.spans(w.ALNUM[data], at)
    return w.fingerprints(w.byte_codes(data), starts, ends), first


def build_index(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Stores the postings of the terms of ``items`` (text) in ``docs`` (doc_id, text)."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.unique(_place(_terms(batch.column(0))[0])))], names=["place"])

    used = np.zeros(1 << FILTER_BITS, bool)
    for r in items.select("text").mapInArrow(places, "place long").distinct().toLocalIterator():
        used[r.place] = True
    packed = docs.sparkSession.sparkContext.broadcast(np.packbits(used))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(packed.value).view(bool)
        for batch in w.slices(batches, most=2 << 20):
            hashes, first = _terms(batch.column(1))
            kept = np.flatnonzero(known[_place(hashes)])
            kept = kept[np.argsort(hashes[kept], kind="stable")]
            terms, counts = np.unique(hashes[kept], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x]) if isinstance(x, bytes) else pa.ListArray.from_arrays([0, len(x)], x)
                 for x in (batch.column(0).cast(pa.int64()),
                           pa.array(np.diff(first).astype(np.int32)), terms.tobytes(),
                           counts.astype(np.int32).tobytes(), kept.astype(np.int32).tobytes())],
                names=[x.split()[0] for x in _INDEX.split(", ")])

    return materialize(docs.select("doc_id", "text").mapInArrow(index, _INDEX)
                       .withColumn("segment", F.monotonically_increasing_id()), "phrase-index")


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                  slack: int = SLACK) -> DataFrame:
    """How much of each row of ``docs`` (doc_id, text) is benchmark text.

    ``items`` has item_id and text; other columns are ignored on both sides. Words are runs of
    letters, digits and non-ASCII characters, compared in lower case (A-Z only). Returns doc_id,
    n_words, n_hit (words inside an occurrence of a window), n_items, items_sha256 (of the sorted
    item ids, comma-joined), contaminated, item_ids, and near_item_ids: items of which all terms
    of a window stand within ``window + slack`` words of its rarest term, in any order. Null
    texts have no words; an item without an id marks words but is not counted.
    """
    index = build_index(docs, items)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, most=BLOCK_BYTES):
            hashes, first = _terms(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, batch.num_rows], batch.column(0)),
                 pa.array([hashes.tobytes()]), pa.array([first.astype(np.int64).tobytes()])],
                names=["ids", "hashes", "first"])

    packed = (items.select(F.col("item_id").cast("string"), "text").coalesce(blocks)
              .mapInArrow(pack, "ids array<string>, hashes binary, first binary"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, tuple] = {}
        for batch in batches:
            for row in batch.to_pylist():
                key = row["hashes"] + row["first"]
                if key not in seen:
                    seen.clear()
                    seen[key] = _windows(np.frombuffer(row["hashes"], np.uint64),
                                         np.frombuffer(row["first"], np.int64), window)
                yield _search(row, *seen[key], slack)

    # Every block of items is searched in every segment. Arrow batches cut blocks too, so that
    # even few bytes may be several blocks; a document's finds are put together in any case.
    found = index.crossJoin(packed).mapInArrow(search, _FOUND).groupBy("segment", "row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        *[F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ends", "items", "near")])
    names = F.array_sort(F.array_distinct("items"))
    runs = F.array_sort(F.arrays_zip("starts", "ends"))
    hit = F.aggregate(runs, F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")), lambda a, r: F.struct(
        (a["n"] + F.greatest(F.lit(0), r["ends"] - F.greatest(a["to"], r["starts"]))).alias("n"),
        F.greatest(a["to"], r["ends"]).alias("to")), lambda a: a["n"]).cast("long")
    if not size:
        found = (docs.select("doc_id", "text").mapInArrow(_count_words, "doc_id long, n_words long")
                 .withColumns({"starts": F.lit(None).cast("array<int>"),
                               "items": F.lit(None).cast("array<string>")}))
        names, hit, near = F.array().cast("array<string>"), F.lit(0).cast("long"), F.array().cast("array<string>")
    else:
        near = F.array_sort(F.array_distinct("near"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
        names.alias("item_ids"), near.alias("near_item_ids"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.slices(batches):
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(
            np.diff(_terms(batch.column(1))[1]))], names=["doc_id", "n_words"])


def _windows(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple:
    """A row of terms for each window, their number, and the item of each window."""
    count = np.diff(first)
    room = np.where(count > 0, np.maximum(count - window + 1, 1), 0)
    item = np.repeat(np.arange(len(count)), room)
    starts = np.arange(room.sum()) - np.repeat(np.cumsum(room) - room, room) + first[item]
    length = np.minimum(count[item], window)
    at = np.minimum(starts[:, None] + np.arange(window), max(len(hashes) - 1, 0))
    return hashes[at] if len(hashes) else np.zeros((0, window), np.uint64), length, item


def _search(row: dict, terms: np.ndarray, length: np.ndarray, item: np.ndarray,
            slack: int) -> pa.RecordBatch:
    known, counts, positions = (np.frombuffer(row[k], t) for k, t in (
        ("terms", np.uint64), ("counts", np.int32), ("positions", np.int32)))
    n_words = np.array(row["n_words"], np.int64)
    first = np.concatenate([[0], np.cumsum(n_words)])
    width = terms.shape[1]
    used = np.arange(width) < length[:, None]
    out = {k: [[] for _ in n_words] for k in ("starts", "ends", "items", "near")}
    if len(known) and len(terms):
        number = np.minimum(np.searchsorted(known, terms), len(known) - 1)
        whole = ((known[number] == terms) | ~used).all(1)
        number, length, item, used = number[whole], length[whole], item[whole], used[whole]
        begin = np.cumsum(counts, dtype=np.int64) - counts
        postings = np.where(used, counts[number], np.iinfo(np.int32).max)
        rarest = postings.argmin(1)
        lists = number[np.arange(len(number)), rarest]
        size = counts[lists]
        of = np.repeat(np.arange(len(lists)), size)
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + begin[lists][of]
        at = positions[at].astype(np.int64)
        doc = np.searchsorted(first, at, "right") - 1
        start = at - rarest[of]
        exact = (start >= first[doc]) & (start + length[of] <= first[doc + 1])
        # The postings as one sorted list: the term's number, then the position.
        span = int(first[-1]) + 1
        placed = np.repeat(np.arange(len(known), dtype=np.int64), counts) * span + positions
        near = np.ones(len(at), bool)
        for k in range(width):
            live = np.flatnonzero((exact | near) & used[of, k])
            base = number[of[live], k].astype(np.int64) * span
            low = np.maximum(at[live] - length[of[live]] - slack + 1, first[doc[live]])
            high = np.minimum(at[live] + length[of[live]] + slack, first[doc[live] + 1])
            near[live] &= np.searchsorted(placed, base + low) < np.searchsorted(placed, base + high)
            goal = base + start[live] + k
            exact[live] &= placed[np.minimum(np.searchsorted(placed, goal), len(placed) - 1)] == goal
        ids = row["ids"]
        for d, i in np.unique(np.stack([doc[near], item[of[near]]], 1), axis=0).tolist():
            if ids[i] is not None:
                out["near"][d].append(ids[i])
        for d, i in np.unique(np.stack([doc[exact], item[of[exact]]], 1), axis=0).tolist():
            if ids[i] is not None:
                out["items"][d].append(ids[i])
        change = np.zeros(span, np.int64)
        np.add.at(change, start[exact], 1)
        np.add.at(change, (start + length[of])[exact], -1)
        begins, ends, _ = w.spans(np.cumsum(change)[:-1] > 0, first)
        place = np.searchsorted(first, begins, "right") - 1
        for d, a, b in zip(place.tolist(), (begins - first[place]).tolist(),
                           (ends - first[place]).tolist()):
            out["starts"][d].append(a)
            out["ends"][d].append(b)
    n = len(n_words)
    return pa.RecordBatch.from_arrays(
        [pa.array([row["segment"]] * n, pa.int64()), pa.array(range(n), pa.int32()),
         pa.array(row["doc_ids"], pa.int64()), pa.array(n_words)]
        + [pa.array(out[k], pa.list_(pa.int32())) for k in ("starts", "ends")]
        + [pa.array(out[k], pa.list_(pa.string())) for k in ("items", "near")],
        names=[x.split()[0] for x in _FOUND.split(", ")])


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no window of an item occurs, with their columns.

    doc_id identifies a text; of rows without one all are kept.
    """
    hit = (find_passages(docs, items).where("contaminated and doc_id is not null")
           .select(F.col("doc_id").alias("_hit")).distinct())
    return docs.join(hit, F.col("doc_id") == F.col("_hit"), "left_anti").select(*docs.columns)


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every stored document."""
    return find_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/benchmark.parquet"))
