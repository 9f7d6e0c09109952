"""Remove passages that stood in the corpus before, found by sorting suffixes in blocks.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier. To find
these strings, the suffixes of all texts would have to be sorted to that depth. They are
sorted in blocks instead, and most never have to be:

* A cover is a sample of positions such that any two equal strings of ``length`` bytes hold
  a sampled position at the same distance from their start. A position is in the cover if the
  fingerprint of the bytes that follow it is the least in some string around it, so equal
  strings choose alike, wherever they stand; about one position in thirty is chosen.
* The cover's fingerprints are counted first. Suffixes whose own sampled position has a
  fingerprint found only once cannot tie to that depth with any other, and stay out.
* The rest form one block for each fingerprint. Neighbouring suffixes of a block share their
  text, so a block is moved as a few short pieces of text. A task sorts one block after the
  other and marks every suffix that ties with an earlier one.
* A passage that very many texts share would make a crowded block. Such blocks are split into one
  for each string of ``length`` bytes, and only the first suffix of each string in a stretch of
  the input is sent there; the others tie with it and are marked at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import words as w
from touchline.session import materialize

LENGTH = 100
#: Bytes that a fingerprint of the cover takes in.
NAME = 40
#: Places of the filter of repeated fingerprints. A larger corpus passes more, never less.
FILTER_BITS = 27
PIECES = 64
#: Pieces from which on a block is split. Results do not depend on it.
CROWD = 1000

_BLOCKS = "name long, id long, start long, stop long, piece binary"
SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _cover(texts: pa.Array, length: int) -> tuple:
    """Runs of suffixes with the same sampled position: its fingerprint, first and last suffix.

    Also the text of each run, and all bytes with the texts' offsets.
    """
    data, at = w.buffer_of(texts)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.astype(np.uint64), none, none, none, data, at
    codes = w.byte_codes(data)
    begin = np.arange(len(data) - NAME + 1)
    names = w.fingerprints(codes, begin, begin + NAME)
    # The least fingerprint of each string, the leftmost if there are several.
    least = (names & np.uint64(0xFFFFFFFF00000000)) | begin.astype(np.uint64)
    wide, size = length - NAME + 1, 1
    while size * 2 <= wide:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < wide:
        least = np.minimum(least[:len(least) - (wide - size)], least[wide - size:])
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[:len(chosen)]
    whole = np.arange(len(chosen)) + length <= at[text + 1]
    change = np.ones(len(chosen) + 1, bool)
    change[1:-1] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    edge = np.flatnonzero(change)
    first, last = edge[:-1], edge[1:] - 1
    used = whole[first]
    first, last = first[used], last[used]
    return names[chosen[first]], first, last, text[first], data, at


def _repeated(docs: DataFrame, length: int, crowd: int) -> np.ndarray:
    """Two bitmaps of fixed size: fingerprints found more than once in the cover, and ``crowd`` times."""
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, most=4 << 20):
            found, count = np.unique(_cover(batch.column(0), length)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(count)],
                                             names=["name", "count"])

    share = (1 << FILTER_BITS) // PIECES

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks: dict[int, np.ndarray] = {}
        for batch in batches:
            place, count = (c.to_numpy() for c in batch.columns)
            for piece in np.unique(place // share).tolist():
                own = marks.setdefault(piece, np.zeros((2, share), bool))
                here = place // share == piece
                own[0, place[here] % share] = True
                own[1, place[here & (count >= crowd)] % share] = True
        for piece, own in marks.items():
            yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([np.packbits(own, axis=1).tobytes()])],
                                             names=["piece", "marks"])

    # The cover prefers names with low upper bits; the lower ones are even.
    place = F.col("name").bitwiseAND((1 << FILTER_BITS) - 1)
    found = (docs.select("text").mapInArrow(names, "name long, count long")
             .groupBy("name").agg(F.sum("count").alias("count")).where("count > 1")
             .select(place.alias("place"), "count").repartition(PIECES // 4, F.floor(F.col("place") / share))
             .mapInArrow(mark, "piece long, marks binary").toArrow())
    out = np.zeros((2, PIECES, share // 8), np.uint8)
    for piece, marks in zip(found["piece"].to_pylist(), found["marks"]):
        out[:, piece] = np.frombuffer(marks.as_buffer(), np.uint8).reshape(2, -1)
    return out.reshape(2, -1)


def _marked(marks: np.ndarray, names: np.ndarray) -> np.ndarray:
    place = (names & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return ((marks[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1).astype(bool)


def _each(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of stretches with these beginnings and sizes, and where each stretch is among them."""
    offset = np.concatenate([[0], np.cumsum(size)])
    return np.arange(offset[-1]) + np.repeat(first - offset[:-1], size), offset


def _rows(names: np.ndarray, ids: pa.Array, starts: np.ndarray, stops: pa.Array, pieces: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), ids, pa.array(starts), stops, pieces],
                                      names=[x.split()[0] for x in _BLOCKS.split(", ")])


def repeated_spans(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """(id, start, stop) of bytes in strings that start earlier too; spans may overlap.

    ``docs`` has id, never null, and text. Earlier means a smaller id, then a smaller start.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_repeated(docs, length, crowd))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, crowded = shared.value
        for batch in w.slices(batches):
            batch = batch.take(pc.sort_indices(batch.column(0)))
            names, first, last, text, data, at = _cover(batch.column(1), length)
            kept = np.flatnonzero(_marked(repeated, names))
            many = _marked(crowded, names[kept])
            few, many = kept[~many], kept[many]
            where, offset = _each(first[few], last[few] - first[few] + length)
            pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(few), [
                None, pa.py_buffer(offset.astype(np.int64)), pa.py_buffer(data[where])])
            yield _rows(names[few], batch.column(0).take(pa.array(text[few])), first[few] - at[text[few]],
                        pa.nulls(len(few), pa.int64()), pieces.cast(pa.binary()))
            if len(many):
                yield from split(batch.column(0), first[many], last[many], text[many], data, at)

    def split(ids: pa.Array, first: np.ndarray, last: np.ndarray, text: np.ndarray, data: np.ndarray,
              at: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The first suffix of each string, without its text, and the spans of all others."""
        begin, _ = _each(first, last - first + 1)
        strings = w.fingerprints(w.byte_codes(data), begin, begin + length)
        _, later = w.repeats(strings)
        owner = np.repeat(text, last - first + 1)[~later]
        yield _rows(strings[~later], ids.take(pa.array(owner)), begin[~later] - at[owner],
                    pa.nulls(len(owner), pa.int64()), pa.array([b""] * len(owner), pa.binary()))
        inside = np.zeros(len(data), bool)
        inside[begin[later]] = True
        starts, stops, run = w.spans(inside, at)
        owner = np.repeat(np.arange(len(at) - 1), np.diff(run))
        own = ids.take(pa.array(owner))
        yield _rows(w.within_text(starts.astype(np.uint64), own.to_numpy()), own, starts - at[owner],
                    pa.array(stops - at[owner] + length - 1), pa.nulls(len(owner), pa.binary()))

    def ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, name = np.zeros(0, np.uint64), None  # suffixes of the block that is still open
        for batch in w.slices(batches, "piece", 2 << 20):
            found = pc.is_valid(batch.column(3))
            yield batch.filter(found).select(["id", "start", "stop"])
            batch = batch.filter(pc.invert(found))
            if not batch.num_rows:
                continue
            data, at = w.buffer_of(batch.column(4))
            alone = np.diff(at) == 0
            count = np.where(alone, 1, np.diff(at) - length + 1)
            begin, first = _each(at[:-1], count)
            suffixes = w.fingerprints(w.byte_codes(data), begin, np.minimum(begin + length, len(data)))
            names = batch.column(0).to_numpy()
            suffixes[first[:-1][alone]] = names[alone].view(np.uint64)
            known = before if names[0] == name else before[:0]
            _, later = w.repeats(np.concatenate([known, suffixes]))
            later = later[len(known):]
            name = names[-1]
            open_from = first[np.searchsorted(names, name)]
            before = np.unique(np.concatenate([known if names[0] == name else known[:0], suffixes[open_from:]]))
            starts, stops, run = w.spans(later, first)
            piece = np.repeat(np.arange(len(count)), np.diff(run))
            shift = batch.column(2).to_numpy()[piece] - first[piece]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(pa.array(piece)), pa.array(starts + shift),
                 pa.array(stops + shift + length - 1)], names=["id", "start", "stop"])

    return (docs.select("id", "text").mapInArrow(blocks, _BLOCKS).repartition("name")
            .sortWithinPartitions("name", "id", "start").mapInArrow(ties, "id long, start long, stop long"))


def without_repeats(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """What is left of each row of ``docs`` (doc_id, text; others are ignored).

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept, the
    remaining bytes. Strings are judged on the input, not on what is left. A null text is empty,
    and a null id comes before all others. Rows with one id should have one text: they share
    their spans.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    spans = (repeated_spans(docs.select(key.alias("id"), "text"), length, crowd)
             .groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")))
    spans = materialize(spans.select("id", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops")),
                        "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            data, at = w.buffer_of(batch.column(1))
            gone = np.zeros(len(data) + 1, np.int64)
            for column, step in ((2, 1), (3, -1)):
                values = batch.column(column)
                text = np.repeat(np.arange(batch.num_rows), values.value_lengths().fill_null(0).to_numpy())
                np.add.at(gone, np.minimum(values.flatten().to_numpy() + at[text], at[text + 1]), step)
            gone = np.cumsum(gone[:-1]) > 0
            starts, _, first = w.spans(gone, at)
            left = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(np.diff(at)), pa.array(w.per_text(gone, at)),
                 pa.array(np.diff(first)), pa.array([hashlib.sha256(x).hexdigest() for x in left]),
                 pa.array(left, pa.binary())], names=[x.split()[0] for x in SCHEMA.split(", ")])

    return (docs.select("doc_id", "text").withColumn("_id", key).join(spans, F.col("_id") == F.col("id"), "left")
            .select("doc_id", "text", "starts", "stops").mapInArrow(cut, SCHEMA))


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every stored document repeats, with a digest of what is left."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")
