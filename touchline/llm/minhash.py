"""Small fingerprints of texts, whose likeness estimates how many shingles two texts share.

One-permutation MinHash: every shingle is hashed once; leading bits choose its bin and
the rest compete for the bin's minimum. A bin that stays empty borrows the minimum of
another one. The order in which it asks the others depends on the bin alone, so two
texts with the same shingles there borrow alike. Of each minimum only the lowest bits
are kept; how often these agree by chance is known and taken off again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from touchline.llm import words as w

WORDS = 5
#: Bins and bits of each that are kept: 256 bytes for a text, whatever its length. The likeness
#: of two long texts is then off by 0.02 on average.
BINS = 512
BITS = 4
#: Texts that are worked on at once.
ROWS = 2048

_EMPTY = np.uint64(2**64 - 1)
_BIN_BITS = BINS.bit_length() - 1
_VALUE_BITS = 40
_bins = np.arange(BINS)
_first = w.mixed(_bins.astype(np.uint64) + np.uint64(1))
#: Where an empty bin looks first, and how far it steps on. Odd steps lead past every bin.
_START = (_first % np.uint64(BINS)).astype(np.int64)
_STEP = (_first >> np.uint64(32) | np.uint64(1)).astype(np.int64) % BINS


def _minima(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The least hash in every bin, a row for each text; bins without a hash are ``_EMPTY``."""
    rows = len(first) - 1
    text = np.repeat(np.arange(rows, dtype=np.uint64), np.diff(first))
    spread = w.mixed(hashes)
    place = (text << np.uint64(_BIN_BITS)) | (spread >> np.uint64(64 - _BIN_BITS))
    keys = np.sort((place << np.uint64(_VALUE_BITS)) | (spread & np.uint64(2**_VALUE_BITS - 1)))
    place = keys >> np.uint64(_VALUE_BITS)
    least = np.ones(len(keys), bool)
    least[1:] = place[1:] != place[:-1]
    out = np.full(rows * BINS, _EMPTY)
    out[place[least].astype(np.int64)] = keys[least] & np.uint64(2**_VALUE_BITS - 1)
    return out.reshape(rows, BINS)


def _densify(minima: np.ndarray) -> None:
    """Fills the empty bins of every text that has a shingle, in place."""
    found = minima != _EMPTY
    row, column = np.nonzero(~found & found.any(axis=1)[:, None])
    asked = _START[column]
    while len(row):
        there = found[row, asked]
        minima[row[there], column[there]] = minima[row[there], asked[there]]
        row, column, asked = row[~there], column[~there], asked[~there]
        asked = (asked + _STEP[column]) % BINS


def sketch(texts: pa.Array) -> list[bytes]:
    """The fingerprint of each text; b"" for a text without words."""
    out = []
    for start in range(0, len(texts), ROWS):
        hashes, first = w.shingles(texts.slice(start, ROWS), WORDS)
        minima = _minima(hashes, first)
        _densify(minima)
        # Mixing the bin in keeps chance agreements of borrowed minima independent of each other.
        low = (w.mixed(minima + (_bins.astype(np.uint64) << np.uint64(_VALUE_BITS))) & np.uint64(2**BITS - 1)
               ).astype(np.uint8)
        packed = low[:, ::2] << BITS | low[:, 1::2]
        out += [row.tobytes() if n else b"" for row, n in zip(packed, np.diff(first))]
    return out


@F.arrow_udf(BinaryType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of a text column, from the distinct runs of five lower-cased words.

    A text of fewer words is one run. Null texts and texts without a word have an empty
    fingerprint. Equal texts have equal fingerprints, on every machine and in every run.
    """
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    return pa.array([x for part in w.slices(iter([batch])) for x in sketch(part.column(0))], pa.binary())


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated share of common shingles (Jaccard similarity, 0 to 1) of two fingerprints.

    Two texts without words are alike; one with and one without are not. Null if either is null.
    """
    width = BINS * BITS // 8
    known = np.array([None not in (a, b) for a, b in zip(left.to_pylist(), right.to_pylist())], bool)
    sizes = [np.array([len(x or b"") for x in side.to_pylist()], np.int64) for side in (left, right)]
    both = np.flatnonzero((sizes[0] == width) & (sizes[1] == width))
    result = (sizes[0] == sizes[1]).astype(float)
    if len(both):
        a, b = (np.frombuffer(b"".join(side.take(pa.array(both)).to_pylist()), np.uint8).reshape(-1, width)
                for side in (left, right))
        apart = a ^ b
        same = ((apart >> BITS == 0).sum(axis=1) + (apart & (2**BITS - 1) == 0).sum(axis=1)) / BINS
        chance = 0.5**BITS
        result[both] = np.clip((same - chance) / (1 - chance), 0, 1)
    return pa.array(result, mask=~known)
