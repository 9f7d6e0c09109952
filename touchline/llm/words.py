"""Words, lines and their fingerprints, found on the bytes of many texts at once.

Arrow hands a task a column of texts as one byte buffer with offsets. The
functions here work on that buffer with numpy, so that no text is walked byte
by byte in Python. Fingerprints have 64 bits: over ``n`` different strings
about ``n * n / 2**65`` pairs collide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words that end at white space.
PLAIN = ~SPACE
#: Bytes of words made of lower-case letters and digits and all that is not ASCII.
ALNUM = np.ones(256, bool)
for _low, _high in ((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)):
    ALNUM[_low:_high + 1] = False
#: Lower-cases A-Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_CODES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def _series(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        with np.errstate(over="ignore"):
            known = np.full(size, base, np.uint64)
            known[0] = 1
            np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(32)
    return x


def running_codes(codes: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``fingerprints`` takes those of any stretch."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _series(_BASE, len(codes)), out=out[1:])
    return out


def byte_codes(data: np.ndarray) -> np.ndarray:
    return running_codes(_CODES[data])


def fingerprints(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the stretches [start, end)."""
    back = _series(pow(_BASE, -1, 2**64), len(running))
    return mixed((running[ends] - running[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each slice has ``most`` bytes of text or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        length = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.cumsum(length.to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + most, "right")))
            yield batch.slice(start, end - start)
            start = end


def parts(batches: Iterator[pa.RecordBatch], column: str = "text",
          most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices in which a text of more than ``most`` bytes comes as several rows.

    It is cut before white space, so words stay whole; a longer word does, too.
    """
    for batch in slices(batches, column, most):
        own = batch.schema.get_field_index(column)
        data, _ = buffer_of(batch.column(own))
        if batch.num_rows > 1 or len(data) <= most:
            yield batch
            continue
        gaps = np.flatnonzero(SPACE[data])
        after = np.searchsorted(gaps, np.arange(most, len(data), most))
        cuts = np.concatenate([[0], np.unique(gaps[after[after < len(gaps)]]), [len(data)]])
        for start, end in zip(cuts[:-1], cuts[1:]):
            text = pa.array([data[start:end].tobytes()], pa.binary()).view(pa.string())
            yield batch.set_column(own, column, text)


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins; a null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def spans(inside: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of marked bytes that no text boundary cuts.

    Returns their starts, their ends, and for each text the number of the first run at
    or after its beginning (one more entry closes the last text).
    """
    edge = np.zeros(len(inside) + 1, bool)
    edge[at] = True
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    begins = inside & (~before[:-1] | edge[:-1])
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, at)


def per_text(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of ``marks`` between consecutive offsets."""
    total = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=total[1:])
    return total[at[1:]] - total[at[:-1]]


def windows(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and fingerprints of all runs of ``n`` words inside one text."""
    count = np.diff(first)
    room = np.maximum(count - n + 1, 0)
    starts = np.arange(room.sum()) + np.repeat(first[:-1] - (np.cumsum(room) - room), room)
    return starts, fingerprints(running_codes(hashes), starts, starts + n)


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``n`` words of each text, and the first of each text.

    Words are taken in lower case (A-Z only). A text with fewer words, but not none, is one run.
    """
    data, at = buffer_of(texts)
    data = LOWER[data]
    starts, ends, first = spans(PLAIN[data], at)
    hashes = fingerprints(byte_codes(data), starts, ends)
    count = np.diff(first)
    room = np.where(count > 0, np.maximum(count - n + 1, 1), 0)
    offset = np.concatenate([[0], np.cumsum(room)])
    begin = np.arange(offset[-1]) + np.repeat(first[:-1] - offset[:-1], room)
    end = begin + np.repeat(np.minimum(count, n), room)
    return fingerprints(running_codes(hashes), begin, end), offset


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the keys found twice or more, and of those that an equal key precedes."""
    ordered = np.sort(keys)
    several = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    later = np.zeros(len(keys), bool)
    if not len(several):
        return later, later.copy()
    found = several[np.minimum(np.searchsorted(several, keys), len(several) - 1)] == keys
    where = np.flatnonzero(found)
    where = where[np.argsort(keys[where], kind="stable")]
    later[where[1:][keys[where[1:]] == keys[where[:-1]]]] = True
    return found, later


def within_text(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Keys that are equal only where the text is the same too."""
    return mixed(keys + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
