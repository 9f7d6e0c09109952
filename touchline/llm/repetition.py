"""Quality rules that measure how much of a text repeats itself.

Rolling fingerprints of runs of several lengths tell which words stand in runs
that the text has had before; the characters inside such runs and inside
repeated lines, as shares of all characters in words, decide with a few plain
counts. A text is judged alone, so the work is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from touchline.llm import words as w

#: Largest share of characters inside runs of so many words that occurred earlier in the text.
MOST_REPEATED = {5: 0.15, 7: 0.13, 10: 0.10}
#: Largest share of characters in lines that are equal to an earlier line.
MOST_IN_LINES = 0.20
#: Largest number of symbols for each word.
MOST_SYMBOLS = 0.5
SYMBOLS = b"#*$%&|<>"

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, repeated_share double, "
          "line_share double")


def repetition_rules(docs: DataFrame, lengths: dict[int, float] = MOST_REPEATED,
                     most_in_lines: float = MOST_IN_LINES,
                     most_symbols: float = MOST_SYMBOLS) -> DataFrame:
    """One verdict for each row of ``docs`` (doc_id, text; other columns are ignored).

    ``base_failed``: fewer than 10 words, or over a fifth of the words stand in runs of
    five that occur more than once. ``kept``: that did not happen, and neither did a share
    of ``lengths``, ``most_in_lines`` or ``most_symbols`` go beyond its limit.
    ``repeated_share`` is the largest share over the run lengths. A null text has no words
    and fails. Rows with equal or null ids are judged one by one.
    """
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            data, at = w.buffer_of(batch.column(1))
            codes = w.byte_codes(data)
            starts, ends, first = w.spans(w.PLAIN[data], at)
            hashes = w.fingerprints(codes, starts, ends)
            n_words = np.diff(first)
            opens = (data & 0xC0) != 0x80
            chars = np.zeros(len(data) + 1, np.int64)
            np.cumsum(opens & w.PLAIN[data], out=chars[1:])
            of_word = chars[ends] - chars[starts]
            word_chars = w.per_text(of_word, first)
            share = np.zeros(batch.num_rows)
            failed = np.zeros(batch.num_rows, bool)
            text = np.repeat(np.arange(batch.num_rows), n_words)
            for n in sorted({5, *lengths}):
                begin, keys = w.windows(hashes, first, n)
                several, later = w.repeats(w.within_text(keys, text[begin]))
                if n == 5:
                    repeat_words = w.per_text(_covered(begin[several], n, len(hashes)), first)
                if n in lengths:
                    inside = w.per_text(_covered(begin[later], n, len(hashes)) * of_word, first)
                    part = inside / np.maximum(word_chars, 1)
                    share = np.maximum(share, part)
                    failed |= part > lengths[n]
            begin, end, first_line = w.spans(data != 0x0A, at)
            of_line = chars[end] - chars[begin]
            line_text = np.repeat(np.arange(batch.num_rows), np.diff(first_line))
            _, later = w.repeats(w.within_text(w.fingerprints(codes, begin, end), line_text))
            later &= of_line > 0
            in_lines = w.per_text(later * of_line, first_line) / np.maximum(word_chars, 1)
            n_symbols = w.per_text(symbol[data], at)
            base = (n_words < 10) | (100 * repeat_words > 20 * n_words)
            failed |= (in_lines > most_in_lines) | (n_symbols > most_symbols * n_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64())]
                + [pa.array(x) for x in (n_words, word_chars, n_symbols,
                                         w.per_text(later, first_line), repeat_words, base,
                                         ~base & ~failed, share, in_lines)],
                names=[x.split()[0] for x in SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(judge, SCHEMA)


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a run of ``n`` words that begins at one of ``starts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + n, -1)
    return np.cumsum(change[:-1]) > 0


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The rules' verdict on every stored document."""
    return repetition_rules(spark.read.parquet(f"{folder}/documents.parquet"))
