"""Quality of documents from the quality of their lines.

A linear-chain conditional random field labels every line good or bad. What a
line looks like, and what the lines before and after it look like, speaks for
either label; neighbouring lines also tend to share one. Forward and backward
messages give each line's probability of being good, and a document's quality is
their mean, weighted by length. All lines of a labelled document take its label
in training; a logistic curve then maps the mean to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import words as w
from touchline.llm.labelled import fold, labelled_sample

#: Labelled documents the model is fitted on, at most.
SAMPLE = 4_000
#: Lines of a longer document that training uses: this many, evenly spread.
TRAINING_LINES = 200
STEPS = 150
#: A document is good from this probability on.
GOOD_FROM = 0.3

_CLASSES = [np.isin(np.arange(256), list(x)) for x in (
    range(65, 91), range(97, 123), range(48, 58), range(128, 256), b".,;:'\"-()", b"!?", b"#*$%&|<>{}[]=_~^\\/@+")]
_OWN = 17
SCHEMA = "doc_id long, held_out boolean, score double, predicted int, n_lines long, bad_line_share double"


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line with its neighbours', its length, and the first line of each text."""
    data, at = w.buffer_of(texts)
    inside = data != 0x0A
    begin, end, first = w.spans(inside, at)
    length = (end - begin).astype(float)
    starts, ends, _ = w.spans(w.PLAIN[data], at)
    line_word = np.searchsorted(starts, np.append(begin, len(data)))
    n_words = np.diff(line_word)
    columns = [np.log1p(length) / 8, np.log1p(n_words) / 6, length / np.maximum(n_words, 1) / 20,
               (n_words == 0).astype(float)]
    for kind in _CLASSES:
        total = np.concatenate([[0], np.cumsum(kind[data])])
        columns.append((total[end] - total[begin]) / np.maximum(length, 1))
    # Words that the same line has had before, and words that end in something odd.
    codes = w.byte_codes(data)
    hashes = w.fingerprints(codes, starts, ends)
    line = np.repeat(np.arange(len(begin)), n_words)
    inner = slice(line_word[0], line_word[-1]) if len(begin) else slice(0, 0)
    _, later = w.repeats(w.within_text(hashes[inner], line))
    size = np.maximum(n_words, 1)
    columns.append(np.bincount(line, later, len(begin)) / size)
    odd = ~w.ALNUM[w.LOWER[data[np.maximum(ends - 1, 0)]]] & (ends - starts > 1) if len(ends) else np.zeros(0, bool)
    columns.append(np.bincount(line, odd[inner], len(begin)) / size)
    columns.append(np.bincount(line, (ends - starts == 1)[inner], len(begin)) / size)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    several, _ = w.repeats(w.within_text(w.fingerprints(codes, begin, end), text))
    columns.append(several.astype(float))
    columns.append((columns[4] > 0.5).astype(float))
    columns.append(np.ones(len(begin)))
    own = np.stack(columns, 1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1][np.diff(first) > 0]] = 0
    after[first[1:][np.diff(first) > 0] - 1] = 0
    return np.concatenate([own, before, after], 1).astype(np.float32), length, first


def _steps(first: np.ndarray) -> list[np.ndarray]:
    """The k-th lines of all texts that have one, for each k; longer texts stand first."""
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    alive = np.searchsorted(-count[order], -np.arange(1, count.max(initial=0) + 1), "right")
    return [first[:-1][order[:n]] + k for k, n in enumerate(alive)]


def messages(own: np.ndarray, steps: list[np.ndarray], stay: tuple[float, float]) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of a good line from all lines up to it, and from all lines after it.

    ``stay`` weighs two good and two bad lines in a row.
    """
    good, bad = stay
    pass_on = lambda x: np.logaddexp(x + good, 0) - np.logaddexp(x, bad)
    ahead, back = own.copy(), np.zeros_like(own)
    for k in range(1, len(steps)):
        ahead[steps[k]] += pass_on(ahead[steps[k - 1][:len(steps[k])]])
    for k in range(len(steps) - 1, 0, -1):
        back[steps[k - 1][:len(steps[k])]] = pass_on(own[steps[k]] + back[steps[k]])
    return ahead, back


def _odds(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _mean(good: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Length-weighted mean of the lines' probabilities, as log odds; a text without lines: bad."""
    total = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x)])[first])
    mean = total(good * length) / np.maximum(total(length), 1)
    mean = np.clip(mean, 1e-3, 1 - 1e-3)
    return np.log(mean / (1 - mean))


def train(features: np.ndarray, length: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict:
    """Maximum likelihood of the line labels by gradient steps, then the logistic curve."""
    count = np.diff(first)
    steps, text = _steps(first), np.repeat(np.arange(len(labels)), count)
    truth, share = labels[text] > 0, (1 / np.maximum(count, 1))[text]
    theta, pair = np.zeros(features.shape[1]), np.zeros(2)
    moment, size = np.zeros(len(theta) + 2), np.zeros(len(theta) + 2)
    follows = np.concatenate([x for x in steps[1:]]) if len(steps) > 1 else np.zeros(0, int)
    for step in range(1, STEPS + 1):
        own = features @ theta
        ahead, back = messages(own, steps, tuple(pair))
        good = _odds(ahead + back)
        left, right = ahead[follows - 1], own[follows] + back[follows]
        weight = np.stack([left + right + pair[0], left, right, np.full(len(left), pair[1])])
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        both = [(weight[0] - truth[follows]), (weight[3] - ~truth[follows])]
        slope = np.concatenate([features.T @ ((good - truth) * share),
                                [(b * share[follows]).sum() for b in both]]) / len(labels)
        slope[:-2] += 1e-4 * theta
        slope[-2:] += 2e-2 * pair
        moment = 0.9 * moment + 0.1 * slope
        size = 0.99 * size + 0.01 * slope**2
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        theta, pair = theta - move[:-2], pair - move[-2:]
    ahead, back = messages(features @ theta, steps, tuple(pair))
    x = _mean(_odds(ahead + back), length, first)
    curve = np.array([1.0, 0.0])
    for _ in range(30):
        p = _odds(curve[0] * x + curve[1])
        rows = np.stack([x, np.ones_like(x)], 1)
        bend = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2)
        curve = curve - np.linalg.solve(bend, rows.T @ (p - labels) + 1e-3 * (curve - [1, 0]))
    return {"theta": theta, "pair": tuple(pair), "curve": curve}


def fit(docs: DataFrame, labels: DataFrame, most: int = SAMPLE, folds: int = 5) -> dict | None:
    """Fits the model on at most ``most`` rows; None without a labelled row."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            found, length, first = line_features(batch.column(1))
            for i in range(batch.num_rows):
                own = np.arange(first[i], first[i + 1])
                if len(own) > TRAINING_LINES:
                    own = own[np.linspace(0, len(own) - 1, TRAINING_LINES).astype(int)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([found[own].tobytes()]), pa.array([length[own].tobytes()]),
                     batch.column(2).slice(i, 1)], names=["features", "length", "label"])

    table = (labelled_sample(docs, labels, "quality", most, folds)
             .mapInArrow(features, "features binary, length binary, label double").toArrow())
    if not table.num_rows:
        return None
    length = [np.frombuffer(x.as_py()) for x in table["length"]]
    found = np.concatenate([np.frombuffer(x.as_py(), np.float32) for x in table["features"]])
    return train(found.reshape(-1, 3 * _OWN), np.concatenate(length),
                 np.concatenate([[0], np.cumsum([len(x) for x in length])]), table["label"].to_numpy())


def _judge(texts: pa.Array, model: dict | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of the texts, probabilities of their lines, and the first line of each text."""
    features, length, first = line_features(texts)
    if not model:
        return np.ones(len(texts)), np.ones(len(length)), first
    ahead, back = messages(features @ model["theta"], _steps(first), model["pair"])
    good = _odds(ahead + back)
    return _odds(model["curve"][0] * _mean(good, length, first) + model["curve"][1]), good, first


def score_quality(docs: DataFrame, model: dict | None, folds: int = 5,
                  good_from: float = GOOD_FROM) -> DataFrame:
    """The quality of each row of ``docs`` (doc_id, text; others are ignored).

    Returns doc_id, held_out, score, predicted, n_lines and bad_line_share (of the lines). A
    null or empty text has no lines and scores as one of bad lines only; a null id is held
    out. Without a model every text scores 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            total, good, first = _judge(batch.column(2), shared.value)
            count = np.diff(first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), batch.column(1), pa.array(total),
                 pa.array((total >= good_from).astype(np.int32)), pa.array(count),
                 pa.array(w.per_text(good < 0.5, first) / np.maximum(count, 1))],
                names=[x.split()[0] for x in SCHEMA.split(", ")])

    return docs.select("doc_id", (fold(F.col("doc_id"), folds) == 0).alias("held_out"),
                       "text").mapInArrow(score, SCHEMA)


def good_documents(docs: DataFrame, labels: DataFrame, good_from: float = GOOD_FROM) -> DataFrame:
    """The rows of ``docs`` whose text is good enough, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            yield batch.filter(pa.array(_judge(batch.column(at), shared.value)[0] >= good_from))

    return docs.mapInArrow(keep, docs.schema)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every stored document, learnt from the stored labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_quality(docs, fit(docs, spark.read.parquet(f"{folder}/labels.parquet")))
