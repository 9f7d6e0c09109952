"""Toxicity of documents and of their sentences, learnt from document labels alone.

A document is a bag of sentences, and it is toxic if at least one of them is
(multiple-instance learning). A sentence's probability is a logistic function
of its words; the document's is their noisy-or, one minus the product of the
sentences' complements. Gradients of the document's likelihood flow through the
noisy-or, so the model finds the offending sentences without sentence labels.
A word also counts by its beginnings, since insults are inflected.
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
SAMPLE = 12_000
BITS = 19
#: A word has three features: itself and its first bytes.
BEGINNINGS = (4, 6)
#: Training documents that must have a word before it counts.
LEAST_DOCUMENTS = 4
PASSES = 8
BATCH = 64

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True
SCHEMA = "doc_id long, held_out boolean, score double, predicted int, offending array<string>"


def _sentences(texts: pa.Array) -> tuple:
    """Features of all words, the first feature of each sentence, the first sentence of each text, and bytes."""
    data, at = w.buffer_of(texts)
    begin, end, first_sentence = w.spans(~_ENDS[data], at)
    low = w.LOWER[data]
    starts, ends, _ = w.spans(w.ALNUM[low], at)
    codes = w.byte_codes(low)
    numbers = np.stack([w.fingerprints(codes, starts, x) >> np.uint64(64 - BITS)
                        for x in (ends, *(np.minimum(starts + n, ends) for n in BEGINNINGS))], 1)
    first_word = np.searchsorted(starts, np.append(begin, len(data))) * numbers.shape[1]
    return numbers.ravel().astype(np.int32), first_word, first_sentence, data, begin, end


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def train(numbers: list[np.ndarray], sentences: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights of the words, then the bias. Each document: word numbers and words by sentence."""
    seen = np.zeros((2, 1 << BITS), np.int32)
    for own, label in zip(numbers, labels):
        seen[int(label > 0), np.unique(own)] += 1
    used = seen.sum(0) >= LEAST_DOCUMENTS
    # Start from how much likelier a document is toxic with the feature than without it. Most
    # toxic documents have several insults, and the noisy-or asks little more of each of them.
    usual = np.clip(np.mean(labels > 0), 1e-3, 0.5)
    share = (seen[1] + 5 * usual) / (seen.sum(0) + 5)
    weights = np.maximum(0, np.log(share / (1 - share)) - np.log(usual / (1 - usual))) / 2 * used
    bias = -5.0
    past, past_bias = np.full(1 << BITS, 1e-3), 1e-3
    draw = np.random.default_rng(11)
    for _ in range(PASSES):
        order = draw.permutation(len(labels))
        past *= 0.3  # later passes see what is still wrong, and may move as far
        for start in range(0, len(order), BATCH):
            batch = order[start:start + BATCH]
            words = np.concatenate([numbers[i] for i in batch])
            count = np.concatenate([sentences[i] for i in batch])
            of_text = np.repeat(np.arange(len(batch)), [len(sentences[i]) for i in batch])
            of_word = np.repeat(np.arange(len(count)), count)
            z = np.bincount(of_word, weights[words], len(count)) + bias
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            clean = np.exp(-np.bincount(of_text, np.logaddexp(0, z), len(batch)))
            pull = np.where(labels[batch] > 0, -clean / np.maximum(1 - clean, 1e-6), 1.0)
            slope = p * pull[of_text] / len(batch)
            gradient = np.bincount(words, slope[of_word], len(weights)) * used
            past += gradient**2
            # Words only speak for toxicity; otherwise an insult could hide in a long sentence.
            weights = np.maximum(0, weights - 0.3 * gradient / np.sqrt(past))
            past_bias += slope.sum()**2
            bias -= 0.1 * slope.sum() / np.sqrt(past_bias)
    return np.append(weights * used, bias).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, most: int = SAMPLE, folds: int = 5) -> np.ndarray:
    """Fits the model on at most ``most`` rows; without a labelled row it finds nothing toxic."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            numbers, first_word, first_sentence, *_ = _sentences(batch.column(1))
            count = np.diff(first_word).astype(np.int32)
            first = first_word[first_sentence]
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([numbers[first[i]:first[i + 1]].tobytes()]),
                     pa.array([count[first_sentence[i]:first_sentence[i + 1]].tobytes()]),
                     batch.column(2).slice(i, 1)], names=["words", "sentences", "label"])

    table = (labelled_sample(docs, labels, "toxic", most, folds)
             .mapInArrow(features, "words binary, sentences binary, label double").toArrow())
    if not table.num_rows:
        return np.append(np.zeros(1 << BITS), -5).astype(np.float32)
    read = lambda name: [np.frombuffer(x.as_py(), np.int32) for x in table[name]]
    return train(read("words"), read("sentences"), table["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: np.ndarray, folds: int = 5) -> DataFrame:
    """The toxicity of each row of ``docs`` (doc_id, text; others are ignored).

    Returns doc_id, held_out, score, predicted, and the sentences that are more likely toxic
    than not, with bytes that are no UTF-8 replaced. A null or empty text has no sentence and
    scores 0; a null id is held out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value[:-1], float(shared.value[-1])
        for batch in w.slices(batches):
            numbers, first_word, first, data, begin, end = _sentences(batch.column(2))
            z = _sums(weights[numbers], first_word) + bias
            # What a sentence without any evidence adds is taken off, or a long text would be toxic by length.
            total = 1 - np.exp(-_sums(np.logaddexp(0, z) - np.logaddexp(0, bias), first))
            found: list[list[str]] = [[] for _ in range(batch.num_rows)]
            bad = np.flatnonzero(z > 0)
            for i, text in zip(bad.tolist(), (np.searchsorted(first, bad, "right") - 1).tolist()):
                found[text].append(data[begin[i]:end[i]].tobytes().decode(errors="replace").strip())
            total = np.clip(total, 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), batch.column(1), pa.array(total),
                 pa.array((total >= 0.5).astype(np.int32)), pa.array(found, pa.list_(pa.string()))],
                names=[x.split()[0] for x in SCHEMA.split(", ")])

    return docs.select("doc_id", (fold(F.col("doc_id"), folds) == 0).alias("held_out"),
                       "text").mapInArrow(score, SCHEMA)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every stored document, learnt from the stored labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_toxicity(docs, fit(docs, spark.read.parquet(f"{folder}/labels.parquet")))
