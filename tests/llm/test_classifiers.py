"""Both classifiers by held-out accuracy on small corpora made up for the test."""

import random

import numpy as np
import pytest
from itertools import product

from touchline.llm import line_quality, toxicity

SHAPE = "doc_id long, text string, held_out string, score string"


@pytest.fixture(scope="module")
def corpus():
    """Made-up prose: bad lines shout, and 'grob...' is the made-up insult."""
    draw, rows = random.Random(6), []
    for i in range(700):
        toxic, good = draw.random() < 0.3, draw.random() < 0.7
        lines = []
        for _ in range(draw.randrange(2, 9)):
            words = [draw.choice(["ana", "bela", "cito", "dora", "ema", f"w{i % 40}"]) for _ in range(9)]
            lines.append(" ".join(words) + ".")
        if toxic:
            at = draw.randrange(len(lines))
            lines[at] = "ana grob" + draw.choice("aeiou") + " bela."
        if not good:
            lines[1:] = [f"{x.upper()}!! $$$" for x in lines[1:]]
        rows.append((i, "\n".join(lines), int(good), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def tables(spark, corpus):
    docs = spark.createDataFrame(
        [(i, t, "clash", "clash") for i, t, *_ in corpus]
        + [(1000, None, "", ""), (1001, "", "", ""), (1002, "\n\n", "", ""), (None, "ana\ndora", "", ""),
           (1003, "ana bela. " * 60_000, "", ""), (3, corpus[3][1], "", "")], SHAPE)
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in corpus]
                                   + [(1000, 0, 0), (3, *corpus[3][2:]), (4, None, None)],
                                   "doc_id long, quality int, toxic int")
    return docs, labels


def share_right(rows, truth):
    held = [r for r in rows if r.held_out and r.doc_id in truth]
    assert len(held) > 80
    return sum(r.predicted == truth[r.doc_id] for r in held) / len(held)


def test_toxicity(corpus, tables):
    docs, labels = tables
    rows = toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert share_right(rows, {i: t for i, _, _, t in corpus}) > 0.95
    found = [s for r in rows if r.predicted for s in r.offending]
    assert sum("grob" in s.lower() for s in found) > 0.9 * len(found) > 0
    assert next(r.score for r in rows if r.doc_id == 1000) == 0


def test_line_quality(corpus, tables):
    docs, labels = tables
    rows = line_quality.score_quality(docs, line_quality.fit(docs, labels)).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert share_right(rows, {i: q for i, _, q, _ in corpus}) > 0.95
    good = line_quality.good_documents(docs, labels)
    assert good.columns == docs.columns and 0 < good.count() < docs.count()


def test_messages_match_enumeration():
    """Marginals of one chain against a sum over all labellings."""
    own, stay = np.array([0.4, -1.1, 0.3, 2.0]), (0.7, 0.2)
    ahead, back = line_quality.messages(own, line_quality._steps(np.array([0, 4])), stay)
    weight = {}
    for labels in product((0, 1), repeat=4):
        score = sum(x * y for x, y in zip(own, labels))
        score += sum(stay[0] if a and b else stay[1] if not a and not b else 0 for a, b in zip(labels, labels[1:]))
        weight[labels] = np.exp(score)
    for k in range(4):
        good = sum(v for labels, v in weight.items() if labels[k]) / sum(weight.values())
        assert 1 / (1 + np.exp(-(ahead + back)[k])) == pytest.approx(good)


def test_no_labels_and_no_rows(spark, tables):
    docs, labels = tables
    none = labels.limit(0)
    assert {r.predicted for r in toxicity.score_toxicity(docs, toxicity.fit(docs, none)).collect()} == {0}
    assert {r.predicted for r in line_quality.score_quality(docs, line_quality.fit(docs, none)).collect()} == {1}
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit(docs.limit(0), labels)).count() == 0


def test_scores_are_the_noisy_or_of_all_sentences(spark):
    """Every sentence counts, also quiet ones, and bytes that are no UTF-8 stop nothing."""
    draw = np.random.default_rng(3)
    model = np.append(draw.exponential(0.3, 1 << toxicity.BITS), -2.5).astype(np.float32)
    texts = [" ".join(f"w{x}" for x in draw.integers(0, 99, 4)) + ". " for _ in range(40)]
    docs = spark.createDataFrame([(k, "".join(texts[:k])) for k in range(40)], "doc_id long, text string")
    one = {r.doc_id: r.score for r in toxicity.score_toxicity(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()}
    for r in toxicity.score_toxicity(docs, model).collect():
        assert r.score == pytest.approx(1 - np.prod([1 - one[k] for k in range(r.doc_id)]), abs=1e-5)
    long = spark.createDataFrame([(1, "" if k else "zz. " * 100_000) for k in range(2)], "doc_id long, text string")
    none = np.append(np.zeros(1 << toxicity.BITS), -5).astype(np.float32)
    assert {r.score for r in toxicity.score_toxicity(long, none).collect()} == {0}  # length is no evidence
    broken = spark.sql("SELECT 1L AS doc_id, CAST(X'676FFF676F2E' AS STRING) AS text")
    loud = np.append(np.full(1 << toxicity.BITS, 9), -5).astype(np.float32)
    assert toxicity.score_toxicity(broken, loud).first().offending == ["go�go"]
