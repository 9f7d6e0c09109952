"""Passage search against a plain comparison of word lists."""

import hashlib
import random
import re

import pytest

from touchline.llm import phrases


def words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())


def plain(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        grams = [item[i:i + 10] for i in range(max(1, len(item) - 9))] if item else []
        for gram in grams:
            for at in range(len(own) - len(gram) + 1):
                if own[at:at + len(gram)] == gram:
                    hit |= set(range(at, at + len(gram)))
                    found.add(item_id)
    names = ",".join(sorted(str(i) for i in found if i is not None))
    return (len(own), len(hit), len(found - {None}), hashlib.sha256(names.encode()).hexdigest(), bool(hit))


@pytest.mark.parametrize("block", [phrases.BLOCK_BYTES, 300])
def test_matches_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    draw = random.Random(4)
    some = lambda n: " ".join(draw.choice("The of É-t ein x9 zwei.") for _ in range(n)) if n < 3 else \
        " ".join(draw.choice(["The", "of", "Ét", "ein-x", "9", "zwei."]) for _ in range(n))
    items = [(i, some(draw.randrange(4, 30))) for i in range(25)] + [
        (30, None), (31, ""), (32, "rare short item"), (32, "rare short item"), (None, "nameless words here")]
    texts = [some(draw.randrange(80)) for _ in range(60)]
    texts += [some(5) + " " + items[draw.randrange(25)][1].upper() + " " + some(9) for _ in range(40)]
    texts += [None, "", "a RARE, short! item b", "rare item is short", "nameless words here", "x " * 400_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_words long")
    bench = spark.createDataFrame([(i, t, "clash") for i, t in items], "item_id long, text string, doc_id string")
    got = {r.doc_id: r for r in phrases.find_passages(docs, bench.repartition(3)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts[:-1]):
        assert tuple(got[i])[1:6] == plain(text, items), text
    assert got[103].near_item_ids == ["32"] and not got[103].contaminated
    kept = phrases.clean_documents(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if not r.contaminated}


def test_many_short_items(spark):
    """Items that arrive in several batches still give one row for each document."""
    items = [(i, f"term{i} stands here") for i in range(23)]
    texts = [" and ".join(t for _, t in items), items[4][1], "nothing of it", items[21][1] + " " + items[2][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "5")
    try:
        got = phrases.find_passages(docs, bench).collect()
    finally:
        spark.conf.set(key, before)
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        assert tuple(r)[1:6] == plain(texts[r.doc_id], items)


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert {(r.doc_id, r.n_words, r.n_hit) for r in phrases.find_passages(docs, items).collect()} == {(1, 2, 0), (2, 0, 0)}
    assert phrases.find_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
