"""Components of near copies against all pairs of plain sets."""

import random
import re

import pytest

from touchline.llm import near_copies as nc
from touchline.llm.near_copies import near_copies, one_of_each


def plain(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if v == b else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(9)
    prose = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    texts, passage = [], prose(60)
    for _ in range(25):
        base = prose(draw.randrange(3, 150))
        for _ in range(draw.randrange(1, 9)):  # chains of edits, some near the threshold
            base = list(base)
            for _ in range(draw.randrange(0, 1 + len(base) // 25)):
                base[draw.randrange(len(base))] = "edited" + str(draw.random())
            texts.append(" ".join(base))
    texts += [" ".join(prose(80) + passage + prose(draw.randrange(30))) for _ in range(60)]
    texts += [None, "", " ", "a b", "A b", "a b c d e", "a b c d", "x " * 300_000, "x " * 300, texts[0], texts[0].upper()]
    draw.shuffle(texts)
    return list(enumerate(texts))


def test_components(spark, rows):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows] + [(3, rows[3][1], "", 1)],
                                 "doc_id long, text string, n string, root long").repartition(6)
    got = near_copies(docs).collect()
    assert len(got) == len(rows) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain(rows)
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in got}


def test_bitmaps_tell_large_sets_apart(spark):
    """Long texts without a common word are no candidates."""
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(1000))) for i in range(2)], "doc_id long, text string")
    one, other = (nc._sketches(docs, 80).where(f"doc_id = {i}").select("n", "bits") for i in range(2))
    both = one.crossJoin(other.toDF("other_n", "other_bits"))
    assert both.select(nc._may_link(80)).first()[0] is False


def test_common_and_rare_shingles_find_the_same_components(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for few in (1, 1000):
        monkeypatch.setattr(nc, "FEW", few)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs).collect()} == plain(rows)


def test_few_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, None)], "doc_id long, text string")
    assert {tuple(r) for r in near_copies(docs).collect()} == {(None, 1, None), (7, 0, 7)}
    assert near_copies(docs.limit(0)).count() == 0
