"""Importance resampling against plain counting."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from touchline.llm.importance import importance_sample


def plain(docs, target, longest, buckets, least, percent=10):
    def runs(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(
            rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        return len(words), [crc32(b" ".join(words[i:i + n])) % buckets
                            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    corpus, wanted = (Counter(x for _, t in rows for x in runs(t)[1]) for rows in (docs, target))
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
    found = []
    for doc_id, text in docs:
        n, features = runs(text)
        h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features))
        found.append((doc_id, n, len(features), weight,
                      weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    drawn = sorted((-x[4], x[0]) for x in found if x[1] >= least)
    ranks = {doc_id: k for k, (_, doc_id) in enumerate(drawn[:len(drawn) * percent // 100], 1)}
    return {(i, f, w, s, ranks.get(i)) for i, _, f, w, s in found}


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 70_000), (2, 50)])
def test_same_as_counting(spark, longest, buckets):
    draw = random.Random(4)
    prose = lambda n: "".join(draw.choice(["Alpha", "beta", "É", "7", "中文", "x"]) + draw.choice([" ", ", ", "\n", "-"])
                              for _ in range(n))
    docs = [(k, prose(draw.randrange(80))) for k in range(300)] + [(300, None), (301, ""), (302, "..."), (303, "x" * 10**6)]
    target = [("q", prose(50)), ("r", None), ("s", "beta beta gamma")]
    columns = "doc_id long, text string, score string, n_words int"
    got = importance_sample(spark.createDataFrame([(*d, "clash", 1) for d in docs], columns).repartition(7),
                            spark.createDataFrame(target, "item_id string, text string"), longest=longest, buckets=buckets)
    assert {tuple(r) for r in got.collect()} == plain(docs, target, longest, buckets, 20)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(None, "a b"), (1, "word " * 30)], "doc_id long, text string")
    assert importance_sample(none, one).count() == 0
    assert {r.doc_id: r.rank for r in importance_sample(one, none, percent=100).collect()} == {None: None, 1: 1}
