"""Fingerprints against exact sets of shingles."""

import random
import re

from pyspark.sql import functions as F

from touchline.llm.minhash import fingerprint, likeness


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_likeness_estimates_common_shingles(spark):
    draw = random.Random(2)
    rows = []
    for k in range(400):
        words = [f"w{draw.randrange(10**6)}" for _ in range(draw.choice([60, 400, 3000]))]
        cut = draw.randrange(len(words) + 1)
        rows.append((k, " ".join(words), " ".join(words[:cut] + [f"x{draw.random()}" for _ in words[cut:]])))
    pairs = spark.createDataFrame(rows, "id long, a string, b string").select(
        "id", likeness(fingerprint("a"), fingerprint("b")).alias("near")).collect()
    exact = {k: len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for k, a, b in rows}
    off = [r.near - exact[r.id] for r in pairs]
    assert max(map(abs, off)) < 0.12
    assert abs(sum(off)) / len(off) < 0.005  # chance agreements are taken off without bias


def test_odd_texts(spark):
    texts = ["", None, " \n", "a", "A", "b", "one two three four", "word " * 300_000, "word word word word word", "é ü"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    marks = {r.id: bytes(r.mark) for r in rows.select("id", fingerprint("text").alias("mark")).collect()}
    assert marks[0] == marks[1] == marks[2] == b""
    assert marks[3] == marks[4] != marks[5] and len(marks[3]) == 256
    assert marks[7] == marks[8]
    sides = spark.createDataFrame([(marks[3], marks[4]), (marks[3], marks[5]), (b"", b""), (b"", marks[3]), (None, b"")],
                                  "a binary, b binary")
    near = [r.near for r in sides.coalesce(1).select(likeness("a", "b").alias("near")).collect()]
    assert near[0] == near[2] == 1 and near[3] == 0 and near[1] < 0.1 and near[4] is None
    assert rows.limit(0).select(F.length(fingerprint("text"))).count() == 0
