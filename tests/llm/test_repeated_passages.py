"""Removed bytes against a plain set of all strings seen so far."""

import hashlib
import random

import pytest

from touchline.llm.repeated_passages import LENGTH, without_repeats


def plain(rows):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - LENGTH + 1):
            string = data[at:at + LENGTH]
            if string in seen:
                gone[at:at + LENGTH] = b"\1" * LENGTH
            seen.add(string)
        left = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(left).hexdigest(), left)
    return out


@pytest.mark.parametrize("crowd", [2, 20, LENGTH * 10])
def test_removes_what_came_before(spark, crowd):
    draw = random.Random(12)
    prose = lambda n: "".join(draw.choice("abcdeé \n") for _ in range(n))
    shared = [prose(n) for n in (99, 100, 130, 400, 1500)]
    texts = [prose(draw.randrange(300)) + draw.choice(shared) + draw.choice(["", "", draw.choice(shared)])
             + prose(draw.randrange(200)) for _ in range(90)]
    texts += [texts[3], texts[3], None, "", "x" * 99, "x" * 100, "x" * 101, "ab" * 400, shared[4][700:], "long text " * 9000]
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, id string, start long")
    got = {r.doc_id: (*r[1:5], bytes(r.kept)) for r in without_repeats(docs.repartition(5), crowd=crowd).collect()}
    want = plain(rows)
    assert got.keys() == want.keys()
    for i in want:
        assert got[i] == want[i], (i, got[i][:3], want[i][:3])


def test_few_rows(spark):
    docs = spark.createDataFrame([(None, "a" * 150), (1, "a" * 120), (2, None)], "doc_id long, text string")
    got = {(r.doc_id, r.n_removed) for r in without_repeats(docs).collect()}
    assert got == {(None, 149), (1, 120), (2, 0)}
    assert without_repeats(docs.limit(0)).count() == 0
