"""Repetition rules against a plain loop over words."""

import random
import re

import pytest

from touchline.llm.repetition import repetition_rules


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = set()
    for i, gram in enumerate(grams):
        if grams.count(gram) > 1:
            inside |= set(range(i, i + 5))
    seen, dup = set(), 0
    for line in text.split("\n"):
        if line.strip(" \t\n\r\x0b\x0c"):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(inside),
            len(words) < 10 or 100 * len(inside) > 20 * len(words))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    made = [" ".join(draw.choice("a b été #x ｗ 中 & $$") for _ in range(draw.randrange(60)))
            + draw.choice(["", "\n", "\n\n a\n a\n a"]) for _ in range(150)]
    prose = " ".join(f"w{i}" for i in range(300))
    return [*made, "", None, " \n\t ", "x", "a\x85b c d\x1ce", prose, prose, prose + "\n" + prose,
            "long " * 300_000]


def test_counts_and_verdicts(spark, texts):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string, kept string")
    got = {r.doc_id: r for r in repetition_rules(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts[:-1]):
        assert tuple(got[i])[1:7] == plain(text), repr(text)
        assert not (got[i].kept and got[i].base_failed)
    assert got[len(texts) - 1].n_repeat_words == 300_000
    assert got[len(texts) - 4].kept and got[len(texts) - 3].kept and not got[len(texts) - 2].kept


def test_no_rows(spark):
    assert repetition_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0
