"""Repaired conversations against every possible sequence of edits."""

import hashlib
import random
import re
from itertools import product

import pytest

from touchline.llm.repair import repair_report

PUT_IN = ["", "u", "a", "ua", "au"]


def cheapest(rows):
    """The least cost and first audit over all edits of (role, text, fault), and the lines they leave."""
    best = None
    for gaps in product(PUT_IN, repeat=len(rows) + 1):
        for ways in product(["D", "K", "Ru", "Ra"], repeat=len(rows)):
            cost, audit, lines = 5 * len("".join(gaps)), "", []
            for gap, way, (role, text, fault) in zip(gaps, ways, rows):
                audit += "I" * len(gap) + way[0]
                lines += [("user:" if x == "u" else "assistant:") for x in gap]
                if way == "D":
                    cost += 2
                    continue
                cost += (way != "K") + (5 if fault == "t" else 0) + (10**6 if fault in "bd" else 0)
                lines.append({"K": role, "Ru": "user", "Ra": "assistant"}[way] + ":" + text)
            audit += "I" * len(gaps[-1])
            lines += [("user:" if x == "u" else "assistant:") for x in gaps[-1]]
            if re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in lines)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, lines
    return best


def faults(rows):
    found, seen = [], set()
    for role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        found.append("b" if not body else "d" if (role, text) in seen else "-" if body[-1] in ".!?" else "t")
        seen.add((role, text))
    return found


@pytest.fixture(scope="module")
def made():
    """Made-up turns with every kind of fault."""
    draw = random.Random(5)
    rows = []
    for conv_id in range(60):
        turn = draw.randrange(3)
        for _ in range(draw.choice([1, 2, 3, 3] if conv_id < 45 else [30, 90])):
            rows.append((conv_id, turn, draw.choice(["user", "assistant", "system", "user", "assistant", "tool"]),
                         draw.choice(["Yes.", "No!", "cut off", "", " \n", "Why?\n", "é. ", "Well."]) if conv_id % 3
                         else f"Line {draw.random()}."))
            turn += draw.choice([1, 1, 1, 3])
    return rows


def test_small_conversations_have_the_cheapest_edits(spark, made):
    columns = "conv_id long, turn int, role string, text string, audit string"
    got = {r.conv_id: r for r in repair_report(
        spark.createDataFrame([(*r, "clash") for r in made], columns).repartition(5)).collect()}
    assert len(got) == 60
    for conv_id in range(45):
        rows = [r for r in made if r[0] == conv_id]
        said = [r[2:] for r in rows]
        found = faults(said)
        cost, audit, lines = cheapest([(*s, f) for s, f in zip(said, found)])
        turns = [r[1] for r in rows]
        assert tuple(got[conv_id])[1:] == (
            turns[-1] - turns[0] + 1 - len(turns), *[found.count(x) for x in "bdt"],
            sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(said, said[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest()), rows


def test_chunks_are_stitched_without_a_seam(spark, made):
    rows = spark.createDataFrame(made + [(99, k, "user", "never ends") for k in range(70)],
                                 "conv_id long, turn int, role string, text string")
    whole = {tuple(r) for r in repair_report(rows).collect()}
    assert whole == {tuple(r) for r in repair_report(rows, chunk_bits=1).collect()}
    assert next(r for r in whole if r[0] == 99)[7] == "D" * 70


def test_odd_rows(spark):
    columns = "conv_id long, turn long, role string, text string"
    rows = [(None, None, None, None), (1, None, "user", "Hi."), (1, 5, "assistant", "Yes."), (2, None, "system", "Be kind.")]
    got = {r.conv_id: (r.gaps, r.blank, r.illegal, r.cost, r.audit) for r in
           repair_report(spark.createDataFrame(rows, columns)).collect()}
    assert got == {None: (0, 1, 0, 2, "D"), 1: (0, 0, 0, 0, "KK"), 2: (0, 0, 0, 2, "D")}
    assert repair_report(spark.createDataFrame([], columns)).count() == 0
