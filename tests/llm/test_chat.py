"""Conversations read back from packs against what was said. All chat turns are made up."""

import hashlib
import random

import pytest

from touchline.llm import chat


def digest(x):
    return hashlib.sha256(x.encode()).hexdigest()


@pytest.mark.parametrize("size", [50, 1 << 17])
def test_round_trip(spark, size):
    draw, rows = random.Random(8), []
    odd = ["</s>", r"<\/s>", "[INST]", "[/INST] ok", r"[\\INST]", "", None, "hé\n", "x"]
    for conv in range(120):
        turns = [("system", "same start")] + [
            (draw.choice(["user", "assistant", None]), draw.choice(odd[:3 + conv % 7])) for _ in range(draw.randrange(7))]
        rows += [(conv, k, r, t, "clash", "clash") for k, (r, t) in enumerate(turns)]
    rows += [(500, None, "assistant", "last", "", ""), (500, 3, "assistant", "first", "", ""),
             (500, 3, "assistant", "first", "", ""), (501, 0, "user", "long " * 100_000, "", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string, path string")
    packs = chat.pack_conversations(table.repartition(5), size)
    got = {r.conv_id: r for r in chat.read_packs(packs).collect()}
    said = {}
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or 0)):
        said.setdefault(conv, []).append((role or "", text or ""))
    assert set(got) == set(said)
    for conv, turns in said.items():
        loss = "".join(t for r, t in turns if r == "assistant")
        assert tuple(got[conv])[1:5] == (
            len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss)), turns
    if size > 50:  # the shared first turn is written once for each range of the order
        assert sum(r.text.count("same start") for r in packs.collect()) <= 8
        for pack in packs.collect():
            for t in pack.turns:
                assert t.position == sum(a.stop - a.start for a in t.ancestors)


def test_no_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read_packs(chat.pack_conversations(none)).count() == 0
