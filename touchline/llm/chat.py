"""Format conversations as packed prefix trees.

Conversations that begin with the same turns share them: sorted by their turns,
they follow each other as in a depth-first walk of the prefix tree, and a turn is
written when the walk first enters it. Position ids count on from the parent
turn, and attention intervals name the parts of the pack that are the turn's
ancestors, so a model sees each conversation as if it stood alone. Tokens are
code points here; a tokenizer that never joins turns keeps all offsets' order.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A turn: OPEN role MIDDLE text CLOSE.
OPEN, MIDDLE, CLOSE = "[INST]", "[/INST]", "</s>"
#: A pack is closed once it has so many code points; turns that go on are written again.
PACK_SIZE = 1 << 17

_ESCAPE = re.compile(r"(\[|<)(\\*)(INST\]|/INST\]|/s>)")
_UNESCAPE = re.compile(r"(\[|<)(\\*)\\(INST\]|/INST\]|/s>)")
_TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.S)

_SPAN = "struct<start: int, stop: int>"
PACKS = (f"text string, turns array<struct<start: int, stop: int, position: int, ancestors: array<{_SPAN}>>>, "
         f"loss array<{_SPAN}>, conversations array<struct<conv_id: long, last_turn: int>>")
READ = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long")


def escape(text: str) -> str:
    """Puts a backslash into each control string, and one more where there are some already."""
    return _ESCAPE.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


class _Pack:
    def __init__(self):
        self.text, self.size, self.turns, self.loss, self.ends = [], 0, [], [], []
        self.path: list[tuple] = []  # (role, text, number of the turn) from the root to here

    def add(self, conv_id: int, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][:2] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            position, ancestors = 0, []
            if self.path:
                above = self.turns[self.path[-1][2]]
                position = above["position"] + above["stop"] - above["start"]
                own = {"start": above["start"], "stop": above["stop"]}
                ancestors = above["ancestors"]
                if ancestors and ancestors[-1]["stop"] == own["start"]:
                    own["start"], ancestors = ancestors[-1]["start"], ancestors[:-1]
                ancestors = [*ancestors, own]
            head, body = OPEN + escape(role) + MIDDLE, escape(text)
            start = self.size
            self.text += [head, body, CLOSE]
            self.size += len(head) + len(body) + len(CLOSE)
            if role == "assistant" and body:
                self.loss.append({"start": start + len(head), "stop": self.size - len(CLOSE)})
            self.path.append((role, text, len(self.turns)))
            self.turns.append({"start": start, "stop": self.size, "position": position,
                               "ancestors": ancestors})
        self.ends.append({"conv_id": conv_id, "last_turn": self.path[-1][2]})

    def batch(self) -> pa.RecordBatch:
        span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
        turn = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("position", pa.int32()),
                          ("ancestors", pa.list_(span))])
        end = pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())])
        return pa.RecordBatch.from_arrays(
            [pa.array(["".join(self.text)]), pa.array([self.turns], pa.list_(turn)),
             pa.array([self.loss], pa.list_(span)), pa.array([self.ends], pa.list_(end))],
            names=["text", "turns", "loss", "conversations"])


def pack_conversations(rows: DataFrame, pack_size: int = PACK_SIZE) -> DataFrame:
    """Packs the conversations in ``rows`` (conv_id, turn, role, text; others are ignored).

    Turns follow ``turn``, nulls last; rows with an equal number follow role and text. Null
    roles and texts are empty, and rows without an id make one conversation. A pack has its
    ``text``; its ``turns`` with extent, first position id and ancestors' intervals; the spans
    under the ``loss`` mask (texts of assistants); and the last turn of each conversation.
    Packs of one range of the order are made one after the other, so many conversations with
    one first turn are spread over tasks like any others.
    """
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNull().alias("a"), F.coalesce("turn", F.lit(0)).alias("b"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ))).alias("said"))
    path = F.transform("said", lambda t: F.xxhash64(t["role"], t["text"]))
    ordered = (whole.select("conv_id", F.col("said.role").alias("roles"), F.col("said.text").alias("texts"),
                            path.alias("path"))
               .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_pack = _Pack()
        for batch in batches:
            for i in range(batch.num_rows):
                conv_id, roles, texts = (batch.column(k)[i].as_py() for k in range(3))
                open_pack.add(conv_id, list(zip(roles, texts)))
                if open_pack.size >= pack_size:
                    yield open_pack.batch()
                    open_pack = _Pack()
        if open_pack.ends:
            yield open_pack.batch()

    return ordered.select("conv_id", "roles", "texts").mapInArrow(pack, PACKS)


def read_packs(packs: DataFrame) -> DataFrame:
    """Reads every conversation back from its pack, as its attention intervals show it.

    Returns the number of turns, a digest of roles and texts, length and digest of the
    unescaped text under the loss mask, and the length of the formatted conversation.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text, turns, loss, ends = (batch.column(k)[i].as_py() for k in range(4))
                found = [_read(text, turns, loss, e) for e in ends]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.string() if k in (2, 4) else pa.int64()) for k, x in enumerate(zip(*found))],
                    names=[x.split()[0] for x in READ.split(", ")])

    return packs.select("text", "turns", "loss", "conversations").mapInArrow(read, READ)


def _read(text: str, turns: list[dict], loss: list[dict], end: dict) -> tuple:
    last = turns[end["last_turn"]]
    seen = [(s["start"], s["stop"]) for s in (*last["ancestors"], last)]
    formatted = "".join(text[a:b] for a, b in seen)
    said = [(unescape(r), unescape(t)) for r, t in _TURN.findall(formatted)]
    starts = [s["start"] for s in loss]
    learnt = []
    for a, b in seen:
        for s in loss[bisect_left(starts, a):bisect_left(starts, b)]:
            learnt.append(unescape(text[s["start"]:s["stop"]]))
    learnt = "".join(learnt)
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    return (end["conv_id"], len(said), digest("".join(f"{r}\n{t}\n" for r, t in said)), len(learnt),
            digest(learnt), len(formatted))
