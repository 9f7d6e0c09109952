"""Repair the turn structure of conversations with the fewest edits.

A sound conversation alternates between user and assistant, begins with a user after
at most one system turn, and ends with an assistant. Turns may be kept, given another
role, deleted or inserted, each at a cost, and the cheapest sequence of edits is a
shortest path through four states (Viterbi): nothing said yet, or system, user or
assistant spoke last.

Long conversations are cut into chunks that are worked on side by side. What follows a
chunk is unknown at first, so it starts from speculative cost vectors, one for each
state it may end in. Going backwards, they soon differ only by constants, and then one
of them stands for all. The chunks' costs are stitched from the last to the first; a
second pass repeats each chunk from its true costs and traces the edits from each state
it may begin in, and stitching from the first to the last picks the trace.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import materialize

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Rows of one conversation that are worked on in one piece: at most two to this power.
CHUNK_BITS = 16
BLANKS = " \t\n\x0b\x0c\r"

#: By state (nothing yet, system, user, assistant spoke last): who may speak, and the state after.
_MAY_SPEAK = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: Who is put in where someone is missing.
_MISSING = "uuau"
#: Costs after the last row: what is missing is inserted.
_END = (0, 2 * INSERT, INSERT, 0)
_LEGAL = {"su", "ua", "au"}

# Edits of a plan: D deletes a row, K keeps it, U and A make it a user's or an assistant's;
# u and a insert an empty turn of a user or an assistant before it.
_AUDIT = ("uaUA", "IIRR")

_CHUNK = pa.schema([("conv_id", pa.int64()), ("chunk", pa.int64()), ("costs", pa.list_(pa.float64())),
                    ("inner", pa.int64()), ("first", pa.string()), ("last", pa.string())])
_AFTER = pa.schema([("chunk", pa.int64()), ("after", pa.list_(pa.float64())), ("is_last", pa.bool_()),
                    ("cost", pa.int64()), ("illegal", pa.int64())])
_TRACED = pa.schema([("conv_id", pa.int64()), ("chunk", pa.int64()), ("plans", pa.list_(pa.string())),
                     ("ends", pa.list_(pa.int64())), ("cost", pa.int64()), ("illegal", pa.int64())])
_BEGIN = pa.schema([("chunk", pa.int64()), ("state", pa.int64())])


@cache
def _before(role: str, fault: str, after: tuple) -> tuple[tuple, float]:
    """Least costs by state before a row, from those after it; the smallest is taken off."""
    kept = CUT_OFF if fault == "t" else 0
    costs = []
    for state, missing in enumerate(_MISSING):
        ways = [DELETE + after[state]]
        if fault not in "bd":
            ways.append(REROLE + kept + after[_MAY_SPEAK[state][missing]])
            if role in _MAY_SPEAK[state]:
                ways.append(kept + after[_MAY_SPEAK[state][role]])
        costs.append(min(ways))
    user, assistant = min(costs[2], INSERT + costs[3]), min(costs[3], INSERT + costs[2])
    costs = (min(costs[0], INSERT + user), min(costs[1], INSERT + user), user, assistant)
    least = min(costs)
    return tuple(c - least for c in costs), least


@cache
def _edits(role: str, fault: str, after: tuple, state: int) -> tuple[str, int]:
    """The cheapest edits of a row from a state, the first in ASCII order among equals, and the state after."""
    before, least = _before(role, fault, after)
    kept = CUT_OFF if fault == "t" else 0
    edits = ""
    while True:
        left, missing = before[state] + least, _MISSING[state]
        then = _MAY_SPEAK[state][missing]
        if DELETE + after[state] == left:
            return edits + "D", state
        if INSERT + before[then] + least == left:
            edits, state = edits + missing, then
        elif role in _MAY_SPEAK[state] and kept + after[_MAY_SPEAK[state][role]] == left:
            return edits + "K", _MAY_SPEAK[state][role]
        else:
            return edits + missing.upper(), then


def speculate(roles: str, faults: str) -> list[float]:
    """Costs of a chunk for each state it may end in (rows) and begin in (columns), row after row."""
    vectors = [tuple(0 if i == end else inf for i in range(4)) for end in range(4)]
    totals = [0.0] * 4
    at = len(roles)
    while at and len(set(vectors)) > 1:
        at -= 1
        for end in range(4):
            vectors[end], more = _before(roles[at], faults[at], vectors[end])
            totals[end] += more
    if at:  # they differ only by constants: one stands for all
        vector, shared = vectors[0], 0.0
        while at:
            at -= 1
            vector, more = _before(roles[at], faults[at], vector)
            shared += more
        vectors, totals = [vector] * 4, [t + shared for t in totals]
    return [cost + total for vector, total in zip(vectors, totals) for cost in vector]


def trace(roles: str, faults: str, after: tuple) -> tuple[list[str], list[int]]:
    """The edits of a chunk and the state at its end, for each state it may begin in."""
    least = min(after)
    vectors = [tuple(a - least for a in after)]
    for role, fault in zip(reversed(roles), reversed(faults)):
        vectors.append(_before(role, fault, vectors[-1])[0])
    vectors.reverse()
    plans, ends = [], []
    for state in range(4):
        plan = []
        for role, fault, vector in zip(roles, faults, vectors[1:]):
            edits, state = _edits(role, fault, vector, state)
            plan.append(edits)
        plans.append("".join(plan))
        ends.append(state)
    return plans, ends


def _each(found: DataFrame, schema: pa.Schema, work: Callable[[dict], list[dict]]) -> DataFrame:
    """The rows that ``work`` makes of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                rows = batch.slice(start, 64).to_pylist()
                yield pa.RecordBatch.from_pylist([made for row in rows for made in work(row)], schema)

    names = {"int64": "long", "string": "string", "bool": "boolean", "list<item: double>": "array<double>",
             "list<item: string>": "array<string>", "list<item: int64>": "array<long>"}
    return found.mapInArrow(run, ", ".join(f"{x.name} {names[str(x.type)]}" for x in schema))


def _measure(row: dict) -> list[dict]:
    roles = row["roles"]
    return [{"conv_id": row["conv_id"], "chunk": row["chunk"], "costs": speculate(roles, row["faults"]),
             "inner": sum(roles[i:i + 2] not in _LEGAL for i in range(len(roles) - 1)),
             "first": roles[0], "last": roles[-1]}]


def _stitch_costs(row: dict) -> list[dict]:
    chunks, after, made = row["chunks"], _END, []
    illegal = sum(c["inner"] for c in chunks) + sum(
        a["last"] + b["first"] not in _LEGAL for a, b in zip(chunks, chunks[1:]))
    for c in reversed(chunks):
        made.append({"chunk": c["chunk"], "after": after, "is_last": not made, "illegal": illegal})
        after = [min(c["costs"][4 * end + begin] + after[end] for end in range(4)) for begin in range(4)]
    return [m | {"cost": int(after[0])} for m in made]


def _trace_chunk(row: dict) -> list[dict]:
    plans, ends = trace(row["roles"], row["faults"], tuple(row["after"]))
    if row["is_last"]:
        plans = [plan + ("", "ua", "a", "")[end] for plan, end in zip(plans, ends)]
    return [{"plans": plans, "ends": ends} | {k: row[k] for k in ("conv_id", "chunk", "cost", "illegal")}]


def _stitch_states(row: dict) -> list[dict]:
    state, made = 0, []
    for c in row["chunks"]:
        made.append({"chunk": c["chunk"], "state": state})
        state = c["ends"][state]
    return made


def ordered_turns(rows: DataFrame) -> DataFrame:
    """The rows (conv_id, turn, role, text) with ``at``, which counts on within a conversation.

    Rows follow ``turn``, nulls first; those with an equal number follow role and a hash of the
    text. Null roles and texts are empty. Written once, so that the order stays as it is.
    """
    order = ["conv_id", "turn", "role", "_text"]
    return materialize(
        rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("_text", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)
        .drop("_text").withColumn("at", F.monotonically_increasing_id()), "turns")


def turn_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, at, role, fault) of each row: b blank, d said before, t cut off, or ``-``.

    The first that applies counts. A row was said before if an earlier one of its conversation
    has the same role and text. Roles are given by their first letter.
    """
    body = F.rtrim("text", F.lit(BLANKS))
    first = (turns.groupBy("conv_id", "role", F.md5("text").alias("_text")).agg(F.min("at").alias("_first"))
             .select("_first"))
    seen = turns.select("conv_id", "at", F.rpad(F.substring("role", 1, 1), 1, " ").alias("role"),
                        (body == "").alias("_blank"), F.substring(body, -1, 1).isin(*".!?").alias("_ended"))
    return seen.join(first, F.col("at") == F.col("_first"), "left").select(
        "conv_id", "at", "role", F.when(F.col("_blank"), "b").when(F.col("_first").isNull(), "d")
        .when(~F.col("_ended"), "t").otherwise("-").alias("fault"))


def edit_plans(turns: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """The cheapest edits, a row for each chunk of a conversation in ``turns``.

    Returns conv_id, chunk (``at`` of its first row), faults, plan (a letter for each edit), and
    cost and illegal (neighbours that may not follow each other) of the whole conversation.
    """
    in_order = lambda *columns: F.array_sort(F.collect_list(F.struct(*columns)))
    joined = lambda name: F.array_join(F.transform("_rows", lambda x: x[name]), "").alias(name + "s")
    chunks = materialize(
        turn_faults(turns).groupBy("conv_id", F.shiftright("at", chunk_bits).alias("_block"))
        .agg(F.min("at").alias("chunk"), in_order("at", "role", "fault").alias("_rows"))
        .select("conv_id", "chunk", joined("role"), joined("fault")), "turn-chunks")
    of_conversation = lambda found, *columns: found.groupBy("conv_id").agg(in_order("chunk", *columns).alias("chunks"))
    after = _each(of_conversation(_each(chunks, _CHUNK, _measure), "costs", "inner", "first", "last"),
                  _AFTER, _stitch_costs)
    traced = materialize(_each(chunks.join(after, "chunk"), _TRACED, _trace_chunk), "edit-traces")
    begin = _each(of_conversation(traced, "ends"), _BEGIN, _stitch_states)
    return (traced.join(begin, "chunk").join(chunks.select("chunk", "faults"), "chunk")
            .select("conv_id", "chunk", "faults", F.col("plans")[F.col("state")].alias("plan"), "cost", "illegal"))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, at, part, turn, role, text and edit.

    Rows follow ``at``, then ``part``. Inserted turns have an empty text and no ``turn``.
    """
    of_row = F.regexp_extract_all("plan", F.lit("[ua]*[DKUA](?:[ua]+$)?"), F.lit(0))
    steps = plans.select("chunk", F.posexplode(of_row).alias("_after", "_edits")).select(
        (F.col("chunk") + F.col("_after")).alias("at"), "_edits")
    made = (turns.join(steps, "at")
            .select("*", F.posexplode(F.regexp_extract_all("_edits", F.lit("."), F.lit(0))).alias("part", "_edit")).where("_edit != 'D'"))
    inserted = F.col("_edit").isin("u", "a")
    return made.select(
        "conv_id", "at", "part", F.when(~inserted, F.col("turn")).alias("turn"),
        F.when(F.lower("_edit") == "u", "user").when(F.lower("_edit") == "a", "assistant").otherwise(F.col("role"))
        .alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        F.translate("_edit", *_AUDIT).alias("edit"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): a digest of each conversation's lines ``role:text``, read as a stream."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        said, current = None, None
        for batch in batches:
            found = []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                if said is None or conv_id != current:
                    if said is not None:
                        found.append((current, said.hexdigest()))
                    said, current = hashlib.sha256(line), conv_id
                else:
                    said.update(b"\n" + line)
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()),
                                              pa.array([x[1] for x in found], pa.string())],
                                             names=["conv_id", "repaired_sha256"])
        if said is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([said.hexdigest()])],
                                             names=["conv_id", "repaired_sha256"])

    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "at", "part")
            .select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"))
            .mapInArrow(read, "conv_id long, repaired_sha256 string"))


def repair_report(rows: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """What was wrong with each conversation of ``rows`` (conv_id, turn, role, text), and its repair.

    Returns conv_id; gaps (turn numbers missing between the first and the last); blank,
    duplicate and truncated (rows by their first fault); illegal; cost; audit (D, I, K, R for
    the edits in order); and repaired_sha256. Rows without an id make one conversation. Other
    columns are ignored.
    """
    turns = ordered_turns(rows)
    plans = materialize(edit_plans(turns, chunk_bits), "edit-plans")
    gaps = turns.groupBy(F.col("conv_id").alias("_id")).agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    count = lambda fault: F.sum(F.length("faults") - F.length(F.replace("faults", F.lit(fault), F.lit(""))))
    found = plans.groupBy("conv_id").agg(
        count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"),
        F.max("illegal").alias("illegal"), F.max("cost").alias("cost"), F.translate(F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("chunk", "plan"))), lambda x: x["plan"]), ""), *_AUDIT).alias("audit"))
    digests = conversation_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "_said")
    return (found.join(gaps, F.col("conv_id").eqNullSafe(F.col("_id")))
            .join(digests, F.col("conv_id").eqNullSafe(F.col("_said")), "left")
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.coalesce("repaired_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("repaired_sha256")))
