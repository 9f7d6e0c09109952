"""The source mix against its law, and shards against theirs."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from touchline.llm.mixing import mix_sources, mixed_documents
from touchline.llm.sharding import kd_shards

SHAPE = "doc_id long, text string, source string, size string, shard string"


def level_out(sizes, weights, most=3):
    """Targets by the plain rule: share by weight, cut what is too much, share the rest again."""
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weights[s] for s in sizes if s not in full)
        shares = {s: most * sizes[s] if s in full else left * weights[s] / open_weight for s in sizes}
        over = {s for s in sizes if s not in full and shares[s] > most * sizes[s]}
        if not over:
            return shares
        full |= over


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(1)
    made = [(i, "w " * draw.randrange(1, 90), draw.choice(["a", "a", "a", "b", "é", "z", None]))
            for i in range(900)]
    return [*made, (900, "long " * 60_000, "b"), (901, None, "a"), (902, "", "empty"),
            (None, "x y", "a"), (902, "", "empty"), (5, *made[5][1:])]


def test_mix_meets_targets(spark, rows):
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SHAPE)
    got = mix_sources(docs, block_words=64).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter(
        (i, len((t or "").split())) for i, t, _ in rows)
    sizes, order = defaultdict(int), sorted({s for *_, s in rows}, key=lambda s: (s is None, s or ""))
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = level_out(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    by_size = {sizes[s]: s for s in sizes}
    taken = defaultdict(int)
    for r in got:
        taken[by_size[r.source_size]] += r.taken
        assert 0 <= r.taken <= 3 * r.size
        assert r.target == pytest.approx(targets[by_size[r.source_size]])
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    again = mix_sources(docs.repartition(7), block_words=64).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_mixed_documents_keep_columns(spark, rows):
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows[:900]], SHAPE)
    mixed = mixed_documents(docs, block_words=64)
    assert mixed.columns == docs.columns
    assert max(Counter(r.doc_id for r in mixed.collect()).values()) <= 3


def test_shards_are_even(spark):
    draw = random.Random(2)
    texts = ["same " * 20] * 700 + ["é" * draw.randrange(300) for _ in range(2500)] + [None, "", None]
    docs = spark.createDataFrame([(i, t, "s", "clash", "clash") for i, t in enumerate(texts)], SHAPE)
    got = kd_shards(docs, shards=7).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    size, slots = defaultdict(int), defaultdict(list)
    for r in got:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(size) == set(range(7)) and max(size.values()) < 1.02 * min(size.values())


def test_no_rows(spark):
    none = spark.createDataFrame([], SHAPE)
    assert mix_sources(none).count() == 0 and kd_shards(none).count() == 0
    few = spark.createDataFrame([(1, "a", "s", "", ""), (1, "a", "s", "", "")], SHAPE)
    assert kd_shards(few).count() == 2 and mix_sources(few).count() == 2
