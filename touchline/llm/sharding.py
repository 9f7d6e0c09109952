"""Shards of nearly equal size, as leaves of a k-d tree over text metadata.

A node is cut at a weighted quantile along the dimension in which its texts
differ most, until each leaf has one shard's bytes. Texts of like size and
script so share a shard, which keeps padding and decoding costs even. Quantiles
come from histograms that Spark sums up; the driver sees a fixed number of bins
for each node.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.running import running_total, stretch_bits, stretch_of
from touchline.session import materialize

SHARDS = 40
BINS = 1024
#: A place along a dimension: the value itself, then the text's hash, then the row's.
VALUE_BITS, TEXT_BITS, ROW_BITS = 20, 30, 10
#: How far a cut may miss its quantile, in shard sizes.
SLACK = 0.002
#: Bytes that storing a row takes besides its text.
ROW_BYTES = 16


def text_dimensions(text: Column) -> dict[str, Column]:
    """Metadata of a text, each between 0 and 1: its size, and its bytes for each character."""
    size = F.coalesce(F.octet_length(text), F.lit(0))
    return {"size": F.log2(size + 1) / 40,
            "script": F.coalesce(size / F.nullif(F.length(text), F.lit(0)) - 1, F.lit(0)) / 3}


@dataclass
class Node:
    first: int  # its first shard
    count: int  # its shards
    weight: int
    goes_left: Column | None = None  # once it is cut
    parts: tuple[Node, ...] = ()


def kd_shards(docs: DataFrame, shards: int = SHARDS,
              dimensions: dict[str, Column] | None = None) -> DataFrame:
    """Places each row of ``docs`` (doc_id, text; others are ignored) in a shard.

    Returns doc_id, size (bytes of the text and ``ROW_BYTES``), text_crc32, law, shard, slot
    and grown_shard. The law is ``bytes``: shards have nearly equal sizes. Slots number the
    rows of a shard from 0. Equal texts share a shard, unless there are so many that this
    would make shards uneven. A null text counts as an empty one. ``dimensions`` are other
    columns between 0 and 1 to cut along.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    dimensions = dimensions or text_dimensions(text)
    spread = 1 << TEXT_BITS
    tail = (F.pmod(F.xxhash64(text), F.lit(spread)) * (1 << ROW_BITS)
            + F.pmod(F.xxhash64("doc_id"), F.lit(1 << ROW_BITS)))
    top = (1 << VALUE_BITS) - 1
    places = [(F.floor(F.greatest(F.lit(0), F.least(F.lit(1), c)) * top).cast("long")
               * (spread << ROW_BITS) + tail).alias(f"_place{i}")
              for i, c in enumerate(dimensions.values())]
    meta = materialize(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), *places), "shard-metadata")
    rows, total = meta.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    tree = Node(0, shards, total)
    _grow(meta, tree, len(places), SLACK * total / shards)
    placed = (meta.withColumn("shard", _label(tree, lambda node: node.first))
              .withColumn("_order", F.xxhash64("doc_id", F.lit(5)))
              .withColumn("_stretch", stretch_of(F.col("_order"), stretch_bits(rows // shards))))
    return running_total(placed, "shard", "_stretch", ["_order", "doc_id", "text_crc32"], F.lit(1),
                         "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def _label(node: Node, label: Callable[[Node], int]) -> Column:
    """The label of the uncut node that a row is in, found by one comparison a level."""
    if not node.parts:
        return F.lit(label(node))
    left, right = (_label(part, label) for part in node.parts)
    return F.when(node.goes_left, left).otherwise(right)


def _grow(meta: DataFrame, root: Node, dims: int, slack: float) -> None:
    """Cuts every node of a level at once, level by level, down to single shards."""
    level = [root]
    while level := [n for n in level if n.count > 1]:
        number = {node.first: k for k, node in enumerate(level)}
        inside = meta.withColumn("_node", _label(root, lambda node: number.get(node.first, -1))).where("_node >= 0")
        widths = {r._node: r for r in inside.groupBy("_node").agg(*[
            f(f"_place{i}").alias(f"{name}{i}") for i in range(dims)
            for name, f in (("low", F.min), ("high", F.max))]).collect()}
        cuts = {}
        for k, node in enumerate(level):
            if k not in widths:  # no rows: any cut will do
                cuts[k] = [0, 0, 0, 0]
                continue
            r = widths[k]
            widest = max(range(dims), key=lambda i: r[f"high{i}"] - r[f"low{i}"])
            goal = node.weight * (node.count // 2) / node.count
            # dimension, lower end, upper end of the search, weight below the lower end
            cuts[k] = [widest, r[f"low{widest}"], r[f"high{widest}"] + 1, 0]
            widths[k] = goal
        open_nodes = set(widths)
        while open_nodes:
            found = _histogram(inside, {k: cuts[k] for k in open_nodes})
            for k in list(open_nodes):
                dim, low, high, below = cuts[k]
                step = -(-(high - low) // BINS)
                for place in sorted(found[k]):
                    weight = found[k][place]
                    if below + weight >= widths[k]:
                        break
                    below += weight
                start = low + place * step
                cuts[k] = [dim, start, min(start + step, high), below]
                if weight <= slack or step == 1:
                    if below + weight - widths[k] < widths[k] - below:
                        cuts[k][1], cuts[k][3] = min(start + step, high), below + weight
                    open_nodes.discard(k)
        for k, node in enumerate(level):
            dim, at, _, below = cuts[k]
            half = node.count // 2
            node.goes_left = F.col(f"_place{dim}") < at
            node.parts = (Node(node.first, half, below),
                          Node(node.first + half, node.count - half, node.weight - below))
        level = [part for node in level for part in node.parts]


def _histogram(inside: DataFrame, cuts: dict[int, list]) -> dict[int, dict[int, int]]:
    """Bytes by node and bin, at most ``BINS`` bins for each node."""
    place = F.lit(None).cast("long")
    for k, (dim, low, high, _) in cuts.items():
        at = F.col(f"_place{dim}")
        place = F.when((F.col("_node") == k) & (at >= low) & (at < high),
                       F.floor((at - low) / F.lit(-(-(high - low) // BINS)))).otherwise(place)
    found: dict[int, dict[int, int]] = {k: {} for k in cuts}
    for r in (inside.withColumn("_bin", place).where("_bin is not null")
              .groupBy("_node", "_bin").agg(F.sum("size").alias("_bytes")).collect()):
        found[r._node][r._bin] = r._bytes
    return found


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and slot for every stored document."""
    return kd_shards(spark.read.parquet(f"{folder}/documents.parquet"))
