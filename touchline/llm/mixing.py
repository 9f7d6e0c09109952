"""Mix sources to target weights with a low-discrepancy schedule.

The schedule is a row of slots, each for one block of about equally many words.
Slot ``i`` belongs to the source in whose stretch of the cumulated target
weights the point ``i * golden ratio mod 1`` falls, so every stretch of the
schedule, however short, has nearly the target mixture. The ``k``-th slot of a
source takes the ``k``-th block of its shuffled words, and starts over when
they are used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.running import running_total, stretch_bits, stretch_of
from touchline.session import materialize

WEIGHTS = (5, 2, 1)
#: How often a word may be taken.
MOST_REPEATS = 3
BLOCK_WORDS = 4096
GOLDEN = 0.6180339887498949
#: The golden ratio times 2**20, without its whole part; keeps far slots exact.
GOLDEN_FAR = (6180339887498948482 * 2**20 % 10**19) / 10**19
CELLS = 1024


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_REPEATS) -> DataFrame:
    """A row for each source (``_source``, ``size``): its size, target and stretch of weights.

    ``weights`` are dealt to the sources in order, again and again. The targets share all
    words by weight; where one is over ``most`` times its source, the rest goes to the others.
    """
    ordered = Window.orderBy("_source")
    by_room = Window.orderBy(F.col("_most") / F.col("_weight"), "_source")
    up_to = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding,
                                                      Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everywhere) - F.coalesce(F.sum("_most").over(up_to), F.lit(0)))
             / F.sum("_weight").over(after))
    shares = (
        sized.groupBy("_source").agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (
            (F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int")))
        .withColumn("_most", F.col("source_size") * most)
        .withColumn("_level", level)
        .withColumn("_full", F.col("_most") <= F.col("_level") * F.col("_weight"))
        .withColumn("_level", F.max(F.when(~F.col("_full"), F.col("_level"))).over(everywhere))
        .withColumn("target", F.when(F.col("_full"), F.col("_most").cast("double"))
                    .otherwise(F.col("_level") * F.col("_weight")))
    )
    total = F.sum("target").over(everywhere)
    return shares.select(
        "_source", "source_size", "target",
        (F.sum("target").over(ordered) / total).alias("_high"),
        (F.coalesce(F.sum("target").over(ordered.rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0.0)) / total).alias("_low"))


def slot_ranks(spark: SparkSession, targets: DataFrame, slots: int) -> DataFrame:
    """The schedule: (_source, _rank, slot), the rank counting a source's slots from 0."""
    step = 1 << 20
    point = (F.floor(F.col("id") / step) * GOLDEN_FAR + F.col("id") % step * GOLDEN)
    points = (spark.range(slots).withColumn("_point", point - F.floor(point))
              .withColumn("_cell", F.floor(F.col("_point") * CELLS))
              .withColumn("_stretch", F.floor(F.col("id") / 65536)))
    cells = targets.select("_source", "_low", "_high", F.explode(F.sequence(
        F.floor(F.col("_low") * CELLS), F.floor(F.col("_high") * CELLS))).alias("_cell"))
    dealt = points.join(cells, "_cell").where("_low <= _point and _point < _high")
    return running_total(dealt.select("_source", "id", "_stretch"), "_source", "_stretch", ["id"],
                         F.lit(1), "_rank").select("_source", "_rank", F.col("id").alias("slot"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS,
                block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """What the mix takes of each row of ``docs`` (doc_id, text, source; others are ignored).

    Returns doc_id, size (words), source_size, target, taken (words, repeats counted) and
    first_slot (where the schedule first takes the row; null where it never does). A source's
    last block is cut so that its taken words equal its target. A block for which a small
    source has no slot left stands at the schedule's end. Null texts have no words, and a null
    source is a source of its own, ordered last. Equal rows count one by one.
    """
    spark = docs.sparkSession
    sized = materialize(docs.select(
        "doc_id", F.when(F.col("source").isNull(), "t").otherwise(F.concat(F.lit("s"), "source"))
        .alias("_source"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
        .alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("_order")), "mix-sizes")
    rows, words = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    targets = materialize(source_targets(sized, weights, most), "mix-targets")

    # Blocks of a source: equal parts of its shuffled words.
    blocks = F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words))
    begin = F.floor(F.col("_block") * F.col("source_size") / F.col("_blocks"))
    end = F.floor((F.col("_block") + 1) * F.col("source_size") / F.col("_blocks"))
    wanted = F.round("target").cast("long")
    needed = (
        targets.where("source_size > 0").withColumn("_blocks", blocks)
        .withColumn("_rank", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(
            F.col("target") * F.col("_blocks") / F.col("source_size")))))
        .withColumn("_block", F.col("_rank") % F.col("_blocks"))
        .withColumn("_begin", begin).withColumn("_end", end)
        .withColumn("_left", wanted - F.floor(F.col("_rank") / F.col("_blocks"))
                    * F.col("source_size") - F.col("_begin"))
        .where("_left > 0")
        .join(slot_ranks(spark, targets, -(-words // block_words)), ["_source", "_rank"], "left")
        .groupBy("_source", "_block", "_begin", "_end")
        .agg(F.sum(F.when(F.col("_left") >= F.col("_end") - F.col("_begin"), 1).otherwise(0))
             .alias("_whole"),
             F.max(F.when(F.col("_left") < F.col("_end") - F.col("_begin"), F.col("_left"))
                   .otherwise(0)).alias("_part"),
             F.min("slot").alias("slot")))

    placed = running_total(
        sized.withColumn("_stretch", stretch_of(F.col("_order"), stretch_bits(rows))),
        "_source", "_stretch", ["_order", "doc_id", "size"], F.col("size"), "_at")
    placed = placed.join(targets.select("_source", "source_size", "target"), "_source")
    last = F.col("_at") + F.greatest(F.col("size"), F.lit(1)) - 1
    block_of = lambda word: F.least(F.ceil((word + 1) * F.ceil(F.col("source_size") / block_words)
                                           / F.col("source_size")) - 1,
                                    F.ceil(F.col("source_size") / block_words) - 1)
    pieces = placed.withColumn("_block", F.explode(F.when(F.col("size") > 0, F.sequence(
        block_of(F.col("_at")), block_of(last))).otherwise(F.array(F.lit(-1).cast("long")))))
    shared = lambda to: F.greatest(F.lit(0), F.least(F.col("_at") + F.col("size"), to)
                                   - F.greatest(F.col("_at"), F.col("_begin")))
    taken = (F.col("_whole") * shared(F.col("_end")) + shared(F.col("_begin") + F.col("_part")))
    return (pieces.join(needed, ["_source", "_block"], "left")
            .groupBy("_source", "_at", "_order", "doc_id", "size", "source_size", "target")
            .agg(F.coalesce(F.sum(taken), F.lit(0)).cast("long").alias("taken"),
                 F.min("slot").alias("first_slot"), F.count_if(F.col("_block") < 0).alias("_empty"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"),
                                                      F.greatest(F.col("_empty"), F.lit(1)))))
            .select("doc_id", "size", "source_size", "target", "taken", "first_slot"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, rounded to whole texts.

    Columns are those of ``docs``; doc_id identifies a text. Rows without an id or without a
    word are left out, since a mix of words takes nothing of them.
    """
    copies = (mix_sources(docs, **options).where("size > 0 and doc_id is not null")
              .withColumn("_copies", F.floor(F.col("taken") / F.col("size") + 0.5))
              .groupBy(F.col("doc_id").alias("_id")).agg(F.max("_copies").alias("_copies")))
    return (docs.join(copies, F.col("doc_id") == F.col("_id")).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
            .select(*docs.columns))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every stored document."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
