"""Mixes sources to target weights along a low-discrepancy schedule.

Each source's documents are shuffled by hash and laid end to end; the line is cut into blocks of
equal token counts. The mix is a long row of slots. The multiples of the golden ratio, taken modulo
one, spread evenly over the unit interval; slot ``k`` goes to the source whose share of the interval
holds the ``k``-th one. A source's slots, in order, take its blocks in order, and start over when all
are used. So any stretch of the mix has nearly the target weights. Sources of less than ``FEW`` blocks have
smaller blocks, and their slots are spread over the whole mix by such multiples of their own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.llm.tables import WORD, documents, settled

GOLDEN = 0.6180339887498949
#: No document is taken more often than this.
PASSES = 3
#: A block has the 131,072nd part of all tokens, and 1,048,576 tokens at most.
BLOCKS, BLOCK_TOKENS = 2**17, 2**20
FEW = 64
#: Parts of the unit interval that let slots find their source with an equality join.
CELLS = 4096
#: Rows that one task sums up at a time.
PART_ROWS = 4096


def running_start(df: DataFrame, part: Column, order: list[str], value: str) -> DataFrame:
    """``df`` with ``start``: the sum of ``value`` over the rows before it in its source.

    ``part`` cuts a source into pieces that follow each other, so many tasks sum up a large source.
    """
    df = df.withColumn("part", part)
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        df.groupBy("source_no", "part").agg(F.sum(value).alias("in_part"))
        .select("source_no", "part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("part_start"))
    )
    inside = Window.partitionBy("source_no", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(parts, ["source_no", "part"])
        .withColumn("start", F.col("part_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("part", "part_start")
    )


def source_targets(sized: DataFrame) -> DataFrame:
    """``source, source_no, docs, source_size, target`` from rows with ``source`` and ``size``.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on again, and share the number of all
    tokens. No target is above ``PASSES`` times its source; the excess is shared by the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    # Filling up all sources at one level: those with the least room for their weight are full first.
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.expr("cap / weight"), "source_no")
    everything = Window.partitionBy()
    return (
        sources.withColumn("source_no", F.row_number().over(in_order))
        .withColumn("weight", (F.col("source_no") - 1) % 3 + 1)
        .withColumn("cap", F.col("source_size") * PASSES)
        .withColumn("full", F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("open", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("full")) / F.col("open"))
        .withColumn("level", F.max(F.expr("if(level <= cap / weight, level, null)")).over(everything))
        .select("source", "source_no", "docs", "source_size", F.expr("double(least(cap, weight * level))").alias("target"))
    )


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """How much of each document the mix takes, and where.

    Returns ``doc_id, source, size, source_size, target, taken, first_slot``, one row per row of
    ``docs``. ``size`` is the number of words; ``taken`` counts them as often as the mix repeats them.
    Block borders may cut a document, so sources meet their targets to a few blocks, and small ones to a 64th. ``first_slot`` is
    the document's first place in the mix, null when it isn't taken. A null or empty text has size 0 and
    isn't taken; null sources are one source; rows that repeat an id are mixed one by one. Reruns give
    the same mix, whatever the partitioning.
    """
    sized = settled(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("shuffle"),
    ))
    sources = settled(source_targets(sized))
    rows, total = sources.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("source_size"), F.lit(0))).first()
    block = max(1, min(BLOCK_TOKENS, math.ceil(total / BLOCKS)))
    sources = sources.withColumn("unit", F.expr(f"if(target >= {FEW * block}, {block}L, greatest(1L, ceil(target / {FEW})))"))
    uses = block_slots(docs.sparkSession, sources.filter(F.col("target") >= FEW * block), block).unionByName(
        few_slots(sources.filter(F.col("target") < FEW * block), math.ceil(total / block)))

    bits = max(1, math.ceil(math.log2(max(1, rows / PART_ROWS))))
    placed = running_start(
        sized.alias("d").join(sources.alias("s"), F.expr("d.source <=> s.source")).select("d.*", "source_no", "source_size", "target", "unit"),
        F.shiftright("shuffle", 64 - bits), ["shuffle", "doc_id"], "size",
    )
    row = ["doc_id", "source", "shuffle", "start", "size", "source_size", "target"]
    pieces = (
        placed.filter("size > 0")
        .withColumn("block", F.expr("explode(sequence(start div unit, (start + size - 1) div unit))"))
        .withColumn("words", F.expr("least(start + size, (block + 1) * unit) - greatest(start, block * unit)"))
    )
    taken = (
        pieces.join(uses, ["source_no", "block"], "left")
        .groupBy(*row)
        .agg(F.sum(F.expr("words * coalesce(size(slots), 0)")).alias("taken"), F.min(F.expr("slots[0]")).alias("first_slot"))
    )
    nothing = placed.filter("size = 0").select(*row, F.lit(0).alias("taken"), F.lit(None).cast("long").alias("first_slot"))
    return taken.unionByName(nothing).drop("shuffle", "start")


def few_slots(sources: DataFrame, slots: int) -> DataFrame:
    """``source_no, block, slots`` for small sources, in a mix of so many slots."""
    uses = sources.filter("source_size > 0").select(
        "source_no", F.expr("ceil(source_size / unit)").alias("blocks"), F.expr("explode(sequence(0L, greatest(1L, bigint(round(target / unit))) - 1))").alias("k"))
    at = F.expr(f"(k + 1) * {GOLDEN}D + source_no * {GOLDEN ** 2}D")
    return (
        uses.filter(f"k < {PASSES} * blocks").withColumn("slot", ((at - F.floor(at)) * slots).cast("long"))
        .groupBy("source_no", F.expr("k % blocks").alias("block"))
        .agg(F.array_sort(F.collect_list("slot")).alias("slots"))
    )


def block_slots(spark: SparkSession, sources: DataFrame, block: int) -> DataFrame:
    """``source_no, block, slots``: the places of each block in a schedule for the sources' targets."""
    total = sources.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    up_to = Window.orderBy("source_no")
    shares = (
        sources.withColumn("hi", F.sum("target").over(up_to) / (total or 1))
        .withColumn("lo", F.col("hi") - F.col("target") / (total or 1))
        .withColumn("hi", F.expr("if(hi > 1 - 1e-9, 2, hi)"))  # the last share ends the interval, whatever the rounding
        .withColumn("cell", F.expr(f"explode(sequence(int(lo * {CELLS}), least(int(hi * {CELLS}), {CELLS - 1})))"))
    )
    points = spark.range(math.ceil(total / block)).select(
        F.col("id").alias("slot"), F.expr(f"id * {GOLDEN}D - floor(id * {GOLDEN}D)").alias("at")
    ).withColumn("cell", F.expr(f"int(at * {CELLS})"))
    slots = points.join(shares, "cell").filter("at >= lo and at < hi").select("slot", "source_no", "source_size", F.lit(1).alias("one"))
    ranked = running_start(slots, F.expr(f"slot div {16 * PART_ROWS}"), ["slot"], "one")
    blocks = f"ceil(source_size / {block})"
    return (
        ranked.filter(f"start < {PASSES} * {blocks}")
        .groupBy("source_no", F.expr(f"start % {blocks}").alias("block"))
        .agg(F.array_sort(F.collect_list("slot")).alias("slots"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, next to its source's size and target."""
    return mix(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")
