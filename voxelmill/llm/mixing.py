"""Mixing sources to target weights by weighted fair queueing.

Every shuffled document gets a virtual finish time: the words of its source up
to and with it, divided by the source's target.  In order of that time the
sources advance in proportion to their targets, so cutting the order at the
total budget gives each source its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxelmill.llm.words import count_words
from voxelmill.session import checkpoint_root

# Words come from a source at most this often.
MAX_REPEATS = 3
# A source's shuffled order is summed in this many stretches.
STRETCHES = 4096
# Virtual time is summed in TICKS stretches of as many ticks each.
TICKS = 1024


def _before(value: str, *order: str, by: tuple[str, ...] = ()) -> Column:
    """Sum of ``value`` over the rows that come earlier in ``order``."""
    window = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def _mark(id_col: str, text_col: str, source_col: str) -> Column:
    """What tells rows without an id apart; null for rows with one."""
    return F.when(F.col(id_col).isNull(), F.xxhash64(F.col(text_col).cast("string"), F.lit(0), F.col(source_col).cast("string")))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets of sources: ``source_key``, ``source_size``, ``target`` from rows of (source_key, source_size).

    Sources in order of their keys weigh 1, 2, 3, 1, ... and share the total by
    weight.  None gets over ``MAX_REPEATS`` times its size; what that leaves is
    shared by weight among the rest.  The windows hold one row per source.
    """
    ranked = sizes.withColumn("weight", (F.row_number().over(Window.orderBy("source_key")) - 1) % 3 + 1)
    # In order of size by weight, the capped sources come first: the level is
    # what the others get per unit of weight.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source_key")
    capped_before = F.coalesce(
        F.sum(F.col("source_size") * MAX_REPEATS).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - capped_before) / weight_left
    fits = F.col("level") * F.col("weight") <= F.col("source_size") * MAX_REPEATS
    return (
        ranked.withColumn("level", level)
        .withColumn("shared", F.min(F.when(fits, F.struct(F.col("source_size") / F.col("weight"), "source_key", "level")))
                    .over(everything)["level"])
        .select("source_key", "source_size",
                F.least(F.col("shared") * F.col("weight"), F.col("source_size") * F.lit(float(MAX_REPEATS))).alias("target"))
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document, sizes counted in words.

    One row per input row: the id column, ``size``, ``source_size``, ``target``
    (its source's), ``copies`` (0 to 3) and ``taken`` words.  Null texts have
    size 0 and are never taken; null sources form one source, ordered last.
    The shuffle depends on ``seed`` and the id alone, or on the text and source
    of rows without an id, so reruns agree.  Rows that share these stand next to
    each other in the shuffle and are counted alike.  An empty input gives no rows.
    """
    return _marked_mix(docs, id_col, text_col, source_col, seed).drop("mark")


def _marked_mix(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """The rows of ``mix_sources`` with the ``mark`` of those without an id."""
    checkpoint_root(docs.sparkSession)
    key = F.when(F.col(source_col).isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col(source_col).cast("string")))
    mark = _mark(id_col, text_col, source_col)
    sized = docs.select(
        F.col(id_col).alias("id"), key.alias("source_key"), count_words(F.col(text_col)).alias("size"),
        mark.alias("mark"), F.xxhash64(F.lit(seed), F.col(id_col), mark).alias("place"),
    ).withColumn("stretch", F.pmod("place", F.lit(STRETCHES))).checkpoint()

    stretches = sized.groupBy("source_key", "stretch").agg(F.sum("size").alias("words"))
    targets = source_targets(stretches.groupBy("source_key").agg(F.sum("words").alias("source_size")))
    starts = stretches.select(
        "source_key", "stretch", _before("words", "stretch", by=("source_key",)).alias("start")
    ).join(targets, "source_key")
    # Narrow rows that several steps read: written once.
    placed = sized.join(starts, ["source_key", "stretch"]).withColumn(
        "done", F.col("start") + F.col("size") + _before("size", "place", "id", "size", by=("source_key", "stretch"))).checkpoint()

    # Each pass over a source appends its whole order once more.
    passes = F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)))
    queue = (
        placed.filter("size > 0").select("id", "size", "source_key", "place", "done", "source_size", "target", passes.alias("pass"))
        .withColumn("finish", (F.col("done") + F.col("pass") * F.col("source_size")) / F.col("target"))
        # Times have no upper end, so ticks get longer as time goes on.
        .withColumn("tick", F.floor(F.col("finish") / (F.col("finish") + 1) * TICKS * TICKS))
        .withColumn("span", F.floor(F.col("tick") / TICKS))
    )
    ticks = queue.groupBy("span", "tick").agg(F.sum("size").alias("words"))
    spans = ticks.groupBy("span").agg(F.sum("words").alias("words"))
    spans = spans.select(
        "span", _before("words", "span").alias("span_start"),
        (F.sum("words").over(Window.partitionBy()) / MAX_REPEATS).alias("budget"),
    )
    offsets = (
        ticks.withColumn("tick_start", _before("words", "tick", by=("span",))).join(spans, "span")
        .select("tick", (F.col("tick_start") + F.col("span_start")).alias("tick_start"), "budget")
        .filter("tick_start < budget")
    )
    order = ("finish", "source_key", "place", "id", "size", "pass")
    taken = (
        queue.join(offsets, "tick")
        .withColumn("before", F.col("tick_start") + _before("size", *order, by=("tick",)))
        .filter("before < budget")
        .groupBy("source_key", "place", "id", "done").agg(F.count("*").alias("copies")).alias("taken")
    )
    placed = placed.alias("placed")
    same = F.expr(
        "placed.source_key = taken.source_key and placed.place = taken.place and placed.id <=> taken.id "
        "and placed.done = taken.done and placed.size > 0")
    copies = F.coalesce("copies", F.lit(0))
    return placed.join(taken, same, "left").select(
        F.col("placed.id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"),
        "mark")


def take_mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17,
) -> DataFrame:
    """The documents as often as the mix takes them, 0 to 3 times, with all their columns.

    Rows that share an id are taken equally often, and so are rows without an id
    that share text and source.
    """
    copies = (
        _marked_mix(docs, id_col, text_col, source_col, seed).filter(F.col("copies") > 0)
        .groupBy(F.col(id_col).alias("taken_id"), F.col("mark").alias("taken_mark")).agg(F.max("copies").alias("copies"))
    )
    same = F.col("id").eqNullSafe(F.col("taken_id")) & F.col("mark").eqNullSafe(F.col("taken_mark"))
    return (
        docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), _mark(id_col, text_col, source_col).alias("mark"))
        .join(copies, same)
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("row.*")
    )
