"""Mixing sources to target weights as a curriculum: each source has a weight schedule over the
training run. Its integral is the source's demand for words up to any moment; inverting it gives
every document of the source its place in training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windfill.llm.text import WORD, free_names
from windfill.operators.joins import broadcast_if_small
from windfill.session import new_dir
from windfill.sources.tables import stage, table_path

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# The documents of a source are summed up in this many parts, so that no source needs one task.
PARTS = 1024


def targets(sizes: DataFrame) -> DataFrame:
    """One row per source: its size and its target in words. Sources in code point order (null
    last) weigh ``WEIGHTS`` in turn and share the size of everything; no target exceeds
    ``MAX_REPEATS`` times the source's size, and what that frees goes to the others by weight.

    With the sources sorted by limit per weight, those that stop at their limit come first. What is
    left per weight after taking out the first k sources grows while those stop at their limit and
    falls afterwards, so its largest value is the common share.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    rank = (F.row_number().over(in_order) - 1) % len(WEIGHTS)
    sources = sources.select("source", "source_size", F.element_at(F.array(*map(F.lit, WEIGHTS)), rank + 1).alias("weight"), rank.alias("turn"))
    limit = MAX_REPEATS * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    shared = sources.withColumn("share", share).withColumn("share", F.max("share").over(everything))
    return shared.select("source", "source_size", "turn", F.least(limit.cast("double"), F.col("share") * F.col("weight")).alias("target"))


def _moment(part: Column, turn: Column) -> Column:
    """When a source has met ``part`` (0 to 1) of its demand. Its weight changes linearly over the
    run, from 1.5 to 0.5 times its mean for the heaviest and the other way round for the lightest,
    so demand up to t is a*t + (1-a)*t^2, solved here for t."""
    a = F.element_at(F.array(F.lit(1.5), F.lit(1.0), F.lit(0.5)), turn + 1)
    return F.when(a == 1, part).otherwise((F.sqrt(a * a + 4 * (1 - a) * part) - a) / (2 * (1 - a)))


def plan(docs: DataFrame) -> DataFrame:
    """Per document: ``size`` in words, its source's ``source_size`` and ``target``, ``copies`` to
    train on, ``taken`` (words with repeats) and the positions of its copies in the run (0 to 1).

    A source's documents come in the order of a hash of their ids, whole passes first and then as
    many as the target still holds; no document is taken more than ``MAX_REPEATS`` times. Null
    text has size 0; null is a source of its own; reruns agree.
    """
    spark = docs.sparkSession
    mark = F.xxhash64("doc_id")
    sizes = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = stage(sizes.withColumns({"mark": mark, "part": F.pmod(F.shiftright(mark, 20), F.lit(PARTS)).cast("int")}), new_dir(spark, "sizes"))

    sums = sizes.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("source", "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("offset"))
    goal = stage(targets(sizes), new_dir(spark, "targets"))
    offsets = offsets.alias("o").join(broadcast_if_small(goal).alias("g"), F.col("o.source").eqNullSafe(F.col("g.source"))).select(
        F.col("o.source").alias("_source"), F.col("part").alias("_part"), "offset", "source_size", "target", "turn"
    )
    in_part = Window.partitionBy("source", "part").orderBy("mark", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    run = sizes.withColumn("before", F.coalesce(F.sum("size").over(in_part), F.lit(0)))
    run = run.join(broadcast_if_small(offsets), F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))

    left = F.col("target") - F.floor(F.col("target") / F.greatest("source_size", F.lit(1))) * F.col("source_size")
    run = run.withColumns({"left": left, "before": F.col("offset") + F.col("before")})
    run = run.withColumn("again", (F.col("size") > 0) & (F.col("before") + F.col("size") <= F.col("left")))
    run = _close_gaps(stage(run.drop("_source", "_part", "offset"), new_dir(spark, "first-pass")))

    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    copies = F.when(F.col("size") > 0, F.least(passes + F.col("again").cast("int"), F.lit(MAX_REPEATS))).otherwise(0).cast("int")
    run = run.withColumn("copies", copies)
    middle = F.col("before") + F.col("size") / 2

    def at(k: Column) -> Column:
        return F.when(k < F.col("copies"), _moment(F.least((k * F.col("source_size") + middle) / F.col("target"), F.lit(1.0)), F.col("turn")))

    return run.select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"),
        F.array_compact(F.transform(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)), at)).alias("positions"),
    )


def _close_gaps(run: DataFrame) -> DataFrame:
    """The last pass over a source ends before the document that would exceed the target. Take one
    more document of each source where that helps: the one whose size comes nearest the gap."""
    gaps = run.groupBy("source").agg((F.max("left") - F.sum(F.when(F.col("again"), F.col("size")).otherwise(0))).alias("gap"))
    gaps = broadcast_if_small(gaps.select(F.col("source").alias("_source"), "gap"))
    miss = F.abs(F.col("size") - F.col("gap"))
    spare = run.where(~F.col("again") & (F.col("size") > 0)).join(gaps, F.col("source").eqNullSafe(F.col("_source"))).where(miss < F.col("gap"))
    extra = spare.groupBy("source").agg(F.min(F.struct(miss, "mark", "doc_id")).alias("best"))
    extra = broadcast_if_small(extra.select(F.col("source").alias("_source"), F.col("best.doc_id").alias("_extra")))
    run = run.join(extra, F.col("source").eqNullSafe(F.col("_source")), "left")
    return run.withColumn("again", F.col("again") | F.coalesce(F.col("doc_id") == F.col("_extra"), F.lit(False))).drop("_source", "_extra")


def mix(docs: DataFrame) -> DataFrame:
    """The training set: the columns of ``docs``, one row per copy, in training order, with its
    ``position``. Of rows that repeat a ``doc_id``, the one whose text and source sort first is taken."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    docs = docs.groupBy("doc_id").agg(F.min_by(row, F.struct("text", "source")).alias("row")).select("row.*")
    copy_of, place = free_names(docs, "copy_of", "place")
    copies = plan(docs).select(F.col("doc_id").alias(copy_of), F.explode("positions").alias(place))
    mixed = docs.join(copies, F.col("doc_id").eqNullSafe(F.col(copy_of))).orderBy(place, "doc_id")
    return mixed.select(*[f"`{c}`" for c in docs.columns if c != "position"], F.col(place).alias("position"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every row of ``documents``, in the order of first use; documents that
    it leaves out come last."""
    planned = plan(spark.read.parquet(table_path(folder, "documents")))
    first = F.get("positions", F.lit(0))
    return planned.select("doc_id", "size", "source_size", "target", "taken", first.alias("first_position")).orderBy(F.col("first_position").asc_nulls_last(), "doc_id")
