"""Mixing of sources to target weights by capped water-filling.

Every source gets a share of a word budget by its weight, but no source is read
more than a given number of times. What a capped source cannot take goes to the
others by weight, until no target is above its cap. The targets become whole
repetitions of a source plus a seeded selection of its documents.

Only built-in functions run. The selection is a hash threshold per source, so
applying a plan needs neither a shuffle of the texts nor another word count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.config import run_id, work_dir

SLOTS = 4096


def word_count(text: Column) -> Column:
    """Words of a text, cut at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The targets add up to ``budget_share`` of all sizes, or to all caps if that
    is less. Sources are ordered by how soon they reach their cap as the level
    rises; the level settles at the first source that can still take its share.
    A null or non-positive weight gets nothing.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    live = sources.withColumn("weight", F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)))
    live = live.withColumn("_cap", F.when(F.col("weight") > 0, cap).otherwise(0.0)) \
        .withColumn("_full", F.when(F.col("weight") > 0, F.col("_cap") / F.col("weight")).otherwise(0.0))
    everything = Window.partitionBy()
    rising = Window.orderBy("_full", F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    onward = rising.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(budget_share))
    level = (budget - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.nullif(F.sum("weight").over(onward), F.lit(0.0))
    levels = live.withColumn("_level", level)
    settled = F.min(F.when(F.col("_level") <= F.col("_full"), F.struct("_full", "_level"))).over(everything)["_level"]
    return levels.withColumn("target", F.least(F.col("_cap"), F.coalesce(settled * F.col("weight"), F.col("_cap")))) \
        .drop("_cap", "_full", "_level")


def _place(id_col: str, seed: int) -> Column:
    """A document's fixed place between 0 and 2 ** 63 in its source."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1)


def mixing_plan(docs: DataFrame, weights: DataFrame, id_col: str, source_col: str, size_col: str,
                budget_share: float = 1.5, max_epochs: float = 2.0, seed: int = 1) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``weight``, ``target``, ``whole`` and ``cut``.

    Each document is taken ``whole`` times, and once more if its place is at
    most ``cut``. The words taken differ from the target by no more than half a
    document, if ids are unique; rows with equal or null ids are drawn together.
    ``weights`` has a row ``source``, ``weight`` per source; null is a
    source like any other. Null sizes count as 0.
    """
    spark = docs.sparkSession
    root = work_dir(spark, "mixture", run_id())

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    sized = store(docs.select(F.col(source_col).alias("source"), F.coalesce(size_col, F.lit(0)).cast("long").alias("size"),
                              _place(id_col, seed).alias("place")), "sized")
    slot = F.shiftright("place", 51)
    slots = store(sized.groupBy("source", slot.alias("slot")).agg(F.sum("size").alias("size")), "slots")
    totals = slots.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.select(F.col("source").alias("_source"), "weight")
    filled = fill_targets(totals.join(given, totals["source"].eqNullSafe(given["_source"]), "left").drop("_source"),
                          budget_share, max_epochs)
    epochs = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    filled = store(filled.withColumn("whole", F.floor(epochs).cast("long")).withColumn(
        "part", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))), "filled")

    # the slot in which a source's remaining words are reached, then the document within it
    wanted = filled.where("part > 0").select(F.col("source").alias("_source"), "part")
    along = Window.partitionBy("source").orderBy("slot")
    run = slots.withColumn("upto", F.sum("size").over(along))
    crossing = (run.join(wanted, run["source"].eqNullSafe(wanted["_source"])).where("upto >= part and upto - size < part")
                .select("_source", F.col("slot").alias("_slot"), (F.col("part") - F.col("upto") + F.col("size")).alias("rest")))
    crossing = store(crossing, "crossing")
    last = sized.join(crossing, sized["source"].eqNullSafe(crossing["_source"]) & (slot == F.col("_slot")))
    within = Window.partitionBy("_source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (last.withColumn("upto", F.sum("size").over(within))
            .groupBy("_source", "_slot")
            .agg(F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("rest"), F.col("place"))).alias("cut"))
            .select("_source", F.coalesce("cut", F.shiftleft("_slot", 51) - 1).alias("cut")))
    return store(filled.join(cuts, filled["source"].eqNullSafe(cuts["_source"]), "left")
                 .select("source", "source_size", "weight", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut")),
                 "plan")


def with_copies(docs: DataFrame, plan: DataFrame, id_col: str, source_col: str, seed: int = 1) -> DataFrame:
    """``docs`` with ``copies``, the times that the mix takes each row, and its source's plan in ``mix``."""
    sources = plan.select(F.col("source").alias("_source"), F.struct(*plan.columns).alias("mix"))
    joined = docs.drop("mix", "copies").join(sources, docs[source_col].eqNullSafe(sources["_source"]), "left").drop("_source")
    extra = (_place(id_col, seed) <= F.col("mix.cut")).cast("long")
    return joined.withColumn("copies", F.coalesce(F.col("mix.whole") + extra, F.lit(0)))


def repeating_weights(docs: DataFrame, source_col: str, pattern: tuple[int, ...]) -> DataFrame:
    """``source`` and ``weight``: the pattern's weights dealt to the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    values = F.array(*(F.lit(w) for w in pattern))
    return docs.select(F.col(source_col).alias("source")).distinct().select(
        "source", F.get(values, F.pmod(place - 1, F.lit(len(pattern)))).alias("weight"))
