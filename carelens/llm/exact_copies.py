"""Exact copies of documents, with frequent texts taken out before anything is shuffled.

1. Every text becomes a digest. From here on only digests and ids move.
2. Misra-Gries counters of fixed number, kept per task and merged in two steps,
   name the digests that may be frequent.
3. Their rows are counted exactly. The table of frequent digests, each with the
   row that stays, has a fixed greatest length and is broadcast, so rows of a
   text that half the corpus repeats are decided where they lie.
4. All other digests are shuffled, and none of them is frequent enough to
   overload a task.

Only built-in functions run.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.config import run_id, work_dir

COUNTERS, MERGERS = 4096, 64


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes with A-Z lower-cased; null counts as empty."""
    return F.sha2(lower_ascii(F.coalesce(text, F.lit(""))).cast("binary"), 256)


def frequent_values(rows: DataFrame, value: str, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` values of a text column, among them all that make up over 4 / ``counters`` of its rows.

    Each task keeps its own counters. They are merged in groups first, so no
    task receives those of all others.
    """
    task = F.pmod(F.spark_partition_id(), F.lit(MERGERS))
    kept = rows.where(F.col(value).isNotNull()).withColumn("_task", task).groupBy("_task").agg(
        F.expr(f"approx_top_k_accumulate({value}, {counters})").alias("kept"))
    # grouped by a constant, as merging nothing at all is an error
    merged = kept.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(kept, {counters})").alias("kept"))
    return merged.select(F.explode(F.expr(f"approx_top_k_estimate(kept, {counters})")).alias("found")).select(
        F.col("found.item").alias(value))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 counters: int = COUNTERS) -> DataFrame:
    """``id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row of ``docs``.

    Texts are equal when only the case of A-Z differs; null counts as empty. Of
    equal texts the row with the greatest id stays, and null is the least id. Of
    rows that share text and id exactly one stays. An empty table has an empty
    result.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "copies", run_id())
    digests = docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"),
                          F.monotonically_increasing_id().alias("row"))
    digests.write.parquet(f"{path}/digests")
    digests = spark.read.schema(digests.schema).parquet(f"{path}/digests")

    last = F.max(F.struct(F.col("id").isNotNull().alias("has_id"), "id", "row"))
    count = F.count(F.lit(1))
    frequent = digests.join(F.broadcast(frequent_values(digests, "digest", counters)), "digest").groupBy("digest").agg(
        last.alias("last"), count.alias("group_size"))
    frequent.write.parquet(f"{path}/frequent")
    frequent = F.broadcast(spark.read.schema(frequent.schema).parquet(f"{path}/frequent"))

    same = Window.partitionBy("digest")
    decided = digests.join(frequent, "digest").select("id", "row", "digest", "last", "group_size")
    others = digests.join(frequent, "digest", "left_anti").select(
        "id", "row", "digest", last.over(same).alias("last"), count.over(same).alias("group_size"))
    return decided.unionByName(others).select(
        "id", F.col("last.id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"), "digest")
