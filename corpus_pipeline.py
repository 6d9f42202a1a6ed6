"""Corpus pipeline: from raw documents to deduplicated, clean, mixed and sharded training data.

``STAGES`` names the steps in order. Each takes the session, the documents that
the step before has kept, and the source folder (for labels and benchmark
items). ``run`` stores every step's result in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.config import run_id, work_dir
from carelens.llm import decontamination, minhash, mixture, queries, sharding
from carelens.sources.tables import table_path


def _file_numbers_differ(docs: DataFrame, number: Column) -> bool:
    """Whether ``docs`` is a stored table whose files each have a ``number`` of their own."""
    plan = docs._jdf.queryExecution().analyzed()
    if plan.children().nonEmpty() or plan.metadataOutput().isEmpty():
        return False
    files = docs.select(F.col("_metadata.file_path").alias("file"), number.alias("number"))
    return files.distinct().groupBy("number").count().where("count > 1").isEmpty()


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number that no other row has and that stays the same at every read.

    It is made of the number that Spark writes into the name of a row's file and
    of the row's place there. A table of one file needs no such name. Documents
    without such numbers are stored first.
    """
    task = F.regexp_extract("_metadata.file_path", r"/part-(\d{1,6})-[^/]*$", 1)
    number = F.when(task != "", task.cast("long")).otherwise(F.lit(0))
    if not _file_numbers_differ(docs, number):
        path = work_dir(spark, "numbered", run_id())
        docs.write.option("maxRecordsPerFile", 0).parquet(path)
        docs = spark.read.schema(docs.schema).parquet(path)
    return docs.select("*", (F.shiftleft(number, 40) + F.col("_metadata.row_index")).alias("_row"))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered ``rows`` without those whose number is in ``dropped``, and without the numbers."""
    return rows.join(dropped.select("_row").distinct(), "_row", "left_anti").drop("_row")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the toxicity classifier rejects."""
    model = queries.toxicity_model(spark, sf_dir)
    return docs.where(model.score(F.col("text")) < queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group that shares four fifths of its five-word runs.

    It is the one with the least id. Every row counts for itself, whether its id
    is repeated or null.
    """
    rows = _numbered(spark, docs)
    found = minhash.near_duplicates(rows, "_row").select(F.col("id").alias("_row"), "component_id")
    by_id = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")
    kept = found.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(by_id).alias("first"))
    return _without(rows, found.join(kept.select(F.col("first._row").alias("_row")), "_row", "left_anti"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold an exact or edited copy of a benchmark item."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    rows = _numbered(spark, docs)
    copies = decontamination.benchmark_copies(rows, items, "_row")
    return _without(rows, copies.select(F.col("doc_id").alias("_row")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of the words.

    Every row is drawn by itself, whether its id is repeated or null.
    """
    rows = _numbered(spark, docs)
    sized = rows.select("_row", "source", mixture.word_count(F.col("text")).alias("size"))
    plan = mixture.mixing_plan(sized, mixture.repeating_weights(docs, "source", (5, 2, 1)), "_row", "source", "size")
    taken = mixture.with_copies(rows, plan, "_row", "source")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1))))).where(
        "copies > 0").select(*docs.columns)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the mix into eight equal shards along a curve through source, language and length."""
    return sharding.curve_shards(docs, ["source", "lang", "n_chars"], "doc_id", 8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_copies", drop_benchmark_copies),
    ("source_mixture", mix_sources),
    ("curve_shards", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the sharded result."""
    root = work_dir(spark, "corpus", run_id())
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
