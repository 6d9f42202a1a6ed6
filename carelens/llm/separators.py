"""Documents and their token counts in flat token files, found by their separators alone.

The files hold token ids back to back, with an end-of-document id after each
document and no index. Blocks are searched separately, each with one array
comparison; a prefix scan over the blocks' summaries then gives every block the
documents and tokens before it and the last separator, so documents that cross
blocks are measured whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.config import run_id, work_dir

RUN = 4096  # blocks whose summaries are scanned together
TASK_BLOCKS = 8  # blocks that a task reads, about


def _opened(file: str) -> pa.NativeFile:
    """The file that Spark names so, opened without Spark: on a mounted disk, HDFS, S3, GCS or Azure."""
    if file.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + file[5:].lstrip("/"))
    store, path = fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", file), safe=":/@"))
    return store.open_input_file(path)


def read_token_blocks(spark: SparkSession, path: str, block_bytes: int = 1 << 23) -> DataFrame:
    """``file``, ``block`` and ``tokens`` of every file under ``path``.

    Files may have any size: their blocks are dealt to many tasks, and each reads
    only its own ranges. In a store that nothing but Spark can open, files are
    read whole and may have up to 2 GB, Spark's limit.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").withColumnRenamed("path", "file")
    blocks = files.withColumn("block", F.explode(F.expr(f"sequence(0L, (length - 1) div {block_bytes})")))
    some = files.select("file").first()
    try:
        if some:
            _opened(some.file).close()
    except (OSError, ValueError, NotImplementedError):
        return blocks.select("file", "block", F.expr(
            f"substring(content, cast(block * {block_bytes} as int) + 1, {block_bytes})").alias("tokens"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (file, block) in enumerate(zip(*(c.to_pylist() for c in batch.columns))):
                with _opened(file) as source:
                    tokens = source.read_at(block_bytes, block * block_bytes)
                yield pa.RecordBatch.from_arrays([*batch.slice(k, 1).columns, pa.array([tokens], pa.binary())],
                                                 names=["file", "block", "tokens"])

    count = files.agg(F.sum(F.expr(f"(length - 1) div {block_bytes} + 1"))).first()[0] or 0
    return blocks.select("file", "block").repartition(count // TASK_BLOCKS + 1).mapInArrow(
        read, "file string, block long, tokens binary")


def separated_documents(blocks: DataFrame, end_id: int, token_type: str = "<u2") -> DataFrame:
    """``file``, ``doc_no`` (from 0), ``start``, ``n_tokens`` and ``closed`` for every document of the files.

    ``blocks`` has ``file``, ``block`` (rising within the file) and ``tokens``
    (whole ids of ``token_type``). Separators belong to no document; two in a row
    enclose an empty one. Tokens after a file's last separator are a document
    that is not ``closed``. Null or empty blocks hold no tokens.
    """
    spark = blocks.sparkSession
    file_type = blocks.schema["file"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends = [], []
            for tokens in batch.column(2):
                ids = np.frombuffer(tokens.as_buffer() or b"", token_type)
                sizes.append(len(ids))
                ends.append(np.flatnonzero(ids == end_id))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                                              pa.array(ends, pa.list_(pa.int64()))], names=["file", "block", "size", "ends"])

    found = blocks.select("file", F.col("block").cast("long").alias("block"), "tokens").mapInArrow(
        search, f"file {file_type}, block long, size long, ends array<long>")
    path = work_dir(spark, "separators", run_id())
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)

    # prefix scan in two levels: within runs of blocks, then over the runs
    run = F.floor(F.col("block") / RUN)
    part = found.select("file", "block", run.alias("run"), "size", F.size("ends").cast("long").alias("docs"),
                        F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last"))
    within = Window.partitionBy("file", "run").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    part = part.withColumn("size_0", F.coalesce(F.sum("size").over(within), zero)).withColumn(
        "docs_0", F.coalesce(F.sum("docs").over(within), zero))
    part = part.withColumn("last_end", F.col("size_0") + F.col("last"))
    part = part.withColumn("end_0", F.max("last_end").over(within))
    runs = part.groupBy("file", "run").agg(F.sum("size").alias("run_size"), F.sum("docs").alias("run_docs"),
                                           F.max("last_end").alias("run_end"))
    over = Window.partitionBy("file").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("size_1", F.coalesce(F.sum("run_size").over(over), zero)).withColumn(
        "docs_1", F.coalesce(F.sum("run_docs").over(over), zero))
    runs = runs.withColumn("run_last", F.col("size_1") + F.col("run_end"))
    runs = runs.withColumn("end_1", F.max("run_last").over(over))
    summary = part.join(runs, ["file", "run"]).select(
        "file", "block", (F.col("size_0") + F.col("size_1")).alias("before"), (F.col("docs_0") + F.col("docs_1")).alias("doc"),
        F.coalesce(F.col("size_1") + F.col("end_0"), F.col("end_1"), F.lit(-1)).alias("end"))

    ends = found.select("file", "block", "ends").where(F.size("ends") > 0).join(summary, ["file", "block"])
    begins = F.concat(F.array(F.col("end") + 1), F.transform("ends", lambda e: e + F.col("before") + 1))
    closed = ends.select("file", "doc", "before", "ends", begins.alias("begins")).select(
        "file", "doc", "before", "begins", F.posexplode("ends").alias("k", "e")).select(
        "file", (F.col("doc") + F.col("k")).alias("doc_no"), F.get("begins", "k").alias("start"),
        (F.col("before") + F.col("e") - F.get("begins", "k")).alias("n_tokens"), F.lit(True).alias("closed"))
    tail = runs.groupBy("file").agg(F.sum("run_size").alias("size"), F.sum("run_docs").alias("doc_no"),
                                    (F.coalesce(F.max("run_last"), F.lit(-1)) + 1).alias("start"))
    rest = tail.select("file", "doc_no", "start", (F.col("size") - F.col("start")).alias("n_tokens"),
                       F.lit(False).alias("closed")).where("n_tokens > 0")
    return closed.unionByName(rest)
