"""Reports of the training-data operators over the tables of a source folder.

Each function takes the session and the folder, runs an operator with its
production settings over a whole table, and returns one row per document, page
or vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import exact_copies, licenses, manifest, mixture, secrets, sharding, toxicity, url_filter, vectors, whitening
from carelens.llm import decontamination as leaks
from carelens.llm import minhash
from carelens.sources.tables import table_path

TOXIC_FROM = 0.3

# host, start of the path, action
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow"))


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by certain kind, a digest of the certain spans, and all spans."""
    docs = _read(spark, folder, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    certain = F.filter("found", lambda s: s["kind"].isin(*secrets.BASE_KINDS))

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id", *map(count, secrets.BASE_KINDS),
                       F.sha2(secrets.span_list(certain).cast("binary"), 256).alias("base_sha256"),
                       secrets.span_list(F.col("found")).alias("spans"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of all words, at most two epochs of a source, takes from each document."""
    docs = _read(spark, folder, "documents").select("doc_id", "source", mixture.word_count(F.col("text")).alias("size"))
    plan = mixture.mixing_plan(docs, mixture.repeating_weights(docs, "source", (5, 2, 1)), "doc_id", "source", "size")
    return mixture.with_copies(docs, plan, "doc_id", "source").select(
        "doc_id", "size", F.col("mix.source_size").alias("source_size"), F.col("mix.target").alias("target"),
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences per document: words, places of phrases that name a licence, and the labels of all templates met."""
    found = _read(spark, folder, "documents").select("doc_id", licenses.license_matches(F.col("text")).alias("m"))
    both = F.array_sort(F.array_union("m.phrase_labels", "m.notice_labels"))
    return found.select("doc_id", "m.n_words", F.size("m.places").cast("long").alias("n_base"),
                        F.array_min("m.places").alias("first_word"), F.array_max("m.places").alias("last_word"),
                        F.array_join("m.phrase_labels", ",").alias("base_labels"), F.array_join(both, ",").alias("labels"),
                        "m.score")


def _held_out() -> Column:
    """A quarter of the documents that the classifier never learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    marked = _read(spark, folder, "labels").where(~_held_out()).select("doc_id", "toxic")
    return toxicity.train_toxicity(docs.join(marked, "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a classifier fitted on three quarters of the labelled ones."""
    model = toxicity_model(spark, folder)
    scored = _read(spark, folder, "documents").select("doc_id", _held_out().alias("held_out"),
                                                      model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an exact or edited copy of a benchmark item, with the alignment's score."""
    return leaks.benchmark_copies(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word runs, and the one to keep of each."""
    return minhash.near_duplicates(_read(spark, folder, "documents"), words=4).withColumnRenamed("id", "doc_id")


def curve_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Eight equal shards of the documents along a curve through source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, folder, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.curve_shards(docs, ["source", "lang", "size"], "doc_id", 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "curve")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page, by host and path rules and by the page's aliases."""
    listed = (F.struct(*(F.lit(v).alias(n) for n, v in zip(("host", "path", "action"), r))) for r in URL_RULES)
    rules = spark.range(1).select(F.inline(F.array(*listed)))
    return url_filter.judge_urls(_read(spark, folder, "pages"), rules).withColumnRenamed("id", "page_id")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return vectors.vector_duplicates(_read(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four components of greatest variance, scaled to unit variance."""
    rows = _read(spark, folder, "embeddings")
    fitted = whitening.fit_whitening(rows)
    return fitted.project(rows).select(
        F.col("id").alias("vec_id"), "component", F.lit(fitted.n).cast("long").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"), "whitened", "explained",
        F.lit(fitted.identity_error).cast("double").alias("identity_error"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts, whatever the case of A-Z, and the one to keep of each group."""
    return exact_copies.exact_copies(_read(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proofs of all documents, tried on a fifth of them with their text in lower case."""
    docs = _read(spark, folder, "documents")
    altered = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    text = F.when(altered, exact_copies.lower_ascii(F.col("text"))).otherwise(F.col("text"))
    return manifest.merkle_manifest(docs, "doc_id", "source", manifest.record_digest(*rest, F.col("text")),
                                    manifest.record_digest(*rest, text)).withColumnRenamed("id", "doc_id")
