"""Patient identity across the clinical system and the billing warehouse.

* :func:`resolve_patient_identity` matches each clinical patient to a billing
  patient by tiered rules (exact MRN, birth date + last name, SSN, fuzzy name
  within a birth date) and sends the rest to an exception queue.
* :func:`patient_identity_clusters` groups records tied together by the
  crosswalk and shared person ids, exposing merged and conflicting identities
  (person contraction, then label propagation over the merged persons only).
* :func:`record_linkage_weights` estimates Fellegi-Sunter agreement weights
  for the identifying fields.

The exact tiers join each patient to one aggregated row per key (least and
greatest billing key), so a popular birth date or a placeholder MRN never
produces candidate pairs. The fuzzy tier runs only for patients the exact
tiers leave open, through the segment filter of
:func:`carelens.operators.text.edit_candidates`. No SSN reaches any output.
"""

from __future__ import annotations

import decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.config import DEFAULT_AS_OF, result_dir
from carelens.functions import rules as R
from carelens.operators.graph import min_label_components
from carelens.operators.text import edit_candidates
from carelens.plans import linkage
from carelens.plans.loads import crosswalk_after_changes
from carelens.sources.snapshots import materialize, read_snapshot
from carelens.sources.tables import Warehouse

D = decimal.Decimal
# Tiers in order: (method, confidence). The fuzzy tier allows this many edits.
TIERS = [("Exact_MRN", D("1.00")), ("DOB_Name", D("0.80")), ("SSN", D("0.80")), ("Fuzzy_Match", D("0.50"))]
FUZZY_EDITS = 2
TASK_ROWS = 200_000  # patient records that a task matches at a time, about


def _full_name(first, last):
    return R.norm_name(F.concat(R.col(first), F.lit(" "), R.col(last)))


def _exact_tier(patients: DataFrame, billing: DataFrame, p_keys, b_keys, tier: int, parts: int) -> DataFrame:
    """Patients with the least and greatest billing key that agree in the given fields."""
    names = [f"_k{i}" for i in range(len(b_keys))]
    p, b = (rows.select(ident, *[c.alias(n) for c, n in zip(keys, names)]).dropna(subset=names).repartition(parts, *names)
            for rows, ident, keys in ((patients, "patient_id", p_keys), (billing, "patient_key", b_keys)))
    keys = b.groupBy(*names).agg(F.min("patient_key").alias("first_key"), F.max("patient_key").alias("last_key"))
    return p.join(keys, names, "inner").select("patient_id", F.lit(tier).alias("tier"), "first_key", "last_key")


def _fuzzy_tier(open_p: DataFrame, billing: DataFrame, max_edits: int, parts: int) -> DataFrame:
    """Birth dates and names of open patients with the least and greatest billing key of a similar name.

    Every distinct name of a birth date is compared once, however many records bear it. The few open names
    are the side that is cut at every shifted position; a billing name gives only its own segments.
    """
    names = open_p.select("dob", "_full", F.struct("dob", "_full").alias("person")).distinct()
    billed = (billing.where(F.col("dob").isNotNull() & F.col("_full").isNotNull())
              .join(open_p.select("dob").distinct(), "dob", "left_semi").repartition(parts, "dob", "_full").groupBy("dob", "_full")
              .agg(F.struct(F.min("patient_key").alias("first"), F.max("patient_key").alias("last")).alias("keys")))
    pairs = edit_candidates(billed, names, "keys", "person", "_full", "_full", max_edits, ["dob"])
    return (pairs.groupBy("person").agg(F.min("keys.first").alias("first_key"), F.max("keys.last").alias("last_key"))
            .select("person.*", F.lit(len(TIERS)).alias("tier"), "first_key", "last_key"))


def resolve(patient: DataFrame, dim_patient: DataFrame, max_edits: int = FUZZY_EDITS) -> DataFrame:
    p = patient.select("patient_id", "mrn", "dob", "ssn", R.norm_name("last_name").alias("_last"),
                       _full_name("first_name", "last_name").alias("_full"))
    b = dim_patient.select("patient_key", "patient_number", "dob", "ssn", R.norm_name("last_name").alias("_last"),
                           _full_name("first_name", "last_name").alias("_full"))
    # the number of parts follows the number of records, so that a task's memory doesn't
    parts = (patient.count() + dim_patient.count()) // TASK_ROWS + 1
    t1 = _exact_tier(p, b, [F.col("mrn")], [F.col("patient_number")], 1, parts)
    t2 = _exact_tier(p, b, [F.col("dob"), F.col("_last")], [F.col("dob"), F.col("_last")], 2, parts)
    t3 = _exact_tier(p, b, [F.col("ssn")], [F.col("ssn")], 3, parts)
    # one row per patient before the patients are joined, so that no task sorts every tier at once
    hits = t1.unionByName(t2).unionByName(t3).repartition(parts, "patient_id").groupBy("patient_id").agg(*[
        f(F.when(F.col("tier") == i, F.col(key))).alias(f"{key}{i}")
        for i in (1, 2, 3) for f, key in ((F.min, "first_key"), (F.max, "last_key"))])
    best = F.coalesce(*[F.when(F.col(f"first_key{i}").isNotNull(), F.struct(
        F.lit(i).alias("tier"), F.col(f"first_key{i}").alias("first_key"), F.col(f"last_key{i}").alias("last_key")))
        for i in (1, 2, 3)])
    exact = p.select("patient_id", "dob", "_full").repartition(parts, "patient_id").join(
        hits.select("patient_id", best.alias("_best")), "patient_id", "left")
    exact = materialize(exact.select("patient_id", "dob", "_full", "_best.*"), "exact_identities")
    is_open = F.col("tier").isNull() & F.col("dob").isNotNull() & F.col("_full").isNotNull()
    open_p = exact.where(is_open).select("patient_id", "dob", "_full")
    fuzzy = open_p.join(_fuzzy_tier(open_p, b, max_edits, parts), ["dob", "_full"], "left")
    j = exact.where(~is_open).unionByName(fuzzy)
    method, conf = (F.coalesce(*[F.when(F.col("tier") == i, F.lit(t[n])) for i, t in enumerate(TIERS, start=1)])
                    for n in (0, 1))
    out = j.select("patient_id", F.col("first_key").alias("billing_patient_key"),
                   F.coalesce(method, F.lit("Exception")).alias("match_method"),
                   conf.cast("decimal(3,2)").alias("match_confidence"),
                   F.when(F.col("last_key") > F.col("first_key"), 1).otherwise(0).cast("int").alias("multiple"))
    flagged = F.col("match_method").isin("Fuzzy_Match", "Exception") | (F.col("multiple") == 1)
    return out.select("*", flagged.cast("int").alias("flagged"))


def missing_mappings(patient: DataFrame, dim_patient: DataFrame, patient_xwalk: DataFrame,
                     kept: DataFrame) -> DataFrame:
    """Clinical patients without a mapping in ``kept``, with the one that :func:`resolve` finds for them.

    ``billing_patient_id`` is null where there is none, or where its mapping was deleted before: a rejected
    mapping does not return by itself, and no second choice takes its place.
    """
    source = F.col("patient_id").cast("string")
    unmapped = patient.join(kept.select("source_patient_id").distinct(), source == F.col("source_patient_id"), "left_anti")
    seen = patient_xwalk.select("source_patient_id", F.col("billing_patient_id").alias("_seen")).distinct()
    numbers = dim_patient.groupBy(F.col("patient_key").alias("_key")).agg(F.max("patient_number").alias("billing_mrn"))
    found = resolve(unmapped, dim_patient).withColumn("source_patient_id", source)
    # a pair that the history names but that isn't kept was deleted
    found = found.join(seen, (found["source_patient_id"] == seen["source_patient_id"])
                       & (found["billing_patient_key"] == seen["_seen"]), "left").drop(seen["source_patient_id"])
    found = found.withColumn("billing_patient_id", F.when(F.col("_seen").isNull(), F.col("billing_patient_key")))
    return (found.join(unmapped.select("patient_id", F.col("mrn").alias("source_mrn")), "patient_id")
            .join(numbers, F.col("billing_patient_id") == F.col("_key"), "left")
            .select("source_patient_id", "billing_patient_id", "source_mrn", "billing_mrn", "match_method",
                    "match_confidence", F.col("flagged").alias("needs_review")).distinct())


def identity_graph(patient_xwalk: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Node, cluster and cluster sizes for every record tied to another one.

    Records of one person are contracted to their least key (one aggregate).
    Only where a clinical patient maps to records of several persons do those
    persons merge; that much smaller graph of person heads goes through
    minimum-label propagation. Every component contains a billing key, and its
    least billing key is the least head, which becomes the cluster id.
    """
    src_id = F.col("source_patient_id").try_cast("long")
    xw = (patient_xwalk.where(F.col("active") & src_id.isNotNull() & F.col("billing_patient_id").isNotNull())
          .select(src_id.alias("source_id"), F.col("billing_patient_id").alias("patient_key")).distinct())
    persons = dim_patient.where(F.col("person_id").isNotNull()).select("person_id", "patient_key").distinct()
    groups = persons.groupBy("person_id").agg(F.min("patient_key").alias("head"), F.count(F.lit(1)).alias("_n"))
    head_of = persons.join(groups, "person_id").select("patient_key", "head", "_n")
    # billing nodes: keys in the crosswalk, and keys sharing a person with another key
    billing = (xw.select("patient_key")
               .unionByName(head_of.where(F.col("_n") > 1).select("patient_key")).distinct()
               .join(head_of.select("patient_key", "head"), "patient_key", "left")
               .select("patient_key", F.coalesce("head", "patient_key").alias("head")))
    billing = materialize(billing, "identity_heads")
    src_heads = xw.join(billing, "patient_key").select("source_id", "head").distinct()
    first = src_heads.groupBy("source_id").agg(F.min("head").alias("_h0"))
    merges = (src_heads.join(first, "source_id").where(F.col("head") != F.col("_h0"))
              .select(F.col("_h0").cast("string").alias("src"), F.col("head").cast("string").alias("dst")))
    merges = materialize(merges, "identity_merges")
    heads = billing.select("head").distinct()
    if merges.limit(1).count() > 0:
        seeds = (merges.select(F.col("src").alias("node")).unionByName(merges.select(F.col("dst").alias("node")))
                 .distinct().select("node", F.col("node").cast("long").alias("label")))
        comp = min_label_components(merges, seeds, label_node=lambda label: label.cast("string"))
        comp = comp.select(F.col("node").cast("long").alias("head"), F.col("label").alias("cluster_id"))
        head_label = heads.join(comp, "head", "left").select(
            "head", F.coalesce("cluster_id", "head").alias("cluster_id"))
    else:
        head_label = heads.select("head", F.col("head").alias("cluster_id"))
    b_nodes = billing.join(head_label, "head").select(
        F.lit("billing").alias("node_type"), F.col("patient_key").alias("node_id"), "cluster_id")
    s_nodes = first.join(head_label, F.col("_h0") == F.col("head")).select(
        F.lit("source").alias("node_type"), F.col("source_id").alias("node_id"), "cluster_id")
    nodes = b_nodes.unionByName(s_nodes)
    sizes = nodes.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"),
                                            F.count_if(F.col("node_type") == "billing").alias("billing_keys"))
    return nodes.join(sizes, "cluster_id").select("node_type", "node_id", "cluster_id", "cluster_size",
                                                  "billing_keys")


# Links found by a number alone, so that they don't favour records whose names or birth dates agree.
INDEPENDENT_METHODS = ("Exact_MRN", "SSN")


def linkage_weights(patient: DataFrame, dim_patient: DataFrame, patient_phone: DataFrame, patient_xwalk: DataFrame,
                    min_confidence=D("0.80")) -> DataFrame:
    """Fellegi-Sunter m and u probabilities and log2 weights per identifying field.

    m = agreement rate among active crosswalk pairs at or above ``min_confidence``
    that were found without the compared fields;
    u = chance agreement of a random clinical and billing record, computed
    exactly from value frequencies (sum over values of count_src * count_billing,
    over the product of the record counts), so no record pairs are formed. A
    field without linked pairs or values has null probabilities and weights.
    """
    links = (patient_xwalk.where(F.col("active") & (F.col("match_confidence") >= F.lit(D(str(min_confidence))))
                                 & F.col("match_method").isin(*INDEPENDENT_METHODS))
             .select(F.col("source_patient_id").alias("_sid"), F.col("billing_patient_id").alias("patient_key"))
             .distinct())
    src = linkage.clinical_records(patient).withColumn("_sid", F.col("patient_id").cast("string"))
    billing = linkage.billing_records(dim_patient, patient_phone)
    rows = None
    for name in linkage.FIELDS:
        s = src.select("_sid", F.col(name).alias("_v"))
        b = billing.select("patient_key", F.col(name).alias("_w"))
        linked = links.join(s, "_sid").join(b, "patient_key")
        m = linked.where(F.col("_v").isNotNull() & F.col("_w").isNotNull()).agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_if(F.col("_v") == F.col("_w")).alias("_agree"))
        sv = s.where(F.col("_v").isNotNull()).groupBy("_v").agg(F.count(F.lit(1)).alias("_cs"))
        bv = b.where(F.col("_w").isNotNull()).groupBy(F.col("_w").alias("_v")).agg(F.count(F.lit(1)).alias("_cb"))
        chance = sv.join(bv, "_v").agg(F.sum(F.col("_cs").cast("double") * F.col("_cb")).alias("_same"))
        ns = sv.agg(F.sum("_cs").cast("double").alias("_ns"))
        nb = bv.agg(F.sum("_cb").cast("double").alias("_nb"))
        row = (m.crossJoin(chance).crossJoin(ns).crossJoin(nb)
               .select(F.lit(name).alias("field"), "pairs",
                       F.try_divide("_agree", "pairs").alias("m_prob"),
                       F.try_divide(F.coalesce("_same", F.lit(0.0)), F.col("_ns") * F.col("_nb")).alias("u_prob")))
        rows = row if rows is None else rows.unionByName(row)
    m, u = F.col("m_prob"), F.col("u_prob")
    return rows.select("field", "pairs", "m_prob", "u_prob",
                       F.when((m > 0) & (u > 0), F.log2(m / u)).alias("agree_weight"),
                       F.when((m < 1) & (u < 1), F.log2((1 - m) / (1 - u))).alias("disagree_weight"))


# ---------------------------------------------------------------- jobs on a source folder
def resolve_patient_identity(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Resolved identities; flagged rows are also written as the manual-review queue."""
    w = Warehouse(spark, source_dir)
    root = output_dir or result_dir(spark, "identity_resolution", source_dir)
    resolve(w.patient, w.dim_patient).write.mode("overwrite").parquet(f"{root}/resolved")
    out = read_snapshot(spark, f"{root}/resolved")
    out.where(F.col("flagged") == 1).write.mode("overwrite").parquet(f"{root}/review_queue")
    return out


def patient_crosswalk_refresh(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                              output_dir: str | None = None) -> DataFrame:
    """Weekly crosswalk: valid mappings stay, those to vanished billing patients go, unmapped patients are matched.

    Stores the new crosswalk, the patients left without a mapping (``exceptions``)
    and the added mappings that a person should check (``review_queue``).
    """
    w = Warehouse(spark, source_dir)
    root = output_dir or result_dir(spark, "crosswalk_refresh", source_dir)
    billed = w.dim_patient.select(F.col("patient_key").alias("billing_patient_id")).distinct()
    kept = materialize(crosswalk_after_changes(w.patient_xwalk).join(billed, "billing_patient_id", "left_semi"), "kept_mappings")
    missing = materialize(missing_mappings(w.patient, w.dim_patient, w.patient_xwalk, kept), "missing_mappings")
    mapped = F.col("billing_patient_id").isNotNull()
    added = missing.where(mapped).withColumns({"source_system": F.lit(None).cast("string"), "last_updated": R.ts_literal(as_of),
                                               "origin": F.lit("added")})
    columns = ["source_patient_id", "billing_patient_id", "source_mrn", "billing_mrn", "match_method", "match_confidence",
               "source_system", "last_updated", "origin", "needs_review"]
    rows = kept.withColumns({"origin": F.lit("kept"), "needs_review": F.lit(0)}).select(*columns).unionByName(added.select(*columns))
    rows.write.mode("overwrite").parquet(f"{root}/crosswalk")
    missing.where(~mapped).select("source_patient_id", "source_mrn").write.mode("overwrite").parquet(f"{root}/exceptions")
    added.where(F.col("needs_review") == 1).select(*columns).write.mode("overwrite").parquet(f"{root}/review_queue")
    return read_snapshot(spark, f"{root}/crosswalk")


def patient_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clinical and billing records tied together by the crosswalk and shared person ids, with cluster sizes."""
    w = Warehouse(spark, source_dir)
    return identity_graph(w.patient_xwalk, w.dim_patient)


def record_linkage_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agreement weights of name, birth-date and phone fields for scoring fuzzy identity matches."""
    w = Warehouse(spark, source_dir)
    return linkage_weights(w.patient, w.dim_patient, w.patient_phone, w.patient_xwalk)
