"""Procedure-code coverage: which billed codes the equipment reports include, and what they miss.

The fulfillment reports count only core codes (E codes, and L codes other than
L8680). These reports inventory the codes billed over the last 12 months,
size the supply (A), temporary (K) and enteral (B) codes left out, grade them,
and measure how many more patients an expanded code set would reach.

Scale: claim lines are reduced to one row per (procedure, patient key,
location) with a count and date range before the shuffle join to the patient
dimension; distinct patient and facility counts then run on those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.config import DEFAULT_AS_OF
from carelens.functions import rules as R
from carelens.sources.tables import Warehouse

# Prefix categories of the code inventory, by first letter.
PREFIX_CATEGORIES = [
    ("A", "A-Codes (Medical/Surgical Supplies)"),
    ("E", "E-Codes (DME Equipment)"),
    ("K", "K-Codes (Temporary Codes)"),
    ("L", "L-Codes (Prosthetics/Orthotics)"),
    ("B", "B-Codes (Enteral/Parenteral)"),
]

# Equipment keyword categories for excluded codes; the first matching rule wins.
EXCLUDED_CATEGORY_RULES = [
    (["WHEELCHAIR"], "Wheelchair"),
    (["CPAP", "SLEEP"], "Sleep Equipment"),
    (["OXYGEN", "CONCENTRATOR"], "Oxygen Equipment"),
    (["WALKER", "CANE"], "Mobility Aids"),
    (["MASK", "TUBING"], "DME Supplies"),
    (["BATTERY", "CHARGER"], "DME Accessories"),
]

# Keyword categories for K codes; the first matching rule wins.
K_CODE_RULES = [
    (["WHEELCHAIR"], "Wheelchair"),
    (["MOBILITY", "SCOOTER"], "Mobility Device"),
    (["CUSHION", "SEAT"], "Wheelchair Accessory"),
]

# Supply codes known to be equipment supplies (CPAP interfaces, tubing, batteries).
CPAP_SUPPLY_CODES = R.code_range("A", 7030, 7039) + R.code_range("A", 7044, 7046)
HIGH_CONFIDENCE_SUPPLY_CODES = (CPAP_SUPPLY_CODES + ["A4604", "A4605", "A4606", "A4608"]
                                + R.code_range("A", 4611, 4620))
EXPANSION_SUPPLY_CODES = CPAP_SUPPLY_CODES + ["A4604", "A4605", "A4606", "A4608"]
SUPPLY_KEYWORDS = ["CPAP", "MASK", "TUBING", "FILTER", "BATTERY"]
HIGH_PRIORITY_CODES = CPAP_SUPPLY_CODES + R.code_range("A", 4604, 4608)
MEDIUM_PRIORITY_CODES = R.code_range("A", 4611, 4620)


def starts_with_any(code, prefixes) -> "F.Column":
    c = R.col(code)
    cond = None
    for p in prefixes:
        e = c.startswith(p)
        cond = e if cond is None else cond | e
    return cond


def code_usage(claim_txn: DataFrame, dim_procedure: DataFrame, dim_patient: DataFrame | None,
               dim_location: DataFrame | None, as_of=DEFAULT_AS_OF, months: int | None = 12,
               code_filter=None) -> DataFrame:
    """Claim lines per (procedure, patient key, location) with count and date range.

    Lines need a claim id and, when ``months`` is set, a service date after
    as_of's date minus ``months`` months. ``code_filter`` restricts codes
    before the lines are reduced.
    """
    c = claim_txn.where(F.col("claim_id").isNotNull())
    if months is not None:
        c = c.where(F.col("service_date") > R.months_before(as_of, months))
    proc = dim_procedure.select("procedure_key", "procedure_code", "procedure_description")
    if code_filter is not None:
        proc = proc.where(code_filter)
    usage = (c.join(proc, "procedure_key", "inner")
             .groupBy("procedure_key", "procedure_code", "procedure_description", "patient_key", "location_key")
             .agg(F.count(F.lit(1)).alias("n"), F.min("service_date").alias("first_date"),
                  F.max("service_date").alias("last_date")))
    if dim_patient is not None:
        usage = usage.join(dim_patient.select("patient_key", "patient_number"), "patient_key", "left")
    if dim_location is not None:
        usage = usage.join(dim_location.select("location_key", "facility"),
                           "location_key", "left")
    return usage


def per_code(usage: DataFrame, facilities: bool = False) -> DataFrame:
    aggs = [F.sum("n").cast("long").alias("claim_count"),
            F.count_distinct("patient_number").alias("unique_patients")]
    if facilities:
        aggs += [F.count_distinct("facility").alias("unique_facilities"),
                 F.min("first_date").alias("earliest_service_date"),
                 F.max("last_date").alias("latest_service_date")]
    return usage.groupBy("procedure_code", "procedure_description").agg(*aggs)


def inventory(usage: DataFrame) -> DataFrame:
    g = per_code(usage, facilities=True)
    first = F.substring("procedure_code", 1, 1)
    cat = None
    for letter, label in PREFIX_CATEGORIES:
        cat = F.when(first == letter, label) if cat is None else cat.when(first == letter, label)
    return g.select("procedure_code", "procedure_description", "claim_count", "unique_patients",
                    "unique_facilities", "earliest_service_date", "latest_service_date",
                    cat.alias("code_category"),
                    F.coalesce(R.is_core_code("procedure_code"), F.lit(False)).cast("int").alias("currently_included"))


def excluded_volume(usage: DataFrame, min_claims: int = 10) -> DataFrame:
    g = per_code(usage).where(F.col("claim_count") >= min_claims)
    # share of the kept rows only; the total is one row over the (few) code groups
    total = g.agg(F.sum("claim_count").alias("_t"))
    return g.crossJoin(F.broadcast(total)).select(
        "procedure_code", "procedure_description", "claim_count", "unique_patients",
        R.pct("claim_count", "_t").alias("pct_of_excluded_volume"),
        R.first_match("procedure_description", EXCLUDED_CATEGORY_RULES, "Other/Unknown").alias("dme_category"))


def excluded_by_category(usage: DataFrame) -> DataFrame:
    """Codes, claims, patients and share of claims per equipment category; a patient counts once in a category."""
    category = R.first_match("procedure_description", EXCLUDED_CATEGORY_RULES, "Other/Unknown")
    g = usage.groupBy(category.alias("dme_category")).agg(
        F.count_distinct("procedure_code").alias("codes"), F.sum("n").cast("long").alias("claim_count"),
        F.count_distinct("patient_number").alias("unique_patients"))
    # one row per category, so the total is a tiny aggregate
    total = g.agg(F.sum("claim_count").alias("_t"))
    return g.crossJoin(F.broadcast(total)).select(
        "dme_category", "codes", "claim_count", "unique_patients", R.pct("claim_count", "_t").alias("pct_of_excluded_volume"))


def supply_confidence(usage: DataFrame) -> DataFrame:
    g = per_code(usage)
    desc = F.upper("procedure_description")
    likely = None
    for kw in SUPPLY_KEYWORDS:
        e = F.coalesce(desc.contains(kw), F.lit(False))
        likely = e if likely is None else likely | e
    grade = (F.when(R.in_codes("procedure_code", HIGH_CONFIDENCE_SUPPLY_CODES), "High Confidence DME")
             .when(likely, "Likely DME Supply").otherwise("Review Required"))
    return g.groupBy(grade.alias("dme_confidence")).agg(
        F.count(F.lit(1)).alias("code_count"),
        F.sum("claim_count").cast("long").alias("total_claims"),
        F.sum("unique_patients").cast("long").alias("total_patients"))


def mobility(usage: DataFrame, min_claims: int = 5) -> DataFrame:
    g = per_code(usage).where(F.col("claim_count") >= min_claims)
    return g.select("procedure_code", "procedure_description", "claim_count", "unique_patients",
                    R.first_match("procedure_description", K_CODE_RULES, "Other K-Code").alias("k_code_category"))


def _wheelchair_k(code, desc):
    return R.col(code).startswith("K") & F.coalesce(F.upper(R.col(desc)).contains("WHEELCHAIR"), F.lit(False))


def in_expanded_set() -> "F.Column":
    """Core code, known supply code, or wheelchair code of a row with ``procedure_code`` and its description."""
    return (F.coalesce(R.is_core_code("procedure_code"), F.lit(False)) | R.in_codes("procedure_code", EXPANSION_SUPPLY_CODES)
            | F.coalesce(_wheelchair_k("procedure_code", "procedure_description"), F.lit(False)))


def expansion(usage: DataFrame) -> DataFrame:
    current = F.coalesce(R.is_core_code("procedure_code"), F.lit(False))
    expanded = in_expanded_set()
    agg = usage.agg(
        F.count_distinct(F.when(current, F.col("patient_number"))).alias("patients_with_current_codes"),
        F.count_distinct(F.when(expanded, F.col("patient_number"))).alias("patients_with_expanded_codes"))
    add = F.col("patients_with_expanded_codes") - F.col("patients_with_current_codes")
    return agg.select("patients_with_current_codes", "patients_with_expanded_codes",
                      add.alias("additional_patients"),
                      R.pct(add, "patients_with_current_codes").alias("pct_increase"))


def priorities(usage: DataFrame, top: int = 25) -> DataFrame:
    g = usage.groupBy("procedure_code", "procedure_description").agg(F.sum("n").cast("long").alias("claim_count"))
    code = F.col("procedure_code")
    priority = (F.when(F.col("claim_count") < 10, "low")
                .when(R.in_codes(code, HIGH_PRIORITY_CODES)
                      | F.coalesce(_wheelchair_k("procedure_code", "procedure_description"), F.lit(False)), "high")
                .when(R.in_codes(code, MEDIUM_PRIORITY_CODES) | code.startswith("B") | code.startswith("A"), "medium")
                .otherwise("low"))
    order = [F.col("claim_count").desc(), code.asc_nulls_first(), F.col("procedure_description").asc_nulls_first()]
    top_rows = g.orderBy(*order).limit(top)
    return top_rows.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                           "procedure_code", "procedure_description", "claim_count", priority.alias("priority"))


def governed(claim_txn: DataFrame, dim_procedure: DataFrame, code_ref: DataFrame) -> DataFrame:
    """Claim lines whose code is included and in effect on the service date.

    The reference list is folded to one array of effective periods per code and
    broadcast, so every claim line is tested in place with no shuffle.
    """
    periods = (code_ref.where(F.col("include_in_analysis"))
               .groupBy("code").agg(F.collect_list(F.struct("effective_date", "expiration_date", "category"))
                                    .alias("_periods")))
    proc = dim_procedure.select("procedure_key", "procedure_code")
    c = (claim_txn.select("txn_id", "claim_id", "patient_key", "procedure_key", "service_date")
         .join(proc, "procedure_key", "inner")
         .join(periods, F.col("procedure_code") == F.col("code"), "inner"))
    sd = F.col("service_date")
    live = F.filter("_periods", lambda p: (p["effective_date"] <= sd)
                    & (p["expiration_date"].isNull() | (p["expiration_date"] >= sd)))
    return (c.withColumn("_live", live).where(F.size("_live") > 0)
            .select("txn_id", "claim_id", "patient_key", "service_date", "procedure_code",
                    F.array_max(F.transform("_live", lambda p: p["category"])).alias("category")))


def approx_counts(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    return usage.groupBy("procedure_code").agg(
        F.sum("n").cast("long").alias("claim_count"),
        F.approx_count_distinct("patient_number", rsd).alias("approx_patients"),
        F.approx_count_distinct("facility", rsd).alias("approx_facilities"))


# ---------------------------------------------------------------- jobs on a source folder
INVENTORY_PREFIXES = ["E", "A", "K", "B"]
EXCLUDED_PREFIXES = ["A", "K", "B"]


def _usage(spark, source_dir, as_of, code_filter, location=False, months=12):
    w = Warehouse(spark, source_dir)
    return code_usage(w.claim_txn, w.dim_procedure, w.dim_patient, w.dim_location if location else None,
                      as_of, months, code_filter)


def code_inventory(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Core, supply, temporary and enteral codes billed in 12 months: volume, patients, facilities, dates."""
    f = starts_with_any("procedure_code", INVENTORY_PREFIXES) | R.is_core_code("procedure_code")
    return inventory(_usage(spark, source_dir, as_of, f, location=True))


def excluded_code_volume(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, min_claims: int = 10) -> DataFrame:
    """Excluded A, K and B codes with enough claims, their share of excluded volume and a keyword category."""
    return excluded_volume(_usage(spark, source_dir, as_of, starts_with_any("procedure_code", EXCLUDED_PREFIXES)),
                           min_claims)


def excluded_volume_by_category(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Claim volume that the core code set leaves out, per equipment category."""
    return excluded_by_category(_usage(spark, source_dir, as_of, starts_with_any("procedure_code", EXCLUDED_PREFIXES)))


def supply_code_confidence(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """A codes graded by how surely they are equipment supplies, with totals per grade."""
    return supply_confidence(_usage(spark, source_dir, as_of, F.col("procedure_code").startswith("A")))


def mobility_code_breakdown(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, min_claims: int = 5) -> DataFrame:
    """K codes with enough claims, their patients and a wheelchair or mobility category."""
    return mobility(_usage(spark, source_dir, as_of, F.col("procedure_code").startswith("K")), min_claims)


def code_expansion_impact(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Patients reached by the current core code set and by the expanded set, and the increase."""
    return expansion(_usage(spark, source_dir, as_of, None))


def code_priorities(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, top: int = 25) -> DataFrame:
    """The ``top`` excluded codes by 12-month volume with an inclusion priority."""
    w = Warehouse(spark, source_dir)
    usage = code_usage(w.claim_txn, w.dim_procedure, None, None, as_of, 12,
                       starts_with_any("procedure_code", EXCLUDED_PREFIXES))
    return priorities(usage, top)


def governed_code_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim lines whose code is included and in effect on the service date in the code reference."""
    w = Warehouse(spark, source_dir)
    return governed(w.claim_txn, w.dim_procedure, w.code_ref)


def approx_code_patient_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct patients and facilities per code over the whole claim history."""
    w = Warehouse(spark, source_dir)
    c = (w.claim_txn.where(F.col("claim_id").isNotNull())
         .groupBy("procedure_key", "patient_key", "location_key").agg(F.count(F.lit(1)).alias("n")))
    proc = w.dim_procedure.select("procedure_key", "procedure_code")
    usage = (c.join(proc, "procedure_key", "left")
             .join(w.dim_patient.select("patient_key", "patient_number"), "patient_key", "left")
             .join(w.dim_location.select("location_key", "facility"), "location_key", "left"))
    return approx_counts(usage)
