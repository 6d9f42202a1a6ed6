"""Equipment-order fulfillment reports: was an equipment order filled by a billed claim?

The detail report rolls last year's equipment orders up to one row per link key
(facility state + MRN) and last year's eligible claims up to one row per billing
patient number, then links the two. The summary turns that into ordered and
filled flags per patient. Rollup columns are independent maxima, so one output
row may mix values of different orders; :func:`latest_claim_per_patient` gives
the code of the truly latest claim instead.

Scale notes: both rollups pre-aggregate before their shuffle join to the patient
dimension (orders per patient and facility, claims per patient key), so a
placeholder patient that owns a large share of rows reaches the join as a
handful of rows instead of millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.config import DEFAULT_AS_OF, as_timestamp
from carelens.functions import rules as R
from carelens.sources.snapshots import materialize
from carelens.sources.stored import StoredTable
from carelens.sources.tables import Warehouse

ORDER_TYPE_EQUIPMENT = "DMEPOS"


# ---------------------------------------------------------------- order side
def equipment_orders(order_log: DataFrame, as_of, months: int) -> DataFrame:
    """Equipment order lines whose order day is after as_of's date minus ``months``.

    The boundary day is excluded and unreadable order dates never qualify. An
    order log that has its ``order_day`` already is not parsed again.
    """
    parsed = order_log if "order_day" in order_log.columns else order_log.withColumn("order_day", R.order_day("order_date"))
    return (parsed
            .where((F.col("order_type") == ORDER_TYPE_EQUIPMENT)
                   & (F.col("order_day") > R.months_before(as_of, months))))


def order_rollup(order_log: DataFrame, patient: DataFrame, facility: DataFrame,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per order link key with independent maxima of order, patient and facility columns."""
    orders = equipment_orders(order_log, as_of, 12)
    # Pre-aggregate per (patient, facility): the link key depends only on these
    # two, and a maximum of maxima is the maximum.
    per_pf = orders.groupBy("patient_id", "facility_id").agg(
        F.max("provider_name").alias("provider_name"),
        F.max("order_number").alias("order_number"),
        F.max("order_name").alias("order_name"),
        F.max("order_date").alias("order_date"),
    )
    pat = patient.select(
        "patient_id", "mrn",
        R.full_name("first_name", "last_name").alias("patient_name"),
        F.col("preferred_phone_number").alias("preferred_number"),
        F.col("preferred_phone").alias("phone_type"),
        F.col("ok_to_leave_detailed_message").alias("message_ok"))
    fac = facility.select(
        "facility_id", "facility_state", F.col("name").alias("facility_name"))
    joined = (per_pf.join(pat, "patient_id", "left").join(fac, "facility_id", "left")
              .withColumn("link_key", R.link_key("facility_state", "mrn")))
    return joined.groupBy("link_key").agg(
        F.max("facility_state").alias("facility_state"),
        F.max("facility_name").alias("facility_name"),
        F.max("provider_name").alias("provider_name"),
        F.max("mrn").alias("patient_number"),
        F.max("patient_name").alias("patient_name"),
        F.max("preferred_number").alias("preferred_number"),
        F.max("phone_type").alias("phone_type"),
        F.max("message_ok").alias("message_ok"),
        F.max("order_number").alias("order_number"),
        F.max("order_name").alias("order_name"),
        F.max("order_date").alias("order_date"),
    )


# ---------------------------------------------------------------- claim side
def eligible_claim_lines(claim_txn: DataFrame, dim_location: DataFrame, dim_procedure: DataFrame,
                         as_of) -> DataFrame:
    """Claim lines with a claim id, service on or after as_of - 12 months, a core code
    and an active region. Patient eligibility is applied after pre-aggregation."""
    cutoff = R.months_before(as_of, 12)
    proc = dim_procedure.where(R.is_core_code("procedure_code")).select("procedure_key", "procedure_code")
    loc = dim_location.where(F.col("region_active") == 1).select(
        "location_key", F.col("state").alias("loc_state"), F.col("facility").alias("loc_facility"))
    return (claim_txn
            .where(F.col("claim_id").isNotNull() & (F.col("service_date") >= cutoff))
            .join(proc, "procedure_key", "inner")
            .join(loc, "location_key", "inner"))


def living_patients(dim_patient: DataFrame) -> DataFrame:
    return dim_patient.where(R.is_alive("is_deceased")).select("patient_key", "patient_number")


def claim_rollup(claim_txn: DataFrame, dim_patient: DataFrame, dim_location: DataFrame,
                 dim_procedure: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per billing patient number with maxima of state, facility, code and service date."""
    lines = eligible_claim_lines(claim_txn, dim_location, dim_procedure, as_of)
    per_key = lines.groupBy("patient_key").agg(
        F.max("loc_state").alias("facility_state"),
        F.max("loc_facility").alias("facility"),
        F.max("procedure_code").alias("latest_procedure_code"),
        F.max("service_date").alias("latest_service_date"))
    return (per_key.join(living_patients(dim_patient), "patient_key", "inner")
            .groupBy("patient_number").agg(
                F.max("facility_state").alias("facility_state"),
                F.max("facility").alias("facility"),
                F.max("latest_procedure_code").alias("latest_procedure_code"),
                F.max("latest_service_date").alias("latest_service_date")))


def latest_claim(claim_txn: DataFrame, dim_patient: DataFrame, dim_location: DataFrame,
                 dim_procedure: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Code, state and facility of each patient's latest eligible claim (same transaction)."""
    lines = eligible_claim_lines(claim_txn, dim_location, dim_procedure, as_of)
    pick = F.struct("service_date", "procedure_code", "txn_id", "loc_state", "loc_facility")
    per_key = lines.groupBy("patient_key").agg(F.max(pick).alias("best"))
    best = (per_key.join(living_patients(dim_patient), "patient_key", "inner")
            .groupBy("patient_number").agg(F.max("best").alias("best")))
    return best.select(
        "patient_number",
        F.col("best.service_date").alias("latest_service_date"),
        F.col("best.procedure_code").alias("latest_code"),
        F.col("best.loc_state").alias("facility_state"),
        F.col("best.loc_facility").alias("facility"))


# ---------------------------------------------------------------- linked report
DETAIL_COLUMNS = ["facility_state", "facility_name", "provider_name", "patient_name", "patient_number",
                  "preferred_number", "phone_type", "message_ok", "order_number", "order_name",
                  "order_date"]


def details(orders: DataFrame, claims: DataFrame) -> DataFrame:
    """Every order rollup row with the linked claim rollup's code; dates are not compared."""
    c = claims.select(R.link_key("facility_state", "patient_number").alias("_ck"),
                      F.col("latest_procedure_code").alias("cpt_product"))
    j = orders.join(c, orders["link_key"] == c["_ck"], "left")
    return j.select(
        *[orders[x] for x in DETAIL_COLUMNS],
        F.lit(None).cast("date").alias("service_from"),
        F.lit(None).cast("date").alias("service_to"),
        F.lit(None).cast("string").alias("coverage_type"),
        F.col("cpt_product"),
        F.lit(None).cast("string").alias("cpt_product_description"))


SUMMARY_KEYS = ["facility_state", "facility_name", "provider_name", "patient_name", "patient_number"]


def summary(detail_rows: DataFrame) -> DataFrame:
    """Ordered and filled flags per state, facility, provider, patient name and number."""
    return detail_rows.groupBy(*SUMMARY_KEYS).agg(
        F.max(F.col("order_number").isNotNull().cast("int")).alias("dme_ordered"),
        F.max(F.col("cpt_product").isNotNull().cast("int")).alias("dme_filled"))


def rates(summary_rows: DataFrame) -> DataFrame:
    """Filled over ordered by state, facility and provider with subtotals and a grand total."""
    sums = [F.coalesce(F.sum(c).cast("long"), F.lit(0)).alias(n)
            for c, n in (("dme_ordered", "ordered"), ("dme_filled", "filled"))]
    names = ["facility_state", "facility_name", "provider_name"]
    by_group = summary_rows.rollup(*names).agg(*sums, F.grouping_id().alias("_gid")).where("_gid < 7")
    # an empty input has no groups, but still a grand total
    total = summary_rows.agg(*sums).select(*(F.lit(None).cast("string").alias(n) for n in names), "ordered", "filled",
                                           F.lit(7).alias("_gid"))
    g = by_group.unionByName(total)
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return g.select(level.cast("int").alias("level"), "facility_state", "facility_name",
                    "provider_name", "ordered", "filled",
                    R.pct("filled", "ordered").alias("fill_rate_pct"))


def timing(orders: DataFrame, claims: DataFrame) -> DataFrame:
    """Linked rollup rows and those whose claim service date precedes the order day."""
    c = claims.select(R.link_key("facility_state", "patient_number").alias("_ck"),
                      "latest_service_date")
    j = orders.join(c, orders["link_key"] == c["_ck"], "inner")
    return j.agg(
        F.count(F.lit(1)).alias("linked_rows"),
        F.count_if(F.col("latest_service_date") < R.order_day("order_date")).alias("timing_violations"))


def denials(claim_txn: DataFrame) -> DataFrame:
    """Denied lines, claims and amounts by denial reason and category, with share of lines."""
    g = (claim_txn.where(F.col("line_status") == "Denied")
         .groupBy("denial_reason", "denial_category")
         .agg(F.count(F.lit(1)).alias("denied_lines"),
              F.count_distinct("claim_id").alias("denied_claims"),
              F.sum("amount").cast("decimal(30,2)").alias("denied_amount")))
    # the share runs over the (small) set of reason and category groups
    return (g.withColumn("_t", F.sum("denied_lines").over(Window.partitionBy()))
            .select("denial_reason", "denial_category", "denied_lines", "denied_claims",
                    "denied_amount", R.pct("denied_lines", "_t").alias("share_pct")))


# ---------------------------------------------------------------- jobs on a source folder
def _rollups(w: Warehouse, as_of):
    return (order_rollup(w.order_log, w.patient, w.facility, as_of),
            claim_rollup(w.claim_txn, w.dim_patient, w.dim_location, w.dim_procedure, as_of))


def patient_order_rollup(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per order link key with the maxima of last year's equipment orders."""
    w = Warehouse(spark, source_dir)
    return order_rollup(w.order_log, w.patient, w.facility, as_of).select(
        "link_key", "facility_state", "facility_name", "provider_name", "patient_number",
        "patient_name", "preferred_number", "phone_type", "message_ok", "order_number",
        "order_name", "order_date")


def patient_claim_rollup(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per billing patient number with the maxima of last year's eligible core-code claims."""
    w = Warehouse(spark, source_dir)
    return claim_rollup(w.claim_txn, w.dim_patient, w.dim_location, w.dim_procedure, as_of)


def fulfillment_details(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The fulfillment detail report: every order rollup row with its linked claim code."""
    return details(*_rollups(Warehouse(spark, source_dir), as_of))


def fulfillment_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ordered and filled flags per state, facility, provider and patient."""
    return summary(fulfillment_details(spark, source_dir, as_of))


def fulfillment_rates(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Filled over ordered patients with subtotals by state, facility and provider and a grand total."""
    return rates(fulfillment_summary(spark, source_dir, as_of))


def timing_violations(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Linked rollup rows, and those whose claim service date precedes the order day."""
    return timing(*_rollups(Warehouse(spark, source_dir), as_of))


def latest_claim_per_patient(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Code, state and facility of each patient's most recent eligible core-code claim."""
    w = Warehouse(spark, source_dir)
    return latest_claim(w.claim_txn, w.dim_patient, w.dim_location, w.dim_procedure, as_of)


def denial_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Denied lines, claims and amounts by denial reason and category, with each group's share of lines."""
    return denials(Warehouse(spark, source_dir).claim_txn)


def dme_fulfillment_report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                           output_dir: str | None = None) -> DataFrame:
    """Nightly job: store the detail snapshot for ``as_of`` and return the summary read from it.

    A rerun for the same ``as_of`` replaces its snapshot. The count of order-date
    texts that cannot be parsed is stored beside it, since such orders drop out
    of every report. The texts are parsed once, for both.
    """
    as_of = as_timestamp(as_of)
    w = Warehouse(spark, source_dir)
    day = F.col("order_day")
    unreadable = day.isNull() & F.col("order_date").isNotNull()
    in_report = (F.col("order_type") == ORDER_TYPE_EQUIPMENT) & (day > R.months_before(as_of, 12))
    parsed = materialize(w.order_log.withColumn("order_day", R.order_day("order_date")).where(unreadable | in_report), "parsed_orders")
    rows = details(order_rollup(parsed, w.patient, w.facility, as_of),
                   claim_rollup(w.claim_txn, w.dim_patient, w.dim_location, w.dim_procedure, as_of))
    bad = parsed.agg(F.count_if(unreadable).alias("unparsable_order_dates"))
    counts = f"{output_dir}/parse_counts" if output_dir else None
    StoredTable.of_job(spark, "order_date_parse_counts", source_dir, counts).write(bad, as_of)
    stored = f"{output_dir}/details" if output_dir else None
    return summary(StoredTable.of_job(spark, "fulfillment_details", source_dir, stored).write(rows, as_of))
