"""Order-to-claim match rate and latency.

An equipment order is linked to core-code claims of the same link key (facility
state + MRN) whose service date falls from the order day to 180 days later.
Pair-level statistics (:func:`match_summary`, :func:`match_windows`,
:func:`facility_match_rates`) count every order-claim pair, as the original
validation notebook does; order-level statistics start from the forward as-of
join :func:`first_claim_match` and count each order once.

Scale: claims are first reduced to one row per (patient key, location, service
day) with a row count, the earliest transaction and status flags, so the join
to the patient dimension sees a few rows per patient and day however many
transactions a placeholder patient holds. Order-claim range joins then run on
(key, day) aggregates (see :mod:`carelens.operators.joins`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.config import DEFAULT_AS_OF, as_date, as_timestamp
from carelens.functions import rules as R
from carelens.operators.joins import exists_in_window, first_in_window, window_pairs
from carelens.plans.fulfillment import ORDER_TYPE_EQUIPMENT
from carelens.plans import codes
from carelens.sources.snapshots import MONTH_FILES, materialize
from carelens.sources.stored import StoredTable
from carelens.sources.tables import Warehouse

MAX_DAYS = 180
PENDING_STATUSES = ["Pending", "Under Review", "Appealed"]

CLAIM_EXTRACT_COLUMNS = ["txn_id", "claim_id", "service_date", "patient_number", "mrn_normalized",
                         "facility_state", "facility_name", "procedure_code", "source_system", "link_key"]


# ---------------------------------------------------------------- extracts
def order_rows(order_log: DataFrame, patient: DataFrame, facility: DataFrame, as_of=DEFAULT_AS_OF,
               months: int = 18, carried: tuple[str, ...] = ()) -> DataFrame:
    """Equipment orders of the last ``months`` months with link key and normalized MRN.

    ``carried`` names further columns of patients to keep.
    """
    o = (order_log
         .where(F.col("order_type") == ORDER_TYPE_EQUIPMENT)
         .select("order_number", "patient_id", "facility_id", "provider_name",
                 R.order_day("order_date").alias("order_day"))
         .where(F.col("order_day") > R.months_before(as_of, months)))
    pat = patient.select("patient_id", "mrn", "first_name", "last_name", "source_system_key", *(c for c in carried if c != "patient_id"))
    fac = facility.select("facility_id", "facility_state", F.col("name").alias("facility_name"))
    j = o.join(pat, "patient_id", "left").join(fac, "facility_id", "left")
    return j.select(
        "order_number", "order_day", "provider_name", "facility_state", "facility_name", "mrn",
        R.normalize_mrn("mrn").alias("mrn_normalized"),
        R.full_name("first_name", "last_name").alias("patient_name"),
        R.link_key("facility_state", "mrn").alias("link_key"),
        "source_system_key", *carried)


def _claim_base(claim_txn: DataFrame, dim_procedure: DataFrame, as_of, months: int,
                chosen: Column | None = None) -> DataFrame:
    proc = dim_procedure.where(R.is_core_code("procedure_code") if chosen is None else chosen).select("procedure_key", "procedure_code")
    return (claim_txn
            .where(F.col("claim_id").isNotNull() & (F.col("service_date") > R.months_before(as_of, months)))
            .join(proc, "procedure_key", "inner"))


def _with_claim_dims(df: DataFrame, dim_patient: DataFrame, dim_location: DataFrame) -> DataFrame:
    loc = dim_location.select("location_key", F.col("state").alias("facility_state"),
                              F.col("facility").alias("facility_name"))
    pat = dim_patient.select("patient_key", "patient_number", "source_system", "source_system_key")
    return (df.join(loc, "location_key", "left").join(pat, "patient_key", "left")
            .withColumn("mrn_normalized", R.normalize_mrn("patient_number"))
            .withColumn("link_key", R.link_key("facility_state", "patient_number")))


def claim_rows(claim_txn: DataFrame, dim_patient: DataFrame, dim_location: DataFrame,
               dim_procedure: DataFrame, as_of=DEFAULT_AS_OF, months: int = 18) -> DataFrame:
    """Core-code claim transactions of the last ``months`` months, one row per transaction."""
    base = _claim_base(claim_txn, dim_procedure, as_of, months)
    return _with_claim_dims(base, dim_patient, dim_location).select(*CLAIM_EXTRACT_COLUMNS)


def claim_days(claim_txn: DataFrame, dim_patient: DataFrame, dim_location: DataFrame,
               dim_procedure: DataFrame, as_of=DEFAULT_AS_OF, months: int = 18) -> DataFrame:
    """Claim extract reduced to one row per (patient key, location, service day).

    Columns: link attributes, ``service_date``, ``n`` (transactions), the
    earliest transaction of the day (``txn_id``, ``claim_id``,
    ``procedure_code``) and per-status counts for fulfillment status.
    """
    base = _claim_base(claim_txn, dim_procedure, as_of, months)
    per_day = base.groupBy("patient_key", "location_key", "service_date").agg(
        F.min(F.struct("txn_id", "claim_id", "procedure_code")).alias("_first"), *status_counts("line_status"))
    return (_with_claim_dims(per_day, dim_patient, dim_location)
            .select("link_key", "facility_state", "mrn_normalized", "source_system_key", "service_date",
                    "n", "n_paid", "n_pending", "n_denied",
                    F.col("_first.txn_id").alias("txn_id"), F.col("_first.claim_id").alias("claim_id"),
                    F.col("_first.procedure_code").alias("procedure_code")))


def claim_starts(w: Warehouse, as_of=DEFAULT_AS_OF, months: int = 18) -> DataFrame:
    """Claim extract reduced to ``link_key``, ``claim_id`` and the claim's first ``service_date`` per patient and location."""
    first = _claim_base(w.claim_txn, w.dim_procedure, as_of, months).groupBy("patient_key", "location_key", "claim_id").agg(
        F.min("service_date").alias("service_date"))
    return _with_claim_dims(first, w.dim_patient, w.dim_location).select("link_key", "claim_id", "service_date")


class MatchInputs:
    """Order extract and day-level claims of one source folder, built once per job."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, months: int = 18):
        self.w = Warehouse(spark, source_dir)
        self.as_of = as_of
        self.orders = order_rows(self.w.order_log, self.w.patient, self.w.facility, as_of, months)
        self.claims = claim_days(self.w.claim_txn, self.w.dim_patient, self.w.dim_location,
                                 self.w.dim_procedure, as_of, months)


# ---------------------------------------------------------------- pair statistics
def pair_summary(orders: DataFrame, claims: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    p = window_pairs(orders, claims, ["link_key"], "order_day", "service_date", 0, max_days,
                     claim_weight="n")
    w, paired = F.col("weight"), F.col("paired")
    agg = p.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.sum(F.when(paired, w)), F.lit(0)).cast("long").alias("matched_orders"),
        F.sum(F.when(paired, F.col("days") * w)).alias("_day_sum"),
        F.percentile(F.when(paired, F.col("days")), F.lit(0.5), w).alias("median_days_to_claim"),
        F.percentile(F.when(paired, F.col("days")), F.lit(0.9), w).alias("p90_days_to_claim"))
    return agg.select(
        "total_orders", "matched_orders", R.pct("matched_orders", "total_orders").alias("match_rate_pct"),
        F.when(F.col("matched_orders") > 0,
               (F.col("_day_sum") / F.col("matched_orders")).cast("long")).alias("avg_days_to_claim"),
        F.col("median_days_to_claim").cast("double"), F.col("p90_days_to_claim").cast("double"))


def pair_windows(orders: DataFrame, claims: DataFrame) -> DataFrame:
    p = window_pairs(orders, claims, ["link_key"], "order_day", "service_date", None, None,
                     claim_weight="n")
    w, d, paired = F.col("weight"), F.col("days"), F.col("paired")

    def bucket(cond):
        return F.coalesce(F.sum(F.when(paired & cond, w)), F.lit(0)).cast("long")

    agg = p.agg(F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("total_orders"),
                bucket(d.between(0, 90)).alias("within_90"),
                bucket(d.between(91, 180)).alias("within_91_180"),
                bucket(d.between(0, 180)).alias("within_180"),
                bucket(d < 0).alias("before_order"))
    return agg.select("total_orders", "within_90", "within_91_180", "within_180", "before_order",
                      R.pct("within_90", "total_orders").alias("rate_90_pct"),
                      R.pct("within_180", "total_orders").alias("rate_180_pct"),
                      R.pct("before_order", "total_orders").alias("before_pct"))


def pair_rates_by_facility(orders: DataFrame, claims: DataFrame, min_rows: int = 10,
                           max_days: int = MAX_DAYS) -> DataFrame:
    p = window_pairs(orders, claims, ["link_key"], "order_day", "service_date", 0, max_days,
                     order_extra=["facility_state", "facility_name"], claim_weight="n")
    g = p.groupBy("facility_state", "facility_name").agg(
        F.sum("weight").cast("long").alias("total_orders"),
        F.coalesce(F.sum(F.when(F.col("paired"), F.col("weight"))), F.lit(0)).cast("long")
        .alias("matched_orders"))
    return (g.where(F.col("total_orders") >= min_rows)
            .select("facility_state", "facility_name", "total_orders", "matched_orders",
                    R.pct("matched_orders", "total_orders").alias("match_rate_pct")))


# ---------------------------------------------------------------- order level
def first_claims(orders: DataFrame, claims: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """Each order row with its first claim within the window (forward as-of join)."""
    first = first_in_window(orders, claims, ["link_key"], "order_day", "service_date", max_days,
                            payload=["claim_id", "procedure_code"], tie="txn_id")
    first = first.select("link_key", "order_day", F.col("txn_id").alias("claim_txn_id"), "claim_id",
                         F.col("first_date").alias("claim_service_date"),
                         F.col("procedure_code").alias("claim_code"))
    j = orders.join(first, ["link_key", "order_day"], "left")
    return j.select(
        "order_number", "order_day", "link_key", "facility_state", "facility_name", "provider_name",
        "claim_txn_id", "claim_id", "claim_service_date", "claim_code",
        F.datediff("claim_service_date", "order_day").cast("int").alias("days_to_claim"),
        F.col("claim_txn_id").isNotNull().cast("int").alias("matched"))


def order_rates(first: DataFrame, *keys: str) -> DataFrame:
    """Order-level fill rate and median days per group of ``keys``."""
    g = first.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("matched").cast("long").alias("matched"),
        F.percentile(F.col("days_to_claim"), F.lit(0.5)).cast("double").alias("median_days"))
    return g.select(*keys, "orders", "matched", R.pct("matched", "orders").alias("match_rate_pct"),
                    "median_days")


def latency(first: DataFrame) -> DataFrame:
    d, m = F.col("days_to_claim"), F.col("matched") == 1
    agg = first.agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("matched"), F.lit(0)).cast("long").alias("matched"),
        F.percentile(F.when(m, d), [0.5, 0.9, 0.95]).alias("_p"),
        F.count_if(m & (d <= 90)).alias("_a"),
        F.count_if(m & d.between(91, 180)).alias("_b"))
    return agg.select("orders", "matched",
                      F.col("_p")[0].cast("double").alias("p50_days"),
                      F.col("_p")[1].cast("double").alias("p90_days"),
                      F.col("_p")[2].cast("double").alias("p95_days"),
                      R.pct("_a", "orders").alias("rate_0_90_pct"),
                      R.pct("_b", "orders").alias("rate_91_180_pct"))


def review_list(by_facility: DataFrame, bottom_n: int = 10, min_orders: int = 10) -> DataFrame:
    """The ``bottom_n`` facilities with the lowest fill rate (a top-k report)."""
    order = [F.col("match_rate_pct").asc_nulls_first(), F.col("orders").desc(),
             F.col("facility_state").asc_nulls_first(), F.col("facility_name").asc_nulls_first()]
    top = by_facility.where(F.col("orders") >= min_orders).orderBy(*order).limit(bottom_n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("review_rank"),
                      "facility_state", "facility_name", "orders", "matched", "match_rate_pct")


def correlation(by_facility: DataFrame, min_orders: int = 10) -> DataFrame:
    f = by_facility.where(F.col("orders") >= min_orders)
    agg = f.agg(F.count(F.lit(1)).alias("facilities"),
                F.covar_pop(F.col("orders").cast("double"), "match_rate_pct").alias("_cov"),
                F.stddev_pop(F.col("orders").cast("double")).alias("_so"),
                F.stddev_pop("match_rate_pct").alias("_sr"))
    ok = (F.col("facilities") >= 2) & (F.col("_so") > 0) & (F.col("_sr") > 0)
    return agg.select("facilities",
                      F.when(ok, F.col("_cov") / (F.col("_so") * F.col("_sr"))).alias("correlation"))


def trend(by_month: DataFrame) -> DataFrame:
    prev = by_month.select(F.add_months("order_month", 1).alias("order_month"),
                           F.col("match_rate_pct").alias("prior_rate_pct"))
    j = by_month.select("order_month", "match_rate_pct").join(prev, "order_month", "left")
    return j.select("order_month", "match_rate_pct", "prior_rate_pct",
                    (F.col("match_rate_pct").cast("decimal(5,2)") - F.col("prior_rate_pct").cast("decimal(5,2)"))
                    .cast("double").alias("change_pts"))


def strategies(orders: DataFrame, claims: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """Order-level fill rate under three link rules."""
    rules = {"link_key": ["link_key"], "state_mrn": ["facility_state", "mrn_normalized"],
             "system_mrn": ["source_system_key", "mrn_normalized"]}
    cols = ["link_key", "facility_state", "mrn_normalized", "source_system_key", "order_day"]
    sig = orders.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    out = None
    for name, keys in rules.items():
        hit = exists_in_window(sig, claims, keys, "order_day", "service_date", 0, max_days)
        flagged = sig.join(hit.withColumn("_hit", F.lit(1)), [*keys, "order_day"], "left")
        row = flagged.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orders"),
                          F.coalesce(F.sum(F.when(F.col("_hit") == 1, F.col("n"))), F.lit(0))
                          .cast("long").alias("matched")).select(F.lit(name).alias("strategy"), "*")
        out = row if out is None else out.unionByName(row)
    return out.select("strategy", "orders", "matched", R.pct("matched", "orders").alias("match_rate_pct"))


def linked_claims(orders: DataFrame, claims: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """First claim and claim counts by status for every link key and order day with claims in the window.

    Claims are summed to one row per link key and day before the range join, so
    a patient seen at many places joins once a day.
    """
    counts = ("n", "n_paid", "n_pending", "n_denied")
    c = (claims.where(F.col("link_key").isNotNull() & F.col("service_date").isNotNull())
         .groupBy(F.col("link_key").alias("_key"), "service_date")
         .agg(*(F.sum(n).alias(n) for n in counts), F.min(F.struct("txn_id")).alias("_txn")))
    days = F.datediff("service_date", "order_day")
    j = orders.select("link_key", "order_day").distinct().join(
        c, (F.col("link_key") == F.col("_key")) & (days >= 0) & (days <= max_days))
    return j.groupBy("link_key", "order_day").agg(
        *(F.sum(n).alias(n) for n in counts), F.min(F.struct("service_date", "_txn.txn_id")).alias("first"))


def status_counts(status) -> list[Column]:
    """Aggregates that :func:`claim_status` needs: lines, and paid, pending and denied ones."""
    status = R.col(status)
    return [F.count(F.lit(1)).alias("n"), F.count_if(status == "Paid").alias("n_paid"),
            F.count_if(status.isNull() | status.isin(PENDING_STATUSES)).alias("n_pending"),
            F.count_if(status == "Denied").alias("n_denied")]


def claim_status(as_of, max_days: int = MAX_DAYS) -> Column:
    """Status of an order row with an ``order_day`` that carries the :func:`status_counts` of its claims."""
    window_open = F.lit(as_date(as_of)) <= F.date_add("order_day", max_days)
    return (F.when(F.col("n_paid") > 0, "filled")
            .when(F.col("n_pending") > 0, "pending")
            .when(F.col("n_denied") > 0, "denied")
            .when(F.col("n").isNull() & window_open, "pending")
            .otherwise("not_filled"))


def _status(as_of, max_days: int) -> Column:
    """Status of an order row that carries its :func:`linked_claims`."""
    return F.when(F.col("link_key").isNull() | F.col("order_day").isNull(), "not_filled").otherwise(claim_status(as_of, max_days))


def statuses(orders: DataFrame, claims: DataFrame, as_of, max_days: int = MAX_DAYS) -> DataFrame:
    """Each order row classed filled, pending, denied or not filled from its linked claims."""
    return orders.join(linked_claims(orders, claims, max_days), ["link_key", "order_day"], "left").select(
        "order_number", "order_day", "link_key", F.coalesce("n", F.lit(0)).cast("long").alias("claims"),
        _status(as_of, max_days).alias("status"))


# ---------------------------------------------------------------- unmatched outcomes
def order_outcomes(w: Warehouse, orders: DataFrame, claims: DataFrame, as_of, max_days: int = MAX_DAYS) -> DataFrame:
    """Each order row with its first claim, status and outcome, from one range join.

    Outcome, first rule that holds: tracked (a first claim within the window);
    patient (no billing patient number equal to the normalized MRN, or no MRN);
    facility (no billing location with the same normalized name in the state);
    code (the patient has no core-code claim at any date); else timing.
    """
    proc = w.dim_procedure.where(R.is_core_code("procedure_code")).select("procedure_key")
    coded = (w.claim_txn.where(F.col("claim_id").isNotNull()).join(proc, "procedure_key", "left_semi")
             .select("patient_key").distinct().withColumn("_coded", F.lit(True)))
    numbers = (w.dim_patient.select("patient_key", R.normalize_mrn("patient_number").alias("mrn_normalized"))
               .where(F.col("mrn_normalized").isNotNull()).join(coded, "patient_key", "left")
               .groupBy("mrn_normalized").agg(F.max("_coded").alias("_coded"), F.lit(True).alias("_billed")))
    places = (w.dim_location.select(R.norm_name("facility").alias("_name"), F.col("state").alias("facility_state"))
              .where(F.col("_name").isNotNull() & F.col("facility_state").isNotNull()).distinct()
              .withColumn("_place", F.lit(True)))
    rows = (orders.join(linked_claims(orders, claims, max_days), ["link_key", "order_day"], "left")
            .join(numbers, "mrn_normalized", "left")
            .withColumn("_name", R.norm_name("facility_name")).join(places, ["_name", "facility_state"], "left"))
    outcome = (F.when(F.col("n").isNotNull(), "tracked")
               .when(F.col("mrn").isNull() | F.col("_billed").isNull(), "patient")
               .when(F.col("_place").isNull(), "facility")
               .when(F.col("_coded").isNull(), "code")
               .otherwise("timing"))
    return rows.select(
        "order_number", "order_day", "facility_name", "provider_name", F.col("first.txn_id").alias("claim_txn_id"),
        F.col("first.service_date").alias("claim_service_date"),
        F.datediff("first.service_date", "order_day").cast("int").alias("days_to_claim"),
        _status(as_of, max_days).alias("status"), outcome.alias("outcome"))


def outcome_totals(per_day: DataFrame) -> DataFrame:
    return (per_day.groupBy(R.month_start("order_day").alias("order_month"), "outcome")
            .agg(F.sum("n").cast("long").alias("orders")))


def daily_metrics(per_day: DataFrame) -> DataFrame:
    o, n = F.col("outcome"), F.col("n")

    def count(label):
        return F.coalesce(F.sum(F.when(o == label, n)), F.lit(0)).cast("long")

    g = (per_day.where(F.col("order_day").isNotNull()).groupBy(F.col("order_day").alias("metric_date"))
         .agg(F.sum(n).cast("long").alias("total_orders"), count("tracked").alias("matched_orders"),
              count("patient").alias("patient_mapping_issues"),
              count("facility").alias("facility_mapping_issues"),
              count("code").alias("_code"), count("timing").alias("_timing")))
    parts = F.array_compact(F.array(
        F.when(F.col("_code") > 0, F.concat(F.lit("code:"), F.col("_code").cast("string"))),
        F.when(F.col("_timing") > 0, F.concat(F.lit("timing:"), F.col("_timing").cast("string")))))
    rate = F.when(F.col("total_orders") > 0,
                  F.round(F.col("matched_orders").cast("decimal(20,0)") * 100 / F.col("total_orders"), 2))
    return g.select("metric_date", "total_orders", "matched_orders", rate.cast("decimal(5,2)").alias("match_rate"),
                    F.when(F.size(parts) > 0, F.array_join(parts, ";")).alias("unmatched_reasons"),
                    "facility_mapping_issues", "patient_mapping_issues")


def store_daily_metrics(spark: SparkSession, metrics: DataFrame, source_dir: str, root: str | None) -> DataFrame:
    """Replace the days of ``metrics`` in the wide metrics table and return the stored rows."""
    return StoredTable.of_job(spark, "daily_match_metrics", source_dir, root, key="metric_date").write(metrics)


# ---------------------------------------------------------------- jobs on a source folder
def order_extract(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, months: int = 18) -> DataFrame:
    """Equipment orders of the last ``months`` months with link key, patient name and normalized MRN."""
    w = Warehouse(spark, source_dir)
    return order_rows(w.order_log, w.patient, w.facility, as_of, months)


def claim_extract(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, months: int = 18) -> DataFrame:
    """Core-code claim transactions of the last ``months`` months with link key and patient attributes."""
    w = Warehouse(spark, source_dir)
    return claim_rows(w.claim_txn, w.dim_patient, w.dim_location, w.dim_procedure, as_of, months)


def match_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, max_days: int = MAX_DAYS) -> DataFrame:
    """Share of order-claim pairs linked within ``max_days`` days, with mean, median and P90 days (pairs counted)."""
    m = MatchInputs(spark, source_dir, as_of)
    return pair_summary(m.orders, m.claims, max_days)


def match_windows(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order-claim pairs of the link key by timing bucket (0-90, 91-180 days, before the order) with bucket rates."""
    m = MatchInputs(spark, source_dir, as_of)
    return pair_windows(m.orders, m.claims)


def facility_match_rates(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, min_rows: int = 10) -> DataFrame:
    """Pair-level match rate per order state and facility, for groups with at least ``min_rows`` rows."""
    m = MatchInputs(spark, source_dir, as_of)
    return pair_rates_by_facility(m.orders, m.claims, min_rows)


def first_claim_match(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                      max_days: int = MAX_DAYS) -> DataFrame:
    """Every extracted order with its first linked claim within ``max_days`` days (forward as-of join)."""
    m = MatchInputs(spark, source_dir, as_of)
    return first_claims(m.orders, m.claims, max_days)


def latency_distribution(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order-level percentiles of days to first claim and the shares filled within 0-90 and 91-180 days."""
    return latency(first_claim_match(spark, source_dir, as_of))


def match_rate_check(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Validation row: extracted orders, orders with a first claim within 180 days, and the rate."""
    f = first_claim_match(spark, source_dir, as_of)
    agg = f.agg(F.count(F.lit(1)).alias("total_orders"),
                F.coalesce(F.sum("matched"), F.lit(0)).cast("long").alias("matched_orders"))
    return agg.select("total_orders", "matched_orders",
                      R.pct("matched_orders", "total_orders").alias("match_rate"))


def match_rate_by_facility(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order-level fill rate and median days to first claim per order state and facility."""
    return order_rates(first_claim_match(spark, source_dir, as_of), "facility_state", "facility_name")


def match_rate_by_provider(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order-level fill rate and median days to first claim per ordering provider."""
    return order_rates(first_claim_match(spark, source_dir, as_of), "provider_name")


def match_rate_by_month(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order-level fill rate and median days to first claim per order month (recent months still open)."""
    f = first_claim_match(spark, source_dir, as_of).withColumn("order_month", R.month_start("order_day"))
    return order_rates(f, "order_month")


def provider_fill_rates(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order-level fill rate and median latency per ordering provider within each order facility."""
    return order_rates(first_claim_match(spark, source_dir, as_of), "provider_name", "facility_state",
                       "facility_name")


def facilities_to_review(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, bottom_n: int = 10,
                         min_orders: int = 10) -> DataFrame:
    """The ``bottom_n`` facilities with the lowest order-level fill rate, for a review of their mapping."""
    return review_list(match_rate_by_facility(spark, source_dir, as_of), bottom_n, min_orders)


def volume_rate_correlation(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                            min_orders: int = 10) -> DataFrame:
    """Population correlation between facility order volume and fill rate (NULL without variance)."""
    return correlation(match_rate_by_facility(spark, source_dir, as_of), min_orders)


def match_rate_trend(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly fill rate with the change from the previous calendar month."""
    return trend(match_rate_by_month(spark, source_dir, as_of))


def approx_latency_percentiles(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                               accuracy: int = 10000) -> DataFrame:
    """Per order month, approximate percentiles of days to first claim (values that occur)."""
    f = first_claim_match(spark, source_dir, as_of).where(F.col("matched") == 1)
    g = f.groupBy(R.month_start("order_day").alias("order_month")).agg(
        F.count(F.lit(1)).alias("matched"),
        F.percentile_approx("days_to_claim", [0.5, 0.9, 0.95], accuracy).alias("_p"))
    return g.select("order_month", "matched", F.col("_p")[0].cast("int").alias("p50_days"),
                    F.col("_p")[1].cast("int").alias("p90_days"), F.col("_p")[2].cast("int").alias("p95_days"))


def link_strategy_comparison(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order-level fill rate under three link rules: state + MRN, state + normalized MRN, system + normalized MRN."""
    m = MatchInputs(spark, source_dir, as_of)
    return strategies(m.orders, materialize(m.claims, "claim_days"))  # read by every rule


def fulfillment_status(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                       max_days: int = MAX_DAYS) -> DataFrame:
    """Each extracted order classed filled, pending, denied or not filled from its linked claims' statuses."""
    m = MatchInputs(spark, source_dir, as_of)
    return statuses(m.orders, m.claims, as_of, max_days)


def _daily_outcomes(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    """Orders per day and outcome, stored once for all reports that count them."""
    m = MatchInputs(spark, source_dir, as_of)
    per_day = order_outcomes(m.w, m.orders, m.claims, as_of).groupBy("order_day", "outcome").agg(F.count(F.lit(1)).alias("n"))
    return materialize(per_day, "daily_outcomes")


def unmatched_reasons(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                      output_dir: str | None = None) -> DataFrame:
    """Per order month, orders tracked or lost to patient, facility, code or timing.

    The daily totals are also written to the wide daily metrics table.
    """
    per_day = _daily_outcomes(spark, source_dir, as_of)
    store_daily_metrics(spark, daily_metrics(per_day), source_dir, output_dir)
    return outcome_totals(per_day)


def daily_match_metrics(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                        output_dir: str | None = None) -> DataFrame:
    """Wide daily quality rows, which replace the dates they cover in the metrics table."""
    per_day = _daily_outcomes(spark, source_dir, as_of)
    return store_daily_metrics(spark, daily_metrics(per_day), source_dir, output_dir)


def order_tracking_report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                          output_dir: str | None = None) -> DataFrame:
    """Per-order tracking rows (first claim, status, outcome), stored by order month."""
    m = MatchInputs(spark, source_dir, as_of)
    report = order_outcomes(m.w, m.orders, m.claims, as_of)
    # a month's rows go to a few tasks, so that not every task writes a file for every month
    by_month = report.withColumn("order_month", R.month_start("order_day")).repartition(
        "order_month", F.pmod(F.hash("order_number"), F.lit(MONTH_FILES)))
    table = StoredTable.of_job(spark, "order_tracking", source_dir, output_dir)
    return table.write(by_month, as_timestamp(as_of), partition_by="order_month").select(*report.columns)


def denied_lines(orders: DataFrame, claims: DataFrame, w: Warehouse, as_of, max_days: int = MAX_DAYS) -> DataFrame:
    """Each denied order with each denied line linked to it, and the orders that share the line."""
    key = ["link_key", "order_day"]
    denied = statuses(orders, claims, as_of, max_days).where(F.col("status") == "denied").select(*key).distinct()
    lines = _with_claim_dims(_claim_base(w.claim_txn.where(F.col("line_status") == "Denied"), w.dim_procedure, as_of, 18),
                             w.dim_patient, w.dim_location).select(
        F.col("link_key").alias("_key"), "txn_id", "claim_id", "service_date", "procedure_code", "denial_reason",
        "denial_category", "amount")
    o = orders.join(denied, key, "left_semi")
    days = F.datediff("service_date", "order_day")
    rows = o.join(lines, (F.col("link_key") == F.col("_key")) & (days >= 0) & (days <= max_days)).select(
        "order_number", "order_day", "facility_state", "facility_name", "provider_name", "mrn",
        *(c for c in lines.columns if c != "_key")).distinct()
    rows = materialize(rows, "denied_lines")
    shared = rows.groupBy("txn_id").agg(F.count_distinct("order_number").alias("orders_on_line"))
    return rows.join(shared, "txn_id").select(*rows.columns, "orders_on_line")


def denied_order_recovery(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Worklist of orders unfilled because their claims were denied, with each denied line's reason and amount."""
    m = MatchInputs(spark, source_dir, as_of)
    return denied_lines(m.orders, m.claims, m.w, as_of)


def expanded_fill(w: Warehouse, orders: DataFrame, as_of, max_days: int = MAX_DAYS) -> DataFrame:
    """Orders per month that have a claim in the window under the core and under the expanded code set."""
    base = _claim_base(w.claim_txn, w.dim_procedure, as_of, 18, codes.in_expanded_set())
    per_day = base.groupBy("patient_key", "location_key", "service_date").agg(
        F.max(R.is_core_code("procedure_code")).alias("core"))
    days = _with_claim_dims(per_day, w.dim_patient, w.dim_location).where(F.col("link_key").isNotNull()).groupBy(
        F.col("link_key").alias("_key"), "service_date").agg(F.max("core").alias("core"))
    key = ["link_key", "order_day"]
    after = F.datediff("service_date", "order_day")
    found = (orders.select(*key).distinct().join(days, (F.col("link_key") == F.col("_key")) & (after >= 0) & (after <= max_days))
             .groupBy(*key).agg(F.max("core").alias("core"), F.lit(True).alias("any")))
    g = orders.join(found, key, "left").groupBy(R.month_start("order_day").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.coalesce("core", F.lit(False))).alias("filled_current"),
        F.count_if(F.coalesce("any", F.lit(False))).alias("filled_expanded"))
    g = g.withColumn("newly_filled", F.col("filled_expanded") - F.col("filled_current"))
    return g.select("*", *(R.pct(n, "orders").alias(c) for n, c in (
        ("filled_current", "current_pct"), ("filled_expanded", "expanded_pct"), ("newly_filled", "gain_pct"))))


def expanded_code_fill_rate(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly fill rate if supply and wheelchair codes joined the core codes, next to the current rate."""
    m = MatchInputs(spark, source_dir, as_of)
    return expanded_fill(m.w, m.orders, as_of)


def fill_by_age(w: Warehouse, orders: DataFrame, as_of, max_days: int = MAX_DAYS) -> DataFrame:
    """Per order month and age in months, the orders with a linked claim posted by the end of that month.

    Only the earliest posting of an order's claims matters, so claims shrink to
    one row per link key and service day before the range join, and orders to
    one count per month and age of their first posting before ages are listed.
    """
    posted = F.min(F.to_date("posted_at")).alias("posted")
    per_day = (_claim_base(w.claim_txn.where(F.col("posted_at").isNotNull()), w.dim_procedure, as_of, 18)
               .groupBy("patient_key", "location_key", "service_date").agg(posted))
    days = (_with_claim_dims(per_day, w.dim_patient, w.dim_location).where(F.col("link_key").isNotNull())
            .groupBy(F.col("link_key").alias("_key"), "service_date").agg(F.min("posted").alias("posted")))
    key = ["link_key", "order_day"]
    after = F.datediff("service_date", "order_day")
    first = (orders.select(*key).distinct()
             .join(days, (F.col("link_key") == F.col("_key")) & (after >= 0) & (after <= max_days))
             .groupBy(*key).agg(F.min("posted").alias("posted")))
    month = R.month_start("order_day")
    counts = orders.join(first, key, "left").groupBy(
        month.alias("order_month"), R.calendar_month_diff("posted", month).alias("_filled_at")).agg(F.count(F.lit(1)).alias("n"))
    # a snapshot day is a month's last day, so the last one before as_of lies in the month before
    oldest = R.calendar_month_diff(F.lit(as_date(as_of)), "order_month") - 1
    aged = counts.where(oldest >= 0).select("*", F.explode(F.sequence(F.lit(0), oldest)).alias("age"))
    g = aged.groupBy("order_month", "age").agg(
        F.sum("n").alias("orders"), F.coalesce(F.sum(F.when(F.col("_filled_at") <= F.col("age"), F.col("n"))), F.lit(0)).alias("filled"))
    return g.select("order_month", "age", F.last_day(F.add_months("order_month", F.col("age"))).alias("snapshot_day"),
                    "orders", "filled", R.pct("filled", "orders").alias("fill_pct"))


def fill_rate_maturity(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How each order month's fill rate builds up as claims are posted, to compare recent months with older ones."""
    w = Warehouse(spark, source_dir)
    return fill_by_age(w, order_rows(w.order_log, w.patient, w.facility, as_of), as_of)
