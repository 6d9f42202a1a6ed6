"""Crosswalk-based matching and data-quality checks of the proposed integration tables.

* :func:`scored_matches` scores staged orders against billed lines reached
  through the patient and facility crosswalks.
* :func:`daily_quality_metrics`, :func:`constraint_violations` and
  :func:`duplicate_crosswalk_check` measure the crosswalks and the staged feed.
* :func:`quality_alerts` turns the match-rate results into alert rows.
* :func:`order_lifecycle` and :func:`order_date_parse_audit` expose bottlenecks
  and unreadable dates.

Scoring forms only pairs that can pass, split by what the crosswalk confidence
still requires: nothing (every line of the patient at the location), one test
(the same code at any date, or another code on one of the window's days), or
both tests (the same code on one of the window's days). The window is an
equi-join on half-year periods, at most two per order, and a check of the days.
"""

from __future__ import annotations

import decimal
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.config import DEFAULT_AS_OF, DEFAULT_REPORT_DATE, as_date, as_timestamp, result_dir
from carelens.functions import rules as R
from carelens.operators.changes import apply_changes
from carelens.plans import facilities, matching
from carelens.sources.snapshots import materialize, read_snapshot
from carelens.sources.stored import StoredTable
from carelens.sources.tables import Warehouse

D = decimal.Decimal
SCORE_WEIGHTS = (D("0.4"), D("0.3"), D("0.3"))  # confidence, same code, service within the window
WINDOW_DAYS = 180

# Allowed values of the staged feed and the patient crosswalk.
ORDER_STATUSES = ["Placed", "Sent_to_Vendor", "In_Progress", "Delivered", "Cancelled", "Denied"]
CLOSED_STATUSES = ["Delivered", "Cancelled", "Denied"]
RENTAL_OR_PURCHASE = ["Rental", "Purchase"]
MATCH_METHODS = ["Exact_MRN", "DOB_Name", "SSN", "Fuzzy_Match", "Manual"]
STAGED_REQUIRED = ["order_id", "patient_id", "mrn", "facility_id", "provider_id", "order_type", "category", "code",
                   "order_date", "order_status", "quantity", "rental_or_purchase", "load_date"]
XWALK_REQUIRED = ["source_patient_id", "source_mrn", "billing_patient_id", "billing_mrn", "match_method",
                  "match_confidence", "source_system", "active", "last_updated"]


# ---------------------------------------------------------------- scored matching
def _order_links(staged: DataFrame, patient_xwalk: DataFrame, facility_xwalk: DataFrame,
                 code_ref: DataFrame) -> DataFrame:
    px = patient_xwalk.select(F.col("source_patient_id").alias("patient_id"), "billing_patient_id",
                              "match_confidence")
    fx = facility_xwalk.select(F.col("source_facility_id").alias("facility_id"),
                                                 "billing_facility_id")
    cr = code_ref.where(F.col("include_in_analysis")).select(F.col("code"))
    return (staged.select("order_id", "patient_id", "facility_id", "order_date", "code")
            .join(px, "patient_id", "inner").join(fx, "facility_id", "inner").join(cr, "code", "inner"))


def scored(staged: DataFrame, patient_xwalk: DataFrame, facility_xwalk: DataFrame, claim_txn: DataFrame,
           dim_procedure: DataFrame, code_ref: DataFrame, threshold=D("0.70"), carried: tuple[str, ...] = ()) -> DataFrame:
    """Order-line pairs at or above ``threshold``; ``carried`` names further columns of the lines to keep."""
    threshold = D(str(threshold))
    wc, wcode, wtime = SCORE_WEIGHTS
    links = _order_links(staged, patient_xwalk, facility_xwalk, code_ref)
    proc = dim_procedure.select("procedure_key", F.col("procedure_code").alias("line_code"))
    lines = (claim_txn.select("txn_id", F.col("patient_key").alias("billing_patient_id"),
                              F.col("location_key").alias("billing_facility_id"), "procedure_key", "service_date", *carried)
             .join(links.select("billing_patient_id", "billing_facility_id").distinct(),
                   ["billing_patient_id", "billing_facility_id"], "left_semi")
             .join(proc, "procedure_key", "left").drop("procedure_key"))
    # the only scan of the transactions: lines that no order links to are never needed
    lines = materialize(lines, "linked_lines")
    conf = F.col("match_confidence")
    # the least confidence at which each kind of pair can still pass
    alone = threshold / wc                      # no test needed
    one = (threshold - wcode) / wc              # one of code or timing
    both = (threshold - wcode - wtime) / wc     # code and timing
    keys = ["billing_patient_id", "billing_facility_id"]
    # confidence high enough alone: every line of the patient at the location passes
    every = links.where(conf >= F.lit(alone)).join(lines, keys, "inner")
    # one test needed: the same code at any date, or another code inside the window
    one_test = (conf >= F.lit(one)) & (conf < F.lit(alone))
    mid = links.where(one_test)
    by_code = mid.join(
        lines, (mid["billing_patient_id"] == lines["billing_patient_id"])
        & (mid["billing_facility_id"] == lines["billing_facility_id"]) & (mid["code"] == lines["line_code"]),
        "inner").select(mid["*"], *(lines[c] for c in ("txn_id", "line_code", "service_date", *carried)))
    # inside the window: periods as long as the window, so an order's window touches two at most;
    # rows needing both tests also put the code in the key
    day0 = F.to_date("order_date")

    def period(day: Column) -> Column:
        return F.floor(F.unix_date(day) / F.lit(WINDOW_DAYS + 1))

    def in_window(orders: DataFrame, code_key: list[str]) -> DataFrame:
        periods = F.array_distinct(F.array(period(day0), period(F.date_add(day0, WINDOW_DAYS))))
        dated = lines.where(F.col("service_date").isNotNull()).withColumn("period", period(F.col("service_date")))
        dated = dated.withColumn("code", F.col("line_code")) if code_key else dated
        return (orders.where(day0.isNotNull()).withColumn("period", F.explode(periods))
                .join(dated, [*keys, "period", *code_key], "inner")
                .where(F.col("service_date").between(day0, F.date_add(day0, WINDOW_DAYS))))

    other_code = in_window(mid, []).where(~F.coalesce(F.col("line_code") == F.col("code"), F.lit(False)))
    same_code = in_window(links.where((conf >= F.lit(both)) & (conf < F.lit(one))), ["code"])
    cols = ["order_id", "patient_id", "order_date", "code", "txn_id", "line_code", "service_date",
            "billing_patient_id", "match_confidence", *carried]
    pairs = every.select(*cols)
    for part in (by_code, other_code, same_code):
        pairs = pairs.unionByName(part.select(*cols))
    code_match = F.coalesce(F.col("line_code") == F.col("code"), F.lit(False)).cast("int")
    start = F.col("service_date").cast("timestamp_ntz")
    timing = F.coalesce((start >= F.col("order_date"))
                        & (start <= F.col("order_date") + F.expr(f"INTERVAL {WINDOW_DAYS} DAYS")),
                        F.lit(False)).cast("int")
    score = (F.lit(wc) * conf + F.lit(wcode) * code_match + F.lit(wtime) * timing).cast("decimal(6,3)")
    out = pairs.select(*cols, code_match.alias("code_match"), timing.alias("timing_match"), score.alias("score"))
    return out.where(F.col("score") >= F.lit(threshold))


def analysed_codes(code_ref: DataFrame) -> DataFrame:
    return code_ref.where(F.col("include_in_analysis") & F.col("code").isNotNull()).select("code").distinct()


def order_lines(orders: DataFrame, patient_xwalk: DataFrame, facility_xwalk: DataFrame, claim_txn: DataFrame,
                dim_procedure: DataFrame, code_ref: DataFrame) -> DataFrame:
    """Each order's lines, once with their best score: scored matches of an analysed code within the order's window."""
    found = scored(orders, patient_xwalk, facility_xwalk, claim_txn, dim_procedure, code_ref, carried=("line_status",))
    codes = analysed_codes(code_ref).withColumnRenamed("code", "line_code")
    found = found.where(F.col("timing_match") == 1).join(codes, "line_code", "left_semi")
    # several crosswalk rows may lead to one line
    return found.groupBy("order_id", "txn_id", "service_date", "line_status").agg(F.max("score").alias("score"))


def crosswalk_fulfillment(staged: DataFrame, patient_xwalk: DataFrame, facility_xwalk: DataFrame, claim_txn: DataFrame,
                          dim_procedure: DataFrame, code_ref: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The current version of every staged order with its best claim line, its status and what hides a claim.

    The best of an order's lines has the highest score, then the earliest
    service, then the lowest id.
    """
    current = latest_versions(staged)
    analysed = analysed_codes(code_ref)
    lines = order_lines(current, patient_xwalk, facility_xwalk, claim_txn, dim_procedure, code_ref)
    best = F.max_by(F.struct("txn_id", "service_date", "score"),
                    F.struct("score", -F.unix_date("service_date"), -F.col("txn_id")))
    linked = lines.groupBy(F.col("order_id").alias("_order")).agg(*matching.status_counts("line_status"), best.alias("best"))

    def known(table: DataFrame, column: str, name: str, flag: str) -> DataFrame:
        return table.select(F.col(column).alias(name)).distinct().withColumn(flag, F.lit(True))

    rows = (current.join(linked, current["order_id"].eqNullSafe(linked["_order"]), "left")
            .join(known(patient_xwalk, "source_patient_id", "patient_id", "_patient"), "patient_id", "left")
            .join(known(facility_xwalk, "source_facility_id", "facility_id", "_facility"), "facility_id", "left")
            .join(known(analysed, "code", "code", "_code"), "code", "left")
            .withColumn("order_day", F.to_date("order_date")))
    gap = (F.when(F.col("n").isNotNull(), F.lit(None).cast("string")).when(F.col("_patient").isNull(), "patient")
           .when(F.col("_facility").isNull(), "facility").when(F.col("_code").isNull(), "code").otherwise("no_claim"))
    return rows.select("order_id", "patient_id", "facility_id", "category", "code", "order_date", "order_status",
                       F.coalesce("n", F.lit(0)).cast("long").alias("lines"), "best.txn_id", "best.service_date", "best.score",
                       matching.claim_status(as_of, WINDOW_DAYS).alias("status"), gap.alias("gap"))


def category_cover(staged: DataFrame, matches: DataFrame) -> DataFrame:
    cats = staged.select("category", "order_id").distinct()
    hits = matches.select("order_id", "txn_id").distinct()
    j = cats.join(hits, "order_id", "left")
    g = j.groupBy("category").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(F.col("txn_id").isNotNull(), F.col("order_id"))).alias("orders_with_claims"),
        F.count_distinct("txn_id").alias("claims_found"))
    return g.select("category", "orders", "orders_with_claims", "claims_found",
                    R.pct("orders_with_claims", "orders").alias("coverage_pct"))


# ---------------------------------------------------------------- daily metrics
METRICS = {"p": "Patient_Match_Rate", "f": "Facility_Match_Rate", "c": "HCPCS_Coverage_Rate"}


def _rate_decimal(num: Column, den: Column) -> Column:
    return R.pct(num, den).cast("decimal(5,2)")


def _lookup_matches(orders: DataFrame, patient_xwalk: DataFrame, facility_xwalk: DataFrame, code_ref: DataFrame,
                    *by: str) -> DataFrame:
    """Joined and matched rows (``pd`` and ``pn`` for patients, ``f`` and ``c`` likewise) of orders and each lookup."""
    pk = patient_xwalk.groupBy(F.col("source_patient_id").alias("patient_id")).agg(F.count(F.lit(1)).alias("_p"))
    fk = facility_xwalk.groupBy(F.col("source_facility_id").alias("facility_id")).agg(F.count(F.lit(1)).alias("_f"))
    ck = code_ref.where(F.col("include_in_analysis")).groupBy("code").agg(F.count(F.lit(1)).alias("_c"))
    j = orders.join(pk, "patient_id", "left").join(fk, "facility_id", "left").join(ck, "code", "left")
    return j.groupBy(*by).agg(*(F.coalesce(F.sum(F.coalesce(f"_{k}", F.lit(missing))), F.lit(0)).alias(f"{k}{part}")
                                for k in METRICS for part, missing in (("d", 1), ("n", 0))))


def _metric_rows(counts: DataFrame, day: Column) -> DataFrame:
    rows = F.array(*(F.struct(F.lit(name).alias("metric_name"), _rate_decimal(F.col(f"{k}n"), F.col(f"{k}d")).alias("v"))
                     for k, name in METRICS.items()))
    return counts.select(day.alias("metric_date"), F.explode(rows).alias("m")).select(
        "metric_date", "m.metric_name", F.col("m.v").alias("metric_value"))


def load_day_counts(orders: DataFrame, patient_xwalk: DataFrame, facility_xwalk: DataFrame, code_ref: DataFrame) -> DataFrame:
    """Joined and matched rows of every metric per ``load_day`` of ``orders``. Counts of several loads add up."""
    rows = orders.select(F.to_date("load_date").alias("load_day"), "patient_id", "facility_id", "code").where("load_day is not null")
    return _lookup_matches(rows, patient_xwalk, facility_xwalk, code_ref, "load_day")


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Per load day and metric: that day's counts, and the rate over this and all later load days.

    The rate equals :func:`quality_metrics` for that day, from one row per day
    and load instead of the orders.
    """
    parts = [f"{k}{part}" for k in METRICS for part in "nd"]
    daily = counts.groupBy("load_day").agg(*(F.sum(c).alias(c) for c in parts))
    later = Window.orderBy(F.col("load_day").desc()).rowsBetween(Window.unboundedPreceding, 0)
    rows = F.array(*(F.struct(F.lit(name).alias("metric_name"), F.col(f"{k}n").alias("matched"), F.col(f"{k}d").alias("total"),
                              _rate_decimal(F.sum(f"{k}n").over(later), F.sum(f"{k}d").over(later)).alias("since_pct"))
                     for k, name in METRICS.items()))
    return daily.select("load_day", rows.alias("rows")).select("load_day", F.inline("rows"))


def quality_metrics(staged: DataFrame, patient_xwalk: DataFrame, facility_xwalk: DataFrame, code_ref: DataFrame,
                    report_date=DEFAULT_REPORT_DATE) -> DataFrame:
    """Long-format (metric_date, metric_name, metric_value) rows for orders loaded since ``report_date``.

    Each order counts once per matching lookup row (at least once), so repeated
    lookup rows inflate both counts, as a left join would.
    """
    day = as_date(report_date)
    orders = staged.where(F.col("load_date") >= R.ts_literal(day)).select(
        "patient_id", "facility_id", "code")
    return _metric_rows(_lookup_matches(orders, patient_xwalk, facility_xwalk, code_ref), F.lit(day))


def metrics_table(spark: SparkSession, source_dir: str, root: str | None = None) -> StoredTable:
    """The lasting table of daily quality metrics, one entry per metric_date."""
    return StoredTable.of_job(spark, "quality_metrics", source_dir, root, key="metric_date")


# ---------------------------------------------------------------- rule checks
def staged_rules() -> dict[str, Column]:
    """Violation predicate per rule of the staged feed (NULL passes a CHECK rule)."""
    rules = {
        "order_status": ~F.col("order_status").isin(ORDER_STATUSES),
        "rental_or_purchase": ~F.col("rental_or_purchase").isin(RENTAL_OR_PURCHASE),
        "quantity": ~(F.col("quantity") > 0),
    }
    rules.update({f"not_null:{c}": F.col(c).isNull() for c in STAGED_REQUIRED})
    return rules


def xwalk_rules() -> dict[str, Column]:
    rules = {
        "match_confidence": ~F.col("match_confidence").between(D("0.0"), D("1.0")),
        "match_method": ~F.col("match_method").isin(MATCH_METHODS),
    }
    rules.update({f"not_null:{c}": F.col(c).isNull() for c in XWALK_REQUIRED})
    return rules


def with_broken_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``broken_rules``: the names of the rules each row breaks (empty when valid)."""
    flags = [F.when(F.coalesce(v, F.lit(False)), F.lit(name)) for name, v in rules.items()]
    return df.withColumn("broken_rules", F.array_compact(F.array(*flags)))


def violation_counts(checked: DataFrame, table_name: str) -> DataFrame:
    return (checked.select(F.explode("broken_rules").alias("rule"))
            .groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
            .select(F.lit(table_name).alias("table_name"), "rule", "violations"))


def valid_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("broken_rules") == 0).drop("broken_rules")


# ---------------------------------------------------------------- lifecycle and parse audit
def latest_versions(staged: DataFrame) -> DataFrame:
    """The latest row per order_id: greatest load_date, then status, then order date."""
    return apply_changes(None, staged, ["order_id"], ["load_date", "order_status", "order_date"]).select(
        *staged.columns)


def whole_days(start: Column, end: Column) -> Column:
    return F.floor(F.timestamp_diff("SECOND", start, end) / F.lit(86400)).cast("long")


def lifecycle(staged: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    cur = latest_versions(staged)
    ts = R.ts_literal(as_of)
    to_auth = whole_days(F.col("order_date"), F.col("authorization_date"))
    to_delivery = whole_days(F.col("order_date"), F.col("actual_delivery_date"))
    open_status = ~F.coalesce(F.col("order_status").isin(CLOSED_STATUSES), F.lit(False))
    overdue = (F.col("expected_delivery_date") < ts) & F.col("actual_delivery_date").isNull() & open_status
    return cur.groupBy("order_status", "vendor_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile(to_auth, F.lit(0.5)).cast("double").alias("median_days_to_auth"),
        F.percentile(to_delivery, F.lit(0.5)).cast("double").alias("median_days_to_delivery"),
        F.count_if(F.coalesce(overdue, F.lit(False))).alias("overdue"))


def parse_audit(order_log: DataFrame) -> DataFrame:
    d = F.col("order_date")
    is_null = d.isNull()
    empty = d.rlike(r"^\s*$")
    parsed = R.order_day(d).isNotNull()
    g = order_log.groupBy("order_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_null).alias("null_dates"),
        F.count_if(~is_null & empty).alias("empty_dates"),
        F.count_if(~is_null & ~empty & ~parsed).alias("unparsable"),
        F.count_if(parsed).alias("_ok"))
    return g.select("order_type", "rows", "null_dates", "empty_dates", "unparsable",
                    R.pct("_ok", "rows").alias("parse_pct"))


# ---------------------------------------------------------------- jobs on a source folder
def scored_matches(spark: SparkSession, source_dir: str, threshold=D("0.70")) -> DataFrame:
    """Staged orders scored against billed lines through both crosswalks; pairs at or above ``threshold``."""
    w = Warehouse(spark, source_dir)
    return scored(w.staged_orders, w.patient_xwalk, w.facility_xwalk, w.claim_txn, w.dim_procedure, w.code_ref,
                  threshold)


def crosswalk_fulfillment_report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                 output_dir: str | None = None) -> DataFrame:
    """Nightly report of every current staged order with its claim status, stored once per ``as_of``."""
    w = Warehouse(spark, source_dir)
    report = crosswalk_fulfillment(w.staged_orders, w.patient_xwalk, w.facility_xwalk, w.claim_txn, w.dim_procedure,
                                   w.code_ref, as_of)
    return StoredTable.of_job(spark, "crosswalk_fulfillment", source_dir, output_dir).write(report, as_timestamp(as_of))


def category_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders, those with a scored claim match and the claims found, per equipment category."""
    w = Warehouse(spark, source_dir)
    return category_cover(w.staged_orders, scored_matches(spark, source_dir))


def daily_quality_metrics(spark: SparkSession, source_dir: str, report_date=DEFAULT_REPORT_DATE,
                          output_dir: str | None = None) -> DataFrame:
    """Metrics for orders loaded since ``report_date``, which replace that date's rows in the metrics table."""
    w = Warehouse(spark, source_dir)
    m = quality_metrics(w.staged_orders, w.patient_xwalk, w.facility_xwalk, w.code_ref, report_date)
    return metrics_table(spark, source_dir, output_dir).write(m)


def constraint_violations(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Violation counts per rule; offending rows go to a quarantine table with their rules, valid rows on to ``valid``."""
    w = Warehouse(spark, source_dir)
    root = output_dir or result_dir(spark, "constraint_quarantine", source_dir)
    staged = with_broken_rules(w.staged_orders, staged_rules())
    xwalk = with_broken_rules(w.patient_xwalk, xwalk_rules())
    for name, rows in (("staged_orders", staged), ("patient_xwalk", xwalk)):
        rows.where(F.size("broken_rules") > 0).write.mode("overwrite").parquet(f"{root}/{name}")
        valid_rows(rows).write.mode("overwrite").parquet(f"{root}/valid/{name}")
    q_staged = read_snapshot(spark, f"{root}/staged_orders")
    q_xwalk = read_snapshot(spark, f"{root}/patient_xwalk")
    return violation_counts(q_staged, "staged_orders").unionByName(violation_counts(q_xwalk, "patient_xwalk"))


def duplicate_mapping_test(patient_xwalk: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    dup = (patient_xwalk.where(F.col("active")).groupBy("source_patient_id").count()
           .where(F.col("count") > 1))
    n = dup.agg(F.count(F.lit(1)).cast("int").alias("error_count"))
    return n.select(F.lit("PatientCrosswalkAccuracy").alias("test_name"),
                    F.when(F.col("error_count") > 0, "FAIL").otherwise("PASS").alias("result"),
                    "error_count", R.ts_literal(as_of).alias("test_date"))


def duplicate_crosswalk_check(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                              output_dir: str | None = None) -> DataFrame:
    """Test result row for duplicate active mappings, added to the test results table at every call."""
    row = duplicate_mapping_test(Warehouse(spark, source_dir).patient_xwalk, as_of)
    return StoredTable.of_job(spark, "test_results", source_dir, output_dir).write(row)


@dataclass(frozen=True)
class AlertThresholds:
    """Limits of the data-quality alerts (percent points and days)."""

    match_rate_critical: float = 70.0
    match_rate_warning: float = 80.0
    p90_days: float = 60.0
    facility_spread: float = 20.0
    mapped_orders: float = 95.0
    monthly_drop: float = -10.0
    min_facility_orders: int = 10


def alerts(rate: DataFrame, lat: DataFrame, by_facility: DataFrame, coverage: DataFrame, trend_rows: DataFrame,
           limits: AlertThresholds = AlertThresholds()) -> DataFrame:
    t = limits
    nothing = F.lit(None).cast("date")
    # rates have two places; as decimals their differences meet a limit exactly
    points = F.col("match_rate_pct").cast("decimal(5,2)")
    r = rate.select(F.col("match_rate").alias("v"))
    critical = r.where(F.col("v") < t.match_rate_critical).select(
        F.lit("match_rate_critical").alias("alert"), nothing.alias("period"), "v", F.lit(t.match_rate_critical))
    warning = r.where((F.col("v") >= t.match_rate_critical) & (F.col("v") < t.match_rate_warning)).select(
        F.lit("match_rate_warning"), nothing, "v", F.lit(t.match_rate_warning))
    p90 = lat.select(F.col("p90_days").alias("v")).where(F.col("v") > t.p90_days).select(
        F.lit("p90_latency"), nothing, "v", F.lit(t.p90_days))
    spread = (by_facility.where(F.col("orders") >= t.min_facility_orders)
              .agg((F.max(points) - F.min(points)).alias("v"))
              .where(F.col("v") > F.lit(D(str(t.facility_spread))))
              .select(F.lit("facility_spread"), nothing, "v", F.lit(t.facility_spread)))
    mapped = (coverage.agg((F.sum("mapped_orders") * 100.0 / F.sum("orders")).alias("v"))
              .where(F.col("v") < t.mapped_orders).select(F.lit("mapped_orders"), nothing, "v", F.lit(t.mapped_orders)))
    drops = trend_rows.where(F.col("change_pts").cast("decimal(5,2)") <= F.lit(D(str(t.monthly_drop)))).select(
        F.lit("monthly_drop"), F.col("order_month"), F.col("change_pts"), F.lit(t.monthly_drop))
    out = None
    for part in (critical, warning, p90, spread, mapped, drops):
        part = part.toDF("alert", "period", "value", "threshold").select(
            "alert", "period", F.col("value").cast("double"), F.col("threshold").cast("double"))
        out = part if out is None else out.unionByName(part)
    return out


def quality_alerts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                   limits: AlertThresholds = AlertThresholds()) -> DataFrame:
    """One row per breached data-quality threshold for this as_of."""
    m = matching.MatchInputs(spark, source_dir, as_of)
    # every check reads the same per-order first claims; compute them once
    first = materialize(matching.first_claims(m.orders, m.claims), "first_claims")
    rate = first.agg(F.count(F.lit(1)).alias("t"), F.coalesce(F.sum("matched"), F.lit(0)).alias("m")).select(
        R.pct("m", "t").alias("match_rate"))
    by_month = matching.order_rates(first.withColumn("order_month", R.month_start("order_day")), "order_month")
    w = Warehouse(spark, source_dir)
    return alerts(rate, matching.latency(first), matching.order_rates(first, "facility_state", "facility_name"),
                  facilities.xwalk_coverage(w.order_log, w.facility, w.facility_xwalk, as_of),
                  matching.trend(by_month), limits)


def delivery_performance(staged: DataFrame, matches: DataFrame) -> DataFrame:
    """Per vendor and category: delivered orders, days from order to delivery, late deliveries, claim matches."""
    cur = latest_versions(staged)
    matched = matches.select("order_id").distinct().withColumn("_m", F.lit(True))
    days = whole_days(F.col("order_date"), F.col("actual_delivery_date"))
    delivered = F.col("actual_delivery_date").isNotNull()
    late = delivered & (F.col("actual_delivery_date") > F.col("expected_delivery_date"))
    g = cur.join(matched, "order_id", "left").groupBy("vendor_id", "category").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(delivered).alias("delivered"),
        F.percentile(F.when(delivered, days), F.lit(0.5)).cast("double").alias("median_days_to_delivery"),
        F.percentile(F.when(delivered, days), F.lit(0.9)).cast("double").alias("p90_days_to_delivery"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_deliveries"),
        F.count_if(F.coalesce(F.col("_m"), F.lit(False))).alias("with_claim_match"))
    return g.select("vendor_id", "category", "orders", "delivered", "median_days_to_delivery",
                    "p90_days_to_delivery", "late_deliveries", R.pct("late_deliveries", "delivered").alias("late_pct"),
                    "with_claim_match", R.pct("with_claim_match", "orders").alias("claim_match_pct"))


def vendor_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery speed and lateness per vendor and equipment category, with the share of orders a claim confirms."""
    w = Warehouse(spark, source_dir)
    return delivery_performance(w.staged_orders, scored_matches(spark, source_dir))


def order_lifecycle(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest staged-order versions per status and vendor: counts, days to authorization and delivery, overdue."""
    return lifecycle(Warehouse(spark, source_dir).staged_orders, as_of)


def order_date_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-log date texts that are missing, blank or unreadable, per order type."""
    return parse_audit(Warehouse(spark, source_dir).order_log)
