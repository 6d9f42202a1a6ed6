"""Whole validation runs: each stores every report of one review for one as_of.

A run writes each report as Parquet under ``<output>/<review>/run=<as_of>/<report>``
(a rerun replaces that run) and returns an index with one row per stored
report: its name, its row count and where it is stored. The reports themselves
are the functions of :mod:`matching`, :mod:`codes` and :mod:`facilities`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.config import DEFAULT_AS_OF, as_timestamp, result_dir
from carelens.functions import rules as R
from carelens.plans import codes, facilities, matching
from carelens.sources.snapshots import materialize, read_snapshot, run_key
from carelens.sources.tables import Warehouse


def _store_all(spark: SparkSession, review: str, as_of, reports: dict[str, Callable[[], DataFrame]],
               output_dir: str) -> DataFrame:
    root = f"{output_dir}/run={run_key(as_timestamp(as_of))}"
    index = None
    for name, build in reports.items():
        path = f"{root}/{name}"
        build().write.mode("overwrite").parquet(path)
        row = read_snapshot(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(path).alias("path"))
        index = row if index is None else index.unionByName(row)
    return index


def match_rate_validation(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                          output_dir: str | None = None) -> DataFrame:
    """Extracts, pair summary, timing windows and per-facility rates of the match-rate review.

    The order extract and the day-level claims are stored once and every report
    reads the stored copies.
    """
    m = matching.MatchInputs(spark, source_dir, as_of)
    w = m.w
    orders = materialize(m.orders, "orders")
    claims = materialize(m.claims, "claim_days")
    reports = {
        "order_extract": lambda: orders,
        "claim_extract": lambda: matching.claim_rows(w.claim_txn, w.dim_patient, w.dim_location,
                                                     w.dim_procedure, as_of),
        "match_summary": lambda: matching.pair_summary(orders, claims),
        "match_windows": lambda: matching.pair_windows(orders, claims),
        "facility_match_rates": lambda: matching.pair_rates_by_facility(orders, claims),
        "latency_distribution": lambda: matching.latency(matching.first_claims(orders, claims)),
    }
    return _store_all(spark, "match_rate_validation", as_of, reports, output_dir or result_dir(spark, "match_rate_validation", source_dir))


def code_coverage_review(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                         output_dir: str | None = None) -> DataFrame:
    """Inventory, excluded volume, supply grades, K codes and expansion impact of the coverage review.

    The 12-month claim usage per (code, patient, location) is stored once; each
    report filters it to its codes.
    """
    w = Warehouse(spark, source_dir)
    usage = materialize(codes.code_usage(w.claim_txn, w.dim_procedure, w.dim_patient, w.dim_location, as_of),
                        "code_usage")
    code = F.col("procedure_code")
    inventory = codes.starts_with_any(code, codes.INVENTORY_PREFIXES) | R.is_core_code(code)
    excluded = codes.starts_with_any(code, codes.EXCLUDED_PREFIXES)
    reports = {
        "code_inventory": lambda: codes.inventory(usage.where(inventory)),
        "excluded_code_volume": lambda: codes.excluded_volume(usage.where(excluded)),
        "supply_code_confidence": lambda: codes.supply_confidence(usage.where(code.startswith("A"))),
        "mobility_code_breakdown": lambda: codes.mobility(usage.where(code.startswith("K"))),
        "code_expansion_impact": lambda: codes.expansion(usage),
        "code_priorities": lambda: codes.priorities(usage.where(excluded)),
    }
    return _store_all(spark, "code_coverage_review", as_of, reports, output_dir or result_dir(spark, "code_coverage_review", source_dir))


def facility_mapping_audit(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                           output_dir: str | None = None) -> DataFrame:
    """Both inventories, name statistics, unmatched list, enforcement impact and crosswalk proposal."""
    root = f"{output_dir or result_dir(spark, 'facility_mapping_audit', source_dir)}/run={run_key(as_timestamp(as_of))}"
    # the two inventories feed every later report: store them first and reuse the stored copies
    e_path, d_path = f"{root}/order_facility_inventory", f"{root}/claim_facility_inventory"
    facilities.order_facility_inventory(spark, source_dir, as_of).write.mode("overwrite").parquet(e_path)
    facilities.claim_facility_inventory(spark, source_dir, as_of).write.mode("overwrite").parquet(d_path)
    e, d = read_snapshot(spark, e_path), read_snapshot(spark, d_path)
    reports = {
        "facility_name_match_stats": lambda: facilities.name_match_stats(e, d),
        "unmatched_facilities": lambda: facilities.unmatched(e, d),
        "mapping_enforcement_impact": lambda: facilities.mapping_enforcement_impact(spark, source_dir, as_of),
        "facility_crosswalk_proposal": lambda: facilities.crosswalk_proposal(e, d),
    }
    stored = _store_all(spark, "facility_mapping_audit", as_of, reports, output_dir or result_dir(spark, "facility_mapping_audit", source_dir))
    inv = None
    for name, path in (("order_facility_inventory", e_path), ("claim_facility_inventory", d_path)):
        row = read_snapshot(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(path).alias("path"))
        inv = row if inv is None else inv.unionByName(row)
    return inv.unionByName(stored)
