"""Fill rates of equipment orders that allow for open windows, season and volume.

All reports start from every order's first claim within 180 days. Whatever the
number of orders, they work on counts per state and day, state and month, or
facility.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.config import DEFAULT_AS_OF, as_date
from carelens.functions import rules as R
from carelens.plans import matching


def fill_curve(first: DataFrame, as_of=DEFAULT_AS_OF, max_days: int = matching.MAX_DAYS) -> DataFrame:
    """Product-limit estimate of the share of orders filled by each day, per state.

    An order without a claim yet is followed until its window or the report ends,
    and until then counts as one that may still be filled.
    """
    today = F.lit(as_date(as_of))
    filled = F.coalesce(F.col("claim_service_date") <= today, F.lit(False))
    followed = F.least(F.lit(max_days), F.datediff(today, F.col("order_day")))
    days = (first.where(F.col("order_day") <= today)
            .groupBy("facility_state", F.when(filled, F.col("days_to_claim")).otherwise(followed).alias("day"))
            .agg(F.count(F.lit(1)).alias("ended"), F.count_if(filled).alias("filled")))
    state = Window.partitionBy("facility_state")
    at_risk = F.sum("ended").over(state.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, 0))
    rows = days.withColumn("at_risk", at_risk).where(F.col("filled") > 0)
    left = F.product(1 - F.col("filled") / F.col("at_risk")).over(state.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return rows.select("facility_state", F.col("day").cast("int").alias("day"), "at_risk", "filled", (1 - left).alias("filled_share"))


def rate_shifts(first: DataFrame, as_of=DEFAULT_AS_OF, window_days: int = 90, limit: float = 3.0) -> DataFrame:
    """Each state's order months against the same month a year earlier, in standard errors of the difference.

    Comparing like months takes out the season, and the standard error allows for
    volume. Months whose orders may still be filled are left out.
    """
    month = R.month_start("order_day")
    counts = (first.where(F.last_day("order_day") <= F.date_sub(F.lit(as_date(as_of)), window_days))
              .groupBy("facility_state", month.alias("order_month"))
              .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("days_to_claim") <= window_days).alias("filled")))
    prior = counts.select(F.col("facility_state").alias("_state"), F.add_months("order_month", 12).alias("_month"),
                          F.col("orders").alias("prior_orders"), F.col("filled").alias("prior_filled"))
    both = counts.join(prior, F.col("facility_state").eqNullSafe(F.col("_state")) & (F.col("order_month") == F.col("_month")))
    p = (F.col("filled") + F.col("prior_filled")) / (F.col("orders") + F.col("prior_orders"))
    error = F.sqrt(p * (1 - p) * (1 / F.col("orders") + 1 / F.col("prior_orders")))
    change = F.col("filled") / F.col("orders") - F.col("prior_filled") / F.col("prior_orders")
    rows = both.withColumn("z", F.when((p > 0) & (p < 1), change / error).otherwise(0.0))
    shift = F.when(F.col("z") <= -limit, "drop").when(F.col("z") >= limit, "rise")
    return rows.select("facility_state", "order_month", "orders", "filled", "prior_orders", "prior_filled", "z", shift.alias("shift"))


def fair_ranking(by_facility: DataFrame) -> DataFrame:
    """Facilities from the lowest fill rate up, each rate drawn towards the overall one by what chance explains.

    How far depends on a facility's volume and on how much rates differ between
    facilities beyond chance (the intraclass correlation of filled orders).
    """
    n, matched = F.col("orders"), F.col("matched")
    everything = Window.partitionBy()
    rows = by_facility.select("facility_state", "facility_name", "orders", "matched", (matched / n).alias("rate"),
                              F.sum(n).over(everything).alias("all"), (F.sum(matched).over(everything) / F.sum(n).over(everything)).alias("p"),
                              F.count(F.lit(1)).over(everything).alias("k"))
    p, k, total = F.col("p"), F.col("k"), F.col("all")
    spread = F.sum(F.try_divide(n * (F.col("rate") - p) * (F.col("rate") - p), p * (1 - p))).over(everything)
    within = total - F.sum(n * n).over(everything) / total - k + 1
    between = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(F.try_divide(spread - k + 1, within), F.lit(0.0))))
    rows = rows.withColumn("_between", between)
    weight = n * F.col("_between") / (1 + (n - 1) * F.col("_between"))
    rows = rows.withColumn("adjusted_rate_pct", F.round(100 * (p + weight * (F.col("rate") - p)), 2))
    order = Window.orderBy("adjusted_rate_pct", n.desc(), F.col("facility_state").asc_nulls_first(), F.col("facility_name").asc_nulls_first())
    return rows.select(F.row_number().over(order).alias("review_rank"), "facility_state", "facility_name", "orders", "matched",
                       "adjusted_rate_pct")


# ---------------------------------------------------------------- jobs on a source folder
def time_to_fill_curve(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of orders filled by each day after ordering, per state, with open windows counted as open."""
    return fill_curve(matching.first_claim_match(spark, source_dir, as_of), as_of)


def fill_rate_shifts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, months: int = 36) -> DataFrame:
    """Order months whose fill rate differs significantly from the same month a year earlier, per state."""
    m = matching.MatchInputs(spark, source_dir, as_of, months)
    return rate_shifts(matching.first_claims(m.orders, m.claims), as_of)


def fair_facility_ranking(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All facilities for review by a fill rate that allows for their volume."""
    return fair_ranking(matching.match_rate_by_facility(spark, source_dir, as_of))
