"""Join operators that stay linear when one patient key holds a large share of rows.

Order-to-claim links are range joins: an order matches the claims of its key
whose service date falls within a day window after the order day. Joining raw
rows costs orders x claims per key, which explodes on a placeholder patient
that owns a large share of both tables. These operators first collapse each
side to one row per (key, day) with a row count, join those (at most a few
hundred days per key on each side), and only then expand back through an
equi-join on (key, day), which spreads even the hottest key over many
partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def day_counts(df: DataFrame, keys: Sequence[str], day: str, extra: Sequence[str] = (),
               count_name: str = "n", weight: str | None = None) -> DataFrame:
    """One row per (keys, day, extra) with the number of input rows.

    When ``weight`` names a count column of pre-aggregated input, its sum is used.
    """
    n = F.sum(weight) if weight else F.count(F.lit(1))
    return df.groupBy(*keys, day, *extra).agg(n.cast("long").alias(count_name))


def window_pairs(orders: DataFrame, claims: DataFrame, keys: Sequence[str], order_day: str,
                 service_date: str, min_days: int | None, max_days: int | None,
                 order_extra: Sequence[str] = (), claim_weight: str | None = None) -> DataFrame:
    """Weighted order-claim pairs of a range join, without materializing pairs.

    Returns one row per (order group, claim day) that pairs, plus one row per
    order group without any pair. Columns: ``keys``, ``order_day``,
    ``order_extra``, ``days`` (service date minus order day, NULL if unpaired),
    ``weight`` (number of raw pair rows, or of unpaired orders) and ``paired``.
    Summing ``weight`` counts rows exactly as the raw left join would.
    ``claim_weight`` names a row-count column when ``claims`` is pre-aggregated.
    """
    o = day_counts(orders, keys, order_day, order_extra, "n_o")
    c = day_counts(claims.where(F.col(service_date).isNotNull()), keys, service_date, (), "n_c",
                   claim_weight)
    for k in keys:
        c = c.where(F.col(k).isNotNull())
    c = c.withColumnRenamed(service_date, "_sd")
    for k in keys:
        c = c.withColumnRenamed(k, f"_c_{k}")
    cond = None
    for k in keys:
        e = o[k] == c[f"_c_{k}"]
        cond = e if cond is None else cond & e
    days = F.datediff(c["_sd"], o[order_day])
    if min_days is not None:
        cond = cond & (days >= min_days)
    if max_days is not None:
        cond = cond & (days <= max_days)
    j = o.join(c, cond, "left")
    return j.select(
        *[o[k] for k in keys], o[order_day], *[o[e] for e in order_extra],
        F.datediff(j["_sd"], j[order_day]).alias("days"),
        (j["n_o"] * F.coalesce(j["n_c"], F.lit(1))).alias("weight"),
        j["n_c"].isNotNull().alias("paired"),
    )


def first_in_window(order_keys: DataFrame, claims: DataFrame, keys: Sequence[str], order_day: str,
                    service_date: str, max_days: int, payload: Sequence[str], tie: str) -> DataFrame:
    """Forward as-of join: the first claim from the order day to order day + ``max_days``.

    ``order_keys`` may hold repeated (keys, day) rows; the result has one row per
    distinct (keys, day) that found a claim, with ``first_date`` and the
    ``payload`` columns of the earliest claim (ties to the lowest ``tie``).
    """
    c = claims.where(F.col(service_date).isNotNull())
    for k in keys:
        c = c.where(F.col(k).isNotNull())
    # earliest claim per key and day first: one row per claim day
    c1 = c.groupBy(*keys, service_date).agg(F.min(F.struct(tie, *payload)).alias("_first"))
    o = order_keys.select(*keys, order_day).where(F.col(order_day).isNotNull())
    for k in keys:
        o = o.where(F.col(k).isNotNull())
    o = o.distinct()
    c1 = c1.withColumnRenamed(service_date, "_sd")
    for k in keys:
        c1 = c1.withColumnRenamed(k, f"_c_{k}")
    cond = None
    for k in keys:
        e = o[k] == c1[f"_c_{k}"]
        cond = e if cond is None else cond & e
    days = F.datediff(c1["_sd"], o[order_day])
    cond = cond & (days >= 0) & (days <= max_days)
    j = o.join(c1, cond, "inner")
    best = j.groupBy(*[o[k] for k in keys], o[order_day]).agg(
        F.min(F.struct(j["_sd"].alias("d"), j["_first"].alias("f"))).alias("_best"))
    return best.select(
        *keys, order_day, F.col("_best.d").alias("first_date"),
        *[F.col(f"_best.f.{p}").alias(p) for p in (tie, *payload)],
    )


def exists_in_window(order_keys: DataFrame, claims: DataFrame, keys: Sequence[str], order_day: str,
                     service_date: str, min_days: int | None, max_days: int | None) -> DataFrame:
    """Distinct (keys, day) of ``order_keys`` having a claim in the day window."""
    c = claims.select(*keys, service_date).where(F.col(service_date).isNotNull())
    for k in keys:
        c = c.where(F.col(k).isNotNull())
    c = c.distinct().withColumnRenamed(service_date, "_sd")
    for k in keys:
        c = c.withColumnRenamed(k, f"_c_{k}")
    o = order_keys.select(*keys, order_day).where(F.col(order_day).isNotNull()).distinct()
    cond = None
    for k in keys:
        e = o[k] == c[f"_c_{k}"]
        cond = e if cond is None else cond & e
    days = F.datediff(c["_sd"], o[order_day])
    if min_days is not None:
        cond = cond & (days >= min_days)
    if max_days is not None:
        cond = cond & (days <= max_days)
    return o.join(c, cond, "left_semi")
