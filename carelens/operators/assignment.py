"""One-to-one assignment of claims to orders within day windows.

Orders of a key choose in turn by day: each takes the earliest claim that is
still free and falls into its window. As all windows are equally long, no other
assignment serves more orders.

Only counts per key and day pass through this sequence, so a key with very many
rows costs no more than its number of days. It yields runs: so many orders of one
day, from a certain place on, get so many claims of another day. Rows find their
partner through the run and their place in their own day.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUNS = "key string, order_day date, first_order long, claim_day date, first_claim long, n long"


def _runs(batches: Iterator[pd.DataFrame], max_days: int) -> Iterator[pd.DataFrame]:
    """Serve waiting orders from each day's claims, over rows sorted by key and day."""
    key, waiting = None, deque()  # of a key's orders: day, place of the first one in its day, number
    for batch in batches:
        found = []
        for row_key, day, orders, claims in zip(batch["key"], batch["day"], batch["orders"], batch["claims"]):
            if row_key != key:
                key = row_key
                waiting.clear()
            if orders:
                waiting.append((day, 0, orders))
            while waiting and (day - waiting[0][0]).days > max_days:
                waiting.popleft()
            taken = 0
            while waiting and taken < claims:
                since, first, left = waiting.popleft()
                n = min(left, claims - taken)
                found.append((key, since, first, day, taken, n))
                taken += n
                if n < left:
                    waiting.appendleft((since, first + n, left - n))
        yield pd.DataFrame(found, columns=["key", "order_day", "first_order", "claim_day", "first_claim", "n"])


def assign_in_windows(orders: DataFrame, claims: DataFrame, max_days: int) -> DataFrame:
    """``orders`` and ``claims`` side by side: every row of either once, with its partner or nulls.

    Both have ``key`` (text), ``day`` and ``id``. Orders of one day choose in order
    of ``id``, and so are claims of one day taken. A null key has no partners. The
    result has ``order`` and ``claim``, structs of the columns of either side.
    """
    in_day = Window.partitionBy("key", "day").orderBy("id")

    def placed(rows: DataFrame) -> DataFrame:
        return rows.select(F.struct(*rows.columns).alias("row"), "key", "day",
                           F.when(F.col("key").isNotNull(), F.row_number().over(in_day) - 1).alias("place"))

    def daily(rows: DataFrame, name: str) -> DataFrame:
        other = "claims" if name == "orders" else "orders"
        return rows.where(F.col("key").isNotNull()).groupBy("key", "day").agg(
            F.count(F.lit(1)).alias(name), F.lit(0).cast("long").alias(other))

    days = daily(orders, "orders").unionByName(daily(claims, "claims")).groupBy("key", "day").agg(
        F.sum("orders").alias("orders"), F.sum("claims").alias("claims"))
    runs = days.repartition("key").sortWithinPartitions("key", "day").mapInPandas(lambda b: _runs(b, max_days), RUNS)
    o = placed(orders).withColumnRenamed("row", "order")
    c = placed(claims).withColumnRenamed("row", "claim")
    served = o.join(runs.withColumnRenamed("key", "_key"), (F.col("key") == F.col("_key")) & (F.col("day") == F.col("order_day"))
                    & (F.col("place") >= F.col("first_order")) & (F.col("place") < F.col("first_order") + F.col("n")), "left")
    served = served.select("order", F.col("key").alias("_key"), "claim_day",
                           (F.col("first_claim") + F.col("place") - F.col("first_order")).alias("_place"))
    return served.join(c, (F.col("_key") == F.col("key")) & (F.col("claim_day") == F.col("day"))
                       & (F.col("_place") == F.col("place")), "full").select("order", "claim")
