"""Connected components by alternating large-star and small-star steps.

Both steps are a grouped minimum and a join, so a node with very many links is
pre-aggregated first and its join side can be split. The links of every step
are stored in the shared work folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.config import remove_own_path, run_id, work_dir


def _star(links: DataFrame) -> DataFrame:
    """Link each ``src``'s neighbours ``dst`` to the least node around ``src``."""
    least = links.groupBy("src").agg(F.min("dst").alias("m")).select(
        F.col("src").alias("_node"), F.least("src", "m").alias("m"))
    return links.join(least, links["src"] == least["_node"]).select("src", "dst", "m")


def star_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it reaches, for every node of ``edges`` (``src``, ``dst``).

    Edges have no direction; repeated edges and loops are allowed, and a node
    with only a loop is its own component. Edges with a null end are ignored.
    """
    spark = edges.sparkSession
    root = work_dir(spark, "stars", run_id())

    def store(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{root}/{name}")
        out = spark.read.schema(df.schema).parquet(f"{root}/{name}")
        return out, tuple(out.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())

    known = edges.where("src is not null and dst is not null")
    links, seen = store(known.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                        .distinct(), "step=0")
    step = 0
    while True:
        inner = links.where("src != dst")
        both = inner.unionByName(inner.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        # large star: larger neighbours of every node move to the least node around it
        large = _star(both).where("dst > src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        large, _ = store(large.distinct(), f"step={step + 1}")
        # small star: a node and its smaller neighbours move to the least of them
        small = _star(large).select(F.explode(F.array("src", "dst")).alias("src"), F.col("m").alias("dst"))
        new, now = store(small.unionByName(links.where("src = dst")).distinct(), f"step={step + 2}")
        remove_own_path(spark, f"{root}/step={step}")
        remove_own_path(spark, f"{root}/step={step + 1}")
        if now == seen:
            return new.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("component"))
        links, seen, step = new, now, step + 2
