"""Connected components by minimum-label propagation over an edge DataFrame.

Each round sends every node's label to its neighbours and keeps the minimum
(a join and a grouped ``min``, both partial-aggregated); a shortcut step then
lets each node take its label node's label, so labels travel along chains
faster than one hop per round. The same aggregate records whether a node's
label dropped, so no extra comparison join is needed. Labels only decrease,
so the loop always ends.

Each round's labels are stored as Parquet in the shared work folder and read
back, which cuts the lineage, computes every round once and lets a long loop
survive lost executors; a round's folder is removed once it is no longer read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.config import remove_own_path, run_id, work_dir


def min_label_components(edges: DataFrame, seeds: DataFrame, label_node=None) -> DataFrame:
    """Label every node of ``edges`` (columns ``src``, ``dst``) with the least seed label it reaches.

    ``seeds`` has columns ``node`` and ``label`` (long); unseeded nodes start
    without a label. ``label_node`` maps a label column to the node that seeded
    it (enables the shortcut step). Returns ``node``, ``label``.
    """
    spark = edges.sparkSession
    root = work_dir(spark, "components", run_id())

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    both = store(edges.select("src", "dst")
                 .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                 .where(F.col("src") != F.col("dst")).distinct(), "edges")
    nodes = both.select(F.col("src").alias("node")).distinct()
    labels = store(nodes.join(seeds.select("node", "label"), "node", "left"), "round=0")
    n = 0
    while True:
        sent = (both.join(labels.where(F.col("label").isNotNull()), both["src"] == labels["node"])
                .select(both["dst"].alias("node"), labels["label"], F.lit(False).alias("_own")))
        own = labels.select("node", "label", F.lit(True).alias("_own"))
        if label_node is not None:
            # shortcut: a node may also take the current label of its label's node
            hop = (labels.where(F.col("label").isNotNull()).select("node", label_node(F.col("label")).alias("_ln"))
                   .join(labels.select(F.col("node").alias("_ln"), F.col("label").alias("_l2")), "_ln")
                   .select("node", F.col("_l2").alias("label"), F.lit(False).alias("_own")))
            sent = sent.unionByName(hop)
        new = (own.unionByName(sent).groupBy("node")
               .agg(F.min("label").alias("label"), F.min(F.when(F.col("_own"), F.col("label"))).alias("_old"))
               .select("node", "label",
                       (F.col("label").isNotNull() & (F.col("_old").isNull() | (F.col("label") < F.col("_old"))))
                       .alias("_changed")))
        stored = store(new, f"round={n + 1}")
        changed = stored.where(F.col("_changed")).limit(1).count()
        if n > 0:
            remove_own_path(spark, f"{root}/round={n - 1}")
        labels, n = stored.select("node", "label"), n + 1
        if changed == 0:
            return labels
