"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

The rows of each source form a tree of runs of 16, and the sources' roots form
one more tree. Digests travel by time-forward processing: nodes carry labels in
an order that puts children before parents, and a priority queue by label hands
each parent the digests of its children. A second sweep, from the last label to
the first, hands every node the siblings on its way to the root.

The queue is external. Trees are cut into blocks of 4,096 neighbours (three
levels). Inside a block the queue is a heap of that size; what leaves a block
waits in a stored table, which Spark's shuffle orders by label for the next
blocks. Three such steps cover 68 billion rows a source, a frequent source is
spread over all its blocks, and no task ever holds more than a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from carelens.config import run_id, work_dir

RUN, LEVELS = 16, 3
BLOCK = RUN ** LEVELS

Label = tuple[int, int]


def record_digest(*values: Column) -> Column:
    """SHA-256 of values in a form that keeps them apart: ``-`` for null, else byte count, ``:`` and value."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _joined(digests: Iterable[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _height(nodes: int) -> int:
    """Levels that a block climbs in a tree of so many nodes: to its root, or as far as a block reaches."""
    height = 0
    while nodes > 1 and height < LEVELS:
        nodes, height = -(-nodes // RUN), height + 1
    return height


def sweep_up(digests: list[str], height: int) -> tuple[dict[Label, list[str]], str]:
    """Children of every inner node of a block, in the order of the nodes' labels, and the digest of its top."""
    queue = [((1, i // RUN), i, digest) for i, digest in enumerate(digests)]  # in order, so already a heap
    children: dict[Label, list[str]] = {}
    while queue[0][0][0] <= height:
        label = queue[0][0]
        own = children[label] = []
        while queue and queue[0][0] == label:
            own.append(heappop(queue)[2])
        level, place = label
        heappush(queue, ((level + 1, place // RUN), place, _joined(own)))
    return children, queue[0][2]


def sweep_down(children: dict[Label, list[str]], height: int, above: list[str]) -> dict[int, list[str]]:
    """Siblings of every leaf of a block up to the root: those to its left and to its right, for each level in turn."""
    proofs = {(height, 0): above}
    for (level, place), own in reversed(children.items()):
        rest = proofs.pop((level, place))
        for i in range(len(own)):
            proofs[level - 1, place * RUN + i] = ["".join(own[:i]), "".join(own[i + 1:]), *rest]
    return {place: proof for (_, place), proof in proofs.items()}


def fold(digest: str, proof: list[str]) -> str:
    """The root that follows from a leaf's digest and its siblings."""
    for left, right in zip(proof[::2], proof[1::2]):
        digest = _joined((left, digest, right))
    return digest


class _Store:
    """Tables of one run in the shared work folder."""

    def __init__(self, df: DataFrame):
        self.spark, self.root, self.n = df.sparkSession, work_dir(df.sparkSession, "manifest", run_id()), 0

    def __call__(self, df: DataFrame) -> DataFrame:
        self.n += 1
        path = f"{self.root}/{self.n}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def _numbered(rows: DataFrame, group: str, order: list[str], store: _Store) -> DataFrame:
    """``rows`` with ``at``, the place in their group from 0, and ``n``, the group's rows. Groups may be of any size."""
    sorted_rows = store(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                        .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = sorted_rows.groupBy(part.alias("_part"), F.col(group).alias("_group")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    pieces = pieces.select("_part", "_group", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                           F.sum("_rows").over(Window.partitionBy("_group")).alias("n"))
    joined = sorted_rows.join(pieces, (part == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
    return joined.select(*rows.columns, (F.col("_before") + F.col("_at") - F.col("_first")).alias("at"), "n")


def _climb(nodes: DataFrame, store: _Store) -> list[DataFrame]:
    """``nodes`` (``tree``, ``n``, ``at``, ``digest``) and what each step of blocks makes of them.

    The last frame has one node a tree, its root.
    """
    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        tree, n, at = (block[c][0].as_py() for c in ("tree", "n", "at"))
        _, digest = sweep_up(block["digest"].to_pylist(), _height(n))
        return pa.table({"tree": [tree], "n": [-(-n // BLOCK)], "at": [at // BLOCK], "digest": [digest]})

    steps = [nodes]
    most = nodes.agg(F.max("n")).first()[0] or 0
    while len(steps) == 1 or most > 1:
        blocks = steps[-1].select("tree", "n", "at", "digest").groupBy("tree", F.expr(f"at div {BLOCK}"))
        steps.append(store(blocks.applyInArrow(lambda block: top(block), "tree long, n long, at long, digest string")))
        most = -(-most // BLOCK)
    return steps


def _descend(nodes: DataFrame, above: DataFrame, schema: T.StructType,
             finish: Callable[[pa.Table, list[list[str]], str | None], dict]) -> DataFrame:
    """Hand every node its proof: ``finish`` makes the columns of ``schema`` from a block, its proofs and its subroot.

    ``above`` has ``tree``, ``at``, ``proof`` and ``subroot`` for the top of each block.
    """
    types = to_arrow_schema(schema)

    def proofs(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        height = _height(block["n"][0].as_py())
        children, _ = sweep_up(block["digest"].to_pylist(), height)
        found = sweep_down(children, height, top["proof"][0].as_py())
        return pa.table(finish(block, [found[i] for i in range(len(block))], top["subroot"][0].as_py()), schema=types)

    blocks = nodes.withColumn("_block", F.expr(f"at div {BLOCK}")).groupBy("tree", "_block")
    tops = above.select("tree", F.col("at").alias("_block"), "proof", "subroot").groupBy("tree", "_block")
    return blocks.cogroup(tops).applyInArrow(lambda block, top: proofs(block, top), schema)


def _inner(block: pa.Table, proofs: list[list[str]], subroot: str | None) -> dict:
    return {"tree": block["tree"], "at": block["at"], "proof": proofs, "subroot": [subroot] * len(block)}


def merkle_manifest(rows: DataFrame, id_col: str, source_col: str, leaf: Column, claimed: Column | None = None,
                    with_proofs: bool = False) -> DataFrame:
    """``id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified`` for every row.

    ``leaf`` is a row's digest, such as :func:`record_digest` makes. Leaves are
    ordered by source and id, null first; rows with equal ids are ordered by
    digest. ``proof_sha256`` is the digest of all siblings from the leaf up.
    ``claimed`` is the digest to be verified (the leaf itself by default): with
    the siblings it gives ``folded_root``, and the row is ``verified`` if that is
    the root. ``with_proofs`` adds the siblings as ``proof``, left and right ones of
    each level in turn. A tree of one leaf has that leaf as its root. An empty
    table has an empty result.
    """
    store = _Store(rows)
    claim = F.lit(None).cast("string") if claimed is None else F.nullif(claimed, leaf)
    leaves = store(rows.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), leaf.alias("digest"),
                               claim.alias("claimed"), F.monotonically_increasing_id().alias("row")))
    leaves = _numbered(leaves, "source", ["id", "digest", "row"], store)
    sources = leaves.where("at = 0").select(F.lit(0).cast("long").alias("tree"), F.col("source").alias("_source"))
    sources = store(_numbered(sources, "tree", ["_source"], store))
    leaves = store(leaves.join(sources.select("_source", F.col("at").alias("tree")),
                               F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source", "row"))

    steps = _climb(leaves, store)
    subroots = steps[-1].select(F.col("tree").alias("at"), "digest")
    top_steps = _climb(store(sources.select("tree", "n", "at").join(subroots, "at")), store)
    top = top_steps[-1].first()
    root = top["digest"] if top else None

    inner = T.StructType([
        T.StructField("tree", T.LongType()), T.StructField("at", T.LongType()),
        T.StructField("proof", T.ArrayType(T.StringType())), T.StructField("subroot", T.StringType())])
    above = top_steps[-1].select("tree", "at", F.array().cast("array<string>").alias("proof"),
                                 F.lit(None).cast("string").alias("subroot"))
    for nodes in top_steps[-2::-1]:
        above = store(_descend(nodes, above, inner, _inner))
    above = above.select("at", "proof").join(subroots, "at").select(
        F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "proof", F.col("digest").alias("subroot"))
    for nodes in steps[-2:0:-1]:
        above = store(_descend(nodes, above, inner, _inner))

    def finish(block: pa.Table, proofs: list[list[str]], subroot: str) -> dict:
        leaf_digests = block["digest"].to_pylist()
        folded = [fold(claim or own, proof)
                  for claim, own, proof in zip(block["claimed"].to_pylist(), leaf_digests, proofs)]
        out = {"id": block["id"], "leaf": leaf_digests, "subroot": [subroot] * len(block), "root": [root] * len(block),
               "proof_sha256": [_joined(p) for p in proofs], "folded_root": folded, "verified": [f == root for f in folded]}
        return out | {"proof": proofs} if with_proofs else out

    texts = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    schema = T.StructType([leaves.schema["id"], *(T.StructField(c, T.StringType()) for c in texts),
                           T.StructField("verified", T.BooleanType())])
    if with_proofs:
        schema.add("proof", T.ArrayType(T.StringType()))
    return _descend(leaves, above, schema, finish)
