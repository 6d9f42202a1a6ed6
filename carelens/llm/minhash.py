"""Near-duplicate documents by MinHash signatures, banding and exact confirmation.

1. Every text becomes the set of its word runs, and the set becomes many
   minima of universal hash functions (one pass, nothing shuffled but the
   signatures).
2. Equal sets are collapsed to one representative.
3. Minima are grouped into bands; representatives that agree in a band share a
   bucket. Within a bucket each one is first compared with the best-connected
   member only, so a large group costs one comparison per member.
4. Buckets that still hold several components afterwards are compared in
   blocks by signature. Promising pairs between components are gathered into
   groups, and within a group all sets of different components are compared, so
   no link between components is left out and no list of pairs is made.
5. Confirmed links are joined into components by large-star and small-star.

Each confirmation compares the full sets of both texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.config import remove_own_path, run_id, work_dir
from carelens.llm.components import star_components
from carelens.llm.pairs import Columns, block_pairs, local_roots
from carelens.llm.words import chunks, mix, shingle_sets

BANDS, ROWS = 40, 6


def _minima(runs: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Least value of every hash function over a set, in pieces that stay in the processor's cache."""
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    keys = (runs >> np.uint64(32)).astype(np.uint32)
    for lo in range(0, len(keys), 512):
        values = factors[:, None] * keys[None, lo:lo + 512]
        values += shifts[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def signatures(docs: DataFrame, id_col: str, text_col: str, words: int, bands: int = BANDS, rows: int = ROWS,
               seed: int = 7) -> DataFrame:
    """``id``, ``n_shingles``, ``set_key``, ``bands`` (one key per band) and ``sketch`` (a byte per minimum).

    An empty set has a null ``set_key`` and no bands.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", id_type), T.StructField("n_shingles", T.LongType()),
                           T.StructField("set_key", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType())),
                           T.StructField("sketch", T.BinaryType())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(seed)
        factors = draw.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        shifts = draw.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
        steps = draw.integers(1, 1 << 63, rows, dtype=np.uint64) | np.uint64(1)
        salts = draw.integers(1, 1 << 63, bands, dtype=np.uint64)
        for batch in batches:
            sizes, keys, banded, sketches = [], [], [], []
            for _, _, data, offsets in chunks(batch.column(1)):
                for runs in shingle_sets(data, offsets, words):
                    sizes.append(len(runs))
                    if not len(runs):
                        keys.append(None), banded.append([]), sketches.append(None)
                        continue
                    least = _minima(runs, factors, shifts)
                    keys.append(hashlib.blake2b(runs.tobytes(), digest_size=16).digest())
                    # the band's number is part of its key, so keys of all bands share one column
                    band = mix((least.reshape(bands, rows).astype(np.uint64) * steps).sum(axis=1) + salts)
                    banded.append(band.view(np.int64))
                    sketches.append((least >> np.uint32(24)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(banded, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["id", "n_shingles", "set_key", "bands", "sketch"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(sign, schema)


def _confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``src``, ``dst``) whose full sets share at least ``percent`` of their union."""
    left = texts.select(F.col("id").alias("src"), F.col("text").alias("src_text"))
    right = texts.select(F.col("id").alias("dst"), F.col("text").alias("dst_text"))
    both = pairs.select("src", "dst").join(left, "src").join(right, "dst").select("src", "dst", "src_text", "dst_text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                a, b = ([s for _, _, data, offsets in chunks(part.column(c)) for s in shingle_sets(data, offsets, words)]
                        for c in (2, 3))
                for k, (x, y) in enumerate(zip(a, b)):
                    if min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)):
                        joined = np.concatenate([x, y])
                        joined.sort()
                        shared = int(np.count_nonzero(joined[1:] == joined[:-1]))
                        keep[lo + k] = shared and 100 * shared >= percent * (len(joined) - shared)
            yield batch.select([0, 1]).filter(pa.array(keep))

    return both.mapInArrow(compare, pairs.select("src", "dst").schema)


def _joined(schema: T.StructType, left: Columns, right: Columns, same: bool, i: np.ndarray, j: np.ndarray) -> Columns:
    """One edge per linked row of a block, from it to the least row that it reaches through the links i-j."""
    ids = left["id"] if same else np.concatenate([left["id"], right["id"]])
    root = local_roots(len(ids), i, j if same else j + len(left["id"]))
    some = np.unique(np.concatenate([i, j if same else j + len(left["id"])]))
    return dict(zip(schema.names, (ids[some], ids[root[some]])))


def _promising(members: DataFrame, percent: int, schema: T.StructType) -> DataFrame:
    """Edges that tie together rows of different components whose signatures agree about as often as linked sets' do."""
    slack = 5.5 * (percent / 100 * (1 - percent / 100)) ** 0.5  # standard deviations that a linked pair may fall short

    def score(_: int, left: Columns, right: Columns, same: bool) -> Columns:
        a, b = (np.stack([np.frombuffer(s, np.uint8) for s in x["sketch"]]) for x in (left, right))
        least = percent / 100 * a.shape[1] - slack * a.shape[1] ** 0.5
        found_i, found_j = [], []
        for i in range(len(a)):
            lo = i + 1 if same else 0
            apart = np.flatnonzero(right["component"][lo:] != left["component"][i]) + lo
            near = apart[(b[apart] == a[i]).sum(axis=1) >= least]
            found_i.append(np.full(len(near), i)), found_j.append(near)
        return _joined(schema, left, right, same, np.concatenate(found_i), np.concatenate(found_j))

    return block_pairs(members, "band", ["id", "component", "sketch"], score, schema, joined="component")


def linked_sets(a: list[np.ndarray], b: list[np.ndarray], wanted: np.ndarray, percent: int) -> np.ndarray:
    """Which ``wanted`` pairs of the sets ``a`` and ``b`` share at least ``percent`` of their union (a matrix)."""
    sizes_a, sizes_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    low, high = np.minimum.outer(sizes_a, sizes_b), np.maximum.outer(sizes_a, sizes_b)
    wanted = wanted & (100 * low >= percent * high)
    rows, cols = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
    out = np.zeros_like(wanted)
    if not len(rows):
        return out
    # runs that occur in one set only are shared by no pair
    of_rows, of_cols = (np.repeat(np.arange(len(k)), n[k]) for k, n in ((rows, sizes_a), (cols, sizes_b)))
    runs = np.concatenate([a[k] for k in rows] + [b[k] for k in cols])
    _, run, count = np.unique(runs, return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1
    common = count[run] > 1
    run = number[run]
    shared = np.zeros((len(rows), len(cols)), np.float32)
    for lo in range(0, int(number[-1]) + 1, 2048):
        inside = common & (run >= lo) & (run < lo + 2048)
        sides = []
        for owner, part, size in ((of_rows, slice(0, len(of_rows)), len(rows)), (of_cols, slice(len(of_rows), None), len(cols))):
            has = np.zeros((size, 2048), np.float32)
            has[owner[inside[part]], run[part][inside[part]] - lo] = 1
            sides.append(has)
        shared += sides[0] @ sides[1].T
    total = np.add.outer(sizes_a[rows], sizes_b[cols])
    out[np.ix_(rows, cols)] = 100 * shared.astype(np.int64) >= percent * (total - shared.astype(np.int64))
    return out & wanted


def _links_within(groups: DataFrame, texts: DataFrame, words: int, percent: int, schema: T.StructType) -> DataFrame:
    """Edges for all links between components within each group, found on the full sets."""
    rows = groups.join(texts, "id").select("id", "component", "group", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for _, _, data, offsets in chunks(batch.column(3)) for s in shingle_sets(data, offsets, words)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sets, pa.binary())],
                                             names=["id", "component", "group", "runs"])

    id_type = groups.schema["id"].dataType
    sets = rows.mapInArrow(cut, T.StructType([T.StructField("id", id_type), T.StructField("component", id_type),
                                              T.StructField("group", T.LongType()), T.StructField("runs", T.BinaryType())]))

    def score(_: int, left: Columns, right: Columns, same: bool) -> Columns:
        a, b = ([np.frombuffer(x, np.uint64) for x in side["runs"]] for side in (left, right))
        apart = left["component"][:, None] != right["component"][None, :]
        i, j = np.nonzero(linked_sets(a, b, np.triu(apart, 1) if same else apart, percent))
        return _joined(schema, left, right, same, i, j)

    return block_pairs(sets, "group", ["id", "component", "runs"], score, schema, block=512, joined="component")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Texts are linked when their sets of ``words``-word runs share at least
    ``percent`` percent of their union; ``component_id`` is the least id
    reachable by links and ``kept`` marks the row that has it. A text with fewer
    words is one run. Null, empty and blank texts have an empty set and stand
    alone. Rows with a null id stand alone too, with a null component, and are
    kept. Repeated ids are treated as copies with the same id. With the default
    bands a pair at exactly 80 percent is missed about 5 times in a million.
    """
    spark = docs.sparkSession
    root = work_dir(spark, "minhash", run_id())

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    signed = store(signatures(docs, id_col, text_col, words, bands, rows), "signed")
    # one representative for each set
    classes = store(signed.where("set_key is not null and id is not null").groupBy("set_key")
                    .agg(F.min("id").alias("head")), "classes")
    heads = signed.join(classes, (signed["set_key"] == classes["set_key"]) & (signed["id"] == classes["head"])) \
        .select("id", "bands").dropDuplicates(["id"])
    banded = store(heads.select("id", F.explode("bands").alias("band")), "banded")
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = store(banded.join(sizes, "band"), "members")
    remove_own_path(spark, f"{root}/banded")

    # each member meets the member of its buckets that shares the most buckets with others
    central = members.groupBy("id").agg(F.sum("n").alias("weight"))
    rank = F.struct(F.col("weight"), (-F.hash("id")).alias("h"), F.col("id").alias("leader"))
    ranked = members.join(central, "id").select("band", "id", rank.alias("rank"))
    leaders = ranked.groupBy("band").agg(F.max("rank").alias("top"))
    stars = (members.join(leaders, "band").groupBy("id").agg(F.max("top").alias("top"))
             .select(F.col("id").alias("src"), F.col("top.leader").alias("dst")).where("src != dst"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = store(texts.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "texts")
    links = store(_confirm(stars, shared, words, percent), "links=0")

    # what is still apart within a bucket is compared by signature, then confirmed
    first = star_components(links)
    placed = members.join(first, members["id"] == first["node"], "left").select(
        "band", "id", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b")
    still = placed.join(mixed, "band", "left_semi")
    sketches = signed.select("id", "sketch").dropDuplicates(["id"])
    edge = links.schema
    near = star_components(_promising(still.join(sketches, "id"), percent, edge))
    groups = near.select(F.col("node").alias("id"), F.xxhash64("component").alias("group")).join(
        placed.select("id", "component").distinct(), "id")
    more = store(_links_within(groups, shared, words, percent, edge), "links=1")
    components = store(star_components(links.unionByName(more)), "components")
    for name in ("members", "texts"):
        remove_own_path(spark, f"{root}/{name}")

    of_class = classes.join(components, classes["head"] == components["node"], "left").select(
        F.col("set_key"), F.coalesce("component", "head").alias("component"))
    out = signed.select("id", "n_shingles", "set_key").join(of_class, "set_key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return out.select("id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
