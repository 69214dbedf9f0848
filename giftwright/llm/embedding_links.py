"""Near-duplicate embeddings: quantised random projections bring close vectors together, exact cosines decide."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.llm.common import sorted_groups
from giftwright.operators.components import connected_components
from giftwright.session import stored

WIDTH = 2.0  # of a quantisation step, for vectors of length one
SEED = 42
MOST_CROWDS = 1000
SLICE = 512  # rows of a similarity matrix computed at a time

BUCKET = ("dims", "band", "key")
TASK = (*BUCKET, "part", "other_part")


def _same_step(distance: float) -> float:
    """Chance that one quantised Gaussian projection is equal for two vectors `distance` apart."""
    steps = WIDTH / distance
    return erf(steps / sqrt(2)) - 2 / (sqrt(2 * pi) * steps) * (1 - exp(-steps * steps / 2))


def hash_shape(n_vectors: int, cosine: float, recall: float, crowd: int) -> tuple[int, int]:
    """(tables, projections in a table).

    So many projections that about `crowd` unrelated vectors share a bucket, and so many tables that
    a pair with exactly the given cosine shares a bucket with probability `recall`. Closer pairs do
    so more often.
    """
    projections = max(1, ceil(log(max(1, n_vectors / crowd)) / -log(_same_step(sqrt(2)))))
    together = _same_step(sqrt(2 - 2 * cosine)) ** projections
    return max(1, ceil(log(1 - recall) / log(1 - together))), projections


def _matrix(column: pa.ListArray) -> np.ndarray:
    """The vectors of one length in a column, each scaled to length one."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # squares of huge or tiny components stay finite
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _hashed(vectors: DataFrame, tables: int, projections: int) -> DataFrame:
    """Adds `keys`: per table, the quantised projections of the vector in one number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims in np.unique(batch["dims"]):
                part = batch.filter(pa.compute.equal(batch["dims"], dims))
                rng = np.random.default_rng([SEED, int(dims)])
                directions = rng.standard_normal((int(dims), tables * projections))
                steps = np.floor(_matrix(part["embedding"]) @ directions / WIDTH + rng.random(tables * projections))
                factors = rng.integers(1, 1 << 62, projections) * 2 + 1
                keys = (steps.astype(np.int64).reshape(-1, tables, projections) * factors).sum(axis=2) >> 32
                offsets = np.arange(len(part) + 1, dtype=np.int32) * tables
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "keys"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(run, f"node long, copies long, dims int, embedding {kind}, keys array<int>")


def _with_balls(hashed: DataFrame, members: DataFrame, sizes: DataFrame, limit: int, cosine: float) -> DataFrame:
    """Adds `ball`: vectors so near one centre that any two of them are linked share a number, others have -1.

    Centres are the means of the first table's buckets with over `limit` members. As `limit` is at
    least a thousandth of all vectors, there are at most a thousand, so each task can hold them all.
    """
    crowds = sizes.where((F.col("band") == 0) & (F.col("n") > limit))
    unit = array_to_vector(F.col("embedding").cast("array<double>"))
    means = members.join(F.broadcast(crowds), list(BUCKET)).groupBy("dims", "key", "n").agg(
        vector_to_array(Summarizer.mean(unit)).alias("centre")
    )
    near = sqrt((1 + cosine) / 2) + 1e-9  # two vectors within half the angle of a centre are within the angle
    centres: dict[int, list[np.ndarray]] = {}
    for row in means.orderBy(F.desc("n"), "dims", "key").collect():
        centre = np.array(row.centre) / (np.linalg.norm(row.centre) or 1)
        known = centres.setdefault(row.dims, [])
        if not known or max(np.stack(known) @ centre) < near:
            known.append(centre)
    first = dict(zip(centres, np.cumsum([0, *map(len, centres.values())]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims in np.unique(batch["dims"]).tolist():
                part = batch.filter(pa.compute.equal(batch["dims"], dims))
                ball = np.full(len(part), -1)
                if dims in centres:
                    cosines = _matrix(part["embedding"]) @ np.stack(centres[dims]).T
                    ball = np.where(cosines.max(axis=1) >= near, cosines.argmax(axis=1) + first[dims], -1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ball, pa.int32())], [*part.schema.names, "ball"])

    kind = hashed.schema["embedding"].dataType.simpleString()
    return hashed.mapInArrow(run, f"node long, copies long, dims int, embedding {kind}, keys array<int>, ball int")


def _comparisons(members: DataFrame, sizes: DataFrame, block: int) -> DataFrame:
    """One group of at most two blocks of rows for every comparison that a bucket needs.

    A bucket of up to `block` members is one group. A larger one is cut into parts, and every two
    parts meet in a group, except parts of one ball, whose links are known.
    """
    shared = sizes.where("n > 1")
    small = members.join(shared.where(F.col("n") <= block).select(*BUCKET), list(BUCKET)).select(
        "*", F.lit(0).alias("part"), F.lit(0).alias("other_part"), F.lit(0).alias("side")
    )
    crowded = members.join(shared.where(F.col("n") > block).select(*BUCKET), list(BUCKET))
    by_ball = crowded.groupBy(*BUCKET, "ball").agg(F.ceil(F.count("*") / block).cast("int").alias("cuts"))
    parts = stored(
        by_ball.withColumn("cut", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))).withColumn(
            "part", F.xxhash64("ball", "cut")
        ),
        "bucket-parts",
    )
    a, b = parts.alias("a"), parts.alias("b")
    met = (
        a.join(b, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in BUCKET])
        .where("a.part <= b.part and (a.ball <> b.ball or a.ball = -1)")
        .select(*[f"a.{c}" for c in BUCKET], F.col("a.part").alias("part"), F.col("b.part").alias("other_part"))
    )
    sides = met.select("*", F.col("part").alias("own"), F.lit(0).alias("side")).unionByName(
        met.where("part <> other_part").select("*", F.col("other_part").alias("own"), F.lit(1).alias("side"))
    )
    placed = (
        crowded.join(by_ball, [*BUCKET, "ball"])
        .withColumn("own", F.xxhash64("ball", F.pmod(F.xxhash64("node"), "cuts").cast("int")))
        .drop("cuts")
    )
    large = placed.join(sides, [*BUCKET, "own"]).drop("own")
    return small.withColumns({c: F.col(c).cast("long") for c in ("part", "other_part")}).unionByName(large)


def _linked(group: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Per row of a group: linked vectors not met in an earlier table, and the smallest node reachable."""
    group = group.combine_chunks()
    vectors = _matrix(group["embedding"].chunk(0))
    node, copies, side, ball = (group[c].to_numpy() for c in ("node", "copies", "side", "ball"))
    band = group["band"][0].as_py()
    earlier = group["keys"].chunk(0).flatten().to_numpy().reshape(len(node), -1)[:, :band]
    halves = bool(side.max())
    near = np.zeros((len(node), len(node)), bool)
    n_links = np.zeros(len(node), np.int64)
    for a in range(0, len(node), SLICE):
        rows = slice(a, a + SLICE)
        close = vectors[rows] @ vectors.T >= cosine
        close[np.arange(len(close)), np.arange(a, a + len(close))] = False
        if halves:
            close &= side[rows, None] != side
        close &= (ball[rows, None] != ball) | (ball[rows, None] < 0)
        near[rows] = close
        if close.any():
            new = close.copy()
            for table in range(band):
                new &= earlier[rows, table, None] != earlier[:, table]
            n_links[rows] = new @ copies
    root = node.copy()
    open_rows = near.any(axis=1)
    for first in np.argsort(node, kind="stable"):
        if open_rows[first]:
            reached = frontier = np.arange(len(node)) == first
            while frontier.any():
                frontier = near[frontier].any(axis=0) & ~reached
                reached = reached | frontier
            root[reached] = node[first]
            open_rows &= ~reached
    return n_links, root


def near_duplicates(
    vectors: DataFrame, cosine: float = 0.9, recall: float = 0.99, crowd: int = 256, block: int = 2048
) -> DataFrame:
    """How many vectors each one is linked to, and the smallest vec_id it can reach over links.

    `vectors` needs vec_id and embedding (an array of float or double); other columns are ignored.
    Vectors of one length whose cosine is at least `cosine` are linked if they share a bucket in one
    of several hash tables; see `hash_shape` for the chance of that. Every cosine is computed
    exactly, so no looser pair is ever linked. Returns one row per input row: vec_id, n_links,
    component_id, kept (vec_id = component_id).

    Rows whose embedding is NULL, empty, zero, or holds a NULL or non-finite component link with
    nothing. Equal vectors are linked and compared once; repeated rows count as vectors of their own.
    A row without a vec_id links with nothing, has no component and is kept.

    No task holds more than two blocks of a bucket. Where over a thousandth of all vectors share a
    bucket, those close to its centre are known to be linked to each other and are only counted.
    """
    value = F.col("embedding")
    sound = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = vectors.where(
        F.col("vec_id").isNotNull() & value.isNotNull() & sound & F.exists(value, lambda x: x != 0)
    ).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    distinct = stored(
        usable.groupBy("embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .select("node", "copies", F.size("embedding").alias("dims"), "embedding"),
        "distinct-vectors",
    )
    n_vectors = distinct.count()
    hashed = stored(_hashed(distinct, *hash_shape(n_vectors, cosine, recall, crowd)), "hashed-vectors")
    banded = F.posexplode("keys").alias("band", "key")
    sizes = stored(
        hashed.select("dims", banded).groupBy(*BUCKET).agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes"
    )
    limit = max(block, n_vectors // MOST_CROWDS)
    if sizes.where((F.col("band") == 0) & (F.col("n") > limit)).isEmpty():
        placed = hashed.withColumn("ball", F.lit(-1))
    else:
        placed = stored(_with_balls(hashed, hashed.select("*", banded), sizes, limit, cosine), "vectors-in-balls")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, TASK):
            n_links, root = _linked(group, cosine)
            node = group["node"].to_numpy()
            found = (n_links > 0) | (root != node)
            arrays = [pa.array(c[found]) for c in (node, n_links, root)]
            yield pa.RecordBatch.from_arrays(arrays, ["node", "n_links", "root"])

    tasks = _comparisons(placed.select("*", banded), sizes, block)
    found = stored(
        tasks.repartition(*TASK).sortWithinPartitions(*TASK).mapInArrow(compare, "node long, n_links long, root long"),
        "vector-links",
    )
    balls = placed.where("ball >= 0").groupBy("ball").agg(F.min("node").alias("root"), F.sum("copies").alias("in_ball"))
    balled = placed.join(balls, "ball").select("node", (F.col("in_ball") - F.col("copies")).alias("n_links"), "root")
    links = found.unionByName(balled)
    components = connected_components(links.select("node", F.col("root").alias("other")))
    totals = links.groupBy("node").agg(F.sum("n_links").alias("others"))
    settled = stored(
        distinct.join(totals, "node", "left")
        .join(components, "node", "left")
        .select(
            "embedding",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        ),
        "settled-vectors",
    )
    return _per_row(vectors, settled)


def _per_row(vectors: DataFrame, settled: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(F.col("vec_id").isNotNull(), F.col("embedding")).alias("embedding"),
    )
    component: Column = F.coalesce("component_id", "vec_id")
    return rows.join(settled, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    return near_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"))
