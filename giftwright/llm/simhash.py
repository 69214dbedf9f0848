"""Near-duplicate documents by SimHash fingerprints joined on shared blocks of bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.operators.components import connected_components
from giftwright.session import stored

BITS = 64
SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats counted; 0 without words."""
    tokens = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) < shingle:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        ends = np.cumsum([len(t) + 1 for t in tokens]).tolist()
        hashes = [xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip([0, *ends], ends[shingle - 1 :])]
    hashes = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    set_bits = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), HASHES_AT_ONCE):
        set_bits += np.unpackbits(hashes[first : first + HASHES_AT_ONCE], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, bits) for each row of `docs`; bits holds the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t or b"", shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def _block_masks(n_fingerprints: int, distance: int) -> list[int]:
    """Bit masks of which close fingerprints share at least one.

    With `blocks` blocks, fingerprints that differ in at most `distance` bits agree on at least
    blocks - distance of them. The more fingerprints there are, the more blocks are taken, so that
    the bits of a mask tell more fingerprints apart than there are.
    """
    for blocks in range(distance + 1, distance + 5):
        if 2 ** (BITS * (blocks - distance) // blocks) >= n_fingerprints:
            break
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _midpoints(bits: Column) -> Column:
    """Every value within two bits of a fingerprint, itself included."""
    one = F.lit(1).cast("long")
    flips = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.lit(BITS - 1)),
            lambda i: F.transform(
                F.sequence(i, F.lit(BITS - 1)),
                lambda j: F.call_function("shiftleft", one, i).bitwiseOR(F.call_function("shiftleft", one, j)),
            ),
        )
    )
    return F.transform(F.array_append(flips, F.lit(0).cast("long")), lambda flip: bits.bitwiseXOR(flip))


def close_links(distinct: DataFrame, distance: int = 4, dense: int = 1000) -> DataFrame:
    """Links (node, other) that connect all fingerprints at most `distance` bits apart.

    `distinct` has one row (node, bits) per distinct fingerprint. Fingerprints are joined on blocks
    of bits and the pairs verified. A block that more than `dense` fingerprints share would give
    pairs that grow with its square. Its members meet at midpoints instead: two values within four
    bits have a value within two bits of both, and all that share one are within four bits of each
    other, so one link from each to the smallest is enough. This needs a distance of 4; for others
    every block is joined.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in _block_masks(distinct.count(), distance)])
    blocks = stored(
        distinct.select("node", "bits", F.posexplode(masks).alias("block", "mask")).select(
            "node", "bits", "block", F.col("bits").bitwiseAND(F.col("mask")).alias("key")
        ),
        "fingerprint-blocks",
    )
    sizes = blocks.groupBy("block", "key").count().where("count > 1")
    sparse = sizes.where(F.col("count") <= dense) if distance == 4 else sizes
    shared = blocks.join(sparse.select("block", "key"), ["block", "key"], "left_semi")
    a, b = shared.alias("a"), shared.alias("b")
    pairs = a.join(
        b,
        (F.col("a.block") == F.col("b.block"))
        & (F.col("a.key") == F.col("b.key"))
        & (F.col("a.node") > F.col("b.node"))
        & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= distance),
    ).select(F.col("a.node").alias("node"), F.col("b.node").alias("other"))
    if distance != 4:
        return pairs
    crowded = blocks.join(sizes.where(F.col("count") > dense).select("block", "key"), ["block", "key"], "left_semi")
    probes = crowded.select("node", "bits").distinct().select("node", F.explode(_midpoints(F.col("bits"))).alias("at"))
    meeting = probes.groupBy("at").agg(F.min("node").alias("other"), F.count("*").alias("n")).where("n > 1")
    stars = probes.join(meeting.select("at", "other"), "at").where("node <> other").select("node", "other")
    return pairs.unionByName(stars.distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id reachable over close fingerprints.

    `docs` needs doc_id and text; other columns are ignored. Returns doc_id, fingerprint (16 hex
    digits) and component_id, one row per input row. Texts that are NULL, empty or white space
    have fingerprint zero and are linked like any other. Rows with a repeated doc_id keep one row
    each; a NULL doc_id gets a fingerprint, and the component of the documents that share it.
    Equal fingerprints count once in the join, however many copies there are.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(
        marked.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints"
    )
    joined = connected_components(close_links(distinct, distance))
    classes = distinct.join(joined, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(classes, "bits", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents left when only the smallest doc_id of each near-duplicate group stays."""
    copies = stored(
        near_duplicates(docs, shingle, distance).where("doc_id <> component_id").select("doc_id"), "later-copies"
    )
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
