"""Removing stretches of text that occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftwright.llm.passages import passages
from giftwright.llm.suffix_merge import repeated_starts
from giftwright.session import stored

SLICE_BYTES = 1 << 18  # passages merged at once; those of one key stay together
SHARD_BYTES = 1 << 17

PASSAGES = "key long, content long, doc_id long, start long, n int, copy boolean"
SPANS = "doc_id long, start long, stop long"


def _cut(docs: DataFrame, length: int) -> DataFrame:
    """The passages of all texts. Copies of a passage within one batch are settled at once.

    They need not meet the others, so each gets a key of its own: a passage that a third of all
    texts share sends one row per batch to its key.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[tuple] = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                if doc_id is not None and len(text) >= length:
                    key, content, start, n = passages(text, length)
                    columns.append((key, content, np.full(len(key), doc_id), start, n.astype(np.int32)))
            if not columns:
                continue
            key, content, doc_id, start, n = (np.concatenate(c) for c in zip(*columns))
            order = np.lexsort((start, doc_id, content, key))
            key, content, doc_id, start, n = (c[order] for c in (key, content, doc_id, start, n))
            same = (key[1:] == key[:-1]) & (content[1:] == content[:-1])
            first = np.flatnonzero(np.concatenate(([True], ~same)))
            first = np.repeat(first, np.diff(np.append(first, len(key))))
            copy = (doc_id != doc_id[first]) | (start != start[first])
            key = np.where(copy, key ^ (doc_id * 0x9E3779B1 + start) * 0x85EBCA6B, key)
            arrays = [pa.array(c) for c in (key, content, doc_id, start, n, copy)]
            yield pa.RecordBatch.from_arrays(arrays, ["key", "content", "doc_id", "start", "n", "copy"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        run, PASSAGES
    )


def _repeated_passages(docs: DataFrame, length: int) -> DataFrame:
    """Passages whose key occurs again: copies of an earlier passage, and first ones to be compared."""
    by_key = Window.partitionBy("key")
    variant = Window.partitionBy("key", "content").orderBy("doc_id", "start")
    return (
        _cut(docs, length)
        .withColumn("copy", F.col("copy") | (F.rank().over(variant) > 1))
        .withColumn("several", F.min("content").over(by_key) != F.max("content").over(by_key))
        .where(F.col("copy") | F.col("several"))
        .select("key", "doc_id", "start", "n", "copy")
    )


def _with_text(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Adds to passages (key, doc_id, start, n) their bytes."""
    per_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "n")).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (p["key"], doc_id, p["start"], p["n"], text[p["start"] : p["start"] + p["n"] + length - 1])
                for doc_id, text, parts in zip(*(column.to_pylist() for column in batch.columns))
                for p in parts
            ]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            names = ["key", "doc_id", "start", "n", "passage"]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return (
        texts.join(per_doc, "doc_id")
        .select("doc_id", "text", "parts")
        .mapInArrow(run, "key long, doc_id long, start long, n int, passage binary")
    )


def _spans_of(rows: list[tuple], length: int) -> Iterator[tuple[int, int, int]]:
    """(doc_id, start, stop) of what the passages (doc_id, start, n, bytes) repeat of earlier ones."""
    rows = sorted(set(rows))
    repeats = repeated_starts([r[3] for r in rows], [r[2] for r in rows], length, SHARD_BYTES)
    if not len(repeats):
        return
    begins = np.cumsum([0] + [len(r[3]) + 1 for r in rows])
    owner = np.searchsorted(begins, repeats, side="right") - 1
    cut = np.flatnonzero((np.diff(repeats) != 1) | (np.diff(owner) != 0))
    for first, last in zip(np.concatenate(([0], cut + 1)), np.append(cut, len(repeats) - 1)):
        row = rows[owner[first]]
        shift = row[1] - begins[owner[first]]
        yield row[0], int(repeats[first] + shift), int(repeats[last] + shift) + length


def _compared(found: DataFrame, length: int) -> DataFrame:
    """Spans that passages with the same key share, earlier ones left alone."""

    def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        part: list[tuple] = []
        size = 0
        for _, group in groupby(rows, key=lambda row: row[0]):
            for row in group:
                part.append(row[1:])
                size += len(row[4])
            if size >= SLICE_BYTES:
                yield part
                part, size = [], 0
        if part:
            yield part

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            spans = list(_spans_of(part, length))
            columns = zip(*spans) if spans else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "stop"])

    return found.repartition("key").sortWithinPartitions("key").mapInArrow(run, SPANS)


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, start, stop) byte spans covered by `length`-byte strings that start earlier as well.

    Earlier means in a smaller doc_id, or in the same text at a smaller place. Texts are cut into
    passages so that equal strings lie in passages with equal keys. A passage equal to an earlier
    one is a repeat as a whole. Different passages with equal keys share strings or not: they are
    put into shards, and merging the shards' Burrows-Wheeler transforms gives the strings that
    occur more than once. Spans may overlap.
    """
    found = stored(_repeated_passages(docs, length), "repeated-passages")
    copies = found.where("copy").select("doc_id", "start", (F.col("start") + F.col("n") + length - 1).alias("stop"))
    compared = _compared(_with_text(docs, found.where("not copy"), length), length)
    return copies.unionByName(compared)


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    """The columns of `docs` and, as the last one, the spans that each text repeats."""
    spans = stored(repeated_spans(docs, length), "repeated-spans")
    name = max(["spans", *(f"{c}_" for c in docs.columns)], key=len)  # longer than any other, so it is free
    found = F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(name)
    per_doc = spans.groupBy(F.col("doc_id").alias(f"{name}_of")).agg(found)
    return docs.join(per_doc, F.col("doc_id") == F.col(f"{name}_of"), "left").select(*docs.columns, name)


def _taken_out(text: bytes, spans: list[dict] | None) -> tuple[list[tuple[int, int]], bytes]:
    """The joined runs of `spans`, and the text without them."""
    runs: list[tuple[int, int]] = []
    for span in spans or ():
        start, stop = span["start"], span["stop"]
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(stop, runs[-1][1]))
        else:
            runs.append((start, stop))
    begins = [0, *(stop for _, stop in runs)]
    return runs, b"".join(text[a:b] for a, b in zip(begins, [*(start for start, _ in runs), len(text)]))


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Each document's bytes without those that repeat earlier text.

    `docs` needs doc_id and text. Returns doc_id, n_bytes, kept (the remaining bytes) and removed, an
    array of the (start, stop) runs taken out. A NULL text is empty. Rows with the same doc_id count
    as one text, which does not repeat itself; rows with a NULL doc_id are left whole.
    """
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            cut = [_taken_out(text, spans) for text, spans in zip(texts, batch.column(2).to_pylist())]
            arrays = [
                batch.column(0),
                pa.array(map(len, texts), pa.int64()),
                pa.array([kept for _, kept in cut], pa.binary()),
                pa.array([[{"start": a, "stop": b} for a, b in runs] for runs, _ in cut], runs_type),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "kept", "removed"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return _with_spans(texts, length).mapInArrow(
        run, "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,stop:long>>"
    )


def keep_first_text(docs: DataFrame, length: int = 100) -> DataFrame:
    """`docs` with repeated text taken out, without the documents of which nothing is left.

    All columns stay; n_chars, if there is one, is counted anew. Where a run begins or ends within a
    character, the rest of that character goes too. NULL texts stay NULL.
    """
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch.columns))
            texts = columns["text"].to_pylist()
            cut = [
                (runs, kept.decode("utf-8", "ignore"))
                for runs, kept in (_taken_out((t or "").encode(), s) for t, s in zip(texts, batch.columns[-1].to_pylist()))
            ]
            left = pa.array([bool(text) or not runs for runs, text in cut], pa.bool_())
            new = [None if old is None else text for old, (_, text) in zip(texts, cut)]
            columns["text"] = pa.array(new, columns["text"].type)
            if "n_chars" in columns:
                sizes = [None if text is None else len(text) for text in new]
                columns["n_chars"] = pa.array(sizes, pa.int64()).cast(columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names).filter(left)

    return _with_spans(docs, length).mapInArrow(run, docs.schema)


def repeat_digests(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each text of the documents table when repeats of 100 bytes are taken out."""
    return without_repeats(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
