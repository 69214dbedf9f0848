"""How far the sources of each language differ in their words.

The words that count are those in enough documents. The texts are read twice: once to find these words,
where a word of any length is a key of at most 16 bytes, and once to count them for each source.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import md5
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftwright.session import stored

# Letters A-Z and every byte beyond ASCII make up words; all other bytes part them.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
END = b"\0"  # parts a language from a key

DIGEST_BYTES = 16  # words of this length or more are known by their digest
FILTER_BITS = 1 << 25
HELD = 500_000  # entries that a task holds before it passes them on
SCALE = 1_000_000_000
MATRIX_CELLS = 100_000


def terms(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, A-Z lower-cased."""
    return text.translate(_WORD_BYTES).split()


def _key(word: bytes) -> bytes:
    """The word itself if it is short, else its digest."""
    return word if len(word) < DIGEST_BYTES else md5(word).digest()


def _filter(kept: DataFrame) -> bytes:
    """A bit for the checksum of every (lang, key) in `kept`: 4 MB, whatever the number of rows.

    Other keys may share a bit. They are let through and fail the exact join that follows.
    """
    spot = F.pmod(F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(END), F.col("key"))), F.lit(FILTER_BITS))
    spots = kept.select((spot + 1).alias("spot"))  # bitmaps count from 1
    parts = spots.groupBy(F.expr("bitmap_bucket_number(spot)").alias("bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(spot))").alias("bits")
    )
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.collect():
        bits[(row.bucket - 1) * 4096 : row.bucket * 4096] |= np.frombuffer(row.bits, np.uint8)
    return bits.tobytes()


def _has(bits: bytes, lang: bytes, word: bytes) -> bool:
    spot = crc32(lang + END + _key(word)) % FILTER_BITS
    return bool(bits[spot >> 3] >> (spot & 7) & 1)


def frequent_terms(texts: DataFrame, least: int = 10) -> DataFrame:
    """(lang, key) of the words in at least `least` documents of their language.

    `texts` has lang and text (as bytes), neither NULL. Each row is a document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                keys, ns = pa.array(list(map(_key, found)), pa.binary()), pa.array(list(found.values()), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(found)), keys, ns], ["lang", "key", "n"])
            counts.clear()

        held = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                found = counts.setdefault(lang, Counter())
                before = len(found)
                found.update(set(terms(text)))
                held += len(found) - before
                if held > HELD:
                    yield from flush()
                    held = 0
        yield from flush()

    found = texts.select("lang", "text").mapInArrow(run, "lang string, key binary, n long")
    return found.groupBy("lang", "key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", "key")


def _counts(texts: DataFrame, kept: DataFrame) -> DataFrame:
    """(lang, source, term, n): how often each kept word occurs in each source that has it."""
    shared = texts.sparkSession.sparkContext.broadcast(_filter(kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        counts: dict[tuple[str, str], Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            wanted: dict[str, dict[bytes, bool]] = {}
            for (lang, source), found in counts.items():
                tag, known = lang.encode(), wanted.setdefault(lang, {})
                known.update((word, _has(bits, tag, word)) for word in found if word not in known)
                held = [word for word in found if known[word]]
                keys = [pa.repeat(lang, len(held)), pa.repeat(source, len(held)), pa.array(held, pa.binary())]
                ns = pa.array([found[word] for word in held], pa.int64())
                yield pa.RecordBatch.from_arrays([*keys, ns], ["lang", "source", "term", "n"])
            counts.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                found = counts.setdefault((lang, source), Counter())
                before = len(found)
                found.update(terms(text))
                held += len(found) - before
                if held > HELD:
                    yield from flush()
                    held = 0
        yield from flush()

    found = texts.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term binary, n long")
    key = F.when(F.octet_length("term") < DIGEST_BYTES, F.col("term")).otherwise(F.unhex(F.md5("term")))
    # Each task has added up its own counts. Dealt out by key, they are added up and matched where they arrive.
    dealt = found.withColumn("key", key).repartition("lang", "key")
    totals = dealt.groupBy("lang", "source", "key", "term").agg(F.sum("n").alias("n")).join(kept, ["lang", "key"], "left_semi")
    return totals.select("lang", "source", F.col("term").cast("string").alias("term"), "n")


def _share(count: str, total: str) -> Column:
    """A word's smoothed share in billionths, in whole numbers of any size."""
    return F.expr(f"1 + (cast({SCALE} as decimal(38,0)) * ({count} + 2)) div ({total} + 2 * n_terms)")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _source_pairs(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language: the summed distance over all kept words.

    The words of a language are dealt into blocks. Within a block the shares of all sources stand in a
    matrix, a row for each source; words that a source lacks have the share of a count of zero.
    """
    width = F.greatest(F.lit(1), F.ceil(F.count("*") * F.max("n_terms") / MATRIX_CELLS)).cast("long")
    blocks = sources.groupBy("lang").agg(width.alias("n_blocks"))
    dealt = (
        counts.join(sources, ["lang", "source"])
        .join(blocks, "lang")
        .select(
            "lang",
            F.pmod(F.xxhash64("term"), "n_blocks").alias("block"),
            "source",
            "term",
            "share",
        )
    )
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
    names = sources.join(blocks, "lang").select("lang", every_block.alias("block"), "source", "bare_share")

    def compare(rows: pd.DataFrame, names: pd.DataFrame) -> pd.DataFrame:
        names = names.sort_values("source", ignore_index=True)
        place = pd.Series(names.index, names["source"])
        column, words = pd.factorize(rows["term"])
        shares = np.repeat(names["bare_share"].to_numpy()[:, None], len(words), axis=1)
        shares[place[rows["source"]].to_numpy(), column] = rows["share"]
        sources = names["source"].tolist()
        found: list[tuple] = []
        for i, source in enumerate(sources[:-1]):
            p, q = shares[i], shares[i + 1 :]
            values = ((p - q) ** 2 // (p + q)).sum(axis=1)
            found += zip([names["lang"][i]] * len(q), [source] * len(q), sources[i + 1 :], values.tolist())
        return pd.DataFrame(found, columns=["lang", "source", "item", "value"], dtype=object)

    pairs = (
        dealt.groupBy("lang", "block")
        .cogroup(names.groupBy("lang", "block"))
        .applyInPandas(compare, "lang string, source string, item string, value long")
    )
    summed = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return summed.unionByName(
        summed.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    )


def source_divergence(docs: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """Which sources of a language are written differently, and by which words.

    `docs` needs text, lang and source; NULL counts as ''. Other columns are ignored, and every row is
    a document, repeated ones too. The words of a language that are in at least `least` of its
    documents are compared by their smoothed shares in each source. Returns lang, source, part, item,
    value and rank. Part `pair` has every other source of the language with its distance. Part `term`
    has the `top` words that the source uses more than its language does. Higher values come first,
    equal ones by item. A language with a single source has no pairs; one without frequent words has
    pairs of distance 0.
    """
    texts = docs.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")],
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    kept = stored(frequent_terms(texts, least), "frequent-terms")
    counts = stored(_counts(texts, kept), "term-counts")
    groups = texts.select("lang", "source").distinct()
    exact = F.sum(F.col("n").cast("decimal(38,0)"))
    sources = stored(
        groups.join(counts.groupBy("lang", "source").agg(exact.alias("total")), ["lang", "source"], "left")
        .join(kept.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("n_terms", F.lit(0)).alias("n_terms"))
        .withColumn("bare_share", F.when(F.col("n_terms") > 0, _share("0", "total")).otherwise(1)),
        "source-totals",
    )
    shares = counts.join(sources, ["lang", "source"]).withColumn("share", _share("n", "total"))
    pairs = _source_pairs(shares.select("lang", "source", "term", "share"), sources)

    langs = sources.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    overall = counts.groupBy("lang", "term").agg(exact.alias("lang_n"))
    used_more = (
        shares.join(overall, ["lang", "term"])
        .join(langs, "lang")
        .withColumn("lang_share", _share("lang_n", "lang_total"))
        .where("share > lang_share")
        .select("lang", "source", F.col("term").alias("item"), _distance("share", "lang_share").alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    return (
        pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank)
        .unionByName(
            used_more.select("lang", "source", F.lit("term").alias("part"), "item", "value", rank).where(F.col("rank") <= top)
        )
    )


def corpus_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Divergence between the sources of the documents table."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
