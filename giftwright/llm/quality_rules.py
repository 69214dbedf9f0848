"""Document quality rules whose limits follow the documents of the same language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.llm.common import WHITE_SPACE, words
from giftwright.session import stored

SYMBOLS = "#*$%&|<>"
PUNCTUATION = "!?.,;:#*$%&|<>()[]{}=+~^_/\\@"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A share may exceed its group's median by SPREADS times the distance between the median and the
# lowest tenth below it, taken as at least the step given here.
STEPS = {
    "symbol_share": 0.01,
    "mark_share": 0.05,
    "capital_share": 0.05,
    "repeat_share": 0.1,
    "dup_line_share": 0.1,
}
SPREADS = 4
# Groups with fewer documents use the limits of their language, then those of all documents.
LEAST_GROUP = 50


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measures(docs: DataFrame) -> DataFrame:
    """Counts per document: words, their characters, symbols, repeated lines and repeated windows."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "lang", "source", text.alias("text"))
    rows = rows.select(
        "doc_id",
        "lang",
        "source",
        _without(F.col("text"), WHITE_SPACE).alias("word_chars"),
        (F.length("text") - _without(F.col("text"), SYMBOLS)).alias("n_symbols"),
        (F.length("text") - _without(F.col("text"), PUNCTUATION)).alias("n_marks"),
        (F.length("text") - _without(F.col("text"), CAPITALS)).alias("n_capitals"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"),
    )
    windows = F.slice(
        F.transform(
            "words",
            lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)),
        ),
        F.lit(1),
        F.greatest(F.size("words") - 2, F.lit(0)),
    )
    rows = rows.withColumn("windows", windows)
    # Most texts repeat no window; only the others have their windows sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    sorted_windows = F.when(
        repeats, F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    )
    rows = rows.withColumn("sorted", sorted_windows)
    found_twice = F.filter(
        "sorted",
        lambda x, i: F.coalesce(
            (F.when(i > 0, F.get("sorted", i - 1)["w"]) == x["w"]), F.lit(False)
        )
        | F.coalesce(F.get("sorted", i + 1)["w"] == x["w"], F.lit(False)),
    )
    rows = rows.withColumn("starts", F.sort_array(F.transform(found_twice, lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("starts", lambda s, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - s, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return rows.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        (F.col("n_symbols") / F.greatest("word_chars", F.lit(1))).alias("symbol_share"),
        (F.col("n_marks") / F.greatest("word_chars", F.lit(1))).alias("mark_share"),
        (F.col("n_capitals") / F.greatest("word_chars", F.lit(1))).alias("capital_share"),
        ((F.size("lines") - F.size(F.array_distinct("lines"))) / F.greatest(F.size("lines"), F.lit(1))).alias(
            "dup_line_share"
        ),
        (F.coalesce(covered, F.lit(0)) / F.greatest(F.size("words"), F.lit(1))).alias("repeat_share"),
    )


def _limits(sketches: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """The limit of each share from the sketches merged per `keys`."""
    merged = sketches.groupBy(*keys).agg(
        F.sum("n").alias("n"), *[F.kll_merge_agg_double(f"{s}_sketch").alias(s) for s in STEPS]
    )

    def limit(share: str, step: float) -> Column:
        median = F.kll_sketch_get_quantile_double(share, F.lit(0.5))
        low = F.kll_sketch_get_quantile_double(share, F.lit(0.1))
        return median + SPREADS * F.greatest(median - low, F.lit(step))

    return merged.where(F.col("n") >= LEAST_GROUP).select(
        *keys, *[limit(s, step).alias(f"{prefix}_{s}") for s, step in STEPS.items()]
    )


def judge(docs: DataFrame, least_words: int = 50, most_repeats: float = 0.5) -> DataFrame:
    """Measures each document and says whether it is kept.

    `docs` needs doc_id, text, lang and source. A document fails the base rules when it has fewer
    than `least_words` words or repeated three-word windows cover more than `most_repeats` of them.
    The others are held against limits learned from the data: per language and source, quantile
    sketches give the usual share of punctuation, capitals, repeated windows and repeated lines,
    and a document far above the usual is rejected. Sketches merge, so small groups fall back to
    their language and then to all documents; below `LEAST_GROUP` documents in all, only the base
    rules hold. NULL languages and sources form groups of their own. NULL and empty texts have no
    words and fail.
    """
    rows = stored(measures(docs), "quality-measures").withColumn(
        "base_failed",
        (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeats * F.col("n_words")),
    )
    rows = rows.withColumns({"lang_key": F.to_json(F.struct("lang")), "source_key": F.to_json(F.struct("source"))})
    sketches = stored(
        rows.where(~F.col("base_failed"))
        .groupBy("lang_key", "source_key")
        .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(s).alias(f"{s}_sketch") for s in STEPS]),
        "quality-sketches",
    )
    by_source = _limits(sketches, ["lang_key", "source_key"], "own")
    by_language = _limits(sketches, ["lang_key"], "language")
    overall = _limits(sketches, [], "overall").first() or {}  # one row at most
    held = rows.join(by_source, ["lang_key", "source_key"], "left").join(by_language, "lang_key", "left")
    within = F.lit(True)
    for share in STEPS:
        general = overall[f"overall_{share}"] if overall else float("inf")
        limit = F.coalesce(f"own_{share}", f"language_{share}", F.lit(general))
        within = within & (F.col(share) <= limit)
    return held.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & within).alias("kept"),
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    rejected = stored(judge(docs).where(~F.col("kept")).select("doc_id"), "rejected-documents")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdicts of the documents table."""
    return judge(spark.read.parquet(f"{root}/documents.parquet"))
