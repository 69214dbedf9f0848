"""Finding benchmark questions in documents, also with other numbers, names and units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.llm.common import ascii_lower, words
from giftwright.session import stored

# Units that count as one when they follow a number.
UNITS = (
    "mm|cm|m|km|in|ft|yd|mi|inches|feet|yards|miles|meters|metres|kilometers|kilometres|mg|g|kg|t|oz|lb|lbs|grams|"
    "kilograms|pounds|tons|tonnes|ml|l|liters|litres|gallons|ms|s|min|h|seconds|minutes|hours|days|weeks|months|years|"
    "cents|dollars|euros|percent|degrees"
)
# Applied in this order to the text; none changes the number of words.
PLACEHOLDERS = (
    (rf"(?<=\d )(?:{UNITS})(?![^\s.,;:!?])", "<unit>"),
    (r"(?<!\S)[+\-$€£]*\d[\d.,:/]*%?(?=\D|$)", "<number>"),
    # Any capitalised word, as a sentence may open with a name; documents and items are treated alike.
    (r"(?<![^\s\"'“‘«(\[¿¡])\p{Lu}\p{Ll}+", "<name>"),
)
BROADCAST_ROWS = 1_000_000


def template(text: Column) -> Column:
    """The text with numbers, names and units replaced by typed placeholders."""
    for pattern, placeholder in PLACEHOLDERS:
        text = F.regexp_replace(text, pattern, placeholder)
    return text


def _runs(rows: DataFrame, key: str, size: int) -> DataFrame:
    """(key, at, run, values) for every run of `size` words; a shorter text is one run.

    `run` hashes the words with their placeholders. `values` has, for each place of the run that is a
    placeholder, a hash of the word that stood there.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    worded = rows.select(
        key, words(ascii_lower(template(text))).alias("canonical"), words(ascii_lower(text)).alias("original")
    ).select(
        key,
        F.transform("canonical", lambda w: F.xxhash64(w)).alias("hashes"),
        F.transform(
            "canonical", lambda w, i: F.when(w.contains("<"), F.xxhash64(F.get("original", i)))
        ).alias("values"),
    )

    def run(word: Column, i: Column) -> Column:
        return F.struct(
            F.xxhash64(word, *[F.get("hashes", i + k) for k in range(1, size)]).alias("run"),
            F.array(*[F.get("values", i + k) for k in range(size)]).alias("values"),
        )

    n_runs = F.greatest(F.size("hashes") - (size - 1), F.least(F.size("hashes"), F.lit(1)))
    return worded.select(key, F.posexplode(F.slice(F.transform("hashes", run), F.lit(1), n_runs)).alias("at", "found")).select(
        key, "at", "found.run", "found.values"
    )


def leaks(docs: DataFrame, benchmark: DataFrame, window: int = 5, least_share: float = 0.5) -> DataFrame:
    """(doc_id, item_id, n_found, n_windows, share) for each benchmark item that a document holds.

    `docs` needs doc_id and text, `benchmark` item_id and text. Numbers, names and units become
    typed placeholders; every run of `window` words of every document is then looked up among those
    of the items. Runs that keep the distance they have in the item stand for one question, and what
    is equal in the item must be equal there: a question that names one person twice is not matched by
    a text that names two. Runs copied word for word count in any case. An item is held when
    `least_share` of its distinct runs are found. Runs that are placeholders only say nothing and are
    left out.

    NULL and empty texts hold nothing and are held by nothing; items shorter than `window` words
    can match a document of just these words only. Repeated rows of either table count once.
    """
    literal = F.exists(F.slice("values", F.lit(1), F.col("n_words")), lambda v: v.isNull())
    items = benchmark.where("item_id is not null").select("item_id", "text")
    n_words = F.least(F.size(words(F.col("text"))), F.lit(window))
    sized = items.select("item_id", n_words.alias("n_words")).where("n_words > 0").groupBy("item_id").agg(F.max("n_words").alias("n_words"))
    asked = stored(
        _runs(items, "item_id", window)
        .join(sized, "item_id")
        .where(literal)
        .select("item_id", F.col("at").alias("item_at"), "run", F.col("values").alias("item_values"))
        .distinct(),
        "benchmark-runs",
    )
    sizes = asked.groupBy("item_id").agg(F.count_distinct("run").alias("n_windows"))
    few = asked.count() <= BROADCAST_ROWS  # beyond it the join shuffles both sides
    hint = F.broadcast if few else (lambda df: df)

    place = ["doc_id", "item_id", "shift"]
    found = stored(
        _runs(docs.select("doc_id", "text"), "doc_id", window)
        .join(hint(asked), "run")
        .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"), "run", "values", "item_values"),
        "benchmark-hits",
    )
    filled = F.filter(F.arrays_zip("item_values", "values"), lambda pair: pair["item_values"].isNotNull())
    contradicted = (
        found.where("doc_id is not null")
        .select(*place, F.inline(filled))
        .groupBy(*place, "item_values")
        .agg((F.min("values") != F.max("values")).alias("differs"))
        .where("differs")
        .select(*place)
        .distinct()
        .withColumn("contradicted", F.lit(True))
    )
    return (
        found.join(contradicted, place, "left")
        .where(F.col("contradicted").isNull() | (F.col("values") == F.col("item_values")))
        .groupBy("doc_id", "item_id")
        .agg(F.count_distinct("run").alias("n_found"))
        .join(hint(sizes), "item_id")
        .select("doc_id", "item_id", "n_found", "n_windows", (F.col("n_found") / F.col("n_windows")).alias("share"))
        .where(F.col("share") >= least_share)
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaking = stored(leaks(docs, benchmark).select("doc_id").distinct(), "leaking-documents")
    return docs.join(leaking, "doc_id", "left_anti").select(*docs.columns)


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
