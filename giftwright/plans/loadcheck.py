"""Load results: validate load tables against target limits and triage rejected rows.

A target loader returns one result row per submitted row: the new id, or
NULL and an error text 'CLASS:offending value'. `triage_load_errors` groups
such rows by error class and value. The same grouping runs over returned
result files (`read_result_file`) and over the rows this module rejects
before a load, using the target's field limits, so problems can be fixed
before the target sees them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.operators.quality import union_all
from giftwright.plans.accounts import build_persons
from giftwright.plans.contacts import build_addresses, build_emails, build_phones
from giftwright.sources.extracts import Extracts

TEXT_LIMIT = 255
PHONE_LIMIT = 40
NAME_LIMIT = 80


def triage_load_errors_of(results: DataFrame, id_col: str = "Id", error_col: str = "Error", key_col: str = "row_key") -> DataFrame:
    """Failed rows (no returned id) per error class and offending value, with a count and an example key.

    The class is the text before the first ':' (the whole text when there is
    none); the offending value is the text after it, NULL without a colon.
    """
    failed = results.filter(F.col(id_col).isNull() | (F.trim(F.col(id_col)) == ""))
    err = F.col(error_col)
    has_colon = F.instr(err, ":") > 0
    cls = F.trim(F.when(has_colon, F.substring_index(err, ":", 1)).otherwise(err))
    value = F.when(has_colon, F.expr(f"substring({error_col}, instr({error_col}, ':') + 1)"))
    return (
        failed.select(cls.alias("error_class"), value.alias("offending_value"), F.col(key_col).alias("_k"))
        .groupBy("error_class", "offending_value")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("_k").alias("example_key"))
    )


def validation_results(table: DataFrame, load_table: str, key: str, rules: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """Result rows in the loader's format: the first failing rule gives 'CLASS:value' and a NULL id."""
    error: Column = F.lit(None).cast("string")
    for cls, failed, value in reversed(rules):
        error = F.when(F.coalesce(failed, F.lit(False)), F.concat(F.lit(cls + ":"), F.coalesce(value.cast("string"), F.lit("")))).otherwise(error)
    return table.select(
        F.lit(load_table).alias("load_table"),
        F.col(key).cast("string").alias("row_key"),
        F.when(error.isNull(), F.col(key).cast("string")).alias("Id"),
        error.alias("Error"),
    )


def _too_long(c: str, limit: int) -> tuple[str, Column, Column]:
    return ("STRING_TOO_LONG", F.length(c) > limit, F.lit(c))


def preload_results(spark: SparkSession, root: str) -> DataFrame:
    """Validation results for the contact and person load tables against the target's field limits."""
    src = Extracts(spark, root)
    persons = validation_results(
        build_persons(src),
        "persons",
        "constituent_id",
        [
            ("REQUIRED_FIELD_MISSING", F.col("last_name").isNull(), F.lit("last_name")),
            _too_long("first_name", NAME_LIMIT),
            _too_long("last_name", NAME_LIMIT),
        ],
    )
    addresses = validation_results(
        build_addresses(src),
        "addresses",
        "addr_key",
        [_too_long("street", TEXT_LIMIT), _too_long("city", NAME_LIMIT), ("INVALID_STATE", F.col("state") != F.upper("state"), F.col("state"))],
    )
    phones = validation_results(
        build_phones(src), "phones", "phone_id", [("REQUIRED_FIELD_MISSING", F.col("number") == "", F.lit("number")), _too_long("number", PHONE_LIMIT)]
    )
    emails = validation_results(
        build_emails(src), "emails", "int_key", [("INVALID_EMAIL_ADDRESS", F.col("web_address") != "", F.col("web_address")), _too_long("email", NAME_LIMIT)]
    )
    return union_all([persons, addresses, phones, emails])


def triage_load_errors(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows of the pre-load validation grouped by load table, error class and offending value."""
    results = preload_results(spark, root)
    parts = []
    for name in ("persons", "addresses", "phones", "emails"):
        part = triage_load_errors_of(results.filter(F.col("load_table") == name))
        parts.append(part.select(F.lit(name).alias("load_table"), "*"))
    return union_all(parts)
