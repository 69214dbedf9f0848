"""Data-quality operators: quarantine, duplicate keys, orphans and key checks.

Each returns a DataFrame of findings; none collects rows to the driver, so
the checks run at the same scale as the loads they guard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quarantine(df: DataFrame, parents: DataFrame, key: str, reason: str) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rows whose `key` is found in `parents`' first column, and the rest with a reason.

    One tagging join feeds both outputs, so accepted plus rejected always
    equals the input.
    """
    pcol = parents.columns[0]
    p = parents.select(F.col(pcol).alias("_parent")).distinct()
    tagged = df.join(p, F.col(key) == F.col("_parent"), "left").withColumn("_ok", F.col("_parent").isNotNull())
    accepted = tagged.filter(F.col("_ok")).drop("_parent", "_ok")
    rejected = tagged.filter(~F.col("_ok")).drop("_parent", "_ok").withColumn("reason", F.lit(reason))
    return accepted, rejected


def row_identity(df: DataFrame) -> Column:
    """A 64-bit fingerprint of the whole row, with NULL positions folded in.

    xxhash64 skips NULL inputs, so ('x', NULL) and (NULL, 'x') would hash
    alike; hashing a NULL mask alongside the values keeps them apart.
    """
    mask = F.concat_ws("", *[F.when(F.col(c).isNull(), F.lit("0")).otherwise(F.lit("1")) for c in df.columns])
    return F.xxhash64(mask, *[F.col(c) for c in df.columns])


def duplicate_keys(df: DataFrame, key: Column, table_name: str) -> DataFrame:
    """Key values on two or more rows, telling exact repeats from conflicting versions.

    Rows are hashed once (xxhash64 over all columns) so the distinct-row count
    is a count of distinct hashes inside the key's group, not a second shuffle
    of full rows.
    """
    keyed = df.select(key.alias("key_value"), row_identity(df).alias("_h")).filter(F.col("key_value").isNotNull())
    per = keyed.groupBy("key_value").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("_h").alias("n_distinct_rows")
    )
    return per.filter(F.col("n_rows") > 1).select(
        F.lit(table_name).alias("table_name"),
        "key_value",
        "n_rows",
        "n_distinct_rows",
        (F.col("n_distinct_rows") > 1).alias("is_conflict"),
    )


def key_violations(df: DataFrame, key: Column, table_name: str, width: int) -> DataFrame:
    """NULL keys, key values held by more than one distinct row, and keys longer than `width`."""
    keyed = df.select(key.alias("k"), row_identity(df).alias("_h"))
    # NULL keys form one group of their own, so one chain of aggregations gives every count.
    per_key = keyed.groupBy("k").agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct("_h").alias("_versions"))
    totals = per_key.agg(
        F.sum("_rows").alias("n_rows"),
        F.sum(F.when(F.col("k").isNull(), F.col("_rows"))).alias("n_null"),
        F.count_if(F.col("k").isNotNull() & (F.col("_versions") > 1)).alias("n_duplicate_values"),
        F.count_if(F.length("k") > width).alias("n_too_long"),
    )
    return totals.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"),
        "n_duplicate_values",
        "n_too_long",
    )


def references(child: DataFrame, row_key: str, table_name: str, columns: dict[str, tuple[str, Column]]) -> DataFrame:
    """(parent, table_name, column_name, row_key, missing_value) of every reference held by `child`'s rows.

    `columns` gives for each referencing column the parent it points at and which rows to look at. A table
    is read once, whatever the number of its columns.
    """
    held = [
        F.when(
            where,
            F.struct(
                F.lit(parent).alias("parent"),
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(row_key).cast("string").alias("row_key"),
                F.col(column).cast("string").alias("missing_value"),
            ),
        )
        for column, (parent, where) in columns.items()
    ]
    return child.select(F.inline(F.array(*held))).where("missing_value is not null")


def find_orphans(found: Sequence[DataFrame], parents: dict[str, DataFrame]) -> DataFrame:
    """References (see `references`) that name no key of their parent; one row per distinct (row key, missing value).

    `parents` has the keys of each parent in its first column. All references are looked up in one join, so
    a task sorts one share of them, not a share for each referencing column. It is an outer join because the
    planner moves an anti join into every branch of the union, where each branch sorts on its own.
    """
    keys = union_all(
        [df.select(F.lit(name).alias("parent"), F.col(df.columns[0]).cast("string").alias("missing_value")) for name, df in parents.items()]
    )
    known = keys.distinct().withColumn("is_known", F.lit(True))
    orphans = union_all(found).join(known, ["parent", "missing_value"], "left").where("is_known is null")
    return orphans.select("table_name", "column_name", "row_key", "missing_value").distinct()


def multiple_flagged(df: DataFrame, owner: str, key: str, flagged: Column, table_name: str) -> DataFrame:
    """Owners with two or more distinct flagged keys."""
    rows = df.filter(flagged).select(owner, key).distinct()
    per = rows.groupBy(owner).agg(
        F.count(F.lit(1)).alias("n_preferred"), F.min(key).alias("first_key"), F.max(key).alias("last_key")
    )
    return per.filter(F.col("n_preferred") > 1).select(
        F.lit(table_name).alias("table_name"), F.col(owner).alias("owner_id"), "n_preferred", "first_key", "last_key"
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
