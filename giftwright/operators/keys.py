"""Keys and crosswalks: resolve external ids to target ids, build upserts, backfill ids, delete sets.

After a load, the target returns its own id for each external id (a
crosswalk). Later jobs point at target ids through these operators; without
a crosswalk the external id itself stands in, so a whole chain also runs
offline. Crosswalks are joined on their external id, which must be unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def external_id(*parts: str | Column, sep: str = "", prefix: str = "", suffix: str = "") -> Column:
    """Deterministic business key from the text of its parts."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat(F.lit(prefix), F.concat_ws(sep, *[c.cast("string") for c in cols]), F.lit(suffix))


def resolve_ids(
    df: DataFrame, column: str, crosswalk: DataFrame, out: str, default: str | None = None, ext: str = "external_id", tid: str = "target_id"
) -> DataFrame:
    """Adds `out`: the target id of `column` from the crosswalk, else `default` (else NULL)."""
    xw = crosswalk.select(F.col(ext).alias("_x_ext"), F.col(tid).alias("_x_tid"))
    joined = df.join(xw, F.col(column) == F.col("_x_ext"), "left")
    fallback = F.lit(default) if default is not None else F.lit(None).cast("string")
    return joined.withColumn(out, F.coalesce(F.col("_x_tid"), fallback)).drop("_x_ext", "_x_tid")


def values_to_send(
    new: DataFrame, held: DataFrame, on: str, fields: Sequence[str], id_col: str = "target_id"
) -> DataFrame:
    """Rows for a target that keeps the values it has: `on`, `id_col`, action and the fields.

    `held` has one row per account of the target, with its id and current values. New accounts are
    inserted whole. Known ones are updated with the values that the target lacks, the other fields
    being NULL; those that lack nothing give no row.
    """
    known = held.select(F.col(on).alias("_h_on"), F.col(id_col).alias("_h_id"), *[F.col(c).alias(f"_h_{c}") for c in fields])
    inserted = F.col("_h_id").isNull()
    sent = {c: F.when(inserted | F.col(f"_h_{c}").isNull(), F.col(c)) for c in fields}
    rows = new.join(known, F.col(on) == F.col("_h_on"), "left").select(
        on,
        F.col("_h_id").alias(id_col),
        F.when(inserted, "insert").otherwise("update").alias("action"),
        *[value.alias(c) for c, value in sent.items()],
    )
    return rows.where((F.col("action") == "insert") | F.coalesce(*fields).isNotNull())


def backfill_ids(df: DataFrame, results: DataFrame, on: str, id_col: str, result_id: str = "Id", result_key: str = "external_id") -> DataFrame:
    """Writes ids returned by a load into staged rows; rows with no returned id keep theirs."""
    r = results.filter(F.col(result_id).isNotNull()).select(F.col(result_key).alias("_r_key"), F.col(result_id).alias("_r_id"))
    out = df.join(r, F.col(on) == F.col("_r_key"), "left")
    current = F.col(id_col) if id_col in df.columns else F.lit(None).cast("string")
    return out.withColumn(id_col, F.coalesce(F.col("_r_id"), current)).drop("_r_key", "_r_id")


def delete_set(snapshot: DataFrame, keep: DataFrame, on: str, where: Column | None = None, id_col: str = "target_id") -> DataFrame:
    """Target ids of snapshot rows (optionally filtered) that the migration does not keep."""
    rows = snapshot if where is None else snapshot.filter(where)
    kept = keep.select(F.col(on).alias("_k_on")).distinct()
    return rows.join(kept, F.col(on) == F.col("_k_on"), "left_anti").select(id_col, on)
