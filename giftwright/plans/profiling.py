"""Profiling reports over the twelve raw extracts.

Column rows come from the declared schemas; counts come from one aggregation
per table. Code lists are joined from the fixed-size code table, so code
expansion and code usage never re-scan a table per code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from giftwright.functions.text import rt
from giftwright.operators.profiling import (
    approx_distinct,
    column_measures,
    filled,
    max_text_length,
    over_255,
    value_counts,
)
from giftwright.operators.quality import union_all
from giftwright.operators.survivorship import top_k
from giftwright.session import stored
from giftwright.sources.extracts import Extracts
from giftwright.sources.schemas import LOOKUP_MAP, SCHEMAS, TABLES

CODE_TABLES = tuple(t for t in TABLES if t not in ("installments", "research_records"))


def lookup_map_frame(spark: SparkSession) -> DataFrame:
    """The code-column map as a small frame: (table_name, column_name, lookup_table)."""
    schema = StructType([StructField(n, StringType(), False) for n in ("table_name", "column_name", "lookup_table")])
    return spark.createDataFrame([(t, c, lt) for (t, c), lt in LOOKUP_MAP.items()], schema)


def schema_frame(spark: SparkSession, tables: Sequence[str] = TABLES) -> DataFrame:
    """One row per declared column: table, column, 1-based position and type name."""
    rows = [
        (t, f.name, i + 1, f.dataType.simpleString()) for t in tables for i, f in enumerate(SCHEMAS[t].fields)
    ]
    schema = StructType(
        [
            StructField("table_name", StringType(), False),
            StructField("column_name", StringType(), False),
            StructField("ordinal", IntegerType(), False),
            StructField("data_type", StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _field_counts(src: Extracts, tables: Sequence[str] = TABLES) -> DataFrame:
    parts = []
    for t in tables:
        df = src.raw(t)
        counts = column_measures(df, {"n_filled": filled, "n_rows": lambda c, _t: F.count(F.lit(1))})
        parts.append(counts.select(F.lit(t).alias("table_name"), "column_name", "n_rows", "n_filled"))
    return union_all(parts)


def field_usage(spark: SparkSession, root: str) -> DataFrame:
    """How many rows fill each column of each table (one scan per table)."""
    return _field_counts(Extracts(spark, root))


def column_meta(spark: SparkSession) -> DataFrame:
    """Declared columns with position, type and code list; no data is read."""
    return schema_frame(spark).join(lookup_map_frame(spark), ["table_name", "column_name"], "left")


def build_column_inventory(src: Extracts) -> DataFrame:
    out = column_meta(src.spark).join(_field_counts(src), ["table_name", "column_name"], "left")
    nulls = F.col("n_filled") < F.col("n_rows")
    return out.select(
        "table_name", "column_name", "ordinal", "data_type", F.coalesce(nulls, F.lit(False)).alias("has_nulls"), "lookup_table"
    )


def column_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per column of every table: position, type, observed NULLs and its code list."""
    return build_column_inventory(Extracts(spark, root))


def build_expand_lookup_codes(src: Extracts) -> DataFrame:
    lk = lookup_map_frame(src.spark)
    codes = src.raw("code_values").select(
        F.col("code_table").alias("lookup_table"), rt("code").alias("code"), F.trim("value").alias("label")
    )
    joined = codes.join(F.broadcast(lk), "lookup_table", "inner")
    # Numbering runs over one column's code list at a time, which the fixed-size code table bounds.
    order = Window.partitionBy("table_name", "column_name").orderBy("code", "label")
    return joined.select(
        "table_name", "column_name", F.row_number().over(order).cast("int").alias("code_number"), "code", "label"
    )


def expand_lookup_codes(spark: SparkSession, root: str) -> DataFrame:
    """Allowed codes of every mapped code column, numbered in code order."""
    return build_expand_lookup_codes(Extracts(spark, root))


def mapped_columns(table: str) -> list[str]:
    return [c for (t, c) in LOOKUP_MAP if t == table]


def _mapped_value_counts(src: Extracts, tables: Sequence[str]) -> DataFrame:
    parts = []
    for t in tables:
        cols = mapped_columns(t)
        if not cols:
            continue
        counts = value_counts(src.raw(t), cols, lambda c: F.rtrim(F.col(c)))
        parts.append(counts.select(F.lit(t).alias("table_name"), "column_name", "value", "n_rows"))
    return union_all(parts)


def build_code_usage(src: Extracts) -> DataFrame:
    codes = build_expand_lookup_codes(src)
    counts = _mapped_value_counts(src, CODE_TABLES)
    out = codes.join(
        counts.withColumnRenamed("value", "code"), ["table_name", "column_name", "code"], "left"
    )
    return out.select(
        "table_name", "column_name", "code_number", "code", F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows")
    )


def code_usage(spark: SparkSession, root: str) -> DataFrame:
    """Rows using each allowed code of each mapped column, zero for unused codes."""
    return build_code_usage(Extracts(spark, root))


def build_usage_report(src: Extracts) -> DataFrame:
    """Column rows and code rows; each table is scanned once for fills and once for code counts."""
    meta = column_meta(src.spark).select("table_name", "column_name", "data_type", "lookup_table")
    fills = _field_counts(src).select("table_name", "column_name", F.col("n_filled").alias("usage"))
    column_rows = meta.join(fills, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.lit(0).alias("code_number"),
        F.lit(None).cast("string").alias("code"),
        F.lit(None).cast("string").alias("label"),
        "data_type",
        "lookup_table",
        "usage",
    )
    codes = build_expand_lookup_codes(src)
    counts = _mapped_value_counts(src, CODE_TABLES).withColumnRenamed("value", "code")
    code_rows = (
        codes.join(counts, ["table_name", "column_name", "code"], "left")
        .join(meta, ["table_name", "column_name"], "left")
        .select(
            "table_name",
            "column_name",
            "code_number",
            "code",
            "label",
            "data_type",
            "lookup_table",
            F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("usage"),
        )
    )
    return column_rows.unionByName(code_rows)


def usage_report(spark: SparkSession, root: str) -> DataFrame:
    """Full profiling report: one line per column and one per allowed code."""
    return build_usage_report(Extracts(spark, root))


def text_column_report(table: DataFrame) -> DataFrame:
    """Per text column of a load table: distinct values and the longest value, for sizing target fields."""
    strings = [f.name for f in table.schema.fields if isinstance(f.dataType, StringType)]
    return column_measures(
        table,
        {"n_distinct": lambda c, _t: F.count_distinct(c), "max_length": max_text_length},
        strings,
    ).select("column_name", F.col("n_distinct").cast("bigint").alias("n_distinct"), F.col("max_length").cast("int").alias("max_length"))


def person_field_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values and longest value of each text column of the person load table."""
    from giftwright.plans.accounts import build_persons

    return text_column_report(build_persons(Extracts(spark, root)))


def picklist_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values present in each mapped code column, flagged known or unknown."""
    src = Extracts(spark, root)
    counts = _mapped_value_counts(src, CODE_TABLES)
    lk = lookup_map_frame(spark)
    codes = (
        src.raw("code_values")
        .groupBy(F.col("code_table").alias("lookup_table"), rt("code").alias("value"))
        .agg(F.min(F.trim("value")).alias("label"))
    )
    known = codes.join(F.broadcast(lk), "lookup_table", "inner").drop("lookup_table").withColumn("_known", F.lit(True))
    out = counts.join(known, ["table_name", "column_name", "value"], "left")
    return out.select(
        "table_name", "column_name", "value", "n_rows", F.coalesce("_known", F.lit(False)).alias("is_known"), "label"
    )


LONGEST_CODE = 64  # longer values are told apart by a digest and match no code


def text_columns(table: str) -> list[str]:
    """Text columns of a source table that could hold codes; the code lists' own codes are left out."""
    own = ("code", "code_table") if table == "code_values" else ()
    return [f.name for f in SCHEMAS[table].fields if f.dataType == StringType() and f.name not in own]


def column_values(src: Extracts) -> DataFrame:
    """(table_name, column_name, value): every different value of every text column, blank ones left out."""
    found = []
    for table in TABLES:
        texts = text_columns(table)
        if not texts:
            continue
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.rtrim(c).alias("text")) for c in texts])
        short = F.when(F.length("text") <= LONGEST_CODE, F.col("text")).otherwise(F.concat(F.lit("\0"), F.sha2("text", 256)))
        rows = src.raw(table).select(F.inline(cells)).where("text <> ''")
        found.append(rows.select(F.lit(table).alias("table_name"), "column_name", short.alias("value")).distinct())
    return union_all(found)


def inferred_lookups(spark: SparkSession, root: str, least_share: float = 0.8) -> DataFrame:
    """Which text columns hold codes of which code list, judged by their values alone.

    A column belongs to a list when at least `least_share` of its different values are codes of it.
    `is_mapped` tells whether the known lookup map says the same.
    """
    src = Extracts(spark, root)
    values = stored(column_values(src), "column-values")
    codes = src.raw("code_values").select(F.col("code_table").alias("lookup_table"), F.rtrim("code").alias("value")).distinct()
    column = ["table_name", "column_name"]
    known = values.join(codes, "value").groupBy(*column, "lookup_table").agg(F.count("*").alias("n_known"))
    mapped = lookup_map_frame(spark).withColumn("_mapped", F.lit(True))
    return (
        known.join(values.groupBy(*column).agg(F.count("*").alias("n_values")), column)
        .where(F.col("n_known") / F.col("n_values") >= least_share)
        .join(mapped, [*column, "lookup_table"], "left")
        .select(*column, "lookup_table", "n_values", "n_known", F.col("_mapped").isNotNull().alias("is_mapped"))
    )


def max_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Longest value of each text column (code points, trailing blanks excluded)."""
    src = Extracts(spark, root)
    parts = []
    for t in TABLES:
        df = src.raw(t)
        strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if not strings:
            continue
        m = column_measures(df, {"max_length": max_text_length, "n_over_255": over_255}, strings)
        parts.append(
            m.select(
                F.lit(t).alias("table_name"),
                "column_name",
                F.col("max_length").cast("int").alias("max_length"),
                F.col("n_over_255").cast("bigint").alias("n_over_255"),
            )
        )
    return union_all(parts)


def approx_top_values(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most frequent values of each mapped code column.

    Counts are exact per (column, value) with map-side partial aggregation, so
    they are within any error bound; only k rows per column are kept.
    """
    src = Extracts(spark, root)
    tables = [t for t in CODE_TABLES if t != "code_values"]
    counts = _mapped_value_counts(src, tables).withColumn("est_count", F.col("n_rows").cast("double"))
    best = top_k(counts, ["table_name", "column_name"], [F.col("est_count").desc(), F.col("value")], k)
    return best.select("table_name", "column_name", F.col("rank").cast("int").alias("rank"), "value", "est_count")


def approx_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct values per column (HyperLogLog, one scan per table)."""
    src = Extracts(spark, root)
    parts = []
    for t in TABLES:
        m = column_measures(src.raw(t), {"approx_distinct": lambda c, _t: approx_distinct(c)})
        parts.append(
            m.select(F.lit(t).alias("table_name"), "column_name", F.col("approx_distinct").cast("double").alias("approx_distinct"))
        )
    return union_all(parts)


# Reference SQL (DuckDB), written independently; one statement per table and column.
def _field_usage_sql() -> str:
    parts = []
    for t in TABLES:
        for f in SCHEMAS[t].fields:
            parts.append(f"select '{t}' as table_name, '{f.name}' as column_name, count(*) as n_rows, count({f.name}) as n_filled from {t}")
    return "\nunion all\n".join(parts)


FIELD_USAGE_SQL = _field_usage_sql()


def _lookup_values_sql() -> str:
    rows = ", ".join(f"('{t}', '{c}', '{lt}')" for (t, c), lt in LOOKUP_MAP.items())
    return f"lk(table_name, column_name, lookup_table) as (values {rows})"


EXPAND_LOOKUP_CODES_SQL = f"""
with {_lookup_values_sql()}
select table_name, column_name,
       cast(row_number() over (partition by table_name, column_name order by rtrim(v.code), trim(v.value)) as integer) as code_number,
       rtrim(v.code) as code, trim(v.value) as label
from lk join code_values v on v.code_table = lk.lookup_table
"""


def _code_counts_sql(tables: Sequence[str]) -> str:
    parts = []
    for t in tables:
        for c in mapped_columns(t):
            parts.append(f"select '{t}' as table_name, '{c}' as column_name, rtrim({c}) as value, count(*) as n from {t} where {c} is not null group by 3")
    return "\nunion all\n".join(parts)


CODE_USAGE_SQL = f"""
with e as ({EXPAND_LOOKUP_CODES_SQL}),
u as ({_code_counts_sql(CODE_TABLES)})
select e.table_name, e.column_name, e.code_number, e.code, coalesce(u.n, 0) as n_rows
from e left join u on u.table_name = e.table_name and u.column_name = e.column_name and u.value = e.code
"""

PICKLIST_VALUES_SQL = f"""
with {_lookup_values_sql()},
u as ({_code_counts_sql(CODE_TABLES)}),
cv as (select code_table, rtrim(code) as code, min(trim(value)) as label from code_values group by 1, 2)
select u.table_name, u.column_name, u.value, u.n as n_rows, cv.code is not null as is_known, cv.label
from u join lk on lk.table_name = u.table_name and lk.column_name = u.column_name
left join cv on cv.code_table = lk.lookup_table and cv.code = u.value
"""


def _max_lengths_sql() -> str:
    parts = []
    for t in TABLES:
        for f in SCHEMAS[t].fields:
            if isinstance(f.dataType, StringType):
                parts.append(
                    f"select '{t}' as table_name, '{f.name}' as column_name, cast(max(length(rtrim({f.name}))) as integer) as max_length, "
                    f"count(*) filter (where length(rtrim({f.name})) > 255) as n_over_255 from {t}"
                )
    return "\nunion all\n".join(parts)


MAX_LENGTHS_SQL = _max_lengths_sql()


def _type_name(dt) -> str:
    return dt.simpleString()


def _inventory_sql() -> str:
    parts = []
    for t in TABLES:
        for i, f in enumerate(SCHEMAS[t].fields):
            lt = LOOKUP_MAP.get((t, f.name))
            lts = f"'{lt}'" if lt else "cast(null as varchar)"
            parts.append(
                f"select '{t}' as table_name, '{f.name}' as column_name, {i + 1} as ordinal, '{_type_name(f.dataType)}' as data_type, "
                f"count({f.name}) < count(*) as has_nulls, {lts} as lookup_table from {t}"
            )
    return "\nunion all\n".join(parts)


COLUMN_INVENTORY_SQL = _inventory_sql()

USAGE_REPORT_SQL = f"""
with inv as ({COLUMN_INVENTORY_SQL}), fu as ({FIELD_USAGE_SQL}), cu as ({CODE_USAGE_SQL}), e as ({EXPAND_LOOKUP_CODES_SQL})
select inv.table_name, inv.column_name, 0 as code_number, cast(null as varchar) as code, cast(null as varchar) as label,
       inv.data_type, inv.lookup_table, fu.n_filled as usage
from inv join fu using (table_name, column_name)
union all
select e.table_name, e.column_name, e.code_number, e.code, e.label, inv.data_type, inv.lookup_table, cu.n_rows
from e join cu using (table_name, column_name, code_number) join inv using (table_name, column_name)
"""

_CELLS = "\n  union all ".join(
    f"select distinct '{t}' as table_name, '{c}' as column_name, rtrim({c}) as value from {t}" for t in TABLES for c in text_columns(t)
)
INFERRED_LOOKUPS_SQL = f"""
with v as (
  select * from (
  {_CELLS})
  where value <> ''),
c as (select distinct code_table as lookup_table, rtrim(code) as value from code_values),
n as (select table_name, column_name, count(*) as n_values from v group by 1, 2),
k as (select table_name, column_name, lookup_table, count(*) as n_known from v join c using (value) group by 1, 2, 3)
select table_name, column_name, lookup_table, n_values, n_known,
       (table_name, column_name, lookup_table) in ({", ".join(f"('{t}', '{c}', '{l}')" for (t, c), l in LOOKUP_MAP.items())}) as is_mapped
from k join n using (table_name, column_name) where n_known / n_values::double >= 0.8
"""
