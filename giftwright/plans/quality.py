"""Data-quality reports over the raw extracts, run before and after a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from giftwright.functions.dates import EARLIEST_CREATED, FAR_FUTURE
from giftwright.functions.text import eq, not_blank, rt
from giftwright.operators import quality as Q
from giftwright.operators.ledger import REAL_KEY_MIN
from giftwright.sources.extracts import Extracts
from giftwright.sources.schemas import OWNER_COLUMN, SCHEMAS, TABLES


def table_key(table: str) -> Column:
    """Key of a raw table as text: its first column; for code_values 'code_table|code'."""
    if table == "code_values":
        return F.concat(F.col("code_table"), F.lit("|"), rt("code"))
    return F.col(SCHEMAS[table].fields[0].name).cast("string")


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values on more than one row, telling exact repeats from conflicting versions."""
    src = Extracts(spark, root)
    return Q.union_all([Q.duplicate_keys(src.raw(t), table_key(t), t) for t in TABLES])


def key_violations(spark: SparkSession, root: str, width: int = 18) -> DataFrame:
    """Per table: NULL keys, keys held by several distinct rows and keys too long for the target id."""
    src = Extracts(spark, root)
    return Q.union_all([Q.key_violations(src.raw(t), table_key(t), t, width) for t in TABLES])


def multiple_primaries(spark: SparkSession, root: str) -> DataFrame:
    """Owners with more than one preferred contact point in the source."""
    src = Extracts(spark, root)
    emails = Q.multiple_flagged(src.raw("internet_addresses"), "owner_id", "int_key", eq("preferred", "Y"), "internet_addresses")
    addrs = Q.multiple_flagged(src.raw("addresses"), "owner_id", "addr_key", eq(rt("locator"), "g"), "addresses")
    return emails.unionByName(addrs)


def find_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose reference points at no existing parent, per referencing column."""
    src = Extracts(spark, root)
    columns = {t: {c: ("constituents", F.col(c).isNotNull())} for t, c in OWNER_COLUMN.items()}
    columns["relations"]["related_id"] = ("constituents", not_blank("related_id"))
    columns["jobs"]["company_id"] = ("constituents", F.col("company_id").isNotNull())
    columns["gifts"] |= {c: ("gifts", F.col(c) > REAL_KEY_MIN) for c in ("pledge_key", "joint_key", "honor_key")}
    columns["installments"] = {"pledge_key": ("gifts", F.col("pledge_key").isNotNull())}
    found = [Q.references(src.raw(t), SCHEMAS[t].fields[0].name, t, held) for t, held in columns.items()]
    return Q.find_orphans(found, {"constituents": src.constituent_ids(), "gifts": src.raw("gifts").select("gift_key")})


ANOMALY_TABLES = tuple(t for t in TABLES if t != "code_values")


def date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Suspicious dates per table and column: reversed stamps, far-future and year-1900 sentinels, pre-1905 creation."""
    src = Extracts(spark, root)
    far = F.lit(FAR_FUTURE).cast("timestamp_ntz")
    early = F.lit(EARLIEST_CREATED).cast("timestamp_ntz")
    parts = []
    for t in ANOMALY_TABLES:
        df = src.raw(t)
        checks: list[tuple[str, str, Column]] = []
        for f in df.schema.fields:
            if not isinstance(f.dataType, TimestampNTZType):
                continue
            c = F.col(f.name)
            checks.append((f.name, "far_future", c >= far))
            checks.append((f.name, "year_1900", F.year(c) == 1900))
            if f.name == "modified_at":
                checks.append((f.name, "reversed", c < F.col("created_at")))
            if f.name == "created_at":
                checks.append((f.name, "pre_1905_created", c < early))
        aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_{i}") for i, (_, _, cond) in enumerate(checks)]
        row = df.agg(*aggs)
        pieces = [
            F.struct(F.lit(col).alias("column_name"), F.lit(kind).alias("anomaly"), F.col(f"_{i}").alias("n_rows"))
            for i, (col, kind, _) in enumerate(checks)
        ]
        parts.append(row.select(F.inline(F.array(*pieces))).select(F.lit(t).alias("table_name"), "*"))
    return Q.union_all(parts).filter(F.col("n_rows") > 0)


ROW_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def dense_rank_ids(keys: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Gap-free 1-based rank of each (unique) key in ascending binary order, as `surrogate_id`.

    The keys are range-partitioned and sorted within partitions, then
    checkpointed to the shared folder, which fixes the partition boundaries
    (range partitioning samples) so every later read sees the same layout.
    A key's rank is its partition's offset (a cumulative sum over the
    per-partition counts, one small row per partition) plus its position in
    the partition. No task holds more than one partition, and the result does
    not depend on how the data is partitioned.
    """
    from giftwright.session import shared_dir

    shared_dir(keys.sparkSession)
    n = partitions or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = keys.select(key).repartitionByRange(n, key).sortWithinPartitions(key).checkpoint(eager=True)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).select(
        key,
        F.shiftright("_mid", ROW_BITS).alias("_part"),
        (F.col("_mid").bitwiseAND(F.lit((1 << ROW_BITS) - 1))).alias("_pos"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    ranked = tagged.join(F.broadcast(offsets), "_part")
    return ranked.select(key, (F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias("surrogate_id"))


def assign_surrogate_ids(spark: SparkSession, root: str, prefix: str = "MOCK") -> DataFrame:
    """Gap-free sequential ids for all constituents in binary key order, stable across runs."""
    ranked = dense_rank_ids(Extracts(spark, root).constituent_ids(), "constituent_id")
    return ranked.select(
        "constituent_id",
        "surrogate_id",
        F.concat(F.lit(prefix), F.lpad(F.col("surrogate_id").cast("string"), 14, "0")).alias("target_id"),
    )


# Reference SQL (DuckDB), written independently.
def _key_sql(t: str) -> str:
    if t == "code_values":
        return "code_table || '|' || rtrim(code)"
    return f"cast({SCHEMAS[t].fields[0].name} as varchar)"


DUPLICATE_KEYS_SQL = "\nunion all\n".join(
    f"""select '{t}' as table_name, k as key_value, count(*) as n_rows, count(distinct r) as n_distinct_rows,
       count(distinct r) > 1 as is_conflict
from (select {_key_sql(t)} as k, t as r from {t} t) where k is not null group by k having count(*) > 1"""
    for t in TABLES
)

KEY_VIOLATIONS_SQL = "\nunion all\n".join(
    f"""select '{t}' as table_name, (select count(*) from {t}) as n_rows,
       (select count(*) from {t} t where {_key_sql(t)} is null) as n_null,
       (select count(*) from (select k from (select distinct {_key_sql(t)} as k, t from {t} t) where k is not null group by k having count(*) > 1)) as n_duplicate_values,
       (select count(distinct k) from (select {_key_sql(t)} as k from {t} t) where length(k) > 18) as n_too_long"""
    for t in TABLES
)

MULTIPLE_PRIMARIES_SQL = """
select 'internet_addresses' as table_name, owner_id, count(distinct int_key) as n_preferred, min(int_key) as first_key, max(int_key) as last_key
from internet_addresses where preferred = 'Y' group by owner_id having count(distinct int_key) > 1
union all
select 'addresses', owner_id, count(distinct addr_key), min(addr_key), max(addr_key)
from addresses where rtrim(locator) = 'g' group by owner_id having count(distinct addr_key) > 1
"""


def _orphans_sql() -> str:
    parts = []
    for t in ("names", "relations", "addresses", "phones", "internet_addresses", "schools", "jobs", "research_records", "gifts"):
        k, o = SCHEMAS[t].fields[0].name, OWNER_COLUMN[t]
        parts.append(
            f"select distinct '{t}' as table_name, '{o}' as column_name, cast({k} as varchar) as row_key, {o} as missing_value "
            f"from {t} where {o} is not null and {o} not in (select constituent_id from constituents)"
        )
    parts.append(
        "select distinct 'relations', 'related_id', cast(rel_key as varchar), related_id from relations "
        "where coalesce(trim(related_id), '') <> '' and related_id not in (select constituent_id from constituents)"
    )
    parts.append(
        "select distinct 'jobs', 'company_id', cast(job_key as varchar), company_id from jobs "
        "where company_id is not null and company_id not in (select constituent_id from constituents)"
    )
    for c in ("pledge_key", "joint_key", "honor_key"):
        parts.append(
            f"select distinct 'gifts', '{c}', cast(gift_key as varchar), cast({c} as varchar) from gifts "
            f"where {c} > 5000 and {c} not in (select gift_key from gifts)"
        )
    parts.append(
        "select distinct 'installments', 'pledge_key', cast(inst_key as varchar), cast(pledge_key as varchar) from installments "
        "where pledge_key is not null and pledge_key not in (select gift_key from gifts)"
    )
    return "\nunion all\n".join(parts)


FIND_ORPHANS_SQL = _orphans_sql()


def _anomalies_sql() -> str:
    parts = []
    for t in ANOMALY_TABLES:
        for f in SCHEMAS[t].fields:
            if not isinstance(f.dataType, TimestampNTZType):
                continue
            c = f.name
            parts.append(f"select '{t}' as table_name, '{c}' as column_name, 'far_future' as anomaly, count(*) filter (where {c} >= timestamp '2500-01-01') as n_rows from {t}")
            parts.append(f"select '{t}', '{c}', 'year_1900', count(*) filter (where year({c}) = 1900) from {t}")
            if c == "modified_at":
                parts.append(f"select '{t}', '{c}', 'reversed', count(*) filter (where modified_at < created_at) from {t}")
            if c == "created_at":
                parts.append(f"select '{t}', '{c}', 'pre_1905_created', count(*) filter (where created_at < timestamp '1905-01-01') from {t}")
    return "select * from (" + "\nunion all\n".join(parts) + ") where n_rows > 0"


DATE_ANOMALIES_SQL = _anomalies_sql()

ASSIGN_SURROGATE_IDS_SQL = """
select constituent_id, row_number() over (order by constituent_id) as surrogate_id,
       'MOCK' || lpad(cast(row_number() over (order by constituent_id) as varchar), 14, '0') as target_id
from constituents
"""
