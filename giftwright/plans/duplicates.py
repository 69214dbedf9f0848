"""Person records that probably describe the same human being, grouped for merging before the load."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from giftwright.operators.components import connected_components
from giftwright.operators.quality import union_all
from giftwright.plans.accounts import PERSONS_SQL, build_persons
from giftwright.session import run_folder, stored
from giftwright.sources.extracts import Extracts
from giftwright.sources.schemas import OWNER_COLUMN

UNKNOWN_BIRTH = "1900-01-01"  # stands for a missing birth date
PHONE_DIGITS = 10  # shorter numbers lack an area code and say nothing


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Unicode NFC: an accented letter compares equal however it is encoded."""
    return text.str.normalize("NFC")


def comparable(name: str) -> Column:
    return F.lower(F.regexp_replace(composed(name), r"\s+", " "))


def contact_values(src: Extracts) -> DataFrame:
    """(constituent_id, contact): the email addresses and full phone numbers of each owner."""
    owner = F.col("owner_id").alias("constituent_id")
    emails = src.raw("internet_addresses").where(F.col("address").contains("@"))
    phones = src.raw("phones").select(owner, F.regexp_replace("phone_number", "[^0-9]", "").alias("contact"))
    return (
        emails.select(owner, F.lower(F.trim("address")).alias("contact"))
        .unionByName(phones.where(F.length("contact") >= PHONE_DIGITS))
        .distinct()
    )


def _to_lowest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Links each person to the lowest one with the same keys, so links grow with persons, not pairs."""
    lowest = rows.groupBy(*keys).agg(F.min("constituent_id").alias("other"))
    return rows.join(lowest, keys).select(F.col("constituent_id").alias("node"), "other")


def duplicate_persons(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every person who matches another, directly or through others.

    Two persons match when their names are equal and their birth dates do not differ, or when last
    name and first initial are equal and they share an email address or phone number. A person
    without a birth date therefore joins all persons of that name. Missing names match nobody.
    """
    src = Extracts(spark, root)
    full_name = ["first_name", "last_name"]
    people = stored(
        build_persons(src)
        .select(
            "constituent_id",
            *[comparable(c).alias(c) for c in full_name],
            F.nullif(F.col("birth_date"), F.lit(UNKNOWN_BIRTH).cast("date")).cast("string").alias("born"),
        )
        .distinct(),
        "comparable-persons",
    )
    undated = people.where("born is null").select(*full_name).distinct().withColumn("undated", F.lit(True))
    same_name = people.join(undated, full_name, "left").withColumn(
        "born", F.when(F.col("undated"), "").otherwise(F.col("born"))
    )
    same_contact = people.withColumn("initial", F.substring("first_name", 1, 1)).join(
        contact_values(src), "constituent_id"
    )
    links = _to_lowest(same_name, [*full_name, "born"]).unionByName(
        _to_lowest(same_contact, ["last_name", "initial", "contact"])
    )
    clusters = connected_components(links)
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n_members"))
    return clusters.join(sizes, "component").select(
        F.col("node").alias("constituent_id"), F.col("component").alias("cluster_id"), "n_members"
    )


# Columns that refer to a constituent.
REFERENCES = (*OWNER_COLUMN.items(), ("relations", "related_id"), ("jobs", "company_id"))


def repoint(src: Extracts, table: str, merged: DataFrame) -> DataFrame:
    """A source table with the survivor's id wherever it names a merged person; all rows stay."""
    rows = src.raw(table)
    for column in [c for t, c in REFERENCES if t == table]:
        new = merged.select(F.col("merged_id").alias("_old"), F.col("survivor_id").alias("_new"))
        rows = rows.join(new, F.col(column) == F.col("_old"), "left").withColumn(column, F.coalesce("_new", column))
        rows = rows.drop("_old", "_new")
    return rows


def _references(src: Extracts) -> DataFrame:
    """(constituent_id, n_references, gift_total) over the distinct rows of every referring table."""
    counted = []
    for table, column in REFERENCES:
        key = src.raw(table).columns[0]
        money = "amount" if table == "gifts" else F.lit(None).cast("decimal(19,4)").alias("amount")
        rows = src.raw(table).select(F.col(column).alias("constituent_id"), key, "modified_at", money).distinct()
        counted.append(rows.groupBy("constituent_id").agg(F.count("*").alias("n"), F.sum("amount").alias("amount")))
    return union_all(counted).groupBy("constituent_id").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))


def _check_merge(src: Extracts, folder: str, merged: DataFrame) -> None:
    """Raises an error if a written table still names a merged id, or lost rows or money."""
    for table in dict.fromkeys(t for t, _ in REFERENCES):
        totals = [F.count("*"), *([F.sum("amount")] if table == "gifts" else [])]
        written = src.spark.read.schema(src.raw(table).schema).parquet(f"{folder}/{table}")
        if src.raw(table).agg(*totals).first() != written.agg(*totals).first():
            raise ValueError(f"merging persons changed the rows or money of {table}")
        for column in [c for t, c in REFERENCES if t == table]:
            if not written.join(merged, F.col(column) == F.col("merged_id"), "left_semi").isEmpty():
                raise ValueError(f"{table}.{column} still names a merged person")


def merge_duplicate_persons(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One record per human being, its id carried into every table that refers to the merged ones.

    The lowest id of a cluster survives. What its record lacks comes from the member with the lowest
    id that has it. Writes below `folder` (a new one by default) the merged persons, the list of
    merged ids with their survivors, and every referring table under the surviving ids; then checks
    that no merged id is left and that no row or money was lost.
    """
    src = Extracts(spark, root)
    folder = folder or run_folder(spark, "merged-persons")
    clusters = stored(duplicate_persons(spark, root).select("constituent_id", "cluster_id"), "person-clusters")
    clusters.where("constituent_id <> cluster_id").select(
        F.col("constituent_id").alias("merged_id"), F.col("cluster_id").alias("survivor_id")
    ).write.parquet(f"{folder}/merged_ids")
    merged = spark.read.parquet(f"{folder}/merged_ids")

    def lowest(value: str | Column, name: str) -> Column:
        value = F.col(value) if isinstance(value, str) else value
        return F.min_by(value, F.when(value.isNotNull(), F.col("constituent_id"))).alias(name)

    born = F.nullif(F.col("birth_date"), F.lit(UNKNOWN_BIRTH).cast("date"))
    people = build_persons(src).join(clusters, "constituent_id", "left").join(_references(src), "constituent_id", "left")
    survivors = people.groupBy(F.coalesce("cluster_id", "constituent_id").alias("survivor_id")).agg(
        F.count("*").alias("n_members"),
        lowest("first_name", "first_name"),
        lowest("last_name", "last_name"),
        lowest(born, "birth_date"),
        lowest("deceased_date", "deceased_date"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_references"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(19,4)").alias("gift_total"),
    )
    survivors.withColumnRenamed("survivor_id", "constituent_id").write.parquet(f"{folder}/persons")
    for table in dict.fromkeys(t for t, _ in REFERENCES):
        repoint(src, table, merged).write.parquet(f"{folder}/{table}")
    _check_merge(src, folder, merged)
    return spark.read.parquet(f"{folder}/persons")


DUPLICATE_PERSONS_SQL = rf"""
with recursive p as (
  select distinct constituent_id as id, nullif(birth_date, date '{UNKNOWN_BIRTH}') as born,
         lower(regexp_replace(nfc_normalize(first_name), '\s+', ' ', 'g')) as fore,
         lower(regexp_replace(nfc_normalize(last_name), '\s+', ' ', 'g')) as sur
  from ({PERSONS_SQL})),
c as (
  select owner_id as id, lower(trim(address)) as contact from internet_addresses where address like '%@%'
  union
  select owner_id, regexp_replace(phone_number, '[^0-9]', '', 'g') from phones
  where length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= {PHONE_DIGITS}),
pc as (select * from p join c using (id)),
m as (
  select a.id as a, b.id as b from p a join p b on a.fore = b.fore and a.sur = b.sur and a.id <> b.id
  where a.born = b.born or a.born is null or b.born is null
  union
  select a.id, b.id from pc a join pc b on a.contact = b.contact and a.sur = b.sur and a.id <> b.id
  where left(a.fore, 1) = left(b.fore, 1)),
r as (select a, b from m union select r.a, m.b from r join m on r.b = m.a),
k as (select a as constituent_id, min(b) as cluster_id from r group by a)
select constituent_id, cluster_id, count(*) over (partition by cluster_id) as n_members from k
"""

_NAMED = "\n  union all ".join(
    f"select {column} as id, {'amount' if table == 'gifts' else 'null'} as amount from (select distinct * from {table})"
    for table, column in REFERENCES
)


def _survivor_sql(column: str) -> str:
    return f"arg_min({column}, constituent_id) filter (where {column} is not null) as {column}"


MERGE_DUPLICATE_PERSONS_SQL = f"""
with p as (
  select p.* replace (nullif(birth_date, date '{UNKNOWN_BIRTH}') as birth_date), coalesce(c.cluster_id, p.constituent_id) as survivor
  from ({PERSONS_SQL}) p left join ({DUPLICATE_PERSONS_SQL}) c on c.constituent_id = p.constituent_id),
named as (
  {_NAMED}),
r as (select survivor, count(*) as n, sum(amount) as amount from named join p on p.constituent_id = named.id group by 1),
m as (
  select survivor, count(*) as n_members, {', '.join(map(_survivor_sql, ('first_name', 'last_name', 'birth_date', 'deceased_date')))}
  from p group by 1)
select m.survivor as constituent_id, n_members, first_name, last_name, birth_date, deceased_date,
       coalesce(r.n, 0) as n_references, cast(coalesce(r.amount, 0) as decimal(19,4)) as gift_total
from m left join r using (survivor)
"""
