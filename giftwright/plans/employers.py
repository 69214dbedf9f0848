"""Real employers behind free-text company names, and the unbroken periods in which people had work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftwright.functions.constituents import is_organisation
from giftwright.functions.dates import FAR_FUTURE
from giftwright.operators.similarity import similar_pairs
from giftwright.plans.accounts import ORGANIZATIONS_SQL, preferred_names
from giftwright.plans.duplicates import composed
from giftwright.plans.employment import EMPLOYMENT_UNLINKED_SQL, build_employment_unlinked
from giftwright.session import run_folder, stored
from giftwright.sources.extracts import Extracts

STILL_LASTS = "9999-12-31"


def comparable_company(name: str) -> Column:
    """A company name for comparison: one accent encoding, lower case, letters and digits only, single blanks."""
    return F.trim(F.regexp_replace(F.lower(composed(name)), r"[^\p{L}\p{Nd}]+", " "))


def trigrams(text: str) -> Column:
    """The different three-character pieces of a text with a blank before and after it."""
    padded = F.concat(F.lit(" "), F.col(text), F.lit(" "))
    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(padded, i, F.lit(3)))
    )


def matched_employers(spark: SparkSession, root: str, least_similarity: float = 0.6) -> DataFrame:
    """The organisation that each free-text employer name most probably means.

    Names are compared by their three-character pieces. A name without an organisation that is similar
    enough is a new employer. Also writes the jobs of the matched names with their employer's id.
    """
    src = Extracts(spark, root)
    jobs = build_employment_unlinked(src).withColumn("employer", comparable_company("employer_name"))
    jobs = stored(jobs.where("employer <> ''"), "named-jobs")
    employers = jobs.groupBy("employer").agg(F.count("*").alias("n_jobs"))
    organisations = (
        src.raw("constituents")
        .where(is_organisation())
        .join(preferred_names(src), F.col("owner_id") == F.col("constituent_id"))
        .select("constituent_id", comparable_company("pref.last_name").alias("name"))
        .where("name <> ''")
        .groupBy("name")
        .agg(F.min("constituent_id").alias("constituent_id"))
    )
    pairs = similar_pairs(
        employers.select("employer", trigrams("employer").alias("pieces")),
        organisations.select("constituent_id", trigrams("name").alias("pieces")),
        "pieces",
        least_similarity,
    )
    best = pairs.groupBy("employer").agg(
        F.min_by(F.struct("constituent_id", "similarity"), F.struct(-F.col("similarity"), "constituent_id")).alias("best")
    )
    found = employers.join(best, "employer", "left").select(
        "employer", "n_jobs", F.col("best.constituent_id").alias("company_id"), F.col("best.similarity").alias("similarity")
    )
    folder = run_folder(spark, "matched-employers")
    found.write.parquet(f"{folder}/employers")
    result = spark.read.schema(found.schema).parquet(f"{folder}/employers")
    known = result.where("company_id is not null").select("employer", "company_id")
    jobs.join(known, "employer").withColumn("employer_id", F.col("company_id")).drop("employer", "company_id").write.parquet(
        f"{folder}/jobs"
    )
    return result


def employment_periods(spark: SparkSession, root: str) -> DataFrame:
    """The unbroken periods in which each constituent held at least one job.

    Periods that overlap or follow each other without a free day are one. A job without a start began
    on the day it was recorded or ended, whichever is earlier; one without any date has no period.
    """
    src = Extracts(spark, root)
    start, stop = F.to_date("start_date"), F.to_date("stop_date")
    unknown_start = F.when(stop.isNotNull(), F.least(F.to_date("created_at"), stop))
    lasts = F.col("stop_date").isNull() | (F.col("stop_date") > F.lit(FAR_FUTURE).cast("timestamp_ntz"))
    jobs = (
        src.raw("jobs")
        .join(src.constituent_ids(), F.col("owner_id") == F.col("constituent_id"), "left_semi")
        .select(
            "owner_id",
            F.coalesce(start, unknown_start).alias("first_day"),
            F.when(lasts, F.lit(STILL_LASTS).cast("date")).otherwise(stop).alias("last_day"),
        )
        .where("first_day <= last_day")
    )
    # At most one row per owner and day goes on, however many jobs an owner has.
    days = jobs.groupBy("owner_id", "first_day").agg(F.max("last_day").alias("last_day"), F.count("*").alias("n_jobs"))
    in_order = Window.partitionBy("owner_id").orderBy("first_day")
    busy_until = F.max("last_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    free_before = F.coalesce(F.datediff("first_day", busy_until) > 1, F.lit(True))
    periods = days.withColumn("free_before", free_before).withColumn(
        "period", F.count_if("free_before").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return periods.groupBy("owner_id", "period").agg(
        F.min("first_day").alias("period_start"),
        F.nullif(F.max("last_day"), F.lit(STILL_LASTS).cast("date")).alias("period_end"),
        F.sum("n_jobs").alias("n_jobs"),
    ).drop("period")


# Reference SQL (DuckDB), written independently.
def _comparable_sql(column: str) -> str:
    return rf"trim(regexp_replace(lower(nfc_normalize({column})), '[^\p{{L}}\p{{Nd}}]+', ' ', 'g'))"


def _pieces_sql(column: str) -> str:
    return f"list_distinct([substr(' ' || {column} || ' ', i, 3) for i in range(1, length({column}) + 1)])"


MATCHED_EMPLOYERS_SQL = f"""
with e as (
  select employer, count(*) as n_jobs
  from (select {_comparable_sql('employer_name')} as employer from ({EMPLOYMENT_UNLINKED_SQL})) where employer <> '' group by 1),
o as (
  select owner_id as id, {_comparable_sql('last_name')} as name from names n
  where rtrim(name_type) = 'a' and owner_id in (select constituent_id from ({ORGANIZATIONS_SQL}))
    and name_key = (select max(name_key) from names m where m.owner_id = n.owner_id and rtrim(m.name_type) = 'a')),
g as (select employer, unnest({_pieces_sql('employer')}) as piece from e),
h as (select distinct id, unnest({_pieces_sql('name')}) as piece from o where name <> ''),
gn as (select employer, count(*) as n from g group by 1), hn as (select id, count(*) as n from h group by 1),
common as (select employer, id, count(*) as n from g join h using (piece) group by 1, 2),
s as (
  select employer, id, common.n / (gn.n + hn.n - common.n)::double as similarity
  from common join gn using (employer) join hn using (id)),
b as (select *, row_number() over (partition by employer order by similarity desc, id) as place from s where similarity >= 0.6)
select e.employer, n_jobs, b.id as company_id, b.similarity from e left join b on b.employer = e.employer and place = 1
"""

EMPLOYMENT_PERIODS_SQL = f"""
with recursive j as (
  select owner_id, job_key,
         coalesce(start_date::date, case when stop_date is not null then least(created_at::date, stop_date::date) end) as a,
         case when stop_date is null or stop_date > timestamp '{FAR_FUTURE}' then date '{STILL_LASTS}' else stop_date::date end as b
  from jobs where owner_id in (select constituent_id from constituents)),
k as (select * from j where a <= b),
starts as (
  select distinct owner_id, a from k
  where not exists (select 1 from k o where o.owner_id = k.owner_id and o.a < k.a and date_diff('day', o.b, k.a) <= 1)),
placed as (
  select k.*, (select max(s.a) from starts s where s.owner_id = k.owner_id and s.a <= k.a) as period_start from k)
select owner_id, period_start, nullif(max(b), date '{STILL_LASTS}') as period_end, count(*) as n_jobs
from placed group by 1, 2
"""
