"""Employment: jobs at registered employers and jobs under a placeholder employer.

One employer can hold a large share of all jobs; the job-to-employer join is
a key join that adaptive execution splits when a key is skewed, and no
window is partitioned by employer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.functions.dates import DEFAULT_AS_OF, EARLIEST_CREATED, as_date, swap_reversed
from giftwright.functions.text import blank_null, eq, is_blank, rt
from giftwright.operators.survivorship import flag_primary
from giftwright.sources.extracts import Extracts, lookup


def job_status(as_of: dt.date) -> Column:
    """'Active' for act/actS, 'Left' for a blank status whose stop date has passed, else the code's label."""
    code = rt("status")
    cutoff = F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")
    return (
        F.when(code.isin("act", "actS"), "Active")
        .when(is_blank("status") & F.coalesce(F.col("stop_date") < cutoff, F.lit(False)), "Left")
        .when(is_blank("status"), F.lit(None).cast("string"))
        .otherwise(F.col("_status_label"))
    )


def _jobs(src: Extracts) -> DataFrame:
    jobs = src.raw("jobs").join(src.constituent_ids(), F.col("owner_id") == F.col("constituent_id"), "left_semi")
    return lookup(jobs, src.codes("job_status"), rt("status"), "_status_label")


def build_employment_linked(src: Extracts, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    as_of = as_date(as_of)
    employers = src.constituent_ids().select(F.col("constituent_id").alias("_emp"))
    jobs = _jobs(src).join(employers, F.col("company_id") == F.col("_emp"), "left_semi")
    jobs = flag_primary(jobs, ["owner_id"], "job_key", [F.col("job_key").desc()], eligible=eq(rt("status"), "act"))
    return jobs.select(
        F.concat(F.lit("j_"), F.col("job_key").cast("string")).alias("job_id"),
        "owner_id",
        "company_id",
        blank_null("job_title").alias("title"),
        job_status(as_of).alias("status"),
        "is_primary",
        "start_date",
        "stop_date",
    )


def employment_linked(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Jobs at employers that have their own record, one primary active job per person."""
    return build_employment_linked(Extracts(spark, root), as_of)


def build_employment_unlinked(
    src: Extracts, as_of: dt.date | str = DEFAULT_AS_OF, placeholder_id: str = "UNLINKED"
) -> DataFrame:
    as_of = as_date(as_of)
    employers = src.constituent_ids().select(F.col("constituent_id").alias("_emp"))
    jobs = _jobs(src).join(employers, F.col("company_id") == F.col("_emp"), "left_anti")
    early = F.coalesce(F.col("created_at") < F.lit(EARLIEST_CREATED).cast("timestamp_ntz"), F.lit(False))
    swapped = swap_reversed("created_at", "modified_at")
    none = F.lit(None).cast("timestamp_ntz")
    jobs = jobs.withColumns(
        {
            "created_at": F.when(early, none).otherwise(swapped["created_at"]),
            "modified_at": F.when(early, none).otherwise(swapped["modified_at"]),
        }
    )
    return jobs.select(
        F.concat(F.lit("j_"), F.col("job_key").cast("string")).alias("job_id"),
        "owner_id",
        F.lit(placeholder_id).alias("employer_id"),
        blank_null("company_name").alias("employer_name"),
        job_status(as_of).alias("status"),
        "start_date",
        "stop_date",
        "created_at",
        "modified_at",
    )


def employment_unlinked(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, placeholder_id: str = "UNLINKED"
) -> DataFrame:
    """Jobs at employers without a record, attached to one placeholder employer."""
    return build_employment_unlinked(Extracts(spark, root), as_of, placeholder_id)


# Reference SQL (DuckDB), written independently.
_STATUS = """case when rtrim(j.status) in ('act', 'actS') then 'Active'
                  when coalesce(trim(j.status), '') = '' and j.stop_date < timestamp '2026-10-01 00:00:00' then 'Left'
                  when coalesce(trim(j.status), '') = '' then null
                  else (select min(trim(value)) from code_values v where v.code_table = 'job_status' and rtrim(v.code) = rtrim(j.status)) end"""

EMPLOYMENT_LINKED_SQL = f"""
with j as (select * from jobs where owner_id in (select constituent_id from constituents)
                                and company_id in (select constituent_id from constituents)),
p as (select owner_id, max(job_key) as k from j where rtrim(status) = 'act' group by 1)
select 'j_' || j.job_key as job_id, j.owner_id, j.company_id, nullif(trim(j.job_title), '') as title, {_STATUS} as status,
       j.job_key in (select k from p) as is_primary, j.start_date, j.stop_date
from j
"""

EMPLOYMENT_UNLINKED_SQL = f"""
select 'j_' || j.job_key as job_id, j.owner_id, 'UNLINKED' as employer_id, nullif(trim(j.company_name), '') as employer_name,
       {_STATUS} as status, j.start_date, j.stop_date,
       case when j.created_at < timestamp '1905-01-01' then null
            when j.modified_at < j.created_at then j.modified_at else j.created_at end as created_at,
       case when j.created_at < timestamp '1905-01-01' then null
            when j.modified_at < j.created_at then j.created_at else j.modified_at end as modified_at
from jobs j
where j.owner_id in (select constituent_id from constituents)
  and (j.company_id is null or j.company_id not in (select constituent_id from constituents))
"""
