"""Reference data: campaigns, solicitation source codes, fund designations and gift batches.

These come from the fixed-size code list, so they are small; gift batches
aggregate the batch entries per user and batch number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.functions.text import blank_null, default_code, eq, not_blank, tr
from giftwright.operators.ledger import money
from giftwright.sources.extracts import Extracts

ANNUAL_FUND_CAMPAIGNS = ("AB", "CR")


def _codes(spark: SparkSession, root: str, table: str) -> DataFrame:
    return Extracts(spark, root).raw("code_values").filter(F.col("code_table") == table)


def campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns, the blank code as the default campaign, with status and annual-fund flag."""
    rows = _codes(spark, root, "campaign")
    return rows.select(
        default_code("code").alias("campaign_id"),
        tr("value").alias("name"),
        F.when(eq("active", "Y"), "In Progress").otherwise("Completed").alias("status"),
        F.coalesce(tr("code").isin(*ANNUAL_FUND_CAMPAIGNS), F.lit(False)).alias("is_annual_fund"),
        blank_null("campaign_year").alias("campaign_year"),
    )


def source_codes(spark: SparkSession, root: str) -> DataFrame:
    """Solicitation source codes attached to their campaign, or to the default campaign."""
    rows = _codes(spark, root, "solicitation").filter(not_blank("code"))
    known = _codes(spark, root, "campaign").select(tr("code").alias("_camp")).filter(F.col("_camp") != "").distinct()
    out = rows.join(known, tr("campaign") == F.col("_camp"), "left")
    return out.select(
        tr("code").alias("source_code"),
        tr("value").alias("name"),
        eq("active", "Y").alias("is_active"),
        F.coalesce(F.col("_camp"), F.lit("default")).alias("campaign_id"),
    )


def designations(spark: SparkSession, root: str) -> DataFrame:
    """Fund designations with two general-ledger segments cut from the ledger codes."""
    rows = _codes(spark, root, "fund")
    credit, account = tr("credit_code"), tr("account_code")
    code = F.when(not_blank("credit_code"), credit).when(F.length(account) == 12, account)
    reversed_ = F.coalesce(F.col("stop_date") < F.col("start_date"), F.lit(False))
    return rows.select(
        default_code("code").alias("designation_id"),
        tr("value").alias("name"),
        eq("active", "Y").alias("is_active"),
        F.col("amount").alias("goal"),
        F.substring(code, 1, 5).alias("segment1"),
        F.substring(code, 7, 6).alias("segment2"),
        F.when(reversed_, F.col("stop_date")).otherwise(F.col("start_date")).alias("start_date"),
        F.when(reversed_, F.col("start_date")).otherwise(F.col("stop_date")).alias("stop_date"),
    )


def gift_batches(spark: SparkSession, root: str) -> DataFrame:
    """Gift batches per entering user and batch number with control total and last date."""
    rows = _codes(spark, root, "gift_batch").filter(F.col("user_id").isNotNull())
    per = rows.groupBy(tr("user_id").alias("user_id"), tr("code").alias("batch_number")).agg(
        money(F.sum("amount")).alias("total"),
        F.max("start_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_entries"),
    )
    return per.select(
        F.concat("user_id", F.lit("-"), "batch_number").alias("batch_id"),
        "user_id",
        "batch_number",
        "total",
        "last_date",
        "n_entries",
    )


# Reference SQL (DuckDB), written independently.
CAMPAIGNS_SQL = """
select coalesce(nullif(trim(code), ''), 'default') as campaign_id, trim(value) as name,
       case when active = 'Y' then 'In Progress' else 'Completed' end as status,
       coalesce(trim(code) in ('AB', 'CR'), false) as is_annual_fund, nullif(trim(campaign_year), '') as campaign_year
from code_values where code_table = 'campaign'
"""

SOURCE_CODES_SQL = """
select trim(s.code) as source_code, trim(s.value) as name, coalesce(s.active = 'Y', false) as is_active,
       case when trim(s.campaign) <> '' and trim(s.campaign) in (select trim(code) from code_values where code_table = 'campaign')
            then trim(s.campaign) else 'default' end as campaign_id
from code_values s where s.code_table = 'solicitation' and coalesce(trim(s.code), '') <> ''
"""

DESIGNATIONS_SQL = """
with f as (select *, case when coalesce(trim(credit_code), '') <> '' then trim(credit_code)
                          when length(trim(account_code)) = 12 then trim(account_code) end as lc
           from code_values where code_table = 'fund')
select coalesce(nullif(trim(code), ''), 'default') as designation_id, trim(value) as name,
       coalesce(active = 'Y', false) as is_active, amount as goal,
       substr(lc, 1, 5) as segment1, substr(lc, 7, 6) as segment2,
       case when stop_date < start_date then stop_date else start_date end as start_date,
       case when stop_date < start_date then start_date else stop_date end as stop_date
from f
"""

GIFT_BATCHES_SQL = """
select trim(user_id) || '-' || trim(code) as batch_id, trim(user_id) as user_id, trim(code) as batch_number,
       cast(sum(amount) as decimal(19,4)) as total, max(start_date) as last_date, count(*) as n_entries
from code_values where code_table = 'gift_batch' and user_id is not null
group by trim(user_id), trim(code)
"""
