"""Prospect research: profiles, wealth and note occurrences, assessments and census.

Research rows carry versions: the same record_key re-extracted with a later
`modified_at`. Every job first keeps the latest version of each record.
Rows whose owner is not a constituent are quarantined with a reason rather
than silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.functions.text import eq, not_blank, rt, tr
from giftwright.operators.quality import quarantine
from giftwright.operators.reshape import unpivot_slots
from giftwright.operators.survivorship import latest_version
from giftwright.sources.extracts import Extracts, lookup
from giftwright.sources.schemas import OWNER_COLUMN, RESEARCH_SOURCES

ORPHAN_REASON = "owner is not a constituent"


def latest_research(src: Extracts) -> DataFrame:
    """Latest version of each research record (exact repeats are copies of it)."""
    return src.shared("latest_research", lambda: latest_version(src.raw("research_records"), "record_key", "modified_at"))


def counted_rows(records: DataFrame) -> DataFrame:
    """Rows that establish presence: the nine sources, attributes only of group 'pt'."""
    known = F.col("source_table").isin(*RESEARCH_SOURCES)
    attribute_ok = (F.col("source_table") != "attribute") | eq(rt("type_code"), "pt")
    return records.filter(known & attribute_ok)


def presence_rollup(counted: DataFrame) -> DataFrame:
    """Per owner: a flag per source and first/last stamps (donor profile stamps win)."""
    donor = F.col("source_table") == "donor_profile"
    flags = [F.max(F.col("source_table") == s).alias(f"has_{s}") for s in RESEARCH_SOURCES]
    return counted.groupBy("owner_id").agg(
        *flags,
        F.min(F.when(donor, F.col("created_at"))).alias("_d_created"),
        F.max(F.when(donor, F.col("modified_at"))).alias("_d_modified"),
        F.min("created_at").alias("_created"),
        F.max("modified_at").alias("_modified"),
    )


def profiles_from(counted: DataFrame, constituent_ids: DataFrame) -> DataFrame:
    """Research profiles from counted research rows."""
    roll = presence_rollup(counted)
    ids = constituent_ids.select(F.col("constituent_id").alias("_cid"))
    out = roll.join(ids, F.col("owner_id") == F.col("_cid"), "left")
    return out.select(
        F.concat(F.lit("rp_"), F.col("owner_id")).alias("profile_id"),
        "owner_id",
        *[f"has_{s}" for s in RESEARCH_SOURCES],
        F.when(F.col("has_donor_profile"), F.col("_d_created")).otherwise(F.col("_created")).alias("date_added"),
        F.when(F.col("has_donor_profile"), F.col("_d_modified")).otherwise(F.col("_modified")).alias("date_modified"),
        F.col("_cid").isNotNull().alias("is_constituent"),
    )


def build_research_profiles(src: Extracts) -> DataFrame:
    return profiles_from(counted_rows(latest_research(src)), src.constituent_ids())


def research_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One research profile per owner found in any research source; non-constituents flagged."""
    return build_research_profiles(Extracts(spark, root))


def constituent_research_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The profile load table: research profiles of owners who are constituents."""
    return research_profiles(spark, root).filter(F.col("is_constituent"))


def excluded_research_owners(spark: SparkSession, root: str) -> DataFrame:
    """Research profiles whose owner is not a constituent: kept out of the profile load, listed for follow-up."""
    return research_profiles(spark, root).filter(~F.col("is_constituent"))


def _owned(src: Extracts, source: str) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) latest rows of one source, split by whether the owner exists."""
    rows = latest_research(src).filter(F.col("source_table") == source)
    return quarantine(rows, src.constituent_ids(), "owner_id", ORPHAN_REASON)


def build_wealth_occurrences(src: Extracts) -> DataFrame:
    rows, _ = _owned(src, "finance")
    rows = lookup(rows, src.codes("finance_type"), rt("type_code"), "_type", how="inner")
    rows = lookup(rows, src.codes("rating_company"), rt("rating_company"), "_company")
    return rows.select(
        F.concat(F.lit("FINC_"), F.col("record_key").cast("string")).alias("occurrence_id"),
        "owner_id",
        F.col("_type").alias("occurrence_type"),
        F.col("amount1").alias("estimated_value"),
        F.col("date1").alias("date_collected"),
        F.col("date2").alias("acquired_date"),
        F.col("value_text").alias("description"),
        F.col("comment").alias("summary"),
        eq("active", "Y").alias("is_active"),
        eq(rt("lookup1"), "1").alias("is_confirmed"),
        F.col("_company").alias("other_source"),
        F.lit("Wealth").alias("research_type"),
    )


def wealth_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Wealth occurrences from finance research rows of constituents."""
    return build_wealth_occurrences(Extracts(spark, root))


def unknown_finance_types(spark: SparkSession, root: str) -> DataFrame:
    """Finance research rows dropped because their type is not a known code."""
    src = Extracts(spark, root)
    rows = latest_research(src).filter(F.col("source_table") == "finance")
    return lookup(rows, src.codes("finance_type"), rt("type_code"), "_type").filter(F.col("_type").isNull()).drop("_type")


NOTE_SLOTS = (("C", "comment"), ("1", "text1"), ("2", "text2"), ("3", "text3"))


def build_note_occurrences(src: Extracts) -> DataFrame:
    rows, _ = _owned(src, "prospect_note")
    slots = [(name, F.when(not_blank(F.rtrim(c)), F.rtrim(c))) for name, c in NOTE_SLOTS]
    notes = unpivot_slots(rows, ["record_key", "owner_id"], slots, present="summary", fallback="0")
    return notes.select(
        F.concat(F.lit("NOTE_"), F.col("slot"), F.lit("_"), F.col("record_key").cast("string")).alias("occurrence_id"),
        "record_key",
        "owner_id",
        "slot",
        "summary",
    )


def note_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Each prospect note's comment and three text slots as separate note occurrences."""
    return build_note_occurrences(Extracts(spark, root))


def build_demographic_assessments(src: Extracts) -> DataFrame:
    rows, _ = _owned(src, "demographic")
    rows = lookup(rows, src.codes("demographic_type"), rt("type_code"), "_subtype")
    rows = lookup(rows, src.codes("rating_company"), rt("rating_company"), "_company")
    return rows.select(
        F.concat(F.lit("dp_"), F.col("record_key").cast("string")).alias("assessment_id"),
        "owner_id",
        tr("value_text").alias("short_summary"),
        F.col("comment").alias("extended_summary"),
        F.col("date1").alias("assessed_on"),
        eq("active", "Y").alias("is_active"),
        F.col("_subtype").alias("subtype"),
        F.col("_company").alias("rating_company"),
        F.lit("Demographic Profile").alias("assessment_type"),
        "created_at",
        "modified_at",
    )


def demographic_assessments(spark: SparkSession, root: str) -> DataFrame:
    """Demographic assessments from demographic research rows of constituents."""
    return build_demographic_assessments(Extracts(spark, root))


def _code_or(codes: DataFrame, value: Column, default: str | None, name: str, df: DataFrame) -> DataFrame:
    known = codes.select(F.col("code").alias(f"_{name}")).filter(F.col(f"_{name}") != "").distinct()
    out = df.join(known, value == F.col(f"_{name}"), "left")
    fallback = F.lit(default) if default is not None else F.lit(None).cast("string")
    return out.withColumn(name, F.coalesce(F.col(f"_{name}"), fallback))


def build_rating_assessments(src: Extracts) -> DataFrame:
    rows, _ = _owned(src, "rating")
    rows = lookup(rows, src.codes("rating_code"), rt("value_text"), "_rating")
    rows = _code_or(src.codes("campaign"), rt("lookup2"), "default", "campaign_id", rows)
    rows = _code_or(src.codes("staff_user"), rt("lookup4"), None, "solicitor_id", rows)
    return rows.select(
        F.concat(F.lit("rtng_"), F.col("record_key").cast("string")).alias("assessment_id"),
        "owner_id",
        F.col("_rating").alias("rating"),
        rt("type_code").alias("status"),
        F.col("amount1").alias("ask_amount"),
        F.col("date1").alias("begin_date"),
        F.col("date2").alias("rated_on"),
        "campaign_id",
        "solicitor_id",
    )


def rating_assessments(spark: SparkSession, root: str) -> DataFrame:
    """Capacity rating assessments with ask amount, campaign and solicitor resolved."""
    return build_rating_assessments(Extracts(spark, root))


def research_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Latest research rows of the loaded sources whose owner is not a constituent, with the reason."""
    src = Extracts(spark, root)
    rows = latest_research(src).filter(F.col("source_table").isin("finance", "prospect_note", "demographic", "rating"))
    _, rejected = quarantine(rows, src.constituent_ids(), "owner_id", ORPHAN_REASON)
    return rejected


def table_census(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct records and distinct owners per research source."""
    rows = Extracts(spark, root).raw("research_records")
    return rows.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("record_key").alias("n_distinct_records"),
        F.count_distinct("owner_id").alias("n_owners"),
    )


CENSUS_TABLES = ("research_records", "names", "addresses", "phones", "internet_addresses", "schools", "jobs", "gifts")


def approx_owner_census(spark: SparkSession, root: str) -> DataFrame:
    """Rows and approximate distinct owners per table (and per source for research).

    HyperLogLog sketches merge map-side, so this needs one pass and a tiny
    shuffle however large the tables, with estimates within about 1%.
    """
    from giftwright.operators.profiling import approx_distinct
    from giftwright.operators.quality import union_all

    src = Extracts(spark, root)
    parts = []
    for t in CENSUS_TABLES:
        df = src.raw(t)
        part = F.col("source_table") if t == "research_records" else F.lit("")
        parts.append(
            df.groupBy(part.alias("part")).agg(
                F.count(F.lit(1)).alias("n_rows"),
                approx_distinct(OWNER_COLUMN[t]).cast("double").alias("approx_owners"),
            ).select(F.lit(t).alias("table_name"), "part", "n_rows", "approx_owners")
        )
    return union_all(parts)


# Reference SQL (DuckDB), written independently.
_LATEST = """lr as (select * from (select distinct * from research_records) r
             where modified_at = (select max(modified_at) from research_records x where x.record_key = r.record_key))"""

_FLAGS = ", ".join(f"bool_or(source_table = '{s}') as has_{s}" for s in RESEARCH_SOURCES)

RESEARCH_PROFILES_SQL = f"""
with {_LATEST},
c as (select * from lr where source_table in ({", ".join(f"'{s}'" for s in RESEARCH_SOURCES)})
        and (source_table <> 'attribute' or rtrim(type_code) = 'pt')),
g as (select owner_id, {_FLAGS},
             min(case when source_table = 'donor_profile' then created_at end) as dc,
             max(case when source_table = 'donor_profile' then modified_at end) as dm,
             min(created_at) as mc, max(modified_at) as mm
      from c group by owner_id)
select 'rp_' || owner_id as profile_id, owner_id, {", ".join(f"has_{s}" for s in RESEARCH_SOURCES)},
       case when has_donor_profile then dc else mc end as date_added,
       case when has_donor_profile then dm else mm end as date_modified,
       owner_id in (select constituent_id from constituents) as is_constituent
from g
"""

WEALTH_OCCURRENCES_SQL = f"""
with {_LATEST}
select 'FINC_' || r.record_key as occurrence_id, r.owner_id, t.label as occurrence_type, r.amount1 as estimated_value,
       r.date1 as date_collected, r.date2 as acquired_date, r.value_text as description, r.comment as summary,
       coalesce(r.active = 'Y', false) as is_active, coalesce(rtrim(r.lookup1) = '1', false) as is_confirmed,
       (select min(trim(value)) from code_values v where v.code_table = 'rating_company' and rtrim(v.code) = rtrim(r.rating_company)) as other_source,
       'Wealth' as research_type
from lr r join (select rtrim(code) as code, min(trim(value)) as label from code_values where code_table = 'finance_type' group by 1) t
  on t.code = rtrim(r.type_code)
where r.source_table = 'finance' and r.owner_id in (select constituent_id from constituents)
"""

NOTE_OCCURRENCES_SQL = f"""
with {_LATEST},
n as (select * from lr where source_table = 'prospect_note' and owner_id in (select constituent_id from constituents)),
s as (select record_key, owner_id, 'C' as slot, rtrim(comment) as summary from n where coalesce(rtrim(comment), '') <> ''
      union all select record_key, owner_id, '1', rtrim(text1) from n where coalesce(rtrim(text1), '') <> ''
      union all select record_key, owner_id, '2', rtrim(text2) from n where coalesce(rtrim(text2), '') <> ''
      union all select record_key, owner_id, '3', rtrim(text3) from n where coalesce(rtrim(text3), '') <> '')
select 'NOTE_' || slot || '_' || record_key as occurrence_id, record_key, owner_id, slot, summary from s
union all
select 'NOTE_0_' || record_key, record_key, owner_id, '0', null from n
where record_key not in (select record_key from s)
"""

DEMOGRAPHIC_ASSESSMENTS_SQL = f"""
with {_LATEST}
select 'dp_' || r.record_key as assessment_id, r.owner_id, trim(r.value_text) as short_summary, r.comment as extended_summary,
       r.date1 as assessed_on, coalesce(r.active = 'Y', false) as is_active,
       (select min(trim(value)) from code_values v where v.code_table = 'demographic_type' and rtrim(v.code) = rtrim(r.type_code)) as subtype,
       (select min(trim(value)) from code_values v where v.code_table = 'rating_company' and rtrim(v.code) = rtrim(r.rating_company)) as rating_company,
       'Demographic Profile' as assessment_type, r.created_at, r.modified_at
from lr r where r.source_table = 'demographic' and r.owner_id in (select constituent_id from constituents)
"""

RATING_ASSESSMENTS_SQL = f"""
with {_LATEST}
select 'rtng_' || r.record_key as assessment_id, r.owner_id,
       (select min(trim(value)) from code_values v where v.code_table = 'rating_code' and rtrim(v.code) = rtrim(r.value_text)) as rating,
       rtrim(r.type_code) as status, r.amount1 as ask_amount, r.date1 as begin_date, r.date2 as rated_on,
       case when coalesce(rtrim(r.lookup2), '') <> ''
             and rtrim(r.lookup2) in (select rtrim(code) from code_values where code_table = 'campaign') then rtrim(r.lookup2)
            else 'default' end as campaign_id,
       case when rtrim(r.lookup4) in (select rtrim(code) from code_values where code_table = 'staff_user') then rtrim(r.lookup4) end as solicitor_id
from lr r where r.source_table = 'rating' and r.owner_id in (select constituent_id from constituents)
"""

TABLE_CENSUS_SQL = """
select source_table, count(*) as n_rows, count(distinct record_key) as n_distinct_records, count(distinct owner_id) as n_owners
from research_records group by 1
"""


MERGE_COLUMNS = ("record_key", "source_table", "owner_id", "type_code", "value_text", "modified_at", "created_at")


def research_state(spark: SparkSession, folder: str):
    """The current-state table of research records under `folder` (latest version per record_key)."""
    from giftwright.operators.merge import CurrentStateTable
    from giftwright.sources.schemas import SCHEMAS

    return CurrentStateTable(spark, folder, "record_key", "modified_at", SCHEMAS["research_records"])


def merge_research_batches(spark: SparkSession, batches, folder: str) -> DataFrame:
    """Upserts (batch_id, rows) batches of research records into the state under `folder`.

    Batches already recorded in the state's commit log are skipped, so a
    re-run after a stop continues with the first batch not yet applied.
    Returns the current state with the number of distinct versions per record.
    """
    state = research_state(spark, folder)
    for batch_id, rows in batches:
        state.apply(rows, batch_id)
    return state.publish().select(*MERGE_COLUMNS, "n_versions")

REJECTED_FINANCE_TYPES_SQL = f"""
with {_LATEST}
select * from lr where source_table = 'finance'
  and coalesce(rtrim(type_code) not in (select rtrim(code) from code_values where code_table = 'finance_type'), true)
"""

RESEARCH_QUARANTINE_SQL = f"""
with {_LATEST}
select *, 'owner is not a constituent' as reason from lr
where source_table in ('finance', 'prospect_note', 'demographic', 'rating')
  and owner_id not in (select constituent_id from constituents)
"""
