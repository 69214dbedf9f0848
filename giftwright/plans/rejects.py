"""Every source row that the load leaves out, with the job that dropped it and why.

What is kept is read off the load tables themselves, so the report stays true to the jobs: a row that
counts in no row of any load table made from its source table was dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.functions.text import rt
from giftwright.operators.ledger import PAYMENTS, PLEDGES, WRITE_OFF, of_type
from giftwright.operators.quality import union_all
from giftwright.plans import accounts, contacts, education, employment, gifts, pledges, relationships, research
from giftwright.plans.gifts import ledger, transaction_lines
from giftwright.plans.pledges import linked_lines, pledge_keys
from giftwright.session import stored
from giftwright.sources.extracts import Extracts

# Load tables by the names under which the full run writes them.
LOADS: dict[str, Callable[[Extracts], DataFrame]] = {
    "persons": accounts.build_persons,
    "organizations": accounts.build_organisations,
    "other_names": accounts.build_other_names,
    "relationships": relationships.build_relationships,
    "addresses": contacts.build_addresses,
    "phones": contacts.build_phones,
    "emails": contacts.build_emails,
    "employment_linked": employment.build_employment_linked,
    "employment_unlinked": employment.build_employment_unlinked,
    "person_credentials": education.build_person_credentials,
    "person_education": education.build_person_education,
    "commitments": pledges.build_commitments,
    "scheduled_payments": pledges.build_scheduled_payments,
    "write_offs": pledges.build_write_offs,
    "closed_payments": pledges.build_closed_payments,
    "outright_gifts": gifts.build_outright_gifts,
    "commitment_schedules": pledges.build_commitment_schedules,
    "wealth_occurrences": research.build_wealth_occurrences,
    "note_occurrences": research.build_note_occurrences,
    "demographic_assessments": research.build_demographic_assessments,
    "rating_assessments": research.build_rating_assessments,
}

Loaded = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Trail:
    """The distinct rows of one source table and the keys of those that reached a load table.

    `rows` has row_key, `parent` (what the row belongs to) and `code` (what its job looks up), the last
    two only where `parents` and `codes` list what exists.
    """

    job: str
    rows: DataFrame
    kept: DataFrame
    parents: DataFrame | None = None
    codes: DataFrame | None = None

    def marked(self) -> DataFrame:
        """(job, row_key, is_kept, reason) of every distinct source row; reason is NULL for kept ones."""
        out = self.rows.join(_present(self.kept, "row_key", "is_kept"), "row_key", "left")
        reason = F.lit("rule")
        if self.codes is not None:
            out = out.join(_present(self.codes, "code", "is_coded"), "code", "left")
            reason = F.when(F.col("is_coded").isNull(), "code").otherwise(reason)
        if self.parents is not None:
            out = out.join(_present(self.parents, "parent", "has_parent"), "parent", "left")
            reason = F.when(F.col("has_parent").isNull(), "orphan").otherwise(reason)
        kept = F.col("is_kept").isNotNull()
        return out.select(
            F.lit(self.job).alias("job"),
            F.col("row_key").cast("string").alias("row_key"),
            kept.alias("is_kept"),
            F.when(~kept, reason).alias("reason"),
        )


def _present(keys: DataFrame, name: str, flag: str) -> DataFrame:
    return keys.select(F.col(keys.columns[0]).alias(name)).distinct().withColumn(flag, F.lit(True))


def _number(text: str | Column) -> Column:
    """The source key within a load row's id, such as 17 in 'j_17'."""
    return F.regexp_extract(text, "[0-9]+", 0).cast("long")


def _keys(*parts: tuple[DataFrame, str | Column]) -> DataFrame:
    return union_all([df.select((F.col(key) if isinstance(key, str) else key).alias("row_key")) for df, key in parts])


def _rows(src: Extracts, table: str, key: str, code: str | None = None) -> DataFrame:
    columns = [key, *(["owner_id"] if table != "constituents" else []), *([code] if code else [])]
    names = {key: "row_key", "owner_id": "parent"}
    rows = src.distinct(table, *columns).withColumnsRenamed(names)
    return rows.withColumn("code", rt(code)).select("row_key", "parent", "code") if code else rows


def contact_trails(src: Extracts, loaded: Loaded) -> list[Trail]:
    """Constituents and what hangs on them: names, relations, contact points, jobs and schooling."""
    people = src.constituent_ids()
    phones = loaded("phones").where(~F.col("phone_id").startswith("addr"))
    return [
        Trail(
            "load_organizations",
            _rows(src, "constituents", "constituent_id"),
            _keys((loaded("persons"), "constituent_id"), (loaded("organizations"), "constituent_id")),
        ),
        Trail(
            "load_other_names",
            _rows(src, "names", "name_key", "name_type"),
            _keys((loaded("other_names"), "name_key")),
            people,
            src.codes("name_type"),
        ),
        Trail(
            "load_relationships",
            _rows(src, "relations", "rel_key"),
            _keys((loaded("relationships"), _number("rel_id"))),
            people,
        ),
        Trail(
            "load_addresses",
            _rows(src, "addresses", "addr_key", "addr_type"),
            _keys((loaded("addresses"), "addr_key")),
            people,
            src.codes("address_type"),
        ),
        Trail(
            "load_phones",
            _rows(src, "phones", "phone_key", "phone_type"),
            _keys((phones, _number("phone_id"))),
            people,
            src.codes("phone_type"),
        ),
        Trail(
            "load_emails",
            _rows(src, "internet_addresses", "int_key", "int_type"),
            _keys((loaded("emails"), "int_key")),
            people,
            src.codes("internet_type"),
        ),
        Trail(
            "load_employment_unlinked",
            _rows(src, "jobs", "job_key"),
            _keys(*[(loaded(name), _number("job_id")) for name in ("employment_linked", "employment_unlinked")]),
            people,
        ),
        Trail(
            "load_person_education",
            _rows(src, "schools", "school_key", "institution_code"),
            _keys(*[(loaded(name), "school_key") for name in ("person_credentials", "person_education")]),
            people,
            src.codes("institution"),
        ),
    ]


def ledger_trails(src: Extracts, loaded: Loaded) -> list[Trail]:
    """Ledger lines and installments. A line counts as part of a transaction or as the header that names it."""
    lines = ledger(src, "group_key", "pledge_key").withColumnRenamed("gift_key", "row_key")
    pledged, paid = of_type(*PLEDGES), of_type(*PAYMENTS, *WRITE_OFF)
    keys = pledge_keys(ledger(src, "group_key"))
    pledge_lines = keys.select("_pk")

    promises = lines.where(pledged)
    commitments = _keys((loaded("commitments"), "commitment_id")).withColumnRenamed("row_key", "group_key")
    kept_promises = promises.join(commitments, "group_key", "left_semi").select("row_key")

    payments = _keys(
        (loaded("scheduled_payments"), "payment_id"),
        (loaded("write_offs"), "write_off_id"),
        (loaded("closed_payments"), "payment_id"),
    ).withColumnRenamed("row_key", "group_key")
    linked = linked_lines(lines.where(paid), keys).select("row_key", "group_key")

    transactions = loaded("outright_gifts").select("transaction_id")
    counted = transaction_lines(src).select("gift_key", "transaction_id").join(transactions, "transaction_id", "left_semi")
    schedules = loaded("commitment_schedules").where(F.col("schedule_id").endswith("i"))
    return [
        Trail("load_commitments", promises.select("row_key"), _keys((kept_promises, "row_key"), (commitments, "group_key"))),
        Trail(
            "load_closed_payments",
            lines.where(paid).select("row_key", F.col("pledge_key").alias("parent")),
            linked.join(payments, "group_key", "left_semi").select("row_key"),
            pledge_lines,
        ),
        Trail(
            "load_outright_gifts",
            lines.where(~pledged & ~paid).select("row_key"),
            _keys((counted, "gift_key"), (transactions, "transaction_id")),
        ),
        Trail(
            "load_commitment_schedules",
            src.distinct("installments", "inst_key", "pledge_key").toDF("row_key", "parent"),
            _keys((schedules, _number("schedule_id"))),
            pledge_lines,
        ),
    ]


# Research sources with load tables of their own: (source, load table, row id).
RESEARCH_LOADS = (
    ("finance", "wealth_occurrences", "occurrence_id"),
    ("prospect_note", "note_occurrences", "record_key"),
    ("demographic", "demographic_assessments", "assessment_id"),
    ("rating", "rating_assessments", "assessment_id"),
)


def research_trails(src: Extracts, loaded: Loaded) -> list[Trail]:
    """Latest research records; those without a load table of their own count in their owner's profile."""
    latest = research.latest_research(src).select(
        F.col("record_key").alias("row_key"), F.col("owner_id").alias("parent"), rt("type_code").alias("code"), "source_table", "type_code"
    )
    people = src.constituent_ids()
    trails = [
        Trail(
            f"load_{load}",
            latest.where(F.col("source_table") == source).select("row_key", "parent", "code"),
            _keys((loaded(load), "record_key" if key == "record_key" else _number(key))),
            people,
            src.codes("finance_type") if source == "finance" else None,
        )
        for source, load, key in RESEARCH_LOADS
    ]
    others = latest.where(~F.col("source_table").isin(*[source for source, _, _ in RESEARCH_LOADS]))
    profiled = research.counted_rows(others).join(people, F.col("parent") == F.col("constituent_id"), "left_semi")
    return [*trails, Trail("load_research_profiles", others.select("row_key", "parent"), profiled.select("row_key"), people)]


def trace_rows(src: Extracts, loaded: Loaded | None = None) -> DataFrame:
    """(job, row_key, is_kept, reason) for every distinct source row that some load job reads.

    `loaded` gives a load table by name; without it the tables are built here.
    """
    loaded = loaded or (lambda name: LOADS[name](src))
    trails = [*contact_trails(src, loaded), *ledger_trails(src, loaded), *research_trails(src, loaded)]
    return union_all([trail.marked() for trail in trails])


def source_rows(src: Extracts) -> DataFrame:
    """(source, n): distinct rows of each source table, for research the distinct records."""
    keys = {
        "constituents": "constituent_id", "names": "name_key", "relations": "rel_key", "addresses": "addr_key",
        "phones": "phone_key", "internet_addresses": "int_key", "jobs": "job_key", "schools": "school_key",
        "gifts": "gift_key", "installments": "inst_key", "research_records": "record_key",
    }
    return union_all(
        [src.raw(t).agg(F.count_distinct(key).alias("n")).select(F.lit(t).alias("source"), "n") for t, key in keys.items()]
    )


# Source table of the jobs whose name does not settle it.
JOB_SOURCES = {
    "load_organizations": "constituents",
    "load_other_names": "names",
    "load_relationships": "relations",
    "load_addresses": "addresses",
    "load_phones": "phones",
    "load_emails": "internet_addresses",
    "load_employment_unlinked": "jobs",
    "load_person_education": "schools",
    "load_commitments": "gifts",
    "load_closed_payments": "gifts",
    "load_outright_gifts": "gifts",
    "load_commitment_schedules": "installments",
}


def unaccounted_rows(src: Extracts, traced: DataFrame) -> DataFrame:
    """Source tables whose kept and dropped rows do not add up to their distinct rows; empty when all is well."""
    source = F.coalesce(*[F.when(F.col("job") == job, table) for job, table in JOB_SOURCES.items()], F.lit("research_records"))
    accounted = traced.groupBy(source.alias("source")).agg(
        F.count_if("is_kept").alias("n_kept"), F.count_if(~F.col("is_kept")).alias("n_dropped")
    )
    none = F.lit(0)
    return source_rows(src).join(accounted, "source", "left").where(
        F.col("n") != F.coalesce("n_kept", none) + F.coalesce("n_dropped", none)
    )


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per source row that no load table has, with the job that dropped it and the reason.

    `orphan` rows belong to a constituent or pledge that does not exist, `code` rows carry a code that
    is in no code list, and all others fell to a rule of the job. Raises an error if kept and dropped
    rows do not add up to the rows of a source table.
    """
    src = Extracts(spark, root)
    traced = stored(trace_rows(src), "traced-rows")
    lost = unaccounted_rows(src, traced).collect()
    if lost:
        raise ValueError(f"kept and dropped rows do not add up: {lost}")
    return traced.where(~F.col("is_kept")).select("job", "row_key", "reason")


# Reference SQL (DuckDB), written independently: what is kept comes from each job's own reference SQL.
_LINE_TYPE = "rtrim(gift_type)"
REJECTED_ROWS_SQL = f"""
with lines as (select distinct gift_key, gift_type, group_key, joint_key, pledge_key, honor_key from gifts),
pledge_lines as (select gift_key from lines where {_LINE_TYPE} in ('p', 'e', 'mp')),
commitments as (select commitment_id from ({pledges.COMMITMENTS_SQL})),
payments as (
  select payment_id as id from ({pledges.SCHEDULED_PAYMENTS_SQL})
  union select write_off_id from ({pledges.WRITE_OFFS_SQL})
  union select payment_id from ({pledges.CLOSED_PAYMENTS_SQL})),
transactions as (select transaction_id from ({gifts.OUTRIGHT_GIFTS_SQL})),
outright as (
  select l.gift_key, case when l.joint_key in (0, 1) then l.group_key else t.group_key end as transaction_id
  from lines l left join lines t on l.joint_key > 5000 and t.gift_key = l.joint_key
  where rtrim(l.gift_type) = 'g' and l.gift_key not in (select honor_key from lines where pledge_key > 5000)),
research as (
  select distinct record_key, owner_id, source_table, type_code from research_records r
  where modified_at = (select max(modified_at) from research_records o where o.record_key = r.record_key)),
kept(source, row_key) as (
  select 'constituents', constituent_id from ({accounts.PERSONS_SQL})
  union select 'constituents', constituent_id from ({accounts.ORGANIZATIONS_SQL})
  union select 'names', name_key::varchar from ({accounts.OTHER_NAMES_SQL})
  union select 'relations', split_part(rel_id, '-', 1) from ({relationships.RELATIONSHIPS_SQL})
  union select 'addresses', addr_key::varchar from ({contacts.ADDRESSES_SQL})
  union select 'phones', phone_id from ({contacts.PHONES_SQL})
  union select 'internet_addresses', int_key::varchar from ({contacts.EMAILS_SQL})
  union select 'jobs', substr(job_id, 3) from ({employment.EMPLOYMENT_LINKED_SQL})
  union select 'jobs', substr(job_id, 3) from ({employment.EMPLOYMENT_UNLINKED_SQL})
  union select 'schools', school_key::varchar from ({education.PERSON_CREDENTIALS_SQL})
  union select 'schools', school_key::varchar from ({education.PERSON_EDUCATION_SQL})
  union select 'gifts', gift_key::varchar from lines
    where {_LINE_TYPE} in ('p', 'e', 'mp') and (group_key in (from commitments) or gift_key in (from commitments))
  union select 'gifts', gift_key::varchar from lines
    where {_LINE_TYPE} in ('y', 'b', 'w') and group_key in (from payments) and pledge_key in (from pledge_lines)
  union select 'gifts', gift_key::varchar from outright where transaction_id in (from transactions)
  union select 'gifts', gift_key::varchar from lines
    where {_LINE_TYPE} not in ('p', 'e', 'mp', 'y', 'b', 'w') and gift_key in (from transactions)
  union select 'installments', rtrim(schedule_id, 'i') from ({pledges.COMMITMENT_SCHEDULES_SQL}) where schedule_id like '%i'
  union select 'research_records', substr(occurrence_id, 6) from ({research.WEALTH_OCCURRENCES_SQL})
  union select 'research_records', record_key::varchar from ({research.NOTE_OCCURRENCES_SQL})
  union select 'research_records', substr(assessment_id, 4) from ({research.DEMOGRAPHIC_ASSESSMENTS_SQL})
  union select 'research_records', substr(assessment_id, 6) from ({research.RATING_ASSESSMENTS_SQL})
  union select 'research_records', record_key::varchar from research
    where source_table in ('donor_profile', 'media', 'research_source', 'screening')
       or (source_table = 'attribute' and rtrim(type_code) = 'pt')),
source(source, job, row_key, parent, code_table, code) as (
  select distinct 'constituents', 'load_organizations', constituent_id, null, null, null from constituents
  union select 'names', 'load_other_names', name_key::varchar, owner_id, 'name_type', rtrim(name_type) from names
  union select 'relations', 'load_relationships', rel_key::varchar, owner_id, null, null from relations
  union select 'addresses', 'load_addresses', addr_key::varchar, owner_id, 'address_type', rtrim(addr_type) from addresses
  union select 'phones', 'load_phones', phone_key::varchar, owner_id, 'phone_type', rtrim(phone_type) from phones
  union select 'internet_addresses', 'load_emails', int_key::varchar, owner_id, 'internet_type', rtrim(int_type)
    from internet_addresses
  union select 'jobs', 'load_employment_unlinked', job_key::varchar, owner_id, null, null from jobs
  union select 'schools', 'load_person_education', school_key::varchar, owner_id, 'institution', rtrim(institution_code)
    from schools
  union select 'gifts', case when {_LINE_TYPE} in ('p', 'e', 'mp') then 'load_commitments'
      when {_LINE_TYPE} in ('y', 'b', 'w') then 'load_closed_payments' else 'load_outright_gifts' end,
    gift_key::varchar, case when {_LINE_TYPE} in ('y', 'b', 'w') then pledge_key::varchar end, null, null from lines
  union select 'installments', 'load_commitment_schedules', inst_key::varchar, pledge_key::varchar, null, null from installments
  union select 'research_records', case source_table when 'finance' then 'load_wealth_occurrences'
      when 'prospect_note' then 'load_note_occurrences' when 'demographic' then 'load_demographic_assessments'
      when 'rating' then 'load_rating_assessments' else 'load_research_profiles' end,
    record_key::varchar, owner_id, case when source_table = 'finance' then 'finance_type' end, rtrim(type_code) from research),
dropped as (
  select *, case when source in ('gifts', 'installments') then parent in (select gift_key::varchar from pledge_lines)
    else parent in (select constituent_id from constituents) end as has_parent
  from source s
  where not exists (select 1 from kept k where k.source = s.source and k.row_key = s.row_key)
     or (job = 'load_research_profiles' and parent not in (select constituent_id from constituents)))
select job, row_key, case when parent is not null and not has_parent then 'orphan'
  when code_table is not null and not exists (
    select 1 from code_values v where v.code_table = d.code_table and rtrim(v.code) = coalesce(d.code, '\x00')) then 'code'
  else 'rule' end as reason
from dropped d
"""
