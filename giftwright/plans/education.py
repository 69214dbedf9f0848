"""Education: credentials, degrees at home and elsewhere, institutions and subjects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.functions.constituents import is_organisation, is_person
from giftwright.functions.dates import YEAR_1900_REPLACEMENT, date_from_parts, swap_reversed
from giftwright.functions.text import blank_null, eq, not_blank, rt, tr
from giftwright.operators.survivorship import flag_primary
from giftwright.plans.accounts import preferred_names
from giftwright.sources.extracts import Extracts

PLACEHOLDER_NOTE = "Achieved Date is required. Placeholder added"


def credential_type(value: str | Column, code: str | Column, code_type: str | Column) -> Column:
    """Credential level from the degree label and code; the first matching rule wins."""
    v = F.col(value) if isinstance(value, str) else value
    c = F.col(code) if isinstance(code, str) else code
    t = F.col(code_type) if isinstance(code_type, str) else code_type
    return (
        F.when(v.contains("Bachelor") | eq(tr(t), "u"), "Bachelor's Degree")
        .when(c.contains("JD"), "Doctoral Degree")
        .when(v.contains("Master"), "Master's Degree")
        .when(v.contains("Doctor"), "Doctoral Degree")
        .when(v.contains("Certif"), "Certificate")
        .when(v.contains("Associate"), "Associate Degree")
        .otherwise("Other")
    )


def credentials(spark: SparkSession, root: str) -> DataFrame:
    """Academic credentials from the degree code list, each classified into a level."""
    degrees = Extracts(spark, root).raw("code_values").filter((F.col("code_table") == "degree") & not_blank("code"))
    return degrees.select(
        tr("code").alias("credential_id"),
        tr("value").alias("name"),
        credential_type("value", "code", "code_type").alias("credential_type"),
        blank_null("comment").alias("comment"),
    )


def degree_lookup(src: Extracts) -> DataFrame:
    """Degree codes keyed case-insensitively: folded code, label and credential type (fixed-size list)."""
    degrees = src.raw("code_values").filter(F.col("code_table") == "degree")
    return degrees.groupBy(F.upper(rt("code")).alias("_deg")).agg(
        F.min_by(F.struct(tr("value").alias("label"), credential_type("value", "code", "code_type").alias("ctype")), rt("code")).alias("_d")
    )


def institution_labels(src: Extracts) -> DataFrame:
    """Institution code, its trimmed label, and the lowest code sharing that label."""
    inst = src.codes("institution")
    lowest = inst.groupBy(F.col("label").alias("_l")).agg(F.min("code").alias("canonical"))
    return inst.join(lowest, inst["label"] == lowest["_l"], "inner").select(
        F.col("code").alias("_icode"), F.col("label").alias("_ilabel"), "canonical"
    )


def person_schools(src: Extracts) -> DataFrame:
    people = src.raw("constituents").filter(is_person()).select("constituent_id")
    return src.raw("schools").join(people, F.col("owner_id") == F.col("constituent_id"), "left_semi")


def with_institution(src: Extracts, schools: DataFrame, how: str = "inner") -> DataFrame:
    return schools.join(institution_labels(src), rt("institution_code") == F.col("_icode"), how)


def with_degree(src: Extracts, schools: DataFrame) -> DataFrame:
    return schools.join(degree_lookup(src), F.upper(rt("degree_code")) == F.col("_deg"), "left")


def build_person_credentials(src: Extracts, home_label: str = "Home College") -> DataFrame:
    rows = with_institution(src, person_schools(src)).filter(F.col("_ilabel") == home_label)
    rows = with_degree(src, rows)
    rows = flag_primary(rows, ["owner_id"], "school_key", [F.col("degree_year").asc_nulls_first(), F.col("school_key")])
    rows = rows.withColumns(swap_reversed("created_at", "modified_at"))
    rows = rows.withColumn(
        "created_at",
        F.when(F.year("created_at") == 1900, F.lit(dt.datetime.combine(YEAR_1900_REPLACEMENT, dt.time()))).otherwise(
            F.col("created_at")
        ),
    )
    parts = date_from_parts("degree_year", "degree_month", "degree_day")
    parts = F.when(F.year(parts) == 1900, F.lit(YEAR_1900_REPLACEMENT)).otherwise(parts)
    year = tr("degree_year")
    may_first = F.when(year.rlike("^[0-9]{4}$") & (year != "0000"), F.try_to_date(F.concat(year, F.lit("-05-01")), "yyyy-MM-dd"))
    achieved = F.coalesce(parts, may_first, F.to_date("created_at"))
    credential_year = blank_null("degree_year")
    return rows.select(
        "school_key",
        "owner_id",
        rt("degree_code").alias("credential_id"),
        F.coalesce(F.col("_d.ctype"), F.lit("Unknown")).alias("credential_type"),
        achieved.alias("achieved_date"),
        F.when(parts.isNull(), F.lit(PLACEHOLDER_NOTE)).alias("note"),
        credential_year.alias("credential_year"),
        F.coalesce(blank_null("preferred_year"), credential_year).alias("preferred_year"),
        "is_primary",
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        "modified_at",
    )


def person_credentials(spark: SparkSession, root: str, home_label: str = "Home College") -> DataFrame:
    """Degrees earned at the home institution, with achieved dates and one primary per person."""
    return build_person_credentials(Extracts(spark, root), home_label)


def build_institutions(src: Extracts, home_label: str = "Home College") -> DataFrame:
    used = src.raw("schools").select(rt("institution_code").alias("_used")).distinct()
    inst = institution_labels(src)
    orgs = src.raw("constituents").filter(is_organisation()).select("constituent_id")
    names = preferred_names(src).join(orgs, F.col("owner_id") == F.col("constituent_id"), "left_semi")
    org_names = names.select(tr(F.col("pref.last_name")).alias("_org_name")).filter(F.col("_org_name").isNotNull()).distinct()
    cand = inst.join(used, F.col("_icode") == F.col("_used"), "left_semi").filter(F.col("_ilabel") != home_label)
    cand = cand.join(org_names, F.col("_ilabel") == F.col("_org_name"), "left_anti")
    return cand.select(
        F.concat(F.lit("inst_"), F.col("canonical")).alias("institution_id"), F.col("_ilabel").alias("name")
    ).distinct()


def institutions(spark: SparkSession, root: str, home_label: str = "Home College") -> DataFrame:
    """An organisation for each institution used by schooling rows that has no account."""
    return build_institutions(Extracts(spark, root), home_label)


def build_person_education(src: Extracts, home_label: str = "Home College") -> DataFrame:
    rows = with_institution(src, person_schools(src)).filter(F.col("_ilabel") != home_label)
    rows = with_degree(src, rows)
    return rows.select(
        "school_key",
        "owner_id",
        F.concat(F.lit("inst_"), F.col("canonical")).alias("institution_id"),
        F.col("_d.label").alias("degree_name"),
        date_from_parts("degree_year", "degree_month", "degree_day").alias("achieved_date"),
        F.coalesce(blank_null("preferred_year"), blank_null("degree_year")).alias("class_year"),
    )


def person_education(spark: SparkSession, root: str, home_label: str = "Home College") -> DataFrame:
    """Degrees earned elsewhere, with the issuing institution resolved."""
    return build_person_education(Extracts(spark, root), home_label)


def unknown_institutions(spark: SparkSession, root: str) -> DataFrame:
    """Schooling rows of persons whose institution code is not in the list (dropped from education)."""
    src = Extracts(spark, root)
    return with_institution(src, person_schools(src), how="left").filter(F.col("_icode").isNull()).select(
        "school_key", "owner_id", "institution_code"
    )


def subject_canon(src: Extracts) -> DataFrame:
    """Subject code to the lowest code sharing its trimmed label, with the number of aliases."""
    subj = src.codes("subject", "active")
    canon = subj.groupBy(F.col("label").alias("_l")).agg(F.min("code").alias("subject_id"), F.count(F.lit(1)).alias("aliases"))
    return subj.join(canon, subj["label"] == canon["_l"], "inner").drop("_l")


SUBJECT_SLOTS = ("subject1", "subject2", "subject3", "subject4")


def study_areas(spark: SparkSession, root: str) -> DataFrame:
    """Canonical subject codes: active or used subjects, one code per label."""
    src = Extracts(spark, root)
    schools = src.raw("schools")
    used = schools.select(F.explode(F.array(*[rt(c) for c in SUBJECT_SLOTS])).alias("_used")).distinct()
    subj = subject_canon(src)
    kept = subj.join(used, subj["code"] == used["_used"], "left").filter(
        eq("active", "Y") | F.col("_used").isNotNull()
    )
    return kept.select("subject_id", "label", "aliases").distinct()


def majors_minors(spark: SparkSession, root: str) -> DataFrame:
    """One row per filled subject slot, as major or minor, mapped to the canonical subject code."""
    src = Extracts(spark, root)
    schools = src.raw("schools").join(
        src.constituent_ids(), F.col("owner_id") == F.col("constituent_id"), "left_semi"
    )
    slots = F.array(
        *[F.struct(F.lit(i + 1).alias("n"), rt(c).alias("code")) for i, c in enumerate(SUBJECT_SLOTS)]
    )
    rows = schools.select("school_key", "owner_id", F.inline(F.filter(slots, lambda s: not_blank(s["code"]))))
    canon = subject_canon(src).select(F.col("code").alias("_scode"), "subject_id")
    rows = rows.join(canon, F.col("code") == F.col("_scode"), "left")
    return rows.select(
        F.concat(F.lit("con"), F.col("n").cast("string"), F.lit("_"), F.col("school_key").cast("string")).alias("id"),
        "school_key",
        "owner_id",
        F.when(F.col("n").isin(1, 3), "Major").otherwise("Minor").alias("kind"),
        "subject_id",
    )


# Reference SQL (DuckDB), written independently.
_CTYPE = """case when value like '%Bachelor%' or coalesce(trim(code_type) = 'u', false) then 'Bachelor''s Degree'
                 when code like '%JD%' then 'Doctoral Degree' when value like '%Master%' then 'Master''s Degree'
                 when value like '%Doctor%' then 'Doctoral Degree' when value like '%Certif%' then 'Certificate'
                 when value like '%Associate%' then 'Associate Degree' else 'Other' end"""

_PERSON = "(select constituent_id from constituents where rtrim(table_type) = 'INDIV' or (rtrim(table_type) = '' and coalesce(rtrim(gender) = 'M', false)))"

_PARTS_DATE = """case when coalesce(trim(degree_year), '') <> '' and coalesce(trim(degree_month), '') <> ''
                        and regexp_matches(trim(degree_year), '^[0-9]{1,4}$') and regexp_matches(trim(degree_month), '^[0-9]{1,2}$')
                        and regexp_matches(coalesce(nullif(trim(degree_day), ''), '1'), '^[0-9]{1,2}$')
                   then try_cast(try_strptime(lpad(trim(degree_year), 4, '0') || '-' || lpad(trim(degree_month), 2, '0') || '-'
                                  || lpad(coalesce(nullif(trim(degree_day), ''), '1'), 2, '0'), '%Y-%m-%d') as date) end"""

CREDENTIALS_SQL = f"""
select trim(code) as credential_id, trim(value) as name, {_CTYPE} as credential_type, nullif(trim(comment), '') as comment
from code_values where code_table = 'degree' and coalesce(trim(code), '') <> ''
"""

_INST = """inst as (select rtrim(code) as code, trim(value) as label,
                      min(rtrim(code)) over (partition by trim(value)) as canonical
               from code_values where code_table = 'institution')"""

_DEG = f"""deg as (select upper(rtrim(code)) as k, arg_min(trim(value), rtrim(code)) as label,
                     arg_min({_CTYPE}, rtrim(code)) as ctype
              from code_values where code_table = 'degree' group by 1)"""

PERSON_CREDENTIALS_SQL = f"""
with {_INST}, {_DEG},
r as (select s.*, d.ctype, {_PARTS_DATE} as pd,
             row_number() over (partition by s.owner_id order by s.degree_year asc nulls first, s.school_key) as rk
      from schools s join inst i on i.code = rtrim(s.institution_code) left join deg d on d.k = upper(rtrim(s.degree_code))
      where i.label = 'Home College' and s.owner_id in {_PERSON}),
f as (select *, case when modified_at < created_at then modified_at else created_at end as c0,
                case when modified_at < created_at then created_at else modified_at end as m0,
                case when year(pd) = 1900 then date '1975-01-01' else pd end as pd2 from r),
g as (select *, case when year(c0) = 1900 then timestamp '1975-01-01 00:00:00' else c0 end as c1 from f)
select school_key, owner_id, rtrim(degree_code) as credential_id, coalesce(ctype, 'Unknown') as credential_type,
       coalesce(pd2, case when regexp_matches(trim(degree_year), '^[0-9]{{4}}$') and trim(degree_year) <> '0000'
                          then try_cast(try_strptime(trim(degree_year) || '-05-01', '%Y-%m-%d') as date) end,
                cast(c1 as date)) as achieved_date,
       case when pd2 is null then 'Achieved Date is required. Placeholder added' end as note,
       nullif(trim(degree_year), '') as credential_year,
       coalesce(nullif(trim(preferred_year), ''), nullif(trim(degree_year), '')) as preferred_year,
       rk = 1 as is_primary, c1 as created_at, m0 as modified_at
from g
"""

INSTITUTIONS_SQL = f"""
with {_INST},
org as (select constituent_id from constituents where rtrim(table_type) in ('C', 'F', 'AL', '')
          and not (rtrim(table_type) = 'INDIV' or (rtrim(table_type) = '' and coalesce(rtrim(gender) = 'M', false)))),
pa as (select * from (select n.*, row_number() over (partition by owner_id order by name_key desc) as rk
                      from names n where rtrim(name_type) = 'a') where rk = 1),
onm as (select distinct trim(pa.last_name) as nm from pa where pa.owner_id in (select constituent_id from org))
select distinct 'inst_' || i.canonical as institution_id, i.label as name
from inst i
where i.code in (select rtrim(institution_code) from schools) and i.label <> 'Home College'
  and i.label not in (select nm from onm where nm is not null)
"""

PERSON_EDUCATION_SQL = f"""
with {_INST}, {_DEG}
select s.school_key, s.owner_id, 'inst_' || i.canonical as institution_id, d.label as degree_name,
       {_PARTS_DATE} as achieved_date,
       coalesce(nullif(trim(s.preferred_year), ''), nullif(trim(s.degree_year), '')) as class_year
from schools s join inst i on i.code = rtrim(s.institution_code) left join deg d on d.k = upper(rtrim(s.degree_code))
where i.label <> 'Home College' and s.owner_id in {_PERSON}
"""

STUDY_AREAS_SQL = """
with s as (select rtrim(code) as code, trim(value) as label, active from code_values where code_table = 'subject'),
used as (select rtrim(subject1) as c from schools union select rtrim(subject2) from schools
         union select rtrim(subject3) from schools union select rtrim(subject4) from schools)
select distinct (select min(x.code) from s x where x.label = s.label) as subject_id, s.label,
       (select count(*) from s x where x.label = s.label) as aliases
from s where s.active = 'Y' or s.code in (select c from used where c is not null)
"""

MAJORS_MINORS_SQL = """
with s as (select rtrim(code) as code, trim(value) as label from code_values where code_table = 'subject'),
c as (select s.code, (select min(x.code) from s x where x.label = s.label) as subject_id from s),
sl as (select school_key, owner_id, 1 as n, rtrim(subject1) as code from schools
       union all select school_key, owner_id, 2, rtrim(subject2) from schools
       union all select school_key, owner_id, 3, rtrim(subject3) from schools
       union all select school_key, owner_id, 4, rtrim(subject4) from schools)
select 'con' || n || '_' || school_key as id, school_key, owner_id,
       case when n in (1, 3) then 'Major' else 'Minor' end as kind, c.subject_id
from sl left join c on c.code = sl.code
where coalesce(trim(sl.code), '') <> '' and owner_id in (select constituent_id from constituents)
"""

REJECTED_INSTITUTION_CODES_SQL = f"""
select s.school_key, s.owner_id, s.institution_code from schools s
where s.owner_id in {_PERSON}
  and coalesce(rtrim(s.institution_code) not in (select rtrim(code) from code_values where code_table = 'institution'), true)
"""
