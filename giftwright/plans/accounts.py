"""Accounts: persons, organisations, parent links, roles, alternate names and staff users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.functions.constituents import is_organisation, is_person
from giftwright.functions.text import blank_null, not_blank, rt, tr
from giftwright.operators.reshape import pivot_best_by_type
from giftwright.sources.extracts import Extracts, lookup

NAME_PARTS = ("first_name", "middle_name", "last_name", "title", "suffix", "formal_name")


def preferred_names(src: Extracts) -> DataFrame:
    """Per owner: the highest-key preferred ('a') name and the highest-key nickname ('n', first name not blank)."""
    names = src.raw("names")
    nt = rt("name_type")
    return pivot_best_by_type(
        names,
        "owner_id",
        "name_key",
        {
            "pref": (nt == "a", list(NAME_PARTS)),
            "nick": ((nt == "n") & not_blank("first_name"), ["first_name"]),
        },
    )


def constituent_labels(src: Extracts, df: DataFrame) -> DataFrame:
    """Adds `_cc_label`: trimmed label of the constituent code."""
    return lookup(df, src.codes("constituent_code"), rt("constituent_code"), "_cc_label")


def person_category(label: str = "_cc_label") -> F.Column:
    return F.when(F.coalesce(F.col(label) == "Alumni", F.lit(False)), "A. Alumni").otherwise("B. Nonalumni Individuals")


def organisation_category() -> F.Column:
    cc = rt("constituent_code")
    return (
        F.when(cc == "G", "")
        .when(cc.isin("C", "CF"), "D. Corporations")
        .when(cc.isin("F", "FF"), "C. Foundations")
        .otherwise("F. Other Organizations")
    )


def donor_categories(src: Extracts) -> DataFrame:
    """(constituent_id, donor_category) of every person and organisation."""
    rows = constituent_labels(src, src.raw("constituents").filter(is_person() | is_organisation()))
    category = F.when(is_person(), person_category()).otherwise(organisation_category())
    return rows.select("constituent_id", category.alias("donor_category"))


def donor_names(src: Extracts) -> DataFrame:
    """(constituent_id, donor_name) of every person and organisation; NULL for persons without a name."""
    rows = src.raw("constituents").filter(is_person() | is_organisation())
    names = preferred_names(src)
    person = F.concat_ws(" ", blank_null(F.col("pref.first_name")), blank_null(F.col("pref.last_name")))
    organisation = organisation_name("pref.last_name", "pref.suffix", "pref.title", "pref.first_name", "pref.middle_name")
    return rows.join(names, rows["constituent_id"] == names["owner_id"], "left").select(
        "constituent_id", F.when(is_person(), F.nullif(person, F.lit(""))).otherwise(organisation).alias("donor_name")
    )


def person_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Ethnicity, race and citizenship of each person, told apart from the one ethnicity code of the source."""
    src = Extracts(spark, root)
    people = src.raw("constituents").filter(is_person())
    people = lookup(people, src.codes("ethnicity"), rt("ethnicity_code"), "_label")
    label = F.when(not_blank("ethnicity_code"), F.col("_label"))
    unknown = label.isin("N/A", "Unknown")
    return people.select(
        "constituent_id",
        F.when(label.like("%Non%Hispanic%"), "Not Hispanic/Latino")
        .when(label == "Hispanic", "Hispanic/Latino")
        .when(unknown, "Unknown")
        .alias("ethnicity"),
        F.when(unknown, "Unknown")
        .when(label == "Native American or Alaskan", "Native American/Alaska Native")
        .when(label.isin("Asian", "Native Hawaiian Pacific"), "Asian/Pacific Islander")
        .when(label.startswith("White"), "Caucasian/White")
        .when(label.startswith("Black"), "African American/Black")
        .alias("race"),
        F.when(label == "International Student (Non-Resident Alien)", label).alias("citizenship"),
    )


def build_persons(src: Extracts) -> DataFrame:
    people = src.raw("constituents").filter(is_person())
    names = preferred_names(src)
    out = people.join(names, people["constituent_id"] == names["owner_id"], "left")
    out = lookup(out, src.codes("marital_status"), rt("marital_status"), "_marital")
    out = lookup(out, src.codes("source_type"), rt("source_code"), "_source")
    out = constituent_labels(src, out)
    g = rt("gender")
    return out.select(
        "constituent_id",
        *[blank_null(F.col(f"pref.{p}")).alias(p) for p in NAME_PARTS],
        blank_null(F.col("nick.first_name")).alias("nickname"),
        F.when(g == "M", "Male").when(g == "F", "Female").when(g == "C", "Combined").alias("gender"),
        F.to_date("birth_date").alias("birth_date"),
        F.col("deceased_date").isNotNull().alias("is_deceased"),
        F.to_date("deceased_date").alias("deceased_date"),
        blank_null("_marital").alias("marital_status"),
        blank_null("_source").alias("account_source"),
        person_category().alias("donor_category"),
        "created_at",
        "modified_at",
    )


def persons(spark: SparkSession, root: str) -> DataFrame:
    """One person account per individual constituent."""
    return build_persons(Extracts(spark, root))


def organisation_name(last: str, suffix: str, title: str, first: str, middle: str) -> F.Column:
    """Surname and suffix, a comma, then title, first and middle; '(No Name)' when empty."""

    def part(c: str, before: str = "", after: str = "") -> F.Column:
        return F.when(not_blank(c), F.concat(F.lit(before), tr(c), F.lit(after))).otherwise(F.lit(""))

    comma = F.when(not_blank(title) | not_blank(first), F.lit(", ")).otherwise(F.lit(""))
    text = F.rtrim(
        F.concat(
            F.coalesce(tr(last), F.lit("")),
            part(suffix, before=" "),
            comma,
            part(title, after=" "),
            part(first, after=" "),
            part(middle),
        )
    )
    return F.when(text == "", F.lit("(No Name)")).otherwise(text)


def build_organisations(src: Extracts) -> DataFrame:
    orgs = src.raw("constituents").filter(is_organisation())
    names = preferred_names(src)
    web = (
        src.raw("internet_addresses")
        .filter(F.col("address").contains("www"))
        .groupBy(F.col("owner_id").alias("_web_owner"))
        .agg(F.max_by(tr("address"), F.col("int_key")).alias("website"))
    )
    out = orgs.join(names, orgs["constituent_id"] == names["owner_id"], "left")
    out = out.join(web, F.col("constituent_id") == F.col("_web_owner"), "left")
    cc, tt = rt("constituent_code"), rt("table_type")
    record_type = (
        F.when(cc == "IN", "Educational Institution")
        .when(cc == "G", "Other")
        .when(tt == "C", "Corporation")
        .when(tt == "F", "Foundation")
        .otherwise("Affiliated Organization")
    )
    return out.select(
        "constituent_id",
        organisation_name("pref.last_name", "pref.suffix", "pref.title", "pref.first_name", "pref.middle_name").alias(
            "name"
        ),
        record_type.alias("record_type"),
        organisation_category().alias("donor_category"),
        "website",
        "created_at",
        "modified_at",
    )


def organisations(spark: SparkSession, root: str) -> DataFrame:
    """One organisation account per non-person constituent, with composed name and one website."""
    return build_organisations(Extracts(spark, root))


def parent_links(spark: SparkSession, root: str, home_id: str = "0000000002") -> DataFrame:
    """Every alumni-chapter organisation pointed at the home institution's account."""
    cons = Extracts(spark, root).raw("constituents")
    chapters = cons.filter((rt("table_type") == "AL") & (F.col("constituent_id") != home_id))
    return chapters.select("constituent_id", F.lit(home_id).alias("parent_id"))


def build_constituent_roles(src: Extracts) -> DataFrame:
    people = constituent_labels(src, src.raw("constituents").filter(is_person()))
    former = F.coalesce(F.col("_cc_label").startswith("Former"), F.lit(False))
    role = (
        F.when(F.coalesce(F.col("_cc_label"), F.lit("")) == "", "Friend")
        .when(former, "Parent")
        .otherwise(F.col("_cc_label"))
    )
    return people.select(
        F.concat("constituent_id", F.lit("ct")).alias("role_id"),
        "constituent_id",
        role.alias("role"),
        F.when(former, "Former").otherwise("Current").alias("status"),
    )


def constituent_roles(spark: SparkSession, root: str) -> DataFrame:
    """One constituent role per person from its constituent code label."""
    return build_constituent_roles(Extracts(spark, root))


def name_rows(src: Extracts) -> DataFrame:
    """Distinct name rows of existing constituents, with the decoded name type (NULL when unknown)."""
    names = src.distinct("names").join(
        src.constituent_ids(), F.col("owner_id") == F.col("constituent_id"), "left_semi"
    )
    return lookup(names, src.codes("name_type"), rt("name_type"), "name_type_label")


def build_other_names(src: Extracts) -> DataFrame:
    names = name_rows(src).filter(F.col("name_type_label").isNotNull())
    return names.select(
        "name_key",
        "owner_id",
        "name_type_label",
        *[blank_null(p).alias(p) for p in ("first_name", "middle_name", "last_name", "title", "suffix")],
        F.coalesce(F.col("publish_flag") == "Y", F.lit(False)).alias("is_published"),
        F.when(F.coalesce(F.col("current_flag") == "N", F.lit(False)), F.lit(None).cast("date"))
        .otherwise(F.to_date("modified_at"))
        .alias("end_date"),
        F.to_date("created_at").alias("start_date"),
    )


def other_names(spark: SparkSession, root: str) -> DataFrame:
    """Every name row of every constituent as an alternate name."""
    return build_other_names(Extracts(spark, root))


def unknown_name_types(spark: SparkSession, root: str) -> DataFrame:
    """Name rows dropped from the alternate names because their type is not a known code."""
    return name_rows(Extracts(spark, root)).filter(F.col("name_type_label").isNull())


def build_users(src: Extracts) -> DataFrame:
    staff = src.raw("code_values").filter(F.col("code_table") == "staff_user").select(
        rt("code").alias("user_id"), "value", "active"
    )
    solicitors = src.raw("gifts").select(rt("solicitor_id").alias("id"))
    batch_users = src.raw("code_values").filter(F.col("code_table") == "gift_batch").select(rt("user_id").alias("id"))
    research = (
        src.raw("research_records")
        .filter(F.col("source_table").isin("rating", "prospect_note"))
        .select(rt("lookup4").alias("id"))
    )
    referenced = solicitors.unionByName(batch_users).unionByName(research).filter(F.col("id").isNotNull()).distinct()
    users = staff.join(referenced, staff["user_id"] == referenced["id"], "left_semi")
    has_comma = F.col("value").contains(",")
    last = tr(F.when(has_comma, F.substring_index("value", ",", 1)).otherwise(F.col("value")))
    first = F.when(has_comma, tr(F.expr("substring(value, instr(value, ',') + 1)")))
    alias = F.lower(F.concat(F.coalesce(F.substring(first, 1, 1), F.lit("")), F.substring(last, 1, 4)))
    return users.select(
        "user_id",
        last.alias("last_name"),
        first.alias("first_name"),
        alias.alias("alias"),
        F.coalesce(F.col("active") == "Y", F.lit(False)).alias("is_active"),
    )


def users(spark: SparkSession, root: str) -> DataFrame:
    """Staff directory entries that the ledger, batches or research reference."""
    return build_users(Extracts(spark, root))


# Reference SQL (DuckDB), written independently.
PERSON_SQL = "(rtrim(c.table_type) = 'INDIV' or (rtrim(c.table_type) = '' and coalesce(rtrim(c.gender) = 'M', false)))"

PERSONS_SQL = f"""
with n as (select distinct * from names),
pa as (select * from (select n.*, row_number() over (partition by owner_id order by name_key desc) as rk
                      from n where rtrim(name_type) = 'a') where rk = 1),
nk as (select * from (select n.*, row_number() over (partition by owner_id order by name_key desc) as rk
                      from n where rtrim(name_type) = 'n' and coalesce(trim(first_name), '') <> '') where rk = 1),
cv as (select code_table, rtrim(code) as code, min(trim(value)) as label from code_values group by 1, 2)
select c.constituent_id,
       nullif(trim(pa.first_name), '') as first_name, nullif(trim(pa.middle_name), '') as middle_name,
       nullif(trim(pa.last_name), '') as last_name, nullif(trim(pa.title), '') as title,
       nullif(trim(pa.suffix), '') as suffix, nullif(trim(pa.formal_name), '') as formal_name,
       nullif(trim(nk.first_name), '') as nickname,
       case rtrim(c.gender) when 'M' then 'Male' when 'F' then 'Female' when 'C' then 'Combined' end as gender,
       cast(c.birth_date as date) as birth_date, c.deceased_date is not null as is_deceased,
       cast(c.deceased_date as date) as deceased_date,
       nullif(ms.label, '') as marital_status, nullif(st.label, '') as account_source,
       case when cc.label = 'Alumni' then 'A. Alumni' else 'B. Nonalumni Individuals' end as donor_category,
       c.created_at, c.modified_at
from constituents c
left join pa on pa.owner_id = c.constituent_id
left join nk on nk.owner_id = c.constituent_id
left join cv ms on ms.code_table = 'marital_status' and ms.code = rtrim(c.marital_status)
left join cv st on st.code_table = 'source_type' and st.code = rtrim(c.source_code)
left join cv cc on cc.code_table = 'constituent_code' and cc.code = rtrim(c.constituent_code)
where {PERSON_SQL}
"""

ORGANIZATIONS_SQL = f"""
with n as (select distinct * from names),
pa as (select * from (select n.*, row_number() over (partition by owner_id order by name_key desc) as rk
                      from n where rtrim(name_type) = 'a') where rk = 1),
w as (select owner_id, trim(arg_max(address, int_key)) as website from internet_addresses
      where address like '%www%' group by 1),
nm as (select c.*, rtrim(coalesce(trim(pa.last_name), '')
          || case when coalesce(trim(pa.suffix), '') <> '' then ' ' || trim(pa.suffix) else '' end
          || case when coalesce(trim(pa.title), '') <> '' or coalesce(trim(pa.first_name), '') <> '' then ', ' else '' end
          || case when coalesce(trim(pa.title), '') <> '' then trim(pa.title) || ' ' else '' end
          || case when coalesce(trim(pa.first_name), '') <> '' then trim(pa.first_name) || ' ' else '' end
          || case when coalesce(trim(pa.middle_name), '') <> '' then trim(pa.middle_name) else '' end) as nm
       from constituents c left join pa on pa.owner_id = c.constituent_id
       where rtrim(c.table_type) in ('C', 'F', 'AL', '') and not {PERSON_SQL})
select constituent_id, case when nm = '' then '(No Name)' else nm end as name,
       case when rtrim(constituent_code) = 'IN' then 'Educational Institution'
            when rtrim(constituent_code) = 'G' then 'Other'
            when rtrim(table_type) = 'C' then 'Corporation'
            when rtrim(table_type) = 'F' then 'Foundation' else 'Affiliated Organization' end as record_type,
       case when rtrim(constituent_code) = 'G' then ''
            when rtrim(constituent_code) in ('C', 'CF') then 'D. Corporations'
            when rtrim(constituent_code) in ('F', 'FF') then 'C. Foundations' else 'F. Other Organizations' end as donor_category,
       w.website, created_at, modified_at
from nm c left join w on w.owner_id = c.constituent_id
"""

PARENT_LINKS_SQL = """
select constituent_id, '0000000002' as parent_id from constituents
where rtrim(table_type) = 'AL' and constituent_id <> '0000000002'
"""

CONSTITUENT_ROLES_SQL = f"""
with cv as (select rtrim(code) as code, min(trim(value)) as label from code_values where code_table = 'constituent_code' group by 1)
select c.constituent_id || 'ct' as role_id, c.constituent_id,
       case when coalesce(cv.label, '') = '' then 'Friend' when cv.label like 'Former%' then 'Parent' else cv.label end as role,
       case when cv.label like 'Former%' then 'Former' else 'Current' end as status
from constituents c left join cv on cv.code = rtrim(c.constituent_code)
where {PERSON_SQL}
"""

OTHER_NAMES_SQL = """
with n as (select distinct * from names),
cv as (select rtrim(code) as code, min(trim(value)) as label from code_values where code_table = 'name_type' group by 1)
select n.name_key, n.owner_id, cv.label as name_type_label,
       nullif(trim(first_name), '') as first_name, nullif(trim(middle_name), '') as middle_name,
       nullif(trim(last_name), '') as last_name, nullif(trim(title), '') as title, nullif(trim(suffix), '') as suffix,
       coalesce(publish_flag = 'Y', false) as is_published,
       case when current_flag = 'N' then null else cast(n.modified_at as date) end as end_date,
       cast(n.created_at as date) as start_date
from n join cv on cv.code = rtrim(n.name_type)
where n.owner_id in (select constituent_id from constituents)
"""

USERS_SQL = """
with d as (select rtrim(code) as user_id, value, active from code_values where code_table = 'staff_user'),
r as (select rtrim(solicitor_id) as id from gifts
      union select rtrim(user_id) from code_values where code_table = 'gift_batch'
      union select rtrim(lookup4) from research_records where source_table in ('rating', 'prospect_note')),
p as (select user_id, active,
             trim(case when strpos(value, ',') > 0 then substr(value, 1, strpos(value, ',') - 1) else value end) as last_name,
             case when strpos(value, ',') > 0 then trim(substr(value, strpos(value, ',') + 1)) end as first_name
      from d where user_id in (select id from r where id is not null))
select user_id, last_name, first_name,
       lower(coalesce(substr(first_name, 1, 1), '') || substr(last_name, 1, 4)) as alias,
       coalesce(active = 'Y', false) as is_active
from p
"""

REJECTED_NAME_TYPES_SQL = """
select distinct n.*, cast(null as varchar) as name_type_label
from names n
where n.owner_id in (select constituent_id from constituents)
  and coalesce(rtrim(n.name_type) not in (select rtrim(code) from code_values where code_table = 'name_type'), true)
"""

PERSON_DEMOGRAPHICS_SQL = f"""
with p as (
  select c.constituent_id, case when trim(c.ethnicity_code) <> '' then
           (select min(trim(v.value)) from code_values v
            where v.code_table = 'ethnicity' and rtrim(v.code) = rtrim(c.ethnicity_code)) end as label
  from constituents c where {PERSON_SQL})
select constituent_id,
       case when label like '%Non%Hispanic%' then 'Not Hispanic/Latino' when label = 'Hispanic' then 'Hispanic/Latino'
            when label in ('N/A', 'Unknown') then 'Unknown' end as ethnicity,
       case when label in ('N/A', 'Unknown') then 'Unknown'
            when label = 'Native American or Alaskan' then 'Native American/Alaska Native'
            when label in ('Asian', 'Native Hawaiian Pacific') then 'Asian/Pacific Islander'
            when label like 'White%' then 'Caucasian/White' when label like 'Black%' then 'African American/Black' end as race,
       case when label = 'International Student (Non-Resident Alien)' then label end as citizenship
from p
"""
