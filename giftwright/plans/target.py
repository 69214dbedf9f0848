"""Exchange with the target system: its own ids for load rows, the account plan, and what it rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.functions.constituents import is_organisation, is_person
from giftwright.functions.text import blank_null, eq, is_blank
from giftwright.operators.keys import values_to_send
from giftwright.plans.accounts import ORGANIZATIONS_SQL, PERSONS_SQL, build_persons
from giftwright.plans.contacts import ADDRESSES_SQL, EMAILS_SQL, PHONES_SQL, build_addresses, build_emails, build_phones
from giftwright.plans.gifts import OUTRIGHT_GIFTS_SQL, build_outright_gifts
from giftwright.plans.households import (
    HOUSEHOLD_LINKS_SQL,
    HOUSEHOLDS_SQL,
    PARTNER_PERSONS_SQL,
    build_household_links,
    build_households,
)
from giftwright.session import run_folder
from giftwright.sources.extracts import Extracts


def target_ids(src: Extracts) -> DataFrame:
    """(external_id, target_id): the target's id of each id it was loaded under, the lowest if loaded twice."""
    accounts = src.raw("target_accounts").filter(F.col("external_id").isNotNull())
    return accounts.groupBy("external_id").agg(F.min("target_id").alias("target_id"))


def resolved_household_links(spark: SparkSession, root: str) -> DataFrame:
    """Household memberships under the target's own ids, each marked as ready or with what is missing.

    Also writes two load tables: the ready links, and the primary contact of every household in the
    target that has none yet.
    """
    src = Extracts(spark, root)
    ids = target_ids(src)
    household = ids.select(F.col("external_id").alias("household_id"), F.col("target_id").alias("household_target_id"))
    member = ids.select(F.col("external_id").alias("member_id"), F.col("target_id").alias("member_target_id"))
    links = build_household_links(src).select("household_id", "member_id", "role").distinct()
    no_household, no_member = F.col("household_target_id").isNull(), F.col("member_target_id").isNull()
    status = (
        F.when(no_household & no_member, "unresolved")
        .when(no_household, "no household")
        .when(no_member, "no member")
        .otherwise("ready")
    )
    found = links.join(household, "household_id", "left").join(member, "member_id", "left").select(
        "household_id", "member_id", "role", "household_target_id", "member_target_id", status.alias("status")
    )
    folder = run_folder(spark, "household_links")
    found.write.parquet(f"{folder}/all")
    result = spark.read.schema(found.schema).parquet(f"{folder}/all")
    ready = result.filter(F.col("status") == "ready")
    ready.select("household_target_id", "member_target_id", "role").write.parquet(f"{folder}/ready")
    primary_contacts(src, ready).write.parquet(f"{folder}/primary_contacts")
    return result


def primary_contacts(src: Extracts, ready: DataFrame) -> DataFrame:
    """(target_id, primary_target_id) for households of the target that lack a primary contact."""
    lacking = src.raw("target_accounts").filter(eq("record_type", "Household") & F.col("primary_target_id").isNull())
    primary = ready.filter(F.col("role") == "Primary").groupBy(F.col("household_target_id").alias("target_id")).agg(
        F.min("member_target_id").alias("primary_target_id")
    )
    return lacking.select("target_id").join(primary, "target_id")


def account_plan(spark: SparkSession, root: str) -> DataFrame:
    """What the account load does with every source id and every account that the target already has.

    The plan is written with one folder per action, so that inserts, updates and deletes are load
    tables of their own.
    """
    src = Extracts(spark, root)
    constituents = src.raw("constituents").filter(is_person() | is_organisation())
    households = build_households(src)
    source = (
        constituents.select(F.col("constituent_id").alias("external_id"))
        .unionByName(households.select(F.col("household_id").alias("external_id")))
        .unionByName(
            households.filter(F.col("kind") == "unregistered").select(F.col("secondary_id").alias("external_id"))
        )
        .distinct()
    )
    ids = target_ids(src)
    planned = source.join(ids, "external_id", "left").withColumn(
        "action", F.when(F.col("target_id").isNull(), "insert").otherwise("update")
    )
    known = source.join(ids, "external_id").select(F.col("external_id").alias("_known"), F.col("target_id").alias("_updated"))
    accounts = src.raw("target_accounts").distinct().join(known, F.col("external_id") == F.col("_known"), "left")
    own_household = is_blank("external_id") & eq("record_type", "Household") & eq("auto_created", "Y")
    others = accounts.filter(F.col("_updated").isNull() | (F.col("target_id") != F.col("_updated"))).select(
        "external_id",
        "target_id",
        F.when(F.col("_known").isNotNull(), "duplicate").when(own_household, "delete").otherwise("keep").alias("action"),
    )
    plan = planned.unionByName(others)
    folder = f"{run_folder(spark, 'account_plan')}/accounts"
    plan.write.partitionBy("action").parquet(folder)
    return spark.read.schema(plan.schema).parquet(folder).select("external_id", "target_id", "action")


NAME_FIELDS = ("title", "first_name", "middle_name", "last_name", "suffix", "formal_name")


def names_to_send(src: Extracts, held: DataFrame) -> DataFrame:
    """Person names for a target that already holds some: its own values win, only missing ones are sent.

    `held` has constituent_id and the name fields as the target has them, for persons it knows. A
    person the target has no account for is inserted with every value. Once the target holds what was
    sent, nothing is left to send.
    """
    ids = target_ids(src).withColumnRenamed("external_id", "constituent_id")
    accounts = ids.join(held.select("constituent_id", *NAME_FIELDS), "constituent_id", "left")
    return values_to_send(build_persons(src), accounts, "constituent_id", NAME_FIELDS)


def rejected_load_rows(spark: SparkSession, root: str) -> DataFrame:
    """Load rows that the target rejected, grouped by load table, error class and offending value.

    A rejected row may have been sent again: `n_rows` counts the rows once each, `n_open` those whose
    last attempt was rejected too. An error text without a class stands for itself; a rejection
    without a text has class 'UNKNOWN'.
    """
    results = Extracts(spark, root).raw("load_results").distinct()
    row = ["load_table", "external_id"]
    rejected = results.filter(~F.coalesce("is_success", F.lit(False)))
    last = results.join(rejected.select(*row).distinct(), row, "left_semi").groupBy(*row).agg(
        F.max_by(F.coalesce("is_success", F.lit(False)), F.struct("loaded_at", "result_key")).alias("_accepted")
    )
    grouped = rejected.select(
        *row,
        F.coalesce(blank_null(F.substring_index("error", ":", 1)), F.lit("UNKNOWN")).alias("error_class"),
        "field_name",
        blank_null("field_value").alias("offending_value"),
    ).distinct()
    return (
        grouped.join(last, row, "left")
        .groupBy("load_table", "error_class", "field_name", "offending_value")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~F.coalesce("_accepted", F.lit(False))).alias("n_open"),
            F.min("external_id").alias("example_id"),
        )
    )


def unsettled_rows(load: DataFrame, key: str, answers: DataFrame) -> DataFrame:
    """Rows of a load table that the target has not accepted yet, with what it answered so far.

    `answers` has the target's answers to this load table, repeats included. One success settles a
    row for good. `last_error` is NULL when the latest answer came without a text.
    """
    told = answers.distinct().groupBy(F.col("external_id").alias("_answered")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.bool_or(F.coalesce("is_success", F.lit(False))).alias("_accepted"),
        F.max_by(F.when(~is_blank("error"), F.col("error")), F.struct("loaded_at", "result_key")).alias("last_error"),
    )
    rows = load.withColumn("external_id", F.col(key).cast("string"))
    return (
        rows.join(told, F.col("external_id") == F.col("_answered"), "left")
        .filter(~F.coalesce("_accepted", F.lit(False)))
        .withColumn("action", F.when(F.col("_answered").isNull(), "send").otherwise("resend"))
        .withColumn("n_attempts", F.coalesce("n_attempts", F.lit(0).cast("long")))
        .drop("_answered", "_accepted")
    )


def next_load(spark: SparkSession, root: str) -> DataFrame:
    """Which load rows the next run sends: those without a successful answer of the target.

    The rows are written whole, as one load table per target object, and the plan is read back from
    them, so what is planned is what is sent.
    """
    src = Extracts(spark, root)
    loads = {
        "load_addresses": (build_addresses(src), "addr_key"),
        "load_phones": (build_phones(src), "phone_id"),
        "load_emails": (build_emails(src), "int_key"),
        "load_outright_gifts": (build_outright_gifts(src), "transaction_id"),
    }
    folder = run_folder(spark, "next_load")
    plan = None
    for table, (load, key) in loads.items():
        rows = unsettled_rows(load, key, src.raw("load_results").filter(F.col("load_table") == table))
        rows.write.parquet(f"{folder}/{table}")
        part = spark.read.schema(rows.schema).parquet(f"{folder}/{table}").select(
            F.lit(table).alias("load_table"), "external_id", "action", "n_attempts", "last_error"
        )
        plan = part if plan is None else plan.unionByName(part)
    return plan


NEXT_LOAD_SQL = f"""
with r as (select distinct * from load_results),
l as (select 'load_addresses' as load_table, cast(addr_key as varchar) as external_id from ({ADDRESSES_SQL})
      union all select 'load_phones', cast(phone_id as varchar) from ({PHONES_SQL})
      union all select 'load_emails', cast(int_key as varchar) from ({EMAILS_SQL})
      union all select 'load_outright_gifts', cast(transaction_id as varchar) from ({OUTRIGHT_GIFTS_SQL})),
a as (select load_table, external_id, count(*) as n, bool_or(coalesce(is_success, false)) as accepted from r group by all),
e as (select load_table, external_id, case when trim(error) <> '' then error end as last_error from r
      qualify row_number() over (partition by load_table, external_id
                                 order by loaded_at desc nulls last, result_key desc nulls last) = 1)
select l.load_table, l.external_id, case when a.n is null then 'send' else 'resend' end as action,
       coalesce(a.n, 0) as n_attempts, e.last_error
from l left join a using (load_table, external_id) left join e using (load_table, external_id)
where not coalesce(a.accepted, false)
"""

REJECTED_LOAD_ROWS_SQL = """
with r as (select distinct * from load_results),
e as (select distinct load_table, external_id,
             coalesce(nullif(trim(split_part(error, ':', 1)), ''), 'UNKNOWN') as error_class,
             field_name, nullif(trim(field_value), '') as offending_value
      from r where not coalesce(is_success, false))
select load_table, error_class, field_name, offending_value, count(*) as n_rows,
       count(*) filter (where not coalesce((select coalesce(x.is_success, false) from r x
         where x.load_table = e.load_table and x.external_id = e.external_id
         order by x.loaded_at desc nulls last, x.result_key desc nulls last limit 1), false)) as n_open,
       min(external_id) as example_id
from e group by all
"""

HOUSEHOLD_TARGET_LINKS_SQL = f"""
with l as (select distinct household_id, member_id, role from ({HOUSEHOLD_LINKS_SQL})),
r as (select l.*, (select min(target_id) from target_accounts t where t.external_id = l.household_id) as household_target_id,
             (select min(target_id) from target_accounts t where t.external_id = l.member_id) as member_target_id from l)
select *, case when household_target_id is not null and member_target_id is not null then 'ready'
               when member_target_id is not null then 'no household'
               when household_target_id is not null then 'no member' else 'unresolved' end as status
from r
"""

ACCOUNT_PLAN_SQL = f"""
with s as (select constituent_id as id from ({PERSONS_SQL}) union select constituent_id from ({ORGANIZATIONS_SQL})
           union select person_id from ({PARTNER_PERSONS_SQL}) union select household_id from ({HOUSEHOLDS_SQL})),
t as (select distinct * from target_accounts),
p as (select s.id, min(t.target_id) as target_id from s left join t on t.external_id = s.id group by 1)
select id as external_id, target_id, case when target_id is null then 'insert' else 'update' end as action from p
union all
select external_id, target_id,
       case when external_id in (select id from s) then 'duplicate'
            when coalesce(trim(external_id), '') = '' and record_type = 'Household' and auto_created = 'Y' then 'delete'
            else 'keep' end
from t where not exists (select 1 from p where p.target_id = t.target_id)
"""
