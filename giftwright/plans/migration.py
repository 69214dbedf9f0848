"""The whole migration: every load job in dependency order, written and checked.

Each load table is written under the output folder and recorded in a commit
log once complete; a re-run skips jobs already recorded, so a run stopped
part-way resumes with the first unfinished job. Tables that several jobs start
from, such as the ledger without repeated lines, are written once as well, by
the first job that needs them. The returned summary counts rows and distinct keys per
written table, so a key that is not unique shows up at once.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.operators.merge import CommitLog
from giftwright.operators.quality import union_all
from giftwright.plans import (
    accounts,
    contacts,
    education,
    employment,
    gifts,
    households,
    pledges,
    profiling,
    reference,
    rejects,
    relationships,
    research,
)
from giftwright.session import shared_dir
from giftwright.sources.extracts import Extracts, Keep
from giftwright.sources.files import write_load_file
from giftwright.sources.schemas import TABLES

Job = Callable[[SparkSession, str | Extracts], DataFrame]

# (load table, job, key columns), in the order the target system needs them.
LOAD_JOBS: tuple[tuple[str, Job, tuple[str, ...]], ...] = (
    ("users", accounts.users, ("user_id",)),
    ("persons", accounts.persons, ("constituent_id",)),
    ("organizations", accounts.organisations, ("constituent_id",)),
    ("parent_links", accounts.parent_links, ("constituent_id",)),
    ("households", households.households, ("primary_id", "secondary_id")),
    ("partner_persons", households.partner_persons, ("person_id",)),
    ("household_links", households.household_links, ("household_id", "member_id")),
    ("constituent_roles", accounts.constituent_roles, ("role_id",)),
    ("other_names", accounts.other_names, ("name_key",)),
    ("addresses", contacts.addresses, ("addr_key",)),
    ("phones", contacts.phones, ("phone_id",)),
    ("emails", contacts.emails, ("int_key",)),
    ("role_pairs", relationships.role_pairs, ("pair_key",)),
    ("relationships", relationships.relationships, ("rel_id",)),
    ("credentials", education.credentials, ("credential_id",)),
    ("person_credentials", education.person_credentials, ("school_key",)),
    ("institutions", education.institutions, ("institution_id",)),
    ("person_education", education.person_education, ("school_key",)),
    ("study_areas", education.study_areas, ("subject_id",)),
    ("majors_minors", education.majors_minors, ("id",)),
    ("employment_linked", employment.employment_linked, ("job_id",)),
    ("employment_unlinked", employment.employment_unlinked, ("job_id",)),
    ("campaigns", reference.campaigns, ("campaign_id",)),
    ("source_codes", reference.source_codes, ("source_code",)),
    ("designations", reference.designations, ("designation_id",)),
    ("gift_batches", reference.gift_batches, ("batch_id",)),
    ("outright_gifts", gifts.outright_gifts, ("transaction_id",)),
    ("gift_allocations", gifts.gift_allocations, ("allocation_id",)),
    ("gift_soft_credits", gifts.gift_soft_credits, ("credit_id",)),
    ("commitments", pledges.commitments, ("commitment_id",)),
    ("commitment_schedules", pledges.commitment_schedules, ("schedule_id",)),
    ("scheduled_payments", pledges.scheduled_payments, ("payment_id",)),
    ("write_offs", pledges.write_offs, ("write_off_id",)),
    ("closed_payments", pledges.closed_payments, ("payment_id",)),
    ("payment_allocations", pledges.payment_allocations, ("allocation_id",)),
    ("payment_soft_credits", pledges.payment_soft_credits, ("credit_id",)),
    ("research_profiles", research.constituent_research_profiles, ("profile_id",)),
    ("wealth_occurrences", research.wealth_occurrences, ("occurrence_id",)),
    ("note_occurrences", research.note_occurrences, ("occurrence_id",)),
    ("demographic_assessments", research.demographic_assessments, ("assessment_id",)),
    ("rating_assessments", research.rating_assessments, ("assessment_id",)),
)


# Tables for the migration team, written beside the load tables.
REVIEW_JOBS: tuple[tuple[str, Job, tuple[str, ...]], ...] = (
    ("research_profiles_excluded", research.excluded_research_owners, ("profile_id",)),
    ("research_quarantine", research.research_quarantine, ("record_key",)),
    ("usage_report", profiling.usage_report, ("table_name", "column_name", "code_number")),
)


def failed_ledger_checks(loaded: Callable[[str], DataFrame]) -> DataFrame:
    """(check, row_key) for each row of the written ledger tables that does not add up; empty when all is well.

    The fund shares of an outright gift must sum to its amount, and a pledge payment or write-off must
    go to exactly one of the open, closed and overpaid outputs.
    """
    shares = loaded("gift_allocations").groupBy("transaction_id").agg(F.sum("amount").alias("shared"))
    unbalanced = (
        loaded("outright_gifts")
        .join(shares, "transaction_id", "left")
        .where(F.coalesce("amount", F.lit(0)) != F.coalesce("shared", F.lit(0)))
        .select(F.lit("allocations sum to the gift").alias("check"), F.col("transaction_id").cast("string").alias("row_key"))
    )
    routes = [
        loaded("scheduled_payments").select("payment_id", F.lit("open").alias("route")),
        loaded("write_offs").select(F.col("write_off_id").alias("payment_id"), F.lit("open").alias("route")),
        loaded("closed_payments").select("payment_id", "route"),
    ]
    misrouted = (
        union_all(routes)
        .groupBy("payment_id")
        .agg(F.count_distinct("route").alias("n_routes"))
        .where("n_routes > 1")
        .select(F.lit("payments go one way").alias("check"), F.col("payment_id").cast("string").alias("row_key"))
    )
    return unbalanced.unionByName(misrouted)


def default_output(spark: SparkSession, root: str) -> str:
    """An output folder per source folder, so a re-run finds the earlier progress."""
    return f"{shared_dir(spark)}/migration-{re.sub('[^A-Za-z0-9]+', '_', root.strip('/'))}"


def extract_version(spark: SparkSession, root: str) -> str:
    """Changes when any file of the extract is replaced, by name, size and time of change."""
    files = spark.read.format("binaryFile").load([f"{root}/{table}.parquet" for table in TABLES])
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return f"{int(files.agg(F.sum(mark)).first()[0]) % 2**64:016x}"


EXTERNAL_ID_WIDTH = 50  # longest external id the target accepts

# Load files handed to the target's loader as CSV: (file, load table).
CSV_EXPORTS: tuple[tuple[str, str], ...] = (("users_csv", "users"),)


_LOG_LOCK = threading.Lock()


def _step(log: CommitLog, done: dict[str, str], name: str, folder: str, write: Callable[[str], object]) -> None:
    """Runs one step unless the log records it; records it once its output is complete.

    Each attempt writes to a fresh folder, so nothing earlier is ever
    overwritten or removed; an attempt cut short leaves an unrecorded folder
    that readers never see.
    """
    if name in done:
        return
    target = f"{folder}-{uuid.uuid4().hex[:12]}"
    write(target)
    with _LOG_LOCK:
        seq, _ = log.head()
        log.commit(seq + 1, name, target)
        done[name] = target


def kept_once(spark: SparkSession, log: CommitLog, done: dict[str, str], folder: str) -> Keep:
    """Keeps shared tables below `folder` as steps of the run; a job that needs one being written waits for it."""
    locks: dict[str, threading.Lock] = {}

    def keep(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        step = f"shared/{name}"
        with locks.setdefault(step, threading.Lock()):
            _step(log, done, step, f"{folder}/{name}", lambda t: build().write.parquet(t))
        return spark.read.parquet(done[step])

    return keep


def full_migration_run(spark: SparkSession, root: str, out: str | None = None, concurrency: int = 4) -> DataFrame:
    """Runs every step not yet completed for this extract and returns a check summary per written table.

    Progress is kept below `out` in a folder of its own per version of the extract: a run that was
    stopped resumes, and a changed extract at the same path starts anew.

    Steps: each load table (Parquet), the research rows and owners left out
    of the load, the profiling report as a table and as one CSV file, and CSV
    load files for the loader. Load tables are numbered in the order the
    target loads them; since none reads another, up to
    `concurrency` are written at once. What is derived from written tables
    waits for them: `dropped_rows` names every source row that no load table
    has, with the reason, and `failed_checks` what does not add up in the
    ledger tables. The summary gives rows, distinct keys, whether the key is
    unique, the longest key against the target's external-id width, and the
    owners holding more than one primary row.
    """
    out = f"{(out or default_output(spark, root)).rstrip('/')}/{extract_version(spark, root)}"
    log = CommitLog(spark, out)
    done = log.applied()
    src = Extracts(spark, root, keep=kept_once(spark, log, done, f"{out}/shared"))
    tables = [*LOAD_JOBS, *REVIEW_JOBS]
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        list(
            pool.map(
                lambda step: _step(
                    log, done, step[0], f"{out}/tables/{step[0]}", lambda t: step[1](spark, src).write.parquet(t)
                ),
                tables,
            )
        )

    def written(name: str) -> DataFrame:
        return spark.read.parquet(done[name])

    if rejects.LOADS.keys() <= done.keys():  # both read across all load tables
        derived = {
            "dropped_rows": lambda: rejects.trace_rows(src, written).where("not is_kept").drop("is_kept"),
            "failed_checks": lambda: failed_ledger_checks(written),
        }
        for (name, build), keys in zip(derived.items(), (("job", "row_key"), ("check", "row_key"))):
            _step(log, done, name, f"{out}/tables/{name}", lambda t, build=build: build().write.parquet(t))
            tables.append((name, build, keys))
    for name, table in CSV_EXPORTS:
        _step(log, done, name, f"{out}/load_files/{table}", lambda t, table=table: write_load_file(written(table), t))
    _step(log, done, "usage_report_csv", f"{out}/reports/usage_report", lambda t: write_load_file(written("usage_report").coalesce(1), t))
    summaries = []
    for order, (name, _, keys) in enumerate(tables, start=1):
        summaries.append(table_checks(written(name), keys).select(
            F.lit(order).alias("step"), F.lit(name).alias("load_table"), F.lit(done[name]).alias("path"), "*"
        ))
    return union_all(summaries)


def table_checks(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row of checks for a written load table."""
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    checks = table.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*keys)).alias("n_keys"),
        F.max(F.length(key_text)).alias("max_key_length"),
    ).select(
        "n_rows",
        "n_keys",
        (F.col("n_rows") == F.col("n_keys")).alias("key_unique"),
        F.coalesce("max_key_length", F.lit(0)).alias("max_key_length"),
        (F.coalesce("max_key_length", F.lit(0)) <= EXTERNAL_ID_WIDTH).alias("key_fits"),
    )
    if "is_primary" in table.columns and "owner_id" in table.columns:
        several = (
            table.filter("is_primary").groupBy("owner_id").count().agg(F.count_if(F.col("count") > 1).alias("owners_with_several_primaries"))
        )
        return _attach(checks, several)
    return checks.withColumn("owners_with_several_primaries", F.lit(None).cast("bigint"))


def _attach(one_row: DataFrame, other_one_row: DataFrame) -> DataFrame:
    """Places two single-row results side by side (keyed on a constant so no cartesian plan is needed)."""
    a = one_row.withColumn("_one", F.lit(1))
    b = other_one_row.withColumn("_one", F.lit(1))
    return a.join(b, "_one").drop("_one")
