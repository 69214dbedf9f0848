"""Gift-ledger operators: grouping split and joint lines, roll-ups, allocations.

The ledger is one self-referencing table. A line's links (`joint_key`,
`pledge_key`, `honor_key`) use 0 or 1 for "none", 2 to 5000 for junk and
values above 5000 for real keys. Sentinel links are never used as join keys:
almost every line carries 0 or 1, and shuffling on them would send most of
the ledger to one task. Only lines with a real link take part in a link join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftwright.functions.text import default_code, rt
from giftwright.sources.schemas import MONEY

REAL_KEY_MIN = 5000  # links above this are real keys
NO_LINK = (0, 1)  # links meaning "none"

GIFT = ("g",)
PLEDGES = ("p", "e", "mp")
PAYMENTS = ("y", "b")
WRITE_OFF = ("w",)
HARD_CREDIT = ("g", "y")


def real_link(c: str) -> Column:
    return F.col(c) > REAL_KEY_MIN


def no_link(c: str) -> Column:
    return F.col(c).isin(*NO_LINK)


def of_type(*types: str) -> Column:
    return rt("gift_type").isin(*types)


def money(c: Column) -> Column:
    """Money sums back at the ledger's own precision."""
    return c.cast(MONEY)


def fund_of(c: str = "fund_code") -> Column:
    """Trimmed fund code with blank or NULL as the default fund."""
    return default_code(c)


def honoured_keys(lines: DataFrame) -> DataFrame:
    """Gift keys that a pledge-linked line points at through its honour key."""
    return (
        lines.filter(real_link("pledge_key"))
        .select(F.col("honor_key").alias("gift_key"))
        .distinct()
    )


def resolve_transactions(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Adds `transaction_id` to each line; lines with no resolvable group drop.

    A line with no joint link belongs to its own group key; a line whose joint
    link is a real key belongs to the group of the linked ledger row (one hop);
    junk links and links to missing rows drop.
    """
    own = lines.filter(no_link("joint_key")).withColumn("transaction_id", F.col("group_key"))
    joint_lines = lines.filter(real_link("joint_key"))
    # Only ledger rows some joint line points at are looked up: the semi-join is
    # pushed beneath the ledger's de-duplication, so the rest of the ledger is
    # neither de-duplicated nor shuffled for this step.
    wanted = joint_lines.select(F.col("joint_key").alias("_target_key")).distinct()
    targets = ledger.select(F.col("gift_key").alias("_target_key"), F.col("group_key").alias("transaction_id")).join(
        wanted, "_target_key", "left_semi"
    )
    joint = joint_lines.join(targets, F.col("joint_key") == F.col("_target_key"), "inner").drop("_target_key")
    return own.unionByName(joint)


def outright_lines(ledger: DataFrame) -> DataFrame:
    """Outright gift lines of a de-duplicated ledger, each with its transaction id.

    Gifts made in honour of a pledge (named by a pledge-linked line's honour
    key) are not outright gifts.
    """
    gifts = ledger.filter(of_type(*GIFT)).join(honoured_keys(ledger), "gift_key", "left_anti")
    return resolve_transactions(gifts, ledger)


def with_header(txns: DataFrame, ledger: DataFrame, key: str, cols: list[str], prefix: str = "h_") -> DataFrame:
    """Attaches attributes of the header line (gift_key == key); txns without one drop.

    `ledger` may be the raw ledger with exact repeats: rows equal in gift_key
    are copies, so repeated headers give identical joined rows, and only the
    joined result (one row per transaction) is de-duplicated. This avoids
    de-duplicating the whole ledger just to look up headers.
    """
    header = ledger.select(F.col("gift_key").alias("_hkey"), *[F.col(c).alias(prefix + c) for c in cols])
    return txns.join(header, F.col(key) == F.col("_hkey"), "inner").drop("_hkey").distinct()


def rollup_transactions(lines: DataFrame) -> DataFrame:
    """Sum of line amounts per transaction (aggregate before any join, so a split gift is never multiplied)."""
    return lines.groupBy("transaction_id").agg(money(F.sum("amount")).alias("amount"))


def share_percent(part: Column, total: Column, cap: float | None = None) -> Column:
    """part * 100 / total at four decimals, half-up; optionally capped."""
    pct = F.round(money(part) * F.lit(100) / money(total), 4)
    if cap is not None:
        pct = F.least(pct, F.lit(cap).cast(MONEY))
    return pct.cast(MONEY)


def allocate_by_fund(
    lines: DataFrame, txn_col: str, totals: DataFrame, id_col: str, cap: float | None = None
) -> DataFrame:
    """Amount and share of each fund within each transaction; zero totals give no rows."""
    by_fund = lines.withColumn("fund", fund_of()).groupBy(txn_col, "fund").agg(money(F.sum("amount")).alias("amount"))
    t = totals.select(F.col(txn_col).alias("_t"), F.col("amount").alias("_total")).filter(F.col("_total") != 0)
    out = by_fund.join(t, F.col(txn_col) == F.col("_t"), "inner")
    return out.select(
        F.concat_ws("-", F.col(txn_col).cast("string"), F.col("fund")).alias("allocation_id"),
        F.col(txn_col).alias(id_col),
        "fund",
        "amount",
        share_percent(F.col("amount"), F.col("_total"), cap).alias("percent"),
    )


def soft_credit_rows(lines: DataFrame, txn_col: str, txns: DataFrame, payer_col: str, id_col: str) -> DataFrame:
    """Full credit of the transaction amount to every other distinct donor on its lines.

    A transaction without a payer credits nobody (an unknown payer cannot be
    told apart from a recipient).
    """
    donors = lines.select(F.col(txn_col).alias("_txn"), F.col("donor_id").alias("recipient_id")).distinct()
    paid = txns.select(F.col(txn_col).alias("_p_txn"), F.col(payer_col).alias("_payer"), "amount")
    out = donors.join(paid, (F.col("_txn") == F.col("_p_txn")) & (F.col("recipient_id") != F.col("_payer")), "inner")
    return out.select(
        F.concat_ws("-", F.col("_txn").cast("string"), F.col("recipient_id")).alias("credit_id"),
        F.col("_txn").alias(id_col),
        "recipient_id",
        "amount",
    )
