"""Streaming intake of ledger lines: outright gift transactions and daily fund totals.

Lines arrive as files in a landing folder, in any order, possibly repeated,
possibly long after their effective date. Repeats are removed by the
stream's own keyed state (gift_key), and progress lives in a checkpoint
under the work folder, so a restarted stream resumes where it stopped.

Each micro-batch writes into a fresh folder and is recorded in a commit log
only when all of its output is complete; a replayed micro-batch that was
recorded is skipped, and nothing is ever overwritten or removed.

Results are kept as deltas: each micro-batch writes only the rows it
changed (and tombstones for rows that disappeared), and the current table
is the newest delta row per key. The work per micro-batch follows the batch,
not the whole ledger: no step re-aggregates every stored line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.operators.ledger import fund_of, money, no_link, of_type, real_link
from giftwright.operators.merge import CommitLog
from giftwright.operators.survivorship import pick_best
from giftwright.plans.gifts import build_outright_gifts
from giftwright.sources.extracts import Extracts
from giftwright.sources.schemas import SCHEMAS


COMPACTION = "compaction-"


class MicroBatches:
    """Version folders of micro-batches, recorded in a commit log once complete.

    A compaction folder holds full copies (stored rows and current result);
    readers start from the newest one, so history before it is never read
    again (it is kept, not deleted).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log = CommitLog(spark, folder)

    def start(self, batch_id: int) -> tuple[int, str] | None:
        """(sequence, fresh folder) for a new micro-batch; None when it was recorded before."""
        if self.log.is_applied(str(batch_id)):
            return None
        seq, _ = self.log.head()
        return seq + 1, self.log.new_version(seq + 1)

    def finish(self, seq: int, batch_id: int, folder: str) -> None:
        self.log.commit(seq, str(batch_id), folder)

    def paths(self, part: str) -> list[str]:
        """Folders of `part` from the newest compaction (if any) onwards."""
        entries = self.log._load()
        start = max((i for i, (_, b, _) in enumerate(entries) if b.startswith(COMPACTION)), default=0)
        return [f"{s}/{part}" for _, _, s in entries[start:]]

    def compact(self, parts: dict[str, DataFrame]) -> None:
        """Writes full copies of the given parts as one new folder; later reads start there."""
        seq, _ = self.log.head()
        folder = self.log.new_version(seq + 1)
        for part, df in parts.items():
            df.write.parquet(f"{folder}/{part}")
        self.log.commit(seq + 1, f"{COMPACTION}{seq + 1}", folder)

    def next_seq(self) -> int:
        return self.log.head()[0] + 1

    def cut(self, df: DataFrame, path: str) -> DataFrame:
        """Writes a batch-sized intermediate once and reads it back, so later steps do not re-derive it."""
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def ledger_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Distinct ledger lines arriving as parquet files, read with the declared schema.

    Rows equal in gift_key are copies, so keyed de-duplication in the
    stream's state removes every repeat, however late it arrives.
    """
    lines = spark.readStream.schema(SCHEMAS["gifts"]).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
    return lines.dropDuplicates(["gift_key"])


def current_from_deltas(spark: SparkSession, paths: list[str], keys: list[str], columns: list[str], schema: str) -> DataFrame:
    """The newest delta row per key over the committed deltas, tombstones removed."""
    if not paths:
        return spark.createDataFrame([], schema)
    newest = pick_best(spark.read.parquet(*paths), keys, [F.col("batch").desc()])
    return newest.filter(F.col("_present")).select(*columns)


def _ids(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).alias("transaction_id"))


def affected_transactions(new: DataFrame, lines: DataFrame) -> DataFrame:
    """Transactions whose result a batch of new lines can change.

    A new row can be a line of its own group, a joint line of its target's
    group, the target of earlier joint lines, a header, or an honour link
    that removes a line from its transaction; each case names the group.
    """
    key_group = lines.select(F.col("gift_key").alias("_k"), F.col("group_key").alias("_g"), "joint_key")
    # Joint targets and honoured lines are looked up in one pass over the stored lines.
    joint_keys = new.filter(of_type("g") & real_link("joint_key")).select(F.col("joint_key").alias("_k"), F.lit("j").alias("_why"))
    honoured = new.filter(real_link("pledge_key")).select(F.col("honor_key").alias("_k"), F.lit("h").alias("_why"))
    found = key_group.join(joint_keys.unionByName(honoured).distinct(), "_k", "inner")
    joint_targets = found.filter(F.col("_why") == "j").select(F.col("_g").alias("transaction_id"))
    honoured_lines = found.filter(F.col("_why") == "h")
    honoured_own = honoured_lines.filter(no_link("joint_key")).select(F.col("_g").alias("transaction_id"))
    honoured_joint = honoured_lines.filter(real_link("joint_key")).select(F.col("joint_key").alias("_k"))
    honoured_joint_targets = key_group.join(honoured_joint, "_k", "left_semi").select(F.col("_g").alias("transaction_id"))
    return (
        _ids(new, "group_key")
        .unionByName(_ids(new, "gift_key"))
        .unionByName(joint_targets)
        .unionByName(honoured_own)
        .unionByName(honoured_joint_targets)
        .distinct()
    )


def transaction_slice(lines: DataFrame, affected: DataFrame) -> DataFrame:
    """Every stored row the affected transactions depend on, found by key semi-joins.

    Their lines and joint targets (rows of the affected groups), joint lines
    pointing at those rows, their headers, and honour rows pointing at any
    of these.
    """
    groups = affected.select(F.col("transaction_id").alias("_t"))
    in_groups = lines.join(groups, F.col("group_key") == F.col("_t"), "left_semi")
    group_keys = in_groups.select(F.col("gift_key").alias("_k"))
    joint = lines.filter(real_link("joint_key")).join(group_keys, F.col("joint_key") == F.col("_k"), "left_semi")
    headers = lines.join(groups, F.col("gift_key") == F.col("_t"), "left_semi")
    rows = in_groups.unionByName(joint).unionByName(headers)
    row_keys = rows.select(F.col("gift_key").alias("_k"))
    honour = lines.filter(real_link("pledge_key") & real_link("honor_key")).join(row_keys, F.col("honor_key") == F.col("_k"), "left_semi")
    return rows.unionByName(honour).distinct()


TRANSACTION_COLUMNS = ["transaction_id", "donor_id", "amount", "gift_date", "tender", "campaign_id", "gift_type", "total_gap"]
TRANSACTION_SCHEMA = (
    "transaction_id bigint, donor_id string, amount decimal(19,4), gift_date date, tender string, "
    "campaign_id string, gift_type string, total_gap decimal(19,4)"
)


class GiftIntake:
    """Outright gift transactions maintained from a stream of ledger lines.

    Each micro-batch stores its new distinct lines, finds the transactions
    they can change, rebuilds just those from a key-filtered slice of the
    stored lines, and writes them (with tombstones for transactions that no
    longer exist) as that batch's delta. A line that arrived before its
    header or joint target is counted as soon as the target arrives.
    """

    def __init__(self, spark: SparkSession, root: str, work: str, compact_every: int | None = None):
        self.spark = spark
        self.root = root
        self.work = work.rstrip("/")
        self.batches = MicroBatches(spark, self.work)
        self.compact_every = compact_every

    def compact(self) -> None:
        """Folds the stored lines and the current transactions into one folder."""
        seq = self.batches.next_seq()
        lines = self.spark.read.schema(SCHEMAS["gifts"]).parquet(*self.batches.paths("lines"))
        current = self.current().withColumn("_present", F.lit(True)).withColumn("batch", F.lit(seq))
        self.batches.compact({"lines": lines, "delta": current})

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        started = self.batches.start(batch_id)
        if started is None:
            return
        seq, folder = started
        self._apply(batch, seq, folder)
        self.batches.finish(seq, batch_id, folder)
        if self.compact_every and seq % self.compact_every == 0:
            self.compact()

    def _apply(self, batch: DataFrame, seq: int, folder: str) -> None:
        batch.write.parquet(f"{folder}/lines")
        schema = SCHEMAS["gifts"]
        new = self.spark.read.schema(schema).parquet(f"{folder}/lines")
        lines = self.spark.read.schema(schema).parquet(*self.batches.paths("lines"), f"{folder}/lines")
        affected = self.batches.cut(affected_transactions(new, lines), f"{folder}/affected")
        rows = self.batches.cut(transaction_slice(lines, affected), f"{folder}/slice")
        src = Extracts(self.spark, self.root).replaced("gifts", rows)
        rebuilt = build_outright_gifts(src).join(affected, "transaction_id", "left_semi").withColumn("_present", F.lit(True))
        delta = affected.join(rebuilt, "transaction_id", "left").withColumn(
            "_present", F.coalesce(F.col("_present"), F.lit(False))
        )
        delta.withColumn("batch", F.lit(seq)).write.parquet(f"{folder}/delta")

    def run(self, landing: str, files_per_trigger: int = 1) -> DataFrame:
        query = (
            ledger_stream(self.spark, landing, files_per_trigger)
            .writeStream.foreachBatch(self.on_batch)
            .option("checkpointLocation", f"{self.work}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.current()

    def current(self) -> DataFrame:
        return current_from_deltas(
            self.spark, self.batches.paths("delta"), ["transaction_id"], TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
        )


def gift_intake(
    spark: SparkSession, landing: str, root: str, work: str, files_per_trigger: int = 1, compact_every: int | None = None
) -> DataFrame:
    """Runs the gift intake stream over everything in `landing` and returns the current transactions.

    With `compact_every`, every that many micro-batches the stored lines and
    current transactions are folded into one folder that later reads start from.
    """
    return GiftIntake(spark, root, work, compact_every).run(landing, files_per_trigger)


def daily_fund_totals_query(lines: DataFrame) -> DataFrame:
    """Giving per fund and day over distinct gift and payment lines of a stream.

    The input is already de-duplicated by gift_key with no watermark, so a
    back-dated line is counted however old its effective date.
    """
    gifts = lines.filter(of_type("g", "y", "b"))
    return gifts.groupBy(fund_of().alias("fund"), F.to_date("effective_date").alias("day")).agg(
        money(F.sum("amount")).alias("amount"), F.count(F.lit(1)).alias("n_lines")
    )


FUND_TOTAL_COLUMNS = ["fund", "day", "amount", "n_lines"]


def daily_fund_totals(spark: SparkSession, landing: str, work: str, files_per_trigger: int = 1) -> DataFrame:
    """Runs the daily fund totals stream over everything in `landing` and returns the totals.

    The aggregation runs in update mode: each micro-batch emits only the
    (fund, day) totals it changed, written as that batch's delta.
    """
    work = work.rstrip("/")
    batches = MicroBatches(spark, work)

    def write_delta(df: DataFrame, batch_id: int) -> None:
        started = batches.start(batch_id)
        if started is None:
            return
        seq, folder = started
        df.withColumn("_present", F.lit(True)).withColumn("batch", F.lit(seq)).write.parquet(f"{folder}/delta")
        batches.finish(seq, batch_id, folder)

    totals = daily_fund_totals_query(ledger_stream(spark, landing, files_per_trigger))
    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(write_delta)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_from_deltas(
        spark, batches.paths("delta"), ["fund", "day"], FUND_TOTAL_COLUMNS, "fund string, day date, amount decimal(19,4), n_lines bigint"
    )
