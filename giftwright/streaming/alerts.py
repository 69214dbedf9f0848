"""Gift lines whose header or joint partner's line is overdue, reported while the ledger streams in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.operators.ledger import GIFT, no_link, of_type, real_link
from giftwright.sources.schemas import SCHEMAS
from giftwright.streaming.ledger import MicroBatches

MAX_WAIT = dt.timedelta(days=30)

ALERT_SCHEMA = "gift_key bigint, awaited_key bigint, donor_id string, amount decimal(19,4), due_at timestamp_ntz"


def waiting_lines(rows: DataFrame, max_wait: dt.timedelta) -> DataFrame:
    """Gift lines with the ledger row each waits for: its joint partner's line, else the header of its group."""
    return rows.filter(of_type(*GIFT) & (no_link("joint_key") | real_link("joint_key"))).select(
        "gift_key",
        F.when(real_link("joint_key"), F.col("joint_key")).otherwise(F.col("group_key")).alias("awaited_key"),
        "donor_id",
        "amount",
        (F.col("created_at") + F.lit(max_wait)).alias("due_at"),
    )


def overdue(lines: DataFrame, rows: DataFrame) -> DataFrame:
    """The lines whose awaited row was not there when it was due, each once."""
    there = rows.select(F.col("gift_key").alias("_key"), F.col("created_at").alias("_since"))
    in_time = F.col("_since").isNull() | (F.col("_since") <= F.col("due_at"))
    return lines.join(there, (F.col("awaited_key") == F.col("_key")) & in_time, "left_anti").distinct()


class HeaderAlerts:
    """Alerts kept from a stream of ledger rows that arrive in order of `created_at`.

    The latest `created_at` seen is the clock. A line is judged by the one micro-batch in which the
    clock passes its due time: by then every row that could have been in time has arrived, so the
    verdict is final and does not depend on how the stream was cut. A micro-batch reads the lines
    that fall due in it (a range of `created_at`, pushed down to the scan) and two columns of the
    rows they may wait for. It counts once it is in the commit log; a restarted stream skips those
    recorded there.
    """

    def __init__(self, spark: SparkSession, work: str, max_wait: dt.timedelta = MAX_WAIT):
        self.spark = spark
        self.work = work.rstrip("/")
        self.max_wait = max_wait
        self.batches = MicroBatches(spark, self.work)

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        started = self.batches.start(batch_id)
        if started is None:
            return
        seq, folder = started
        columns = ["gift_key", "group_key", "joint_key", "gift_type", "donor_id", "amount", "created_at"]
        new = self.batches.cut(batch.select(*columns), f"{folder}/rows")
        clocks = self.batches.paths("clock")
        before = self.spark.read.parquet(*clocks).agg(F.max("latest")).first()[0] if clocks else None
        latest = self.batches.cut(new.agg(F.max("created_at").alias("latest")), f"{folder}/clock").first()[0]
        rows = self.spark.read.schema(new.schema).parquet(*self.batches.paths("rows"), f"{folder}/rows")
        fall_due = F.lit(False)
        if latest is not None:
            fall_due = F.col("created_at") < F.lit(latest - self.max_wait)
            if before is not None:
                fall_due = fall_due & (F.col("created_at") >= F.lit(before - self.max_wait))
        overdue(waiting_lines(rows.filter(fall_due), self.max_wait), rows).write.parquet(f"{folder}/alerts")
        self.batches.finish(seq, batch_id, folder)

    def alerts(self) -> DataFrame:
        """Every alert raised so far."""
        paths = self.batches.paths("alerts")
        return self.spark.read.schema(ALERT_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], ALERT_SCHEMA)

    def run(self, landing: str) -> DataFrame:
        """Takes in what has landed since the last run and returns every alert raised so far."""
        query = (
            self.spark.readStream.schema(SCHEMAS["gifts"])
            .parquet(landing)
            .writeStream.foreachBatch(self.on_batch)
            .option("checkpointLocation", f"{self.work}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.alerts()


HEADER_ALERTS_SQL = """
with g as (select distinct gift_key, group_key, joint_key, gift_type, donor_id, amount, created_at from gifts),
l as (select gift_key, case when joint_key > 5000 then joint_key else group_key end as awaited_key,
             donor_id, amount, created_at + interval 30 day as due_at
      from g where rtrim(gift_type) = 'g' and (joint_key in (0, 1) or joint_key > 5000))
select * from l
where due_at < (select max(created_at) from g)
  and not exists (select 1 from g w where w.gift_key = l.awaited_key and (w.created_at is null or w.created_at <= l.due_at))
"""
