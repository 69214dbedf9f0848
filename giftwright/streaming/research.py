"""Research profiles maintained while research rows arrive as a stream.

Exact repeats are removed by the stream's keyed state (record_key with
modified_at). Each micro-batch stores its new versions, finds the owners
whose profile can change (owners of the new rows and owners of the versions
they may supersede), rebuilds those profiles from the latest version of
every record those owners have ever held, and writes them, with tombstones
for owners left without a counted row, as that batch's delta. A superseded
version therefore never keeps a presence flag set, and the work per batch
follows the batch rather than the whole research table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.operators.survivorship import latest_version
from giftwright.plans.research import counted_rows, profiles_from
from giftwright.sources.extracts import Extracts
from giftwright.sources.schemas import RESEARCH_SOURCES, SCHEMAS
from giftwright.streaming.ledger import MicroBatches, current_from_deltas

PROFILE_COLUMNS = [
    "profile_id",
    "owner_id",
    *[f"has_{s}" for s in RESEARCH_SOURCES],
    "date_added",
    "date_modified",
    "is_constituent",
]
PROFILE_SCHEMA = (
    "profile_id string, owner_id string, "
    + ", ".join(f"has_{s} boolean" for s in RESEARCH_SOURCES)
    + ", date_added timestamp_ntz, date_modified timestamp_ntz, is_constituent boolean"
)


def affected_owners(new: DataFrame, records: DataFrame) -> DataFrame:
    """Owners of the new versions and of every stored version of the same records."""
    keys = new.select("record_key").distinct()
    earlier = records.join(keys, "record_key", "left_semi").select("owner_id")
    return new.select("owner_id").unionByName(earlier).distinct()


def owner_slice(records: DataFrame, owners: DataFrame) -> DataFrame:
    """All stored versions of every record that any of the owners has held."""
    held = records.join(owners, "owner_id", "left_semi").select("record_key").distinct()
    return records.join(held, "record_key", "left_semi")


class ResearchPresence:
    def __init__(self, spark: SparkSession, root: str, work: str, compact_every: int | None = None):
        self.spark = spark
        self.root = root
        self.work = work.rstrip("/")
        self.batches = MicroBatches(spark, self.work)
        self.compact_every = compact_every

    def compact(self) -> None:
        """Folds the stored versions and the current profiles into one folder."""
        seq = self.batches.next_seq()
        records = self.spark.read.schema(SCHEMAS["research_records"]).parquet(*self.batches.paths("records"))
        current = self.current().withColumn("_present", F.lit(True)).withColumn("batch", F.lit(seq))
        self.batches.compact({"records": records, "delta": current})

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
        schema = SCHEMAS["research_records"]
        batch.write.parquet(f"{folder}/records")
        new = self.spark.read.schema(schema).parquet(f"{folder}/records")
        records = self.spark.read.schema(schema).parquet(*self.batches.paths("records"), f"{folder}/records")
        owners = self.batches.cut(affected_owners(new, records), f"{folder}/owners")
        versions = self.batches.cut(owner_slice(records, owners), f"{folder}/slice")
        latest = latest_version(versions, "record_key", "modified_at").join(owners, "owner_id", "left_semi")
        constituents = Extracts(self.spark, self.root).constituent_ids()
        rebuilt = profiles_from(counted_rows(latest), constituents).withColumn("_present", F.lit(True))
        delta = owners.join(rebuilt, "owner_id", "left").withColumn("_present", F.coalesce(F.col("_present"), F.lit(False)))
        delta.withColumn("batch", F.lit(seq)).write.parquet(f"{folder}/delta")

    def run(self, landing: str, files_per_trigger: int = 1) -> DataFrame:
        stream = (
            self.spark.readStream.schema(SCHEMAS["research_records"])
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing)
            .dropDuplicates(["record_key", "modified_at"])
        )
        query = (
            stream.writeStream.foreachBatch(self.on_batch)
            .option("checkpointLocation", f"{self.work}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.current()

    def current(self) -> DataFrame:
        return current_from_deltas(self.spark, self.batches.paths("delta"), ["owner_id"], PROFILE_COLUMNS, PROFILE_SCHEMA)


def research_presence(
    spark: SparkSession, landing: str, root: str, work: str, files_per_trigger: int = 1, compact_every: int | None = None
) -> DataFrame:
    """Runs the research stream over everything in `landing` and returns the current profiles."""
    return ResearchPresence(spark, root, work, compact_every).run(landing, files_per_trigger)
