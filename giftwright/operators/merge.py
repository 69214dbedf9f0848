"""Versioned tables with a commit log, and the current state of upserted records.

Parquet has no MERGE, so each applied batch writes a new version folder, and
a commit record naming the batch and that version is appended only after
the version is complete. Readers and restarts follow the newest commit; a
half-written version without a commit is ignored, and a batch id that
already has a commit is skipped, so re-running after a stop neither loses
nor repeats a batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from giftwright.operators.survivorship import latest_version

COMMIT_SCHEMA = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("batch_id", StringType(), False),
        StructField("state", StringType(), False),
    ]
)


def _missing(exc: Exception) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


class CommitLog:
    """Append-only log of applied batches and the version folder each produced.

    The log (one small row per batch) is read once and then kept in memory
    alongside every append, since one run owns the folder while it writes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._rows: list[tuple[int, str, str]] | None = None

    def _load(self) -> list[tuple[int, str, str]]:
        if self._rows is None:
            try:
                found = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.folder}/commits").collect()
            except Exception as exc:
                if not _missing(exc):
                    raise
                found = []
            self._rows = sorted((r["seq"], r["batch_id"], r["state"]) for r in found)
        return self._rows

    def entries(self) -> DataFrame:
        return self.spark.createDataFrame(self._load(), COMMIT_SCHEMA)

    def head(self) -> tuple[int, str | None]:
        """(sequence number, version folder) of the newest commit; (0, None) when empty."""
        rows = self._load()
        return (rows[-1][0], rows[-1][2]) if rows else (0, None)

    def is_applied(self, batch_id: str) -> bool:
        return any(b == batch_id for _, b, _ in self._load())

    def applied(self) -> dict[str, str]:
        """Batch id to its version folder."""
        return {b: s for _, b, s in self._load()}

    def folders(self) -> list[str]:
        """Committed version folders, oldest first."""
        return [s for _, _, s in self._load()]

    def new_version(self, seq: int) -> str:
        return f"{self.folder}/versions/{seq:010d}-{uuid.uuid4().hex[:8]}"

    def commit(self, seq: int, batch_id: str, version: str) -> None:
        row = self.spark.createDataFrame([(seq, batch_id, version)], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").json(f"{self.folder}/commits")
        self._load().append((seq, batch_id, version))


class CurrentStateTable:
    """Latest version per key of upserted records, kept as a log of applied batches.

    Applying a batch writes only that batch's distinct rows (work in
    proportion to the batch) and commits it. The current state is derived
    from all committed batches: per key the row with the greatest stamp wins
    (versions tied on the stamp are identical copies), and the distinct
    (key, stamp) pairs give the number of versions. Both are order-free and
    idempotent, so batches may arrive in any order or twice. `publish` writes
    the derived state as a table, which also cuts its lineage.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, stamp: str, schema: StructType):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.log = CommitLog(spark, folder)
        self.key = key
        self.stamp = stamp
        self.schema = schema

    def applied_batches(self) -> DataFrame:
        """Commit log: one row per applied batch."""
        return self.log.entries()

    def versions(self) -> DataFrame:
        """Every distinct row of every committed batch."""
        paths = self.log.folders()
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).distinct()

    def apply(self, batch: DataFrame, batch_id: str) -> bool:
        """Records one batch; returns False when the batch was applied before."""
        if self.log.is_applied(batch_id):
            return False
        seq, _ = self.log.head()
        target = self.log.new_version(seq + 1)
        batch.select(*self.schema.fieldNames()).distinct().write.parquet(target)
        self.log.commit(seq + 1, batch_id, target)
        return True

    def rows(self) -> DataFrame:
        """Current state: one row per key, all record columns."""
        return latest_version(self.versions(), self.key, self.stamp)

    def current(self) -> DataFrame:
        """Current rows with the number of distinct versions seen per key."""
        versions = self.versions()
        counts = versions.groupBy(self.key).agg(F.count_distinct(self.stamp).alias("n_versions"))
        return latest_version(versions, self.key, self.stamp).join(counts, self.key, "left")

    def publish(self) -> DataFrame:
        """Writes the current state (with version counts) as a new table and returns it."""
        target = f"{self.folder}/current/{uuid.uuid4().hex[:12]}"
        self.current().write.parquet(target)
        return self.spark.read.parquet(target)
