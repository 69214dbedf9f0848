"""Session settings and the shared work folder.

Jobs that write (staged tables, load files, stream progress, lineage cuts)
write under the folder the cluster names in `spark.checkpoint.dir`. It is read
from the session; only a local-mode session without one gets a fresh
scratch folder, so tests and laptops work while a cluster never writes to a
machine-local path.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a migration run relies on: adaptive execution re-plans joins and
# splits skewed partitions at runtime; NTZ timestamps stay wall-clock values.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app: str = "giftwright", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared work folder (spark.checkpoint.dir).

    In local mode with no setting, a new scratch folder is made and set as
    the checkpoint folder; on a cluster a missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")) if _is_uuid_leaf(current) else current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="giftwright-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def _is_uuid_leaf(path: str) -> bool:
    leaf = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(leaf)
        return True
    except ValueError:
        return False


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job under the shared work folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table into a new folder of the shared work folder and reads it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation. The planner also knows
    the size of a written table, so a join with a short one need not shuffle the other side.
    """
    spark = df.sparkSession
    folder = f"{run_folder(spark, name)}/table"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
