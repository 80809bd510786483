"""Reading the payment tables and choosing where jobs store their layers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs store layers, models and checkpoints below it so that every executor can read
    them and they survive the loss of any executor.  When the setting is absent on a
    local master (tests, a laptop), a fresh temporary folder is made and registered;
    on a cluster the setting is required.
    """
    conf = spark.sparkContext.getConf()
    d = conf.get("spark.checkpoint.dir", None)
    if d:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(d)
        return d.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="payrisk-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/payrisk-runs/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` once in the shared checkpoint folder and cut its lineage.

    Used for intermediate tables that several later jobs read, so the work that made
    them runs once and a lost executor re-reads the stored copy instead of redoing it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, replacing what is there, and read it back.

    For algorithms that repeat a step many times: unlike a checkpoint, the table that is read
    back carries no facts about how it was made, which the optimiser would combine anew at
    every step, ever more slowly.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
