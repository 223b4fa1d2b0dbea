"""Session helpers: checkpoint folder, output folders and a local session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut long lineages by checkpointing into it and write their output
    tables below it unless a caller names another folder.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir() or conf
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own temporary folder is shared by
        # every task, so it can serve when no folder is configured.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder for a job's written tables: the given one, or a fresh folder
    named after the job below the checkpoint root."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{checkpoint_root(spark).rstrip('/')}/output/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder so later jobs do not
    recompute (or re-plan) its whole lineage; survives executor loss."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def local_session(app: str = "quarry", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
