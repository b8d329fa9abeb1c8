"""Session settings the jobs rely on, and the shared folder for intermediate data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes.

    Sale times carry the ``UTC`` suffix and all calendar keys are UTC, so the
    session zone is fixed to UTC. Adaptive execution re-plans joins and
    coalesces small shuffle partitions at run time.

    Java does not compile methods above 8,000 bytes but interprets them, many
    times slower. Parsing and typing a sale can make such methods when Spark
    fuses a whole stage into one, so above that size its operators run one by one.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the checkpoint folder the session already names (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``). Only a local session without one gets
    a private folder; a cluster session without one is an error, because a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tidemark jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/tidemark-{purpose}-{uuid.uuid4().hex}"
