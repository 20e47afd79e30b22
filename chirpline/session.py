"""Session helpers shared by jobs, reports and streaming queries."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every chirpline session needs: UTC clock (all times in the data are UTC)
# and adaptive execution so shuffle partition counts follow the data size.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "chirpline", master: str | None = None) -> SparkSession:
    """Return the active session, creating one with chirpline's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; every time rule in the data is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it, so they
    survive the loss of an executor.  A folder must be configured; chirpline never
    falls back to a machine-local temporary folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; chirpline needs a shared folder for "
            "checkpoints and intermediate tables"
        )
    return path


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def keep_table(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table below the checkpoint root and go on from that copy.

    For results that several later steps read: they are computed once, the plan stays
    short, and a lost executor costs no more than reading the table again.  The tables
    stay until the checkpoint root is cleared, because lazy results may still need them.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
