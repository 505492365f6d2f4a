"""Session settings and the shared work folder.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in `spark.checkpoint.dir`. Only a local (test) session without
that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", app: str = "shelfspark", **conf: str) -> SparkSession:
    """A session with the settings these jobs assume (UTC, AQE on)."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from `spark.checkpoint.dir` (or the SparkContext's checkpoint dir).
    A local session without one gets a new temporary folder, registered as its
    checkpoint dir; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="shelfspark-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the work folder for one run."""
    base = work_dir(spark)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex}")


def stage(df, purpose: str):
    """Write `df` once under the work folder and return it read back.

    Used where a plan would otherwise recompute an expensive subtree in two
    branches; the written table also cuts the lineage, so a lost executor
    never forces a replay back to the raw input.
    """
    spark = df.sparkSession
    path = os.path.join(new_run_dir(spark, purpose), "data")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
