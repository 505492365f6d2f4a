"""Running file streams to completion and keeping per-batch outputs.

Every stream here reads a landing path with the file source, checkpoints its
progress, and writes each micro-batch's output to a folder named by batch id
(`batch_id=<n>`), overwriting that folder when a batch is replayed after a
restart. A small commit log records finished batches, so readers take the
newest committed output without listing folders.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_path(path: str) -> str:
    """File-source path for a landing location.

    A folder is used as is. A single Parquet file is turned into a one-file
    glob, since the file source only takes folders or globs.
    """
    if path.endswith(".parquet") and not path.endswith("]"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet file stream over a landing path with an explicit schema."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(stream_path(path))


def batch_dir(out_dir: str, batch_id: int) -> str:
    return os.path.join(out_dir, f"batch_id={batch_id}")


def commit(spark: SparkSession, log_dir: str, batch_id: int, path: str) -> None:
    """Record a finished batch output in the commit log."""
    spark.createDataFrame([(int(batch_id), path)], "batch_id long, path string").write.mode("append").parquet(log_dir)


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """What earlier batches wrote to a folder; None before the first one. Any
    other read error is raised, since it must not pass for a fresh start."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def last_commit(spark: SparkSession, log_dir: str, before: int | None = None) -> str | None:
    """Path of the newest committed output (optionally older than batch `before`)."""
    log = read_written(spark, log_dir, "batch_id long, path string")
    if log is None:
        return None
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    row = log.orderBy(F.col("batch_id").desc()).select("path").limit(1).collect()
    return row[0]["path"] if row else None


def run_to_completion(writer, checkpoint: str) -> None:
    """Start a stream writer with an available-now trigger and wait for it."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream failed: {q.exception()}")


def snapshot_sink(out_dir: str, log_dir: str):
    """foreachBatch function writing each batch's rows to its own folder and
    committing it; used for complete-mode aggregations and stateless maps."""

    def write(df: DataFrame, batch_id: int) -> None:
        path = batch_dir(out_dir, batch_id)
        df.write.mode("overwrite").parquet(path)
        commit(df.sparkSession, log_dir, batch_id, path)

    return write


def read_latest(spark: SparkSession, log_dir: str, schema) -> DataFrame:
    """The newest committed complete-mode output, or an empty frame."""
    path = last_commit(spark, log_dir)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
