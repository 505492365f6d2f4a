"""Payload streams: crawl monitors and the continuously refreshed catalog."""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfspark.operators import catalog as C
from shelfspark.operators.ingest import LISTING_ID, quarantine_listings, with_error, with_keys
from shelfspark.plans.context import Landing
from shelfspark.session import stage
from shelfspark.sources.schemas import CATALOG_FIELDS, PAYLOADS
from shelfspark.streaming.runner import (
    batch_dir,
    commit,
    last_commit,
    read_latest,
    read_stream,
    run_to_completion,
    snapshot_sink,
)

# Exact repeats of a payload row are recognised by its plain columns and a
# digest of the body, so streaming dedupe state holds no bodies.
_ROW_KEY = ["run_id", "chain", "kind", "store_id", "province_id", "district_id", "ward_id",
            "link", "page", "http_status", "fetched_at", "_digest"]

#: Folders that the stores' records are dealt into.
STORE_SHARDS = 64


def _payload_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, source, PAYLOADS, max_files_per_trigger)


def run_health(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Rows (exact repeats once), errors and time span per run and kind, over
    the whole payload stream (complete mode; late rows are included)."""
    log_dir = os.path.join(out_dir, "_commits")
    s = with_error(_payload_stream(spark, source)).withColumn("_digest", F.sha2("body", 256))
    s = s.dropDuplicates(_ROW_KEY)
    agg = s.groupBy("run_id", "chain", "kind").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    writer = agg.writeStream.outputMode("complete").foreachBatch(snapshot_sink(os.path.join(out_dir, "out"), log_dir))
    run_to_completion(writer, os.path.join(out_dir, "_checkpoint"))
    return read_latest(
        spark, log_dir,
        "run_id string, chain string, kind string, rows bigint, errors bigint, "
        "first_fetched_at timestamp, last_fetched_at timestamp",
    )


def store_freshness(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Last attempted and last successful crawl per store, and the number of
    runs with a usable page, over the whole payload stream."""
    log_dir = os.path.join(out_dir, "_commits")
    s = with_error(
        _payload_stream(spark, source).filter(
            F.col("kind").isin("bhx_products", "wm_items") & F.col("store_id").isNotNull()
        )
    )
    ok = F.col("error").isNull()
    agg = s.groupBy("chain", "store_id").agg(
        F.max("fetched_at").alias("last_attempt_at"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_success_at"),
        F.collect_set(F.when(ok, F.col("run_id"))).alias("_runs"),
    )
    writer = agg.writeStream.outputMode("complete").foreachBatch(snapshot_sink(os.path.join(out_dir, "out"), log_dir))
    run_to_completion(writer, os.path.join(out_dir, "_checkpoint"))
    out = read_latest(
        spark, log_dir,
        "chain string, store_id string, last_attempt_at timestamp, last_success_at timestamp, _runs array<string>",
    )
    return out.select(
        "chain", "store_id", "last_attempt_at", "last_success_at",
        F.size("_runs").cast("bigint").alias("success_runs"),
    )


def _landed_runs(df: DataFrame, ledger_dir: str, batch_id: int) -> tuple[DataFrame, DataFrame] | None:
    """All pages landed so far of the runs that a micro-batch has pages of, and
    the ledger: which file and micro-batch brought pages of which run.

    The ledger names files only, so bodies are neither copied nor kept twice.
    """
    spark = df.sparkSession
    df.select("run_id", "file").distinct().write.mode("overwrite").parquet(batch_dir(ledger_dir, batch_id))
    ledger = spark.read.parquet(ledger_dir).filter(F.col("batch_id") <= batch_id)
    runs = ledger.filter(F.col("batch_id") == batch_id).select("run_id").distinct()
    # The files of a few runs: those of this micro-batch and the ones before it that the runs were split over.
    files = [unquote(r.file) for r in ledger.join(runs, "run_id", "left_semi").select("file").distinct().collect()]
    return (with_keys(spark.read.schema(PAYLOADS).parquet(*files), runs), ledger) if files else None


def _newest(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows (with run_id and batch_id) that the last micro-batch with pages of their run wrote."""
    last = ledger.groupBy("run_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["run_id", "batch_id"], "left_semi")


def stream_catalog(
    spark: SparkSession,
    source: str,
    tables_dir: str,
    out_dir: str,
    base_url: str = C.BHX_BASE_URL,
    tz: str = C.LOCAL_TZ,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the catalog current as payload files land, however the pages of a
    run are split over them. Returns the newest snapshot.

    A late page can change what its whole run says: a menu gives its products a
    category, a failed page ends the listing before it. Each micro-batch thus
    reads all landed pages of the runs it brings pages of, and writes their
    records and rejected listings anew. The stores of these runs are then built
    from `catalog_base` and their records of all runs, and replace those stores'
    rows in the newest snapshot. So after every micro-batch the catalog is what
    the batch refresh makes of the pages landed so far.

    Everything is written to folders named `batch_id=<n>`, and the snapshot is
    committed last. A replayed batch overwrites its own folders and reads the
    snapshot committed before it, so a restart neither loses nor doubles an update.
    """
    snaps, ledger_dir, records_dir, rejected_dir = (os.path.join(out_dir, x) for x in ("snapshots", "ledger", "records", "rejected"))
    log_dir = os.path.join(out_dir, "_commits")
    statics = Landing(spark, tables_dir, base_url, tz)
    columns = [*CATALOG_FIELDS, "category_slug"]

    def current(spark_: SparkSession, before: int | None = None) -> DataFrame:
        path = last_commit(spark_, log_dir, before)
        return (statics.catalog_base if path is None else spark_.read.parquet(path)).select(*columns)

    def write(df: DataFrame, batch_id: int) -> None:
        spark_ = df.sparkSession
        landed = _landed_runs(df, ledger_dir, batch_id)
        if landed is None:
            return
        pages, ledger = landed
        L = Landing(spark_, tables_dir, base_url, tz, tables={"payloads": pages}).stage_listings()
        quarantine_listings(L.bhx, L.wm).write.mode("overwrite").parquet(batch_dir(rejected_dir, batch_id))
        found = stage(C.conformed_records(L.bhx_categorized, L.wm_categorized, base_url, tz, by_run=True), "run-records")
        records = C.with_translations(found, L.catalog_base, L.translator).select(*CATALOG_FIELDS, "origin", "untranslated", "origin.run_id")
        # Stores are dealt into folders, so that later batches read only those of their own stores.
        shard = F.pmod(F.hash("chain", "store_id"), F.lit(STORE_SHARDS)).alias("shard")
        records = records.select("*", shard)
        records.write.mode("overwrite").partitionBy("shard").parquet(batch_dir(records_dir, batch_id))

        stores = stage(pages.select("chain", "store_id").distinct(), "touched-stores")
        shards = [r.shard for r in stores.select(shard).distinct().collect()]
        schema = StructType(records.schema.fields).add("batch_id", "long")
        known = spark_.read.schema(schema).parquet(records_dir).filter(F.col("shard").isin(shards))
        path = batch_dir(snaps, batch_id)
        updates = C.catalog_updates(C.latest_records(C.in_stores(_newest(known, ledger), stores)))
        C.write_catalog_overwrite(C.upsert_catalog_for_stores(current(spark_, batch_id), updates, stores, statics.catalog_base), path)
        commit(spark_, log_dir, batch_id, path)

    stream = _payload_stream(spark, source, max_files_per_trigger).select("*", F.col("_metadata.file_path").alias("file"))
    run_to_completion(stream.writeStream.foreachBatch(write), os.path.join(out_dir, "_checkpoint"))
    return current(spark)


def rejected_listings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The listings that `stream_catalog` set aside, each once, with their reasons."""
    rows = spark.read.parquet(os.path.join(out_dir, "rejected"))
    return _newest(rows, spark.read.parquet(os.path.join(out_dir, "ledger"))).select(*LISTING_ID, "id", "name", "reject_reason")
