"""Crawl request intake as streams.

Raw request messages are decoded into typed requests with defaults and a
status (accepted, ignored, dead-letter); duplicate runs are collapsed per
chain, store and UTC minute; and request volume is monitored per minute.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.text import utrim
from shelfspark.sources.schemas import REQUEST_BODY
from shelfspark.sources.tables import is_json
from shelfspark.streaming.runner import (
    batch_dir,
    read_latest,
    read_stream,
    read_written,
    run_to_completion,
    snapshot_sink,
)

REQUESTS = "msg_id bigint, received_at timestamp, body string"
DECODED = (
    "msg_id bigint, received_at timestamp, status string, action string, chain string, "
    "store_id string, province_id bigint, ward_id bigint, district_id bigint, "
    "concurrency int, task_id string, correlation_id string"
)
# Defaults of a BHX crawl request: province, ward, district, concurrency.
BHX_DEFAULTS = {"province_id": 3, "ward_id": 4946, "district_id": 0, "concurrency": 3}
WM_DEFAULT_CONCURRENCY = 2


def decode_requests(requests: DataFrame) -> DataFrame:
    """Typed requests with defaults and a status; works on batches and streams.

    A body that is not a JSON object is 'dead_letter' with every field null. A
    request whose action is not 'crawl_store' or whose upper-cased chain
    (default 'BHX') is neither BHX nor WM is 'ignored'; a crawl request without
    a store id is 'dead_letter'; the rest are 'accepted' and take the chain's
    defaults for missing values.
    """
    body = utrim("body")
    is_object = F.coalesce(body.startswith("{") & is_json(body), F.lit(False))
    j = F.from_json(body, REQUEST_BODY)
    chain = F.upper(F.coalesce(j["chain"], F.lit("BHX")))
    store = j["storeId"]
    status = (
        F.when(~is_object, F.lit("dead_letter"))
        .when(F.coalesce(j["action"], F.lit("")) != "crawl_store", F.lit("ignored"))
        .when(~chain.isin("BHX", "WM"), F.lit("ignored"))
        .when(store.isNull(), F.lit("dead_letter"))
        .otherwise(F.lit("accepted"))
    )
    df = requests.select("msg_id", "received_at", status.alias("status"), j.alias("j"), chain.alias("_chain"), is_object.alias("_obj"))
    ok = F.col("status") == "accepted"
    bhx = ok & (F.col("_chain") == "BHX")
    wm = ok & (F.col("_chain") == "WM")

    def num(field: str, default: int) -> Column:
        return F.when(bhx, F.coalesce(F.col(f"j.{field}").try_cast("bigint"), F.lit(default)))

    obj = F.col("_obj")
    return df.select(
        "msg_id", "received_at", "status",
        F.when(obj, F.col("j.action")).alias("action"),
        F.when(obj, F.col("_chain")).alias("chain"),
        F.when(ok, F.col("j.storeId")).alias("store_id"),
        num("provinceId", BHX_DEFAULTS["province_id"]).alias("province_id"),
        num("wardId", BHX_DEFAULTS["ward_id"]).alias("ward_id"),
        num("districtId", BHX_DEFAULTS["district_id"]).alias("district_id"),
        F.when(bhx, F.coalesce(F.col("j.concurrency").try_cast("int"), F.lit(BHX_DEFAULTS["concurrency"])))
        .when(wm, F.coalesce(F.col("j.concurrency").try_cast("int"), F.lit(WM_DEFAULT_CONCURRENCY)))
        .alias("concurrency"),
        F.when(obj, F.col("j.task_id")).alias("task_id"),
        F.when(obj, F.col("j.correlationId")).alias("correlation_id"),
    )


def minute_of(ts: str | Column = "received_at") -> Column:
    """The UTC calendar minute of an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("minute", c)


# --------------------------------------------------------------------------- #
# Stream jobs
# --------------------------------------------------------------------------- #
def run_decode_requests(spark: SparkSession, source: str, out_dir: str) -> tuple[str, str]:
    """Decode the request stream; dead letters go to their own output.

    Returns the folders of decoded requests and of dead letters. Each
    micro-batch writes one folder per output, named by batch id, so a replayed
    batch overwrites its own earlier attempt.
    """
    decoded_dir = os.path.join(out_dir, "requests")
    dead_dir = os.path.join(out_dir, "dead_letter")

    def write(df: DataFrame, batch_id: int) -> None:
        d = decode_requests(df)
        d.filter(F.col("status") != "dead_letter").write.mode("overwrite").parquet(batch_dir(decoded_dir, batch_id))
        d.filter(F.col("status") == "dead_letter").write.mode("overwrite").parquet(batch_dir(dead_dir, batch_id))

    stream = read_stream(spark, source, REQUESTS)
    run_to_completion(stream.writeStream.foreachBatch(write), os.path.join(out_dir, "_checkpoint"))
    return decoded_dir, dead_dir


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All per-batch outputs under a folder, without the batch id column."""
    df = read_written(spark, folder, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return df.select(*cols)


def run_dedupe_per_minute(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> str:
    """At most one accepted request per (chain, store_id, UTC minute).

    The streaming query itself keeps no state: each micro-batch keeps one row
    per group and appends only groups not already in the output. Earlier
    output is partitioned by the minute's UTC day, so a batch reads back only
    the days its own requests fall on. A late request for a new minute is
    therefore still admitted, a repeat never is, and memory does not grow
    with the stream.
    """
    result_dir = os.path.join(out_dir, "minutes")
    keys = ["chain", "store_id", "minute"]
    out_schema = "chain string, store_id string, minute timestamp, msg_id bigint, task_id string"

    def write(df: DataFrame, batch_id: int) -> None:
        spark_ = df.sparkSession
        acc = decode_requests(df).filter(F.col("status") == "accepted").withColumn("minute", minute_of())
        first = acc.groupBy(*keys).agg(
            F.min_by(F.struct("msg_id", "task_id"), F.struct("received_at", "msg_id")).alias("r")
        ).select(*keys, "r.msg_id", "r.task_id")
        first = first.withColumn("day", F.to_date(F.date_format("minute", "yyyy-MM-dd")))
        earlier = read_written(spark_, result_dir, out_schema + ", batch_id long, day date")
        if earlier is not None:
            days = [r.day for r in first.select("day").distinct().collect()]
            earlier = earlier.filter((F.col("batch_id") < batch_id) & F.col("day").isin(days))
            first = first.join(earlier.select(*keys), on=keys, how="left_anti")
        first.write.mode("overwrite").partitionBy("day").parquet(batch_dir(result_dir, batch_id))

    stream = read_stream(spark, source, REQUESTS, max_files_per_trigger)
    run_to_completion(stream.writeStream.foreachBatch(write), os.path.join(out_dir, "_checkpoint"))
    return result_dir


def run_request_counts(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct requests per one-minute window, status and chain, over the
    whole stream. Redelivered copies share a msg_id and are dropped by the
    streaming dedupe; the windowed counts run in complete mode so late rows
    land in their own window."""
    log_dir = os.path.join(out_dir, "_commits")
    stream = read_stream(spark, source, REQUESTS, max_files_per_trigger)
    d = decode_requests(stream).dropDuplicates(["msg_id"]).withColumn(
        "chain", F.when(F.col("status") != "dead_letter", F.col("chain"))
    )
    counts = d.groupBy(F.window("received_at", "1 minute")["start"].alias("window_start"), "status", "chain").agg(
        F.count("*").alias("requests")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(snapshot_sink(os.path.join(out_dir, "out"), log_dir))
    run_to_completion(writer, os.path.join(out_dir, "_checkpoint"))
    return read_latest(spark, log_dir, "window_start timestamp, status string, chain string, requests bigint")
