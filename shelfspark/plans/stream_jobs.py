"""Streaming jobs: each runs its stream over everything landed so far
(available-now trigger) with checkpointed progress, then returns the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.stores import resolve_wm_stores as resolve_codes
from shelfspark.plans.context import Landing
from shelfspark.session import new_run_dir
from shelfspark.streaming import payloads as P
from shelfspark.streaming import requests as Q


def _path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def decode_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed crawl requests with a status; dead letters written separately."""
    out = new_run_dir(spark, "requests")
    decoded_dir, dead_dir = Q.run_decode_requests(spark, _path(base_dir, "requests"), out)
    return Q.read_batches(spark, decoded_dir, Q.DECODED).unionByName(Q.read_batches(spark, dead_dir, Q.DECODED))


def dedupe_requests_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """One accepted request per chain, store and UTC minute."""
    out = new_run_dir(spark, "request-minutes")
    folder = Q.run_dedupe_per_minute(spark, _path(base_dir, "requests"), out)
    return Q.read_batches(spark, folder, "chain string, store_id string, minute timestamp, msg_id bigint, task_id string")


def stream_request_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct requests per minute, status and chain."""
    return Q.run_request_counts(spark, _path(base_dir, "requests"), new_run_dir(spark, "request-counts"))


def stream_run_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, errors and time span per crawl run and payload kind."""
    return P.run_health(spark, _path(base_dir, "payloads"), new_run_dir(spark, "run-health"))


def stream_store_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each store was last crawled successfully and last attempted."""
    return P.store_freshness(spark, _path(base_dir, "payloads"), new_run_dir(spark, "store-freshness"))


def stream_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog kept current by a checkpointed payload stream."""
    return P.stream_catalog(spark, _path(base_dir, "payloads"), base_dir, new_run_dir(spark, "catalog-stream"))


def _accepted(L: Landing) -> DataFrame:
    return Q.decode_requests(L.requests).filter(F.col("status") == "accepted")


def resolve_wm_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested WM store codes looked up among the landed branch lists."""
    L = Landing(spark, base_dir)
    wanted = _accepted(L).filter(F.col("chain") == "WM").select("store_id")
    return resolve_codes(wanted, L.payloads)


def crawl_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per requested store: requests, distinct crawl minutes, time span and
    whether the store can be resolved."""
    from shelfspark.operators.stores import chain_family

    L = Landing(spark, base_dir)
    acc = _accepted(L).dropDuplicates(["msg_id"])
    per = acc.groupBy("chain", "store_id").agg(
        F.count_distinct("msg_id").cast("bigint").alias("requests"),
        F.count_distinct(Q.minute_of()).cast("bigint").alias("minutes"),
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"),
    )
    wm = resolve_codes(acc.filter(F.col("chain") == "WM").select("store_id"), L.payloads).select(
        F.lit("WM").alias("chain"), "store_id", F.col("found").alias("_ok")
    )
    bhx = L.stores.filter(chain_family() == "BHX").select(
        F.lit("BHX").alias("chain"), "store_id", F.lit(True).alias("_ok")
    ).filter(F.col("store_id").isNotNull()).distinct()
    return per.join(wm.unionByName(bhx), on=["chain", "store_id"], how="left").select(
        "chain", "store_id", "requests", "minutes", "first_at", "last_at",
        F.coalesce("_ok", F.lit(False)).alias("resolvable"),
    )


def request_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each crawl request ended and how long the requester waited."""
    from shelfspark.operators import reports as R

    L = Landing(spark, base_dir)
    return R.request_turnaround(_accepted(L), R.crawl_run_report(L.payloads, L.mapped))
