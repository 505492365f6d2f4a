"""Streams over landed files equal the batch jobs, across micro-batches and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from compare import norm
from shelfspark.operators.ingest import quarantine_listings
from shelfspark.plans.context import Landing
from shelfspark.sources.schemas import CATALOG_FIELDS
from shelfspark.streaming import payloads as P
from shelfspark.streaming import requests as Q


def rows(df):
    return sorted((norm(r) for r in df.select(*CATALOG_FIELDS, "category_slug").collect()), key=repr)


def test_stream_catalog_equals_batch_however_runs_are_split(spark, small):
    """Menus and trees land after their products, and the pages of one listing in
    different files; the stream restarts in between and gets a file twice."""
    L = Landing(spark, small)
    tmp = tempfile.mkdtemp(prefix="land-")
    landing, out = os.path.join(tmp, "payloads"), os.path.join(tmp, "out")
    menus = F.col("kind").isin("bhx_menus", "wm_categories")
    part = F.when(menus, 2).otherwise(F.coalesce(F.col("page") % 2, F.lit(0)))
    pages = L.payloads.withColumn("part", part)

    def land(name, k):
        pages.filter(F.col("part") == k).drop("part").coalesce(1).write.parquet(os.path.join(landing, name))

    land("a", 0)
    land("b b", 1)
    before = P.stream_catalog(spark, landing + "/*", small, out, max_files_per_trigger=1)
    assert rows(before) == rows(L.catalog_base)
    land("c", 2)
    land("d", 0)
    streamed = P.stream_catalog(spark, landing + "/*", small, out, max_files_per_trigger=1)
    assert rows(streamed) == rows(L.refreshed)
    rejected = quarantine_listings(L.bhx, L.wm)
    assert sorted(map(norm, P.rejected_listings(spark, out).collect()), key=repr) == sorted(map(norm, rejected.collect()), key=repr)


def test_request_streams_equal_batch(spark, small):
    L = Landing(spark, small)
    reqs = L.requests
    ids = sorted(r.msg_id for r in reqs.select("msg_id").distinct().collect())
    tmp = tempfile.mkdtemp(prefix="req-")
    landing = os.path.join(tmp, "requests")
    chunks = [ids[i::3] for i in range(3)]
    for i, chunk in enumerate(chunks):
        reqs.filter(F.col("msg_id").isin(chunk)).coalesce(1).write.parquet(os.path.join(landing, f"part-{i}"))
    decoded_dir, dead_dir = Q.run_decode_requests(spark, landing + "/*", os.path.join(tmp, "dec"))
    got = Q.read_batches(spark, decoded_dir, Q.DECODED).unionByName(Q.read_batches(spark, dead_dir, Q.DECODED))
    want = Q.decode_requests(reqs)
    assert sorted(map(norm, got.collect()), key=repr) == sorted(map(norm, want.collect()), key=repr)
    assert Q.read_batches(spark, dead_dir, Q.DECODED).filter(F.col("status") != "dead_letter").count() == 0

    folder = Q.run_dedupe_per_minute(spark, landing + "/*", os.path.join(tmp, "min"), max_files_per_trigger=1)
    minutes = Q.read_batches(spark, folder, "chain string, store_id string, minute timestamp, msg_id bigint, task_id string")
    keys = [(r.chain, r.store_id, r.minute) for r in minutes.collect()]
    assert len(keys) == len(set(keys))
    acc = want.filter(F.col("status") == "accepted").withColumn("minute", Q.minute_of())
    assert set(keys) == {(r.chain, r.store_id, r.minute) for r in acc.select("chain", "store_id", "minute").distinct().collect()}

    counts = Q.run_request_counts(spark, landing + "/*", os.path.join(tmp, "cnt"), max_files_per_trigger=1)
    batch = want.withColumn("chain", F.when(F.col("status") != "dead_letter", F.col("chain"))).groupBy(
        F.window("received_at", "1 minute")["start"].alias("window_start"), "status", "chain"
    ).agg(F.count_distinct("msg_id").alias("requests"))
    assert sorted(map(norm, counts.collect()), key=repr) == sorted(map(norm, batch.collect()), key=repr)
