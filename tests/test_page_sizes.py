"""Pages counted without their bodies; the pages are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from shelfspark.operators import ingest as I
from shelfspark.sources.schemas import PAYLOADS


def test_counts_equal_those_of_parsed_pages(spark):
    """Repeated rows, nulls in the key, and different bodies fetched at one instant."""
    def page(run, store, link, number, minute, products, total):
        body = json.dumps({"data": {"total": total, "products": [{"id": str(i)} for i in range(products)]}})
        return (run, "BHX", "bhx_products", store, None, None, None, link, number, 200, dt.datetime(2026, 3, 2, 1, minute), body)

    rows = [page("r", s, k, n, n, 20, 50) for s, k in (("1", "a"), (None, "a"), ("a", None)) for n in (1, 2, 3)]
    rows += [page("r", "1", "a", 2, 2, 20, 50), page("r", "1", "a", 2, 2, 7, 9), page("r", None, "a", 1, 1, 3, 50), page("r", "a", None, 3, 9, 0, 50), page("r", "a", None, None, 1, 5, 5)]
    payloads = spark.createDataFrame(rows, PAYLOADS)
    columns = [*I.LISTING, "page", "n_products", "total", "running_rows", "kept"]
    want = I.bhx_product_pages(payloads).select(*columns).collect()
    sizes = I.bhx_page_sizes(payloads)
    assert sorted(map(str, sizes.select(*columns).collect())) == sorted(map(str, want))
    # Unless bodies must be compared, none leaves the task that reads it.
    calm = I.bhx_page_sizes(spark.createDataFrame(rows[:9], PAYLOADS))
    assert "body" not in calm._jdf.queryExecution().executedPlan().toString()


def test_tasks_hold_a_bounded_number_of_pages(spark, monkeypatch):
    """However well the bodies compress, more pages go to more tasks; at most so
    many tasks that Spark need not sort what it shuffles."""
    monkeypatch.setattr(I, "TASK_PAGES", 10)
    for kind, chain, explode, data in (
        ("bhx_products", "BHX", I.explode_bhx_products, {"total": 1, "products": [{"id": "1"}]}),
        ("wm_items", "WM", I.explode_wm_items, {"items": [{"id": "1"}]}),
    ):
        body = json.dumps({"data": data})
        rows = [("r", chain, kind, "s", None, None, None, f"/{n}", 1, 200, dt.datetime(2026, 3, 2), body) for n in range(200)]
        pages = explode(spark.createDataFrame(rows, PAYLOADS))
        held = pages.groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in held) == 200
        assert max(r["count"] for r in held) <= 30
    monkeypatch.setattr(I, "PLAIN_TASKS", 5)
    assert I.by_listing(spark.createDataFrame(rows, PAYLOADS), "wm_items").rdd.getNumPartitions() == 5
