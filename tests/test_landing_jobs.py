"""The partitioned landing and the worklist of broken crawls."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfspark.operators import ingest as I
from shelfspark.plans.context import Landing
from shelfspark.sources.landing import COLUMNS, add_to_landing, read_landing


def test_landing_keeps_each_response_once(spark, small, tmp_path):
    payloads = Landing(spark, small).payloads.select(*COLUMNS)
    # Made-up variants: a null and an empty text are different responses.
    some = payloads.limit(3)
    payloads = payloads.unionByName(some).unionByName(some.withColumn("link", F.lit(""))).unionByName(some.withColumn("link", F.lit(None).cast("string")))
    path = str(tmp_path / "landing")
    early = F.col("page") <= 1
    add_to_landing(payloads.filter(early), path)
    add_to_landing(payloads, path)
    add_to_landing(payloads.orderBy(F.desc("fetched_at")), path)
    got = Counter(tuple(r) for r in read_landing(spark, path).collect())
    want = {(*r, r.fetched_at.date()) for r in payloads.collect()}
    assert set(got) == want and set(got.values()) == {1}
    assert (tmp_path / "landing" / "kind=bhx_products").is_dir()


def test_worklist_names_the_first_page_to_crawl_again(spark, medium):
    """Crawls broken on purpose for the test: pages left out, and pages that failed."""
    mark = F.pmod(F.hash("link", "page", "store_id"), F.lit(9))
    payloads = Landing(spark, medium).payloads.filter(F.col("kind").isin("bhx_products", "wm_items") & (mark != 0))
    payloads = payloads.withColumn("http_status", F.when(mark == 1, 500).otherwise(F.col("http_status")))
    usable = payloads.filter("store_id is not null and link is not null and page >= 1")
    kept = defaultdict(dict)
    for r in I.trim_pages(usable).collect():
        kept[r.run_id, r.store_id, r.link][r.page] = r.running_rows >= (r.total or 0)
    crawls = defaultdict(lambda: defaultdict(list))
    for r in I.with_error(usable).collect():
        crawls[r.chain, r.store_id, r.link][r.run_id].append(r)
    want = set()
    for link, runs in crawls.items():
        run = max(runs, key=lambda k: (max(r.fetched_at for r in runs[k]), k))
        pages = kept[run, *link[1:]] if link[0] == "BHX" else {}
        resume = next(n for n in range(1, len(pages) + 2) if n not in pages)
        at = max((r for r in runs[run] if r.page == resume), key=lambda r: (r.fetched_at, r.body or ""), default=None)
        if link[0] == "BHX":
            done = any(pages.values()) or at is not None and at.error is None and not json.loads(at.body)["data"].get("products")
        else:
            done = any(r.error is None for r in runs[run])
        if not done:
            want.add((*link, run, resume, at.error if at else "missing", max(r.fetched_at for r in runs[run])))
    got = [tuple(r) for r in I.recrawl_worklist(payloads).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert {r[0] for r in got} == {"BHX", "WM"} and {r[5] for r in got} >= {"missing", "http"}
