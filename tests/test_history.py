"""Price history, promotions and request turnaround against plain-Python versions of their rules."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

from shelfspark.plans import catalog_jobs, report_jobs, stream_jobs
from shelfspark.plans.context import Landing


def test_history_ends_with_the_latest_listing(spark, small):
    series = defaultdict(list)
    for r in catalog_jobs.store_price_history(spark, small).collect():
        series[r.chain, r.category, r.store_id, r.sku].append(r)
    last = {(r.chain, r.category, r.store_id, r.sku): (r.run_id, r.link, r.fetched_at) for r in catalog_jobs.latest_listings(spark, small).collect()}
    assert series.keys() == last.keys()
    for key, rows in series.items():
        rows.sort(key=lambda r: r.observation)
        assert [r.observation for r in rows] == list(range(1, len(rows) + 1))
        assert (rows[-1].run_id, rows[-1].link, rows[-1].fetched_at) == last[key]
        assert rows[0].previous_price is None
        for a, b in zip(rows, rows[1:]):
            assert a.fetched_at <= b.fetched_at and b.previous_price == a.price
            want = (b.price - a.price) / a.price * 100 if a.price and b.price is not None else None
            assert b.change_pct == want


def test_turnaround_takes_the_next_run_of_the_store(spark, small):
    runs = report_jobs.crawl_run_report(spark, small).collect()
    asked = {}
    for r in stream_jobs._accepted(stream_jobs.Landing(spark, small)).collect():
        if not (r.task_id or "").startswith("scheduled_"):
            asked[r.msg_id] = min(asked.get(r.msg_id, r), r, key=lambda x: x.received_at)
    got = {r.msg_id: r for r in stream_jobs.request_turnaround(spark, small).collect()}
    assert got.keys() == asked.keys()
    for k, r in asked.items():
        later = [x for x in runs if (x.chain, x.store_id) == (r.chain, r.store_id) and x.started_at >= r.received_at]
        run = min(later, key=lambda x: (x.started_at, x.run_id), default=None)
        g = got[k]
        assert g.run_id == (run and run.run_id)
        assert g.status == ("waiting" if run is None else "failed" if run.outcome == "failed" else "completed")
        assert g.error == (run.error if run and run.outcome == "failed" else None)
        assert g.wait_seconds == (run and (run.finished_at - r.received_at).total_seconds())
    assert {g.status for g in got.values()} >= {"waiting", "completed"}


def test_promotion_periods(spark, medium):
    """Every day on sale, listed one by one and cut where a day is missing."""
    L = Landing(spark, medium)
    dates = {(r.run_id, r.store_id, r.link, r.page, r.pos): (r.date_begin, r.date_end) for r in catalog_jobs.select_bhx_prices(spark, medium).collect()}
    on_sale = defaultdict(lambda: defaultdict(list))
    for chain, listings in (("BHX", L.bhx_categorized), ("WM", L.wm_categorized)):
        offers = {(r.category, r.store_id, r.sku, r.run_id, r.link, r.fetched_at): r for r in catalog_jobs.store_price_history(spark, medium).filter(f"chain = '{chain}'").collect()}
        for r in listings.select("category", "store_id", "id", "run_id", "link", "page", "pos", "fetched_at").collect():
            offer = offers[r.category, r.store_id, r.id, r.run_id, r.link, r.fetched_at]
            if not (offer.price and offer.sys_price and 0 < offer.price < offer.sys_price):
                continue
            # The test session runs in UTC; Vietnam is seven hours ahead.
            first = last = (r.fetched_at + timedelta(hours=7)).date()
            try:
                stated = [date.fromisoformat((d or "")[:10]) for d in dates.get((r.run_id, r.store_id, r.link, r.page, r.pos), ("", ""))]
                if stated[0] <= stated[1]:
                    first, last = stated
            except ValueError:
                pass
            for n in range((last - first).days + 1):
                on_sale[chain, r.category, r.store_id, r.id][first + timedelta(n)].append(offer.price)
    want = set()
    for key, days in on_sale.items():
        for day in sorted(days):
            if day - timedelta(1) not in days:
                begin, least = day, []
            least += days[day]
            if day + timedelta(1) not in days:
                want.add((*key, begin, day, (day - begin).days + 1, min(least)))
    got = [tuple(r) for r in catalog_jobs.promotion_periods(spark, medium).collect()]
    assert len(got) == len(set(got)) and set(got) == want and {r[0] for r in got} == {"BHX", "WM"}
