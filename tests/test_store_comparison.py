"""Price index, similar products, shopping lists and assortment changes against plain-Python versions of their rules."""

from __future__ import annotations

from collections import defaultdict

import pytest
from shelfspark.operators.analytics import SHOPPING_LIST, equivalent_products, shopping_list_stores, store_price_index
from shelfspark.plans import catalog_jobs, report_jobs
from shelfspark.plans.context import Landing
from shelfspark.session import stage


def test_price_index(spark, small):
    catalog = Landing(spark, small).refreshed.select("chain", "store_id", "category", "name_en", "price")
    offers = defaultdict(dict)
    for r in catalog.collect():
        if r.price and r.price > 0 and (r.name_en or "").strip():
            of = offers[r.category, r.name_en.strip().lower()]
            of[r.chain, r.store_id] = min(of.get((r.chain, r.store_id), r.price), r.price)
    ratios, cheapest = defaultdict(list), defaultdict(int)
    for of in offers.values():
        if len(of) > 1:
            for store, price in of.items():
                ratios[store].append(price / (sum(of.values()) / len(of)))
                cheapest[store] += price == min(of.values())
    got = {(r.chain, r.store_id): r for r in store_price_index(catalog).collect()}
    assert got.keys() == ratios.keys() and got
    for store, r in got.items():
        assert (r.products, r.cheapest) == (len(ratios[store]), cheapest[store])
        assert r.price_index == pytest.approx(100 * sum(ratios[store]) / len(ratios[store]))


def search_words(name):
    return [w for w in (name or "").lower().split() if len(w) > 1]


def test_shopping_list(spark, medium):
    catalog = Landing(spark, medium).refreshed.select("chain", "store_id", "category", "sku", "name_en", "price")
    catalog = stage(catalog, "catalog")
    picks = defaultdict(dict)
    for r in catalog.collect():
        for item in SHOPPING_LIST:
            if r.store_id is not None and r.price and r.price > 0 and set(search_words(item)) <= set(search_words(r.name_en)):
                of, pick = picks[r.chain, r.store_id], (r.price, r.sku, r.category, r.name_en)
                of[item] = min(of.get(item, pick), pick)
    order = sorted(picks, key=lambda s: (-len(picks[s]), sum(p[0] for p in picks[s].values()), s))
    want = {
        (n, *store, item, category, sku, name, price, len(picks[store]), sum(p[0] for p in picks[store].values()))
        for n, store in enumerate(order, 1) for item, (price, sku, category, name) in picks[store].items()
    }
    got = shopping_list_stores(catalog).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    other = shopping_list_stores(catalog, ["EGG  Chicken", "chicken egg", "x", "rice"]).collect()
    assert {(r.chain, r.store_id, r.sku) for r in other if r.item != "rice"} == {(r.chain, r.store_id, r.sku) for r in got if r.item == "chicken egg"}


def test_assortment_changes(spark, medium):
    L = Landing(spark, medium)
    complete = {(r.run_id, r.store_id, r.link) for r in catalog_jobs.page_completeness(spark, medium).filter("complete").collect()}
    crawls, ids = defaultdict(dict), defaultdict(set)
    columns = ["chain", "store_id", "link", "run_id", "fetched_at", "id", "reject_reason"]
    for r in L.bhx.select(*columns).unionByName(L.wm.select(*columns)).collect():
        page = (r.chain, r.store_id, r.link)
        if None in page or r.chain == "BHX" and (r.run_id, r.store_id, r.link) not in complete:
            continue
        crawls[page][r.run_id] = max(crawls[page].get(r.run_id, r.fetched_at), r.fetched_at)
        if r.reject_reason is None:
            ids[page, r.run_id].add(r.id)
    want = set()
    for page, runs in crawls.items():
        order = sorted(runs, key=lambda k: (runs[k], k))
        for a, b in zip(order, order[1:]):
            old, new = ids[page, a], ids[page, b]
            want |= {(*page, b, x, "added", runs[b], a) for x in new - old} | {(*page, b, x, "removed", runs[b], a) for x in old - new}
    got = [tuple(r) for r in report_jobs.assortment_changes(spark, medium).collect()]
    assert len(got) == len(set(got)) and set(got) == want and {r[5] for r in got} == {"added", "removed"}
