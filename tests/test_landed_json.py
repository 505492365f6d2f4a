"""Landed JSON is taken only when it is one whole value, and numbers keep their text."""

import datetime as dt

from shelfspark.operators.ingest import explode_wm_items, validate_payloads
from shelfspark.operators.stores import branch_changes
from shelfspark.sources.schemas import PAYLOADS
from shelfspark.sources.tables import is_json
from shelfspark.streaming.requests import decode_requests

NOON = dt.datetime(2024, 5, 1, 12)


def landed(spark, kind, *bodies):
    """One made-up response per body, an hour apart."""
    rows = [
        (f"run{i}", "WM", kind, "s1", None, None, None, "fruit", 1, 200, NOON + dt.timedelta(hours=i), body)
        for i, body in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, PAYLOADS)


def test_only_one_whole_value_is_json(spark):
    cases = {
        '{"a":1}': True, ' [1, 2] ': True, '{"a":1,"a":2}': True,
        '{"a":1}{"b":2}': False, '{"a":1} x': False, '{"a":1}]{}': False, '{"a":1}} {}': False,
        '{"a":1},"v":{}': False, '{"a":': False, "": False, "<p>": False,
    }
    rows = spark.createDataFrame([(c,) for c in cases], "body string")
    assert {r.body: r.ok for r in rows.select("body", is_json().alias("ok")).collect()} == cases


def test_repeated_key_is_usable_and_two_objects_are_not(spark):
    pages = landed(spark, "wm_items", '{"data":{"items":[]},"x":1,"x":2}', '{"data":{}}{"data":{}}')
    assert {r.run_id: r.error for r in validate_payloads(pages).collect()} == {"run0": None, "run1": "no_data"}


def test_numbers_keep_their_text(spark):
    item = r'{"id":7,"price":1.50,"salePrice":1e3,"name":"say \"price\": 5","sku":"a"}'
    rows = explode_wm_items(landed(spark, "wm_items", '{"data":{"items":[%s]}}' % item, f"[{item}]")).collect()
    assert len(rows) == 2
    for r in rows:
        assert (r.id, r.price, r.sale_price, r.name) == ("7", "1.50", "1e3", 'say "price": 5')


def test_empty_branch_list_counts_as_a_list(spark):
    full = '{"data":[{"wardStores":[{"stores":[{"storeCode":"1"},{"storeCode":"2"}]}]}]}'
    changes = branch_changes(landed(spark, "wm_branches", full, '{"data":[]}', full)).collect()
    assert sorted((r.run_id, r.store_code, r.change) for r in changes) == [
        ("run1", "1", "removed"), ("run1", "2", "removed"), ("run2", "1", "added"), ("run2", "2", "added"),
    ]


def test_request_with_trailing_text_is_a_dead_letter(spark):
    body = '{"action":"crawl_store","storeId":5}'
    requests = spark.createDataFrame([(1, NOON, body), (2, NOON, body + " x")], "msg_id long, received_at timestamp, body string")
    assert {r.msg_id: r.status for r in decode_requests(requests).collect()} == {1: "accepted", 2: "dead_letter"}
