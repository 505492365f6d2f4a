"""Row-level rules on small, hand-made inputs with hand-traced expectations.

All names, prices, labels and bodies below are invented for the tests.
"""

from __future__ import annotations

import json

import pytest

from shelfspark.functions.prices import discount_percent, effective_price, first_price, price_columns
from shelfspark.functions.quantities import name_quantity, normalize_quantity
from shelfspark.functions.text import name_ngrams, normalize_title, split_label, tokenize
from shelfspark.operators.catalog import category_slug
from shelfspark.operators.ingest import trim_pages, validate_payloads
from shelfspark.sources.schemas import PAYLOADS
from shelfspark.streaming.requests import decode_requests

QUANTITY_CASES = [
    ("Kg", 0.5, "Thịt heo 300g", 500.0, "g"),
    ("lít", 2.0, "Dầu ăn", 2000.0, "ml"),
    ("túi", 1.0, "Gạo thơm 5kg", 5000.0, "túi"),
    ("túi", 1.0, "Gạo thơm 1,5kg", 5000.0, "túi"),
    ("túi 1kg", 2.0, "Cam sành 1kg", 1000.0, "túi 1kg"),
    ("túi 1kg", 2.0, "Cam sành", 2000.0, "túi"),
    ("túi", 0.0, "Táo đỏ 4 trái", 700.0, "túi"),
    ("hộp", 0.0, "Trứng gà hộp 10 quả tặng hộp 2 quả", 12.0, "hộp"),
    ("thùng", 0.0, "Thùng 24 lon bia 330ml", 7920.0, "thùng"),
    ("thùng", 0.0, "Thùng 30 gói mì 75g", 2250.0, "thùng"),
    ("thùng", 0.0, "Thùng 24 gói mì", 8.0, "thùng"),
    ("lốc", 0.0, "Sữa tươi 180ml lốc 4", 720.0, "ml"),
    ("chai", 0.0, "Nước suối 1.5l x 6", 9000.0, "ml"),
    ("chai", 0.0, "Nước mắm 500ml 40 độ đạm", 20000.0, "ml"),
    ("lon", 0.0, "Bia 6 lon 330ml", 1980000.0, "ml"),
    ("hộp", 0.0, "Sữa 3 x 250ml", 750.0, "ml"),
    ("chai", 0.0, "Dầu ăn 1 lít", 1.0, "lít"),
    ("g", 0.0, "Bột mì 1kg", 1.0, "kg"),
    ("hộp", 0.0, "Trà 20 gói", 20.0, "gói"),
    ("g", 500.0, "Rau muống", 1.0, "g"),
    ("gói", 250.0, "Kẹo 0g đường", 250.0, "gói"),
    ("gói", 0.0, "Kẹo 0g đường", 1.0, "gói"),
]


def test_quantity_rules(spark):
    df = spark.createDataFrame(QUANTITY_CASES, "unit string, v double, name string, want_v double, want_u string")
    q = normalize_quantity("name", "unit", "v")
    got = df.select("name", "unit", q["value"].alias("gv"), q["unit"].alias("gu"), "want_v", "want_u").collect()
    bad = [(r.name, r.unit, r.gv, r.gu, r.want_v, r.want_u) for r in got if (r.gv, r.gu) != (r.want_v, r.want_u)]
    assert not bad


def test_name_only_quantity_size_first(spark):
    df = spark.createDataFrame([("Sữa 250ml x 3", "hộp"), ("Mì 2 x 1kg", ""), ("Rau", "Bó")], "name string, unit string")
    q = name_quantity("name", "unit")
    got = [(r.v, r.u) for r in df.select(q["value"].alias("v"), q["unit"].alias("u")).collect()]
    assert got == [(750.0, "ml"), (2000.0, "g"), (1.0, "bó")]


PRICE = "struct<price:double,sysPrice:double,discountPercent:double,startTime:string,dueTime:string,poDate:string>"


def test_first_price(spark):
    rows = [
        ([{"productPrice": {"price": 90.0, "startTime": "a", "dueTime": "b"}}, {"productPrice": {"price": 70.0}}],
         [{"price": 100.0}], 90.0, "a", "b"),
        ([], [{"price": 100.0}, {"price": 80.0}], 100.0, None, None),
        ([{"productPrice": None}], [{"price": 100.0}], None, None, None),
        (None, None, None, None, None),
        (None, [{"price": 5.0, "startTime": "", "poDate": "2025-07-01"}], 5.0, "2025-07-01", "2025-07-01"),
    ]
    df = spark.createDataFrame(
        rows, f"campaigns array<struct<productPrice:{PRICE}>>, prices array<{PRICE}>, p double, b string, e string"
    )
    cols = price_columns(first_price("campaigns", "prices"))
    got = [tuple(r) for r in df.select(cols["price"], cols["date_begin"], cols["date_end"]).collect()]
    assert got == [(r[2], r[3], r[4]) for r in rows]


def test_wm_discounts(spark):
    rows = [(100.0, 80.0, 80.0, 20.0), (100.0, 0.0, 100.0, 100.0), (100.0, 100.0, 100.0, 0.0),
            (100.0, 120.0, 120.0, -20.0), (0.0, 50.0, 50.0, 0.0), (100.0, -10.0, -10.0, 110.0),
            (32000.0, 31000.0, 31000.0, 3.12)]
    df = spark.createDataFrame(rows, "orig double, sale double, price double, disc double")
    got = [tuple(r) for r in df.select(effective_price("sale", "orig"), discount_percent("sale", "orig")).collect()]
    assert got == [(r[2], r[3]) for r in rows]


def test_tokens_and_ngrams(spark):
    df = spark.createDataFrame([("Fresh Milk 1 L",), ("banana",), ("",), (None,), ("Sữa tươi\tx",)], "t string")
    got = [(r.tk, r.ng) for r in df.select(tokenize("t").alias("tk"), name_ngrams("t").alias("ng")).collect()]
    assert got[0] == (["fresh", "milk"], ["fr", "re", "es", "sh", "mi", "il", "lk"])
    assert got[1] == (["banana"], ["ba", "an", "na", "an", "na"])
    assert got[2] == ([], []) and got[3] == ([], [])
    assert got[4][0] == ["sữa", "tươi"]


def test_trigram_tokens(spark):
    from shelfspark.functions.text import char_ngrams

    df = spark.createDataFrame([("ox tail",)], "t string")
    assert df.select(char_ngrams(tokenize("t"), 3)).first()[0] == ["tai", "ail"]


LABELS = [
    ("Cửa hàng A (12 Lê Lợi (gần chợ), Quận 1)", "Cửa hàng A", "12 Lê Lợi , Quận 1"),
    ("Cửa hàng B", "Cửa hàng B", ""),
    ("C (chưa đóng", "C", ""),
    ("D (một) (hai)", "D", "một"),
    ("E (a (b (c) d) e)", "E", "a  d) e"),
    ("F ((x), y,)", "F", "y"),
]


def test_store_labels(spark):
    df = spark.createDataFrame([(l,) for l, _, _ in LABELS], "label string")
    name, loc = split_label("label")
    got = [(r.n, r.l) for r in df.select(name.alias("n"), loc.alias("l")).collect()]
    assert got == [(n, l) for _, n, l in LABELS]


TITLES = [
    ("BHX", "Siêu thị Bách hóa XANH 12 Lê Lợi", "12 lê lợi"),
    ("BHX", "BHX Hàng Xanh", "hàng"),
    ("WM", "WinMart+ 45 Trường Chinh", "45 trng inh"),
    ("WM", "WM+ 12/3 Lê Lợi", "123 l li"),
    ("WM", "WinMart", ""),
]


@pytest.mark.parametrize("profile,title,want", TITLES)
def test_title_keys(spark, profile, title, want):
    df = spark.createDataFrame([(title,)], "t string")
    assert df.select(normalize_title("t", profile)).first()[0] == want


def test_category_slug(spark):
    df = spark.createDataFrame([("Cold Cuts: Sausages & Ham",)], "c string")
    assert df.select(category_slug("c")).first()[0] == "cold_cuts:_sausages_&_ham"


def test_decode_requests(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 2, 1, 2, 3)
    bodies = [
        '{"action":"crawl_store","storeId":7}',
        '{"action":"crawl_store","chain":"wm","storeId":7}',
        '{"action":"crawl_store","chain":"winmart"}',
        '{"action":"ping"}',
        "{broken",  # made-up malformed message
        '  {"action":"crawl_store","chain":"BHX"}  ',
    ]
    df = spark.createDataFrame([(i, t, b) for i, b in enumerate(bodies)], "msg_id bigint, received_at timestamp, body string")
    rows = decode_requests(df).orderBy("msg_id").collect()
    assert (rows[0].status, rows[0].chain, rows[0].store_id, rows[0].province_id, rows[0].ward_id,
            rows[0].district_id, rows[0].concurrency) == ("accepted", "BHX", "7", 3, 4946, 0, 3)
    assert (rows[1].status, rows[1].chain, rows[1].store_id, rows[1].province_id, rows[1].concurrency) == (
        "accepted", "WM", "7", None, 2)
    assert rows[2].status == "ignored" and rows[3].status == "ignored"
    assert rows[4].status == "dead_letter" and rows[4].action is None and rows[4].chain is None
    assert rows[5].status == "dead_letter" and rows[5].chain == "BHX"


def _payload(run, page, status, body, kind="bhx_products", store="1", link="/a"):
    import datetime as dt

    return (run, "BHX", kind, store, 3, 0, 0, link, page, status, dt.datetime(2026, 3, 2, 0, 0, page or 0), body)


def _products(n, total):
    data = {"products": [{"id": str(i + 1), "name": "x"} for i in range(n)]}
    if total is not None:
        data["total"] = total
    return json.dumps({"data": data})


PAGING = [
    ([20, 20, 5, 20], 45, [1, 2, 3]),
    ([20, 20, 20], 30, [1, 2]),
    ([20, 0, 20], 60, [1]),
    ([20, None, 20], 60, [1]),
    ([20, 20], None, [1]),
]


@pytest.mark.parametrize("sizes,total,kept", PAGING)
def test_trim_pages(spark, sizes, total, kept):
    rows = []
    for i, n in enumerate(sizes, start=1):
        if n is None:
            rows.append(_payload("r", i, 500, None))  # a made-up failed page
        else:
            rows.append(_payload("r", i, 200, _products(n, total)))
    df = spark.createDataFrame(rows, PAYLOADS)
    got = [r.page for r in trim_pages(df).orderBy("page").collect()]
    assert got == kept


def test_validation_codes(spark):
    rows = [
        _payload("r", 1, 200, '{"code": 0, "data": {"menus": []}}', kind="bhx_menus"),
        _payload("r", 2, 200, '{"code": "0", "data": {"menus": []}}', kind="bhx_menus"),
        _payload("r", 3, 200, '{"data": {"menus": []}}', kind="bhx_menus"),
        _payload("r", 4, 200, '{"code": "S200", "data": []}', kind="wm_categories"),
        _payload("r", 5, 200, '{"code": 200, "data": []}', kind="wm_categories"),
        _payload("r", 6, 200, '[{"id": "1"}]', kind="wm_items"),
        _payload("r", 7, 200, '[{"id": "1"}]', kind="bhx_products"),
        _payload("r", 8, 200, '{"data": null}'),
        _payload("r", 9, 200, '{"data": {"products": [{"id": "1"'),  # deliberately truncated
        _payload("r", 10, 429, '<html>'),
        _payload("r", 11, 200, '{"data": {"products": []}} trailing'),  # made-up body with trailing text
    ]
    df = spark.createDataFrame(rows, PAYLOADS)
    got = [r.error for r in validate_payloads(df).orderBy("page").collect()]
    assert got == [None, "code", "code", None, "code", None, "no_data", "no_data", "no_data", "http", "no_data"]


def _catalog_row(spark, rows):
    import datetime as dt

    from shelfspark.sources.schemas import CATALOG_FIELDS

    full = []
    for r in rows:
        base = {f: None for f in CATALOG_FIELDS}
        base.update(r)
        base["crawled_at"] = dt.datetime(2026, 3, 1, 0, 0, r.get("day", 1))
        full.append(tuple(base[f] for f in CATALOG_FIELDS))
    schema = (
        "sku string, store_id string, chain string, category string, name string, name_en string, "
        "token_ngrams array<string>, unit string, net_unit_value double, price double, sys_price double, "
        "discount_percent double, date_begin string, date_end string, url string, image string, "
        "promotion string, crawled_at timestamp"
    )
    return spark.createDataFrame(full, schema)


def test_upsert_semantics(spark):
    from shelfspark.operators.catalog import category_slug, upsert_catalog

    key = {"sku": "1", "store_id": "s", "chain": "BHX"}
    stored = _catalog_row(spark, [
        dict(key, category="Milk", price=100.0, name="a", day=1),
        dict(key, category="Snacks", price=5.0, name="kept", day=1),  # same sku in a second category
        dict(key, sku="2", category="Milk", price=7.0, name="newer", day=9),
    ]).withColumn("category_slug", category_slug())
    updates = _catalog_row(spark, [
        dict(key, category="Milk", price=None, name="b", day=2),       # null price overwrites
        dict(key, sku="2", category="Milk", price=8.0, name="older", day=3),  # stored row is newer
        dict(key, sku="3", category="Milk", price=9.0, name="new", day=3),
    ])
    out = {(r.sku, r.category): (r.price, r.name) for r in upsert_catalog(stored, updates).collect()}
    assert out == {
        ("1", "Milk"): (None, "b"),
        ("1", "Snacks"): (5.0, "kept"),
        ("2", "Milk"): (7.0, "newer"),
        ("3", "Milk"): (9.0, "new"),
    }


def test_page_choice_among_repeats(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2026, 3, 2, 0, 0, 1), dt.datetime(2026, 3, 2, 0, 0, 2)

    def row(t, body):
        return ("r", "BHX", "bhx_products", "1", 3, 0, 0, "/a", 1, 200, t, body)

    # Made-up pages: an exact repeat, an older copy and two bodies tied on time.
    rows = [
        row(t1, _products(1, 1)),
        row(t2, json.dumps({"data": {"total": 2, "products": [{"id": "7"}, {"id": "8"}]}})),
        row(t2, json.dumps({"data": {"total": 2, "products": [{"id": "9"}, {"id": "8"}]}})),
        row(t2, json.dumps({"data": {"total": 2, "products": [{"id": "9"}, {"id": "8"}]}})),
    ]
    df = spark.createDataFrame(rows, PAYLOADS)
    from shelfspark.operators.ingest import explode_bhx_products

    got = [r.id for r in explode_bhx_products(df).orderBy("pos").collect()]
    assert got == ["9", "8"]
