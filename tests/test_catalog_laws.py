"""Laws of the catalog refresh, identity clusters and approximate summaries."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from compare import norm

from shelfspark.operators import catalog as C
from shelfspark.operators.analytics import product_identity_clusters
from shelfspark.plans import analytics_jobs as A
from shelfspark.plans import catalog_jobs as J
from shelfspark.plans.context import Landing
from shelfspark.sources.schemas import CATALOG_KEY


def test_refresh_laws(spark, small):
    L = Landing(spark, small)
    base, upd = L.catalog_base, L.updates
    once = C.upsert_catalog(base, upd)
    twice = C.upsert_catalog(once, upd)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    new_keys = upd.select(*CATALOG_KEY).join(base.select(*CATALOG_KEY), on=CATALOG_KEY, how="left_anti").count()
    assert once.count() == base.select(*CATALOG_KEY).distinct().count() + new_keys
    # A stored row never loses a column it had unless an applied update replaced it.
    kept = base.join(upd.select(*CATALOG_KEY), on=CATALOG_KEY, how="left_anti")
    cols = kept.columns
    after = {norm(r) for r in once.select(*cols).collect()}
    assert all(norm(r) in after for r in kept.select(*cols).collect())


def test_refresh_writes_partitioned_snapshot(spark, small):
    out = J.catalog_refresh(spark, small)
    assert out.count() == Landing(spark, small).refreshed.count()
    assert "category_slug" in out.columns


def test_refresh_keeps_rejected_listings(spark, small, tmp_path):
    J.refresh_catalog(Landing(spark, small), str(tmp_path))
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    place = ["chain", "run_id", "store_id", "link", "page", "pos"]
    where = [c for c in place if c in rejected.columns]
    assert rejected.filter("reject_reason is null").count() == 0 < rejected.count() == rejected.select(*where).distinct().count()
    landed = J.explode_bhx_products(spark, small).count() + J.explode_wm_items(spark, small).count()
    assert rejected.count() + J.valid_listings(spark, small).count() == landed


def test_stats_add_up(spark, small):
    L = Landing(spark, small)
    s = C.upsert_stats(L.catalog_base, L.updates)
    per = {(r.chain, r.store_id, r.category): r.inserted + r.modified + r.skipped for r in s.collect()}
    counts = {(r.chain, r.store_id, r.category): r["count"] for r in L.updates.groupBy("chain", "store_id", "category").count().collect()}
    assert per == counts


def test_partitions_do_not_change_results(spark, small):
    L = Landing(spark, small)
    a = sorted(map(tuple, L.updates.collect()))
    L2 = Landing(spark, small, tables={"payloads": L.payloads.repartition(7)})
    b = sorted(map(tuple, L2.updates.collect()))
    assert a == b


def test_quarantine_and_valid_partition_listings(spark, small):
    L = Landing(spark, small)
    total = L.bhx.count() + L.wm.count()
    assert J.quarantine_listings(spark, small).count() + J.valid_listings(spark, small).count() == total


def union_find_clusters(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = defaultdict(list)
    for chain, sku, name_en in rows:
        node = f"{chain}|{sku}"
        find(node)
        key = (name_en or "").strip().lower()
        if key:
            by_name[key].append(node)
    for nodes in by_name.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    out = {}
    for members in groups.values():
        cid = min(members)
        for m in members:
            out[m] = (cid, len(members))
    return out


def test_clusters_equal_union_find(spark, small):
    cat = Landing(spark, small).refreshed
    rows = [(r.chain, r.sku, r.name_en) for r in cat.select("chain", "sku", "name_en").collect()]
    want = union_find_clusters(rows)
    got = product_identity_clusters(cat)
    got = {f"{r.chain}|{r.sku}": (r.cluster_id, r.cluster_size) for r in got.collect()}
    assert got == want


def test_approx_distinct_within_five_percent(spark, small):
    cat = Landing(spark, small).refreshed
    exact = {(r.chain, r.category): r.n for r in cat.groupBy("chain", "category").agg(F.count_distinct("sku").alias("n")).collect()}
    got = {(r.chain, r.category): r.approx_skus for r in A.approx_distinct_products(spark, small).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_rank_rule(spark, small):
    cat = Landing(spark, small).refreshed.filter(F.col("price").isNotNull())
    prices = defaultdict(list)
    for r in cat.select("chain", "category", "price").collect():
        prices[(r.chain, r.category)].append(r.price)
    for r in A.approx_price_quantiles(spark, small).collect():
        ps = prices[(r.chain, r.category)]
        assert r.n == len(ps)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in ps
            below = sum(p < v for p in ps) / len(ps)
            at_or_below = sum(p <= v for p in ps) / len(ps)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_predict_categories_scores_listings_already_parsed(spark, small):
    """Pages are parsed before training, not again for each pass over the listings."""
    plan = A.predict_categories(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "bhx_menus" in plan
    # Fields that only product and item pages have.
    assert "netUnitValue" not in plan and "brandName" not in plan


def test_predict_categories_holdout_accuracy(spark, medium):
    out = A.predict_categories(spark, medium)
    held = out.filter(F.col("label").isNotNull())
    n = held.count()
    assert n > 0
    right = held.filter(F.col("label") == F.col("predicted")).count()
    assert right / n >= 0.8
    cats = {r.category for r in Landing(spark, medium).taxonomy.select("category").distinct().collect()}
    assert {r.predicted for r in out.select("predicted").distinct().collect()} <= cats


def test_model_translation_equals_glossary_join(spark, small):
    a = {(r.name, r.name_en) for r in J.translate_names(spark, small).collect()}
    b = {(r.name, r.name_en) for r in J.translate_names_model(spark, small).collect()}
    assert a == b


def test_store_export_totals(spark, small):
    from shelfspark.plans import report_jobs as R

    for r in R.store_export(spark, small).collect():
        cats = r.categories or {}
        assert r.summary.total_products == sum(v.product_count for v in cats.values())
        assert all(v.product_count == len(v.products) for v in cats.values())
        assert r.summary.categories_count == len(cats)
        assert sorted(r.summary.successful_categories) == sorted(cats)


def test_store_scoped_upsert_equals_full_upsert(spark, small):
    L = Landing(spark, small)
    a = sorted(map(norm, C.upsert_catalog(L.catalog_base, L.updates).collect()), key=repr)
    b = sorted(map(norm, C.upsert_catalog_for_stores(L.catalog_base, L.updates).collect()), key=repr)
    assert a == b


def test_store_scoped_upsert_with_a_superset_of_stores(spark, small):
    L = Landing(spark, small)
    a = sorted(map(norm, C.upsert_catalog(L.catalog_base, L.updates).collect()), key=repr)
    b = sorted(map(norm, C.upsert_catalog_for_stores(L.catalog_base, L.updates, stores=L.records).collect()), key=repr)
    assert a == b


def test_long_chain_of_links_is_one_component(spark):
    from shelfspark.operators.graph import connected_components

    chain = spark.range(300).selectExpr("id as a", "id + 1 as b")
    got = connected_components(chain.union(spark.sql("select 900L, 901L"))).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_foreign_digits_are_numbers(spark):
    from pyspark.sql import functions as F

    from shelfspark.functions.quantities import _num

    row = spark.sql("select '５００' as a, '1.5' as b, '٣' as c").select(*[_num(F.col(c)) for c in "abc"]).first()
    assert tuple(row) == (500.0, 1.5, 3.0)
