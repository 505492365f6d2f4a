"""Refresh for chosen stores, the account of every listing, and retried translations."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from compare import norm
from shelfspark.functions.text import name_ngrams
from shelfspark.operators import catalog as C
from shelfspark.plans import catalog_jobs as J
from shelfspark.plans.context import Landing


def rows(df) -> Counter:
    return Counter(map(norm, df.collect()))


def test_chosen_stores_equal_their_part_of_the_full_refresh(spark, small):
    full = Landing(spark, small).refreshed.collect()
    stores = sorted({(r.chain, r.store_id) for r in full})
    chosen = [stores[0], stores[-1], ("BHX", "no such store")]
    got = rows(J.requested_store_refresh(spark, small, [*chosen, chosen[0]]))
    assert got == Counter(norm(r) for r in full if (r.chain, r.store_id) in chosen) and got


def test_audit_equals_the_jobs_it_accounts_for(spark, small):
    """Each listing's outcome looked up one by one in the results of the single jobs."""
    L = Landing(spark, small)
    place = lambda r: (r.chain, r.run_id, r.store_id, r.link, r.page, r.pos)
    want = Counter((r.chain, r.run_id, r.store_id, r.reject_reason) for r in J.quarantine_listings(spark, small).collect())
    categories = {}
    for r in J.categorize_listings(spark, small).collect():
        categories.setdefault(place(r), []).append(r.category)
    chosen = {(place(r), r.category): r.sku for r in J.latest_listings(spark, small).collect()}
    fresh = {(r.chain, r.category, r.store_id, r.sku): r.crawled_at for r in L.updates.collect()}
    stored = {(r.chain, r.category, r.store_id, r.sku): r.crawled_at for r in L.catalog_base.collect()}
    for r in J.valid_listings(spark, small).collect():
        for category in categories.get(place(r), [None]):
            key = (r.chain, category, r.store_id, r.id)
            if category is None:
                outcome = "unmapped"
            elif (place(r), category) not in chosen:
                outcome = "superseded"
            elif key not in fresh:
                outcome = "untranslated"
            elif key not in stored:
                outcome = "inserted"
            else:
                outcome = "skipped" if stored[key] > fresh[key] else "modified"
            want[r.chain, r.run_id, r.store_id, outcome] += 1
    got = {(r.chain, r.run_id, r.store_id, r.outcome): r.listings for r in J.refresh_audit(spark, small).collect()}
    assert got == want


def test_retried_translations_change_only_rows_that_lack_one(spark, small):
    L = Landing(spark, small)
    key = lambda r: (r.chain, r.category, r.store_id, r.sku)
    before = {key(r): r for r in L.catalog_base.collect()}
    result = J.retranslate_catalog(spark, small)
    after = result.collect()
    assert len(after) == len(before) and any(r.repaired for r in after)
    for r in after:
        old = before[key(r)]
        same = all(norm(r[c]) == norm(old[c]) for c in before[key(r)].asDict() if not (r.repaired and c in ("name_en", "token_ngrams")))
        assert same and (not r.repaired or (not old.name_en and r.name_en))
    wrong = result.filter("repaired").filter(~F.col("token_ngrams").eqNullSafe(name_ngrams(F.col("name_en"))))
    assert wrong.count() == 0
    assert C.retranslate(result.drop("repaired"), L.translator).filter("repaired").count() == 0
