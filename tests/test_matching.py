"""Title matching against brute force, and the rating update's guards.

Store and place titles built here are invented for the tests.
"""

from __future__ import annotations
from shelfspark.plans import store_jobs as S
from shelfspark.plans.context import Landing


def test_approx_pairs_are_exact_subset(spark, medium):
    exact = {(r.store_oid, r.place_title, r.score) for r in S.title_similarity_pairs(spark, medium).collect()}
    approx = {(r.store_oid, r.place_title, r.score) for r in S.approx_title_matches(spark, medium).collect()}
    assert approx <= exact
    assert len(approx) >= 0.95 * len(exact)


def test_rating_update_guards(spark, medium):
    L = Landing(spark, medium)
    updated = S.update_store_ratings(spark, medium)
    assert updated.count() == L.stores.count()
    before = {r["_id"]["$oid"]: r for r in L.stores.collect()}
    rated = {r.store_oid: r for r in S.rate_bhx_stores(spark, medium).collect()}
    rated.update({r.store_oid: r for r in S.rate_wm_stores(spark, medium).collect()})
    for r in updated.collect():
        oid = r["_id"]["$oid"]
        old = before[oid]
        hit = rated.get(oid)
        applies = hit is not None and (
            (old.chain == "BHX" and hit.chain is not None and old.chain == hit.chain)
            or (old.chain or "").lower().startswith("winmart")
        )
        src = hit if applies else old
        assert (r.imageUrl, r.totalScore, r.reviewsCount, r.phone, r.url) == (
            src.imageUrl, src.totalScore, src.reviewsCount, src.phone, src.url)
