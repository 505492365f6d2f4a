"""The rating jobs against a plain-Python implementation of their rules."""

from __future__ import annotations

import re
from collections import defaultdict
from difflib import SequenceMatcher

import pytest

from shelfspark.plans import store_jobs as S
from shelfspark.plans.context import Landing

RATING = ["imageUrl", "totalScore", "reviewsCount", "phone", "url"]
BRANDS = {
    "BHX": r"(siêu thị|bách hóa xanh|bách hoá xanh|xanh|bhx)",
    "WM": r"(siêu thị|cửa hàng|ch|winmart\+?|vinmart\+?|win\+?|wm\+?|wm|win)",
}


def norm_title(title, profile):
    t = re.sub(BRANDS[profile], "", (title or "").lower())
    if profile == "WM":
        t = re.sub(r"[^a-zA-Z0-9\s]", "", t)
    return re.sub(r"\s+", " ", t).strip()


def family(chain):
    c = (chain or "").strip().lower()
    return "BHX" if c == "bhx" else "WM" if c in ("winmart", "winmart+") else None


def reference(spark, base):
    L = Landing(spark, base)
    stores = [r.asDict(recursive=True) for r in L.stores.collect()]
    places = [r.asDict() for r in L.places.collect()]
    kept = [p for p in places if (p["city"] or "").strip().lower() == "hồ chí minh"]
    groups = defaultdict(list)
    for p in kept:
        groups[(p["chain"], norm_title(p["title"], p["chain"]))].append(p)
    deduped = {}
    for (chain, nt), ps in groups.items():
        last = max(ps, key=lambda p: p["pos"])
        deduped[(chain, nt)] = dict(last, first_pos=min(p["pos"] for p in ps))
    rated = {}
    for s in stores:
        fam = family(s["chain"])
        if fam is None:
            continue
        title = (s["store_name"] if fam == "BHX" else s["name"]) or ""
        a = norm_title(title, fam)
        best = None
        for (chain, b), p in deduped.items():
            if chain != fam:
                continue
            score = SequenceMatcher(None, a, b).ratio()
            if score > 0.5 and (best is None or (score, -p["first_pos"]) > (best[0], -best[1]["first_pos"])):
                best = (score, p)
        if best:
            rated[s["_id"]["$oid"]] = (fam, best[0], best[1])
    return stores, places, kept, deduped, rated


@pytest.fixture(scope="module")
def ref(spark, medium):
    return reference(spark, medium)


def test_best_match_and_rated_stores(spark, medium, ref):
    stores, _, _, _, rated = ref
    got = {r.store_oid: (r.place_title, r.first_pos, round(r.score, 9)) for r in S.best_place_match(spark, medium).collect()}
    want = {oid: (norm_title(p["title"], fam), p["first_pos"], round(sc, 9)) for oid, (fam, sc, p) in rated.items()}
    assert got == want
    rows = {r.store_oid: r for r in S.rate_bhx_stores(spark, medium).collect()}
    rows.update({r.store_oid: r for r in S.rate_wm_stores(spark, medium).collect()})
    assert set(rows) == set(rated)
    for oid, (fam, sc, p) in rated.items():
        r = rows[oid]
        assert [r[c] for c in RATING] == [p[c] for c in RATING]
        assert (r.place_pos, round(r.score, 9)) == (p["first_pos"], round(sc, 9))


def updated_master(stores, rated):
    out = []
    for s in stores:
        s = dict(s)
        hit = rated.get(s["_id"]["$oid"])
        if hit:
            fam, _, p = hit
            if (fam == "BHX" and s["chain"] == "BHX") or (fam == "WM" and (s["chain"] or "").lower().startswith("winmart")):
                s.update({c: p[c] for c in RATING})
                s["_updated_by"] = fam
        out.append(s)
    return out


def test_enrichment_counts(spark, medium, ref):
    stores, places, kept, deduped, rated = ref
    upd = updated_master(stores, rated)
    got = {r.chain: tuple(r)[1:] for r in S.enrichment_counts(spark, medium).collect()}
    for fam in ("BHX", "WM"):
        want = (
            sum(p["chain"] == fam for p in places),
            sum(p["chain"] == fam for p in kept),
            sum(k[0] == fam for k in deduped),
            sum(family(s["chain"]) == fam for s in stores),
            sum(v[0] == fam for v in rated.values()),
            sum(s.get("_updated_by") == fam for s in upd),
        )
        assert got[fam] == want


def test_top_rated_stores(spark, medium, ref):
    stores, _, _, _, rated = ref
    groups = defaultdict(list)
    for s in updated_master(stores, rated):
        fam = family(s["chain"])
        if fam and s["store_id"] is not None and s["totalScore"] is not None:
            groups[(fam, s["districtId"])].append(s)
    want = set()
    for (fam, d), ss in groups.items():
        ss.sort(key=lambda s: (-s["totalScore"], s["reviewsCount"] is None, -(s["reviewsCount"] or 0), s["store_id"]))
        for i, s in enumerate(ss[:3], start=1):
            title = s["store_name"] if fam == "BHX" else s["name"]
            want.add((fam, d, i, s["store_id"], title, s["totalScore"], s["reviewsCount"]))
    got = {tuple(r) for r in S.top_rated_stores(spark, medium).collect()}
    assert got == want


def split(label):
    if "(" not in label:
        return label.strip(), ""
    name = label.split("(", 1)[0].strip()
    rest = label.split("(", 1)[1]
    depth, end = 1, None
    for i, ch in enumerate(rest):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
            if depth == 0:
                end = i
                break
    if end is None:
        return name, ""
    loc = re.sub(r"\([^)]*\)", "", rest[:end]).strip().strip(",").strip()
    return name, loc


def test_split_store_labels_on_the_store_master(spark, medium):
    L = Landing(spark, medium)
    want = {(r["_id"]["$oid"], r.store_name) + split(r.store_name) for r in L.stores.collect() if r.store_name is not None}
    got = {tuple(r) for r in S.split_store_labels(spark, medium).collect()}
    assert got == want
