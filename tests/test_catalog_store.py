"""The stored catalog: only touched categories are written, readers see all of it."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import norm

from shelfspark.operators import catalog as C
from shelfspark.plans import catalog_jobs as J
from shelfspark.plans.context import Landing
from shelfspark.session import stage
from shelfspark.sources.catalog_store import read_catalog, refresh_categories, versions


def rows(df):
    return sorted((norm(r) for r in df.select(sorted(df.columns)).collect()), key=repr)


def test_one_category_rewrites_one_folder(spark, small, tmp_path):
    path = str(tmp_path / "catalog store")
    base = Landing(spark, small).catalog_base
    none = base.limit(0)
    assert read_catalog(spark, path) is None
    assert refresh_categories(none, path, base) == 1
    whole = C.upsert_catalog(base, none)
    assert rows(read_catalog(spark, path)) == rows(whole)

    chosen = base.groupBy("category").count().orderBy("count", "category").first().category
    later = F.col("crawled_at") + F.expr("interval 1 day")
    updates = stage(whole.filter(F.col("category") == chosen).withColumns({"price": F.lit(1.5), "crawled_at": later}), "updates")
    assert refresh_categories(updates, path, base) == 2
    assert rows(read_catalog(spark, path)) == rows(C.upsert_catalog(base, updates))
    before, after = (r.folders for r in versions(spark, path).orderBy("version").collect())
    assert before.keys() == after.keys()
    slug = chosen.replace(" ", "_").lower()
    assert [s for s in after if after[s] != before[s]] == [slug]
    assert {r.category for r in read_catalog(spark, path, [slug]).select("category").distinct().collect()} == {chosen}
    assert read_catalog(spark, path, ["no such category"]).count() == 0
    # Earlier versions stay, and a refresh without updates makes no new one.
    assert rows(read_catalog(spark, path, version=1)) == rows(whole)
    assert refresh_categories(none, path, base) == 2


def test_odd_category_names(spark, small, tmp_path):
    path = str(tmp_path / "store")
    names = ["2024", "Tea & Coffee 100%", "a/b=c", "Rau củ [*]", ""]
    base = Landing(spark, small).catalog_base
    one = base.limit(1).withColumn("category", F.explode(F.array(*map(F.lit, [*names, None]))))
    one = stage(one.withColumn("category_slug", C.category_slug()), "odd")
    for version in (1, 2):
        assert refresh_categories(one, path, one) == version
        assert rows(read_catalog(spark, path)) == rows(C.upsert_catalog(one, one))


def test_refresh_of_a_stored_catalog_equals_the_full_refresh(spark, small, tmp_path):
    full = rows(J.catalog_refresh(spark, small))
    store = str(tmp_path / "store")
    assert rows(J.stored_catalog_refresh(spark, small, store)) == full
    assert rows(J.stored_catalog_refresh(spark, small, store)) == full
