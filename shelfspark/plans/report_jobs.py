"""Export and report jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import reports as R
from shelfspark.operators import taxonomy as X
from shelfspark.operators.ingest import explode_bhx_products, latest_per, page_completeness, usable
from shelfspark.plans.context import Landing
from shelfspark.session import new_run_dir, stage
from shelfspark.sources.sinks import read_json, write_json


def _subcategories(L: Landing) -> DataFrame:
    """Mapped BHX menu entries that have a URL."""
    nodes = X.bhx_menu_nodes(X.flatten_bhx_menus(L.payloads, require_url=True))
    return X.map_categories(nodes, L.taxonomy)


def _ingredients(L: Landing) -> DataFrame:
    return R.project_ingredients(explode_bhx_products(L.payloads), _subcategories(L))


def project_ingredients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, image, unit and category of each product per menu entry."""
    return _ingredients(Landing(spark, base_dir))


def nest_category_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered product lists per store menu and category."""
    return R.nest_category_products(_ingredients(Landing(spark, base_dir)))


def _store_export(L: Landing) -> DataFrame:
    menus = latest_per(usable(L.payloads, "bhx_menus"), ["run_id", "store_id"]).select(
        "run_id", "store_id", "fetched_at", "province_id", "ward_id", "district_id"
    )
    subs = _subcategories(L)
    nested = R.nest_category_products(R.project_ingredients(explode_bhx_products(L.payloads), subs))
    return R.store_export(L.payloads, menus, subs, nested)


def store_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """One nested JSON document per BHX store with products by category and a
    crawl summary, written as JSON Lines and read back."""
    doc = _store_export(Landing(spark, base_dir))
    path = os.path.join(new_run_dir(spark, "store-export"), "stores")
    write_json(doc, path)
    return read_json(spark, path, doc.schema)


def crawl_run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crawl run and store: outcome, first error, pages, categories, time."""
    L = Landing(spark, base_dir)
    return R.crawl_run_report(L.payloads, L.mapped)


def store_category_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store and menu category of its latest crawl: products listed now,
    with categories the crawl found empty flagged."""
    from shelfspark.plans.catalog_jobs import assortment, latest_crawl_runs

    L = Landing(spark, base_dir)
    runs = latest_crawl_runs(L)
    return R.store_category_coverage(L.mapped, assortment(L, runs), runs)


def menu_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Menu links each BHX store added or removed between consecutive crawls."""
    return R.menu_changes(X.flatten_bhx_menus(Landing(spark, base_dir).payloads))


def assortment_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products added to or removed from each store's category pages between complete crawls."""
    L = Landing(spark, base_dir)
    columns = ["chain", "run_id", "store_id", "link", "fetched_at", "id", "reject_reason"]
    listings = stage(L.bhx.select(*columns).unionByName(L.wm.select(*columns)), "listings")
    complete = page_completeness(L.payloads).filter("complete").select("run_id", "store_id", "link")
    return R.assortment_changes(listings, complete)
