"""Jobs over landed payloads and the product catalog.

Each job takes a session and the folder holding the tables, and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.quantities import name_quantity, with_quantities
from shelfspark.functions.prices import first_price, price_columns, to_number
from shelfspark.functions.text import char_ngrams, tokenize
from shelfspark.functions.translate import model_translate, ship_glossary
from shelfspark.operators import catalog as C
from shelfspark.operators import ingest as I
from shelfspark.operators import taxonomy as X
from shelfspark.plans.context import Landing
from shelfspark.session import new_run_dir, stage
from shelfspark.sources.schemas import CATALOG_FIELDS
from shelfspark.sources.catalog_store import read_catalog, refresh_categories
from shelfspark.sources.landing import add_to_landing, read_landing
from shelfspark.sources.sinks import write_snapshot
from shelfspark.sources.tables import read_payloads as scan_payloads
from shelfspark.streaming.requests import decode_requests as decode

LISTING_ID = ["chain", "run_id", "store_id", "link", "page", "pos"]


# --------------------------------------------------------------------------- #
# Landing checks
# --------------------------------------------------------------------------- #
def read_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed scan: every payload with whether its body parses and its list size."""
    return scan_payloads(spark, base_dir)


def validate_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed response with the reason it cannot be used, if any."""
    return I.validate_payloads(Landing(spark, base_dir).payloads)


def trim_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The BHX product pages a crawler would have read."""
    return I.trim_pages(Landing(spark, base_dir).payloads)


def page_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each BHX product listing's kept pages cover its declared total."""
    return I.page_completeness(Landing(spark, base_dir).payloads)


def explode_bhx_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per BHX product element on the kept pages."""
    return I.explode_bhx_products(Landing(spark, base_dir).payloads)


def explode_wm_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per WM item element of usable item pages."""
    return I.explode_wm_items(Landing(spark, base_dir).payloads)


def explode_bhx_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per BHX store in usable store-list pages."""
    return I.explode_bhx_stores(Landing(spark, base_dir).payloads).drop("fetched_at")


def quarantine_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings set aside with one reason each."""
    L = Landing(spark, base_dir)
    return I.quarantine_listings(L.bhx, L.wm)


def valid_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings that go on to categorizing, pricing and translation."""
    L = Landing(spark, base_dir)
    return I.valid_listings(L.bhx, L.wm)


def duplicate_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payload rows landed more than once, with their number of copies."""
    return I.duplicate_payloads(Landing(spark, base_dir).payloads)


def payload_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payload rows per chain, kind and validation outcome, with runs and stores."""
    v = I.validate_payloads(Landing(spark, base_dir).payloads).withColumn(
        "error", F.coalesce("error", F.lit("ok"))
    )
    return v.groupBy("chain", "kind", "error").agg(
        F.count("*").cast("bigint").alias("rows"),
        F.countDistinct("run_id").cast("bigint").alias("runs"),
        F.countDistinct("store_id").cast("bigint").alias("stores"),
    )


def recrawl_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links whose latest crawl broke off, with the page to resume from and why."""
    return I.recrawl_worklist(Landing(spark, base_dir).payloads)


def partition_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the landing, each response once, into folders by kind and fetch date,
    and return the copy."""
    path = os.path.join(new_run_dir(spark, "landing"), "payloads")
    add_to_landing(Landing(spark, base_dir).payloads, path)
    return read_landing(spark, path)


# --------------------------------------------------------------------------- #
# Listing fields
# --------------------------------------------------------------------------- #
def _valid_unit_value(L: Landing) -> DataFrame:
    """Valid listings of both chains with name, landed unit and numeric value."""
    bhx = L.bhx_valid.select(
        *LISTING_ID, "name", "unit",
        to_number("net_unit_value", 0).alias("value"),
    )
    wm = L.wm_valid.select(
        *LISTING_ID, "name", F.col("uom").alias("unit"), to_number("quantity_per_unit", 1).alias("value")
    )
    return bhx.unionByName(wm)


def normalize_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized net quantity and unit of every valid listing."""
    rows = with_quantities(_valid_unit_value(Landing(spark, base_dir)), "name", "unit", F.col("value"))
    return rows.select(*LISTING_ID, F.col("qty.value").alias("net_unit_value"), F.col("qty.unit").alias("unit"))


def extract_name_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity read from the name alone, with the landed unit as fallback."""
    rows = _valid_unit_value(Landing(spark, base_dir))
    q = name_quantity("name", "unit")
    return rows.select(*LISTING_ID, q["value"].alias("name_value"), q["unit"].alias("name_unit"))


def select_bhx_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price block of each valid BHX listing."""
    L = Landing(spark, base_dir)
    p = price_columns(first_price("campaigns", "product_prices"))
    return L.bhx_valid.select("run_id", "store_id", "link", "page", "pos", *[v.alias(k) for k, v in p.items()])


def stage_wm_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid, categorized WM items renamed, trimmed and cast."""
    return C.stage_wm_items(Landing(spark, base_dir).wm_categorized)


def derive_wm_discounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog price, list price and discount of each staged WM item."""
    return C.derive_wm_discounts(C.stage_wm_items(Landing(spark, base_dir).wm_categorized))


# --------------------------------------------------------------------------- #
# Taxonomy
# --------------------------------------------------------------------------- #
def flatten_bhx_menus(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per subcategory of each BHX store menu."""
    return X.flatten_bhx_menus(Landing(spark, base_dir).payloads).select(
        "run_id", "store_id", "menu_pos", "child_pos", "parent_menu", "name", "url"
    )


def flatten_wm_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per WM tree node with a slug, top level and first children."""
    return X.flatten_wm_categories(Landing(spark, base_dir).payloads)


def map_menu_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Menu and tree labels mapped to the English category."""
    return Landing(spark, base_dir).mapped


def categorize_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing with the category of the menu link it was fetched from."""
    L = Landing(spark, base_dir)
    both = L.bhx.select(*LISTING_ID).unionByName(L.wm.select(*LISTING_ID))
    return X.categorize_listings(both, L.mapped).select(*LISTING_ID, "category")


def category_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct links per category in each BHX store menu."""
    return X.category_links(Landing(spark, base_dir).mapped)


def menu_subcategories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subcategories per BHX store menu and category, in menu order."""
    L = Landing(spark, base_dir)
    return X.menu_subcategories(L.payloads, L.taxonomy)


def unmapped_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels missing from the taxonomy, with their reach and a near match."""
    L = Landing(spark, base_dir)
    return X.unmapped_labels(L.payloads, L.taxonomy)


# --------------------------------------------------------------------------- #
# Translation
# --------------------------------------------------------------------------- #
def latest_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last write per catalog key among categorized valid listings."""
    L = Landing(spark, base_dir)
    return C.latest_listings(L.bhx_categorized, L.wm_categorized)


def reuse_translations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored translations reused by categorized valid listings."""
    L = Landing(spark, base_dir)
    return C.reuse_translations(L.bhx_categorized, L.wm_categorized, L.catalog_base)


def _untranslated(L: Landing) -> DataFrame:
    return C.untranslated_names(C.reuse_translations(L.bhx_categorized, L.wm_categorized, L.catalog_base))


def untranslated_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (category, name) pairs still needing a translation."""
    return _untranslated(Landing(spark, base_dir))


def _fresh_translations(L: Landing) -> DataFrame:
    names = _untranslated(L).select("name").distinct()
    return L.translator(names)


def translate_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct uncached name translated once with the word glossary."""
    return _fresh_translations(Landing(spark, base_dir))


def translate_names_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct uncached names translated in Arrow batches by a model loaded
    once per worker; here the model is the glossary, shipped as a file of weights."""
    L = Landing(spark, base_dir)
    names = _untranslated(L).select("name").distinct()
    return model_translate(names, ship_glossary(L.glossary))


def tokenize_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search tokens of each freshly translated name."""
    t = _fresh_translations(Landing(spark, base_dir))
    return t.select("name", tokenize("name_en").alias("tokens"))


def name_bigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Character bigrams of each freshly translated name's tokens."""
    t = _fresh_translations(Landing(spark, base_dir))
    return t.select("name", char_ngrams(tokenize("name_en"), 2).alias("ngrams"))


# --------------------------------------------------------------------------- #
# Feeds and the refresh
# --------------------------------------------------------------------------- #
def bhx_catalog_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """BHX catalog updates of the period, one per key."""
    return Landing(spark, base_dir).bhx_feed


def wm_catalog_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """WM catalog updates of the period, one per key."""
    return Landing(spark, base_dir).wm_feed


def refresh_catalog(L: Landing, out_dir: str) -> DataFrame:
    """The whole refresh: write the listings and the updates once, merge these
    into the stored catalog as a new snapshot partitioned by category slug, write
    the upsert statistics and the rejected listings with their reasons beside it,
    and return the new snapshot as read back."""
    L.stage_listings()
    updates_path = os.path.join(out_dir, "updates")
    catalog_path = os.path.join(out_dir, "catalog")
    stats_path = os.path.join(out_dir, "upsert_stats")
    L.updates.write.mode("errorifexists").parquet(updates_path)
    updates = L.spark.read.parquet(updates_path)
    C.write_catalog(C.upsert_catalog(L.catalog_base, updates), catalog_path)
    C.upsert_stats(L.catalog_base, updates).write.mode("errorifexists").parquet(stats_path)
    I.quarantine_listings(L.bhx, L.wm).write.mode("errorifexists").parquet(os.path.join(out_dir, "rejected"))
    return L.spark.read.parquet(catalog_path).select(*CATALOG_FIELDS, "category_slug")


def catalog_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conform, translate and upsert this period's payloads into a new catalog snapshot."""
    return refresh_catalog(Landing(spark, base_dir), new_run_dir(spark, "catalog-refresh"))


def stored_catalog_refresh(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Refresh the catalog kept in the folder `store`, one folder per category, and
    return its newest version.

    Only categories with new listings are read, merged and written. The first
    refresh of a new folder (by default one for this run) starts from `catalog_base`.
    """
    store = store or new_run_dir(spark, "catalog-store")
    current = read_catalog(spark, store)
    L = Landing(spark, base_dir, tables={} if current is None else {"catalog_base": current})
    refresh_categories(stage(L.updates, "catalog-updates"), store, L.catalog_base)
    return read_catalog(spark, store).select(*CATALOG_FIELDS, "category_slug")


def requested_store_refresh(spark: SparkSession, base_dir: str, stores: list[tuple[str, str]] | None = None) -> DataFrame:
    """Refresh the catalog rows of chosen stores only, given as (chain, store_id);
    by default those that accepted crawl requests ask for.

    Only these stores' pages are parsed and only their stored rows are merged.
    Writes their new rows, statistics and rejected listings to a new folder;
    the stored catalog and all other stores' rows stay as they are.
    """
    L = Landing(spark, base_dir)
    if stores is None:
        chosen = decode(L.requests).filter(F.col("status") == "accepted").select("chain", "store_id")
    else:
        chosen = spark.createDataFrame(stores, "chain string, store_id string")
    chosen = stage(chosen.distinct(), "chosen-stores")
    # Translations are looked up in the whole catalog, whichever store they come from.
    part = Landing(spark, base_dir, tables={"payloads": I.of_stores(L.payloads, chosen)})
    updates = stage(part.stage_listings().updates, "store-updates")
    stored = L.catalog_base.join(chosen, on=["chain", "store_id"], how="left_semi")
    out = new_run_dir(spark, "store-refresh")
    C.write_catalog(C.upsert_catalog(stored, updates), os.path.join(out, "catalog"))
    write_snapshot(C.upsert_stats(stored, updates), os.path.join(out, "upsert_stats"))
    write_snapshot(I.quarantine_listings(part.bhx, part.wm), os.path.join(out, "rejected"))
    return spark.read.parquet(os.path.join(out, "catalog")).select(*CATALOG_FIELDS, "category_slug")


def refresh_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of every listing that a refresh reads, per run and store;
    rejected listings are written with their reasons."""
    L = Landing(spark, base_dir).stage_listings()
    write_snapshot(I.quarantine_listings(L.bhx, L.wm), os.path.join(new_run_dir(spark, "refresh-audit"), "rejected"))
    found = [X.categorize_listings(v, L.mapped.filter(F.col("chain") == c), how="left") for v, c in ((L.bhx_valid, "BHX"), (L.wm_valid, "WM"))]
    return C.refresh_audit(L.bhx, L.wm, *found, L.translated, L.catalog_base)


def retranslate_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retry translations that the stored catalog lacks, and write the whole
    catalog, with the repaired rows, as a new snapshot."""
    L = Landing(spark, base_dir)
    path = os.path.join(new_run_dir(spark, "retranslated"), "catalog")
    C.write_catalog(C.retranslate(L.catalog_base.select(*CATALOG_FIELDS, "category_slug"), L.translator), path)
    return spark.read.parquet(path).select(*CATALOG_FIELDS, "category_slug", "repaired")


def upsert_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows inserted, modified and skipped per store and category."""
    L = Landing(spark, base_dir)
    return C.upsert_stats(L.catalog_base, L.updates)


def stale_catalog_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows of crawled stores that this period did not refresh."""
    L = Landing(spark, base_dir)
    return C.stale_catalog_rows(L.catalog_base, L.updates)


def price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applied updates whose price or list price changed."""
    L = Landing(spark, base_dir)
    return C.price_changes(L.catalog_base, L.updates)


def store_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each store charged for a product at every listing of the period."""
    L = Landing(spark, base_dir)
    return C.price_history(L.bhx_categorized, L.wm_categorized)


def promotion_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each store had a product on sale, overlapping offers merged."""
    L = Landing(spark, base_dir)
    return C.promotion_periods(L.bhx_categorized, L.wm_categorized, L.tz)


def latest_crawl_runs(L: Landing) -> DataFrame:
    """Each store's latest crawl: the run whose usable product or item pages
    were fetched last (ties to the greatest run id)."""
    pages = I.with_error(L.payloads.filter(F.col("kind").isin("bhx_products", "wm_items"))).filter(
        F.col("error").isNull() & F.col("store_id").isNotNull()
    )
    return pages.groupBy("chain", "store_id", "run_id").agg(F.max("fetched_at").alias("t")).groupBy(
        "chain", "store_id"
    ).agg(F.max_by("run_id", F.struct("t", "run_id")).alias("run_id"))


def current_assortment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The products of each store's latest crawl, untranslated."""
    L = Landing(spark, base_dir)
    return assortment(L, latest_crawl_runs(L))


def assortment(L: Landing, latest_run: DataFrame) -> DataFrame:
    """Catalog records (without translation) of the listings of each store's
    latest crawl, one per key."""
    bhx = L.bhx_categorized.join(latest_run, on=["chain", "store_id", "run_id"], how="left_semi")
    wm = L.wm_categorized.join(latest_run, on=["chain", "store_id", "run_id"], how="left_semi")
    cols = ["chain", "store_id", "sku", "category", "name", "price", "net_unit_value", "unit"]
    b = C.bhx_records(C.pick_latest_listing(bhx.withColumn("sku", F.col("id"))), L.base_url).select(*cols)
    w = C.wm_records(C.pick_latest_listing(wm.withColumn("sku", F.col("id"))), L.tz).select(*cols)
    return b.unionByName(w)
