"""Catalog records: latest listings, translation reuse, feeds and the upsert.

The catalog key is (chain, category, store_id, sku). Each chain's listings are
conformed to the same 18-field record; names are translated once per distinct
name that the stored catalog does not already hold for that category; and the
batch of updates is merged into the stored catalog, the newer `crawled_at`
winning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.prices import (
    discount_percent,
    effective_price,
    first_price,
    price_columns,
    to_number,
)
from shelfspark.functions.quantities import with_quantities
from shelfspark.functions.text import name_ngrams, utrim
from shelfspark.functions.translate import glossary_translate
from shelfspark.sources.schemas import CATALOG_FIELDS, CATALOG_KEY
from shelfspark.session import stage
from shelfspark.sources.sinks import write_snapshot

BHX_BASE_URL = "https://www.bachhoaxanh.com"
LOCAL_TZ = "Asia/Ho_Chi_Minh"

# Translator: DataFrame of distinct `name` -> `name, name_en` ('' = failed).
Translator = Callable[[DataFrame], DataFrame]

LISTING_ORDER = ["fetched_at", "link", "page", "pos", "run_id"]


# --------------------------------------------------------------------------- #
# Staging and the last write per key
# --------------------------------------------------------------------------- #
def lookup_name(chain: str) -> Column:
    """The name used for translation lookups: BHX as landed ('' if null), WM trimmed."""
    if chain == "BHX":
        return F.coalesce(F.col("name"), F.lit(""))
    return utrim("name")


def stage_wm_items(wm_categorized: DataFrame) -> DataFrame:
    """Rename, trim and cast categorized valid WM items into the staged record."""
    orig = to_number("price", 0)
    sale = to_number("sale_price", 0)
    return wm_categorized.select(
        "run_id", "link", "page", "pos",
        F.col("id").alias("product_id"), "sku", "store_id",
        utrim("name").alias("name"),
        F.coalesce(utrim("brand_name"), F.lit("")).alias("brand_name"),
        F.col("category").alias("mapped_category"),
        F.when(sale > 0, sale).otherwise(orig).alias("price"),
        orig.alias("original_price"),
        sale.alias("sale_price"),
        ((sale > 0) & (orig > 0)).alias("has_discount"),
        F.coalesce("uom", F.lit("")).alias("uom"),
        to_number("quantity_per_unit", 1).alias("quantity_per_unit"),
        F.coalesce("media_url", F.lit("")).alias("media_url"),
        F.coalesce("promotion_text", F.lit("")).alias("promotion_text"),
    )


def derive_wm_discounts(staged: DataFrame) -> DataFrame:
    """Catalog price, list price and discount percent of staged WM items."""
    return staged.select(
        "run_id", "store_id", "link", "page", "pos", "mapped_category",
        effective_price("sale_price", "original_price").alias("price"),
        F.col("original_price").alias("sys_price"),
        discount_percent("sale_price", "original_price").alias("discount_percent"),
    )


def pick_latest_listing(categorized: DataFrame, by_run: bool = False) -> DataFrame:
    """One listing per catalog key: the greatest (fetched_at, link, page, pos, run_id);
    with `by_run`, one per key and crawl run.

    The input must carry `sku` (the listing id). An aggregate with `max_by`,
    so map-side partial aggregation already drops losing rows before the
    shuffle.
    """
    keys = [*CATALOG_KEY, "run_id"] if by_run else CATALOG_KEY
    cols = [c for c in categorized.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in LISTING_ORDER])
    picked = categorized.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("w"))
    return picked.select(*keys, "w.*")


def latest_listings(bhx_categorized: DataFrame, wm_categorized: DataFrame) -> DataFrame:
    """The last write per catalog key among categorized valid listings of both chains."""
    cols = ["chain", "category", "store_id", "id", "run_id", "link", "page", "pos", "fetched_at"]
    both = bhx_categorized.select(*cols).unionByName(wm_categorized.select(*cols)).withColumn("sku", F.col("id")).drop("id")
    return pick_latest_listing(both).select(
        "chain", "category", "store_id", "sku", "run_id", "link", "page", "pos", "fetched_at"
    )


def price_history(bhx_categorized: DataFrame, wm_categorized: DataFrame) -> DataFrame:
    """Every listing of each catalog key in crawl order, with its price and the
    change in percent since the listing before."""
    order = ["run_id", "link", "page", "pos", "fetched_at"]
    key = ["chain", "category", "store_id", F.col("id").alias("sku")]
    block = price_columns(first_price("campaigns", "product_prices"))
    sale, listed = to_number("sale_price", 0), to_number("price", 0)
    prices = ["price", "sys_price", "discount_percent"]
    bhx = bhx_categorized.select(*key, *order, *[block[c].cast("double").alias(c) for c in prices])
    wm = wm_categorized.select(
        *key, *order, effective_price(sale, listed).alias("price"), listed.alias("sys_price"), discount_percent(sale, listed).alias("discount_percent")
    )
    w = Window.partitionBy(*CATALOG_KEY).orderBy(*LISTING_ORDER)
    before = F.col("previous_price")
    return bhx.unionByName(wm).select(
        *CATALOG_KEY, F.row_number().over(w).cast("bigint").alias("observation"), "run_id", "link", "fetched_at", *prices,
        F.lag("price").over(w).alias("previous_price"),
    ).withColumn("change_pct", F.when(before != 0, (F.col("price") - before) / before * 100))


def _real_date(text: Column) -> Column:
    """The date that a text begins with as yyyy-MM-dd, or null."""
    day = F.substring(text, 1, 10)
    return F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day.try_cast("date"))


def promotion_periods(bhx_categorized: DataFrame, wm_categorized: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """The periods for which each store announced a product as on sale, with the
    lowest price. Offers that overlap or follow each other day by day are one period.

    An offer lasts for the days it states, both included; one without real dates,
    and every WM offer, for the local day it was seen.
    """
    key = ["chain", "category", "store_id", F.col("id").alias("sku")]
    seen = local_date("fetched_at", tz).cast("date")
    block = price_columns(first_price("campaigns", "product_prices"))
    sale, listed = to_number("sale_price", 0), to_number("price", 0)
    bhx = bhx_categorized.select(
        *key, seen.alias("seen"), block["price"].cast("double").alias("price"), block["sys_price"].cast("double").alias("sys_price"),
        _real_date(block["date_begin"]).alias("first"), _real_date(block["date_end"]).alias("last"),
    )
    wm = wm_categorized.select(*key, seen.alias("seen"), effective_price(sale, listed).alias("price"), listed.alias("sys_price"))
    offers = bhx.unionByName(wm, allowMissingColumns=True).filter("price > 0 and price < sys_price")
    stated = F.col("first") <= F.col("last")
    days = {"begin_day": F.when(stated, F.col("first")).otherwise(F.col("seen")), "end_day": F.when(stated, F.col("last")).otherwise(F.col("seen"))}
    # One row for each pair of days, so a product's window stays small however often it was listed.
    offers = offers.withColumns(days).groupBy(*CATALOG_KEY, "begin_day", "end_day").agg(F.min("price").alias("price"))
    in_order = Window.partitionBy(*CATALOG_KEY).orderBy("begin_day", "end_day")
    reached = F.max("end_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("begin_day") > F.date_add(reached, 1), F.lit(True)).cast("int")
    periods = offers.withColumn("begins", begins).withColumn("period", F.sum("begins").over(in_order))
    merged = periods.groupBy(*CATALOG_KEY, "period").agg(
        F.min("begin_day").alias("begin_day"), F.max("end_day").alias("end_day"), F.min("price").alias("lowest_price")
    )
    length = (F.date_diff("end_day", "begin_day") + 1).cast("bigint")
    return merged.select(*CATALOG_KEY, "begin_day", "end_day", length.alias("days"), "lowest_price")


# --------------------------------------------------------------------------- #
# Conforming to the catalog record (without translation)
# --------------------------------------------------------------------------- #
def origin() -> Column:
    """The listing that a record comes from: with crawled_at, what orders the listings of a key."""
    return F.struct("link", "page", "pos", "run_id").alias("origin")


def bhx_records(bhx_winners: DataFrame, base_url: str = BHX_BASE_URL) -> DataFrame:
    """BHX listings (one per key) as catalog records, minus the English name."""
    q = F.col("qty")
    prices = price_columns(F.col("_price_block"))
    staged = with_quantities(bhx_winners, "name", "unit", to_number("net_unit_value", 0)).withColumn(
        "_price_block", first_price("campaigns", "product_prices")
    )
    return staged.select(
        F.col("sku"), "store_id", F.lit("BHX").alias("chain"), "category",
        F.coalesce("name", F.lit("")).alias("name"),
        q["unit"].alias("unit"), q["value"].alias("net_unit_value"),
        *[v.alias(k) for k, v in prices.items()],
        F.concat(F.lit(base_url), F.coalesce("url", F.lit(""))).alias("url"),
        F.coalesce("avatar", F.lit("")).alias("image"),
        F.coalesce("promotion_text", F.lit("")).alias("promotion"),
        F.col("fetched_at").alias("crawled_at"),
        F.coalesce("name", F.lit("")).alias("lookup_name"), origin(),
    )


def local_date(ts: str | Column, tz: str) -> Column:
    """The calendar date of an instant in time zone `tz`, as yyyy-MM-dd,
    whatever the session time zone is."""
    c = F.col(ts) if isinstance(ts, str) else ts
    shifted = F.from_utc_timestamp(F.to_utc_timestamp(c, F.current_timezone()), tz)
    return F.date_format(shifted, "yyyy-MM-dd")


def wm_records(wm_winners: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """WM items (one per key) as catalog records, minus the English name."""
    orig = to_number("price", 0)
    sale = to_number("sale_price", 0)
    q = F.col("qty")
    day = local_date("fetched_at", tz)
    media = F.nullif(F.col("media_url"), F.lit(""))
    staged = with_quantities(wm_winners, "name", "uom", to_number("quantity_per_unit", 1))
    return staged.select(
        F.col("sku"), "store_id", F.lit("WM").alias("chain"), "category",
        utrim("name").alias("name"),
        F.lower(q["unit"]).alias("unit"), q["value"].alias("net_unit_value"),
        effective_price(sale, orig).alias("price"),
        orig.alias("sys_price"),
        discount_percent(sale, orig).alias("discount_percent"),
        day.alias("date_begin"), day.alias("date_end"),
        media.alias("url"), media.alias("image"),
        F.coalesce("promotion_text", F.lit("")).alias("promotion"),
        F.col("fetched_at").alias("crawled_at"),
        utrim("name").alias("lookup_name"), origin(),
    )


# --------------------------------------------------------------------------- #
# Translation reuse and fresh translation
# --------------------------------------------------------------------------- #
def translation_cache(catalog: DataFrame) -> DataFrame:
    """One stored translation per (category, name): the greatest name_en, then
    the latest crawled_at, then the greatest (chain, store_id, sku); rows tied
    on all of these prefer present n-grams, then the greatest n-gram list."""
    order = F.struct(
        "name_en", "crawled_at", "chain", "store_id", "sku",
        F.col("token_ngrams").isNotNull().alias("_has"), "token_ngrams",
    )
    return catalog.groupBy("category", "name").agg(
        F.max_by(F.struct("name_en", "token_ngrams"), order).alias("t")
    ).select(
        "category", F.col("name").alias("lookup_name"),
        F.col("t.name_en").alias("cached_name_en"), F.col("t.token_ngrams").alias("cached_ngrams"),
        F.lit(True).alias("cache_hit"),
    )


def with_cached_translation(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join rows carrying (category, lookup_name) to the stored translations."""
    cached = rows.join(translation_cache(catalog), on=["category", "lookup_name"], how="left")
    return cached.withColumn("cache_hit", F.coalesce("cache_hit", F.lit(False)))


def reuse_translations(bhx_categorized: DataFrame, wm_categorized: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored English name and n-grams for each categorized valid listing whose
    category and exact lookup name are already in the stored catalog."""
    cols = ["chain", "run_id", "store_id", "link", "page", "pos", "category"]
    rows = bhx_categorized.select(*cols, lookup_name("BHX").alias("lookup_name")).unionByName(
        wm_categorized.select(*cols, lookup_name("WM").alias("lookup_name"))
    )
    out = with_cached_translation(rows, catalog)
    return out.select(
        *cols, F.col("lookup_name").alias("name"), "cache_hit",
        F.col("cached_name_en").alias("name_en"), F.col("cached_ngrams").alias("token_ngrams"),
    )


def untranslated_names(reused: DataFrame) -> DataFrame:
    """Distinct (category, name) pairs still needing a translation."""
    return reused.filter(~F.col("cache_hit")).groupBy("category", "name").agg(
        F.count("*").cast("bigint").alias("listings"),
        F.array_sort(F.collect_set("chain")).alias("chains"),
    )


def glossary_translator(glossary: DataFrame) -> Translator:
    return lambda names: glossary_translate(names, glossary)


def with_translations(records: DataFrame, catalog: DataFrame, translator: Translator) -> DataFrame:
    """Add `name_en`, `token_ngrams` and `untranslated` to catalog records.

    Each distinct (category, lookup_name) is looked up once in the stored
    catalog; a stored translation is reused, even ''. The distinct names
    that miss are translated once each and their search n-grams built.
    `untranslated` marks records with `drop_failed` set (WM) whose fresh
    translation is '': they don't enter the catalog. Others keep '' and [].
    """
    keys = records.select("category", "lookup_name").distinct()
    # Only stored rows whose (category, name) this period asks for are
    # aggregated; the small lookup result is written once because both the
    # misses and the join back read it.
    wanted = keys.select("category", F.col("lookup_name").alias("name"))
    stored = catalog.join(wanted, on=["category", "name"], how="left_semi")
    looked = stage(with_cached_translation(keys, stored), "translation-lookup")
    misses = looked.filter(~F.col("cache_hit")).select(F.col("lookup_name").alias("name")).distinct()
    fresh = translator(misses).select(F.col("name").alias("lookup_name"), F.col("name_en").alias("fresh_name_en"))
    hit = F.col("cache_hit")
    name_en = F.when(hit, F.col("cached_name_en")).otherwise(F.coalesce("fresh_name_en", F.lit("")))
    names = looked.join(fresh, on="lookup_name", how="left").select(
        "category", "lookup_name", "cache_hit", name_en.alias("name_en"),
        F.when(hit, F.col("cached_ngrams")).otherwise(name_ngrams(name_en)).alias("token_ngrams"),
    )
    out = records.join(names, on=["category", "lookup_name"], how="left")
    return out.withColumn("untranslated", F.col("drop_failed") & ~F.col("cache_hit") & (F.col("name_en") == "")).drop("cache_hit")


def catalog_updates(translated: DataFrame) -> DataFrame:
    """The translated records that enter the catalog."""
    return translated.filter(~F.col("untranslated")).select(*CATALOG_FIELDS)


def conformed_records(
    bhx_categorized: DataFrame, wm_categorized: DataFrame, base_url: str = BHX_BASE_URL, tz: str = LOCAL_TZ, by_run: bool = False
) -> DataFrame:
    """Both chains' winning listings (with `by_run`, those of each run) as catalog
    records without the English name, with the lookup name and whether a failed
    translation drops the row."""
    bhx = bhx_records(pick_latest_listing(bhx_categorized.withColumn("sku", F.col("id")), by_run), base_url)
    wm = wm_records(pick_latest_listing(wm_categorized.withColumn("sku", F.col("id")), by_run), tz)
    return union_feeds(bhx.withColumn("drop_failed", F.lit(False)), wm.withColumn("drop_failed", F.lit(True)))


def latest_records(records: DataFrame) -> DataFrame:
    """One record per catalog key out of those of several runs: the one whose
    listing `pick_latest_listing` would choose from all runs together."""
    rest = [c for c in records.columns if c not in CATALOG_KEY]
    picked = records.groupBy(*CATALOG_KEY).agg(F.max_by(F.struct(*rest), F.struct("crawled_at", "origin")).alias("w"))
    return picked.select(*CATALOG_KEY, "w.*")


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Bag union of feeds (pages, categories, chains) by column name."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


# --------------------------------------------------------------------------- #
# Upsert and what it changes
# --------------------------------------------------------------------------- #
def category_slug(category: str | Column = "category") -> Column:
    """Partition value of a category: spaces become '_', then lower-case."""
    c = F.col(category) if isinstance(category, str) else category
    return F.lower(F.replace(c, F.lit(" "), F.lit("_")))


def upsert_catalog(current: DataFrame, updates: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Merge updates into the stored catalog by key.

    A stored key without an update keeps its row; a new key is inserted; a key
    in both takes the whole update (nulls included) unless the stored
    `crawled_at` is later. Nothing is deleted. Written as one union and one
    aggregation, so each side is shuffled once by key. A job that reads only some
    `fields` of the catalog names them: no others are then read or shuffled.
    """
    stored = current.select(*CATALOG_FIELDS, "category_slug", F.lit(0).alias("_src"))
    fresh = updates.select(*CATALOG_FIELDS, category_slug().alias("category_slug"), F.lit(1).alias("_src"))
    every = CATALOG_FIELDS + ["category_slug"]
    rest = [c for c in every if c not in CATALOG_KEY and (fields is None or c in [*fields, "crawled_at"])]
    merged = stored.unionByName(fresh).groupBy(*CATALOG_KEY).agg(
        F.max_by(F.struct(*rest), F.struct("crawled_at", "_src")).alias("r")
    )
    return merged.select(*CATALOG_KEY, "r.*").select(*[c for c in every if c in CATALOG_KEY + rest])


def in_stores(rows: DataFrame, stores: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose store is among `stores` (chain, store_id), or with "left_anti"
    is not. A null store id is a store like any other."""
    s = stores.select(F.col("chain").alias("_chain"), F.col("store_id").alias("_store"))
    return rows.join(s, (F.col("chain") == F.col("_chain")) & F.col("store_id").eqNullSafe(F.col("_store")), how)


def upsert_catalog_for_stores(
    current: DataFrame, updates: DataFrame, stores: DataFrame | None = None, base: DataFrame | None = None
) -> DataFrame:
    """`upsert_catalog` that shuffles only the stores the updates touch.

    Meant for micro-batches that carry a few store snapshots: the rows of
    untouched stores pass through an anti-join against the (size-checked,
    usually broadcast) set of touched stores without being shuffled, and only
    the touched stores' rows are merged by key. `stores` may give a cheaper
    superset of the touched (chain, store_id) pairs, such as those of the
    already written conformed records; extra stores only pass through the
    merge unchanged. With `base`, the touched stores' rows are built anew from
    its rows and the updates, so nothing of their rows in `current` stays.
    """
    source = stores if stores is not None else updates
    touched = source.select("chain", "store_id").distinct()
    untouched = in_stores(current, touched, "left_anti")
    merged = upsert_catalog(in_stores(current if base is None else base, touched), updates)
    return untouched.select(*CATALOG_FIELDS, "category_slug").unionByName(merged)


def _update_status(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Each update with its stored row's crawled_at and its fate."""
    stored = current.select(*CATALOG_KEY, F.col("crawled_at").alias("stored_at"), F.lit(True).alias("stored"))
    j = updates.join(stored, on=CATALOG_KEY, how="left")
    status = (
        F.when(F.col("stored").isNull(), F.lit("inserted"))
        .when(F.col("stored_at") > F.col("crawled_at"), F.lit("skipped"))
        .otherwise(F.lit("modified"))
    )
    return j.withColumn("status", status)


def refresh_audit(
    bhx: DataFrame, wm: DataFrame, bhx_found: DataFrame, wm_found: DataFrame, translated: DataFrame, current: DataFrame
) -> DataFrame:
    """What became of every listing, counted per chain, run and store.

    `bhx`, `wm`: all listings with reject_reason. `*_found`: the valid ones,
    one row for each category, or with a null category where they have none.
    `translated`: the listing chosen for each catalog key, as a record. The
    rest of the categorized listings were superseded, which is known from the
    counts alone, so no listing is looked up by its position.
    """
    group = ["chain", "run_id", "store_id"]
    one = F.count("*").alias("listings")
    rejected = [x.filter("reject_reason is not null").groupBy(*group, F.col("reject_reason").alias("outcome")).agg(one) for x in (bhx, wm)]
    state = F.when(F.col("category").isNull(), "unmapped").otherwise("superseded").alias("outcome")
    found = [x.groupBy(*group, state).agg(one) for x in (bhx_found, wm_found)]
    chosen = _update_status(current, translated.select(*CATALOG_KEY, "crawled_at", "origin.run_id", "untranslated"))
    outcome = F.when(F.col("untranslated"), "untranslated").otherwise(F.col("status")).alias("outcome")
    chosen = chosen.groupBy(*group, outcome).agg(one)
    not_superseded = chosen.select(*group, F.lit("superseded").alias("outcome"), (-F.col("listings")).alias("listings"))
    counts = union_feeds(*rejected, *found, chosen, not_superseded).groupBy(*group, "outcome").agg(F.sum("listings").alias("listings"))
    return counts.filter("listings > 0")


def retranslate(catalog: DataFrame, translator: Translator) -> DataFrame:
    """Every catalog row, with `repaired`: true where a translation that was
    missing or had failed succeeds now, each distinct name being tried once.
    Only rows that lack one are joined; the others pass through."""
    lacking = F.coalesce(F.col("name_en"), F.lit("")) == ""
    retried = catalog.filter(lacking).withColumn("retry_name", F.coalesce("name", F.lit("")))
    fresh = translator(retried.select(F.col("retry_name").alias("name")).distinct())
    fresh = fresh.filter("name_en != ''").select(F.col("name").alias("retry_name"), F.col("name_en").alias("fresh"))
    rows = retried.join(fresh, on="retry_name", how="left")
    found = F.col("fresh").isNotNull()
    new = {"name_en": F.col("fresh"), "token_ngrams": name_ngrams(F.col("fresh"))}
    columns = [F.when(found, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in catalog.columns]
    return catalog.filter(~lacking).withColumn("repaired", F.lit(False)).unionByName(rows.select(*columns, found.alias("repaired")))


def upsert_stats(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Per store and category: rows inserted, modified and skipped (stored newer)."""
    s = _update_status(current, updates.select(*CATALOG_KEY, "crawled_at"))
    return s.groupBy("chain", "store_id", "category").agg(
        F.count_if(F.col("status") == "inserted").cast("bigint").alias("inserted"),
        F.count_if(F.col("status") == "modified").cast("bigint").alias("modified"),
        F.count_if(F.col("status") == "skipped").cast("bigint").alias("skipped"),
    )


def stale_catalog_rows(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored rows not refreshed although their store had updates."""
    keys = updates.select(*CATALOG_KEY)
    per_store = updates.groupBy("chain", "store_id").agg(F.max("crawled_at").alias("last_store_update"))
    missed = current.join(keys, on=CATALOG_KEY, how="left_anti")
    return missed.join(per_store, on=["chain", "store_id"], how="inner").select(
        "chain", "category", "store_id", "sku", "name", "crawled_at", "last_store_update"
    )


def price_changes(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Applied updates whose price or list price differs from the stored row."""
    old = current.select(
        *CATALOG_KEY, F.col("price").alias("old_price"), F.col("sys_price").alias("old_sys_price"),
        F.col("crawled_at").alias("stored_at"),
    )
    new = updates.select(
        *CATALOG_KEY, F.col("price").alias("new_price"), F.col("sys_price").alias("new_sys_price"), "crawled_at"
    )
    j = new.join(old, on=CATALOG_KEY, how="inner").filter(F.col("stored_at") <= F.col("crawled_at"))
    changed = ~F.col("old_price").eqNullSafe(F.col("new_price")) | ~F.col("old_sys_price").eqNullSafe(
        F.col("new_sys_price")
    )
    pct = F.when(
        F.col("old_price").isNotNull() & F.col("new_price").isNotNull() & (F.col("old_price") != 0),
        (F.col("new_price") - F.col("old_price")) / F.col("old_price") * 100,
    )
    return j.filter(changed).select(
        "chain", "category", "store_id", "sku", "old_price", "new_price", "old_sys_price", "new_sys_price",
        pct.alias("change_pct"),
    )


def write_catalog(catalog: DataFrame, path: str) -> None:
    """Write a catalog snapshot to a new path, one folder per category slug."""
    write_snapshot(catalog, path, partition_by="category_slug")


def write_catalog_overwrite(catalog: DataFrame, path: str) -> None:
    """Write a catalog snapshot to a folder owned by one stream batch,
    replacing an earlier attempt of the same batch."""
    catalog.write.mode("overwrite").partitionBy("category_slug").parquet(path)
