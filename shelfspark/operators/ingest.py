"""Validation, page trimming and listing extraction from landed payloads.

The payload table is the largest input. Each job filters on `kind` first (a
pushed-down Parquet predicate) and keeps request context in plain columns.
Product pages are validated and parsed with their
explicit schema only after one row per page has been chosen, so losing and
repeated rows are never parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.prices import is_bad_number
from shelfspark.functions.text import is_blank, utrim
from shelfspark.session import stage
from shelfspark.sources.tables import first_char, parse_body, parse_ok

CONTEXT = ["run_id", "chain", "kind", "store_id", "link", "page", "fetched_at"]


# --------------------------------------------------------------------------- #
# Validation
# --------------------------------------------------------------------------- #
def payload_error() -> Column:
    """Why a landed response cannot be used, or null when it can.

    'http' for a failed call; 'no_data' when the body is not valid JSON of the
    right shape or has no `data` member (a bare WM item array has data); 'code'
    when a menu's code is not the number 0 or a WM category tree's code is not
    exactly 'S200'.
    """
    kind = F.col("kind")
    bare_items = (kind == "wm_items") & (first_char() == "[")
    no_data = F.get_json_object("body", "$.data").isNull()
    # As a VARIANT, the number 0 and the text '0' stay apart.
    code = F.to_json(F.from_json("body", "code variant")["code"])
    menu_code_ok = F.coalesce(code.try_cast("double") == 0, F.lit(False))
    tree_code_ok = F.coalesce(code == '"S200"', F.lit(False))
    return (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("http"))
        .when(~parse_ok(), F.lit("no_data"))
        .when(bare_items, F.lit(None).cast("string"))
        .when(no_data, F.lit("no_data"))
        .when((kind == "bhx_menus") & ~menu_code_ok, F.lit("code"))
        .when((kind == "wm_categories") & ~tree_code_ok, F.lit("code"))
    )


def with_error(payloads: DataFrame) -> DataFrame:
    """Add the validation `error`."""
    return payloads.withColumn("error", payload_error())


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload row (exact repeats kept) with its validation error."""
    return with_error(payloads).select(
        "run_id", "chain", "kind", "store_id", "link", "page", "fetched_at", "error"
    )


def of_kind(payloads: DataFrame, kind: str) -> DataFrame:
    return payloads.filter(F.col("kind") == kind)


#: The kinds that a catalog refresh reads, each fetched for one store, and the
#: trees that all stores of a run share.
STORE_KINDS, SHARED_KINDS = ("bhx_menus", "bhx_products", "wm_items"), ("wm_categories",)
#: Short keys, such as store or run ids, that are surely small enough to send to every task.
FEW_KEYS = 200_000


def with_keys(payloads: DataFrame, keys: DataFrame) -> DataFrame:
    """The payloads with one of the distinct `keys`. Few keys go to the payloads,
    whose bodies then stay where they are; many are joined by a shuffle."""
    if keys.count() <= FEW_KEYS:
        keys = F.broadcast(keys)
    return payloads.join(keys, on=keys.columns, how="left_semi").select(*payloads.columns)


def of_stores(payloads: DataFrame, stores: DataFrame) -> DataFrame:
    """The payloads a refresh of `stores` (distinct chain, store_id) needs, chosen
    by their plain columns before any body is parsed."""
    own = with_keys(payloads.filter(F.col("kind").isin(*STORE_KINDS)), stores)
    return own.unionByName(payloads.filter(F.col("kind").isin(*SHARED_KINDS)))


def usable(payloads: DataFrame, kind: str) -> DataFrame:
    """Rows of one kind that pass validation."""
    return with_error(of_kind(payloads, kind)).filter(F.col("error").isNull())


def latest_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the latest `fetched_at`, then the greatest body.

    Exact repeats collapse to one row as a side effect.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(), F.col("body").desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


LISTING = ["run_id", "store_id", "link"]
#: Pages whose products one task holds. Parsed and sorted, a page takes several
#: times the room of its body, which shuffled bytes don't tell. Past 200 tasks
#: Spark sorts what it shuffles in memory, so large landings get more pages a task first.
TASK_PAGES, MOST_PAGES, PLAIN_TASKS = 1000, 20_000, 200


def by_listing(payloads: DataFrame, kind: str) -> DataFrame:
    """Landed pages of one kind, dealt out by listing to as many tasks as their number asks for."""
    pages = of_kind(payloads, kind)
    n = pages.count()
    return pages.repartition(max(min(n // TASK_PAGES + 1, PLAIN_TASKS), n // MOST_PAGES), *LISTING)


# --------------------------------------------------------------------------- #
# BHX product pages
# --------------------------------------------------------------------------- #


def _measured(pages: DataFrame) -> DataFrame:
    """BHX product pages with their parsed body `j`, products and declared total."""
    pages = with_error(pages).withColumn("j", parse_body("bhx_products"))
    n = F.coalesce(F.size(F.col("j.data.products")), F.lit(-1))
    return pages.withColumns({
        "n_products": F.when(F.col("error").isNull() & (n > 0), n).otherwise(F.lit(0)).cast("bigint"),
        "total": F.col("j.data.total").try_cast("bigint"),
    })


def bhx_product_pages(payloads: DataFrame) -> DataFrame:
    """Every chosen BHX product page with its parsed body and trim decision.

    One row per (run_id, store_id, link, page): the latest landed row of that
    page. The data is hash-partitioned once by listing; all windows reuse it.
    """
    pages = _measured(latest_per(by_listing(payloads, "bhx_products"), LISTING + ["page"]))
    return _trimmed(pages.select(*CONTEXT, "province_id", "district_id", "ward_id", "error", "j", "n_products", "total"))


def bhx_page_sizes(payloads: DataFrame) -> DataFrame:
    """`bhx_product_pages` without the bodies, for jobs that only count.

    Pages are measured where they are read, and only their counts are written
    and shuffled. Which of several rows of a page is the latest needs no body,
    unless different ones were fetched at the same instant: the bodies of such
    pages alone are compared.
    """
    rows = of_kind(payloads, "bhx_products")
    key = LISTING + ["page", "fetched_at"]
    # A null is told apart from no value, which plain hashing passes over.
    instant = F.xxhash64(*[x for c in key for x in (F.col(c).isNull(), F.col(c))]).alias("instant")
    digest = F.xxhash64("body").alias("digest")
    pages = stage(_measured(rows).select(*key, "error", "n_products", "total", instant, digest), "page-sizes")
    torn = pages.groupBy("instant").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).filter("a <> b").select("instant")
    torn = stage(torn, "torn-pages")
    greatest = F.lit(0)
    if not torn.isEmpty():
        last = with_keys(rows.select(*key, "body", instant), torn).groupBy(*key).agg(F.max("body").alias("body"))
        last = last.select(instant, digest, F.lit(1).alias("greatest"))
        pages = pages.join(last, on=["instant", "digest"], how="left")
        greatest = F.coalesce("greatest", F.lit(0))
    w = Window.partitionBy(*LISTING, "page").orderBy(F.col("fetched_at").desc(), greatest.desc())
    latest = pages.repartition(*LISTING).withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return _trimmed(latest.select(*key, "error", "n_products", "total"))


def _trimmed(pages: DataFrame) -> DataFrame:
    """Measured pages with running_rows and `kept`.

    Pages are read in ascending order; a failed or empty page stops the
    listing, and the listing ends at the first page whose running product
    count reaches the declared total (a missing total counts as 0).
    """
    # A page without a number cannot come before page 1: nulls sort last.
    w = Window.partitionBy(*LISTING).orderBy(F.col("page").asc_nulls_last())
    upto_now = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    stop = (F.col("error").isNotNull() | (F.col("n_products") == 0)).cast("int")
    pages = pages.withColumn("running_rows", F.sum("n_products").over(upto_now))
    reached = (F.col("running_rows") >= F.coalesce(F.col("total"), F.lit(0))).cast("int")
    pages = pages.withColumn("_stopped", F.max(stop).over(upto_now)).withColumn(
        "_done_before", F.coalesce(F.max(reached).over(before), F.lit(0))
    )
    return pages.withColumn(
        "kept", (F.col("_stopped") == 0) & (F.col("_done_before") == 0)
    ).drop("_stopped", "_done_before")


def trim_pages(payloads: DataFrame) -> DataFrame:
    """The BHX product pages a crawler would have read, one row per kept page."""
    return bhx_page_sizes(payloads).filter("kept").select(
        "run_id", "store_id", "link", "page", "n_products", "running_rows", "total"
    )


def page_completeness(payloads: DataFrame) -> DataFrame:
    """Per BHX product listing: landed pages, kept pages and rows, and whether
    the kept rows cover the declared total of the first kept page."""
    pages = bhx_page_sizes(payloads)
    agg = pages.groupBy(*LISTING).agg(
        F.count_distinct("page").alias("landed_pages"),
        F.count_if("kept").alias("kept_pages"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("n_products"))), F.lit(0)).alias("kept_rows"),
        F.min_by(F.col("total"), F.when(F.col("kept"), F.struct(F.col("page").isNull(), F.col("page")))).alias("total"),
    )
    return agg.select(
        *LISTING,
        F.col("landed_pages").cast("bigint"),
        F.col("kept_pages").cast("bigint"),
        F.col("kept_rows").cast("bigint"),
        "total",
        F.coalesce(F.col("total").isNotNull() & (F.col("kept_rows") >= F.col("total")), F.lit(False)).alias("complete"),
    )


def recrawl_worklist(payloads: DataFrame) -> DataFrame:
    """Every store's link whose latest crawl broke off, with the page to resume from.

    BHX links are read page by page: a crawl is finished when its pages cover the
    declared total or a page without products was reached. WM links have one
    page, which must have landed without an error. `reason` is the error of the
    page to resume from, or 'missing'.
    """
    link = ["chain", "store_id", "link"]
    rows = payloads.filter(F.col("kind").isin("bhx_products", "wm_items") & (F.col("page") >= 1)).dropna(subset=link)
    runs = rows.groupBy(*link, "run_id").agg(F.max("fetched_at").alias("at"))
    latest = runs.groupBy(*link).agg(F.max(F.struct("at", "run_id")).alias("r")).select(*link, "r.run_id", F.col("r.at").alias("last_attempt_at"))
    latest = stage(latest, "latest-crawls")
    # Bodies are read of the runs that are some link's latest.
    rows = with_keys(rows, latest.select("chain", "store_id", "run_id").distinct())

    pages = bhx_page_sizes(rows).join(latest.drop("last_attempt_at"), on=LISTING)
    # Kept pages numbered from 1 without a gap: the first other page is where to resume.
    nth = F.row_number().over(Window.partitionBy(*link, "run_id").orderBy(F.desc("kept"), "page"))
    in_line = F.col("kept") & (F.col("page") == F.col("nth"))
    covered = F.col("kept") & (F.col("running_rows") >= F.coalesce("total", F.lit(0)))
    landed = F.map_from_entries(F.collect_list(F.struct("page", F.coalesce("error", F.lit("")).alias("error"))))
    bhx = pages.withColumn("nth", nth).groupBy(*link, "run_id").agg(
        (F.count_if(in_line) + 1).cast("int").alias("resume_page"), F.max(covered).alias("covered"), landed.alias("landed")
    )
    error = F.col("landed")[F.col("resume_page")]
    bhx = bhx.filter(~F.col("covered") & ~F.coalesce(error == "", F.lit(False))).select(*link, "run_id", "resume_page", F.coalesce(error, F.lit("missing")).alias("reason"))

    items = with_error(of_kind(rows, "wm_items"))
    first = F.when((F.col("page") == 1) & F.col("error").isNotNull(), F.struct("fetched_at", "body"))
    wm = items.groupBy(*link, "run_id").agg(F.max(F.col("error").isNull()).alias("done"), F.max_by("error", first).alias("error"))
    wm = wm.filter("not done").select(*link, "run_id", F.lit(1).alias("resume_page"), F.coalesce("error", F.lit("missing")).alias("reason"))
    return bhx.unionByName(wm).join(latest, on=[*link, "run_id"]).select(*link, "run_id", "resume_page", "reason", "last_attempt_at")


def explode_bhx_products(payloads: DataFrame) -> DataFrame:
    """One row per product element of the kept BHX pages, fields as landed."""
    kept = bhx_product_pages(payloads).filter("kept")
    return kept.select(
        "run_id", "store_id", "link", "page", "fetched_at",
        "province_id", "district_id", "ward_id",
        F.posexplode("j.data.products").alias("pos", "p"),
    ).select(
        "run_id", "store_id", "link", "page", "pos", "fetched_at",
        F.col("p.id").alias("id"),
        F.col("p.name").alias("name"),
        F.col("p.url").alias("url"),
        F.col("p.avatar").alias("avatar"),
        F.col("p.promotionText").alias("promotion_text"),
        F.col("p.unit").alias("unit"),
        F.col("p.netUnitValue").alias("net_unit_value"),
        F.col("p.productPrices").alias("product_prices"),
        F.col("p.lstCampaingInfo").alias("campaigns"),
    )


# --------------------------------------------------------------------------- #
# WM item pages, BHX store lists
# --------------------------------------------------------------------------- #
def explode_wm_items(payloads: DataFrame) -> DataFrame:
    """One row per item element of usable WM item pages, fields as text."""
    pages = latest_per(usable(by_listing(payloads, "wm_items"), "wm_items"), LISTING + ["page"])
    return pages.select(
        "run_id", "store_id", "link", "page", "fetched_at",
        F.posexplode(parse_body("wm_items")["data"]["items"]).alias("pos", "it"),
    ).select(
        "run_id", "store_id", "link", "page", "pos", "fetched_at",
        F.col("it.id").alias("id"),
        F.col("it.sku").alias("sku"),
        F.col("it.name").alias("name"),
        F.col("it.brandName").alias("brand_name"),
        F.col("it.price").alias("price"),
        F.col("it.salePrice").alias("sale_price"),
        F.col("it.uom").alias("uom"),
        F.col("it.quantityPerUnit").alias("quantity_per_unit"),
        F.col("it.mediaUrl").alias("media_url"),
        F.col("it.promotionText").alias("promotion_text"),
    )


def explode_bhx_stores(payloads: DataFrame) -> DataFrame:
    """One row per store element of usable BHX store-list pages."""
    pages = latest_per(usable(payloads, "bhx_stores"), ["run_id", "province_id", "page"])
    return pages.select(
        "run_id", "province_id", "page", "fetched_at",
        F.posexplode(parse_body("bhx_stores")["data"]["stores"]).alias("pos", "s"),
    ).select(
        "run_id", "province_id", "page", "pos", "fetched_at",
        F.col("s.storeId").alias("store_id"),
        F.col("s.wardId").try_cast("bigint").alias("ward_id"),
        F.col("s.districtId").try_cast("bigint").alias("district_id"),
        F.col("s.storeLocation").alias("store_location"),
    )


# --------------------------------------------------------------------------- #
# Listings: quarantine and valid rows
# --------------------------------------------------------------------------- #
def _missing_id(c: Column) -> Column:
    return c.isNull() | utrim(c).isin("", "0")


def bhx_reject_reason() -> Column:
    return (
        F.when(_missing_id(F.col("id")), F.lit("missing_id"))
        .when(is_bad_number("net_unit_value"), F.lit("bad_number"))
    )


def wm_reject_reason() -> Column:
    return (
        F.when(_missing_id(F.col("id")), F.lit("missing_id"))
        .when(is_blank("sku"), F.lit("missing_sku"))
        .when(is_blank("name"), F.lit("blank_name"))
        .when(
            is_bad_number("price") | is_bad_number("sale_price") | is_bad_number("quantity_per_unit"),
            F.lit("bad_number"),
        )
    )


def bhx_listings(payloads: DataFrame) -> DataFrame:
    """BHX product listings with chain and reject reason."""
    return explode_bhx_products(payloads).withColumn("chain", F.lit("BHX")).withColumn(
        "reject_reason", bhx_reject_reason()
    )


def wm_listings(payloads: DataFrame) -> DataFrame:
    """WM item listings with chain and reject reason."""
    return explode_wm_items(payloads).withColumn("chain", F.lit("WM")).withColumn(
        "reject_reason", wm_reject_reason()
    )


LISTING_ID = ["chain", "run_id", "store_id", "link", "page", "pos"]


def quarantine_listings(bhx: DataFrame, wm: DataFrame) -> DataFrame:
    """Listings set aside, each with the first reason that applies."""
    cols = LISTING_ID + ["id", "name", "reject_reason"]
    return (
        bhx.filter(F.col("reject_reason").isNotNull()).select(*cols)
        .unionByName(wm.filter(F.col("reject_reason").isNotNull()).select(*cols))
    )


def valid_listings(bhx: DataFrame, wm: DataFrame) -> DataFrame:
    """Listings that pass validation; with quarantine they partition all listings."""
    cols = LISTING_ID + ["id", "sku", "name"]
    return (
        bhx.filter(F.col("reject_reason").isNull()).withColumn("sku", F.lit(None).cast("string")).select(*cols)
        .unionByName(wm.filter(F.col("reject_reason").isNull()).select(*cols))
    )


def duplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows landed more than once (equal in all columns), with copies.

    Rows are grouped on the plain columns plus a SHA-256 digest and the length
    of the body, so the shuffle carries 40 bytes per row instead of the body;
    nulls group with nulls.
    """
    keys = [c for c in payloads.columns if c != "body"]
    groups = payloads.groupBy(
        *keys, F.sha2(F.col("body"), 256).alias("_digest"), F.length("body").alias("_len")
    ).agg(F.count("*").alias("copies"))
    out_cols = ["run_id", "chain", "kind", "store_id", "link", "page", "fetched_at"]
    return groups.filter("copies > 1").select(*out_cols, F.col("copies").cast("bigint"))
