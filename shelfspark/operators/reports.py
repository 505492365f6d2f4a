"""Per-store exports and crawl reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.ingest import with_error


def project_ingredients(products: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Four-field product rows for the store export, one per listing and menu entry.

    `products` are exploded BHX product rows; `subcategories` the mapped BHX
    menu entries (with URL). No id check and no deduplication: a link listed
    under two entries gives its products twice.
    """
    entries = subcategories.select("run_id", "store_id", "menu_pos", "child_pos", "link", "category")
    j = products.join(entries, on=["run_id", "store_id", "link"], how="inner")
    blank = F.lit("")
    return j.select(
        "run_id", "store_id", "menu_pos", "child_pos", "page", "pos",
        F.coalesce("name", blank).alias("name"), F.coalesce("avatar", blank).alias("image"),
        F.coalesce("unit", blank).alias("unit"), F.coalesce("category", blank).alias("category"),
    )


PRODUCT = ["name", "image", "unit", "category"]


def nest_category_products(ingredients: DataFrame) -> DataFrame:
    """Per store menu and category: products in menu and page order, and their count."""
    item = F.struct(
        F.struct(
            "menu_pos", "child_pos", F.col("page").isNull(), "page", F.col("pos").isNull(), "pos"
        ).alias("o"),
        F.struct(*PRODUCT).alias("p"),
    )
    products = F.transform(F.array_sort(F.collect_list(item)), lambda e: e["p"])
    return ingredients.groupBy("run_id", "store_id", "category").agg(products.alias("products")).select(
        "run_id", "store_id", "category", F.size("products").cast("bigint").alias("product_count"), "products"
    )


def store_export(payloads: DataFrame, menu_rows: DataFrame, subcategories: DataFrame,
                 nested: DataFrame) -> DataFrame:
    """One nested document per BHX store from its latest usable menu's run.

    `menu_rows` are the chosen menus (run_id, store_id, fetched_at and
    location ids), `subcategories` the mapped menu entries with URL and
    `nested` the per-category product lists.
    """
    latest = menu_rows.groupBy("store_id").agg(
        F.max_by(F.struct("run_id", "province_id", "ward_id", "district_id"), F.struct("fetched_at", "run_id")).alias("m")
    ).select("store_id", "m.*")
    run_store = latest.select("run_id", "store_id")
    subs = subcategories.join(run_store, on=["run_id", "store_id"], how="left_semi")
    cats = nested.join(run_store, on=["run_id", "store_id"], how="left_semi")
    first_seen = subs.groupBy("run_id", "store_id", "category").agg(
        F.min(F.struct("menu_pos", "child_pos")).alias("first")
    )
    cats = cats.join(first_seen, on=["run_id", "store_id", "category"], how="left")
    entry = F.struct(F.col("category"), F.struct("product_count", "products"))
    cat_docs = cats.groupBy("run_id", "store_id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("categories"),
        F.sum("product_count").cast("bigint").alias("total_products"),
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("first"), F.col("category")))), lambda e: e["category"]
        ).alias("successful_categories"),
    )
    bad_pages = with_error(payloads.filter(F.col("kind") == "bhx_products")).filter(F.col("error").isNotNull())
    bad_links = bad_pages.join(run_store, on=["run_id", "store_id"], how="left_semi").groupBy(
        "run_id", "store_id", "link"
    ).agg(F.min_by("error", F.struct(F.col("page").isNull(), "page", "error")).alias("error"))
    failed = subs.join(bad_links, on=["run_id", "store_id", "link"], how="inner")
    fail_item = F.struct(
        F.struct("menu_pos", "child_pos").alias("o"),
        F.struct(
            F.col("source_name").alias("vn_name"), F.col("category").alias("eng_name"),
            F.col("link").alias("url"), "parent_menu", "error",
        ).alias("f"),
    )
    failed_docs = failed.groupBy("run_id", "store_id").agg(
        F.transform(F.array_sort(F.collect_list(fail_item)), lambda e: e["f"]).alias("failed_categories")
    )
    exported = payloads.join(run_store, on=["run_id", "store_id"], how="left_semi").groupBy("run_id", "store_id").agg(
        F.max("fetched_at").alias("exported_at")
    )
    doc = latest.join(cat_docs, on=["run_id", "store_id"], how="left").join(
        failed_docs, on=["run_id", "store_id"], how="left"
    ).join(exported, on=["run_id", "store_id"], how="left")
    empty_map = F.create_map().cast("map<string,struct<product_count:bigint,products:array<struct<name:string,image:string,unit:string,category:string>>>>")
    categories = F.coalesce("categories", empty_map)
    failed_t = "array<struct<vn_name:string,eng_name:string,url:string,parent_menu:string,error:string>>"
    summary = F.struct(
        F.coalesce("total_products", F.lit(0)).cast("bigint").alias("total_products"),
        F.size(categories).cast("bigint").alias("categories_count"),
        F.coalesce("successful_categories", F.array().cast("array<string>")).alias("successful_categories"),
        F.coalesce("failed_categories", F.array().cast(failed_t)).alias("failed_categories"),
    )
    return doc.select(
        "store_id", "province_id", "ward_id", "district_id", "exported_at",
        categories.alias("categories"), summary.alias("summary"),
    )


def crawl_run_report(payloads: DataFrame, mapped: DataFrame) -> DataFrame:
    """Per crawl run and store: pages, failures, categories, timing and outcome."""
    rows = with_error(
        payloads.filter(F.col("kind").isin("bhx_products", "wm_items") & F.col("store_id").isNotNull())
    )
    bad = F.col("error").isNotNull()
    per = rows.groupBy("run_id", "chain", "store_id").agg(
        F.count_distinct(F.struct("link", "page")).alias("pages"),
        F.count_distinct(F.when(bad, F.struct("link", "page"))).alias("failed_pages"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("finished_at"),
        F.max(~bad).alias("any_usable"),
        F.min_by(
            "error",
            F.when(bad, F.struct("fetched_at", F.col("link").isNull(), "link", F.col("page").isNull(), "page")),
        ).alias("error"),
    )
    in_run = rows.groupBy("run_id").agg(F.count_distinct("store_id").alias("stores_in_run"))
    bhx_cats = mapped.filter(F.col("chain") == "BHX").groupBy("run_id", "store_id").agg(
        F.count_distinct("category").alias("bhx_categories")
    )
    wm_cats = mapped.filter(F.col("chain") == "WM").groupBy("run_id").agg(
        F.count_distinct("category").alias("wm_categories")
    )
    j = per.join(in_run, on="run_id", how="left").join(bhx_cats, on=["run_id", "store_id"], how="left").join(
        wm_cats, on="run_id", how="left"
    )
    cats = F.when(F.col("chain") == "BHX", F.col("bhx_categories")).otherwise(F.col("wm_categories"))
    elapsed = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return j.select(
        "run_id", "chain", "store_id",
        F.col("pages").cast("bigint"), F.col("failed_pages").cast("bigint"),
        F.coalesce(cats, F.lit(0)).cast("bigint").alias("categories_count"),
        "started_at", "finished_at", elapsed.cast("double").alias("elapsed_seconds"),
        F.when(F.col("any_usable"), F.lit("success")).otherwise(F.lit("failed")).alias("outcome"),
        "error", F.col("stores_in_run").cast("bigint"),
    )


def store_category_coverage(mapped: DataFrame, assortment: DataFrame, latest_runs: DataFrame) -> DataFrame:
    """Per store and category of its latest crawl's menu: products listed now.

    `latest_runs` gives (chain, store_id, run_id) of each store's latest crawl;
    BHX categories come from that store's menu, WM categories from the run's
    tree. Categories the menu offers but the crawl found no products for show
    0 and `empty` true.
    """
    bhx = mapped.filter(F.col("chain") == "BHX").select("chain", "run_id", "store_id", "category").distinct()
    wm = latest_runs.filter(F.col("chain") == "WM").join(
        mapped.filter(F.col("chain") == "WM").select("run_id", "category").distinct(), on="run_id"
    ).select("chain", "run_id", "store_id", "category")
    menu = bhx.join(latest_runs, on=["chain", "run_id", "store_id"], how="left_semi").unionByName(wm)
    counts = assortment.groupBy("chain", "store_id", "category").agg(F.count("*").alias("products"))
    out = menu.join(counts, on=["chain", "store_id", "category"], how="left")
    n = F.coalesce("products", F.lit(0)).cast("bigint")
    return out.select("chain", "store_id", "run_id", "category", n.alias("products"), (n == 0).alias("empty"))


def menu_changes(menu_rows: DataFrame) -> DataFrame:
    """Subcategory links a BHX store added or removed between consecutive menus.

    `menu_rows` are flattened menu entries with (run_id, store_id, fetched_at,
    url, name). Menus are ordered per store by (fetched_at, run_id); each is
    compared with the store's previous menu, so windows stay per store.
    """
    from pyspark.sql import Window

    runs = menu_rows.groupBy("store_id", "run_id").agg(F.max("fetched_at").alias("fetched_at"))
    w = Window.partitionBy("store_id").orderBy("fetched_at", "run_id")
    runs = runs.withColumn("prev_run", F.lag("run_id").over(w))
    links = menu_rows.filter(F.col("url").isNotNull() & (F.col("url") != "")).groupBy("store_id", "run_id", "url").agg(
        F.min_by("name", F.struct("menu_pos", "child_pos")).alias("name")
    )
    now = runs.filter(F.col("prev_run").isNotNull()).join(links, on=["store_id", "run_id"])
    before = runs.filter(F.col("prev_run").isNotNull()).select("store_id", "run_id", "fetched_at", "prev_run").join(
        links.select("store_id", F.col("run_id").alias("prev_run"), "url", F.col("name").alias("prev_name")),
        on=["store_id", "prev_run"],
    )
    added = now.join(before.select("store_id", "run_id", "url"), on=["store_id", "run_id", "url"], how="left_anti").select(
        "store_id", "run_id", "prev_run", "fetched_at", "url", "name", F.lit("added").alias("change")
    )
    removed = before.join(links.select("store_id", "run_id", "url"), on=["store_id", "run_id", "url"], how="left_anti").select(
        "store_id", "run_id", "prev_run", "fetched_at", "url", F.col("prev_name").alias("name"), F.lit("removed").alias("change")
    )
    return added.unionByName(removed)


def request_turnaround(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Per crawl request the run that answered it, its outcome and the wait.

    `requests` are accepted requests, `runs` the rows of the run report. The
    next run of the store to start answers; scheduled requests get no status.
    Requests and runs of a store are merged in time order, so a busy store
    costs a sort, not a row for each request and run.
    """
    asked = requests.filter("task_id is null or not startswith(task_id, 'scheduled_')")
    # Of a redelivered message the earliest copy counts.
    asked = asked.groupBy("msg_id").agg(F.min(F.struct("received_at", "chain", "store_id", "task_id")).alias("r")).select("msg_id", "r.*")
    run = F.struct("run_id", "started_at", "finished_at", "outcome", "error")
    begun = runs.filter("started_at is not null").select("chain", "store_id", F.col("started_at").alias("at"), "run_id", run.alias("run"))
    both = asked.withColumn("at", F.col("received_at")).unionByName(begun, allowMissingColumns=True)
    later_first = Window.partitionBy("chain", "store_id").orderBy(F.desc("at"), F.col("msg_id").isNotNull(), F.desc("run_id"))
    found = both.withColumn("next", F.last("run", ignorenulls=True).over(later_first.rowsBetween(Window.unboundedPreceding, 0)))
    failed = F.col("next.outcome") == "failed"
    wait = (F.unix_micros("next.finished_at") - F.unix_micros("received_at")) / 1e6
    return found.filter("msg_id is not null").select(
        "msg_id", "task_id", "chain", "store_id", "received_at",
        F.when(F.col("next").isNull(), "waiting").when(failed, "failed").otherwise("completed").alias("status"),
        "next.run_id", "next.started_at", "next.finished_at", F.when(failed, F.col("next.error")).alias("error"), wait.alias("wait_seconds"),
    )


def assortment_changes(listings: DataFrame, complete: DataFrame) -> DataFrame:
    """Products that appeared on or vanished from a category page between two
    crawls of it in a row.

    `listings`: all listings of both chains, with reject_reason. `complete`: the
    (run_id, store_id, link) of BHX crawls that cover their declared total;
    other BHX crawls are passed over. Every WM crawl with an item counts.
    """
    page = ["chain", "store_id", "link"]
    rows = listings.dropna(subset=["run_id", *page])
    bhx = rows.filter("chain = 'BHX'").join(complete, on=["run_id", "store_id", "link"], how="left_semi")
    rows = bhx.select(*rows.columns).unionByName(rows.filter("chain = 'WM'"))
    line = Window.partitionBy(*page).orderBy("crawled_at", "run_id")
    crawls = rows.groupBy(*page, "run_id").agg(F.max("fetched_at").alias("crawled_at"))
    crawl = F.struct("run_id", "crawled_at")
    crawls = crawls.select(*page, "run_id", crawl.alias("crawl"), F.row_number().over(line).alias("n"), F.lag(crawl).over(line).alias("before"), F.lead(crawl).over(line).alias("after"))

    # A product's crawls on a page, in order: where one is missing in between, it had vanished.
    found = rows.filter("reject_reason is null").select(*page, "run_id", F.col("id").alias("sku")).distinct().join(crawls, on=[*page, "run_id"])
    own = Window.partitionBy(*page, "sku").orderBy("n")
    found = found.withColumns({"last_n": F.lag("n").over(own), "next_n": F.lead("n").over(own)})
    is_new = F.col("before").isNotNull() & ~F.col("last_n").eqNullSafe(F.col("n") - 1)
    is_gone = F.col("after").isNotNull() & ~F.col("next_n").eqNullSafe(F.col("n") + 1)

    def change(kind: str, later: str, earlier: str) -> Column:
        return F.struct(F.lit(kind).alias("change"), F.col(f"{later}.run_id").alias("run_id"), F.col(f"{later}.crawled_at").alias("crawled_at"), F.col(f"{earlier}.run_id").alias("previous_run_id"))

    changes = F.array_compact(F.array(F.when(is_new, change("added", "crawl", "before")), F.when(is_gone, change("removed", "after", "crawl"))))
    return found.select(*page, "sku", F.explode(changes).alias("c")).select(*page, "c.run_id", "sku", "c.change", "c.crawled_at", "c.previous_run_id")
