"""Menus, category trees and the shared English taxonomy.

BHX stores each publish a two-level menu; WM publishes one category tree per
run. Labels are mapped to the shared taxonomy by exact text, and each product
listing takes the category of the menu link it was fetched from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.text import utrim
from shelfspark.operators.ingest import latest_per, usable
from shelfspark.sources.tables import parse_body


def flatten_bhx_menus(payloads: DataFrame, require_url: bool = False) -> DataFrame:
    """One row per menu subcategory of each BHX store's menu per run.

    Uses the latest usable menu of each (run_id, store_id). Parent menus give
    no row of their own. With `require_url`, children without a URL drop out.
    Store location ids and the fetch time of the menu are carried along.
    """
    menus = latest_per(usable(payloads, "bhx_menus"), ["run_id", "store_id"])
    rows = menus.select(
        "run_id", "store_id", "province_id", "ward_id", "district_id", "fetched_at",
        F.posexplode(parse_body("bhx_menus")["data"]["menus"]).alias("menu_pos", "m"),
    ).select(
        "run_id", "store_id", "province_id", "ward_id", "district_id", "fetched_at", "menu_pos",
        F.col("m.name").alias("parent_menu"),
        F.posexplode("m.childrens").alias("child_pos", "c"),
    ).select(
        "run_id", "store_id", "menu_pos", "child_pos", "parent_menu",
        F.col("c.name").alias("name"), F.col("c.url").alias("url"),
        "province_id", "ward_id", "district_id", "fetched_at",
    )
    if require_url:
        rows = rows.filter(F.col("url").isNotNull() & (F.col("url") != ""))
    return rows


def flatten_wm_categories(payloads: DataFrame) -> DataFrame:
    """One row per top node and per first-level child of each WM category tree
    that has a slug; deeper levels are ignored.

    Each tree element becomes one array holding its top node and its children
    (child_pos null for the top node), exploded once.
    """
    trees = usable(payloads, "wm_categories").dropDuplicates()
    nodes = trees.select(
        "run_id", F.posexplode(parse_body("wm_categories")["data"]).alias("node_pos", "n")
    )

    def node(p, child_pos, parent_name):
        return F.struct(
            child_pos.cast("int").alias("child_pos"), p["name"].alias("name"), p["code"].alias("code"),
            p["seoName"].alias("seo_name"), parent_name.cast("string").alias("parent_name"),
        )

    top = node(F.col("n.parent"), F.lit(None), F.lit(None))
    kids = F.transform(
        F.coalesce(F.col("n.lstChild"), F.array()),
        lambda c, i: node(c["parent"], i, F.col("n.parent.name")),
    )
    out = nodes.select("run_id", "node_pos", F.explode(F.concat(F.array(top), kids)).alias("x"))
    return out.filter(F.col("x.seo_name").isNotNull() & (F.col("x.seo_name") != "")).select(
        "run_id", F.col("node_pos").cast("int"), "x.child_pos", "x.name", "x.code", "x.seo_name", "x.parent_name",
    )


def bhx_menu_nodes(bhx_menu: DataFrame) -> DataFrame:
    """BHX menu entries as taxonomy nodes: link is the entry URL."""
    return bhx_menu.select(
        F.lit("BHX").alias("chain"), "run_id", "store_id",
        F.col("menu_pos").cast("int"), F.col("child_pos").cast("int"),
        F.col("url").alias("link"), F.col("name").alias("source_name"), "parent_menu",
    )


def wm_tree_nodes(wm_tree: DataFrame) -> DataFrame:
    """WM tree nodes as taxonomy nodes: link is the slug, no store."""
    return wm_tree.select(
        F.lit("WM").alias("chain"), "run_id", F.lit(None).cast("string").alias("store_id"),
        F.col("node_pos").alias("menu_pos"), "child_pos",
        F.col("seo_name").alias("link"), F.col("name").alias("source_name"),
        F.col("parent_name").alias("parent_menu"),
    )


def menu_nodes(bhx_menu: DataFrame, wm_tree: DataFrame) -> DataFrame:
    """Menu entries of both chains in one shape: chain, run, store, position,
    link (BHX url or WM slug), label and parent label."""
    return bhx_menu_nodes(bhx_menu).unionByName(wm_tree_nodes(wm_tree))


def map_categories(nodes: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Inner join of menu nodes with the taxonomy on chain and exact label."""
    tax = taxonomy.select("chain", "source_name", "category")
    return nodes.join(tax, on=["chain", "source_name"], how="inner").select(
        "chain", "run_id", "store_id", "menu_pos", "child_pos", "link",
        "source_name", "category", "parent_menu",
    )


def map_menu_categories(payloads: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Menu and tree labels of both chains mapped to the English category."""
    return map_categories(menu_nodes(flatten_bhx_menus(payloads), flatten_wm_categories(payloads)), taxonomy)


def categorize_listings(listings: DataFrame, mapped: DataFrame, distinct_links: bool = True, how: str = "inner") -> DataFrame:
    """Give each listing the category of every mapped menu entry of its link.

    BHX listings match on (run_id, store_id, link) of their store's menu; WM
    listings on (run_id, link) of the run's tree. With `distinct_links` a link
    listed twice under one category yields its listings once; without it, once
    per menu entry. Unmatched listings drop out, or with `how` "left" stay with
    a null category. All listing columns are kept.
    """
    bhx_m = mapped.filter(F.col("chain") == "BHX").select(
        "run_id", "store_id", "link", "category", "menu_pos", "child_pos"
    )
    wm_m = mapped.filter(F.col("chain") == "WM").select("run_id", "link", "category", "menu_pos", "child_pos")
    if distinct_links:
        bhx_m = bhx_m.select("run_id", "store_id", "link", "category").distinct()
        wm_m = wm_m.select("run_id", "link", "category").distinct()
    bhx = listings.filter(F.col("chain") == "BHX").join(bhx_m, on=["run_id", "store_id", "link"], how=how)
    wm = listings.filter(F.col("chain") == "WM").join(wm_m, on=["run_id", "link"], how=how)
    return bhx.unionByName(wm)


def category_links(mapped: DataFrame) -> DataFrame:
    """The distinct non-empty links of each category in each BHX store menu,
    sorted by code point, with their count."""
    bhx = mapped.filter(F.col("chain") == "BHX")
    links = F.array_sort(F.collect_set(F.when(F.col("link") != "", F.col("link"))))
    return bhx.groupBy("run_id", "store_id", "category").agg(links.alias("links")).select(
        "run_id", "store_id", "category", "links", F.size("links").cast("bigint").alias("n_links")
    )


def menu_subcategories(payloads: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per BHX store menu and category: subcategories in menu order, duplicates
    kept (menu entries without a URL are left out)."""
    nodes = bhx_menu_nodes(flatten_bhx_menus(payloads, require_url=True))
    mapped = map_categories(nodes, taxonomy)
    entry = F.struct(
        F.col("menu_pos"), F.col("child_pos"),
        F.struct(F.col("source_name").alias("name"), F.col("link").alias("url"), "parent_menu").alias("s"),
    )
    subs = F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["s"])
    return mapped.groupBy("run_id", "store_id", "category").agg(subs.alias("subcategories")).select(
        "run_id", "store_id", "category", "subcategories",
        F.size("subcategories").cast("bigint").alias("n_subcategories"),
    )


def unmapped_labels(payloads: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Labels with no exact taxonomy match: how widely they occur and the
    category of a label equal after trimming and lower-casing, if any."""
    nodes = menu_nodes(flatten_bhx_menus(payloads), flatten_wm_categories(payloads))
    tax = taxonomy.select("chain", "source_name", "category")
    missing = nodes.join(tax.select("chain", "source_name"), on=["chain", "source_name"], how="left_anti")
    counts = missing.groupBy("chain", "source_name").agg(
        F.countDistinct("run_id").alias("runs"), F.countDistinct("store_id").alias("stores")
    )
    loose = tax.select(
        "chain", F.lower(utrim("source_name")).alias("loose"), "category"
    ).groupBy("chain", "loose").agg(F.min("category").alias("near_category"))
    return counts.withColumn("loose", F.lower(utrim("source_name"))).join(
        loose, on=["chain", "loose"], how="left"
    ).select(
        "chain", "source_name", F.col("runs").cast("bigint"), F.col("stores").cast("bigint"), "near_category"
    )
