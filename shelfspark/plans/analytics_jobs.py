"""Analytics jobs over the refreshed catalog and the listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import analytics as A
from shelfspark.operators import taxonomy as X
from shelfspark.operators.learn import predict_categories as predict
from shelfspark.plans.context import Landing
from shelfspark.session import stage


def _refreshed(spark: SparkSession, base_dir: str, *fields: str) -> DataFrame:
    return Landing(spark, base_dir).refreshed_with(*fields)


def store_category_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product count and price range per store and category."""
    return A.store_category_price_stats(_refreshed(spark, base_dir, "price", "sys_price"))


def unit_price_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cheapest products per 100 g or 100 ml per chain and category."""
    return A.unit_price_ranking(_refreshed(spark, base_dir, "name", "price", "unit", "net_unit_value"))


def discount_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deepest real discounts per chain and category."""
    return A.discount_leaders(_refreshed(spark, base_dir, "name", "price", "sys_price"))


def cross_chain_price_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products both chains sell under one English name, with the price gap."""
    return A.cross_chain_price_compare(_refreshed(spark, base_dir, "name_en", "price"))


def store_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """How dear each store is, by the products it shares with others."""
    return A.store_price_index(_refreshed(spark, base_dir, "name_en", "price"))


def equivalent_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The WM product most similar to each BHX product, with the price gap."""
    return A.equivalent_products(_refreshed(spark, base_dir, "name_en", "price", "unit", "net_unit_value"))


def shopping_list_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stores that carry most of a week's basics at the lowest total price."""
    return A.shopping_list_stores(_refreshed(spark, base_dir, "name_en", "price"))


def ngram_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and products per search n-gram."""
    return A.ngram_index(_refreshed(spark, base_dir, "token_ngrams"))


def ngram_product_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 catalog rows for the phrase 'fresh milk'."""
    return A.ngram_product_search(_refreshed(spark, base_dir, "name", "name_en", "token_ngrams"))


def product_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of products sharing an English name."""
    return A.product_identity_clusters(_refreshed(spark, base_dir, "name_en"))


def approx_distinct_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct skus per chain and category."""
    return A.approx_distinct_products(_refreshed(spark, base_dir))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per chain and category."""
    return A.approx_price_quantiles(_refreshed(spark, base_dir, "price"))


def predict_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories learnt from mapped listings' names, predicted for held-out
    listings and for listings under unmapped menu labels."""
    L = Landing(spark, base_dir)
    cols = ["chain", "run_id", "store_id", "link", "page", "pos", "id", "name"]
    # Training and scoring pass over the listings several times, so these are parsed
    # once and written with their categories, or a null where they have none.
    found = [X.categorize_listings(v, L.mapped.filter(F.col("chain") == c), how="left") for v, c in ((L.bhx_valid, "BHX"), (L.wm_valid, "WM"))]
    found = [stage(x.select(*cols, F.col("category").alias("label")), "found-categories") for x in found]
    labelled = found[0].unionByName(found[1]).filter("label is not null")
    nodes = X.menu_nodes(L.bhx_menu, L.wm_tree)
    bhx_nodes = nodes.filter(F.col("chain") == "BHX").select("run_id", "store_id", "link")
    wm_nodes = nodes.filter(F.col("chain") == "WM").select("run_id", "link")
    bhx_t, wm_t = [x.filter("label is null") for x in found]
    bhx_t = bhx_t.join(bhx_nodes, on=["run_id", "store_id", "link"], how="left_semi")
    wm_t = wm_t.join(wm_nodes, on=["run_id", "link"], how="left_semi")
    targets = bhx_t.select(*cols).unionByName(wm_t.select(*cols))
    return predict(labelled, targets)
