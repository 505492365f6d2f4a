"""Analytics over the refreshed catalog: prices, search n-grams, product
identities and approximate summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.similarity import jaccard_pairs
from shelfspark.functions.text import name_ngrams, tokenize, utrim
from shelfspark.operators.graph import connected_components
from shelfspark.session import stage


def store_category_price_stats(catalog: DataFrame) -> DataFrame:
    """Per store and category: products, priced products, price range, discounted."""
    p = F.col("price")
    return catalog.groupBy("chain", "store_id", "category").agg(
        F.count("*").cast("bigint").alias("products"),
        F.count(p).cast("bigint").alias("priced"),
        F.min(p).alias("min_price"), F.avg(p).alias("avg_price"), F.max(p).alias("max_price"),
        F.count_if(p.isNotNull() & F.col("sys_price").isNotNull() & (p < F.col("sys_price"))).cast("bigint").alias("discounted"),
    )


def _top_k(df: DataFrame, part: list[str], order: list, k: int) -> DataFrame:
    """Rows ranked 1..k per group; Spark limits each group before the shuffle."""
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def unit_price_ranking(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k cheapest products per 100 g or 100 ml in each chain and category."""
    rows = catalog.filter(
        F.col("unit").isin("g", "ml") & (F.col("price") > 0) & (F.col("net_unit_value") > 0)
    ).withColumn("unit_price", F.col("price") / F.col("net_unit_value") * 100)
    order = [F.col("unit_price"), F.col("store_id").asc_nulls_last(), F.col("sku").asc_nulls_last()]
    top = _top_k(rows, ["chain", "category", "unit"], order, k)
    return top.select(
        "chain", "category", "unit", "rank", "store_id", "sku", "name", "price", "net_unit_value", "unit_price"
    )


def discount_leaders(catalog: DataFrame, k: int = 5) -> DataFrame:
    """The k deepest real discounts (recomputed from the two prices) per chain and category."""
    rows = catalog.filter(
        (F.col("sys_price") > 0) & (F.col("price") > 0) & (F.col("price") < F.col("sys_price"))
    ).withColumn("discount", (F.col("sys_price") - F.col("price")) / F.col("sys_price") * 100)
    order = [F.col("discount").desc(), F.col("store_id").asc_nulls_last(), F.col("sku").asc_nulls_last()]
    top = _top_k(rows, ["chain", "category"], order, k)
    return top.select("chain", "category", "rank", "store_id", "sku", "name", "price", "sys_price", "discount")


def store_price_index(catalog: DataFrame) -> DataFrame:
    """How dear each store is: 100 times the mean ratio of its price to the mean
    price over all stores, for the products it shares with at least one other.

    A product is a category and English name, a store's price for it the lowest
    of its rows. `cheapest` counts the products no other store sells for less.
    """
    rows = catalog.filter((F.col("price") > 0) & (utrim("name_en") != ""))
    prices = rows.groupBy("category", F.lower(utrim("name_en")).alias("match_name"), "chain", "store_id").agg(F.min("price").alias("price"))
    # One row for each store that sells the product.
    product = Window.partitionBy("category", "match_name")
    prices = prices.withColumns({"sold_by": F.count("*").over(product), "mean": F.avg("price").over(product), "least": F.min("price").over(product)})
    return prices.filter("sold_by > 1").groupBy("chain", "store_id").agg(
        F.count("*").alias("products"), F.count_if(F.col("price") == F.col("least")).alias("cheapest"),
        (100 * F.avg(F.col("price") / F.col("mean"))).alias("price_index"),
    )


def cross_chain_price_compare(catalog: DataFrame) -> DataFrame:
    """Products both chains sell under the same English name and category."""
    rows = catalog.filter((F.col("price") > 0) & (utrim("name_en") != "")).withColumn(
        "match_name", F.lower(utrim("name_en"))
    )
    bhx, wm = F.col("chain") == "BHX", F.col("chain") == "WM"
    agg = rows.groupBy("category", "match_name").agg(
        F.min(F.when(bhx, F.col("price"))).alias("bhx_min_price"),
        F.min(F.when(wm, F.col("price"))).alias("wm_min_price"),
        F.count_distinct(F.when(bhx, F.col("store_id"))).cast("bigint").alias("bhx_stores"),
        F.count_distinct(F.when(wm, F.col("store_id"))).cast("bigint").alias("wm_stores"),
    )
    both = agg.filter(F.col("bhx_min_price").isNotNull() & F.col("wm_min_price").isNotNull())
    return both.withColumn(
        "gap_pct", (F.col("wm_min_price") - F.col("bhx_min_price")) / F.col("bhx_min_price") * 100
    )


def equivalent_products(catalog: DataFrame) -> DataFrame:
    """For each BHX product the WM product with the most similar English name, of
    the same category and pack size, with both prices and the gap in percent.

    Names are compared by their distinct character bigrams and must share more
    than half of them; ties go to the least WM sku. A product is a category and
    sku over all stores. Its price is the least among its rows whose pack size the
    other product has too. Each distinct name of a pack size is compared once,
    whatever the number of stores and products that carry it.
    """
    pack = ["category", "unit", "net_unit_value"]
    rows = catalog.filter("price > 0").dropna(subset=pack)
    # One row per product, pack size and name: prices, names and pairs all come from it.
    rows = stage(rows.groupBy("chain", *pack, "sku", "name_en").agg(F.min("price").alias("price")), "offers")
    bhx, wm = rows.filter("chain = 'BHX'"), rows.filter("chain = 'WM'")

    def named(names: DataFrame, side: str) -> DataFrame:
        return names.select(*pack, F.col("name_en").alias(side), F.array_distinct(name_ngrams("name_en")).alias("elements"))

    # Of the WM products that share a name, only the least sku can be chosen.
    wm_names = wm.groupBy(*pack, "name_en").agg(F.min("sku").alias("wm_sku"))
    pairs = jaccard_pairs(named(bhx.select(*pack, "name_en").distinct(), "a"), named(wm_names, "b"), pack)
    pairs = pairs.join(wm_names.withColumnRenamed("name_en", "b"), on=[*pack, "b"])
    choice = F.min(F.struct((-F.col("score")).alias("score"), "wm_sku")).alias("best")
    per_name = pairs.groupBy(*pack, F.col("a").alias("name_en")).agg(choice)
    best = bhx.join(per_name, on=[*pack, "name_en"]).groupBy("category", F.col("sku").alias("bhx_sku")).agg(F.min("best").alias("best"))
    best = best.select("category", "bhx_sku", "best.wm_sku", (-F.col("best.score")).alias("score"))

    def least(offers: DataFrame, chain: str) -> DataFrame:
        return offers.groupBy(*pack, F.col("sku").alias(f"{chain}_sku")).agg(F.min("price").alias(f"{chain}_price"))

    priced = best.join(least(bhx, "bhx"), on=["category", "bhx_sku"]).join(least(wm, "wm"), on=[*pack, "wm_sku"])
    prices = [F.min(c).alias(c) for c in ("bhx_price", "wm_price")]
    return priced.groupBy("category", "bhx_sku", "wm_sku", "score").agg(*prices).withColumn(
        "gap_pct", (F.col("wm_price") - F.col("bhx_price")) / F.col("bhx_price") * 100
    )


#: A week's basics, in the words that product names use.
SHOPPING_LIST = ("fresh milk", "chicken egg", "pork", "fish", "rice")


def shopping_list_stores(catalog: DataFrame, items: Sequence[str] = SHOPPING_LIST) -> DataFrame:
    """Stores ranked by how many of the listed items they carry, then by the total
    price of the cheapest product for each, with these products.

    A product offers an item when its English name has all the item's search
    words, in any order. Items that repeat another's words count once, and
    items without a search word not at all.
    """
    if not items:
        raise ValueError("the shopping list is empty")
    wanted = {frozenset(w for w in i.lower().split() if len(w) > 1): i for i in reversed(items)}
    lists = [F.struct(F.lit(i).alias("item"), tokenize(F.lit(i)).alias("words")) for i in wanted.values()]
    words = tokenize("name_en")
    offered = F.filter(F.array(*lists), lambda i: (F.size(i["words"]) > 0) & (F.size(F.array_except(i["words"], words)) == 0))
    store = ["chain", "store_id"]
    rows = catalog.filter("price > 0 and store_id is not null").select(*store, "price", "sku", "category", "name_en", F.explode(offered).alias("i"))
    picks = rows.groupBy(*store, "i.item").agg(F.min(F.struct("price", "sku", "category", "name_en")).alias("pick"))
    stores = picks.groupBy(*store).agg(F.count("*").alias("items_found"), F.sum("pick.price").alias("total_price"))
    # Stores are numbered among those with as many items, after all stores with more.
    sizes = stores.groupBy("items_found").agg(F.count("*").alias("n"))
    more = sizes.select("items_found", F.coalesce(F.sum("n").over(Window.orderBy(F.desc("items_found")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ahead"))
    place = F.row_number().over(Window.partitionBy("items_found").orderBy("total_price", *store))
    ranked = stores.withColumn("place", place).join(more, on="items_found").withColumn("rank", (F.col("ahead") + F.col("place")).cast("int"))
    return picks.join(ranked, on=store).select(
        "rank", *store, "item", "pick.category", "pick.sku", "pick.name_en", "pick.price", "items_found", "total_price"
    )


def ngram_index(catalog: DataFrame) -> DataFrame:
    """Inverted index: per search n-gram, the rows and products carrying it."""
    grams = catalog.select("chain", "sku", F.explode(F.array_distinct("token_ngrams")).alias("ngram"))
    # Two plain aggregations (per product, then per n-gram) instead of a
    # distinct count, so both combine map-side before their shuffles.
    per_product = grams.groupBy("ngram", "chain", "sku").agg(F.count("*").alias("n"))
    return per_product.groupBy("ngram").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("*").cast("bigint").alias("products"),
        F.array_sort(F.collect_set("chain")).alias("chains"),
    )


def ngram_product_search(catalog: DataFrame, q: str = "fresh milk", k: int = 20) -> DataFrame:
    """Top-k catalog rows by Jaccard overlap of the query's bigrams with the
    row's distinct search n-grams. The global top-k is taken per partition
    first and merged (no full sort)."""
    query = F.array_distinct(name_ngrams(F.lit(q), 2))
    grams = F.array_distinct(F.coalesce("token_ngrams", F.array().cast("array<string>")))
    inter = F.size(F.array_intersect(grams, query))
    union = F.size(F.array_union(grams, query))
    scored = catalog.withColumn("score", F.when(union > 0, inter / union).otherwise(F.lit(0.0))).filter("score > 0")
    order = [F.col("score").desc()] + [F.col(c).asc_nulls_last() for c in ("chain", "store_id", "sku", "category")]
    top = scored.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "chain", "category", "store_id", "sku", "name", "name_en", "score"
    )


def product_identity_clusters(catalog: DataFrame) -> DataFrame:
    """Connected components of products (chain, sku) linked by a shared English name.

    Each name links its products to the least of them, which connects them with
    one link each. cluster_id is the least 'chain|sku' of the component.
    """
    node = F.concat_ws("|", "chain", "sku")
    named = catalog.select(node.alias("node"), F.lower(utrim("name_en")).alias("key")).distinct()
    named = stage(named, "named-products")
    first = named.filter("key <> ''").groupBy("key").agg(F.min("node").alias("a"))
    found = connected_components(named.join(first, "key").select("a", F.col("node").alias("b")))
    labels = named.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("component", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count("*").cast("bigint").alias("cluster_size"))
    return labels.join(sizes, on="label").select(
        F.substring_index("node", "|", 1).alias("chain"),
        F.expr("substring(node, instr(node, '|') + 1)").alias("sku"),
        F.col("label").alias("cluster_id"), "cluster_size",
    )


def approx_distinct_products(catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct skus per chain and category."""
    return catalog.groupBy("chain", "category").agg(
        F.approx_count_distinct("sku", rsd).cast("double").alias("approx_skus")
    )


def approx_price_quantiles(catalog: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile price per chain and category
    (rank error about 1/accuracy), with the exact count of priced rows."""
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return catalog.filter(F.col("price").isNotNull()).groupBy("chain", "category").agg(
        F.count("*").cast("bigint").alias("n"), q.alias("q")
    ).select("chain", "category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
