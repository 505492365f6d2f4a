"""Jobs over store lists, the store master and map listings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import matching as M
from shelfspark.operators import stores as S
from shelfspark.operators.catalog import union_feeds
from shelfspark.plans.context import Landing
from shelfspark.session import new_run_dir
from shelfspark.sources.sinks import read_json, write_json, write_snapshot
from shelfspark.sources.schemas import PLACE_DOCUMENT, STORE_DOCUMENT, STORE_FIELDS
from shelfspark.sources.tables import read_documents


def flatten_wm_branches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active WM stores of the default provinces from the branch lists."""
    return S.flatten_wm_branches(Landing(spark, base_dir).payloads).select(
        "run_id", "district_pos", "ward_pos", "store_pos", "store_code", "store_name", "address", "province_code"
    )


def branch_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store codes added to or removed from consecutive WM branch lists."""
    return S.branch_changes(Landing(spark, base_dir).payloads)


def stores_in_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """BHX stores of the province chosen by name, per run."""
    return S.stores_in_province(Landing(spark, base_dir).payloads)


def store_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """One store dimension for both chains from landed store and branch lists."""
    return S.store_directory(Landing(spark, base_dir).payloads)


def flatten_store_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store master with object ids unwrapped."""
    return S.flatten_store_master(Landing(spark, base_dir).stores)


def stores_of_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores of each chain family with their match title."""
    return S.stores_of_chain(Landing(spark, base_dir).stores)


def scheduled_store_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first three stores of each chain family a scheduled run would crawl."""
    return S.scheduled_store_sample(Landing(spark, base_dir).stores)


def split_store_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store labels split into name and cleaned location."""
    return S.split_store_labels(Landing(spark, base_dir).stores)


def filter_places_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map listings of the default city, without unused fields."""
    return M.filter_places_by_city(Landing(spark, base_dir).places)


def normalize_store_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match keys of store and place titles."""
    L = Landing(spark, base_dir)
    return M.normalize_store_titles(L.stores, L.places)


def dedupe_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """One map listing per chain and normalized title."""
    return M.dedupe_places(M.filter_places_by_city(Landing(spark, base_dir).places))


def _pairs(L: Landing, approximate: bool = False) -> DataFrame:
    deduped = M.dedupe_places(M.filter_places_by_city(L.places))
    return M.title_similarity_pairs(L.stores, deduped, approximate=approximate)


def title_similarity_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """All store and place title pairs of a chain scoring above 0.5."""
    return _pairs(Landing(spark, base_dir))


def approx_title_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title pairs above 0.5 found from a shorter candidate prefix; exact scores."""
    return _pairs(Landing(spark, base_dir), approximate=True)


def best_place_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best-scoring map listing of each store."""
    return M.best_place_match(_pairs(Landing(spark, base_dir)))


def _rated(L: Landing, family: str) -> DataFrame:
    return M.rate_stores(L.stores, L.places, family)


def _rate_and_write(spark: SparkSession, base_dir: str, family: str) -> DataFrame:
    L = Landing(spark, base_dir)
    rated = _rated(L, family)
    path = os.path.join(new_run_dir(spark, f"rated-{family.lower()}"), "stores")
    write_json(rated, path)
    return spark.read.schema(rated.schema).json(path)


def rate_bhx_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """BHX stores with the rating fields of their best-matching map listing,
    written as JSON."""
    return _rate_and_write(spark, base_dir, "BHX")


def rate_wm_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """WM stores with the rating fields of their best-matching map listing,
    written as JSON."""
    return _rate_and_write(spark, base_dir, "WM")


def rate_stores_from_dumps(spark: SparkSession, stores_path: str, places_paths: dict[str, str], out_path: str) -> DataFrame:
    """Rate the stores of both chains from JSON dumps alone.

    `stores_path` holds the store master, `places_paths` each chain's map listings in
    the order in which they were found. Writes the rated stores as JSON Lines
    to the new folder `out_path` and returns them as read back.
    """
    stores = read_documents(spark, stores_path, STORE_DOCUMENT).drop("file", "pos")
    places = [read_documents(spark, path, PLACE_DOCUMENT).drop("file").withColumn("chain", F.lit(chain)) for chain, path in places_paths.items()]
    rated = union_feeds(*[M.rate_stores(stores, p, chain) for p, chain in zip(places, places_paths)]).drop("place_pos")
    write_json(rated, out_path)
    return read_json(spark, out_path, rated.schema)


def _updated(L: Landing) -> DataFrame:
    return M.update_store_ratings(L.stores, _rated(L, "BHX"), _rated(L, "WM"))


def update_store_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store master with matched ratings written back, as a new snapshot."""
    L = Landing(spark, base_dir)
    path = os.path.join(new_run_dir(spark, "store-master"), "stores")
    write_snapshot(_updated(L).select("_id", *STORE_FIELDS), path)
    return spark.read.parquet(path)


def enrichment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per chain family: places and stores kept, matched and updated."""
    L = Landing(spark, base_dir)
    bhx, wm = _rated(L, "BHX"), _rated(L, "WM")
    return M.enrichment_counts(L.stores, L.places, bhx, wm, M.update_store_ratings(L.stores, bhx, wm))


def top_rated_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three best-rated stores of each family per district."""
    return M.top_rated_stores(_updated(Landing(spark, base_dir)))
