"""Shared inputs of one job: tables and the derived frames several jobs use.

A `Landing` reads each table once and builds each derived DataFrame once, so a
plan that uses, say, the BHX listings in two branches references one subtree
and Spark can reuse its shuffle output instead of recomputing it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import catalog as C
from shelfspark.operators import ingest as I
from shelfspark.operators import taxonomy as X
from shelfspark.session import stage
from shelfspark.sources.tables import read_table


class Landing:
    """Tables under `base_dir` and the frames derived from them."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        base_url: str = C.BHX_BASE_URL,
        tz: str = C.LOCAL_TZ,
        tables: dict[str, DataFrame] | None = None,
    ):
        """`tables` replaces named tables, e.g. one micro-batch of payloads
        or the newest catalog snapshot in place of the stored one."""
        self.spark = spark
        self.base_dir = base_dir
        self.base_url = base_url
        self.tz = tz
        self.overrides = dict(tables or {})

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.base_dir, name)

    # ---- tables ---------------------------------------------------------- #
    @cached_property
    def payloads(self) -> DataFrame:
        return self.table("payloads")

    @cached_property
    def taxonomy(self) -> DataFrame:
        return self.table("taxonomy")

    @cached_property
    def glossary(self) -> DataFrame:
        return self.table("glossary")

    @cached_property
    def catalog_base(self) -> DataFrame:
        return self.table("catalog_base")

    @cached_property
    def stores(self) -> DataFrame:
        return self.table("stores")

    @cached_property
    def places(self) -> DataFrame:
        return self.table("places")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("requests")

    # ---- listings -------------------------------------------------------- #
    @cached_property
    def bhx(self) -> DataFrame:
        return I.bhx_listings(self.payloads)

    @cached_property
    def wm(self) -> DataFrame:
        return I.wm_listings(self.payloads)

    def stage_listings(self) -> Landing:
        """Write all listings once, for jobs that also account for those set
        aside: pages are then parsed a single time."""
        self.bhx, self.wm = stage(self.bhx, "bhx-listings"), stage(self.wm, "wm-listings")
        return self

    @cached_property
    def bhx_menu(self) -> DataFrame:
        return X.flatten_bhx_menus(self.payloads)

    @cached_property
    def wm_tree(self) -> DataFrame:
        return X.flatten_wm_categories(self.payloads)

    @cached_property
    def mapped(self) -> DataFrame:
        return X.map_categories(X.menu_nodes(self.bhx_menu, self.wm_tree), self.taxonomy)

    @cached_property
    def bhx_valid(self) -> DataFrame:
        return self.bhx.filter(F.col("reject_reason").isNull())

    @cached_property
    def wm_valid(self) -> DataFrame:
        return self.wm.filter(F.col("reject_reason").isNull())

    @cached_property
    def bhx_categorized(self) -> DataFrame:
        """Valid BHX listings with the category of their menu link (distinct links)."""
        return X.categorize_listings(self.bhx_valid, self.mapped.filter(F.col("chain") == "BHX"))

    @cached_property
    def wm_categorized(self) -> DataFrame:
        """Valid WM listings with the category of their tree slug."""
        return X.categorize_listings(self.wm_valid, self.mapped.filter(F.col("chain") == "WM"))

    # ---- catalog --------------------------------------------------------- #
    @cached_property
    def translator(self) -> C.Translator:
        return C.glossary_translator(self.glossary)

    @cached_property
    def records(self) -> DataFrame:
        """Conformed records of both chains before translation, written once
        to the work folder: translation reads them twice, and the written
        table cuts the lineage back to the payload parse."""
        recs = C.conformed_records(self.bhx_categorized, self.wm_categorized, self.base_url, self.tz)
        return stage(recs, "conformed-records")

    @cached_property
    def bhx_feed(self) -> DataFrame:
        """BHX catalog updates, one per key; failed translations kept as ''."""
        recs = C.bhx_records(C.pick_latest_listing(self.bhx_categorized.withColumn("sku", F.col("id"))), self.base_url)
        recs = stage(recs.withColumn("drop_failed", F.lit(False)), "bhx-records")
        return C.catalog_updates(C.with_translations(recs, self.catalog_base, self.translator))

    @cached_property
    def wm_feed(self) -> DataFrame:
        """WM catalog updates, one per key; failed fresh translations dropped."""
        recs = C.wm_records(C.pick_latest_listing(self.wm_categorized.withColumn("sku", F.col("id"))), self.tz)
        recs = stage(recs.withColumn("drop_failed", F.lit(True)), "wm-records")
        return C.catalog_updates(C.with_translations(recs, self.catalog_base, self.translator))

    @cached_property
    def translated(self) -> DataFrame:
        """The conformed records with English names, also those that fail to get one."""
        return C.with_translations(self.records, self.catalog_base, self.translator)

    @cached_property
    def updates(self) -> DataFrame:
        """This period's catalog updates of both chains, one per key."""
        return C.catalog_updates(self.translated)

    @cached_property
    def refreshed(self) -> DataFrame:
        """The stored catalog with this period's updates merged in (not written)."""
        return C.upsert_catalog(self.catalog_base, self.updates)

    def refreshed_with(self, *fields: str) -> DataFrame:
        """`refreshed` with the catalog key, crawled_at and these fields only."""
        return C.upsert_catalog(self.catalog_base, self.updates, list(fields))
