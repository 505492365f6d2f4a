"""Store lists, branch lists and the store master.

BHX publishes provinces and paged store lists; WM publishes branch lists
nested by district and ward. These jobs flatten them into store dimensions,
select the stores a crawl would use, and read the store master dump.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.text import is_blank, split_label, utrim
from shelfspark.operators.ingest import explode_bhx_stores, latest_per, usable
from shelfspark.sources.schemas import STORE_FIELDS
from shelfspark.sources.tables import parse_body


# --------------------------------------------------------------------------- #
# WM branch lists
# --------------------------------------------------------------------------- #
def branch_stores(payloads: DataFrame) -> DataFrame:
    """Every store element of usable WM branch lists (exact repeats once), any
    province and status, with its list's run, fetch time and position."""
    lists = usable(payloads, "wm_branches").dropDuplicates()
    return lists.select(
        "run_id", "fetched_at",
        F.posexplode(parse_body("wm_branches")["data"]).alias("district_pos", "d"),
    ).select(
        "run_id", "fetched_at", "district_pos", F.posexplode("d.wardStores").alias("ward_pos", "w")
    ).select(
        "run_id", "fetched_at", "district_pos", "ward_pos", F.posexplode("w.stores").alias("store_pos", "s")
    ).select(
        "run_id", "fetched_at",
        F.col("district_pos").cast("int"), F.col("ward_pos").cast("int"), F.col("store_pos").cast("int"),
        F.col("s.storeCode").alias("store_code"), F.col("s.storeName").alias("store_name"),
        F.col("s.officeAddress").alias("address"), F.col("s.provinceCode").alias("province_code"),
        F.col("s.activeStatus").alias("active_status"),
    )


def flatten_wm_branches(payloads: DataFrame, provinces: list[str] | None = None) -> DataFrame:
    """Active stores of the chosen provinces (default HCM) from WM branch lists.

    A store is active when its status is null, missing, '' or blank.
    """
    provinces = provinces or ["HCM"]
    return branch_stores(payloads).filter(
        F.col("province_code").isin(*provinces) & is_blank("active_status")
    ).drop("active_status")


def branch_changes(payloads: DataFrame) -> DataFrame:
    """Store codes that became active or dropped out between consecutive lists.

    Lists are ordered by (fetched_at, run_id). Each list's active set is
    compared with the previous list's by an outer join on (list index, code)
    against the previous index, so no list is ever collected whole.
    """
    stores = branch_stores(payloads)
    # From the landed rows: a list without stores counts as one, too.
    lists = usable(payloads, "wm_branches").select("run_id", "fetched_at").distinct()
    order = Window.orderBy("fetched_at", "run_id")
    # The list of lists is one row per landed branch list, small by nature.
    lists = lists.withColumn("idx", F.row_number().over(order))
    active = (
        stores.filter(is_blank("active_status") & F.col("store_code").isNotNull())
        .select("run_id", "fetched_at", "store_code").distinct()
        .join(lists, on=["run_id", "fetched_at"])
    )
    now = active.select("idx", "store_code", F.lit(True).alias("now"))
    before = active.select((F.col("idx") + 1).alias("idx"), "store_code", F.lit(True).alias("before"))
    diff = now.join(before, on=["idx", "store_code"], how="full")
    change = F.when(F.col("now").isNull(), F.lit("removed")).when(F.col("before").isNull(), F.lit("added"))
    out = diff.withColumn("change", change).filter(F.col("change").isNotNull())
    return out.join(lists.filter(F.col("idx") > 1), on="idx", how="inner").select(
        "run_id", "fetched_at", "store_code", "change"
    )


# --------------------------------------------------------------------------- #
# BHX provinces and store lists
# --------------------------------------------------------------------------- #
def stores_in_province(payloads: DataFrame, name: str = "TP. Hồ Chí Minh") -> DataFrame:
    """BHX stores listed for the first province whose trimmed name is `name`, per run."""
    prov = latest_per(usable(payloads, "bhx_provinces"), ["run_id"])
    entries = prov.select(
        "run_id", F.posexplode(parse_body("bhx_provinces")["data"]["provinces"]).alias("i", "p")
    ).filter(utrim(F.col("p.name")) == name)
    chosen = entries.groupBy("run_id").agg(F.min_by(F.col("p.id"), F.col("i")).alias("pid")).select(
        "run_id", F.col("pid").try_cast("bigint").alias("province_id")
    )
    listed = explode_bhx_stores(payloads).join(chosen, on=["run_id", "province_id"], how="inner")
    first = listed.groupBy("run_id", "store_id").agg(
        F.min_by(F.struct("province_id", "ward_id", "district_id", "store_location"), F.struct("page", "pos")).alias("s")
    )
    return first.select(
        "run_id", F.col("s.province_id").alias("province_id"), "store_id",
        F.col("s.ward_id").alias("ward_id"), F.col("s.district_id").alias("district_id"),
        F.col("s.store_location").alias("store_location"),
    )


def resolve_wm_stores(wanted: DataFrame, payloads: DataFrame, provinces: list[str] | None = None) -> DataFrame:
    """Look up wanted WM store codes (`store_id`) among the active branches.

    Name and address come from the latest list holding the code, at its first
    position there; codes not found get nulls.
    """
    br = flatten_wm_branches(payloads, provinces)
    order = F.struct(
        F.col("fetched_at"), F.col("run_id"),
        -F.col("district_pos"), -F.col("ward_pos"), -F.col("store_pos"),
    )
    best = br.groupBy("store_code").agg(F.max_by(F.struct("store_name", "address"), order).alias("b")).select(
        F.col("store_code").alias("store_id"), F.col("b.store_name").alias("store_name"),
        F.col("b.address").alias("address"), F.lit(True).alias("found"),
    )
    w = wanted.select("store_id").distinct()
    return w.join(best, on="store_id", how="left").select(
        "store_id", F.coalesce("found", F.lit(False)).alias("found"), "store_name", "address"
    )


def store_directory(payloads: DataFrame) -> DataFrame:
    """One row per (chain, store_id) from BHX store lists and WM branch lists:
    first and last sighting, runs, and location of the latest sighting."""
    bhx = explode_bhx_stores(payloads).select(
        F.lit("BHX").alias("chain"), "store_id", "run_id", "fetched_at",
        F.col("province_id").cast("string").alias("province"), "district_id", "ward_id",
        F.col("store_location").alias("address"),
        F.struct(F.col("page").alias("p1"), F.col("pos").alias("p2"), F.lit(0).alias("p3")).alias("position"),
    )
    wm = branch_stores(payloads).select(
        F.lit("WM").alias("chain"), F.col("store_code").alias("store_id"), "run_id", "fetched_at",
        F.col("province_code").alias("province"),
        F.lit(None).cast("bigint").alias("district_id"), F.lit(None).cast("bigint").alias("ward_id"), "address",
        F.struct(F.col("district_pos").alias("p1"), F.col("ward_pos").alias("p2"), F.col("store_pos").alias("p3")).alias("position"),
    )
    seen = bhx.unionByName(wm).filter(F.col("store_id").isNotNull())
    latest = F.struct(
        F.col("fetched_at"), F.col("run_id"),
        -F.col("position.p1"), -F.col("position.p2"), -F.col("position.p3"),
    )
    agg = seen.groupBy("chain", "store_id").agg(
        F.max_by(F.struct("province", "district_id", "ward_id", "address"), latest).alias("l"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.countDistinct("run_id").cast("bigint").alias("runs"),
    )
    return agg.select("chain", "store_id", "l.*", "first_seen", "last_seen", "runs")


# --------------------------------------------------------------------------- #
# Store master
# --------------------------------------------------------------------------- #
def flatten_store_master(stores: DataFrame) -> DataFrame:
    """Store master rows with the object id unwrapped into `store_oid`."""
    return stores.select(F.col("_id").getField("$oid").alias("store_oid"), *STORE_FIELDS)


def chain_family() -> F.Column:
    """'BHX' or 'WM' from a loosely written chain label; null for others."""
    c = F.lower(utrim("chain"))
    return F.when(c == "bhx", F.lit("BHX")).when(c.isin("winmart", "winmart+"), F.lit("WM"))


def stores_of_chain(stores: DataFrame) -> DataFrame:
    """Stores of each chain family with the title that family matches on."""
    fam = chain_family()
    title = F.coalesce(F.when(fam == "BHX", F.col("store_name")).otherwise(F.col("name")), F.lit(""))
    return stores.select(
        F.col("_id").getField("$oid").alias("store_oid"), "store_id", "chain",
        fam.alias("family"), title.alias("title"),
    ).filter(F.col("family").isNotNull())


def scheduled_store_sample(stores: DataFrame, k: int = 3) -> DataFrame:
    """The first k stores of each family by exact chain label, lowest store_id
    then object id first; BHX rows carry location ids with defaults."""
    fam = F.when(F.col("chain") == "BHX", F.lit("BHX")).when(F.col("chain").isin("winmart", "winmart+"), F.lit("WM"))
    rows = stores.filter(F.col("store_id").isNotNull()).withColumn("family", fam).filter(F.col("family").isNotNull())
    w = Window.partitionBy("family").orderBy("store_id", F.col("_id").getField("$oid").asc_nulls_last())
    ranked = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    is_bhx = F.col("family") == "BHX"
    return ranked.select(
        "family", F.col("rank").cast("int"), "store_id",
        F.when(is_bhx, F.coalesce("provinceId", F.lit(3))).cast("bigint").alias("province_id"),
        F.when(is_bhx, F.coalesce("wardId", F.lit(4946))).cast("bigint").alias("ward_id"),
        F.when(is_bhx, F.coalesce("districtId", F.lit(0))).cast("bigint").alias("district_id"),
    )


def split_store_labels(stores: DataFrame) -> DataFrame:
    """Store labels `Name (address (note))` split into name and location."""
    name, location = split_label(F.col("store_name"))
    return stores.filter(F.col("store_name").isNotNull()).select(
        F.col("_id").getField("$oid").alias("store_oid"),
        F.col("store_name").alias("label"), name.alias("label_name"), location.alias("label_location"),
    )
