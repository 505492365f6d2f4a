"""A stored catalog whose refreshes write only the categories they touch.

Each category has a folder of Parquet files. A version of the catalog is a list
of folders: those a refresh wrote, and for all other categories the ones that the
version before it names. The list is written last and in one piece, so readers
always see a whole catalog, and a refresh that failed halfway leaves no trace in it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfspark.operators.catalog import category_slug, upsert_catalog

_VERSIONS = "version long, folders map<string, string>"
#: Key of the rows without a category, since a map has no null keys.
_NO_CATEGORY = ""


def versions(spark: SparkSession, path: str) -> DataFrame:
    """(version, folders: category slug -> folder) of every version; empty before the first."""
    try:
        return spark.read.schema(_VERSIONS).parquet(os.path.join(path, "versions"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _VERSIONS)


def _newest(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, dict[str, str]]:
    known = versions(spark, path)
    if version is not None:
        known = known.filter(F.col("version") == version)
    # One entry for each category of the taxonomy.
    row = known.orderBy(F.desc("version")).first()
    return (row.version, row.folders) if row else (0, {})


def read_catalog(spark: SparkSession, path: str, slugs: Iterable[str] | None = None, version: int | None = None) -> DataFrame | None:
    """The newest version of the catalog at `path`, or an earlier one. With `slugs`,
    only the folders of these categories are opened. None where nothing is stored."""
    _, folders = _newest(spark, path, version)
    if not folders:
        return None
    wanted = list(folders.values()) if slugs is None else [folders[s] for s in set(slugs) if s in folders]
    if not wanted:
        return spark.read.parquet(next(iter(folders.values()))).limit(0)
    return spark.read.parquet(*wanted)


def refresh_categories(updates: DataFrame, path: str, base: DataFrame) -> int:
    """Merge updates into the catalog at `path` as `upsert_catalog` does, and return
    the version that holds the result.

    Only the categories that have updates are read, merged and written. The first
    refresh starts from `base` and writes them all. Without updates, the version
    stays as it is. `updates` is read twice, so it should be a written table. One
    refresh runs at a time; earlier versions stay readable.
    """
    spark = updates.sparkSession
    version, folders = _newest(spark, path)
    slug = F.coalesce(category_slug(), F.lit(_NO_CATEGORY))
    stored = base
    if folders:
        touched = [r.slug for r in updates.select(slug.alias("slug")).distinct().collect()]
        if not touched:
            return version
        stored = read_catalog(spark, path, touched)
    merged = upsert_catalog(stored, updates).withColumn("slug", slug)
    written = os.path.join(path, "data", uuid.uuid4().hex)
    merged.write.mode("errorifexists").partitionBy("slug").parquet(written)

    # A schema keeps slugs such as "2024" text.
    new = spark.read.schema(StructType(merged.schema.fields)).parquet(written)
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
    found = {r.slug or _NO_CATEGORY: unquote(r.folder) for r in new.select("slug", folder).distinct().collect()}
    if not found:
        return version
    row = [(version + 1, folders | found)]
    spark.createDataFrame(row, _VERSIONS).coalesce(1).write.mode("append").parquet(os.path.join(path, "versions"))
    return version + 1
