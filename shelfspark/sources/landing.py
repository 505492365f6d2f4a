"""A landing of crawled responses in folders by kind and fetch date.

Jobs that filter on kind or day then open only the folders they need. Loads may
overlap or be repeated: each response is kept once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.ingest import FEW_KEYS
from shelfspark.session import stage
from shelfspark.sources.schemas import PAYLOADS

FOLDERS = ["kind", "fetch_date"]
COLUMNS = [field.split()[0] for field in PAYLOADS.split(", ")]


def response_digest() -> Column:
    """SHA-256 of all columns of a response; a null differs from an empty text."""
    plain = [F.col(c) for c in COLUMNS if c not in ("fetched_at", "body")]
    parts = F.struct(*plain, F.unix_micros("fetched_at").alias("at"), F.sha2("body", 256).alias("body"))
    return F.sha2(F.to_json(parts, {"ignoreNullFields": "false"}), 256)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """The responses of a landing that `add_to_landing` wrote, with their fetch_date."""
    stored = spark.read.schema(f"{PAYLOADS}, digest string, fetch_date date").parquet(path)
    return stored.select(*COLUMNS, "fetch_date")


def add_to_landing(payloads: DataFrame, path: str) -> None:
    """Add the responses that the landing at `path` lacks, each once.

    fetch_date is the UTC date of fetched_at. Repeats are found by digests alone.
    Bodies stay where they are read, unless a load brings very many repeats. One
    load runs at a time; one that failed halfway is simply run again.
    """
    spark = payloads.sparkSession
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / 86_400_000_000).cast("int"))
    rows = payloads.select(*COLUMNS, response_digest().alias("digest"), day.alias("fetch_date"))
    counts = rows.groupBy("digest").agg(F.count("*").alias("copies"))
    try:
        stored = spark.read.schema("digest string").parquet(path).select("digest", F.lit(True).alias("stored"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], "digest string, stored boolean")
    repeats = stage(counts.join(stored, on="digest", how="left").filter("stored or copies > 1"), "repeated-responses")
    few = repeats.count() <= FEW_KEYS

    def among(found: DataFrame, how: str) -> DataFrame:
        return rows.join(F.broadcast(found) if few else found, on="digest", how=how)

    once = among(repeats, "left_anti")
    several = among(repeats.filter("stored is null"), "left_semi").dropDuplicates(["digest"])
    once.unionByName(several).write.mode("append").partitionBy(*FOLDERS).parquet(path)
