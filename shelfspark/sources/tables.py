"""Table sources: landed payloads, stored tables, JSON document dumps."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.sources.schemas import BODY_SCHEMAS, LIST_PATHS


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def first_char(body: str = "body"):
    """First non-blank character of a body ('' when none)."""
    return F.regexp_extract(F.col(body), r"^\s*(\S)", 1)


def is_json(body: str | Column = "body") -> Column:
    """The text is one JSON value and nothing else; null for a null text.

    Spark's JSON functions stop after the first complete value. Within an array
    only a bracket could hide what follows it, within an object only a brace;
    nothing passes both.
    """
    c = F.col(body) if isinstance(body, str) else body
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    member = F.json_object_keys(F.concat(F.lit('{"v":'), c, F.lit("}"))) == F.array(F.lit("v"))
    return F.when(c.isNotNull(), F.coalesce(alone & member, F.lit(False)))


def parse_ok(body: str = "body", kind: str = "kind") -> Column:
    """True when the body is valid JSON whose top level is an object (or, for
    WM item pages, an object or an array)."""
    fc = first_char(body)
    shape = (fc == "{") | ((F.col(kind) == "wm_items") & (fc == "["))
    return F.coalesce(shape & is_json(body), F.lit(False))


#: Text fields that retailers also send as JSON numbers.
NUMBER_TEXT = {
    "bhx_products": ["id", "netUnitValue"],
    "wm_items": ["id", "sku", "name", "brandName", "price", "salePrice", "uom", "quantityPerUnit", "mediaUrl", "promotionText"],
}


def numbers_as_text(body: str, fields: list[str]) -> Column:
    """The body with the numbers of these fields in quotes, so that they are
    read as written: 1.50 stays 1.50, which Spark's parser would make 1.5."""
    # Starting with a plain character, the pattern skips most of the text quickly.
    member = r'"(?<!\\")((?:' + "|".join(fields) + r')"\s*:\s*)(-?\d[\d.eE+-]*+)'
    return F.regexp_replace(F.col(body), member, '"$1"$2"')


def parse_body(kind: str, body: str = "body"):
    """Parse a body with the explicit schema of `kind`.

    A WM item page landed as a bare array is wrapped into the same
    `struct<code, data.items>` shape as the object form.
    """
    text = numbers_as_text(body, NUMBER_TEXT[kind]) if kind in NUMBER_TEXT else F.col(body)
    if kind == "wm_items":
        from shelfspark.sources.schemas import WM_ITEMS_BARE

        bare = F.struct(
            F.lit(None).cast("string").alias("code"),
            F.struct(F.from_json(text, WM_ITEMS_BARE).alias("items")).alias("data"),
        )
        return F.when(first_char(body) == "[", bare).otherwise(F.from_json(text, BODY_SCHEMAS["wm_items"]))
    return F.from_json(text, BODY_SCHEMAS[kind])


def list_size(body: str = "body", kind: str = "kind") -> Column:
    """Number of elements of the list each kind carries; null when absent."""
    expr = F
    for k, path in LIST_PATHS.items():
        size = F.json_array_length(F.get_json_object(F.col(body), path))
        if k == "wm_items":
            size = F.when(first_char(body) == "[", F.json_array_length(F.col(body))).otherwise(size)
        expr = expr.when(F.col(kind) == k, size)
    return expr


def read_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed scan of landed responses.

    Every payload row, exact repeats kept, with `parse_ok` (the body is valid
    JSON of the right top-level shape) and `data_rows` (elements in the kind's
    list, null when the body does not parse or the list is absent).
    """
    p = read_table(spark, base_dir, "payloads")
    return p.select(
        "run_id", "chain", "kind", "store_id", "link", "page", "http_status", "fetched_at",
        parse_ok().alias("parse_ok"),
        F.when(parse_ok(), list_size()).cast("bigint").alias("data_rows"),
    )


def read_documents(spark: SparkSession, path: str, element_schema: str) -> DataFrame:
    """Read a dump of UTF-8 files that each hold one JSON array of documents.

    `pos` numbers the documents from 0 through the whole dump, its files in order
    of their paths. A Mongo-style `_id: {"$oid": ...}` can be unwrapped by the
    caller. Each file is one task, so large dumps should be split into many files.
    """
    raw = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True).select("value", F.col("_metadata.file_path").alias("file"))
    # One row for each file.
    earlier = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    sizes = raw.select(F.col("file").alias("path"), F.coalesce(F.json_array_length("value"), F.lit(0)).alias("size"))
    starts = sizes.select("path", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    arr = F.from_json(F.col("value"), f"array<struct<{element_schema}>>")
    docs = raw.select("file", F.posexplode(arr).alias("i", "doc")).join(starts, F.col("file") == F.col("path"))
    return docs.select("file", (F.col("start") + F.col("i")).alias("pos"), "doc.*")
