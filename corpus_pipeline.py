"""Turn raw documents into training sequences.

Quality rules, repeated lines, near duplicates, source mixture, packing: each
stage works on what the one before it kept, written as Parquet in between.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.line_dedup import drop_repeated_lines
from shelfspark.llm.mixing import mix
from shelfspark.llm.ngram_join import near_duplicates
from shelfspark.llm.packing import pack_documents
from shelfspark.llm.quality_rules import learn_from, quality_verdicts
from shelfspark.session import stage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that neither the base rules nor the learned ones reject."""
    rules = learn_from(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_verdicts(docs, rules).filter("kept").select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many others repeat."""
    return drop_repeated_lines(docs).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that of the smallest id. Rows are told
    apart by id and text, since ids may repeat or be null; texts without words all stay."""

    def same(other: DataFrame, left: DataFrame) -> Column:
        return left["doc_id"].eqNullSafe(other["id"]) & (left["text_hash"] == other["hash"])

    groups = near_duplicates(docs, with_component=True).filter("component is not null")
    groups = stage(groups.select("doc_id", "text_hash", "component"), "near-duplicates")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    first = groups.groupBy("component").agg(F.min(key).alias("first")).select("first.id", "first.hash")
    copies = groups.join(first, same(first, groups), "left_anti").select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct()
    twice = groups.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).count().filter("count > 1").select("id", "hash")

    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    kept = rows.join(copies, same(copies, rows), "left_anti")
    # Rows equal in id and text: one of them stays.
    once = kept.join(twice, same(twice, kept), "left_semi").groupBy("doc_id", "text_hash").agg(F.first("row").alias("row"))
    return kept.join(twice, same(twice, kept), "left_anti").select("row.*").union(once.select("row.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources in their target shares; documents of favoured ones come twice."""
    return mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, in sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near duplicates", keep_one_of_each),
    ("source mixture", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
