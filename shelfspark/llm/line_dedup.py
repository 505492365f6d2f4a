"""Drop lines that many documents repeat, by levelled sorted runs of line hashes.

Every batch of documents adds one run: its distinct line hashes in hash order,
each with the number of documents that hold it and the greatest id among them.
When a level holds `fanout` runs they are merged into one run of the next, so
each hash is rewritten once per level, and a lookup reads few runs. When all
batches have added theirs, the lines of all documents are joined against the
runs at once: a line goes when enough documents hold it and one of them has a
greater id. Either may be known only from the last batch.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.words import GAP_CHARS, fold_ascii
from shelfspark.session import new_run_dir, stage


def lines_of(text: Column) -> Column:
    """A null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hash(line: Column, min_chars: int) -> Column:
    """96 bits of hash of the line's key (trimmed, A-Z in lower case); null for a key under `min_chars`."""
    key = fold_ascii(F.btrim(line, F.lit(GAP_CHARS)))
    return F.when(F.char_length(F.btrim(line, F.lit(GAP_CHARS))) >= min_chars, F.struct(F.xxhash64(key).alias("h"), F.hash(key).alias("g")))


def line_postings(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """(doc_id, h, g): the distinct long lines of each document."""
    keys = F.transform(lines_of(F.col("text")), lambda x: line_hash(x, min_chars))
    keys = F.array_distinct(F.filter(keys, lambda x: x.isNotNull()))
    return docs.select("doc_id", F.explode(keys).alias("k")).select("doc_id", "k.h", "k.g")


class LineRuns:
    """Runs (h, g, docs, last_id) in a folder of the shared work space."""

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.folder = new_run_dir(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, rows: DataFrame, level: int) -> None:
        path = os.path.join(self.folder, f"run-{self.written}")
        rows.sortWithinPartitions("h", "g").write.parquet(path)
        self.written += 1
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def add(self, postings: DataFrame) -> None:
        """Write a batch's run; merge each level that is full."""
        self._write(postings.groupBy("h", "g").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_id")), 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            runs, self.levels[level] = self.levels[level], []
            self._write(self._merged(runs), level + 1)
            level += 1

    def _merged(self, runs: list[str]) -> DataFrame:
        rows = self.spark.read.parquet(*runs)
        if len(runs) == 1:
            return rows
        return rows.groupBy("h", "g").agg(F.sum("docs").alias("docs"), F.max("last_id").alias("last_id"))

    def repeated(self, min_docs: int) -> DataFrame:
        """Line hashes that at least `min_docs` documents hold."""
        return self._merged([r for level in self.levels for r in level]).filter(F.col("docs") >= min_docs)


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 4) -> DataFrame:
    """`docs` with cleaned text, plus a struct `lines` of n_lines (before) and n_dropped.

    A line whose key has at least `min_chars` code points and stands in at
    least `min_docs` documents stays only in the greatest doc_id that holds it,
    there with all its repeats. Other lines stay in order. A null or empty text
    is one empty line and comes back empty. Every row counts as a document, and
    rows that share the greatest id all keep the line; a null id is less than
    any other, and where only null ids hold a line it stays. Other columns pass
    unchanged, whatever their names, except one named `lines`.
    """
    posted = line_postings(docs, min_chars).withColumn("batch", F.pmod(F.hash("doc_id"), F.lit(batches)))
    posted = stage(posted, "line-postings")
    runs = LineRuns(docs.sparkSession, fanout=batches)
    for b in range(batches):
        runs.add(posted.filter(F.col("batch") == b))
    stale = posted.join(runs.repeated(min_docs), ["h", "g"]).filter("last_id > doc_id or (doc_id is null and last_id is not null)")
    drops = stale.select(F.col("doc_id").alias("id"), F.struct("h", "g").alias("k")).distinct()
    drops = drops.groupBy("id").agg(F.collect_list("k").alias("gone"))

    rows = docs.select(F.col("doc_id").alias("id"), F.col("text").alias("body"), F.struct("*").alias("row"))
    rows = rows.join(drops.withColumnRenamed("id", "drop_id"), F.col("id").eqNullSafe(F.col("drop_id")), "left")
    lines = lines_of(F.col("body"))
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("gone", line_hash(x, min_chars)), F.lit(False)))
    rows = rows.withColumn("kept", F.when(F.col("gone").isNotNull(), kept))
    text = F.when(F.col("gone").isNull(), F.coalesce("body", F.lit(""))).otherwise(F.array_join("kept", "\n"))
    n = F.size(lines).cast("long")
    dropped = F.when(F.col("gone").isNull(), F.lit(0)).otherwise(n - F.size("kept")).cast("long")
    out = [text.alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c != "lines"]
    return rows.select(*out, F.struct(n.alias("n_lines"), dropped.alias("n_dropped")).alias("lines"))


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the corpus: its lines, those dropped, and a digest of the text that stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("text", 256).alias("kept_sha256"))
