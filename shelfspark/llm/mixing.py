"""Mix sources to target weights with Sainte-Lague apportionment.

A source's documents are dealt into shards of bounded size, laid end to end in
a seeded random order and cut into blocks of equally many words. Blocks are the
seats: each goes to the shard whose quotient target / (2 taken + 1) is highest,
which gives whole quotas that add up. A shard's quota is a run of its blocks
from a seeded start, round and round, so few documents are cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.words import GAP, GAP_CHARS
from shelfspark.session import stage

#: Sources by code point, null last, take these weights in turn.
WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    marks = F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "w"), GAP, "")
    return F.char_length(marks).cast("long")


def measured(docs: DataFrame, keep: list[str], seed: int = 0) -> DataFrame:
    """(row, source, size, key): the columns to keep as a struct, the words of
    the text, and a seeded hash by which documents are put in random order."""
    key = F.xxhash64("doc_id", "text", F.lit(seed))
    return docs.select(F.struct(*keep).alias("row"), "source", word_count(F.col("text")).alias("size"), key.alias("key"))


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, source_size, target) from (source, source_size): `share` times
    all words by weight, no source above `most` times its own. What a source
    can't take goes to the others by weight, until none is above."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    # In order of limit over weight, those that reach their limit come first. Each
    # row's level is the share per weight if those before it, and no others, do.
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    rest = share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("level", rest / F.sum("weight").over(after))
    rows = rows.withColumn("turn", F.row_number().over(fill))
    # The first that stays below its limit sets the level for all.
    open_ = F.col("level") * F.col("weight") < F.col("limit")
    level = F.min_by(F.when(open_, F.col("level")), F.when(open_, F.col("turn"))).over(every)
    return rows.select("source", "source_size", F.coalesce(F.least("limit", level * F.col("weight")), "limit").alias("target"))


def block_quotas(shards: DataFrame, block: int, most: float = 2.0) -> DataFrame:
    """`shards` (with words and wanted) plus n_blocks and quota.

    Seats go by the highest quotients wanted / (2 taken + 1), ties to the first
    shard. Rounding wanted at a slightly short divisor places all but as many
    seats as there are shards; only quotients for the rest are ranked. No shard
    takes more than `most` rounds of its blocks."""
    rows = shards.withColumn("n_blocks", F.ceil(F.col("words") / block)).withColumn("cap", F.floor(most * F.col("n_blocks")))
    total = rows.agg(F.sum("wanted").alias("wanted"), F.count("*").alias("n")).first()
    if not total.wanted:
        return rows.withColumn("quota", F.lit(0).cast("long")).drop("cap")
    seats = round(total.wanted / block)
    rate = max(0.0, seats - total.n / 2) / total.wanted
    rows = rows.withColumn("sure", F.least("cap", F.floor(F.col("wanted") * rate + 0.5)))
    left = seats - (rows.agg(F.sum("sure")).first()[0] or 0)
    more = F.ceil(F.col("wanted") / total.wanted * total.n) + 2
    next_ = F.when(F.col("cap") > F.col("sure"), F.sequence("sure", F.least("cap", F.col("sure") + more) - 1))
    tries = rows.select("source", "shard", "wanted", F.explode(next_).alias("taken"))
    best = tries.orderBy((F.col("wanted") / (2 * F.col("taken") + 1)).desc(), F.col("source").asc_nulls_last(), "shard", "taken").limit(max(0, left))
    won = best.groupBy(F.col("source").alias("s"), F.col("shard").alias("k")).agg(F.count("*").alias("won"))
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("k"))
    return rows.join(won, same, "left").withColumn("quota", F.col("sure") + F.coalesce("won", F.lit(0))).drop("s", "k", "won", "sure", "cap")


def plan_mix(
    docs: DataFrame, weights=WEIGHTS, share: float = 1.5, most: float = 2.0, block: int = 64, shard_words: int = 1 << 22, seed: int = 0
) -> DataFrame:
    """What the mix takes of each document in `docs`, as `measured` gives them:
    row, size, source_size, target (its source's), taken (words, repeats
    counted), and parts, the word ranges [start, end) to take.

    A null or empty text has size 0 and gives nothing; a null source is a source
    of its own. Repeated rows are documents of their own. No document is taken
    more than `most` times, and reruns agree.
    """
    sizes = stage(docs.select("source", "size", "key"), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stage(source_targets(sources, weights, share, most), "targets")
    t = targets.select(F.col("source").alias("s"), "source_size", "target")

    def dealt(rows: DataFrame) -> DataFrame:
        rows = rows.join(t, F.col("source").eqNullSafe(F.col("s"))).drop("s")
        return rows.withColumn("shard", F.pmod("key", F.ceil((F.col("source_size") + 1) / shard_words)))

    shards = dealt(sizes).groupBy("source", "shard").agg(F.sum("size").alias("words"), F.first("source_size").alias("of"), F.first("target").alias("t"))
    wanted = F.coalesce(F.try_divide(F.col("t") * F.col("words"), F.col("of")), F.lit(0.0))
    quotas = stage(block_quotas(shards.select("source", "shard", "words", wanted.alias("wanted")), block, most), "quotas")
    q = quotas.select(F.col("source").alias("s"), F.col("shard").alias("k"), "words", "n_blocks", "quota")
    rows = dealt(docs).join(q, F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("k")))

    line = Window.partitionBy("source", "shard").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    n = F.greatest("n_blocks", F.lit(1))
    rows = rows.withColumns({
        "at": F.coalesce(F.sum("size").over(line), F.lit(0)),
        "rounds": F.floor(F.col("quota") / n),
        "start": F.pmod(F.xxhash64("source", "shard", F.lit(seed)), n),
        "end": F.pmod(F.xxhash64("source", "shard", F.lit(seed)), n) + F.pmod("quota", n),
    })

    def words_before(blocks: Column) -> Column:
        """Words of the document that lie before the end of so many blocks."""
        return F.greatest(F.lit(0), F.least(F.col("size"), F.least(blocks * block, F.col("words")) - F.col("at"))).cast("long")

    def part(start: Column, end: Column) -> Column:
        return F.array(F.struct(start.cast("long").alias("start"), end.cast("long").alias("end")))

    # A run past the last block goes on at the first.
    run = part(words_before(F.col("start")), words_before(F.least("end", "n_blocks")))
    wrapped = part(F.lit(0), words_before(F.greatest(F.lit(0), F.col("end") - F.col("n_blocks"))))
    whole = F.array_repeat(part(F.lit(0), F.col("size"))[0], F.col("rounds").cast("int"))
    parts = F.filter(F.concat(whole, wrapped, run), lambda x: x["end"] > x["start"])
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return rows.select("row", "size", "source_size", "target", parts.alias("parts")).withColumn("taken", taken)


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: a row of `docs` for each part taken, with its part of
    the text. Empty documents give no row; other columns pass unchanged."""
    rows = plan_mix(measured(docs, docs.columns), **options).select("row", "size", F.explode("parts").alias("part"))
    text = F.btrim("row.text", F.lit(GAP_CHARS))

    def after(words: Column) -> Column:
        """What follows so many words, of which the text has more."""
        return F.get(F.split(text, GAP, words.cast("int") + 1), words.cast("int"))

    start, end = F.col("part.start"), F.col("part.end")
    head = F.when(start == 0, text).otherwise(after(start))
    tail = F.when(end == F.col("size"), F.lit(0)).otherwise(F.char_length(after(end)))
    cut = F.rtrim(F.substring(head, F.lit(1), F.char_length(head) - tail), F.lit(GAP_CHARS))
    kept = F.when((start == 0) & (end == F.col("size")), F.col("row.text")).otherwise(cut)
    return rows.select(*[kept.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the corpus: its size, its source's size and target, and the words that the mix takes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = stage(measured(docs, ["doc_id"]), "measured")
    return plan_mix(sized).select("row.doc_id", "size", "source_size", "target", "taken")
