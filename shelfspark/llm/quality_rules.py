"""Quality filter by a learned decision list over text statistics.

Sequential covering learns ordered rules that reject documents. A rule grows
by the threshold that best separates labelled bad from good rows among those it
still covers, is cut back to what holds on rows kept apart, and takes the rows
it covers out of the data for the next. The list is readable as it stands and
runs as one Spark expression.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.line_dedup import lines_of
from shelfspark.llm.words import GAP, GAP_CHARS
from shelfspark.session import stage

SYMBOLS = "[#*$%&|<>]+"
#: Ratios the rules may test.
FEATURES = {
    "word_length": "word_chars / n_words",
    "symbols": "n_symbols / n_words",
    "capitals": "n_capitals / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "words": "cast(n_words as double)",
}


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


def text_stats(docs: DataFrame) -> DataFrame:
    """`docs` (with a column text) as (row, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, n_lines, n_capitals), where row holds all its columns.

    n_dup_lines counts lines with a word that equal an earlier line.
    n_repeat_words counts the words inside any three-word window that occurs
    more than once. A null text has no words and one line.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), text.alias("t"))
    trimmed = F.btrim("t", F.lit(GAP_CHARS))
    rows = rows.withColumn("w", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP)))
    rows = rows.withColumn("n", F.size("w").cast("long"))
    # Each window is its hash with the low bits replaced by its position, so one
    # sort of plain numbers brings equal windows together.
    rows = rows.withColumn("bits", F.ceil(F.log2(F.col("n") + 2)).cast("int"))
    window = F.expr(
        "sort_array(transform(slice(w, 1, greatest(size(w) - 2, 0)), (x, i) -> "
        "shiftleft(shiftright(xxhash64(x, get(w, i + 1), get(w, i + 2)), bits), bits) | cast(i as bigint)))"
    )
    rows = rows.withColumn("s", window)
    again = F.expr(
        "filter(s, (x, i) -> shiftright(x, bits) = shiftright(get(s, i + 1), bits)"
        " or shiftright(x, bits) = shiftright(get(s, i - 1), bits))"
    )
    rows = rows.withColumn("again", again)
    covered = F.expr(
        "size(array_distinct(flatten(transform(again, x -> transform(array(0L, 1L, 2L), d -> (x & (shiftleft(1L, bits) - 1)) + d)))))"
    )
    lines = F.filter(lines_of(F.col("t")), lambda x: F.btrim(x, F.lit(GAP_CHARS)) != "")

    def count(chars: str) -> Column:
        return (F.char_length("t") - F.char_length(F.regexp_replace("t", chars, ""))).cast("long")

    # A term that is always 0 but not deterministic: without it, a filter on these
    # columns would pull copies of the expressions above into its condition.
    fixed = F.least(F.monotonically_increasing_id(), F.lit(0))
    return rows.select(
        "row", F.col("n").alias("n_words"),
        F.char_length(F.regexp_replace("t", GAP, "")).cast("long").alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        (covered + fixed).cast("long").alias("n_repeat_words"),
        F.size(lines_of(F.col("t"))).cast("long").alias("n_lines"),
        count("[A-Z]+").alias("n_capitals"),
    )


def _with_features(stats: DataFrame) -> DataFrame:
    return stats.withColumns({k: F.coalesce(F.expr(f"try_divide({v.replace(' / ', ', ')})" if "/" in v else v), F.lit(0.0)) for k, v in FEATURES.items()})


def _gain(p: int, n: int, p0: int, n0: int) -> float:
    """FOIL's information gain of narrowing (p0 bad, n0 good) to (p, n)."""
    return p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0))) if p else 0.0


def learn_rules(
    rows: DataFrame, max_rules: int = 8, max_conditions: int = 3, cuts: int = 32, least_precision: float = 0.9, least_rows: int = 3
) -> list[list[Condition]]:
    """Ordered conjunctions that tell bad rows. `rows`: the features, `bad`
    (0 or 1) and `apart` (true: for cutting rules back). Every step is one
    grouped count of at most features times cuts rows. Without bad rows, or
    rules that are right often enough, the list is empty."""
    names = list(FEATURES)
    quantiles = rows.agg(*[F.percentile_approx(c, [i / cuts for i in range(1, cuts)], 10_000).alias(c) for c in names]).first()
    if quantiles[0] is None:
        return []
    steps = {c: [(x + y) / 2 for x, y in pairwise(sorted(set(quantiles[c])))] for c in names}

    def below(c: str) -> Column:
        """The bin of a value: how many cuts lie below it."""
        return F.size(F.filter(F.array(*map(F.lit, steps[c])), lambda t: t < F.col(c)))

    bins = [below(c).alias(f"{c}_bin") for c in names]
    left = stage(rows.select(*names, "bad", "apart", *bins).repartition(4), "labelled")
    found: list[list[Condition]] = []
    taken = F.lit(False)
    for _ in range(max_rules):
        rule: list[Condition] = []
        covered = ~taken
        for _ in range(max_conditions):
            cells = F.explode(F.array(*[F.struct(F.lit(c).alias("f"), F.col(f"{c}_bin").alias("b")) for c in names])).alias("x")
            counts: dict[str, dict[int, tuple[int, int]]] = {c: {} for c in names}
            grown = left.filter(covered & ~F.col("apart")).select(cells, "bad").groupBy("x.f", "x.b").agg(F.sum("bad").alias("p"), F.count("*").alias("n"))
            for r in grown.collect():
                counts[r.f][r.b] = (r.p, r.n - r.p)
            p0, n0 = (sum(v[i] for v in counts[names[0]].values()) for i in (0, 1))
            if not p0 or not n0:
                break
            best: tuple[float, Condition | None] = (1e-9, None)
            for c in names:
                p = n = 0
                for b, cut in enumerate(steps[c]):
                    dp, dn = counts[c].get(b, (0, 0))
                    p, n = p + dp, n + dn
                    best = max(best, (_gain(p, n, p0, n0), Condition(c, False, cut)), (_gain(p0 - p, n0 - n, p0, n0), Condition(c, True, cut)), key=lambda x: x[0])
            if best[1] is None:
                break
            rule.append(best[1])
            covered = covered & best[1].holds()
        if not rule:
            break
        held, sums = ~taken & F.col("apart"), []
        for k, c in enumerate(rule):
            held = held & c.holds()
            sums += [F.count_if(held & (F.col("bad") == 1)).alias(f"p{k}"), F.count_if(held).alias(f"n{k}")]
        seen = left.agg(*sums).first()
        worth = [(2 * seen[f"p{k}"] - seen[f"n{k}"], -k) for k in range(len(rule)) if seen[f"n{k}"] >= least_rows and seen[f"p{k}"] >= least_precision * seen[f"n{k}"]]
        if not worth:
            break
        rule = rule[: 1 - max(worth)[1]]
        found.append(rule)
        taken = taken | _all(rule)
    return found


def _all(rule: list[Condition]) -> Column:
    out = F.lit(True)
    for c in rule:
        out = out & c.holds()
    return out


def rejecting_rule(rules: list[list[Condition]]) -> Column:
    """Number, from 1, of the first rule that rejects a row; null if none does."""
    out = F.lit(None).cast("int")
    for k in range(len(rules), 0, -1):
        out = F.when(_all(rules[k - 1]), k).otherwise(out)
    return out


def learn_from(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> list[list[Condition]]:
    """Rules from `labels` (doc_id, quality: 1 good, 0 bad) of `docs`, of which
    the `max_labels` rows first in hash order are used."""
    some = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")
    bad, apart = (F.col("row.quality") == 0).cast("int"), F.pmod(F.hash("row.doc_id"), F.lit(3)) == 0
    return learn_rules(_with_features(text_stats(rows)).select(*FEATURES, bad.alias("bad"), apart.alias("apart")))


def quality_verdicts(docs: DataFrame, rules: list[list[Condition]], min_words: int = 50, max_repeated_percent: int = 50) -> DataFrame:
    """`text_stats` of docs with base_failed (too few words, or too many of
    them repeated), rule (the one that rejects, else null) and kept."""
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    rows = _with_features(text_stats(docs)).withColumns({"base_failed": failed, "rule": rejecting_rule(rules)})
    return rows.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()).drop(*FEATURES)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict for every document, by rules learned from its labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    rules = learn_from(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_verdicts(docs, rules).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
