"""Name translation as distributed jobs.

Two translators share one interface: a DataFrame of distinct `name`s in, the
same names with `name_en` out, '' meaning the translation failed.

* `glossary_translate` is a word-for-word dictionary translator written as a
  join: names are split into positioned tokens, joined to the glossary, and
  reassembled per name. It runs entirely in Spark.
* `model_translate` runs a user-supplied neural translator over Arrow batches
  with `mapInPandas`, loading the model once per Python worker. A batch that
  raises is retried name by name, so only the bad name becomes ''.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import Protocol

from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.session import stage

# Ship this module's task code by value, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def glossary_translate(names: DataFrame, glossary: DataFrame) -> DataFrame:
    """Translate each distinct `name` word by word.

    The name is lower-cased and split on runs of Unicode white space. A token
    holding a digit is kept; a token equal to a glossary word becomes its
    `english`, and a word whose `english` is null fails the whole name; other
    tokens are kept. Output `name, name_en, failed`, where `name_en` is the
    tokens joined by single spaces, or '' on failure or when there are no
    tokens. Distinct names should arrive hash-partitioned by name (as a
    `distinct()` or `groupBy` leaves them) so the re-assembly needs no shuffle.
    """
    toks = names.select(
        "name",
        F.posexplode_outer(
            F.filter(F.split(F.lower(F.coalesce("name", F.lit(""))), r"(?U)\s+"), lambda t: t != "")
        ).alias("i", "tok"),
    )
    gl = (
        glossary.select(F.col("word").alias("tok"), "english", F.lit(True).alias("known"))
    )
    joined = toks.join(gl, on="tok", how="left")
    has_digit = F.col("tok").rlike(r"(?U)\d")
    out_tok = F.when(has_digit, F.col("tok")).when(F.col("known"), F.col("english")).otherwise(F.col("tok"))
    fails = F.coalesce(~has_digit & F.col("known") & F.col("english").isNull(), F.lit(False))
    agg = joined.groupBy("name").agg(
        F.max(fails).alias("_fail"),
        F.array_sort(F.collect_list(F.when(F.col("tok").isNotNull(), F.struct("i", out_tok.alias("t"))))).alias("_parts"),
    )
    name_en = F.when(F.col("_fail"), F.lit("")).otherwise(
        F.array_join(F.transform("_parts", lambda p: p["t"]), " ")
    )
    return agg.select("name", name_en.alias("name_en")).withColumn("failed", F.col("name_en") == "")


class BatchTranslator(Protocol):
    def translate_batch(self, texts: list[str]) -> list[str]: ...


def model_translate(
    names: DataFrame,
    translator_factory: Callable[[], BatchTranslator],
    batch_size: int = 64,
) -> DataFrame:
    """Translate distinct names with a user-supplied model, in Arrow batches.

    `translator_factory` is called once per Python worker process (the worker
    keeps the model until another job's takes its place), and must return an object with
    `translate_batch(list[str]) -> list[str]`. Any exception for a batch
    is retried one name at a time; a name that still fails gets ''.
    Output `name, name_en, failed`.
    """
    import uuid

    import pandas as pd

    model_key = uuid.uuid4().hex

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Python workers are reused across tasks, so the model is kept in a
        # registry on the interpreter itself and loaded once per worker.
        import builtins

        registry = builtins.__dict__.setdefault("_shelfspark_models", {})
        model = registry.get(model_key)
        if model is None:
            registry.clear()
            model = registry.setdefault(model_key, translator_factory())
        for pdf in batches:
            texts = [t if isinstance(t, str) else "" for t in pdf["name"].tolist()]
            out: list[str] = []
            for start in range(0, len(texts), batch_size):
                chunk = texts[start:start + batch_size]
                try:
                    res = [r if isinstance(r, str) else "" for r in model.translate_batch(chunk)]
                    if len(res) != len(chunk):
                        raise ValueError("translator returned a different number of results")
                except Exception:
                    res = []
                    for t in chunk:
                        try:
                            r = model.translate_batch([t])
                            res.append(r[0] if r and isinstance(r[0], str) else "")
                        except Exception:
                            res.append("")
                out.extend(res)
            yield pd.DataFrame({"name": pdf["name"], "name_en": out, "failed": [o == "" for o in out]})

    return names.select("name").mapInPandas(run, "name string, name_en string, failed boolean")


def ship_glossary(glossary: DataFrame) -> Callable[[], BatchTranslator]:
    """A factory of `GlossaryModel`s for `model_translate`.

    Spark writes the glossary as one file and copies it to every worker, so
    workers need no access to the place the glossary comes from.
    """
    spark = glossary.sparkSession
    file = stage(glossary.select("word", "english").coalesce(1), "glossary-model").inputFiles()[0]
    spark.sparkContext.addFile(file)
    name = file.rsplit("/", 1)[-1]
    return lambda: GlossaryModel(SparkFiles.get(name))


class GlossaryModel:
    """A word-for-word translator loaded from a glossary Parquet file.

    It stands in for a neural model in `model_translate`: it is built once per
    worker from a path (as model weights would be) and translates whole
    batches of names with the same rules as `glossary_translate`.
    """

    def __init__(self, glossary_path: str):
        import pyarrow.parquet as pq

        t = pq.read_table(glossary_path, columns=["word", "english"]).to_pydict()
        self.words = dict(zip(t["word"], t["english"]))

    def translate_batch(self, texts: list[str]) -> list[str]:
        return [self._one(t) for t in texts]

    def _one(self, text: str) -> str:
        out = []
        for tok in text.lower().split():
            if any(ch.isdecimal() for ch in tok):
                out.append(tok)
            elif tok in self.words:
                eng = self.words[tok]
                if eng is None:
                    return ""
                out.append(eng)
            else:
                out.append(tok)
        return " ".join(out)
