"""Every query that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import importlib

import pytest

from compare import diff, duck, duck_rows, spark_rows
from shelfspark.plans.oracles import reference_sql

MODULES = ["catalog_jobs", "store_jobs", "report_jobs", "stream_jobs", "analytics_jobs"]
SQL = reference_sql()


def job(name):
    for m in MODULES:
        mod = importlib.import_module(f"shelfspark.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, small, name):
    df = job(name)(spark, small)
    cols = df.columns
    a = spark_rows(df, cols)
    b = duck_rows(duck(small), SQL[name], cols)
    only_spark, only_duck, na, nb = diff(a, b)
    assert (na, nb) == (0, 0), f"only in Spark: {only_spark}\nonly in DuckDB: {only_duck}"
