"""Comparing Spark results with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import os
from collections import Counter

import duckdb

PLANS = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "closekit", "plans")


def sql_names() -> list[str]:
    """Names of the queries that have reference SQL beside their code."""
    return sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(PLANS, "*.sql")))


def sql_text(name: str) -> str:
    with open(os.path.join(PLANS, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def as_bag(rows) -> Counter:
    return Counter(tuple(r) for r in rows)


def same_rows(df, expected) -> tuple[bool, str]:
    """Whether a DataFrame holds exactly the expected rows, as a multiset."""
    got, want = as_bag(df.collect()), as_bag(expected)
    if got == want:
        return True, ""
    extra, missing = got - want, want - got
    return False, f"{sum(got.values())} rows vs {sum(want.values())}; extra {list(extra)[:3]}; missing {list(missing)[:3]}"
