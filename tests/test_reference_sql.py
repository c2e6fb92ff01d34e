"""Every query with reference SQL returns exactly the rows the SQL returns."""

from __future__ import annotations

import os

import pytest

from closekit import jobs
from tests.sql_check import duckdb_rows, same_rows, sql_names, sql_text

# Two scales, and the small copy of the tables with NULLs, repeated rows and
# repeated keys, when it sits beside them.
SCALES = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sql_names())
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    df = getattr(jobs, name)(spark, folder)
    ok, detail = same_rows(df, duckdb_rows(folder, sql_text(name)))
    assert ok, f"{name} at {scale}: {detail}"
