"""Declared-schema reads, held results, the ledger's provision columns and sorting."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closekit.config import CloseConfig, month_ends, periods_between
from closekit.operators import join_allocations, keep_unmatched_join, order_by_position
from closekit.plans import ledger, views
from closekit.schemas import PROVISION_COLUMNS, SCHEMAS, TABLES
from closekit.sources import SchemaMismatch, conform, load_sources, staged
from closekit.sources.profile import source_profile
from tests.linked import sources

CFG = CloseConfig()


def test_conform_drops_extra_columns_and_widens_types(spark):
    df = spark.createDataFrame([(1, "x", 5)], "unit_id INT, project_code STRING, extra INT").withColumn(
        "unit_name", F.lit("u")
    )
    out = conform(df.withColumn("unit_id", F.col("unit_id").cast("short")), "purchasing_units")
    assert out.columns == ["unit_id", "project_code", "unit_name"]
    assert out.schema["unit_id"].dataType == T.IntegerType()


def test_missing_column_fails_naming_table_and_column(spark):
    df = spark.createDataFrame([(1, "x")], "unit_id INT, project_code STRING")
    with pytest.raises(SchemaMismatch, match="purchasing_units: column unit_name"):
        conform(df, "purchasing_units")


def test_mistyped_column_fails_naming_table_and_column(spark):
    df = spark.createDataFrame([("1", "x", "u")], "unit_id STRING, project_code STRING, unit_name STRING")
    with pytest.raises(SchemaMismatch, match="purchasing_units: column unit_id has type string"):
        conform(df, "purchasing_units")


def test_source_profile_counts_rows_distinct_rows_and_null_keys(spark, data_dir):
    src = load_sources(spark, os.path.join(data_dir, "sf0.001"))
    prof = {r["table_name"]: r for r in source_profile(src).collect()}
    assert set(prof) == set(TABLES)
    hist = src.status_history
    assert prof["status_history"]["row_count"] == hist.count()
    assert prof["status_history"]["distinct_rows"] == hist.distinct().count()
    assert prof["payment_certificates"]["null_first_column"] == 0


def test_staged_releases_view_and_cache_on_error(spark):
    df = spark.range(10)
    with pytest.raises(RuntimeError):
        with staged(df, name="held_rows") as held:
            assert held.is_cached
            assert spark.catalog.tableExists("held_rows")
            raise RuntimeError("stop")
    assert not spark.catalog.tableExists("held_rows")
    assert not df.is_cached


def test_extend_ledger_appends_three_null_columns_once(spark):
    src = sources(spark)
    extended = ledger.extend_ledger(src.provision_ledger)
    assert extended.columns == SCHEMAS["provision_ledger"].fieldNames() + list(PROVISION_COLUMNS)
    assert all(extended.schema[c].dataType == T.DecimalType(25, 0) for c in PROVISION_COLUMNS)
    assert extended.where(F.coalesce(*PROVISION_COLUMNS).isNotNull()).count() == 0
    with pytest.raises(ledger.ColumnExists):
        ledger.extend_ledger(extended)
    with pytest.raises(ledger.ColumnExists):
        ledger.extend_ledger(src.provision_ledger.withColumn("Cost_Provision", F.lit(1)))


def test_extend_ledger_table_alters_the_stored_table(spark, scratch):
    sources(spark).provision_ledger.write.parquet(os.path.join(scratch, "ledger"))
    spark.sql(f"CREATE TABLE ledger_under_test USING parquet LOCATION '{scratch}/ledger'")
    try:
        table = ledger.extend_ledger("ledger_under_test", spark)
        assert table.columns[-3:] == list(PROVISION_COLUMNS)
        assert spark.table("ledger_under_test").count() == 1
        assert spark.table("ledger_under_test").where(F.col("retention_provision").isNull()).count() == 1
        with pytest.raises(ledger.ColumnExists):
            ledger.extend_ledger_table(spark, "ledger_under_test")
    finally:
        spark.sql("DROP TABLE ledger_under_test")


def test_fill_ledger_provisions(spark):
    filled = ledger.fill_ledger_provisions(sources(spark), CFG).collect()
    assert len(filled) == 1
    row = filled[0]
    assert (row["certificate_provision"], row["retention_provision"], row["cost_provision"]) == (
        Decimal("200"),
        Decimal("18"),
        Decimal("200"),
    )


def test_cost_provision_splits_the_amount_by_share(spark):
    src = sources(
        spark,
        line_allocations=[(1, 1, "05150", Decimal("25"), Decimal("1")), (1, 2, "05151", Decimal("75"), Decimal("1"))],
    )
    got = {r["cost_item"]: r["cost_provision"] for r in ledger.cost_provisions(src, CFG).collect()}
    assert got == {"05150": Decimal("50"), "05151": Decimal("150")}


def test_order_by_position_puts_nulls_first(spark):
    df = spark.createDataFrame([("a", "b"), ("b", None), ("c", "A")], "x STRING, y STRING")
    assert [r["y"] for r in order_by_position(df, 2).collect()] == [None, "A", "b"]
    with pytest.raises(IndexError):
        order_by_position(df, 3)


def test_ledger_sorted_by_position_orders_project_codes(spark, data_dir):
    src = load_sources(spark, os.path.join(data_dir, "sf0.001"))
    codes = [r["project_code"] for r in views.ledger_sorted_by_position(src).collect()]
    assert codes == sorted(codes, key=lambda c: (c is not None, c or ""))


def test_period_helpers():
    assert periods_between("201911", "202002") == ["201911", "201912", "202001", "202002"]
    ends = month_ends(dt.date(2019, 1, 31), dt.date(2020, 1, 31))
    assert len(ends) == 13 and ends[1] == dt.date(2019, 2, 28) and ends[-1] == dt.date(2020, 1, 31)
    with pytest.raises(ValueError):
        CloseConfig(close_period="2019-12")


def test_join_allocations_keeps_lines_without_allocations(spark):
    lines = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "cert_id BIGINT, line_id INT")
    allocations = spark.createDataFrame(
        [(1, 1, "05150"), (1, 1, "05151"), (3, 1, "05150")], "cert_id BIGINT, line_id INT, cost_center STRING"
    )
    got = sorted(tuple(r) for r in join_allocations(allocations, lines).select("cert_id", "line_id", "cost_center").collect())
    assert got == [(1, 1, "05150"), (1, 1, "05151"), (1, 2, None), (2, 1, None)]


def test_keep_unmatched_join_equals_a_left_join(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (2, "b"), (4, "d")], "k INT, l STRING")
    right = spark.createDataFrame([(1, 10), (1, 11), (2, 20), (None, 99), (5, 50)] + [(1, 12)] * 30, "k INT, r INT")
    want = left.join(right, "k", "left").select("k", "l", "r").collect()
    got = keep_unmatched_join(left, right, "k").collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
