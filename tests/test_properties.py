"""Properties that tie the reports to each other on the shared tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from closekit.config import CloseConfig
from closekit.functions import key, text_calendar_date
from closekit.operators import project_report
from closekit.plans import accruals, retentions
from closekit.sources import load_sources
from tests.sql_check import as_bag

CFG = CloseConfig()


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return load_sources(spark, os.path.join(data_dir, "sf0.01"))


def test_detail_cut_to_amount_columns_equals_close_period_amounts(src):
    detail = accruals.accrual_detail(src, CFG).select(*accruals.ACCRUAL_AMOUNT_COLUMNS).distinct()
    amounts = accruals.accrual_amounts(src, CFG).where(F.col("created_period") == CFG.close_period)
    assert as_bag(detail.collect()) == as_bag(amounts.collect())


@pytest.mark.parametrize("period", ["201802", "201912", "202002"])
def test_backfill_of_a_period_equals_its_close(src, period):
    backfill = accruals.accrual_detail_by_period(src, CFG).where(F.col("close_period") == period).drop("close_period")
    single = accruals.accrual_detail(src, CFG.with_(close_period=period))
    assert as_bag(backfill.collect()) == as_bag(single.collect())


@pytest.mark.parametrize("cutoff", [dt.date(2019, 1, 31), dt.date(2019, 6, 30), dt.date(2020, 1, 31)])
def test_cutoff_series_equals_single_cutoff(src, cutoff):
    series = retentions.open_retentions_by_cutoff(src, CFG).where(F.col("cutoff") == F.lit(cutoff)).drop("cutoff")
    single = retentions.open_retentions(src, CFG.with_(retention_cutoff=cutoff))
    assert as_bag(series.collect()) == as_bag(single.collect())


def test_close_ledger_accruals_are_the_close_rows_of_all_periods(src):
    close = accruals.ledger_accruals(src, CFG)
    every = accruals.ledger_accruals_all_periods(src, CFG).where(F.col("posting_period") == CFG.close_period)
    assert as_bag(close.collect()) == as_bag(every.collect())


def test_matched_and_unmatched_amounts_make_up_the_close(src):
    amounts = accruals.accrual_amounts(src, CFG, close_only=True)
    unmatched = accruals.accruals_without_ledger(src, CFG)
    ledger = src.provision_ledger.select(
        key("company_id").alias("c"), key("project_code").alias("p"), key("cost_item").alias("i"), "posting_period"
    )
    matched = amounts.join(
        ledger,
        (key(amounts["company_id"]) == ledger["c"])
        & (key(amounts["project_code"]) == ledger["p"])
        & (key(amounts["cost_center"]) == ledger["i"])
        & (amounts["created_period"] == ledger["posting_period"]),
        "left_semi",
    )
    assert as_bag(matched.unionByName(unmatched).collect()) == as_bag(amounts.collect())
    assert matched.join(unmatched, list(amounts.columns), "inner").count() == 0


def test_ledger_sorted_output_is_in_order(src):
    codes = [r["project_code"] for r in accruals.ledger_accruals(src, CFG).collect()]
    assert codes == sorted(codes, key=lambda c: (c is not None, c or ""))


def test_a_projection_renames_in_order_and_text_dates_are_read(spark):
    rows = spark.createDataFrame([("2019/12/31", 2)], "day string, n int")
    shown = project_report(rows, {"times": F.col("n") * 2, "on": text_calendar_date("day")})
    assert shown.columns == ["times", "on"] and tuple(shown.first()) == (4, dt.date(2019, 12, 31))
