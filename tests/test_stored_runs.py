"""Stored runs: the monthly close and the incremental accrual refresh survive reruns."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from closekit.config import CloseConfig
from closekit.plans import accruals, close_run, retentions
from closekit.sources import load_sources
from tests.linked import TS, certificate, sources
from tests.sql_check import as_bag

CFG = CloseConfig()


def test_monthly_close_rerun_replaces_only_its_period(spark, data_dir, scratch):
    src = load_sources(spark, os.path.join(data_dir, "sf0.001"))
    out = os.path.join(scratch, "close")
    first = {r["report"]: r["row_count"] for r in close_run.monthly_close_run(src, out, CFG).collect()}
    close_run.monthly_close_run(src, out, CFG).collect()
    november = CFG.with_(close_period="201911")
    nov = {r["report"]: r["row_count"] for r in close_run.monthly_close_run(src, out, november).collect()}
    assert first["accrual_detail"] == accruals.accrual_detail(src, CFG).count()
    assert first["ledger_accruals"] == accruals.ledger_accruals(src, CFG).count()
    assert first["ledger_retentions"] == retentions.ledger_retentions(src, CFG).count()
    for report in close_run.CLOSE_REPORTS:
        stored = close_run.read_close_report(spark, out, report)
        per_period = {r["close_period"]: r["count"] for r in stored.groupBy("close_period").count().collect()}
        assert per_period == {"201912": first[report], "201911": nov[report]}
    detail = close_run.read_close_report(spark, out, "accrual_detail").where(F.col("close_period") == "201912")
    assert as_bag(detail.drop("close_period").collect()) == as_bag(accruals.accrual_detail(src, CFG).collect())


def test_incremental_refresh_ends_equal_to_full_report(spark, data_dir, scratch):
    src = load_sources(spark, os.path.join(data_dir, "sf0.001"))
    root = os.path.join(scratch, "refresh")
    bounds = [dt.datetime(2018, 6, 1), dt.datetime(2019, 12, 1), dt.datetime(2020, 3, 1), None]
    for bound in bounds:
        table = close_run.incremental_accrual_refresh(src, root, bound, CFG)
    want = as_bag(accruals.accrual_amounts(src, CFG).collect())
    assert as_bag(table.collect()) == want
    again = close_run.incremental_accrual_refresh(src, root, None, CFG)
    assert as_bag(again.collect()) == want


def test_rerun_of_a_middle_run_is_idempotent(spark, data_dir, scratch):
    src = load_sources(spark, os.path.join(data_dir, "sf0.001"))
    root = os.path.join(scratch, "refresh")
    close_run.incremental_accrual_refresh(src, root, dt.datetime(2019, 12, 1), CFG)
    once = as_bag(close_run.read_accrual_table(spark, root).collect())
    close_run.incremental_accrual_refresh(src, root, dt.datetime(2019, 12, 1), CFG)
    assert as_bag(close_run.read_accrual_table(spark, root).collect()) == once


def test_certificate_that_stops_qualifying_leaves_the_table(spark, scratch):
    root = os.path.join(scratch, "refresh")
    before = sources(spark)
    table = close_run.incremental_accrual_refresh(before, root, dt.datetime(2020, 1, 1), CFG)
    assert table.count() == 1
    rejected = sources(spark, payment_certificates=[certificate(status_id=7, updated_at=TS(2020, 2, 1))])
    table = close_run.incremental_accrual_refresh(rejected, root, dt.datetime(2020, 3, 1), CFG)
    assert table.count() == 0
    moved = sources(
        spark,
        payment_certificates=[certificate(created_at=TS(2019, 11, 5), updated_at=TS(2020, 4, 1))],
    )
    table = close_run.incremental_accrual_refresh(moved, root, None, CFG)
    assert [r["created_period"] for r in table.collect()] == ["201911"]


def test_monthly_close_rerun_may_end_empty(spark, scratch):
    close_run.monthly_close_run(sources(spark), scratch, CFG).collect()
    rejected = sources(spark, payment_certificates=[certificate(status_id=7)])
    counts = {r["report"]: r["row_count"] for r in close_run.monthly_close_run(rejected, scratch, CFG).collect()}
    assert counts["accrual_detail"] == 0 and counts["ledger_accruals"] == 0
    assert close_run.read_close_report(spark, scratch, "accrual_detail").count() == 0


def test_refresh_remembers_the_latest_update_it_processed(spark, scratch):
    stamp = TS(2020, 2, 1)
    src = sources(spark, payment_certificates=[certificate(updated_at=stamp)])
    close_run.incremental_accrual_refresh(src, scratch, None, CFG)
    assert close_run._published(spark, scratch)[2] == stamp
    close_run.incremental_accrual_refresh(src, scratch, dt.datetime(2019, 1, 1), CFG)
    assert close_run._published(spark, scratch)[2] == stamp
    assert close_run.read_accrual_table(spark, scratch).count() == 1


def test_refresh_stopped_before_publishing_changes_nothing(spark, scratch):
    src = sources(spark, payment_certificates=[certificate(updated_at=TS(2020, 2, 1))])
    close_run.incremental_accrual_refresh(src, scratch, None, CFG)
    once = as_bag(close_run.read_accrual_table(spark, scratch).collect())
    # What a run leaves that stops while it writes its version and its record.
    half = os.path.join(scratch, "support", "version=00000002", "created_period=201912")
    src.payment_certificates.limit(0).write.parquet(half)
    os.makedirs(os.path.join(scratch, "published", "00000002"))
    assert as_bag(close_run.read_accrual_table(spark, scratch).collect()) == once
    close_run.incremental_accrual_refresh(src, scratch, None, CFG)
    assert as_bag(close_run.read_accrual_table(spark, scratch).collect()) == once
