"""Sketch-based estimates stay within their error bounds of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from closekit.config import CloseConfig
from closekit.functions import key, period_key, trimmed
from closekit.plans import accruals, retentions, summaries
from closekit.sources import load_sources

CFG = CloseConfig()


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return load_sources(spark, os.path.join(data_dir, "sf0.01"))


def test_accrued_certificate_estimates_within_five_percent(src):
    exact = {
        (r[0], r[1]): r[2]
        for r in accruals.accrual_rows(src, CFG)
        .groupBy(trimmed("company_id"), period_key("created_at"))
        .agg(F.count_distinct("cert_id"))
        .collect()
    }
    est = {(r["company_id"], r["created_period"]): r["certificates_estimate"] for r in summaries.approx_accrued_certificates(src, CFG).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_vendor_estimates_within_five_percent(src):
    rows = retentions.open_retentions(src, CFG)
    exact = {r[0]: r[1] for r in rows.groupBy("company_id").agg(F.count_distinct(key("vendor_tax_id"))).collect()}
    est = {r["company_id"]: r["vendors_estimate"] for r in summaries.approx_vendors_with_open_retention(src, CFG).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_quantiles_are_present_amounts_of_the_right_rank(src):
    amounts = accruals.accrual_amounts(src, CFG).where(F.col("amount_local").isNotNull())
    by_company: dict[str, list] = {}
    for r in amounts.select("company_id", "amount_local").collect():
        by_company.setdefault(r[0], []).append(r[1])
    result = {r["company_id"]: r for r in summaries.accrual_amount_quantiles(src, CFG).collect()}
    assert set(result) == set(by_company)
    for company, values in by_company.items():
        values.sort()
        n = len(values)
        row = result[company]
        assert row["amount_rows"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            assert got in values
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
