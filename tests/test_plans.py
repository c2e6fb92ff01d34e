"""Plan shape: filters reach the scan, no cross products, no Python in the reports."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

import pytest

from closekit.config import CloseConfig
from closekit.operators import invoice_certificate_allocations
from closekit.plans import accruals, quality, retentions, summaries
from closekit.settings import session_settings
from closekit.sources import load_sources

CFG = CloseConfig()

REPORTS = {
    "accrual_detail": accruals.accrual_detail,
    "accrual_amounts": accruals.accrual_amounts,
    "ledger_accruals": accruals.ledger_accruals,
    "open_retentions": retentions.open_retentions,
    "ledger_retentions": retentions.ledger_retentions,
    "open_retentions_by_cutoff": retentions.open_retentions_by_cutoff,
    "orphan_references": quality.orphan_references,
    "period_mismatch_matrix": summaries.period_mismatch_matrix,
}


def plan_text(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return load_sources(spark, os.path.join(data_dir, "sf0.001"))


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_cross_product_or_python(src, name):
    df = REPORTS[name](src, CFG) if name != "orphan_references" else REPORTS[name](src)
    plan = plan_text(df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plan holds {bad}"


def test_accrual_outer_joins_are_gone(src):
    plan = plan_text(accruals.accrual_detail(src, CFG))
    assert "LeftOuter" not in plan and "RightOuter" not in plan and "FullOuter" not in plan


def test_period_bounds_reach_the_certificate_scan(src):
    plan = plan_text(accruals.accrual_amounts(src, CFG))
    scans = [line for line in plan.splitlines() if "payment_certificates" in line and "PushedFilters" in line]
    assert scans and all("created_at" in s for s in scans)


def test_cutoff_reaches_the_certificate_scan(src):
    plan = plan_text(retentions.open_retentions(src, CFG))
    scans = [line for line in plan.splitlines() if "payment_certificates" in line and "PushedFilters" in line]
    assert scans and all("LessThan(created_at" in s for s in scans)


def test_scans_read_only_needed_columns(src):
    plan = plan_text(retentions.open_retentions(src, CFG))
    cert_scan = [line for line in plan.splitlines() if "payment_certificates" in line and "ReadSchema" in line][0]
    read = cert_scan.split("ReadSchema: struct<")[1]
    assert "amount" not in read and "approved_at" not in read


def test_dimensions_are_broadcast(src):
    plan = plan_text(accruals.accrual_detail(src, CFG))
    assert "BroadcastHashJoin" in plan


def test_history_and_allocations_are_cut_to_the_months_certificates(spark, data_dir):
    """With tables too large to broadcast, both scans drop other certificates' rows before the shuffle."""
    changed = {
        "spark.sql.autoBroadcastJoinThreshold": "10k",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
        **{k: v for k, v in session_settings(8).items() if "bloomFilter" in k},
    }
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        src = load_sources(spark, os.path.join(data_dir, "sf0.01"))
        plan = accruals.accrual_rows(src, CFG, close_only=True)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    filters = [line for line in plan.splitlines() if "might_contain" in line and "cert_id" in line]
    assert len(filters) == 2


def test_invoice_chain_reads_the_allocations_twice_only(spark, data_dir):
    src = load_sources(spark, os.path.join(data_dir, "sf0.001"))
    df = invoice_certificate_allocations(src.invoices, src.payment_certificates, src.line_allocations)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "share_pct" in line for line in plan.splitlines()) == 2
