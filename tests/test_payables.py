"""Cost allocation, repeated certificates, misspelled references and remembered schemas, on small made-up rows."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from closekit.config import CloseConfig
from closekit.functions import trimmed
from closekit.plans import accruals, ledger, payables
from closekit.sources import SchemaMismatch, load_sources, loader
from tests.linked import TS, certificate, sources

CFG = CloseConfig()
D = Decimal


def test_costs_follow_lines_and_the_rest_has_no_cost_center(spark):
    # 100.00 at rate 2: line 1 gives 60 % of 50 to one center and 30 % to an excluded one; line 2 is missing.
    shares = [(1, 1, "05150 ", D("60"), None), (1, 1, "05154", D("30"), None), (1, 2, "05151", D("100"), None), (1, 1, None, D("10"), None)]
    lines = [(1, 1, D("40.00")), (1, 1, D("40.00")), (1, 1, D("10.00")), (9, 1, D("7.00"))]
    src = sources(spark, line_allocations=shares + shares[:1], certificate_lines=lines)
    found = {r["cost_center"]: r["amount_local"] for r in ledger.accrual_cost_allocation(src, CFG).collect()}
    assert found == {"05150": D("60.00"), "05151": D("0.00"), None: D("110.00")}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_allocated_costs_add_up_to_the_certificates(spark, data_dir, scale):
    src = load_sources(spark, os.path.join(data_dir, scale))
    cfg = CFG.with_(excluded_cost_centers=())
    by = ["company_id", "project_code", "created_period"]
    found = ledger.accrual_cost_allocation(src, cfg).groupBy(*by).agg(F.sum("amount_local").alias("split"), F.count("*").alias("rows"))
    certs = accruals.accrual_rows(src, cfg).select(
        "cert_id", *[trimmed(c).alias(c) for c in by[:2]], F.date_format("created_at", "yyyyMM").alias(by[2]), (F.col("amount") * F.coalesce("fx_rate", F.lit(0))).alias("a")
    ).distinct()
    both = found.join(certs.groupBy(*by).agg(F.sum("a").alias("whole")), by, "full").collect()
    # Each row is rounded to a cent.
    assert both and all(abs(r["split"] - r["whole"]) <= D("0.005") * (r["rows"] + 1) for r in both)


def test_repeated_certificates_are_found_across_stretches_of_time(spark):
    times = [TS(2019, 12, d, h) for d, h in ((1, 0), (11, 0), (21, 1), (31, 0), (31, 0))]
    certs = [certificate(cert_id=i, created_at=t, invoice_id=i // 4) for i, t in enumerate(times)]
    certs += [certificate(cert_id=10, created_at=times[0], currency="usd"), certificate(cert_id=11, created_at=times[0], status_id=7)]
    src = sources(spark, payment_certificates=certs)
    found = sorted(tuple(r)[:5] for r in payables.repeated_certificates(src, CFG).collect())
    assert found == [(1, 0, 10, 1, True), (3, 2, 10, 1, True), (4, 3, 10, 2, False)]


def test_references_one_error_away(spark):
    right = ["0201-5000", "0201-500", "0201-50000", "0201-5009", "0201-0500", "0201-5é00", "0201-55"]
    documents = [(i, r[:4], r[5:], "d ", "202001", None, None) for i, r in enumerate(right)]
    src = sources(spark, ap_documents=documents, invoices=[(100, "0201-5001 ", None, "V1", None), (101, "0201-0500", None, "V1", None)])
    found = {r["reference"]: r["only_match"] for r in payables.misspelled_folios(src, CFG).collect()}
    assert found == {"0201-5000": False, "0201-500": False, "0201-5009": False}


def test_a_schema_is_looked_up_again_only_when_files_change(spark, scratch):
    path = os.path.join(scratch, "purchasing_units.parquet")
    unit = sources(spark).purchasing_units
    unit.write.parquet(path)
    load_sources(spark, scratch).purchasing_units.collect()
    state = loader._known_schemas[path]
    assert load_sources(spark, scratch).purchasing_units.collect() == unit.collect()
    assert loader._known_schemas[path] is state
    unit.drop("unit_name").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch, match="unit_name"):
        load_sources(spark, scratch).purchasing_units
