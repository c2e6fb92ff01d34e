"""A subcontract holding most certificates: the join is split at run time, the result is whole.

The rows are made up for the test: the base linked case copied into many
certificates of one subcontract, plus a few certificates of another.
"""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from decimal import Decimal

import pytest

from closekit.config import CloseConfig
from closekit.plans import accruals, retentions
from tests.linked import TS, base_rows, certificate, sources, subcontract

CFG = CloseConfig()

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def skew_session(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def skewed_sources(spark, hot: int, cold: int):
    certs = [certificate(cert_id=i, cert_number=i, amount=Decimal(100 + i % 7)) for i in range(hot)]
    certs += [certificate(cert_id=hot + i, cert_number=hot + i, subcontract_id=11) for i in range(cold)]
    n = hot + cold
    return sources(
        spark,
        payment_certificates=certs,
        line_allocations=[(i, 1, "05150", None, None) for i in range(n)],
        status_history=[(i, 1, TS(2019, 12, 15), TS(2019, 12, 15), "u") for i in range(n)],
        subcontracts=[subcontract(), subcontract(subcontract_id=11, doc_number="SC-11")],
        provision_ledger=base_rows()["provision_ledger"],
    )


def final_plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_hot_subcontract_is_split_and_nothing_is_lost(skew_session):
    src = skewed_sources(skew_session, hot=3000, cold=30)
    rows = accruals.accrual_rows(src, CFG)
    assert len(rows.collect()) == 3030
    plan = final_plan(rows)
    assert "isFinalPlan=true" in plan and "skew=true" in plan
    amounts = accruals.accrual_amounts(src, CFG).collect()
    assert len(amounts) == 7
    assert retentions.open_retentions(src, CFG).count() == 2


def test_stream_lookups_spread_one_subcontract_over_slices(spark):
    many = [certificate(cert_id=i, amount=Decimal(i)) for i in range(1, 41)]
    src = sources(
        spark,
        payment_certificates=many,
        line_allocations=[(i, 1, "05150", Decimal("100"), Decimal("1")) for i in range(1, 41)],
        status_history=[(i, 1, TS(2019, 12, 15), TS(2019, 12, 15), "usr01") for i in range(1, 41)],
    )
    held = accruals.accrual_lookups(src, CFG).held()
    assert held.context.select("slice").distinct().count() > 1
    rows = accruals.qualifying_rows(src.payment_certificates, held, CFG)
    assert sorted(r["cert_id"] for r in rows.collect()) == list(range(1, 41))
