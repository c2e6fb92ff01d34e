"""Stored provisions, their variance, and the reviews of the accruals, on hand-computed cases."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from closekit.config import CloseConfig, previous_period
from closekit.plans import accruals, ledger, review
from closekit.schemas import PROVISION_COLUMNS
from closekit.sources import load_sources
from tests.linked import TS, base_rows, certificate, sources
from tests.sql_check import as_bag

CFG = CloseConfig()
D = Decimal
BASE_LEDGER = base_rows()["provision_ledger"][0]


def ledger_row(**changes) -> tuple:
    names = ("company_id", "project_code", "cost_item", "posting_period", "period", "budget_amount", "loaded_at")
    return tuple((dict(zip(names, BASE_LEDGER)) | changes)[n] for n in names)


def provisions(df, period: str) -> list[tuple]:
    return [tuple(r) for r in df.where(F.col("posting_period") == period).select(*PROVISION_COLUMNS).collect()]


def test_posting_fills_only_its_period_and_keeps_every_row(spark, scratch):
    src = sources(
        spark,
        provision_ledger=[BASE_LEDGER, BASE_LEDGER, ledger_row(cost_item="09999"), ledger_row(posting_period="201911")],
    )
    stored = ledger.post_ledger_provisions(src, scratch, CFG)
    assert stored.count() == 4
    assert sorted(provisions(stored, "201912"), key=str) == [
        (D(200), D(200), D(18)),
        (D(200), D(200), D(18)),
        (None, D(0), D(18)),
    ]
    assert provisions(stored, "201911") == [(None, None, None)]


def test_posting_again_replaces_its_own_period_only(spark, scratch):
    rows = [BASE_LEDGER, ledger_row(posting_period="201911", period="201911")]
    ledger.post_ledger_provisions(sources(spark, provision_ledger=rows), scratch, CFG)
    ledger.post_ledger_provisions(sources(spark), scratch, CFG.with_(close_period="201911"))
    doubled = sources(spark, payment_certificates=[certificate(amount=D("200.00"))])
    for _ in range(2):
        stored = ledger.post_ledger_provisions(doubled, scratch, CFG)
        assert provisions(stored, "201912") == [(D(400), D(400), D(18))]
        assert provisions(stored, "201911") == [(None, D(0), D(0))]


def test_posting_keeps_further_columns_and_earlier_provisions(spark, scratch):
    rows = [BASE_LEDGER, ledger_row(posting_period="201911")]
    src = sources(spark, provision_ledger=rows)
    wide = src.provision_ledger.withColumns({"_company": F.lit("note"), "cost_provision": F.lit(7).cast("decimal(25,0)")})
    stored = ledger.post_ledger_provisions(src.replace(provision_ledger=wide), scratch, CFG)
    assert {r["_company"] for r in stored.collect()} == {"note"}
    assert provisions(stored, "201912") == [(D(200), D(200), D(18))]
    assert provisions(stored, "201911") == [(D(7), None, None)]


def test_a_stopped_posting_does_not_show(spark, scratch):
    src = sources(spark)
    ledger.post_ledger_provisions(src, scratch, CFG)
    (done,) = os.listdir(os.path.join(scratch, "posted"))
    # A later attempt that wrote rows but never finished.
    ledger.read_ledger(spark, scratch).write.parquet(os.path.join(scratch, "posted", "201912-00000002-00000001-stopped"))
    os.rename(
        os.path.join(scratch, "posted", "201912-00000002-00000001-stopped", "_SUCCESS"),
        os.path.join(scratch, "posted", "201912-00000002-00000001-stopped", "_moved"),
    )
    assert ledger.read_ledger(spark, scratch).count() == 1
    assert ledger.post_ledger_provisions(src, scratch, CFG).count() == 1
    assert done in os.listdir(os.path.join(scratch, "posted"))


def test_the_stored_ledger_takes_new_months_and_late_rows(spark, scratch):
    november, january = (ledger_row(posting_period=p, period=p) for p in ("201911", "202001"))
    late = ledger_row(cost_item="09999")
    ledger.post_ledger_provisions(sources(spark, provision_ledger=[BASE_LEDGER, BASE_LEDGER, november]), scratch, CFG)
    grown = sources(spark, provision_ledger=[BASE_LEDGER, january, BASE_LEDGER, late, november, BASE_LEDGER])
    for _ in range(2):
        stored = ledger.post_ledger_provisions(grown, scratch, CFG.with_(close_period="202001"))
        assert stored.count() == 6
        assert provisions(stored, "202001") == [(None, D(0), D(0))]
        # The two rows that were there keep their provisions; a third copy and a late row came after that close.
        assert sorted(provisions(stored, "201912"), key=str) == [(D(200), D(200), D(18))] * 2 + [(None, None, None)] * 2
    again = ledger.post_ledger_provisions(grown, scratch, CFG)
    assert sorted(provisions(again, "201912"), key=str) == [(D(200), D(200), D(18))] * 3 + [(None, D(0), D(18))]


def test_a_posting_shows_by_name_once_it_is_published(spark, scratch):
    rows = [BASE_LEDGER, ledger_row(posting_period="202001", period="202001"), ledger_row(posting_period="202003")]
    src, table = sources(spark, provision_ledger=rows), "ledger_of_test"
    first = ledger.post_ledger_provisions(src, scratch, CFG.with_(close_period="202001"), table)
    assert provisions(first, "201912") == [(None, None, None)]
    # A posting that stops before it is published changes nothing for readers by name.
    ledger.post_ledger_provisions(src, scratch, CFG)
    assert provisions(spark.table(table), "201912") == [(None, None, None)]
    ledger.publish_ledger(spark, scratch, table)
    assert provisions(spark.table(table), "201912") == [(D(200), D(200), D(18))]
    assert spark.table(table).count() == 3


def test_closes_posted_in_turn_equal_single_postings(spark, data_dir, scratch):
    src = load_sources(spark, os.path.join(data_dir, "sf0.001"))
    closes = ("201911", "201912")
    for _ in range(2):
        found = ledger.publish_monthly_closes(src, scratch, "closes_of_test", closes)
    assert found.drop(*PROVISION_COLUMNS).exceptAll(src.provision_ledger).isEmpty()
    assert found.count() == src.provision_ledger.count()
    for period in closes:
        alone = ledger.post_ledger_provisions(src, os.path.join(scratch, period), CFG.with_(close_period=period))
        ours = found.where(F.col("posting_period") == period)
        assert as_bag(ours.collect()) == as_bag(alone.where(F.col("posting_period") == period).collect())
    assert found.where(~F.col("posting_period").isin(*closes) & F.col("certificate_provision").isNotNull()).isEmpty()


def test_closes_take_their_figures_from_one_pass(spark, scratch, monkeypatch):
    passes, accrual_rows = [], ledger.accrual_rows
    monkeypatch.setattr(ledger, "accrual_rows", lambda *args: passes.append(args) or accrual_rows(*args))
    src = sources(spark, provision_ledger=[BASE_LEDGER, ledger_row(posting_period="202001", period="202001")])
    found = ledger.publish_monthly_closes(src, scratch, "one_pass_of_test", ("201912", "202001"), CFG)
    assert provisions(found, "201912") == [(D(200), D(200), D(18))]
    assert provisions(found, "202001") == [(None, D(0), D(0))]
    assert len(passes) == 1


def test_variance_compares_with_budget_and_the_month_before(spark):
    november = certificate(cert_id=2, amount=D("30.00"), created_at=TS(2019, 11, 5))
    src = sources(
        spark,
        payment_certificates=[certificate(), november],
        line_allocations=[(c, 1, "05150", D("100"), D("1")) for c in (1, 2)],
        status_history=[(c, 1, TS(2019, 12, 15), TS(2019, 12, 15), "usr01") for c in (1, 2)],
        provision_ledger=[
            BASE_LEDGER,
            ledger_row(cost_item="09999", budget_amount=None),
            ledger_row(project_code="p1 ", posting_period="201911", period="201911"),
            ledger_row(posting_period="201911", period="201801"),
        ],
    )
    got = {r["cost_item"]: r.asDict() for r in ledger.provision_variance(src, CFG).collect()}
    assert len(got) == 2
    assert got["05150"]["certificate_over_budget"] == D(-800) and got["05150"]["retention_over_budget"] == D(-982)
    assert (got["05150"]["cost_change"], got["05150"]["certificate_change"]) == (D(140), D(140))
    assert got["05150"]["retention_change"] == D(0)
    assert got["09999"]["certificate_over_budget"] is None and got["09999"]["certificate_change"] is None


def test_rollforward_carries_the_balance(spark):
    early = certificate(cert_id=2, amount=D("5.00"), created_at=TS(2017, 6, 1))
    src = sources(
        spark,
        payment_certificates=[certificate(), certificate(), early],
        line_allocations=[(c, n, center, D("50"), D("1")) for c in (1, 2) for n, center in ((1, "05150"), (2, "05151"))],
        status_history=[(c, 1, TS(2019, 12, 15), TS(2019, 12, 15), "usr01") for c in (1, 2)],
    )
    got = {r["period"]: tuple(r)[3:] for r in review.accrual_rollforward(src, CFG).collect()}
    assert len(got) == 26
    assert got["201801"] == (D(10), D(0), D(0), D(10))
    assert got["201912"] == (D(10), D(200), D(0), D(210))
    assert got["202001"] == (D(210), D(0), D(210), D(0))
    assert got["202002"] == (D(0), D(0), D(0), D(0))


@pytest.mark.parametrize(
    ("changes", "want"),
    [
        ({}, []),
        ({"ap_documents": [(1000, "0201", "5000", "D", "202001", D("100.00"), TS(2020, 2, 1))]}, [("added", 1, 1)]),
        (
            {
                "payment_certificates": [certificate(status_id=7)],
                "status_history": [
                    (1, 1, TS(2019, 12, 15), TS(2019, 12, 15), "usr01"),
                    (1, 7, TS(2020, 1, 5), TS(2020, 2, 3), "usr01"),
                ],
            },
            [("removed", 1, 7)],
        ),
        ({"status_history": [(1, 1, TS(2019, 12, 15), TS(2020, 2, 3), "usr01")]}, [("added", None, 1)]),
    ],
)
def test_restatement_lists_what_changed_after_the_close(spark, changes, want):
    got = review.accrual_restatement(sources(spark, **changes), CFG).collect()
    assert [(r["change"], r["status_then"], r["status_now"]) for r in got] == want
    assert all(r["amount_local"] == D(200) for r in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_development_equals_restating_each_month_end(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    src = load_sources(spark, folder)
    found = {(r["close_period"], r["known_period"]): r for r in review.accrual_development(src, CFG).collect()}
    assert len(found) == 351
    for close, closed, known in (("201911", TS(2020, 1, 1), "201912"), ("201912", TS(2020, 1, 1), "201912"), ("201912", TS(2020, 3, 1), "202002")):
        cfg = CFG.with_(close_period=close)
        then, _ = review.known_before(src, src.payment_certificates, closed)
        certs = accruals.accrual_rows(then, cfg, close_only=True).select("cert_id", (F.col("amount") * F.col("fx_rate")).alias("a")).distinct()
        count, total = certs.agg(F.count("*"), F.coalesce(F.sum("a"), F.lit(0))).first()
        assert (found[close, known]["certificates"], found[close, known]["amount_total"]) == (count, total), (close, known)
    for (close, known), r in found.items():
        before = found.get((close, previous_period(known)))
        assert r["certificates"] == (before["certificates"] if before else 0) + r["added"] - r["removed"]


def test_development_follows_a_status_that_changes_and_returns(spark):
    history = [(1, s, TS(2019, 12, 15 + i), TS(2020, m, 5), "usr01") for i, (s, m) in enumerate([(1, 1), (7, 2), (1, 3)])]
    src = sources(spark, status_history=history + history[:1])
    found = review.accrual_development(src, CFG.with_(last_period="202004")).where("close_period = '201912'").orderBy("known_period").collect()
    # Without any known status in December the certificate was not accrued, though it was created then.
    want = [("201912", 0, 0, 0), ("202001", 1, 1, 0), ("202002", 0, 0, 1), ("202003", 1, 1, 0), ("202004", 1, 0, 0)]
    assert [(r["known_period"], r["certificates"], r["added"], r["removed"]) for r in found] == want
    assert [r["amount_total"] for r in found] == [D(0), D(200), D(0), D(200), D(200)]


@pytest.mark.parametrize(
    ("changes", "want"),
    [
        ({}, set()),
        ({"payment_certificates": [certificate(has_vat=None, invoice_id=None)]}, {"vat", "invoice"}),
        ({"payment_certificates": [certificate(status_id=7)]}, {"status", "history"}),
        ({"payment_certificates": [certificate(subcontract_id=99)]}, {"subcontract"}),
        ({"invoices": [(100, "0201-1", None, "V1", D("1"))]}, {"issue date", "ap document"}),
        ({"invoices": [(100, "0201-5000", TS(2019, 12, 31), "V1", D("1"))]}, {"same period"}),
        ({"line_allocations": [(1, 1, "05154", D("100"), D("1"))]}, {"cost center"}),
        ({"legal_entities": [], "projects": [], "consolidated_subcontracts": []}, {"legal entity", "project", "vendor"}),
    ],
)
def test_exclusion_reasons_name_each_failed_condition(spark, changes, want):
    got = [r["reason"] for r in review.accrual_exclusion_reasons(sources(spark, **changes), CFG).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_certificate_of_the_month_is_accrued_or_explained(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    src = load_sources(spark, folder)
    month = src.payment_certificates.where(F.date_format("created_at", "yyyyMM") == "201912").select("cert_id").distinct()
    accrued = accruals.accrual_rows(src, CFG, close_only=True).select("cert_id").distinct()
    explained = review.accrual_exclusion_reasons(src, CFG).select("cert_id").distinct()
    assert as_bag(accrued.union(explained).collect()) == as_bag(month.collect())
