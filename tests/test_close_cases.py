"""Hand-built cases for the five close reports, one change at a time."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from closekit.config import CloseConfig
from closekit.plans import accruals, ledger, quality, retentions, summaries
from tests.linked import TS, base_rows, certificate, sources, subcontract

D = Decimal
CFG = CloseConfig()


def rows(df):
    return [r.asDict() for r in df.collect()]


def counts(src):
    return (
        accruals.accrual_detail(src, CFG).count(),
        accruals.accrual_amounts(src, CFG).count(),
        accruals.ledger_accruals(src, CFG).count(),
        retentions.open_retentions(src, CFG).count(),
        retentions.ledger_retentions(src, CFG).count(),
    )


def test_base_case_gives_one_row_everywhere(spark):
    src = sources(spark)
    assert counts(src) == (1, 1, 1, 1, 1)
    detail = rows(accruals.accrual_detail(src, CFG))[0]
    assert detail["amount_local"] == D("200")
    assert detail["created_period"] == "201912" and detail["invoice_period"] == "202001"
    assert detail["withholds_vat"] == "SI" and detail["status_label"] == "EstadoPago Aprobado"
    assert detail["created_on"] == dt.date(2019, 12, 15) and detail["approved_on"] == dt.date(2019, 12, 20)
    ledger = rows(accruals.ledger_accruals(src, CFG))[0]
    assert ledger["accrual_amount"] == D("200") and ledger["budget_amount"] == D("1000.00")
    ret = rows(retentions.open_retentions(src, CFG))[0]
    assert (ret["withheld_local"], ret["returned_local"], ret["period"]) == (D("30"), D("12"), "201912")
    assert ret["status_description"] == "Vigente" and ret["vendor_name"] == "Proveedor Uno"


@pytest.mark.parametrize("status_id", [3, 4])
def test_padded_or_upper_case_label_still_matches(spark, status_id):
    src = sources(
        spark,
        payment_certificates=[certificate(status_id=status_id)],
        status_history=[(1, status_id, TS(2019, 12, 15), TS(2019, 12, 15), "usr01")],
    )
    assert counts(src) == (1, 1, 1, 1, 1)


def test_label_with_leading_space_matches_nothing(spark):
    src = sources(
        spark,
        payment_certificates=[certificate(status_id=11)],
        status_history=[(1, 11, TS(2019, 12, 15), TS(2019, 12, 15), "usr01")],
    )
    assert counts(src) == (0, 0, 0, 0, 0)


@pytest.mark.parametrize(
    "change",
    [
        {"payment_certificates": [certificate(invoice_id=None)]},
        {"line_allocations": []},
        {"line_allocations": [(1, 1, None, D("100"), D("100"))]},
    ],
    ids=["no invoice", "no allocation", "null cost center"],
)
def test_missing_links_drop_accruals_but_not_retentions(spark, change):
    assert counts(sources(spark, **change)) == (0, 0, 0, 1, 1)


@pytest.mark.parametrize(
    "change",
    [{"consolidated_subcontracts": []}, {"legal_entities": []}, {"projects": []}],
    ids=["no consolidated record", "no legal entity", "no project"],
)
def test_missing_context_drops_everything(spark, change):
    assert counts(sources(spark, **change)) == (0, 0, 0, 0, 0)


@pytest.mark.parametrize(
    "issued, expected",
    [(TS(2019, 11, 30), 1), (TS(2019, 12, 31), 0), (None, 0)],
    ids=["earlier month", "same month", "undated"],
)
def test_period_mismatch_runs_both_ways(spark, issued, expected):
    src = sources(spark, invoices=[(100, "0201-5000", issued, "V1", D("100.00"))])
    assert accruals.accrual_detail(src, CFG).count() == expected


def test_second_cost_center_repeats_full_amount(spark):
    src = sources(spark, line_allocations=[(1, 1, "05150", D("50"), D("50")), (1, 2, "05151", D("50"), D("50"))])
    detail = rows(accruals.accrual_detail(src, CFG))
    assert sorted((r["cost_center"], r["amount_local"]) for r in detail) == [("05150", D("200")), ("05151", D("200"))]


def test_excluded_cost_center_removes_only_its_allocation(spark):
    src = sources(spark, line_allocations=[(1, 1, "05150", D("50"), D("50")), (1, 2, "05154 ", D("50"), D("50"))])
    assert [r["cost_center"] for r in rows(accruals.accrual_detail(src, CFG))] == ["05150"]


def test_equal_amounts_of_two_certificates_merge_in_amounts(spark):
    src = sources(
        spark,
        payment_certificates=[certificate(), certificate(cert_id=2, cert_number=102)],
        line_allocations=[(1, 1, "05150", D("100"), D("100")), (2, 1, "05150", D("100"), D("100"))],
        status_history=[(1, 1, TS(2019, 12, 15), TS(2019, 12, 15), "u"), (2, 1, TS(2019, 12, 15), TS(2019, 12, 15), "u")],
    )
    assert counts(src)[:3] == (2, 1, 1)


def test_other_amount_repeats_the_ledger_row(spark):
    src = sources(
        spark,
        payment_certificates=[certificate(), certificate(cert_id=2, cert_number=102, amount=D("150.00"))],
        line_allocations=[(1, 1, "05150", D("100"), D("100")), (2, 1, "05150", D("100"), D("100"))],
        status_history=[(1, 1, TS(2019, 12, 15), TS(2019, 12, 15), "u"), (2, 1, TS(2019, 12, 15), TS(2019, 12, 15), "u")],
    )
    assert sorted(r["accrual_amount"] for r in rows(accruals.ledger_accruals(src, CFG))) == [D("200"), D("300")]
    assert retentions.open_retentions(src, CFG).count() == 1


def test_repeated_history_and_extra_ap_document_change_nothing(spark):
    base = base_rows()
    src = sources(
        spark,
        status_history=base["status_history"] * 3 + [(1, 5, TS(2019, 12, 1), TS(2019, 12, 1), "u")],
        ap_documents=base["ap_documents"] + [(1001, "0201", "5000", "D", "202003", D("1"), TS(2020, 3, 1))],
        line_allocations=base["line_allocations"] * 2,
    )
    assert counts(src) == (1, 1, 1, 1, 1)


@pytest.mark.parametrize(
    "change",
    [
        {"status_history": [(1, 2, TS(2019, 12, 15), TS(2019, 12, 15), "u")]},
        {"ap_documents": [(1000, "0201", "5000", "C", "202001", D("1"), TS(2020, 1, 1))]},
        {"ap_documents": [(1000, "0201", None, "D", "202001", D("1"), TS(2020, 1, 1))]},
        {"payment_certificates": [certificate(has_vat=0)]},
        {"payment_certificates": [certificate(has_vat=None)]},
    ],
    ids=["history lacks status", "ap type C", "null ref number", "no vat", "null vat"],
)
def test_accrual_gates(spark, change):
    assert accruals.accrual_detail(sources(spark, **change), CFG).count() == 0


def test_lower_case_ap_type_and_padded_folio_match(spark):
    src = sources(
        spark,
        ap_documents=[(1000, "0201", "5000", "d", "202001", D("1"), TS(2020, 1, 1))],
        invoices=[(100, "0201-5000  ", TS(2020, 1, 10), "V1", D("100.00"))],
    )
    assert accruals.accrual_detail(src, CFG).count() == 1


def test_in_process_status_is_a_retention_status_only(spark):
    src = sources(
        spark,
        payment_certificates=[certificate(status_id=6)],
        status_history=[(1, 6, TS(2019, 12, 15), TS(2019, 12, 15), "u")],
    )
    assert counts(src)[0] == 0 and counts(src)[3] == 1


@pytest.mark.parametrize(
    "change",
    [{"retention_returned": D("10.00")}, {"retention_returned": None}, {"fx_rate": D("0")}, {"fx_rate": None}],
    ids=["fully returned", "returned null", "rate zero", "rate null"],
)
def test_closed_or_unknown_balance_has_no_retention(spark, change):
    assert retentions.open_retentions(sources(spark, subcontracts=[subcontract(**change)]), CFG).count() == 0


def test_negative_balance_is_open(spark):
    src = sources(spark, subcontracts=[subcontract(retention_returned=D("11.00"))])
    r = rows(retentions.open_retentions(src, CFG))
    assert [(x["withheld_local"], x["returned_local"]) for x in r] == [(D("30"), D("33"))]


def test_retention_repeats_per_period_without_lower_bound(spark):
    src = sources(spark, payment_certificates=[certificate(), certificate(cert_id=2, created_at=TS(2017, 5, 3))])
    r = rows(retentions.open_retentions(src, CFG))
    assert sorted(x["period"] for x in r) == ["201705", "201912"]
    assert {(x["withheld_local"], x["returned_local"]) for x in r} == {(D("30"), D("12"))}


@pytest.mark.parametrize(
    "created, expected",
    [(TS(2020, 1, 31, 23, 59, 59, 999999), 1), (TS(2020, 2, 1), 0)],
    ids=["last instant of cutoff day", "next midnight"],
)
def test_cutoff_day_counts_whole(spark, created, expected):
    src = sources(spark, payment_certificates=[certificate(created_at=created)])
    assert retentions.open_retentions(src, CFG).count() == expected


@pytest.mark.parametrize(
    "created, expected",
    [(TS(2020, 2, 29, 23, 59, 59, 999999), 1), (TS(2020, 3, 1), 0)],
    ids=["last instant of range", "first instant after"],
)
def test_period_range_is_inclusive(spark, created, expected):
    src = sources(spark, payment_certificates=[certificate(created_at=created)])
    assert accruals.accrual_amounts(src, CFG).count() == expected


def test_ledger_period_columns_play_different_roles(spark):
    base = base_rows()["provision_ledger"]
    two_items = sources(spark, provision_ledger=base + [("0201", "P1", "09999", "201912", "201912", None, TS(2019, 12, 1))])
    assert accruals.ledger_accruals(two_items, CFG).count() == 1
    assert retentions.ledger_retentions(two_items, CFG).count() == 2
    earlier = sources(spark, provision_ledger=[("0201", "P1", "05150", "201912", "201911", None, TS(2019, 12, 1))])
    assert accruals.ledger_accruals(earlier, CFG).count() == 1
    assert retentions.ledger_retentions(earlier, CFG).count() == 0


def test_repeated_ledger_rows_repeat(spark):
    base = base_rows()["provision_ledger"]
    src = sources(spark, provision_ledger=base * 2)
    assert accruals.ledger_accruals(src, CFG).count() == 2
    assert retentions.ledger_retentions(src, CFG).count() == 2


def test_ledger_retentions_write_to_parquet(spark, scratch):
    df = retentions.ledger_retentions(sources(spark), CFG)
    assert len(set(df.columns)) == len(df.columns)
    df.write.parquet(f"{scratch}/ledger_retentions")
    assert spark.read.parquet(f"{scratch}/ledger_retentions").count() == 1


def test_padded_company_and_lower_case_project_code_still_link(spark):
    src = sources(
        spark,
        projects=[("p1 ", "Proyecto Uno", "0201 ", 1, dt.date(2015, 1, 1))],
        purchasing_units=[(30, "P1", "Unidad P1")],
    )
    detail = rows(accruals.accrual_detail(src, CFG))
    assert [(d["project_code"], d["company_id"]) for d in detail] == [("p1", "0201")]


@pytest.mark.parametrize(
    "change",
    [
        {"legal_name": "Otra Empresa"},
        {"ap_period": "201901"},
        {"invoiced_from": dt.date(2020, 2, 1)},
        {"project_status": 0},
    ],
    ids=["legal name", "ap period", "invoiced from", "project status"],
)
def test_optional_filter_that_matches_nothing_empties_the_report(spark, change):
    src = sources(spark)
    assert accruals.accrual_detail(src, CFG.with_(**change)).count() == 0


@pytest.mark.parametrize(
    "change",
    [
        {"legal_name": "EMPRESA UNO  "},
        {"ap_period": "202001"},
        {"invoiced_from": dt.date(2020, 1, 10)},
        {"project_status": 1},
    ],
    ids=["legal name", "ap period", "invoiced from", "project status"],
)
def test_optional_filter_that_matches_keeps_the_row(spark, change):
    assert accruals.accrual_detail(sources(spark), CFG.with_(**change)).count() == 1


def test_ap_period_needs_the_matching_document_itself(spark):
    base = base_rows()["ap_documents"]
    src = sources(spark, ap_documents=base + [(1001, "0201", "5000", "C", "201901", D("1"), TS(2019, 1, 1))])
    assert accruals.accrual_detail(src, CFG.with_(ap_period="201901")).count() == 0


@pytest.mark.parametrize("flag, label", [("0", "SI"), ("0 ", "SI"), ("1", "NO"), (None, "NO")])
def test_vat_withholding_label(spark, flag, label):
    src = sources(spark, subcontracts=[subcontract(vat_withholding_flag=flag)])
    assert rows(accruals.accrual_detail(src, CFG))[0]["withholds_vat"] == label


def test_close_period_outside_range_gives_nothing(spark):
    assert accruals.accrual_detail(sources(spark), CFG.with_(first_period="202001")).count() == 0


def test_accrual_is_reversed_at_the_close_of_its_invoice_month(spark):
    src = sources(spark)
    assert accruals.accrual_reversals(src, CFG).count() == 0
    january = rows(accruals.accrual_reversals(src, CFG.with_(close_period="202001")))
    assert [(r["close_period"], r["created_period"], r["invoice_period"], r["amount_local"]) for r in january] == [
        ("202001", "201912", "202001", D("200"))
    ]


def test_vendor_totals_count_each_certificate_once(spark):
    src = sources(spark, line_allocations=[(1, 1, "05150", D("50"), D("50")), (1, 2, "05151", D("50"), D("50"))])
    got = rows(accruals.accruals_by_vendor(src, CFG))
    assert [(r["vendor_name"], r["certificates"], r["amount_local_total"]) for r in got] == [("Proveedor Uno", 1, D("200"))]


@pytest.mark.parametrize("zone", ["America/Santiago", "Asia/Tokyo"])
def test_period_and_cutoff_bounds_ignore_the_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        cases = [
            (TS(2020, 1, 31, 23, 59, 59, 999999), 1, 0),
            (TS(2020, 2, 1), 0, 1),
            (TS(2020, 2, 29, 23, 59, 59, 999999), 0, 1),
            (TS(2020, 3, 1), 0, 0),
        ]
        for created, retained, in_range in cases:
            src = sources(spark, payment_certificates=[certificate(created_at=created)])
            assert retentions.open_retentions(src, CFG).count() == retained, created
            assert accruals.accrual_amounts(src, CFG).count() == in_range, created
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_delay_in_days_ignores_clock_changes(spark):
    src = sources(spark, status_history=[(1, 1, TS(2019, 8, 1), TS(2020, 1, 2), "u")])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Santiago"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            late = quality.late_status_changes(src, TS(2020, 1, 1))
            assert [r["delay_days"] for r in late.collect()] == [154]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_quantiles_of_large_amounts_are_stored_amounts(spark):
    amount = D("100289591980.52")
    src = sources(spark, payment_certificates=[certificate(amount=amount)])
    stored = accruals.accrual_amounts(src, CFG).first()["amount_local"]
    row = summaries.accrual_amount_quantiles(src, CFG).first()
    assert (row["p50"], row["p90"]) == (stored, stored)


def test_cost_provision_parts_add_up_over_lines(spark):
    whole = D("100")
    src = sources(spark, line_allocations=[(1, 1, "05150", whole, whole), (1, 2, "05151", whole, whole)])
    parts = {r["cost_item"]: r["cost_provision"] for r in ledger.cost_provisions(src, CFG).collect()}
    assert parts == {"05150": D("100"), "05151": D("100")}


def test_vendor_retention_counts_each_subcontract_once(spark):
    src = sources(spark, payment_certificates=[certificate(), certificate(cert_id=2, created_at=TS(2017, 5, 3))])
    got = rows(summaries.retention_balance_by_vendor(src, CFG))
    assert [(r["vendor_tax_id"], r["subcontracts"], r["balance_total"]) for r in got] == [("V1", 1, D("18"))]
