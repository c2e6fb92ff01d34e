"""One-step views of the close inputs.

Each view applies one derived column, filter or join of the reports to the
inputs, so that a step can be inspected on its own: when a report loses a
certificate, the view of the step that dropped it shows why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.config import CloseConfig
from closekit.functions import (
    ap_reference,
    calendar_date,
    local_amount,
    period_key,
    period_key_from_parts,
    retention_balance,
    vat_withholding_label,
)
from closekit.operators import (
    certificate_allocations,
    distinct_rows,
    exclude_cost_centers,
    filter_ap_type,
    filter_companies,
    filter_cutoff,
    filter_open_balance,
    filter_period,
    filter_period_mismatch,
    filter_period_range,
    filter_statuses,
    filter_vat,
    group_keys,
    invoice_certificate_allocations,
    join_certificate_status,
    match_ap_documents,
    match_status_history,
    order_by_position,
    project_units,
    subcontract_status_roles,
    vendor_subcontracts,
)
from closekit.plans.accruals import accrual_detail
from closekit.plans.context import subcontract_context
from closekit.sources import CloseSources

DEFAULT = CloseConfig()


def certificate_dates(src: CloseSources) -> DataFrame:
    """Creation and approval dates of every certificate."""
    return src.payment_certificates.select(
        "cert_id",
        calendar_date("created_at").alias("created_on"),
        calendar_date("approved_at").alias("approved_on"),
    )


def certificate_periods(src: CloseSources) -> DataFrame:
    """Creation period of every certificate and issue period of its invoice.

    Certificates without an invoice id skip the join, so their NULL key does
    not pile into one shuffle partition.
    """
    invoices = src.invoices.select("invoice_id", "issued_at")
    certs = src.payment_certificates.select("cert_id", "invoice_id", "created_at")
    invoiced = certs.where(F.col("invoice_id").isNotNull()).join(invoices, "invoice_id", "left")
    uninvoiced = certs.where(F.col("invoice_id").isNull()).withColumn("issued_at", F.lit(None).cast("timestamp_ntz"))
    return invoiced.unionByName(uninvoiced).select(
        "cert_id",
        period_key("created_at").alias("created_period"),
        period_key("issued_at").alias("invoice_period"),
    )


def certificate_periods_from_parts(src: CloseSources) -> DataFrame:
    """The creation period built from year and month, checked against the period key."""
    built = period_key_from_parts("created_at")
    return src.payment_certificates.select(
        "cert_id",
        built.alias("period_from_parts"),
        (built == period_key("created_at")).alias("same_as_period"),
    )


def ap_document_references(src: CloseSources) -> DataFrame:
    """The invoice reference of every AP document."""
    return src.ap_documents.select("ap_doc_id", ap_reference("company_id", "ref_number").alias("reference"))


def subcontract_vat_labels(src: CloseSources) -> DataFrame:
    """Whether each subcontract withholds VAT."""
    return src.subcontracts.select("subcontract_id", vat_withholding_label("vat_withholding_flag").alias("withholds_vat"))


def certificate_local_amounts(src: CloseSources) -> DataFrame:
    """Every certificate amount in local currency."""
    return src.payment_certificates.select("cert_id", local_amount("amount", "fx_rate").alias("amount_local"))


def subcontract_retention_balances(src: CloseSources) -> DataFrame:
    """Withheld, returned and outstanding retention of every subcontract."""
    return src.subcontracts.select(
        "subcontract_id",
        local_amount("retention_withheld", "fx_rate").alias("withheld_local"),
        local_amount("retention_returned", "fx_rate").alias("returned_local"),
        retention_balance("retention_withheld", "retention_returned", "fx_rate").alias("balance"),
    )


def distinct_history(src: CloseSources) -> DataFrame:
    """The status history without repeated rows."""
    return distinct_rows(src.status_history)


def ap_reference_groups(src: CloseSources) -> DataFrame:
    """AP documents grouped by company, reference and posting period, showing company and reference."""
    return group_keys(
        src.ap_documents, ["company_id", "ref_number", "posting_period"], ["company_id", "ref_number"]
    )


def ledger_sorted_by_position(src: CloseSources, position: int = 2) -> DataFrame:
    """The provisions ledger sorted by the column at ``position``, NULLs first."""
    return order_by_position(src.provision_ledger, position)


def projects_of_companies(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Projects of the close companies."""
    return filter_companies(src.projects, cfg.companies)


def certificates_in_statuses(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Certificates whose current status is an accrual status."""
    certs = src.payment_certificates.select("cert_id", "status_id")
    return filter_statuses(certs, src.statuses, cfg.accrual_statuses).select(
        "cert_id", "status_id", "status_label"
    )


def allocations_kept(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Allocation rows whose cost center is present and not excluded."""
    return exclude_cost_centers(src.line_allocations, cfg.excluded_cost_centers)


def certificates_with_vat(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Certificates carrying VAT."""
    return filter_vat(src.payment_certificates.select("cert_id", "has_vat"), cfg.vat_flag)


def ap_documents_of_type(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """AP documents of the configured type."""
    return filter_ap_type(src.ap_documents, cfg.ap_doc_type)


def certificates_in_range(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Certificates created within the configured period range."""
    certs = filter_period_range(src.payment_certificates, cfg.first_period, cfg.last_period)
    return certs.select("cert_id", period_key("created_at").alias("created_period"))


def certificates_of_close_period(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Certificates created in the close period."""
    certs = filter_period(src.payment_certificates, "created_at", cfg.close_period)
    return certs.select("cert_id", calendar_date("created_at").alias("created_on"))


def certificates_invoiced_in_other_period(src: CloseSources) -> DataFrame:
    """Certificates whose invoice carries a different month than their creation."""
    invoices = src.invoices.select("invoice_id", "issued_at")
    joined = src.payment_certificates.select("cert_id", "invoice_id", "created_at").join(invoices, "invoice_id")
    return filter_period_mismatch(joined).select(
        "cert_id",
        period_key("created_at").alias("created_period"),
        period_key("issued_at").alias("invoice_period"),
    )


def certificates_by_cutoff(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Certificates created on or before the retention cutoff."""
    return filter_cutoff(src.payment_certificates.select("cert_id", "created_at"), cfg.retention_cutoff)


def subcontracts_with_open_balance(src: CloseSources) -> DataFrame:
    """Subcontracts whose retention balance is not zero."""
    return filter_open_balance(src.subcontracts).select(
        "subcontract_id",
        local_amount("retention_withheld", "fx_rate").alias("withheld_local"),
        local_amount("retention_returned", "fx_rate").alias("returned_local"),
    )


def invoice_chain(src: CloseSources) -> DataFrame:
    """Invoices, their certificates and those certificates' allocations."""
    invoices = src.invoices.select("invoice_id", "folio", "issued_at")
    certs = src.payment_certificates.select(
        "invoice_id", "cert_id", "cert_number", "status_id", "created_at", "amount", "fx_rate"
    )
    allocations = src.line_allocations.select("cert_id", "line_id", "cost_center")
    return invoice_certificate_allocations(invoices, certs, allocations).select(
        "invoice_id",
        "folio",
        "issued_at",
        "cert_id",
        "cert_number",
        "status_id",
        "created_at",
        "amount",
        "fx_rate",
        "line_id",
        "cost_center",
    )


def invoices_with_ap_match(src: CloseSources) -> DataFrame:
    """Invoices whose folio matches some AP document reference."""
    return match_ap_documents(src.invoices.select("invoice_id", "folio", "issued_at"), src.ap_documents)


def certificate_status_labels(src: CloseSources) -> DataFrame:
    """Every certificate with the label of its current status."""
    certs = src.payment_certificates.select("cert_id", "status_id")
    return join_certificate_status(certs, src.statuses).select("cert_id", "status_id", "status_label")


def subcontract_lookup(src: CloseSources) -> DataFrame:
    """Each subcontract resolved to legal entity, unit, project, company and vendor."""
    return subcontract_context(src).select(
        "subcontract_id", "legal_name", "unit_id", "project_code", "project_name", "company_id", "vendor_name"
    )


def unit_projects(src: CloseSources) -> DataFrame:
    """Purchasing units with the project whose code they carry."""
    return project_units(src.purchasing_units, src.projects).select(
        "unit_id", "project_code", "project_name", "company_id"
    )


def vendor_records(src: CloseSources) -> DataFrame:
    """Originating records with their vendor and the subcontracts referring to them."""
    return vendor_subcontracts(src.consolidated_subcontracts, src.subcontracts)


def certificates_in_history(src: CloseSources) -> DataFrame:
    """Certificates whose current status appears in their own history."""
    certs = src.payment_certificates.select("cert_id", "status_id")
    return match_status_history(certs, src.status_history)


def certificate_status_roles(src: CloseSources) -> DataFrame:
    """Each certificate with its own status label and its subcontract's status description."""
    return subcontract_status_roles(
        src.payment_certificates, src.subcontracts, src.statuses
    ).select("cert_id", "subcontract_id", "cert_status_label", "subcontract_status_description")


def certificate_allocation_rows(src: CloseSources) -> DataFrame:
    """Each certificate with each of its allocation rows."""
    certs = src.payment_certificates.select("cert_id", "invoice_id")
    return certificate_allocations(certs, src.line_allocations).select(
        "cert_id", "invoice_id", "line_id", "cost_center", "share_pct", "line_amount"
    )


def accrual_detail_filtered(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """The accrual detail report under the optional filters of ``cfg``."""
    return accrual_detail(src, cfg)
