"""DataFrame operators: filters, joins and shaping steps of the close reports."""

from closekit.operators.filters import (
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
    status_ids,
)
from closekit.operators.joins import (
    ap_references,
    certificate_allocations,
    invoice_certificate_allocations,
    join_allocations,
    join_certificate_status,
    join_ledger_accruals,
    join_ledger_retentions,
    join_projects,
    join_subcontracts,
    join_vendor,
    keep_unmatched_join,
    match_ap_documents,
    match_status_history,
    project_units,
    subcontract_status_roles,
    vendor_subcontracts,
)
from closekit.operators.shaping import distinct_rows, group_keys, order_by_position, project_report, trim_text_columns

__all__ = [
    "ap_references",
    "certificate_allocations",
    "distinct_rows",
    "exclude_cost_centers",
    "filter_ap_type",
    "filter_companies",
    "filter_cutoff",
    "filter_open_balance",
    "filter_period",
    "filter_period_mismatch",
    "filter_period_range",
    "filter_statuses",
    "filter_vat",
    "group_keys",
    "invoice_certificate_allocations",
    "join_allocations",
    "join_certificate_status",
    "join_ledger_accruals",
    "join_ledger_retentions",
    "join_projects",
    "join_subcontracts",
    "join_vendor",
    "keep_unmatched_join",
    "match_ap_documents",
    "match_status_history",
    "order_by_position",
    "project_report",
    "project_units",
    "status_ids",
    "subcontract_status_roles",
    "trim_text_columns",
    "vendor_subcontracts",
]
