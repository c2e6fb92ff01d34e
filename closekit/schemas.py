"""Declared schemas of the close inputs.

Each input is read against its declaration: the declared columns are
selected, in this order and with these types, and any extra source column is
left out. Text codes such as cost centers and company codes are strings,
never numbers, because their leading zeros are significant.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ID = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()
_TS = T.TimestampNTZType()
_AMOUNT = T.DecimalType(18, 2)
_RATE = T.DecimalType(12, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "payment_certificates": _schema(
        ("cert_id", _ID),
        ("cert_number", _ID),
        ("subcontract_id", _ID),
        ("invoice_id", _ID),
        ("status_id", _INT),
        ("created_at", _TS),
        ("approved_at", _TS),
        ("amount", _AMOUNT),
        ("currency", _STR),
        ("fx_rate", _RATE),
        ("has_vat", _INT),
        ("updated_at", _TS),
    ),
    "line_allocations": _schema(
        ("cert_id", _ID),
        ("line_id", _INT),
        ("cost_center", _STR),
        ("share_pct", T.DecimalType(7, 4)),
        ("line_amount", _AMOUNT),
    ),
    "status_history": _schema(
        ("cert_id", _ID),
        ("status_id", _INT),
        ("changed_at", _TS),
        ("recorded_at", _TS),
        ("changed_by", _STR),
    ),
    "invoices": _schema(
        ("invoice_id", _ID),
        ("folio", _STR),
        ("issued_at", _TS),
        ("vendor_tax_id", _STR),
        ("total_amount", _AMOUNT),
    ),
    "ap_documents": _schema(
        ("ap_doc_id", _ID),
        ("company_id", _STR),
        ("ref_number", _STR),
        ("doc_type", _STR),
        ("posting_period", _STR),
        ("doc_amount", _AMOUNT),
        ("entered_at", _TS),
    ),
    "statuses": _schema(
        ("status_id", _INT),
        ("status_label", _STR),
        ("status_description", _STR),
        ("doc_kind", _STR),
    ),
    "subcontracts": _schema(
        ("subcontract_id", _ID),
        ("consolidated_id", _ID),
        ("buyer_tax_id", _STR),
        ("vendor_tax_id", _STR),
        ("unit_id", _INT),
        ("status_id", _INT),
        ("doc_number", _STR),
        ("doc_name", _STR),
        ("subcontract_number", _ID),
        ("vat_withholding_flag", _STR),
        ("retention_withheld", _AMOUNT),
        ("retention_returned", _AMOUNT),
        ("currency", _STR),
        ("fx_rate", _RATE),
        ("created_at", _TS),
    ),
    "consolidated_subcontracts": _schema(
        ("consolidated_id", _ID),
        ("vendor_name", _STR),
        ("vendor_tax_id", _STR),
    ),
    "legal_entities": _schema(
        ("tax_id", _STR),
        ("legal_name", _STR),
        ("country_code", _STR),
    ),
    "purchasing_units": _schema(
        ("unit_id", _INT),
        ("project_code", _STR),
        ("unit_name", _STR),
    ),
    "projects": _schema(
        ("project_code", _STR),
        ("project_name", _STR),
        ("company_id", _STR),
        ("project_status", _INT),
        ("started_on", T.DateType()),
    ),
    "provision_ledger": _schema(
        ("company_id", _STR),
        ("project_code", _STR),
        ("cost_item", _STR),
        ("posting_period", _STR),
        ("period", _STR),
        ("budget_amount", _AMOUNT),
        ("loaded_at", _TS),
    ),
}

# The twelve inputs that every close reads.
TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Further inputs, which only some jobs read.
SCHEMAS |= {
    "certificate_lines": _schema(("cert_id", _ID), ("line_id", _INT), ("amount", _AMOUNT)),
    "invoice_lines": _schema(
        ("invoice_id", _ID),
        ("line_no", _INT),
        ("currency", _STR),
        ("fx_rate", _RATE),
        ("net_amount", _AMOUNT),
        ("vat_amount", _AMOUNT),
    ),
    "subcontract_terms": _schema(("subcontract_id", _ID), ("end_date", T.DateType())),
}

# The three provision amount columns appended to the ledger, in order.
PROVISION_COLUMNS: tuple[str, ...] = ("cost_provision", "certificate_provision", "retention_provision")
PROVISION_TYPE = T.DecimalType(25, 0)

# Types of derived amounts: amount * rate is exact in DECIMAL(31,6).
LOCAL_AMOUNT_TYPE = T.DecimalType(31, 6)
BALANCE_TYPE = T.DecimalType(32, 6)
TOTAL_TYPE = T.DecimalType(38, 6)
