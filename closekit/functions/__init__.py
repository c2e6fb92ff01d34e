"""Column-level functions: text keys, periods, dates and amounts."""

from closekit.functions.columns import (
    ap_reference,
    calendar_date,
    in_periods,
    key,
    key_in,
    key_literals,
    local_amount,
    on_or_before,
    period_key,
    period_key_from_parts,
    retention_balance,
    text_calendar_date,
    timestamp_literal,
    trimmed,
    vat_withholding_label,
)

__all__ = [
    "ap_reference",
    "calendar_date",
    "in_periods",
    "key",
    "key_in",
    "key_literals",
    "local_amount",
    "on_or_before",
    "period_key",
    "period_key_from_parts",
    "retention_balance",
    "text_calendar_date",
    "timestamp_literal",
    "trimmed",
    "vat_withholding_label",
]
