"""Streaming versions of the close reports."""

from closekit.streaming.streams import (
    accrual_amounts_stream_frame,
    certificate_register_frame,
    history_dedup_stream_frame,
    invoice_ap_match_stream_frame,
    open_retentions_stream_frame,
    read_register,
    read_sink,
    read_stream,
    run_stream,
)

__all__ = [
    "accrual_amounts_stream_frame",
    "certificate_register_frame",
    "history_dedup_stream_frame",
    "invoice_ap_match_stream_frame",
    "open_retentions_stream_frame",
    "read_register",
    "read_sink",
    "read_stream",
    "run_stream",
]
