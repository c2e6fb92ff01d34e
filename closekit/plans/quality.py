"""Data-quality checks run before a close.

They show the certificates and invoices that the accrual reports silently
drop (no invoice, no payables document, current status missing from the
history), count broken references between the inputs, and list status
changes that arrived after a close had already run.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closekit.config import CloseConfig
from closekit.functions import in_periods, key, local_amount, period_key, timestamp_literal
from closekit.operators import ap_references, status_ids
from closekit.sources import CloseSources

DEFAULT = CloseConfig()

# The close's status changes count when they happened before this moment.
DEFAULT_LATE_CUTOFF = dt.datetime(2020, 2, 1)


def uninvoiced_certificates(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Certificates in an accrual status, created in the range, with no known invoice."""
    certs = (
        src.payment_certificates.select("cert_id", "subcontract_id", "invoice_id", "status_id", "created_at", "amount", "fx_rate")
        .where(in_periods("created_at", cfg.first_period, cfg.last_period))
        .join(status_ids(src.statuses, cfg.accrual_statuses).select("status_id"), "status_id")
    )
    # Certificates without an invoice id need no lookup; keeping them out of
    # the join keeps their NULL key from piling into one shuffle partition.
    unknown = certs.where(F.col("invoice_id").isNotNull()).join(src.invoices.select("invoice_id"), "invoice_id", "left_anti")
    missing = certs.where(F.col("invoice_id").isNull()).unionByName(unknown)
    return missing.select(
        "cert_id",
        "subcontract_id",
        period_key("created_at").alias("created_period"),
        F.when(F.col("invoice_id").isNull(), F.lit("no invoice")).otherwise(F.lit("unknown invoice")).alias("missing"),
        local_amount("amount", "fx_rate").alias("amount_local"),
    )


def unmatched_invoices(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Invoices carried by certificates but lacking a payables document of the accrual type.

    ``any_document`` tells whether a document of another type matches the
    folio; ``certificates`` counts the certificates naming the invoice.
    """
    carried = (
        src.payment_certificates.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("certificates"))
    )
    wanted = cfg.ap_doc_type.rstrip(" ").lower()
    refs = ap_references(src.ap_documents).groupBy("ref_key").agg(
        F.max(key("doc_type") == F.lit(wanted)).alias("has_type")
    )
    invoices = src.invoices.select("invoice_id", "folio").join(carried, "invoice_id")
    joined = invoices.join(refs, key(invoices["folio"]) == refs["ref_key"], "left")
    return joined.where(~F.coalesce(F.col("has_type"), F.lit(False))).select(
        "invoice_id",
        "folio",
        F.col("ref_key").isNotNull().alias("any_document"),
        "certificates",
    )


def certificates_missing_history(src: CloseSources) -> DataFrame:
    """Certificates whose current status never appears in their history.

    One aggregation of the history per certificate gives both its row count
    and its set of recorded statuses (at most the few statuses there are),
    so the history is shuffled once and the certificates join it by id.
    """
    history = src.status_history.groupBy("cert_id").agg(
        F.count(F.lit(1)).alias("history_rows"), F.collect_set("status_id").alias("statuses")
    )
    joined = src.payment_certificates.select("cert_id", "status_id").join(history, "cert_id", "left")
    recorded = F.coalesce(F.array_contains("statuses", F.col("status_id")), F.lit(False))
    return joined.where(~recorded).select(
        "cert_id", "status_id", F.coalesce(F.col("history_rows"), F.lit(0)).cast("bigint").alias("history_rows")
    )


def _orphan_count(name: str, child: DataFrame, child_key: Column, target: DataFrame, target_key: Column) -> DataFrame:
    """Rows of ``child`` with a non-NULL reference, and those matching no target.

    The child rows are counted per reference value before the join, a
    partial aggregate that collapses a value held by many rows on the map
    side; the join then meets one row per value.
    """
    refs = (
        child.select(child_key.alias("_ref"))
        .where(F.col("_ref").isNotNull())
        .groupBy("_ref")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    targets = target.select(target_key.alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    joined = refs.join(targets.withColumn("_hit", F.lit(True)), "_ref", "left")
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("checked_rows"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
    ).select(F.lit(name).alias("reference"), "checked_rows", "orphan_rows")


def orphan_references(src: CloseSources) -> DataFrame:
    """For each reference between the inputs, the rows whose reference finds no target."""
    c = F.col
    certs, subs = src.payment_certificates, src.subcontracts
    checks = [
        ("payment_certificates.subcontract_id", certs, c("subcontract_id"), subs, c("subcontract_id")),
        ("payment_certificates.invoice_id", certs, c("invoice_id"), src.invoices, c("invoice_id")),
        ("payment_certificates.status_id", certs, c("status_id"), src.statuses, c("status_id")),
        ("line_allocations.cert_id", src.line_allocations, c("cert_id"), certs, c("cert_id")),
        ("status_history.cert_id", src.status_history, c("cert_id"), certs, c("cert_id")),
        ("subcontracts.consolidated_id", subs, c("consolidated_id"), src.consolidated_subcontracts, c("consolidated_id")),
        ("subcontracts.unit_id", subs, c("unit_id"), src.purchasing_units, c("unit_id")),
        ("subcontracts.status_id", subs, c("status_id"), src.statuses, c("status_id")),
        ("subcontracts.buyer_tax_id", subs, key("buyer_tax_id"), src.legal_entities, key("tax_id")),
        ("purchasing_units.project_code", src.purchasing_units, key("project_code"), src.projects, key("project_code")),
        ("invoices.folio", src.invoices, key("folio"), ap_references(src.ap_documents), c("ref_key")),
    ]
    return reduce(DataFrame.unionByName, [_orphan_count(*check) for check in checks])


def late_status_changes(src: CloseSources, cutoff: dt.datetime = DEFAULT_LATE_CUTOFF) -> DataFrame:
    """Distinct status changes effective before ``cutoff`` but recorded at or after it.

    ``delay_days`` is the number of whole days between the change and its
    recording.
    """
    bound = timestamp_literal(cutoff)
    late = src.status_history.where((F.col("changed_at") < bound) & (F.col("recorded_at") >= bound)).distinct()
    # The difference of two zone-less times, so clock changes of the session's zone don't count.
    return late.withColumn("delay_days", F.expr("extract(DAY FROM recorded_at - changed_at)").cast("int"))
