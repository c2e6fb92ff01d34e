"""Accruals: certificates created in one month and invoiced in another.

A certificate is accrued at month end when its work was certified in the
close month but its invoice carries another month. ``accrual_rows`` builds
the qualifying rows once; the reports project and deduplicate them. The
amounts are not split by allocation: a certificate's full amount repeats
for each cost center.

Plan shape. The certificates are cut first (VAT flag and a creation-time
range that reaches the Parquet scan), then joined to the small table of
accrual statuses, which Spark broadcasts. They meet their invoice, which
must have a type-D payables document with its folio (a semi join of the
invoices), their subcontract context, and finally their status history (the
current status must be in the certificate's set of recorded statuses) and
their cost-center allocations, reduced to distinct (certificate, cost
center) pairs; these last two joins share one partitioning by certificate.
The looked-up side is an ``AccrualLookups``, so a stream can prepare it once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.config import CloseConfig, period_start
from closekit.functions import (
    calendar_date,
    in_periods,
    key,
    local_amount,
    period_key,
    timestamp_literal,
    trimmed,
    vat_withholding_label,
)
from closekit.operators import (
    ap_references,
    distinct_rows,
    exclude_cost_centers,
    filter_ap_type,
    join_ledger_accruals,
    order_by_position,
    status_ids,
)
from closekit.plans.context import subcontract_context
from closekit.schemas import TOTAL_TYPE
from closekit.sources import CloseSources, checkpointed

ACCRUAL_DETAIL_COLUMNS = (
    "project_code",
    "project_name",
    "cert_number",
    "vendor_name",
    "approved_on",
    "status_label",
    "created_period",
    "withholds_vat",
    "created_on",
    "amount_local",
    "vendor_tax_id",
    "has_vat",
    "invoice_period",
    "company_id",
    "cost_center",
)

# Parts that a stream deals each subcontract's certificates to, so that one
# subcontract holding a large share of them does not sit in one task.
_SLICES = 16

ACCRUAL_AMOUNT_COLUMNS = ("company_id", "project_code", "cost_center", "created_period", "amount_local")


def _period_window(cfg: CloseConfig, close_only: bool) -> tuple[str, str] | None:
    """The creation periods a run looks at, or None when they are empty."""
    if not close_only:
        return cfg.first_period, cfg.last_period
    if cfg.first_period <= cfg.close_period <= cfg.last_period:
        return cfg.close_period, cfg.close_period
    return None


def invoiced_with_ap(src: CloseSources, cfg: CloseConfig) -> DataFrame:
    """Dated invoices that have a payables document of the configured type."""
    invoices = src.invoices.where(F.col("issued_at").isNotNull())
    if cfg.invoiced_from is not None:
        start = dt.datetime.combine(cfg.invoiced_from, dt.time())
        invoices = invoices.where(F.col("issued_at") >= timestamp_literal(start))
    refs = ap_references(filter_ap_type(src.ap_documents, cfg.ap_doc_type))
    if cfg.ap_period is not None:
        refs = refs.where(F.col("posting_period") == F.lit(cfg.ap_period))
    refs = refs.select("ref_key").distinct()
    matched = invoices.join(refs, key(invoices["folio"]) == refs["ref_key"], "left_semi")
    return matched.select("invoice_id", "issued_at")


def recorded_statuses(history: DataFrame) -> DataFrame:
    """Each certificate's set of statuses present in its history."""
    return history.groupBy("cert_id").agg(F.collect_set("status_id").alias("statuses"))


@dataclass(frozen=True)
class AccrualLookups:
    """The inputs a certificate is looked up in, prepared once per close.

    ``statuses``: accrual statuses with their labels; ``invoices``: dated
    invoices with a payables document of the accrual type; ``context``: the
    subcontract context of the close companies; ``history``: each
    certificate's set of recorded statuses; ``cost_centers``: each
    certificate's set of kept cost centers.
    """

    statuses: DataFrame
    invoices: DataFrame
    context: DataFrame
    history: DataFrame
    cost_centers: DataFrame

    def held(self) -> AccrualLookups:
        """The lookups computed once and stored in the checkpoint folder.

        Checkpointed data keeps its partitioning: the certificate-keyed
        lookups stay partitioned by certificate, and invoices and context are
        partitioned by their join keys first, so a stream's micro-batches
        scan the lookups without recomputing or shuffling them. Adaptive
        execution, which splits skewed joins, does not run in streams, so the
        context is repeated per slice and certificates meet it by slice.
        """
        sliced = self.context.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(_SLICES - 1))))
        return AccrualLookups(
            statuses=checkpointed(self.statuses),
            invoices=checkpointed(self.invoices.repartition("invoice_id")),
            context=checkpointed(sliced.repartition("subcontract_id", "slice")),
            history=checkpointed(self.history),
            cost_centers=checkpointed(self.cost_centers),
        )


def accrual_lookups(src: CloseSources, cfg: CloseConfig = CloseConfig()) -> AccrualLookups:
    """The lookups of the accrual rows, as lazy plans over the inputs."""
    context = subcontract_context(
        src, cfg.companies, legal_name=cfg.legal_name, project_status=cfg.project_status
    ).select(
        "subcontract_id",
        "project_code",
        "project_name",
        "company_id",
        "vendor_name",
        "vendor_tax_id",
        "vat_withholding_flag",
    )
    # History and allocations are both keyed by certificate. Each becomes one
    # row per certificate: its set of recorded statuses and its set of kept
    # cost centers, sets bounded by the few statuses and cost-center codes
    # there are. Spark builds the sets partially on the map side, so repeated
    # rows and a certificate with very many allocation rows collapse before
    # the shuffle; both lookups and the certificate side then share one
    # partitioning by certificate, and each table crosses the network once.
    cost_centers = (
        exclude_cost_centers(src.line_allocations, cfg.excluded_cost_centers)
        .groupBy("cert_id")
        .agg(F.collect_set(trimmed("cost_center")).alias("cost_centers"))
    )
    return AccrualLookups(
        statuses=status_ids(src.statuses, cfg.accrual_statuses),
        invoices=invoiced_with_ap(src, cfg),
        context=context,
        history=recorded_statuses(src.status_history),
        cost_centers=cost_centers,
    )


def qualifying_rows(
    certificates: DataFrame,
    lookups: AccrualLookups,
    cfg: CloseConfig = CloseConfig(),
    close_only: bool = False,
    any_period: bool = False,
) -> DataFrame:
    """The accrual rows of given certificates, looked up in prepared lookups."""
    window = _period_window(cfg, close_only)
    certs = certificates.select(
        "cert_id",
        "cert_number",
        "subcontract_id",
        "invoice_id",
        "status_id",
        "created_at",
        "approved_at",
        "amount",
        "fx_rate",
        "has_vat",
    ).where(F.col("has_vat") == F.lit(cfg.vat_flag))
    if any_period:
        certs = certs.where(F.col("created_at").isNotNull())
    elif window is None:
        certs = certs.where(F.lit(False))
    else:
        certs = certs.where(in_periods("created_at", *window))
    certs = certs.join(lookups.statuses, "status_id")
    certs = certs.join(lookups.invoices, "invoice_id").where(period_key("created_at") != period_key("issued_at"))
    if "slice" in lookups.context.columns:
        certs = certs.withColumn("slice", F.pmod(F.xxhash64("cert_id"), F.lit(_SLICES)).cast("int"))
        certs = certs.join(lookups.context, ["subcontract_id", "slice"]).drop("slice")
    else:
        certs = certs.join(lookups.context, "subcontract_id")
    with_history = (
        certs.join(lookups.history, "cert_id").where(F.array_contains("statuses", F.col("status_id"))).drop("statuses")
    )
    with_centers = with_history.join(lookups.cost_centers, "cert_id")
    return with_centers.select(
        *[c for c in with_centers.columns if c != "cost_centers"], F.explode("cost_centers").alias("cost_center")
    )


def accrual_rows(
    src: CloseSources, cfg: CloseConfig = CloseConfig(), close_only: bool = False, any_period: bool = False
) -> DataFrame:
    """Qualifying accrual rows: one per certificate and cost center.

    With ``close_only`` the creation period is the close period, with
    ``any_period`` any at all, otherwise one of the configured range. Columns: the certificate's id, number, creation
    and approval times, amount, rate and VAT flag; its invoice's issue time;
    status label; project, company and vendor context; and the cost center.
    """
    return qualifying_rows(src.payment_certificates, accrual_lookups(src, cfg), cfg, close_only, any_period)


def _detail_projection(rows: DataFrame) -> DataFrame:
    return rows.select(
        "project_code",
        "project_name",
        "cert_number",
        "vendor_name",
        calendar_date("approved_at").alias("approved_on"),
        "status_label",
        period_key("created_at").alias("created_period"),
        vat_withholding_label("vat_withholding_flag").alias("withholds_vat"),
        calendar_date("created_at").alias("created_on"),
        local_amount("amount", "fx_rate").alias("amount_local"),
        "vendor_tax_id",
        "has_vat",
        period_key("issued_at").alias("invoice_period"),
        "company_id",
        "cost_center",
    )


def accrual_detail_from_rows(rows: DataFrame) -> DataFrame:
    """The accrual detail report over given qualifying rows."""
    return distinct_rows(_detail_projection(rows))


def accrual_detail(src: CloseSources, cfg: CloseConfig = CloseConfig()) -> DataFrame:
    """The month-end accrual detail report for the close period.

    One row per distinct tuple of the fifteen report columns; text is
    right-trimmed with its case kept.
    """
    return accrual_detail_from_rows(accrual_rows(src, cfg, close_only=True))


def accrual_detail_by_period(src: CloseSources, cfg: CloseConfig = CloseConfig()) -> DataFrame:
    """The accrual detail report for every close period of the range, in one pass.

    A row belongs to the close period equal to its creation period, so the
    backfill is one scan of the range grouped by that period, not one run
    per month.
    """
    detail = distinct_rows(_detail_projection(accrual_rows(src, cfg)))
    return detail.select(F.col("created_period").alias("close_period"), *ACCRUAL_DETAIL_COLUMNS)


def _amount_projection(rows: DataFrame) -> DataFrame:
    return rows.select(
        "company_id",
        "project_code",
        "cost_center",
        period_key("created_at").alias("created_period"),
        local_amount("amount", "fx_rate").alias("amount_local"),
    )


def accrual_amounts(src: CloseSources, cfg: CloseConfig = CloseConfig(), close_only: bool = False) -> DataFrame:
    """Distinct accrual amounts per company, project, cost center and creation period.

    Equal amounts of different certificates merge into one row; no
    certificate id is kept.
    """
    return accrual_amounts_from_rows(accrual_rows(src, cfg, close_only=close_only))


def accrual_amounts_from_rows(rows: DataFrame) -> DataFrame:
    """The distinct accrual amounts of given qualifying rows."""
    return distinct_rows(_amount_projection(rows))


def close_ledger(src: CloseSources, cfg: CloseConfig = CloseConfig()) -> DataFrame:
    """The ledger rows of the close period."""
    return src.provision_ledger.where(F.col("posting_period") == F.lit(cfg.close_period))


def ledger_accruals(src: CloseSources, cfg: CloseConfig = CloseConfig(), position: int = 2) -> DataFrame:
    """Close-period ledger rows paired with each matching accrual amount.

    Only close-period amounts can meet a close-period ledger row, so the
    amounts are computed for that one period. Sorted by the ledger column
    at ``position`` (the project code), NULLs first.
    """
    amounts = accrual_amounts(src, cfg, close_only=True)
    return order_by_position(join_close_ledger(src, cfg, amounts), position)


def join_close_ledger(src: CloseSources, cfg: CloseConfig, amounts: DataFrame) -> DataFrame:
    """Close-period ledger rows paired with matching rows of ``amounts``."""
    return join_ledger_accruals(close_ledger(src, cfg), amounts)


def ledger_accruals_all_periods(src: CloseSources, cfg: CloseConfig = CloseConfig()) -> DataFrame:
    """Every ledger row paired with each matching accrual amount of its posting period."""
    return join_ledger_accruals(src.provision_ledger, accrual_amounts(src, cfg))


def accruals_without_ledger(src: CloseSources, cfg: CloseConfig = CloseConfig()) -> DataFrame:
    """Close-period accrual amounts that no ledger row can take."""
    amounts = accrual_amounts(src, cfg, close_only=True)
    ledger = close_ledger(src, cfg).select(
        key("company_id").alias("_l_company"),
        key("project_code").alias("_l_project"),
        key("cost_item").alias("_l_cost"),
        F.col("posting_period").alias("_l_period"),
    ).distinct()
    cond = [
        key(amounts["company_id"]) == ledger["_l_company"],
        key(amounts["project_code"]) == ledger["_l_project"],
        key(amounts["cost_center"]) == ledger["_l_cost"],
        amounts["created_period"] == ledger["_l_period"],
    ]
    return amounts.join(ledger, cond, "left_anti")


def accrual_reversals(src: CloseSources, cfg: CloseConfig = CloseConfig()) -> DataFrame:
    """Accruals of earlier closes whose invoice carries the close month.

    A certificate accrued at the close of its creation month is reversed at
    the close of the month its invoice carries. These are the accrual detail
    rows of the period range with an earlier creation period and the close
    period as invoice period; ``close_period`` is the close that reverses
    them. Both conditions are timestamp ranges, pushed into the certificate
    and invoice scans.
    """
    start = timestamp_literal(period_start(cfg.close_period))
    rows = accrual_rows(src, cfg).where(in_periods("issued_at", cfg.close_period, cfg.close_period) & (F.col("created_at") < start))
    return accrual_detail_from_rows(rows).select(F.lit(cfg.close_period).alias("close_period"), *ACCRUAL_DETAIL_COLUMNS)


def accruals_by_vendor(src: CloseSources, cfg: CloseConfig = CloseConfig()) -> DataFrame:
    """Accrued certificates and amount per company, vendor and creation period.

    Each certificate counts once, whatever its number of cost centers, with
    its full local amount; the follow-up list for vendors whose invoices
    lag their certified work.
    """
    certs = accrual_rows(src, cfg).select(
        "cert_id",
        trimmed("company_id").alias("company_id"),
        trimmed("vendor_tax_id").alias("vendor_tax_id"),
        trimmed("vendor_name").alias("vendor_name"),
        period_key("created_at").alias("created_period"),
        local_amount("amount", "fx_rate").alias("amount_local"),
    ).distinct()
    return certs.groupBy("company_id", "vendor_tax_id", "vendor_name", "created_period").agg(
        F.count(F.lit(1)).alias("certificates"), F.sum("amount_local").cast(TOTAL_TYPE).alias("amount_local_total")
    )
