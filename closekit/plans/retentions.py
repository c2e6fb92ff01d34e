"""Retentions: guarantee money withheld from subcontractors and not yet returned.

A subcontract's retention is open when its withheld amount, in local
currency, differs from the returned amount. The report lists each open
subcontract once per creation period of a qualifying certificate up to the
cutoff. The amounts are the subcontract's current values, repeated per
period.

Plan shape. The certificates are cut by status (a join to the small table of
retention statuses, which Spark broadcasts) and cutoff (a timestamp bound pushed into the scan), then reduced
to distinct (subcontract, period) pairs. Spark computes that distinct as a
partial aggregate before the shuffle, so a subcontract holding a large share
of all certificates sends only one row per period across the network. The
pairs then meet the subcontract context, already cut to open balances.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.config import CloseConfig, month_ends
from closekit.functions import calendar_date, key, local_amount, on_or_before, period_key, retention_balance, trimmed
from closekit.operators import distinct_rows, filter_open_balance, join_ledger_retentions, status_ids
from closekit.plans.context import subcontract_context
from closekit.schemas import TOTAL_TYPE
from closekit.sources import CloseSources

OPEN_RETENTION_COLUMNS = (
    "legal_name",
    "project_code",
    "company_id",
    "doc_number",
    "vendor_tax_id",
    "vendor_name",
    "doc_name",
    "subcontract_number",
    "status_description",
    "withheld_local",
    "returned_local",
    "period",
)


def open_subcontracts(src: CloseSources, cfg: CloseConfig = CloseConfig()) -> DataFrame:
    """Subcontract context of the close companies, with open balance and status description."""
    subs = filter_open_balance(src.subcontracts)
    context = subcontract_context(src, cfg.companies, subcontracts=subs)
    descriptions = src.statuses.select(
        F.col("status_id").alias("subcontract_status_id"), "status_description"
    )
    return context.join(descriptions, "subcontract_status_id")


def retention_certificates(src: CloseSources, cfg: CloseConfig = CloseConfig(), cutoff: dt.date | None = None) -> DataFrame:
    """Certificates in a retention status, created by the cutoff, as (subcontract, period, first day)."""
    cutoff = cfg.retention_cutoff if cutoff is None else cutoff
    certs = (
        src.payment_certificates.select("subcontract_id", "status_id", "created_at")
        .where(on_or_before("created_at", cutoff))
        .join(status_ids(src.statuses, cfg.retention_statuses).select("status_id"), "status_id")
    )
    return certs.groupBy("subcontract_id", period_key("created_at").alias("period")).agg(
        F.min(calendar_date("created_at")).alias("first_created_on")
    )


def retention_projection(rows: DataFrame, *extra) -> DataFrame:
    """The twelve open-retention columns of joined rows, after any ``extra`` columns."""
    return rows.select(
        *extra,
        "legal_name",
        "project_code",
        "company_id",
        "doc_number",
        "vendor_tax_id",
        "vendor_name",
        "doc_name",
        "subcontract_number",
        "status_description",
        local_amount("retention_withheld", "subcontract_fx_rate").alias("withheld_local"),
        local_amount("retention_returned", "subcontract_fx_rate").alias("returned_local"),
        "period",
    )


def open_retentions(src: CloseSources, cfg: CloseConfig = CloseConfig()) -> DataFrame:
    """Open retentions once per creation period of a qualifying certificate up to the cutoff."""
    pairs = retention_certificates(src, cfg).select("subcontract_id", "period")
    return distinct_rows(retention_projection(open_subcontracts(src, cfg).join(pairs, "subcontract_id")))


def open_retentions_by_cutoff(src: CloseSources, cfg: CloseConfig = CloseConfig(), cutoffs=None) -> DataFrame:
    """The open-retentions report for each of several cutoffs, in one pass.

    A (subcontract, period) pair belongs to every cutoff on or after the
    first day a qualifying certificate of that pair was created. Each pair
    is expanded to those cutoffs with a per-row array filter, so the whole
    series costs one scan and no join against the cutoff list.
    """
    if cutoffs is None:
        cutoffs = month_ends(dt.date(2019, 1, 31), cfg.retention_cutoff)
    cutoffs = sorted(set(cutoffs))
    if not cutoffs:
        raise ValueError("at least one cutoff is needed")
    pairs = retention_certificates(src, cfg, cutoff=cutoffs[-1])
    series = F.array(*[F.lit(c) for c in cutoffs])
    expanded = pairs.select(
        "subcontract_id",
        "period",
        F.explode(F.filter(series, lambda c: c >= F.col("first_created_on"))).alias("cutoff"),
    )
    rows = open_subcontracts(src, cfg).join(expanded, "subcontract_id")
    return distinct_rows(retention_projection(rows, "cutoff"))


def ledger_retentions(src: CloseSources, cfg: CloseConfig = CloseConfig(), retentions: DataFrame | None = None) -> DataFrame:
    """Every ledger row with every open retention of its company, project and period."""
    retentions = open_retentions(src, cfg) if retentions is None else retentions
    return join_ledger_retentions(src.provision_ledger, retentions)


def retentions_without_ledger(src: CloseSources, cfg: CloseConfig = CloseConfig()) -> DataFrame:
    """Open retentions whose company, project and period have no ledger row."""
    retentions = open_retentions(src, cfg)
    ledger = src.provision_ledger.select(
        key("company_id").alias("_l_company"),
        key("project_code").alias("_l_project"),
        F.col("period").alias("_l_period"),
    ).distinct()
    cond = [
        key(retentions["company_id"]) == ledger["_l_company"],
        key(retentions["project_code"]) == ledger["_l_project"],
        retentions["period"] == ledger["_l_period"],
    ]
    return retentions.join(ledger, cond, "left_anti")


def retention_release_schedule(src: CloseSources, cfg: CloseConfig = CloseConfig()) -> DataFrame:
    """Open retention balances by company and the month their subcontract is expected to end.

    Retentions are paid back when the works end, so this is the cash they will need. A
    subcontract counts once in its company. Those without a known end date stand under a
    NULL month; a month may lie before the cutoff, as a payment that is overdue.
    """
    certified = retention_certificates(src, cfg).select("subcontract_id")
    balance = retention_balance("retention_withheld", "retention_returned", "subcontract_fx_rate")
    open_now = (
        open_subcontracts(src, cfg)
        .join(certified, "subcontract_id", "left_semi")
        .select(trimmed("company_id").alias("company_id"), "subcontract_id", balance.alias("balance"))
        .distinct()
    )
    ends = src.subcontract_terms.groupBy("subcontract_id").agg(F.max("end_date").alias("end_date"))
    return (
        open_now.join(ends, "subcontract_id", "left")
        .groupBy("company_id", period_key("end_date").alias("release_period"))
        .agg(F.count(F.lit(1)).alias("subcontracts"), F.sum("balance").cast(TOTAL_TYPE).alias("balance_total"))
    )
