"""Totals, profiles and estimates over the close reports.

Every summary is a grouped aggregate, which Spark computes partially on the
map side before the shuffle; a company or period holding a large share of
the rows therefore sends one partial row per task, not its rows. Estimates
use fixed-size sketches (HyperLogLog++ for distinct counts, a quantile
summary for percentiles), so their memory does not grow with a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closekit.config import CloseConfig
from closekit.functions import key, local_amount, period_key, trimmed
from closekit.plans.accruals import accrual_amounts, accrual_rows, close_ledger
from closekit.plans.retentions import open_retentions
from closekit.schemas import TOTAL_TYPE
from closekit.sources import CloseSources

DEFAULT = CloseConfig()

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the percentile summaries: rank error at most 1/accuracy of n.
PERCENTILE_ACCURACY = 10_000


def _total(c) -> Column:
    return F.sum(c).cast(TOTAL_TYPE)


def approx_accrued_certificates(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Estimated distinct accrued certificates per company and creation period."""
    rows = accrual_rows(src, cfg)
    return rows.groupBy(
        trimmed("company_id").alias("company_id"), period_key("created_at").alias("created_period")
    ).agg(F.approx_count_distinct("cert_id", DISTINCT_RSD).alias("certificates_estimate"))


def accrual_amount_quantiles(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Estimated median and 90th percentile of the distinct accrual amounts per company.

    The estimate works in floating point, so each figure is the stored amount
    nearest to it.
    """
    amounts = accrual_amounts(src, cfg).where(F.col("amount_local").isNotNull())
    q = F.percentile_approx("amount_local", [0.5, 0.9], PERCENTILE_ACCURACY)
    near = amounts.groupBy(F.col("company_id").alias("_c")).agg(q.alias("_q"))

    def nearest(i: int) -> Column:
        return F.min_by("amount_local", F.struct(F.abs(F.col("amount_local") - F.col("_q")[i]), "amount_local"))

    return (
        amounts.join(near, F.col("company_id").eqNullSafe(F.col("_c")))
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("amount_rows"), nearest(0).alias("p50"), nearest(1).alias("p90"))
    )


def approx_vendors_with_open_retention(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Estimated distinct vendors with an open retention per company."""
    return open_retentions(src, cfg).groupBy("company_id").agg(
        F.approx_count_distinct(key("vendor_tax_id"), DISTINCT_RSD).alias("vendors_estimate")
    )


def accrual_summary(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Number and total of distinct accrual amounts per company and creation period."""
    return accrual_amounts(src, cfg).groupBy("company_id", "created_period").agg(
        F.count(F.lit(1)).alias("amount_rows"), _total("amount_local").alias("amount_total")
    )


def ledger_accrual_totals(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Matched accrual amount total per close-period ledger key.

    Ledger keys are deduplicated first, so repeated ledger rows do not
    multiply the total.
    """
    keys = close_ledger(src, cfg).select("company_id", "project_code", "cost_item", "posting_period").distinct()
    amounts = accrual_amounts(src, cfg, close_only=True).select(
        key("company_id").alias("_a_company"),
        key("project_code").alias("_a_project"),
        key("cost_center").alias("_a_cost"),
        F.col("created_period").alias("_a_period"),
        "amount_local",
    )
    cond = [
        key(keys["company_id"]) == amounts["_a_company"],
        key(keys["project_code"]) == amounts["_a_project"],
        key(keys["cost_item"]) == amounts["_a_cost"],
        keys["posting_period"] == amounts["_a_period"],
    ]
    return (
        keys.join(amounts, cond)
        .groupBy(keys["company_id"], keys["project_code"], keys["cost_item"], keys["posting_period"])
        .agg(F.count(F.lit(1)).alias("accrual_rows"), _total("amount_local").alias("accrual_total"))
    )


def ledger_retention_totals(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Open retention balance total per ledger company, project and period."""
    keys = src.provision_ledger.select("company_id", "project_code", "period").distinct()
    r = open_retentions(src, cfg).select(
        key("company_id").alias("_r_company"),
        key("project_code").alias("_r_project"),
        F.col("period").alias("_r_period"),
        (F.col("withheld_local") - F.col("returned_local")).alias("_balance"),
    )
    cond = [
        key(keys["company_id"]) == r["_r_company"],
        key(keys["project_code"]) == r["_r_project"],
        keys["period"] == r["_r_period"],
    ]
    return (
        keys.join(r, cond)
        .groupBy(keys["company_id"], keys["project_code"], keys["period"])
        .agg(F.count(F.lit(1)).alias("retention_rows"), _total("_balance").alias("balance_total"))
    )


def retention_balance_by_project(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Outstanding retention per company and project, each open subcontract counted once."""
    once = open_retentions(src, cfg).drop("period").distinct()
    return once.groupBy("company_id", "project_code").agg(
        F.count_distinct("doc_number").alias("subcontracts"),
        _total("withheld_local").alias("withheld_total"),
        _total("returned_local").alias("returned_total"),
        _total(F.col("withheld_local") - F.col("returned_local")).alias("balance_total"),
    )


def period_mismatch_matrix(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Accrued certificates and their local amount by creation month and invoice month."""
    certs = accrual_rows(src, cfg).select(
        "cert_id",
        period_key("created_at").alias("created_period"),
        period_key("issued_at").alias("invoice_period"),
        local_amount("amount", "fx_rate").alias("amount_local"),
    ).distinct()
    return certs.groupBy("created_period", "invoice_period").agg(
        F.count(F.lit(1)).alias("certificates"), _total("amount_local").alias("amount_local_total")
    )


def _month_number(c: str) -> Column:
    return F.year(c) * 12 + F.month(c)


def invoice_lag_profile(src: CloseSources) -> DataFrame:
    """Invoiced certificates by months from creation to invoice issue.

    Certificates are first totalled per invoice and creation month, a partial
    aggregate that collapses an invoice carrying many certificates before the
    join, which then meets one row per (invoice, month).
    """
    invoices = src.invoices.where(F.col("issued_at").isNotNull()).select("invoice_id", "issued_at")
    per_invoice = (
        src.payment_certificates.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id", _month_number("created_at").alias("_created_month"))
        .agg(F.count(F.lit(1)).alias("_certificates"), F.sum("amount").alias("_amount"))
    )
    joined = per_invoice.join(invoices, "invoice_id")
    lag = (_month_number("issued_at") - F.col("_created_month")).cast("int")
    return joined.groupBy(lag.alias("lag_months")).agg(
        F.sum("_certificates").alias("certificates"), F.sum("_amount").cast("decimal(28,2)").alias("amount_total")
    )


def retention_balance_by_vendor(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Guarantee money held per company and vendor, each open subcontract counted once."""
    once = open_retentions(src, cfg).drop("period").distinct()
    return once.groupBy("company_id", "vendor_tax_id", "vendor_name").agg(
        F.count_distinct("doc_number").alias("subcontracts"),
        _total(F.col("withheld_local") - F.col("returned_local")).alias("balance_total"),
    )
