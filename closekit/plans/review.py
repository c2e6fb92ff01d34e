"""Reviewing the accruals: how the balance moves, what changed after a close, what was left out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closekit.config import CloseConfig, periods_between
from closekit.functions import in_periods, key, local_amount, period_key, timestamp_literal, trimmed
from closekit.operators import ap_references, exclude_cost_centers, filter_ap_type, filter_companies, status_ids
from closekit.plans.accruals import accrual_lookups, accrual_rows
from closekit.schemas import TOTAL_TYPE
from closekit.sources import CloseSources

DEFAULT = CloseConfig()

# What is recorded from this moment on was not known at the close.
DEFAULT_KNOWN_BEFORE = dt.datetime(2020, 2, 1)


def accrual_rollforward(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """The accrual balance of every company and project, month by month over the period range.

    An accrued certificate enters the balance in its creation month and leaves
    it in its invoice's month. Certificates are added up per month before the
    running balance is taken, so each project has at most one row per month
    there. Movements before the range make up its first opening balance.
    """
    project = ["company_id", "project_code"]
    certs = accrual_rows(src, cfg, any_period=True).select(
        "cert_id",
        *[trimmed(c).alias(c) for c in project],
        period_key("created_at").alias("created"),
        period_key("issued_at").alias("invoiced"),
        F.coalesce(local_amount("amount", "fx_rate"), F.lit(0)).alias("amount"),
    )
    none = F.lit(0)
    moves = F.array(
        F.struct(F.col("created").alias("month"), F.col("amount").alias("accrued"), none.alias("reversed")),
        F.struct(F.col("invoiced").alias("month"), none.alias("accrued"), F.col("amount").alias("reversed")),
    )
    months = periods_between(cfg.first_period, cfg.last_period)
    month = F.when(F.col("month") < months[0], "before").when(F.col("month") > months[-1], "after").otherwise(F.col("month"))
    per_month = (
        certs.distinct()
        .select(*project, F.inline(moves))
        .groupBy(*project, month.alias("period"))
        .agg(*[F.sum(c).cast(TOTAL_TYPE).alias(c) for c in ("accrued", "reversed")])
    )
    # One map per project, of a bounded number of months, fills in the months without movement.
    totals = per_month.groupBy(*project).agg(
        F.map_from_entries(F.collect_list(F.struct("period", F.struct("accrued", "reversed")))).alias("moved")
    )
    shown = F.posexplode(F.array(*[F.lit(m) for m in ("before", *months)])).alias("position", "period")
    moved = F.try_element_at("moved", F.col("period"))
    rows = totals.select(*project, "moved", shown).select(
        *project,
        "position",
        "period",
        *[F.coalesce(moved[c], none.cast(TOTAL_TYPE)).alias(c) for c in ("accrued", "reversed")],
    )
    so_far = Window.partitionBy(*project).orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("accrued") - F.col("reversed")
    return (
        rows.withColumn("closing_balance", F.sum(change).over(so_far).cast(TOTAL_TYPE))
        .where(F.col("position") > 0)
        .select(
            *project,
            "period",
            (F.col("closing_balance") - change).cast(TOTAL_TYPE).alias("opening_balance"),
            "accrued",
            "reversed",
            "closing_balance",
        )
    )


def _close_certificates(src: CloseSources, cfg: CloseConfig) -> DataFrame:
    return src.payment_certificates.where(in_periods("created_at", cfg.close_period, cfg.close_period))


def known_before(src: CloseSources, certs: DataFrame, moment: dt.datetime) -> tuple[CloseSources, DataFrame]:
    """The inputs as they were known before ``moment``, and ``certs`` with their ``status_then``.

    Later history, payables documents and invoices did not exist, and certificates held
    the last status known by then.
    """
    limit = timestamp_literal(moment)
    known = F.col("recorded_at") < limit
    statuses = src.status_history.groupBy("cert_id").agg(
        F.max(F.col("recorded_at") >= limit).alias("changed_later"),
        F.max(F.when(known, F.struct("changed_at", "recorded_at", "status_id"))).alias("last_known"),
    )
    status_then = F.when(F.col("changed_later"), F.col("last_known.status_id")).otherwise(F.col("status_id"))
    dated = certs.join(statuses, "cert_id", "left").withColumn("status_then", status_then)
    then = src.replace(
        payment_certificates=dated.withColumn("status_id", F.col("status_then")).select(*certs.columns),
        status_history=src.status_history.where(known),
        ap_documents=src.ap_documents.where(F.col("entered_at") < limit),
        invoices=src.invoices.where(F.col("issued_at") < limit),
    )
    return then, dated


def accrual_restatement(
    src: CloseSources, cfg: CloseConfig = DEFAULT, cutoff: dt.datetime = DEFAULT_KNOWN_BEFORE
) -> DataFrame:
    """Certificates that a rerun of the close would now add to its accruals or remove from them.

    The close is computed twice: from today's data, and from what was known before
    ``cutoff`` (see ``known_before``).
    """
    then, dated = known_before(src, _close_certificates(src, cfg), cutoff)
    accrued_now = accrual_rows(src, cfg, close_only=True).select("cert_id", F.lit("added").alias("change"))
    accrued_then = accrual_rows(then, cfg, close_only=True).select("cert_id", F.lit("removed").alias("change"))
    changes = (
        accrued_now.unionByName(accrued_then)
        .groupBy("cert_id")
        .agg(F.min("change").alias("change"), F.max("change").alias("other"))
        .where(F.col("change") == F.col("other"))
    )
    return (
        dated.join(changes, "cert_id")
        .select(
            "cert_id",
            "change",
            "status_then",
            F.col("status_id").alias("status_now"),
            local_amount("amount", "fx_rate").alias("amount_local"),
        )
        .distinct()
    )


def accrual_exclusion_reasons(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Every condition of the accrual detail that a certificate of the close month fails.

    The conditions are judged one by one, so a certificate may have several
    rows; one that is in the report has none. What depends on the invoice or the
    subcontract is judged only where there is one. The optional filters of the
    configuration are left aside.
    """
    found = F.lit(True)
    statuses = status_ids(src.statuses, cfg.accrual_statuses).select("status_id", found.alias("listed")).distinct()
    # Only the month's rows of the two largest inputs are made distinct.
    certs = _close_certificates(src, cfg)
    month = certs.select("cert_id")
    history = src.status_history.join(month, "cert_id", "left_semi").select("cert_id", "status_id", found.alias("recorded")).distinct()
    centers = exclude_cost_centers(src.line_allocations, cfg.excluded_cost_centers).join(month, "cert_id", "left_semi")
    centers = centers.select("cert_id", found.alias("allocated")).distinct()

    refs = ap_references(filter_ap_type(src.ap_documents, cfg.ap_doc_type))
    refs = refs.select("ref_key", found.alias("has_document")).distinct()
    invoices = src.invoices.select("invoice_id", "issued_at", key("folio").alias("ref_key"), found.alias("invoiced"))
    invoices = invoices.distinct().join(refs, "ref_key", "left").drop("ref_key")

    buyers = src.legal_entities.select(key("tax_id").alias("buyer"), found.alias("has_buyer")).distinct()
    projects = filter_companies(src.projects, cfg.companies).select(key("project_code").alias("project"))
    units = src.purchasing_units.select("unit_id", key("project_code").alias("project"))
    units = units.join(projects.distinct(), "project", "left_semi").select("unit_id", found.alias("has_project")).distinct()
    vendors = src.consolidated_subcontracts.select("consolidated_id", found.alias("has_vendor")).distinct()
    subcontracts = (
        src.subcontracts.select("subcontract_id", "unit_id", "consolidated_id", key("buyer_tax_id").alias("buyer"))
        .distinct()
        .join(buyers, "buyer", "left")
        .join(units, "unit_id", "left")
        .join(vendors, "consolidated_id", "left")
        .select("subcontract_id", found.alias("subcontracted"), "has_buyer", "has_project", "has_vendor")
    )

    invoiced, subcontracted = F.col("invoiced").isNotNull(), F.col("subcontracted").isNotNull()
    failed = {
        "vat": ~F.col("has_vat").eqNullSafe(F.lit(cfg.vat_flag)),
        "status": F.col("listed").isNull(),
        "history": F.col("recorded").isNull(),
        "cost center": F.col("allocated").isNull(),
        "invoice": ~invoiced,
        "issue date": invoiced & F.col("issued_at").isNull(),
        "same period": period_key("created_at") == period_key("issued_at"),
        "ap document": invoiced & F.col("has_document").isNull(),
        "subcontract": ~subcontracted,
        "legal entity": subcontracted & F.col("has_buyer").isNull(),
        "project": subcontracted & F.col("has_project").isNull(),
        "vendor": subcontracted & F.col("has_vendor").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(fails, F.lit(reason)) for reason, fails in failed.items()]))
    # Certificates without an invoice id would all meet under one key, so they bypass that join.
    with_invoice = certs.where("invoice_id IS NOT NULL").join(invoices, "invoice_id", "left")
    with_invoice = with_invoice.unionByName(certs.where("invoice_id IS NULL"), allowMissingColumns=True)
    return (
        with_invoice.join(statuses, "status_id", "left")
        .join(subcontracts, "subcontract_id", "left")
        .join(history, ["cert_id", "status_id"], "left")
        .join(centers, "cert_id", "left")
        .select("cert_id", F.explode(reasons).alias("reason"), local_amount("amount", "fx_rate").alias("amount_local"))
        .distinct()
    )


def _month(ts: Column | str) -> Column:
    """Months since year 0, so that months can be counted."""
    return F.year(ts) * 12 + F.month(ts)


def _status_by_month(src: CloseSources, cfg: CloseConfig) -> DataFrame:
    """Per certificate, what its history said at the end of every month in which something was recorded.

    ``events`` holds, for each such month, the latest change recorded in it and whether
    its status is one of an accrual; ``recorded`` the set of all recorded statuses.
    History is first reduced to one row per certificate and month.
    """
    listed = status_ids(src.statuses, cfg.accrual_statuses).select("status_id", F.lit(True).alias("listed")).distinct()
    latest = F.max(F.struct("changed_at", "recorded_at", "status_id", F.coalesce("listed", F.lit(False)).alias("listed")))
    monthly = (
        src.status_history.join(listed, "status_id", "left")
        .groupBy("cert_id", _month("recorded_at").alias("month"))
        .agg(latest.alias("latest"), F.collect_set("status_id").alias("recorded"))
    )
    return monthly.groupBy("cert_id").agg(
        F.collect_list(F.struct("month", "latest")).alias("events"),
        F.max("month").alias("last_month"),
        F.array_distinct(F.flatten(F.collect_list("recorded"))).alias("recorded"),
    )


def accrual_development(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """The accruals of every month of the range as they were known at every later month end.

    One pass gives what ``accrual_restatement`` would find for each pair of months. A
    certificate's invoice, payables document and status each hold from some month on, so
    its accrual is known in certain months only. Just the months in which that changes are
    counted, and a running sum over the pairs of months, whose number is fixed, gives the
    balance.
    """
    first, last = (_month(F.lit(f"{p[:4]}-{p[4:]}-01").cast("date")) for p in (cfg.first_period, cfg.last_period))
    documents = (
        ap_references(filter_ap_type(src.ap_documents.where("entered_at IS NOT NULL"), cfg.ap_doc_type), "entered_at")
        .groupBy("ref_key").agg(F.min("entered_at").alias("entered_at"))
    )
    invoices = (
        src.invoices.where("issued_at IS NOT NULL")
        .select("invoice_id", "issued_at", key("folio").alias("ref_key"))
        .join(documents, "ref_key")
        .select("invoice_id", "issued_at", _month(F.greatest("issued_at", "entered_at")).alias("known"))
    )
    lookups = accrual_lookups(src, cfg)
    listed = lookups.statuses.select("status_id", F.lit(True).alias("listed")).distinct()
    certs = (
        src.payment_certificates.where((F.col("has_vat") == cfg.vat_flag) & in_periods("created_at", cfg.first_period, cfg.last_period))
        .select("cert_id", "subcontract_id", "invoice_id", "status_id", "created_at", local_amount("amount", "fx_rate").alias("amount"))
        .join(invoices, "invoice_id")
        .where(period_key("created_at") != period_key("issued_at"))
        .groupBy("cert_id", "subcontract_id", "status_id", _month("created_at").alias("created"), "amount")
        .agg(F.min("known").alias("known"))
        .join(lookups.context, "subcontract_id", "left_semi")
        .join(lookups.cost_centers, "cert_id", "left_semi")
        .join(listed, "status_id", "left")
        .join(_status_by_month(src, cfg), "cert_id")
    )
    now = F.coalesce("listed", F.lit(False)) & F.array_contains("recorded", F.col("status_id"))

    def accrued(month: Column) -> Column:
        then = F.array_max(F.transform(F.filter("events", lambda e: e["month"] <= month), lambda e: e["latest"]))["listed"]
        status = F.when(month >= F.col("last_month"), now).otherwise(F.coalesce(then, F.lit(False)))
        return (month >= F.col("created")) & (month >= F.col("known")) & status

    months = F.sequence(F.col("created"), last)
    changed = F.filter(months, lambda m: accrued(m) != accrued(m - 1))
    moves = certs.select("created", F.coalesce("amount", F.lit(0)).alias("amount"), F.explode(F.transform(changed, lambda m: F.struct(m.alias("month"), accrued(m).alias("enters")))).alias("move"))
    per_month = moves.groupBy("created", F.col("move.month").alias("month")).agg(
        F.count_if("move.enters").alias("added"),
        F.count_if(~F.col("move.enters")).alias("removed"),
        F.sum(F.when(F.col("move.enters"), F.col("amount")).otherwise(-F.col("amount"))).alias("amount"),
    )
    pairs = src.spark.range(1).select(F.explode(F.sequence(first, last)).alias("created"))
    pairs = pairs.select("created", F.explode(F.sequence("created", last)).alias("month"))
    so_far = Window.partitionBy("created").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    none = F.lit(0)
    filled = pairs.join(per_month, ["created", "month"], "left").na.fill(0, ["added", "removed"])

    def period(month: str) -> Column:
        return F.concat(F.floor((F.col(month) - 1) / 12).cast("string"), F.lpad(((F.col(month) - 1) % 12 + 1).cast("string"), 2, "0"))

    return filled.select(
        period("created").alias("close_period"),
        period("month").alias("known_period"),
        F.sum(F.col("added") - F.col("removed")).over(so_far).alias("certificates"),
        F.sum(F.coalesce("amount", none)).over(so_far).cast(TOTAL_TYPE).alias("amount_total"),
        "added",
        "removed",
    )
