"""Checks of certificates against invoices and payables documents before anything is paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closekit.config import CloseConfig, next_period, period_start
from closekit.functions import key, local_amount, period_key, timestamp_literal, trimmed
from closekit.operators import ap_references, filter_ap_type, filter_companies, status_ids
from closekit.plans.quality import unmatched_invoices
from closekit.schemas import TOTAL_TYPE
from closekit.sources import CloseSources

DEFAULT = CloseConfig()

_DAY = 86_400_000_000
# Days of one part of a subcontract's certificates.
_PART_DAYS = 90


def _whole_sum(product: Column) -> Column:
    """The sum of a product, NULL as soon as one is."""
    return F.when(F.count(product) == F.count(F.lit(1)), F.sum(product)).cast(TOTAL_TYPE)


def invoice_reconciliation(src: CloseSources) -> DataFrame:
    """Every invoice with what it bills and what its certificates certify, in local currency without VAT.

    Both sides are added up per invoice before they meet, so an invoice of very many
    certificates is one row in the join.
    """
    certified = (
        src.payment_certificates.where("invoice_id IS NOT NULL")
        .groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("certificates"), _whole_sum(local_amount("amount", "fx_rate")).alias("certified"))
    )
    billed = (
        src.invoice_lines.distinct()
        .groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("lines"), _whole_sum(local_amount("net_amount", "fx_rate")).alias("billed"))
    )
    none = F.lit(0).cast(TOTAL_TYPE)
    rows = src.invoices.select("invoice_id").join(certified, "invoice_id", "left").join(billed, "invoice_id", "left")
    sums = rows.select(
        "invoice_id",
        F.coalesce("certificates", F.lit(0)).alias("certificates"),
        "lines",
        F.when(F.col("certificates").isNull(), none).otherwise(F.col("certified")).alias("certified_local"),
        F.when(F.col("lines").isNull(), none).otherwise(F.col("billed")).alias("billed_local"),
    ).withColumn("difference_local", (F.col("billed_local") - F.col("certified_local")).cast(TOTAL_TYPE))
    difference = F.col("difference_local")
    result = (
        F.when(F.col("certificates") == 0, "no certificate")
        .when(F.col("lines").isNull(), "no lines")
        .when(difference.isNull(), "unknown")
        .when(F.round(difference, 0) == 0, "agrees")
        .when(difference > 0, "overbilled")
        .otherwise("underbilled")
    )
    return sums.withColumn("result", result).drop("lines")


def unbilled_work_aging(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Certified work that no invoice had billed by the close, by project and month of certification.

    The accrual reports leave out certificates without an invoice; this is that liability
    with its age in months.
    """
    end = timestamp_literal(period_start(next_period(cfg.close_period)))
    certs = (
        src.payment_certificates.select("cert_id", "subcontract_id", "invoice_id", "status_id", "created_at", "amount", "fx_rate")
        .where(F.col("created_at") < end)
        .join(status_ids(src.statuses, cfg.accrual_statuses).select("status_id").distinct(), "status_id", "left_semi")
    )
    billed = src.invoices.where(F.col("issued_at") < end).select("invoice_id")
    # Certificates without an invoice need no lookup, and would all meet under one key.
    open_certs = certs.where("invoice_id IS NULL").unionByName(certs.where("invoice_id IS NOT NULL").join(billed, "invoice_id", "left_anti"))
    projects = filter_companies(src.projects, cfg.companies).select(
        key("project_code").alias("_project"), trimmed("project_code").alias("project_code"), trimmed("company_id").alias("company_id")
    )
    units = src.purchasing_units.select("unit_id", key("project_code").alias("_project")).join(projects, "_project")
    owners = src.subcontracts.select("subcontract_id", "unit_id").join(units, "unit_id")
    owners = owners.select("subcontract_id", "company_id", "project_code").distinct()
    year, month = int(cfg.close_period[:4]), int(cfg.close_period[4:])
    age = F.lit(12 * year + month) - 12 * F.year("created_at") - F.month("created_at")
    return (
        open_certs.join(owners, "subcontract_id")
        .groupBy("company_id", "project_code", period_key("created_at").alias("created_period"), age.cast("int").alias("age_months"))
        .agg(
            F.count(F.lit(1)).alias("certificates"),
            F.sum(F.coalesce(local_amount("amount", "fx_rate"), F.lit(0))).cast(TOTAL_TYPE).alias("amount_local"),
        )
    )


def _gaps(text: str) -> Column:
    """Every way to leave out one character: the place, from 1, and what is left."""
    places = F.sequence(F.lit(1), F.char_length(text))
    left = F.transform(places, lambda i: F.struct(i.alias("place"), F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))).alias("rest")))
    return F.when(F.char_length(text) > 0, left).otherwise(F.array().cast("array<struct<place:int,rest:string>>"))


def _one_error_apart(wrong: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of ``wrong`` and ``right`` texts that differ by one character replaced, inserted or deleted.

    Two texts differ by a replacement if leaving out the same place makes them equal, and
    by an insertion if leaving out one character of the longer one gives the other. So
    the pairs meet under equal keys, and only texts one error apart are ever compared.
    """
    gaps = [df.select(name, F.explode(_gaps(name)).alias("gap")).select(name, "gap.*") for df, name in ((wrong, "wrong"), (right, "right"))]
    replaced = gaps[0].join(gaps[1], ["place", "rest"]).where("wrong != right").select("wrong", "right")
    inserted = gaps[0].join(right, gaps[0]["rest"] == right["right"]).select("wrong", "right")
    deleted = gaps[1].join(wrong, gaps[1]["rest"] == wrong["wrong"]).select("wrong", "right")
    return replaced.unionByName(inserted).unionByName(deleted).distinct()


def misspelled_folios(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Unclaimed payables documents whose reference is one typing error away from an unmatched invoice's folio.

    Documents that some invoice names exactly are left out. ``only_match`` marks pairs in
    which neither side has another candidate, which can be corrected without a look.
    """
    invoices = unmatched_invoices(src, cfg).select("invoice_id", "folio", key("folio").alias("wrong")).distinct()
    claimed = src.invoices.select(key("folio").alias("ref_key"))
    documents = (
        ap_references(filter_ap_type(src.ap_documents, cfg.ap_doc_type))
        .groupBy("ref_key").agg(F.count(F.lit(1)).alias("documents"))
        .join(claimed, "ref_key", "left_anti")
        .withColumnRenamed("ref_key", "right")
    )
    pairs = _one_error_apart(invoices.select("wrong").distinct(), documents.select("right"))
    found = invoices.join(pairs, "wrong").join(documents, "right")
    alone = [F.count(F.lit(1)).over(Window.partitionBy(c)) == 1 for c in ("invoice_id", "right")]
    return found.select("invoice_id", "folio", F.col("right").alias("reference"), "documents", (alone[0] & alone[1]).alias("only_match"))


def _micros(ts: str) -> Column:
    """Microseconds since 1970 of a zone-less timestamp, free of any time zone's clock changes."""
    day = F.datediff(F.col(ts).cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long")
    return day * _DAY + seconds * 1_000_000 + (F.extract(F.lit("SECOND"), F.col(ts)) * 1_000_000).cast("long")


def repeated_certificates(src: CloseSources, cfg: CloseConfig = DEFAULT, days: int = 10) -> DataFrame:
    """Certificates that follow another one of equal subcontract and amount within ``days`` days.

    They may have been entered twice, and so be accrued and paid double. The certificates
    of a subcontract are cut into stretches of time that each task can take alone; what
    lies shortly before a stretch is handed to it as well.
    """
    reach, part = days * _DAY, max(_PART_DAYS, days) * _DAY
    certs = src.payment_certificates.join(
        status_ids(src.statuses, cfg.accrual_statuses).select("status_id").distinct(), "status_id", "left_semi"
    ).select(
        "cert_id", "subcontract_id", "invoice_id", "amount", "fx_rate", key("currency").alias("currency"), _micros("created_at").alias("at")
    )
    own = F.floor(F.col("at") / part)
    parts = F.array_distinct(F.array(own, F.floor((F.col("at") + reach) / part)))
    rows = certs.withColumn("own", own).withColumn("part", F.explode(parts))
    same = Window.partitionBy("subcontract_id", "amount", "currency", "part")
    in_order = same.orderBy("at", "cert_id")
    before = F.lag(F.struct("cert_id", "invoice_id", "at")).over(in_order)
    too_early = F.count(F.lit(1)).over(same.orderBy("at").rangeBetween(Window.unboundedPreceding, -reach - 1))
    return (
        rows.withColumns({"before": before, "earlier": F.row_number().over(in_order) - 1 - too_early})
        .where((F.col("part") == F.col("own")) & (F.col("earlier") > 0))
        .select(
            "cert_id",
            F.col("before.cert_id").alias("earlier_cert_id"),
            "subcontract_id",
            F.col("earlier").cast("long").alias("earlier_certificates"),
            F.coalesce(F.col("invoice_id") == F.col("before.invoice_id"), F.lit(False)).alias("same_invoice"),
            local_amount("amount", "fx_rate").alias("amount_local"),
        )
    )
