"""Joins between the close inputs.

All are equi-joins. Text keys are joined in their ``key`` form. Joins that
only test existence are written as semi joins, so that repeated rows on the
looked-up side never multiply the result. No join carries a broadcast hint:
Spark's planner broadcasts a side only when its size estimate is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive query execution
re-decides from the sizes measured at run time, falling back to a shuffle
join and splitting skewed partitions. The fixed-size lookups (statuses,
legal entities, units, projects) are broadcast that way; the tables that
grow with the data are shuffled once they outgrow the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.functions import ap_reference, key


def join_allocations(allocations: DataFrame, lines: DataFrame) -> DataFrame:
    """Certificate lines with their allocation rows; lines without any kept with NULLs.

    For sources that carry a certificate lines table (``cert_id``,
    ``line_id``); allocations of lines it lacks drop out.
    """
    return allocations.join(lines.select("cert_id", "line_id"), ["cert_id", "line_id"], "right")


def keep_unmatched_join(left: DataFrame, right: DataFrame, on: str, present: DataFrame | None = None) -> DataFrame:
    """A left outer join on ``on``, written as an inner join plus the unmatched left rows.

    Adaptive execution splits a skewed key on either side of an inner join
    but only on the preserved side of an outer one; written this way, a key
    held by very many right rows is split too. The unmatched rows come from
    an anti join against the right side's distinct keys, which a partial
    aggregate collapses before the shuffle. Where ``right`` is costly,
    ``present`` gives rows with the same keys. Columns: the left columns, then
    the right ones without ``on``.
    """
    extra = [c for c in right.columns if c != on]
    matched = left.join(right, on, "inner").select(*left.columns, *extra)
    present = right if present is None else present
    unmatched = left.join(present.select(on).where(F.col(on).isNotNull()).distinct(), on, "left_anti")
    filled = unmatched.select(*left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in extra])
    return matched.unionByName(filled)


def certificate_allocations(certs: DataFrame, allocations: DataFrame) -> DataFrame:
    """Each certificate with each of its allocation rows; certificates without any kept."""
    return keep_unmatched_join(certs, allocations, "cert_id")


def invoice_certificate_allocations(invoices: DataFrame, certs: DataFrame, allocations: DataFrame) -> DataFrame:
    """Invoices, the certificates they carry, and those certificates' allocations.

    Invoices without certificates and certificates without allocations are
    kept with NULLs; certificates of no known invoice drop out.
    """
    return keep_unmatched_join(invoices, certificate_allocations(certs, allocations), "invoice_id", present=certs)


def ap_references(ap_documents: DataFrame, *extra: str) -> DataFrame:
    """The key form of every AP document's invoice reference, NULLs removed, with any ``extra`` columns."""
    ref = key(ap_reference("company_id", "ref_number"))
    return ap_documents.select(ref.alias("ref_key"), "doc_type", "posting_period", *extra).where(F.col("ref_key").isNotNull())


def match_ap_documents(invoices: DataFrame, ap_documents: DataFrame) -> DataFrame:
    """Invoices whose folio matches at least one AP document reference."""
    refs = ap_references(ap_documents).select("ref_key").distinct()
    return invoices.join(refs, key(invoices["folio"]) == refs["ref_key"], "left_semi")


def join_certificate_status(certs: DataFrame, statuses: DataFrame) -> DataFrame:
    """Certificates with the label of their current status; unknown statuses drop out."""
    return certs.join(statuses.select("status_id", "status_label"), "status_id")


def match_status_history(certs: DataFrame, history: DataFrame) -> DataFrame:
    """Certificates whose current status appears in their own history."""
    return certs.join(history.select("cert_id", "status_id").distinct(), ["cert_id", "status_id"], "left_semi")


def join_subcontracts(subcontracts: DataFrame, legal_entities: DataFrame, units: DataFrame) -> DataFrame:
    """Subcontracts with their buying legal entity and purchasing unit."""
    entities = legal_entities.select(key("tax_id").alias("buyer_key"), "legal_name")
    unit_codes = units.select("unit_id", key("project_code").alias("unit_project_key"))
    return (
        subcontracts.withColumn("buyer_key", key("buyer_tax_id"))
        .join(entities, "buyer_key")
        .drop("buyer_key")
        .join(unit_codes, "unit_id")
    )


def project_keys(projects: DataFrame) -> DataFrame:
    """Projects with the key form of their code."""
    return projects.withColumn("unit_project_key", key("project_code"))


def join_projects(df: DataFrame, projects: DataFrame) -> DataFrame:
    """Rows carrying ``unit_project_key`` with the project of that code."""
    return df.join(project_keys(projects), "unit_project_key").drop("unit_project_key")


def project_units(units: DataFrame, projects: DataFrame) -> DataFrame:
    """Purchasing units with the project whose code they carry."""
    unit_codes = units.select("unit_id", key("project_code").alias("unit_project_key"))
    return join_projects(unit_codes, projects)


def join_vendor(df: DataFrame, consolidated: DataFrame, how: str = "inner") -> DataFrame:
    """Rows with the vendor name of their originating subcontract record."""
    return df.join(consolidated.select("consolidated_id", "vendor_name"), "consolidated_id", how)


def vendor_subcontracts(consolidated: DataFrame, subcontracts: DataFrame) -> DataFrame:
    """Every originating record with each subcontract that refers to it."""
    return keep_unmatched_join(
        consolidated.select("consolidated_id", "vendor_name"),
        subcontracts.select("consolidated_id", "subcontract_id"),
        "consolidated_id",
    )


def subcontract_status_roles(certs: DataFrame, subcontracts: DataFrame, statuses: DataFrame) -> DataFrame:
    """Certificates with their own status label and their subcontract's status description."""
    cert_status = statuses.select(F.col("status_id"), F.col("status_label").alias("cert_status_label"))
    sub_status = statuses.select(
        F.col("status_id").alias("subcontract_status_id"),
        F.col("status_description").alias("subcontract_status_description"),
    )
    subs = subcontracts.select("subcontract_id", F.col("status_id").alias("subcontract_status_id"))
    return (
        certs.select("cert_id", "subcontract_id", "status_id")
        .join(subs, "subcontract_id")
        .join(cert_status, "status_id")
        .join(sub_status, "subcontract_status_id")
    )


def join_ledger_accruals(ledger: DataFrame, amounts: DataFrame) -> DataFrame:
    """Ledger rows with each matching accrual amount of their posting period.

    Matches company, project, cost item against cost center, and posting
    period against creation period. Unmatched ledger rows drop out.
    """
    a = amounts.select(
        key("company_id").alias("_a_company"),
        key("project_code").alias("_a_project"),
        key("cost_center").alias("_a_cost"),
        F.col("created_period").alias("_a_period"),
        F.col("amount_local").alias("accrual_amount"),
    )
    cond = [
        key(ledger["company_id"]) == a["_a_company"],
        key(ledger["project_code"]) == a["_a_project"],
        key(ledger["cost_item"]) == a["_a_cost"],
        ledger["posting_period"] == a["_a_period"],
    ]
    return ledger.join(a, cond, "inner").select(*[ledger[c] for c in ledger.columns], a["accrual_amount"])


def join_ledger_retentions(ledger: DataFrame, retentions: DataFrame, prefix: str = "retention_") -> DataFrame:
    """Each ledger row with every open retention of its company, project and period.

    The retention columns are prefixed so that every output name is unique.
    """
    r = retentions.select(
        key("company_id").alias("_r_company"),
        key("project_code").alias("_r_project"),
        F.col("period").alias("_r_period"),
        *[F.col(c).alias(prefix + c) for c in retentions.columns],
    )
    cond = [
        key(ledger["company_id"]) == r["_r_company"],
        key(ledger["project_code"]) == r["_r_project"],
        ledger["period"] == r["_r_period"],
    ]
    return ledger.join(r, cond, "inner").select(
        *[ledger[c] for c in ledger.columns], *[r[prefix + c] for c in retentions.columns]
    )
