"""Resolving subcontracts to their legal entity, project, company and vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.functions import key
from closekit.operators import filter_companies, join_projects, join_subcontracts, join_vendor
from closekit.sources import CloseSources

# Subcontract columns carried into the reports, under unambiguous names.
_SUBCONTRACT_COLUMNS = {
    "subcontract_id": "subcontract_id",
    "consolidated_id": "consolidated_id",
    "buyer_tax_id": "buyer_tax_id",
    "unit_id": "unit_id",
    "vendor_tax_id": "vendor_tax_id",
    "vat_withholding_flag": "vat_withholding_flag",
    "doc_number": "doc_number",
    "doc_name": "doc_name",
    "subcontract_number": "subcontract_number",
    "status_id": "subcontract_status_id",
    "retention_withheld": "retention_withheld",
    "retention_returned": "retention_returned",
    "fx_rate": "subcontract_fx_rate",
}


def subcontract_context(
    src: CloseSources,
    companies=None,
    *,
    legal_name: str | None = None,
    project_status: int | None = None,
    subcontracts: DataFrame | None = None,
) -> DataFrame:
    """Subcontracts with legal entity, unit, project, company and vendor.

    A subcontract is kept when its buying legal entity, purchasing unit, the
    project of that unit's code and its originating record all exist. With
    ``companies``, only projects of those companies count; ``legal_name``
    and ``project_status`` narrow further. The subcontract's own status and
    rate are renamed ``subcontract_status_id`` and ``subcontract_fx_rate``.
    """
    subs = (subcontracts if subcontracts is not None else src.subcontracts).select(
        *[F.col(c).alias(alias) for c, alias in _SUBCONTRACT_COLUMNS.items()]
    )
    entities = src.legal_entities
    if legal_name is not None:
        entities = entities.where(key("legal_name") == F.lit(legal_name.rstrip(" ").lower()))
    projects = src.projects.select("project_code", "project_name", "company_id", "project_status")
    if companies is not None:
        projects = filter_companies(projects, companies)
    if project_status is not None:
        projects = projects.where(F.col("project_status") == F.lit(project_status))
    with_units = join_subcontracts(subs, entities.select("tax_id", "legal_name"), src.purchasing_units)
    return join_vendor(join_projects(with_units, projects), src.consolidated_subcontracts)
