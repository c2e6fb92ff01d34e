"""Runnable close jobs: each reads the inputs from a folder and returns a DataFrame.

Every function takes a ``SparkSession`` and the folder that holds the
``<table>.parquet`` inputs, and runs with the default ``CloseConfig`` (the
December 2019 close). Call the plan functions in ``closekit.plans`` for
other settings or sources. Jobs that store results (the monthly close, the
incremental refresh, the streams) write under a fresh folder of the
session's ``spark.checkpoint.dir`` and return what they stored.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from closekit.config import CloseConfig
from closekit.plans import accruals, close_run, ledger, payables, quality, retentions, review, summaries, views
from closekit.sources import load_sources, new_location, staged, table_path
from closekit.sources.profile import source_profile
from closekit.streaming import (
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

DEFAULT = CloseConfig()

# Update-time bounds of the successive runs of the incremental refresh; the
# last run, without a bound, takes every remaining certificate.
REFRESH_BOUNDS = (dt.datetime(2019, 1, 1), dt.datetime(2019, 10, 1), dt.datetime(2020, 1, 1), None)

# The closes that are posted one after another into one published ledger.
CLOSES = ("201911", "201912", "202001")


def _src(spark: SparkSession, source_dir: str):
    return load_sources(spark, source_dir)


# Reports.


def accrual_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificates of the close month invoiced in another month, per cost center."""
    return accruals.accrual_detail(_src(spark, source_dir), DEFAULT)


def accrual_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct accrual amounts per company, project, cost center and period."""
    return accruals.accrual_amounts(_src(spark, source_dir), DEFAULT)


def ledger_accruals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close-period ledger rows with each matching accrual amount, sorted by project."""
    return accruals.ledger_accruals(_src(spark, source_dir), DEFAULT)


def ledger_accruals_all_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger rows of every posting period with each matching accrual amount."""
    return accruals.ledger_accruals_all_periods(_src(spark, source_dir), DEFAULT)


def open_retentions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subcontracts with an open retention balance, once per certificate period."""
    return retentions.open_retentions(_src(spark, source_dir), DEFAULT)


def ledger_retentions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger rows with every open retention of their company, project and period.

    The open retentions are computed once and held while the ledger join is
    written to a stored table; the held rows are released afterwards, also
    when the write fails. The stored result is returned.
    """
    src = _src(spark, source_dir)
    out = new_location(spark, "ledger_retentions")
    with staged(retentions.open_retentions(src, DEFAULT)) as held:
        retentions.ledger_retentions(src, DEFAULT, retentions=held).write.parquet(out)
    return spark.read.parquet(out)


def accrual_detail_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """The accrual detail report for every close period of the range."""
    return accruals.accrual_detail_by_period(_src(spark, source_dir), DEFAULT)


def open_retentions_by_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open retentions for each month end from January 2019 to the cutoff."""
    return retentions.open_retentions_by_cutoff(_src(spark, source_dir), DEFAULT)


def accrual_reversals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accruals of earlier closes reversed by the December 2019 close."""
    return accruals.accrual_reversals(_src(spark, source_dir), DEFAULT)


def accruals_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accrued certificates and amount per company, vendor and creation period."""
    return accruals.accruals_by_vendor(_src(spark, source_dir), DEFAULT)


def accruals_without_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close-period accrual amounts no ledger row can take."""
    return accruals.accruals_without_ledger(_src(spark, source_dir), DEFAULT)


def retentions_without_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open retentions with no ledger row for their company, project and period."""
    return retentions.retentions_without_ledger(_src(spark, source_dir), DEFAULT)


def optional_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The accrual detail report with the optional filters, all off by default."""
    return views.accrual_detail_filtered(_src(spark, source_dir), DEFAULT)


def accrual_rollforward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening balance, accruals, reversals and closing balance per project and month."""
    return review.accrual_rollforward(_src(spark, source_dir), DEFAULT)


def accrual_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificates that entered or left the December 2019 accruals since January 2020."""
    return review.accrual_restatement(_src(spark, source_dir), DEFAULT)


def accrual_development(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every month's accruals as they were known at each later month end."""
    return review.accrual_development(_src(spark, source_dir), DEFAULT)


def accrual_exclusion_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why certificates of December 2019 are missing from the accrual detail."""
    return review.accrual_exclusion_reasons(_src(spark, source_dir), DEFAULT)


def retention_release_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open retention balances by the month they are expected to be released."""
    return retentions.retention_release_schedule(_src(spark, source_dir), DEFAULT)


def unbilled_work_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certified work that no invoice had billed by the December 2019 close, by age."""
    return payables.unbilled_work_aging(_src(spark, source_dir), DEFAULT)


# Quality checks.


def invoice_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each invoice bills against what its certificates certify."""
    return payables.invoice_reconciliation(_src(spark, source_dir))


def misspelled_folios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payables documents one typing error away from an unmatched invoice."""
    return payables.misspelled_folios(_src(spark, source_dir), DEFAULT)


def repeated_certificates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificates that may have been entered twice within ten days."""
    return payables.repeated_certificates(_src(spark, source_dir), DEFAULT)


def uninvoiced_certificates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accrual-status certificates of the range with no known invoice."""
    return quality.uninvoiced_certificates(_src(spark, source_dir), DEFAULT)


def unmatched_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carried invoices with no type-D payables document."""
    return quality.unmatched_invoices(_src(spark, source_dir), DEFAULT)


def certificates_missing_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificates whose current status is missing from their history."""
    return quality.certificates_missing_history(_src(spark, source_dir))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reference between the inputs, rows whose reference finds no target."""
    return quality.orphan_references(_src(spark, source_dir))


def late_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status changes before the February 2020 cutoff recorded after it."""
    return quality.late_status_changes(_src(spark, source_dir))


# Summaries and estimates.


def approx_accrued_certificates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated accrued certificates per company and creation period."""
    return summaries.approx_accrued_certificates(_src(spark, source_dir), DEFAULT)


def accrual_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of accrual amounts per company."""
    return summaries.accrual_amount_quantiles(_src(spark, source_dir), DEFAULT)


def approx_vendors_with_open_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated vendors with open retentions per company."""
    return summaries.approx_vendors_with_open_retention(_src(spark, source_dir), DEFAULT)


def accrual_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and total of distinct accrual amounts per company and period."""
    return summaries.accrual_summary(_src(spark, source_dir), DEFAULT)


def ledger_accrual_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched accrual total per close-period ledger key."""
    return summaries.ledger_accrual_totals(_src(spark, source_dir), DEFAULT)


def ledger_retention_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open retention balance per ledger company, project and period."""
    return summaries.ledger_retention_totals(_src(spark, source_dir), DEFAULT)


def retention_balance_by_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outstanding retention per company and project."""
    return summaries.retention_balance_by_project(_src(spark, source_dir), DEFAULT)


def retention_balance_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open retention balance per company and vendor."""
    return summaries.retention_balance_by_vendor(_src(spark, source_dir), DEFAULT)


def period_mismatch_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accrued certificates by creation month and invoice month."""
    return summaries.period_mismatch_matrix(_src(spark, source_dir), DEFAULT)


def invoice_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoiced certificates by months between creation and invoice."""
    return summaries.invoice_lag_profile(_src(spark, source_dir))


# Ledger.


def extend_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger with its three provision columns appended, empty."""
    return ledger.extend_ledger(_src(spark, source_dir).stored("provision_ledger"))


def cost_provisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accrued cost per company, project, cost item and period, split by allocation share."""
    return ledger.cost_provisions(_src(spark, source_dir), DEFAULT)


def accrual_cost_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accrued amounts split over cost centers by certificate line."""
    return ledger.accrual_cost_allocation(_src(spark, source_dir), DEFAULT)


def fill_ledger_provisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The close-period ledger rows with their three provisions filled."""
    return ledger.fill_ledger_provisions(_src(spark, source_dir), DEFAULT)


def post_ledger_provisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored ledger after the December 2019 provisions were written into it."""
    return ledger.post_ledger_provisions(_src(spark, source_dir), new_location(spark, "provision_ledger"), DEFAULT)


def publish_monthly_closes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published ledger after the closes of November 2019 to January 2020."""
    location = new_location(spark, "published_ledger")
    table = f"provision_ledger_{os.path.basename(location)}"
    return ledger.publish_monthly_closes(_src(spark, source_dir), location, table, CLOSES, DEFAULT)


def provision_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The December 2019 provisions against the budget and the month before."""
    return ledger.provision_variance(_src(spark, source_dir), DEFAULT)


# Stored runs.


def load_close_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per input: rows read, distinct rows and rows lacking their first column."""
    return source_profile(_src(spark, source_dir))


def monthly_close_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The December 2019 close stored as three period-partitioned tables."""
    return close_run.monthly_close_run(_src(spark, source_dir), new_location(spark, "monthly_close"), DEFAULT)


def incremental_accrual_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored accrual amounts refreshed in successive runs by update time."""
    src = _src(spark, source_dir)
    root = new_location(spark, "accrual_refresh")
    result = None
    for bound in REFRESH_BOUNDS:
        result = close_run.incremental_accrual_refresh(src, root, bound, DEFAULT)
    return result


# Streams.


def _stream(spark: SparkSession, source_dir: str, name: str):
    """The files of one input as a stream; a single-file input streams from its folder."""
    path = table_path(source_dir, name)
    stored = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if stored.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(stored).isFile():
        return read_stream(spark, source_dir, name, glob=os.path.basename(path))
    return read_stream(spark, path, name)


def _drain(spark: SparkSession, result: DataFrame, kind: str) -> DataFrame:
    root = new_location(spark, kind)
    sink = os.path.join(root, "sink")
    run_stream(result, sink, os.path.join(root, "checkpoint")).awaitTermination()
    return read_sink(spark, sink, result)


def accrual_amounts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct accrual amounts kept current from a stream of certificates."""
    src = _src(spark, source_dir)
    frame = accrual_amounts_stream_frame(src, _stream(spark, source_dir, "payment_certificates"), DEFAULT)
    return _drain(spark, frame, "accrual_amounts_stream")


def open_retentions_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open retentions kept current from a stream of certificates."""
    src = _src(spark, source_dir)
    frame = open_retentions_stream_frame(src, _stream(spark, source_dir, "payment_certificates"), DEFAULT)
    return _drain(spark, frame, "open_retentions_stream")


def invoice_ap_match_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices marked matched as their payables documents stream in."""
    src = _src(spark, source_dir)
    frame = invoice_ap_match_stream_frame(src.invoices, _stream(spark, source_dir, "ap_documents"))
    return _drain(spark, frame, "invoice_ap_match_stream")


def history_dedup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status history without repeats, from a stream of history rows."""
    frame = history_dedup_stream_frame(_stream(spark, source_dir, "status_history"))
    return _drain(spark, frame, "history_dedup_stream")


def certificate_register_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The register of certificates and their invoices, both read as streams."""
    frame = certificate_register_frame(*[_stream(spark, source_dir, name) for name in ("payment_certificates", "invoices")])
    root = new_location(spark, "certificate_register")
    sink = os.path.join(root, "sink")
    run_stream(frame, sink, os.path.join(root, "checkpoint")).awaitTermination()
    return read_register(spark, sink, frame)


# One-step views.


def calendar_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificate creation and approval dates."""
    return views.certificate_dates(_src(spark, source_dir))


def period_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creation period of each certificate and issue period of its invoice."""
    return views.certificate_periods(_src(spark, source_dir))


def period_key_from_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creation period built from year and month parts."""
    return views.certificate_periods_from_parts(_src(spark, source_dir))


def ap_reference(spark: SparkSession, source_dir: str) -> DataFrame:
    """The invoice reference of each AP document."""
    return views.ap_document_references(_src(spark, source_dir))


def vat_withholding_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each subcontract withholds VAT."""
    return views.subcontract_vat_labels(_src(spark, source_dir))


def local_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each certificate amount in local currency."""
    return views.certificate_local_amounts(_src(spark, source_dir))


def retention_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each subcontract's withheld, returned and outstanding retention."""
    return views.subcontract_retention_balances(_src(spark, source_dir))


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status history without repeated rows."""
    return views.distinct_history(_src(spark, source_dir))


def ap_reference_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """AP documents grouped by company, reference and period, without aggregates."""
    return views.ap_reference_groups(_src(spark, source_dir))


def ledger_sorted_by_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger sorted by its second column, NULLs first."""
    return views.ledger_sorted_by_position(_src(spark, source_dir))


def filter_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projects of the close companies."""
    return views.projects_of_companies(_src(spark, source_dir), DEFAULT)


def filter_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificates in an accrual status."""
    return views.certificates_in_statuses(_src(spark, source_dir), DEFAULT)


def exclude_cost_centers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocation rows of kept cost centers."""
    return views.allocations_kept(_src(spark, source_dir), DEFAULT)


def filter_vat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificates carrying VAT."""
    return views.certificates_with_vat(_src(spark, source_dir), DEFAULT)


def filter_ap_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """AP documents of type D."""
    return views.ap_documents_of_type(_src(spark, source_dir), DEFAULT)


def filter_period_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificates created from January 2018 to February 2020."""
    return views.certificates_in_range(_src(spark, source_dir), DEFAULT)


def filter_close_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificates created in December 2019."""
    return views.certificates_of_close_period(_src(spark, source_dir), DEFAULT)


def filter_period_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificates invoiced in a month other than their creation month."""
    return views.certificates_invoiced_in_other_period(_src(spark, source_dir))


def filter_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificates created on or before 31 January 2020."""
    return views.certificates_by_cutoff(_src(spark, source_dir), DEFAULT)


def filter_open_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subcontracts with a non-zero retention balance."""
    return views.subcontracts_with_open_balance(_src(spark, source_dir))


def invoice_certificate_allocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices, their certificates and the certificates' allocations."""
    return views.invoice_chain(_src(spark, source_dir))


def invoices_with_ap_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices whose folio matches a payables document reference."""
    return views.invoices_with_ap_match(_src(spark, source_dir))


def certificate_status_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each certificate with its current status label."""
    return views.certificate_status_labels(_src(spark, source_dir))


def subcontract_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each subcontract with legal entity, unit, project, company and vendor."""
    return views.subcontract_lookup(_src(spark, source_dir))


def project_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchasing units with their projects."""
    return views.unit_projects(_src(spark, source_dir))


def vendor_subcontracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Originating records with their vendor and subcontracts."""
    return views.vendor_records(_src(spark, source_dir))


def certificates_in_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificates whose current status appears in their history."""
    return views.certificates_in_history(_src(spark, source_dir))


def subcontract_status_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each certificate's status label and its subcontract's status description."""
    return views.certificate_status_roles(_src(spark, source_dir))


def certificate_allocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each certificate with its allocation rows."""
    return views.certificate_allocation_rows(_src(spark, source_dir))
