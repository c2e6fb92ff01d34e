"""Row filters of the close reports.

Each takes and returns a DataFrame. Text is compared in its ``key`` form
(trailing spaces dropped, lower case) on both sides; periods and flags are
compared as stored. Period and date filters are written as ranges on the raw
timestamp so that Spark pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closekit.config import ACCRUAL_STATUSES, DEFAULT_COMPANIES, EXCLUDED_COST_CENTERS, check_period
from closekit.functions import in_periods, key, key_in, on_or_before, period_key, retention_balance


def filter_companies(projects: DataFrame, companies=DEFAULT_COMPANIES, column: str = "company_id") -> DataFrame:
    """Projects of the listed companies; NULL company never matches."""
    return projects.where(key_in(column, companies))


def status_ids(statuses: DataFrame, labels) -> DataFrame:
    """The ``status_id``s whose label, in key form, is one of ``labels``."""
    return statuses.where(key_in("status_label", labels)).select("status_id", "status_label")


def filter_statuses(certs: DataFrame, statuses: DataFrame, labels=ACCRUAL_STATUSES) -> DataFrame:
    """Certificates whose current status label is listed, with that label."""
    return certs.join(status_ids(statuses, labels), "status_id")


def exclude_cost_centers(allocations: DataFrame, codes=EXCLUDED_COST_CENTERS, column: str = "cost_center") -> DataFrame:
    """Allocation rows with a cost center that is not excluded."""
    keep = F.col(column).isNotNull()
    if codes:
        keep = keep & ~key_in(column, codes)
    return allocations.where(keep)


def filter_vat(certs: DataFrame, flag: int = 1) -> DataFrame:
    """Certificates with ``has_vat`` equal to ``flag``; NULL never matches."""
    return certs.where(F.col("has_vat") == F.lit(flag))


def filter_ap_type(ap_documents: DataFrame, doc_type: str = "D") -> DataFrame:
    """AP documents of one type, compared in key form ('d' matches 'D')."""
    return ap_documents.where(key("doc_type") == F.lit(doc_type.rstrip(" ").lower()))


def filter_period_range(df: DataFrame, first: str, last: str, column: str = "created_at") -> DataFrame:
    """Rows whose ``column`` falls in the periods ``first`` to ``last``, inclusive."""
    check_period(first, "first")
    check_period(last, "last")
    return df.where(in_periods(column, first, last))


def filter_period(df: DataFrame, column: str, period: str) -> DataFrame:
    """Rows of one period: by timestamp range, or equality on a period text."""
    check_period(period)
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        return df.where(in_periods(column, period, period))
    return df.where(F.col(column) == F.lit(period))


def filter_period_mismatch(df: DataFrame, created: str = "created_at", issued: str = "issued_at") -> DataFrame:
    """Rows whose two timestamps fall in different periods; NULL fails."""
    return df.where(F.col(issued).isNotNull() & (period_key(created) != period_key(issued)))


def filter_cutoff(df: DataFrame, cutoff: dt.date, column: str = "created_at") -> DataFrame:
    """Rows whose ``column`` date is on or before ``cutoff``, the whole day included."""
    return df.where(on_or_before(column, cutoff))


def filter_open_balance(subcontracts: DataFrame) -> DataFrame:
    """Subcontracts whose retention balance is non-NULL and not zero."""
    balance = retention_balance("retention_withheld", "retention_returned", "fx_rate")
    return subcontracts.where(balance != F.lit(0))
