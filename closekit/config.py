"""Parameters of a month-end close.

Every report takes a ``CloseConfig``. The defaults are the settings of the
close the reports were written for: the December 2019 close of three
companies, looking back over the accounting periods January 2018 to
February 2020.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Company codes whose projects take part in the close.
DEFAULT_COMPANIES = ("0201", "0202", "0206")

# Certificate status labels that make a certificate an accrual candidate.
# The trailing spaces are part of the labels as they were written; labels
# are compared without trailing spaces and case.
ACCRUAL_STATUSES = (
    "EstadoPago Aprobado ",
    "EstadoPago PorAsociar ",
    "EstadoPago Asociado Factura ",
    "EstadoPago Pagado",
)

# Certificate status labels that keep a subcontract's retention open.
RETENTION_STATUSES = (
    "EstadoPago Aprobado ",
    "EstadoPago Asociado Factura ",
    "EstadoPago Espera Aprobacion ",
    "EstadoPago Pagado",
    "EstadoPago PorAsociar ",
    "En Proceso de Pago",
)

# Cost centers that never carry an accrual.
EXCLUDED_COST_CENTERS = ("05154",)


@dataclass(frozen=True)
class CloseConfig:
    """Settings of one close run.

    Periods are six-digit ``yyyyMM`` strings. ``retention_cutoff`` is a date
    whose whole day counts. The four optional filters are off when ``None``.
    """

    companies: tuple[str, ...] = DEFAULT_COMPANIES
    accrual_statuses: tuple[str, ...] = ACCRUAL_STATUSES
    retention_statuses: tuple[str, ...] = RETENTION_STATUSES
    excluded_cost_centers: tuple[str, ...] = EXCLUDED_COST_CENTERS
    ap_doc_type: str = "D"
    vat_flag: int = 1
    first_period: str = "201801"
    last_period: str = "202002"
    close_period: str = "201912"
    retention_cutoff: dt.date = dt.date(2020, 1, 31)
    legal_name: str | None = None
    ap_period: str | None = None
    invoiced_from: dt.date | None = None
    project_status: int | None = None

    def __post_init__(self) -> None:
        for name in ("first_period", "last_period", "close_period"):
            check_period(getattr(self, name), name)
        if self.ap_period is not None:
            check_period(self.ap_period, "ap_period")
        if self.first_period > self.last_period:
            raise ValueError("first_period is after last_period")

    def with_(self, **changes) -> CloseConfig:
        """A copy with some settings changed."""
        return replace(self, **changes)


def check_period(value: str, name: str = "period") -> str:
    """Raise unless ``value`` is a valid ``yyyyMM`` period."""
    if not (isinstance(value, str) and len(value) == 6 and value.isdigit() and 1 <= int(value[4:]) <= 12):
        raise ValueError(f"{name} must be a yyyyMM string, got {value!r}")
    return value


def period_start(period: str) -> dt.datetime:
    """Midnight of the first day of a ``yyyyMM`` period."""
    check_period(period)
    return dt.datetime(int(period[:4]), int(period[4:]), 1)


def next_period(period: str) -> str:
    """The ``yyyyMM`` period after ``period``."""
    year, month = int(period[:4]), int(period[4:])
    year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}{month:02d}"


def previous_period(period: str) -> str:
    """The ``yyyyMM`` period before ``period``."""
    year, month = int(period[:4]), int(period[4:])
    year, month = (year - 1, 12) if month == 1 else (year, month - 1)
    return f"{year:04d}{month:02d}"


def periods_between(first: str, last: str) -> list[str]:
    """Every ``yyyyMM`` period from ``first`` to ``last``, both included."""
    out, p = [], check_period(first)
    while p <= last:
        out.append(p)
        p = next_period(p)
    return out


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """The last day of every month from ``first``'s month to ``last``'s."""
    out = []
    year, month = first.year, first.month
    while (year, month) <= (last.year, last.month):
        ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        year, month = ny, nm
    return out
