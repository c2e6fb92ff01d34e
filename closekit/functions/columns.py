"""Column expressions shared by the close reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from closekit.config import next_period, period_start
from closekit.schemas import BALANCE_TYPE, LOCAL_AMOUNT_TYPE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key(c: Column | str) -> Column:
    """Comparison form of a text value: trailing spaces dropped, lower case.

    Leading spaces and leading zeros stay significant.
    """
    return F.lower(F.rtrim(_col(c)))


def key_literals(values) -> list[str]:
    """The comparison form of a list of literal texts."""
    return sorted({v.rstrip(" ").lower() for v in values})


def key_in(c: Column | str, values) -> Column:
    """``key(c)`` is one of the keys of ``values``; NULL never matches."""
    keys = key_literals(values)
    if not keys:
        return F.lit(False)
    return key(c).isin(keys)


def calendar_date(ts: Column | str) -> Column:
    """The calendar date of a zone-less timestamp; the time of day is dropped."""
    return _col(ts).cast("date")


def text_calendar_date(text: Column | str) -> Column:
    """The date of a ``yyyy/MM/dd`` text."""
    return F.to_date(_col(text), "yyyy/MM/dd")


def period_key(ts: Column | str) -> Column:
    """The six-digit ``yyyyMM`` accounting period of a timestamp or date."""
    return F.date_format(calendar_date(ts), "yyyyMM")


def period_key_from_parts(ts: Column | str) -> Column:
    """The period built from a four-digit year and a two-digit month.

    Equals ``period_key``; the reports group by this form.
    """
    d = calendar_date(ts)
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lpad(F.month(d).cast("string"), 2, "0"))


def ap_reference(company: Column | str, ref: Column | str) -> Column:
    """``company-ref``, the invoice folio an AP document refers to.

    NULL when either part is NULL; a NULL part is never skipped.
    """
    return F.concat(_col(company), F.lit("-"), _col(ref))


def vat_withholding_label(flag: Column | str) -> Column:
    """'SI' when the subcontract withholds VAT (flag '0'), else 'NO'."""
    return F.when(key(flag) == F.lit("0"), F.lit("SI")).otherwise(F.lit("NO"))


def local_amount(amount: Column | str, rate: Column | str) -> Column:
    """An amount in local currency: amount times rate, exact and unrounded."""
    return (_col(amount) * _col(rate)).cast(LOCAL_AMOUNT_TYPE)


def retention_balance(withheld: Column | str, returned: Column | str, rate: Column | str) -> Column:
    """Outstanding retention in local currency; NULL if any operand is NULL."""
    return (local_amount(withheld, rate) - local_amount(returned, rate)).cast(BALANCE_TYPE)


def timestamp_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def in_periods(ts: Column | str, first: str, last: str) -> Column:
    """``first <= period_key(ts) <= last``, written as a timestamp range.

    A range on the raw column reaches the Parquet scan as pushed filters and
    row-group statistics; a formatted period would not.
    """
    lower = timestamp_literal(period_start(first))
    upper = timestamp_literal(period_start(next_period(last)))
    c = _col(ts)
    return (c >= lower) & (c < upper)


def on_or_before(ts: Column | str, cutoff: dt.date) -> Column:
    """The calendar date of ``ts`` is on or before ``cutoff``; the whole day counts."""
    upper = dt.datetime.combine(cutoff + dt.timedelta(days=1), dt.time())
    return _col(ts) < timestamp_literal(upper)


def trimmed(c: Column | str) -> Column:
    """Text with trailing spaces removed and case kept."""
    return F.rtrim(_col(c))
