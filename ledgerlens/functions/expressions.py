"""Reusable column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never call into Python per row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM_MONEY = T.DecimalType(38, 2)

# Labels of the currency check between ledger and gateway.
CURRENCY_MATCH = "Currency Match"
CURRENCY_REVIEW = "Please review currency info"


@dataclass(frozen=True)
class Period:
    """A year and an inclusive month range, e.g. the first half of 2018.

    Filters are expressed as a date range ``start <= d < end`` so that they
    reach the Parquet scan as pushed filters (``year()``/``month()`` tests
    would not).
    """

    year: int
    first_month: int = 1
    last_month: int = 6

    @property
    def start(self) -> dt.date:
        return dt.date(self.year, self.first_month, 1)

    @property
    def end(self) -> dt.date:
        if self.last_month == 12:
            return dt.date(self.year + 1, 1, 1)
        return dt.date(self.year, self.last_month + 1, 1)

    def contains(self, date_col: Column | str) -> Column:
        c = F.col(date_col) if isinstance(date_col, str) else date_col
        return (c >= F.lit(self.start)) & (c < F.lit(self.end))


def first_half(year: int) -> Period:
    return Period(year, 1, 6)


# The earlier and the later period compared by the revenue study.
BASE = first_half(2018)
CUR = first_half(2019)


def any_period(date_col: Column | str, *periods: Period) -> Column:
    cond = None
    for p in periods:
        c = p.contains(date_col)
        cond = c if cond is None else (cond | c)
    return cond


def to_decimal38(c: Column) -> Column:
    """Money totals are reported as DECIMAL(38,2)."""
    return c.cast(SUM_MONEY)


def percent_change(cur: Column, base: Column) -> Column:
    """``(cur - base) * 100 / base`` in double, NULL when base is 0 or NULL."""
    cur_d = cur.cast("double")
    base_d = base.cast("double")
    return F.when(base_d != 0, (cur_d - base_d) * F.lit(100.0) / base_d)


def currency_label(ledger_currency: Column, gateway_currency: Column) -> Column:
    """Whether two currency codes agree exactly; NULL on either side needs review."""
    return (F.when(ledger_currency == gateway_currency, F.lit(CURRENCY_MATCH))
            .otherwise(F.lit(CURRENCY_REVIEW)))


def normalize_ref(c: Column) -> Column:
    """Order reference trimmed of surrounding white space and upper-cased; empty -> NULL."""
    trimmed = F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(trimmed != "", trimmed)


def normalize_code(c: Column) -> Column:
    """Currency code trimmed and upper-cased."""
    return F.upper(F.trim(c))


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(c), "month")


def days_between_floor(start_ts: Column, end_ts: Column) -> Column:
    """Whole days from ``start_ts`` to ``end_ts``, rounded down."""
    secs = F.timestamp_diff("SECOND", start_ts, end_ts)
    return F.floor(secs / F.lit(86400)).cast("int")
