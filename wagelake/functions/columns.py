"""Column expressions shared by the payroll operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagelake.schemas import BAND_HIGH, BAND_LOW


def salary_band(amount: Column | str, low=BAND_LOW, high=BAND_HIGH) -> Column:
    """Pay band of one payment: 'Low' below ``low``, 'Medium' from ``low`` to
    ``high`` inclusive, 'High' above; null for a null amount."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return (
        F.when(a < F.lit(low), F.lit("Low"))
        .when(a <= F.lit(high), F.lit("Medium"))
        .when(a.isNotNull(), F.lit("High"))
    )


def with_calendar(df: DataFrame, date_col: str = "salary_date") -> DataFrame:
    """Append the calendar ``year`` and ``month`` of a date column."""
    return df.withColumns({
        "year": F.year(date_col).cast("int"),
        "month": F.month(date_col).cast("int"),
    })


def month_index(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Months since January of year 0, so consecutive months differ by one."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m - 1


def index_year(idx: Column) -> Column:
    return F.floor(idx / 12).cast("int")


def index_month(idx: Column) -> Column:
    return (F.pmod(idx, F.lit(12)) + 1).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / F.lit(86400)).cast("int"))


def delay_days(date_col: str = "salary_date", ts_col: str = "recorded_at") -> Column:
    """Days from a pay date to the UTC date its row was recorded."""
    return F.datediff(utc_date(ts_col), F.col(date_col)).cast("int")


def per_payment_average(total: Column | str = "total_salary",
                        count: Column | str = "payment_count") -> Column:
    """A total as a double divided by its payment count."""
    t = F.col(total) if isinstance(total, str) else total
    c = F.col(count) if isinstance(count, str) else count
    return t.cast("double") / c


def money_total(amount: str = "salary_amount") -> Column:
    """Exact sum of a decimal(10,2) money column, as decimal(20,2)."""
    return F.sum(amount).cast(T.DecimalType(20, 2))


def all_present(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when none of ``columns`` (default: all) is null, nor NaN for floats."""
    cols = columns if columns is not None else df.columns
    types = dict(df.dtypes)
    terms = []
    for c in cols:
        term = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            term = term & ~F.isnan(c)
        terms.append(term)
    cond = F.lit(True)
    for t in terms:
        cond = cond & t
    return cond
