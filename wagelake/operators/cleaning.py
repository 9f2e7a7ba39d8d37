"""Row-level cleaning: null filters, copy removal and dimension joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.functions.columns import all_present


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null, all columns unchanged, repeats kept."""
    return df.where(F.col(column).isNull())


def drop_incomplete(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``required`` (default: every column).

    Written as ``isNotNull`` terms rather than ``dropna`` so the filter reaches
    the Parquet scan as pushed-down predicates.
    """
    return df.where(all_present(df, required))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, for tables whose repeats are identical copies.

    Every column is a grouping key, so no later projection can prune the
    aggregate: all branches of a plan that read the same table share one
    de-duplicating shuffle, and copies still collapse map-side first.
    """
    return df.distinct()


def clean_employees(employee: DataFrame) -> DataFrame:
    """Employees with no null in any column, each copy once (copies share the id)."""
    return distinct_rows(drop_incomplete(employee)).select(
        "employee_id", "employee_name", "job_title")


def clean_departments(department: DataFrame) -> DataFrame:
    """Departments with no null in any column, each copy once."""
    return distinct_rows(drop_incomplete(department)).select(
        "department_id", "department_name")


def complete_payments(salary: DataFrame) -> DataFrame:
    """Payments with no null in any column, each re-sent copy once."""
    return distinct_rows(drop_incomplete(salary))
