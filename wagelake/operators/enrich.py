"""The silver layer: kept payments, period totals, pay bands and published tables.

A payment is *kept* when none of its columns is null, its employee has a row
with no null column, and its department has a name. Re-sent copies of a
payment, employee or department count once. Everything the reports read is
built from these rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelake.functions.columns import salary_band, with_calendar
from wagelake.operators.cleaning import (
    clean_departments,
    clean_employees,
    complete_payments,
    drop_incomplete,
)
from wagelake.schemas import (
    AMOUNT_TYPE,
    BAND_HIGH,
    BAND_LOW,
    DEPARTMENT_SILVER_COLUMNS,
    EMPLOYEE_SILVER_COLUMNS,
    ENRICHED_COLUMNS,
    SALARY_SILVER_COLUMNS,
    TOTAL_TYPE,
)

KEPT_COLUMNS = [
    "salary_id", "employee_id", "employee_name", "job_title", "department_id",
    "department_name", "salary_amount", "salary_date", "year", "month",
]


def stamp_ingestion(df: DataFrame, source_label: str, run_date: dt.date) -> DataFrame:
    """Append the bronze audit columns: the run's ``ingestion_date`` and a ``source_file`` label."""
    return df.withColumns({
        "ingestion_date": F.lit(run_date).cast("date"),
        "source_file": F.lit(source_label),
    })


def stamp_processed(df: DataFrame, run_date: dt.date) -> DataFrame:
    """Append ``processed_date``, the date of the silver run."""
    return df.withColumn("processed_date", F.lit(run_date).cast("date"))


def _dated(pay: DataFrame) -> DataFrame:
    """Payments with calendar columns.

    That these are not null is stated explicitly, so that every branch reading the rows
    pushes the same filter into the scan and all share one de-duplicating shuffle.
    """
    return with_calendar(pay).where(F.col("year").isNotNull() & F.col("month").isNotNull())


def paid_with_department(salary: DataFrame, department: DataFrame) -> DataFrame:
    """Complete, de-duplicated payments charged to a department with a name, with calendar columns."""
    return _dated(complete_payments(salary).join(clean_departments(department), "department_id"))


def kept_payments(salary: DataFrame, employee: DataFrame, department: DataFrame) -> DataFrame:
    """The kept payments with employee and department attributes and calendar columns.

    Plan: null filters reach the scan; copies collapse map-side in the
    de-duplication; Spark broadcasts a dimension whose size is below its own
    threshold and else joins by shuffle. Department names come last, so payments are
    shuffled and sorted without them.
    """
    pay = _dated(complete_payments(salary)).join(clean_employees(employee), "employee_id")
    return pay.join(clean_departments(department), "department_id").select(*KEPT_COLUMNS)


def with_period_totals(pay: DataFrame) -> DataFrame:
    """Kept payments with their employee's totals of the month and the year, in cents.

    Payments that lie together by year and employee get their totals there, so neither
    they nor totals are shuffled.
    """
    cents = F.sum((F.col("salary_amount") * 100).cast("bigint"))
    year = Window.partitionBy("year", "employee_id")
    month = Window.partitionBy("year", "employee_id", "month")
    # The order that months need serves years, too.
    return pay.withColumn("month_cents", cents.over(month)).withColumn(
        "year_cents", cents.over(year))


def enriched_columns(pay: DataFrame, low=BAND_LOW, high=BAND_HIGH) -> DataFrame:
    """The silver fact's columns from kept payments :func:`with_period_totals`."""
    def money(cents):
        return (cents.cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast(AMOUNT_TYPE)

    return pay.select(
        *KEPT_COLUMNS,
        money(F.col("month_cents")).alias("total_monthly_salary"),
        money(F.col("year_cents")).alias("yearly_salary"),
        salary_band("salary_amount", low, high).alias("salary_category"),
    ).select(*ENRICHED_COLUMNS)


def _once_by_year(pay: DataFrame) -> DataFrame:
    """Each distinct payment once, in order, from payments that lie together by year and employee.

    Copies are dropped from sorted rows, which takes less memory than hashing them.
    """
    order = ["year", "employee_id", "month"]
    copies = Window.partitionBy(*order, *[c for c in pay.columns if c not in order]).orderBy("salary_id")
    return pay.withColumn("copy", F.row_number().over(copies)).where("copy = 1").drop("copy")


def _paid_years(pay: DataFrame) -> DataFrame:
    """The years in which each employee was paid, which takes no order of the payments.

    All columns take part, so that this reads the same shuffled payments as the fact
    and needs no shuffle of its own.
    """
    row = F.xxhash64(*pay.columns)
    return pay.groupBy("year", "employee_id").agg(F.max(row).alias("row")) \
        .where("row is not null").drop("row")


def salary_enriched(salary: DataFrame, employee: DataFrame, department: DataFrame,
                    low=BAND_LOW, high=BAND_HIGH) -> DataFrame:
    """The keyed silver fact: each kept payment with totals and pay band.

    Payments are shuffled and sorted once, by year and employee. Their copies meet
    there and their totals are summed there, so an employee's year is the most that one
    task has to take as a whole. Rows leave in the order in which a table partitioned by
    year is written. Clean employees are joined to the years in which they were paid,
    which also drops payments of all others. So names are shuffled once per
    employee and year, and neither payments nor totals are shuffled with them.
    """
    together = _dated(drop_incomplete(salary)).repartition("year", "employee_id")
    people = _paid_years(together).join(clean_employees(employee), "employee_id")
    pay = _once_by_year(together)
    charged = pay.join(clean_departments(department), "department_id")
    return enriched_columns(
        with_period_totals(charged).join(people, ["year", "employee_id"]), low, high)


def attach(fact: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join ``table``'s columns onto ``fact`` by ``keys``, as a plain join.

    Repeated keys in ``table`` multiply fact rows; the silver fact avoids
    that by computing totals and bands without joins.
    """
    return fact.join(table, keys, "left")


def attach_monthly_total(kept: DataFrame) -> DataFrame:
    """Kept payments with their employee-month total, by the literal join form."""
    monthly = kept.groupBy("employee_id", "year", "month").agg(
        F.sum("salary_amount").cast(TOTAL_TYPE).alias("total_monthly_salary"))
    return attach(kept, monthly, ["employee_id", "year", "month"])


def attach_yearly_total(kept: DataFrame) -> DataFrame:
    """Kept payments with their employee-year total, by the literal join form."""
    yearly = kept.groupBy("employee_id", "year").agg(
        F.sum("salary_amount").cast(TOTAL_TYPE).alias("yearly_salary"))
    return attach(kept, yearly, ["employee_id", "year"])


def attach_category(kept: DataFrame, low=BAND_LOW, high=BAND_HIGH) -> DataFrame:
    """Kept payments with their pay band joined back by (employee, department, payment)."""
    keys = ["employee_id", "department_id", "salary_id"]
    bands = kept.select(*keys, salary_band("salary_amount", low, high).alias("salary_category"))
    return attach(kept, bands, keys)


def salary_silver(enriched: DataFrame, run_date: dt.date) -> DataFrame:
    """The published silver payment table: the enriched fact without ids, with ``processed_date``."""
    return stamp_processed(enriched, run_date).select(*SALARY_SILVER_COLUMNS)


def employee_silver(employee: DataFrame) -> DataFrame:
    """Clean employees' names and titles; namesakes stay separate rows."""
    return clean_employees(employee).select(*EMPLOYEE_SILVER_COLUMNS)


def department_silver(department: DataFrame) -> DataFrame:
    """Names of departments with a name, including departments without payments."""
    return clean_departments(department).select(*DEPARTMENT_SILVER_COLUMNS)


def total_salary_value(kept: DataFrame) -> DataFrame:
    """Each kept payment with its employee's all-time total.

    An aggregate joined back by employee, so a hot employee is combined
    map-side and its join can be split by adaptive execution.
    """
    totals = kept.groupBy("employee_id").agg(
        F.sum("salary_amount").cast(TOTAL_TYPE).alias("total_salary_value"))
    return kept.join(totals, "employee_id").select(
        "salary_id", "employee_id", "salary_amount", "total_salary_value")


# --- Reference SQL (DuckDB) over the raw tables, used by the tests --------

KEPT_PAYMENTS_SQL = """
WITH s AS (
  SELECT DISTINCT salary_id, employee_id, department_id, salary_amount, salary_date, recorded_at
  FROM salary
  WHERE salary_id IS NOT NULL AND employee_id IS NOT NULL AND department_id IS NOT NULL
    AND salary_amount IS NOT NULL AND salary_date IS NOT NULL AND recorded_at IS NOT NULL
), e AS (
  SELECT DISTINCT employee_id, employee_name, job_title FROM employee
  WHERE employee_id IS NOT NULL AND employee_name IS NOT NULL AND job_title IS NOT NULL
    AND work_location IS NOT NULL
), d AS (
  SELECT DISTINCT department_id, department_name FROM department
  WHERE department_id IS NOT NULL AND department_name IS NOT NULL
), kept AS (
  SELECT s.salary_id, s.employee_id, e.employee_name, e.job_title, s.department_id,
         d.department_name, s.salary_amount, s.salary_date,
         CAST(year(s.salary_date) AS INTEGER) AS year,
         CAST(month(s.salary_date) AS INTEGER) AS month
  FROM s JOIN e ON s.employee_id = e.employee_id JOIN d ON s.department_id = d.department_id
)
"""

SALARY_ENRICHED_SQL = KEPT_PAYMENTS_SQL + """
, monthly AS (
  SELECT employee_id, year, month, sum(salary_amount) AS t FROM kept GROUP BY employee_id, year, month
), yearly AS (
  SELECT employee_id, year, sum(salary_amount) AS t FROM kept GROUP BY employee_id, year
)
SELECT k.salary_id, k.employee_id, k.employee_name, k.job_title, k.department_id,
       k.department_name, k.salary_amount, k.salary_date, k.year, k.month,
       CAST(m.t AS DECIMAL(10,2)) AS total_monthly_salary,
       CAST(y.t AS DECIMAL(10,2)) AS yearly_salary,
       CASE WHEN k.salary_amount < 30000 THEN 'Low'
            WHEN k.salary_amount <= 60000 THEN 'Medium' ELSE 'High' END AS salary_category
FROM kept k
JOIN monthly m ON k.employee_id = m.employee_id AND k.year = m.year AND k.month = m.month
JOIN yearly y ON k.employee_id = y.employee_id AND k.year = y.year
"""

SALARY_SILVER_SQL = """
SELECT salary_id, employee_name, job_title, department_name, salary_amount,
       total_monthly_salary, yearly_salary, salary_category, salary_date,
       current_date AS processed_date
FROM (""" + SALARY_ENRICHED_SQL + """)
"""

EMPLOYEE_SILVER_SQL = """
SELECT employee_name, job_title FROM (
  SELECT DISTINCT * FROM employee
  WHERE employee_id IS NOT NULL AND employee_name IS NOT NULL AND job_title IS NOT NULL
    AND work_location IS NOT NULL
)
"""

DEPARTMENT_SILVER_SQL = """
SELECT department_name FROM department
WHERE department_id IS NOT NULL AND department_name IS NOT NULL
"""

TOTAL_SALARY_VALUE_SQL = KEPT_PAYMENTS_SQL + """
SELECT k.salary_id, k.employee_id, k.salary_amount,
       CAST(sum(k.salary_amount) OVER (PARTITION BY k.employee_id) AS DECIMAL(20,2))
         AS total_salary_value
FROM kept k
"""

AUDIT_COLUMNS_SQL = """
SELECT *, current_date AS ingestion_date, 'salary.csv' AS source_file FROM salary
"""

DROP_INCOMPLETE_SQL = """
SELECT * FROM salary
WHERE salary_id IS NOT NULL AND employee_id IS NOT NULL AND department_id IS NOT NULL
  AND salary_amount IS NOT NULL AND salary_date IS NOT NULL AND recorded_at IS NOT NULL
"""

EMPLOYEE_DIMENSION_SQL = """
SELECT DISTINCT employee_id, employee_name, job_title FROM employee
WHERE employee_id IS NOT NULL AND employee_name IS NOT NULL AND job_title IS NOT NULL
  AND work_location IS NOT NULL
"""

DEPARTMENT_DIMENSION_SQL = """
SELECT DISTINCT department_id, department_name FROM department
WHERE department_id IS NOT NULL AND department_name IS NOT NULL
"""

CALENDAR_COLUMNS_SQL = """
SELECT *, CAST(year(salary_date) AS INTEGER) AS year, CAST(month(salary_date) AS INTEGER) AS month
FROM salary
"""

_COMPLETE = """
WITH s AS (
  SELECT DISTINCT * FROM salary
  WHERE salary_id IS NOT NULL AND employee_id IS NOT NULL AND department_id IS NOT NULL
    AND salary_amount IS NOT NULL AND salary_date IS NOT NULL AND recorded_at IS NOT NULL
)
"""

JOIN_EMPLOYEE_SQL = _COMPLETE + """
SELECT s.employee_id, s.salary_id, s.department_id, s.salary_amount, s.salary_date,
       s.recorded_at, e.employee_name, e.job_title
FROM s JOIN (""" + EMPLOYEE_DIMENSION_SQL + """) e ON s.employee_id = e.employee_id
"""

JOIN_DEPARTMENT_SQL = _COMPLETE + """
SELECT s.department_id, s.salary_id, s.employee_id, s.salary_amount, s.salary_date,
       s.recorded_at, d.department_name
FROM s JOIN (""" + DEPARTMENT_DIMENSION_SQL + """) d ON s.department_id = d.department_id
"""

ATTACH_MONTHLY_TOTAL_SQL = KEPT_PAYMENTS_SQL + """
SELECT k.employee_id, k.year, k.month, k.salary_id, k.employee_name, k.job_title,
       k.department_id, k.department_name, k.salary_amount, k.salary_date,
       CAST(sum(k.salary_amount) OVER (PARTITION BY k.employee_id, k.year, k.month)
            AS DECIMAL(20,2)) AS total_monthly_salary
FROM kept k
"""

ATTACH_YEARLY_TOTAL_SQL = KEPT_PAYMENTS_SQL + """
SELECT k.employee_id, k.year, k.salary_id, k.employee_name, k.job_title,
       k.department_id, k.department_name, k.salary_amount, k.salary_date, k.month,
       CAST(sum(k.salary_amount) OVER (PARTITION BY k.employee_id, k.year)
            AS DECIMAL(20,2)) AS yearly_salary
FROM kept k
"""

ATTACH_CATEGORY_SQL = KEPT_PAYMENTS_SQL + """
SELECT k.employee_id, k.department_id, k.salary_id, k.employee_name, k.job_title,
       k.department_name, k.salary_amount, k.salary_date, k.year, k.month,
       CASE WHEN k.salary_amount < 30000 THEN 'Low' WHEN k.salary_amount <= 60000 THEN 'Medium'
            ELSE 'High' END AS salary_category
FROM kept k
"""
