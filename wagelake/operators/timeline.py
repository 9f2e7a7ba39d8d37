"""Per-employee and per-department time lines over the kept payments.

Months are handled as a month index (year * 12 + month - 1), so "the
previous calendar month" is index - 1 and ranges of months are integer
sequences. Windows here run over aggregated rows whose partitions are
bounded by the number of calendar months, never over raw payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelake.functions.columns import index_month, index_year, money_total, month_index
from wagelake.operators.enrich import KEPT_PAYMENTS_SQL
from wagelake.schemas import TOTAL_TYPE


def monthly_salary(kept: DataFrame) -> DataFrame:
    """Total and count of payments per employee and calendar month, across departments."""
    return kept.groupBy("employee_id", "year", "month").agg(
        money_total().alias("total_monthly_salary"), F.count(F.lit(1)).alias("payment_count"))


def yearly_salary(kept: DataFrame) -> DataFrame:
    """Total and count of payments per employee and calendar year, across departments."""
    return kept.groupBy("employee_id", "year").agg(
        money_total().alias("yearly_salary"), F.count(F.lit(1)).alias("payment_count"))


def month_over_month_change(kept: DataFrame) -> DataFrame:
    """Each department-month's total beside the previous calendar month's, and the change.

    The previous month is looked up by month index, so a gap month gives a
    null rather than reaching back to an earlier month.
    """
    totals = kept.groupBy("department_id", "year", "month").agg(
        money_total().alias("total_salary")).withColumn("idx", month_index())
    prev = totals.select(
        "department_id", (F.col("idx") + 1).alias("idx"),
        F.col("total_salary").alias("previous_total"))
    out = totals.join(prev, ["department_id", "idx"], "left")
    return out.select(
        "department_id", "year", "month", "total_salary", "previous_total",
        (F.col("total_salary") - F.col("previous_total")).cast("decimal(21,2)").alias("change"))


def year_to_date_salary(kept: DataFrame) -> DataFrame:
    """Running total of an employee's pay in the calendar year at each payment.

    Payments are ordered by date, then id. The running sum is split in two so
    that no window spans a whole employee-year of payments: a window over
    daily totals (at most 366 rows per employee-year) gives the total before
    each day, and a window within one employee-day adds that day's earlier
    payments.
    """
    daily = kept.groupBy("employee_id", "year", "salary_date").agg(
        F.sum("salary_amount").alias("day_total"))
    before = Window.partitionBy("employee_id", "year").orderBy("salary_date").rowsBetween(
        Window.unboundedPreceding, -1)
    daily = daily.withColumn("before_day", F.coalesce(F.sum("day_total").over(before),
                                                      F.lit(0)))
    within = Window.partitionBy("employee_id", "year", "salary_date").orderBy("salary_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    pays = kept.select("salary_id", "employee_id", "year", "salary_date", "salary_amount") \
        .withColumn("same_day", F.sum("salary_amount").over(within))
    out = pays.join(daily.select("employee_id", "year", "salary_date", "before_day"),
                    ["employee_id", "year", "salary_date"])
    return out.select(
        "salary_id", "employee_id", "salary_date", "salary_amount",
        (F.col("before_day") + F.col("same_day")).cast(TOTAL_TYPE).alias("ytd_salary"))


def employee_pay_span(kept: DataFrame) -> DataFrame:
    """First and last pay date, months paid, payments and departments per employee."""
    return kept.groupBy("employee_id").agg(
        F.min("salary_date").alias("first_pay_date"),
        F.max("salary_date").alias("last_pay_date"),
        F.count_distinct(month_index()).alias("months_paid"),
        F.count(F.lit(1)).alias("payment_count"),
        F.count_distinct("department_id").alias("department_count"))


def employee_department_moves(kept: DataFrame) -> DataFrame:
    """Employees paid under two or more departments, with each department's pay span.

    The per-employee department count is a window over one aggregated row
    per employee and department.
    """
    spans = kept.groupBy("employee_id", "department_id").agg(
        F.min("salary_date").alias("first_pay_date"),
        F.max("salary_date").alias("last_pay_date"),
        F.count(F.lit(1)).alias("payment_count"))
    n = F.count(F.lit(1)).over(Window.partitionBy("employee_id"))
    return spans.withColumn("n", n).where(F.col("n") >= 2).drop("n")


def missing_pay_months(kept: DataFrame) -> DataFrame:
    """Months between an employee's first and last paid month with no payment.

    The candidate months are generated per employee from the month-index
    range and the paid months are removed with an anti-join, so the work is
    proportional to the months spanned.
    """
    paid = kept.select("employee_id", month_index().alias("idx")).distinct()
    span = paid.groupBy("employee_id").agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    every = span.select("employee_id", F.explode(F.sequence("lo", "hi")).alias("idx"))
    gaps = every.join(paid, ["employee_id", "idx"], "left_anti")
    return gaps.select("employee_id", index_year(F.col("idx")).alias("year"),
                       index_month(F.col("idx")).alias("month"))


def monthly_joiners_leavers(kept: DataFrame) -> DataFrame:
    """Per month: employees paid, paid for the first time, and paid for the last time."""
    paid = kept.select("employee_id", month_index().alias("idx")).distinct()
    span = paid.groupBy("employee_id").agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    per_month = paid.groupBy("idx").agg(F.count(F.lit(1)).alias("paid_count"))
    joiners = span.groupBy(F.col("lo").alias("idx")).agg(F.count(F.lit(1)).alias("joiners"))
    leavers = span.groupBy(F.col("hi").alias("idx")).agg(F.count(F.lit(1)).alias("leavers"))
    out = per_month.join(joiners, "idx", "left").join(leavers, "idx", "left")
    return out.select(
        index_year(F.col("idx")).alias("year"), index_month(F.col("idx")).alias("month"),
        "paid_count", F.coalesce("joiners", F.lit(0)).cast("bigint").alias("joiners"),
        F.coalesce("leavers", F.lit(0)).cast("bigint").alias("leavers"))


# --- Reference SQL (DuckDB) over the raw tables, used by the tests --------

MONTHLY_SALARY_SQL = KEPT_PAYMENTS_SQL + """
SELECT employee_id, year, month, CAST(sum(salary_amount) AS DECIMAL(20,2)) AS total_monthly_salary,
       count(*) AS payment_count
FROM kept GROUP BY employee_id, year, month
"""

YEARLY_SALARY_SQL = KEPT_PAYMENTS_SQL + """
SELECT employee_id, year, CAST(sum(salary_amount) AS DECIMAL(20,2)) AS yearly_salary,
       count(*) AS payment_count
FROM kept GROUP BY employee_id, year
"""

MONTH_OVER_MONTH_CHANGE_SQL = KEPT_PAYMENTS_SQL + """
, t AS (
  SELECT department_id, year, month, year * 12 + month - 1 AS idx,
         CAST(sum(salary_amount) AS DECIMAL(20,2)) AS total_salary
  FROM kept GROUP BY department_id, year, month
)
SELECT a.department_id, a.year, a.month, a.total_salary, b.total_salary AS previous_total,
       CAST(a.total_salary - b.total_salary AS DECIMAL(21,2)) AS change
FROM t a LEFT JOIN t b ON a.department_id = b.department_id AND b.idx = a.idx - 1
"""

YEAR_TO_DATE_SALARY_SQL = KEPT_PAYMENTS_SQL + """
SELECT salary_id, employee_id, salary_date, salary_amount,
       CAST(sum(salary_amount) OVER (PARTITION BY employee_id, year ORDER BY salary_date, salary_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS ytd_salary
FROM kept
"""

EMPLOYEE_PAY_SPAN_SQL = KEPT_PAYMENTS_SQL + """
SELECT employee_id, min(salary_date) AS first_pay_date, max(salary_date) AS last_pay_date,
       count(DISTINCT year * 12 + month) AS months_paid, count(*) AS payment_count,
       count(DISTINCT department_id) AS department_count
FROM kept GROUP BY employee_id
"""

EMPLOYEE_DEPARTMENT_MOVES_SQL = KEPT_PAYMENTS_SQL + """
, movers AS (
  SELECT employee_id FROM kept GROUP BY employee_id HAVING count(DISTINCT department_id) >= 2
)
SELECT employee_id, department_id, min(salary_date) AS first_pay_date,
       max(salary_date) AS last_pay_date, count(*) AS payment_count
FROM kept WHERE employee_id IN (SELECT employee_id FROM movers)
GROUP BY employee_id, department_id
"""

MISSING_PAY_MONTHS_SQL = KEPT_PAYMENTS_SQL + """
, paid AS (SELECT DISTINCT employee_id, year * 12 + month - 1 AS idx FROM kept),
span AS (SELECT employee_id, min(idx) AS lo, max(idx) AS hi FROM paid GROUP BY employee_id),
every AS (SELECT employee_id, unnest(range(lo, hi + 1)) AS idx FROM span)
SELECT e.employee_id, CAST(e.idx // 12 AS INTEGER) AS year, CAST(e.idx % 12 + 1 AS INTEGER) AS month
FROM every e ANTI JOIN paid p ON e.employee_id = p.employee_id AND e.idx = p.idx
"""

MONTHLY_JOINERS_LEAVERS_SQL = KEPT_PAYMENTS_SQL + """
, paid AS (SELECT DISTINCT employee_id, year, month FROM kept),
span AS (
  SELECT employee_id, min(year * 12 + month - 1) AS lo, max(year * 12 + month - 1) AS hi
  FROM paid GROUP BY employee_id
)
SELECT p.year, p.month, count(*) AS paid_count,
       count(*) FILTER (WHERE s.lo = p.year * 12 + p.month - 1) AS joiners,
       count(*) FILTER (WHERE s.hi = p.year * 12 + p.month - 1) AS leavers
FROM paid p JOIN span s ON p.employee_id = s.employee_id
GROUP BY p.year, p.month
"""
