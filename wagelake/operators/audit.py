"""Audits of the raw payment data: orphans, drops, lateness and reconciliation.

These read the raw tables directly. Re-sent copies of a payment count once;
where a report keeps only a small slice of the payments, that slice is
filtered first and de-duplicated afterwards, so the de-duplicating shuffle
carries only the rows that are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.functions.columns import all_present, delay_days, money_total, with_calendar
from wagelake.operators.cleaning import distinct_rows
from wagelake.operators.enrich import KEPT_PAYMENTS_SQL
from wagelake.schemas import TOTAL_TYPE

# Days between pay date and recording from which a payment counts as late.
LATE_AFTER_DAYS = 30


def _key_flags(table: DataFrame, key: str, complete_name: str) -> DataFrame:
    """One row per key value: whether some row of it has no null column."""
    return table.groupBy(key).agg(F.max(all_present(table)).alias(complete_name))


def _attach(fact: DataFrame, flags: DataFrame, key: str) -> DataFrame:
    """Left join that keeps rows with a null key out of the join's shuffle, where all
    of them would land in one partition."""
    known = fact.where(F.col(key).isNotNull()).join(flags, key, "left")
    return known.unionByName(fact.where(F.col(key).isNull()), allowMissingColumns=True)


def employees_without_payment(employee: DataFrame, salary: DataFrame) -> DataFrame:
    """Employees whom no payment row refers to, whatever that payment holds.

    The referenced ids are de-duplicated map-side before the anti-join, so a
    hot employee costs one row per task.
    """
    referenced = salary.select("employee_id").where(F.col("employee_id").isNotNull()).distinct()
    people = distinct_rows(employee.select("employee_id", "employee_name", "job_title"))
    return people.join(referenced, "employee_id", "left_anti")


def orphan_payments(salary: DataFrame, employee: DataFrame, department: DataFrame) -> DataFrame:
    """Payments naming an employee or department id that no row has; null ids are not orphans."""
    emp_ids = employee.select("employee_id").distinct().withColumn("has_emp", F.lit(True))
    dep_ids = department.select("department_id").distinct().withColumn("has_dep", F.lit(True))
    pay = salary.select("salary_id", "employee_id", "department_id")
    pay = _attach(pay, emp_ids, "employee_id")
    pay = _attach(pay, dep_ids, "department_id")
    emp_missing = F.col("employee_id").isNotNull() & F.col("has_emp").isNull()
    dep_missing = F.col("department_id").isNotNull() & F.col("has_dep").isNull()
    missing = (F.when(emp_missing & dep_missing, "both").when(emp_missing, "employee")
               .when(dep_missing, "department"))
    out = pay.select("salary_id", "employee_id", "department_id", missing.alias("missing"))
    return distinct_rows(out.where(F.col("missing").isNotNull()))


# Drop reasons, in the order they are tested.
DROP_REASONS = ["null_field", "unknown_employee", "incomplete_employee", "unknown_department",
                "incomplete_department"]


def payment_quarantine(salary: DataFrame, employee: DataFrame, department: DataFrame
                       ) -> DataFrame:
    """Every payment the silver cleaning drops, with the first reason that applies."""
    emp = _key_flags(employee, "employee_id", "emp_complete")
    dep = _key_flags(department, "department_id", "dep_complete")
    # A payment without employee or department is dropped for that null, whatever it meets
    # in the joins. Its own id takes the place of the null there, as all nulls would
    # otherwise go to one task.
    pay = salary.select(
        "salary_id", all_present(salary).alias("complete"),
        *[F.coalesce(key, "salary_id").alias(key) for key in ("employee_id", "department_id")])
    # Departments are few and come first, so that payments meet employees without their ids.
    pay = pay.join(dep, "department_id", "left").join(emp, "employee_id", "left")
    reason = (
        F.when(~F.col("complete"), "null_field")
        .when(F.col("emp_complete").isNull(), "unknown_employee")
        .when(~F.col("emp_complete"), "incomplete_employee")
        .when(F.col("dep_complete").isNull(), "unknown_department")
        .when(~F.col("dep_complete"), "incomplete_department")
    )
    out = pay.select("salary_id", reason.alias("reason"))
    return distinct_rows(out.where(F.col("reason").isNotNull()))


def _dated_payments(salary: DataFrame) -> DataFrame:
    pay = distinct_rows(salary.where(F.col("salary_date").isNotNull()))
    return with_calendar(pay).withColumn("delay_days", delay_days())


def late_payment_report(salary: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per pay month: payments, late payments, late money and the longest delay."""
    pay = _dated_payments(salary)
    late = F.col("delay_days") >= late_after
    return pay.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_if(late).alias("late_count"),
        F.coalesce(F.sum(F.when(late, F.col("salary_amount"))), F.lit(0))
        .cast(TOTAL_TYPE).alias("late_amount"),
        F.max("delay_days").alias("max_delay_days"))


def late_payment_restatement(salary: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Department-month totals as first known (on-time rows) versus restated (all rows)."""
    pay = _dated_payments(salary.where(
        F.col("department_id").isNotNull() & F.col("salary_amount").isNotNull()))
    late = F.col("delay_days") >= late_after
    out = pay.groupBy("department_id", "year", "month").agg(
        F.coalesce(F.sum(F.when(~late, F.col("salary_amount"))), F.lit(0))
        .cast(TOTAL_TYPE).alias("on_time_total"),
        money_total().alias("restated_total"),
        F.count_if(late).alias("late_count"))
    return out.select(
        "department_id", "year", "month", "on_time_total", "restated_total", "late_count",
        (F.col("restated_total") - F.col("on_time_total")).cast("decimal(21,2)")
        .alias("difference"))


def payroll_reconciliation(salary: DataFrame, kept: DataFrame) -> DataFrame:
    """Per pay month (and one row for undated payments): raw versus kept counts and money."""
    raw = with_calendar(distinct_rows(salary)).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("raw_count"),
        F.coalesce(F.sum("salary_amount"), F.lit(0)).cast(TOTAL_TYPE).alias("raw_amount"))
    kept_m = kept.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("kept_count"), money_total().alias("kept_amount"))
    out = raw.join(kept_m, (raw["year"].eqNullSafe(kept_m["year"]))
                   & (raw["month"].eqNullSafe(kept_m["month"])), "left")
    return out.select(
        raw["year"], raw["month"], "raw_count", "raw_amount",
        F.coalesce("kept_count", F.lit(0)).cast("bigint").alias("kept_count"),
        F.coalesce("kept_amount", F.lit(0)).cast(TOTAL_TYPE).alias("kept_amount"),
        (F.col("raw_count") - F.coalesce("kept_count", F.lit(0))).cast("bigint")
        .alias("dropped_count"))


# --- Reference SQL (DuckDB) over the raw tables, used by the tests --------

_UTC_DATE = "(DATE '1970-01-01' + CAST(floor(epoch(recorded_at) / 86400) AS INTEGER))"

EMPLOYEES_WITHOUT_PAYMENT_SQL = """
SELECT DISTINCT employee_id, employee_name, job_title FROM employee e
WHERE NOT EXISTS (SELECT 1 FROM salary s WHERE s.employee_id = e.employee_id)
"""

ORPHAN_PAYMENTS_SQL = """
SELECT DISTINCT salary_id, employee_id, department_id,
  CASE WHEN e_missing AND d_missing THEN 'both' WHEN e_missing THEN 'employee'
       ELSE 'department' END AS missing
FROM (
  SELECT s.salary_id, s.employee_id, s.department_id,
    s.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee e WHERE e.employee_id = s.employee_id) AS e_missing,
    s.department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM department d WHERE d.department_id = s.department_id) AS d_missing
  FROM salary s
) WHERE e_missing OR d_missing
"""

PAYMENT_QUARANTINE_SQL = """
WITH s AS (SELECT DISTINCT * FROM salary),
e AS (
  SELECT employee_id, bool_or(employee_name IS NOT NULL AND job_title IS NOT NULL
                              AND work_location IS NOT NULL) AS complete
  FROM employee GROUP BY employee_id
),
d AS (SELECT department_id, bool_or(department_name IS NOT NULL) AS complete
      FROM department GROUP BY department_id),
r AS (
  SELECT s.salary_id,
    CASE WHEN s.salary_id IS NULL OR s.employee_id IS NULL OR s.department_id IS NULL
              OR s.salary_amount IS NULL OR s.salary_date IS NULL OR s.recorded_at IS NULL
           THEN 'null_field'
         WHEN e.employee_id IS NULL THEN 'unknown_employee'
         WHEN NOT e.complete THEN 'incomplete_employee'
         WHEN d.department_id IS NULL THEN 'unknown_department'
         WHEN NOT d.complete THEN 'incomplete_department' END AS reason
  FROM s LEFT JOIN e ON s.employee_id = e.employee_id
         LEFT JOIN d ON s.department_id = d.department_id
)
SELECT salary_id, reason FROM r WHERE reason IS NOT NULL
"""

LATE_PAYMENT_REPORT_SQL = f"""
WITH s AS (
  SELECT DISTINCT *, CAST({_UTC_DATE} - salary_date AS INTEGER) AS delay_days
  FROM salary WHERE salary_date IS NOT NULL
)
SELECT CAST(year(salary_date) AS INTEGER) AS year, CAST(month(salary_date) AS INTEGER) AS month,
       count(*) AS payment_count, count(*) FILTER (WHERE delay_days >= 30) AS late_count,
       CAST(coalesce(sum(salary_amount) FILTER (WHERE delay_days >= 30), 0) AS DECIMAL(20,2))
         AS late_amount,
       max(delay_days) AS max_delay_days
FROM s GROUP BY 1, 2
"""

LATE_PAYMENT_RESTATEMENT_SQL = f"""
WITH s AS (
  SELECT DISTINCT *, CAST({_UTC_DATE} - salary_date AS INTEGER) >= 30 AS late
  FROM salary
  WHERE department_id IS NOT NULL AND salary_date IS NOT NULL AND salary_amount IS NOT NULL
), t AS (
  SELECT department_id, CAST(year(salary_date) AS INTEGER) AS year,
         CAST(month(salary_date) AS INTEGER) AS month,
         CAST(coalesce(sum(salary_amount) FILTER (WHERE NOT late), 0) AS DECIMAL(20,2))
           AS on_time_total,
         CAST(sum(salary_amount) AS DECIMAL(20,2)) AS restated_total,
         count(*) FILTER (WHERE late) AS late_count
  FROM s GROUP BY 1, 2, 3
)
SELECT *, CAST(restated_total - on_time_total AS DECIMAL(21,2)) AS difference FROM t
"""

PAYROLL_RECONCILIATION_SQL = KEPT_PAYMENTS_SQL + """
, raw AS (
  SELECT CAST(year(salary_date) AS INTEGER) AS year, CAST(month(salary_date) AS INTEGER) AS month,
         count(*) AS raw_count,
         CAST(coalesce(sum(salary_amount), 0) AS DECIMAL(20,2)) AS raw_amount
  FROM (SELECT DISTINCT * FROM salary) GROUP BY 1, 2
), k AS (
  SELECT year, month, count(*) AS kept_count,
         CAST(sum(salary_amount) AS DECIMAL(20,2)) AS kept_amount
  FROM kept GROUP BY 1, 2
)
SELECT r.year, r.month, r.raw_count, r.raw_amount, coalesce(k.kept_count, 0) AS kept_count,
       CAST(coalesce(k.kept_amount, 0) AS DECIMAL(20,2)) AS kept_amount,
       r.raw_count - coalesce(k.kept_count, 0) AS dropped_count
FROM raw r LEFT JOIN k ON r.year IS NOT DISTINCT FROM k.year AND r.month IS NOT DISTINCT FROM k.month
"""
