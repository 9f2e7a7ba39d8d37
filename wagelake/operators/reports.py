"""Gold reports over the kept payments.

Every report is a grouped aggregate, so Spark combines map-side before the
shuffle and a hot department, employee or month costs one partial row per
task. Averages are per payment: the exact decimal total as a double divided
by the payment count. Period totals carried on each payment are never summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelake.functions.columns import money_total, per_payment_average, salary_band
from wagelake.operators.enrich import KEPT_PAYMENTS_SQL
from wagelake.schemas import BAND_HIGH, BAND_LOW, TOTAL_TYPE


def salary_metrics(kept: DataFrame, keys: list[str], employee_count: bool = False) -> DataFrame:
    """``total_salary``, ``avg_salary`` and ``payment_count`` per group of ``keys``.

    With ``employee_count`` it also counts distinct employees, which Spark
    runs as a two-level aggregate (group and employee first), so a hot group
    is still combined map-side.
    """
    aggs = [money_total().alias("total_salary"), F.count(F.lit(1)).alias("payment_count")]
    if employee_count:
        aggs.append(F.count_distinct("employee_id").alias("employee_count"))
    out = kept.groupBy(*keys).agg(*aggs)
    cols = [*keys, "total_salary", per_payment_average().alias("avg_salary"), "payment_count"]
    if employee_count:
        cols.append("employee_count")
    return out.select(*cols)


def department_salary(kept: DataFrame) -> DataFrame:
    """Total and average pay per department; namesake departments stay apart."""
    return salary_metrics(kept, ["department_id", "department_name"])


def employee_salary(kept: DataFrame) -> DataFrame:
    """Total, average and count of payments per employee id."""
    return salary_metrics(kept, ["employee_id", "employee_name"])


def job_title_salary(kept: DataFrame) -> DataFrame:
    """Pay metrics and distinct employees per job title as stored."""
    return salary_metrics(kept, ["job_title"], employee_count=True).select(
        "job_title", "total_salary", "avg_salary", "payment_count", "employee_count")


def department_job_salary(kept: DataFrame) -> DataFrame:
    """Pay metrics per department and job title."""
    return salary_metrics(kept, ["department_id", "department_name", "job_title"])


def salary_trend(kept: DataFrame, period: str = "month") -> DataFrame:
    """Pay metrics and distinct employees per calendar month or year, in time order."""
    keys = ["year", "month"] if period == "month" else ["year"]
    out = salary_metrics(kept, keys, employee_count=True)
    return out.select(*keys, "total_salary", "avg_salary", "payment_count",
                      "employee_count").orderBy(*keys)


def monthly_trend(kept: DataFrame) -> DataFrame:
    return salary_trend(kept, "month")


def yearly_trend(kept: DataFrame) -> DataFrame:
    return salary_trend(kept, "year")


def salary_distribution(kept: DataFrame, low=BAND_LOW, high=BAND_HIGH) -> DataFrame:
    """Per month and pay band: count, total, average and the band's share of the month's payments.

    The share's window runs over the aggregated rows, at most three per
    month, so it never holds more than three rows per partition key.
    """
    banded = kept.withColumn("salary_category", salary_band("salary_amount", low, high))
    out = salary_metrics(banded, ["year", "month", "salary_category"])
    month = Window.partitionBy("year", "month")
    return out.select(
        "year", "month", "salary_category", "payment_count", "total_salary", "avg_salary",
        (F.col("payment_count") / F.sum("payment_count").over(month)).alias("payment_share"),
    )


def _ranked(totals: DataFrame, partition: list[str], n: int) -> DataFrame:
    order = [F.col("total_salary").desc(), F.col("employee_id").asc()]
    w = Window.partitionBy(*partition).orderBy(*order)
    return totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_earners(kept: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` employees with the highest total pay; ties go to the smaller id.

    Planned as a take-ordered over per-employee totals: each task keeps its
    own best ``n`` and only those reach the final ranking.
    """
    totals = kept.groupBy("employee_id", "employee_name").agg(
        money_total().alias("total_salary"))
    best = totals.orderBy(F.col("total_salary").desc(), F.col("employee_id").asc()).limit(n)
    # The window ranks at most n rows that the limit already gathered.
    w = Window.orderBy(F.col("total_salary").desc(), F.col("employee_id").asc())
    return best.select(F.row_number().over(w).alias("rank"), "employee_id", "employee_name",
                       "total_salary")


def top_earners_by_department(kept: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-paid employees within each department, by pay charged there.

    Spark inserts a partial per-department limit before the shuffle, so no
    task receives more than ``n`` rows per department from each map task.
    """
    totals = kept.groupBy("department_id", "employee_id", "employee_name").agg(
        money_total().alias("total_salary"))
    return _ranked(totals, ["department_id"], n).select(
        "department_id", F.col("rank").cast("int").alias("rank"), "employee_id",
        "employee_name", "total_salary")


def department_headcount(kept: DataFrame) -> DataFrame:
    """Distinct paid employees per department; movers count in each department."""
    return kept.groupBy("department_id", "department_name").agg(
        F.count_distinct("employee_id").alias("employee_count"))


def department_monthly_headcount(kept: DataFrame) -> DataFrame:
    """Distinct employees and payments per department and calendar month."""
    return kept.groupBy("department_id", "year", "month").agg(
        F.count_distinct("employee_id").alias("employee_count"),
        F.count(F.lit(1)).alias("payment_count"))


def department_salary_share(kept: DataFrame) -> DataFrame:
    """Each department's total and its share of all pay.

    The grand total is a scalar subquery over the per-department rows, so
    Spark computes one number and inlines it; no join or global window.
    """
    per_dept = kept.groupBy("department_id", "department_name").agg(
        money_total().alias("total_salary"))
    grand = per_dept.agg(F.sum("total_salary").cast("double")).scalar()
    return per_dept.select(
        "department_id", "department_name", "total_salary",
        (F.col("total_salary").cast("double") / grand).alias("salary_share"))


def silver_department_totals(payments: DataFrame) -> DataFrame:
    """Totals by department name, from kept payments or the published silver table, which has no ids."""
    return salary_metrics(payments, ["department_name"]).select(
        "department_name", "total_salary", "avg_salary", "payment_count")


def department_year_rollup(kept: DataFrame) -> DataFrame:
    """Totals per department and year, per department, and overall, as one table."""
    out = kept.rollup("department_id", "year").agg(
        money_total().alias("total_salary"),
        F.count(F.lit(1)).alias("payment_count"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "department_year")
             .when(F.col("gid") == 1, "department").otherwise("total"))
    return out.select(level.alias("level"), "department_id", "year", "total_salary",
                      "payment_count")


def department_month_pivot(kept: DataFrame) -> DataFrame:
    """One row per department and year, one total column per month, plus the year's total.

    Each month column is a conditional sum, so the whole matrix is one
    aggregate; a month without payments stays null.
    """
    months = [
        F.sum(F.when(F.col("month") == m, F.col("salary_amount"))).cast(TOTAL_TYPE)
        .alias(f"m{m:02d}")
        for m in range(1, 13)
    ]
    return kept.groupBy("department_id", "year").agg(
        *months, money_total().alias("year_total"))


GOLD_COLUMNS = [
    "grain", "department_id", "department_name", "employee_id", "employee_name", "job_title",
    "year", "month", "total_salary", "avg_salary", "payment_count", "employee_count",
]


def _by_person(kept: DataFrame) -> DataFrame:
    """The department, employee and job title grains of the gold table.

    Payments are first summed per employee and department, so that only those sums
    are grouped once for each grain.
    """
    keys = ["department_id", "department_name", "employee_id", "employee_name", "job_title"]
    sums = kept.groupBy(*keys).agg(money_total().alias("total_salary"),
                                   F.count(F.lit(1)).alias("payment_count"))
    sets = [[F.col(c) for c in keys[:2]], [F.col(c) for c in keys[2:4]], [F.col("job_title")]]
    out = sums.groupingSets(sets, *keys).agg(
        F.sum("total_salary").cast(TOTAL_TYPE).alias("total_salary"),
        F.sum("payment_count").alias("payment_count"),
        F.count_distinct("employee_id").alias("employee_count"),
        F.grouping("department_id").alias("g_dep"),
        F.grouping("employee_id").alias("g_emp"))
    grain = (F.when(F.col("g_dep") == 0, "department").when(F.col("g_emp") == 0, "employee")
             .otherwise("job_title"))
    return out.withColumn("grain", grain).drop("g_dep", "g_emp")


def _by_month(kept: DataFrame) -> DataFrame:
    """The month grain of the gold table.

    The months in which an employee was paid are the bits of one number a year, so
    employees are counted without a row for each of their months.
    """
    keys = ["year", "month"]
    paid = kept.groupBy("employee_id", "year").agg(
        F.expr("bit_or(shiftleft(1, month))").alias("months"))
    month = F.explode(F.filter(F.sequence(F.lit(1), F.lit(12)),
                               lambda m: F.getbit("months", m) == 1))
    heads = paid.select("year", month.alias("month")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("employee_count"))
    return salary_metrics(kept, keys).drop("avg_salary").join(heads, keys).withColumn(
        "grain", F.lit("month"))


def salary_gold(kept: DataFrame) -> DataFrame:
    """The gold reporting table: department, employee, job title and month grains.

    Columns outside a row's grain are null.
    """
    rows = _by_person(kept).unionByName(_by_month(kept), allowMissingColumns=True)
    return rows.withColumn("avg_salary", per_payment_average()).select(*GOLD_COLUMNS)


# --- Reference SQL (DuckDB) over the raw tables, used by the tests --------

_AVG = "CAST(sum(salary_amount) AS DOUBLE) / count(*)"
_TOTAL = "CAST(sum(salary_amount) AS DECIMAL(20,2))"

DEPARTMENT_SALARY_SQL = KEPT_PAYMENTS_SQL + f"""
SELECT department_id, department_name, {_TOTAL} AS total_salary, {_AVG} AS avg_salary,
       count(*) AS payment_count
FROM kept GROUP BY department_id, department_name
"""

EMPLOYEE_SALARY_SQL = KEPT_PAYMENTS_SQL + f"""
SELECT employee_id, employee_name, {_TOTAL} AS total_salary, {_AVG} AS avg_salary,
       count(*) AS payment_count
FROM kept GROUP BY employee_id, employee_name
"""

JOB_TITLE_SALARY_SQL = KEPT_PAYMENTS_SQL + f"""
SELECT job_title, {_TOTAL} AS total_salary, {_AVG} AS avg_salary, count(*) AS payment_count,
       count(DISTINCT employee_id) AS employee_count
FROM kept GROUP BY job_title
"""

DEPARTMENT_JOB_SALARY_SQL = KEPT_PAYMENTS_SQL + f"""
SELECT department_id, department_name, job_title, {_TOTAL} AS total_salary,
       {_AVG} AS avg_salary, count(*) AS payment_count
FROM kept GROUP BY department_id, department_name, job_title
"""

MONTHLY_TREND_SQL = KEPT_PAYMENTS_SQL + f"""
SELECT year, month, {_TOTAL} AS total_salary, {_AVG} AS avg_salary, count(*) AS payment_count,
       count(DISTINCT employee_id) AS employee_count
FROM kept GROUP BY year, month ORDER BY year, month
"""

YEARLY_TREND_SQL = KEPT_PAYMENTS_SQL + f"""
SELECT year, {_TOTAL} AS total_salary, {_AVG} AS avg_salary, count(*) AS payment_count,
       count(DISTINCT employee_id) AS employee_count
FROM kept GROUP BY year ORDER BY year
"""

SALARY_DISTRIBUTION_SQL = KEPT_PAYMENTS_SQL + f"""
, banded AS (
  SELECT *, CASE WHEN salary_amount < 30000 THEN 'Low' WHEN salary_amount <= 60000 THEN 'Medium'
                 ELSE 'High' END AS salary_category
  FROM kept
), per_band AS (
  SELECT year, month, salary_category, count(*) AS payment_count, {_TOTAL} AS total_salary,
         {_AVG} AS avg_salary
  FROM banded GROUP BY year, month, salary_category
), per_month AS (
  SELECT year, month, count(*) AS n FROM kept GROUP BY year, month
)
SELECT b.year, b.month, b.salary_category, b.payment_count, b.total_salary, b.avg_salary,
       CAST(b.payment_count AS DOUBLE) / m.n AS payment_share
FROM per_band b JOIN per_month m ON b.year = m.year AND b.month = m.month
"""

TOP_EARNERS_SQL = KEPT_PAYMENTS_SQL + f"""
, totals AS (
  SELECT employee_id, employee_name, {_TOTAL} AS total_salary FROM kept
  GROUP BY employee_id, employee_name
)
SELECT CAST(row_number() OVER (ORDER BY total_salary DESC, employee_id) AS INTEGER) AS rank,
       employee_id, employee_name, total_salary
FROM totals ORDER BY total_salary DESC, employee_id LIMIT 10
"""

TOP_EARNERS_BY_DEPARTMENT_SQL = KEPT_PAYMENTS_SQL + f"""
, totals AS (
  SELECT department_id, employee_id, employee_name, {_TOTAL} AS total_salary FROM kept
  GROUP BY department_id, employee_id, employee_name
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY department_id
                                    ORDER BY total_salary DESC, employee_id) AS INTEGER) AS rank
  FROM totals
)
SELECT department_id, rank, employee_id, employee_name, total_salary FROM ranked WHERE rank <= 3
"""

DEPARTMENT_HEADCOUNT_SQL = KEPT_PAYMENTS_SQL + """
SELECT department_id, department_name, count(DISTINCT employee_id) AS employee_count
FROM kept GROUP BY department_id, department_name
"""

DEPARTMENT_MONTHLY_HEADCOUNT_SQL = KEPT_PAYMENTS_SQL + """
SELECT department_id, year, month, count(DISTINCT employee_id) AS employee_count,
       count(*) AS payment_count
FROM kept GROUP BY department_id, year, month
"""

DEPARTMENT_SALARY_SHARE_SQL = KEPT_PAYMENTS_SQL + f"""
SELECT department_id, department_name, {_TOTAL} AS total_salary,
       CAST(sum(salary_amount) AS DOUBLE) / CAST((SELECT sum(salary_amount) FROM kept) AS DOUBLE)
         AS salary_share
FROM kept GROUP BY department_id, department_name
"""

DEPARTMENT_YEAR_ROLLUP_SQL = KEPT_PAYMENTS_SQL + f"""
SELECT 'department_year' AS level, department_id, year, {_TOTAL} AS total_salary,
       count(*) AS payment_count
FROM kept GROUP BY department_id, year
UNION ALL
SELECT 'department', department_id, CAST(NULL AS INTEGER), {_TOTAL}, count(*)
FROM kept GROUP BY department_id
UNION ALL
SELECT 'total', CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), {_TOTAL}, count(*) FROM kept
"""

DEPARTMENT_MONTH_PIVOT_SQL = KEPT_PAYMENTS_SQL + "SELECT department_id, year, " + ", ".join(
    f"CAST(sum(CASE WHEN month = {m} THEN salary_amount END) AS DECIMAL(20,2)) AS m{m:02d}"
    for m in range(1, 13)
) + f", {_TOTAL} AS year_total FROM kept GROUP BY department_id, year"

SALARY_GOLD_SQL = KEPT_PAYMENTS_SQL + f"""
SELECT 'department' AS grain, department_id, department_name, CAST(NULL AS BIGINT) AS employee_id,
       CAST(NULL AS VARCHAR) AS employee_name, CAST(NULL AS VARCHAR) AS job_title,
       CAST(NULL AS INTEGER) AS year, CAST(NULL AS INTEGER) AS month,
       {_TOTAL} AS total_salary, {_AVG} AS avg_salary, count(*) AS payment_count,
       count(DISTINCT employee_id) AS employee_count
FROM kept GROUP BY department_id, department_name
UNION ALL
SELECT 'employee', NULL, NULL, employee_id, employee_name, NULL, NULL, NULL,
       {_TOTAL}, {_AVG}, count(*), count(DISTINCT employee_id)
FROM kept GROUP BY employee_id, employee_name
UNION ALL
SELECT 'job_title', NULL, NULL, NULL, NULL, job_title, NULL, NULL,
       {_TOTAL}, {_AVG}, count(*), count(DISTINCT employee_id)
FROM kept GROUP BY job_title
UNION ALL
SELECT 'month', NULL, NULL, NULL, NULL, NULL, year, month,
       {_TOTAL}, {_AVG}, count(*), count(DISTINCT employee_id)
FROM kept GROUP BY year, month
"""

SILVER_DEPARTMENT_TOTALS_SQL = KEPT_PAYMENTS_SQL + f"""
SELECT department_name, {_TOTAL} AS total_salary, {_AVG} AS avg_salary, count(*) AS payment_count
FROM kept GROUP BY department_name
"""
