"""Payroll accounting: ledger entries, cost shares, yearly statements, accruals, changes in pay."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelake.functions.columns import index_month, index_year, month_index, utc_date
from wagelake.operators.cleaning import clean_employees, distinct_rows
from wagelake.operators.enrich import KEPT_PAYMENTS_SQL
from wagelake.operators.feed import PAYMENT_UPSERT_SQL
from wagelake.operators.history import PAYMENT_VERSION_HISTORY_SQL, holding_assignments
from wagelake.schemas import AMOUNT_TYPE, TOTAL_TYPE

#: Days after its last day during which a month's accounts stay open.
CLOSE_DAYS = 5
#: The month at whose end late payments are estimated.
CLOSING_MONTH = dt.date(2024, 12, 1)
#: Payments recorded so many months late, or later, are treated alike.
OLDEST_AGE = 14


def ledger_entries(versions: DataFrame, close_days: int = CLOSE_DAYS) -> DataFrame:
    """The ledger entries of all versions of all payments.

    A version with a department, an amount and a pay date is posted. The version
    after it takes it back with a reversal, so that a payment's entries always add
    up to its latest version. An entry is booked in its pay month while that month
    is open on the day the version arrived, and else in the earliest open one. So
    what arrives later never changes a closed month.
    """
    pay = versions.select(
        "salary_id", "version", "employee_id", "department_id",
        F.trunc("salary_date", "month").alias("pay_month"),
        F.col("salary_amount").alias("amount"),
        F.trunc(F.date_sub(utc_date("valid_from"), close_days), "month").alias("open_month"))
    values = ["employee_id", "department_id", "pay_month", "amount"]
    counts = (F.col("department_id").isNotNull() & F.col("amount").isNotNull()
              & F.col("pay_month").isNotNull())
    this = F.when(counts, F.struct(*values))
    pay = pay.select("salary_id", "version", "open_month", this.alias("this"), F.lag(this).over(
        Window.partitionBy("salary_id").orderBy("version")).alias("before"))

    def entry(name: str, source: str, amount: Column) -> Column:
        return F.when(F.col(source).isNotNull(), F.struct(
            F.lit(name).alias("entry"), *[F.col(f"{source}.{v}").alias(v) for v in values[:3]],
            amount.cast(AMOUNT_TYPE).alias("amount")))

    entries = pay.select("salary_id", "version", "open_month", F.explode(F.array_compact(F.array(
        entry("reversal", "before", -F.col("before.amount")),
        entry("posting", "this", F.col("this.amount"))))).alias("e"))
    return entries.select(
        "salary_id", "version", "e.entry", "e.employee_id", "e.department_id", "e.pay_month",
        F.greatest("open_month", "e.pay_month").alias("booking_month"), "e.amount")


def department_cost_allocation(kept: DataFrame, assignment: DataFrame) -> DataFrame:
    """Each employee's monthly pay shared among the departments they were assigned to, by days.

    Stands beside what payroll charged to each department. Shares are rounded to
    cents, and the department with the most days (then the smallest id) takes what
    the others leave, so that both amounts have the same sum. In a month without any
    assigned day, each department keeps what it was charged.
    """
    month = ["employee_id", "year", "month"]
    charged = kept.groupBy(*month, "department_id").agg(F.sum("salary_amount").alias("charged"))
    first = F.make_date("year", "month", F.lit(1))
    months = charged.select(*month, first.alias("month_start"),
                            F.add_months(first, 1).alias("month_end")).distinct()
    days = F.datediff(F.least("end_day", "month_end"), F.greatest("first_day", "month_start"))
    assigned = months.join(holding_assignments(assignment), "employee_id").where(
        (F.col("first_day") < F.col("month_end"))
        & (F.col("end_day").isNull() | (F.col("end_day") > F.col("month_start"))))
    both = charged.withColumn("days", F.lit(0)).unionByName(assigned.select(
        *month, "department_id", F.lit(0).cast(TOTAL_TYPE).alias("charged"), days.alias("days")))
    # From here on there is one row per employee, month and department.
    both = both.groupBy(*month, "department_id").agg(
        F.sum("days").alias("days"), F.sum("charged").cast(TOTAL_TYPE).alias("charged"))
    whole = Window.partitionBy(*month)
    both = both.select(
        "*", F.sum("days").over(whole).alias("all_days"),
        (F.sum("charged").over(whole) * 100).cast("bigint").alias("cents"),
        F.row_number().over(whole.orderBy(F.desc("days"), "department_id")).alias("place"))
    # Whole numbers keep halves exact.
    both = both.withColumn("share", F.expr(
        "sign(cents) * ((2 * abs(cents) * days + all_days) div greatest(2 * all_days, 1))"
    ).cast("bigint"))
    others = F.sum(F.when(F.col("place") > 1, F.col("share")).otherwise(0)).over(whole)
    cents = F.when(F.col("place") == 1, F.col("cents") - others).otherwise(F.col("share"))
    allocated = F.when(F.col("all_days") == 0, F.col("charged")).otherwise(
        (cents.cast(TOTAL_TYPE) / 100).cast(TOTAL_TYPE))
    return both.select(*month, "department_id", F.col("days").cast("int").alias("assigned_days"),
                       F.col("charged").alias("charged_amount"),
                       allocated.alias("allocated_amount"))


def pay_statements(issued: DataFrame, corrected: DataFrame, employee: DataFrame) -> DataFrame:
    """Every employee's yearly statement, and whether corrections have changed it.

    ``issued`` and ``corrected`` are the kept payments before and after correction.
    A statement is 'new' or 'withdrawn' if only one of them has the employee and
    year, 'unchanged' if both hold the same payments, and else 'amended'. Payments
    are compared one by one, since changes can leave a total as it was.
    """
    payment = ["employee_id", "year", "month", "salary_id", "department_id", "salary_amount",
               "salary_date"]
    both = issued.select(*payment, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        corrected.select(*payment, F.lit(0).alias("old"), F.lit(1).alias("new")))
    both = both.groupBy(*payment).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))

    def total(side: str) -> Column:
        return F.sum(F.when(F.col(side) > 0, F.col("salary_amount")).otherwise(0)).cast(
            TOTAL_TYPE)

    months = both.groupBy("employee_id", "year", "month").agg(
        total("old").alias("old_total"), total("new").alias("new_total"),
        F.sum("old").alias("old_count"), F.sum("new").alias("new_count"),
        F.max(F.col("old") != F.col("new")).alias("differs"))
    line = F.struct("month", F.col("new_total").alias("total"),
                    F.col("new_count").alias("payment_count"))
    years = months.groupBy("employee_id", "year").agg(
        F.when(F.sum("old_count") == 0, "new").when(F.sum("new_count") == 0, "withdrawn")
        .when(F.max("differs"), "amended").otherwise("unchanged").alias("status"),
        F.sum("old_total").cast(TOTAL_TYPE).alias("issued_total"),
        F.sum("new_total").cast(TOTAL_TYPE).alias("corrected_total"),
        F.sort_array(F.collect_list(F.when(F.col("new_count") > 0, line))).alias("months"))
    return years.join(clean_employees(employee), "employee_id").select(
        "employee_id", "year", "employee_name", "job_title", "status", "issued_total",
        "corrected_total", "months")


def late_payment_accrual(salary: DataFrame, closing_month: dt.date = CLOSING_MONTH) -> DataFrame:
    """What each pay month is expected to cost once its late payments have been recorded.

    From earlier pay months it is known by how much a month's total grows from one
    month after the pay month to the next. A month's known total is multiplied by the
    growth still ahead of it. ``actual_total`` holds what has come in since.
    """
    closing = closing_month.year * 12 + closing_month.month - 1
    recorded = utc_date("recorded_at")
    pay_index = month_index(F.year("salary_date"), F.month("salary_date"))
    recorded_index = month_index(F.year(recorded), F.month(recorded))

    def age(months: Column) -> Column:
        return F.least(F.greatest(months, F.lit(0)), F.lit(OLDEST_AGE))

    rows = distinct_rows(salary.where("salary_date is not null and salary_amount is not null"))
    # Few rows per pay month are left here; those recorded after closing have no age.
    by_age = rows.where(pay_index <= closing).groupBy(
        F.trunc("salary_date", "month").alias("pay_month"), age(F.lit(closing) - pay_index).alias(
            "month_age"),
        F.when(recorded_index <= closing, age(recorded_index - pay_index)).alias("row_age")).agg(
        F.sum("salary_amount").alias("amount"))

    def known(limit: int) -> Column:
        return F.sum(F.when(F.col("row_age") <= limit, F.col("amount")).otherwise(0))

    months = by_age.groupBy("pay_month", "month_age").agg(
        known(OLDEST_AGE).cast(TOTAL_TYPE).alias("known_total"),
        F.sum("amount").cast(TOTAL_TYPE).alias("actual_total"))

    def over_older(age_limit: int, row_limit: int) -> Column:
        counted = (F.col("month_age") > age_limit) & (F.col("row_age") <= row_limit)
        return F.coalesce(F.sum(F.when(counted, F.col("amount"))), F.lit(0)).cast("double")

    growth = by_age.agg(*[
        F.when(over_older(a, a) == 0, 1.0).otherwise(
            over_older(a, a + 1) / F.nullif(over_older(a, a), F.lit(0.0))).alias(f"from_{a}")
        for a in range(OLDEST_AGE)])
    ahead = growth.select(F.array(*[
        reduce(lambda x, y: x * y, [F.col(f"from_{b}") for b in range(a, OLDEST_AGE)], F.lit(1.0))
        for a in range(OLDEST_AGE + 1)]))
    return months.select(
        "pay_month", "known_total",
        (F.col("known_total").cast("double") * F.get(ahead.scalar(), F.col("month_age"))).alias(
            "expected_total"), "actual_total")


def payroll_change_bridge(kept: DataFrame) -> DataFrame:
    """Each department's change in pay from month to month, split by its reasons.

    Employees paid only in the new month have started, or moved in if another
    department paid them the month before; those paid only in the old month have
    stopped or moved out. For the others, pay has changed.
    """
    paid = kept.groupBy("department_id", "employee_id", month_index().alias("at")).agg(
        F.sum("salary_amount").alias("amount"))
    last = paid.agg(F.max("at"))
    # A month's pay closes that month and opens the next one.
    sides = paid.select("department_id", "employee_id", F.inline(F.array(
        F.struct(F.col("at"), F.col("amount").alias("now"),
                 F.lit(None).cast(TOTAL_TYPE).alias("before")),
        F.struct((F.col("at") + 1).alias("at"), F.lit(None).cast(TOTAL_TYPE).alias("now"),
                 F.col("amount").alias("before")))))
    # One shuffle serves the sums per department and the look at an employee's other departments.
    sides = sides.where(F.col("at") <= last.scalar()).repartition("employee_id", "at")
    pairs = sides.groupBy("employee_id", "at", "department_id").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before"))
    anywhere = Window.partitionBy("employee_id", "at")
    pairs = pairs.select("*", F.max(F.col("now").isNotNull()).over(anywhere).alias("paid_now"),
                         F.max(F.col("before").isNotNull()).over(anywhere).alias("paid_before"))
    joined, left = F.col("before").isNull(), F.col("now").isNull()

    def part(name: str, condition: Column, amount: Column) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0)).cast(TOTAL_TYPE).alias(name)

    now, before = F.col("now"), F.col("before")
    bridge = pairs.groupBy("department_id", "at").agg(
        part("opening_total", ~joined, before),
        part("started", joined & ~F.col("paid_before"), now),
        part("moved_in", joined & F.col("paid_before"), now),
        part("stopped", left & ~F.col("paid_now"), -before),
        part("moved_out", left & F.col("paid_now"), -before),
        part("pay_change", ~joined & ~left, now - before),
        part("closing_total", ~left, now))
    return bridge.select("department_id", index_year(F.col("at")).alias("year"),
                         index_month(F.col("at")).alias("month"),
                         *[c for c in bridge.columns if c not in ("department_id", "at")])


# --- Reference SQL (DuckDB) over the raw tables, used by the tests --------

PAYROLL_LEDGER_SQL = """
WITH h AS (""" + PAYMENT_VERSION_HISTORY_SQL + """),
v AS (
  SELECT *, CAST(date_trunc('month', salary_date) AS DATE) AS pay_month,
         CAST(date_trunc('month', DATE '1970-01-01'
              + CAST(floor(epoch(valid_from) / 86400) AS INTEGER) - 5) AS DATE) AS open_month
  FROM h
), c AS (
  SELECT * FROM v
  WHERE department_id IS NOT NULL AND salary_amount IS NOT NULL AND salary_date IS NOT NULL
)
SELECT salary_id, version, 'posting' AS entry, employee_id, department_id, pay_month,
       greatest(pay_month, open_month) AS booking_month, salary_amount AS amount
FROM c
UNION ALL
SELECT c.salary_id, n.version, 'reversal', c.employee_id, c.department_id, c.pay_month,
       greatest(c.pay_month, n.open_month), CAST(-c.salary_amount AS DECIMAL(10,2))
FROM c JOIN v n ON n.salary_id = c.salary_id AND n.version = c.version + 1
"""

DEPARTMENT_COST_ALLOCATION_SQL = KEPT_PAYMENTS_SQL + """
, c AS (
  SELECT employee_id, year, month, department_id, sum(salary_amount) AS charged
  FROM kept GROUP BY ALL
), m AS (
  SELECT employee_id, year, month, CAST(100 * sum(charged) AS BIGINT) AS cents
  FROM c GROUP BY ALL
), days AS (
  SELECT employee_id, year, month, CAST(unnest(generate_series(make_date(year, month, 1),
         last_day(make_date(year, month, 1)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM m
), held AS (
  SELECT d.employee_id, d.year, d.month, d.day, arg_max(a.department_id, a.valid_from) AS department_id
  FROM days d JOIN department_assignment a ON a.employee_id = d.employee_id
    AND a.valid_from <= d.day AND (a.valid_to IS NULL OR a.valid_to >= d.day)
  GROUP BY ALL
), n AS (
  SELECT employee_id, year, month, department_id, count(*) AS days FROM held GROUP BY ALL
), b AS (
  SELECT employee_id, year, month, department_id, coalesce(days, 0) AS days,
         coalesce(charged, 0) AS charged
  FROM c FULL JOIN n USING (employee_id, year, month, department_id)
), placed AS (
  SELECT b.*, m.cents, CAST(sum(days) OVER w AS BIGINT) AS all_days,
         row_number() OVER (PARTITION BY b.employee_id, b.year, b.month
                            ORDER BY days DESC, department_id) AS place
  FROM b JOIN m USING (employee_id, year, month)
  WINDOW w AS (PARTITION BY b.employee_id, b.year, b.month)
), r AS (
  SELECT *, CASE WHEN all_days > 0 THEN sign(cents)
    * ((2 * abs(cents) * days + all_days) // (2 * all_days)) END AS share
  FROM placed
)
SELECT employee_id, year, month, department_id, CAST(days AS INTEGER) AS assigned_days,
       CAST(charged AS DECIMAL(20,2)) AS charged_amount,
       CAST(CASE WHEN all_days = 0 THEN charged
         WHEN place > 1 THEN CAST(share AS DECIMAL(20,2)) * 0.01
         ELSE CAST(cents - coalesce(sum(share) FILTER (WHERE place > 1) OVER (
           PARTITION BY employee_id, year, month), 0) AS DECIMAL(20,2)) * 0.01
       END AS DECIMAL(20,2)) AS allocated_amount
FROM r
"""

ANNUAL_PAY_STATEMENTS_SQL = KEPT_PAYMENTS_SQL + """
, u AS (""" + PAYMENT_UPSERT_SQL + """),
i AS (
  SELECT employee_id, year, sum(salary_amount) AS total,
         list({'i': salary_id, 'd': department_id, 'a': salary_amount, 'o': salary_date}
              ORDER BY salary_id) AS payments
  FROM kept GROUP BY ALL
), k AS (
  SELECT u.*, year(u.salary_date) AS year, month(u.salary_date) AS month
  FROM u JOIN e ON u.employee_id = e.employee_id JOIN d ON u.department_id = d.department_id
  WHERE u.salary_id IS NOT NULL AND u.salary_amount IS NOT NULL AND u.salary_date IS NOT NULL
    AND u.updated_at IS NOT NULL
), c AS (
  SELECT employee_id, year, sum(salary_amount) AS total,
         list({'i': salary_id, 'd': department_id, 'a': salary_amount, 'o': salary_date}
              ORDER BY salary_id) AS payments
  FROM k GROUP BY ALL
), m AS (
  SELECT employee_id, year, month, CAST(sum(salary_amount) AS DECIMAL(20,2)) AS total, count(*) AS n
  FROM k GROUP BY ALL
), l AS (
  SELECT employee_id, year,
         list({'month': month, 'total': total, 'payment_count': n} ORDER BY month) AS months
  FROM m GROUP BY ALL
)
SELECT employee_id, year, e.employee_name, e.job_title,
       CASE WHEN i.payments IS NULL THEN 'new' WHEN c.payments IS NULL THEN 'withdrawn'
            WHEN i.payments = c.payments THEN 'unchanged' ELSE 'amended' END AS status,
       CAST(coalesce(i.total, 0) AS DECIMAL(20,2)) AS issued_total,
       CAST(coalesce(c.total, 0) AS DECIMAL(20,2)) AS corrected_total,
       coalesce(l.months, []) AS months
FROM i FULL JOIN c USING (employee_id, year) LEFT JOIN l USING (employee_id, year)
JOIN e USING (employee_id)
"""

LATE_PAYMENT_ACCRUAL_SQL = """
WITH r AS (
  SELECT DISTINCT *, DATE '1970-01-01' + CAST(floor(epoch(recorded_at) / 86400) AS INTEGER) AS seen
  FROM salary WHERE salary_date IS NOT NULL AND salary_amount IS NOT NULL
), p AS (
  SELECT year(salary_date) * 12 + month(salary_date) AS pay, year(seen) * 12 + month(seen) AS seen,
         salary_amount AS amount, 2024 * 12 + 12 AS closing
  FROM r
), q AS (
  SELECT *, least(14, greatest(0, seen - pay)) AS age,
         least(14, greatest(0, closing - pay)) AS month_age
  FROM p WHERE pay <= closing
), f AS (
  SELECT a, coalesce(CAST(sum(amount) FILTER (WHERE age <= a + 1) AS DOUBLE)
    / nullif(CAST(sum(amount) FILTER (WHERE age <= a) AS DOUBLE), 0), 1) AS factor
  FROM range(14) t(a) LEFT JOIN q ON month_age > a AND seen <= closing
  GROUP BY a
), m AS (
  SELECT pay, month_age, coalesce(sum(amount) FILTER (WHERE seen <= closing), 0) AS known,
         sum(amount) AS actual
  FROM q GROUP BY ALL
)
SELECT make_date((pay - 1) // 12, (pay - 1) % 12 + 1, 1) AS pay_month,
       CAST(known AS DECIMAL(20,2)) AS known_total,
       CAST(known AS DOUBLE) * coalesce((SELECT product(factor) FROM f WHERE a >= month_age), 1)
         AS expected_total,
       CAST(actual AS DECIMAL(20,2)) AS actual_total
FROM m
"""

PAYROLL_CHANGE_BRIDGE_SQL = KEPT_PAYMENTS_SQL + """
, paid AS (
  SELECT department_id, employee_id, year * 12 + month - 1 AS mon, sum(salary_amount) AS amount
  FROM kept GROUP BY ALL
), x AS (
  SELECT coalesce(n.department_id, b.department_id) AS department_id,
         coalesce(n.employee_id, b.employee_id) AS employee_id, coalesce(n.mon, b.mon + 1) AS mon,
         b.amount AS before, n.amount AS now
  FROM paid n FULL JOIN paid b ON n.department_id = b.department_id AND n.employee_id = b.employee_id
    AND n.mon = b.mon + 1
), y AS (
  SELECT x.*, EXISTS (SELECT 1 FROM paid WHERE paid.employee_id = x.employee_id AND paid.mon = x.mon) AS paid_now,
         EXISTS (SELECT 1 FROM paid WHERE paid.employee_id = x.employee_id AND paid.mon = x.mon - 1) AS paid_before
  FROM x WHERE mon <= (SELECT max(mon) FROM paid)
)
SELECT department_id, CAST(mon // 12 AS INTEGER) AS year, CAST(mon % 12 + 1 AS INTEGER) AS month,
  CAST(coalesce(sum(before), 0) AS DECIMAL(20,2)) AS opening_total,
  CAST(coalesce(sum(now) FILTER (WHERE before IS NULL AND NOT paid_before), 0) AS DECIMAL(20,2)) AS started,
  CAST(coalesce(sum(now) FILTER (WHERE before IS NULL AND paid_before), 0) AS DECIMAL(20,2)) AS moved_in,
  CAST(coalesce(-sum(before) FILTER (WHERE now IS NULL AND NOT paid_now), 0) AS DECIMAL(20,2)) AS stopped,
  CAST(coalesce(-sum(before) FILTER (WHERE now IS NULL AND paid_now), 0) AS DECIMAL(20,2)) AS moved_out,
  CAST(coalesce(sum(now - before), 0) AS DECIMAL(20,2)) AS pay_change,
  CAST(coalesce(sum(now), 0) AS DECIMAL(20,2)) AS closing_total
FROM y GROUP BY department_id, mon
"""
