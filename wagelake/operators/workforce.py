"""How long employees stay, where they move and how many were paid in any span of months."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelake.functions.columns import month_index
from wagelake.operators.enrich import KEPT_PAYMENTS_SQL
from wagelake.operators.history import EMPLOYEE_DEPARTMENT_HISTORY_SQL

#: Share of a department's score that it earns by moves; the rest all have alike.
BY_MOVES = 0.85


def pay_gaps(kept: DataFrame) -> DataFrame:
    """A summary that answers how many employees were paid in any span of months.

    One row per department_id (null: the whole organisation), pay month and next
    pay month of the same employee, with the number of employees: (department_id,
    month, next_month, employee_count). Months count from year 0; a last month has no next one.
    An employee is paid in a span exactly if one of their months lies in it whose next
    one lies beyond its end, so counts add up without counting anyone twice. The
    summary grows with departments and months, not with employees.
    """
    paid = kept.select("department_id", "employee_id", month_index().alias("month")).distinct()
    whole = paid.select(F.lit(None).cast("long").alias("department_id"), "employee_id",
                        "month").distinct()
    following = F.lead("month").over(Window.partitionBy("department_id", "employee_id")
                                     .orderBy("month"))
    return paid.union(whole).withColumn("next_month", following).groupBy(
        "department_id", "month", "next_month").agg(F.count("*").alias("employee_count"))


def headcount_any_period(gaps: DataFrame) -> DataFrame:
    """Distinct employees paid in every span of pay months, from the stored :func:`pay_gaps`.

    One row per span and department and one with a null department_id for all.
    """
    # As many as there are months, whatever the number of payments.
    months = sorted(r["month"] for r in gaps.select("month").distinct().collect())
    every = F.array(*[F.lit(m) for m in months]).cast("array<int>")
    latest = F.lit(months[-1] if months else None).cast("int")
    # By last month of the span: employees by their latest pay month up to then.
    reached = gaps.select("department_id", "month", "employee_count", F.explode(F.sequence(
        F.col("month"), F.coalesce(F.col("next_month") - 1, latest))).alias("end")).groupBy(
        "department_id", "month", "end").agg(F.sum("employee_count").alias("n"))
    spans = gaps.select("department_id").distinct().select(
        "department_id", F.explode(every).alias("month"))
    spans = spans.select("*", F.explode(F.filter(every, lambda m: m >= F.col("month"))).alias("end"))
    later = Window.partitionBy("department_id", "end").orderBy(F.desc("month"))
    counted = spans.alias("s").join(
        reached.alias("r"), F.col("s.department_id").eqNullSafe(F.col("r.department_id"))
        & (F.col("s.month") == F.col("r.month")) & (F.col("s.end") == F.col("r.end")), "left").select(
        "s.department_id", "s.month", "s.end", F.coalesce("n", F.lit(0)).alias("n"))

    def first_day(month: str):
        return F.make_date(F.floor(F.col(month) / 12).cast("int"),
                           (F.col(month) % 12 + 1).cast("int"), F.lit(1))

    return counted.select("department_id", first_day("month").alias("first_month"),
                          first_day("end").alias("last_month"),
                          F.sum("n").over(later).alias("employee_count"))


def tenure_survival(kept: DataFrame) -> DataFrame:
    """What share of a job title's employees stay longer than each number of months.

    Tenure runs from the first to the last pay month. Employees paid in the last
    month of all are still employed: they count as at risk up to their tenure but
    never as having left.
    """
    span = kept.select("employee_id", "job_title", month_index().alias("month")).groupBy(
        "employee_id", "job_title").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    # A title has at most as many of these rows as there are pairs of months.
    spans = span.groupBy("job_title", "first", "last").agg(F.count("*").alias("n")).withColumn(
        "latest", F.max("last").over(Window.partitionBy()))
    tenures = spans.groupBy(
        "job_title", (F.col("last") - F.col("first") + 1).cast("int").alias("tenure_months")).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("last") < F.col("latest"), F.col("n")).otherwise(0)).alias("left_count"))
    longer = Window.partitionBy("job_title").orderBy(F.desc("tenure_months"))
    shorter = Window.partitionBy("job_title").orderBy("tenure_months")
    at_risk = tenures.withColumn("at_risk", F.sum("n").over(longer)).where("left_count > 0")
    stay = 1 - F.col("left_count") / F.col("at_risk")
    everyone_left = F.max((stay == 0).cast("int")).over(shorter) == 1
    logs = F.sum(F.log(F.when(stay > 0, stay).otherwise(1.0))).over(shorter)
    return at_risk.select("job_title", "tenure_months", "at_risk", "left_count",
                          F.when(everyone_left, 0.0).otherwise(F.exp(logs)).alias("survival_share"))


def department_flow_rank(history: DataFrame) -> DataFrame:
    """Departments ranked by the moves into them, moves from high-ranked ones counting more.

    ``history`` holds employees' spells. Moves are first counted per pair of
    departments, so that only those counts, and no employees, meet in the task
    that solves for the scores.
    """
    before = F.lag("department_id").over(Window.partitionBy("employee_id").orderBy("spell_number"))
    # First spells are no moves, but bring in departments that nobody moves between.
    moves = history.withColumn("before", before).groupBy(
        F.coalesce("before", "department_id").alias("source"), "department_id",
        F.col("before").isNotNull().alias("moved")).agg(F.count("*").alias("moves"))

    def rank(table):
        import numpy as np
        import pandas as pd

        ids = np.unique(np.concatenate([table["department_id"], table["source"]]))
        moved = table[table["moved"]]
        source = np.searchsorted(ids, moved["source"])
        target = np.searchsorted(ids, moved["department_id"])
        count, n = moved["moves"].to_numpy(float), len(ids)
        out = np.bincount(source, count, n)
        score, last = np.full(n, 1 / n), np.zeros(n)
        while np.abs(score - last).max() > 1e-15:
            last = score
            arriving = np.bincount(target, last[source] * count / out[source], n)
            score = (1 - BY_MOVES) / n + BY_MOVES * (arriving + last[out == 0].sum() / n)
            score = score / score.sum()
        return pd.DataFrame({"department_id": ids, "moves_in": np.bincount(target, count, n).astype("int64"),
                             "moves_out": out.astype("int64"), "score": score})

    return moves.groupBy().applyInPandas(
        rank, "department_id bigint, moves_in bigint, moves_out bigint, score double")


# --- Reference SQL (DuckDB) over the raw tables, used by the tests --------

HEADCOUNT_ANY_PERIOD_SQL = KEPT_PAYMENTS_SQL + """
, p AS (SELECT DISTINCT department_id, employee_id,
               CAST(date_trunc('month', salary_date) AS DATE) AS month FROM kept),
m AS (SELECT DISTINCT month FROM p),
g AS (SELECT DISTINCT department_id FROM p UNION ALL SELECT NULL)
SELECT g.department_id, a.month AS first_month, b.month AS last_month,
       count(DISTINCT p.employee_id) AS employee_count
FROM g JOIN m AS a ON true JOIN m AS b ON a.month <= b.month
LEFT JOIN p ON p.month BETWEEN a.month AND b.month
           AND (g.department_id IS NULL OR p.department_id = g.department_id)
GROUP BY 1, 2, 3
"""

TENURE_SURVIVAL_SQL = KEPT_PAYMENTS_SQL + """
, spans AS (
  SELECT employee_id, job_title, min(year * 12 + month) AS a, max(year * 12 + month) AS b
  FROM kept GROUP BY 1, 2
), t AS (
  SELECT job_title, b - a + 1 AS tenure, b < (SELECT max(b) FROM spans) AS gone FROM spans
), r AS (
  SELECT g.job_title, g.tenure, g.n AS left_count,
         (SELECT count(*) FROM t WHERE t.job_title = g.job_title AND t.tenure >= g.tenure) AS at_risk
  FROM (SELECT job_title, tenure, count(*) AS n FROM t WHERE gone GROUP BY 1, 2) AS g
)
SELECT job_title, CAST(tenure AS INTEGER) AS tenure_months, at_risk, left_count,
       product(1 - left_count / at_risk) OVER (PARTITION BY job_title ORDER BY tenure)
         AS survival_share
FROM r
"""

#: Moves in and out; the scores solve a linear system, which the tests do with numpy.
DEPARTMENT_MOVES_SQL = f"""
WITH h AS ({EMPLOYEE_DEPARTMENT_HISTORY_SQL})
SELECT a.department_id AS source, b.department_id AS target, count(*) AS moves
FROM h AS a JOIN h AS b ON b.employee_id = a.employee_id AND b.spell_number = a.spell_number + 1
GROUP BY 1, 2
"""

# Executors need only pyspark, pandas and numpy, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
