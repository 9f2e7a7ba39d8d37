"""Streaming jobs survive a stop and restart without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wagelake.schemas import DEPARTMENT, EMPLOYEE, SALARY
from wagelake.sources.files import read_layer
from wagelake.sources.tables import load_payroll
from wagelake.streaming import payments
from wagelake.streaming.silver import keep_silver_current


def _land_in_rounds(spark, data_root, scratch, job):
    salary = load_payroll(spark, f"{data_root}/odd").salary
    cut = F.lit(dt.datetime(2022, 6, 1))
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for part in (salary.where(F.col("recorded_at") < cut), salary.where(F.col("recorded_at") >= cut)):
        part.repartition(3).write.mode("append").parquet(landing)
        job(spark, landing, out, ckpt, max_files_per_trigger=2)
    # A restart with nothing new must not change the output.
    job(spark, landing, out, ckpt, max_files_per_trigger=2)
    return salary, read_layer(spark, out)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_ingest_exactly_once(spark, data_root, scratch):
    salary, out = _land_in_rounds(spark, data_root, scratch, payments.ingest_payments)
    assert _sorted(out.select(*salary.columns)) == _sorted(salary)
    assert {r[0] for r in out.select("source_file").distinct().collect()} == {"salary.csv"}


def test_duplicates_dropped_across_restart(spark, data_root, scratch):
    salary, out = _land_in_rounds(spark, data_root, scratch, payments.drop_resent_payments)
    assert _sorted(out.select(*salary.columns)) == _sorted(salary.distinct())


def test_department_month_totals_equal_batch(spark, data_root, scratch):
    salary, out = _land_in_rounds(spark, data_root, scratch, payments.department_month_totals)
    kept = salary.distinct().where(
        "department_id is not null and salary_date is not null and salary_amount is not null")
    want = kept.groupBy("department_id", F.year("salary_date").alias("year"),
                        F.month("salary_date").alias("month")).agg(
        F.sum("salary_amount").cast("decimal(20,2)"), F.count(F.lit(1)))
    assert _sorted(out) == _sorted(want)


def test_late_routing_once_per_payment(spark, data_root, scratch):
    salary, out = _land_in_rounds(spark, data_root, scratch, payments.route_late_payments)
    assert out.count() == out.select("salary_id").distinct().count()
    late = salary.distinct().where(
        "salary_date is not null and datediff(to_date(recorded_at), salary_date) >= 30")
    assert {r[0] for r in out.select("salary_id").collect()} == \
        {r[0] for r in late.select("salary_id").collect()}


def test_waiting_payments_are_brought_up_once(spark, scratch):
    """Payments whose employee and department arrive together are folded in by one row each."""
    landing, out = f"{scratch}/landing", f"{scratch}/silver"

    def arrive(salary=(), employee=(), department=()):
        for name, rows, schema in (("salary", salary, SALARY), ("employee", employee, EMPLOYEE),
                                   ("department", department, DEPARTMENT)):
            spark.createDataFrame([*rows], schema).coalesce(1).write.mode("append").parquet(
                f"{landing}/{name}")
        keep_silver_current(spark, landing, out, f"{scratch}/checkpoint")

    def published():
        fact = read_layer(spark, f"{out}/fact").select("salary_id", "yearly_salary")
        return sorted((r[0], int(r[1])) for r in fact.collect())

    def paid(number, employee, department):
        return (number, employee, department, Decimal(number), dt.date(2024, 1, 31),
                dt.datetime(2024, 2, 1))

    arrive([paid(1, 1, 1), paid(2, 1, 2), paid(3, 2, 1), paid(4, None, 1),
            paid(5, 1, None), paid(6, 3, 3)])
    arrive(employee=[(1, "Ann", "Clerk", "A"), (None, "Bo", "Clerk", "A")],
           department=[(1, "Sales")])
    assert published() == [(1, 1)]
    brought_up = read_layer(spark, f"{out}/staging-payments").select("salary_id")
    assert sorted(r[0] for r in brought_up.collect()) == [1, 2, 3]
    arrive([paid(1, 1, 1)], [(2, "Cy", "Clerk", "A")], [(2, "Stock")])
    assert published() == [(1, 3), (2, 3), (3, 3)]
