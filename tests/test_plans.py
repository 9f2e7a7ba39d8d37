"""Plan shape: pushed-down filters, map-side combining, no Python in the fact's path."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from wagelake.operators import audit, enrich, reports
from wagelake.schemas import DEPARTMENT, EMPLOYEE, SALARY
from wagelake.sources.tables import load_payroll


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enriched_fact_plan(spark, data_root):
    t = load_payroll(spark, f"{data_root}/sf0.001")
    e = enrich.salary_enriched(t.salary, t.employee, t.department)
    e.collect()
    plan = _plan(e)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "IsNotNull(salary_amount)" in plan
    # The de-duplicating shuffle of the fact is shared by the totals branch.
    assert "ReusedExchange" in plan


def test_totals_of_months_need_no_shuffle_of_their_own(spark, data_root):
    t = load_payroll(spark, f"{data_root}/sf0.001")
    plan = _plan(enrich.salary_enriched(t.salary, t.employee, t.department))
    assert "hashpartitioning(employee_id" in plan
    assert not re.search(r"hashpartitioning\(employee_id#\d+L?, year#\d+, month#", plan)


def test_reports_combine_before_shuffle(spark, data_root):
    t = load_payroll(spark, f"{data_root}/sf0.001")
    kept = enrich.kept_payments(t.salary, t.employee, t.department)
    plan = _plan(reports.department_salary(kept))
    assert "partial_sum" in plan or "partial_count" in plan
    top = reports.top_earners_by_department(kept)
    top.collect()
    assert "WindowGroupLimit" in _plan(top)


def test_planning_starts_no_job_and_follows_table_size(spark, data_root, scratch):
    t = load_payroll(spark, f"{data_root}/sf0.001")
    tracker, group = spark.sparkContext.statusTracker(), "planning only"
    t.department.write.parquet(f"{scratch}/dep")
    department = spark.read.parquet(f"{scratch}/dep")
    spark.sparkContext.setJobGroup(group, group)
    small = enrich.paid_with_department(t.salary, department)
    assert "BroadcastHashJoin" in _plan(small)
    assert not tracker.getJobIdsForGroup(group)
    spark.sparkContext.setJobGroup("other", "other")
    # The table grows under the same name: its size is looked up anew.
    grown = spark.range(400_000).selectExpr("id as department_id",
                                            "sha2(string(id), 512) as department_name")
    grown.write.mode("overwrite").parquet(f"{scratch}/dep")
    large = enrich.paid_with_department(t.salary, spark.read.parquet(f"{scratch}/dep"))
    assert "BuildRight" not in _plan(large)


def _shuffle_keys(df) -> list[str]:
    return re.findall(r"hashpartitioning\(([^)]*)\)", _plan(df))


def test_silver_fact_shuffles_payments_once(spark, data_root):
    t = load_payroll(spark, f"{data_root}/sf0.001")
    keys = _shuffle_keys(enrich.salary_enriched(t.salary, t.employee, t.department))
    assert any(k.startswith("year#") for k in keys)
    assert not any("salary_id#" in k for k in keys)


def test_silver_fact_orders_payments_once(spark, data_root):
    t = load_payroll(spark, f"{data_root}/sf0.001")
    plan = _plan(enrich.salary_enriched(t.salary, t.employee, t.department))
    assert len(re.findall(r"Window \[row_number\(", plan)) == 1


def test_gold_counts_employees_without_a_row_per_month(spark, data_root):
    t = load_payroll(spark, f"{data_root}/sf0.001")
    gold = reports.salary_gold(enrich.kept_payments(t.salary, t.employee, t.department))
    keys = _shuffle_keys(gold)
    assert keys and not any("month#" in k and "employee_id#" in k for k in keys)
    # An employee's year takes one number in memory.
    assert re.search(r"keys=\[employee_id#\d+L?, year#\d+\], functions=\[partial_bit_or\(", _plan(gold))


def test_period_totals_are_not_shuffled(spark, data_root):
    t = load_payroll(spark, f"{data_root}/sf0.001")
    assert "sum(" not in "".join(
        line for line in _plan(enrich.salary_enriched(t.salary, t.employee, t.department)).split("\n")
        if "HashAggregate" in line)


def test_quarantine_joins_employees_last(spark, data_root):
    t = load_payroll(spark, f"{data_root}/sf0.001")
    plan = _plan(audit.payment_quarantine(t.salary, t.employee, t.department))
    assert re.findall(r"Join \[(\w+)#", plan)[0] == "employee_id"


def test_quarantine_reads_payments_once_and_spreads_nulls(spark, scratch):
    # Made-up payments: those without employee or department have the id of a real one.
    day, amount = dt.date(2024, 1, 31), Decimal(100)
    rows = [(1, 7, 5, amount, day), (2, None, 5, amount, day), (5, 7, None, amount, day),
            (7, None, None, amount, day), (8, 9, 5, amount, day), (8, 9, 5, amount, day),
            (9, 2, 6, amount, day), (10, 7, 6, amount, day), (11, 7, 3, amount, day),
            (None, None, 5, amount, day)]
    tables = {
        "salary": spark.createDataFrame([(*r, dt.datetime(2024, 2, 1)) for r in rows], SALARY),
        "employee": spark.createDataFrame(
            [(7, "Ann", "Clerk", "A"), (2, None, "Clerk", "A"), (None, "Bo", "Clerk", "A")], EMPLOYEE),
        "department": spark.createDataFrame([(5, "Sales"), (6, None)], DEPARTMENT)}
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    found = audit.payment_quarantine(*load_payroll(spark, scratch).as_dict().values())
    assert len(re.findall(r"FileScan parquet \[salary_id", _plan(found))) == 1
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (2, "null_field"), (5, "null_field"), (7, "null_field"), (None, "null_field"),
        (8, "unknown_employee"), (9, "incomplete_employee"), (10, "incomplete_department"),
        (11, "unknown_department")], key=str)
