"""A hand-sized payroll with every edge the silver rules decide on.

Band boundaries, a leap day, a year change, negative pay, a namesake, a
null amount and a null date, an unknown employee, an employee dropped for a
null in an unused column, and a department without a name. The values are
made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from wagelake.operators import enrich, reports
from wagelake.operators.quality import duplicate_keys, overlong_values, salary_band_table

D = dt.date


@pytest.fixture(scope="module")
def tables(spark):
    department = spark.createDataFrame(
        [(1, "Sales"), (2, "Research"), (3, None), (4, "Legal")],
        "department_id bigint, department_name string")
    employee = spark.createDataFrame(
        [(1, "Ada", "Engineer", "x"), (2, "Bo", "Analyst", "x"), (3, "Ada", "Engineer", "x"),
         (4, "Cy", "Manager", None), (5, "Di", "Analyst", "x")],
        "employee_id bigint, employee_name string, job_title string, work_location string")
    ts = dt.datetime(2025, 2, 1, 12, 0, 0)
    rows = [
        (1, 1, 1, "29999.99", D(2024, 1, 15)),
        (2, 1, 2, "30000.00", D(2024, 1, 31)),
        (3, 1, 2, "60000.00", D(2024, 2, 29)),
        (4, 1, 2, "60000.01", D(2025, 1, 1)),
        (5, 2, 1, "-100.00", D(2024, 12, 31)),
        (6, 3, 1, "45000.00", D(2024, 1, 15)),
        (7, 2, 1, None, D(2024, 12, 15)),
        (8, 99, 1, "500.00", D(2024, 1, 15)),
        (9, 4, 1, "500.00", D(2024, 1, 15)),
        (10, 1, 3, "500.00", D(2024, 1, 20)),
        (11, 2, 1, "500.00", None),
    ]
    salary = spark.createDataFrame(
        [(a, b, c, Decimal(d) if d else None, e, ts) for a, b, c, d, e in rows],
        "salary_id bigint, employee_id bigint, department_id bigint, "
        "salary_amount decimal(10,2), salary_date date, recorded_at timestamp")
    return salary, employee, department


def test_salary_silver_rows(tables):
    salary, employee, department = tables
    enriched = enrich.salary_enriched(salary, employee, department)
    silver = enrich.salary_silver(enriched, D(2025, 3, 1))
    got = sorted(
        (r.salary_id, r.employee_name, r.department_name, str(r.salary_amount),
         str(r.total_monthly_salary), str(r.yearly_salary), r.salary_category)
        for r in silver.collect())
    assert got == [
        (1, "Ada", "Sales", "29999.99", "59999.99", "119999.99", "Low"),
        (2, "Ada", "Research", "30000.00", "59999.99", "119999.99", "Medium"),
        (3, "Ada", "Research", "60000.00", "60000.00", "119999.99", "Medium"),
        (4, "Ada", "Research", "60000.01", "60000.01", "60000.01", "High"),
        (5, "Bo", "Sales", "-100.00", "-100.00", "-100.00", "Low"),
        (6, "Ada", "Sales", "45000.00", "45000.00", "45000.00", "Medium"),
    ]
    assert {r.processed_date for r in silver.collect()} == {D(2025, 3, 1)}


def test_dimensions_keep_namesakes_and_unpaid(tables):
    _, employee, department = tables
    emp = sorted(tuple(r) for r in enrich.employee_silver(employee).collect())
    assert emp == [("Ada", "Engineer"), ("Ada", "Engineer"), ("Bo", "Analyst"),
                   ("Di", "Analyst")]
    dep = sorted(r[0] for r in enrich.department_silver(department).collect())
    assert dep == ["Legal", "Research", "Sales"]


def test_gold_department_totals_and_grains_reconcile(tables):
    salary, employee, department = tables
    kept = enrich.kept_payments(salary, employee, department)
    got = {r.department_name: str(r.total_salary)
           for r in reports.department_salary(kept).collect()}
    assert got == {"Sales": "74899.99", "Research": "150000.01"}
    gold = reports.salary_gold(kept).collect()
    per_grain = {}
    for r in gold:
        t, n = per_grain.get(r.grain, (Decimal(0), 0))
        per_grain[r.grain] = (t + r.total_salary, n + r.payment_count)
    assert set(per_grain) == {"department", "employee", "job_title", "month"}
    assert len(set(per_grain.values())) == 1
    assert per_grain["department"] == (Decimal("224900.00"), 6)


def test_monthly_totals_add_up_to_yearly(tables):
    salary, employee, department = tables
    e = enrich.salary_enriched(salary, employee, department)
    months = {}
    for r in e.collect():
        months[(r.employee_id, r.year, r.month)] = r.total_monthly_salary
        months[("y", r.employee_id, r.year)] = r.yearly_salary
    for (tag, *key), total in [(k, v) for k, v in months.items() if k[0] == "y"]:
        parts = [v for k, v in months.items() if k[0] != "y" and (k[0], k[1]) == tuple(key)]
        assert sum(parts) == total


def test_repeated_payment_counts_once(spark, tables):
    salary, employee, department = tables
    doubled = salary.unionByName(salary.where("salary_id = 1"))
    assert [tuple(r) for r in duplicate_keys({"salary": (doubled, "salary_id")}).collect()] \
        == [("salary", 1, 2)]
    base = enrich.salary_enriched(salary, employee, department).collect()
    again = enrich.salary_enriched(doubled, employee, department).collect()
    assert sorted(map(tuple, base)) == sorted(map(tuple, again))


def test_band_boundaries_and_null(spark):
    pay = spark.createDataFrame(
        [(1, Decimal("29999.99")), (2, Decimal("30000.00")), (3, Decimal("60000.00")),
         (4, Decimal("60000.01")), (5, Decimal("-5.00")), (6, None)],
        "salary_id bigint, salary_amount decimal(10,2)")
    got = {r.salary_id: r.salary_category for r in salary_band_table(pay).collect()}
    assert got == {1: "Low", 2: "Medium", 3: "Medium", 4: "High", 5: "Low", 6: None}


def test_overlong_values_counts_code_points(spark):
    fifty = "a" * 50
    combining = "e\u0301" * 26  # 52 code points, 26 visible letters
    emp = spark.createDataFrame(
        [(1, fifty, "t", "x"), (2, fifty + "b", "t", "x"), (3, combining, "t", "x"),
         (3, combining, "t", "x")],
        "employee_id bigint, employee_name string, job_title string, work_location string")
    got = sorted((r.key_value, r.char_length) for r in overlong_values(
        {"employee": (emp, "employee_id", ["employee_name", "job_title"])}).collect())
    assert got == [(2, 51), (3, 52)]
