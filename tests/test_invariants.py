"""Laws that hold whatever the data: partition-independence, batch merging,
empty inputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from wagelake.operators import enrich, reports, timeline
from wagelake.schemas import SALARY
from wagelake.sources.files import read_csv
from wagelake.sources.tables import load_payroll


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("report", [reports.salary_gold, timeline.year_to_date_salary,
                                    reports.top_earners_by_department,
                                    timeline.missing_pay_months])
def test_results_do_not_depend_on_partitioning(spark, data_root, report):
    t = load_payroll(spark, f"{data_root}/odd")
    results = []
    for n in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            kept = enrich.kept_payments(t.salary.repartition(int(n)), t.employee, t.department)
            results.append(_sorted(report(kept)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_header_only_input_gives_empty_outputs(spark, scratch):
    folder = f"{scratch}/empty"
    os.makedirs(folder)
    with open(f"{folder}/part.csv", "w") as fh:
        fh.write(",".join(f.name for f in SALARY.fields) + "\n")
    salary = read_csv(spark, folder, schema=SALARY)
    assert salary.count() == 0 and salary.schema == SALARY
    employee = spark.createDataFrame([], "employee_id bigint, employee_name string, "
                                         "job_title string, work_location string")
    department = spark.createDataFrame([], "department_id bigint, department_name string")
    fact = enrich.salary_enriched(salary, employee, department)
    assert fact.count() == 0
    assert fact.columns[0] == "salary_id" and len(fact.columns) == 13
    silver = enrich.salary_silver(fact, dt.date(2025, 1, 31))
    assert silver.count() == 0 and len(silver.columns) == 10
    assert reports.salary_gold(enrich.kept_payments(salary, employee, department)).count() == 0
