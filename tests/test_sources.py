"""Sources and sinks: CSV header binding, file listings and catalog tables."""

from __future__ import annotations

import os

import pytest

from wagelake.operators.enrich import salary_enriched, salary_silver
from wagelake.plans.layers import LayerPaths, read_landed, run_full
from wagelake.schemas import DEPARTMENT, EMPLOYEE, SALARY
from wagelake.sources import catalog
from wagelake.sources.files import file_manifest, read_csv, write_csv
from wagelake.sources.tables import load_payroll

COLS = [f.name for f in SALARY.fields]


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_csv_binds_by_header_name(spark, data_root, scratch):
    salary = load_payroll(spark, f"{data_root}/odd").salary
    folder = f"{scratch}/csv"
    write_csv(salary.select(*COLS).where("salary_id % 2 = 0"), folder)
    write_csv(salary.select(*reversed(COLS)).where("salary_id % 2 = 1"), folder, mode="append")
    got = read_csv(spark, folder, schema=SALARY)
    assert got.columns == COLS
    assert _sorted(got) == _sorted(salary)


def test_csv_bad_values_become_null_in_place(spark, scratch):
    folder = f"{scratch}/bad"
    os.makedirs(folder)
    # Made-up landed file with a value that does not fit its column.
    with open(f"{folder}/part.csv", "w") as fh:
        fh.write("salary_id,employee_id,department_id,salary_amount,salary_date,recorded_at\n")
        fh.write("1,2,3,abc,2024-01-31,2024-02-01T00:00:00Z\n")
        fh.write("2,,3,10.50,,2024-02-01T00:00:00Z\n")
    rows = {r.salary_id: r for r in read_csv(spark, folder, schema=SALARY).collect()}
    assert rows[1].salary_amount is None and rows[1].employee_id == 2
    assert rows[1].salary_date.isoformat() == "2024-01-31"
    assert rows[2].employee_id is None and rows[2].salary_date is None
    assert str(rows[2].salary_amount) == "10.50"


def test_file_manifest_matches_walk(spark, data_root, scratch):
    t = load_payroll(spark, f"{data_root}/sf0.001")
    t.salary.repartition(3).write.parquet(f"{scratch}/layer/salary")
    t.employee.write.parquet(f"{scratch}/layer/nested/deeper/employee")
    want = {}
    for root, _, files in os.walk(f"{scratch}/layer"):
        for f in files:
            if not f.startswith((".", "_")):
                p = os.path.join(root, f)
                want["file:" + p] = os.path.getsize(p)
    got = {r.path: r.size_bytes for r in file_manifest(spark, f"{scratch}/layer").collect()}
    assert got == want


def test_file_manifest_enters_folders_of_any_name(spark, scratch):
    for k, name in enumerate(["a", "_x", ".y/deep er", "_x/b=1/c"] + [f"many/d{k}" for k in range(70)]):
        os.makedirs(f"{scratch}/all/{name}")
        for file in ("part.csv", "_SUCCESS", ".hidden"):
            with open(f"{scratch}/all/{name}/{file}", "w") as fh:
                fh.write("x" * k)
    got = {r.path: r.size_bytes for r in file_manifest(spark, f"{scratch}/all").collect()}
    assert len(got) == 74 and got[f"file:{scratch}/all/.y/deep er/part.csv"] == 2
    assert got[f"file:{scratch}/all/_x/b=1/c/part.csv"] == 3


def test_catalog_round_trip(spark, data_root, scratch):
    t = load_payroll(spark, f"{data_root}/sf0.001")
    import datetime as dt
    silver = salary_silver(salary_enriched(t.salary, t.employee, t.department),
                           dt.date(2025, 1, 31))
    catalog.create_tables(spark, "test_silver_db", f"{scratch}/db")
    catalog.load_table(silver, "test_silver_db.salary_silver")
    catalog.load_table(silver, "test_silver_db.salary_silver")
    back = catalog.read_table(spark, "test_silver_db.salary_silver")
    assert _sorted(back) == _sorted(silver)


def test_csv_values_are_neither_lost_nor_changed(spark, scratch):
    folder = f"{scratch}/landed files"
    os.makedirs(folder)
    # Made-up landed file: byte-order mark, padded and broken text, values that don't fit.
    with open(f"{folder}/a.csv", "w", encoding="utf-8-sig", newline="") as fh:
        fh.write("employee_id,employee_name,job_title,work_location\r\n"
                 '7,"  Ann ","say ""hi"",\nbye",\r\n')
    row = read_csv(spark, folder, schema=EMPLOYEE).first()
    assert tuple(row) == (7, "  Ann ", 'say "hi",\nbye', None)
    write_csv(read_csv(spark, folder, schema=EMPLOYEE), f"{scratch}/copy")
    back = spark.read.option("header", "true").option("multiLine", "true").option(
        "escape", '"').csv(f"{scratch}/copy").first()
    assert back.employee_name == "  Ann " and back.job_title == row.job_title
    os.makedirs(f"{scratch}/pay")
    with open(f"{scratch}/pay/a.csv", "w") as fh:
        fh.write(",".join(COLS) + '\n1,2,3,12.345,2024-01-31,\n2,2,3,"45,000.00",2024-02-30,\n')
    for r in read_csv(spark, f"{scratch}/pay", schema=SALARY).collect():
        assert r.salary_amount is None and r.department_id == 3
    with pytest.raises(ValueError, match="department_name"):
        read_csv(spark, folder, schema=DEPARTMENT)


def test_csv_keeps_empty_text_apart_from_null(spark, scratch):
    rows = [(1, "", None, "a, b"), (2, None, "", 'say "hi", you'), (3, " ", "x\ny", "\u00e9")]
    employee = spark.createDataFrame(rows, EMPLOYEE)
    write_csv(employee, f"{scratch}/employee")
    for schema in (EMPLOYEE, None):
        assert _sorted(read_csv(spark, f"{scratch}/employee", schema=schema)) == sorted(rows)


def test_large_csv_files_without_text_are_split(spark, scratch):
    salary = spark.range(60_000).selectExpr(
        "id as salary_id", "id as employee_id", "id as department_id",
        "cast(id / 100 as decimal(10,2)) as salary_amount", "date'2024-01-31' as salary_date",
        "timestamp'2024-02-01 00:00:00' as recorded_at")
    write_csv(salary.coalesce(1), f"{scratch}/salary")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        for schema in (SALARY, None):
            got = read_csv(spark, f"{scratch}/salary", schema=schema)
            assert got.rdd.getNumPartitions() > 2 and got.distinct().count() == 60_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_folders_to_gold_twice(spark, data_root, scratch):
    t = load_payroll(spark, f"{data_root}/sf0.001").as_dict()
    for name, table in t.items():
        write_csv(table, f"{scratch}/raw/{name}")
    paths, found = LayerPaths(f"{scratch}/lake"), []
    for _ in range(2):
        found.append(_sorted(run_full(spark, read_landed(spark, f"{scratch}/raw"), paths)))
    want = run_full(spark, t, LayerPaths(f"{scratch}/other"))
    assert found[0] == found[1] == _sorted(want)


def test_types_of_one_large_csv_file_are_inferred_by_many_tasks(spark, scratch):
    from wagelake.sources.files import read_csv, write_csv
    write_csv(spark.range(20_000).coalesce(1), f"{scratch}/numbers")
    context, group = spark.sparkContext, f"infer {scratch}"
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    context.setJobGroup(group, group)
    try:
        rows = read_csv(spark, f"{scratch}/numbers")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        context.setJobGroup("other", "other")
    tracker = context.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    assert max(tracker.getStageInfo(s).numTasks for s in stages) > 1
    assert rows.schema["id"].dataType.simpleString() == "int" and rows.count() == 20_000
