"""A refresh that stops after deleting a year's files is completed by the next run."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from wagelake.operators.enrich import salary_enriched
from wagelake.plans.incremental import apply_batch
from wagelake.sources import files
from wagelake.sources.tables import load_payroll
from wagelake.streaming.silver import keep_silver_current


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def stop_once(monkeypatch):
    """The first replacement of partitions stops with a year deleted and nothing in its place."""
    real, stops = files.overwrite_partitions, [True]

    def replace(df, path, partition_by):
        if partition_by == ["year"] and stops and not df.isEmpty():
            stops.pop()
            year = df.select("year").first()[0]
            # Deletes files of this test's own fact table.
            shutil.rmtree(f"{path.removeprefix('file:')}/year={year}", ignore_errors=True)
            raise InterruptedError
        real(df, path, partition_by)

    monkeypatch.setattr(files, "overwrite_partitions", replace)


def test_incremental_refresh(spark, data_root, scratch, stop_once):
    t = load_payroll(spark, f"{data_root}/sf0.001")
    later = F.pmod(F.xxhash64("salary_id"), F.lit(10)) == 0
    fact = f"{scratch}/fact"
    files.write_layer(salary_enriched(t.salary.where(~later), t.employee, t.department), fact, ["year"])
    args = spark, fact, t.salary.where(later), t.employee, t.department, f"{scratch}/staging"
    with pytest.raises(InterruptedError):
        apply_batch(*args)
    want = _sorted(salary_enriched(t.salary, t.employee, t.department))
    assert _sorted(apply_batch(*args)) == want
    assert _sorted(apply_batch(*args)) == want


def test_streamed_fact(spark, data_root, scratch, stop_once):
    tables = load_payroll(spark, f"{data_root}/sf0.001").as_dict()
    folders = [f"{scratch}/{name}" for name in ("landing", "silver", "checkpoint")]

    def land(k):
        for name, table in tables.items():
            half = table.where(F.pmod(F.xxhash64(f"{name}_id"), F.lit(2)) == k)
            half.write.mode("append").parquet(f"{folders[0]}/{name}")

    land(0)
    with pytest.raises(Exception, match="InterruptedError"):
        keep_silver_current(spark, *folders)
    land(1)
    keep_silver_current(spark, *folders)
    want = salary_enriched(*tables.values())
    found = files.read_layer(spark, f"{folders[1]}/fact").select(*want.columns)
    assert _sorted(found) == _sorted(want)
