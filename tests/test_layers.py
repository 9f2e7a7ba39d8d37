"""Layer jobs: reruns replace their outputs, stages agree, incremental equals full."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wagelake.operators.enrich import salary_enriched
from wagelake.plans import layers
from wagelake.plans.incremental import apply_batch
from wagelake.plans.layers import LayerPaths, run_bronze, run_full, run_silver
from wagelake.sources.files import read_layer, write_layer
from wagelake.sources.tables import load_payroll

RUN = dt.date(2025, 1, 31)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_bronze_rerun_replaces(spark, data_root, scratch):
    t = load_payroll(spark, f"{data_root}/odd")
    paths = LayerPaths(scratch)
    first = _sorted(run_bronze(spark, t.as_dict(), paths, RUN))
    second = _sorted(run_bronze(spark, t.as_dict(), paths, RUN))
    assert first == second
    assert dict(first)["salary"] == t.salary.count()
    bronze = read_layer(spark, paths.bronze("salary"))
    assert bronze.count() == t.salary.count()
    assert bronze.select("ingestion_date", "source_file").distinct().collect() == [
        (RUN, "salary.csv")]


def test_full_run_twice_gives_same_tables(spark, data_root, scratch):
    t = load_payroll(spark, f"{data_root}/sf0.001")
    paths = LayerPaths(scratch)
    gold1 = _sorted(run_full(spark, t.as_dict(), paths, RUN))
    silver1 = _sorted(read_layer(spark, paths.silver("salary_silver")))
    gold2 = _sorted(run_full(spark, t.as_dict(), paths, RUN))
    silver2 = _sorted(read_layer(spark, paths.silver("salary_silver")))
    assert gold1 == gold2 and silver1 == silver2
    assert {r[-1] for r in silver1} == {RUN}


def test_silver_writes_audits_and_quarantine_partition(spark, data_root, scratch):
    t = load_payroll(spark, f"{data_root}/odd")
    out = run_silver(spark, LayerPaths(scratch), RUN, bronze=t.as_dict())
    kept = {r[0] for r in out.salary_enriched.select("salary_id").collect()}
    dropped = {r[0] for r in out.quarantine.select("salary_id").collect()}
    every = {r[0] for r in t.salary.select("salary_id").distinct().collect()}
    assert kept.isdisjoint(dropped) and kept | dropped == every
    profile = {r.column_name: r.value for r in out.audit.collect()
               if r.measure == "null_count"}
    assert profile["salary_amount"] == t.salary.where("salary_amount is null").count()


def test_silver_fact_is_built_without_times_of_record(spark, data_root, scratch, monkeypatch):
    t = load_payroll(spark, f"{data_root}/odd")
    used = []

    def fact(salary, *others):
        used.extend(salary.columns)
        return salary_enriched(salary, *others)

    monkeypatch.setattr(layers, "salary_enriched", fact)
    out = run_silver(spark, LayerPaths(scratch), RUN, bronze=t.as_dict())
    assert used and "recorded_at" not in used
    assert _sorted(out.salary_enriched) == _sorted(
        salary_enriched(t.salary, t.employee, t.department))


def test_incremental_refresh_equals_rebuild_and_is_idempotent(spark, data_root, scratch):
    t = load_payroll(spark, f"{data_root}/odd")
    cut = F.lit(dt.datetime(2022, 6, 1))
    earlier = t.salary.where(F.col("recorded_at") < cut)
    later = t.salary.where(F.col("recorded_at") >= cut)
    write_layer(salary_enriched(earlier, t.employee, t.department), f"{scratch}/fact",
                partition_by=["year"])
    once = apply_batch(spark, f"{scratch}/fact", later, t.employee, t.department,
                       f"{scratch}/stage1")
    full = salary_enriched(t.salary, t.employee, t.department)
    assert _sorted(once) == _sorted(full)
    twice = apply_batch(spark, f"{scratch}/fact", later, t.employee, t.department,
                        f"{scratch}/stage2")
    assert _sorted(twice) == _sorted(full)


def test_silver_stops_on_conflicting_copies(spark, data_root, scratch):
    import pytest

    from wagelake.plans.layers import ConflictingKeys
    t = load_payroll(spark, f"{data_root}/sf0.001")
    # A made-up second version of one payment with a different amount.
    one = t.salary.where(F.col("salary_amount").isNotNull()).orderBy("salary_id").limit(1)
    changed = one.withColumn("salary_amount", F.col("salary_amount") + F.lit(1))
    bronze = dict(t.as_dict(), salary=t.salary.unionByName(changed))
    paths = LayerPaths(scratch)
    with pytest.raises(ConflictingKeys):
        run_silver(spark, paths, RUN, bronze=bronze)
    import os
    assert not os.path.exists(paths.silver("salary_silver").replace("file:", ""))


def test_copies_that_differ_in_which_column_is_null_conflict(spark):
    import pytest

    from wagelake.plans.layers import ConflictingKeys, check_copies
    from wagelake.schemas import SALARY
    rows = [(1, None, 5, None, None, None), (1, 5, None, None, None, None)]
    with pytest.raises(ConflictingKeys):
        check_copies({"salary": spark.createDataFrame(rows, SALARY)})
    check_copies({"salary": spark.createDataFrame(rows[:1] * 2, SALARY)})


def test_refresh_prepares_the_batch_once(spark, data_root, scratch):
    from wagelake.plans.incremental import refresh_enriched
    t = load_payroll(spark, f"{data_root}/sf0.001")
    write_layer(salary_enriched(t.salary.limit(0), t.employee, t.department), f"{scratch}/fact")
    changed = refresh_enriched(read_layer(spark, f"{scratch}/fact"), t.salary, t.employee,
                               t.department, f"{scratch}/kept")
    assert not set(changed.inputFiles()) & set(t.salary.inputFiles())
    assert _sorted(changed) == _sorted(salary_enriched(t.salary, t.employee, t.department))


def test_refresh_names_only_new_payments(spark, data_root, scratch):
    from wagelake.plans.incremental import refresh_enriched
    t = load_payroll(spark, f"{data_root}/sf0.001")
    fact = salary_enriched(t.salary, t.employee, t.department)
    write_layer(fact, f"{scratch}/fact")
    changed = refresh_enriched(read_layer(spark, f"{scratch}/fact"), t.salary, t.employee,
                               t.department, f"{scratch}/batch")
    assert read_layer(spark, f"{scratch}/batch").columns == t.salary.columns
    assert _sorted(changed) == _sorted(fact)
