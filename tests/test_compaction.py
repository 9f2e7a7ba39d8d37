"""Packing a bronze table: readers see each row once, wherever the job stops."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest

from wagelake.plans.compaction import LandedPayments, packed_files
from wagelake.schemas import SALARY
from wagelake.sources.tables import read_raw


@pytest.fixture()
def bronze(spark, data_root, scratch):
    """A table of many small files, and the rows it has to hold."""
    salary = read_raw(spark, f"{data_root}/odd", "salary").where("salary_id % 20 = 0")
    salary.repartition(12).write.parquet(f"{scratch}/landing")
    table = LandedPayments(spark, f"bronze_{uuid.uuid4().hex[:12]}")
    table.ingest(f"{scratch}/landing", max_files_per_trigger=5)
    yield table, Counter(map(tuple, salary.select(*SALARY.names).collect()))
    spark.sql(f"DROP TABLE {table.table}")


def rows(table: LandedPayments) -> Counter:
    return Counter(map(tuple, table.read().select(*SALARY.names).collect()))


def files(table: LandedPayments) -> Counter:
    return Counter(r.file_name for r in table.read().select("file_name").collect())


def test_rows_stay_and_files_are_full(bronze):
    table, want = bronze
    n = sum(want.values())
    assert rows(table) == want and len(files(table)) >= 12
    for max_rows in (500, 500, 10_000):
        table.pack(max_rows)
        assert rows(table) == want
        assert max(files(table).values()) <= max_rows and len(files(table)) <= -(-2 * n // max_rows)
        table.remove_replaced()
        assert rows(table) == want
        data = [f for _, _, names in os.walk(table.folder.removeprefix("file:")) for f in names
                if f.endswith(".parquet")]
        assert len(data) == len(files(table))


@pytest.mark.parametrize("step", ["_switch", "remove_replaced"])
def test_a_stop_at_any_step_loses_nothing(bronze, monkeypatch, step):
    table, want = bronze

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(table, step, stop)
        with pytest.raises(InterruptedError):
            table.pack(500)
            table.remove_replaced()
    assert rows(table) == want
    table.pack(500)
    table.remove_replaced()
    assert rows(table) == want


def test_a_wrong_copy_is_never_published(bronze, monkeypatch):
    table, want = bronze
    contents = iter([(3, 1), (2, 1)])
    monkeypatch.setattr("wagelake.plans.compaction._content", lambda df: next(contents))
    with pytest.raises(RuntimeError):
        table.pack()
    assert rows(table) == want and len(files(table)) >= 12


def test_number_of_files():
    assert [packed_files(n, 10) for n in (0, 1, 10, 11, 95)] == [1, 1, 1, 2, 10]
