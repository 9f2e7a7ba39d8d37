"""Bronze, silver and gold jobs: each reads what the previous layer wrote.

Every job replaces its outputs (``mode("overwrite")``), so a rerun or a
restart after a failure at any point leaves the same tables as one clean
run. One ``run_date`` is resolved per run and stamped on every output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wagelake.operators.audit import payment_quarantine
from wagelake.operators.cleaning import drop_incomplete
from wagelake.operators.enrich import (
    department_silver,
    employee_silver,
    salary_enriched,
    salary_silver,
    stamp_ingestion,
)
from wagelake.operators.quality import cleaning_audit
from wagelake.operators.reports import salary_gold
from wagelake.schemas import DEPARTMENT, EMPLOYEE, ENRICHED_COLUMNS, SALARY, SOURCE_LABELS
from wagelake.sources.files import read_csv, read_layer, write_layer
from wagelake.sources.jdbc import read_jdbc

AUDIT_COLUMNS = ["ingestion_date", "source_file"]
BRONZE_TABLES = ("salary", "employee", "department")


def resolve_run_date(run_date: dt.date | None) -> dt.date:
    """The caller's run date, or today's UTC date, fixed once for the whole run."""
    return run_date or dt.datetime.now(dt.timezone.utc).date()


@dataclass(frozen=True)
class LayerPaths:
    """Folder layout of one payroll lake: one root per layer."""

    root: str

    def bronze(self, table: str) -> str:
        return f"{self.root}/bronze/{table}_bronze"

    def silver(self, table: str) -> str:
        return f"{self.root}/silver/{table}"

    def gold(self, table: str = "salary_gold") -> str:
        return f"{self.root}/gold/{table}"


def run_concurrently(steps: list[Callable[[], object]], max_parallel: int = 4) -> list:
    """Run independent steps (each one or more Spark actions) as concurrent jobs.

    Spark schedules jobs submitted from several threads side by side, so
    small writes fill the cores a large one leaves idle between stages.
    Every step runs to completion; the first failure is then raised.
    """
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = [pool.submit(step) for step in steps]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]


def run_bronze(spark: SparkSession, sources: dict[str, DataFrame], paths: LayerPaths,
               run_date: dt.date | None = None) -> DataFrame:
    """Land each source unchanged with audit columns; return rows per table.

    Row counts are observed during the write itself, so landing costs one
    pass over each source.
    """
    day = resolve_run_date(run_date)

    def land(name: str):
        def step():
            obs = Observation(f"bronze_{name}")
            stamped = stamp_ingestion(sources[name], SOURCE_LABELS[name], day)
            write_layer(stamped.observe(obs, F.count(F.lit(1)).alias("n")), paths.bronze(name))
            return name, int(obs.get["n"])
        return step

    counts = run_concurrently([land(name) for name in BRONZE_TABLES])
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_landed(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three landed CSV folders with their declared types."""
    return {name: read_csv(spark, f"{folder.rstrip('/')}/{name}", schema)
            for name, schema in (("salary", SALARY), ("employee", EMPLOYEE),
                                 ("department", DEPARTMENT))}


def read_bronze(spark: SparkSession, paths: LayerPaths, name: str) -> DataFrame:
    """A bronze table's source columns, without the audit columns."""
    return read_layer(spark, paths.bronze(name)).drop(*AUDIT_COLUMNS)


@dataclass(frozen=True)
class SilverOutputs:
    """The tables a silver run wrote, read back on demand."""

    spark: SparkSession
    paths: LayerPaths

    def _read(self, name: str) -> DataFrame:
        return read_layer(self.spark, self.paths.silver(name))

    @property
    def salary_silver(self) -> DataFrame:
        return self._read("salary_silver")

    @property
    def run_date(self) -> dt.date | None:
        """The date of the run that wrote silver. Every row holds it, so one row is read."""
        row = self.salary_silver.select("processed_date").first()
        return row and row.processed_date

    @property
    def employee_silver(self) -> DataFrame:
        return self._read("employee_silver")

    @property
    def department_silver(self) -> DataFrame:
        return self._read("department_silver")

    @property
    def salary_enriched(self) -> DataFrame:
        return self._read("salary_enriched").select(*ENRICHED_COLUMNS)

    @property
    def quarantine(self) -> DataFrame:
        return self._read("payment_quarantine")

    @property
    def audit(self) -> DataFrame:
        return self._read("silver_audit")


class ConflictingKeys(ValueError):
    """Raised when a key that should identify one row holds different rows."""


def check_copies(tables: dict[str, DataFrame]) -> None:
    """Fail when an id of one of the raw tables given holds rows that are not identical copies.

    Re-sent copies are expected and count once; differing rows under one id
    would otherwise become two kept rows, so the run stops before writing. Rows are
    compared by a 64-bit hash, so that only ids and hashes are shuffled.
    """
    keys = {"salary": "salary_id", "employee": "employee_id", "department": "department_id"}
    found = []
    for name, key in keys.items():
        if name not in tables:
            continue
        rows = tables[name].where(F.col(key).isNotNull())
        # The hash passes over nulls, so where they are is hashed, too.
        value = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
        n, first = rows.groupBy(key).agg(F.min(value).alias("least"), F.max(value).alias("most")) \
            .where("least <> most").agg(F.count("*"), F.min(key)).first()
        if n:
            found.append(f"{n} values of {name}.{key}, the smallest {first}")
    if found:
        raise ConflictingKeys("keys holding different rows: " + "; ".join(found))


def run_silver(spark: SparkSession, paths: LayerPaths, run_date: dt.date | None = None,
               bronze: dict[str, DataFrame] | None = None,
               check_keys: bool = True) -> SilverOutputs:
    """Clean, join and enrich bronze into the silver tables.

    Writes the keyed ``salary_enriched`` fact once (partitioned by year) and
    derives ``salary_silver`` from what was written, so the join and totals
    run once for every sink. Also writes the drop quarantine and ``silver_audit``
    (nulls per column of salary, rows before and after cleaning).
    Independent tables are written as concurrent jobs. ``bronze`` gives the
    bronze tables as frames instead of reading them from ``paths``. With
    ``check_keys`` the run first verifies that repeated ids are identical
    copies and raises :class:`ConflictingKeys` before writing anything if not. Without
    it, the caller has to know that they are.
    """
    day = resolve_run_date(run_date)
    if bronze is None:
        bronze = {name: read_layer(spark, paths.bronze(name)) for name in BRONZE_TABLES}
    audited = {name: df if set(AUDIT_COLUMNS) <= set(df.columns)
               else stamp_ingestion(df, SOURCE_LABELS[name], day) for name, df in bronze.items()}
    bronze = {name: df.drop(*AUDIT_COLUMNS) for name, df in bronze.items()}
    salary, employee, department = (bronze["salary"], bronze["employee"],
                                    bronze["department"])
    if check_keys:
        check_copies(bronze)

    # Copies of a payment are alike, so the time of record is not needed to tell payments apart.
    payments = drop_incomplete(salary).drop("recorded_at")

    def fact_and_silver():
        write_layer(salary_enriched(payments, employee, department),
                    paths.silver("salary_enriched"), partition_by=["year"])
        enriched = read_layer(spark, paths.silver("salary_enriched"))
        write_layer(salary_silver(enriched, day), paths.silver("salary_silver"))

    run_concurrently([
        fact_and_silver,
        lambda: write_layer(payment_quarantine(salary, employee, department),
                            paths.silver("payment_quarantine")),
        lambda: write_layer(cleaning_audit(audited), paths.silver("silver_audit")),
        lambda: write_layer(employee_silver(employee), paths.silver("employee_silver")),
        lambda: write_layer(department_silver(department), paths.silver("department_silver")),
    ])
    return SilverOutputs(spark, paths)


def run_gold(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """Build the gold reporting table from the written silver fact and read it back."""
    enriched = read_layer(spark, paths.silver("salary_enriched"))
    write_layer(salary_gold(enriched), paths.gold())
    return read_layer(spark, paths.gold())


def run_full(spark: SparkSession, sources: dict[str, DataFrame], paths: LayerPaths,
             run_date: dt.date | None = None) -> DataFrame:
    """Raw sources to bronze, silver and gold in one application with one run date."""
    day = resolve_run_date(run_date)
    run_bronze(spark, sources, paths, day)
    run_silver(spark, paths, day)
    return run_gold(spark, paths)


def export_table(spark: SparkSession, url: str, table: str, target: str,
                 options: dict | None = None, partition_column: str | None = None,
                 lower_bound: int | None = None, upper_bound: int | None = None,
                 num_partitions: int | None = None) -> DataFrame:
    """Copy a database table unchanged into a Parquet folder and read it back."""
    src = read_jdbc(spark, url, table, options, partition_column, lower_bound, upper_bound,
                    num_partitions)
    write_layer(src, target)
    return read_layer(spark, target)
