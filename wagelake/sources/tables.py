"""Loading the raw payroll tables from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("salary", "employee", "department", "payment_feed")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class PayrollTables:
    """The three raw tables the payroll jobs start from."""

    salary: DataFrame
    employee: DataFrame
    department: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"salary": self.salary, "employee": self.employee, "department": self.department}


def load_payroll(spark: SparkSession, data_dir: str) -> PayrollTables:
    return PayrollTables(
        salary=read_raw(spark, data_dir, "salary"),
        employee=read_raw(spark, data_dir, "employee"),
        department=read_raw(spark, data_dir, "department"),
    )
