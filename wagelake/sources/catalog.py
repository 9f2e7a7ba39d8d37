"""Catalog tables for the published silver layer.

The silver tables are created once with fixed types and then loaded with
``insertInto(overwrite=True)``, which keeps the declared types on reload.
Text columns are ``STRING``: the 50-character limit of the source system is
reported by the overlong-values check rather than enforced by failing a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SILVER_DDL = {
    "salary_silver": """
        salary_id BIGINT, employee_name STRING, job_title STRING, department_name STRING,
        salary_amount DECIMAL(10,2), total_monthly_salary DECIMAL(10,2),
        yearly_salary DECIMAL(10,2), salary_category STRING, salary_date DATE,
        processed_date DATE""",
    "employee_silver": "employee_name STRING, job_title STRING",
    "department_silver": "department_name STRING",
}


def create_tables(spark: SparkSession, namespace: str = "silver_db",
                  location: str | None = None) -> None:
    """Create the silver namespace and its three typed Parquet tables if absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{where}")
    for name, columns in SILVER_DDL.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{name} ({columns}) USING parquet")


def load_table(df: DataFrame, table: str) -> None:
    """Replace a catalog table's rows, binding columns in the table's declared order."""
    spark = df.sparkSession
    order = spark.table(table).columns
    df.select(*order).write.insertInto(table, overwrite=True)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a catalog table."""
    return spark.table(table)
