"""Data-quality profiles and constraint checks on the raw tables.

Each check is one distributed pass that returns its findings as a table;
nothing but the findings reaches the Spark driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.functions.columns import all_present, salary_band
from wagelake.operators.cleaning import distinct_rows
from wagelake.schemas import BAND_HIGH, BAND_LOW, TEXT_LIMIT


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each table, repeats counted."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ])


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls per column of one table, from a single aggregate pass, then unpivoted.

    Empty text, spaces and the text 'NULL' are values. A NaN is not a null.
    """
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    long = wide.unpivot(["__rows"], df.columns, "column_name", "null_count")
    return long.select(F.lit(table_name).alias("table_name"), "column_name", "null_count",
                       F.col("__rows").alias("row_count"))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls per column of every table, one row per table and column."""
    return _union([null_counts(df, name) for name, df in tables.items()])


def cleaning_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows before and after dropping rows with a null (or NaN) in any column."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("rows_before"),
               F.count_if(all_present(df)).alias("rows_after"))
        .select(F.lit(name).alias("table_name"), "rows_before", "rows_after")
        for name, df in tables.items()
    ])


def cleaning_audit(tables: dict[str, DataFrame], profiled: str = "salary") -> DataFrame:
    """Nulls per column of one table and rows before and after cleaning of all of them.

    One row per figure: (table_name, column_name, measure, value). Each table is
    read once, by one aggregate. Repeated rows count each time.
    """
    def figure(name, column, measure, value):
        return F.struct(F.lit(name).alias("table_name"),
                        F.lit(column).cast("string").alias("column_name"),
                        F.lit(measure).alias("measure"), F.col(value).alias("value"))

    frames = []
    for name, df in tables.items():
        columns = df.columns if name == profiled else []
        counted = df.agg(F.count(F.lit(1)).alias("before"),
                         F.count_if(all_present(df)).alias("after"),
                         *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in columns])
        frames.append(counted.select(F.inline(F.array(
            figure(name, None, "rows_before", "before"), figure(name, None, "rows_after", "after"),
            *[figure(name, c, "null_count", f"nulls_{c}") for c in columns]))))
    return _union(frames)


def duplicate_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values held by more than one row, per table; null keys are ignored."""
    return _union([
        df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
                "row_count")
        for name, (df, key) in tables.items()
    ])


def conflicting_copies(df: DataFrame, key: str) -> DataFrame:
    """Key values whose rows are not all identical: repeats that are not plain copies.

    Identical rows are counted first, so a key re-sent millions of times costs
    one row per task, and both steps are hash aggregates. Null keys are ignored.
    """
    versions = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(
        F.count(F.lit(1)).alias("__copies"))
    per_key = versions.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("__copies").alias("row_count"))
    return per_key.where(F.col("versions") > 1).select(key, "row_count")


def overlong_values(tables: dict[str, tuple[DataFrame, str, list[str]]],
                    limit: int = TEXT_LIMIT) -> DataFrame:
    """Text values longer than ``limit`` characters (Unicode code points, untrimmed).

    ``tables`` maps a table name to (frame, key column, text columns). Each
    source row and column reports once, however often the row was copied.
    """
    frames = []
    for name, (df, key, columns) in tables.items():
        for c in columns:
            hits = df.where(F.length(c) > limit).select(
                F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
                F.lit(c).alias("column_name"), F.col(c).alias("value"),
                F.length(c).cast("int").alias("char_length"))
            frames.append(hits)
    return distinct_rows(_union(frames))


def salary_band_table(salary: DataFrame, low=BAND_LOW, high=BAND_HIGH) -> DataFrame:
    """Each payment's amount and pay band; null amounts get a null band."""
    pay = distinct_rows(salary.select("salary_id", "salary_amount"))
    return pay.withColumn("salary_category", salary_band("salary_amount", low, high))


def keep_required(df: DataFrame, required: list[str]) -> DataFrame:
    """Rows with no null in the ``required`` columns; other gaps and repeats are kept."""
    return df.where(all_present(df, required))


# --- Reference SQL (DuckDB) over the raw tables, used by the tests --------

def _null_profile_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, count(*) AS row_count FROM {table}"
        for c in columns)


NULL_PROFILE_SQL = " UNION ALL ".join([
    _null_profile_sql("salary", ["salary_id", "employee_id", "department_id", "salary_amount",
                                 "salary_date", "recorded_at"]),
    _null_profile_sql("employee", ["employee_id", "employee_name", "job_title",
                                   "work_location"]),
    _null_profile_sql("department", ["department_id", "department_name"]),
    _null_profile_sql("payment_feed", ["file_name", "line_number", "received_at", "salary_id",
                                       "employee_id", "department_id", "salary_amount",
                                       "salary_date"]),
])

CLEANING_COUNTS_SQL = """
SELECT 'salary' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE salary_id IS NOT NULL AND employee_id IS NOT NULL
         AND department_id IS NOT NULL AND salary_amount IS NOT NULL AND salary_date IS NOT NULL
         AND recorded_at IS NOT NULL) AS rows_after
FROM salary
UNION ALL
SELECT 'employee', count(*), count(*) FILTER (WHERE employee_id IS NOT NULL
  AND employee_name IS NOT NULL AND job_title IS NOT NULL AND work_location IS NOT NULL)
FROM employee
UNION ALL
SELECT 'department', count(*), count(*) FILTER (WHERE department_id IS NOT NULL
  AND department_name IS NOT NULL)
FROM department
"""

DUPLICATE_KEYS_SQL = """
SELECT 'salary' AS table_name, salary_id AS key_value, count(*) AS row_count FROM salary
WHERE salary_id IS NOT NULL GROUP BY salary_id HAVING count(*) > 1
UNION ALL
SELECT 'employee', employee_id, count(*) FROM employee
WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1
"""

OVERLONG_VALUES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'employee' AS table_name, employee_id AS key_value, 'employee_name' AS column_name,
         employee_name AS value, CAST(length(employee_name) AS INTEGER) AS char_length
  FROM employee WHERE length(employee_name) > 50
  UNION ALL
  SELECT 'employee', employee_id, 'job_title', job_title, CAST(length(job_title) AS INTEGER)
  FROM employee WHERE length(job_title) > 50
  UNION ALL
  SELECT 'department', department_id, 'department_name', department_name,
         CAST(length(department_name) AS INTEGER)
  FROM department WHERE length(department_name) > 50
)
"""

SALARY_BAND_SQL = """
SELECT DISTINCT salary_id, salary_amount,
  CASE WHEN salary_amount IS NULL THEN NULL WHEN salary_amount < 30000 THEN 'Low'
       WHEN salary_amount <= 60000 THEN 'Medium' ELSE 'High' END AS salary_category
FROM salary
"""

NULL_ROWS_SQL = "SELECT * FROM salary WHERE salary_amount IS NULL"

DROP_MISSING_REQUIRED_SQL = """
SELECT * FROM employee
WHERE employee_id IS NOT NULL AND employee_name IS NOT NULL AND job_title IS NOT NULL
"""

BRONZE_ROW_COUNTS_SQL = """
SELECT 'salary' AS table_name, count(*) AS row_count FROM salary
UNION ALL SELECT 'employee', count(*) FROM employee
UNION ALL SELECT 'department', count(*) FROM department
"""

CONFLICTING_COPIES_SQL = """
SELECT 'salary' AS table_name, salary_id AS key_value, count(*) AS row_count FROM salary
WHERE salary_id IS NOT NULL GROUP BY salary_id HAVING count(DISTINCT salary) > 1
UNION ALL
SELECT 'employee', employee_id, count(*) FROM employee
WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(DISTINCT employee) > 1
UNION ALL
SELECT 'department', department_id, count(*) FROM department
WHERE department_id IS NOT NULL GROUP BY department_id HAVING count(DISTINCT department) > 1
"""

CLEANING_AUDIT_SQL = """
SELECT 'salary' AS table_name, column_name, 'null_count' AS measure, value FROM (
  UNPIVOT (SELECT count(*) - count(salary_id) AS salary_id,
                  count(*) - count(employee_id) AS employee_id,
                  count(*) - count(department_id) AS department_id,
                  count(*) - count(salary_amount) AS salary_amount,
                  count(*) - count(salary_date) AS salary_date,
                  count(*) - count(recorded_at) AS recorded_at,
                  CAST(0 AS BIGINT) AS ingestion_date, CAST(0 AS BIGINT) AS source_file
           FROM salary)
  ON COLUMNS(*) INTO NAME column_name VALUE value)
UNION ALL SELECT 'salary', NULL, 'rows_before', count(*) FROM salary
UNION ALL SELECT 'salary', NULL, 'rows_after', count(*) FROM salary WHERE salary_id IS NOT NULL
  AND employee_id IS NOT NULL AND department_id IS NOT NULL AND salary_amount IS NOT NULL
  AND salary_date IS NOT NULL AND recorded_at IS NOT NULL
UNION ALL SELECT 'employee', NULL, 'rows_before', count(*) FROM employee
UNION ALL SELECT 'employee', NULL, 'rows_after', count(*) FROM employee WHERE employee_id IS NOT NULL
  AND employee_name IS NOT NULL AND job_title IS NOT NULL AND work_location IS NOT NULL
UNION ALL SELECT 'department', NULL, 'rows_before', count(*) FROM department
UNION ALL SELECT 'department', NULL, 'rows_after', count(*) FROM department
WHERE department_id IS NOT NULL AND department_name IS NOT NULL
"""
