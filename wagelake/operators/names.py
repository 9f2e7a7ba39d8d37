"""Name and title checks: namesakes and spellings that collide once normalised.

The Unicode normalisation runs as a pandas UDF over the distinct stored
spellings only, and the result is joined back by spelling, so the Python
work grows with the number of spellings, not with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.functions.text import normalized
from wagelake.operators.cleaning import distinct_rows


def with_normal_form(df: DataFrame, column: str, out: str, collapse_inner: bool) -> DataFrame:
    spellings = df.select(column).distinct()
    forms = spellings.select(column, normalized(column, collapse_inner).alias(out))
    return df.join(forms, column)


def namesake_employees(employee: DataFrame) -> DataFrame:
    """Names, as stored, that two or more employee ids hold, with those ids ascending."""
    pairs = distinct_rows(employee.where(F.col("employee_name").isNotNull())
                          .select("employee_name", "employee_id"))
    out = pairs.groupBy("employee_name").agg(
        F.count(F.lit(1)).alias("id_count"),
        F.sort_array(F.collect_list("employee_id")).alias("employee_ids"))
    return out.where(F.col("id_count") >= 2)


def department_name_conflicts(department: DataFrame) -> DataFrame:
    """Normalised department names (trimmed, NFC, lower case) shared by two or more ids."""
    named = department.where(F.col("department_name").isNotNull()).select(
        "department_id", "department_name")
    named = with_normal_form(named, "department_name", "normalized_name", False)
    out = named.groupBy("normalized_name").agg(
        F.count_distinct("department_id").alias("n"),
        F.sort_array(F.collect_set("department_id")).alias("department_ids"),
        F.sort_array(F.collect_set("department_name")).alias("names"))
    return out.where(F.col("n") >= 2).drop("n")


def job_title_variants(employee: DataFrame) -> DataFrame:
    """Normalised job titles stored in two or more spellings, with their employees.

    Titles are trimmed, inner white space collapsed, composed to NFC and
    lower-cased before comparison.
    """
    titled = distinct_rows(employee.where(F.col("job_title").isNotNull())
                           .select("job_title", "employee_id"))
    titled = with_normal_form(titled, "job_title", "normalized_title", True)
    out = titled.groupBy("normalized_title").agg(
        F.count_distinct("job_title").alias("variant_count"),
        F.sort_array(F.collect_set("job_title")).alias("variants"),
        F.count_distinct("employee_id").alias("employee_count"))
    return out.where(F.col("variant_count") >= 2)


# --- Reference SQL (DuckDB) over the raw tables, used by the tests --------

NAMESAKE_EMPLOYEES_SQL = """
WITH p AS (SELECT DISTINCT employee_name, employee_id FROM employee WHERE employee_name IS NOT NULL)
SELECT employee_name, count(*) AS id_count, list_sort(list(employee_id)) AS employee_ids
FROM p GROUP BY employee_name HAVING count(*) >= 2
"""

DEPARTMENT_NAME_CONFLICTS_SQL = """
WITH n AS (
  SELECT department_id, department_name, lower(nfc_normalize(trim(department_name))) AS k
  FROM department WHERE department_name IS NOT NULL
)
SELECT k AS normalized_name, list_sort(list(DISTINCT department_id)) AS department_ids,
       list_sort(list(DISTINCT department_name)) AS names
FROM n GROUP BY k HAVING count(DISTINCT department_id) >= 2
"""

JOB_TITLE_VARIANTS_SQL = """
WITH t AS (
  SELECT DISTINCT job_title, employee_id FROM employee WHERE job_title IS NOT NULL
), n AS (
  SELECT *, lower(nfc_normalize(regexp_replace(trim(job_title), '\\s+', ' ', 'g'))) AS k FROM t
)
SELECT k AS normalized_title, count(DISTINCT job_title) AS variant_count,
       list_sort(list(DISTINCT job_title)) AS variants,
       count(DISTINCT employee_id) AS employee_count
FROM n GROUP BY k HAVING count(DISTINCT job_title) >= 2
"""
