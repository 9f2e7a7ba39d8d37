"""Ready-to-run jobs over a folder of raw payroll tables.

Each function takes a Spark session and a folder holding ``salary``,
``employee``, ``department`` and ``payment_feed`` as Parquet tables, and
returns its report as a DataFrame. Jobs that write tables put them in a new
folder under the session's shared work folder (``spark.checkpoint.dir``)
unless given one.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.functions.columns import with_calendar
from wagelake.operators import (
    accounting,
    audit,
    difference,
    enrich,
    feed,
    history,
    matching,
    names,
    pay_levels,
    quality,
    reports,
    statistics,
    timeline,
    workforce,
)
from wagelake.operators.cleaning import (
    clean_departments,
    clean_employees,
    complete_payments,
)
from wagelake.operators.cleaning import drop_incomplete as complete_rows
from wagelake.operators.cleaning import null_rows as _null_rows
from wagelake.plans.accounts import post_payments, write_cost_allocation, write_statements
from wagelake.plans.corrections import run_corrected
from wagelake.plans.layers import (
    LayerPaths,
    resolve_run_date,
    run_bronze,
    run_full,
    run_silver,
)
from wagelake.sources.files import read_layer, write_layer
from wagelake.sources.tables import load_payroll, read_raw
from wagelake.workspace import run_folder


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_payroll(spark, data_dir)
    return enrich.kept_payments(t.salary, t.employee, t.department)


# --- silver ---------------------------------------------------------------

def salary_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_payroll(spark, data_dir)
    return enrich.salary_enriched(t.salary, t.employee, t.department)


def employee_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.employee_silver(read_raw(spark, data_dir, "employee"))


def department_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.department_silver(read_raw(spark, data_dir, "department"))


def total_salary_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.total_salary_value(_kept(spark, data_dir))


def salary_silver(spark: SparkSession, data_dir: str, run_date: dt.date | None = None
                  ) -> DataFrame:
    """The published silver payment rows, computed without writing."""
    t = load_payroll(spark, data_dir)
    return enrich.salary_silver(enrich.salary_enriched(t.salary, t.employee, t.department),
                                resolve_run_date(run_date))


# --- steps of the silver job, one at a time ----------------------------------

def parquet_scan(spark, data_dir):
    """A payment table read from its Parquet folder."""
    return read_layer(spark, f"{data_dir.rstrip('/')}/salary.parquet")


def parquet_overwrite(spark, data_dir):
    """Write the payment table twice to one folder; the second write replaces the first."""
    out = run_folder(spark, "parquet_overwrite")
    salary = read_raw(spark, data_dir, "salary")
    write_layer(salary, out)
    write_layer(salary, out)
    return read_layer(spark, out)


def audit_columns(spark, data_dir, run_date: dt.date | None = None):
    """Payments with the bronze audit columns."""
    return enrich.stamp_ingestion(read_raw(spark, data_dir, "salary"), "salary.csv",
                                  resolve_run_date(run_date))


def drop_incomplete(spark, data_dir):
    """Payments with no null in any column; repeats kept."""
    return complete_rows(read_raw(spark, data_dir, "salary"))


def employee_dimension(spark, data_dir):
    return clean_employees(read_raw(spark, data_dir, "employee"))


def department_dimension(spark, data_dir):
    return clean_departments(read_raw(spark, data_dir, "department"))


def calendar_columns(spark, data_dir):
    return with_calendar(read_raw(spark, data_dir, "salary"))


def join_employee(spark, data_dir):
    """Complete payments joined to clean employees; payments without one drop out."""
    t = load_payroll(spark, data_dir)
    return complete_payments(t.salary).join(clean_employees(t.employee), "employee_id")


def join_department(spark, data_dir):
    """Complete payments joined to named departments; payments without one drop out."""
    t = load_payroll(spark, data_dir)
    return complete_payments(t.salary).join(clean_departments(t.department), "department_id")


def attach_monthly_total(spark, data_dir):
    return enrich.attach_monthly_total(_kept(spark, data_dir))


def attach_yearly_total(spark, data_dir):
    return enrich.attach_yearly_total(_kept(spark, data_dir))


def attach_category(spark, data_dir):
    return enrich.attach_category(_kept(spark, data_dir))


def row_counts(spark, data_dir):
    return quality.row_counts(load_payroll(spark, data_dir).as_dict())


# --- gold reports -----------------------------------------------------------

def department_salary(spark, data_dir):
    return reports.department_salary(_kept(spark, data_dir))


def employee_salary(spark, data_dir):
    return reports.employee_salary(_kept(spark, data_dir))


def job_title_salary(spark, data_dir):
    return reports.job_title_salary(_kept(spark, data_dir))


def department_job_salary(spark, data_dir):
    return reports.department_job_salary(_kept(spark, data_dir))


def monthly_trend(spark, data_dir):
    return reports.monthly_trend(_kept(spark, data_dir))


def yearly_trend(spark, data_dir):
    return reports.yearly_trend(_kept(spark, data_dir))


def salary_distribution(spark, data_dir):
    return reports.salary_distribution(_kept(spark, data_dir))


def top_earners(spark, data_dir):
    return reports.top_earners(_kept(spark, data_dir))


def top_earners_by_department(spark, data_dir):
    return reports.top_earners_by_department(_kept(spark, data_dir))


def department_headcount(spark, data_dir):
    return reports.department_headcount(_kept(spark, data_dir))


def department_monthly_headcount(spark, data_dir):
    return reports.department_monthly_headcount(_kept(spark, data_dir))


def department_salary_share(spark, data_dir):
    return reports.department_salary_share(_kept(spark, data_dir))


def department_year_rollup(spark, data_dir):
    return reports.department_year_rollup(_kept(spark, data_dir))


def department_month_pivot(spark, data_dir):
    return reports.department_month_pivot(_kept(spark, data_dir))


def salary_gold(spark, data_dir, out: str | None = None):
    """The gold table computed from the raw tables, written to ``out`` and read back.

    Earlier contents of ``out`` are replaced; by default it is a new folder.
    """
    out = out or run_folder(spark, "salary_gold")
    write_layer(reports.salary_gold(_kept(spark, data_dir)), out)
    return read_layer(spark, out)


def silver_department_totals(spark, data_dir):
    return reports.silver_department_totals(_kept(spark, data_dir))


# --- time lines -------------------------------------------------------------

def monthly_salary(spark, data_dir):
    return timeline.monthly_salary(_kept(spark, data_dir))


def yearly_salary(spark, data_dir):
    return timeline.yearly_salary(_kept(spark, data_dir))


def month_over_month_change(spark, data_dir):
    return timeline.month_over_month_change(_kept(spark, data_dir))


def year_to_date_salary(spark, data_dir):
    return timeline.year_to_date_salary(_kept(spark, data_dir))


def employee_pay_span(spark, data_dir):
    return timeline.employee_pay_span(_kept(spark, data_dir))


def employee_department_moves(spark, data_dir):
    return timeline.employee_department_moves(_kept(spark, data_dir))


def missing_pay_months(spark, data_dir):
    return timeline.missing_pay_months(_kept(spark, data_dir))


def monthly_joiners_leavers(spark, data_dir):
    return timeline.monthly_joiners_leavers(_kept(spark, data_dir))


def employee_department_history(spark, data_dir):
    return history.employee_department_history(_kept(spark, data_dir))


# --- statistics ---------------------------------------------------------------

def job_title_pay_spread(spark, data_dir):
    return statistics.job_title_pay_spread(_kept(spark, data_dir))


def salary_median_by_title(spark, data_dir):
    return statistics.salary_median_by_title(_kept(spark, data_dir))


def approx_department_headcount(spark, data_dir):
    return statistics.approx_department_headcount(_kept(spark, data_dir))


def approx_salary_percentiles(spark, data_dir):
    return statistics.approx_salary_percentiles(_kept(spark, data_dir))


def department_payroll_forecast(spark, data_dir):
    return statistics.department_payroll_forecast(_kept(spark, data_dir))


def payment_anomaly_score(spark, data_dir):
    return statistics.payment_anomaly_score(_kept(spark, data_dir))


def salary_band_clustering(spark, data_dir):
    return statistics.salary_band_clustering(_kept(spark, data_dir))


# --- audits of the raw tables ---------------------------------------------------

def employees_without_payment(spark, data_dir):
    t = load_payroll(spark, data_dir)
    return audit.employees_without_payment(t.employee, t.salary)


def orphan_payments(spark, data_dir):
    t = load_payroll(spark, data_dir)
    return audit.orphan_payments(t.salary, t.employee, t.department)


def payment_quarantine(spark, data_dir, out: str | None = None):
    """Payments dropped by the silver cleaning, written to ``out`` and read back.

    Earlier contents of ``out`` are replaced; by default it is a new folder.
    """
    t = load_payroll(spark, data_dir)
    out = out or run_folder(spark, "payment_quarantine")
    write_layer(audit.payment_quarantine(t.salary, t.employee, t.department), out)
    return read_layer(spark, out)


def late_payment_report(spark, data_dir):
    return audit.late_payment_report(read_raw(spark, data_dir, "salary"))


def late_payment_restatement(spark, data_dir):
    return audit.late_payment_restatement(read_raw(spark, data_dir, "salary"))


def payroll_reconciliation(spark, data_dir):
    t = load_payroll(spark, data_dir)
    return audit.payroll_reconciliation(
        t.salary, enrich.kept_payments(t.salary, t.employee, t.department))


def payment_department_check(spark, data_dir):
    return history.payment_department_check(
        _kept(spark, data_dir), read_raw(spark, data_dir, "department_assignment"))


def suspected_double_payments(spark, data_dir):
    return history.suspected_double_payments(_kept(spark, data_dir))


# --- quality checks -------------------------------------------------------------

def null_rows(spark, data_dir, table: str = "salary", column: str = "salary_amount"):
    return _null_rows(read_raw(spark, data_dir, table), column)


def null_profile(spark, data_dir):
    tables = {n: read_raw(spark, data_dir, n)
              for n in ("salary", "employee", "department", "payment_feed")}
    return quality.null_profile(tables)


def cleaning_counts(spark, data_dir):
    return quality.cleaning_counts(load_payroll(spark, data_dir).as_dict())


def drop_missing_required(spark, data_dir, table: str = "employee",
                          required: tuple[str, ...] = ("employee_id", "employee_name",
                                                       "job_title")):
    return quality.keep_required(read_raw(spark, data_dir, table), list(required))


def salary_band(spark, data_dir):
    return quality.salary_band_table(read_raw(spark, data_dir, "salary"))


def duplicate_keys(spark, data_dir):
    t = load_payroll(spark, data_dir)
    return quality.duplicate_keys({"salary": (t.salary, "salary_id"),
                                   "employee": (t.employee, "employee_id")})


def conflicting_copies(spark, data_dir):
    """Ids of payments, employees or departments holding rows that differ."""
    t = load_payroll(spark, data_dir)
    keys = {"salary": "salary_id", "employee": "employee_id", "department": "department_id"}
    parts = [quality.conflicting_copies(t.as_dict()[name], key).select(
        F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
        "row_count") for name, key in keys.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def overlong_values(spark, data_dir):
    t = load_payroll(spark, data_dir)
    return quality.overlong_values({
        "employee": (t.employee, "employee_id", ["employee_name", "job_title"]),
        "department": (t.department, "department_id", ["department_name"]),
    })


def namesake_employees(spark, data_dir):
    return names.namesake_employees(read_raw(spark, data_dir, "employee"))


def department_name_conflicts(spark, data_dir):
    return names.department_name_conflicts(read_raw(spark, data_dir, "department"))


def job_title_variants(spark, data_dir):
    return names.job_title_variants(read_raw(spark, data_dir, "employee"))


def misspelt_employees(spark, data_dir):
    """Pairs of employee names that differ by up to two typing errors."""
    return matching.misspelt_employees(read_raw(spark, data_dir, "employee"))


# --- workforce and pay levels -----------------------------------------------------

def headcount_any_period(spark, data_dir, out: str | None = None):
    """Employees paid in every span of months, from a summary stored in ``out``."""
    out = out or run_folder(spark, "pay_gaps")
    write_layer(workforce.pay_gaps(_kept(spark, data_dir)), out)
    return workforce.headcount_any_period(read_layer(spark, out))


def tenure_survival(spark, data_dir):
    return workforce.tenure_survival(_kept(spark, data_dir))


def department_flow_rank(spark, data_dir):
    return workforce.department_flow_rank(
        history.employee_department_history(_kept(spark, data_dir)))


def pay_level_changes(spark, data_dir):
    return pay_levels.pay_level_changes(_kept(spark, data_dir))


def explained_pay(spark, data_dir):
    return pay_levels.explained_pay(_kept(spark, data_dir))


def _corrected_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment table once the feed's corrections are merged into it."""
    salary = read_raw(spark, data_dir, "salary")
    conformed, _ = feed.conform_feed(read_raw(spark, data_dir, "payment_feed"))
    merged = feed.merge_payments(salary, conformed).withColumnRenamed("updated_at", "recorded_at")
    return merged.select(*salary.columns)


def layer_difference(spark, data_dir):
    """How the silver fact would change if the feed's corrections were merged."""
    t = load_payroll(spark, data_dir)
    return difference.layer_difference(
        enrich.salary_enriched(t.salary, t.employee, t.department),
        enrich.salary_enriched(_corrected_salary(spark, data_dir), t.employee, t.department))


# --- accounts -----------------------------------------------------------------------

def payroll_ledger(spark, data_dir, out: str | None = None):
    """Post all payments and their corrections to the ledger in ``out``."""
    conformed, _ = feed.conform_feed(read_raw(spark, data_dir, "payment_feed"))
    return post_payments(spark, read_raw(spark, data_dir, "salary"), conformed,
                         out or run_folder(spark, "payroll_ledger"))


def department_cost_allocation(spark, data_dir, out: str | None = None):
    """Monthly pay shared among the departments that employees were assigned to."""
    return write_cost_allocation(spark, _kept(spark, data_dir),
                                 read_raw(spark, data_dir, "department_assignment"),
                                 out or run_folder(spark, "cost_allocation"))


def annual_pay_statements(spark, data_dir, out: str | None = None):
    """Yearly pay statements, marked where the feed's corrections have changed them."""
    t = load_payroll(spark, data_dir)
    corrected = enrich.kept_payments(_corrected_salary(spark, data_dir), t.employee, t.department)
    return write_statements(spark, _kept(spark, data_dir), corrected, t.employee,
                            out or run_folder(spark, "pay_statements"))


def late_payment_accrual(spark, data_dir, closing_month: dt.date = accounting.CLOSING_MONTH):
    """Pay months as known at closing, as expected in the end, and as they came out."""
    return accounting.late_payment_accrual(read_raw(spark, data_dir, "salary"), closing_month)


def payroll_change_bridge(spark, data_dir):
    return accounting.payroll_change_bridge(_kept(spark, data_dir))


# --- payment feed ---------------------------------------------------------------

def payment_feed_conform(spark, data_dir, out_root: str | None = None):
    """Conform the feed, writing conformed rows and quarantined lines; return conformed."""
    root = out_root or run_folder(spark, "payment_feed_conform")
    conformed, rejected = feed.conform_feed(read_raw(spark, data_dir, "payment_feed"))
    write_layer(conformed, f"{root}/conformed")
    write_layer(rejected, f"{root}/quarantine")
    return read_layer(spark, f"{root}/conformed")


def feed_quarantine(spark, data_dir):
    """Feed lines that do not conform, with the first failing field and the raw values."""
    _, rejected = feed.conform_feed(read_raw(spark, data_dir, "payment_feed"))
    return rejected


def type_violations(spark, data_dir):
    return feed.type_violations(read_raw(spark, data_dir, "payment_feed"))


def feed_file_summary(spark, data_dir):
    return feed.feed_file_summary(read_raw(spark, data_dir, "payment_feed"))


def payment_correction_report(spark, data_dir):
    conformed, _ = feed.conform_feed(read_raw(spark, data_dir, "payment_feed"))
    return feed.payment_corrections(read_raw(spark, data_dir, "salary"), conformed)


def payment_upsert(spark, data_dir, out_root: str | None = None):
    """Merge the conformed feed into the payment table, write it and read it back."""
    root = out_root or run_folder(spark, "payment_upsert")
    conformed, _ = feed.conform_feed(read_raw(spark, data_dir, "payment_feed"))
    merged = feed.merge_payments(read_raw(spark, data_dir, "salary"), conformed)
    write_layer(merged, f"{root}/payments")
    return read_layer(spark, f"{root}/payments").select(*feed.MERGED_COLUMNS)


def payment_version_history(spark, data_dir, out: str | None = None):
    """Every version of every payment, written to ``out`` and read back."""
    out = out or run_folder(spark, "payment_version_history")
    conformed, _ = feed.conform_feed(read_raw(spark, data_dir, "payment_feed"))
    write_layer(history.payment_version_history(read_raw(spark, data_dir, "salary"), conformed),
                out)
    return read_layer(spark, out)


def corrected_payroll_run(spark, data_dir, out_root: str | None = None,
                          run_date: dt.date | None = None):
    """Merge the feed, rebuild silver and gold, and return the changed department months."""
    paths = LayerPaths(out_root or run_folder(spark, "corrected_lake"))
    return run_corrected(spark, load_payroll(spark, data_dir).as_dict(),
                         read_raw(spark, data_dir, "payment_feed"), paths, run_date)


# --- layer jobs -----------------------------------------------------------------

def bronze_ingest(spark, data_dir, out_root: str | None = None,
                  run_date: dt.date | None = None):
    """Land the three raw tables as bronze; return rows per table."""
    paths = LayerPaths(out_root or run_folder(spark, "payroll_lake"))
    return run_bronze(spark, load_payroll(spark, data_dir).as_dict(), paths, run_date)


def silver_build(spark, data_dir, out_root: str | None = None,
                 run_date: dt.date | None = None):
    """Treat the raw tables as bronze, build silver, and return the salary_silver rows."""
    paths = LayerPaths(out_root or run_folder(spark, "payroll_lake"))
    bronze = load_payroll(spark, data_dir).as_dict()
    return run_silver(spark, paths, run_date, bronze=bronze).salary_silver


def silver_audit(spark, data_dir, out_root: str | None = None,
                 run_date: dt.date | None = None):
    """Build silver from the raw tables and return the audit written beside it."""
    paths = LayerPaths(out_root or run_folder(spark, "payroll_lake"))
    bronze = load_payroll(spark, data_dir).as_dict()
    return run_silver(spark, paths, run_date, bronze=bronze).audit


def payroll_full_run(spark, data_dir, out_root: str | None = None,
                     run_date: dt.date | None = None):
    """Raw tables to bronze, silver and gold; return the gold table."""
    paths = LayerPaths(out_root or run_folder(spark, "payroll_lake"))
    return run_full(spark, load_payroll(spark, data_dir).as_dict(), paths, run_date)
