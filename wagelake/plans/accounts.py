"""Jobs that keep the payroll accounts: the ledger, cost shares and yearly statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.operators.accounting import (
    CLOSE_DAYS,
    department_cost_allocation,
    ledger_entries,
    pay_statements,
)
from wagelake.operators.feed import merge_payments
from wagelake.operators.history import payment_version_history
from wagelake.sources.files import read_layer, write_layer

LEDGER = ("salary_id bigint, version int, entry string, employee_id bigint, department_id bigint, "
          "pay_month date, booking_month date, amount decimal(10,2)")
ENTRY_KEY = ["salary_id", "version", "entry"]


class AccountsDisagree(ValueError):
    """Raised when accounts do not add up, or when entries would have to be changed."""


def post_payments(spark: SparkSession, salary: DataFrame, conformed: DataFrame, ledger: str,
                  close_days: int = CLOSE_DAYS) -> DataFrame:
    """Add the entries of new payments and corrections to the ledger, and return all of it.

    Files are only ever added. Entries that the ledger holds are left out, so the
    same feed adds nothing twice, and a run that stopped halfway is completed by the
    next one. Should a version turn up that is older than one already posted, entries
    would have to change: the job then stops before it writes. ``close_days`` has to
    stay the same for a ledger.
    """
    write_layer(spark.createDataFrame([], LEDGER), ledger, mode="ignore")
    entries = ledger_entries(payment_version_history(salary, conformed), close_days)
    posted = spark.read.schema(LEDGER).parquet(ledger)
    changed = posted.subtract(entries)
    if not changed.isEmpty():
        raise AccountsDisagree(f"posted entries would change, such as {changed.first()}")
    write_layer(entries.join(posted.select(*ENTRY_KEY), ENTRY_KEY, "left_anti"), ledger,
                mode="append")
    out = read_layer(spark, ledger)
    off = unbalanced_payments(out, salary, conformed)
    if not off.isEmpty():
        raise AccountsDisagree(f"the ledger differs from the latest payments: {off.first()}")
    return out


def unbalanced_payments(ledger: DataFrame, salary: DataFrame, conformed: DataFrame) -> DataFrame:
    """Payments whose ledger entries don't add up to their latest version."""
    latest = merge_payments(salary, conformed).where(
        "department_id is not null and salary_amount is not null and salary_date is not null")
    both = ledger.select("salary_id", "amount").unionByName(
        latest.select("salary_id", (-F.col("salary_amount")).alias("amount")))
    return both.groupBy("salary_id").agg(F.sum("amount").alias("difference")).where(
        "difference <> 0")


def write_cost_allocation(spark: SparkSession, kept: DataFrame, assignment: DataFrame,
                          out: str) -> DataFrame:
    """Write the departments' shares of pay, check that they add up, and read them back."""
    write_layer(department_cost_allocation(kept, assignment), out)
    written = read_layer(spark, out)
    charged, allocated = written.agg(F.sum("charged_amount"), F.sum("allocated_amount")).first()
    if charged != allocated:
        raise AccountsDisagree(f"{charged} was charged, but {allocated} allocated")
    return written


def write_statements(spark: SparkSession, issued: DataFrame, corrected: DataFrame,
                     employee: DataFrame, out: str) -> DataFrame:
    """Write the yearly pay statements by year, replacing earlier ones, and read them back."""
    statements = pay_statements(issued, corrected, employee)
    write_layer(statements, out, partition_by=["year"])
    return read_layer(spark, out).select(*statements.columns)
