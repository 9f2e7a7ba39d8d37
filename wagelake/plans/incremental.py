"""Incremental refresh of the silver fact with a batch of newly recorded payments.

Only the years the batch touches are read and rewritten, with the totals of their
payments. A batch whose payments are already stored changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wagelake.functions.columns import with_calendar
from wagelake.operators.cleaning import drop_incomplete
from wagelake.operators.enrich import (
    KEPT_COLUMNS,
    enriched_columns,
    kept_payments,
    with_period_totals,
)
from wagelake.schemas import BAND_HIGH, BAND_LOW, ENRICHED_COLUMNS
from wagelake.sources.files import finish_replacement, read_layer, write_layer


def refresh_enriched(stored: DataFrame, batch_salary: DataFrame, employee: DataFrame,
                     department: DataFrame, batch_path: str, low=BAND_LOW, high=BAND_HIGH
                     ) -> DataFrame:
    """The stored fact after folding in ``batch_salary``, as a full rebuild would give.

    Returns all rows of the batch's years (the partitions to rewrite). The batch's
    complete payments are written to ``batch_path`` first, which also tells their years.
    They get their names only once those already stored are gone.
    """
    written = Observation()
    dated = with_calendar(drop_incomplete(batch_salary)).observe(
        written, F.collect_set("year").alias("years"))
    write_layer(dated.select(*batch_salary.columns), batch_path)
    batch = read_layer(stored.sparkSession, batch_path)
    # A payment's copies have its pay date, so only the batch's years can hold them.
    # Naming the years keeps the scan of the fact to their partitions.
    in_years = stored.where(F.col("year").isin(written.get["years"])).select(*KEPT_COLUMNS)
    new = batch.join(in_years.select("salary_id"), "salary_id", "left_anti")
    rows = in_years.unionByName(kept_payments(new, employee, department))
    return enriched_columns(with_period_totals(rows.repartition("year", "employee_id")), low, high)


def apply_batch(spark: SparkSession, fact_path: str, batch_salary: DataFrame,
                employee: DataFrame, department: DataFrame, staging_path: str) -> DataFrame:
    """Fold a batch into the year-partitioned fact at ``fact_path`` and return the new fact.

    The touched years are computed into ``staging_path`` first (cutting the
    lineage back to the fact being replaced), then put in place year by year. A run
    that stopped in between is finished first, so running a batch again is safe.
    """
    finish_replacement(spark, staging_path, fact_path, ["year"])
    stored = read_layer(spark, fact_path)
    changed = refresh_enriched(stored, batch_salary, employee, department,
                               f"{staging_path}-payments")
    write_layer(changed, staging_path)
    finish_replacement(spark, staging_path, fact_path, ["year"])
    return read_layer(spark, fact_path).select(*ENRICHED_COLUMNS)
