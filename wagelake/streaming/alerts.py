"""Alerts for employees who have had no pay for too long, raised as payments stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wagelake.sources.files import write_layer
from wagelake.streaming.payments import payment_stream, run_stream

ALERT_DAYS = 45
DAY_MS = 86_400_000
#: Pay dates in days since 1970, and the millisecond when each was first recorded.
#: The row without an employee holds the clock.
PAY_DATES = "employee_id bigint, pay_day int, recorded_ms bigint"


def missing_payment_alerts(spark: SparkSession, landing: str, employee: DataFrame, output: str,
                           checkpoint: str, alert_days: int = ALERT_DAYS,
                           max_files_per_trigger: int | None = None,
                           processing_time: str | None = None) -> StreamingQuery:
    """Append an alert for each employee without pay for ``alert_days`` after a pay date.

    The stream's clock is ``recorded_at``: files have to land in its order. An alert
    is due at 00:00 UTC ``alert_days`` after a pay date that was recorded before
    then, if no later pay date was. Every row moves the clock; only those with a
    pay date and a known employee can raise or prevent an alert. A row that lands
    late still counts where the clock has not yet reached the alert time of its pay date.

    Each batch keeps its pay dates and those still waiting in a table below
    ``checkpoint``, from which the next one goes on, so what is kept does not grow
    with history. Its alerts are in ``output``/batch=N. Repeating a batch after a stop
    replaces both, so no alert is lost or doubled.
    """
    known = employee.select("employee_id").where("employee_id is not null")
    alert_ms = (F.col("pay_day") + alert_days).cast("long") * DAY_MS

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Two folders in turn: the one that this batch reads stays as it is.
        before, after = (f"{checkpoint}/pay_dates/{n % 2}" for n in (batch_id - 1, batch_id))
        held = (session.read.schema(PAY_DATES).parquet(before) if batch_id
                else session.createDataFrame([], PAY_DATES))
        was = held.where("employee_id is null").agg(F.max("recorded_ms")).first()[0]
        read = batch.agg(F.max(F.unix_millis("recorded_at"))).first()[0]
        clock = max((ms for ms in (was, read) if ms is not None), default=None)
        rows = batch.select("employee_id", F.unix_date("salary_date").alias("pay_day"),
                            F.unix_millis("recorded_at").alias("recorded_ms"))
        # Earlier batches have decided on the dates whose time had come by their clock.
        waiting = rows.unionByName(held).where(
            F.col("employee_id").isNotNull() & (F.col("recorded_ms") < alert_ms)
            & (F.lit(True) if was is None else alert_ms > was))
        dates = waiting.groupBy("employee_id", "pay_day").agg(
            F.min("recorded_ms").alias("recorded_ms")).join(known, "employee_id", "left_semi")
        now = session.createDataFrame([(None, None, clock)], PAY_DATES)
        write_layer(dates.unionByName(now), after)

        later = Window.partitionBy("employee_id").orderBy(F.desc("pay_day")).rowsBetween(
            Window.unboundedPreceding, -1)
        due = session.read.schema(PAY_DATES).parquet(after).where("employee_id is not null") \
            .withColumn("next_ms", F.min("recorded_ms").over(later)).where(
            (alert_ms <= F.lit(clock)) & (F.col("next_ms").isNull() | (F.col("next_ms") >= alert_ms)))
        write_layer(due.select(
            "employee_id", F.date_from_unix_date("pay_day").alias("last_pay_date"),
            F.timestamp_millis(alert_ms).alias("alert_at")), f"{output}/batch={batch_id}")

    writer = payment_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(
        raise_alerts).option("checkpointLocation", checkpoint)
    return run_stream(writer, processing_time)


MISSING_PAYMENT_ALERTS_SQL = """
WITH paid AS (
  SELECT employee_id, salary_date, min(recorded_at) AS recorded_at,
         CAST(salary_date + 45 AS TIMESTAMP) AS alert_at
  FROM salary
  WHERE salary_date IS NOT NULL AND employee_id IN (SELECT employee_id FROM employee)
  GROUP BY employee_id, salary_date
)
SELECT employee_id, salary_date AS last_pay_date, alert_at
FROM paid AS p
WHERE recorded_at < alert_at AND alert_at <= (SELECT max(recorded_at) FROM salary)
  AND NOT EXISTS (SELECT 1 FROM paid AS l WHERE l.employee_id = p.employee_id
                  AND l.salary_date > p.salary_date AND l.recorded_at < p.alert_at)
"""
