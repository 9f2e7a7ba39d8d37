"""Structured Streaming jobs over payment files as they land.

Each job reads a landing folder of Parquet payment files as a stream and
keeps its progress in a checkpoint folder, so a stopped job restarts where
it left off: file sinks commit each micro-batch exactly once, and the state
of de-duplication and aggregation is restored from the checkpoint. Jobs run
with ``availableNow`` by default (process what has landed, then stop), which
suits scheduled runs; pass ``processing_time`` to keep one running.

De-duplication state holds every payment id seen, so it grows with the
number of distinct payments; the jobs use the RocksDB state store, which
keeps that state on local disk instead of the JVM heap, unless the session
names another provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wagelake.functions.columns import delay_days, money_total, with_calendar
from wagelake.operators.audit import LATE_AFTER_DAYS
from wagelake.schemas import SALARY, SOURCE_LABELS

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = \
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_disk_state(spark: SparkSession) -> None:
    if not spark.conf.get(STATE_PROVIDER_KEY, None):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def payment_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """The landing folder's payment files as a stream with the salary schema."""
    reader = spark.readStream.schema(SALARY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def run_stream(writer, processing_time: str | None) -> StreamingQuery:
    """Start a stream; without ``processing_time``, work through what has landed and stop."""
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def ingest_payments(spark: SparkSession, landing: str, bronze: str, checkpoint: str,
                    max_files_per_trigger: int | None = None,
                    processing_time: str | None = None) -> StreamingQuery:
    """Append every landed payment row to bronze salary with its audit columns.

    Repeated rows stay repeated; the file sink's commit log guarantees that
    each row is written once across stops and restarts.
    """
    rows = payment_stream(spark, landing, max_files_per_trigger).withColumns({
        "ingestion_date": F.current_date(),
        "source_file": F.lit(SOURCE_LABELS["salary"]),
    })
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", bronze))
    return run_stream(writer, processing_time)


def drop_resent_payments(spark: SparkSession, landing: str, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         processing_time: str | None = None) -> StreamingQuery:
    """Pass each payment id on at its first arrival and drop later copies, across restarts."""
    _use_disk_state(spark)
    rows = payment_stream(spark, landing, max_files_per_trigger).dropDuplicates(["salary_id"])
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    return run_stream(writer, processing_time)


def route_late_payments(spark: SparkSession, landing: str, queue: str, checkpoint: str,
                        late_after: int = LATE_AFTER_DAYS,
                        max_files_per_trigger: int | None = None,
                        processing_time: str | None = None) -> StreamingQuery:
    """Append payments recorded ``late_after`` or more days after their pay date to a queue.

    Late rows are selected before de-duplication, so the id state holds only
    routed payments; copies of a payment are identical and thus all late or
    all on time.
    """
    _use_disk_state(spark)
    rows = payment_stream(spark, landing, max_files_per_trigger) \
        .where(F.col("salary_date").isNotNull()) \
        .withColumn("delay_days", delay_days()) \
        .where(F.col("delay_days") >= late_after) \
        .dropDuplicates(["salary_id"]) \
        .select("salary_id", "department_id", "salary_date", "salary_amount", "recorded_at",
                "delay_days")
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", queue))
    return run_stream(writer, processing_time)


def department_month_totals(spark: SparkSession, landing: str, totals: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            processing_time: str | None = None) -> StreamingQuery:
    """Keep department-month payment totals current as payments land, late ones included.

    No watermark: a payment for any old month still updates its total. The
    result has one row per department and month, so each micro-batch
    rewrites the whole (small) totals table; a replayed batch rewrites the
    same table.
    """
    _use_disk_state(spark)
    rows = payment_stream(spark, landing, max_files_per_trigger).where(
        F.col("department_id").isNotNull() & F.col("salary_date").isNotNull()
        & F.col("salary_amount").isNotNull())
    first_arrivals = rows.dropDuplicates(["salary_id"])
    agg = with_calendar(first_arrivals).groupBy("department_id", "year", "month").agg(
        money_total().alias("total_salary"), F.count(F.lit(1)).alias("payment_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(totals)

    writer = (agg.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return run_stream(writer, processing_time)
