"""Keeping the silver fact current while payments, employees and departments stream in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wagelake.operators.cleaning import drop_incomplete
from wagelake.operators.enrich import salary_enriched
from wagelake.plans.incremental import refresh_enriched
from wagelake.schemas import DEPARTMENT, EMPLOYEE, SALARY
from wagelake.sources.files import finish_replacement, overwrite_partitions, write_layer
from wagelake.streaming.payments import run_stream

SCHEMAS = {"salary": SALARY, "employee": EMPLOYEE, "department": DEPARTMENT}


def keep_silver_current(spark: SparkSession, landing: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        processing_time: str | None = None) -> StreamingQuery:
    """Maintain the silver fact from three landing folders, whatever arrives first.

    ``landing`` holds the folders salary, employee and department. Each batch is
    stored below ``output``/arrivals. It brings up its own payments and all
    earlier ones whose employee or department it holds, and these are folded into
    ``output``/fact, which also corrects the totals of the payments there. The
    payments that wait are thus in a table, not in memory, and may wait for any
    time. Repeating a batch after a stop replaces its arrivals, finishes putting the
    fact's years in place and finds its payments published, so nothing is lost or doubled.
    """
    arrivals, fact, staging = (f"{output}/{name}" for name in ("arrivals", "fact", "staging"))
    kinds = []
    for name, schema in SCHEMAS.items():
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        rows = reader.parquet(f"{landing}/{name}")
        kinds.append(rows.select(F.lit(name).alias("kind"), F.struct(*rows.columns).alias(name)))
    arriving = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), kinds)
    stored_schema = arriving.withColumn("batch", F.lit(0).cast("long")).schema
    none = salary_enriched(*[spark.createDataFrame([], s) for s in SCHEMAS.values()])
    # Makes the folder of the fact where it is missing and else adds nothing.
    write_layer(none, fact, partition_by=["year"], mode="append")

    def fold_in(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        finish_replacement(session, staging, fact, ["year"])
        overwrite_partitions(batch.withColumn("batch", F.lit(batch_id).cast("long")), arrivals,
                             ["batch", "kind"])
        stored = session.read.schema(stored_schema).parquet(arrivals)
        new = F.col("batch") == batch_id

        def arrived(name: str, only=F.lit(True)) -> DataFrame:
            return stored.where((F.col("kind") == name) & only).select(f"{name}.*")

        # One pass over earlier payments finds those that either table's new rows name.
        # Incomplete ones are never published; without them, no null is joined.
        earlier = drop_incomplete(arrived("salary", ~new))
        for name in ("department", "employee"):
            ids = arrived(name, new).select(f"{name}_id").distinct()
            earlier = earlier.join(ids.withColumn(f"new_{name}", F.lit(True)), f"{name}_id", "left")
        named = earlier.where("new_department or new_employee").select(*SALARY.names)
        affected = arrived("salary", new).unionByName(named)
        published = session.read.schema(none.schema).parquet(fact)
        changed = refresh_enriched(published, affected, arrived("employee"),
                                   arrived("department"), f"{output}/staging-payments")
        write_layer(changed, staging)
        finish_replacement(session, staging, fact, ["year"])

    writer = arriving.writeStream.foreachBatch(fold_in).option("checkpointLocation", checkpoint)
    return run_stream(writer, processing_time)
