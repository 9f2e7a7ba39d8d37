"""Packing the many small files of streamed ingest into few large ones.

Readers know the bronze table by its name in the catalog. Packing writes a
complete copy beside the small files, compares the two, and then points the name
at the copy in one step. Until then every reader sees the small files, and after
it the large ones, so that a stop at any point leaves a table with each row once.
The small files go last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.streaming.payments import ingest_payments
from wagelake.workspace import run_folder

MAX_ROWS = 1_000_000


def packed_files(rows: int, max_rows: int) -> int:
    """How many files hold ``rows`` rows if none has more than ``max_rows``."""
    return max(1, -(-rows // max_rows))


def _content(df: DataFrame) -> tuple:
    """Number of rows and a sum of row hashes: equal for equal rows in any order."""
    row = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")
    return tuple(df.agg(F.count("*"), F.sum(row)).first())


class LandedPayments:
    """A bronze payment table that one job fills from a stream and then packs.

    All files lie in a new folder below the shared work folder. The job only ever
    removes files that it wrote there itself.
    """

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.table = spark, table
        self.folder = run_folder(spark, "bronze_salary")
        self.parts = [f"{self.folder}/landed"]

    def ingest(self, landing: str, max_files_per_trigger: int | None = None) -> None:
        """Append what has landed since the last call, and name the table if it is new."""
        ingest_payments(self.spark, landing, self.parts[0], f"{self.folder}/progress",
                        max_files_per_trigger)
        if not self.spark.catalog.tableExists(self.table):
            self.spark.catalog.createTable(self.table, self.parts[0], source="parquet")
        self.spark.catalog.refreshTable(self.table)

    def read(self) -> DataFrame:
        """The table as its readers see it, with the file that holds each row."""
        return self.spark.read.table(self.table).select(
            "*", F.col("_metadata.file_path").alias("file_name"))

    def pack(self, max_rows: int = MAX_ROWS) -> None:
        """Rewrite the table so that no file holds more than ``max_rows`` rows.

        Rows are dealt evenly, so that there are hardly more files than needed.
        """
        rows = self.spark.read.table(self.table)
        before = _content(rows)
        target = f"{self.folder}/packed-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
        self.parts.append(target)
        rows.repartition(packed_files(before[0], max_rows)).write.option(
            "maxRecordsPerFile", max_rows).parquet(target)
        if _content(self.spark.read.schema(rows.schema).parquet(target)) != before:
            raise RuntimeError(f"{target} does not hold the rows of {self.table}")
        self._switch(target)

    def _switch(self, target: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.table} SET LOCATION '{target}'")
        self.spark.catalog.refreshTable(self.table)

    def remove_replaced(self) -> None:
        """Delete the files that the table no longer names, once earlier readers are done."""
        described = self.spark.sql(f"DESCRIBE FORMATTED {self.table}")
        current = described.where("col_name = 'Location'").first()["data_type"]
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for part in [p for p in self.parts if not current.endswith(p.rsplit(":", 1)[-1])]:
            path = hadoop.Path(part)
            path.getFileSystem(conf).delete(path, True)
            self.parts.remove(part)
