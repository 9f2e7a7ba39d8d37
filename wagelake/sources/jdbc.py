"""SQL database sources and sinks through Spark's JDBC data source.

Connection settings (URL, user, password, driver) come from the caller.
Reads split on a numeric column when given one with bounds, so a large
table is fetched by many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, options: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a whole database table, in parallel when a partition column is given.

    The bounds only decide how the range is split; rows outside them are
    still read by the first and last partitions.
    """
    if partition_column is not None and not num_partitions:
        raise ValueError("a partitioned read needs num_partitions")
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, options: dict | None = None,
               truncate: bool = True) -> None:
    """Replace a database table's rows with ``df``.

    With ``truncate`` the existing table is emptied and kept, so its declared
    column types and constraints survive; without it the table is dropped and
    recreated from the frame's schema.
    """
    writer = (df.write.format("jdbc").mode("overwrite").option("url", url)
              .option("dbtable", table).option("truncate", str(truncate).lower()))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def count_table(spark: SparkSession, url: str, table: str, options: dict | None = None
                ) -> int:
    """Rows a database table holds, counted by the database."""
    q = f"(SELECT COUNT(*) AS n FROM {table}) t"
    return int(read_jdbc(spark, url, q, options).first()[0])
