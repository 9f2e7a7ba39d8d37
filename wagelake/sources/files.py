"""File sources and sinks: CSV landing files, Parquet layers and folder listings."""

from __future__ import annotations

import sys

from collections.abc import Iterable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagelake.functions.parsing import parser_for
from wagelake.sources.streams import list_folder, open_stream


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table folder written by :func:`write_layer`."""
    return spark.read.parquet(path)


def write_layer(df: DataFrame, path: str, partition_by: Iterable[str] = (),
                mode: str = "overwrite") -> None:
    """Replace a Parquet table folder with ``df``; a rerun replaces rather than appends."""
    writer = df.write.mode(mode)
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of a Parquet table that ``df`` has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists and the job that wrote it finished."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def finish_replacement(spark: SparkSession, staging: str, path: str,
                       partition_by: list[str]) -> None:
    """Replace the partitions of the table at ``path`` for which ``staging`` has rows.

    A partition is deleted before its new files arrive, so a stop in between leaves
    a table without it. Callers therefore call this before they read the table, too:
    what an earlier run had staged is put in place again. Nothing is
    left to do once ``staging`` has been emptied, which comes last.
    """
    if not is_complete(spark, staging):
        return
    staged = read_layer(spark, staging)
    if staged.isEmpty():
        return
    overwrite_partitions(staged, path, partition_by)
    write_layer(spark.createDataFrame([], staged.schema), staging)


MANIFEST = "path string, size_bytes bigint, modified_at timestamp"
#: Folders among which the listing of a layer is divided.
LISTED_APART = 64


def _listed(batches):
    """The files of each folder: all below it, or only those right inside it."""
    import pyarrow as pa

    for batch in batches:
        for path, deep in zip(*(column.to_pylist() for column in batch.columns)):
            files = [f for f in list_folder(path, deep) if not f.is_folder
                     and not f.path.rsplit("/", 1)[-1].startswith((".", "_"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f.path for f in files], pa.string()),
                 pa.array([f.size for f in files], pa.int64()),
                 pa.array([f.modified for f in files], pa.timestamp("us", "UTC"))],
                names=["path", "size_bytes", "modified_at"])


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` at any depth: path, size in bytes and modification time.

    Files whose own name starts with '.' or '_' are left out; folders may have any
    name. No content is read. The first levels are looked through until there are
    enough folders, whose files are then listed by as many tasks.
    """
    around, below = [], [folder]
    while below and len(below) < LISTED_APART:
        around += below
        below = [f.path for parent in below for f in list_folder(parent) if f.is_folder]
    folders = [(path, False) for path in around] + [(path, True) for path in below]
    rows = spark.createDataFrame(folders, "path string, deep boolean")
    return rows.repartition(min(len(folders), LISTED_APART)).mapInArrow(_listed, MANIFEST)


def _first_lines(batches):
    """Read only the first line of each listed file (a few kilobytes each)."""
    import pandas as pd

    for pdf in batches:
        headers = []
        for path in pdf["path"]:
            head = b""
            with open_stream(path) as stream:
                while b"\n" not in head and (chunk := stream.read(65536)):
                    head += chunk
            headers.append(head.split(b"\n", 1)[0].decode("utf-8-sig").rstrip("\r"))
        yield pd.DataFrame({"file": pdf["file"], "header": headers})


def _header_layouts(spark: SparkSession, path: str) -> DataFrame:
    """The header line of each file below ``path``, without a byte-order mark: (file, header).

    Files are listed without reading content, and each task reads just the
    first line of its files, so the cost grows with the number of files,
    not with their size.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(path).select("path", F.col("_metadata.file_path").alias("file")))
    return files.mapInPandas(_first_lines, "file string, header string")


#: Stands for quoted empty text while Spark reads a file, since it takes empty text for null.
#: Private-use characters have no meaning in landed text.
EMPTY_TEXT = "\ue000"


def _text(column: Column) -> Column:
    return F.when(column == EMPTY_TEXT, "").otherwise(column)


def _has_text(schema: T.StructType) -> bool:
    return any(isinstance(f.dataType, T.StringType) for f in schema.fields)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             sep: str = ",", date_format: str = "yyyy-MM-dd",
             timestamp_format: str | None = None) -> DataFrame:
    """Read CSV files with a header line.

    An empty field is null and a quoted empty one is empty text. Only text can
    hold line breaks: files without a text column are split among many tasks,
    others are read by one task each.

    Without ``schema`` the types are inferred. With one, values bind to
    columns by the header's names, file by file, so files whose headers list
    the columns in different orders read the same. Values are read as text and
    then parsed strictly: text that does not fit a column's type, such as an
    amount with three decimals, is null in that column only. Text columns keep
    their text as it is. A column that some files lack is null there; one that
    no file has raises an error.
    """
    reader = (spark.read.option("header", "true").option("sep", sep).option("escape", '"')
              .option("emptyValue", EMPTY_TEXT).option("recursiveFileLookup", "true"))
    if schema is None:
        reader = reader.option("inferSchema", "true")
        rows = reader.csv(path)
        # A line break within a value would have left text on both of its lines.
        if not _has_text(rows.schema):
            return rows
        rows = reader.option("multiLine", "true").csv(path)
        return rows.select(*[_text(F.col(f"`{f.name}`")).alias(f.name) if isinstance(
            f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in rows.schema.fields])
    headers = _header_layouts(spark, path)
    # Distinct headers are few, whatever the number of files.
    layouts = {r.header: [n.strip().strip('"').lower() for n in r.header.split(sep)]
               for r in headers.select("header").distinct().collect() if r.header}
    if not layouts:
        return spark.createDataFrame([], schema)
    missing = [f.name for f in schema.fields
               if not any(f.name.lower() in names for names in layouts.values())]
    if missing:
        raise ValueError(f"no CSV file in {path} has the columns {', '.join(missing)}")
    width = max(map(len, layouts.values()))
    in_files = {name for names in layouts.values() for name in names}
    # Columns that are not asked for may hold text too.
    text = _has_text(schema) or bool(in_files - {f.name.lower() for f in schema.fields})
    rows = (reader.option("multiLine", str(text).lower())
            .schema(", ".join(f"_{i} string" for i in range(width))).csv(path))
    if len(layouts) > 1:
        rows = rows.select("*", F.col("_metadata.file_path").alias("file")).join(headers, "file")

    def value(field: T.StructField):
        found = F.lit(None).cast("string")
        for header, names in layouts.items():
            if field.name.lower() in names:
                column = F.col(f"_{names.index(field.name.lower())}")
                found = column if len(layouts) == 1 else F.when(
                    F.col("header") == header, column).otherwise(found)
        if isinstance(field.dataType, T.StringType):
            return _text(found)
        if isinstance(field.dataType, T.TimestampType) and timestamp_format:
            return F.try_to_timestamp(found, F.lit(timestamp_format))
        return parser_for(field.dataType, (date_format,))(found)

    return rows.select(*[value(f).alias(f.name) for f in schema.fields])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite",
              timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") -> None:
    """Write CSV files with a header line; text is kept as it is.

    Nulls are empty fields and empty text is a quoted empty one.
    """
    (df.write.mode(mode).option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampFormat", timestamp_format).option("dateFormat", "yyyy-MM-dd")
     .csv(path))


# Ship this module's task-side functions (the first-line reader) by value, so executors
# need only pyspark, pandas and pyarrow, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
