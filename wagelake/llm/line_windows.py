"""Removing passages that repeat across documents, by windows of three lines.

Every three consecutive lines form a window. A window that occurs more than
once in the corpus keeps its first occurrence, in the order of document id and
line number; the lines that later occurrences cover are removed. Every removed
line therefore still stands in an earlier place.

A text of one or two lines is one window, filled up with marks for the text's
end. It equals only the windows of texts with the same lines and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelake.llm.stored import stored

WINDOW = 3


def line_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per window: (doc, line, last, key_a, key_b), ``line`` to ``last`` being its lines.

    The keys are two independent 64-bit hashes, which together make chance
    collisions negligible at any corpus size. Windows of blank lines only are
    left out, so that spacing never counts as a shared passage.
    """
    rows = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.split(text_col, "\n", -1).alias("lines"))
    # No line is null, so null marks the end of a text; hashes pass over it.
    following = [F.slice("lines", k + 1, F.greatest(F.size("lines") - (WINDOW - 1), F.lit(1)))
                 .alias(f"line{k}") for k in range(WINDOW)]
    parts = rows.select("doc", F.least(F.size("lines"), F.lit(WINDOW)).alias("n"),
                        F.posexplode(F.arrays_zip(*following)).alias("line", "w"))
    lines = [F.col(f"w.line{k}") for k in range(WINDOW)]
    return parts.where(F.trim(F.concat_ws("", *lines)) != "").select(
        "doc", "line", (F.col("line") + F.col("n") - 1).alias("last"),
        F.xxhash64(*lines).alias("key_a"), F.xxhash64(F.lit(WINDOW), *lines).alias("key_b"))


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The ranges of lines to remove: (doc, ranges array<struct<first, last>>), in order.

    The windows that repeat are counted with map-side combining and stored. The
    join that finds their occurrences then starts from two plain tables, so
    Spark broadcasts the stored one if it is small and else can split the
    windows that occur very often over many tasks.
    """
    windows = line_windows(docs, id_col, text_col)
    keys = ["key_a", "key_b"]
    repeated = stored(windows.groupBy(*keys)
                      .agg(F.min("doc").alias("first_doc"), F.count("*").alias("n"))
                      .where("n > 1").drop("n"), "repeated_windows")
    # Dealt by document, as all that follows; by key, one page copied often would fill one task.
    found = windows.join(repeated, keys).repartition("doc").withColumn(
        "first_line", F.min("line").over(Window.partitionBy(*keys, "doc")))
    # Where an occurrence overlaps the first one itself, the shared lines stay.
    in_first = F.col("doc") == F.col("first_doc")
    covers = found.where(~in_first | (F.col("line") > F.col("first_line"))).select(
        "doc", "last",
        F.when(in_first, F.greatest("line", F.col("first_line") + WINDOW))
        .otherwise(F.col("line")).alias("first"))

    by_doc = Window.partitionBy("doc").orderBy("first", "last")
    reach = F.max("last").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    apart = (F.col("first") > F.coalesce(reach, F.lit(-2)) + 1).cast("int")
    merged = (covers.withColumn("apart", apart)
              .withColumn("range_no", F.sum("apart").over(by_doc))
              .groupBy("doc", "range_no").agg(F.min("first").alias("first"),
                                              F.max("last").alias("last")))
    return merged.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        removed_col: str | None = None,
                        length_col: str | None = None) -> DataFrame:
    """``docs`` with the lines of repeated windows removed from their text.

    All rows and columns stay. ``removed_col`` adds the number of lines removed,
    in place of a column of that name. ``length_col`` names a column with the
    text's length, which follows the text where lines go.
    Null texts and rows with a null id are unchanged; a text whose lines all
    stand earlier becomes empty. A text of one or two lines loses them only if
    an earlier text consists of the same lines. Rows that
    share an id count as copies of one document and lose the same lines.
    """
    ranges = repeated_ranges(docs, id_col, text_col).select(
        F.col("doc").alias("__doc"), F.col("ranges").alias("__ranges"))
    joined = docs.join(ranges, F.col(id_col) == F.col("__doc"), "left")
    lines = F.split(text_col, "\n", -1)
    starts = F.concat(F.array(F.lit(0)), F.transform("__ranges", lambda r: r["last"] + 1))
    ends = F.concat(F.transform("__ranges", lambda r: r["first"]), F.array(F.size(lines)))
    kept = F.flatten(F.transform(
        F.arrays_zip(starts.alias("a"), ends.alias("b")),
        lambda s: F.slice(lines, s["a"] + 1, F.greatest(s["b"] - s["a"], F.lit(0)))))
    columns = [F.when(F.col("__ranges").isNull(), F.col(text_col))
               .otherwise(F.array_join(kept, "\n")).alias(c) if c == text_col else F.col(f"`{c}`")
               for c in docs.columns if c != removed_col]
    if removed_col:
        columns.append(F.coalesce(F.aggregate(
            "__ranges", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1),
            F.lit(0)).alias(removed_col))
    columns.append(F.col("__ranges").isNotNull().alias("__changed"))
    found = joined.select(*columns)
    if length_col:
        found = found.withColumn(length_col, F.when(
            F.col("__changed"), F.length(text_col).cast("long")).otherwise(F.col(length_col)))
    return found.drop("__changed")
