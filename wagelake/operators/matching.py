"""Finding names that differ by a few typing errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.operators.cleaning import distinct_rows
from wagelake.operators.names import with_normal_form

MAX_EDITS = 2


def close_pairs(names: DataFrame, column: str, max_edits: int = MAX_EDITS) -> DataFrame:
    """All pairs of different values at most ``max_edits`` edits apart: (a, b, edits), a before b.

    An edit inserts, deletes or replaces one code point. If a name is cut into
    one piece more than there may be edits, some piece is untouched by them and
    stands in the other name, moved by at most so many places. Pieces are thus join
    keys that miss no pair; only names that share one are compared in full.
    ``names`` holds distinct values.
    """
    pieces = max_edits + 1
    rows = names.where(F.col(column).isNotNull()).select(
        F.col(column).alias("name"), F.length(column).alias("size"))

    def cut(size, k):
        return F.floor(k * size / pieces).cast("int")

    # The shorter name of a pair gives the pieces and the longer one is searched for them.
    given = rows.select("name", "size", F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("k"))
    given = given.select(
        F.col("name").alias("short"), "size", "k", F.substring(
            "name", cut(F.col("size"), F.col("k")) + 1,
            cut(F.col("size"), F.col("k") + 1) - cut(F.col("size"), F.col("k"))).alias("piece"))
    searched = rows.select(
        F.col("name").alias("long"), F.col("size").alias("own"),
        F.explode(F.sequence(F.greatest(F.col("size") - max_edits, F.lit(0)), "size")).alias("size"))
    searched = searched.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("k"))
    start, end = cut(F.col("size"), F.col("k")), cut(F.col("size"), F.col("k") + 1)
    searched = searched.select("*", F.explode(F.sequence(
        F.greatest(start - max_edits, F.lit(0)),
        F.greatest(F.least(start + max_edits, F.col("own") - (end - start)), F.lit(0)))).alias("at"))
    searched = searched.select("long", "size", "k", F.substring(
        "long", F.col("at") + 1, end - start).alias("piece")).distinct()
    met = searched.join(given, ["size", "k", "piece"]).where("short <> long")
    close = met.withColumn("edits", F.levenshtein("short", "long", max_edits)).where("edits >= 0")
    return close.select(F.least("short", "long").alias("a"), F.greatest("short", "long").alias("b"),
                        "edits").distinct()


def misspelt_employees(employee: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs of employee names that may be one name misspelt, with the ids that hold them.

    Names are compared trimmed, with single spaces, in NFC and lower case.
    """
    named = distinct_rows(employee.where(F.col("employee_name").isNotNull())
                          .select("employee_name", "employee_id"))
    ids = with_normal_form(named, "employee_name", "name", True).groupBy("name").agg(
        F.sort_array(F.collect_set("employee_id")).alias("ids"))
    pairs = close_pairs(ids.select("name"), "name", max_edits)
    return pairs.join(ids.select(F.col("name").alias("a"), F.col("ids").alias("employee_ids")), "a") \
        .join(ids.select(F.col("name").alias("b"), F.col("ids").alias("similar_employee_ids")), "b") \
        .select(F.col("a").alias("name"), F.col("b").alias("similar_name"), "edits",
                "employee_ids", "similar_employee_ids")

