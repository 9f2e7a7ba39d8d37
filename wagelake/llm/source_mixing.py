"""Mixing documents of several sources to target weights, by Poisson replication.

To reach its target weight a source has to appear ``rate`` times as often as it
does. Each document is drawn a Poisson-distributed number of times with that
mean: a hash of its id and the seed, read as a uniform number, is looked up in
the inverse of the distribution. Documents are thus drawn independently of each
other and of how they are partitioned, and a rerun draws the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelake.llm.stored import stored


def uniform(*cols: Column | str) -> Column:
    """A hash of ``cols`` as a number from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def smoothed_weights(docs: DataFrame, source_col: str = "source", power: float = 0.5) -> DataFrame:
    """Weights (source, weight) that follow each source's size to ``power``.

    1 keeps the natural shares and 0 makes all sources equal; values between
    lift small sources without letting them dominate.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).count()
    return sizes.select("source", F.pow(F.col("count").cast("double"), F.lit(power)).alias("weight"))


def poisson_tables(rates: DataFrame) -> DataFrame:
    """The distribution function for each (source, rate): P(0), P(0 or 1), and so on, as ``steps``.

    It ends where what remains is below the resolution of :func:`uniform`.
    Terms are carried as logarithms, so that no rate underflows. They are rows
    until the end, so that a table takes time in proportion to its length.
    """
    length = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 40).cast("int")
    terms = rates.select("source", "rate", F.explode(F.sequence(F.lit(0), length)).alias("k"))
    upto = Window.partitionBy("source").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    term = F.when(F.col("k") == 0, -F.col("rate")).otherwise(F.log("rate") - F.log("k"))
    summed = terms.withColumn("log_p", F.sum(term).over(upto)).select(
        "source", "k", F.sum(F.exp("log_p")).over(upto).alias("step"))
    return summed.groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("k", "step")))["step"].alias("steps"))


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 0, size: float = 1.0,
                id_col: str = "doc_id", source_col: str = "source",
                copy_col: str | None = "copy") -> DataFrame:
    """Repeat and drop documents so that sources have their target weights, in random order.

    ``weights`` holds (source, weight), in any unit; a source without a positive
    weight gets no documents. ``size`` is the expected number of rows out for
    each row of a weighted source in. Documents without a source form a source
    of their own. ``copy_col`` names the number of each copy, from 0, and replaces
    a column of that name. Copies of
    a row with an equal id are drawn alike.

    The order is random over the whole table: rows are dealt to partitions by a
    random number and sorted by it there. No step gathers a source in one place.
    """
    names = docs.groupBy(F.col(source_col).alias("__source")).count()
    wanted = weights.where("weight > 0").groupBy(F.col("source").alias("__name")).agg(
        F.sum("weight").alias("weight"))
    sizes = stored(names.join(wanted, F.col("__source").eqNullSafe(F.col("__name"))).select(
        "__source", "count", F.col("weight").cast("double").alias("weight")), "source_sizes")
    rows, total = sizes.agg(F.sum("count"), F.sum("weight")).first()
    rate = F.lit(size * (rows or 0) / (total or 1.0)) * F.col("weight") / F.col("count")
    # A stored table of one row per source: Spark knows its size when it plans the join.
    rates = stored(poisson_tables(sizes.select(F.col("__source").alias("source"), rate.alias("rate")))
                   .select(F.col("source").alias("__source"), F.col("steps").alias("__steps")),
                   "source_rates")
    drawn = uniform(F.lit(seed), F.col(id_col))
    # The number of steps below the drawn number is its place among them.
    times = (F.array_position(F.sort_array(F.array_append("__steps", drawn)), drawn) - 1).cast("int")
    copies = docs.join(rates, F.col(source_col).eqNullSafe(F.col("__source"))).select(
        *[F.col(f"`{c}`") for c in docs.columns], times.alias("__times"))
    copies = copies.where("__times > 0").withColumn(
        "__copy", F.explode(F.sequence(F.lit(0), F.col("__times") - 1)))
    order = F.xxhash64(F.lit(seed + 1), F.col(id_col), "__copy")
    mixed = copies.withColumn("__order", order)
    mixed = mixed.repartition("__order").sortWithinPartitions("__order")
    return mixed.select(*[F.col(f"`{c}`") for c in docs.columns if c != copy_col],
                        *([F.col("__copy").alias(copy_col)] if copy_col else []))
