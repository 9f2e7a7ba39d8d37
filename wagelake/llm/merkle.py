"""A manifest of a dataset as a Merkle tree, with a proof for every record.

Records form one tree per group, in order of their key, and the roots of the
groups form one more tree. Neighbouring nodes are hashed into their parent,
``fanout`` at a time, until one is left. A record's proof holds what stands
beside it on every level, so that its hash alone shows whether it belongs to the
dataset.

Each tree is cut into blocks of equal size, aligned to the tree, so that a block
is a subtree of its own and no task sees more than one. Blocks then work in a
butterfly exchange: in every round those that differ in one digit of their number
swap the roots of their subtrees, and each hashes the common ancestor itself.
After the last round every block knows the root and all upper parts of its
proofs; nothing has to be sent down again.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagelake.llm.stored import stored

FANOUT = 2
#: Levels of the tree within one block: 4096 records at a fanout of 2.
BLOCK_LEVELS = 12

PROOF = "array<struct<before string, after string>>"
TREE, PLACE, SIZE, NODE = "__tree", "__place", "__size", "__node"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: each value with its length in bytes, ``-`` for null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text),
                          F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a record's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(
        F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the record up and from left to right."""
    return F.sha2(F.array_join(F.transform(
        proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their PLACE in their tree, from 0, and the tree's SIZE.

    Rows are dealt to partitions by range and stored with the partition's number.
    A place is then the rows of earlier partitions plus those before it in its own.
    """
    dealt = stored(rows.repartitionByRange(TREE, *order)
                   .withColumn("__part", F.spark_partition_id()), "ordered_records")
    # One row per tree and partition.
    counts = dealt.groupBy(TREE, "__part").count()
    earlier = Window.partitionBy(TREE).orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = stored(counts.select(
        TREE, "__part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before"),
        F.sum("count").over(Window.partitionBy(TREE)).alias(SIZE)), "tree_sizes")
    within = F.row_number().over(Window.partitionBy(TREE, "__part").orderBy(*order))
    return dealt.withColumn("__within", within).join(offsets, [TREE, "__part"]).withColumn(
        PLACE, F.col("__before") + F.col("__within") - 1).drop("__part", "__before", "__within")


def _exchanged(blocks: DataFrame, fanout: int) -> DataFrame:
    """Swap subtree roots until each block knows its tree's root: NODE and ``proof``.

    ``blocks`` holds TREE, PLACE, SIZE (the tree's blocks) and NODE, one row per
    block. In the round for ``step``, blocks hold roots of subtrees of ``step``
    blocks. A block's partners stand where it stands, in the subtrees beside its
    own; where the last subtree is too short for that, its last block answers.
    """
    state = stored(blocks.withColumn("proof", F.expr(f"cast(array() as {PROOF})")), "blocks")
    most = state.agg(F.max(SIZE)).first()[0] or 0
    step = 1
    while step < most:
        own = F.floor(F.col(PLACE) / step) % fanout
        start = F.col(PLACE) - F.col(PLACE) % step - own * step
        beside = F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(fanout - 1)), lambda k: F.struct(
                k.alias("digit"), (start + k * step).alias("start"))),
            lambda s: (s["digit"] != own) & (s["start"] < F.col(SIZE)))
        asked = state.select(TREE, PLACE, SIZE, F.explode(beside).alias("s")).select(
            TREE, F.col(PLACE).alias("__asks"), F.col("s.digit").alias("digit"),
            F.least(F.col("s.start") + F.col(PLACE) % step, F.col(SIZE) - 1).alias(PLACE))
        answers = asked.join(state.select(TREE, PLACE, NODE), [TREE, PLACE]).groupBy(
            TREE, F.col("__asks").alias(PLACE)).agg(
            F.sort_array(F.collect_list(F.struct("digit", NODE))).alias("__beside"))

        def joined(side) -> Column:
            return F.coalesce(F.array_join(F.transform(
                F.filter("__beside", side), lambda s: s[NODE]), ""), F.lit(""))

        before, after = joined(lambda s: s["digit"] < own), joined(lambda s: s["digit"] > own)
        # A tree that has come down to one node is done.
        working = F.col(SIZE) > step
        state = stored(state.join(answers, [TREE, PLACE], "left").select(
            TREE, PLACE, SIZE,
            F.when(working, F.sha2(F.concat(before, NODE, after), 256)).otherwise(F.col(NODE))
            .alias(NODE),
            F.when(working, F.concat("proof", F.array(F.struct(
                before.alias("before"), after.alias("after"))))).otherwise(F.col("proof"))
            .alias("proof")), "blocks")
        step *= fanout
    return state


def _levels(nodes: list[str], size: int, fanout: int) -> list[list[str]]:
    """The nodes of a block on each level up to its root; ``size`` is the whole tree's."""
    levels = [nodes]
    while size > 1 and len(levels) <= BLOCK_LEVELS:
        nodes = [sha256("".join(nodes[k:k + fanout]).encode()).hexdigest()
                 for k in range(0, len(nodes), fanout)]
        levels.append(nodes)
        size = -(-size // fanout)
    return levels


def manifest(records: DataFrame, group_col: str = "lang", order_col: str = "doc_id",
             leaf_col: str = "leaf", fanout: int = FANOUT) -> DataFrame:
    """``records`` with the root of their group, the root of all, and their proofs.

    Adds ``subroot``, ``root`` and ``proof`` (one entry per level: the digests
    before and after, joined), and replaces columns of these names. ``leaf_col``
    holds each record's digest. Records without a group form the first one, those
    without a key come first in their group, and records of equal keys are ordered
    by digest. Every row is a record, repeated ones too; no rows give no rows.
    """
    new = ["subroot", "root", "proof"]
    kept = [c for c in records.columns if c not in new]
    group = F.col(f"`{group_col}`").cast("string")
    leaves = _numbered(records.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias(TREE),
        F.col(f"`{order_col}`").alias("__order"), F.col(f"`{leaf_col}`").alias(NODE),
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("__record")), ["__order", NODE])
    block = fanout ** BLOCK_LEVELS
    leaves = stored(leaves.select(
        TREE, F.floor(F.col(PLACE) / block).alias("__block"), PLACE, SIZE, NODE, "__record"),
        "records")

    def subtree(table: pa.Table) -> tuple[pa.Table, list[list[str]]]:
        table = table.sort_by(PLACE)
        return table, _levels(table.column(NODE).to_pylist(), table.column(SIZE)[0].as_py(), fanout)

    def top(key, table):
        node = subtree(table)[1][-1][0]
        blocks = -(-table.column(SIZE)[0].as_py() // block)
        return pa.table({TREE: [key[0].as_py()], PLACE: [key[1].as_py()], SIZE: [blocks],
                         NODE: [node]})

    tops = _exchanged(leaves.select(TREE, "__block", PLACE, SIZE, NODE).groupBy(
        TREE, "__block").applyInArrow(
        top, f"{TREE} string, {PLACE} long, {SIZE} long, {NODE} string"), fanout)
    # The tree over the groups: each of its leaves is a block of its own.
    subroots = tops.where(F.col(PLACE) == 0).select(
        F.lit("").alias(TREE), F.col(TREE).alias("__group"), NODE)
    subroots = stored(_numbered(subroots, ["__group"]), "subroots")
    over = _exchanged(subroots.drop("__group"), fanout).select(
        PLACE, F.col(NODE).alias("root"), F.col("proof").alias("__over"))
    over = subroots.select(PLACE, F.col("__group").alias(TREE)).join(over, PLACE).drop(PLACE)
    uppers = tops.join(over, TREE).select(
        TREE, F.col(PLACE).alias("__block"), F.col(NODE).alias("subroot"), "root",
        F.concat("proof", "__over").alias("proof"))

    schema = T.StructType([
        T.StructField("__record", leaves.schema["__record"].dataType),
        *[uppers.schema[c] for c in new]])

    def proved(left: pa.Table, right: pa.Table) -> pa.Table:
        left, levels = subtree(left)
        upper = right.column("proof")[0].as_py()
        sides = [[{"before": "".join(nodes[k - k % fanout:k]),
                   "after": "".join(nodes[k + 1:k - k % fanout + fanout])}
                  for k in range(len(nodes))] for nodes in levels[:-1]]
        proofs = []
        for k in range(left.num_rows):
            own = []
            for side in sides:
                own.append(side[k])
                k //= fanout
            proofs.append(own + upper)
        return pa.table([left.column("__record"),
                         *[pa.array([right.column(c)[0].as_py()] * left.num_rows, pa.string())
                           for c in ("subroot", "root")],
                         pa.array(proofs, right.schema.field("proof").type)], names=schema.names)

    found = leaves.groupBy(TREE, "__block").cogroup(
        uppers.groupBy(TREE, "__block")).applyInArrow(proved, schema)
    return found.select(*[F.col("__record")[c].alias(c) for c in kept], *new)
