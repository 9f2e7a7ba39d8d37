"""Repairing the turns of conversations with the cheapest edits.

A sound conversation is empty, or holds user and assistant in turn, from a user to
an assistant, with at most one system turn before them. Turns that are blank or
repeat an earlier one have to go. Other turns can stay, be given to the other
speaker or go, and empty turns can be put in between. Each edit has a cost; among the
cheapest repairs the one whose edits spell the first word in the alphabet is taken,
so that a rerun repairs alike.

Both wishes go into one whole number per repair. Its high digits hold the cost. The
low digits have a fixed width and hold the letters of the edits, the first letter
highest, with zeros behind the last one. The smaller number is then the better
repair, and the shortest path through turns and states of the conversation
is found by taking plain minima, from the last turn to the first.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = "\x20\x09\x0a\x0b\x0c\x0d"
#: Faults of a turn; the first one that applies counts.
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: Digits of the edits (delete, insert, keep, change the role), in the order of their letters.
LETTERS = " DIKR"
DIGIT = {letter: digit for digit, letter in enumerate(LETTERS)}
BITS = 3
COST = {"K": 0, "R": 2, "D": 3, "I": 2}
#: What a turn costs that stays although it breaks off.
TRUNCATED_COST = 1

#: States: nothing yet, after system, after user, after assistant; what each role leads to.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
STATES = range(4)
LEADS = {"s": {START: AFTER_SYSTEM},
         "u": {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_ASSISTANT: AFTER_USER},
         "a": {AFTER_USER: AFTER_ASSISTANT}}
#: The only state that a user or an assistant turn can lead to from each state.
NEXT = LEADS["u"] | LEADS["a"]
FOLLOWS = {("s", "u"), ("u", "a"), ("a", "u")}


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the best repair of turns given as (initial of the role, fault)."""
    # Never more than two turns in a row are worth inserting.
    width = BITS * (3 * len(turns) + 3)
    letters = (1 << width) - 1

    def edit(letter: str, rest: int, extra: int = 0) -> int:
        """The number of a repair that begins with this edit and goes on with ``rest``."""
        cost = (rest >> width) + COST[letter] + extra
        return cost << width | DIGIT[letter] << width - BITS | (rest & letters) >> BITS

    def with_inserted(values: list[int]) -> list[int]:
        for _ in range(2):
            values = [min(values[q], edit("I", values[NEXT[q]])) for q in STATES]
        return values

    never = (3 * len(turns) + 9) << width
    values = with_inserted([0, never, never, 0])
    for initial, fault in reversed(turns):
        options = [[edit("D", values[q])] for q in STATES]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            for q in STATES:
                options[q].append(edit("R", values[NEXT[q]], extra))
                if q in LEADS.get(initial, {}):
                    options[q].append(edit("K", values[LEADS[initial][q]], extra))
        values = with_inserted([min(o) for o in options])
    best = values[START]
    audit = ""
    for shift in range(width - BITS, -1, -BITS):
        digit = best >> shift & (1 << BITS) - 1
        if not digit:
            break
        audit += LETTERS[digit]
    return best >> width, audit


def repaired_order(initials: list[str], audit: str) -> list[tuple[int | None, str | None]]:
    """The turns after the edits: (place of the turn or None, new role or None for its own)."""
    found, state, place = [], START, 0
    for letter in audit:
        if letter in "IR":
            state = NEXT[state]
            role = "user" if state == AFTER_USER else "assistant"
            found.append((None if letter == "I" else place, role))
        elif letter == "K":
            state = LEADS[initials[place]][state]
            found.append((place, None))
        place += letter != "I"
    return found


def examined(turns: DataFrame) -> DataFrame:
    """(conv_id, place, turn, role, text, fault) for each row, places counting from 0.

    Rows of a conversation are in order of turn, those without one first; rows
    of the same turn in order of role and text. A null role or text counts as
    empty, and rows without a conv_id as one conversation.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = ["turn", "role", "text"]
    end = F.substring(F.rtrim(F.col("text"), F.lit(WHITE)), -1, 1)
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    placed = rows.withColumn("place", F.row_number().over(
        Window.partitionBy("conv_id").orderBy(*order)) - 1).withColumn("earlier", earlier)
    return placed.select("conv_id", "place", *order, F.when(end == "", BLANK).when(
        F.col("earlier") > 1, DUPLICATE).when(~end.isin(".", "!", "?"), TRUNCATED).alias("fault"))


PLAN = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "edited array<struct<place int, role string>>")


def repair_plans(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation of :func:`examined` rows, and how to repair it.

    Returns conv_id, gaps (turn numbers missing between the first and the last),
    the number of turns by fault, illegal (neighbours whose roles don't follow
    each other), cost, audit (the edits' letters: D, I, K, R) and edited, the
    turns after the repair. Texts stay where they are: a task sees a role's
    initial and a fault for each turn.
    """
    found = rows.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        F.sort_array(F.collect_list(F.struct(
            "place", F.substring("role", 1, 1).alias("initial"), "fault"))).alias("turns"))
    found = found.select("conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"),
                         F.col("turns.initial").alias("initials"), F.col("turns.fault").alias("faults"))
    places = pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())]))

    def run(batches):
        for batch in batches:
            out = []
            for initials, faults in zip(batch.column("initials").to_pylist(),
                                        batch.column("faults").to_pylist()):
                cost, audit = cheapest_edits(list(zip(initials, faults)))
                illegal = sum(pair not in FOLLOWS for pair in zip(initials, initials[1:]))
                out.append((*map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, audit,
                            [{"place": p, "role": r} for p, r in repaired_order(initials, audit)]))
            columns = list(zip(*out)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("gaps"),
                 *[pa.array(c, pa.int64()) for c in columns[:5]],
                 pa.array(columns[5], pa.string()), pa.array(columns[6], places)],
                names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                       "audit", "edited"])

    kind = found.schema["conv_id"].dataType.simpleString()
    return found.mapInArrow(run, f"conv_id {kind}, gaps long, {PLAN}")


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the repair: (conv_id, turn, role, text), turns counting from 0.

    Rows find their edits by conversation and place, so that a long conversation
    is spread over many tasks.
    """
    edits = plans.select(F.col("conv_id").alias("__conv"), F.posexplode("edited").alias("turn", "e"))
    found = edits.join(rows, F.col("__conv").eqNullSafe(F.col("conv_id"))
                       & (F.col("e.place") == F.col("place")), "left")
    return found.select(F.col("__conv").alias("conv_id"), edits["turn"],
                        F.coalesce("e.role", "role").alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, joined by line ends.

    Turns pass in order and only a running digest is kept, however long a
    conversation is.
    """
    lines = turns.select("conv_id", "turn", F.concat_ws(":", "role", "text").alias("line"))
    kind = lines.schema["conv_id"].dataType.simpleString()

    def run(batches):
        last, digest = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line")):
                if digest is None or conv != last:
                    if digest is not None:
                        done.append((last, digest.hexdigest()))
                    last, digest = conv, sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_buffer())
            yield _digest_rows(done, batch.schema.field("conv_id").type)
        if digest is not None:
            yield _digest_rows([(last, digest.hexdigest())], batch.schema.field("conv_id").type)

    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn").mapInArrow(
        run, f"conv_id {kind}, sha256 string")


def _digest_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind),
                                       pa.array([r[1] for r in rows], pa.string())],
                                      names=["conv_id", "sha256"])
