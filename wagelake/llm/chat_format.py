"""Turning conversations of several layouts into one text format with a loss mask.

Data sets name and nest the parts of a conversation differently. The paths of
the fields that a record fills, hashed together, tell its layout. A layout is
declared as a list of turns, so a new one needs no code.

In the output every turn reads ``<|turn|>role<|text|>text<|end|>``. Texts may hold
these marks themselves: a backslash is put inside each ``<|`` and before each
backslash, and reading removes it. The output comes in segments that say whether a
model is trained on them; their texts in a row are the formatted conversation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """How a record's fields become turns.

    Either ``turns`` pairs a role with the field that holds its text, or
    ``each`` names a list with the fields of role and text in it. ``roles``
    translates role names.
    """

    name: str
    turns: tuple[tuple[str, str], ...] = ()
    each: tuple[str, str, str] | None = None
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        if self.each:
            return sorted(f"{self.each[0]}[].{field}" for field in self.each[1:])
        return sorted(field for _, field in self.turns)


LAYOUTS = (
    Layout("prompt", turns=(("user", "prompt"), ("assistant", "completion"))),
    Layout("prompt with system", turns=(("system", "system"), ("user", "prompt"),
                                        ("assistant", "completion"))),
    Layout("instruction", turns=(("user", "instruction"), ("assistant", "output"))),
    Layout("messages", each=("messages", "role", "content")),
    Layout("from and value", each=("conversations", "from", "value"),
           roles=(("human", "user"), ("gpt", "assistant"))),
)


def field_paths(name: str, kind: T.DataType) -> list[str]:
    """The paths of all values in a column, ``[]`` marking lists."""
    if isinstance(kind, T.ArrayType):
        return field_paths(f"{name}[]", kind.elementType)
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f"{name}.{f.name}", f.dataType)]
    return [name]


def schema_fingerprint(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """A hash of the paths that a record fills, of those that any layout names.

    A column counts where it is not null. Columns and nested fields that no
    layout names don't matter, nor does a column of such a name but another shape.
    """
    known = {p for layout in layouts for p in layout.paths()}
    filled = []
    for field in sorted(records.schema.fields, key=lambda f: f.name):
        paths = sorted(known.intersection(field_paths(field.name, field.dataType)))
        if paths:
            filled.append(F.when(F.col(f"`{field.name}`").isNotNull(), "\n".join(paths)))
    return F.xxhash64(F.concat_ws("\n", *filled)) if filled else F.lit(0).cast("long")


def _turns(layout: Layout) -> Column:
    def turn(role: Column, text: Column) -> Column:
        return F.struct(F.coalesce(role.cast("string"), F.lit("")).alias("role"),
                        F.coalesce(text.cast("string"), F.lit("")).alias("text"))

    if not layout.each:
        return F.array(*[turn(F.lit(role), F.col(field)) for role, field in layout.turns])

    def named(role: Column) -> Column:
        found = role
        for theirs, ours in layout.roles:
            found = F.when(role == theirs, ours).otherwise(found)
        return found

    column, role, text = layout.each
    return F.transform(column, lambda t: turn(named(t[role]), t[text]))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout`` and ``turns`` array<struct<role, text>>.

    Null roles and texts become empty. A record whose fields fit no layout has
    null in both columns; it is kept. Columns of these two names are replaced.
    """
    available = {p for f in records.schema.fields for p in field_paths(f.name, f.dataType)}
    own = schema_fingerprint(records, layouts)
    name = F.lit(None).cast("string")
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        if available.issuperset(layout.paths()):
            fits = own == F.xxhash64(F.lit("\n".join(layout.paths())))
            name = F.when(fits, layout.name).otherwise(name)
            turns = F.when(fits, _turns(layout)).otherwise(turns)
    return records.withColumns({"layout": name, "turns": turns})


def escaped(text: Column) -> Column:
    """``text`` without any mark in it, reversibly."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def format_turns(turns: Column | str) -> Column:
    """The formatted conversation as segments array<struct<text, trained>>."""
    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    return F.flatten(F.transform(turns, lambda t: F.array(
        segment(F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)), F.lit(False)),
        segment(escaped(t["text"]), t["role"] == TRAINED_ROLE),
        segment(F.lit(END), F.lit(False)))))


def formatted_text(segments: Column | str) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column | str) -> Column:
    """What a model is trained on, as it was before formatting."""
    kept = F.filter(segments, lambda s: s["trained"])
    return unescaped(F.array_join(F.transform(kept, lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns array<struct<role, text>> of a formatted conversation."""
    parts = F.split(formatted, r"<\|end\|>", -1)

    def turn(part: Column) -> Column:
        halves = F.split(part, r"<\|text\|>", 2)
        return F.struct(unescaped(F.substring(halves[0], len(TURN) + 1, 1 << 30)).alias("role"),
                        unescaped(halves[1]).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)
