"""Layouts of chat records, found by a fingerprint of their fields, and their canonical turns."""

from __future__ import annotations

import hashlib
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


class Layout(NamedTuple):
    """How a record holds its turns.

    ``turns`` lists (role, field) for records with one field for each turn; a role of the
    form ``=field`` is read from that field. ``each`` names an array of turns instead, whose
    elements have the fields that ``turns`` names. Fields in ``optional`` may be null, and
    a table may lack them if the layout has others.
    """

    turns: tuple[tuple[str, str], ...]
    each: str = ""
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        """The nested paths of all fields that the layout reads."""
        names = {f for role, field in self.turns for f in (field, role[1:] if role[0] == "=" else field)}
        return {f"{self.each}[].{n}" if self.each else n for n in names}

    def fits(self, present: set[str]) -> bool:
        """Whether a table with these field paths can hold records in this layout."""
        return (self.paths() - set(self.optional) or self.paths()) <= present


LAYOUTS = {
    "turn rows": Layout((("=role", "text"),), optional=("role", "text")),
    "messages": Layout((("=role", "content"),), each="messages"),
    "conversations": Layout((("=from", "value"),), each="conversations"),
    "prompt and completion": Layout((("user", "prompt"), ("assistant", "completion"))),
    "prompt and response": Layout((("user", "prompt"), ("assistant", "response")), optional=("response",)),
    "question and answer": Layout((("system", "context"), ("user", "question"), ("assistant", "answer")), optional=("context",)),
    "instruction": Layout((("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("system", "input")),
}
# Other names that sources give to the roles.
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(schema: DataType, prefix: str = "") -> set[str]:
    """Nested paths of all leaf fields; ``[]`` marks the step into an array."""
    if isinstance(schema, StructType):
        return {p for f in schema for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)}
    if isinstance(schema, ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    return {prefix}


def fingerprint(paths: set[str]) -> str:
    """A hash of field paths, whatever their order."""
    return hashlib.sha256(",".join(sorted(paths)).encode()).hexdigest()


def _fingerprints(layout: Layout) -> list[str]:
    """The fingerprints of records in this layout, with and without each optional field."""
    needed = layout.paths() - set(layout.optional)
    return [fingerprint(needed | set(some)) for n in range(len(layout.optional) + 1) for some in combinations(layout.optional, n)]


def _turns(layout: Layout, present: set[str]) -> Column:
    """A record's turns as an array of (part, role, text), from the fields that the table has."""

    def turn(part: Column, role: str, field: str, source) -> Column:
        name = source(role[1:]).cast("string") if role[0] == "=" else F.lit(role)
        return F.struct(part.cast("long").alias("part"), name.alias("role"), source(field).cast("string").alias("text"))

    if layout.each:
        ((role, field),) = layout.turns
        return F.transform(layout.each, lambda x, i: turn(i, role, field, lambda name: x[name]))
    own = F.array(*[turn(F.lit(i), role, field, F.col) for i, (role, field) in enumerate(layout.turns) if field in present])
    return own if len(layout.turns) == 1 else F.filter(own, lambda t: t["text"].isNotNull())


def canonical_turns(records: DataFrame, conv_id: str = "conv_id", turn: str | None = None) -> DataFrame:
    """(conv_id, turn, part, role, text): the turns of all records, whatever their layouts.

    Each record's fingerprint covers the fields that any known layout reads and that are not
    null in it, so one table may mix layouts. Other columns do not matter. ``turn`` names the
    column that orders the rows of a conversation in a table with one row for each turn.
    Usual other names of roles are made the same; a null role or text is empty. A record
    that fits no layout gives one turn with the role ``unknown`` and no text, so it can be
    found; so does one with an empty list of turns.
    """
    present = field_paths(records.schema)
    usable = {name: layout for name, layout in LAYOUTS.items() if layout.fits(present)}
    known = sorted(set().union(*[layout.paths() for layout in usable.values()]) & present)
    filled = [F.when(F.col(p.split("[]")[0]).isNotNull(), F.lit(p)) for p in known]
    mark = F.sha2(F.concat_ws(",", *filled), 256)
    turns = F.lit(None).cast("array<struct<part:bigint,role:string,text:string>>")
    for layout in reversed(usable.values()):
        turns = F.when(mark.isin(_fingerprints(layout)), _turns(layout, present)).otherwise(turns)
    order = F.col(turn).cast("long") if turn else F.lit(0).cast("long")
    rows = records.select(F.col(conv_id).alias("conv_id"), order.alias("turn"), F.explode_outer(turns).alias("found"))
    role = F.lower(F.coalesce("found.role", F.lit("")))
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    role = F.when(F.col("found").isNull(), F.lit("unknown")).otherwise(F.coalesce(names[role], F.col("found.role"), F.lit("")))
    return rows.select("conv_id", "turn", F.coalesce("found.part", F.lit(0)).alias("part"), role.alias("role"), F.coalesce("found.text", F.lit("")).alias("text"))
