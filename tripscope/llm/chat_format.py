"""Chat records of many layouts as training text, with the assistant's words marked for the loss.

A record's layout is told by the nested fields that it fills: their paths are
hashed, and the fingerprint selects a declarative mapping that takes the turns
from there. A new layout needs a new entry in ``LAYOUTS`` and no code. All of
it is built of Spark expressions.

Turns stand between marks in the formatted text. Whatever looks like a mark
inside a text gets a backslash, and one more if it has some already, so the
turns can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Layout(NamedTuple):
    """Where a kind of record keeps its turns.

    With ``turns``, each is a role and the fields whose texts make it up, a
    blank line between. With ``listed``, that field is an array of structs,
    which have the role in the field ``role`` and the text in ``text``. Fields
    in ``optional`` may be missing.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    listed: str = ""
    role: str = ""
    text: str = ""
    optional: tuple[str, ...] = ()

    def paths(self) -> list[str]:
        """The paths of the fields that the layout reads."""
        return [f"{self.listed}[].{x}" for x in (self.role, self.text)] if self.listed else [field for _, fields in self.turns for field in fields]

    def filled(self) -> list[list[str]]:
        """The sets of fields that a record of this layout may fill, each in order."""
        # Roles or texts that are null throughout leave no trace in a list.
        free = [*self.paths(), self.listed] if self.listed else list(self.optional)
        must = [self.listed] if self.listed else [p for p in self.paths() if p not in free]
        free = [p for p in free if p not in must]
        return [sorted([*must, *some]) for n in range(len(free) + 1) for some in combinations(free, n)]


LAYOUTS = (
    Layout("messages", listed="messages", role="role", text="content"),
    Layout("conversations", listed="conversations", role="from", text="value"),
    Layout("prompt and completion", (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))), optional=("system",)),
    Layout("prompt and response", (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=("system",)),
    Layout("instruction", (("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))), optional=("system", "input")),
    Layout("question and answer", (("user", ("question",)), ("assistant", ("answer",)))),
)
#: Other names that records give to the usual roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

#: The marks before and after the texts of the usual roles; other turns begin with their role between the first two marks of OTHER.
MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("[ROLE]", "[TEXT]", "[/TEXT]")
_NAMES = "(?:INST|/INST|ROLE|TEXT|/TEXT)]|/?s>"
LOOKS_LIKE_MARK = rf"([\[<])(\\*)({_NAMES})"
ESCAPED_MARK = rf"([\[<])\\(\\*)({_NAMES})"
#: Between two turns: after a text's last mark comes the first mark of the next turn.
NEXT_TURN = "(?=" + "|".join(re.escape(m) for m in (MARKS["user"][0], MARKS["assistant"][0], OTHER[0])) + ")"

TURNS = "array<struct<role: string, text: string>>"


def _has(name: str) -> Callable[[Column], Column]:
    return lambda x: x[name].isNotNull()


def _fields(schema: T.StructType) -> dict[str, Column]:
    """For each nested path of a table's fields, whether a record fills it."""
    found = {}
    for field in schema.fields:
        column = F.col(f"`{field.name}`")
        found[field.name] = column.isNotNull()
        if isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StructType):
            for inner in field.dataType.elementType.names:
                found[f"{field.name}[].{inner}"] = F.exists(column, _has(inner))
    return found


def fingerprint(schema: T.StructType, known: set[str]) -> Column:
    """A hash of the paths that a record fills, of those in ``known``."""
    there = _fields(schema)
    paths = [F.when(there[p], F.lit(p)) for p in sorted(known & there.keys())]
    return F.xxhash64(F.concat_ws("\n", *paths))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with the name of their layout and their turns, as columns ``layout`` and ``turns`` (role, text).

    Fields that no layout reads are ignored, so a record may have others. One
    whose fields fit no layout gets null in both columns. Null texts and roles
    are empty ones, and a null turn of a list is left out. Columns that are
    called ``layout`` or ``turns`` already are replaced. Each row is read by
    itself, so repeated rows and empty tables need no care.
    """
    schema = records.schema
    there = _fields(schema)
    usable = [x for x in layouts if all(p in there or p in x.optional for p in x.paths())]
    known = {p for x in layouts for p in (*x.paths(), x.listed) if p}
    found, name, turns = F.col("_fingerprint"), F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in reversed(usable):
        hashes = [F.xxhash64(F.lit("\n".join(paths))) for paths in layout.filled()]
        fits = F.coalesce(found.isin(hashes), F.lit(False))
        name = F.when(fits, F.lit(layout.name)).otherwise(name)
        turns = F.when(fits, _mapped(layout, there)).otherwise(turns)
    others = [F.col(f"`{c}`") for c in records.columns if c not in ("layout", "turns")]
    return records.withColumn("_fingerprint", fingerprint(schema, known)).select(*others, name.alias("layout"), turns.alias("turns"))


def _mapped(layout: Layout, there: dict[str, Column]) -> Column:
    """The turns of a record of one layout."""

    def turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), text.alias("text"))

    if layout.listed:
        names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])

        def listed(x: Column) -> Column:
            role = F.coalesce(x[layout.role].cast("string"), F.lit(""))
            return turn(F.coalesce(names[role], role), F.coalesce(x[layout.text].cast("string"), F.lit("")))

        return F.transform(F.filter(F.col(f"`{layout.listed}`"), lambda x: x.isNotNull()), listed)
    parts = []
    for role, fields in layout.turns:
        texts = [F.col(f"`{f}`").cast("string") for f in fields if f in there]
        if texts:
            filled = F.coalesce(*[F.when(t.isNotNull(), F.lit(True)) for t in texts], F.lit(False))
            parts.append(F.when(filled, turn(F.lit(role), F.concat_ws("\n\n", *texts))))
    return F.filter(F.array(*parts), lambda x: x.isNotNull())


def escaped(text: Column) -> Column:
    """``text`` without anything that could be taken for a mark."""
    return F.regexp_replace(text, F.lit(LOOKS_LIKE_MARK), F.lit(r"$1\\$2$3"))


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, F.lit(ESCAPED_MARK), F.lit("$1$2$3"))


def segments(turns: Column) -> Column:
    """The formatted text of ``turns`` in segments (text, loss); only what an assistant says has ``loss``.

    A model learns from the closing mark too where the caller wants it to; here the mask covers texts alone.
    """

    def segment(text: Column, loss: Column | None = None) -> Column:
        return F.struct(text.alias("text"), (F.lit(False) if loss is None else loss).alias("loss"))

    def marked(turn: Column) -> Column:
        role = turn["role"]
        before = F.concat(F.lit(OTHER[0]), escaped(role), F.lit(OTHER[1]))
        after = F.lit(OTHER[2])
        for name, (opening, closing) in MARKS.items():
            before, after = F.when(role == name, F.lit(opening)).otherwise(before), F.when(role == name, F.lit(closing)).otherwise(after)
        return F.array(segment(before), segment(escaped(turn["text"]), role == "assistant"), segment(after))

    return F.flatten(F.transform(turns, marked))


def joined(parts: Column) -> Column:
    """The formatted text of some segments."""
    return F.array_join(F.transform(parts, lambda s: s["text"]), "")


def loss_text(parts: Column) -> Column:
    """All text under the loss mask, as the assistant said it."""
    return F.array_join(F.transform(F.filter(parts, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text."""

    def between(whole: Column, opening: str, closing: str) -> Column:
        return whole.substr(F.lit(len(opening) + 1), F.length(whole) - len(opening) - len(closing))

    def read(whole: Column) -> Column:
        inner = between(whole, OTHER[0], OTHER[2])
        role, text = F.substring_index(inner, OTHER[1], 1), F.substring_index(inner, OTHER[1], -1)
        for name, marks in MARKS.items():
            here = whole.startswith(marks[0])
            role, text = F.when(here, F.lit(name)).otherwise(role), F.when(here, between(whole, *marks)).otherwise(text)
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.filter(F.split(formatted, NEXT_TURN), lambda x: x != ""), read)


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with their ``layout``, and the ``segments`` (text, loss) that make up their formatted text.

    Records of an unknown layout have null in both; a record without turns has no segments.
    """
    found = canonical_turns(records, layouts)
    return found.select(*[F.col(f"`{c}`") for c in found.columns if c not in ("turns", "segments")], segments(F.col("turns")).alias("segments"))


def as_records(rows: DataFrame) -> DataFrame:
    """One record for each conversation of a table with a row for each turn: conv_id, messages (role, content).

    Turns go by their number, and repeated ones by role and text. A
    conversation becomes one text, so its turns have to fit into one task.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("said")).select(
        "conv_id", F.transform("said", lambda x: F.struct(x["role"], x["content"])).alias("messages")
    )


def formatted_digests(rows: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: number and digest of its turns, and size and digest of the text under the loss mask.

    ``rows`` has a row for each turn (conv_id, turn, role, text).
    """
    formatted = format_chats(as_records(rows)).select("conv_id", "segments", joined(F.col("segments")).alias("formatted"))
    back = formatted.select("conv_id", F.length("formatted").alias("chars"), read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )
