"""Chat records of different layouts, formatted as one training text each.

A table's layout is recognised by its schema fingerprint: a hash of the nested field paths it has.
The fingerprint selects a declarative mapping to canonical turns, ``array<struct<role, text>>``.
The turns are then written with a template whose control strings mark turns. Control strings inside
roles and texts are escaped, and ``read_turns`` restores them exactly.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: Other names of the canonical roles.
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "model": "assistant",
              "bot": "assistant"}


@dataclass(frozen=True)
class Layout:
    """The field paths of a layout and the SQL expression that gives its turns.

    With ``by_row`` the table has one row per turn: the expression gives one turn, a struct that
    begins with what orders the turns, and rows with the same id make up a conversation.
    """

    name: str
    paths: tuple[str, ...]
    turns: str
    by_row: bool = False


LAYOUTS = (
    Layout("turn rows", ("turn", "role", "text"), "struct(turn, role, text)", by_row=True),
    Layout("messages", ("messages[].role", "messages[].content"),
           "transform(messages, m -> struct(m.role as role, m.content as text))"),
    Layout("from and value", ("conversations[].from", "conversations[].value"),
           "transform(conversations, m -> struct(m.`from` as role, m.value as text))"),
    Layout("instruction", ("instruction", "output"),
           "array(struct('user' as role, instruction as text),"
           " struct('assistant' as role, output as text))"),
    Layout("instruction with input", ("instruction", "input", "output"),
           "array(struct('user' as role, concat_ws('\\n', instruction, nullif(input, '')) as text),"
           " struct('assistant' as role, output as text))"),
    Layout("prompt and response", ("prompt", "response"),
           "array(struct('user' as role, prompt as text),"
           " struct('assistant' as role, response as text))"),
    Layout("prompt and completion", ("prompt", "completion"),
           "array(struct('user' as role, prompt as text),"
           " struct('assistant' as role, completion as text))"),
)


def field_paths(schema: T.DataType, prefix: str = "") -> set[str]:
    """Paths of the leaf fields, such as ``messages[].role``."""
    if isinstance(schema, T.StructType):
        start = f"{prefix}." if prefix else ""
        return set().union(*(field_paths(f.dataType, start + f.name) for f in schema.fields), set())
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    return {prefix}


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    """Hash of those paths that any layout knows; other columns do not change it."""
    known = {p for layout in LAYOUTS for p in layout.paths}
    return hashlib.sha256("\n".join(sorted(known & set(paths))).encode()).hexdigest()


MAPPINGS = {fingerprint(layout.paths): layout for layout in LAYOUTS}


def canonical_turns(records: DataFrame, id_column: str) -> DataFrame:
    """``id, turns`` of each conversation, with the mapping that the table's fingerprint selects.

    Null roles and texts become empty. A record whose list of messages is null has no turns. Rows of
    the same turn number are ordered by role and text. A table whose layout is unknown raises
    ``ValueError``. Further columns are ignored, whatever their names.
    """
    layout = MAPPINGS.get(fingerprint(field_paths(records.schema)))
    if layout is None:
        raise ValueError(f"no mapping for the fields {sorted(field_paths(records.schema))}")
    turns = F.expr(layout.turns)
    if layout.by_row:
        grouped = records.groupBy(F.col(id_column).alias("id")).agg(
            F.array_sort(F.collect_list(turns)).alias("turns"))
    else:
        grouped = records.select(F.col(id_column).alias("id"), turns.alias("turns"))
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])

    def canonical(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        return F.struct(F.coalesce(names[role], role).alias("role"),
                        F.coalesce(turn["text"], F.lit("")).alias("text"))

    none = F.array().cast("array<struct<role:string,text:string>>")
    return grouped.select("id", F.coalesce(F.transform("turns", canonical), none).alias("turns"))


def escape(text: Column) -> Column:
    """Every control string starts with ``<|``. A backslash goes between the two characters, one
    more where some stand there already, so that no text can hold a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_turns(conversations: DataFrame) -> DataFrame:
    """``id, formatted, segments`` of conversations with ``id`` and canonical ``turns``.

    ``segments`` is ``formatted`` in pieces, each with its ``loss`` flag: a model is trained to
    predict the pieces that are assistant texts and no others.
    """
    def pieces(turn: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT)).alias("text"),
                     F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"),
                     (turn["role"] == "assistant").alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))

    segments = F.flatten(F.transform("turns", pieces))
    return (conversations.select("id", segments.alias("segments"))
            .select("id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The canonical turns of a formatted text."""
    written = F.split(formatted, r"<\|turn\|>")
    written = F.slice(written, F.lit(2), F.greatest(F.size(written) - 1, F.lit(0)))

    def turn(piece: Column) -> Column:
        halves = F.split(piece, r"<\|text\|>", 2)
        text = F.substring(halves[1], F.lit(1), F.length(halves[1]) - len(END))
        return F.struct(unescape(halves[0]).alias("role"), unescape(text).alias("text"))

    return F.transform(written, turn)


def loss_text(segments: Column) -> Column:
    """The texts under the loss mask, unescaped and joined."""
    under = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(under, lambda s: unescape(s["text"])), "")
