"""Chat records of different layouts as canonical turns and as training text.

A record's layout is recognised by its fingerprint, a hash of those nested field
paths it fills that a layout needs; other fields don't matter. Each known
fingerprint selects a declarative mapping to turns (role, text). Records of
several layouts may share one table: each row fills the columns of its own
layout. Where several fit, the one with the most filled paths is taken, then the
one with the fewest missing.

In the formatted text, marks set off turns. Control strings inside texts are
escaped: a backslash is doubled and ``<|`` becomes ``<\\|``; ``unescape`` undoes
both. The loss mask has one run (skip, take) of characters per turn, counted
from the turn's opening mark; ``take`` covers the whole text of assistant turns.

Defined results: a NULL text or role is empty; a record that fills no known
layout has no turns and an empty text, and ``unrecognised`` lists it; turns with equal numbers are ordered by
role, then text, NULL first; repeated rows are repeated turns. Everything is
plain DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F, types as T

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """Field paths of a record layout, and how they become turns."""

    paths: tuple[str, ...]
    turns: str


#: Known record layouts. ``[]`` marks the elements of an array.
LAYOUTS = (
    Layout(("messages[].content", "messages[].role"), "transform(messages, m -> struct(m.role AS role, m.content AS text))"),
    Layout(("conversations[].from", "conversations[].value"),
           "transform(conversations, m -> struct(CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))"),
    Layout(("prompt", "response"), "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, response AS text))"),
    Layout(("completion", "prompt"), "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, completion AS text))"),
    Layout(("instruction", "output"), "array(struct('user' AS role, instruction AS text), struct('assistant' AS role, output AS text))"),
    Layout(("input", "instruction", "output"),
           "array(struct('user' AS role, concat_ws('\n\n', instruction, input) AS text), struct('assistant' AS role, output AS text))"),
)


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """Paths of all leaves of a type, sorted."""
    if isinstance(kind, T.StructType):
        return sorted(p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name))
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    return [path]


def fingerprint(paths: Column) -> Column:
    """Hash of a sorted array of field paths."""
    return F.xxhash64(F.array_join(paths, "\n"))


def _mapped_turns(records: DataFrame) -> Column:
    """The turns of each record, by the mapping that its layout's fingerprint selects; NULL without one."""
    columns = {f.name: field_paths(f.dataType, f.name) for f in records.schema.fields}
    held = {p for paths in columns.values() for p in paths}
    cases = []
    for layout in LAYOUTS:
        if held.issuperset(layout.paths):
            needed = {name: [p for p in paths if p in layout.paths] for name, paths in columns.items() if not set(layout.paths).isdisjoint(paths)}
            filled = F.array_sort(F.flatten(F.array(*[
                F.when(F.col(name).isNotNull(), F.array(*map(F.lit, paths))).otherwise(F.array().cast("array<string>")) for name, paths in needed.items()])))
            for size in range(1, len(needed) + 1):
                for names in combinations(needed, size):
                    paths = sorted(p for name in names for p in needed[name])
                    known = fingerprint(F.array(*map(F.lit, paths)))
                    cases.append((-len(paths), len(layout.paths) - len(paths), fingerprint(filled) == known, layout.turns))
    turns = F.lit(None).cast(TURNS)
    for _, _, fits, mapping in sorted(cases, key=lambda x: x[:2], reverse=True):
        turns = F.when(fits, F.expr(mapping).cast(TURNS)).otherwise(turns)
    return turns


def canonical_turns(records: DataFrame, into: str = "turns") -> DataFrame:
    """Add the turns of each record."""
    return records.withColumn(into, F.coalesce(_mapped_turns(records), F.array().cast(TURNS)))


def unrecognised(records: DataFrame) -> DataFrame:
    """Records that fill no known layout."""
    return records.where(_mapped_turns(records).isNull())


def gather_messages(rows: DataFrame) -> DataFrame:
    """One record (conv_id, messages) per conversation from a table with a row per turn."""
    message = F.struct("turn", "role", F.col("text").alias("content"))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))
            .select("conv_id", F.transform("messages", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"))).alias("messages")))


def escape(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def format_chats(records: DataFrame) -> DataFrame:
    """Add ``formatted``, the training text, and ``loss_mask``, one run of characters per turn."""
    turns = canonical_turns(records, "turns")
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(OPEN), _escape_role(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("text"),
        F.coalesce(t["role"] == "assistant", F.lit(False)).alias("learned")))
    return turns.withColumn("parts", parts).select(
        *records.columns,
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(CLOSE))), "").alias("formatted"),
        F.transform("parts", lambda p: F.struct(F.length(p["head"]).alias("skip"),
                                                F.when(p["learned"], F.length(p["text"])).otherwise(0).alias("take"))).alias("loss_mask"))


def _turn_texts(formatted: Column) -> Column:
    """The text of each turn from its opening mark up to the next one."""
    return F.transform(F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0), lambda p: F.concat(F.lit(OPEN), p))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before formatting."""
    def turn(part: Column) -> Column:
        body = part.substr(F.lit(len(OPEN) + 1), F.length(part))
        role = F.substring_index(body, "\n", 1)
        return F.struct(_unescape_role(role).alias("role"),
                        unescape(body.substr(F.length(role) + 2, F.length(body) - F.length(role) - 1 - len(CLOSE))).alias("text"))

    return F.transform(_turn_texts(formatted), turn)


def read_learned(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.zip_with(_turn_texts(formatted), loss_mask, lambda part, run: unescape(part.substr(run["skip"] + 1, run["take"]))), "")
