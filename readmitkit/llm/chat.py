"""Chat formatting: records of any known layout become turns, and turns become one training text.

Data sets keep chats as prompts with answers, as instructions or as lists of
messages, under different names.  A record's fingerprint is a hash of the
nested field paths that it fills, and picks the declared layout that says
which field is which turn.  Fields that no layout knows don't count.  A record
without a known layout keeps null for its turns, so that a layout can be added.

The formatted text marks where each turn begins and ends.  Control strings that
stand in a text themselves get a backslash behind their first character (one
more, if they have some), which is taken out again when the text is read back.

Null roles and texts count as empty ones, and a chat without turns gives an
empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Messages:
    """A layout that lists its turns in one field."""

    name: str
    column: str
    role: str
    text: str
    #: Roles that go by another name in this layout.
    roles: dict[str, str] = field(default_factory=dict)

    def path_sets(self) -> Iterator[list[str]]:
        yield [f"{self.column}[].{self.role}", f"{self.column}[].{self.text}"]

    def turns(self) -> Column:
        def role(name: Column) -> Column:
            found = name
            for theirs, ours in self.roles.items():
                found = F.when(name == theirs, ours).otherwise(found)
            return found

        return F.transform(self.column, lambda turn: F.struct(role(turn[self.role]).alias("role"),
                                                              turn[self.text].alias("text")))


@dataclass(frozen=True)
class Fields:
    """A layout with a field for each turn; optional ones can be missing."""

    name: str
    columns: dict[str, str]
    optional: tuple[str, ...] = ()

    def path_sets(self) -> Iterator[list[str]]:
        needed = [column for column in self.columns if column not in self.optional]
        for n in range(len(self.optional) + 1):
            for some in combinations(self.optional, n):
                yield [*needed, *some]

    def turns(self) -> Column:
        return F.filter(F.array(*(F.when(F.col(column).isNotNull(), F.struct(F.lit(role).alias("role"),
                                                                             F.col(column).alias("text")))
                                  for column, role in self.columns.items())), lambda turn: turn.isNotNull())


LAYOUTS = (
    Messages("messages", "messages", "role", "content"),
    Messages("speakers", "conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    Fields("prompt", {"system": "system", "prompt": "user", "completion": "assistant"}, ("system",)),
    Fields("instruction", {"instruction": "user", "input": "user", "output": "assistant"}, ("input",)),
)


def field_paths(name: str, kind: DataType) -> list[str]:
    """Paths of all fields inside a column; ``[]`` stands for the items of a list."""
    if isinstance(kind, ArrayType):
        return field_paths(name + "[]", kind.elementType)
    if isinstance(kind, StructType):
        return [path for inner in kind for path in field_paths(f"{name}.{inner.name}", inner.dataType)]
    return [name]


def fingerprint(records: DataFrame, layouts: tuple = LAYOUTS) -> Column:
    """Hash of the field paths that a record fills, of those that the layouts know."""
    known = {path for layout in layouts for paths in layout.path_sets() for path in paths}
    filled = []
    for column in sorted(records.schema, key=lambda column: column.name):
        paths = sorted(known.intersection(field_paths(column.name, column.dataType)))
        if paths:
            filled.append(F.when(F.col(column.name).isNotNull(), F.lit("\n".join(paths))))
    return F.xxhash64(F.concat_ws("\n", *filled))


def canonical_turns(records: DataFrame, id_column: str = "conv_id", layouts: tuple = LAYOUTS) -> DataFrame:
    """``(conv_id, layout, turns)`` of each record; layout and turns are null if no layout fits."""
    found, columns = fingerprint(records, layouts), set(records.columns)
    name = turns = F.lit(None)
    for layout in layouts:
        fitting = [sorted(paths) for paths in layout.path_sets()
                   if columns.issuperset(re.match(r"[^.[]*", path)[0] for path in paths)]
        if not fitting:
            continue
        if isinstance(layout, Fields):  # absent optional columns are null ones
            present = {column: role for column, role in layout.columns.items() if column in columns}
            layout = Fields(layout.name, present, layout.optional)
        fits = found.isin([F.xxhash64(F.lit("\n".join(paths))) for paths in fitting])
        name, turns = F.when(fits, layout.name).otherwise(name), F.when(fits, layout.turns()).otherwise(turns)
    return records.select(F.col(id_column).alias("conv_id"), name.cast("string").alias("layout"),
                          turns.cast(TURNS).alias("turns"))


def turns_of_rows(rows: DataFrame) -> DataFrame:
    """One row per conversation from a table with one row per turn.

    Turns are ordered by number (null first), then by role and text.
    """
    turns = F.array_sort(F.collect_list(F.struct(
        F.coalesce("turn", F.lit(-1 << 63)).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))))
    return rows.groupBy("conv_id").agg(F.transform(
        turns, lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text"))).alias("turns"))


@dataclass(frozen=True)
class Template:
    """How turns are marked in a text, and which strings may not occur inside one.

    Each control string starts with ``<`` or ``[`` and has none of these further on.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(r"([<\[])(\\*)(?=" + "|".join(re.escape(control[1:]) for control in self.controls) + ")")

    def escape(self, text: str) -> str:
        return self._control.sub(r"\1\\\2", text)

    def unescape(self, text: str) -> str:
        return self._control.sub(lambda found: found[1] + found[2][1:], text)

    def format(self, turns: list[dict], learned: str = "assistant") -> dict:
        """The text of a chat, and the stretches of it to learn: the texts of one role."""
        parts, spans, size = [], [], 0
        for turn in turns:
            role = (turn["role"] or "").replace("\\", "\\\\").replace("\n", "\\n")
            head, text = f"{self.start}{self.escape(role)}\n", self.escape(turn["text"] or "")
            if turn["role"] == learned:
                spans.append({"start": size + len(head), "stop": size + len(head) + len(text)})
            parts += [head, text, self.end, "\n"]
            size += len(head) + len(text) + len(self.end) + 1
        return {"text": "".join(parts), "loss": spans}

    def read(self, text: str) -> list[dict]:
        """The turns of a formatted text."""
        turns = []
        for part in text.split(f"{self.end}\n")[:-1]:
            role, _, said = part.removeprefix(self.start).partition("\n")
            role = re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], self.unescape(role))
            turns.append({"role": role, "text": self.unescape(said)})
        return turns


def formatted(turns: Column, template: Template = Template()) -> Column:
    """A struct of ``text`` and ``loss``, the spans of characters that count in training."""

    @F.arrow_udf("struct<text: string, loss: array<struct<start: long, stop: long>>>")
    def made(chats: pa.Array) -> pa.Array:
        return pa.array([template.format(chat or []) for chat in chats.to_pylist()], pa.struct([
            ("text", pa.string()),
            ("loss", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))]))

    return made(turns)


def read_back(chat: Column, template: Template = Template()) -> Column:
    """A struct of ``turns`` and ``learned``, the plain text under the loss spans, of a formatted chat."""

    @F.arrow_udf(f"struct<turns: {TURNS}, learned: string>")
    def found(chats: pa.Array) -> pa.Array:
        rows = [{"turns": template.read(chat["text"]),
                 "learned": "".join(template.unescape(chat["text"][span["start"]:span["stop"]])
                                    for span in chat["loss"])} for chat in chats.to_pylist()]
        return pa.array(rows, pa.struct([
            ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
            ("learned", pa.string())]))

    return found(chat)


def formatted_digests(records: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Format records of any layout, and describe by digests what can be read back from the texts."""
    chats = canonical_turns(records, id_column).select("conv_id", "layout", formatted(F.col("turns")).alias("chat"))
    rows = chats.select("conv_id", "layout", "chat", read_back(F.col("chat")).alias("read"))
    lines = F.transform("read.turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return rows.select(
        "conv_id", F.size("read.turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("read.learned").cast("long").alias("loss_chars"),
        F.sha2("read.learned", 256).alias("loss_sha256"),
        F.length("chat.text").cast("long").alias("formatted_chars"), "layout")
