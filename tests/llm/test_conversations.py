"""Conversation operators against brute force, on small conversations made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from readmitkit.llm import chat
from readmitkit.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, depth int, turns array<struct<role: string, text: string>>"


def made_up_conversations() -> list[tuple]:
    """Some share beginnings, many are copies, one is long, some have no turns or missing texts."""
    rng = random.Random(3)
    rows = []
    for i in range(300):
        turns = [("user" if n % 2 == 0 else "assistant", rng.choice(["", "a", "bb", "é😀", None]))
                 for n in range(rng.choice([0, 1, 2, 3, 5]))]
        rows.append((i * 7 % 301, 0, turns))
    rows += [(1000 + i, 0, [("user", "hello"), (None, "x")]) for i in range(120)]
    rows += [(2000, 0, [("user", str(n)) for n in range(70)]), (2001, 0, [("user", str(n)) for n in range(50)]),
             (2002, 0, None), (2003, 0, [("user", str(n)) for n in range(70)]), (None, 0, [("user", "no id")]),
             (5, 0, [("user", "a")])]
    return rows


def brute_force(rows: list[tuple]) -> list[tuple]:
    paths = [(c, tuple((role or "", text or "") for role, text in turns or [])) for c, _, turns in rows if c is not None]
    members: dict[tuple, list[int]] = {}
    for c, path in paths:
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    ends: dict[tuple, list[int]] = {}
    for c, path in paths:
        ends.setdefault(path, []).append(c)
    children: dict[tuple, int] = {}
    for path in members:
        if path:
            children[path[:-1]] = children.get(path[:-1], 0) + 1
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for path, own in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(own) - 1) * len(path[-1][1]) if path else 0
    return [(min(own), len(path), min(members[path[:-1]]) if path else None, len(own), children.get(path, 0),
             leaves[path], saved[path],
             hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest())
            for path, own in members.items()]


@pytest.mark.parametrize("range_size", [60, 250_000])
def test_prefix_tree_against_brute_force(spark, range_size):
    rows = made_up_conversations()
    conversations = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = [tuple(row) for row in prefix_tree(conversations, range_size).collect()]
    assert collections.Counter(found) == collections.Counter(brute_force(rows))


def test_prefix_tree_of_nothing_and_of_empty_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
    root = prefix_tree(spark.createDataFrame([(3, 0, []), (2, 0, None)], SCHEMA)).collect()
    assert [tuple(row)[:7] for row in root] == [(2, 0, None, 2, 0, 1, 0)]
    assert root[0]["ends_sha256"] == hashlib.sha256(b"2,3").hexdigest()


def test_records_of_all_layouts_become_the_same_turns(spark):
    records = spark.createDataFrame(
        [(1, "hi", "ho", None, None, None, None, None, "s"), (2, None, None, "hi", "ho", None, None, None, None),
         (3, None, None, None, None, [("human", "hi"), ("gpt", "ho"), ("tool", None)], None, None, None),
         (4, None, None, None, None, None, [("user", "hi", 1), ("assistant", "ho", 2)], "ignored", None),
         (5, "hi", None, None, None, None, [("user", "hi", 1)], None, None), (6, *[None] * 8),
         (7, None, None, None, None, None, [], None, None)],
        "conv_id long, prompt string, completion string, instruction string, output string, "
        "conversations array<struct<from: string, value: string>>, "
        "messages array<struct<role: string, content: string, n: int>>, layout string, system string")
    found = {row["conv_id"]: (row["layout"], row["turns"] and [tuple(turn) for turn in row["turns"]])
             for row in chat.canonical_turns(records).collect()}
    pair = [("user", "hi"), ("assistant", "ho")]
    assert found == {1: ("prompt", [("system", "s"), *pair]), 2: ("instruction", pair),
                     3: ("speakers", [*pair, ("tool", None)]), 4: ("messages", pair), 5: (None, None), 6: (None, None),
                     7: ("messages", [])}


def test_chat_text_is_read_back_exactly(spark):
    rng = random.Random(4)
    parts = ["<|im_start|>", "<|im_end|>\n", "</s>", "[INST]", "[/INST]", "<", "[", "\\", "\n", "|im_end|>", "é😀", " ok"]
    chats = [[(rng.choice(["user", "assistant", "", "odd\nrole\\n<|im_end|>\n", None]),
               rng.choice([None, "", *("".join(rng.choices(parts, k=9)) for _ in range(6))]))
              for _ in range(rng.choice([0, 1, 2, 7]))] for _ in range(200)] + [None, [("assistant", "long " * 100_000)]]
    rows = spark.createDataFrame(list(enumerate(chats)), "conv_id long, messages array<struct<role: string, text: string>>")
    made = rows.select("conv_id", chat.formatted(F.col("messages")).alias("chat"))
    for row in made.select("conv_id", "chat", chat.read_back(F.col("chat")).alias("read")).collect():
        turns = [(role or "", text or "") for role, text in chats[row["conv_id"]] or []]
        assert [tuple(turn) for turn in row["read"]["turns"]] == turns
        assert row["read"]["learned"] == "".join(text for role, text in turns if role == "assistant")
        assert row["chat"]["text"].count("<|im_start|>") == len(turns)
        assert not any(control in row["chat"]["text"] for control in ("</s>", "[INST]", "[/INST]"))


def test_digests_describe_the_chats(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", "b"), (1, None, "system", None), (1, 0, "user", "</s>a"),
                                  (2, 0, None, "x")], "conv_id long, turn long, role string, text string")
    records = chat.turns_of_rows(rows).select("conv_id", F.expr(
        "transform(turns, t -> named_struct('role', t.role, 'content', t.text))").alias("messages"))
    found = {row["conv_id"]: row for row in chat.formatted_digests(records).collect()}
    said = "system\n\nuser\n</s>a\nassistant\nb\n"
    assert (found[1]["n_turns"], found[1]["loss_chars"]) == (3, 1)
    assert found[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert found[1]["loss_sha256"] == hashlib.sha256(b"b").hexdigest()
    assert (found[2]["n_turns"], found[2]["loss_chars"]) == (1, 0)
