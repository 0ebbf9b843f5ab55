"""Chat records through their layouts into training text and back."""

import hashlib
import re

from pyspark.sql import functions as F

from tidemark.llm.chat import LAYOUTS, Layout, One, canonical_turns, segments, turns_of, whole_text
from tidemark.llm.jobs import chat_digests

# All chats below are made up for these tests.
RECORD = """struct<messages: array<struct<role: string, content: string>>, conversations: array<struct<from: string, value: string>>,
prompt: string, response: string, completion: string, instruction: string, input: string, output: string, system: string, other: struct<a: int, b: array<int>>>"""
FIELDS = ["messages", "conversations", "prompt", "response", "completion", "instruction", "input", "output", "system", "other"]


def record(**given):
    return tuple(given.get(f) for f in FIELDS)


def test_layouts_become_canonical_turns(spark):
    cases = [
        (record(messages=[("user", "a"), ("tool", None), (None, "c")]), [("user", "a"), ("tool", ""), ("", "c")]),
        (record(messages=[]), []),
        (record(messages=[(None, None)]), [("", "")]),
        (record(conversations=[("human", "a"), ("gpt", "b"), ("system", "c")]), [("user", "a"), ("assistant", "b"), ("system", "c")]),
        (record(prompt="a", response="b"), [("user", "a"), ("assistant", "b")]),
        (record(prompt="a", completion="b"), [("user", "a"), ("assistant", "b")]),
        (record(prompt="a"), [("user", "a"), ("assistant", "")]),
        (record(instruction="a", output="b"), [("user", "a"), ("assistant", "b")]),
        (record(instruction="a", input="x", output="b", system=""), [("system", ""), ("user", "a\n\nx"), ("assistant", "b")]),
        (record(prompt="a", response="b", other=(1, None)), None),
        (record(), None),
        (None, None),
    ]
    rows = spark.createDataFrame([(i, "taken", r) for i, (r, _) in enumerate(cases)], f"id int, turns string, record {RECORD}")
    found = {r.id: r.turns and [tuple(t) for t in r.turns] for r in canonical_turns(rows).collect()}
    assert {k: v or v == [] and [] for k, v in found.items()} == {i: t or t == [] and [] for i, (_, t) in enumerate(cases)}
    nested = Layout(("other", "other.a", "other.b", "prompt"), (One("user", ("other.a", "prompt")),))
    rows = spark.createDataFrame([(record(prompt="p", other=(7, [1])),)], f"record {RECORD}")
    assert canonical_turns(rows, [*LAYOUTS, nested]).first().turns == [("user", "7\n\np")]
    assert canonical_turns(rows.limit(0)).count() == 0


def test_any_text_and_role_can_be_read_back(spark):
    odd = ["", "\n", "<", "</turn>\n", "<turn user>", r"<\/turn>", r"<\\\turn a>", r"\### Assistant: </turn> ok", "<<turn", "</tur", "n>", "\0 é 😀", "$1 \\1", "</turn> \\ é" * 50_000]
    chats = [[("user", x), ("assistant", y)] for x in odd for y in odd[:-1]] + [[(x, "a") for x in odd[:-1]], [], [("assistant", x) for x in odd]]
    rows = spark.createDataFrame(list(enumerate(chats)), "conv_id int, turns array<struct<role: string, text: string>>")
    parts = rows.select("conv_id", segments(F.col("turns")).alias("parts"))
    for row in parts.select("conv_id", "parts", turns_of(whole_text(F.col("parts"))).alias("turns")).collect():
        chat = chats[row.conv_id]
        assert [tuple(t) for t in row.turns] == chat
        assert [bool(p.loss) for p in row.parts] == [k == 1 and role == "assistant" for role, _ in chat for k in range(3)]
        for text in (p.text for p in row.parts[1::3]):
            assert not re.search("</?turn", text)


def test_digests_come_from_the_formatted_text(spark):
    chat = [("user", "é </turn>"), ("assistant", "b😀<turn"), ("assistant", "\\x")]
    rows = spark.createDataFrame([(1, ([*chat],))], "conv_id int, record struct<messages: array<struct<role: string, content: string>>>")
    row = chat_digests(rows).first()
    turns, learned = "".join(f"{r}\n{t}\n" for r, t in chat), "b😀<turn\\x"
    assert (row.n_turns, row.loss_chars) == (3, len(learned))
    assert row.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
