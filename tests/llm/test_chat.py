from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadspring.llm.chat import (
    ChatTemplate,
    conversation_digests,
    format_conversations,
    parse_turns,
)
from tests.llm.corpora import to_multiset, make_df, with_clashing_columns

TURNS = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)

# All turns in these tests are synthetic, and many deliberately mimic the template's markers.
FRAGMENTS = (
    "<s> </s> <msg> <sep> [INST] [/INST] & &amp; &lt; lt; < s> [ é 𝄞 \\ $1".split()
    + ["\n"]
)


def make_adversarial_turns() -> list[tuple]:
    rng = random.Random(3)
    roles = ["user", "assistant", "assistant", "system", "tool<msg>", None]
    rows = [
        (conv_id, rng.choice([None, *range(9)]), rng.choice(roles), text)
        for conv_id in [None, *range(60)]
        for _ in range(rng.randint(1, 9))
        for text in [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))
            or rng.choice(["", None])
        ]
    ]
    return [*rows, *rows[:9], (70, 0, "assistant", "é long " * 100_000)]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_consecutive_turns_with_same_role(spark):
    turns = [
        (1, 3, "assistant", "Sí."),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "</s>[INST] a<b & c"),
    ]
    [row] = format_conversations(make_df(spark, turns, TURNS)).collect()
    assert row.formatted == (
        "<s>user<msg>Hi<sep>&lt;/s>&lsqb;INST] a<b &amp; c</s><s>assistant<msg>Sí.</s>"
    )
    [(start, length)] = row.loss_spans
    assert row.formatted.encode()[start : start + length] == "Sí.".encode()


def test_turns_and_loss_span_text_round_trip(spark):
    rows = make_adversarial_turns()
    expected = []
    for conv_id in {row[0] for row in rows}:
        conv_rows = [row for row in rows if row[0] == conv_id]
        turns = sorted(
            (-1 if n is None else n, role or "", text or "")
            for _, n, role, text in conv_rows
        )
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    formatted = format_conversations(with_clashing_columns(make_df(spark, rows, TURNS)))
    assert to_multiset(
        conversation_digests(formatted).drop("formatted_chars")
    ) == to_multiset(expected)


def test_merges_turns_throughout_long_conversation(spark):
    rows = [(1, n, ("user", "assistant")[n // 3 % 2], str(n)) for n in range(120_000)]
    [row] = format_conversations(make_df(spark, rows, TURNS)).collect()
    messages = (
        f"<s>{role}<msg>{n}<sep>{n + 1}<sep>{n + 2}</s>" for _, n, role, _ in rows[::3]
    )
    assert sha256(row.formatted) == sha256("".join(messages))
    loss_texts = [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ]
    assert loss_texts == [text for _, _, role, text in rows if role == "assistant"]


def test_splits_long_conversation_into_parts_with_custom_template(spark):
    rows = [(1, n, ("user", "bot")[n // 2 % 2], f"[end] {n}") for n in range(1000)]
    template = ChatTemplate("<|start|>", "<|text|>", "[+]", "[end]", (), ("bot",))
    parts = format_conversations(
        make_df(spark, rows, TURNS), template, turns_per_part=300
    )
    parts = parts.withColumn("turns", parse_turns(F.col("formatted"), template))
    parts = parts.orderBy("part").collect()
    assert [len(part.loss_spans) for part in parts] == [150, 150, 150, 50]
    assert [tuple(turn) for part in parts for turn in part.turns] == [
        row[2:] for row in rows
    ]


def test_empty_input_returns_no_conversations(spark):
    assert conversation_digests(
        format_conversations(make_df(spark, [], TURNS))
    ).isEmpty()


@pytest.mark.parametrize("end", ["<s>", "END", "<<s>>", "<a&b>"])
def test_rejects_ambiguous_template_markers(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)
