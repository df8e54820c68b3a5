"""Format conversations as training texts with a loss mask, using only Spark expressions.

The turns of a conversation are collected and sorted, consecutive turns with the same role are
merged into one message, and the messages are concatenated::

    <s>user<msg>Hello<sep>Anyone there?</s><s>assistant<msg>Yes.</s>

Markers inside a text or role are escaped, so they cannot inject a turn and ``parse_turns`` recovers
the input turns exactly.

A null text or role is treated as an empty string. Turns are ordered by ``turn``, nulls first, then
by role and text; duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
conversation. Other columns are ignored. Text is never truncated. Empty input gives empty output.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# This format ensures that markers cannot overlap and that escaping cannot create a new marker.
_MARKER_PATTERN = re.compile(r"<[^<>\[\]&]+>|\[[^<>\[\]&]+\]")
_ENTITIES = {"<": "&lt;", "[": "&lsqb;", "&": "&amp;"}
_BLOCK_LENGTH = 256


@dataclass(frozen=True)
class ChatTemplate:
    """The markers used to format a conversation.

    Attributes:
        start: Opens a message and is followed by its role.
        body: Separates the role from the message body.
        separator: Separates turns that were merged into one message.
        end: Closes a message.
        reserved: Additional special tokens of the tokenizer, which are escaped like the markers.
        trained_roles: Roles whose text contributes to the training loss.
    """

    start: str = "<s>"
    body: str = "<msg>"
    separator: str = "<sep>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        tokens = self.control_strings
        if len(set(tokens)) < len(tokens) or not all(
            map(_MARKER_PATTERN.fullmatch, tokens)
        ):
            raise ValueError(
                "control strings must differ and look like <name> or [name]"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return self.start, self.body, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Replace each ampersand, and the first character of each special token, with an entity."""
        for token in ("&", *self.control_strings):
            text = F.replace(text, F.lit(token), F.lit(_ENTITIES[token[0]] + token[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        for character, entity in _ENTITIES.items():
            text = F.replace(text, F.lit(entity), F.lit(character))
        return text


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Return one row per ``conv_id`` with its ``formatted`` text and ``loss_spans``.

    Each span gives the ``start`` and ``length``, in UTF-8 bytes, of one text to train on.

    A conversation must fit in a single row. For larger ones, set ``turns_per_part`` to split every
    conversation at multiples of that turn number, giving one row per ``part``, spread across tasks.
    """
    group_keys = [F.col("conv_id")]
    if turns_per_part:
        group_keys.append(F.floor(F.col("turn") / turns_per_part).alias("part"))
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", role, text)))
    return (
        turns.groupBy(*group_keys)
        .agg(sorted_turns.alias("turns"))
        .withColumn(
            "messages",
            F.flatten(
                F.transform(_chunk_array(F.col("turns")), _merge_consecutive_turns)
            ),
        )
        .withColumn("pieces", _pieces(F.col("messages"), template))
        .withColumn("formatted", F.array_join("pieces.text", ""))
        .withColumn("loss_spans", _compute_loss_spans(F.col("pieces")))
        .drop("turns", "messages", "pieces")
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each original turn."""

    def split(text: Column, marker: str) -> Column:
        return F.split(text, re.escape(marker))

    def parse_message(role_and_body: Column) -> Column:
        role = template.unescape(
            F.substr(role_and_body[0], F.lit(len(template.start) + 1))
        ).alias("role")
        texts = F.transform(
            split(role_and_body[1], template.separator), template.unescape
        )
        return F.transform(texts, lambda text: F.struct(role, text.alias("text")))

    messages = F.array_remove(split(formatted, template.end), "")
    role_body_pairs = F.transform(
        messages, lambda message: split(message, template.body)
    )
    return F.flatten(F.transform(role_body_pairs, parse_message))


def extract_trained_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the text of all loss spans, concatenated without a separator."""

    def extract_spans(encoded: Column) -> Column:
        segments = F.transform(
            spans, lambda span: F.substring(encoded, span.start + 1, span.length)
        )
        return F.transform(
            segments, lambda segment: template.unescape(segment.cast("string"))
        )

    # Wrap the text in a single-element array so it is encoded once instead of once per span.
    return F.array_join(
        F.transform(F.array(formatted.cast("binary")), extract_spans)[0], ""
    )


def conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute counts and SHA-256 digests for auditing."""
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns(F.col("formatted"), template).alias("turns"),
        extract_trained_text(F.col("formatted"), F.col("loss_spans"), template).alias(
            "trained"
        ),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _chunk_array(items: Column) -> Column:
    """Split an array into small chunks, as ``aggregate`` copies its accumulator at each step."""
    starts = F.sequence(F.lit(1), F.size(items), F.lit(_BLOCK_LENGTH))
    return F.transform(starts, lambda start: F.slice(items, start, _BLOCK_LENGTH))


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, each with a ``role`` and its consecutive ``texts``."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        extended = last.withField("texts", F.array_append(last.texts, turn.text))
        merged = F.concat(F.slice(messages, 1, F.size(messages) - 1), F.array(extended))
        new_message = F.struct(
            turn.role.alias("role"), F.array(turn.text).alias("texts")
        )
        return F.when(last.role == turn.role, merged).otherwise(
            F.concat(messages, F.array(new_message))
        )

    empty_messages = F.array().cast("array<struct<role string, texts array<string>>>")
    return F.aggregate(turns, empty_messages, add_turn)


def _pieces(messages: Column, template: ChatTemplate) -> Column:
    """Render messages as ordered segments, each with its ``text`` and a ``trained`` flag."""

    def make_segment(text: Column, is_trained: Column) -> Column:
        return F.struct(text.alias("text"), is_trained.alias("trained"))

    def render_message(message: Column, message_index: Column) -> Column:
        # A message split across a chunk boundary is rendered as a single message.
        neighbours = F.get(messages, message_index - 1), F.get(
            messages, message_index + 1
        )
        is_start, is_end = (
            ~neighbour.role.eqNullSafe(message.role) for neighbour in neighbours
        )
        role = template.escape(message.role)
        header = F.concat(F.lit(template.start), role, F.lit(template.body))
        is_trained = message.role.isin(*template.trained_roles)

        def render_turn(text: Column, turn_index: Column) -> Column:
            prefix = F.when((turn_index == 0) & is_start, header).otherwise(
                template.separator
            )
            return F.array(
                make_segment(prefix, F.lit(False)),
                make_segment(template.escape(text), is_trained),
            )

        footer = make_segment(F.when(is_end, template.end).otherwise(""), F.lit(False))
        return F.concat(
            F.flatten(F.transform(message.texts, render_turn)), F.array(footer)
        )

    return F.flatten(F.transform(messages, render_message))


def _compute_loss_spans(segments: Column) -> Column:
    empty_spans = F.array().cast("array<struct<start int, length int>>")

    def make_state(start: Column, spans: Column) -> Column:
        return F.struct(start.alias("start"), spans.alias("spans"))

    def add_segment(acc: Column, segment: Column) -> Column:
        length = F.octet_length(segment.text)
        span = F.array(F.struct(acc.start.alias("start"), length.alias("length")))
        spans = F.when(segment.trained, F.concat(acc.spans, span)).otherwise(acc.spans)
        return make_state(acc.start + length, spans)

    def add_chunk(acc: Column, chunk: Column) -> Column:
        def append_spans(chunk_acc: Column) -> Column:
            return make_state(chunk_acc.start, F.concat(acc.spans, chunk_acc.spans))

        return F.aggregate(
            chunk, make_state(acc.start, empty_spans), add_segment, append_spans
        )

    return F.aggregate(
        _chunk_array(segments), make_state(F.lit(0), empty_spans), add_chunk
    ).spans
