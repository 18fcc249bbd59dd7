"""Chat formatting: compact a chat event log into final messages and render them as training text.

An event has ``conv_id``, a sequence number ``seq`` that orders the conversation's events, ``message_id``,
``kind``, ``role`` and ``text``. An optional ``choice`` distinguishes messages that share an id, such as
parallel responses. The kinds are:

* ``message``, ``edit`` and ``regenerate``: overwrite the message with the event's text;
* ``delta``: append the event's text to the message;
* ``delete``: remove the message, unless a later event overwrites it.

Only built-in Spark functions are used.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    split,
    split_part,
    struct,
    transform,
    when,
)

from erario.llm.columns import byte_slices, text_or_empty
from erario.operators.balance import broadcast_if_small
from erario.sources.scratch import materialize

EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

# Conversations with more events than this are split across tasks to avoid skew.
MAX_EVENTS_PER_TASK = 4096

# Turns in those conversations are first concatenated in chunks of this many sequence numbers.
_CHUNK_SIZE = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    In roles and texts, a backslash is escaped as ``\\0`` and the n-th control string as ``\\n``, where n
    is a digit. This prevents text from injecting a turn and keeps the escaping reversible.
    """

    turn_start: str = "<turn>"
    role_end: str = "<text>"
    turn_end: str = "</turn>"
    reserved: tuple[str, ...] = ("<|startoftext|>", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if len(self._controls) > 9 or not all(
            re.fullmatch(r"<[^<>\\]+>", control) for control in self._controls
        ):
            raise ValueError(
                "A template has at most nine control strings, each of the form <name>."
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def _escapes(self) -> list[tuple[Column, Column]]:
        return [
            (lit(raw), lit(f"\\{index}"))
            for index, raw in enumerate(("\\", *self._controls))
        ]

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in the text."""
        for raw, escaped in self._escapes():
            text = replace(text, raw, escaped)
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the original text by reversing ``escape``."""
        for raw, escaped in reversed(self._escapes()):
            text = replace(text, escaped, raw)
        return text


def turns_as_events(turns: DataFrame) -> DataFrame:
    """Convert each ``(conv_id, turn, role, text)`` row to a ``message`` event, without a shuffle.

    Every row becomes a separate turn, including duplicates. ``choice`` only makes rows unique: it is
    not used for partitioning or ordering, so a retried task can safely assign different values.
    """
    turn = col("turn")
    kind = lit("message").alias("kind")
    choice = monotonically_increasing_id().alias("choice")
    return turns.select(
        "conv_id",
        turn.alias("seq"),
        turn.alias("message_id"),
        kind,
        "role",
        "text",
        choice,
    )


def compact_events(events: DataFrame) -> DataFrame:
    """Compact an unordered event log into final messages ``(conv_id, message_id, choice, seq, role, text)``.

    A message keeps the ``seq`` of its first event and its latest non-null role, or an empty role if none.
    Events are deduplicated, and those with an unknown or null kind are ignored. Null text is treated as
    empty, a null ``seq`` sorts last, and null ids are valid keys. On equal ``seq``, deltas sort after
    other events, and remaining ties are broken by kind and text.

    A log already partitioned by conversation, or by conversation and message, is not shuffled again.
    Superseded text is filtered out before aggregation, so a group is no larger than its final message.
    """
    keys = ["conv_id", "message_id", "choice"]
    is_delta = col("kind") == "delta"
    sort_key = struct(
        isnull("seq"), "seq", is_delta, "kind", text_or_empty().alias("text")
    )
    log_df = (
        events if "choice" in events.columns else events.withColumn("choice", lit(1))
    )
    log_df = log_df.filter(col("kind").isin(*EVENT_KINDS)).select(
        *keys, "seq", "kind", "role", sort_key.alias("step")
    )
    window = Window.partitionBy(*keys)
    annotated_df = log_df.select(
        *keys,
        "step",
        F.min("seq").over(window).alias("first_seq"),
        F.max(when(~is_delta, col("step"))).over(window).alias("restart"),
        F.max(struct(isnotnull("role"), isnull("seq"), "seq", "role"))
        .over(window)
        .role.alias("last_role"),
    )
    is_active = isnull("restart") | (col("step") >= col("restart")) & (
        col("restart.kind") != "delete"
    )
    return (
        annotated_df.filter(is_active)
        .groupBy(
            *keys,
            col("first_seq").alias("seq"),
            text_or_empty("last_role").alias("role"),
        )
        .agg(array_join(sort_array(collect_set("step")).text, "").alias("text"))
    )


def render_turns(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` columns to each message. Scales to conversations of any size."""
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.role_end)
    )
    formatted = concat(header, template.escape(col("text")), lit(template.turn_end))
    end = octet_length("formatted") - len(template.turn_end.encode())
    span = struct(octet_length(header).alias("start"), end.alias("end"))
    spans = array_repeat(span, col("role").isin(*template.trained_roles).cast("int"))
    return messages.withColumn("formatted", formatted).withColumn("loss_spans", spans)


def _shift_spans(spans: Column, offset: Column) -> Column:
    return transform(
        spans,
        lambda span: struct(
            (span.start + offset).alias("start"), (span.end + offset).alias("end")
        ),
    )


def _concatenate(
    parts: DataFrame, keys: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Concatenate the rendered parts for each key in order, shifting their loss spans to match."""
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(
        F.sum(octet_length("formatted")).over(preceding_rows), lit(0)
    ).cast("int")
    part = struct(
        "offset",
        "formatted",
        _shift_spans(col("loss_spans"), col("offset")).alias("loss_spans"),
    )
    grouped_df = (
        parts.withColumn("offset", offset)
        .groupBy(*keys)
        .agg(sort_array(collect_list(part)).alias("parts"))
    )
    return grouped_df.select(
        *keys,
        array_join("parts.formatted", "").alias("formatted"),
        flatten("parts.loss_spans").alias("loss_spans"),
    )


def _concatenate_turns(
    messages: DataFrame, keys: list[str], template: ChatTemplate
) -> DataFrame:
    return _concatenate(
        render_turns(messages, template),
        keys,
        [asc_nulls_last("seq"), "message_id", "role", "text"],
    )


def _format_short(events: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compact and render each conversation in a single task, so its text is shuffled only once."""
    return _concatenate_turns(
        compact_events(events.repartition("conv_id")), ["conv_id"], template
    )


def _format_long(events: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compact by message and render by chunk; only a conversation's final concatenation runs in a single task."""
    messages = compact_events(events.repartition("conv_id", "message_id"))
    keys = ["conv_id", "stretch"]
    chunked_df = messages.withColumn(
        "stretch", floor(col("seq") / _CHUNK_SIZE)
    ).repartition(*keys)
    return _concatenate(
        _concatenate_turns(chunked_df, keys, template),
        ["conv_id"],
        [asc_nulls_last("stretch")],
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    task_events: int = MAX_EVENTS_PER_TASK,
) -> DataFrame:
    """Return one ``(conv_id, formatted, loss_spans)`` row per conversation with at least one final message.

    ``loss_spans`` holds the ``(start, end)`` UTF-8 byte offsets of the trained roles' text. Messages with
    the same starting ``seq`` are ordered by id, role and text. See ``compact_events`` for edge case handling.
    Extra columns are ignored, and an empty log returns no rows. A conversation must fit in a single column
    value; use ``render_turns`` for longer ones.

    Conversations with more than ``task_events`` events are detected by a count over the id column alone
    and split across tasks. This threshold does not affect the result.
    """
    event_counts = events.groupBy(col("conv_id").alias("long_id")).count()
    long_ids = materialize(
        event_counts.filter(col("count") > task_events).select("long_id")
    )
    if long_ids.isEmpty():
        return _format_short(events, template)
    long_ids = broadcast_if_small(long_ids)
    join_condition = events["conv_id"].eqNullSafe(long_ids["long_id"])
    short_df, long_df = (
        events.join(long_ids, join_condition, how) for how in ("anti", "semi")
    )
    return _format_short(short_df, template).unionByName(
        _format_long(long_df, template)
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation back into an array of ``(role, text)`` structs."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            split_part(turn, lit(template.role_end), lit(part)) for part in (1, 2)
        )
        role = replace(role, lit(template.turn_start))
        return struct(
            template.unescape(role).alias("role"), template.unescape(text).alias("text")
        )

    return transform(
        array_remove(split(formatted, re.escape(template.turn_end)), ""), parse_turn
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated without a separator."""
    return template.unescape(array_join(byte_slices(formatted, loss_spans), ""))
