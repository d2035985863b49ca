"""Convert chat event logs to training text with a loss mask, using built-in expressions.

Each turn is rendered as ``### <role>: <text></turn>`` followed by a newline. Backslashes and
anything resembling a template delimiter are backslash-escaped in roles and message text. Content
therefore cannot inject a turn, and unescaping restores it exactly.

Conversations are split into *parts* with a fixed number of turns, so that a very long one is
distributed across tasks. Concatenating the parts in order gives the full text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import bind

# Event kinds. Every kind except a delta discards the message's previous text.
MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

TURNS_PER_PART = 1024
LOSS_ROLE = "assistant"

_OPEN, _AFTER_ROLE, _CLOSE = "### ", ": ", "</turn>\n"
# Replacements, applied in order. "##" takes two passes to leave no adjacent "#" characters.
_ESCAPES = (("\\", "\\\\"), ("##", "#\\#"), ("##", "#\\#"), ("</turn>", "<\\/turn>"))


def resolve_final_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay chat events and return the final state of each message.

    Events are keyed by ``conv_id``, ``turn`` and ``message_id``, and have ``seq``, ``kind``,
    ``role`` and ``text``. A message's events are applied in ``seq`` order, nulls first, with ties
    broken by the remaining columns. A delta appends text, a delete removes the message, and the
    other kinds replace its text. The latest non-null role is used. Duplicate events are applied
    once and unknown kinds are ignored. Null texts and roles become empty strings; null ids are
    treated as regular ids.

    Output columns: ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.
    """
    event = F.struct("seq", "kind", "role", "text")
    history = F.col("history")
    reset_indices = F.transform(
        history, lambda event, i: F.when(event["kind"] != DELTA, i).otherwise(0)
    )
    from_last_reset = F.slice(history, F.array_max(reset_indices) + 1, F.size(history))
    latest_role = F.try_element_at(F.array_compact(history["role"]), F.lit(-1))
    message_keys = ("conv_id", "part", "turn", "message_id")

    def build_final_text(events_since_reset: Column) -> Column:
        return F.when(
            events_since_reset[0]["kind"] != DELETE,
            F.array_join(events_since_reset["text"], ""),
        )

    return (
        events.filter(F.col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE))
        .withColumn("part", F.floor(F.col("turn") / turns_per_part))
        .repartition("conv_id", "part")
        .groupBy(*message_keys)
        .agg(F.sort_array(F.collect_set(event)).alias("history"))
        .select(
            *message_keys,
            F.coalesce(latest_role, F.lit("")).alias("role"),
            bind(from_last_reset, build_final_text).alias("text"),
        )
        .filter("text IS NOT NULL")
    )


def format_chats(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Return the ``formatted`` text and loss mask for each ``conv_id`` and ``part``.

    Messages from :func:`resolve_final_messages` are ordered by ``turn`` and ``message_id``, nulls
    first. ``loss_spans`` holds the ``start`` and exclusive ``end`` offsets, in code points, of each
    assistant message's text. Requires a single shuffle.
    """
    part_keys = ("conv_id", "part")
    escaped_role = F.replace(escape(F.col("role")), F.lit(_AFTER_ROLE), F.lit(":\\ "))
    rendered = F.concat(
        F.lit(_OPEN), escaped_role, F.lit(_AFTER_ROLE), F.col("body"), F.lit(_CLOSE)
    )
    cumulative_window = Window.partitionBy(*part_keys).orderBy("turn", "message_id")
    body_end = F.col("turn_end") - len(_CLOSE)
    body_span = F.struct(
        (body_end - F.length("body")).alias("start"), body_end.alias("end")
    )
    loss_span = F.when(F.col("role") == LOSS_ROLE, body_span)
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn_end", "rendered")))
    return (
        resolve_final_messages(events, turns_per_part)
        .withColumn("body", escape(F.col("text")))
        .withColumn("rendered", rendered)
        .withColumn(
            "turn_end", F.sum(F.length("rendered")).over(cumulative_window).cast("int")
        )
        .groupBy(*part_keys)
        .agg(
            F.array_join(sorted_turns["rendered"], "").alias("formatted"),
            F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array with the ``role`` and ``text`` of each turn."""

    def parse_turn(header_and_body: Column) -> Column:
        role = F.substr(header_and_body[0], F.lit(len(_OPEN) + 1))
        return F.struct(
            unescape(role).alias("role"), unescape(header_and_body[1]).alias("text")
        )

    turns = F.array_remove(F.split(formatted, _CLOSE), "")
    return F.transform(
        turns, lambda turn: bind(F.split(turn, _AFTER_ROLE, 2), parse_turn)
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of the loss spans, concatenated without a separator."""
    span_texts = F.transform(
        loss_spans,
        lambda span: F.substr(
            formatted, span["start"] + 1, span["end"] - span["start"]
        ),
    )
    return unescape(F.array_join(span_texts, ""))


def escape(text: Column) -> Column:
    """Escape backslashes and the chat template's turn delimiters in ``text``."""
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"\\(.)", "$1")
