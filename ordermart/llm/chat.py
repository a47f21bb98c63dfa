"""Build training text from chat event logs using only built-in Spark functions.

A log has one row per event: `conv_id`; `turn` and `message_id`, which together identify a message
and its position; `seq`, the event sequence number; `kind`; `role` and `text`.

| kind | effect on the message |
|---|---|
| `message` | creates it with this text |
| `delta` | appends streamed text |
| `edit`, `regenerate` | replaces its content with this text |
| `delete` | removes it, unless a later event recreates it |

The log is shuffled once, by conversation and part, where a part is a fixed range of turns. Very
long conversations are thus aggregated and rendered across many tasks, and no row holds more than
one part.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import configure

RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
TURNS_PER_PART = 256


class ChatTemplate(NamedTuple):
    """A template that formats a turn as `role_start`, role, `role_end`, text and `turn_end`.

    Each delimiter must begin with one of the `controls`. Control strings have at least two
    characters, contain no backslash, and never occur unescaped inside a role or a text.
    """

    role_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    controls: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert one after the first character of each control string."""
        control_pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, rf"\\|{control_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into the `role` and `text` of each turn."""

        def parse_turn(turn: Column) -> Column:
            body = F.substr(turn, F.lit(len(self.role_start) + 1))
            fields = F.split(body, re.escape(self.role_end), 2)
            role = self.unescape(fields[0])
            text = self.unescape(fields[1])
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the text covered by each loss mask span."""
        return F.transform(
            spans,
            lambda span: self.unescape(
                formatted.substr(span["start"] + 1, span["length"])
            ),
        )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Replay and render events as `conv_id`, `part`, `n_parts`, `formatted` and `loss_spans`.

    Concatenating a conversation's parts in order gives its full text. `loss_spans` holds the
    zero-based `start` and the `length`, in code points, of each trained-role text in the part.

    A null text or role is treated as empty. Events with a null or unknown kind are ignored, a null
    `seq` sorts first, and repeated events are deduplicated. A delta sorts after a reset event with
    the same `seq`; other ties are broken by content. Messages in the same turn are ordered by role
    and text, and those with a null turn sort last. Null ids are grouped as a regular conversation.
    A conversation whose messages are all deleted produces no rows. Other columns are ignored.
    """
    configure(events.sparkSession)
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    part = F.floor(turn / turns_per_part).alias("part")
    valid_events = events.where(F.col("kind").isin("delta", *RESET_EVENT_TYPES)).select(
        F.struct("conv_id", part).alias("place"),
        turn.alias("turn"),
        "message_id",
        "seq",
        "kind",
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
    )
    n_parts = F.count("*").over(Window.partitionBy("place.conv_id"))
    part_counts = valid_events.select("place").distinct().withColumn("n_parts", n_parts)
    rendered_df = _render(_replay_events(valid_events.repartition("place")), template)
    return rendered_df.join(part_counts, "place").select(
        "place.*", "n_parts", "formatted", "loss_spans"
    )


def _replay_events(events: DataFrame) -> DataFrame:
    """Return each message's final state, dropping superseded events before aggregating text."""
    is_delta = F.col("kind") == "delta"
    sort_key = F.struct(
        "seq", is_delta.alias("is_delta"), F.xxhash64("kind", "text").alias("content")
    )
    message_key = ("place", "turn", "message_id")
    message_window = Window.partitionBy(*message_key)
    last_reset = F.max(F.when(~is_delta, F.struct("order", "kind"))).over(
        message_window
    )
    last_role = F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).over(
        message_window
    )
    is_current = (F.col("order") >= F.col("restart.order")) & (
        F.col("restart.kind") != "delete"
    )
    sorted_fragments = F.sort_array(F.collect_set(F.struct("order", "text")))
    return (
        events.withColumn("order", sort_key)
        .withColumns({"restart": last_reset, "last_role": last_role["role"]})
        .where(F.col("restart").isNull() | is_current)
        .groupBy(*message_key)
        .agg(
            F.coalesce(F.max("last_role"), F.lit("")).alias("role"),
            F.array_join(sorted_fragments["text"], "").alias("text"),
        )
    )


def _render(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    role = template.escape(F.col("role"))
    header = F.concat(F.lit(template.role_start), role, F.lit(template.role_end))
    part_window = Window.partitionBy("place").orderBy(
        "turn", "role", "text", "message_id"
    )
    cumulative_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turns = (
        messages.withColumn("body", template.escape(F.col("text")))
        .withColumn("rendered", F.concat(header, "body", F.lit(template.turn_end)))
        .withColumn(
            "end", F.sum(F.length("rendered")).over(cumulative_window).cast("int")
        )
    )
    start = F.col("end") - len(template.turn_end) - F.length("body")
    span = F.struct(start.alias("start"), F.length("body").alias("length"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", "rendered")))
    loss_spans = F.collect_list(F.when(F.col("role") == template.trained_role, span))
    return turns.groupBy("place").agg(
        F.array_join(sorted_turns["rendered"], "").alias("formatted"),
        F.sort_array(loss_spans).alias("loss_spans"),
    )
