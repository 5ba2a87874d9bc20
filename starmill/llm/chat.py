"""Render group conversations as chat samples, one per participant, without Python UDFs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode_outer,
    expr,
    format_string,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from starmill.llm.frames import salted_join, composite_key, collect_salt_buckets
from starmill.operators.numbering import nulls_last, with_surrogate_key
from starmill.scratch import stash

_TURN_SORT_FIELDS = ("turn", "name", "body")


@dataclass(frozen=True)
class ChatTemplate:
    """Role headers and delimiters for a turn; ``%s`` is the speaker's name. Defaults to ChatML."""

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name=%s\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defused(self, text: Column) -> Column:
        """Escape each marker in ``text`` with a space after its first character, to prevent turn injection."""
        for marker in self.markers:
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def render_per_participant(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    system_speaker: str = "system",
    default_speaker: str = "unknown",
    turns_per_part: int = 4096,
) -> DataFrame:
    """Render each conversation once per participant, with them as the assistant and the others as named users.

    ``turns`` must have ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``; others are ignored.
    The result has ``conv_id``, ``part``, ``participant``, ``n_turns``, the rendered ``text``, ``loss_spans`` and
    ``n_loss_chars``. Loss spans cover only the participant's own messages and their end markers, as 0-based
    character offsets with ``stop`` exclusive. ``system_speaker`` keeps the system role and is not a participant.

    To bound the memory a sample needs in a task, conversations are split every ``turns_per_part`` turns into
    parts numbered from 0. A part is rendered for each participant who speaks in it, or once with a null
    participant if there are none.

    A null speaker becomes ``default_speaker``, null text becomes empty, and null conv_ids form one conversation.
    Null turn numbers sort last, ties are broken by speaker and text, and duplicate rows count as separate turns.
    """
    speaker_name = coalesce(col(speaker_col).cast("string"), lit(default_speaker))
    escaped_name = template.defused(regexp_replace(speaker_name, r"\s+", "_"))
    header = when(speaker_name == system_speaker, lit(template.system)).otherwise(
        format_string(template.user, escaped_name)
    )
    formatted_turns = turns.select(
        "conv_id",
        "turn",
        speaker_name.alias("name"),
        header.alias("header"),
        concat(template.defused(coalesce("text", lit(""))), lit(template.end)).alias(
            "body"
        ),
    )

    # Compute offsets as if every participant were a user; loss_span adjusts them for the assistant headers.
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        *nulls_last(_TURN_SORT_FIELDS)
    )
    turn_length = length("header") + length("body") + len(template.separator)
    stop_offset = F.sum(turn_length).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - len(template.separator)
    conversations = (
        _split_conversations(formatted_turns, turns_per_part)
        .withColumn("stop", stop_offset)
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_list(struct("stop", "name", "header", "body"))).alias(
                "turns"
            ),
            collect_set(nullif("name", lit(system_speaker))).alias("participants"),
        )
        .withColumn("participant", explode_outer("participants"))
    )

    def is_assistant_turn(turn: Column) -> Column:
        return turn["name"] == col("participant")

    def render_turn(turn: Column) -> Column:
        role_header = when(is_assistant_turn(turn), lit(template.assistant)).otherwise(
            turn["header"]
        )
        return concat(role_header, turn["body"], lit(template.separator))

    def loss_span(turn: Column, index: Column) -> Column:
        end = turn["stop"] + (index + 1) * (
            len(template.assistant) - length(turn["header"])
        )
        return struct((end - length(turn["body"])).alias("start"), end.alias("stop"))

    samples = conversations.select(
        "conv_id",
        "part",
        "participant",
        size("turns").alias("n_turns"),
        array_join(transform("turns", render_turn), "").alias("text"),
        transform(F.filter("turns", is_assistant_turn), loss_span).alias("loss_spans"),
    )
    n_loss_chars = aggregate(
        "loss_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return samples.withColumn("n_loss_chars", n_loss_chars)


def _split_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add the ``part`` column. Only multi-part conversations need a global sort to number their turns."""
    turns = turns.withColumn("key", composite_key("conv_id"))
    oversized_keys = stash(
        turns.groupBy("key").count().where(col("count") > turns_per_part).select("key")
    )
    # Duplicate rows are interchangeable, so any tie-breaker that spreads them across partitions works.
    oversized_turns = turns.join(oversized_keys, "key").withColumn(
        "copy", monotonically_increasing_id()
    )
    numbered_turns = with_surrogate_key(
        stash(oversized_turns), "serial", ["key", *_TURN_SORT_FIELDS, "copy"]
    )
    first_serials = numbered_turns.groupBy("key").agg(
        F.min("serial").alias("first"), collect_salt_buckets("serial")
    )
    part = expr(f"(serial - first) div {int(turns_per_part)}").alias("part")
    split_turns = salted_join(numbered_turns, first_serials, ["key"], "serial").select(
        *turns.columns, part
    )
    return (
        turns.join(oversized_keys, "key", "left_anti")
        .withColumn("part", lit(0))
        .unionByName(split_turns)
        .drop("key")
    )
