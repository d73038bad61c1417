"""Convert chat event logs into training transcripts with a loss mask.

A log has one row per event: ``conv_id``; ``turn`` and ``message_id``, which identify a message and
order it within its conversation; ``seq``, which orders the events; ``kind``; ``role``; and ``text``.

=============  ========================================================================
``start``      creates the message with its role and initial text
``delta``      appends a streamed chunk of text
``edit``       replaces the entire text
``regenerate`` discards the current text and restarts, usually followed by deltas
``delete``     removes the message, unless a later edit or regeneration restores it
=============  ========================================================================

Conversations are split into parts covering a fixed range of turns, so long ones are distributed
across tasks. Only the events that contribute to a message's final text are collected together.
Message resolution and rendering share one shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    floor,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardlake.llm.support.batches import Batches, map_batches, slice_batches
from cardlake.llm.support.columns import let

START, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "start",
    "delta",
    "edit",
    "regenerate",
    "delete",
)

_DIGEST_DDL = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_DIGESTS_PER_BATCH = 10_000


def resolve_final_messages(events: DataFrame, turns_per_part: int = 128) -> DataFrame:
    """Resolve events to final messages: ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    Events may be out of order or duplicated. Null ``seq`` sorts first; for equal ``seq``, deltas
    sort last and remaining ties are broken by kind and text. Null text is treated as empty. The last
    non-null role is used, defaulting to an empty string. Deltas without a start still produce a message.
    Events with an unknown or null kind are ignored, as are extra columns. Null is a valid grouping key.
    """
    if turns_per_part < 1:
        raise ValueError(f"turns_per_part must be at least 1, not {turns_per_part}")
    kind = col("kind")
    message_keys = ["conv_id", "part", "turn", "message_id"]
    event = struct(
        "seq",
        (kind == DELTA).alias("appends"),
        kind,
        coalesce("text", lit("")).alias("text"),
    )
    valid_events = events.where(kind.isin(*KINDS)).withColumn(
        "part", floor(col("turn") / turns_per_part)
    )
    valid_events = valid_events.select(
        *message_keys, "role", event.alias("event")
    ).repartition("conv_id", "part")

    # Only the latest non-delta event and the deltas after it contribute to the final text.
    newest_first = Window.partitionBy(*message_keys).orderBy(
        desc("event"), desc("role")
    )
    newer_events_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    flagged_events = valid_events.withColumns(
        {
            "counts": count_if(~col("event.appends")).over(newer_events_window) == 0,
            "names_role": count("role").over(newer_events_window) == 0,
        }
    )
    messages = flagged_events.groupBy(*message_keys).agg(
        F.max(when(col("names_role"), col("role"))).alias("role"),
        sort_array(collect_set(when(col("counts"), col("event")))).alias("events"),
    )
    role = coalesce("role", lit("")).alias("role")
    text = array_join("events.text", "").alias("text")
    return messages.where(col("events")[0]["kind"] != DELETE).select(
        *message_keys, role, text
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Within roles and texts, these three delimiters and the ``reserved`` strings are escaped with a
    backslash after their first character, even if they already look escaped. This prevents turn
    injection, leaves all other text unchanged, and makes escaping fully reversible.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        controls = self._controls
        tail_chars = set("".join(control[1:] for control in controls))
        is_prefix = sum(
            control.startswith(prefix) for control in controls for prefix in controls
        ) > len(controls)
        if is_prefix or any(
            len(control) < 2 or control[0] in tail_chars or "\\" in control
            for control in controls
        ):
            raise ValueError(
                "control strings need two characters or more, no backslash, and must not overlap"
            )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_heads(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"({self._control_heads()})\\", "$1")

    def render(self, messages: DataFrame) -> DataFrame:
        """Render resolved messages as ``formatted`` text and ``loss_spans`` per ``conv_id`` and ``part``.

        Spans are half-open ranges from ``start`` to ``stop`` in 0-based code points, covering exactly the
        texts of ``learned_role``. A full transcript is the conversation's parts in order, nulls first.
        """
        role = col("role")
        text = self.escape(col("text"))
        header = concat(lit(self.turn_start), self.escape(role), lit(self.text_start))
        turn = struct(
            "turn",
            "message_id",
            concat(header, text, lit(self.turn_end)).alias("written"),
            length(header).alias("head_length"),
            (role == self.learned_role).alias("is_learned"),
        )

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            end = acc["end"] + length(turn["written"])
            start = acc["end"] + turn["head_length"]
            stop = end - len(self.turn_end)
            span = struct(start.alias("start"), stop.alias("stop"))
            spans = when(
                turn["is_learned"], array_append(acc["spans"], span)
            ).otherwise(acc["spans"])
            return struct(end.alias("end"), spans.alias("spans"))

        initial = struct(lit(0), array()).cast(
            "struct<end int, spans array<struct<start int, stop int>>>"
        )
        parts = messages.groupBy("conv_id", "part").agg(
            sort_array(collect_list(turn)).alias("turns")
        )
        spans = aggregate("turns", initial, accumulate_spans)["spans"].alias(
            "loss_spans"
        )
        return parts.select(
            "conv_id", "part", array_join("turns.written", "").alias("formatted"), spans
        )

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into the unescaped ``role`` and ``text`` of each turn."""

        def parse_turn(fields: Column) -> Column:
            return struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        pattern = f"(?s){re.escape(self.turn_start)}(.*?){re.escape(self.turn_end)}"
        bodies = regexp_extract_all(formatted, lit(pattern), 1)
        return transform(
            bodies,
            lambda body: let(split(body, re.escape(self.text_start)), parse_turn),
        )

    def digest(self, rendered: DataFrame) -> DataFrame:
        """Parse rendered transcripts and return counts and checksums per ``conv_id`` to verify completeness.

        ``turns_sha256`` covers the newline-terminated role and text of each of the ``n_turns`` turns;
        ``loss_sha256`` and ``loss_chars`` cover the unescaped text in the loss spans. Hashing is
        order-dependent, so each conversation's parts are streamed sequentially through one task.
        """

        def extract_span(span: Column) -> Column:
            return self.unescape(
                substring("formatted", span["start"] + 1, span["stop"] - span["start"])
            )

        newline = lit("\n")
        lines = transform(
            "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
        )
        sorted_parts = rendered.repartition("conv_id").sortWithinPartitions(
            "conv_id", "part"
        )
        sorted_parts = sorted_parts.withColumn(
            "turns", self.parse(col("formatted"))
        ).select(
            "conv_id",
            size("turns").alias("n_turns"),
            array_join(lines, "").alias("said"),
            array_join(transform("loss_spans", extract_span), "").alias("learned"),
            length("formatted").alias("formatted_chars"),
        )
        schema = StructType(
            [rendered.schema["conv_id"], *StructType.fromDDL(_DIGEST_DDL)]
        )

        def digest_batches(batches: Batches) -> Batches:
            parts = chain.from_iterable(
                batch.to_pylist() for batch in slice_batches(batches, "said")
            )
            rows = (
                (conv_id, *_compute_digest(group))
                for conv_id, group in groupby(parts, lambda row: row["conv_id"])
            )
            while chunk := list(islice(rows, _DIGESTS_PER_BATCH)):
                yield pa.record_batch(list(zip(*chunk)), schema=to_arrow_schema(schema))

        return map_batches(sorted_parts, digest_batches, schema)

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def _control_heads(self) -> str:
        """Build a regex matching the first character of any control string, at any level of escaping."""
        return "|".join(
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self._controls
        )


def _compute_digest(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["said"].encode())
        loss_hash.update(part["learned"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["learned"])
        formatted_chars += part["formatted_chars"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
