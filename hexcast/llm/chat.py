"""Rebuild conversations from their event logs and render them as training text with a loss mask.

An event has a `conv_id`; the `turn` and `message_id` of the message it applies to; its log sequence number `seq`; a
`kind`; a `role`; and a `text`. `message`, `edit` and `regenerate` upsert the message's text, `delta` appends to it, and
`delete` removes the message.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hexcast.llm.frames import text_or_empty, checkpoint_to_scratch

UPSERT_EVENT_KINDS = ("message", "edit", "regenerate")
DELTA, DELETE = "delta", "delete"

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_PART_SCHEMA = (
    "part long, formatted string, loss_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `role_open`, role, `role_close`, newline, text, `turn_end`, newline.

    Roles and texts are escaped by inserting a backslash after the first character of each marker, `reserved` string
    or backslash. This prevents content from being parsed as a marker, and removing those backslashes restores it.
    """

    role_open: str = "<|"
    role_close: str = "|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string has at least two characters and no backslash"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The markers and reserved strings, none of which can appear in escaped content."""
        return self.role_open, self.role_close, self.turn_end, *self.reserved

    def escape(self, content: Column) -> Column:
        """Escape every control string and backslash in the content."""
        control_pattern = "|".join(
            rf"\Q{control}\E" for control in self.control_strings
        )
        return regexp_replace(content, rf"(?s)(?=\\|{control_pattern})(.)", r"$1\\")

    def unescape(self, content: str) -> str:
        """Remove the backslashes added by `escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", content)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into (role, text) pairs."""
        opening, closing, end = map(
            re.escape, (self.role_open, self.role_close, self.turn_end)
        )
        turns = re.findall(f"(?s){opening}(.*?){closing}\n(.*?){end}\n", formatted)
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def compact_events(events: DataFrame, *, turns_per_part: int = 256) -> DataFrame:
    """Compact an event log into final messages: `conv_id`, `part`, `turn`, `first_seq`, `role` and `text`.

    The log is shuffled once, by conversation and *part* (a range of `turns_per_part` turns), so that a very long
    conversation is spread across tasks. A message's text is its latest upsert followed by the subsequent deltas in
    `seq` order. Its role is the first non-null role among its events.

    Duplicate events count once. Events of unknown or null kind are ignored. A null `seq` sorts first; at equal `seq`
    an upsert precedes deltas, and kind and text break further ties. Null roles and texts become empty strings, and
    null keys are grouped like any other value. Other columns are ignored.
    """
    keys = ["conv_id", "part", "turn", "message_id"]
    seq = col("seq")
    is_delta = col("kind") == DELTA
    event = struct(
        seq, is_delta.alias("is_delta"), "kind", text_or_empty("text").alias("text")
    )
    valid_events = events.where(
        col("kind").isin(*UPSERT_EVENT_KINDS, DELTA, DELETE)
    ).select(
        "conv_id",
        _part_index(turns_per_part),
        "turn",
        "message_id",
        col("role").cast("string"),
        event.alias("event"),
    )
    last_reset = F.max(when(~col("event.is_delta"), col("event"))).over(
        Window.partitionBy(*keys)
    )
    is_current = col("reset").isNull() | (col("event") >= col("reset"))
    messages = (
        valid_events.repartition("conv_id", "part")
        .withColumn("reset", last_reset)
        .where(~col("reset.kind").eqNullSafe(DELETE))
        .groupBy(*keys)
        .agg(
            F.min("event.seq").alias("first_seq"),
            F.min(when(col("role").isNotNull(), struct("event.seq", "role")))[
                "role"
            ].alias("role"),
            sort_array(collect_set(when(is_current, col("event")))).alias("events"),
        )
    )
    text = concat_ws("", "events.text").alias("text")
    return messages.select(
        "conv_id",
        "part",
        "turn",
        "first_seq",
        text_or_empty("role").alias("role"),
        text,
    )


def render_messages(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the output of `compact_events` without another shuffle: `conv_id`, `part`, `formatted` and `loss_spans`.

    A conversation consists of its parts in order; most have only one. Messages are ordered by turn (nulls last), then
    by first event, role and text. The spans cover the texts of the trained roles, as code point offsets within the
    part, end exclusive.
    """
    header = concat(
        lit(template.role_open),
        template.escape(col("role")),
        lit(template.role_close + "\n"),
    )
    footer = template.turn_end + "\n"
    turn = struct(
        "turn",
        "first_seq",
        "role",
        "text",
        header.alias("header"),
        template.escape(col("text")).alias("body"),
    )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["done"] + length(turn["header"])
        end = start + length(turn["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(
            turn["role"].isin(*template.trained_roles), extended_spans
        ).otherwise(acc["spans"])
        return struct((end + len(footer)).alias("done"), spans.alias("spans"))

    initial_acc = struct(lit(0), array()).cast(
        "struct<done: long, spans: array<struct<start: long, end: long>>>"
    )
    rendered = transform(
        "turns", lambda turn: concat(turn["header"], turn["body"], lit(footer))
    )
    return (
        messages.groupBy("conv_id", "part")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            "part",
            concat_ws("", rendered).alias("formatted"),
            aggregate("turns", initial_acc, accumulate_spans)["spans"].alias(
                "loss_spans"
            ),
        )
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 256,
) -> DataFrame:
    """Compact an event log and render its messages. An empty log or a fully deleted conversation produces no rows.

    Returns the columns of `render_messages` plus `is_whole`, which is true when all events of the conversation are
    in this part, so readers do not need to look for other parts.
    """
    # Wrap the part in a struct so that min and max do not skip nulls.
    part = struct(_part_index(turns_per_part))
    conv_flags = events.groupBy(col("conv_id").alias("split_id")).agg(
        (F.min(part) == F.max(part)).alias("is_whole")
    )
    multipart_convs = checkpoint_to_scratch(conv_flags.where("NOT is_whole"))
    rendered = render_messages(
        compact_events(events, turns_per_part=turns_per_part), template
    )
    flagged = rendered.join(
        multipart_convs, col("conv_id").eqNullSafe(col("split_id")), "left"
    )
    return flagged.drop("split_id").fillna({"is_whole": True})


def audit_chats(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_chats` and compute digests to verify that formatting lost and added nothing.

    Returns per conversation: `n_turns`; `turns_sha256` over the role, newline, text and newline of each turn;
    `loss_chars` and `loss_sha256` of the unescaped text under the loss mask; and `formatted_chars`. Single-part
    conversations are hashed before the shuffle. SHA-256 is sequential, so a multipart conversation is streamed
    through one task, a part at a time.
    """
    key_field = rendered.schema["conv_id"]
    staging_schema = StructType(
        [
            key_field,
            *StructType.fromDDL(f"{_PART_SCHEMA}, digests struct<{_DIGEST_SCHEMA}>"),
        ]
    )
    output_schema = StructType([key_field, *StructType.fromDDL(_DIGEST_SCHEMA)])

    def digest_single_part(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (
                    {
                        "conv_id": part["conv_id"],
                        "digests": _compute_digests([part], template),
                    }
                    if part["is_whole"]
                    else part
                )
                for part in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(staging_schema))

    def build_audit_row(parts: Iterator[dict]) -> dict:
        first = next(parts)
        return {"conv_id": first["conv_id"]} | (
            first["digests"] or _compute_digests(chain([first], parts), template)
        )

    def finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            build_audit_row(conv_parts)
            for _, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_pylist(batch_rows, to_arrow_schema(output_schema))

    staged = rendered.mapInArrow(digest_single_part, staging_schema).repartition(
        "conv_id"
    )
    return staged.sortWithinPartitions(
        "conv_id", col("part").asc_nulls_last()
    ).mapInArrow(finalize_digests, output_schema)


def _part_index(turns_per_part: int) -> Column:
    return floor(col("turn") / turns_per_part).cast("long").alias("part")


def _compute_digests(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            text = template.unescape(part["formatted"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
