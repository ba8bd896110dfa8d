"""Format conversations for fine-tuning, with a loss mask and round-trip validation."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm.arrays import to_arrow_batches, iter_row_dicts
from blotter.llm.chat_grammar import INSTRUCTION_TEMPLATE, ChatTemplate, Turn
from blotter.llm.exchange import Batches

FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
# Estimated marker overhead per turn, in addition to its role and text.
MARKER_CHARS = 16


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    trained_roles: Collection[str] = ("assistant",),
    section_turns: int = 1024,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each rendered ``text`` is parsed back and checked against its input turns. ``loss_spans`` holds
    the ``start`` and ``end`` code point offsets of content from ``trained_roles``, excluding markers.

    A conversation normally produces one row. Long ones are partitioned across tasks in *sections*
    of ``section_turns`` turn numbers, and split across rows in *parts* that end with the turn that
    reaches ``part_chars``. Each row parses on its own; ``section`` and ``part`` define the order.

    A null role or text becomes an empty string, and invalid UTF-8 becomes U+FFFD. Turns with a null
    number come last, and ties are broken by role, then text. Duplicate rows are kept as repeated
    turns. Rows with a null ``conv_id`` are dropped, other columns are ignored, and empty input
    produces empty output.
    """
    cleaned_df = turns_df.where("conv_id IS NOT NULL").selectExpr(
        "CAST(conv_id AS long) AS conv_id",
        f"CAST(turn AS long) DIV {section_turns:d} AS section",
        "CAST(turn AS long) AS turn",
        "make_valid_utf8(coalesce(role, '')) AS role",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )

    def iter_formatted_rows(batches: Batches) -> Iterator[dict]:
        for key, section in groupby(
            iter_row_dicts(batches), itemgetter("conv_id", "section")
        ):
            for part_index, part in enumerate(_split_into_parts(section, part_chars)):
                text, parsed_turns = template.render(part)
                loss_spans = [
                    (start, end)
                    for turn, start, end in parsed_turns
                    if turn.role in trained_roles
                ]
                yield dict(
                    zip(FORMATTED_SCHEMA.names, (*key, part_index, text, loss_spans))
                )

    def format_partition(batches: Batches) -> Batches:
        return to_arrow_batches(iter_formatted_rows(batches), FORMATTED_SCHEMA)

    sorted_df = cleaned_df.repartition("conv_id", "section").sortWithinPartitions(
        "conv_id", "section", "turn", "role", "text"
    )
    return sorted_df.mapInArrow(format_partition, from_arrow_schema(FORMATTED_SCHEMA))


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and return one row of counts and SHA-256 digests for each.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is sequential, so all parts
    of a conversation are streamed through a single task in order.
    """

    def digest_partition(batches: Batches) -> Batches:
        conversations = groupby(iter_row_dicts(batches, step=16), itemgetter("conv_id"))
        return to_arrow_batches(
            (_digest(*group, template) for group in conversations), DIGEST_SCHEMA
        )

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("section"), "part"
    )
    return sorted_df.mapInArrow(digest_partition, from_arrow_schema(DIGEST_SCHEMA))


def _split_into_parts(rows: Iterable[dict], target_chars: int) -> Iterator[list[Turn]]:
    part, size = [], 0
    for row in rows:
        part.append(Turn(row["role"], row["text"]))
        size += len(row["role"]) + len(row["text"]) + MARKER_CHARS
        if size >= target_chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def _digest(conv_id: int, parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for turn, _, _ in template.parse(part["text"]):
            n_turns += 1
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
    )
    return dict(zip(DIGEST_SCHEMA.names, (*values, formatted_chars)))
