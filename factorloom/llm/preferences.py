"""Format preference pairs as a shared prompt and two completions with loss masks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from factorloom.llm.byte_pairs import SPLIT_PATTERN, BytePairEncoder
from factorloom.llm.documents import make_arrow_udf, text_or_empty

SIDES = ("chosen", "rejected")
ROWS_PER_SLICE = 256
TOKEN_FIELDS = (
    "prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected_ids array<int>, rejected_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders each turn as ``start``, the role, a newline, the text, ``end`` and a newline.

    The loss mask covers the text and ``end`` token of turns whose role is ``trained_role``.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Aggregate ``turns`` (``pair_id``, ``side``, ``turn``, ``role``, ``text``) into one row per ``pair_id``.

    ``side`` is ``chosen`` or ``rejected``. The longest common prefix of turns, compared by role and
    text, is rendered once as ``prompt``; the remaining turns are rendered as ``chosen`` and ``rejected``.
    ``prompt_turns``, ``chosen_turns`` and ``rejected_turns`` hold the same turns as arrays. ``status`` is ``ok``
    or the reason the pair is unusable for training: ``missing_side``, ``identical`` or ``no_response``.

    Rows with a null pair id or an invalid side are ignored, as are extra columns. Duplicate rows are
    removed. Turns are sorted by turn number (nulls first), then by role and text. Roles are trimmed and
    lowercased, and null text is treated as empty. Each pair becomes one row, so it must fit in memory.
    """
    role = F.coalesce(
        F.nullif(F.lower(F.trim(text_or_empty("role"))), F.lit("")),
        F.lit(template.missing_role),
    )
    turn = F.struct("turn", role.alias("role"), text_or_empty().alias("text"))

    def collect_conversation(side: str) -> Column:
        sorted_turns = F.sort_array(F.collect_set(F.when(F.col("side") == side, turn)))
        return F.transform(sorted_turns, lambda item: item.dropFields("turn")).alias(
            side
        )

    valid_turns = turns.where(F.col("pair_id").isNotNull() & F.col("side").isin(*SIDES))
    pairs = valid_turns.groupBy("pair_id").agg(*map(collect_conversation, SIDES))
    turn_matches = F.array_append(
        F.zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    n_prompt_turns = F.col("n_prompt_turns")
    split_pairs = pairs.withColumn(
        "n_prompt_turns", (F.array_position(turn_matches, False) - 1).cast("int")
    ).select(
        "pair_id",
        "n_prompt_turns",
        F.slice("chosen", 1, n_prompt_turns).alias("prompt_turns"),
        *(
            F.slice(side, n_prompt_turns + 1, F.size(side)).alias(f"{side}_turns")
            for side in SIDES
        ),
    )

    completion_sizes = [F.size(f"{side}_turns") for side in SIDES]
    has_response = [
        F.array_contains(F.col(f"{side}_turns.role"), template.trained_role)
        for side in SIDES
    ]
    status = (
        F.when(n_prompt_turns + F.least(*completion_sizes) == 0, "missing_side")
        .when(F.greatest(*completion_sizes) == 0, "identical")
        .when(F.least(*has_response), "ok")
        .otherwise("no_response")
    )
    rendered = {
        part: _render_turns(F.col(f"{part}_turns"), template)
        for part in ("prompt", *SIDES)
    }
    return split_pairs.withColumns({"status": status} | rendered)


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        return F.concat(
            F.lit(template.start),
            turn["role"],
            F.lit("\n"),
            turn["text"],
            F.lit(f"{template.end}\n"),
        )

    return F.array_join(F.transform(turns, render_turn), "")


def tokenize_preferences(
    pairs: DataFrame,
    vocabulary: dict[bytes, int],
    template: ChatTemplate = ChatTemplate(),
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add ``prompt_ids`` and each completion's token ids and loss mask to the output of :func:`format_preferences`.

    The start and end special tokens take the two ids after the vocabulary. The same strings inside a
    message are encoded as ordinary text, which prevents special-token injection. The prompt is tokenized
    once and excluded from the loss. Texts are never truncated.
    """
    encoder_broadcast = pairs.sparkSession.sparkContext.broadcast(
        vars(BytePairEncoder.of(vocabulary, split_pattern))
    )
    start_id = max(vocabulary.values()) + 1
    end_id = max(vocabulary.values()) + 2
    schema = StructType.fromDDL(TOKEN_FIELDS)

    def encode_conversations(
        conversations: pa.Array,
    ) -> Iterator[tuple[list[int], list[bool]]]:
        encoder = BytePairEncoder(**encoder_broadcast.value)
        turns = conversations.flatten()
        roles = turns.field("role").to_pylist()
        footer, *headers = encoder.encode(
            pa.array([f"{role}\n" for role in ("", *roles)])
        ).to_pylist()
        encoded_turns = zip(
            roles, headers, encoder.encode(turns.field("text")).to_pylist()
        )
        for n_turns in conversations.value_lengths().to_pylist():
            ids, mask = [], []
            for role, header, body in islice(encoded_turns, n_turns):
                ids += [start_id, *header, *body, end_id, *footer]
                mask += [False] * (1 + len(header)) + [
                    role == template.trained_role
                ] * (len(body) + 1)
                mask += [False] * len(footer)
            yield ids, mask

    def tokenize_batches(batches: Iterable[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            for offset in range(0, len(columns[0]), ROWS_PER_SLICE):
                encoded_pairs = zip(
                    *(
                        encode_conversations(column.slice(offset, ROWS_PER_SLICE))
                        for column in columns
                    )
                )
                rows = [
                    (prompt[0], *chosen, *rejected)
                    for prompt, chosen, rejected in encoded_pairs
                ]
                yield pa.array(rows, to_arrow_type(schema))

    tokens = make_arrow_udf(tokenize_batches, schema)(
        "prompt_turns", "chosen_turns", "rejected_turns"
    ).alias("tokens")
    return (
        pairs.drop(*schema.names)
        .select(F.struct("*").alias("pair"), tokens)
        .select("pair.*", "tokens.*")
    )
