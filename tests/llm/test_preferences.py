"""Tests for preference pair formatting and tokenization. All chat turns are synthetic."""

import os
import random
from itertools import takewhile

import pytest
import tiktoken

from factorloom.llm import queries
from factorloom.llm.byte_pairs import SPLIT_PATTERN, read_vocabulary
from factorloom.llm.preferences import format_preferences, tokenize_preferences

TURN_SCHEMA = (
    "pair_id long, side string, turn long, role string, text string, chosen string"
)
PROMPT_TURNS = [
    ("system", "Be brief."),
    ("user", "Héllo <|im_end|> 😀"),
    ("assistant", "Hi."),
    ("user", "2+2?"),
]


def make_turn_rows(pair_id, chosen, rejected):
    sides = {"chosen": chosen, "rejected": rejected}
    return [
        (pair_id, side, n, *turn, "extra")
        for side, turns in sides.items()
        for n, turn in enumerate(turns)
    ]


def format_turn_rows(spark, rows):
    return format_preferences(spark.createDataFrame(rows[::-1], TURN_SCHEMA))


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


def test_prompt_ends_at_first_differing_turn(spark):
    final_turn = ("user", "Thanks.")
    rows = make_turn_rows(
        1,
        [PROMPT_TURNS[3], ("assistant", "4"), final_turn],
        [PROMPT_TURNS[3], ("assistant", "5"), final_turn],
    )
    pair = format_turn_rows(spark, rows).first()
    assert (pair.n_prompt_turns, pair.status, pair.prompt) == (
        1,
        "ok",
        "<|im_start|>user\n2+2?<|im_end|>\n",
    )
    assert (
        pair.chosen
        == "<|im_start|>assistant\n4<|im_end|>\n<|im_start|>user\nThanks.<|im_end|>\n"
    )
    assert pair.rejected == pair.chosen.replace("4", "5")


def test_assigns_status_to_edge_case_pairs(spark):
    response = [("assistant", "4")]
    rows = [
        *make_turn_rows(1, PROMPT_TURNS, PROMPT_TURNS) * 2,
        *make_turn_rows(2, PROMPT_TURNS, []),
        *make_turn_rows(3, PROMPT_TURNS + response, PROMPT_TURNS),
        *make_turn_rows(
            4,
            [(" User", None), (None, "?"), *response],
            [("user", ""), ("", "?"), ("assistant", None)],
        ),
        *make_turn_rows(5, response, [("assistant", "5")]),
        *[
            (5, side, None, "user", text, None)
            for side in ("chosen", "rejected")
            for text in "ba"
        ],
        *make_turn_rows(None, PROMPT_TURNS, response),
        (6, None, 0, "user", "lost", None),
    ]
    pairs = format_turn_rows(spark, rows).orderBy("pair_id").collect()
    assert [(pair.status, pair.n_prompt_turns) for pair in pairs] == [
        ("identical", 4),
        ("missing_side", 0),
        ("no_response", 4),
        ("ok", 2),
        ("ok", 2),
    ]
    assert [turn.text for turn in pairs[4].prompt_turns] == ["a", "b"]


def test_tokens_round_trip_and_loss_masks_cover_only_assistant_responses(
    spark, vocabulary
):
    long_response = "four " * 30_000 + " " * 120_000 + "!"
    chosen = [("assistant", long_response), ("user", "Sure?"), ("assistant", "Yes.")]
    rejected = [("assistant", "")]
    pair = tokenize_preferences(
        format_turn_rows(
            spark, make_turn_rows(1, PROMPT_TURNS + chosen, PROMPT_TURNS + rejected)
        ),
        vocabulary,
    ).first()
    start_id = len(vocabulary)
    end_id = len(vocabulary) + 1
    id_to_token = {token_id: token for token, token_id in vocabulary.items()} | {
        start_id: b"<|im_start|>",
        end_id: b"<|im_end|>",
    }

    def decode(ids, mask=None):
        return b"".join(
            id_to_token[n]
            for n, keep in zip(ids, mask or [True] * len(ids), strict=True)
            if keep
        ).decode()

    assert [
        decode(pair[f"{part}_ids"]) for part in ("prompt", "chosen", "rejected")
    ] == [
        pair.prompt,
        pair.chosen,
        pair.rejected,
    ]
    assert pair.prompt_ids.count(end_id) == len(PROMPT_TURNS)
    assert (
        decode(pair.chosen_ids, pair.chosen_mask)
        == f"{long_response}<|im_end|>Yes.<|im_end|>"
    )
    assert decode(pair.rejected_ids, pair.rejected_mask) == "<|im_end|>"


def test_long_text_without_spaces_matches_unchunked_encoding(spark, vocabulary):
    text = "\n".join(
        random.Random(1).choices(["international", "understanding", "it's"], k=20_000)
    )
    pair = tokenize_preferences(
        format_turn_rows(spark, make_turn_rows(1, [("assistant", text)], [])),
        vocabulary,
    ).first()
    encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}
    )
    assert [n for n, in_loss in zip(pair.chosen_ids, pair.chosen_mask) if in_loss][
        :-1
    ] == encoding.encode(text)


def test_query_matches_longest_common_prefix_reference(spark, tmp_path):
    def render(turns):
        return "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )

    def expected_row(chosen, rejected):
        n = len(
            list(takewhile(lambda turns: turns[0] == turns[1], zip(chosen, rejected)))
        )
        return n, render(chosen[:n]), render(chosen[n:]), render(rejected[n:])

    rng, pairs = random.Random(2), []
    for _ in range(200):
        prefix, *suffixes = (
            rng.choices([*PROMPT_TURNS[2:], ("user", "Hi.")], k=rng.randrange(4))
            for _ in range(3)
        )
        pairs += [[prefix + suffix for suffix in suffixes]] * any([prefix, *suffixes])
    turns = [
        turn
        for pair_id, pair in enumerate(pairs)
        for turn in make_turn_rows(pair_id, *pair)
    ]
    spark.createDataFrame(rng.sample(turns, len(turns)), TURN_SCHEMA).write.parquet(
        f"{tmp_path}/preference_turns.parquet"
    )
    actual = queries.preference_pairs(spark, str(tmp_path)).orderBy("pair_id").collect()
    assert [(p.n_prompt_turns, p.prompt, p.chosen, p.rejected) for p in actual] == [
        expected_row(*pair) for pair in pairs
    ]


def test_empty_input_returns_no_pairs(spark, vocabulary):
    assert tokenize_preferences(format_turn_rows(spark, []), vocabulary).collect() == []
