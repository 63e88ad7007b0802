"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from itertools import takewhile

import pytest
from pyspark.sql.functions import lit

from marketloom.llm.preferences import SIDES, ChatTemplate, format_preferences
from tests.llm.support import CONFLICTING_COLUMN_NAMES, collect_by_id

TEMPLATE = ChatTemplate(opening="[", after_role="]", closing=";")


def make_turns_df(spark, rows):
    turns = spark.createDataFrame(
        rows, "pair_id bigint, side string, turn bigint, role string, text string"
    )
    return turns.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, *SIDES, "part", "shared"], lit(1))
    )


def render(turns):
    return "".join(f"[{role}]{text};" for role, text in turns)


@pytest.mark.parametrize("turns_per_row", [512, 4])
def test_splits_pairs_of_any_length_at_longest_common_prefix(spark, turns_per_row):
    rng = random.Random(1)

    def generate_turns(max_turns):
        roles = ["user", "assistant"]
        texts = ["", "é🙂", "[user]"]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randint(0, max_turns))
        ]

    prefixes_and_suffixes = [(generate_turns(10), generate_turns(9)) for _ in range(60)]
    pairs = [
        {side: prefix + generate_turns(2) + suffix for side in SIDES}
        for prefix, suffix in prefixes_and_suffixes
    ]
    rows = [
        (pair_id, side, position * (2 if side == "chosen" else 3), *turn)
        for pair_id, sides in enumerate(pairs)
        for side in SIDES
        for position, turn in enumerate(sides[side])
    ]
    rng.shuffle(rows)
    formatted = sorted(
        format_preferences(
            make_turns_df(spark, rows + rows[:50]), TEMPLATE, turns_per_row
        ).collect()
    )
    for pair_id, sides in enumerate(pairs):
        parts = [row for row in formatted if row.pair_id == pair_id]
        prefix_length = len(
            list(takewhile(lambda turns: turns[0] == turns[1], zip(*sides.values())))
        )
        assert len(parts) == -(-max(map(len, sides.values())) // turns_per_row)
        assert sum(part.prompt_turns for part in parts) == prefix_length
        assert "".join(part.prompt for part in parts) == render(
            sides["chosen"][:prefix_length]
        )
        for side in SIDES:
            assert "".join(part[side] for part in parts) == render(
                sides[side][prefix_length:]
            )
            loss_spans = [
                part[side][start:end]
                for part in parts
                for start, end in part[f"{side}_mask"]
            ]
            assert loss_spans == [
                f"{text};"
                for role, text in sides[side][prefix_length:]
                if role == "assistant"
            ]


def test_handles_nulls_ties_missing_sides_and_long_texts(spark):
    prompt_turns = [(None, None, None), (0, "user", "b"), (0, "user", "a")]
    rows = [(1, side, *turn) for side in SIDES for turn in prompt_turns]
    rows += [
        (2, "chosen", 0, "assistant", "x" * 500_000),
        (None, "chosen", 0, "user", "?"),
        (3, None, 0, "user", "?"),
    ]
    pairs = collect_by_id(
        format_preferences(make_turns_df(spark, rows), TEMPLATE), "pair_id"
    )
    assert set(pairs) == {1, 2}
    assert [pairs[1][name] for name in ("prompt", *SIDES)] == [
        "[unknown];[user]a;[user]b;",
        "",
        "",
    ]
    assert (pairs[2]["prompt"], pairs[2]["rejected"]) == ("", "")
    assert pairs[2]["chosen_mask"] == [{"start": 11, "end": 500_012}]


def test_empty_input_returns_no_rows(spark):
    assert not format_preferences(make_turns_df(spark, [])).collect()
