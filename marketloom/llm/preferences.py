"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns on each side form
its completion, with a loss mask that restricts training to the characters written by the assistant.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from marketloom.operators.joins import join_skewed
from marketloom.operators.sequences import with_prefix_sums
from marketloom.sources.scratch import materialize_lookup

SIDES = ("chosen", "rejected")

_TURN_ORDER = ("turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``after_role``, text, ``closing``."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.closing))

    def render(self, turns: Column) -> Column:
        return array_join(
            transform(turns, lambda turn: concat(self.header(turn), self.body(turn))),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the half-open code point spans of the ``trained_role`` turn bodies in the rendered text."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(self.header(turn))
            end = start + length(self.body(turn))
            extended = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"] == self.trained_role, extended).otherwise(
                acc["spans"]
            )
            return struct(end.alias("length"), spans.alias("spans"))

        initial = struct(lit(0), array()).cast(
            "struct<length: int, spans: array<struct<start: int, end: int>>>"
        )
        return aggregate(turns, initial, add_turn)["spans"]


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_row: int = 512
) -> DataFrame:
    """Render rows of ``pair_id``, ``side`` (one of ``SIDES``), ``turn``, ``role`` and ``text`` as training pairs.

    Returns the ``prompt`` with its ``prompt_turns``, the ``chosen`` and ``rejected`` completions, and a ``_mask`` of
    spans for each. The prompt plus a completion is always that side's full conversation. Each pair produces one row,
    with ``part`` 0, unless a side has more than ``turns_per_row`` turns. Such pairs are split into multiple parts,
    whose texts must be concatenated, so that no task ever holds a conversation of unbounded length.

    Turns are ordered by number (nulls first), then by role and text, and are compared by role and text. Rows are
    deduplicated. A null role becomes "unknown" and a null text becomes empty. Identical sides produce empty
    completions, and a missing side produces an empty prompt. Rows without a ``pair_id`` or a valid side are dropped.
    Other columns are ignored, and empty input returns no rows.
    """
    valid_turns = turns.filter(col("pair_id").isNotNull() & col("side").isin(*SIDES))
    filled = valid_turns.select("pair_id", "side", *_TURN_ORDER).fillna(
        {"role": "unknown", "text": ""}
    )
    turn_counts = filled.groupBy("pair_id").count()
    long_pairs = materialize_lookup(
        turn_counts.filter(col("count") > turns_per_row).select("pair_id")
    )

    short_parts = _aggregate_parts(
        filled.join(long_pairs, "pair_id", "left_anti").withColumn("part", lit(0))
    )
    long_parts = _aggregate_long_pairs(
        filled.join(long_pairs, "pair_id", "left_semi"), turns_per_row
    )
    completions = {side: F.slice(side, col("shared") + 1, size(side)) for side in SIDES}
    return short_parts.unionByName(long_parts).select(
        "pair_id",
        "part",
        col("shared").alias("prompt_turns"),
        template.render(F.slice("chosen", 1, col("shared"))).alias("prompt"),
        *[
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ],
        *[
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ],
    )


def _aggregate_parts(turns: DataFrame) -> DataFrame:
    """Collect each part's turns into one array per side, with the length of their common prefix as ``shared``."""
    turns_by_side = {
        side: when(col("side") == side, struct(*_TURN_ORDER)) for side in SIDES
    }
    turn_arrays = [
        sort_array(collect_set(turn)).alias(side)
        for side, turn in turns_by_side.items()
    ]
    parts = turns.groupBy("pair_id", "part").agg(*turn_arrays)
    matches = zip_with(
        *SIDES, lambda x, y: x["role"].eqNullSafe(y["role"]) & (x["text"] == y["text"])
    )
    return parts.withColumn(
        "shared", array_position(array_append(matches, False), False).cast("int") - 1
    )


def _aggregate_long_pairs(turns: DataFrame, turns_per_row: int) -> DataFrame:
    numbered = with_prefix_sums(
        turns.distinct(), ["pair_id", "side"], _TURN_ORDER, place=lit(1)
    )
    parts = _aggregate_parts(
        numbered.withColumn("part", floor(col("place") / turns_per_row).cast("int"))
    )
    diverging = parts.filter(col("shared") < greatest(*map(size, SIDES)))
    first_divergence = diverging.groupBy("pair_id").agg(F.min("part").alias("fork"))
    prefix_length = when(col("part") > col("fork"), 0).otherwise(col("shared"))
    return (
        join_skewed(parts, first_divergence, ["pair_id"], "left")
        .withColumn("shared", prefix_length)
        .drop("fork")
    )
