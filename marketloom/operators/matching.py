"""Top-k passage retrieval for each question, without materialising the cross join.

Each task scores its partition of the passages as matrices and emits only its local top k for each
question, so the shuffle holds at most ``k`` rows per question and task.
"""

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from marketloom.operators.arrays import top_k_indices, slice_batches
from marketloom.operators.ranking import SCORE_DECIMALS, top_per_group

MAX_BROADCAST_QUESTIONS = 20_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Maximum dimensions of a score matrix (questions x passages).
_TILE_QUESTIONS = 256
_TILE_PASSAGES = 4096
# Target number of passages cogrouped with each question block when there are too many questions to broadcast.
_GROUP_PASSAGES = 200_000


class RankingSpec(NamedTuple):
    """The integer key columns that identify a passage and break ties, and the precision for comparing scores."""

    key: tuple[str, ...] = ("passage_id",)
    decimals: int = SCORE_DECIMALS


class ScoreTile(NamedTuple):
    """Scores of questions (rows) against the passages at batch indices ``places``; ``-inf`` means no match."""

    question_ids: np.ndarray
    places: np.ndarray
    scores: np.ndarray


Scorer = Callable[[pa.Table], Callable[[pa.RecordBatch], Iterable[ScoreTile]]]
"""Takes a block of questions and returns a function that scores batches of passages against it."""


class _Hits(NamedTuple):
    question_id: np.ndarray
    keys: np.ndarray
    score: np.ndarray


def find_top_matches(
    questions: DataFrame,
    passages: DataFrame,
    scorer: Scorer,
    k: int,
    ranking: RankingSpec = RankingSpec(),
    max_broadcast_questions: int = MAX_BROADCAST_QUESTIONS,
) -> DataFrame:
    """Return the top ``k`` passages per question as ``question_id``, the passage key, ``hit_rank`` and ``score``.

    Questions within the broadcast limits are broadcast to avoid shuffling the passages. Above the
    limits, both sides are shuffled in bounded blocks, with the same result.
    """
    schema = ", ".join(
        [
            "question_id bigint",
            *[f"{column} bigint" for column in ranking.key],
            "score double",
        ]
    )

    def search(block: pa.Table, batches: Iterable[pa.RecordBatch]) -> pa.Table:
        return _search(block, batches, scorer, k, ranking)

    sample = questions.limit(max_broadcast_questions + 1).toArrow()
    if (
        sample.num_rows <= max_broadcast_questions
        and sample.nbytes <= MAX_BROADCAST_BYTES
    ):
        questions_bc = questions.sparkSession.sparkContext.broadcast(sample)
        hits = passages.mapInArrow(
            lambda batches: iter(search(questions_bc.value, batches).to_batches()),
            schema,
        )
    else:
        block_size = min(
            max_broadcast_questions,
            math.ceil(sample.num_rows * MAX_BROADCAST_BYTES / sample.nbytes),
        )
        cogrouped = _cogroup_blocks(questions, passages, ranking.key, block_size)
        hits = cogrouped.applyInArrow(
            lambda block, group: search(block, group.to_batches()), schema
        )
    order_by = [F.round("score", ranking.decimals).desc(), *ranking.key]
    keys = [
        col(column).cast(passages.schema[column].dataType) for column in ranking.key
    ]
    return top_per_group(hits, ["question_id"], order_by, k, "hit_rank").select(
        "question_id", *keys, "hit_rank", "score"
    )


def _cogroup_blocks(
    questions: DataFrame, passages: DataFrame, key: tuple[str, ...], size: int
) -> PandasCogroupedOps:
    """Cogroup every block of about ``size`` questions with every bounded block of passages."""
    block_counts = {
        "question": math.ceil(questions.count() / size),
        "passage": math.ceil(max(passages.count(), 1) / _GROUP_PASSAGES),
    }

    def group_by_block_pair(
        df: DataFrame, side: str, other_side: str, *id_cols: str
    ) -> GroupedData:
        block_id = pmod(F.hash(*id_cols), block_counts[side])
        other_block_ids = explode(sequence(lit(0), lit(block_counts[other_side] - 1)))
        replicated = df.withColumn(f"{side}_block", block_id).withColumn(
            f"{other_side}_block", other_block_ids
        )
        return replicated.groupBy("question_block", "passage_block")

    question_blocks = group_by_block_pair(
        questions, "question", "passage", "question_id"
    )
    return question_blocks.cogroup(
        group_by_block_pair(passages, "passage", "question", *key)
    )


def _search(
    questions: pa.Table,
    passages: Iterable[pa.RecordBatch],
    scorer: Scorer,
    k: int,
    ranking: RankingSpec,
) -> pa.Table:
    empty_hits = _Hits(
        np.empty(0, np.int64), np.empty((0, len(ranking.key)), np.int64), np.empty(0)
    )
    scorers = [scorer(block) for block in slice_batches([questions], _TILE_QUESTIONS)]
    top_hits = [empty_hits] * len(scorers)
    for batch in slice_batches(passages, _TILE_PASSAGES):
        sorted_batch = batch.sort_by([(column, "ascending") for column in ranking.key])
        keys = np.column_stack(
            [sorted_batch[column].to_numpy() for column in ranking.key]
        )
        for block_index, score_batch in enumerate(scorers):
            tile_hits = (
                _top_k_tile_hits(tile, keys, k, ranking.decimals)
                for tile in score_batch(sorted_batch)
            )
            top_hits[block_index] = _merge_top_k_hits(
                [top_hits[block_index], *tile_hits], k, ranking.decimals
            )
    hits = _concat_hits([empty_hits, *top_hits])
    return pa.table(
        {
            "question_id": hits.question_id,
            **dict(zip(ranking.key, hits.keys.T)),
            "score": hits.score,
        }
    )


def _top_k_tile_hits(tile: ScoreTile, keys: np.ndarray, k: int, decimals: int) -> _Hits:
    rows, columns = top_k_indices(tile.scores, k, decimals)
    return _Hits(
        tile.question_ids[rows], keys[tile.places[columns]], tile.scores[rows, columns]
    )


def _concat_hits(parts: list[_Hits]) -> _Hits:
    return _Hits(*map(np.concatenate, zip(*parts)))


def _merge_top_k_hits(parts: list[_Hits], k: int, decimals: int) -> _Hits:
    hits = _concat_hits(parts)
    order = np.lexsort(
        (*hits.keys.T[::-1], -hits.score.round(decimals), hits.question_id)
    )
    question_ids = hits.question_id[order]
    ranks = np.arange(len(order)) - np.searchsorted(question_ids, question_ids)
    return _Hits(*(column[order[ranks < k]] for column in hits))
