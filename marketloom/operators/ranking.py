"""Top-N ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, row_number

# Scores are compared at this precision, so that floating-point noise never breaks a tie.
SCORE_DECIMALS = 9


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a skewed group is never sent to one task in full.
    """
    ranked = df.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
    )
    return ranked.filter(col(rank_col) <= n)


def order_by_score(score_col: str, tie_break_col: str) -> list[Column]:
    """Return sort expressions for rounded score descending, then ``tie_break_col`` ascending."""
    return [F.round(score_col, SCORE_DECIMALS).desc(), asc(tie_break_col)]
