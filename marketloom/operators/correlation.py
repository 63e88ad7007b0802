"""Top-k correlation search among the daily time series of each group."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
)

from marketloom.operators.arrays import top_k_indices, list_parent_indices
from marketloom.operators.joins import join_skewed
from marketloom.operators.ranking import order_by_score, top_per_group

_PEERS_SCHEMA = (
    "name string, peer string, group string, common_days bigint, correlation double"
)
# Below this ratio of variance to sum of squares, cancellation loses too much precision, so the pair is recomputed directly.
_ILL_CONDITIONED = 1e-3


def find_most_correlated(
    observations_df: DataFrame,
    members_df: DataFrame,
    k: int,
    min_days: int,
    block_size: int = 1024,
) -> DataFrame:
    """Return the ``k`` peers with the highest Pearson correlation for each series, ranked by ``peer_rank``.

    ``observations_df`` holds ``name``, ``day`` and ``value``, with one row per name and day, and ``members_df`` maps
    each ``name`` to its ``group``. Two series are compared on their common days, provided there are at least
    ``min_days`` and neither series is constant over them.

    The result is exact without materialising a row per pair. Each group is hash-partitioned into blocks of about
    ``block_size`` series, and a task multiplies two blocks as matrices and emits only the top ``k`` peers per series.
    """
    block_counts_df = members_df.groupBy("group").agg(
        ceil(count("*") / block_size).cast("int").alias("blocks")
    )
    block_assignments_df = join_skewed(
        members_df, block_counts_df, ["group"]
    ).withColumn("block", pmod(F.hash("name"), "blocks"))
    series_df = observations_df.groupBy("name").agg(
        collect_list(struct(unix_date("day").alias("day"), "value")).alias("points")
    )

    def correlate_block_pair(table: pa.Table) -> pa.Table:
        return _find_top_peers(table.sort_by("name"), k, min_days)

    candidates_df = (
        series_df.join(block_assignments_df, "name")
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("group", "low", "high")
        .applyInArrow(correlate_block_pair, _PEERS_SCHEMA)
    )
    return top_per_group(
        candidates_df, ["name"], order_by_score("correlation", "peer"), k, "peer_rank"
    )


def _find_top_peers(table: pa.Table, k: int, min_days: int) -> pa.Table:
    values = _pivot_by_day(table["points"])
    blocks = table["block"].to_numpy()
    low_block = table["low"][0].as_py()
    high_block = table["high"][0].as_py()
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    common_days, correlations = _correlate(values[left], values[right], min_days)
    if low_block == high_block:
        # Mirror one triangle so that the correlation matrix is exactly symmetric.
        correlations = np.where(
            np.tri(len(left), dtype=bool), correlations.T, correlations
        )
        np.fill_diagonal(correlations, np.nan)
    top_peers = [_select_top_k(left, right, common_days, correlations, k)]
    if low_block != high_block:
        top_peers.append(_select_top_k(right, left, common_days.T, correlations.T, k))
    series_indices, peer_indices, common_days, correlations = (
        np.concatenate(column) for column in zip(*top_peers)
    )
    return pa.table(
        {
            "name": table["name"].take(series_indices),
            "peer": table["name"].take(peer_indices),
            "group": table["group"].take(series_indices),
            "common_days": common_days.astype(np.int64),
            "correlation": correlations,
        }
    )


def _pivot_by_day(points: pa.ChunkedArray) -> np.ndarray:
    """Pivot to a matrix with one row per series and one column per day. Missing values are NaN."""
    flat_points = pc.list_flatten(points)
    days, columns = np.unique(
        pc.struct_field(flat_points, "day").to_numpy(), return_inverse=True
    )
    values = np.full((len(points), len(days)), np.nan)
    values[list_parent_indices(points), columns] = pc.struct_field(
        flat_points, "value"
    ).to_numpy()
    return values


def _correlate(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common day count and correlation of each left/right pair. Ineligible pairs get a NaN correlation."""
    left_mask = (~np.isnan(left)).astype(float)
    right_mask = (~np.isnan(right)).astype(float)
    common_days = left_mask @ right_mask.T
    with np.errstate(all="ignore"):
        x = _centre_rows(left, left_mask > 0)
        y = _centre_rows(right, right_mask > 0)
        sum_x, sum_y = x @ right_mask.T, left_mask @ y.T
        sum_sq_x = (x * x) @ right_mask.T
        sum_sq_y = left_mask @ (y * y).T
        sum_sq_dev_x = sum_sq_x - sum_x**2 / common_days
        sum_sq_dev_y = sum_sq_y - sum_y**2 / common_days
        correlations = (x @ y.T - sum_x * sum_y / common_days) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )
        ill_conditioned = (sum_sq_dev_x <= _ILL_CONDITIONED * sum_sq_x) | (
            sum_sq_dev_y <= _ILL_CONDITIONED * sum_sq_y
        )
        ill_conditioned &= common_days >= min_days
        for row in np.flatnonzero(ill_conditioned.any(axis=1)):
            correlations[row, ill_conditioned[row]] = _correlate_directly(
                left[row], right[ill_conditioned[row]]
            )
    return common_days, np.where(
        common_days >= min_days, correlations.clip(-1, 1), np.nan
    )


def _correlate_directly(series: np.ndarray, peers: np.ndarray) -> np.ndarray:
    common_mask = ~np.isnan(series) & ~np.isnan(peers)
    x = _centre_rows(series, common_mask)
    y = _centre_rows(peers, common_mask)
    correlations = (x * y).sum(axis=1) / np.sqrt(
        (x * x).sum(axis=1) * (y * y).sum(axis=1)
    )
    return np.where(
        _has_variance(series, common_mask) & _has_variance(peers, common_mask),
        correlations,
        np.nan,
    )


def _centre_rows(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    means = np.where(mask, values, 0).sum(axis=1, keepdims=True) / mask.sum(
        axis=1, keepdims=True
    )
    return np.where(mask, values - means, 0)


def _has_variance(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return np.where(mask, values, np.inf).min(axis=1) < np.where(
        mask, values, -np.inf
    ).max(axis=1)


def _select_top_k(
    series_indices: np.ndarray,
    peer_indices: np.ndarray,
    common_days: np.ndarray,
    correlations: np.ndarray,
    k: int,
) -> tuple:
    rows, columns = top_k_indices(
        np.where(np.isnan(correlations), -np.inf, correlations), k
    )
    return (
        series_indices[rows],
        peer_indices[columns],
        common_days[rows, columns],
        correlations[rows, columns],
    )
