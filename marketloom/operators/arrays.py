"""Matrix helpers for the work that tasks do on Arrow batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketloom.operators.ranking import SCORE_DECIMALS


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix of doubles, one row each."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1)


def to_float_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists of floats."""
    rows, width = matrix.shape
    offsets = np.arange(rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float32).ravel())


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1. Rows of zeros stay as they are."""
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(lengths > 0, lengths, 1)


def top_k_indices(
    scores: np.ndarray, k: int, decimals: int = SCORE_DECIMALS
) -> tuple[np.ndarray, np.ndarray]:
    """The row and column numbers of each row's ``k`` highest scores above minus infinity; earlier columns win ties."""
    chosen = scores > -np.inf
    if scores.shape[1] > k:
        rounded = scores.round(decimals)
        last_place = np.partition(rounded, -k, axis=1)[:, [-k]]
        chosen &= rounded >= last_place
        for row in np.flatnonzero(chosen.sum(axis=1) > k):
            tied = np.flatnonzero(rounded[row] == last_place[row])
            chosen[row, tied[k - chosen[row].sum() :]] = False
    return np.nonzero(chosen)


def count_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """How often each pair of row and column number occurs."""
    cells = rows.astype(np.int64) * shape[1] + columns.astype(np.int64)
    return (
        np.bincount(cells, minlength=shape[0] * shape[1])
        .reshape(shape)
        .astype(np.float64)
    )


def count_items(lists: pa.Array | pa.ChunkedArray, vocabulary: pa.Array) -> np.ndarray:
    """How often each list (row) holds each item of the vocabulary (column). Other items are ignored."""
    columns = lookup_indices(pc.list_flatten(lists), vocabulary)
    known = columns >= 0
    return count_matrix(
        list_parent_indices(lists)[known], columns[known], (len(lists), len(vocabulary))
    )


def list_parent_indices(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """For each item of the flattened lists, the number of the list that holds it."""
    return np.repeat(np.arange(len(lists)), list_lengths(lists))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The length of each list, 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_lists(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.Array:
    """Consecutive values as a column of lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values
    )


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every number of the half-open ranges, in order, and for each the index of its range."""
    lengths = ends - starts
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return np.arange(len(owners)) + (ends - np.cumsum(lengths))[owners], owners


def run_starts(values: np.ndarray) -> np.ndarray:
    """The index at which each run of equal values begins."""
    opens_run = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens_run[1:])
    return np.flatnonzero(opens_run)


def lookup_indices(
    values: pa.Array | pa.ChunkedArray, vocabulary: pa.Array
) -> np.ndarray:
    """The place of each value in the vocabulary; -1 for null and for values that it doesn't hold."""
    return pc.index_in(values, vocabulary, skip_nulls=True).fill_null(-1).to_numpy()


def slice_batches(
    batches: Iterable[pa.RecordBatch | pa.Table], rows: int
) -> Iterator[pa.RecordBatch | pa.Table]:
    """The same rows in non-empty pieces of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
