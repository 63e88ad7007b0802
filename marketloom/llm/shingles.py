"""Represent texts as sets of hashed word shingles, sorted in a global order that puts rare shingles first."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from marketloom.operators.arrays import run_starts

# A token packs a shingle's hash into its low bits and the shingle's frequency class into its high bits.
_HASH_BITS = 56
_ORDINARY_CLASSES = 80
# Tokens at or above this value are far more frequent than the rest, e.g. boilerplate.
FIRST_COMMON_TOKEN = _ORDINARY_CLASSES << _HASH_BITS

_COUNTER_SLICES = 256
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a UTF-8 text's ``width``-word shingles.

    With fewer than ``width`` words, all of them form one shingle. Words are split on ASCII whitespace, and only ASCII
    letters are lowercased.
    """
    words = (text or b"").lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = max(min(width, len(words)), 1)
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        hashes = (
            (hashes ^ (hashes >> 31)) + word_hashes[offset : offset + len(hashes)]
        ) * _ODD_MULTIPLIER
    hashes = np.sort((hashes >> (64 - _HASH_BITS)).view(np.int64))
    return hashes[run_starts(hashes)]


def ordered_tokens(
    texts: pa.Array, width: int, classes: np.ndarray
) -> list[np.ndarray]:
    """Return each text's shingle tokens in ascending order, i.e. rarest first by ``compute_frequency_classes``."""
    sets = (shingle_hashes(text, width) for text in texts.cast(pa.binary()).to_pylist())
    return [
        np.sort(
            hashes | classes[hashes & (len(classes) - 1)].astype(np.int64) << _HASH_BITS
        )
        for hashes in sets
    ]


def compute_frequency_classes(
    docs: DataFrame, width: int, counter_bits: int
) -> np.ndarray:
    """Count all shingles in ``2 ** counter_bits`` hashed counters, and assign each a frequency class from 0 to 127.

    The result has a fixed size of one byte per counter, regardless of corpus size. Shingles that collide on a
    counter share a class, which can slow down a search but never affects correctness.
    """
    num_counters = 1 << counter_bits
    schema = "part int, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.int64)
        for batch in batches:
            for text in batch["text"].cast(pa.binary()).to_pylist():
                counts[shingle_hashes(text, width) & (num_counters - 1)] += 1
        if counts.any():
            yield _to_record_batch(dict(enumerate(counts.reshape(_COUNTER_SLICES, -1))))

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for part, counts in zip(
                batch["part"].to_pylist(), batch["counts"].to_pylist()
            ):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.int64)
        yield _to_record_batch(totals)

    parts = (
        docs.select("text")
        .mapInArrow(count, schema)
        .repartition("part")
        .mapInArrow(sum_counts, schema)
        .toArrow()
    )
    if not parts.num_rows:
        return np.zeros(num_counters, np.uint8)
    counts = np.frombuffer(
        b"".join(parts.sort_by("part")["counts"].to_pylist()), np.int64
    )
    bin_edges = np.quantile(
        counts[counts > 0], np.arange(1, _ORDINARY_CLASSES) / _ORDINARY_CLASSES
    )
    threshold_ratio = np.maximum(counts / (2 * counts.mean() + 64), 1)
    quantile_bins = np.searchsorted(bin_edges, counts)
    return np.where(
        threshold_ratio > 1, _ORDINARY_CLASSES + np.log2(threshold_ratio), quantile_bins
    ).astype(np.uint8)


def _to_record_batch(counts_by_part: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = pa.array(
        [counts.tobytes() for counts in counts_by_part.values()], pa.binary()
    )
    return pa.record_batch(
        {"part": pa.array(list(counts_by_part), pa.int32()), "counts": counts}
    )
