"""Byte-level byte-pair encoding (BPE) implemented as a tree reduction.

Encodings form a monoid: the empty encoding is the identity, and ``TreeEncoder.join`` combines the encodings of two
byte strings into the encoding of their concatenation. A string is encoded by encoding its halves and joining them.

The join relies on this property: a token sequence is the encoding of its bytes if and only if every adjacent pair
of tokens is the encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

import base64
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from marketloom.llm.corpus import configure_arrow_batch_size
from marketloom.llm.memo import BoundedCache, WordCache, WordSpans, pack_ids
from marketloom.operators.arrays import expand_ranges, list_lengths, to_lists

# Pre-tokenization pattern used by common byte-level vocabularies. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum number of children concatenated into each node of the decoding tree.
_FAN_IN = 32
# Per-task size limit for the half and window caches. The pre-token cache is smaller, as whole words are cached too.
_MAX_CACHE_ENTRIES = 80_000

Tokens = tuple[bytes, ...]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary file in which each line has a Base64-encoded token and its rank, which is also its id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_bytes(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add an ``ids`` column with the token ids of ``text``, encoding each ``SPLIT_PATTERN`` match separately.

    Null or empty text yields an empty array, and special tokens are treated as plain text. Rows are encoded
    independently, without truncation or deduplication. Other columns pass through; an existing ``ids`` is replaced.
    """
    return docs.withColumn(
        "ids",
        arrow_udf(_make_batch_encoder(docs.sparkSession, ranks), "array<int>")("text"),
    )


def decode_bytes(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add a ``decoded`` column with the bytes decoded from ``ids``.

    The result is null if ``ids`` is null or contains a null or an out-of-vocabulary id. Other columns pass
    through; an existing ``decoded`` is replaced.
    """
    return df.withColumn(
        "decoded",
        arrow_udf(_make_batch_decoder(df.sparkSession, ranks), "binary")("ids"),
    )


def encode_and_decode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Fuse ``encode_bytes`` and ``decode_bytes`` into one UDF, using one Python worker per task instead of two."""
    encode = _make_batch_encoder(docs.sparkSession, ranks)
    decode = _make_batch_decoder(docs.sparkSession, ranks)

    @arrow_udf("struct<ids: array<int>, decoded: binary>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])
            for ids in encode(batches)
        )

    result = round_trip_udf("text")
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def _make_batch_encoder(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Callable[[Iterator], Iterator[pa.Array]]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
    configure_arrow_batch_size(spark)
    vocabulary = spark.sparkContext.broadcast(dict(ranks))
    cache = WordCache(spark, slot_bits=20)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pattern = regex.compile(SPLIT_PATTERN)
        encoder = TreeEncoder(vocabulary.value)
        encode_pretoken = BoundedCache(
            encoder.packed_ids, _MAX_CACHE_ENTRIES // 4
        ).__getitem__

        def encode_word(word: bytes) -> bytes:
            # Merge windows never cross pre-token boundaries, so pre-token encodings can simply be concatenated.
            return b"".join(
                map(encode_pretoken, pattern.findall(word.decode(), concurrent=False))
            )

        for texts in batches:
            # No match extends from a word into trailing whitespace, so a word splits the same way in any context.
            yield cache.map(
                WordSpans(texts, with_spaces=True),
                lambda words: map(encode_word, words),
            )
        encoder.forget()

    return encode


def _make_batch_decoder(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Callable[[pa.Array], pa.Array]:
    configure_arrow_batch_size(spark)
    id_to_token = {rank: token for token, rank in ranks.items()}
    vocabulary = spark.sparkContext.broadcast(
        pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())
    )

    def decode(ids: pa.Array) -> pa.Array:
        flat_ids = pc.list_flatten(ids)
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocabulary.value))
        )
        decoded = _tree_concatenate(
            vocabulary.value.take(pc.if_else(in_range, flat_ids, None)),
            list_lengths(ids),
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    return decode


def _tree_concatenate(nodes: pa.Array, nodes_per_tree: np.ndarray) -> pa.Array:
    """Concatenate each consecutive group of byte strings by tree reduction, one level at a time across all groups."""
    while (nodes_per_tree > _FAN_IN).any():
        parents_per_tree = -(-nodes_per_tree // _FAN_IN)
        parent_indices, tree_indices = expand_ranges(
            np.zeros_like(parents_per_tree), parents_per_tree
        )
        child_counts = np.minimum(
            nodes_per_tree[tree_indices] - parent_indices * _FAN_IN, _FAN_IN
        )
        nodes = pc.binary_join(to_lists(nodes, child_counts), b"")
        nodes_per_tree = parents_per_tree
    return pc.binary_join(to_lists(nodes, nodes_per_tree), b"")


class TreeEncoder:
    """Divide-and-conquer BPE encoder. Short halves and boundary windows recur, so their encodings are cached."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        # Long halves only repeat back to back, in runs such as a line of dashes, so a small LRU cache is enough.
        self._halves = BoundedCache(lru_cache(32)(self.encode), _MAX_CACHE_ENTRIES)
        self._windows = BoundedCache(self._merge_by_rank, _MAX_CACHE_ENTRIES)

    def forget(self) -> None:
        """Clear the caches. Their reference cycle with the encoder would otherwise hold the memory until a full GC."""
        self._halves.clear()
        self._windows.clear()

    def packed_ids(self, pretoken: str) -> bytes:
        """Return the packed token ids of one pre-token. A pre-token that is in the vocabulary is never split."""
        data = pretoken.encode()
        return pack_ids(
            map(
                self.ranks.__getitem__,
                (data,) if data in self.ranks else self.encode(data),
            )
        )

    def encode(self, data: bytes) -> Tokens:
        if len(data) < 2:
            return (data,) if data else ()
        middle = len(data) // 2
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings by re-encoding a window around their boundary.

        The window doubles on a side whenever its edge token and the adjacent token re-encode differently. Once both
        edge pairs are stable, every adjacent pair in the sequence is too, so no token outside the window changes.
        """
        if not left or not right:
            return left + right
        encode_window = self._windows.__getitem__
        left_width = right_width = 1
        while True:
            prefix = left[:-left_width]
            suffix = right[right_width:]
            window = encode_window(b"".join(left[-left_width:] + right[:right_width]))
            if prefix and encode_window(prefix[-1] + window[0]) != (
                prefix[-1],
                window[0],
            ):
                left_width *= 2
            elif suffix and encode_window(window[-1] + suffix[0]) != (
                window[-1],
                suffix[0],
            ):
                right_width *= 2
            else:
                return prefix + window + suffix

    def _merge_by_rank(self, data: bytes) -> Tokens:
        """Repeatedly merge the lowest-ranked adjacent pair, leftmost first on ties, until no merges remain."""
        get_rank, size = self.ranks.get, len(data)
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        pairs = (
            (get_rank(data[start : start + 2]), start, start + 1, start + 2)
            for start in range(size - 1)
        )
        merge_heap = sorted(merge for merge in pairs if merge[0] is not None)
        while merge_heap:
            _, start, middle, end = heappop(merge_heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start > 0 and (rank := get_rank(data[starts[start] : end])) is not None:
                heappush(merge_heap, (rank, starts[start], start, end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heappush(merge_heap, (rank, start, end, ends[end]))
        return tuple(data[start:end] for start, end in zip(range(size), ends) if end)
