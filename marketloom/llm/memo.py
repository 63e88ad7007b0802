"""Per-word memoization, which pays off because most words in a text have been seen before."""

from array import array
from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from marketloom.operators.arrays import expand_ranges

# Per-word results are stored as 32-bit values.
VALUE_BYTES = 4

# A key is the word's bytes, zero-padded, plus a trailing length byte. Longer words rarely recur and aren't cached.
_KEY_BYTES = 24
_SLOT_BITS = 21
_VALUES_PER_SLOT = 6
_ODD_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0xC2, 0x80, 0x81, 0x9A)


class BoundedCache(dict):
    """A memoization cache that computes values on first access and holds at most ``limit`` entries."""

    def __init__(self, compute: Callable, limit: int):
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) < _KEY_BYTES:
            if len(self) >= self.limit:
                # Frequent keys tend to be inserted early, so evict the newer half.
                for evicted_key in list(islice(self, self.limit // 2, None)):
                    del self[evicted_key]
            self[key] = value
        return value


class WordSpans:
    """The words in a batch of texts, represented as UTF-8 byte spans. A null text has no words.

    Words are split on ASCII whitespace. ``with_spaces`` attaches the whitespace to the following word, so that
    concatenating a text's words reproduces the text and only the last word can end in any kind of whitespace.
    """

    def __init__(self, texts: pa.Array, with_spaces: bool = False):
        encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
        self.data = b"".join([*encoded, bytes(_KEY_BYTES)])
        text_offsets = np.cumsum([0, *map(len, encoded)])
        codes = np.frombuffer(self.data, np.uint8, text_offsets[-1] + 1)
        is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
        is_boundary = is_space != np.roll(is_space, 1)
        if with_spaces:
            is_boundary &= is_space & ~np.isin(
                np.roll(codes, 2), _UNICODE_SPACE_BYTES, kind="sort"
            )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = with_spaces | ~is_space[boundaries[:-1]]
        self.starts = boundaries[:-1][is_word]
        self.ends = boundaries[1:][is_word]
        self.first_of_text = np.searchsorted(self.starts, text_offsets)

    def spelt(self, indices: np.ndarray) -> list[bytes]:
        return [
            self.data[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]

    def keys(self) -> np.ndarray:
        """Return a three-integer key per word. Distinct words share a key only if they are too long to cache."""
        lengths = np.minimum(self.ends - self.starts, _KEY_BYTES)
        windows = np.ndarray(
            len(self.data) - _KEY_BYTES + 1, f"V{_KEY_BYTES}", self.data, strides=(1,)
        )
        keys = windows[self.starts].view(np.uint8).reshape(-1, _KEY_BYTES)
        keys *= np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8).take(lengths, axis=0)
        keys[:, -1] = lengths
        return keys.view(np.uint64)


class WordCache:
    """A fixed-size hash table (56 bytes per slot) that each Python worker reuses across tasks.

    It is created before the job as an empty broadcast variable, and each worker holds its own copy for as long as
    its tasks use it. On a slot collision the new word evicts the old one, which affects speed but never results.
    """

    def __init__(self, spark: SparkSession, slot_bits: int = _SLOT_BITS):
        self.shared = spark.sparkContext.broadcast({})
        self.slot_bits = slot_bits

    def map(
        self, words: WordSpans, compute: Callable[[list[bytes]], Iterable[bytes]]
    ) -> pa.Array:
        """Return one flat list of word values per text. ``compute`` supplies the packed values for cache misses."""
        table = self.shared.value
        slot_count = 1 << self.slot_bits
        if (
            not table
            or len(table["values"]) > slot_count * _VALUES_PER_SLOT * VALUE_BYTES
        ):
            table.update(
                keys=np.zeros((slot_count, 3), np.uint64),
                spans=np.zeros((slot_count, 2), np.int32),
            )
            table.update(values=bytearray())
        keys = words.keys()
        slots = ((keys ^ keys >> 29) @ _ODD_MULTIPLIERS >> 64 - self.slot_bits).view(
            np.int64
        )
        key_diffs = table["keys"].take(slots, axis=0) ^ keys
        spans = table["spans"].take(slots, axis=0)
        misses = np.flatnonzero(key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2])

        missed_words = pa.array(words.spelt(misses), pa.binary()).dictionary_encode()
        packed = list(compute(missed_words.dictionary.to_pylist()))
        offsets = np.cumsum([len(table["values"]), *map(len, packed)]) // VALUE_BYTES
        table["values"] += b"".join(packed)
        spans[misses] = np.column_stack([offsets[:-1], offsets[1:]])[
            missed_words.indices.to_numpy()
        ]
        cacheable = misses[words.ends[misses] - words.starts[misses] < _KEY_BYTES]
        to_insert = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        table["keys"][slots[to_insert]], table["spans"][slots[to_insert]] = (
            keys[to_insert],
            spans[to_insert],
        )

        values = np.frombuffer(table["values"], np.int32)[
            expand_ranges(spans[:, 0], spans[:, 1])[0]
        ]
        value_offsets = np.concatenate([[0], np.cumsum(spans[:, 1] - spans[:, 0])])
        return pa.ListArray.from_arrays(
            pa.array(value_offsets[words.first_of_text], pa.int32()), values
        )


def pack_ids(ids: Iterable[int]) -> bytes:
    """Pack token ids into bytes, which are compact to cache and fast to concatenate."""
    return array("i", ids).tobytes()


def split_lists(lists: pa.Array) -> list[np.ndarray]:
    """Split the result of ``WordCache.map`` into one NumPy array per list."""
    return np.split(lists.values.to_numpy(), lists.offsets.to_numpy()[1:])[:-1]
