"""Store token ids as length-delimited binary records, with a separate index for random access.

A records directory contains ``data/*.records`` and the Parquet table ``index``. The record layout is little-endian::

    uint64  length of the payload in bytes
    uint32  masked CRC-32 of those eight bytes
    bytes   payload: one byte for the id width (2 or 4), followed by the ids as unsigned integers
    uint32  masked CRC-32 of the payload

Documents are stored in ascending ``doc_id`` order. Each task attempt writes a uniquely named file, and only the
attempt that Spark commits is indexed, so losing an executor leaves no stale entries in the index.
"""

import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from tokenizers import Tokenizer

from marketloom.llm.corpus import configure_arrow_batch_size
from marketloom.llm.memo import VALUE_BYTES, WordCache, WordSpans, pack_ids, split_lists
from marketloom.operators.arrays import slice_batches, to_lists
from marketloom.operators.joins import join_skewed
from marketloom.operators.sequences import with_prefix_sums
from marketloom.sources.files import Location
from marketloom.sources.scratch import materialize

_HEADER_BYTES = 12
_CHECKSUM_BYTES = 4
# Added to the rotated CRC so that data with embedded checksums doesn't pass validation by accident.
_MASK_DELTA = 0xA282EAD8
_WORDS_PER_CALL = 256
# A control character that rarely appears in text.
_WORD_SEPARATOR = " \x01 "
_RECORDS_PER_BATCH = 256


class CorruptRecordError(ValueError):
    """Raised when a record's length or checksums don't match its bytes."""


def write_token_records(
    docs: DataFrame,
    records_dir: str,
    tokenizer_path: str | Path,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, write the records to a new directory, and return their index.

    The index holds each record's ``doc_id``, ``file``, byte ``offset`` and ``length``, ``n_tokens``, and global token
    offset ``start``. Set ``by_word`` if the tokenizer drops whitespace and never uses context across it, so that each
    distinct word is tokenized only once. Executors write through Arrow's file systems.

    A null or empty text encodes to just ``end_id``, and special token strings are treated as ordinary text. Every row
    produces a record: null ``doc_id`` values sort first, and duplicates are ordered by a hash of the text. Other
    columns are ignored, and empty input returns an empty index.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    location = Location(spark, records_dir)
    if location.names():
        raise FileExistsError(f"{records_dir} isn't empty")
    data_uri = (location / "data").uri
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    cache = WordCache(spark) if by_word else None

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            yield from _write_file(
                chain([first], batches),
                _Encoder(tokenizer_json.value, end_id, cache),
                data_uri,
            )

    order = ["doc_id", xxhash64("text")]
    texts = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    schema = "doc_id bigint, file string, offset bigint, length bigint, n_tokens bigint, start bigint"
    records = materialize(texts.mapInArrow(write_partition, schema))
    tokens_per_file = records.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    file_offsets = with_prefix_sums(
        tokens_per_file, [], ["file"], file_start=col("tokens")
    )
    index = join_skewed(records, file_offsets, ["file"]).withColumn(
        "start", col("file_start") + col("start")
    )
    index.select(*records.columns).write.parquet((location / "index").path)
    return read_index(spark, records_dir)


def read_index(spark: SparkSession, records_dir: str) -> DataFrame:
    """Read the index of a records directory."""
    return spark.read.parquet((Location(spark, records_dir) / "index").path)


def shuffle_index(index: DataFrame, seed: int) -> DataFrame:
    """Shuffle the index for reading one epoch. The order is deterministic for a given seed."""
    return index.orderBy(xxhash64(lit(seed), "start"), "start")


def read_token_records(index: DataFrame, records_dir: str) -> DataFrame:
    """Read the records referenced by the given index rows, in order, and validate their lengths and checksums.

    Returns ``doc_id``, ``start``, ``ids`` and ``ids_crc32``, a checksum of the ids as 32-bit integers that is
    independent of their stored width. A corrupt record fails the job with ``CorruptRecordError``.
    """
    data_uri = (Location(index.sparkSession, records_dir) / "data").uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_filesystem(data_uri)
        for batch in slice_batches(batches, _RECORDS_PER_BATCH):
            sequences = []
            for name, entries in groupby(batch.to_pylist(), itemgetter("file")):
                with file_system.open_input_file(f"{root}/{name}") as file:
                    sequences += [
                        decode_record(file.read_at(entry["length"], entry["offset"]))
                        for entry in entries
                    ]
            ids = to_lists(np.concatenate(sequences), list(map(len, sequences)))
            checksums = pa.array(map(zlib.crc32, sequences), pa.int64())
            yield batch.select(["doc_id", "start"]).append_column(
                "ids", ids
            ).append_column("ids_crc32", checksums)

    entries = index.select("doc_id", "start", "file", "offset", "length")
    return entries.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids array<int>, ids_crc32 bigint"
    )


def frame(ids: np.ndarray) -> bytes:
    """Serialize a sequence of token ids as one record."""
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    payload = bytes([width]) + ids.astype(f"<u{width}").tobytes()
    return _build_header(payload) + payload + _masked_crc(payload)


def decode_record(record: bytes) -> np.ndarray:
    """Validate a record and return its token ids."""
    payload = record[_HEADER_BYTES:-_CHECKSUM_BYTES]
    if not payload or record[:_HEADER_BYTES] != _build_header(payload):
        raise CorruptRecordError("A record's length is damaged")
    if record[-_CHECKSUM_BYTES:] != _masked_crc(payload):
        raise CorruptRecordError("A record's payload is damaged")
    return np.frombuffer(payload, f"<u{payload[0]}", offset=1).astype("<i4")


def _build_header(payload: bytes) -> bytes:
    length = len(payload).to_bytes(_HEADER_BYTES - _CHECKSUM_BYTES, "little")
    return length + _masked_crc(length)


def _masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop and Arrow use different URI schemes for S3.
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class _Encoder:
    """Tokenizes batches of texts, appending ``end_id`` to each sequence."""

    def __init__(self, tokenizer_json: str, end_id: int, cache: WordCache | None):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = np.int32(end_id)
        self.cache = cache

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if self.cache is None:
            sequences = [
                np.frombuffer(self._packed_ids(text or ""), np.int32)
                for text in texts.to_pylist()
            ]
        else:
            sequences = split_lists(
                self.cache.map(WordSpans(texts), self._encode_words)
            )
        return [np.append(ids, self.end_id) for ids in sequences]

    def _packed_ids(self, text: str) -> bytes:
        return pack_ids(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Yield each word's packed ids, joining words with a separator to amortize the tokenizer's call overhead."""
        separator_ids = np.frombuffer(self._packed_ids(_WORD_SEPARATOR), np.int32)
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL]
            packed = self._packed_ids(
                _WORD_SEPARATOR.encode().join([*chunk, b""]).decode()
            )
            ends = (
                np.flatnonzero(
                    np.frombuffer(packed, np.int32) == separator_ids.max(initial=-1)
                )
                * VALUE_BYTES
            )
            if len(separator_ids) == 1 and len(ends) == len(chunk):
                yield from map(
                    packed.__getitem__,
                    map(slice, [0, *(ends + VALUE_BYTES).tolist()], ends.tolist()),
                )
            else:
                yield from (self._packed_ids(word.decode()) for word in chunk)


def _write_file(
    batches: Iterator[pa.RecordBatch], encoder: _Encoder, data_uri: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records and yield their index rows, with ``start`` relative to the start of the file."""
    file_system, root = _resolve_filesystem(data_uri)
    file_system.create_dir(root)
    name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.records"
    bytes_written = tokens_written = 0
    with file_system.open_output_stream(f"{root}/{name}") as file:
        for batch in batches:
            sequences = encoder.encode(batch["text"])
            records = list(map(frame, sequences))
            file.write(b"".join(records))
            lengths, token_counts = (
                np.fromiter(map(len, items), np.int64) for items in (records, sequences)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(name, len(records)),
                    "offset": bytes_written + np.cumsum(lengths) - lengths,
                    "length": lengths,
                    "n_tokens": token_counts,
                    "start": tokens_written + np.cumsum(token_counts) - token_counts,
                }
            )
            bytes_written += lengths.sum()
            tokens_written += token_counts.sum()
