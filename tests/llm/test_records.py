import random
import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from marketloom.llm.queries import WORD_VOCABULARY, token_records
from marketloom.llm.records import (
    CorruptRecordError,
    frame,
    read_token_records,
    shuffle_index,
    decode_record,
    write_token_records,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, vocabulary
from tests.support import session_settings, collect_tuples


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(str(vocabulary(WORD_VOCABULARY)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def read_without_index(records_dir):
    data = b"".join(
        path.read_bytes() for path in sorted((records_dir / "data").iterdir())
    )
    while data:
        end = struct.unpack_from("<Q", data)[0] + 16
        yield decode_record(data[:end]).tolist()
        data = data[end:]


@pytest.mark.parametrize("by_word", [True, False])
def test_records_are_written_in_id_order_and_support_random_access(
    spark, tmp_path, by_word
):
    texts = [*EDGE_CASE_TEXTS, "one \x01 a\x01", random_text(random.Random(1), 30_000)]
    records_dir = tmp_path / "my records"
    docs = documents(spark, texts, ids=range(len(texts), 0, -1))
    expected = reference_token_ids(texts[::-1])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        index = write_token_records(
            docs, str(records_dir), vocabulary(WORD_VOCABULARY), 2, by_word
        )
    assert len(list((records_dir / "data").iterdir())) > 1
    assert list(read_without_index(records_dir)) == expected

    rows = read_token_records(shuffle_index(index, seed=1), str(records_dir)).collect()
    assert rows != sorted(rows)
    assert [row.ids for row in sorted(rows)] == expected
    assert [row.start for row in sorted(rows)] == np.cumsum(
        [0, *map(len, expected[:-1])]
    ).tolist()


def test_sample_corpus_checksums_match_reference_tokenizer(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    expected = []
    start = 0
    for doc_id, ids in zip(
        docs["doc_id"].to_pylist(), reference_token_ids(docs["text"].to_pylist())
    ):
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert collect_tuples(token_records(spark, sample_dir)) == expected


def test_writes_null_and_duplicate_ids_and_rejects_existing_output(spark, tmp_path):
    args = (
        documents(spark, ["a", "a", "b"], ids=[1, 1, None]),
        str(tmp_path),
        vocabulary(WORD_VOCABULARY),
        2,
    )
    assert collect_tuples(write_token_records(*args), "start", "doc_id") == [
        (0, None),
        (2, 1),
        (4, 1),
    ]
    with pytest.raises(FileExistsError):
        write_token_records(*args)


def test_empty_input_returns_empty_index(spark, tmp_path):
    index = write_token_records(
        documents(spark, []), str(tmp_path), vocabulary(WORD_VOCABULARY), 2
    )
    assert not read_token_records(index, str(tmp_path)).collect()


@pytest.mark.parametrize("ids", [[], [0, 65535], [1, 65536, 2**31 - 1]])
def test_detects_corruption_and_truncation_at_every_byte_offset(ids):
    record = frame(np.array(ids, np.int32))
    assert decode_record(record).tolist() == ids
    for offset in range(len(record)):
        # Simulate corruption by truncating the record or flipping a bit.
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                decode_record(corrupted)
