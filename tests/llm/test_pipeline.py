from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marketloom.llm.corpus import DOCUMENTS
from marketloom.llm.queries import BYTE_VOCABULARY
from marketloom.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents, vocabulary


def count_words_by_source(rows):
    return Counter(row.source for row in rows for _ in (row.text or "").split())


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    vocabulary(BYTE_VOCABULARY)
    edge_case_docs = documents(
        spark, [*EDGE_CASE_TEXTS, "one", "no id"], ids=[*range(-8, 0), -5, None]
    )
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").unionByName(
        edge_case_docs, allowMissingColumns=True
    )
    results = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_dir))
        results.append(docs.collect())
    raw, clean, deduplicated, mixed, tokenized = results

    assert set(raw) > set(clean) > set(deduplicated) > set(mixed)
    assert set(raw[-10:]) <= set(clean) and len(clean) > 0.8 * len(raw)
    assert not any((row.text or "").split().count("idiot") > 1 for row in clean)
    assert max(Counter(row.text for row in set(deduplicated)).values()) == 1
    assert (
        2 <= max(count for row, count in Counter(mixed).items() if row.doc_id >= 0) <= 3
    )
    counts_before, counts_after = (
        count_words_by_source(rows) for rows in (deduplicated, mixed)
    )
    assert counts_after.total() == pytest.approx(counts_before.total(), rel=0.02)
    assert counts_after["src0"] > 2 * counts_after["src1"] > 3 * counts_after["src10"]
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in tokenized)


def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path):
    vocabulary(BYTE_VOCABULARY)
    for name in (DOCUMENTS.name, "labels"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
