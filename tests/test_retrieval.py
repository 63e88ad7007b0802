"""Test vector search, indexing, clustering and question answering. Questions, passages and model responses are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketloom.operators import kmeans, matching
from marketloom.plans.retrieval import answers, index, themes, vectors
from marketloom.sources.schemas import ANALYST_QUESTIONS, PASSAGE_VECTORS
from tests.support import (
    assert_same_rows,
    at,
    make_embedding,
    make_df,
    run_spec,
    run_sql,
    session_settings,
    collect_tuples,
    write_tables,
)


def recall_by_score(approx_hits, exact_hits):
    min_scores = exact_hits.groupby("question_id").score.min()
    return (approx_hits.score >= approx_hits.question_id.map(min_scores) - 1e-6).mean()


def test_hits_are_unchanged_when_questions_exceed_broadcast_limit(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(matching, "_GROUP_PASSAGES", 40)
    questions, passages = map(
        vectors.with_usable_embedding,
        vectors.read_questions_and_passages(spark, messy_dir),
    )
    hits = matching.find_top_matches(
        questions, passages, vectors.cosine_scorer, 10, max_broadcast_questions=7
    )
    assert_same_rows(hits, run_spec(messy_dir, "vector_search"))


def test_hits_do_not_depend_on_partitions_or_batches(spark, messy_dir):
    questions, passages = vectors.read_questions_and_passages(spark, messy_dir)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}
    ):
        assert_same_rows(
            vectors.get_vector_hits(questions, passages.repartition(3)),
            run_spec(messy_dir, "vector_search"),
        )


def test_approx_search_has_high_recall_and_exact_scores(spark, data_dir):
    hits = index.approx_vector_search(spark, data_dir)
    approx_hits = hits.toArrow().to_pandas()
    exact_hits = run_spec(data_dir, "vector_search").to_pandas()
    assert sorted(zip(approx_hits.question_id, approx_hits.hit_rank)) == sorted(
        zip(exact_hits.question_id, exact_hits.hit_rank)
    )
    scored = approx_hits.merge(
        run_spec(data_dir, "cosine_scores").to_pandas(),
        on=["question_id", "passage_id"],
    )
    assert len(scored) == len(approx_hits) and np.allclose(
        scored.score_x, scored.score_y, rtol=0, atol=1e-12
    )
    assert approx_hits.empty or recall_by_score(approx_hits, exact_hits) >= 0.95
    assert_same_rows(index.approx_vector_search(spark, data_dir), hits)


def test_search_probes_small_fraction_of_persisted_index(spark, large_dir, warehouse):
    questions, passages = vectors.read_questions_and_passages(spark, large_dir)
    index.build_index(passages, warehouse)
    cells = warehouse.read(index.CELLS_TABLE).toArrow().to_pandas()
    assert cells["size"].sum() == vectors.with_usable_embedding(passages).count()
    probed_cells = (
        index.select_probe_cells(questions, warehouse)
        .toArrow()
        .to_pandas()
        .merge(cells)
    )
    assert (
        probed_cells.groupby("question_id")["size"].sum().max()
        < cells["size"].sum() / 4
    )
    approx_hits = index.search_index(questions, warehouse).toArrow().to_pandas()
    assert (
        recall_by_score(approx_hits, run_spec(large_dir, "vector_search").to_pandas())
        >= 0.97
    )


def test_search_rejects_partially_rebuilt_index(spark, messy_dir, warehouse):
    questions, passages = vectors.read_questions_and_passages(spark, messy_dir)
    index.build_index(passages, warehouse)
    warehouse.write(index.ENTRIES_TABLE, warehouse.read(index.ENTRIES_TABLE))
    with pytest.raises(RuntimeError, match="rebuild"):
        index.search_index(questions, warehouse)


def test_index_maintains_recall_on_unclustered_vectors(spark, warehouse):
    points = np.random.default_rng(5).normal(size=(3050, 64)).tolist()
    questions = make_df(
        spark,
        ANALYST_QUESTIONS,
        [{"question_id": n, "embedding": v} for n, v in enumerate(points[:50])],
    )
    passages = make_df(
        spark,
        PASSAGE_VECTORS,
        [{"passage_id": n, "embedding": v} for n, v in enumerate(points[50:])],
    )
    index.build_index(passages, warehouse)
    approx_hits = index.search_index(questions, warehouse)
    exact_hits = vectors.get_vector_hits(questions, passages)
    assert (
        recall_by_score(
            approx_hits.toArrow().to_pandas(), exact_hits.toArrow().to_pandas()
        )
        >= 0.95
    )


@pytest.mark.parametrize("count", [1, 7, 6000])
def test_index_cell_count_scales_with_passage_count(
    spark, warehouse, monkeypatch, count
):
    monkeypatch.setattr(index, "_SEGMENT_PASSAGES", 16)
    points = np.random.default_rng(6).normal(size=(count, 64)).tolist()
    passages = make_df(
        spark,
        PASSAGE_VECTORS,
        [{"passage_id": n, "embedding": v} for n, v in enumerate(points)],
    )
    index.build_index(passages, warehouse, target_recall=0.1)
    assert warehouse.read(index.CELLS_TABLE).count() > count / 5.5
    hits = index.search_index(
        make_df(spark, ANALYST_QUESTIONS, [{"question_id": 0, "embedding": points[0]}]),
        warehouse,
    )
    assert hits.count() == min(count, 10) and collect_tuples(
        hits, "hit_rank", "passage_id"
    )[0] == (1, 0)


def test_kmeans_raises_when_not_converged(spark):
    points = list(enumerate(np.random.default_rng(7).normal(size=(2000, 8)).tolist()))
    with pytest.raises(RuntimeError, match="settled"):
        kmeans.fit_clusters(
            spark.createDataFrame(points, "id bigint, vector array<float>"),
            4,
            0,
            max_passes=1,
        )


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir", "messy_dir"])
def test_centroids_converge_to_cluster_means(spark, request, tables, warehouse):
    data_dir = request.getfixturevalue(tables)
    clustered = themes.cluster_passage_vectors(spark, data_dir, warehouse.root.path)
    members = (
        clustered.toArrow()
        .to_pandas()
        .merge(run_sql(data_dir, "FROM passage_vectors").to_pandas())
    )
    assert sorted(members.passage_id) == sorted(
        set(run_spec(data_dir, "cosine_scores")["passage_id"].to_pylist())
    )
    points = np.stack(members.embedding).astype(float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)

    centroid_rows = collect_tuples(warehouse.read(themes.CENTROIDS_TABLE))
    assert len(centroid_rows) == 16 == members.cluster_id.nunique()
    for cluster_id, size, centroid in centroid_rows:
        in_cluster = members.cluster_id == cluster_id
        assert members.passage_id[in_cluster].min() == cluster_id and {size} == set(
            members.cluster_size[in_cluster]
        ) == {in_cluster.sum()}
        assert np.allclose(
            points[in_cluster].mean(axis=0), centroid, rtol=0, atol=1e-12
        )
        assert np.allclose(
            np.linalg.norm(points[in_cluster] - centroid, axis=1),
            members.distance[in_cluster],
            rtol=0,
            atol=1e-12,
        )
    min_distances = np.min(
        [np.linalg.norm(points - centroid, axis=1) for _, _, centroid in centroid_rows],
        axis=0,
    )
    assert (members.distance <= min_distances + 1e-6).mean() >= 0.99
    assert (members.distance**2).sum() <= 0.7 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        assert collect_tuples(
            themes.cluster_passage_vectors(spark, data_dir)
        ) == collect_tuples(clustered)


def test_few_distinct_directions_form_separate_clusters_regardless_of_frequency(
    spark, tmp_path, empty_dir
):
    embeddings = [make_embedding(1, 2), make_embedding(2, 4)] * 2500 + [
        make_embedding(0, 1),
        make_embedding(1, 2.00001),
    ]
    passages = [
        {"passage_id": passage_id, "embedding": vector}
        for passage_id, vector in enumerate(embeddings)
    ]
    clustered = themes.cluster_passage_vectors(
        spark, write_tables(tmp_path, passage_vectors=passages)
    )
    clusters = set(
        collect_tuples(clustered, "cluster_id", "cluster_size", F.round("distance", 12))
    )
    assert clusters == {(0, 5000, 0), (5000, 1, 0), (5001, 1, 0)}
    assert themes.cluster_passage_vectors(spark, empty_dir).isEmpty()


def test_answers_without_model_quote_only_retrieved_context(spark, data_dir):
    context = run_spec(data_dir, "retrieval_context").to_pandas()
    answer_rows = answers.answer_questions(spark, data_dir).collect()
    assert len(answer_rows) == run_sql(data_dir, "FROM analyst_questions").num_rows
    for row in answer_rows:
        question_context = context[context.question_id == row.question_id]
        if not (row.question_text or "").strip():
            assert (row.status, row.answer) == ("NO_QUESTION", None)
        elif question_context.empty:
            assert (row.status, row.answer) == ("NO_CONTEXT", None)
        else:
            text_by_id = dict(
                zip(question_context.passage_id, question_context.passage_text)
            )
            quotes = re.findall(r"(?s)(.*?) \[P(-?\d+)\] ?", row.answer)
            assert row.status == "ANSWERED" and {
                int(cited_id) for _, cited_id in quotes
            } == set(row.cited_passage_ids)
            assert all(
                sentence in text_by_id[int(cited_id)] for sentence, cited_id in quotes
            )


def test_prompt_contains_only_authorized_passages_and_citations_are_validated(
    spark, tmp_path
):
    def load_model():
        def complete(prompt):
            assert (
                "Secret" not in prompt and "[P1] (AAA, filing 7) Sales rose." in prompt
            )
            return {"good": "Up [P1].", "invented": "Up [P1] [P2].", "uncited": "Up."}[
                prompt.split()[-2]
            ]

        return lambda prompts: [complete(prompt) for prompt in prompts]

    question_texts = ["good", "invented", "uncited", "refused"] * 5
    questions = [
        {
            "question_id": question_id,
            "role_name": "desk",
            "question_text": text,
            "embedding": make_embedding(1),
        }
        for question_id, text in enumerate(question_texts)
    ]
    passages = [
        {
            "passage_id": 1,
            "filing_id": 7,
            "ticker": "AAA",
            "passage_text": "Sales rose.",
            "embedding": make_embedding(1, 1),
        },
        {
            "passage_id": 2,
            "filing_id": 8,
            "ticker": "BBB",
            "passage_text": "Secret.",
            "embedding": make_embedding(1),
        },
    ]
    grants = [{"role_name": "desk", "ticker": "AAA", "granted_at": at("2024-01-01")}]
    data_dir = write_tables(
        tmp_path,
        analyst_questions=questions,
        passage_vectors=passages,
        access_grants=grants,
    )
    result = answers.answer_questions(spark, data_dir, load_model=load_model)
    assert collect_tuples(
        result.select("question_text", "status", "cited_filing_ids", "error").distinct()
    ) == [
        ("good", "ANSWERED", [7], None),
        ("invented", "UNGROUNDED", [7], None),
        ("refused", "MODEL_ERROR", [], "KeyError('refused')"),
        ("uncited", "UNGROUNDED", [], None),
    ]
