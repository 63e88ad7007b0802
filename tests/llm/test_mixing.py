from collections import Counter

import pytest
from pyspark.sql.functions import array, col, lit

from marketloom.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from marketloom.llm.queries import source_mix
from tests.llm.support import collect_by_id, documents
from tests.support import executed_plan, session_settings


def reference_mixing_targets(sizes, weights):
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: 3 * size
            for s, size in sizes.items()
            if s not in capped and weights[s] * scale > 3 * size
        }
        if not newly_capped:
            return {
                source: capped.get(source, weights[source] * scale) for source in sizes
            }
        capped |= newly_capped


def assert_plan_matches_weights(plan):
    sources = sorted(
        {row["source"] for row in plan.values()},
        key=lambda source: (source is None, source),
    )
    rows_by_source = {
        source: [row for row in plan.values() if row["source"] == source]
        for source in sources
    }
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    targets = reference_mixing_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    )
    for source, rows in rows_by_source.items():
        expected = pytest.approx((sizes[source], targets[source]))
        assert all((row["source_size"], row["target"]) == expected for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - targets[source])
            <= max(row["size"] for row in rows) / 2 + 1e-6
        )
        repeats = [row["repeats"] for row in rows]
        assert max(repeats) <= min(3, min(repeats) + 1)


def test_sample_corpus_mix_meets_targets_without_python_udfs_regardless_of_partitioning(
    spark, sample_dir
):
    mix = source_mix(spark, sample_dir)
    assert_plan_matches_weights(collect_by_id(mix))
    assert "Python" not in executed_plan(mix)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_by_id(source_mix(spark, sample_dir)) == collect_by_id(mix)


def test_handles_edge_case_rows_and_exhausted_sources(spark):
    texts = [
        "w " * 5,
        None,
        "",
        "x y\x0bz",
        "w " * 50_000,
        *["w w w"] * 60,
        "w w w",
        "w",
    ]
    sources = ["B", "a", "a", "é", None, *["hot"] * 61, "hot"]
    docs = documents(spark, texts, ids=[*range(65), 64, None], source=sources)
    mix = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    plan = collect_by_id(mix)
    assert [plan[doc_id]["size"] for doc_id in range(6)] == [
        5,
        0,
        0,
        2,
        50_000,
        3,
    ] and len(plan) == 65
    assert_plan_matches_weights(plan)

    mixed = apply_mix(docs, mix)
    assert mixed.columns == docs.columns
    expected = Counter(
        {
            doc_id: row["repeats"] * (2 if doc_id == 64 else 1)
            for doc_id, row in plan.items()
        }
    )
    assert Counter(row.doc_id for row in mixed.collect()) == expected


def test_remainder_is_sampled_in_proportion_to_quality(spark):
    docs = documents(spark, ["word"] * 6001, source=["s"] * 6000 + ["unweighted"])
    weights = spark.createDataFrame(
        [("s", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    quality = array(lit(None), lit(1), lit(4))[(col("doc_id") % 3).cast("int")]
    plan = collect_by_id(plan_mix(docs, weights, quality=quality, budget_share=0.1))
    sample_counts = Counter(
        doc_id % 3 for doc_id, row in plan.items() if row["repeats"]
    )
    assert (
        sample_counts.total() == 600
        and sample_counts[0] == 0
        and 2.8 < sample_counts[2] / sample_counts[1] < 4.8
    )
    assert plan[6000]["target"] == 0


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], source=[])
    assert not plan_mix(docs, assign_cyclic_weights(docs, (1,))).collect()
