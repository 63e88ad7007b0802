import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from marketloom.llm.flow import solve_min_cost_flow
from marketloom.llm.resharding import equal_capacities, reshard, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, random_text
from tests.support import assert_same_rows, session_settings, collect_tuples


def size_of(row):
    return len((row["text"] or "").encode()) + 1


def shard_sizes(rows):
    sizes = Counter()
    for row in rows:
        sizes[row["shard"]] += size_of(row)
    for shard in sizes:
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert slots == list(range(len(slots)))
    return sizes


@pytest.mark.parametrize("seed", range(30))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(3, size=5)
    sinks = rng.integers(4, size=6)
    costs = rng.integers(9, size=(3, 4))
    supplies = np.bincount(sources, minlength=3)
    capacities = np.bincount(sinks, minlength=4)
    flow = solve_min_cost_flow(supplies, capacities, costs)
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == supplies).all()
        and (flow.sum(axis=0) <= capacities).all()
    )
    assert (flow * costs).sum() == min(
        costs[sources, assignment].sum() for assignment in permutations(sinks, 5)
    )


@pytest.mark.parametrize("shards", [2, 5])
def test_moves_only_data_over_capacity_despite_skew(spark, tmp_path, shards):
    rng = random.Random(1)
    docs = documents(
        spark,
        [random_text(rng, rng.randint(1, 30)) for _ in range(1000)]
        + [random_text(rng, 15)] * 500,
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        original = write_shards(
            docs,
            pmod(xxhash64("text"), 3),
            str(tmp_path / "old shards"),
            file_bytes=4000,
        )
    capacities = equal_capacities(original, shards)
    resharded = reshard(original, capacities, str(tmp_path / "new"))

    before = collect_by_id(original.read())
    after = collect_by_id(resharded.read())
    assert {doc_id: row["text"] for doc_id, row in after.items()} == {
        doc_id: row["text"] for doc_id, row in before.items()
    }
    tolerance = 3 * max(map(size_of, before.values()))
    assert shard_sizes(after.values()) == pytest.approx(
        dict(enumerate(capacities)), abs=tolerance
    )
    capacity_by_shard = Counter(dict(enumerate(capacities)))
    moved_bytes = sum(
        size_of(row)
        for doc_id, row in after.items()
        if row["shard"] != before[doc_id]["shard"]
    )
    assert moved_bytes == pytest.approx(
        (shard_sizes(before.values()) - capacity_by_shard).total(), abs=tolerance
    )
    assert set(collect_tuples(original.manifest, "file")) & set(
        collect_tuples(resharded.manifest, "file")
    )


def test_preserves_edge_case_and_duplicate_rows_and_their_columns(spark, tmp_path):
    docs = documents(
        spark, EDGE_CASE_TEXTS * 2, ids=[None, *range(7)] * 2, shard=["theirs"] * 16
    )
    original = write_shards(docs, lit(0), str(tmp_path / "old"))
    resharded_df = reshard(original, [0, 3000, 20_000], str(tmp_path / "new")).read()
    assert_same_rows(resharded_df.drop("shard", "slot"), docs.drop("shard"))
    assert set(shard_sizes(resharded_df.collect())) <= {1, 2}
    with pytest.raises(ValueError, match="can't hold"):
        reshard(original, [10, 10], str(tmp_path / "too small"))


def test_empty_input_returns_no_rows(spark, tmp_path):
    original = write_shards(documents(spark, []), lit(0), str(tmp_path / "old"))
    assert (
        not reshard(original, equal_capacities(original, 8), str(tmp_path / "new"))
        .read()
        .collect()
    )
