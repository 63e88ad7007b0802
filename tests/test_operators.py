"""Tests comparing the generic operators with brute-force implementations, with data split across many partitions."""

import itertools
import random
import statistics
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from marketloom.operators.changes import apply_changes, diff_snapshots, refresh_groups
from marketloom.operators.chunking import chunk_texts
from marketloom.operators.components import connected_components
from marketloom.operators.correlation import find_most_correlated
from marketloom.operators.joins import MAX_BROADCAST_ROWS, join_as_of
from marketloom.operators.keys import first_per_key
from marketloom.operators.merge import (
    SchemaMismatchError,
    conform_to_schema,
    merge_versions,
    upsert,
)
from marketloom.operators.sequences import number_runs, with_order_statistics
from marketloom.operators.timeseries import with_exponential_average
from tests.support import (
    assert_same_rows,
    at,
    day,
    executed_plan,
    session_settings,
    collect_tuples,
)

SNAPSHOTS = st.dictionaries(st.integers(0, 8), st.none() | st.integers(0, 2))
hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@pytest.fixture
def many_partitions(spark):
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "23",
    }
    with session_settings(spark, no_coalesce_conf):
        yield


def make_snapshot(spark, values):
    columns = {"key": values.keys(), "value": values.values()}
    return spark.createDataFrame(
        pa.table({name: pa.array(data, pa.int32()) for name, data in columns.items()})
    )


@hypothesis_settings
@given(SNAPSHOTS, SNAPSHOTS)
def test_upsert_matches_dict_update_and_is_idempotent(spark, target, batch):
    upserted_df = upsert(
        make_snapshot(spark, target), make_snapshot(spark, batch), ["key"]
    )
    assert (
        collect_tuples(upserted_df)
        == collect_tuples(upsert(upserted_df, make_snapshot(spark, batch), ["key"]))
        == sorted((target | batch).items())
    )


@hypothesis_settings
@given(SNAPSHOTS, SNAPSHOTS)
def test_applying_diff_yields_new_snapshot_and_refresh_matches_full_rebuild(
    spark, old_values, new_values
):
    def with_group(df):
        return df.withColumn("group", col("key") % 3)

    def sum_by_group(df):
        return df.groupBy("group").sum("value")

    old_df = make_snapshot(spark, old_values)
    new_df = make_snapshot(spark, new_values)
    changes_df = diff_snapshots(old_df, new_df, ["key"], ["value"])
    assert collect_tuples(
        apply_changes(apply_changes(old_df, changes_df, ["key"]), changes_df, ["key"])
    ) == collect_tuples(new_df)
    refreshed_df = refresh_groups(
        sum_by_group(with_group(old_df)),
        with_group(new_df),
        with_group(changes_df).select("group"),
        sum_by_group,
    )
    assert collect_tuples(refreshed_df.drop("refreshed")) == collect_tuples(
        sum_by_group(with_group(new_df))
    )


@pytest.mark.parametrize(
    ("batch_rows", "broadcasts"), [(4, True), (MAX_BROADCAST_ROWS + 1, False)]
)
def test_merge_versions_returns_same_rows_with_and_without_broadcast(
    spark, batch_rows, broadcasts
):
    def keep_max_value(versions_df):
        return first_per_key(versions_df, ["key"], desc("value"))

    batch_df = make_snapshot(spark, {2: 1, 3: 9, 4: 1}).union(
        make_snapshot(spark, {4: 2})
    )
    merged_df = merge_versions(
        make_snapshot(spark, {1: 5, 2: 5, 3: 5}),
        batch_df,
        ["key"],
        keep_max_value,
        batch_rows,
    )
    assert collect_tuples(merged_df) == [(1, 5), (2, 5), (3, 9), (4, 2)]
    assert ("BroadcastHashJoin" in executed_plan(merged_df)) == broadcasts


@pytest.mark.parametrize(("slots", "compared_rows"), [(1_000_000, 10), (1, 15)])
def test_large_batch_merge_prunes_target_by_key_range(
    spark, monkeypatch, slots, compared_rows
):
    key = ["ticker", "day"]
    schema = "ticker string, day int, value int"
    compared_counts = []

    def keep_max_value(versions_df):
        compared_counts.append(versions_df.count())
        return first_per_key(versions_df, key, desc("value"))

    existing = [(ticker, day, 5) for ticker in "ABC" for day in range(10)] + [
        ("A", None, 5),
        (None, 3, 5),
    ]
    incoming = [
        ("A", 3, 9),
        ("A", 4, 1),
        ("A", None, 9),
        (None, 3, 1),
        ("D", 3, 1),
        ("D", 3, 2),
    ]
    target_df, batch_df = (
        spark.createDataFrame(rows, schema)
        for rows in ([*existing, ("B", None, 5)], incoming)
    )
    monkeypatch.setattr("marketloom.operators.merge._RANGE_SLOTS", slots, raising=False)
    merged_df = merge_versions(
        target_df, batch_df, key, keep_max_value, batch_rows=10**9
    )
    assert compared_counts == [compared_rows]
    assert collect_tuples(merged_df) == collect_tuples(
        keep_max_value(target_df.union(batch_df))
    )


def test_conform_to_schema_reorders_columns_and_widens_types(spark):
    batch_df = spark.sql("SELECT NULL AS name, 7 AS id")
    conformed_df = conform_to_schema(
        batch_df, StructType.fromDDL("id bigint, name string")
    )
    assert conformed_df.dtypes == [("id", "bigint"), ("name", "string")]
    assert collect_tuples(conformed_df) == [(7, None)]


@pytest.mark.parametrize(
    ("columns", "problem"),
    [
        ("1 AS id, 'a' AS name, 2 AS more", "unknown column more"),
        ("1 AS id", "missing column name"),
        ("1 AS id, 2 AS id, 'a' AS name", "repeated column id"),
        ("1.5D AS id, 'a' AS name", "id is double, not bigint"),
        ("'1' AS id, 'a' AS name", "id is string, not bigint"),
    ],
)
def test_conform_to_schema_rejects_incompatible_batch(spark, columns, problem):
    with pytest.raises(SchemaMismatchError, match=problem):
        conform_to_schema(
            spark.sql(f"SELECT {columns}"), StructType.fromDDL("id bigint, name string")
        )


def test_as_of_join_uses_latest_row_even_if_values_are_null(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("a", 3), ("a", 9), ("b", 5)], "key string, day int"
    )
    history_df = spark.createDataFrame(
        [("a", 2, "x"), ("a", 4, None), ("c", 1, "y")],
        "key string, since int, v string",
    )
    joined_df = join_as_of(df, history_df, ["key"], "day", "since")
    assert collect_tuples(joined_df) == [
        ("a", 1, None),
        ("a", 2, "x"),
        ("a", 3, "x"),
        ("a", 9, None),
        ("b", 5, None),
    ]


def test_runs_are_numbered_across_range_partitions_of_hot_key(spark, many_partitions):
    rng = random.Random(1)
    expected = []
    for key, size in (("hot", 900), ("steady", 200), (None, 40), ("single", 1)):
        times = sorted(
            at("2024-12-01") + timedelta(seconds=rng.randrange(4)) for _ in range(size)
        )
        value, run_no = "start", 0
        for event_id, (time, next_at) in enumerate(
            itertools.zip_longest(times, times[1:])
        ):
            next_value = (
                value
                if key == "steady" or rng.random() < 0.8
                else rng.choice(["a", "b", None])
            )
            run_no = run_no + (event_id == 0 or next_value != value)
            value = next_value
            expected.append(
                {
                    "key": key,
                    "at": time,
                    "id": event_id,
                    "v": value,
                    "run_no": run_no,
                    "next_at": next_at,
                }
            )
    expected_table = pa.Table.from_pylist(rng.sample(expected, len(expected)))
    events_df = spark.createDataFrame(
        expected_table.drop_columns(["run_no", "next_at"])
    )
    assert_same_rows(number_runs(events_df, ["key"], "at", "id", ["v"]), expected_table)


def test_order_statistics_are_exact_across_range_partitions_and_ties(
    spark, many_partitions
):
    rng = random.Random(2)
    groups = {
        "hot": [
            rng.choice([0.0, -0.0, rng.random(), -rng.random()]) for _ in range(700)
        ],
        "even": [rng.random() for _ in range(200)],
        "halves": [1.0] * 50 + [3.0] * 50,
        "single": [4.0],
    }
    expected_table = pa.Table.from_pylist(
        [
            {
                **{
                    "group": group,
                    "id": row_id,
                    "value": value,
                    "group_size": len(values),
                },
                "smaller": sum(other < value for other in values),
                "greater": sum(other > value for other in values),
                "median": statistics.median(values),
            }
            for group, values in groups.items()
            for row_id, value in enumerate(values)
        ]
    )
    df = spark.createDataFrame(expected_table.select(["group", "id", "value"]))
    assert_same_rows(
        with_order_statistics(df, ["group"], "value", "id"), expected_table
    )


@pytest.mark.parametrize("span", [2, 20])
def test_exponential_average_matches_recursive_formula_on_long_series(spark, span):
    values = np.random.default_rng(3).lognormal(3, 2, 9000)
    expected = itertools.accumulate(
        values, lambda average, value: average + 2 / (span + 1) * (value - average)
    )
    df = spark.createDataFrame(
        pa.table({"series": ["a"] * 9000, "day": range(9000), "value": values})
    )
    smoothed = collect_tuples(
        with_exponential_average(df, "average", "value", ["series"], "day", span),
        "day",
        "average",
    )
    assert [average for _, average in smoothed] == pytest.approx(
        list(expected), rel=1e-11
    )


@pytest.mark.parametrize(("size", "overlap"), [(5, 2), (3, 0), (2, 1)])
def test_chunking_covers_all_words_without_redundant_chunks(spark, size, overlap):
    texts = {length: [f"w{i}" for i in range(length)] for length in range(1, 14)}
    df = spark.createDataFrame(
        [(length, " ".join(words)) for length, words in texts.items()],
        "id int, text string",
    )
    rebuilt = {length: [] for length in texts}
    for length, chunk_no, first_word, word_count, chunk in collect_tuples(
        chunk_texts(df, "text", size, overlap)
    ):
        assert chunk.split() == texts[length][first_word - 1 :][:size]
        assert word_count == len(chunk.split()) > (overlap if chunk_no else 0)
        rebuilt[length] += chunk.split()[overlap if chunk_no else 0 :]
    assert rebuilt == texts


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(1500)] + [
        ("hub", f"hub{n}") for n in range(1500)
    ]
    edges += [(f"ring{n}", f"ring{(n + 1) % 9}") for n in range(9)] * 2 + [
        ("pair1", "pair2"),
        ("pair2", "pair1"),
    ]
    edges_df = spark.createDataFrame(
        [*edges, ("self", "self"), ("lone", None)], "node string, neighbour string"
    )
    node_components = collect_tuples(connected_components(edges_df))
    assert [node for node, _ in node_components] == sorted(
        {node for edge in edges for node in edge}
    )
    assert len({component for _, component in node_components}) == 4
    assert all(node[:3] == component[:3] for node, component in node_components)


@pytest.mark.parametrize("block_size", [4, 1024])
def test_correlated_peers_match_brute_force_for_any_block_size(spark, block_size):
    rng = random.Random(4)
    series = {
        f"s{n:02d}": {d: rng.gauss(0, 1) for d in range(30) if rng.random() < 0.8}
        for n in range(20)
    }
    series |= {
        "copy1": series["s00"],
        "copy2": series["s00"],
        "flat": dict.fromkeys(range(30), 0.1),
    }
    series["flat on common days"] = {**dict.fromkeys(range(30), 0.1), 40: 5.0}
    series["spike elsewhere"] = {**series["s01"], 41: 1e9}
    series["short"] = {0: 1.0, 1: 2.0}

    expected = []
    for name, values in series.items():
        candidates = []
        for peer, peer_values in series.items():
            x, y = (
                [side[d] for d in sorted(values.keys() & peer_values.keys())]
                for side in (values, peer_values)
            )
            if peer != name and len(x) >= 18 and len(set(x)) > 1 and len(set(y)) > 1:
                candidates.append((peer, len(x), statistics.correlation(x, y)))
        candidates.sort(key=lambda candidate: (-round(candidate[2], 9), candidate[0]))
        expected += [
            (name, rank, *candidate)
            for rank, candidate in enumerate(candidates[:3], start=1)
        ]

    points = [
        (name, day("2024-01-01") + timedelta(d), v)
        for name, values in series.items()
        for d, v in values.items()
    ]
    observations_df = spark.createDataFrame(
        points, "name string, day date, value double"
    )
    members_df = spark.createDataFrame(
        [(name, "g") for name in [*series, "no points"]], "name string, group string"
    )
    actual_df = find_most_correlated(observations_df, members_df, 3, 18, block_size)
    schema = "name string, peer_rank int, peer string, common_days bigint, correlation double"
    expected_df = spark.createDataFrame(expected, schema)
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)
