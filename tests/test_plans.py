"""Tests for the physical plan properties that determine whether a job scales to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from marketloom.jobs import all_jobs
from marketloom.operators import joins
from marketloom.operators.joins import join_skewed
from marketloom.operators.merge import upsert
from marketloom.plans.documents.changes import compare_items
from marketloom.plans.ingestion.feeds import PRICES
from marketloom.plans.ingestion.records import read_records
from marketloom.plans.layers.bars import read_clean_bars
from marketloom.plans.retrieval.vectors import (
    get_authorized_hits,
    with_authorized_roles,
)
from marketloom.sources.inputs import read_input
from marketloom.sources.schemas import BAR_KEY, MARKET_DATA, STOCK_PRICES
from tests.support import (
    make_embedding,
    executed_plan,
    session_settings,
    collect_tuples,
)

JOBS = all_jobs()
SMALL_SKEW_LIMITS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def no_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_bar_versions_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    after_shuffle, before_shuffle = executed_plan(
        read_clean_bars(spark, sample_dir)
    ).split("Exchange hashpartitioning")
    assert (
        re.search("WindowGroupLimit.*Partial", before_shuffle)
        and "Window " in after_shuffle
    )
    assert "ingestion_id" not in before_shuffle


def test_unused_price_columns_are_pruned_before_shuffle(spark, sample_dir):
    plan = optimized_plan(
        read_clean_bars(spark, sample_dir).select(*BAR_KEY, "close_price")
    )
    assert "high_price" not in plan.partition("WindowGroupLimit")[0]


@pytest.mark.parametrize(
    "name",
    ["price_gaps", "market_beta", "filing_price_reaction", "approx_market_profile"],
)
def test_jobs_that_reuse_bars_scan_them_once(spark, sample_dir, no_broadcasts, name):
    plan = executed_plan(JOBS[name](spark, sample_dir))
    assert len(re.findall(r"FileScan parquet \[[^]]*close_price", plan)) == 1


def test_read_records_avoids_redundant_json_parsing(spark, sample_dir):
    records_df = (
        read_records(spark, sample_dir, PRICES)
        .select(*BAR_KEY, "close_price")
        .filter("close_price > 0")
    )
    plan = optimized_plan(records_df)
    assert (plan.count("parseJson"), plan.count("from_json")) == (1, 1)
    assert "EqualTo(feed,prices)" in executed_plan(records_df)


def test_compare_items_does_not_explode_terms(spark):
    # Synthetic items. Term counts in the last two are large enough that their squares overflow 32-bit integers.
    texts = [
        (1, "1", "a b b gone gone"),
        (2, "1", "B, a; come b A"),
        (1, "2", "same same text"),
        (2, "2", "same same text"),
        (1, "3", "only only before"),
        (2, "4", "only here now"),
        (1, "5", "x " * 60_000 + "y " * 80_000),
        (2, "5", "x " * 80_000 + "y " * 60_000),
    ]
    items_df = spark.createDataFrame(
        texts, "filing_id bigint, item_code string, text string"
    )
    pairs_df = spark.createDataFrame(
        [(2, 1, "AAA", "10-K")],
        ["filing_id", "previous_filing_id", "ticker", "form_type"],
    )
    comparison_df = compare_items(items_df, pairs_df)
    assert collect_tuples(
        comparison_df,
        "item_code",
        "change_type",
        "similarity",
        "new_terms",
        "dropped_terms",
    ) == [
        ("1", "CHANGED", 6 / 9, 1, 1),
        ("2", "UNCHANGED", 1.0, 0, 0),
        ("3", "REMOVED", None, 0, 2),
        ("4", "ADDED", None, 3, 0),
        ("5", "CHANGED", 0.96, 0, 0),
    ]
    assert "explode" not in executed_plan(comparison_df)
    assert optimized_plan(comparison_df).count("regexp_extract_all") == 2


def test_small_upsert_does_not_shuffle_target(spark, sample_dir):
    target_df, batch_df = (
        read_input(spark, sample_dir, table) for table in (MARKET_DATA, STOCK_PRICES)
    )
    assert "Exchange hashpartitioning" not in executed_plan(
        upsert(target_df, batch_df, BAR_KEY)
    )


def test_skew_join_splits_hot_key_when_lookup_is_grouped_by_join_key(
    spark, no_broadcasts
):
    skewed_df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    with session_settings(spark, SMALL_SKEW_LIMITS):
        assert "skew=true" in executed_plan(
            join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        )


def test_governed_search_uses_skew_join_when_grants_exceed_broadcast_limit(
    spark, no_broadcasts, monkeypatch
):
    passage_id = col("passage_id")
    vector = array(
        lit(1), *[F.hash(passage_id, lit(dim)) % 100 for dim in range(63)]
    ).cast("array<float>")
    ticker = when(passage_id % 3 == 0, 0).otherwise(passage_id).cast("string")
    passages_df = spark.range(0, 9000, 1, 8).toDF("passage_id")
    passages_df = passages_df.withColumns(
        {"ticker": ticker, "form_type": lit("10-K"), "embedding": vector}
    )
    grants_df = passages_df.select(
        lit("desk").alias("role_name"), "ticker", lit(None).alias("revoked_at")
    )
    schema = "question_id bigint, role_name string, ticker string, form_type string, embedding array<float>"
    questions_df = spark.createDataFrame(
        [(1, "desk", None, None, make_embedding(1, 1))], schema
    )

    assert "Exchange hashpartitioning" not in executed_plan(
        with_authorized_roles(passages_df, questions_df, grants_df)
    )
    expected = collect_tuples(
        get_authorized_hits(questions_df, passages_df, grants_df),
        "hit_rank",
        "passage_id",
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with session_settings(spark, SMALL_SKEW_LIMITS):
        assert "skew=true" in executed_plan(
            with_authorized_roles(passages_df, questions_df, grants_df)
        )
        assert (
            collect_tuples(
                get_authorized_hits(questions_df, passages_df, grants_df),
                "hit_rank",
                "passage_id",
            )
            == expected
        )
