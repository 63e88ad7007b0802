"""Tests for the ML models: held-out accuracy, data leakage and behavior with very small training sets."""

import json
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    concat_ws,
    last_day,
    lit,
    log,
    sequence,
    transform,
)

from marketloom.plans.learning import forecast, reranker, sectors
from marketloom.plans.learning.saved import get_latest_model
from marketloom.sql_specs import load_spec_sql
from tests.support import (
    at,
    day,
    make_lineage,
    report,
    run_sql,
    collect_tuples,
    write_tables,
)

HELD_OUT_PAIRS_SQL = f"""
    SELECT question_id, passage_id, relevant, coalesce(score, 0) AS cosine
    FROM ({load_spec_sql("final_verdicts")})
    SEMI JOIN analyst_questions USING (question_id)
    SEMI JOIN passage_vectors USING (passage_id)
    LEFT JOIN ({load_spec_sql("cosine_scores")}) USING (question_id, passage_id)
    WHERE judged_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
"""
HELD_OUT_QUARTERS_SQL = f"""
    WITH quarters AS (
        SELECT * FROM ({load_spec_sql("current_reports")}) WHERE report_type = 'QUARTERLY' AND total_revenue > 0
        QUALIFY fiscal_date_ending = max(fiscal_date_ending) OVER (PARTITION BY ticker, last_day(fiscal_date_ending))
    )
    SELECT ticker, fiscal_date_ending, total_revenue AS actual_revenue, lag(total_revenue) OVER w AS naive_revenue
    FROM quarters
    WINDOW w AS (PARTITION BY ticker ORDER BY fiscal_date_ending)
    QUALIFY row_number() OVER w >= 6 AND lead(ticker) OVER w IS NULL
"""


def join_with_expected(actual_df, data_dir, sql):
    """Join the job output to the expected rows, asserting that they match on all shared columns."""
    actual_df = actual_df.toArrow().to_pandas()
    expected_df = run_sql(data_dir, sql).to_pandas()
    joined_df = actual_df.merge(expected_df)
    assert len(joined_df) == len(actual_df) == len(expected_df)
    return joined_df


def area_under_roc(scores, labels):
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def read_table_rows(data_dir, *names):
    return {name: run_sql(data_dir, f"FROM {name}").to_pylist() for name in names}


def test_reranker_scores_exactly_the_held_out_pairs(spark, data_dir):
    assert (
        join_with_expected(
            reranker.learn_passage_reranker(spark, data_dir),
            data_dir,
            HELD_OUT_PAIRS_SQL,
        )
        .score.between(0, 1)
        .all()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_reranker_beats_cosine_baseline_and_saves_auc(
    spark, request, tables, warehouse
):
    data_dir = request.getfixturevalue(tables)
    pairs_df = join_with_expected(
        reranker.learn_passage_reranker(spark, data_dir, warehouse.root.path),
        data_dir,
        HELD_OUT_PAIRS_SQL,
    )
    auc = area_under_roc(pairs_df.score, pairs_df.relevant)
    assert auc > max(0.8, area_under_roc(pairs_df.cosine, pairs_df.relevant))
    model_card = get_latest_model(warehouse, reranker.MODEL_NAME).read_card()
    assert model_card["held_out"]["area_under_roc"] == pytest.approx(auc, abs=0.001)


def test_held_out_labels_do_not_leak_into_reranker(spark, messy_dir, tmp_path):
    tables = read_table_rows(
        messy_dir, "relevance_labels", "analyst_questions", "passage_vectors"
    )
    for label in tables["relevance_labels"]:
        if label["judged_at"] >= at("2024-12-01") and label["relevant"] in (0, 1):
            label["relevant"] = 1 - label["relevant"]
    results = [
        reranker.learn_passage_reranker(spark, d)
        for d in (messy_dir, write_tables(tmp_path, **tables))
    ]
    assert collect_tuples(results[0].drop("relevant")) == collect_tuples(
        results[1].drop("relevant")
    )


@pytest.mark.parametrize("verdicts", [[], [1], [0, 0], [0, 1]])
def test_reranker_handles_empty_or_tiny_training_set(spark, tmp_path, verdicts):
    labels = [(relevant, "2024-11-01") for relevant in verdicts] + [(1, "2024-12-01")]
    data_dir = write_tables(
        tmp_path,
        analyst_questions=[{"question_id": 1, "asked_at": at("2024-09-01")}],
        passage_vectors=[
            {"passage_id": passage_id, "filing_id": 1} for passage_id in range(3)
        ],
        relevance_labels=[
            {
                "question_id": 1,
                "passage_id": passage_id,
                "relevant": relevant,
                "judged_at": at(judged_at),
            }
            for passage_id, (relevant, judged_at) in enumerate(labels)
        ],
    )
    [(score,)] = collect_tuples(
        reranker.learn_passage_reranker(spark, data_dir), "score"
    )
    assert 0 <= score <= 1


def test_reranked_search_returns_only_authorized_passages_and_reuses_saved_model(
    spark, data_dir, warehouse
):
    reranker.learn_passage_reranker(spark, data_dir, warehouse.root.path)
    hits_df = reranker.reranked_search(
        spark, data_dir, warehouse.root.path, k=10, depth=10
    )
    authorized_sql = f"SELECT question_id, passage_id, hit_rank AS vector_rank FROM ({load_spec_sql('governed_vector_search')})"
    for _, ranked_df in (
        join_with_expected(hits_df, data_dir, authorized_sql)
        .sort_values("hit_rank")
        .groupby("question_id")
    ):
        assert ranked_df.score.is_monotonic_decreasing and list(
            ranked_df.hit_rank
        ) == list(range(1, len(ranked_df) + 1))
    assert len((warehouse.root / "models" / reranker.MODEL_NAME).names()) == 1


def test_next_quarter_forecast_matches_backtest(spark, sample_dir, tmp_path, warehouse):
    backtest_df = forecast.forecast_quarterly_revenue(
        spark, sample_dir, warehouse.root.path
    )
    cutoff_dates = {
        row.ticker: row.fiscal_date_ending.replace(day=1)
        for row in backtest_df.collect()
    }
    earlier_reports = [
        report
        for report in read_table_rows(sample_dir, "income_statement_raw")[
            "income_statement_raw"
        ]
        if report["ticker"] in cutoff_dates and report["fiscal_date_ending"]
        if report["fiscal_date_ending"] < cutoff_dates[report["ticker"]]
    ]
    earlier_dir = write_tables(tmp_path, income_statement_raw=earlier_reports)
    forecast_df = forecast.forecast_next_quarter(
        spark, earlier_dir, warehouse.root.path
    )
    actual, expected = (
        {
            row[:2]: row[2]
            for row in collect_tuples(
                df, "ticker", last_day("fiscal_date_ending"), "forecast_revenue"
            )
        }
        for df in (forecast_df, backtest_df)
    )
    common_quarters = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(common_quarters) > 0.8 * len(expected)
    assert all(actual[quarter] == expected[quarter] for quarter in common_quarters)


def test_forecast_skips_quarters_reported_without_revenue(spark, tmp_path):
    quarter_ends = [
        "2023-03-31",
        "2023-06-30",
        "2023-09-30",
        "2023-12-31",
        "2024-03-31",
        "2024-06-30",
        "2024-09-30",
    ]
    reports = [
        report("AAA", end, revenue, 0.0, "QUARTERLY")
        for end, revenue in zip(quarter_ends, [5.0] * 5 + [0.0, None])
    ]
    forecast_df = forecast.forecast_next_quarter(
        spark, write_tables(tmp_path, income_statement_raw=reports)
    )
    assert collect_tuples(forecast_df, "fiscal_date_ending", "last_revenue") == [
        (day("2024-12-31"), 5.0)
    ]


def test_forecasts_are_not_clipped(spark):
    model = SimpleNamespace(
        transform=lambda df: df.withColumn("prediction", log(lit(10.0)))
    )
    quarter_df = spark.createDataFrame([(3.0,)], "naive_revenue double")
    assert forecast.predict_revenue(
        quarter_df, model
    ).first().forecast_revenue == pytest.approx(30)


def test_classifier_does_not_cap_vocabulary_size(spark):
    terms = transform(
        sequence(lit(1), lit(12_000)), lambda n: concat_ws("", "known_sector", n)
    )
    train_df = spark.range(16).withColumn(
        "known_sector", lit(["a", "b"])[(col("id") % 2).cast("int")]
    )
    model = sectors.fit_classifier(train_df.withColumn("terms", terms))
    assert model.terms.count() == 24_000
    unseen_df = spark.createDataFrame(
        [("X", ["b9999"]), ("Y", ["a1", "other"])], "symbol string, terms array<string>"
    )
    predictions = collect_tuples(sectors.predict_sectors(model, unseen_df))
    assert predictions == [
        ("X", "b", pytest.approx(0.9)),
        ("Y", "a", pytest.approx(0.9)),
    ]


def test_every_ticker_with_six_quarters_gets_a_positive_forecast(spark, data_dir):
    forecast_df = join_with_expected(
        forecast.forecast_quarterly_revenue(spark, data_dir),
        data_dir,
        HELD_OUT_QUARTERS_SQL,
    )
    assert (
        np.isfinite(forecast_df.forecast_revenue) & (forecast_df.forecast_revenue > 0)
    ).all()


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_forecast_beats_naive_baseline(spark, request, tables, warehouse):
    df = forecast.forecast_quarterly_revenue(
        spark, request.getfixturevalue(tables), warehouse.root.path
    ).toPandas()
    model_error, naive_error = (
        (df[column] / df.actual_revenue - 1).abs().median()
        for column in df.columns[:-3:-1]
    )
    assert model_error <= 0.6 * naive_error
    model_card = get_latest_model(warehouse, forecast.MODEL_NAME).read_card()
    assert model_card["held_out"]["forecast_median_error"] == pytest.approx(
        model_error, rel=0.1
    )


def test_held_out_revenues_do_not_leak_into_forecast(spark, sample_dir, tmp_path):
    before_df = forecast.forecast_quarterly_revenue(spark, sample_dir)
    held_out_keys = set(collect_tuples(before_df, "ticker", "fiscal_date_ending"))
    tables = read_table_rows(sample_dir, "income_statement_raw")
    for report in tables["income_statement_raw"]:
        if (report["ticker"], report["fiscal_date_ending"]) in held_out_keys:
            report["total_revenue"] = 1.0
    after_df = forecast.forecast_quarterly_revenue(
        spark, write_tables(tmp_path, **tables)
    )
    assert collect_tuples(after_df.drop("actual_revenue")) == collect_tuples(
        before_df.drop("actual_revenue")
    )


@pytest.mark.parametrize(
    "revenues", [[5.0] * 6, [1e-300, 1e300, float("inf"), float("nan"), 1.7e308, 1.0]]
)
def test_forecast_is_finite_for_constant_or_extreme_revenues(spark, tmp_path, revenues):
    base_report = {"ticker": "AAA", "report_type": "QUARTERLY", **make_lineage()}
    reports = [
        {
            **base_report,
            "fiscal_date_ending": day(f"2024-0{month}-28"),
            "total_revenue": revenue,
        }
        for month, revenue in enumerate(revenues, start=1)
    ]
    forecast_df = forecast.forecast_quarterly_revenue(
        spark, write_tables(tmp_path, income_statement_raw=reports)
    )
    assert 0 < forecast_df.first().forecast_revenue < float("inf")


def test_every_company_gets_a_sector_seen_in_training(spark, data_dir):
    splits_sql = f"""
        SELECT symbol, nullif(nullif(sector, ''), 'None') AS known_sector,
            CASE WHEN known_sector IS NULL THEN 'UNLABELLED'
                 WHEN loaded_at >= TIMESTAMPTZ '2024-11-28 00:00:00+00' THEN 'HELD_OUT' ELSE 'TRAIN' END AS split_name
        FROM ({load_spec_sql("current_companies")})
    """
    predictions_df = join_with_expected(
        sectors.classify_company_sector(spark, data_dir), data_dir, splits_sql
    )
    assert set(predictions_df.predicted_sector) <= set(
        predictions_df.known_sector[predictions_df.split_name == "TRAIN"]
    )
    assert predictions_df.confidence.between(0, 1).all()


def test_classifier_meets_held_out_accuracy_threshold_without_label_leakage(
    spark, large_dir, tmp_path, warehouse
):
    predictions_df = sectors.classify_company_sector(
        spark, large_dir, warehouse.root.path
    )
    held_out_df = predictions_df.where("split_name = 'HELD_OUT'").toPandas()
    accuracy = (held_out_df.predicted_sector == held_out_df.known_sector).mean()
    assert accuracy >= 0.75
    assert get_latest_model(warehouse, sectors.MODEL_NAME).read_card()["held_out"][
        "accuracy"
    ] == pytest.approx(accuracy)

    tables = read_table_rows(large_dir, "company_overview_raw")
    for company in tables["company_overview_raw"]:
        if company["symbol"] in set(held_out_df.symbol):
            company["sector"] = "SWAPPED"
    swapped_df = sectors.classify_company_sector(
        spark, write_tables(tmp_path, **tables)
    )
    assert collect_tuples(swapped_df.drop("known_sector")) == collect_tuples(
        predictions_df.drop("known_sector")
    )


@pytest.mark.parametrize(
    ("loaded_at", "prediction"),
    [("2024-11-01", ("ENERGY", 1.0)), ("2024-11-28", (None, None))],
)
def test_classifier_fits_single_example_and_predicts_null_without_training_data(
    spark, tmp_path, loaded_at, prediction
):
    companies = [
        {
            "symbol": "AAA",
            "sector": "ENERGY",
            "raw_payload": "{}",
            **make_lineage(loaded_at),
        },
        {
            "symbol": "BBB",
            "sector": "None",
            "raw_payload": json.dumps({"Description": "Lends"}),
            **make_lineage(),
        },
    ]
    predictions_df = sectors.classify_company_sector(
        spark, write_tables(tmp_path, company_overview_raw=companies)
    )
    assert (
        collect_tuples(predictions_df, "predicted_sector", "confidence")
        == [prediction] * 2
    )
