"""Tests for ingestion: raw tables, quarantine tables, load reports and recovery. All API responses are synthetic."""

import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, variant_get

from marketloom.operators.keys import KeyViolationError
from marketloom.operators.merge import SchemaMismatchError
from marketloom.plans.ingestion import batch, loader
from marketloom.plans.ingestion.backfill import Backfill
from marketloom.plans.ingestion.feeds import ALL_FEEDS, INDICATORS, OVERVIEW, PRICES
from marketloom.plans.ingestion.loader import load_responses, raw_table
from marketloom.plans.ingestion.reports import read_load_reports
from marketloom.plans.ingestion.validation import (
    response_validation,
    validate_responses,
)
from marketloom.plans.monitoring.audit import load_audit
from marketloom.sources.inputs import read_input
from marketloom.sources.landing import land_responses, read_landed
from marketloom.sources.schemas import API_RESPONSES
from tests.support import (
    assert_same_rows,
    at,
    make_bar,
    make_bar_json,
    day,
    make_df,
    make_lineage,
    many_buckets,
    make_price_response,
    make_response,
    read_rewritten_rows,
    run_spec,
    shuffle_row_counts,
    collect_tuples,
    write_tables,
)

DAILY_SERIES_KEY = "Time Series (Daily)"


def closes(warehouse):
    rows = collect_tuples(
        raw_table(warehouse, PRICES).read(), "ticker", "trade_date", "close_price"
    )
    return {f"{ticker} {trade_date}": close for ticker, trade_date, close in rows}


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (batch.ingest_daily_prices, "merged_prices"),
        (batch.ingest_company_overview, "merged_companies"),
        (batch.ingest_income_statements, "merged_reports"),
        (batch.ingest_economic_indicators, "merged_observations"),
    ],
)
def test_load_matches_merge_spec_and_new_rows_share_lineage(spark, data_dir, job, spec):
    def normalize_rows(rows):
        for row in rows:
            if row["ingestion_id"] not in existing_ids:
                row.update(ingestion_id=None, loaded_at=None)
                row["raw_payload"] = json.dumps(
                    json.loads(row.get("raw_payload", "0")), sort_keys=True
                )
            yield json.dumps(
                [row[column] for column in actual.column_names], default=str
            )

    actual = job(spark, data_dir).toArrow()
    expected = run_spec(data_dir, spec)
    existing_ids = set(expected["ingestion_id"].drop_null().to_pylist())
    new_runs = {
        (r["ingestion_id"], r["loaded_at"])
        for r in actual.to_pylist()
        if r["ingestion_id"] not in existing_ids
    }
    assert actual.column_names == [
        name
        for name in expected.column_names
        if name not in ("response_id", "fetched_at")
    ]
    assert sorted(normalize_rows(actual.to_pylist())) == sorted(
        normalize_rows(expected.to_pylist())
    )
    assert len(new_runs) == min(1, expected["ingestion_id"].null_count)
    assert all(None not in run for run in new_runs)


def test_validation_assigns_expected_status_to_each_response(spark):
    valid_bar = make_bar_json("1.5")
    report = {"fiscalDateEnding": "2023-12-31"}
    cases = [
        ("prices", "{bad", "BAD_JSON"),
        ("prices", {"Information": "a", "Note": "b"}, "INFORMATION"),
        ("prices", {DAILY_SERIES_KEY: {"2024-01-02": valid_bar}, "Note": None}, "NOTE"),
        ("prices", {}, "BAD_SHAPE"),
        ("prices", {DAILY_SERIES_KEY: {}}, "EMPTY"),
        (
            "prices",
            {
                DAILY_SERIES_KEY: {
                    "2024-01-02": {
                        k: v for k, v in valid_bar.items() if k != "4. close"
                    }
                }
            },
            "BAD_VALUE",
        ),
        ("prices", {DAILY_SERIES_KEY: {"2024-02-30": valid_bar}}, "BAD_VALUE"),
        (
            "prices",
            {
                DAILY_SERIES_KEY: {
                    "2024-01-02": valid_bar,
                    "2024-01-03": make_bar_json("None"),
                }
            },
            "BAD_VALUE",
        ),
        (
            "prices",
            {DAILY_SERIES_KEY: {"2024-01-02": make_bar_json("1.5", "12.0")}},
            "BAD_VALUE",
        ),
        (
            "prices",
            {DAILY_SERIES_KEY: {"2024-01-02": make_bar_json("1.5", None)}},
            "BAD_VALUE",
        ),
        (
            "prices",
            {DAILY_SERIES_KEY: {"2024-01-02": make_bar_json("1.5", "9" * 19)}},
            "BAD_VALUE",
        ),
        (
            "prices",
            {DAILY_SERIES_KEY: {"2024-01-02": make_bar_json("9" * 400 + ".0")}},
            "BAD_VALUE",
        ),
        (
            "prices",
            {
                DAILY_SERIES_KEY: {
                    "2024-01-02": {"1. open": "1.5;1.5;1.5;1.5", "5. volume": "1"}
                }
            },
            "BAD_VALUE",
        ),
        ("prices", {DAILY_SERIES_KEY: {"2024-01-02": None}}, "BAD_VALUE"),
        (
            "prices",
            {DAILY_SERIES_KEY: {"2024-01-02": valid_bar, "2024-1-2": valid_bar}},
            "DUPLICATE_KEY",
        ),
        ("prices", {DAILY_SERIES_KEY: {"2024-01-02": make_bar_json(None)}}, "OK"),
        ("overview", {"Symbol": ""}, "BAD_SHAPE"),
        ("overview", {"Symbol": "OTHER", "EPS": "-"}, "OK"),
        ("income", {"annualReports": []}, "BAD_SHAPE"),
        ("income", {"annualReports": None, "quarterlyReports": []}, "BAD_SHAPE"),
        ("income", {"annualReports": [], "quarterlyReports": []}, "OK"),
        ("income", {"annualReports": [report], "quarterlyReports": [report]}, "OK"),
        (
            "income",
            {"annualReports": [report, report], "quarterlyReports": []},
            "DUPLICATE_KEY",
        ),
        (
            "income",
            {"symbol": None, "annualReports": [report, report], "quarterlyReports": []},
            "OK",
        ),
        ("indicators", {"data": []}, "EMPTY"),
        ("indicators", {"data": [{"date": "2024-01-01"}, "{}"]}, "BAD_VALUE"),
        ("indicators", {"data": [{"date": "soon"}, {"date": "soon"}]}, "OK"),
    ]
    rows = [
        make_response(response_id, feed, "AAA", body)
        for response_id, (feed, body, _) in enumerate(cases)
    ]
    statuses = collect_tuples(
        validate_responses(make_df(spark, API_RESPONSES, rows)), "response_id", "status"
    )
    assert statuses == [
        (response_id, status) for response_id, (_, _, status) in enumerate(cases)
    ]


def test_each_response_is_accepted_or_rejected_once_with_body_preserved(
    spark, messy_dir, warehouse
):
    response_validation(spark, messy_dir, warehouse.root.path)
    accepted_df = warehouse.read("bronze/accepted_responses")
    rejected_df = warehouse.read("quarantine/rejected_responses")
    combined_df = accepted_df.select(*API_RESPONSES.columns).union(
        rejected_df.select(*API_RESPONSES.columns)
    )
    assert_same_rows(combined_df, read_input(spark, messy_dir, API_RESPONSES))
    assert rejected_df.filter("status IS NULL OR status = 'OK'").isEmpty()


def test_load_upserts_valid_rows_and_quarantines_invalid_rows(spark, warehouse):
    def make_observation(obs_date, value, loaded_at="2024-11-01"):
        row = {
            "indicator_name": "CPI",
            "observation_date": obs_date and day(obs_date),
            "observation_value": value,
        }
        return {**row, **make_lineage(loaded_at)}

    target = [make_observation("2024-01-01", 1.0)] * 3 + [
        make_observation("2024-01-01", 0.5, "2024-10-01"),
        make_observation(None, 9.0),
    ]
    target += [
        make_observation("2024-02-01", 2.0, "2099-01-01"),
        make_observation("2024-03-01", 3.0),
        make_observation("2024-04-01", 4.0),
    ]
    incoming = {
        "2024-02-01": "2.5",
        "2024-03-01": ".",
        "2024-04-01": "4",
        "2024-05-01": "5",
        "never": "6",
    }
    body = {
        "data": [
            {"date": obs_date, "value": value} for obs_date, value in incoming.items()
        ]
    }
    rows = [
        make_response(1, "indicators", "CPI", body),
        make_response(2, "indicators", "CPI", "busy", http_status=503),
    ]

    for _ in range(2):
        responses_df = make_df(spark, API_RESPONSES, rows)
        report = load_responses(
            INDICATORS,
            responses_df,
            warehouse,
            make_df(spark, INDICATORS.table, target),
        )
        assert (
            report.success_count,
            report.fail_count,
            report.staged_rows,
            report.null_key_rows,
        ) == (1, 1, 4, 1)
        ingestion_id = report.run.ingestion_id
        saved_reports_df = read_load_reports(warehouse).filter(
            col("ingestion_id") == ingestion_id
        )
        assert collect_tuples(saved_reports_df) == [
            ("MARKET_API", ingestion_id, report.run.loaded_at, "indicators", 1, 1, 4, 1)
        ]
        raw_df = raw_table(warehouse, INDICATORS).read()
        assert collect_tuples(
            raw_df, F.month("observation_date"), "observation_value", "ingestion_id"
        ) == [
            (1, 1.0, "2024-11-01"),
            (2, 2.5, ingestion_id),
            (3, None, ingestion_id),
            (4, 4.0, ingestion_id),
            (5, 5.0, ingestion_id),
        ]
        assert collect_tuples(
            warehouse.read("quarantine/indicators_responses"), "body", "status"
        ) == [("busy", "HTTP_ERROR")]
        assert collect_tuples(
            warehouse.read("quarantine/indicators_null_keys"), "record_no", "date_text"
        ) == [(4, "never")]
        dropped_df = warehouse.read("quarantine/indicators_stored_rows")
        assert collect_tuples(
            dropped_df, "reason", "dropped_copies", "observation_value"
        ) == [
            ("NULL_KEY", 1, 9.0),
            ("REPEATED_KEY", 1, 0.5),
            ("REPEATED_KEY", 2, 1.0),
        ]


def test_written_payload_is_queryable_as_variant(spark, warehouse):
    body = {"Symbol": "NEW", "CIK": "0000012345", "Ratings": {"buy": 3}}
    load_responses(
        OVERVIEW,
        make_df(spark, API_RESPONSES, [make_response(1, "overview", "OLD", body)]),
        warehouse,
    )
    raw_df = raw_table(warehouse, OVERVIEW).read()
    assert collect_tuples(
        raw_df, "symbol", "cik", variant_get("payload", "$.Ratings.buy", "int")
    ) == [("NEW", "0000012345", 3)]


def test_incremental_load_rewrites_only_affected_partitions_and_empty_load_is_noop(
    spark, warehouse
):
    def load(*rows):
        with many_buckets(spark):
            load_responses(PRICES, make_df(spark, API_RESPONSES, rows), warehouse)
        return raw_table(warehouse, PRICES).read()

    other_response = make_price_response(0, "BBB", {"2024-12-02": "9"})
    first_df = load(
        other_response,
        make_price_response(1, "AAA", {"2023-01-03": "1", "2024-12-02": "2"}),
    )
    second_df = load(make_price_response(2, "AAA", {"2024-12-02": "3"}))
    assert collect_tuples(
        read_rewritten_rows(first_df, second_df), "ticker", "close_price"
    ) == [("AAA", 3)]
    assert (
        load(make_price_response(3, "AAA", {"2024-12-02": "bad"})).inputFiles()
        == second_df.inputFiles()
    )
    assert raw_table(warehouse, PRICES).version == 2
    assert closes(warehouse) == {
        "AAA 2023-01-03": 1,
        "AAA 2024-12-02": 3,
        "BBB 2024-12-02": 9,
    }


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_incremental_load_shuffles_unchanged_bars_once_for_any_batch_size(
    spark, warehouse, monkeypatch, broadcast_limit
):
    existing = [
        make_bar("T0", f"2024-{month}-{date}", 1.0)
        for month in (10, 11)
        for date in range(10, 30)
    ]
    load_responses(
        PRICES,
        make_df(spark, API_RESPONSES, []),
        warehouse,
        make_df(spark, PRICES.table, existing),
    )

    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, path):
        shuffle_counts.extend(shuffle_row_counts(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    monkeypatch.setattr(
        "marketloom.operators.merge.MAX_BROADCAST_ROWS", broadcast_limit
    )
    incoming = make_price_response(1, "T0", {"2024-11-29": "2", "2024-12-02": "3"})
    load_responses(PRICES, make_df(spark, API_RESPONSES, [incoming]), warehouse)
    assert [count for count in shuffle_counts if count > 3] == [len(existing) + 1]
    unchanged = {f"{row['ticker']} {row['trade_date']}": 1 for row in existing}
    assert closes(warehouse) == {**unchanged, "T0 2024-11-29": 2, "T0 2024-12-02": 3}


def test_raw_payload_preserves_numeric_precision(spark, warehouse):
    record = r"""{"date": "2024-01-01", "value": 12345678901234567.89, "more": [1e999, -0.10, {"n": 7}],
        "text": "a \"quoted\" 1.50 and \\", "long": 123456789012345678901234567890}"""
    body = f'{{"scale": 2.5E3, "padding": [{"1, " * 20_000}1], "data": [{record}]}}'
    load_responses(
        INDICATORS,
        make_df(spark, API_RESPONSES, [make_response(1, "indicators", "CPI", body)]),
        warehouse,
    )
    [(payload,)] = collect_tuples(
        raw_table(warehouse, INDICATORS).read(), "raw_payload"
    )
    assert json.loads(payload, parse_float=Decimal) == json.loads(
        record, parse_float=Decimal
    )


def test_load_applies_ticker_filter(spark, tmp_path, warehouse):
    responses = [
        make_price_response(response_id, ticker, {"2024-12-02": "2"})
        for response_id, ticker in enumerate(["AAA", "BBB"])
    ]
    data_dir = write_tables(
        tmp_path,
        api_responses=responses,
        stock_prices_raw=[make_bar("BBB", "2024-12-02", 1.0)],
    )
    batch.ingest_daily_prices(spark, data_dir, warehouse.root.path, tickers=["AAA"])
    assert closes(warehouse) == {"AAA 2024-12-02": 2, "BBB 2024-12-02": 1}


def test_load_fails_on_target_schema_mismatch(spark, warehouse):
    target_df = make_df(spark, PRICES.table, []).withColumn("volume", lit("many"))
    with pytest.raises(SchemaMismatchError):
        load_responses(PRICES, make_df(spark, API_RESPONSES, []), warehouse, target_df)
    assert not raw_table(warehouse, PRICES).exists


def test_merge_result_with_duplicate_keys_is_not_published(
    spark, warehouse, monkeypatch
):
    responses_df = make_df(
        spark, API_RESPONSES, [make_price_response(1, "AAA", {"2024-12-02": "1"})]
    )
    load_responses(PRICES, responses_df, warehouse)
    monkeypatch.setattr(loader, "first_per_key", lambda df, *_: df)
    with pytest.raises(KeyViolationError, match="AAA"):
        load_responses(PRICES, responses_df, warehouse)
    assert raw_table(warehouse, PRICES).read().count() == 1


def test_responses_round_trip_through_landing_files(spark, messy_dir, tmp_path):
    responses_df = read_input(spark, messy_dir, API_RESPONSES)
    land_responses(responses_df.repartition(3), str(tmp_path))
    for feed in ALL_FEEDS:
        landed_df = read_landed(spark, str(tmp_path), feed.name)
        assert landed_df.filter("unreadable_line IS NOT NULL").isEmpty()
        assert_same_rows(
            landed_df.select(*API_RESPONSES.columns),
            responses_df.filter(col("feed") == feed.name),
        )


def test_corrupt_lines_are_quarantined_and_feed_failures_are_isolated(
    spark, tmp_path, warehouse
):
    landing_dir = tmp_path / "landing"
    land_responses(
        make_df(
            spark, API_RESPONSES, [make_price_response(1, "AAA", {"2024-12-02": "1"})]
        ),
        str(landing_dir),
    )
    # Deliberately corrupted lines.
    corrupt_lines = [
        "null",
        '{"response_id": "x", "entity": "A"}',
        '{"response_id": 2, "ent',
        "{}",
    ]
    (landing_dir / "feed=prices" / "broken.json").write_text(
        "\n".join([*corrupt_lines, ""])
    )
    stored_dir = write_tables(tmp_path / "stored")
    Path(stored_dir, "company_overview_raw.parquet").write_text("not a Parquet file")

    with pytest.raises(ExceptionGroup, match="1 of 2 feeds failed"):
        batch.load_landed_feeds(
            spark,
            str(landing_dir),
            warehouse.root.path,
            ["overview", "prices"],
            stored_dir,
        )
    assert closes(warehouse) == {"AAA 2024-12-02": 1}
    assert collect_tuples(
        warehouse.read("quarantine/prices_lines"), "unreadable_line"
    ) == [(line,) for line in corrupt_lines]
    assert not raw_table(warehouse, OVERVIEW).exists


def test_backfill_resumes_without_skipping_or_repeating_runs(spark, warehouse):
    rows = [
        make_price_response(1, "AAA", {"2024-11-29": "1"}, "2024-12-01T23:59:59"),
        make_price_response(
            2, "AAA", {"2024-11-29": "2", "2024-12-02": "2"}, "2024-12-02"
        ),
        make_price_response(3, "AAA", {"2024-12-02": "bad"}, "2024-12-03"),
        make_price_response(4, "AAA", {"2024-12-02": "bad"}, "2024-12-24"),
    ]

    def make_backfill():
        return Backfill(PRICES, make_df(spark, API_RESPONSES, rows), warehouse)

    assert len(make_backfill().run(stop_in_run=2)) == 1
    assert make_backfill().run(stop_in_run=1) == []
    assert closes(warehouse) == {"AAA 2024-11-29": 1}
    assert list(make_backfill().pending_weeks()) == [
        day("2024-12-02"),
        day("2024-12-23"),
    ]

    assert [
        (report.success_count, report.fail_count) for report in make_backfill().run()
    ] == [(1, 1), (0, 1)]
    assert closes(warehouse) == {"AAA 2024-11-29": 2, "AAA 2024-12-02": 2}
    assert collect_tuples(
        warehouse.read("quarantine/prices_responses"), "response_id"
    ) == [(3,), (4,)]
    assert make_backfill().run() == []
    assert raw_table(warehouse, PRICES).version == 3


def test_load_audit_is_idempotent(spark, messy_dir, warehouse):
    first_df = load_audit(spark, messy_dir, warehouse.root.path)
    assert_same_rows(load_audit(spark, messy_dir, warehouse.root.path), first_df)
