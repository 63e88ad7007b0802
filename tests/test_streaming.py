"""Test that streaming results match batch results despite out-of-order data, duplicates, restarts and crashes."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import month

from marketloom.plans.documents import store
from marketloom.plans.ingestion.feeds import INCOME, PRICES
from marketloom.plans.ingestion.loader import raw_table
from marketloom.sources.landing import land_responses
from marketloom.sources.schemas import API_RESPONSES, FILING_DOCUMENTS, MARKET_DATA
from marketloom.sources.warehouse import StagedVersion
from marketloom.sql_specs import load_spec_sql
from marketloom.streaming import bars, filings, responses
from marketloom.streaming.arrivals import FileStream
from tests.support import (
    assert_same_rows,
    make_bar,
    make_filing,
    make_df,
    many_buckets,
    make_price_response,
    read_rewritten_rows,
    run_spec,
    run_sql,
    collect_tuples,
)


@pytest.fixture
def stream(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    return FileStream(
        spark,
        str(tmp_path / "landing"),
        str(tmp_path / "progress"),
        max_files_per_batch=1,
    )


@pytest.fixture
def rough_ride(stream, warehouse, messy_dir, monkeypatch):
    """Return a runner that streams rows out of order, with optional duplicates, and injects one failure just before a publish."""

    def run_with_faults(
        start_query, table, order_by, crash_before, with_duplicates=True
    ):
        rows = run_sql(messy_dir, f"FROM {table} ORDER BY {order_by} DESC")
        batch_size = rows.num_rows // 3
        pq.write_table(rows[:batch_size], f"{stream.landing_dir}/newest.parquet")
        start_query(stream, warehouse).awaitTermination()

        original_publish = StagedVersion.publish

        def publish_or_fail(staged, *args):
            if staged.table.name == crash_before:
                raise OSError("made-up outage")
            return original_publish(staged, *args)

        pq.write_table(rows[2 * batch_size :], f"{stream.landing_dir}/oldest.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up outage"
        ):
            patch.setattr(StagedVersion, "publish", publish_or_fail)
            start_query(stream, warehouse).awaitTermination()

        middle_batch = (
            rows[batch_size // 2 : -batch_size // 2]
            if with_duplicates
            else rows[batch_size : 2 * batch_size]
        )
        pq.write_table(middle_batch, f"{stream.landing_dir}/middle.parquet")
        start_query(stream, warehouse).awaitTermination()

    return run_with_faults


def assert_table_matches(actual, expected):
    assert_same_rows(actual.select(*expected.column_names), expected)


def test_streaming_ingestion_matches_batch_merge_and_quarantines_once(
    rough_ride, warehouse, messy_dir
):
    start_query = partial(
        responses.start_ingestion, feeds=[PRICES, INCOME], stored_dir=messy_dir
    )
    rough_ride(
        start_query, "api_responses", "fetched_at", crash_before="raw/stock_prices_raw"
    )
    assert_table_matches(
        raw_table(warehouse, PRICES).read(), run_spec(messy_dir, "stream_ingest_prices")
    )
    expected_sql_by_table = {
        "raw/income_statement_raw": f"SELECT ticker, total_revenue, response_id FROM ({load_spec_sql('merged_reports')})",
        "quarantine/income_null_keys": f"FROM ({load_spec_sql('null_key_rejects')}) WHERE container <> 'data'",
        "quarantine/prices_responses": f"""
            SELECT response_id, status FROM ({load_spec_sql("response_validation")}) WHERE feed = 'prices' AND status <> 'OK'
        """,
    }
    for table_name, sql in expected_sql_by_table.items():
        assert_table_matches(warehouse.read(table_name), run_sql(messy_dir, sql))


@pytest.mark.parametrize("repeats_within", ["30 days", None])
def test_feed_health_counts_each_response_once(
    rough_ride, warehouse, messy_dir, repeats_within
):
    start_query = partial(responses.start_feed_health, repeats_within=repeats_within)
    rough_ride(
        start_query,
        "api_responses",
        "fetched_at",
        responses.FEED_HEALTH_TABLE,
        with_duplicates=bool(repeats_within),
    )
    assert_table_matches(
        warehouse.read(responses.FEED_HEALTH_TABLE),
        run_spec(messy_dir, "stream_feed_health"),
    )


@pytest.mark.parametrize(
    "crash_before", [bars.REJECTED_BARS_TABLE, bars.MONTHLY_BARS_TABLE]
)
def test_clean_and_monthly_bars_match_full_rebuild(
    rough_ride, warehouse, messy_dir, crash_before
):
    rough_ride(bars.start_monthly_bars, "market_data_raw", "loaded_at", crash_before)
    assert_table_matches(
        warehouse.read(bars.CLEAN_BARS_TABLE), run_spec(messy_dir, "silver_market_data")
    )
    assert_table_matches(
        warehouse.read(bars.MONTHLY_BARS_TABLE), run_spec(messy_dir, "monthly_bars")
    )


def test_latest_quotes_apply_late_arriving_corrections(
    rough_ride, warehouse, messy_dir
):
    rough_ride(
        bars.start_latest_quotes,
        "market_data_raw",
        "hash(loaded_at)",
        crash_before=bars.QUOTES_TABLE,
    )
    assert_table_matches(
        warehouse.read(bars.QUOTES_TABLE), run_spec(messy_dir, "stream_latest_quotes")
    )


def test_filing_index_reflects_latest_fetch(rough_ride, warehouse, messy_dir):
    rough_ride(
        filings.start_filing_index,
        "filing_documents",
        "hash(fetched_at)",
        crash_before=filings.FETCHES_TABLE,
    )
    assert_table_matches(
        warehouse.read(filings.CHUNKS_TABLE), run_spec(messy_dir, "stream_filing_index")
    )


def test_filing_index_embeds_only_new_text_and_ignores_stale_fetches(
    spark, warehouse, monkeypatch
):
    embedded_texts = []
    original_embed = store.embed_filings
    monkeypatch.setattr(
        store,
        "embed_filings",
        lambda df: embedded_texts.extend(collect_tuples(df, "clean_text"))
        or original_embed(df),
    )

    def index_batch(fetched_at, bodies):
        rows = [
            make_filing(filing_id, body, fetched_at)
            for filing_id, body in bodies.items()
        ]
        filings.index_filings(make_df(spark, FILING_DOCUMENTS, rows), warehouse)

    index_batch("2024-01-05", {1: "same", 2: "first", 3: "withdrawn"})
    index_batch("2024-12-05", {1: "<p>same</p>", 2: "second", 3: None})
    index_batch("2024-06-05", {1: "stale", 2: "stale", 3: "stale"})
    stored_chunks = collect_tuples(
        warehouse.read(filings.CHUNKS_TABLE),
        "filing_id",
        "chunk_text",
        month("fetched_at"),
    )
    assert stored_chunks == [(1, "same", 12), (2, "second", 12)]
    assert sorted(text for (text,) in embedded_texts) == [
        "first",
        "same",
        "second",
        "withdrawn",
    ]


def test_json_lines_are_ingested_incrementally(spark, stream, warehouse, tmp_path):
    for response_id, close in enumerate(["1", "2"]):
        rows = [make_price_response(response_id, "AAA", {"2024-12-02": close})]
        land_responses(make_df(spark, API_RESPONSES, rows), stream.landing_dir)
        # Deliberately write a malformed JSON line.
        (tmp_path / "landing" / "feed=prices" / f"broken{response_id}.json").write_text(
            "{cut"
        )
        responses.start_json_ingestion(stream, warehouse, [PRICES]).awaitTermination()
        assert collect_tuples(raw_table(warehouse, PRICES).read(), "close_price") == [
            (float(close),)
        ]
    assert warehouse.read("quarantine/prices_lines").count() == 2


def test_bar_upsert_rewrites_only_affected_bucket_and_quarter(spark, warehouse):
    def upsert_batch(*rows):
        with many_buckets(spark):
            bars.upsert_bars(make_df(spark, MARKET_DATA, rows), warehouse)
        return warehouse.read(bars.CLEAN_BARS_TABLE), warehouse.read(
            bars.MONTHLY_BARS_TABLE
        )

    initial_tables = upsert_batch(
        make_bar("AAA", "2024-01-02", 1.0),
        make_bar("AAA", "2024-07-01", 2.0),
        make_bar("BBB", "2024-07-01", 3.0),
    )
    for before, after in zip(
        initial_tables, upsert_batch(make_bar(" aaa", "2024-07-01", 4.0, "2024-12-01"))
    ):
        assert collect_tuples(
            read_rewritten_rows(before, after), "ticker", "close_price"
        ) == [("AAA", 4.0)]
        assert collect_tuples(after, "close_price") == [(1.0,), (3.0,), (4.0,)]


def test_filing_update_rewrites_only_affected_bucket(spark, warehouse):
    def index_batch(*rows):
        with many_buckets(spark):
            filings.index_filings(make_df(spark, FILING_DOCUMENTS, rows), warehouse)
        return warehouse.read(filings.CHUNKS_TABLE), warehouse.read(
            filings.FETCHES_TABLE
        )

    initial_tables = index_batch(make_filing(1, "one"), make_filing(2, "two"))
    for before, after in zip(
        initial_tables, index_batch(make_filing(2, "changed", "2024-12-01"))
    ):
        assert (
            collect_tuples(read_rewritten_rows(before, after), "filing_id"),
            after.count(),
        ) == ([(2,)], 2)
