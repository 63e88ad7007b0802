"""Test that an initial load plus an incremental load of new and late-arriving synthetic rows matches one full load."""

import pytest

from marketloom.plans.ingestion.backfill import resume_price_backfill
from marketloom.plans.ingestion.delivered_bars import merge_staged_bars
from marketloom.plans.monitoring.audit import load_audit
from tests.support import (
    assert_same_rows,
    make_bar,
    make_price_response,
    collect_tuples,
    write_tables,
)

STORED_TABLES = {"stock_prices_raw": [make_bar("OLD", "2024-01-02", 1.0)]}
FIRST_RESPONSES = [
    make_price_response(1, "AAA", {"2024-11-29": "1"}, "2024-12-02"),
    make_price_response(2, "BBB", {"2024-11-29": "2"}, "2024-12-10"),
]
LATE_AND_NEW_RESPONSES = [
    make_price_response(3, "BBB", {"2024-11-28": "3", "2024-11-29": "3"}, "2024-12-02"),
    make_price_response(4, "AAA", {"2024-11-29": "4"}, "2024-12-17"),
]


@pytest.fixture
def twice_and_once(spark, tmp_path, warehouse):
    def run_incremental_and_full(job, table, first_batch, second_batch):
        job(
            spark,
            write_tables(tmp_path / "first", **STORED_TABLES, **{table: first_batch}),
            warehouse.root.path,
        )
        incremental_result = job(
            spark,
            write_tables(tmp_path / "second", **STORED_TABLES, **{table: second_batch}),
            warehouse.root.path,
        )
        all_rows = first_batch + [row for row in second_batch if row not in first_batch]
        return incremental_result, job(
            spark, write_tables(tmp_path / "all", **STORED_TABLES, **{table: all_rows})
        )

    return run_incremental_and_full


def test_incremental_bar_merge_preserves_existing_keys(twice_and_once, warehouse):
    first_batch = [make_bar("AAA", "2024-01-02", 2.0)]
    second_batch = [
        make_bar("BBB", "2024-01-02", 3.0),
        make_bar("OLD", "2024-01-02", 4.0),
    ]
    incremental_result, full_result = twice_and_once(
        merge_staged_bars, "market_data_raw", first_batch, second_batch
    )
    assert collect_tuples(incremental_result, "ticker", "merge_action") == [
        ("AAA", "KEEP"),
        ("BBB", "INSERT"),
        ("OLD", "UPDATE"),
    ]
    assert_same_rows(
        warehouse.read("raw/merged_bars"), full_result.drop("merge_action")
    )


@pytest.mark.parametrize("job", [resume_price_backfill, load_audit])
@pytest.mark.parametrize("earlier", [[], FIRST_RESPONSES])
def test_late_arriving_responses_trigger_run_reprocessing(twice_and_once, job, earlier):
    assert_same_rows(
        *twice_and_once(
            job, "api_responses", FIRST_RESPONSES, earlier + LATE_AND_NEW_RESPONSES
        )
    )
