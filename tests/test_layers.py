import pytest
from pyspark.sql import functions as F

from marketloom.operators.keys import KeyViolationError
from marketloom.plans.layers import build
from marketloom.plans.layers.bars import (
    CLEAN_BARS_TABLE,
    REJECTED_BARS_TABLE,
    silver_market_data,
)
from marketloom.plans.layers.gold import METRICS_TABLE, PROFILES_TABLE
from marketloom.plans.layers.refresh import MONTHLY_BARS_TABLE, refresh_monthly_bars
from tests.support import assert_same_rows, make_bar, collect_tuples, write_tables


def test_each_bar_is_accepted_or_quarantined_with_first_reject_reason(
    spark, tmp_path, warehouse
):
    bars = [
        make_bar("  ", "2024-01-02", None),
        make_bar("NULL", "2024-01-02", -1.0, low_price=None),
        make_bar("NAN", "2024-01-02", 1.0, high_price=float("nan")),
        make_bar("RANGE", "2024-01-02", 1.0, open_price=2.0, volume=-1),
        make_bar("VOLUME", "2024-01-02", 1.0, volume=-1),
        make_bar("ZEROED", "2024-01-02", 1.0),
        make_bar("zeroed", "2024-01-02", 0.0, "2024-11-02"),
        make_bar("TIE", "2024-01-02", 1.0),
        make_bar(" tie", "2024-01-02", 2.0),
    ]
    silver_market_data(
        spark, write_tables(tmp_path, market_data_raw=bars * 2), warehouse.root.path
    )
    assert collect_tuples(
        warehouse.read(CLEAN_BARS_TABLE), "ticker", "close_price"
    ) == [("TIE", 2.0)]
    assert collect_tuples(
        warehouse.read(REJECTED_BARS_TABLE), "ticker", "reject_reason"
    ) == [
        ("", "BLANK_TICKER"),
        ("NAN", "BAD_PRICE"),
        ("NULL", "NULL_PRICE"),
        ("RANGE", "OUT_OF_RANGE"),
        ("VOLUME", "NEGATIVE_VOLUME"),
        ("ZEROED", "BAD_PRICE"),
    ]


def test_refresh_recomputes_changed_months_and_drops_empty_months(
    spark, tmp_path, warehouse
):
    initial_bars = [make_bar("AAA", f"2024-0{month}-02", 1.0) for month in (1, 2, 3, 4)]
    late_bars = [
        make_bar("AAA", f"2024-0{month}-02", close, "2024-12-01")
        for month, close in ((2, 1.0), (3, 2.0), (4, 0.0))
    ]
    monthly_df = refresh_monthly_bars(
        spark,
        write_tables(tmp_path, market_data_raw=initial_bars + late_bars),
        warehouse.root.path,
    )
    assert collect_tuples(
        monthly_df, F.month("month_start"), "close_price", "refreshed"
    ) == [
        (1, 1.0, False),
        (2, 1.0, False),
        (3, 2.0, True),
    ]
    assert warehouse.table(MONTHLY_BARS_TABLE).version == 2


def test_build_all_layers_is_idempotent(spark, messy_dir, warehouse):
    first_df = build.build_all_layers(spark, messy_dir, warehouse.root.path)
    assert_same_rows(
        build.build_all_layers(spark, messy_dir, warehouse.root.path), first_df
    )
    for name in (
        "quarantine/prices_responses",
        "quarantine/income_null_keys",
        build.REJECTED_PRICES_TABLE,
    ):
        assert not warehouse.read(name).isEmpty()


def test_key_violation_blocks_downstream_layers(
    spark, messy_dir, warehouse, monkeypatch
):
    deduplicate = build.latest_bar_versions
    monkeypatch.setattr(
        build,
        "latest_bar_versions",
        lambda *args: deduplicate(*args).union(deduplicate(*args)),
    )
    with pytest.raises(KeyViolationError, match=build.CLEAN_PRICES_TABLE):
        build.build_all_layers(spark, messy_dir, warehouse.root.path)
    assert warehouse.table("raw/stock_prices_raw").exists
    assert not any(
        warehouse.table(name).exists
        for name in (build.CLEAN_PRICES_TABLE, METRICS_TABLE, PROFILES_TABLE)
    )
