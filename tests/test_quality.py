import numpy as np
import pytest
from pyspark.sql.functions import col

from marketloom.operators.rules import ForeignKey, RowRule, Unique, not_null
from marketloom.plans.quality.profile import approx_market_profile
from marketloom.plans.quality.report import quality_report
from tests.support import make_bar, run_sql, collect_tuples, write_tables


def test_reports_all_custom_rules_including_invalid_ones(spark, tmp_path, warehouse):
    bars = [
        make_bar("AAA", "2024-01-02", 1.0),
        make_bar("AAA", "2024-01-02", 500.0),
        make_bar("AAA", "2024-01-03", None),
    ]
    table = "stock_prices_raw"
    rules = [
        not_null("broken_row_rule", table, "no_such_column"),
        ForeignKey(
            "broken_foreign_key", table, "ticker", "access_grants", "no_such_column"
        ),
        not_null("broken_table", "no_such_table", "ticker"),
        RowRule("cheap", table, col("close_price") < 100),
        Unique("one_bar_a_day", table, ["ticker", "trade_date"]),
        not_null("ticker_given", table, "ticker"),
    ]
    quality_report(
        spark, write_tables(tmp_path, stock_prices_raw=bars), warehouse.root.path, rules
    )
    assert collect_tuples(
        warehouse.read("audit/quality_report").drop("table_name")
    ) == [
        ("broken_foreign_key", None, None, False),
        ("broken_row_rule", None, None, False),
        ("broken_table", None, None, False),
        ("cheap", 3, 1, False),
        ("one_bar_a_day", 3, 2, False),
        ("ticker_given", 3, 0, True),
    ]


def test_approx_profile_is_within_error_bounds(spark, data_dir):
    bars = run_sql(
        data_dir,
        "SELECT *, strftime(trade_date, '%Y-%m') AS month FROM market_data_raw",
    ).to_pandas()
    profile = {
        row.period: row for row in approx_market_profile(spark, data_dir).collect()
    }
    assert set(profile) == {"ALL", *bars.month}
    for period, row in profile.items():
        group = bars if period == "ALL" else bars[bars.month == period]
        assert (row.row_count, row.distinct_tickers, row.distinct_bars) == (
            len(group),
            pytest.approx(group.ticker.nunique(), rel=0.05, abs=2),
            pytest.approx(
                len(group.drop_duplicates(["ticker", "trade_date"])), rel=0.05, abs=2
            ),
        )
        columns = {
            "close": group.close_price[np.isfinite(group.close_price)],
            "volume": group.volume,
        }
        for metric in (
            "close_p01",
            "close_p50",
            "close_p99",
            "volume_p50",
            "volume_p99",
        ):
            values = columns[metric[:-4]]
            quantile = int(metric[-2:]) / 100
            if values.empty:
                assert row[metric] is None
                continue
            assert row[metric] in set(values)
            assert (values < row[metric]).mean() <= quantile + 0.005 and (
                values <= row[metric]
            ).mean() >= quantile - 0.005


def test_close_quantiles_are_null_for_month_without_finite_closes(spark, tmp_path):
    bars = [
        make_bar("AAA", "2024-01-02", None),
        make_bar("AAA", "2024-01-03", float("nan")),
    ]
    bars.append(make_bar("AAA", "2024-02-01", 3.0, volume=2**60 + 1))
    profile = approx_market_profile(spark, write_tables(tmp_path, market_data_raw=bars))
    assert collect_tuples(
        profile, "period", "null_close_count", "close_p50", "volume_p99"
    ) == [
        ("2024-01", 1, None, 100),
        ("2024-02", 0, 3.0, 2**60 + 1),
        ("ALL", 1, 3.0, 2**60 + 1),
    ]
