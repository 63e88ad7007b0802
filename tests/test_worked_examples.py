"""Test each job's ties, nulls and boundary cases against hand-computed results on small synthetic tables."""

import hashlib
import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from marketloom.jobs import all_jobs
from tests.support import (
    assert_rows,
    at,
    make_bar,
    company,
    day,
    make_embedding,
    make_filing,
    make_grant,
    make_lineage,
    make_price_response,
    report,
    make_response,
    split,
    write_tables,
)

JOBS = all_jobs()
EXAMPLES = {}
LATER_DATE = "2024-11-02"


def example(job_name, tables, columns, expected_rows, **options):
    """Register a job's test case: input tables, options and the expected rows for the given columns."""
    EXAMPLES[job_name] = (tables, options, columns.split(), expected_rows)


def make_price_history(ticker, closes, start="2024-01-01"):
    """Build one price bar per calendar day, skipping days whose close is None."""
    dates = (str(day(start) + timedelta(offset)) for offset in range(len(closes)))
    return [
        make_bar(ticker, trade_date, float(close))
        for trade_date, close in zip(dates, closes)
        if close is not None
    ]


def observation(name, observation_date, value, loaded_at="2024-11-01", **overrides):
    key_fields = {
        "indicator_name": name,
        "observation_date": observation_date and day(observation_date),
    }
    return {
        **key_fields,
        "observation_value": value,
        **make_lineage(loaded_at),
        **overrides,
    }


def make_income_response(response_id, ticker, revenues):
    reports = [
        {"fiscalDateEnding": end, "totalRevenue": revenue}
        for end, revenue in revenues.items()
    ]
    return make_response(
        response_id,
        "income",
        ticker,
        {"symbol": ticker, "annualReports": reports, "quarterlyReports": []},
    )


ANNUAL_REPORT_INPUTS = {
    "income_statement_raw": [
        report("A", "2022-12-30", 50.0, 5.0),
        report("A", "2022-12-31", 100.0, -10.0),
        report("A", "2023-12-31", 1.0, 1.0),
        report("A", "2023-12-31", 150.0, 30.0, loaded_at=LATER_DATE),
        report("B", "2022-11-30", 40.0, 4.0),
        report("B", "2023-12-31", 0.0, None),
        report("B", None, 7.0, 7.0),
    ],
    "company_overview_raw": [
        company("A", "OLD"),
        company("A", "TECH", LATER_DATE),
        company("B", "TECH"),
        company("C", ""),
    ],
    "market_data_raw": [
        *make_price_history("a ", [5, 6, 0]),
        *make_price_history("Z", [1]),
    ],
    "api_responses": [
        make_income_response(1, "A", {"2022-12-31": "75", "2021-12-31": "25"})
    ],
}
example(
    "gold_financial_metrics",
    ANNUAL_REPORT_INPUTS,
    "ticker fiscal_date_ending net_margin revenue_growth net_income_growth",
    [
        ("A", "2022-12-30", 0.1, None, None),
        ("A", "2022-12-31", -0.1, None, None),
        ("A", "2023-12-31", 0.2, 0.5, None),
        ("B", "2022-11-30", 0.1, None, None),
        ("B", "2023-12-31", None, None, None),
    ],
)
example(
    "gold_company_profiles",
    ANNUAL_REPORT_INPUTS,
    "symbol sector last_trade_date last_close total_revenue net_income",
    [
        ("A", "TECH", "2024-01-02", 6.0, 150.0, 30.0),
        ("B", "TECH", None, None, 0.0, None),
        ("C", "", *[None] * 4),
    ],
)
example(
    "refresh_financial_metrics",
    ANNUAL_REPORT_INPUTS,
    "ticker fiscal_date_ending revenue_growth refreshed",
    [
        ("A", "2021-12-31", None, True),
        *[("A", end, 1.0, True) for end in ("2022-12-30", "2023-12-31")],
        ("A", "2022-12-31", 2.0, True),
        *[("B", end, None, False) for end in ("2022-11-30", "2023-12-31")],
    ],
)
example(
    "income_restatements",
    ANNUAL_REPORT_INPUTS,
    "fiscal_date_ending amount_name change_kind relative_change",
    [
        ("2022-12-31", "total_revenue", "RESTATED", -0.25),
        ("2022-12-31", "net_income", "ERASED", None),
    ],
)
example(
    "sector_peer_ranks",
    ANNUAL_REPORT_INPUTS,
    "ticker fiscal_year peer_count margin_rank share_below sector_median",
    [
        ("A", 2022, 2, 2, 0.0, 0.0),
        ("B", 2022, 2, 1, 0.5, 0.0),
        ("A", 2023, 1, 1, 0.0, 0.2),
    ],
)
example(
    "sql_script_annual_results",
    ANNUAL_REPORT_INPUTS,
    "table_name total_revenue",
    [
        ("annual_losses", 100.0),
        *[("annual_results", revenue) for revenue in (0.0, 40.0, 50.0, 150.0)],
    ],
)

QUARTERLY_REPORT_INPUTS = {
    "income_statement_raw": [
        *[
            report("A", f"2023-{end}", 50.25, 5.0, "QUARTERLY")
            for end in ("03-31", "06-30", "09-30", "12-31")
        ],
        report("A", "2023-06-01", 999.0, 9.0, "QUARTERLY"),
        report("A", "2024-03-31", 60.0, None, "QUARTERLY"),
        report("A", "2024-09-30", 1.0, 1.0, "QUARTERLY"),
        *[
            report("A", end, 200.0, 0.0)
            for end in ("2023-12-15", "2024-03-31", "2024-09-30")
        ],
    ],
    "company_overview_raw": [
        company("A", "TECH", raw_payload='{"SharesOutstanding": " 2.01e2"}')
    ],
    "market_data_raw": make_price_history("A", [2, 2], "2024-02-13"),
}
example(
    "trailing_year_income",
    QUARTERLY_REPORT_INPUTS,
    "fiscal_date_ending quarter_count ttm_revenue ttm_net_income",
    [
        *[
            (end, count, None, None)
            for count, end in enumerate(["2023-03-31", "2023-06-30", "2023-09-30"], 1)
        ],
        ("2023-12-31", 4, 201.0, 20.0),
        ("2024-03-31", 4, 210.75, None),
        ("2024-09-30", 3, None, None),
    ],
)
example(
    "annual_quarter_reconciliation",
    QUARTERLY_REPORT_INPUTS,
    "fiscal_date_ending quarters_found difference status",
    [
        ("2023-12-15", 4, -1.0, "MATCH"),
        ("2024-03-31", 4, -10.75, "MISMATCH"),
        ("2024-09-30", 3, None, "INCOMPLETE"),
    ],
)
example(
    "valuation_as_of",
    QUARTERLY_REPORT_INPUTS,
    "trade_date fiscal_date_ending market_value price_to_sales price_to_earnings",
    [
        ("2024-02-13", "2023-09-30", 402.0, None, None),
        ("2024-02-14", "2023-12-31", 402.0, 2.0, 20.1),
    ],
)

INDICATOR_OBSERVATIONS = [
    {"date": "2024-1-1", "value": "3.9"},
    {"date": "soon", "value": "."},
]
RESPONSE_INPUTS = {
    "api_responses": [
        make_price_response(
            1, "A", {"2024-11-28": "1", "2024-11-29": "2"}, "2024-12-01T23:59:59"
        ),
        make_price_response(2, "A", {"2024-11-29": None}),
        make_response(3, "prices", "A", {"Note": "slow down"}),
        make_response(4, "prices", "A", "{cut", "2024-12-03"),
        make_response(
            5, "overview", "OLD", {"Symbol": "NEW", "Name": "One", "EPS": "None"}
        ),
        make_response(
            6,
            "overview",
            "new ",
            {"Symbol": "NEW", "Name": "Two", "Extra": None},
            "2024-12-03",
        ),
        make_income_response(7, "A", {"2023-12-31": "1,000", "never": "5"}),
        make_response(8, "indicators", "CPI", {"data": INDICATOR_OBSERVATIONS}),
        make_response(
            9,
            "indicators",
            "CPI",
            {"unit": "%", "data": [{"date": "2024-01-01", "value": "3.90"}]},
        ),
        make_response(
            0,
            "indicators",
            "CPI",
            {"unit": "", "data": [{"date": "2024-01-01", "value": 4}]},
            "2024-12-03",
        ),
    ],
    "request_manifest": [
        make_response(0, *request, None)
        for request in [("prices", "A")] * 2 + [("overview", "OLD")]
    ]
    + [make_response(0, "prices", "a", None)],
}
example(
    "request_coverage",
    RESPONSE_INPUTS,
    "entity response_count ok_count last_status last_ok_at needs_retry",
    [
        ("A", 4, 2, "BAD_JSON", at("2024-12-02"), True),
        ("OLD", 1, 1, "OK", at("2024-12-02"), False),
        ("a", 0, 0, "NO_RESPONSE", None, True),
    ],
)
example(
    "run_summary",
    RESPONSE_INPUTS,
    "feed run_date success_count fail_count failed_entity_count",
    [
        ("prices", "2024-12-01", 1, 0, 0),
        ("prices", "2024-12-02", 1, 1, 0),
        ("prices", "2024-12-03", 0, 1, 1),
        ("indicators", "2024-12-02", 2, 0, 0),
        *[(feed, "2024-12-02", 1, 0, 0) for feed in ("overview", "income")],
        *[(feed, "2024-12-03", 1, 0, 0) for feed in ("overview", "indicators")],
    ],
)
example(
    "load_counts",
    RESPONSE_INPUTS,
    "feed ok_responses rows_fetched rows_null_key rows_staged rows_superseded",
    [
        ("prices", 2, 3, 0, 2, 1),
        ("income", 1, 2, 1, 1, 0),
        ("indicators", 3, 4, 1, 1, 2),
    ]
    + [("overview", 1, 1, 0, 1, 0)] * 2,
)
example(
    "bronze_price_bars",
    RESPONSE_INPUTS,
    "response_id trade_date close_price volume",
    [
        (1, "2024-11-28", 1.0, 100),
        (1, "2024-11-29", 2.0, 100),
        (2, "2024-11-29", None, 100),
    ],
)
example(
    "bronze_company_overviews",
    RESPONSE_INPUTS,
    "entity symbol eps",
    [("OLD", "NEW", None), ("new ", "NEW", None)],
)
example(
    "bronze_income_reports",
    RESPONSE_INPUTS,
    "record_no report_type fiscal_date_ending total_revenue",
    [(0, "ANNUAL", "2023-12-31", None), (1, "ANNUAL", None, 5.0)],
)
example(
    "bronze_indicator_observations",
    RESPONSE_INPUTS,
    "response_id record_no observation_value unit",
    [
        (8, 0, 3.9, "UNKNOWN"),
        (8, 1, None, "UNKNOWN"),
        (9, 0, 3.9, "%"),
        (0, 0, 4.0, "UNKNOWN"),
    ],
)
example(
    "indicator_revisions",
    RESPONSE_INPUTS,
    "initial_value latest_value release_count revision_count last_revised_at",
    [(3.9, 4.0, 3, 1, at("2024-12-03"))],
)
example(
    "failure_streaks",
    RESPONSE_INPUTS,
    "first_response_id failure_count throttled_count last_status recovered_at",
    [(3, 2, 1, "BAD_JSON", None)],
)
example(
    "company_history",
    RESPONSE_INPUTS,
    "version_no company_name valid_to",
    [(1, "One", at("2024-12-03")), (2, "Two", None)],
)
example(
    "company_identity_groups",
    RESPONSE_INPUTS,
    "symbol group_symbol group_size",
    [("NEW", "NEW", 2), ("OLD", "NEW", 2)],
)
example(
    "payload_schema_drift",
    {"api_responses": RESPONSE_INPUTS["api_responses"][4:6]},
    "member_name present_count null_count absent_count is_mapped",
    [
        ("Symbol", 2, 0, 0, True),
        ("Name", 2, 0, 0, True),
        ("EPS", 1, 0, 1, True),
        ("Extra", 1, 1, 1, False),
    ],
)
example(
    "sql_over_loaded_tables",
    {
        **RESPONSE_INPUTS,
        "stock_prices_raw": make_price_history("A", [3, 3], "2024-11-27"),
        "company_overview_raw": [company("A", "")],
    },
    "ledger_date raw_bars loaded_bars clean_bars rejected_bars profile_count rejected_responses inserted_count",
    [
        ("2024-11-27", 1, 0, 1, 0, 0, 0, None),
        ("2024-11-28", 1, 1, 1, 0, 1, 0, None),
        ("2024-11-29", 1, 1, 0, 1, 0, 0, None),
        ("2024-12-01", 0, 0, 0, 0, 0, 0, 1),
        *[(run_date, 0, 0, 0, 0, 0, 1, 0) for run_date in ("2024-12-02", "2024-12-03")],
    ],
)
example(
    "response_screening",
    {"api_responses": RESPONSE_INPUTS["api_responses"][1:4]},
    "response_id status message",
    [(2, "PASSED", None), (3, "NOTE", "slow down"), (4, "BAD_JSON", None)],
)
example(
    "null_key_rejects",
    RESPONSE_INPUTS,
    "response_id record_no null_column date_text",
    [(7, 1, "fiscal_date_ending", "never"), (8, 1, "observation_date", "soon")],
)
example(
    "load_audit",
    {
        "api_responses": RESPONSE_INPUTS["api_responses"][:4],
        "stock_prices_raw": make_price_history("A", [3, 3], "2024-11-27") * 2,
    },
    "run_date inserted_count updated_count rejected_responses keys_after",
    [
        ("2024-12-01", 1, 1, 0, 3),
        ("2024-12-02", 0, 1, 1, 3),
        ("2024-12-03", 0, 0, 1, 3),
    ],
)
example(
    "ingest_all_feeds_from_files",
    RESPONSE_INPUTS,
    "feed success_count fail_count table_rows last_date",
    [
        ("prices", 2, 2, 2, "2024-11-29"),
        ("overview", 2, 0, 1, None),
        ("income", 1, 0, 1, "2023-12-31"),
        ("indicators", 3, 0, 1, "2024-01-01"),
    ],
)
example(
    "build_all_layers",
    {**RESPONSE_INPUTS, "company_overview_raw": [company("A", "TECH")]},
    "symbol company_name last_close clean_bar_count fiscal_date_ending",
    [("A", None, 1.0, 1, "2023-12-31"), ("NEW", "Two", None, 0, None)],
)
example(
    "stream_ingest_prices",
    RESPONSE_INPUTS,
    "close_price response_id",
    [(1.0, 1), (None, 2)],
)
example(
    "stream_ingest_fundamentals",
    RESPONSE_INPUTS,
    "entity main_value response_id",
    [("NEW", None, 6), ("A", None, 7), ("CPI", 4.0, 0)],
)
example(
    "stream_feed_health",
    {
        "api_responses": [
            *RESPONSE_INPUTS["api_responses"][:3],
            make_response(5, "prices", "B", "{}", "2024-12-02T00:59:59"),
        ]
    },
    "window_start passed_count throttled_count malformed_count alert",
    [(at("2024-12-01T23:00"), 1, 0, 0, False), (at("2024-12-02"), 1, 1, 1, True)],
)

OVERVIEW_PAYLOAD = {
    "EPS": "None",
    "Beta": None,
    "DividendYield": "1,5",
    "Ratings": {"buy": "3"},
    "Listings": [],
}
STORED_TABLES = {
    "stock_prices_raw": [
        *make_price_history("A", [1, 2, None, 4, 5]),
        make_bar("A", "2024-01-01", 9.0, LATER_DATE),
        *make_price_history("S", [7]) * 3,
    ],
    "market_data_raw": [
        *make_price_history("A", [8, 9, 2.5, 3], "2023-12-31"),
        *make_price_history("F", [6]),
        *make_price_history("a", [0]),
    ],
    "company_overview_raw": [
        company("A", "TECH", raw_payload=json.dumps(OVERVIEW_PAYLOAD))
    ],
    "economic_indicators_raw": [observation("CPI", None, 1.0)] * 2,
    "request_manifest": [
        make_response(0, "prices", ticker, None) for ticker in ("A", "S", "s")
    ],
}
example(
    "duplicate_keys",
    STORED_TABLES,
    "entity key_date row_count",
    [("A", "2024-01-01", 2), ("S", "2024-01-01", 3), ("CPI", None, 2)],
)
example(
    "duplicate_key_sample",
    {
        "income_statement_raw": [
            report(ticker, "2023-12-31", 1.0, 1.0) for ticker in [None, *"abcdeVWXYZ"]
        ]
        * 3
    },
    "sample_no entity total_keys surplus_rows",
    [(sample_no, ticker, 11, 22) for sample_no, ticker in enumerate("VWXYZabcde", 1)],
)
example(
    "merge_staged_bars",
    STORED_TABLES,
    "ticker close_price merge_action",
    [("A", close, "INSERT") for close in (8.0, 3.0)]
    + [("A", close, "UPDATE") for close in (9.0, 2.5)]
    + [
        ("A", 4.0, "KEEP"),
        ("A", 5.0, "KEEP"),
        ("S", 7.0, "KEEP"),
        ("F", 6.0, "INSERT"),
        ("a", 0.0, "INSERT"),
    ],
)
example(
    "recent_bars",
    STORED_TABLES,
    "ticker recency close_price",
    [("A", 1, 3.0), ("A", 2, 2.5), ("F", 1, 6.0), ("a", 1, 0.0)],
    count=2,
)
example(
    "price_source_reconciliation",
    STORED_TABLES,
    "ticker trade_date status close_difference",
    [
        ("A", "2023-12-31", "BEFORE_SERVICE", None),
        ("A", "2024-01-02", "DIFFERENT", 0.25),
        ("A", "2024-01-03", "ONLY_FILES", None),
        ("A", "2024-01-04", "AFTER_FILES", None),
        ("A", "2024-01-05", "AFTER_FILES", None),
        ("F", "2024-01-01", "NEVER_IN_SERVICE", None),
        ("S", "2024-01-01", "NEVER_IN_FILES", None),
    ],
)
example(
    "price_freshness",
    STORED_TABLES,
    "ticker days_behind freshness",
    [("A", 0, "FRESH"), ("S", 3, "FRESH"), ("s", None, "MISSING")],
)
example(
    "bulk_append_bars",
    STORED_TABLES,
    "ticker row_count date_count",
    [("A", 9, 6), ("S", 3, 1), ("F", 1, 1), ("a", 1, 1)],
)
example(
    "sql_query_sector_summary",
    STORED_TABLES,
    "sector bar_count traded_value",
    [("TECH", 4, 2000.0), ("UNKNOWN", 1, 700.0)],
)
example(
    "lineage_by_run",
    STORED_TABLES,
    "table_name row_count current_count entity_count",
    [
        ("stock_prices_raw", 7, 4, 2),
        ("stock_prices_raw", 1, 1, 1),
        ("market_data_raw", 6, 6, 3),
        ("company_overview_raw", 1, 1, 1),
        ("economic_indicators_raw", 2, 0, 1),
    ],
)
example(
    "coercion_losses",
    STORED_TABLES,
    "column_name source_text loss_count",
    [("eps", "None", 1)],
)
example(
    "payload_field_backfill",
    STORED_TABLES,
    "dividend_yield buy_ratings listing_count first_listing",
    [(None, 3, 0, None)],
)
example(
    "plan_requests",
    STORED_TABLES,
    "entity feed is_listed",
    [
        (ticker, feed, feed == "prices")
        for ticker in "AS"
        for feed in ("prices", "overview", "income")
    ]
    + [("s", "prices", True), ("CPI", "indicators", False)],
)

PRICE_RANGES = {"A": (10.0, 4.0), "B": (20.0, 10.5), "C": (None, 1.0)}
MARKET_INPUTS = {
    "market_data_raw": [
        *make_price_history("A", [10, 5, 10, 5], "2024-10-01"),
        *make_price_history("B", [10, 20, 0, 20], "2024-10-01"),
        *make_price_history("C", [1], "2024-10-04"),
    ],
    "company_overview_raw": [
        company(symbol, "TECH", fifty_two_week_high=high, fifty_two_week_low=low)
        for symbol, (high, low) in PRICE_RANGES.items()
    ],
    "economic_indicators_raw": [
        observation("CPI", "2023-10-03", 100.0),
        observation("CPI", "2024-10-02", None),
        observation("CPI", "2024-10-03", 1.0),
        observation("CPI", "2024-10-03", 110.0, LATER_DATE),
    ],
    "access_grants": [
        make_grant("trainee", "C"),
        make_grant("trainee", "C"),
        make_grant("guest", "c"),
        make_grant("research", "A", LATER_DATE),
    ],
    "corporate_actions": [
        split(1, " a", "2024-10-02", 2.0),
        split(2, "A", "2024-10-04", 5.0),
        split(3, "A", "2024-10-04", None),
        split(4, "C", "2024-12-31", 0.25),
        split(5, "C", "2025-01-01", 3.0),
    ],
}
example(
    "sector_index",
    MARKET_INPUTS,
    "trade_date member_count advancers decliners index_level",
    [
        ("2024-10-02", 2, 1, 1, 125.0),
        ("2024-10-03", 1, 1, 0, 250.0),
        ("2024-10-04", 2, 0, 1, 187.5),
    ],
)
example(
    "max_drawdown",
    MARKET_INPUTS,
    "ticker max_drawdown peak_date trough_date recovery_date",
    [
        ("A", 0.5, "2024-10-01", "2024-10-02", "2024-10-03"),
        ("B", 0.0, None, None, None),
        ("C", 0.0, None, None, None),
    ],
)
example(
    "price_gaps",
    MARKET_INPUTS,
    "ticker gap_start gap_end missing_days",
    [("B", "2024-10-03", "2024-10-03", 1)],
)
example(
    "year_range_reconciliation",
    {
        **MARKET_INPUTS,
        "market_data_raw": MARKET_INPUTS["market_data_raw"]
        + make_price_history("A", [99, 4], "2023-11-03"),
    },
    "symbol bar_count status",
    [("A", 5, "WITHIN"), ("B", 3, "OUTSIDE"), ("C", 1, "UNCHECKED")],
)
example("row_access_market_data", MARKET_INPUTS, "role_name ticker", [("trainee", "C")])
example(
    "indicator_growth",
    MARKET_INPUTS,
    "observation_date previous_date period_change year_growth",
    [
        ("2023-10-03", None, None, None),
        ("2024-10-02", "2023-10-03", None, None),
        ("2024-10-03", "2023-10-03", 10.0, 0.1),
    ],
)
example(
    "prices_with_macro_context",
    {
        **MARKET_INPUTS,
        "market_data_raw": make_price_history("A", [1], "2023-10-02")
        + make_price_history("A", [10, 10], "2024-10-02"),
    },
    "trade_date cpi real_close",
    [
        ("2023-10-02", None, None),
        ("2024-10-02", 100.0, 11.0),
        ("2024-10-03", 110.0, 10.0),
    ],
)
example(
    "split_adjusted_prices",
    {
        **MARKET_INPUTS,
        "market_data_raw": [
            row for row in MARKET_INPUTS["market_data_raw"] if row["ticker"] != "B"
        ],
    },
    "ticker trade_date close_price volume daily_return",
    [
        ("A", "2024-10-01", 5.0, 200.0, None),
        ("A", "2024-10-02", 5.0, 100.0, 0.0),
        ("A", "2024-10-03", 10.0, 100.0, 1.0),
        ("A", "2024-10-04", 5.0, 100.0, -0.5),
        ("C", "2024-10-04", 4.0, 25.0, None),
    ],
)
example(
    "price_outliers",
    {
        "market_data_raw": make_price_history("A", [4, 8, 4, 1, 4])
        + make_price_history("B", [4, 4, 40, 4])
    },
    "ticker close_price ratio window_bars",
    [("A", 1.0, 0.25, 5)],
)
example(
    "daily_returns_and_trends",
    {"market_data_raw": make_price_history("A", [21] * 20 + [None, 42])},
    "daily_return sma_20 volatility_20 ema_20",
    [
        (None, None, None, 21.0),
        *[(0.0, None, None, 21.0)] * 18,
        (0.0, 21.0, None, 21.0),
        (1.0, 22.05, 12.6**0.5, 23.0),
    ],
)
CORRECTED_BAR_INPUTS = {
    "market_data_raw": make_price_history("A", [1, 2, 3])
    + [
        {**row, **make_lineage("2024-12-01")}
        for row in make_price_history("A", [1, 0, 4, 5])
    ]
}
example(
    "market_change_feed",
    CORRECTED_BAR_INPUTS,
    "change_type old_close new_close",
    [("DELETE", 2.0, None), ("UPDATE", 3.0, 4.0), ("INSERT", None, 5.0)],
)
example(
    "stream_refresh_monthly_bars",
    CORRECTED_BAR_INPUTS,
    "open_price close_price volume bar_count",
    [(1.0, 5.0, 300, 3)],
)
example(
    "stream_latest_quotes",
    CORRECTED_BAR_INPUTS,
    "trade_date previous_close daily_return",
    [("2024-01-04", 4.0, 0.25)],
)

# A's returns alternate between 1 and -0.5 and B's price is constant, so the market return is half of A's.
ALTERNATING_PRICE_BARS = (
    make_price_history("A", [1, 2] * 15 + [1])
    + make_price_history("B", [1] * 31)
    + make_price_history("C", [1, 1], "2024-06-01")
)
example(
    "market_beta",
    {"market_data_raw": ALTERNATING_PRICE_BARS},
    "ticker return_count beta alpha correlation",
    [("A", 30, 2.0, 0.0, 1.0), ("B", 30, 0.0, 0.0, None)],
)
example(
    "company_risk_report",
    {
        "stock_prices_raw": ALTERNATING_PRICE_BARS,
        "company_overview_raw": [company(symbol, "TECH") for symbol in "ACD"],
    },
    "symbol return_count volatility value_at_risk expected_shortfall max_drawdown beta",
    [
        ("A", 30, 0.75 * math.sqrt(30 / 29 * 252), 0.5, 0.5, 0.5, 2.0),
        ("C", 1, *[None] * 5),
        ("D", 0, *[None] * 5),
    ],
)
example(
    "correlated_peers",
    {
        "market_data_raw": ALTERNATING_PRICE_BARS
        + make_price_history("D", [2, 1] * 15 + [2]),
        "company_overview_raw": [
            company(symbol, "TECH", industry="CHIPS") for symbol in "ABCD"
        ],
    },
    "ticker peer_ticker common_days correlation",
    [("A", "D", 30, -1.0), ("D", "A", 30, -1.0)],
    min_days=30,
)

MONTHLY_CLOSES = {
    "A": {1: 1, 2: 1, 6: 2, 7: 4, 8: 2, 9: 3},
    "B": {1: 1, 2: 8, 6: 2, 7: 4, 8: 8},
    "C": {1: 1, 7: 4, 8: 1},
}
example(
    "momentum_backtest",
    {
        "market_data_raw": [
            make_bar(ticker, f"2024-{month:02d}-15", float(close))
            for ticker, closes in MONTHLY_CLOSES.items()
            for month, close in closes.items()
        ]
    },
    "month_start portfolio entered_count unpriced_count mean_return growth",
    [
        ("2024-08-01", 1, 1, 0, -0.5, 0.5),
        ("2024-08-01", 3, 1, 0, 1.0, 2.0),
        ("2024-09-01", 1, 1, 1, 0.0, 0.5),
        ("2024-09-01", 3, 1, 0, 0.5, 3.0),
    ],
)


def make_annual_filing(filing_id, body, filed_date, ticker="A"):
    return make_filing(
        filing_id, body, ticker=ticker, form_type="10-K", filed_date=day(filed_date)
    )


FILING_INPUTS = {
    "filing_documents": [
        make_annual_filing(
            2, "Cover Item 1. a a b Item 2. same Item 3. gone", "2023-03-01"
        ),
        make_annual_filing(
            1,
            "Item 1. a <b>Item 2.</b> same ITEM 1. c Item 1a. Item 4B.",
            "2024-03-01",
            " a",
        ),
        make_annual_filing(3, "— …", "2024-03-01", None),
    ],
    "company_overview_raw": [company("A", "None")],
    "stock_prices_raw": make_price_history("Z", [1, 0]),
    "income_statement_raw": [
        report("A", "2022-12-31", 1.0, -1.0),
        report("Z", "2023-12-31", 1.0, 1.5),
    ],
}
example(
    "filing_sections",
    FILING_INPUTS,
    "filing_id section_no item_code word_count",
    [(2, 0, None, 1), (2, 1, "1", 5), (2, 2, "2", 3), (2, 3, "3", 3), (3, 0, None, 2)]
    + [(1, 1, "1", 3), (1, 2, "2", 3), (1, 3, "1", 5), (1, 4, "4B", 2)],
)
example(
    "filing_changes",
    FILING_INPUTS,
    "filing_id previous_filing_id item_code change_type similarity new_terms dropped_terms",
    [
        (1, 2, "1", "CHANGED", 7 / math.sqrt(16 * 7), 2, 1),
        (1, 2, "2", "UNCHANGED", 1.0, 0, 0),
        (1, 2, "3", "REMOVED", None, 0, 3),
        (1, 2, "4B", "ADDED", None, 2, 0),
    ],
)
example(
    "layer_quality_checkpoint",
    FILING_INPUTS,
    "rule_name layer entity key_date report_type filing_id",
    [
        ("bar_has_profile", "SILVER", "Z", "2024-01-01", None, None),
        *[
            (rule, "SILVER", None, None, None, 3)
            for rule in ("filing_has_profile", "filing_embedded")
        ],
        *[
            (rule, "GOLD", "Z", "2023-12-31", "ANNUAL", None)
            for rule in ("report_has_profile", "net_margin_in_range")
        ],
        *[
            (rule, "GOLD", "A", None, None, None)
            for rule in ("profile_has_close", "profile_sector_known")
        ],
    ],
)
DUPLICATE_FILING_INPUTS = {
    "filing_documents": [
        make_filing(1, "Ask ann@a.example &amp;lt; 555-555-0100"),
        make_filing(1, "<!-- withdrawn -->", LATER_DATE),
        make_filing(2, "Ask<br>ann@a.example&nbsp; &amp;lt; 555-555-0100"),
        make_filing(3, "<style>p {}</style>Ask ann@a.example &amp;lt; 555-555-0100"),
    ]
}
example(
    "redact_filing_text",
    DUPLICATE_FILING_INPUTS,
    "redacted_text email_count phone_count",
    [("Ask [EMAIL] &lt; [PHONE]", 1, 1)],
)
example(
    "chunk_filings",
    DUPLICATE_FILING_INPUTS,
    "chunk_no first_word chunk_text",
    [(0, 1, "Ask ann@a.example &lt;"), (1, 3, "&lt; 555-555-0100")],
    size=3,
    overlap=1,
)
HASH_BUCKET_WEIGHTS = {
    int(hashlib.md5(term).hexdigest()[:8], 16) % 256: weight
    for term, weight in ((b"up", 0.6), (b"7", 0.8))
}
example(
    "embed_chunks",
    {"filing_documents": [make_filing(1, "UP up-Up 7.7 7é7"), make_filing(2, "—")]},
    "term_count embedding",
    [
        (7, [HASH_BUCKET_WEIGHTS.get(bucket, 0.0) for bucket in range(256)]),
        (0, [0.0] * 256),
    ],
)

PASSAGES = [
    ("cash cash", make_embedding(1)),
    (None, make_embedding(1, 1)),
    ("debt risk", make_embedding(0, 1)),
    ("risk, debt", None),
]
SEARCH_INPUTS = {
    "analyst_questions": [
        {
            "question_id": 1,
            "role_name": "desk",
            "question_text": "DEBT debt?",
            "embedding": make_embedding(2),
        },
        {"question_id": 2, "role_name": "desk", "ticker": "B"},
        {"question_id": 3, "role_name": "desk", "ticker": "A", "question_text": "?"},
    ],
    "passage_vectors": [
        {
            "passage_id": passage_id,
            "filing_id": 9,
            "ticker": "A",
            "passage_text": text,
            "embedding": vector,
        }
        for passage_id, (text, vector) in enumerate(PASSAGES, 1)
    ],
    "relevance_labels": [
        {
            "question_id": 1,
            "passage_id": passage_id,
            "relevant": label,
            "judged_at": at(LATER_DATE),
        }
        for passage_id, label in [(3, 0), (3, 1), (1, 0), (99, 1)]
    ],
    "access_grants": [
        make_grant("desk", "A"),
        make_grant("desk", "A"),
        make_grant("desk", "B", LATER_DATE),
    ],
    "company_overview_raw": [company("A", "TECH")],
    "filing_documents": [
        make_filing(filing_id, body, ticker=ticker)
        for filing_id, body, ticker in [
            (8, "debt cash", "A"),
            (7, "cash debt", "A"),
            (6, "debt", "B"),
            (5, "cash", "A"),
        ]
    ],
}
example(
    "keyword_search",
    SEARCH_INPUTS,
    "passage_id hit_rank score",
    [(3, 1, math.log(1.6)), (4, 2, math.log(1.6))],
)
example(
    "vector_search",
    SEARCH_INPUTS,
    "passage_id hit_rank score",
    [(1, 1, 1.0), (2, 2, 0.5**0.5), (3, 3, 0.0)],
)
example(
    "governed_vector_search",
    SEARCH_INPUTS,
    "question_id passage_id role_name",
    [(1, 1, "desk"), (1, 2, "desk")],
    k=2,
)
example(
    "hybrid_search",
    SEARCH_INPUTS,
    "passage_id hit_rank score vector_rank keyword_rank",
    [
        (3, 1, 1 / 61 + 1 / 63, 3, 1),
        (1, 2, 1 / 61, 1, None),
        (2, 3, 1 / 62, 2, None),
        (4, 4, 1 / 62, None, 2),
    ],
)
example(
    "retrieval_context",
    SEARCH_INPUTS,
    "hit_rank words_so_far sector",
    [(1, 2, "TECH"), (3, 4, "TECH")],
    max_words=4,
)
IDEAL_DCG = 1 + 1 / math.log2(3)
example(
    "retrieval_evaluation",
    SEARCH_INPUTS,
    "search_method judged_hits recall_at_10 reciprocal_rank ndcg_at_10",
    [
        ("vector", 2, 0.5, 1 / 3, 0.5 / IDEAL_DCG),
        ("keyword", 1, 0.5, 1.0, 1 / IDEAL_DCG),
        ("hybrid", 2, 0.5, 1.0, 1 / IDEAL_DCG),
    ],
)
example(
    "search_filing_store",
    SEARCH_INPUTS,
    "filing_id hit_rank score",
    [(7, 1, 0.5**0.5), (8, 2, 0.5**0.5)],
)
SERVED_RANKS = {
    "governed_vector_search": (1, 2, 3),
    "retrieval_context": (1, 3),
    "search_filing_store": (1, 2),
}
example(
    "retrieval_audit_trail",
    SEARCH_INPUTS,
    "job_name question_id hit_rank outcome",
    [
        (job_name, *entry)
        for job_name, ranks in SERVED_RANKS.items()
        for entry in [
            *[(1, rank, "SERVED") for rank in ranks],
            (2, 0, "DENIED"),
            (3, 0, "NO_HITS"),
        ]
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected example, keyed by job name. Small jobs leave most cores idle, so run them concurrently."""

    def run_example(name, data_dir):
        tables, options, columns, _ = EXAMPLES[name]
        return (
            JOBS[name](spark, write_tables(data_dir, **tables), **options)
            .select(*columns)
            .toArrow()
        )

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_rows(results[name].result(), EXAMPLES[name][-1])
