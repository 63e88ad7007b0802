"""Helpers for building small input tables and comparing results. All sample values are synthetic."""

import json
import math
import re
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketloom.sources.schemas import ALL_TABLES
from marketloom.sources.warehouse import BUCKETS_CONF_KEY
from marketloom.sql_specs import load_spec_sql

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array": pa.list_(pa.float32()),
    "struct": pa.struct(dict.fromkeys(["full_name", "email", "phone"], pa.string())),
}
_ENDPOINTS = {
    "prices": "TIME_SERIES_DAILY",
    "overview": "OVERVIEW",
    "income": "INCOME_STATEMENT",
}


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def day(iso_date):
    return date.fromisoformat(iso_date)


def make_lineage(loaded_at="2024-11-01"):
    return {
        "ingestion_id": loaded_at,
        "source_system": "TEST",
        "endpoint_name": "TEST",
        "loaded_at": at(loaded_at),
    }


def make_bar(ticker, trade_date, close, loaded_at="2024-11-01", **overrides):
    prices = dict.fromkeys(
        ["open_price", "high_price", "low_price", "close_price"], close
    )
    return {
        "ticker": ticker,
        "trade_date": day(trade_date),
        **prices,
        "volume": 100,
        **make_lineage(loaded_at),
        **overrides,
    }


def make_bar_json(close, volume="100"):
    return {
        **dict.fromkeys(["1. open", "2. high", "3. low", "4. close"], close),
        "5. volume": volume,
    }


def make_response(
    response_id, feed, entity, body, fetched_at="2024-12-02", **overrides
):
    return {
        "response_id": response_id,
        "feed": feed,
        "entity": entity,
        "endpoint": _ENDPOINTS.get(feed, "CPI"),
        "fetched_at": at(fetched_at),
        "http_status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **overrides,
    }


def make_price_response(response_id, ticker, closes_by_date, fetched_at="2024-12-02"):
    series = {
        trade_date: make_bar_json(close) for trade_date, close in closes_by_date.items()
    }
    return make_response(
        response_id, "prices", ticker, {"Time Series (Daily)": series}, fetched_at
    )


def make_filing(filing_id, body, fetched_at="2024-11-01", **overrides):
    return {
        "filing_id": filing_id,
        "body": body,
        "fetched_at": at(fetched_at),
        **overrides,
    }


def company(symbol, sector, loaded_at="2024-11-01", **overrides):
    return {
        "symbol": symbol,
        "sector": sector,
        "raw_payload": "{}",
        **make_lineage(loaded_at),
        **overrides,
    }


def report(
    ticker,
    period_end,
    revenue,
    net_income,
    report_type="ANNUAL",
    loaded_at="2024-11-01",
):
    key = {
        "ticker": ticker,
        "report_type": report_type,
        "fiscal_date_ending": period_end and day(period_end),
    }
    return {
        **key,
        "total_revenue": revenue,
        "net_income": net_income,
        "raw_payload": "{}",
        **make_lineage(loaded_at),
    }


def make_grant(role_name, ticker, revoked_at=None):
    timestamps = {
        "granted_at": at("2024-01-01"),
        "revoked_at": revoked_at and at(revoked_at),
    }
    return {"role_name": role_name, "ticker": ticker, **timestamps}


def split(action_id, ticker, effective_date, ratio):
    action = {
        "action_id": action_id,
        "ticker": ticker,
        "announced_at": at("2024-01-01"),
    }
    return {**action, "effective_date": day(effective_date), "split_ratio": ratio}


def make_embedding(*leading_values):
    return [*map(float, leading_values), *[0.0] * (64 - len(leading_values))]


def make_arrow_table(table, rows):
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type.partition("<")[0]]
            for name, data_type in table.columns.items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table, rows):
    """Build a DataFrame from dicts using the table's schema. Missing columns are null."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(folder, **rows_by_table):
    """Write all input tables, empty unless given, and return the folder as a ``data_dir``."""
    Path(folder).mkdir(exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.pop(table.name, [])),
            Path(folder) / f"{table.name}.parquet",
        )
    assert not rows_by_table, "unknown tables"
    return str(folder)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_spec(data_dir, name):
    return run_sql(data_dir, load_spec_sql(name))


def collect_tuples(df, *columns):
    """Collect the given DataFrame columns (all by default) as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sorted_rows(table)


def assert_same_rows(actual, expected):
    """Assert two DataFrames or Arrow tables match in schema and rows, ignoring row order and float rounding error."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert [_field_signature(field) for field in actual.schema] == [
        _field_signature(field) for field in expected.schema
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual.column_names}\nfound:  {actual_row}\nwanted: {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_rows(actual, expected):
    """Assert an Arrow table matches the tuples in any order. Dates compare as ISO strings, floats within 1e-6."""
    unmatched = list(expected)
    for row in actual.to_pylist():
        values = [
            str(value) if type(value) is date else value for value in row.values()
        ]
        approx_row = tuple(
            (
                pytest.approx(value, abs=1e-6)
                if isinstance(value, (float, list))
                else value
            )
            for value in values
        )
        assert (
            approx_row in unmatched
        ), f"{actual.column_names}\nfound: {values}\nleft:  {unmatched}"
        unmatched.remove(approx_row)
    assert not unmatched


def _field_signature(field):
    if pa.types.is_list(field.type):
        return field.name, f"list of {field.type.value_type}"
    return field.name, "instant" if getattr(field.type, "tz", None) else str(field.type)


def _sorted_rows(table):
    def floats_last_sort_key(row):
        cells = sorted(zip(is_float, range(len(row)), row))
        return [
            (value is None, value != value, value if value == value else 0)
            for _, _, value in cells
        ]

    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=floats_last_sort_key
    )


def _values_match(found, wanted):
    if isinstance(found, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def many_buckets(spark):
    """Temporarily raise the bucket count for new tables so that each test entity gets its own bucket."""
    spark.conf.set(BUCKETS_CONF_KEY, "64")
    try:
        yield
    finally:
        spark.conf.unset(BUCKETS_CONF_KEY)


def read_rewritten_rows(before_df, after_df):
    """Read the rows from data files added between two snapshots of a table."""
    return after_df.sparkSession.read.schema(after_df.schema).parquet(
        *set(after_df.inputFiles()) - set(before_df.inputFiles())
    )


def shuffle_row_counts(df):
    """Execute a DataFrame and return the row count of each shuffle stage, to three significant digits."""
    df.toArrow()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        int(float(count))
        for count in re.findall(r"ShuffleQueryStage \(\d+\), .*rowCount=([^)]+)", plan)
    ]


def executed_plan(df):
    """Execute a DataFrame and return the final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
