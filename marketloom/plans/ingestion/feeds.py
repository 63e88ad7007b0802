"""What tells the four feeds of the market-data service apart. Everything else about loading is shared.

Each feed turns a response body into an array of *records* of one common type, a struct of:

* ``container`` and ``record_no``: the member that holds the record, and its place there from 0;
* ``report_type`` and ``key_date``: its part of the table's key, null if malformed or not in that key;
* ``members``: the record's members as text, or null if the record is JSON null.

A map keeps an absent member apart from a null one, which a typed struct would not.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    floor,
    from_json,
    lit,
    map_contains_key,
    map_entries,
    struct,
    transform,
    trunc,
    when,
    year,
)

from marketloom.functions.coerce import (
    default_if_blank,
    to_date,
    to_integer,
    to_number,
    to_type,
)
from marketloom.functions.payloads import (
    default_if_absent,
    has_array,
    has_object,
    member,
    escape_decimals,
    get_string_field,
    unescape_decimals,
)
from marketloom.sources import schemas
from marketloom.sources.schemas import KeyedTableSpec

_JSON_OBJECT_TYPE = "map<string, string>"


class Feed(ABC):
    """One kind of response and the raw table that it fills."""

    name: str
    table: KeyedTableSpec
    members: Mapping[str, str]
    """The record member behind each stored column."""
    endpoint: str | None = None
    """The service function that answers the feed, if it is the same for every request."""
    may_be_empty = False

    @abstractmethod
    def has_shape(self, document: Column) -> Column:
        """Whether a parsed body holds what the feed needs."""

    @abstractmethod
    def records(self, body: Column) -> Column:
        """The records of a body that has the right shape; null if one of them is a scalar or an array."""

    def payloads(self, body: Column) -> Column:
        """The JSON text of each record, for tables that keep it."""
        return array().cast("array<string>")

    def is_sound(self, record: Column) -> Column:
        """Whether a record may be loaded. One that may not takes its whole response with it."""
        return record["members"].isNotNull()

    def key_entity(self, document: Column) -> Column:
        """The ticker, symbol or indicator name under which a response's records are stored."""
        return col("entity")

    def response_columns(self, document: Column) -> dict[str, Column]:
        """The stored columns that all records of a response share."""
        endpoint = lit(self.endpoint) if self.endpoint else col("endpoint")
        return {self.table.entity: self.key_entity(document), "endpoint_name": endpoint}

    def record_columns(self, record: Column) -> dict[str, Column]:
        """The stored columns that come from the record itself. A malformed value becomes null."""
        members = record["members"]
        types = self.table.columns
        return {
            column: to_type(members[name], types[column])
            for column, name in self.members.items()
        }

    def period(self) -> Column | None:
        """How the published table is divided, so that a load rewrites only the part that it touches."""
        return None


def _build_record(
    members: Column,
    container: str | None = None,
    record_no: Column | int = 0,
    report_type: str | None = None,
    date_text: Column | None = None,
) -> Column:
    return struct(
        lit(container).cast("string").alias("container"),
        lit(record_no).alias("record_no"),
        lit(report_type).cast("string").alias("report_type"),
        (lit(None).cast("date") if date_text is None else to_date(date_text)).alias(
            "key_date"
        ),
        members.alias("members"),
    )


def _parse_container(body: Column, name: str, data_type: str) -> Column:
    return from_json(body, f"`{name}` {data_type}")[name]


class Prices(Feed):
    """Daily bars in an object keyed by date. Typing is strict: one bad bar rejects the response."""

    name = "prices"
    table = schemas.STOCK_PRICES
    endpoint = "TIME_SERIES_DAILY"
    # The service's names for the series and for the fields of a bar.
    series = "Time Series (Daily)"
    members = {
        "open_price": "1. open",
        "high_price": "2. high",
        "low_price": "3. low",
        "close_price": "4. close",
        "volume": "5. volume",
    }

    def has_shape(self, document: Column) -> Column:
        return has_object(document, self.series)

    def records(self, body: Column) -> Column:
        bars = map_entries(
            _parse_container(body, self.series, f"map<string, {_JSON_OBJECT_TYPE}>")
        )
        return transform(
            bars,
            lambda bar, place: _build_record(
                bar["value"], self.series, place, date_text=bar["key"]
            ),
        )

    def is_sound(self, record: Column) -> Column:
        fields = record["members"]
        texts = {column: fields[name] for column, name in self.members.items()}
        checks = [to_integer(texts["volume"]).isNotNull()]
        for column in schemas.PRICE_COLUMNS:
            is_json_null = texts[column].isNull() & map_contains_key(
                fields, self.members[column]
            )
            checks.append(to_number(texts[column]).isNotNull() | is_json_null)
        # Nearly every bar has short plain decimals, which one match confirms without converting any of them.
        joined = concat(*[part for text in texts.values() for part in (text, lit(";"))])
        is_plain = joined.rlike(r"^(?:\d{1,18}+\.\d++;){4}\d{1,18}+;\z").eqNullSafe(
            True
        )
        return record["key_date"].isNotNull() & (is_plain | reduce(and_, checks))

    def record_columns(self, record: Column) -> dict[str, Column]:
        # Only sound bars get this far, so their form needs no second check.
        fields = record["members"]
        types = self.table.columns
        values = {
            column: fields[name].try_cast(types[column])
            for column, name in self.members.items()
        }
        return {"trade_date": record["key_date"], **values}

    def period(self) -> Column:
        return trunc("trade_date", "quarter")


class OverviewFeed(Feed):
    """A snapshot of one company. The body is the only record, and its own symbol is the key."""

    name = "overview"
    table = schemas.COMPANY_OVERVIEW
    endpoint = "OVERVIEW"
    # The service's names for the stored fields of an overview.
    members = {
        "symbol": "Symbol",
        "asset_type": "AssetType",
        "company_name": "Name",
        "cik": "CIK",
        "exchange_name": "Exchange",
        "currency": "Currency",
        "country": "Country",
        "sector": "Sector",
        "industry": "Industry",
        "latest_quarter": "LatestQuarter",
        "market_capitalization": "MarketCapitalization",
        "peratio": "PERatio",
        "eps": "EPS",
        "beta": "Beta",
        "fifty_two_week_high": "52WeekHigh",
        "fifty_two_week_low": "52WeekLow",
    }

    def has_shape(self, document: Column) -> Column:
        return self.key_entity(document) != ""

    def records(self, body: Column) -> Column:
        return array(_build_record(from_json(body, _JSON_OBJECT_TYPE)))

    def payloads(self, body: Column) -> Column:
        return array(body)

    def key_entity(self, document: Column) -> Column:
        return get_string_field(document, self.members["symbol"])


class ArrayFeed(Feed):
    """A feed whose records are dated objects in one or more arrays."""

    containers: Mapping[str, str | None]
    """The arrays, each with the report type of its records."""

    def has_shape(self, document: Column) -> Column:
        return reduce(and_, (has_array(document, name) for name in self.containers))

    def records(self, body: Column) -> Column:
        def record(name: str, members: Column, place: Column) -> Column:
            return _build_record(
                members, name, place, self.containers[name], self.date_text(members)
            )

        return self._elements(body, _JSON_OBJECT_TYPE, record)

    def payloads(self, body: Column) -> Column:
        return self._elements(
            escape_decimals(body),
            "string",
            lambda name, text, place: unescape_decimals(text),
        )

    def _elements(
        self,
        body: Column,
        element_type: str,
        convert: Callable[[str, Column, Column], Column],
    ) -> Column:
        """The elements of all the arrays, each converted with its array's name and its place, from one parse."""
        parsed = from_json(
            body,
            ", ".join(f"`{name}` array<{element_type}>" for name in self.containers),
        )

        def converted(arrays: Column) -> Column:
            return concat(
                *[
                    transform(arrays[name], partial(convert, name))
                    for name in self.containers
                ]
            )

        # As the argument of a function the parsed body is evaluated once, where each use would evaluate it again.
        return transform(array(parsed), converted)[0]

    def date_text(self, members: Column) -> Column:
        """A record's date as it was sent."""
        return members[self.members[self.table.date_column]]


class IncomeFeed(ArrayFeed):
    """Annual and quarterly income statements. A company that has reported nothing yet is no failure."""

    name = "income"
    table = schemas.INCOME_STATEMENTS
    endpoint = "INCOME_STATEMENT"
    may_be_empty = True
    # The service's names for the two arrays and for the stored fields of a report.
    containers = {
        "annualReports": schemas.ANNUAL,
        "quarterlyReports": schemas.QUARTERLY,
    }
    members = {
        "fiscal_date_ending": "fiscalDateEnding",
        "reported_currency": "reportedCurrency",
        "total_revenue": "totalRevenue",
        "gross_profit": "grossProfit",
        "cost_of_revenue": "costOfRevenue",
        "operating_income": "operatingIncome",
        "operating_expenses": "operatingExpenses",
        "ebitda": "ebitda",
        "ebit": "ebit",
        "net_income": "netIncome",
        "research_and_development": "researchAndDevelopment",
        "selling_general_and_admin": "sellingGeneralAndAdministrative",
        "interest_expense": "interestExpense",
        "income_tax_expense": "incomeTaxExpense",
    }

    def key_entity(self, document: Column) -> Column:
        return default_if_absent(document, "symbol", col("entity"))

    def record_columns(self, record: Column) -> dict[str, Column]:
        return {**super().record_columns(record), "report_type": record["report_type"]}

    def period(self) -> Column:
        return year("fiscal_date_ending")


class IndicatorsFeed(ArrayFeed):
    """Observations of an economic series. Its name and interval are the request's, its unit the body's."""

    name = "indicators"
    table = schemas.ECONOMIC_INDICATORS
    # The service's names for the array and for the fields of an observation.
    containers = {"data": None}
    members = {"observation_date": "date", "observation_value": "value"}

    def response_columns(self, document: Column) -> dict[str, Column]:
        unit = default_if_blank(member(document, "unit", as_type="string"), "UNKNOWN")
        return {
            **super().response_columns(document),
            "unit": unit,
            "series_interval": col("series_interval"),
        }

    def period(self) -> Column:
        return floor(year("observation_date") / 10) * 10


PRICES, OVERVIEW, INCOME, INDICATORS = ALL_FEEDS = (
    Prices(),
    OverviewFeed(),
    IncomeFeed(),
    IndicatorsFeed(),
)
FEEDS_BY_NAME = {feed.name: feed for feed in ALL_FEEDS}


def dispatch_by_feed(
    expression: Callable[[Feed], Column], feeds: Sequence[Feed] = ALL_FEEDS
) -> Column:
    """Each row's value of ``expression`` for the feed in its ``feed`` column; null for any other feed."""
    first, *others = feeds
    choice = when(col("feed") == first.name, expression(first))
    for feed in others:
        choice = choice.when(col("feed") == feed.name, expression(feed))
    return choice
