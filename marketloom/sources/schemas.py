"""Explicit schemas for the input tables. The library never relies on schema inference."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class TableSpec:
    """An input table's name and its columns, mapped to their SQL types in storage order."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )


@dataclass(frozen=True)
class KeyedTableSpec(TableSpec):
    """A raw table with a natural key whose first column is the entity: a ticker, symbol or indicator name."""

    key: tuple[str, ...]

    @property
    def entity(self) -> str:
        return self.key[0]

    @property
    def date_column(self) -> str:
        """The table's only date column."""
        return next(
            column for column, data_type in self.columns.items() if data_type == "date"
        )

    @property
    def data_columns(self) -> list[str]:
        """The typed columns, excluding the raw payload and lineage columns."""
        return [
            column
            for column in self.columns
            if column != "raw_payload" and column not in LINEAGE_COLUMNS
        ]

    @property
    def has_dated_key(self) -> bool:
        return self.date_column in self.key


# Income statement report types.
ANNUAL = "ANNUAL"
QUARTERLY = "QUARTERLY"
# Dimension of the vectors returned by the external embedding service.
SERVICE_EMBEDDING_DIM = 64
# Default cutoff date for jobs that compare an earlier snapshot of the inputs with the current one.
DEFAULT_CUTOFF = date(2024, 12, 1)

BAR_KEY = ("ticker", "trade_date")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
# Income statement line items that are stored as columns.
AMOUNT_COLUMNS = (
    "total_revenue",
    "gross_profit",
    "cost_of_revenue",
    "operating_income",
    "operating_expenses",
    "ebitda",
    "ebit",
    "net_income",
    "research_and_development",
    "selling_general_and_admin",
    "interest_expense",
    "income_tax_expense",
)
# Columns that trace each raw table row to its ingestion run, source system and endpoint.
LINEAGE_COLUMNS = {
    "ingestion_id": "string",
    "source_system": "string",
    "endpoint_name": "string",
    "loaded_at": "timestamp",
}

REQUEST_MANIFEST = TableSpec(
    "request_manifest",
    {
        "feed": "string",
        "entity": "string",
        "endpoint": "string",
        "series_interval": "string",
    },
)
API_RESPONSES = TableSpec(
    "api_responses",
    {
        "response_id": "bigint",
        **REQUEST_MANIFEST.columns,
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
)
STOCK_PRICES = KeyedTableSpec(
    "stock_prices_raw",
    {
        "ticker": "string",
        "trade_date": "date",
        **dict.fromkeys(PRICE_COLUMNS, "double"),
        "volume": "bigint",
        **LINEAGE_COLUMNS,
    },
    key=BAR_KEY,
)
MARKET_DATA = KeyedTableSpec("market_data_raw", STOCK_PRICES.columns, key=BAR_KEY)
COMPANY_OVERVIEW = KeyedTableSpec(
    "company_overview_raw",
    {
        "symbol": "string",
        "asset_type": "string",
        "company_name": "string",
        "cik": "string",
        "exchange_name": "string",
        "currency": "string",
        "country": "string",
        "sector": "string",
        "industry": "string",
        "latest_quarter": "date",
        "market_capitalization": "double",
        "peratio": "double",
        "eps": "double",
        "beta": "double",
        "fifty_two_week_high": "double",
        "fifty_two_week_low": "double",
        "raw_payload": "string",
        **LINEAGE_COLUMNS,
    },
    key=("symbol",),
)
INCOME_STATEMENTS = KeyedTableSpec(
    "income_statement_raw",
    {
        "ticker": "string",
        "report_type": "string",
        "fiscal_date_ending": "date",
        "reported_currency": "string",
        **dict.fromkeys(AMOUNT_COLUMNS, "double"),
        "raw_payload": "string",
        **LINEAGE_COLUMNS,
    },
    key=("ticker", "report_type", "fiscal_date_ending"),
)
ECONOMIC_INDICATORS = KeyedTableSpec(
    "economic_indicators_raw",
    {
        "indicator_name": "string",
        "observation_date": "date",
        "observation_value": "double",
        "unit": "string",
        "series_interval": "string",
        "raw_payload": "string",
        **LINEAGE_COLUMNS,
    },
    key=("indicator_name", "observation_date"),
)
FILING_DOCUMENTS = TableSpec(
    "filing_documents",
    {
        "filing_id": "bigint",
        "ticker": "string",
        "cik": "string",
        "form_type": "string",
        "filed_date": "date",
        "fetched_at": "timestamp",
        "contact": "struct<full_name: string, email: string, phone: string>",
        "body": "string",
    },
)
PASSAGE_VECTORS = TableSpec(
    "passage_vectors",
    {
        "passage_id": "bigint",
        "filing_id": "bigint",
        "ticker": "string",
        "form_type": "string",
        "filed_date": "date",
        "passage_text": "string",
        "embedding": "array<float>",
    },
)
ANALYST_QUESTIONS = TableSpec(
    "analyst_questions",
    {
        "question_id": "bigint",
        "asked_at": "timestamp",
        "role_name": "string",
        "ticker": "string",
        "form_type": "string",
        "question_text": "string",
        "embedding": "array<float>",
    },
)
RELEVANCE_LABELS = TableSpec(
    "relevance_labels",
    {
        "question_id": "bigint",
        "passage_id": "bigint",
        "relevant": "int",
        "judged_at": "timestamp",
    },
)
ACCESS_GRANTS = TableSpec(
    "access_grants",
    {
        "role_name": "string",
        "ticker": "string",
        "granted_at": "timestamp",
        "revoked_at": "timestamp",
    },
)
CORPORATE_ACTIONS = TableSpec(
    "corporate_actions",
    {
        "action_id": "bigint",
        "ticker": "string",
        "effective_date": "date",
        "split_ratio": "double",
        "announced_at": "timestamp",
    },
)

MERGE_TARGETS = (STOCK_PRICES, COMPANY_OVERVIEW, INCOME_STATEMENTS, ECONOMIC_INDICATORS)
RAW_TABLES = (*MERGE_TARGETS, MARKET_DATA)
ALL_TABLES = (
    REQUEST_MANIFEST,
    API_RESPONSES,
    *RAW_TABLES,
    FILING_DOCUMENTS,
    PASSAGE_VECTORS,
    ANALYST_QUESTIONS,
    RELEVANCE_LABELS,
    ACCESS_GRANTS,
    CORPORATE_ACTIONS,
)
