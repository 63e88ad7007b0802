"""Post-build data quality checkpoint for the published layers and their referential integrity."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exists, lit

from marketloom.functions.coerce import null_if_missing_label
from marketloom.functions.text import standard_ticker
from marketloom.jobs import job
from marketloom.operators.merge import union_all
from marketloom.operators.rules import (
    ExactlyOneMatch,
    RowRule,
    Rule,
    check_rules,
    not_null,
)
from marketloom.plans.documents.store import EMBEDDINGS_TABLE, embed_chunks
from marketloom.plans.layers.build import (
    CLEAN_PRICES_TABLE,
    REJECTED_PRICES_TABLE,
    build_layers,
)
from marketloom.plans.layers.filings import CLEAN_FILINGS_TABLE, silver_filings
from marketloom.plans.layers.gold import METRICS_TABLE, PROFILES_TABLE
from marketloom.session import run_concurrently
from marketloom.sources.schemas import STOCK_PRICES
from marketloom.sources.warehouse import Warehouse

COUNTS_TABLE = "audit/layer_checks"
FAILURES_TABLE = "audit/layer_failures"

# Key columns that identify a failing row, each mapped to its data type and candidate source columns.
_ROW_KEY_COLUMNS = {
    "entity": ("string", ("ticker", "symbol", "indicator_name")),
    "key_date": ("date", ("trade_date", "fiscal_date_ending", "observation_date")),
    "report_type": ("string", ("report_type",)),
    "filing_id": ("bigint", ("filing_id",)),
}


def default_layer_rules() -> list[Rule]:
    """Return the default rules for the published layers as a new list that the caller can modify."""

    def has_profile(name: str, table: str) -> ExactlyOneMatch:
        return ExactlyOneMatch(name, table, {"symbol": col("ticker")}, [PROFILES_TABLE])

    join_key = {"ticker": standard_ticker("ticker"), "trade_date": col("trade_date")}
    price_output_tables = [CLEAN_PRICES_TABLE, REJECTED_PRICES_TABLE]
    is_embedded = exists("embedding", lambda value: value != 0)
    return [
        ExactlyOneMatch(
            "bar_accounted", f"raw/{STOCK_PRICES.name}", join_key, price_output_tables
        ),
        has_profile("bar_has_profile", CLEAN_PRICES_TABLE),
        has_profile("filing_has_profile", CLEAN_FILINGS_TABLE),
        ExactlyOneMatch(
            "filing_embedded",
            CLEAN_FILINGS_TABLE,
            {"filing_id": col("filing_id")},
            [EMBEDDINGS_TABLE],
            is_embedded,
        ),
        has_profile("report_has_profile", METRICS_TABLE),
        RowRule("net_margin_in_range", METRICS_TABLE, col("net_margin").between(-1, 1)),
        not_null("profile_has_close", PROFILES_TABLE, "last_close"),
        RowRule(
            "profile_sector_known",
            PROFILES_TABLE,
            null_if_missing_label(col("sector")).isNotNull(),
        ),
    ]


def check_layers(warehouse: Warehouse, rules: Sequence[Rule]) -> DataFrame:
    """Write the checked and failed row counts for each rule, then write and return the failing rows.

    The checked tables aren't modified. A rule that can't be evaluated gets null counts, and the others still run.
    """
    read_table = cache(warehouse.read)
    counts = warehouse.write(
        COUNTS_TABLE, check_rules(warehouse.spark, read_table, rules)
    )
    failed_rules = {
        (row.rule_name, row.table_name)
        for row in counts.filter("rows_failed > 0").collect()
    }
    key_schema = ", ".join(
        f"{name} {data_type}" for name, (data_type, _) in _ROW_KEY_COLUMNS.items()
    )
    failures = [
        _format_failures(rule, rule.failing_rows(read_table))
        for rule in rules
        if (rule.name, rule.table) in failed_rules
    ]
    failures = failures or [
        warehouse.spark.createDataFrame(
            [], f"rule_name string, layer string, {key_schema}"
        )
    ]
    return warehouse.write(FAILURES_TABLE, union_all(failures))


def _format_failures(rule: Rule, df: DataFrame) -> DataFrame:
    # Tables with one row per symbol are keyed by symbol alone, even if they have date columns.
    available_columns = {"symbol"} if "symbol" in df.columns else set(df.columns)

    def resolve_column(candidates: Sequence[str]) -> Column:
        return next(
            (col(column) for column in candidates if column in available_columns),
            lit(None),
        )

    return df.select(
        lit(rule.name).alias("rule_name"),
        lit(rule.table.partition("/")[0].upper()).alias("layer"),
        *[
            resolve_column(candidates).cast(data_type).alias(name)
            for name, (data_type, candidates) in _ROW_KEY_COLUMNS.items()
        ],
    )


@job
def layer_quality_checkpoint(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Sequence[Rule] | None = None,
    build: bool = True,
) -> DataFrame:
    """Validate the published layers and their referential integrity, and return every row that fails a rule.

    The layers are built first unless ``build`` is False. ``rules`` may reference any published table.
    """
    warehouse = Warehouse(spark, output_dir)

    def build_documents() -> None:
        silver_filings(spark, data_dir, warehouse.root.path)
        embed_chunks(
            spark,
            data_dir,
            warehouse.root.path,
            (warehouse.root / CLEAN_FILINGS_TABLE).path,
        )

    if build:
        run_concurrently(
            spark, lambda: build_layers(warehouse, data_dir), build_documents
        )
    return check_layers(warehouse, default_layer_rules() if rules is None else rules)
