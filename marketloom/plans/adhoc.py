"""Ad hoc SQL examples: queries over stored and published tables, and a multi-statement script."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketloom.jobs import job
from marketloom.operators.merge import union_all
from marketloom.plans.ingestion.lineage import IngestionRun
from marketloom.plans.layers.build import build_layers
from marketloom.plans.monitoring.audit import load_audit
from marketloom.session import run_concurrently
from marketloom.sources.catalog import create_database, run_query, run_statements
from marketloom.sources.warehouse import Warehouse

SECTOR_SUMMARY_QUERY = """
    WITH bars AS (
        SELECT ticker, trade_date,
               max_by(close_price, loaded_at) AS close_price, max_by(volume, loaded_at) AS volume
        FROM stock_prices_raw
        GROUP BY ticker, trade_date
    ),
    companies AS (
        SELECT symbol, max_by(sector, loaded_at) AS sector FROM company_overview_raw GROUP BY symbol
    )
    SELECT CASE WHEN sector NOT IN ('', 'None') THEN sector ELSE 'UNKNOWN' END AS sector,
           trunc(trade_date, 'month') AS month_start,
           count(DISTINCT ticker) AS ticker_count,
           count(*) AS bar_count,
           sum(volume) AS total_volume,
           sum(close_price * volume) AS traded_value
    FROM bars LEFT JOIN companies ON symbol = ticker
    WHERE volume >= :min_volume
    GROUP BY 1, 2
"""

PRICE_LEDGER_QUERY = """
    WITH entries (ledger_date, kind, inserted_count) AS (
        SELECT trade_date, if(response_id IS NOT NULL AND loaded_at >= :loaded_since, 'loaded', 'stored'), NULL
        FROM stock_prices_raw
        UNION ALL SELECT trade_date, 'clean', NULL FROM silver_stock_prices
        UNION ALL SELECT trade_date, 'rejected bar', NULL FROM quarantine_rejected_prices
        UNION ALL SELECT last_trade_date, 'profile', NULL FROM gold_company_profiles
        UNION ALL SELECT date_from_unix_date(int(floor(unix_seconds(fetched_at) / 86400))), 'rejected response', NULL
        FROM quarantine_prices_responses
        UNION ALL SELECT run_date, 'audit', inserted_count FROM audit_loads WHERE table_name = 'stock_prices_raw'
    )
    SELECT ledger_date,
           count_if(kind IN ('loaded', 'stored')) AS raw_bars,
           count_if(kind = 'loaded') AS loaded_bars,
           count_if(kind = 'clean') AS clean_bars,
           count_if(kind = 'rejected bar') AS rejected_bars,
           count_if(kind = 'profile') AS profile_count,
           count_if(kind = 'rejected response') AS rejected_responses,
           max(inserted_count) AS inserted_count
    FROM entries
    WHERE ledger_date IS NOT NULL
    GROUP BY ledger_date
"""

# Parquet tables don't support DELETE, so the script overwrites annual_results from the staging table instead.
ANNUAL_RESULTS_SCRIPT = (
    "DROP TABLE IF EXISTS annual_work",
    "DROP TABLE IF EXISTS annual_results",
    "DROP TABLE IF EXISTS annual_losses",
    """
    CREATE TABLE annual_work USING parquet AS
    SELECT ticker, fiscal_date_ending,
           max_by(total_revenue, loaded_at) AS total_revenue, max_by(net_income, loaded_at) AS net_income
    FROM income_statement_raw
    WHERE report_type = 'ANNUAL' AND ticker IS NOT NULL AND fiscal_date_ending IS NOT NULL
    GROUP BY ticker, fiscal_date_ending
    """,
    "CREATE TABLE annual_results USING parquet AS SELECT * FROM annual_work",
    "CREATE TABLE annual_losses LIKE annual_results",
    "INSERT INTO annual_losses SELECT * FROM annual_results WHERE net_income < 0",
    "INSERT OVERWRITE annual_results SELECT * FROM annual_work WHERE (net_income < 0) IS NOT TRUE",
    "DROP TABLE annual_work",
)


@job
def sql_query_sector_summary(
    spark: SparkSession, data_dir: str, min_volume: int = 0
) -> DataFrame:
    """Summarise monthly trading by sector in SQL, over the latest bar versions with at least ``min_volume``."""
    return run_query(spark, data_dir, SECTOR_SUMMARY_QUERY, {"min_volume": min_volume})


@job
def sql_script_annual_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a script that moves loss-making years into a separate table, and return the union of both tables.

    The script runs in a new database, so it can only drop its own tables.
    """
    database = create_database(spark)
    run_statements(spark, data_dir, ANNUAL_RESULTS_SCRIPT, database)
    return union_all(
        spark.table(f"{database}.{name}").select(
            "ticker",
            "fiscal_date_ending",
            lit(name).alias("table_name"),
            "total_revenue",
            "net_income",
        )
        for name in ("annual_results", "annual_losses")
    )


@job
def sql_over_loaded_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sql: str = PRICE_LEDGER_QUERY,
) -> DataFrame:
    """Load and audit, then run SQL over all published tables; by default, daily price record counts per layer.

    The ``:loaded_since`` parameter is bound to this load's start time. To query without loading, use ``run_query``.
    """
    warehouse = Warehouse(spark, output_dir)
    started_at = IngestionRun().loaded_at
    root_dir = warehouse.root.path
    run_concurrently(
        spark,
        lambda: build_layers(warehouse, data_dir),
        lambda: load_audit(spark, data_dir, root_dir),
    )
    return run_query(spark, data_dir, sql, {"loaded_since": started_at}, root_dir)
