import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from marketloom.operators.merge import SchemaMismatchError
from marketloom.plans.adhoc import ANNUAL_RESULTS_SCRIPT
from marketloom.sources.catalog import (
    append_to_table,
    create_database,
    run_query,
    run_statements,
)
from tests.support import collect_tuples


def table_names(spark, database):
    return sorted(
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    )


def test_query_parameters_are_bound_not_interpolated(spark, messy_dir):
    sql = "SELECT DISTINCT ticker FROM stock_prices_raw WHERE ticker = :ticker"
    assert collect_tuples(run_query(spark, messy_dir, sql, {"ticker": "AAA"})) == [
        ("AAA",)
    ]
    assert (
        collect_tuples(run_query(spark, messy_dir, sql, {"ticker": "x' OR '1' = '1"}))
        == []
    )


def test_invalid_query_raises_analysis_exception(spark, messy_dir):
    with pytest.raises(AnalysisException):
        run_query(spark, messy_dir, "SELECT no_such_column FROM stock_prices_raw")


def test_script_stops_at_first_failing_statement(spark, empty_dir):
    database = create_database(spark)
    script = [
        "CREATE TABLE first (n INT) USING parquet",
        "DROP TABLE absent",
        "CREATE TABLE last LIKE first",
    ]
    with pytest.raises(AnalysisException, match="Statement 2 failed"):
        run_statements(spark, empty_dir, script, database)
    assert table_names(spark, database) == ["first"]
    assert spark.catalog.currentDatabase() == "default"


def test_annual_script_is_idempotent_and_drops_staging_table(spark, messy_dir):
    database = create_database(spark)

    def run_script():
        run_statements(spark, messy_dir, ANNUAL_RESULTS_SCRIPT, database)
        return {
            name: collect_tuples(spark.table(f"{database}.{name}"))
            for name in table_names(spark, database)
        }

    tables = run_script()
    assert list(tables) == ["annual_losses", "annual_results"]
    assert run_script() == tables


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark):
    table_name = f"{create_database(spark)}.quotes"
    batch_df = spark.createDataFrame(
        [(2, "AAA"), (2, "AAA")], "volume int, ticker string"
    )
    with pytest.raises(LookupError):
        append_to_table(batch_df, table_name)
    spark.createDataFrame(
        [("AAA", 1)], "ticker string, volume bigint"
    ).write.saveAsTable(table_name)
    for mismatched_df in (
        batch_df.withColumn("extra", lit(1)),
        batch_df.withColumn("volume", lit(0.5)),
    ):
        with pytest.raises(SchemaMismatchError):
            append_to_table(mismatched_df, table_name)

    assert append_to_table(batch_df, table_name).rows_appended == 2
    assert append_to_table(batch_df.filter("volume < 0"), table_name).rows_appended == 0
    assert collect_tuples(spark.table(table_name)) == [
        ("AAA", 1),
        ("AAA", 2),
        ("AAA", 2),
    ]
