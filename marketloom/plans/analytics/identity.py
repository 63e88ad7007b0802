"""Entity resolution: group renamed tickers and share classes by company."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    regexp_extract,
)

from marketloom.functions.text import standard_ticker
from marketloom.jobs import job
from marketloom.operators.components import connected_components
from marketloom.operators.joins import join_skewed
from marketloom.plans.ingestion.feeds import OVERVIEW
from marketloom.plans.ingestion.records import read_records
from marketloom.sources.inputs import read_input
from marketloom.sources.scratch import materialize


def _normalise_ticker(column: str) -> Column:
    return nullif(standard_ticker(column), lit("")).alias(column)


def resolve_entities(records: DataFrame) -> DataFrame:
    """Group the symbols in ``(symbol, entity, cik)`` records, linking those that share a row or a CIK."""
    cik = nullif(regexp_extract("cik", r"^0*([1-9][0-9]*)\z", 1), lit("")).alias(
        "filer"
    )
    identifiers = materialize(
        records.select(
            _normalise_ticker("symbol"), _normalise_ticker("entity"), cik
        ).distinct()
    )

    # Link each symbol to the minimum symbol for its CIK, which connects them all without generating every pair.
    symbol_ciks = identifiers.select("symbol", "filer").dropna()
    min_symbols = symbol_ciks.groupBy("filer").agg(F.min("symbol").alias("first_name"))
    cik_edges = join_skewed(symbol_ciks, min_symbols, ["filer"]).select(
        "symbol", "first_name"
    )
    components = connected_components(
        identifiers.select("symbol", "entity")
        .union(cik_edges)
        .toDF("node", "neighbour")
    )

    nodes = (
        identifiers.select(explode(array("symbol", "entity")).alias("node"))
        .dropna()
        .distinct()
    )
    members = nodes.join(components, "node", "left").select(
        col("node").alias("symbol"), coalesce("component", "node").alias("component")
    )
    groups = members.groupBy("component").agg(
        F.min("symbol").alias("group_symbol"), count("*").alias("group_size")
    )
    return join_skewed(members, groups, ["component"]).drop("component")


@job
def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ticker to a canonical symbol, so that feeds keyed by requested and returned symbols can be joined.

    Two tickers belong to the same company if a request for one returned the other, if they share a CIK,
    or if they are connected transitively by such links.
    """
    stored = read_input(spark, data_dir, OVERVIEW.table).select("symbol", "cik")
    fetched = read_records(spark, data_dir, OVERVIEW).select("symbol", "entity", "cik")
    return resolve_entities(fetched.unionByName(stored, allowMissingColumns=True))
