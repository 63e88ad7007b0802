"""Price reactions around company filing dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

from marketloom.jobs import job
from marketloom.operators.joins import join_skewed
from marketloom.plans.analytics.market import read_classification, compute_sector_index
from marketloom.plans.analytics.returns import compute_daily_returns
from marketloom.plans.layers.bars import read_clean_bars
from marketloom.plans.layers.filings import read_clean_filings
from marketloom.sources.schemas import BAR_KEY
from marketloom.sources.scratch import materialize


def find_adjacent_closes(
    filing_dates: DataFrame, bars: DataFrame, max_days: int
) -> DataFrame:
    """Find the date and close of the nearest bars before and after each distinct ``(ticker, filed_date)`` row.

    Exploding each filing into the dates within ``max_days`` turns a range join into an equi-join on the bar key.
    """
    offsets = [offset for offset in range(-max_days, max_days + 1) if offset]
    candidate_dates = filing_dates.withColumn("offset", explode(lit(offsets)))
    before, after = (
        when(condition, col("trade_date"))
        for condition in (col("offset") < 0, col("offset") > 0)
    )
    return (
        bars.join(
            candidate_dates.withColumn("trade_date", date_add("filed_date", "offset")),
            list(BAR_KEY),
        )
        .groupBy("ticker", "filed_date")
        .agg(
            F.max(before).alias("before_date"),
            F.min(after).alias("after_date"),
            max_by("close_price", before).alias("before_close"),
            min_by("close_price", after).alias("after_close"),
        )
    )


@job
def filing_price_reaction(
    spark: SparkSession,
    data_dir: str,
    max_days: int = 7,
    bars_table: str | None = None,
    filings_table: str | None = None,
) -> DataFrame:
    """Compute stock and sector returns from the last close before each cleaned filing to the first close after it.

    Returns are computed once per ticker and filing date, then joined back to the filings.
    """
    filings = read_clean_filings(spark, data_dir, filings_table)
    filings = materialize(
        filings.select("filing_id", "ticker", "form_type", "filed_date")
    )
    bars = read_clean_bars(spark, data_dir, bars_table)
    sectors = read_classification(spark, data_dir, "sector")
    levels = compute_sector_index(compute_daily_returns(bars), sectors).select(
        "sector", "trade_date", "index_level"
    )

    events = find_adjacent_closes(
        filings.select("ticker", "filed_date").dropna().distinct(), bars, max_days
    )
    events = events.join(sectors, "ticker", "left")
    for side in ("before", "after"):
        side_levels = levels.toDF("sector", f"{side}_date", f"{side}_level")
        events = events.join(side_levels, ["sector", f"{side}_date"], "left")
    reactions = events.select(
        *("ticker", "filed_date", "before_date", "after_date"),
        (try_divide("after_close", "before_close") - 1).alias("price_return"),
        (try_divide("after_level", "before_level") - 1).alias("sector_return"),
    )
    return join_skewed(filings, reactions, ["ticker", "filed_date"], "left")
