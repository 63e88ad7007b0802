"""Change detection between a company's consecutive filings of the same form type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    isnotnull,
    lit,
    sort_array,
    sqrt,
    stack,
    struct,
    try_divide,
    when,
)

from marketloom.functions.text import content_hash, terms
from marketloom.jobs import job
from marketloom.operators.sequences import number_runs
from marketloom.plans.documents.splitting import split_sections
from marketloom.plans.layers.filings import read_clean_filings
from marketloom.sources.scratch import materialize

_SERIES_KEY = ("ticker", "form_type")
_PAIR_KEY = ("filing_id", "previous_filing_id", *_SERIES_KEY)


def pair_consecutive_filings(filings: DataFrame) -> DataFrame:
    """Pair each filing with the previous one for its ticker and form type, as ``previous_filing_id``.

    Filings with no date or no predecessor are omitted.
    """
    dated = filings.dropna(subset=[*_SERIES_KEY, "filed_date"])
    with_sort_key = dated.select(
        *_SERIES_KEY, "filing_id", struct("filed_date", "filing_id").alias("place")
    )
    linked = number_runs(
        with_sort_key, _SERIES_KEY, "place", "filing_id", _SERIES_KEY
    ).filter(isnotnull("next_at"))
    return linked.select(
        col("next_at.filing_id"),
        col("filing_id").alias("previous_filing_id"),
        *_SERIES_KEY
    )


def extract_filing_items(filings: DataFrame) -> DataFrame:
    """Extract the ``text`` of each filing item, concatenating sections with the same item code in order."""
    sections = sort_array(collect_list(struct("section_no", "section_text")))[
        "section_text"
    ]
    item_sections = split_sections(filings).filter(isnotnull("item_code"))
    return item_sections.groupBy("filing_id", "item_code").agg(
        array_join(sections, " ").alias("text")
    )


def _term_count_stats(term_array: Column) -> Column:
    """Return a struct with an array's ``distinct`` term count and its sum of squared term frequencies, ``squares``."""

    def make_state(
        term: Column, count: Column, distinct: Column, squares: Column
    ) -> Column:
        return struct(
            term.alias("term"),
            count.alias("count"),
            distinct.alias("distinct"),
            squares.alias("squares"),
        )

    def add_term(acc: Column, term: Column) -> Column:
        count = acc["count"]
        distinct = acc["distinct"]
        squares = acc["squares"]
        repeated = make_state(term, count + 1, distinct, squares + 2 * count + 1)
        return when(term == acc["term"], repeated).otherwise(
            make_state(term, zero + 1, distinct + 1, squares + 1)
        )

    zero = lit(0).cast("bigint")
    return aggregate(
        sort_array(term_array),
        make_state(lit(None).cast("string"), zero, lit(0), zero),
        add_term,
    )


def compare_items(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compare the text and terms of each filing pair, returning one row per item present in either filing.

    Terms are counted within the row holding both texts, so a task keeps only one item's terms in memory at a time.
    """
    sides = stack(
        lit(2), "filing_id", lit(True), "previous_filing_id", lit(False)
    ).alias("member", "is_new")
    texts = pairs.select(*_PAIR_KEY, sides).join(
        items.withColumnRenamed("filing_id", "member"), "member"
    )
    is_new, text = col("is_new"), col("text")
    paired = texts.groupBy("filing_id", "item_code", *_PAIR_KEY[1:]).agg(
        F.max(when(is_new, text)).alias("new"), F.max(when(~is_new, text)).alias("old")
    )
    new = col("new")
    old = col("old")
    both = col("both")
    change_type = (
        when(old.isNull(), "ADDED")
        .when(new.isNull(), "REMOVED")
        .when(new == old, "UNCHANGED")
        .otherwise("CHANGED")
    )
    term_stats = (
        paired.withColumn("change_type", change_type)
        .withColumns({side: terms(coalesce(side, lit(""))) for side in ("new", "old")})
        .withColumns(
            {
                "new": _term_count_stats(new),
                "old": _term_count_stats(old),
                "both": _term_count_stats(concat(new, old)),
            }
        )
    )
    # For term frequencies a and b, (a + b)^2 - a^2 - b^2 = 2ab, which gives the dot product without per-term lookups.
    dot_product = (both["squares"] - new["squares"] - old["squares"]) / 2
    norm_product = sqrt(new["squares"].cast("double") * old["squares"])
    return term_stats.withColumns(
        {
            "similarity": try_divide(dot_product, norm_product),
            "new_terms": both["distinct"] - old["distinct"],
            "dropped_terms": both["distinct"] - new["distinct"],
        }
    ).drop("new", "old", "both")


@job
def filing_changes(
    spark: SparkSession, data_dir: str, filings_table: str | None = None
) -> DataFrame:
    """Diff each filing, item by item, against the company's previous filing of the same form type.

    ``similarity`` is the cosine similarity of the two items' term-frequency vectors.
    """
    filings = read_clean_filings(spark, data_dir, filings_table)
    return compare_items(
        extract_filing_items(filings), materialize(pair_consecutive_filings(filings))
    )
