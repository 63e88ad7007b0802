"""Split cleaned filings into sections by heading, or into chunks by word count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, regexp_extract, split, when

from marketloom.functions.text import words
from marketloom.jobs import job
from marketloom.operators.chunking import CHUNK_WORDS, OVERLAP_WORDS, chunk_texts
from marketloom.plans.layers.filings import read_clean_filings

# Matches a heading such as "Item 1A." and captures the item code in group 1.
_HEADING_PATTERN = r"(?i:item) ([0-9]{1,2}[A-Z]?)\.(?: |\z)"


def split_sections(filings: DataFrame) -> DataFrame:
    """Split each cleaned filing into one row per numbered item. Text before the first heading is section 0."""
    sections = filings.select(
        "filing_id",
        "clean_text",
        col("clean_text").rlike(f"^{_HEADING_PATTERN}").cast("int").alias("first_no"),
    ).select(
        "filing_id",
        "first_no",
        posexplode(split("clean_text", f" (?={_HEADING_PATTERN})")).alias(
            "place", "section_text"
        ),
    )
    section_no = col("first_no") + col("place")
    return sections.select(
        "filing_id",
        section_no.alias("section_no"),
        when(
            section_no > 0, regexp_extract("section_text", f"^{_HEADING_PATTERN}", 1)
        ).alias("item_code"),
        "section_text",
        F.size(words("section_text")).alias("word_count"),
    )


@job
def filing_sections(
    spark: SparkSession, data_dir: str, filings_table: str | None = None
) -> DataFrame:
    """Split the cleaned filings into items, such as risk factors, that can be read and cited individually."""
    return split_sections(read_clean_filings(spark, data_dir, filings_table))


@job
def chunk_filings(
    spark: SparkSession,
    data_dir: str,
    size: int = CHUNK_WORDS,
    overlap: int = OVERLAP_WORDS,
    filings_table: str | None = None,
) -> DataFrame:
    """Split the cleaned filings into chunks of ``size`` words, with consecutive chunks sharing ``overlap`` words."""
    filings = read_clean_filings(spark, data_dir, filings_table).select(
        "filing_id", "ticker", "clean_text"
    )
    chunks = chunk_texts(filings, "clean_text", size, overlap)
    return chunks.select(
        "filing_id", "chunk_no", "ticker", "first_word", "word_count", "chunk_text"
    )
