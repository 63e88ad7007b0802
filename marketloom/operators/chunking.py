"""Text chunking with overlapping word windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
)

from marketloom.functions.text import words

CHUNK_WORDS = 200
OVERLAP_WORDS = 40


def chunk_texts(
    df: DataFrame,
    text_col: str,
    chunk_size: int = CHUNK_WORDS,
    overlap: int = OVERLAP_WORDS,
) -> DataFrame:
    """Replace a text column with one row per chunk: ``chunk_no``, ``first_word``, ``word_count``, ``chunk_text``.

    Every word appears in at least one chunk. The last chunk may be short, but it always adds at least one new word.
    """
    if not 0 <= overlap < chunk_size:
        raise ValueError(
            "The overlap must be at least 0 and smaller than the chunk size"
        )
    stride = chunk_size - overlap
    # Build the chunks before exploding to avoid copying the full text into every row.
    starts = sequence(lit(1), greatest(size("_words") - overlap, lit(1)), lit(stride))
    chunks = transform(
        starts,
        lambda start: struct(
            start.alias("first_word"),
            least(size("_words") - start + 1, lit(chunk_size)).alias("word_count"),
            concat_ws(" ", F.slice("_words", start, lit(chunk_size))).alias(
                "chunk_text"
            ),
        ),
    )
    passthrough_cols = [column for column in df.columns if column != text_col]
    return (
        df.select(*passthrough_cols, words(text_col).alias("_words"))
        .select(*passthrough_cols, posexplode(chunks).alias("chunk_no", "_chunk"))
        .select(*passthrough_cols, "chunk_no", "_chunk.*")
    )
