"""I-Match fingerprints with randomised lexicons, using only built-in Spark functions.

The lexicon contains terms with mid-range inverse document frequency (IDF): common terms discriminate poorly, and
rare ones are mostly typos and serial numbers. A signature is the hash of a text's sorted, distinct terms from a
subset of the lexicon. An edit changes only the signatures whose subsets contain an edited term (Chowdhury, Frieder,
Grossman and McCabe, 2002; Kołcz, Chowdhury and Alspector, 2004).
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from marketloom.sources.scratch import materialize_with_metrics, materialize_lookup


class Tier(NamedTuple):
    """Partitions the lexicon into buckets using ``bits`` bits of each term's hash, starting at ``first_bit``.

    Each of the first ``count`` buckets defines one subset: the bucket, or its complement if ``leaves_out`` is set.
    """

    first_bit: int
    bits: int
    count: int
    leaves_out: bool = False

    def _class_bits(self, term: Column) -> Column:
        return term.bitwiseAND(
            lit(((1 << self.bits) - 1) << self.first_bit).cast("bigint")
        )

    def uses(self, term: Column) -> Column:
        """Return whether any of the tier's subsets may contain the term."""
        return lit(self.leaves_out) | (
            self._class_bits(term) < self.count << self.first_bit
        )

    def holds(self, subset: int, term: Column) -> Column:
        in_bucket = self._class_bits(term) == subset << self.first_bit
        return ~in_bucket if self.leaves_out else in_bucket


# The full lexicon, then subsets of 3/4, 1/4, 1/16, 1/64 and 1/256 of it. Large subsets handle light edits
# and short texts, while small ones are robust to heavy edits of long texts.
TIERS = (
    Tier(0, 0, 1),
    Tier(0, 2, 3, leaves_out=True),
    Tier(2, 2, 4),
    Tier(4, 4, 8),
    Tier(8, 6, 16),
    Tier(14, 8, 16),
)

_SEPARATOR = ":"
# Number of out-of-lexicon terms dropped for each lexicon term in a text. Dropping them gradually avoids a hard
# cutoff at which two near-duplicates would be fingerprinted from very different terms.
_OTHERS_PER_TERM = 3


def distinct_terms(text: Column | str) -> Column:
    """Return the text's distinct lowercase alphanumeric tokens, or an empty array if it is null."""
    words = split(lower(coalesce(text, lit(""))), r"[^\p{L}\p{N}]+")
    return array_remove(array_distinct(words), "")


def build_lexicon(
    docs: DataFrame, min_idf: float = 0.5, max_idf: float = 8.0
) -> DataFrame:
    """Return the hash (``term``) of each term in ``text`` with a natural-log IDF between ``min_idf`` and ``max_idf``.

    Regardless of corpus size, the lexicon size is at most ``exp(max_idf)`` times the average number of distinct
    terms per text. Identical texts count as one document, and null text is treated as empty. The default range
    includes terms found in up to 60% of documents, so large groups of near-duplicates keep their shared terms.
    """
    texts = docs.select("text", _text_hash())
    text_counts, metrics = materialize_with_metrics(
        texts.groupBy("text_hash").count(), documents=F.count("*")
    )
    # Weight duplicates by 1 / count, which avoids shuffling the texts as long as few of them are duplicated.
    words = texts.join(
        materialize_lookup(text_counts.filter("count > 1")), "text_hash", "left"
    ).select(
        (1 / coalesce("count", lit(1))).alias("vote"),
        explode(distinct_terms("text")).alias("word"),
    )
    doc_freqs = words.groupBy(xxhash64("word").alias("term")).agg(
        F.round(F.sum("vote")).alias("count")
    )
    lexicon = doc_freqs.filter(
        log(metrics["documents"] / col("count")).between(min_idf, max_idf)
    )
    return materialize_lookup(lexicon.select("term"))


def with_fingerprints(
    docs: DataFrame, lexicon: DataFrame, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Replace each row's ``text`` with its ``fingerprint``: the colon-separated hex signatures of all subsets.

    A subset with none of the text's terms has an empty signature. A text with no lexicon terms falls back to
    subsets of all its own terms. Fewer fallback terms are used as lexicon coverage grows, and none once it reaches
    25%, so a single typo in the lexicon never represents a long text. A text with no terms, such as a null or
    empty one, uses its own hash as its only signature. Identical texts always get identical fingerprints.

    Rows are deduplicated on ``key`` (including null keys) and text. Other columns pass through, except an
    existing ``fingerprint``. The texts are never shuffled, and there is no shuffle at all if the rows are
    partitioned by a subset of ``key`` and the lexicon is small enough to broadcast.
    """
    keys = {f"key_{i}": col(column) for i, column in enumerate(key)}
    passthrough = docs.drop("text", "fingerprint")
    words = docs.select(
        *[column.alias(name) for name, column in keys.items()],
        _text_hash(),
        struct(passthrough["*"]).alias("row"),
        distinct_terms("text").alias("words"),
    ).select(
        *keys, "text_hash", "row", posexplode_outer("words").alias("place", "word")
    )
    # Keep the passthrough columns only on the first exploded row of each document.
    payload = when(zeroifnull("place") == 0, col("row"))
    word_hash = when(isnotnull("word"), xxhash64("word"))
    fallback_count = greatest(size("others") - _OTHERS_PER_TERM * size("terms"), lit(0))
    doc_terms = (
        words.select(*keys, "text_hash", payload.alias("row"), word_hash.alias("word"))
        .join(lexicon, col("word") == col("term"), "left")
        .groupBy("text_hash", *keys)
        .agg(
            first("row", ignorenulls=True).alias("row"),
            array_distinct(collect_list("term")).alias("terms"),
            array_distinct(collect_list(when(isnull("term"), col("word")))).alias(
                "others"
            ),
        )
        .withColumn(
            "terms",
            sort_array(
                concat("terms", F.slice(sort_array("others"), 1, fallback_count))
            ),
        )
    )
    signatures = concat_ws(_SEPARATOR, *map(_compute_signatures, TIERS))
    hash_fingerprint = concat(
        F.hex("text_hash"), lit(_SEPARATOR * (sum(tier.count for tier in TIERS) - 1))
    )
    # Select the key from the grouping columns so Spark knows the output is still partitioned by it.
    key_aliases = dict(zip(key, keys))
    return doc_terms.select(
        *[
            (col(key_aliases[name]) if name in key else col("row")[name]).alias(name)
            for name in passthrough.columns
        ],
        when(size("terms") > 0, signatures)
        .otherwise(hash_fingerprint)
        .alias("fingerprint"),
    )


def fingerprint_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring those empty on both sides; null if either input is null."""
    signatures = (split(column, _SEPARATOR) for column in (fingerprint, other))
    matches = array_compact(
        zip_with(*signatures, lambda x, y: when((x != "") | (y != ""), x == y))
    )
    return try_divide(array_size(array_remove(matches, False)), array_size(matches))


def _text_hash() -> Column:
    return xxhash64(coalesce("text", lit(""))).alias("text_hash")


def _compute_signatures(tier: Tier) -> Column:
    """Compute one tier's signatures from the sorted ``terms``, prefiltering the terms once for all its subsets."""

    def build_subsets(tier_terms: Column) -> Column:
        return array(
            *[
                F.filter(tier_terms, partial(tier.holds, subset))
                for subset in range(tier.count)
            ]
        )

    by_subset = transform(array(F.filter("terms", tier.uses)), build_subsets)[0]
    return transform(
        by_subset,
        lambda terms: when(size(terms) > 0, F.hex(xxhash64(terms))).otherwise(""),
    )
