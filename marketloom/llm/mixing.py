"""Mix sources to target weights: full epochs first, then a quality-weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006): each document draws
an exponential key divided by its weight, and the smallest keys are selected. Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from marketloom.operators.joins import join_skewed
from marketloom.operators.keys import first_per_key
from marketloom.operators.sequences import with_prefix_sums
from marketloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_lookup,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(_WORD_PATTERN))).cast("bigint")


def letter_ratio(text: Column | str) -> Column:
    """Return the fraction of bytes that are letters or whitespace, a quality weight that is low for tables and junk."""
    return try_divide(
        octet_length(regexp_replace(text, r"[^\p{L}\s]+", "")), octet_length(text)
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` to the sources round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("is_null", isnull("source"))
    numbered = with_prefix_sums(sources, [], ["is_null", "source"], place=lit(1))
    return numbered.select(
        "source",
        lit(list(cycle))[(col("place") % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``repeats`` of each document so that every source reaches its share of a token budget.

    The budget is ``budget_share`` times the sum of all sizes, and ``weights`` has the columns ``source`` and
    ``weight``. Each ``target`` is capped at ``max_epochs`` times the ``source_size``, and the excess is redistributed
    by weight. ``size`` defaults to ``word_count`` and ``quality`` to ``letter_ratio``. Documents are never split, so
    a source's ``taken`` tokens are within half a document of its target. The mix is deterministic for a given seed.

    A null source is treated like any other. Sources without a positive weight get no tokens, and duplicate weight
    rows are summed. A null or negative size counts as 0, and documents without a positive quality are sampled last.
    Ties are broken by ascending ``doc_id``. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by
    ``doc_id``, keeping the largest size. Other columns are ignored, and empty input returns no rows.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "The budget can't be negative, and at least one epoch must be allowed"
        )
    size = greatest(
        (word_count("text") if size is None else size).cast("bigint"), lit(0)
    )
    quality = nanvl(
        (letter_ratio("text") if quality is None else quality).cast("double"), lit(0.0)
    )
    stats = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", "source", size.alias("size"), quality.alias("quality")
    )
    deduplicated = first_per_key(stats, ["doc_id"], desc("size"), "source", "quality")
    keyed = materialize(
        deduplicated.select(
            "doc_id", "source", "size", _sampling_key(seed).alias("key")
        )
    )

    targets = _compute_source_targets(keyed, weights, budget_share, max_epochs)
    with_offsets = with_prefix_sums(
        keyed, ["source"], ["key", "doc_id"], tokens_before=col("size")
    )
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    remainder = col("target") - epochs * col("source_size")
    is_sampled = col("tokens_before") + col("size") / 2 < remainder
    return (
        join_skewed(with_offsets, targets, ["source"])
        .withColumn("repeats", (epochs + is_sampled.cast("int")).cast("int"))
        .withColumn("taken", col("size") * col("repeats"))
        .select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, with all its columns, by the ``repeats`` that ``plan_mix`` gave its id."""
    repeats = materialize_lookup(plan.filter("repeats > 0").select("doc_id", "repeats"))
    packed = docs.select("doc_id", struct(docs["*"]).alias("row")).join(
        repeats, "doc_id"
    )
    return packed.select("row", explode(sequence(lit(1), "repeats"))).select("row.*")


def _sampling_key(seed: int) -> Column:
    # Hash the id instead of drawing a random number, so the key is stable across task retries.
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2.0**52
    return when(col("quality") > 0, -log(uniform) / col("quality")).otherwise(
        float("inf")
    )


def _compute_source_targets(
    docs: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target by water-filling: its weight times a common level, or its cap if that is lower.

    Sources reach their caps in order of cap-to-weight ratio. Each source yields a candidate level by assuming that
    all earlier sources are capped. No candidate is an overestimate and one is exact, so the level is their maximum.
    """
    weight = col("weight").cast("double")
    valid_weights = (
        weights.filter((weight > 0) & ~isnan(weight))
        .groupBy("source")
        .agg(F.sum(weight).alias("weight"))
    )
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, totals = materialize_with_metrics(
        join_skewed(sizes, valid_weights, ["source"], "left"),
        tokens=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    cap = (col("source_size") * max_epochs).cast("double")
    with_ratio = sources.filter("weight > 0").withColumn("room", cap / col("weight"))
    ordered = with_prefix_sums(
        with_ratio,
        [],
        ["room", "source"],
        limits_before=cap,
        weight_before=col("weight"),
    )
    tokens_left = (totals["tokens"] or 0) * budget_share - col("limits_before")
    level = ordered.agg(
        F.max(try_divide(tokens_left, (totals["weight"] or 0) - col("weight_before")))
    ).first()[0]
    target = least(cap, zeroifnull("weight") * (level or 0.0))
    return sources.select("source", "source_size", target.alias("target"))
