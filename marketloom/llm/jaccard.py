"""An exact Jaccard self-join on word shingles, using prefix filtering with set-relation skipping.

The two skipping techniques follow Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set
similarity join" (2017). Spark runs the join in five steps:

1. Count all shingles to define a global order, and pick one representative (leader) per group of identical sets.
2. Shuffle only each leader's prefix, and prune sets that share too few tokens with other sets of a compatible
   size. This eliminates most of a corpus without shuffling its full sets.
3. Assign each posting list to the cell of its smallest id. Near-duplicates share most lists, so a set is
   replicated to a few cells rather than once per token.
4. In oversized cells, merge *equivalent sets*, which differ only in tokens unique to each set.
5. Search each tile of each cell with ``_BlockIndex`` and ``_OverlapCounter``.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lag,
    lead,
    lit,
    log,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from marketloom.llm.clusters import (
    EDGE_SUMMARY_SCHEMA,
    group_exact_duplicates,
    label_clusters,
    map_tiles,
    build_pair_mask,
    summarise_edges,
)
from marketloom.llm.corpus import configure_arrow_batch_size
from marketloom.llm.shingles import (
    FIRST_COMMON_TOKEN,
    compute_frequency_classes,
    ordered_tokens,
)
from marketloom.operators.arrays import expand_ranges, list_parent_indices, to_lists
from marketloom.operators.joins import join_skewed
from marketloom.operators.keys import first_per_key
from marketloom.sources.scratch import materialize, materialize_lookup

# A set with more tokens than this counts as multiple sets towards the block size.
_TOKENS_PER_PLACE = 1024
_CELL_KEY = ("anchor", "band")
_NO_POSITION = np.iinfo(np.int64).max


def cluster_by_jaccard(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_sets: int = 768,
    counter_bits: int = 20,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per ``doc_id`` with ``n_shingles``, ``n_links`` (number of directly linked documents) and
    ``component_id`` (smallest ``doc_id`` in the connected component). There are no false negatives; shingles are
    compared by 56-bit hashes. ``block_sets`` bounds per-task memory and ``counter_bits`` bounds the shingle count
    table; neither affects the result.

    A ``text`` that is null or has no words has an empty set and no links, and a text shorter than ``width`` words
    is one shingle. Rows with a null ``doc_id`` are dropped. A duplicate ``doc_id`` counts once, with one of its
    texts chosen deterministically. Other columns are ignored. Empty input returns no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1"
        )
    configure_arrow_batch_size(docs.sparkSession)
    bounds = _JaccardBounds(threshold)
    texts = docs.select(col("doc_id").cast("bigint").alias("id"), "text")
    freq_classes = docs.sparkSession.sparkContext.broadcast(
        compute_frequency_classes(texts, width, counter_bits)
    )

    def to_sets(df: DataFrame, prefix_length: Callable[[int], int]) -> DataFrame:
        return df.mapInArrow(
            lambda batches: _describe_sets(
                batches, width, freq_classes.value, prefix_length
            ),
            "id bigint, digest binary, size bigint, tokens array<bigint>",
        )

    prefixes = materialize(to_sets(texts, bounds.head))
    members = group_exact_duplicates(prefixes.drop("tokens"))
    leaders = members.filter("id = leader AND size > 0").select(
        "id", "digest", "copies"
    )
    # Leader ids are unique, so heavily duplicated texts do not skew this join.
    leader_prefixes = first_per_key(
        prefixes.join(leaders, ["id", "digest"]), ["id", "digest"], "size"
    )
    candidates = materialize_lookup(
        leaders.join(_find_candidate_sets(leader_prefixes, bounds), "id")
    )

    full_sets = to_sets(texts.join(candidates, "id", "left_semi"), lambda size: size)
    sets = materialize(
        first_per_key(full_sets.join(candidates, ["id", "digest"]), ["id"], "size")
    )
    assignments = _assign_cells(sets, bounds)
    equivalents = _find_equivalent_sets(sets, assignments, bounds, block_sets)
    members = _merge_equivalent_sets(members, equivalents)
    leader_sets = _merge_equivalent_sets(
        sets.withColumn("leader", col("id")), equivalents
    ).filter("id = leader")
    summaries = map_tiles(
        assignments.join(leader_sets, "id"),
        _CELL_KEY,
        ceil(col("size") / _TOKENS_PER_PLACE),
        block_sets,
        lambda tile: _join_tile(tile, bounds),
        EDGE_SUMMARY_SCHEMA,
    )
    return label_clusters(members, summaries).select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each ``cluster_by_jaccard`` cluster, with all its columns.

    Documents with no words or a null ``doc_id`` are always kept, as are all rows that share a retained ``doc_id``.
    """
    duplicate_ids = (
        cluster_by_jaccard(docs, width, threshold)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    return docs.join(materialize_lookup(duplicate_ids), "doc_id", "left_anti").select(
        docs["*"]
    )


class _JaccardBounds:
    """Size, overlap and prefix bounds for a threshold, using integer arithmetic on scalars, arrays or columns."""

    def __init__(self, threshold: float):
        self.part, self.whole = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )

    @staticmethod
    def _divide_up(dividend, divisor: int):
        return (
            ceil(dividend / divisor)
            if isinstance(dividend, Column)
            else -(-dividend // divisor)
        )

    def smallest_partner(self, size):
        return self._divide_up(size * self.part, self.whole)

    def overlap(self, size, other_size):
        """Return the minimum number of tokens two sets must share to meet the threshold."""
        return self._divide_up((size + other_size) * self.part, self.part + self.whole)

    def probe_prefix(self, size):
        """Return the prefix length guaranteed to include the first token shared with any matching set."""
        return size - self.smallest_partner(size) + 1

    def index_prefix(self, size):
        """Return the prefix length guaranteed to include the first token shared with an equal-size or larger match."""
        return size - self.overlap(size, size) + 1

    def extension(self, size):
        """Return the number of tokens ``head`` adds to the probe prefix. Each raises the required overlap by one."""
        least = F.least if isinstance(size, Column) else min
        return least(
            self._divide_up(self.probe_prefix(size), 3), self.smallest_partner(size) - 1
        )

    def head(self, size):
        return self.probe_prefix(size) + self.extension(size)

    def band(self, size: Column) -> Column:
        """Return the size band. Each band is about twice as wide as the size range of a set's smaller matches."""
        return floor(log(size) / max(2 * math.log(self.whole / self.part), 0.05))


def _describe_sets(
    batches: Iterator[pa.RecordBatch],
    width: int,
    freq_classes: np.ndarray,
    prefix_length: Callable[[int], int],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sets = ordered_tokens(batch["text"], width, freq_classes)
        prefixes = [tokens[: prefix_length(len(tokens))] for tokens in sets]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "digest": pa.array(
                    [
                        xxh3_128_digest(tokens) if len(tokens) else None
                        for tokens in sets
                    ],
                    pa.binary(),
                ),
                "size": pa.array(map(len, sets), pa.int64()),
                "tokens": to_lists(np.concatenate(prefixes), list(map(len, prefixes))),
            }
        )


def _find_candidate_sets(prefixes: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Return the ids of sets with enough prefix tokens that also occur in the prefix of a size-compatible set."""
    size = col("size")
    # Assume common tokens are shared, to avoid shuffling a long posting list into a single task.
    is_common = col("token") >= FIRST_COMMON_TOKEN
    by_size = Window.partitionBy("token", when(is_common, col("id"))).orderBy("size")
    has_smaller = lag(size).over(by_size) >= bounds.smallest_partner(size)
    has_larger = size >= bounds.smallest_partner(lead(size).over(by_size))
    return (
        prefixes.select("id", "size", explode("tokens").alias("token"))
        .withColumn("shared", is_common | has_smaller | has_larger)
        .filter("shared")
        .groupBy("id", "size")
        .count()
        .filter(col("count") > bounds.extension(bounds.smallest_partner(size)))
        .select("id")
    )


def _assign_cells(sets: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Return one row per set and cell, with the ``positions`` of the tokens whose posting lists are in that cell.

    There is one posting list per token and size band. A set is indexed in its own band (flagged ``at_home``)
    and also probes the bands that may contain smaller matches.
    """
    size = col("size")
    prefix = F.slice("tokens", 1, bounds.probe_prefix(size).cast("int"))
    entries = (
        sets.select("id", "size", posexplode(prefix).alias("position", "token"))
        .withColumn(
            "band",
            explode(
                sequence(bounds.band(bounds.smallest_partner(size)), bounds.band(size))
            ),
        )
        .withColumn("at_home", col("band") == bounds.band(size))
    )
    is_indexed = col("at_home") & (col("position") < bounds.index_prefix(size))
    posting_lists = (
        entries.groupBy("token", "band")
        .agg(
            F.min("id").alias("anchor"),
            (bool_or(is_indexed) & (count("*") > 1)).alias("has_pairs"),
        )
        .filter("has_pairs")
    )
    grouped_entries = join_skewed(entries, posting_lists, ["token", "band"]).groupBy(
        "id", *_CELL_KEY, "at_home"
    )
    return materialize(grouped_entries.agg(collect_list("position").alias("positions")))


def _find_equivalent_sets(
    sets: DataFrame, assignments: DataFrame, bounds: _JaccardBounds, block_sets: int
) -> DataFrame:
    """Map equivalent sets in oversized cells to their smallest id (``first_twin``) and total count (``twin_copies``).

    Equivalent sets meet the threshold, have the same size and differ only in tokens unique to each, e.g. one template
    with different serial numbers. They have the same overlap with every other set, so can be treated as duplicates.
    """
    hot_cells = (
        assignments.groupBy(*_CELL_KEY).count().filter(col("count") > block_sets)
    )
    hot_sets = sets.join(
        materialize_lookup(
            join_skewed(assignments, hot_cells, _CELL_KEY).select("id").distinct()
        ),
        "id",
    )
    # Assume common tokens are shared. This can miss equivalent sets but never produces false positives.
    rare_token = explode(
        F.filter("tokens", lambda token: token < FIRST_COMMON_TOKEN)
    ).alias("token")
    unique_tokens = (
        sets.select("id", rare_token)
        .join(
            materialize_lookup(hot_sets.select(rare_token).distinct()),
            "token",
            "left_semi",
        )
        .groupBy("token")
        .agg(F.min("id").alias("id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("id")
        .agg(collect_list("token").alias("private"))
    )
    digest = struct(*[xxhash64(lit(salt), "shared") for salt in (1, 2)])
    candidates = materialize(
        hot_sets.join(unique_tokens, "id")
        .withColumn("shared", array_except("tokens", "private"))
        .filter(
            col("size") - F.size("private") >= bounds.overlap(col("size"), col("size"))
        )
        .select("id", "size", "copies", digest.alias("shared"))
    )
    grouped_candidates = candidates.groupBy("shared", "size")
    groups = grouped_candidates.agg(
        F.min("id").alias("first_twin"), F.sum("copies").alias("twin_copies")
    )
    equivalents = join_skewed(candidates, groups, ["shared", "size"]).filter(
        "twin_copies > copies"
    )
    return materialize_lookup(
        equivalents.select(col("id").alias("leader"), "first_twin", "twin_copies")
    )


def _merge_equivalent_sets(df: DataFrame, equivalents: DataFrame) -> DataFrame:
    merged_columns = {
        "leader": coalesce("first_twin", "leader"),
        "copies": coalesce("twin_copies", "copies"),
    }
    return (
        join_skewed(df, equivalents, ["leader"], "left")
        .withColumns(merged_columns)
        .select(*df.columns)
    )


def _join_tile(tile: pa.Table, bounds: _JaccardBounds) -> pa.Table:
    tile = tile.sort_by([("size", "ascending"), ("id", "ascending")])
    sizes = tile["size"].to_numpy()
    sets = np.split(pc.list_flatten(tile["tokens"]).to_numpy(), np.cumsum(sizes)[:-1])
    index = _BlockIndex(tile, bounds)
    overlap_counter = _OverlapCounter(sets)
    pair_mask = build_pair_mask(tile)
    for row in np.flatnonzero(pair_mask.any(axis=1)):
        first_hits = index.first_hits(row)
        pair_mask[row] &= first_hits < _NO_POSITION
        if pair_mask[row].any():
            # A pair appears in every cell with a shared posting list. Count it only in its first shared token's cell.
            outside_cell = np.ones(bounds.probe_prefix(sizes[row]), bool)
            outside_cell[index.positions_of(row)] = False
            pair_mask[row] &= first_hits < overlap_counter.first_shared(
                row, np.flatnonzero(outside_cell)
            )
        if pair_mask[row].any():
            pair_mask[row] &= overlap_counter.of(row) >= bounds.overlap(
                sizes[row], sizes
            )
    return summarise_edges(tile, pair_mask)


class _BlockIndex:
    """A cell's inverted index, with each posting list split into blocks by set size and sorted by token position.

    The later the first shared token occurs in a set, the smaller the maximum overlap. A probe therefore scans a
    block only up to the last position that could still meet the threshold, and skips the rest.
    """

    def __init__(self, tile: pa.Table, bounds: _JaccardBounds):
        self.bounds = bounds
        self.sizes = sizes = tile["size"].to_numpy()
        self.stride = sizes.max() + 1
        rows = list_parent_indices(tile["positions"])
        self.positions = pc.list_flatten(tile["positions"]).to_numpy().astype(np.int64)
        self.first_probe = np.searchsorted(rows, np.arange(len(sizes) + 1))
        tokens = pc.list_flatten(tile["tokens"]).to_numpy()[
            (np.cumsum(sizes) - sizes)[rows] + self.positions
        ]
        self.lists = np.unique(tokens, return_inverse=True)[1] * self.stride

        is_indexed = tile["at_home"].to_numpy()[rows] & (
            self.positions < bounds.index_prefix(sizes[rows])
        )
        self.block_keys, blocks = np.unique(
            (self.lists + sizes[rows])[is_indexed], return_inverse=True
        )
        entry_keys = blocks * self.stride + self.positions[is_indexed]
        order = np.argsort(entry_keys)
        self.entry_keys = entry_keys[order]
        self.entry_rows = rows[is_indexed][order]

    def positions_of(self, row: int) -> np.ndarray:
        return self.positions[self.first_probe[row] : self.first_probe[row + 1]]

    def first_hits(self, row: int) -> np.ndarray:
        """For each set no larger than set ``row``, return the first probe position in ``row`` that matches it."""
        size = self.sizes[row]
        positions = self.positions_of(row)
        list_keys = self.lists[self.first_probe[row] : self.first_probe[row + 1]]
        blocks, probes = expand_ranges(
            np.searchsorted(
                self.block_keys, list_keys + self.bounds.smallest_partner(size)
            ),
            np.searchsorted(self.block_keys, list_keys + size, "right"),
        )
        block_sizes = self.block_keys[blocks] % self.stride
        min_overlap = self.bounds.overlap(size, block_sizes)
        max_position = np.where(
            size - positions[probes] >= min_overlap, block_sizes - min_overlap, -1
        )
        entries, range_indices = expand_ranges(
            np.searchsorted(self.entry_keys, blocks * self.stride),
            np.searchsorted(
                self.entry_keys, blocks * self.stride + max_position, "right"
            ),
        )
        return _min_position_per_row(
            self.entry_rows[entries], positions[probes][range_indices], len(self.sizes)
        )


class _OverlapCounter:
    """Counts the tokens that one set shares with each of the others.

    If a similar set's overlaps are cached, the counts are derived incrementally from the added and removed
    tokens. Within a group of near-duplicates, only the first set is counted from scratch.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(tokens) for tokens in sets])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self.tokens, self.holders = (
            tokens[order],
            np.repeat(np.arange(len(sets)), self.sizes)[order],
        )
        self.known: dict[int, np.ndarray] = {}
        self.nearest = np.full(len(sets), -1)
        self.distance = self.sizes.copy()

    def of(self, row: int) -> np.ndarray:
        tokens = self.sets[row]
        nearest = self.nearest[row]
        if nearest < 0:
            overlaps = self._count_holders(tokens)
        else:
            added = np.setdiff1d(tokens, self.sets[nearest], assume_unique=True)
            removed = np.setdiff1d(self.sets[nearest], tokens, assume_unique=True)
            overlaps = (
                self.known[nearest]
                + self._count_holders(added)
                - self._count_holders(removed)
            )
        self.known[row] = overlaps
        distance = self.sizes + len(tokens) - 2 * overlaps
        self.nearest[distance < self.distance] = row
        self.distance = np.minimum(distance, self.distance)
        return overlaps

    def first_shared(self, row: int, positions: np.ndarray) -> np.ndarray:
        """For each set, return the smallest of the ``positions`` in set ``row`` whose token it also contains."""
        matching_rows, token_indices = self._find_holders(self.sets[row][positions])
        return _min_position_per_row(
            matching_rows, positions[token_indices], len(self.sets)
        )

    def _find_holders(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hits, token_indices = expand_ranges(
            self.tokens.searchsorted(tokens), self.tokens.searchsorted(tokens, "right")
        )
        return self.holders[hits], token_indices

    def _count_holders(self, tokens: np.ndarray) -> np.ndarray:
        return np.bincount(self._find_holders(tokens)[0], minlength=len(self.sets))


def _min_position_per_row(
    rows: np.ndarray, positions: np.ndarray, row_count: int
) -> np.ndarray:
    min_positions = np.full(row_count, _NO_POSITION)
    np.minimum.at(min_positions, rows, positions)
    return min_positions
