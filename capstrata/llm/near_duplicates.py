"""Near-duplicate detection by Jaccard similarity of word shingles, using bottom-k sketches.

1. Hash each document's shingles with a single hash function and take the ``k`` smallest values as its sketch.
   Documents with identical shingle sets are linked immediately and deduplicated before the next steps.
2. Build an inverted list for each sketch value, subdivided by the next value in the set. Similar
   documents share most of their lists, so each only needs to be joined on its rarest ones. This
   stops boilerplate and common phrases from making unrelated documents candidates.
3. Group overlapping lists into *cells*. Within a cell, estimate each pair's similarity from the
   union of its sketches, then verify the remaining candidates against their full shingle sets.
4. Emit only enough edges per cell to preserve connectivity, never all pairs. Large cells are split
   into blocks, each compared with the cell's most representative member, its *hub*.
5. If documents remain unconnected, as with pages from one template, subdivide the cell by its
   members' rarest shingles, which loses no edges. Pairwise block comparison is only needed where
   even those shingles are widely shared.

Every edge is verified exactly. A pair right at the threshold is missed with probability about ``MAX_MISS_PROBABILITY``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from capstrata.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    combine_hashes,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_run_starts,
)
from capstrata.llm.salting import salted_join
from capstrata.llm.tasks import (
    Columns,
    map_partitions,
    map_slices,
    slice_batches,
    select_text_columns,
)
from capstrata.llm.words import WordBatch
from capstrata.operators.components import find_connected_components
from capstrata.operators.groups import with_group_aggregates
from capstrata.operators.ordering import first_row_per_group
from capstrata.operators.runs import materialize_join_side
from capstrata.scratch import materialize, result_only

MAX_MISS_PROBABILITY = 1e-9

_EDGES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria, plus sketch, block and salt sizes. Those sizes do not affect the result."""

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    block_docs: int = 512
    block_shingles: int = 500_000
    salt_docs: int = 10_000


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept`` (whether ``doc_id`` equals ``component_id``).

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a
    shingle forms a single shingle; a text that is null or has no words matches nothing. Rows that
    share an id count as one document, with the edges of all their texts. Rows with a null id are
    excluded from matching: they have no component and are kept.
    """
    if (
        not 0.5 < similarity.threshold <= 1
        or _min_shared_lists(similarity.sketch_size, similarity.threshold) < 1
    ):
        raise ValueError(
            "the threshold must lie above 0.5, and lower thresholds need larger sketches"
        )
    return result_only(
        docs.sparkSession,
        lambda: _assign_components(select_text_columns(docs), similarity),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    Ties on id are broken by text in ascending order. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, similarity)
    id_stats = groups.groupBy("doc_id").agg(
        count("*").alias("rows"), F.min("kept").alias("kept")
    )
    duplicate_ids = materialize_join_side(
        id_stats.filter(col("doc_id").isNotNull() & (~col("kept") | (col("rows") > 1)))
    )
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    deduplicated = packed.join(duplicate_ids, "doc_id", "left_anti")
    if not duplicate_ids.filter("kept").isEmpty():
        tied_rows = packed.join(duplicate_ids.filter("kept"), "doc_id", "left_semi")
        deduplicated = deduplicated.unionByName(
            first_row_per_group(tied_rows, ["doc_id"], [col("text")])
        )
    return deduplicated.select("row.*")


def _assign_components(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    schema = "doc_id long, n_shingles long, fingerprint binary, lists array<long>"
    sketches = materialize(
        map_slices(texts, lambda batch: _compute_sketches(batch, similarity), schema)
    )
    eligible = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    min_id = F.min("doc_id").alias("b")
    exact_matches = with_group_aggregates(
        eligible.select("doc_id", "fingerprint"), "fingerprint", "doc_id", min_id
    )
    distinct_sets = materialize(
        first_row_per_group(eligible, ["fingerprint"], [col("doc_id")]).drop(
            "fingerprint"
        )
    )
    members = _assign_cells(_select_rarest_lists(distinct_sets, similarity), similarity)
    edges = _find_verified_edges(
        members, _compute_member_shingles(texts, members, similarity), similarity
    )
    roots = find_connected_components(
        _contract_edges(
            edges.unionByName(exact_matches.select(col("doc_id").alias("a"), "b"))
        )
    )
    component = coalesce("root", "doc_id")
    return sketches.join(roots, col("doc_id") == col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        col("doc_id").eqNullSafe(component).alias("kept"),
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = WordBatch(texts, lower=True)
    hashes = words.hashes()
    shingles, counts = words.grams(hashes, shingle_words)
    shingle_sets = np.split(shingles, np.cumsum(counts)[:-1])
    for i in np.flatnonzero((counts == 0) & (words.counts > 0)):
        shingle_sets[i] = combine_hashes(
            hashes[words.offsets[i] : words.offsets[i + 1]], 1
        )
    for values in shingle_sets:
        values.sort()
    return [
        np.append(values[:1], values[1:][values[1:] != values[:-1]])
        for values in shingle_sets
    ]


def _compute_sketches(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    shingle_sets = _build_shingle_sets(batch["text"], similarity.shingle_words)
    sizes = np.array([len(values) for values in shingle_sets])
    values = np.concatenate(shingle_sets)
    offsets = lengths_to_offsets(sizes)
    next_values = np.roll(values, -1)
    next_values[offsets[1:][sizes > 0] - 1] = 0
    sketch_sizes = np.minimum(sizes, similarity.sketch_size)
    sketch_indices = concat_ranges(offsets[:-1], sketch_sizes)
    fingerprints = np.column_stack(
        [row_sums(values, offsets), row_sums(splitmix64(values), offsets)]
    )
    list_keys = combine_hashes(
        [values[sketch_indices], next_values[sketch_indices]], len(sketch_indices)
    )
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sizes,
        "fingerprint": to_binary_array(
            fingerprints.tobytes(), 16 * np.arange(len(shingle_sets) + 1)
        ),
        "lists": to_list_array(list_keys.view(np.int64), sketch_sizes),
    }


def _lower_tail_cutoff(probabilities: np.ndarray) -> int:
    """Return the largest count ``n`` such that ``P(X < n) <= MAX_MISS_PROBABILITY``."""
    return int(np.searchsorted(np.cumsum(probabilities), MAX_MISS_PROBABILITY, "right"))


def _min_shared_lists(k: int, threshold: float) -> int:
    """Return a high-probability lower bound on the number of lists shared by two large sets at the threshold.

    Each of the ``k + 1`` smallest values in their union is in both sets with probability
    ``threshold``, and each pair of consecutive shared values gives one shared list.
    """
    p_last_shared = np.zeros(k + 1)
    p_last_unshared = np.zeros(k + 1)
    p_last_shared[0], p_last_unshared[0] = threshold, 1 - threshold
    for _ in range(k):
        p_total = p_last_shared + p_last_unshared
        p_last_shared = threshold * (np.roll(p_last_shared, 1) + p_last_unshared)
        p_last_unshared = (1 - threshold) * p_total
    return _lower_tail_cutoff(p_last_shared + p_last_unshared)


def _min_shared_lists_for_size(size: Column, similarity: SimilarityConfig) -> Column:
    """Return a lower bound on the number of lists a set of ``size`` shares with any near duplicate.

    Each value that is in only one of the two sets eliminates at most two shared lists.
    """
    k = similarity.sketch_size
    t = similarity.threshold
    small_union_bound = (2 * t - 1) * size
    large_union_bound = greatest(
        lit(_min_shared_lists(k, t)), k - 2 * (1 - t) / t * size
    )
    return greatest(floor(least(small_union_bound, large_union_bound)), lit(1)).cast(
        "int"
    )


def _select_rarest_lists(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select enough of each document's rarest ``lists`` to share at least one with every near duplicate.

    If two documents share ``n`` lists, the rarest of those is not among the ``n - 1`` longest lists
    of either, which can therefore be pruned. The ``home`` cell is the smallest id in any remaining
    list, and ``typicality`` is the total length of the document's shared lists.
    """
    postings = sketches.select("doc_id", "n_shingles", explode("lists").alias("list"))
    list_stats = postings.groupBy("list").agg(
        count("*").alias("length"), F.min("doc_id").alias("leader")
    )
    list_stats = materialize(list_stats.filter("length > 1"))
    candidates = (
        salted_join(
            postings, list_stats, "list", list_stats, "doc_id", similarity.salt_docs
        )
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("length", "list", "leader"))).alias("lists"),
            F.min(_min_shared_lists_for_size(col("n_shingles"), similarity)).alias(
                "in_common"
            ),
            F.max("n_shingles").alias("n_shingles"),
            F.sum("length").alias("typicality"),
        )
        .filter(F.size("lists") >= col("in_common"))
    )
    rarest = F.slice("lists", 1, F.size("lists") - col("in_common") + 1)
    home_cell = array_min(rarest["leader"]).alias("home")
    return materialize(
        candidates.select(
            "doc_id",
            "n_shingles",
            "typicality",
            rarest["list"].alias("lists"),
            home_cell,
        )
    )


def _assign_cells(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (cell, doc_id) rows such that any two documents in the same list share at least one cell.

    Near duplicates share dozens of lists. To avoid comparing them once per list, each document is
    assigned to its home cell and to the lower-numbered home cells of other documents in its lists.
    Each row also has its ``load`` as a fraction of a block, and its cell's ``hub`` and number of ``blocks``.
    """
    postings = documents.withColumn("list", explode("lists"))
    load = greatest(
        col("n_shingles") / similarity.block_shingles, lit(1 / similarity.block_docs)
    )
    home_cells = postings.select("list", col("home").alias("cell")).distinct()
    list_lengths = postings.groupBy("list").agg(count("*").alias("length"))
    members = materialize(
        salted_join(
            postings.drop("lists"),
            home_cells,
            "list",
            list_lengths,
            "doc_id",
            similarity.salt_docs,
        )
        .filter("cell <= home")
        .select("cell", "doc_id", load.alias("load"), "typicality")
        .distinct()
    )
    cells = with_group_aggregates(
        members,
        "cell",
        "doc_id",
        count("*").alias("size"),
        max_by("doc_id", struct("typicality", "doc_id")).alias("hub"),
        ceil(F.sum("load")).alias("blocks"),
    )
    return materialize(cells.filter("size > 1").drop("size", "typicality"))


def _compute_member_shingles(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members' distinct ``shingles`` sets, partitioned by id. Each task deduplicates before the shuffle."""

    def compute_distinct_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        seen = set()
        for batch in slice_batches(batches):
            shingle_sets = _build_shingle_sets(batch["text"], similarity.shingle_words)
            rows = {
                (doc_id, values.tobytes())
                for doc_id, values in zip(batch["doc_id"].to_pylist(), shingle_sets)
            }
            new_rows = [
                row for row in rows if row[1] and (row[0], hash(row[1])) not in seen
            ]
            seen.update((doc_id, hash(shingles)) for doc_id, shingles in new_rows)
            yield {
                "doc_id": [row[0] for row in new_rows],
                "shingles": [row[1] for row in new_rows],
            }

    member_ids = materialize_join_side(members.select("doc_id").distinct())
    shingle_sets = map_partitions(
        texts.join(member_ids, "doc_id", "left_semi"),
        compute_distinct_sets,
        "doc_id long, shingles binary",
    )
    return shingle_sets.repartition("doc_id").distinct()


def _find_verified_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    may_divide: bool = True,
) -> DataFrame:
    """Return edges (a, b) that connect two members of a cell if and only if a chain of near duplicates does."""
    is_hub = col("doc_id") == col("hub")
    assigned_blocks = when(is_hub, sequence(lit(0), col("blocks") - 1)).otherwise(
        array(_assign_block("blocks"))
    )
    tiles = members.join(shingle_sets, "doc_id").withColumns(
        {"tile": explode(assigned_blocks), "with_hub": is_hub}
    )
    components = _compared(tiles, similarity).withColumn(
        "shingles", when(col("blocks") > 1, col("shingles"))
    )
    components = materialize(
        components.withColumn("with_hub", col("root") == col("hub"))
    )
    unresolved_cells = components.filter("blocks > 1 AND NOT with_hub").select("cell")
    if unresolved_cells.isEmpty():
        return _build_root_edges(components)
    unresolved = components.join(
        materialize_join_side(unresolved_cells.distinct()), "cell", "left_semi"
    )
    if not may_divide:
        return _build_root_edges(components).union(
            _build_root_edges(_compared(_build_block_pairs(unresolved), similarity))
        )
    subcells = _assign_cells(
        _select_rarest_shingles(unresolved, similarity), similarity
    )
    subcell_sets = (
        unresolved.select("doc_id", "shingles")
        .join(subcells, "doc_id", "left_semi")
        .distinct()
    )
    return _build_root_edges(components).union(
        _find_verified_edges(subcells, subcell_sets, similarity, may_divide=False)
    )


def _build_root_edges(components: DataFrame) -> DataFrame:
    return components.select(col("doc_id").alias("a"), col("root").alias("b"))


def _assign_block(blocks: str) -> Column:
    return pmod(xxhash64("doc_id"), col(blocks))


def _compared(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _find_tile_components(tile, similarity) for tile in _iter_tiles(batches)
        )

    tiles = (
        rows.withColumn("tile", xxhash64("cell", "tile"))
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    schema = "cell long, doc_id long, load double, hub long, blocks long, shingles binary, root long"
    return map_partitions(tiles, find_components, schema)


def _select_rarest_shingles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select each document's rarest shingles with an exact prefix filter (Xiao et al., 2008).

    Like ``_select_rarest_lists``, but with one list per cell and shingle. Each set is sorted by
    shingle frequency within its cell. Two sets have no overlap before their rarest shared shingle,
    so both suffixes starting at that shingle must be long enough to reach the threshold.
    """
    numerator, denominator = Fraction(str(similarity.threshold)).as_integer_ratio()
    size = col("n_shingles")
    suffix_length = col("n_shingles") - col("place")

    def can_reach_threshold(other_size: Column) -> Column:
        return (numerator + denominator) * suffix_length >= numerator * (
            size + other_size
        )

    def compute_list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["shingles"])
            sizes = np.diff(offsets) // 8
            list_keys = np.frombuffer(data, np.uint64) ^ splitmix64(
                batch["cell"].to_numpy()
            ).repeat(sizes)
            yield {
                **{name: batch[name] for name in group_cols},
                "lists": to_list_array(list_keys.view(np.int64), sizes),
            }

    group_cols = ["doc_id", "with_hub", "set"]
    keyed = members.withColumn("set", xxhash64("cell", "shingles"))
    shingle_sets = map_partitions(
        keyed,
        compute_list_keys,
        "doc_id long, with_hub boolean, set long, lists array<long>",
    )
    postings = shingle_sets.select(*group_cols, explode("lists").alias("list"))
    with_lengths = with_group_aggregates(
        postings, "list", "doc_id", count("*").alias("length")
    )
    sorted_sets = with_lengths.groupBy(group_cols).agg(
        count("*").alias("n_shingles"),
        sort_array(collect_list(struct("length", "list"))).alias("lists"),
    )
    ranked = sorted_sets.select(
        "doc_id", "with_hub", "n_shingles", posexplode("lists").alias("place", "entry")
    )
    prefixes = ranked.filter(
        (col("entry.length") > 1) & (denominator * suffix_length >= numerator * size)
    )
    prefixes = materialize(prefixes.withColumn("list", col("entry.list")).drop("entry"))
    # The smaller set of a near-duplicate pair also passes the suffix check against a set of its own size.
    min_size = F.min(when(can_reach_threshold(size), size)).alias("smallest")
    with_min_size = with_group_aggregates(prefixes, "list", "doc_id", min_size)
    candidates = materialize(with_min_size.filter(can_reach_threshold(col("smallest"))))
    list_aggs = [
        count("*").alias("length"),
        F.min("doc_id").alias("leader"),
        bool_and("with_hub").alias("connected"),
    ]
    shared = with_group_aggregates(candidates, "list", "doc_id", *list_aggs).filter(
        "length > 1 AND NOT connected"
    )
    return materialize(
        shared.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles"),
            F.sum("length").alias("typicality"),
            collect_set("list").alias("lists"),
            F.min("leader").alias("home"),
        )
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Pair blocks into tiles so that each member not connected to its cell's hub is compared with all others."""
    n_unconnected_blocks, n_connected_blocks = (
        ceil(F.sum(when(col("with_hub") == flag, col("load"))))
        for flag in (False, True)
    )
    with_counts = with_group_aggregates(
        members,
        "cell",
        "doc_id",
        n_unconnected_blocks.alias("apart"),
        n_connected_blocks.alias("joined"),
    )
    # Blocks not connected to the hub are numbered first. Connected blocks need no comparison with each other.
    block = when(col("with_hub"), col("apart") + _assign_block("joined")).otherwise(
        _assign_block("apart")
    )
    n_partners = col("apart") + when(col("with_hub"), 0).otherwise(col("joined"))
    block_pairs = with_counts.withColumns(
        {"block": block, "partner": explode(sequence(lit(0), n_partners - 1))}
    )
    return block_pairs.filter("block != partner").withColumn(
        "tile", sort_array(array("block", "partner"))
    )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per tile from a partition sorted by tile."""
    parts: list[pa.RecordBatch] = []
    for batch in batches:
        for start, stop in pairwise(
            [*find_run_starts(batch["tile"].to_numpy()), len(batch)]
        ):
            if parts and parts[0]["tile"][0] != batch["tile"][start]:
                yield pa.concat_batches(parts)
                parts = []
            parts.append(batch[start:stop])
    if parts:
        yield pa.concat_batches(parts)


def _find_tile_components(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Columns:
    """Add each member's component ``root`` within a tile. Members connected to the hub have it as their root.

    Uses breadth-first search, comparing each member only with unvisited members.
    """
    visited = np.array(tile["with_hub"])
    comparator = _ShingleSetComparator(tile["shingles"], similarity)
    roots = np.where(visited, tile["hub"], tile["doc_id"])
    frontier = np.flatnonzero(visited).tolist()
    while len(unvisited := np.flatnonzero(~visited)):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        member = frontier.pop()
        matches = comparator.near_copies(member, unvisited)
        visited[member] = visited[matches] = True
        roots[matches] = roots[member]
        frontier += matches.tolist()
    return {**dict(zip(tile.column_names, tile.columns, strict=True)), "root": roots}


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each task's edges into star graphs rooted at their smallest ids, preserving the components.

    This shortens paths, so the connected components search needs fewer iterations.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        endpoints = np.concatenate(
            [
                np.zeros((0, 2), np.int64),
                *(np.column_stack(batch.columns) for batch in batches),
            ]
        )
        ids, endpoints = np.unique(endpoints, return_inverse=True)
        parents = np.arange(len(ids))
        while len(
            endpoints := endpoints[parents[endpoints[:, 0]] != parents[endpoints[:, 1]]]
        ):
            np.minimum.at(
                parents, parents[endpoints].max(axis=1), parents[endpoints].min(axis=1)
            )
            while (parents != parents[parents]).any():
                parents = parents[parents]
        yield {"a": ids, "b": ids[parents]}

    materialized = materialize(edges.filter("a != b"))
    return map_partitions(
        materialized.repartition(materialized.count() // _EDGES_PER_TASK + 1),
        contract_partition,
        "a long, b long",
    )


class _ShingleSetComparator:
    """One-to-many comparison of sorted shingle sets, with hashes replaced by their dense ranks."""

    def __init__(self, shingles: pa.Array, similarity: SimilarityConfig):
        data, offsets = flatten_bytes(shingles)
        unique_hashes, self.values = np.unique(
            np.frombuffer(data, np.uint64), return_inverse=True
        )
        self.starts = offsets[:-1] // 8
        self.sizes = np.diff(offsets) // 8
        self.threshold = Fraction(str(similarity.threshold))
        self.marked = np.zeros(len(unique_hashes) + 1, bool)
        k = similarity.sketch_size
        t = similarity.threshold
        sketch_sizes = np.minimum(self.sizes, k)
        self.sketches = np.full((len(sketch_sizes), k), len(unique_hashes))
        self.sketches[np.arange(k) < sketch_sizes[:, None]] = self.values[
            concat_ranges(self.starts, sketch_sizes)
        ]
        self.ceilings = np.where(
            self.sizes > k, self.sketches[:, -1], len(unique_hashes) - 1
        )
        # Hoeffding's inequality gives a high-probability lower bound on the overlap in a sample of the union.
        sample_sizes = np.arange(2 * k + 1)
        self.least_shared = t * sample_sizes - np.sqrt(
            sample_sizes * math.log(1 / MAX_MISS_PROBABILITY) / 2
        )

    def near_copies(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity with ``member`` is at least the threshold."""
        size, (numerator, denominator) = (
            self.sizes[member],
            self.threshold.as_integer_ratio(),
        )
        sizes = self.sizes[candidates]
        candidates = candidates[
            denominator * np.minimum(sizes, size) >= numerator * np.maximum(sizes, size)
        ]
        if not len(candidates):
            return candidates
        member_values = self.values[self.starts[member] : self.starts[member] + size]
        self.marked[member_values] = True
        candidates = candidates[self._plausible(member, candidates)]
        sizes = self.sizes[candidates]
        overlap = row_sums(
            self.marked[self.values[concat_ranges(self.starts[candidates], sizes)]],
            lengths_to_offsets(sizes),
        )
        self.marked[member_values] = False
        return candidates[denominator * overlap >= numerator * (size + sizes - overlap)]

    def _plausible(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates that the sketch estimate does not rule out.

        Up to the smaller of their upper bounds (``ceilings``), two sketches combine into a sketch of the union.
        """
        sketches = self.sketches[candidates]
        upper_bounds = np.minimum(self.ceilings[candidates], self.ceilings[member])
        in_sample = sketches <= upper_bounds[:, None]
        overlap = (self.marked[sketches] & in_sample).sum(axis=1)
        union_sizes = (
            in_sample.sum(axis=1)
            + np.searchsorted(self.sketches[member], upper_bounds, "right")
            - overlap
        )
        return overlap >= self.least_shared[union_sizes]
