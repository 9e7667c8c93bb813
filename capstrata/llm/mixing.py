"""Mix possibly overlapping sources to target weights with minimal repetition.

Documents with the same set of sources (their membership *pattern*) are interchangeable, so the corpus
is aggregated to one size per pattern. A minimum-cost flow allocates these sizes to the source quotas,
with each additional pass over a pattern costing more than the last. The flow is then converted to
cutoffs in a seeded ordering of each pattern's documents, so each row's copy count is computed independently.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    format_string,
    get,
    lit,
    regexp_substr,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from capstrata.llm.tasks import create_local_df
from capstrata.operators.ordering import with_running_totals
from capstrata.scratch import materialize, scratch_space

Source = str | None
Pattern = tuple[Source, ...]

# Limit the problem size, since the flow is solved on the driver and the result is broadcast.
MAX_MEMBERSHIPS = 100_000
_COST_STEPS_PER_PASS = 8
_LAST_PASS_SCHEMA = "last_pass long, capacity long"
_NO_CUTOFF = (float("-inf"), 0.0)


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weight_fn: Callable[[Sequence[Source]], Sequence[float]],
    total: int | None = None,
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document. Returns ``row``, a struct of its columns, with:

    - ``size`` and ``taken``: the document's size and the amount sampled, including repeats. Only a
      document at a source's cutoff is partially sampled, so the targets are met exactly;
    - ``copies``: the sampled amount rounded to whole documents, from 0 to ``max_passes``;
    - ``shares``: for each of its sources, a struct of ``source``, ``source_size``, ``target``, and
      the ``taken`` and ``copies`` that count towards that target.

    ``sources`` is an array of names. A null name is treated as a regular source and is the default
    for a null or empty array. ``weight_fn`` receives the sorted names (null last) and returns their
    weights. ``total`` defaults to the corpus size. Each target is capped at ``max_passes`` times the
    source's size, and the excess is redistributed by weight. A source misses its target only if
    overlapping sources exhaust their shared documents. A null size counts as 0, and zero-size documents
    are never sampled; all others are eligible regardless of length. Rows with the same id, sources
    and size get the same result. Output is deterministic for a given ``seed`` and independent of row order.
    """
    spark = docs.sparkSession
    pattern_col = when(
        F.size(sources) > 0, array_sort(array_distinct(sources))
    ).otherwise(array(lit(None)))
    sized_df = docs.select(
        struct("*").alias("row"),
        pattern_col.cast("array<string>").alias("pattern"),
        coalesce(size, lit(0)).cast("long").alias("size"),
        xxhash64("doc_id", lit(seed)).alias("draw"),
    )
    with scratch_space(spark):
        metadata_df = materialize(sized_df.drop("row"))
        capacities = _collect_pattern_sizes(metadata_df)
        source_sizes: dict[Source, int] = defaultdict(int)
        for pattern, capacity in capacities.items():
            for source in pattern:
                source_sizes[source] += capacity
        names = sorted(source_sizes, key=_nulls_last_key)
        weights = dict(zip(names, weight_fn(names), strict=True))
        target_total = sum(capacities.values()) if total is None else total
        targets = allocate_capped_targets(
            weights,
            {name: max_passes * source_sizes[name] for name in names},
            target_total,
        )
        flows = solve_min_cost_flow(
            capacities,
            {name: round(target) for name, target in targets.items()},
            max_passes,
        )
        # Split each pattern's passes into one contiguous segment per source, ending at (full passes, remainder).
        segment_ends = {
            pattern: [
                divmod(end, capacity or 1)
                for end in accumulate(flows[pattern].values())
            ]
            for pattern, capacity in capacities.items()
        }
        last_passes = {
            pattern: (ends[-1][1], capacities[pattern])
            for pattern, ends in segment_ends.items()
        }
        cutoffs = _find_cutoffs(metadata_df, segment_ends, last_passes)

    plan_rows = [
        (
            pattern,
            *last_passes[pattern],
            [
                (
                    source,
                    source_sizes[source],
                    float(targets[source]),
                    passes,
                    *cutoffs.get((pattern, remainder), _NO_CUTOFF),
                )
                for source, (passes, remainder) in zip(pattern, ends, strict=True)
            ],
        )
        for pattern, ends in segment_ends.items()
    ]
    segment_type = "struct<source: string, source_size: long, target: double, passes: int, cut: double, part: double>"
    plan_df = create_local_df(
        spark,
        plan_rows,
        f"pattern array<string>, {_LAST_PASS_SCHEMA}, stretches array<{segment_type}>",
    )

    def compute_cumulative_amount(segment: Column, unit: Column) -> Column:
        """Return the rounded amount of a document sampled through the end of ``segment``, at ``unit`` per copy."""
        last_pass_fraction = when(_sampling_priority() < segment["cut"], 1.0).when(
            _sampling_priority() == segment["cut"], segment["part"]
        )
        amount = unit * segment["passes"] + floor(
            unit * coalesce(last_pass_fraction, lit(0)) + 0.5
        )
        return coalesce(when(col("size") > 0, amount), lit(0))

    def build_amount_cols(segment: Column, prev_segment: Column) -> list[Column]:
        taken, copies = (
            compute_cumulative_amount(segment, unit)
            - compute_cumulative_amount(prev_segment, unit)
            for unit in (col("size"), lit(1))
        )
        return [taken.alias("taken"), copies.cast("int").alias("copies")]

    def build_share(segment: Column, index: Column) -> Column:
        source_cols = (
            segment[name].alias(name) for name in ("source", "source_size", "target")
        )
        return struct(
            *source_cols, *build_amount_cols(segment, get("stretches", index - 1))
        )

    total_cols = build_amount_cols(
        element_at("stretches", -1), lit(None).cast(segment_type)
    )
    shares = transform("stretches", build_share).alias("shares")
    return sized_df.join(broadcast(plan_df), "pattern").select(
        "row", "size", *total_cols, shares
    )


def expand_mix(mix_df: DataFrame) -> DataFrame:
    """Repeat each whole document ``copies`` times, with its original columns."""
    return mix_df.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")


def expand_mix_exact(mix_df: DataFrame) -> DataFrame:
    """Like ``expand_mix``, but truncate partial copies to emit exactly ``taken`` words. Sizes must be word counts."""
    size, n_words = col("size"), col("n_words")
    remaining_words = explode(sequence("taken", lit(1), -size)).alias("n_words")
    truncated_text = regexp_substr(
        "row.text", format_string(r"(?:\s*+\S++){%d}+", n_words)
    )
    row = when(n_words < size, col("row").withField("text", truncated_text)).otherwise(
        col("row")
    )
    return (
        mix_df.filter("taken > 0")
        .select("row", "size", remaining_words)
        .select(row.alias("row"))
        .select("row.*")
    )


def allocate_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], total: int
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other sources by weight."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    positive_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight
    }
    targets = dict.fromkeys(weights, Fraction(0))
    remaining_total = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        targets[source] = min(
            Fraction(caps[source]),
            remaining_total * positive_weights[source] / remaining_weight,
        )
        remaining_total -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def solve_min_cost_flow(
    capacities: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Pattern, dict[Source, int]]:
    """Compute the maximum flow from patterns to source quotas at minimum repetition cost.

    Each eighth of a pass over a pattern is an arc that costs more than the previous one; all other
    arcs have zero cost. Successive shortest paths therefore enables these arcs in cost order and, at
    each cost, augments until no path remains, rerouting existing flow where that frees capacity.
    """
    flows = {pattern: dict.fromkeys(pattern, 0) for pattern in capacities}
    patterns_by_source: dict[Source, list[Pattern]] = defaultdict(list)
    for pattern in capacities:
        for source in pattern:
            patterns_by_source[source].append(pattern)
    remaining_quotas = dict(quotas)
    for cost in range(1, max_passes * _COST_STEPS_PER_PASS + 1):
        for pattern, capacity in capacities.items():
            residual = capacity * cost // _COST_STEPS_PER_PASS - sum(
                flows[pattern].values()
            )
            while residual > 0 and (
                path := _find_augmenting_path(
                    pattern, flows, patterns_by_source, remaining_quotas
                )
            ):
                reverse_arcs = [
                    (arc_pattern, source)
                    for (_, source), (arc_pattern, _) in zip(path, path[1:])
                ]
                bottleneck = min(
                    residual,
                    remaining_quotas[path[-1][1]],
                    *(
                        flows[arc_pattern][source]
                        for arc_pattern, source in reverse_arcs
                    ),
                )
                for arc_pattern, source in path:
                    flows[arc_pattern][source] += bottleneck
                for arc_pattern, source in reverse_arcs:
                    flows[arc_pattern][source] -= bottleneck
                remaining_quotas[path[-1][1]] -= bottleneck
                residual -= bottleneck
    return flows


def _find_augmenting_path(
    start: Pattern, flows, patterns_by_source, remaining_quotas
) -> list[tuple[Pattern, Source]]:
    """Search the residual graph breadth-first for (pattern, source) arcs leading to a source with unmet quota."""
    queue = deque([(start, [])])
    seen_patterns = {start}
    seen_sources = set()
    while queue:
        pattern, path_prefix = queue.popleft()
        for source in pattern:
            if source in seen_sources:
                continue
            seen_sources.add(source)
            path = [*path_prefix, (pattern, source)]
            if remaining_quotas[source] > 0:
                return path
            next_patterns = [
                candidate
                for candidate in patterns_by_source[source]
                if flows[candidate][source] and candidate not in seen_patterns
            ]
            seen_patterns.update(next_patterns)
            queue.extend((candidate, path) for candidate in next_patterns)
    return []


def _nulls_last_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _collect_pattern_sizes(docs: DataFrame) -> dict[Pattern, int]:
    rows = (
        docs.groupBy("pattern").agg(F.sum("size")).limit(MAX_MEMBERSHIPS + 1).collect()
    )
    if sum(len(pattern) for pattern, _ in rows) > MAX_MEMBERSHIPS:
        raise ValueError(
            f"the patterns name more than {MAX_MEMBERSHIPS} sources in all; group the sources first"
        )
    return {
        tuple(pattern): size
        for pattern, size in sorted(
            rows, key=lambda row: [*map(_nulls_last_key, row.pattern)]
        )
    }


def _sampling_priority() -> Column:
    """Return a seeded sort key that is negative with probability equal to the final partial pass's sampling rate.

    Scaling by size pushes long documents away from 0 in both directions. The final cutoff falls near
    0, so it tends to land on short documents, which keeps the error from rounding to whole copies small.
    """
    uniform = shiftrightunsigned("draw", 11) / float(1 << 53)
    return (uniform - try_divide("last_pass", "capacity")) * col("size")


def _find_cutoffs(
    docs: DataFrame,
    segment_ends: Mapping[Pattern, list[tuple[int, int]]],
    last_passes: Mapping[Pattern, tuple[int, int]],
) -> dict[tuple[Pattern, int], tuple[float, float]]:
    """Return the priority and sampled fraction of the boundary document for each partial pass."""
    patterns = list(segment_ends)
    remainders = {
        pattern: sorted({remainder for _, remainder in ends})
        for pattern, ends in segment_ends.items()
    }
    partial_passes_df = create_local_df(
        docs.sparkSession,
        [
            (pattern_id, pattern, *last_passes[pattern], remainders[pattern])
            for pattern_id, pattern in enumerate(patterns)
        ],
        f"number int, pattern array<string>, {_LAST_PASS_SCHEMA}, rests array<long>",
    )
    priorities_df = (
        docs.filter("size > 0")
        .join(broadcast(partial_passes_df), "pattern")
        .withColumn("priority", _sampling_priority())
    )
    priority_sizes_df = priorities_df.groupBy("number", "priority", "rests").agg(
        F.sum("size").alias("size")
    )
    running_totals_df = with_running_totals(
        materialize(priority_sizes_df),
        ["number"],
        [col("priority")],
        {"reached": "size"},
    )
    boundaries_df = running_totals_df.withColumn("rest", explode("rests")).filter(
        "reached - size < rest AND rest <= reached"
    )
    cutoff_rows = boundaries_df.selectExpr(
        "number", "rest", "priority", "(rest - reached + size) / size"
    ).collect()
    return {
        (patterns[pattern_id], remainder): (priority, fraction)
        for pattern_id, remainder, priority, fraction in cutoff_rows
    }
