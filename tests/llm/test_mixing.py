"""Test source mixing: target allocation, min-cost flow and document sampling."""

import random
from collections import Counter
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, xxhash64

from capstrata.llm.mixing import (
    allocate_capped_targets,
    expand_mix_exact,
    mix_sources,
    expand_mix,
    solve_min_cost_flow,
)
from capstrata.llm.queries import repeating_weights
from capstrata.llm.tasks import word_count
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, random_text, table, split_words


def summarise_by_source(rows):
    sampled_sizes, targets = Counter(), {}
    for row in rows:
        assert row.copies == sum(share.copies for share in row.shares) <= 3
        for share in row.shares:
            assert share.copies >= 0
            sampled_sizes[share.source] += share.copies * row.size
            targets[share.source] = share.target
    return sampled_sizes, targets


def test_excess_is_redistributed_until_all_targets_are_within_caps():
    targets = allocate_capped_targets(
        {"a": 3, "b": 2, "c": 1, "d": 0}, {"a": 10, "b": 50, "c": 900, "d": 900}, 100
    )
    assert targets == {"a": 10, "b": 50, "c": 40, "d": 0}
    assert allocate_capped_targets({"a": 1}, {"a": 10}, 100) == {"a": 10}


@given(st.tuples(*[st.integers(0, 2)] * 3), st.tuples(*[st.integers(0, 9)] * 2))
@settings(deadline=None)
def test_solver_finds_min_cost_max_flow(sizes, quotas):
    capacities = {
        pattern: 8 * size for pattern, size in zip([("a",), ("a", "b"), ("b",)], sizes)
    }
    quotas = dict(zip("ab", quotas))

    def score_flow(only_a, shared_a, shared_b, only_b):
        pattern_flows = [only_a, shared_a + shared_b, only_b]
        if only_a + shared_a > quotas["a"] or only_b + shared_b > quotas["b"]:
            return -1, 0
        if any(amount > 8 * size for amount, size in zip(pattern_flows, sizes)):
            return -1, 0
        return sum(pattern_flows), -sum(
            unit // size + 1
            for amount, size in zip(pattern_flows, sizes)
            for unit in range(amount)
        )

    flows = [
        amount
        for flow in solve_min_cost_flow(capacities, quotas, 1).values()
        for amount in flow.values()
    ]
    assert score_flow(*flows) == max(
        score_flow(*amounts) for amounts in product(range(10), repeat=4)
    )


def test_overlapping_sources_reach_targets_deterministically(spark):
    rng = random.Random(0)
    patterns = [["web"]] * 6 + [
        ["web", "news"],
        ["news", "web", "web"],
        ["news"],
        ["books", "news"],
    ]
    rows = [
        (n, rng.choice(patterns), 2000 if n % 400 == 0 else rng.randint(1, 100))
        for n in range(3000)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, tags array<string>, words long")

    def collect_mix(df, seed):
        return mix_sources(
            df, col("tags"), col("words"), lambda names: [1, 2, 2], seed=seed
        ).collect()

    mixed = collect_mix(docs, 0)
    sampled_sizes, targets = summarise_by_source(mixed)
    assert round(sum(targets.values())) == sum(row[2] for row in rows)
    assert all(
        abs(sampled_sizes[source] - target) < 0.015 * target
        for source, target in targets.items()
    )
    for source, target in targets.items():
        assert sum(
            share.taken
            for row in mixed
            for share in row.shares
            if share.source == source
        ) == round(target)
    assert (
        sort_rows(collect_mix(docs.repartition(5), 0))
        == sort_rows(mixed)
        != sort_rows(collect_mix(docs, 1))
    )


def test_documents_are_sampled_by_priority_and_last_is_truncated_to_budget(spark):
    texts = [random_text(n, 1000 if n == 0 else 20 + n) for n in range(50)]
    docs = table(spark, enumerate(texts))
    sizes = [len(text.split()) for text in texts]
    word_budget = round(0.45 * sum(sizes))
    longest_doc_outputs = set()
    for seed in range(3):
        id_hashes = docs.select("doc_id", xxhash64("doc_id", lit(seed))).collect()
        priority = {
            n: (id_hash % 2**64 / 2**64 - word_budget / sum(sizes)) * sizes[n]
            for n, id_hash in id_hashes
        }
        expected, remaining = {}, word_budget
        for n in sorted(priority, key=priority.get):
            expected[n], remaining = " ".join(texts[n].split()[:remaining]), max(
                remaining - sizes[n], 0
            )

        mix = mix_sources(
            docs,
            array("source"),
            word_count(),
            repeating_weights,
            total=word_budget,
            seed=seed,
        )

        actual = sort_rows(expand_mix_exact(mix).select("doc_id", "text").collect())
        assert actual == sort_rows(row for row in expected.items() if row[1])
        longest_doc_outputs.add(expected[0])
    assert longest_doc_outputs == {"", texts[0]}


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    mix = mix_sources(odd_docs, array("source"), word_count(), repeating_weights)
    rows = mix.collect()
    assert sort_rows((row.row.doc_id, row.size) for row in rows) == sort_rows(
        (r[0], len(split_words(r[1]))) for r in EDGE_CASE_ROWS
    )
    assert all(row.copies == 0 for row in rows if row.size == 0)
    sampled_sizes, targets = summarise_by_source(rows)
    assert targets[None] == 0 and sampled_sizes["c"] == targets["c"] == 3 * 210
    assert expand_mix(mix).columns == odd_docs.columns and expand_mix(
        mix
    ).count() == sum(row.copies for row in rows)
    assert (
        mix_sources(no_docs, array("source"), word_count(), repeating_weights).collect()
        == []
    )
