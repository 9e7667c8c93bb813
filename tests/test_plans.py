"""Test the physical plan properties that determine whether queries scale."""

import re

import pytest

from capstrata.analytics import indices, listings, prices
from capstrata.operators.cleaning import clean_quotes
from capstrata.operators import ordering, runs
from capstrata.operators.pages import (
    deduplicate_responses,
    pages_to_records,
    with_element_counts,
)
from capstrata.operators.tiers import build_lowcap_snapshot
from capstrata.queries import history, landing, loading, quality, tiers
from capstrata.queries.catalog import discover_queries
from capstrata.sources.inputs import read_input
from tests.builders import NOW

READ_ONLY_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__
    in {module.__name__ for module in (history, landing, quality, tiers)}
    and not name.endswith(("_job", "_raw"))
}


def explain_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", explain_plan(df), re.MULTILINE))


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_queries_avoid_python_udfs_and_cartesian_joins(spark, hostile_dir, name):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop",
        explain_plan(READ_ONLY_QUERIES[name](spark, hostile_dir)),
    )


def test_cleaning_needs_no_shuffle(spark, sample_dir):
    assert (
        count_shuffles(
            clean_quotes(read_input(spark, sample_dir, "market_quotes"), NOW)
        )
        == 0
    )


def test_tier_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = explain_plan(
        build_lowcap_snapshot(read_input(spark, sample_dir, "market_quotes"), NOW)
    )
    assert re.search(r"PushedFilters: .*LessThan\(market_cap,1\.0E9\)", plan)


def test_tier_summary_prunes_unused_columns(spark, sample_dir):
    read_schema = re.search(
        r"ReadSchema: struct<(.*)>",
        explain_plan(tiers.quotes_to_tier_summary(spark, sample_dir)),
    )[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "ds",
        "current_price",
        "market_cap",
        "price_change_percentage_24h",
    ]


@pytest.mark.parametrize(
    "query",
    [landing.parse_raw_records, landing.missing_required_keys, landing.raw_gate],
)
def test_only_ambiguous_records_are_parsed_twice(spark, sample_dir, query):
    plan = explain_plan(query(spark, sample_dir))
    assert plan.count("from_json(") == 2
    assert len(re.findall(r"CASE WHEN _in_doubt#\d+ THEN from_json\(", plan)) == 1


def test_ranking_avoids_window_operator(spark, sample_dir):
    assert "Window" not in explain_plan(tiers.tier_volume_ranks(spark, sample_dir))


def test_ranking_before_cleaning_sorts_once(spark, sample_dir, monkeypatch):
    sort_calls, in_slices = [], ordering.in_slices
    monkeypatch.setattr(
        ordering, "in_slices", lambda *args: sort_calls.append(args) or in_slices(*args)
    )
    tiers.rank_before_clean(spark, sample_dir)
    assert len(sort_calls) == 1


def test_landing_exchanges_response_bodies_once(spark, sample_dir):
    responses_df = read_input(spark, sample_dir, "api_pages")
    plan = explain_plan(
        pages_to_records(
            deduplicate_responses(with_element_counts(responses_df).drop("body")),
            responses_df,
        )
    )
    assert (
        len(re.findall(r"^\(\d+\) \w*Exchange\nInput .*\bbody#", plan, re.MULTILINE))
        == 1
    )


def test_top_n_applies_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 50, Partial" in explain_plan(
        tiers.top_volume_assets(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "analysis",
    [
        listings.versions,
        prices.changes_since_last_row,
        prices.trailing_stats,
        prices.worst_drawdowns,
        prices.monthly_bars,
        prices.exponential_smoothing,
    ],
)
def test_history_analyses_shuffle_once(spark, sample_dir, analysis):
    assert (
        count_shuffles(analysis(read_input(spark, sample_dir, "published_snapshots")))
        == 1
    )


def test_leader_pairs_are_not_shuffled(spark, sample_dir):
    plan = explain_plan(
        indices.find_most_correlated_leaders(
            read_input(spark, sample_dir, "published_snapshots")
        )
    )
    assert not re.search(r"hashpartitioning\([^)]*leader_id", plan)


def test_leader_rows_are_broadcast_only_within_row_limit(
    spark, sample_dir, monkeypatch
):
    def count_broadcast_hints():
        leaders_df = indices.find_most_correlated_leaders(
            read_input(spark, sample_dir, "published_snapshots")
        )
        return (
            leaders_df._jdf.queryExecution()
            .analyzed()
            .toString()
            .count("strategy=broadcast")
        )

    assert count_broadcast_hints() == 1
    monkeypatch.setattr(runs, "MAX_PINNED_ROWS", 100)
    assert count_broadcast_hints() == 0


def test_change_feed_avoids_sort_merge_join(spark, sample_dir):
    assert "SortMergeJoin" not in explain_plan(
        loading.upsert_change_feed(spark, sample_dir)
    )
