"""Property-based tests on generated deliveries with missing values, ties and duplicate IDs."""

from collections import defaultdict
from functools import reduce

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from capstrata import Rules, schemas
from capstrata.operators.quality import compute_delivery_verdicts, route_by_quality
from capstrata.operators.state import upsert_state
from capstrata.operators.tiers import select_quotes_for_load, build_merged_snapshot
from capstrata.reports.deliveries import find_dropped_rows
from capstrata.sources.inputs import create_empty_df
from tests.builders import (
    NOW,
    asset,
    make_snapshot_row,
    make_quotes_df,
    make_snapshots_df,
    week,
)
from tests.compare import rows_of

# Every example runs Spark jobs, so limit the example count and report failures without shrinking.
few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)

ids = st.sampled_from(["a", "A", "a ", "", "b", "c", "d"])
numbers = st.sampled_from([2.5, 7.0, 999_999_999.0, 1e9, 0.0, -1.0, None, float("nan")])
dates = st.integers(0, 3).map(week)
any_quote = st.builds(asset, ids | st.none(), numbers, numbers, numbers, numbers)
deliveries = st.dictionaries(
    dates, st.lists(any_quote, min_size=1, max_size=12), min_size=2
)
volumes_by_id = st.dictionaries(ids, st.none() | st.floats(0, 1e15), min_size=1)
histories = st.dictionaries(dates, volumes_by_id, min_size=2)


@few_examples
@given(delivery=deliveries)
def test_every_quote_is_dropped_or_ranked_and_each_run_routes_to_one_zone(
    spark, delivery
):
    quotes_df = make_quotes_df(spark, delivery)
    selected_df = select_quotes_for_load(quotes_df)
    snapshot_df = build_merged_snapshot(
        selected_df, NOW, Rules(label_lowcap=True)
    ).select("ds", "src_pos", "subset", "volume_rank")
    passed, failed = map(
        rows_of, route_by_quality(snapshot_df, compute_delivery_verdicts(selected_df))
    )
    dropped = rows_of(find_dropped_rows(quotes_df).select("ds", "src_pos"))

    assert sorted(row[:2] for row in passed + failed + dropped) == sorted(
        rows_of(quotes_df.select("ds", "src_pos"))
    )
    assert not {row[0] for row in passed} & {row[0] for row in failed}
    ranks = defaultdict(list)
    for ds, _, subset, rank in passed + failed:
        ranks[ds, subset].append(rank)
    assert all(
        sorted(tier_ranks) == list(range(1, len(tier_ranks) + 1))
        for tier_ranks in ranks.values()
    )


@few_examples
@given(history=histories)
def test_batch_upsert_matches_incremental_and_is_idempotent(spark, history):
    runs_df = make_snapshots_df(
        spark,
        [
            make_snapshot_row(ds, id, volume=x)
            for ds, run in history.items()
            for id, x in run.items()
        ],
    )

    def upsert(state_df, updates_df):
        return upsert_state(state_df, updates_df, NOW)

    empty_df = create_empty_df(spark, schemas.STATE)
    batch_df = upsert(empty_df, runs_df)
    incremental_df = reduce(
        upsert, (runs_df.filter(col("ds") == ds) for ds in sorted(history)), empty_df
    )
    assert (
        rows_of(incremental_df)
        == rows_of(batch_df)
        == rows_of(upsert(batch_df, runs_df))
    )
