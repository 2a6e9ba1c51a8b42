"""Test the skew-handling operators on data spread across many partitions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby, pairwise, product
from string import ascii_lowercase
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from chartverse.operators import similarity
from chartverse.operators.components import connected_components, build_membership_edges
from chartverse.operators.ordered import (
    Timeline,
    as_of,
    count_preceding,
    last_preceding,
    with_row_number,
)
from chartverse.operators.similarity import find_similar_names
from tests.compare import assert_same_rows, collect_records, collect_tuples
from tests.model import values
from tests.model.facts import Row, group, non_null_values


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def make_repartitioned_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(7)


@pytest.fixture
def events():
    """Build skewed events: half share one hot key, which has a run of equal values longer than a slice."""
    rng = random.Random(1)
    rows = [
        Row(key=rng.choice(["hot"] * 5 + [None, "", "a", "b", "c"]), at=n // 4, tie=n)
        for n in range(600)
    ]
    return [
        row.but(value=None if 30 < row.at < 120 else rng.choice(["x", "x", "y", None]))
        for row in rows
    ]


def test_hot_key_is_spread_evenly_across_partitions(spark, events):
    sliced_df = (
        Timeline(make_repartitioned_df(spark, events), ["key"], ["at", "tie"])
        .sliced()
        .rows
    )
    partition_sizes = Counter(
        row.part
        for row in collect_records(sliced_df.select(spark_partition_id().alias("part")))
    )
    assert max(partition_sizes.values()) < len(events) / 5


def test_look_back_spans_slice_boundaries(spark, events):
    timeline = Timeline(
        make_repartitioned_df(spark, events), ["key"], ["at", "tie"]
    ).sliced()
    result_df = timeline.look_back(
        last=last_preceding(col("value")), xs=count_preceding(col("value") == "x")
    ).rows
    expected = [
        row.but(last=[None, *preceding][-1], xs=preceding.count("x"))
        for rows in group(events, "key").values()
        for n, row in enumerate(rows)
        for preceding in [non_null_values(rows[:n], "value")]
    ]
    assert_same_rows(collect_records(result_df), expected, ["tie", "last", "xs"])


def test_periods_span_slice_boundaries(spark, events):
    result_df = (
        Timeline(make_repartitioned_df(spark, events), ["key"], ["at", "tie"])
        .sliced()
        .periods(["value"], "length")
    )
    expected = []
    for rows in group(events, "key").values():
        runs = [list(run) for _, run in groupby(rows, lambda row: row.value)]
        for version, (run, next_run) in enumerate(pairwise([*runs, [Row()]]), 1):
            expected.append(
                run[0].but(
                    version=version,
                    valid_from=run[0].at,
                    valid_to=next_run[0].at,
                    length=len(run),
                )
            )
    assert_same_rows(collect_records(result_df), expected, result_df.columns)


def test_as_of_join_selects_latest_strictly_earlier_version(spark, events):
    versions = [row.but(value=row.tie) for row in events if row.value]
    rows = [
        Row(key=key, asked=ts)
        for key, ts in product(["hot", "hot", "a", None, "unknown"], range(0, 160, 3))
    ]
    result_df = as_of(
        make_repartitioned_df(spark, rows),
        make_repartitioned_df(spark, versions),
        "key",
        at=col("asked"),
        order=["at", "tie"],
        value="value",
    )
    expected = [
        row.but(
            value=max(
                (v.tie for v in versions if v.key == row.key and v.at < row.asked),
                default=None,
            )
        )
        for row in rows
    ]
    assert_same_rows(collect_records(result_df), expected, ["key", "asked", "value"])


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_rows_are_numbered_without_gaps(spark, events, max_broadcast_rows):
    result_df = with_row_number(
        make_repartitioned_df(spark, events),
        ["key"],
        [desc("at"), "tie"],
        "position",
        max_broadcast_rows,
    )
    expected = [
        row.but(position=position)
        for rows in group(events, "key").values()
        for position, row in enumerate(
            sorted(rows, key=lambda row: (-row.at, row.tie)), 1
        )
    ]
    assert collect_records(result_df) == sorted(
        expected, key=lambda row: (row.key is not None, row.key, row.position)
    )


@pytest.mark.parametrize("merged_at_once", [150, 500_000])
def test_connected_components_handles_long_chains_and_hubs(spark, merged_at_once):
    names = [f"n{number:04d}" for number in random.Random(2).sample(range(1000), 1000)]
    chain = names[:400]
    clique = names[400:700]
    star = names[700:850]
    sorted_chain = sorted(names[850:990])
    groups = [
        *pairwise(chain),
        clique,
        *((max(star), name) for name in star),
        *pairwise(sorted_chain),
        *zip(names[990:]),
    ]
    memberships = [
        Row(node=name, group=group_id)
        for group_id, members in enumerate(groups)
        for name in members
    ]
    actual = dict(
        collect_tuples(
            connected_components(
                build_membership_edges(make_repartitioned_df(spark, memberships)),
                merged_at_once,
            )
        )
    )
    assert actual == {
        name: min(component)
        for component in (chain, clique, star, sorted_chain)
        for name in component
        if name != min(component)
    }


@pytest.mark.parametrize("order", [1, -1])
def test_skewed_bucket_is_split_on_either_join_side(spark, order):
    base_name = "a long title by one busy artist"
    variants = [f"a long title by one busy artist {n}" for n in range(100)]
    input_dfs = [
        make_repartitioned_df(spark, [{"name": name} for name in names])
        for names in ([base_name], variants)
    ]
    with mock.patch.object(
        similarity, "_rarest_grams", wraps=similarity._rarest_grams
    ) as rarest_grams_spy:
        actual = collect_tuples(
            find_similar_names(*input_dfs[::order], 0.7, crowd=4),
            "left_name",
            "right_name",
        )
    assert rarest_grams_spy.called
    assert actual == sorted((base_name, name)[::order] for name in variants)


def test_splitting_skewed_buckets_preserves_all_pairs(spark):
    rng = random.Random(3)
    titles = [
        "".join(rng.choices("abcdefñ🌵", k=rng.randint(2, 12))) for _ in range(150)
    ]
    left = {f"{title} by one busy artist" for title in titles} | {
        "abc",
        "ab",
        "",
        "abcdefghi",
    }
    right = {f"{title[1:]}x by one busy artist" for title in titles} | {
        "abc",
        "ab",
        "abcdefghijkl",
    }
    scored = (
        (a, b, values.jaccard(values.grams(a), values.grams(b)))
        for a, b in product(left, right)
    )
    expected = {pair for pair in scored if pair[2] >= 0.7}

    input_dfs = [
        make_repartitioned_df(
            spark, [{"name": name} for name in [*names, *names, None]]
        )
        for names in (left, right)
    ]
    unsplit_pairs, split_pairs = (
        collect_tuples(find_similar_names(*input_dfs, 0.7, crowd=skew_threshold))
        for skew_threshold in (1000, 0)
    )
    assert split_pairs == unsplit_pairs
    assert ("abcdefghi", "abcdefghijkl", 0.7) in split_pairs
    assert set(split_pairs) <= expected and len(set(split_pairs)) == len(
        split_pairs
    ) >= 0.99 * len(expected)


def random_names(seed, count, length, suffix=""):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=length)) + suffix for _ in range(count)
    ]


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(n))
        for n in range(plan.children().size())
    )


def pairs_and_shuffled_rows(spark, name_lists, **options):
    input_dfs = [
        make_repartitioned_df(spark, [{"name": name} for name in names])
        for names in name_lists
    ]
    result_df = find_similar_names(*input_dfs, 0.7, **options)
    pairs = sorted((row.left_name, row.right_name) for row in result_df.collect())
    return pairs, count_shuffled_rows(result_df._jdf.queryExecution().executedPlan())


def test_pairs_that_share_only_an_artist_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_counts = []
    for count in (200, 800):
        left, right = (
            random_names(seed, count, 10, " by one very busy artist") for seed in (1, 2)
        )
        pairs, shuffled_rows = pairs_and_shuffled_rows(
            spark, [left, [*right, f"{left[0]}s"]], crowd=1000
        )
        assert (left[0], f"{left[0]}s") in pairs
        shuffle_counts.append(shuffled_rows)
    assert 0 < shuffle_counts[1] < 4.5 * shuffle_counts[0]


@pytest.mark.parametrize("order", [1, -1])
def test_unmatched_names_are_not_shuffled_once_per_band(spark, configure, order):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    names = random_names(3, 2000, 30)
    pairs, shuffled_rows = pairs_and_shuffled_rows(
        spark, [[f"{name}s" for name in names[:5]], names][::order]
    )
    assert pairs == sorted((f"{name}s", name)[::order] for name in names[:5])
    assert 0 < shuffled_rows < 2 * len(names)


def test_multi_pass_banding_preserves_pairs_for_all_name_lengths(spark, monkeypatch):
    right = [
        name for length in (12, 42, 502) for name in random_names(length, 40, length)
    ]
    left = [name[: (len(name) - 2) * 7 // 10 + 2] for name in right]
    trigrams = {name: values.grams(name) for name in [*left, *right]}
    scored = (
        (a, b, values.jaccard(trigrams[a], trigrams[b]))
        for a, b in product(left, right)
    )
    expected = {pair for pair in scored if pair[2] >= 0.7}

    input_dfs = [
        make_repartitioned_df(spark, [{"name": name} for name in names])
        for names in (left, right)
    ]
    single_pass_pairs = collect_tuples(find_similar_names(*input_dfs, 0.7))
    monkeypatch.setattr(similarity, "_BUCKETS_PER_FILTER", 20 * len(left))
    assert collect_tuples(find_similar_names(*input_dfs, 0.7)) == single_pass_pairs
    assert (
        set(single_pass_pairs) <= expected
        and len(single_pass_pairs) >= 0.98 * len(expected) > 80
    )
