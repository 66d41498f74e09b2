"""Tests for joins, ranking and running totals across partitions and with skewed keys."""

from __future__ import annotations

import statistics
from itertools import accumulate, groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql.functions import col, md5, rand, when

from stillroom.operators.columns import with_columns_no_pushdown
from stillroom.operators.keys import (
    find_duplicate_keys,
    get_first_per_key,
    skew_safe_join,
    mark_conflicts,
)
from stillroom.operators.numbering import (
    assign_ids,
    compute_exact_medians,
    rank_duplicates,
    with_preceding_totals,
)
from stillroom.session import settings
from tests.builders import get_executed_plan, row_multiset, table

SCHEMA = "key string, position int, amount int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return rows sorted by key and position, about half of which share one hot key."""
    rng = Random(1)
    keys = ["hot"] * 20 + [f"key {n}" for n in range(20)]
    return sorted((rng.choice(keys), n, rng.randrange(60)) for n in range(400))


@pytest.fixture
def shuffled(spark, partitioned, rows):
    return table(spark, Random(2).sample(rows, len(rows)), SCHEMA)


def groups(rows) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(rows, itemgetter(0))]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_safe_join_matches_plain_join(spark, how):
    left_df = table(spark, [("a", 1, 1), ("", 2, 2), (None, 3, 3), ("b", 4, 4)], SCHEMA)
    right_df = table(
        spark, [("a", 1), ("a", 2), (None, 3), ("", 4)], "key string, found int"
    )
    assert row_multiset(
        skew_safe_join(left_df, right_df, ["key"], how)
    ) == row_multiset(left_df.join(right_df, "key", how))


def test_skew_safe_join_splits_skewed_partition_unlike_plain_join(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(60_000, numPartitions=8).select(
        join_key.alias("key"), rand(1)
    )
    counts_df = skewed_df.groupBy("key").count()
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40KB",
    }
    with settings(spark, large_table_conf):
        skew_safe_df = skew_safe_join(skewed_df, counts_df, ["key"])
        plain_df = skewed_df.join(counts_df, "key", "left")
        assert skew_safe_df.toArrow().num_rows == plain_df.toArrow().num_rows
    assert "skew=true" in get_executed_plan(skew_safe_df)
    assert "skew=true" not in get_executed_plan(plain_df)


def test_get_first_per_key_preserves_whole_rows_including_nulls(spark):
    df = table(spark, [("a", 2, 5), ("a", 1, None), (None, 3, 1), (None, 4, 2)], SCHEMA)
    first_rows_df = get_first_per_key(df, ["key"], ["position"])
    assert set(row_multiset(first_rows_df)) == {("a", 1, None), (None, 3, 1)}
    assert find_duplicate_keys(df, ["key"]).collect() == [("a", 2)]


def test_null_keys_never_conflict(spark):
    source_df = table(spark, list(zip(["a", "b", "b", None, None], range(5))), SCHEMA)
    target_df = table(spark, [("a",), (None,)], "key string")
    marked_df = mark_conflicts(source_df, target_df, ["key"], ["position"]).orderBy(
        "position"
    )
    assert [row.conflict for row in marked_df.collect()] == [
        "exists",
        None,
        "repeat",
        None,
        None,
    ]


def test_assigned_ids_are_consecutive_in_sort_order(shuffled, rows):
    numbered_df = assign_ids(shuffled, ["key", "position"], start=2**40)
    assert len(numbered_df.inputFiles()) > 1
    assert sorted(numbered_df.collect()) == [
        (*row, n) for n, row in enumerate(rows, start=2**40)
    ]


def test_ranks_continue_across_partitions_of_hot_key(shuffled, rows):
    expected = [
        (*row, ordinal, len(group), group[0][2])
        for group in groups(rows)
        for ordinal, row in enumerate(group, start=1)
    ]
    ranked_df = rank_duplicates(shuffled, ["key"], ["position"], ["amount"])
    assert sorted(ranked_df.collect()) == expected


def test_running_totals_continue_across_partitions_of_hot_key(shuffled, rows):
    expected = [
        (*row, total)
        for group in groups(rows)
        for row, total in zip(group, accumulate((row[2] for row in group), initial=0))
    ]
    totals_df = with_preceding_totals(
        shuffled, ["key"], ["position"], {"before": col("amount")}
    )
    assert sorted(totals_df.collect()) == expected


def test_medians_are_exact(shuffled, rows):
    expected = {
        group[0][0]: statistics.median(row[2] for row in group)
        for group in groups(rows)
    }
    assert (
        dict(compute_exact_medians(shuffled, ["key"], "amount").collect()) == expected
    )


def test_filter_does_not_recompute_derived_column(spark):
    hashed_df = with_columns_no_pushdown(
        spark.range(9), {"digest": md5(col("id").cast("string"))}
    )
    assert get_executed_plan(hashed_df.filter(col("digest") > "a")).count("md5(") == 1
