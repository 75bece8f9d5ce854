"""Tests for salted joins, distributed ordering, unions, timestamp parsing, label voting and basket analysis."""

from collections import Counter
from datetime import datetime
from itertools import accumulate

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, to_sorted_rows
from tests.support.tables import create_df
from tillroll.operators import labels, skew
from tillroll.operators.baskets import items_bought_together
from tillroll.operators.ordering import (
    row_index,
    with_running_aggregates,
    add_row_index,
)
from tillroll.operators.relational import parse_timestamps, union_sources
from tillroll.operators.skew import skew_join, find_hot_keys, lookup_join
from tillroll.sources.tables import parquet_stage


def largest_partition_share(df) -> float:
    partition_sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which 60% of rows are duplicates with key 0 and 20% have a null key."""
    key_expr = "CASE WHEN id % 5 < 3 THEN 0 WHEN id % 5 = 3 THEN id END"
    return spark.range(0, 2000, 1, 20).selectExpr(f"{key_expr} AS key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_and_salts_hot_key(
    spark, as_if_large, lopsided, how
):
    lookup_df = spark.range(0, 500).selectExpr("nullif(id, 1) AS key", "-id AS value")
    joined_df = lookup_join(lopsided, lookup_df, "key", how)
    assert list(find_hot_keys(lopsided, "key")) == [0, None]
    assert_rows_equal(joined_df, to_sorted_rows(lopsided.join(lookup_df, "key", how)))
    assert largest_partition_share(joined_df) < 0.5


def test_left_join_with_skewed_right_side_adds_no_extra_unmatched_rows(
    spark, as_if_large, lopsided
):
    left_df = create_df(
        spark,
        "key bigint, name string",
        [(0, "a"), (0, "b"), (1, "c"), (3, "d"), (None, "e")],
    )
    for right_df in (lopsided, lopsided.coalesce(1)):
        right_df = right_df.withColumn("found", F.lit(True))
        assert_rows_equal(
            skew_join(left_df, right_df, "key", "left"),
            to_sorted_rows(left_df.join(right_df, "key", "left")),
        )
    assert largest_partition_share(skew_join(left_df, lopsided, "key", "left")) < 0.5


def test_high_fanout_key_is_salted_on_both_sides(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1000)
    left_df, right_df = (
        spark.range(0, 900, 1, 9).selectExpr(
            "if(id % 10 = 0, 0, id) AS key", f"id AS {alias}"
        )
        for alias in "lr"
    )
    assert not find_hot_keys(left_df, "key")
    joined_df = skew_join(left_df, right_df.filter("r < 800"), "key", "left")
    assert_rows_equal(
        joined_df,
        to_sorted_rows(left_df.join(right_df.filter("r < 800"), "key", "left")),
    )
    assert largest_partition_share(joined_df) < 0.5


def test_hot_key_is_salted_when_input_is_partitioned_by_join_key(
    spark, as_if_large, lopsided
):
    joined_df = lookup_join(
        lopsided.repartition("key"), spark.range(3).toDF("key"), "key"
    )
    assert joined_df.count() == 1200 and largest_partition_share(joined_df) < 0.5


def test_row_index_spreads_duplicate_rows_across_partitions(
    spark, as_if_large, lopsided
):
    indexed_df = row_index(lopsided, [F.asc_nulls_last("key")], "n")
    keys = sorted(
        (key for (key,) in to_sorted_rows(lopsided)), key=lambda key: (key is None, key)
    )
    assert_rows_equal(indexed_df, enumerate(keys))
    assert largest_partition_share(indexed_df) < 0.5


def test_row_index_and_salted_join_are_stable_after_shuffle_output_loss(
    spark, as_if_large, lopsided
):
    joined_df = lookup_join(
        row_index(lopsided, ["key"], "n"), spark.range(500).toDF("key"), "key", "left"
    )
    original_rows = sorted(joined_df.collect(), key=lambda row: row.n)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(joined_df.collect(), key=lambda row: row.n) == original_rows
    assert [row.n for row in original_rows] == list(range(2000))


def test_add_row_index_is_contiguous_across_tables(spark, tmp_path):
    staged_dfs = [
        parquet_stage(spark.range(0, size, 1, 3), str(tmp_path), f"t{size}")
        for size in (7, 0, 11)
    ]
    indices = [
        sorted(n for n, _ in to_sorted_rows(df))
        for df in add_row_index(staged_dfs, "n")
    ]
    assert indices == [list(range(7)), [], list(range(7, 18))]


def test_running_aggregates_accumulate_across_range_partitions(spark, as_if_large):
    rows = [
        (group, step, (step * 7) % 11)
        for group, size in (("a", 3), (None, 90), ("b", 20))
        for step in range(size)
    ]
    source_df = create_df(spark, "group string, step int, value bigint", rows[::-1])
    running_aggs = {"sum": ("sum", "value"), "max": ("max", "value")}
    expected = []
    for group in ("a", None, "b"):
        group_rows = [row for row in rows if row[0] == group]
        values = [value for _, _, value in group_rows]
        cumulative_rows = zip(group_rows, accumulate(values), accumulate(values, max))
        expected += [
            (*row, running_sum, running_max, sum(values))
            for row, running_sum, running_max in cumulative_rows
        ]
    assert_rows_equal(
        with_running_aggregates(
            source_df, ["group"], ["step"], running_aggs, {"all": ("sum", "value")}
        ),
        expected,
    )


def test_union_fills_missing_columns_and_widens_types(spark):
    first_df = spark.sql("SELECT 1L AS number, 2L AS mixed, NULL AS untyped")
    second_df = spark.sql(
        "SELECT 'x' AS untyped, 'two' AS mixed, 0.5D AS number, true AS extra"
    )
    assert_rows_equal(
        union_sources(first_df, second_df),
        [(1.0, "2", None, None), (0.5, "two", "x", True)],
    )


def test_parse_timestamps_converts_to_utc_and_rejects_invalid_values(spark):
    valid = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29T23:59:59.5Z": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        "2024-01-01T00:10:00+00:30": datetime(2023, 12, 31, 23, 40),
        "2024-01-01T06:00:00.000001-18:00": datetime(2024, 1, 2, 0, 0, 0, 1),
    }
    invalid = [
        *(
            "2024-02-30 10:00:00",
            "2024-01-01 23:59:60",
            "2024-01-01T10:00:00+18:01",
            "2024-01-01T10:00:00+03",
        ),
        *(
            "2024-01-01",
            "2024-1-1 10:00:00",
            "2024-01-01 10:00:00.1234567",
            "2024-01-01 10:00:00 ",
            "",
            None,
        ),
    ]
    source_df = create_df(
        spark, "text string", [(text,) for text in [*valid, *invalid]]
    )
    assert_rows_equal(
        parse_timestamps(source_df, "text", "time"),
        (valid | dict.fromkeys(invalid)).items(),
    )
    assert_rows_equal(
        parse_timestamps(source_df.filter("text IS NULL"), "text", strict=True),
        [(None,)],
    )
    with pytest.raises(PySparkException, match="unreadable time"):
        parse_timestamps(source_df, "text", strict=True).collect()


def test_additional_timestamp_formats_require_exact_match(spark):
    valid = {
        "2024-05-02 10:15": datetime(2024, 5, 2, 10, 15),
        "02.05.2024": datetime(2024, 5, 2),
        "2024-05-02T10:15:01+01:00": datetime(2024, 5, 2, 9, 15, 1),
    }
    invalid = [
        "2024-05-02",
        "02x05x2024",
        "2.5.2024",
        "30.02.2024",
        "2024-05-02 24:00",
        "02.05.2024\n",
        None,
    ]
    source_df = create_df(spark, "text string", zip([*valid, *invalid]))
    parsed_df = parse_timestamps(
        source_df, "text", "time", formats=["yyyy-MM-dd HH:mm", "dd.MM.yyyy"]
    )
    assert_rows_equal(parsed_df, (valid | dict.fromkeys(invalid)).items())


def test_cluster_majority_vote_fills_labels_and_flags_review_candidates(spark):
    assignments = zip(
        "abcdefghijkl", [0, 0, 0, 0, 1, 1, 1, -1, -1, 2, 3, 3], "XXY...ZX..W."
    )
    rows = [
        (item, cluster, label.strip(".") or None)
        for item, cluster, label in assignments
    ]
    items_df = create_df(spark, "item string, cluster int, item_type string", rows)
    assert_rows_equal(
        labels.cluster_majority(items_df), [(0, "X", 2), (1, "Z", 1), (3, "W", 1)]
    )
    assert_rows_equal(
        labels.cluster_majority(items_df, nulls_vote=True),
        [(0, "X", 2), (1, None, 2), (2, None, 1), (3, "W", 1)],
    )
    filled_df = labels.fill_from_cluster(items_df, labels.cluster_majority(items_df))
    assert (
        "".join(
            label or "."
            for _, label in to_sorted_rows(filled_df.select("item", "item_type"))
        )
        == "XXYXZZZX..WW"
    )
    review_df = labels.find_review_candidates(filled_df).select("item", "reason")
    assert_rows_equal(review_df, [("c", "mismatch"), ("h", "noise"), ("i", "noise")])
    assert_rows_equal(labels.cleaning_metrics(filled_df), [(12, 4, 4, 3)])


def test_type_updates_replace_existing_types_only_with_override(spark):
    lines_df = create_df(
        spark,
        "item string, item_type string",
        [("a", "own"), ("a", None), ("b", "own")],
    )
    updates_df = create_df(
        spark, "item string, item_type string", [("a", "new"), ("b", None)]
    )
    common_rows = [("a", "new", "name"), ("b", "own", "own")]
    assert_rows_equal(
        labels.apply_type_updates(lines_df, updates_df),
        [("a", "own", "own"), *common_rows],
    )
    assert_rows_equal(
        labels.apply_type_updates(lines_df, updates_df, override=True),
        [("a", "new", "name"), *common_rows],
    )


def test_large_basket_is_counted_without_generating_all_pairs(spark):
    """Generating all pairs of the basket's 40,000 frequent products would produce 800 million rows."""
    products_df = spark.range(40_000).selectExpr("id", "lpad(id, 5, '0') AS name")
    lines_df = products_df.selectExpr(
        "explode(array_append(sequence(id DIV 2 * 4, id DIV 2 * 4 + 3), -1)) check_id",
        "name",
    )
    pair_counts_df = (
        items_bought_together(lines_df)
        .groupBy("together", "count_a", "count_b", "lift")
        .count()
    )
    assert_rows_equal(pair_counts_df, [(5, 5, 5, 80_001 / 5, 20_000)])
