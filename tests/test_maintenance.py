"""Tests for the output, idempotency and failure recovery of log and table maintenance jobs."""

from pathlib import Path

import pytest
from tests.support.compare import assert_matches_sql, assert_rows_equal, to_sorted_rows
from tests.support.stops import stopped_at_commit
from tests.support.tables import (
    timestamp_at,
    make_body_row,
    create_df,
    make_listing_row,
    make_page_row,
)
from tillroll.plans import merging, publishing
from tillroll.plans.refreshing import ScrapedLines
from tillroll.queries.common import read_scraped_logs, load_unified_stage
from tillroll.queries.expected import build_expected_sql
from tillroll.sources.tables import Table


def test_body_merge_recovers_from_interruption_and_is_idempotent(spark, tmp_path):
    table = Table(spark, tmp_path / "t")
    quarantine = Table(spark, tmp_path / "q")
    bodies = create_df(
        spark, "fiscal_docs", [make_body_row(1, "a", "x"), make_body_row(2, "b")]
    )
    initial_rows = to_sorted_rows(merging.store_current_bodies(bodies, table))
    # Synthetic delivery; the last two lines are intentionally invalid.
    texts = [
        '{"key": "a", "items": [{}]}',
        '{"key": "a"}',
        '{"key": "c", "items": []}',
        '{"items": []}',
        "{",
    ]
    lines = create_df(spark, "line_id bigint, raw_text string", enumerate(texts))
    with stopped_at_commit(table.path):
        merging.merge_body_delivery(lines, table, quarantine)
    assert_rows_equal(table.read(), initial_rows)
    for _ in range(2):
        merged = merging.merge_body_delivery(lines, table, quarantine)
        assert_rows_equal(
            merged, [("a", None, "replaced"), ("b", [], "kept"), ("c", [], "inserted")]
        )
    assert_rows_equal(
        quarantine.read().select("line_id", "reason"),
        [(3, "no receipt_key"), (4, "malformed JSON")],
    )


def test_check_merge_replaces_whole_checks_and_is_idempotent(
    spark, tmp_path, as_if_large
):
    table = Table(spark, tmp_path / "checks")
    headers = create_df(
        spark,
        "check_headers",
        [(check_id, "А", None, 1.0) for check_id in (1, 2, None)],
    )
    lines = create_df(
        spark,
        "check_lines",
        [(check_id, "old", None, 1.0, 1.0) for check_id in [*[1] * 20, 2]],
    )
    merging.store_checks(headers, lines, table)
    texts = [
        "check_id,shop_name,datetime,sum\n1,Б,,\n3,Б,,\n,Б,,",
        "check_id,name,category,price,count\n1,new,,,\n2,x,,,",
    ]
    files = [
        create_df(spark, "file_id bigint, raw_text string", [(0, text)])
        for text in texts
    ]
    for _ in range(2):
        merged = merging.merge_check_delivery(*files, table, f"{tmp_path}/quarantine")
        expected = [
            (1, "new", True),
            (2, "old", False),
            (3, None, True),
            (None, None, False),
        ]
        assert_rows_equal(merged.select("source_key", "item", "delivered"), expected)


def test_late_arriving_type_update_does_not_overwrite_newer_update(spark, tmp_path):
    table = Table(spark, tmp_path)
    merging.store_typed_lines(
        create_df(spark, "check_lines", [(1, name, "own", 1.0, 1.0) for name in "ab"]),
        table,
    )
    newer = (2, "a", "newer", timestamp_at(5))
    older = (9, "a", "older", timestamp_at(1))
    for update in (newer, older, newer):
        result = merging.merge_type_updates(
            create_df(spark, "type_updates", [update]), table
        )
        assert_rows_equal(
            result.rows.select("name", "item_type"), [("a", "newer"), ("b", "own")]
        )
        assert result.report == {"changed_lines": 1}


def test_out_of_order_interrupted_and_replayed_loads_match_full_load(
    spark, awkward_dir, tmp_path
):
    pages, bodies = read_scraped_logs(spark, awkward_dir)
    first_batch, second_batch = (
        (
            pages.filter(f"page_id % 2 = {parity}"),
            bodies.filter(f"body_id % 2 = {parity}"),
        )
        for parity in (0, 1)
    )
    table = ScrapedLines(spark, str(tmp_path))
    table.load(*first_batch)
    with stopped_at_commit(table.lines.path):
        table.load(*second_batch)
    table.load(*second_batch)
    assert_matches_sql(
        table.load(*first_batch),
        awkward_dir,
        build_expected_sql("refresh_scraped_lines"),
    )


def test_incremental_load_backfills_updates_and_deletes_receipts(spark, tmp_path):
    table = ScrapedLines(spark, str(tmp_path))
    bodies = [make_body_row(body_id, key, "Чай") for body_id, key in enumerate("abc")]
    first_page = make_page_row(
        0,
        [make_listing_row("a", 1), make_listing_row("b", 2), make_listing_row("c", 1)],
        [(1, "Бета", None)],
    )
    second_page = make_page_row(
        1, [make_listing_row("c", None)], [(1, "Альфа", None), (2, "Гамма", None)]
    )
    lines = table.load(
        create_df(spark, "receipt_pages", [first_page]),
        create_df(spark, "fiscal_docs", bodies),
    )
    assert_rows_equal(
        lines.select("source_key", "brand_name"), [("a", "Бета"), ("c", "Бета")]
    )
    lines = table.load(
        create_df(spark, "receipt_pages", [second_page]),
        create_df(spark, "fiscal_docs", []),
    )
    assert_rows_equal(
        lines.select("source_key", "brand_name"), [("a", "Альфа"), ("b", "Гамма")]
    )


def test_publish_months_writes_plain_parquet_and_overwrites_only_target_partition(
    spark, small_dir, tmp_path
):
    lines = load_unified_stage(spark, small_dir)
    path = f"{tmp_path}/published"
    publishing.publish_months(lines, path)
    initial_files = set(Path(path).rglob("*.parquet"))
    latest_month = publishing.get_latest_month(spark, path)
    publishing.publish_months(lines, path, only=latest_month)
    assert {
        file.parent for file in initial_files ^ set(Path(path).rglob("*.parquet"))
    } == {Path(path, f"month={latest_month}")}
    assert_rows_equal(spark.read.parquet(path).drop("month"), to_sorted_rows(lines))

    publishing.publish_months(lines.limit(0), path, only=latest_month)
    assert publishing.get_latest_month(spark, path) < latest_month
