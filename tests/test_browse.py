"""Tests for individual list and search requests. Tables of saved requests are checked against SQL elsewhere."""

from datetime import date

import pytest

from tests.support.compare import assert_rows_equal, to_sorted_rows
from tests.support.tables import (
    make_body_row,
    create_df,
    make_listing_row,
    make_page_row,
)
from tillroll.operators import browse


@pytest.fixture(scope="module")
def pages(spark):
    day_by_key = {"a": "01", "b": "02", "c": "02", "d": "03", "e": "99"}
    listings = [
        make_listing_row(key, created=f"2024-05-{day}T23:59:59")
        for key, day in day_by_key.items()
    ]
    return create_df(
        spark,
        "receipt_pages",
        [make_page_row(0, listings), make_page_row(1, listings[:2])],
    )


def test_combines_filters_and_ignores_unset_filters(pages):
    receipts_df = browse.browsable_receipts(pages)
    assert browse.filter_receipts(receipts_df, inn="", kkt_owner="").count() == 5
    filtered_df = browse.filter_receipts(
        receipts_df, date(2024, 5, 2), date(2024, 5, 2), "0012", "«ТЕСТ"
    )
    assert_rows_equal(filtered_df.select("receipt_key"), ["b", "c"])
    assert browse.filter_receipts(receipts_df, inn="12").isEmpty()


@pytest.mark.parametrize("top_rows", [1, 1000])
def test_pagination_has_no_overlaps_or_gaps(pages, monkeypatch, top_rows):
    monkeypatch.setattr(browse, "MAX_TOP_ROWS", top_rows)
    receipts_df = browse.browsable_receipts(pages)
    result_pages = [
        to_sorted_rows(
            browse.page_receipts(receipts_df, page_num, 3).drop("created_at")
        )
        for page_num in range(3)
    ]
    assert result_pages == [
        [(0, "d", True), (1, "b", True), (2, "c", True)],
        [(3, "a", False), (4, "e", False)],
        [],
    ]
    assert_rows_equal(
        browse.page_receipts(receipts_df, limit=1, newest_first=False).select(
            "receipt_key"
        ),
        ["a"],
    )


def test_search_uses_latest_body_and_does_not_match_across_names(spark, pages):
    bodies = [
        make_body_row(1, "a", "Чай"),
        make_body_row(2, "a", "Кофе"),
        make_body_row(3, "b", "Иван-ЧАЙ", "чай"),
        make_body_row(4, "c", "ча", "й"),
    ]
    receipts_df = browse.searchable_receipts(
        pages, create_df(spark, "fiscal_docs", bodies)
    )
    assert_rows_equal(
        browse.search_receipts(receipts_df, "Чай").drop("created_at"), [(0, "b", 1)]
    )
    assert_rows_equal(
        browse.search_receipts(receipts_df, "альфа", limit=1, offset=4).drop(
            "created_at"
        ),
        [(4, "e", 5)],
    )
