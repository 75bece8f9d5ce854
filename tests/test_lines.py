"""Property checks for purchase line queries whose results are approximate or non-deterministic."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support.compare import assert_rows_equal, to_sorted_rows, run_sql
from tests.support.tables import read_rows
from tillroll.operators.unify import build_unified_lines
from tillroll.queries import labels, quality, reports, unify
from tillroll.queries.common import read_raw_tables
from tillroll.queries.expected import build_expected_sql

PURCHASE_LINES_SQL = build_expected_sql("purchase_lines")


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_scraped_items(data_dir):
    return [
        item
        for body in read_rows(data_dir, "fiscal_docs")
        for item in body["line_items"] or []
        if item
    ]


@pytest.mark.parametrize("stored", [True, False])
def test_unified_lines_have_sequential_ids_with_scraped_lines_first(
    spark, data_dir, stored
):
    lines = (
        unify.unify_receipt_lines(spark, data_dir)
        if stored
        else build_unified_lines(*read_raw_tables(spark, data_dir))
    )
    table = lines.toArrow().sort_by("basket_id")
    assert table["basket_id"].to_pylist() == list(range(len(table)))
    assert table["source"].to_pylist() == sorted(
        table["source"].to_pylist(), reverse=True
    )
    assert_rows_equal(
        table.drop_columns("basket_id"),
        to_sorted_rows(run_sql(data_dir, PURCHASE_LINES_SQL)),
    )


def test_distinct_items_keeps_one_line_per_item_and_prefers_labelled_lines(
    spark, data_dir
):
    candidates_sql = f"""
        SELECT item, count(*) OVER same, count(nullif(item_type, 'Не определена')) OVER same > 0 AS labelled,
               source, source_key, "timestamp", brand_name, item_price, item_quantity,
               nullif(item_type, 'Не определена') AS known
        FROM ({PURCHASE_LINES_SQL}) WHERE item IS NOT NULL
        WINDOW same AS (PARTITION BY item) QUALIFY labelled = (known IS NOT NULL)
    """
    candidates = set(to_sorted_rows(run_sql(data_dir, candidates_sql)))
    actual = to_sorted_rows(labels.distinct_items(spark, data_dir))
    assert set(actual) <= candidates
    assert sorted(row[0] for row in actual) == sorted({row[0] for row in candidates})


def test_approx_outlier_fences_are_within_tolerance_with_exact_counts(spark, data_dir):
    check_lines = [
        line | {"quantity": line["item_count"]}
        for line in read_rows(data_dir, "check_lines")
    ]
    sources, rows = {
        "json": read_scraped_items(data_dir),
        "csv": check_lines,
    }, quality.approx_outlier_fences(spark, data_dir)
    rows = to_sorted_rows(rows)
    assert len({row[:2] for row in rows}) == len(rows) == 4
    for source, column, count, q1, q3, lower, upper, outlier_count in rows:
        values = sorted(
            item[column] for item in sources[source] if item[column] is not None
        )
        for quartile, probability in ((q1, 0.25), (q3, 0.75)):
            min_rank = bisect_left(values, quartile)
            max_rank = bisect_right(values, quartile) - 1
            tolerance = count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= (count - 1) * probability
                <= max_rank + tolerance
            )
        assert (count, lower, upper) == (
            len(values),
            q1 - 3 * (q3 - q1),
            q3 + 3 * (q3 - q1),
        )
        assert outlier_count == sum(not lower <= value <= upper for value in values)


def test_approx_distinct_item_counts_are_within_tolerance(spark, data_dir):
    exact_counts_sql = """
        SELECT shop_name, count(DISTINCT name) FROM check_headers JOIN check_lines USING (check_id)
        WHERE shop_name IS NOT NULL AND name IS NOT NULL GROUP BY ROLLUP (shop_name)
    """
    counts = dict(to_sorted_rows(run_sql(data_dir, exact_counts_sql)))
    rows = to_sorted_rows(reports.approx_distinct_items(spark, data_dir))
    assert len(rows) == len(counts)
    for scope, shop, estimate in rows:
        assert scope == ("all" if shop is None else "shop")
        assert abs(estimate - counts[shop]) <= max(2, 0.05 * counts[shop])


def test_frequent_item_name_counts_are_within_error_bounds(spark, data_dir):
    items = [*read_scraped_items(data_dir), *read_rows(data_dir, "check_lines")]
    counts = Counter(item["name"] for item in items if item["name"] is not None)
    total = counts.total()
    rows = to_sorted_rows(reports.frequent_item_names(spark, data_dir))
    assert {name for name, count in counts.items() if count >= 0.001 * total} <= {
        name for name, _, _ in rows
    }
    for name, estimate, reported_total in rows:
        assert reported_total == total
        assert abs(estimate - counts[name]) <= 0.0005 * total <= counts[name]
