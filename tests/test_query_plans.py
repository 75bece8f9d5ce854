"""Tests for the physical plan properties that let queries scale to large inputs."""

import re

import pytest

from tillroll.operators import skew
from tillroll.operators.labels import filter_labelled_lines
from tillroll.operators.unify import unify_stages
from tillroll.queries import browse, common, labels, quality, reports


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scan_detail(plan: str, prefix: str) -> str:
    return " ".join(line for line in plan.splitlines() if line.startswith(prefix))


def test_salted_joins_prune_unused_columns_and_nested_fields(
    spark, awkward_dir, as_if_large, plan_of
):
    plan = plan_of(quality.source_coverage(spark, awkward_dir))
    assert "_lane" in plan
    for unused_column in (
        "item_count",
        "check_sum",
        "shop_name",
        "check_datetime",
        "kkt_owner",
        "quantity",
    ):
        assert unused_column not in get_scan_detail(plan, "ReadSchema")


@pytest.mark.parametrize(
    "query", [quality.approx_outlier_fences, reports.brand_basket_summary]
)
def test_item_aggregations_prune_name_field(spark, small_dir, plan_of, query):
    assert "line_items:array<struct<name" not in get_scan_detail(
        plan_of(query(spark, small_dir)), "ReadSchema"
    )


def test_join_without_hot_keys_skips_salting_and_pushes_down_filters(
    spark, small_dir, monkeypatch, plan_of
):
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 0)
    plan = plan_of(
        common.load_purchase_lines(spark, small_dir).filter("item_type = 'Рыба'")
    )
    assert "_lane" not in plan and "Broadcast" not in plan
    assert "EqualTo(category,Рыба)" in get_scan_detail(plan, "PushedFilters")
    assert "fiscal_docs" not in plan


def test_salted_join_pushes_down_name_and_category_filters(
    spark, awkward_dir, as_if_large, plan_of
):
    plan = plan_of(
        filter_labelled_lines(common.load_purchase_lines(spark, awkward_dir))
    )
    assert "_right_lane" in plan
    assert "IsNotNull(name)" in get_scan_detail(plan, "PushedFilters")
    assert "Not(EqualTo(category," in get_scan_detail(plan, "PushedFilters")


@pytest.mark.parametrize(
    "query", [labels.fill_types_from_names, reports.monthly_category_spend]
)
def test_hot_key_detection_does_not_run_joins(
    spark, small_dir, monkeypatch, plan_of, query
):
    probed_sides, original_probe = [], skew._probe
    monkeypatch.setattr(
        skew,
        "_probe",
        lambda key, *sides: probed_sides.extend(sides) or original_probe(key, *sides),
    )
    query(spark, small_dir)
    assert probed_sides and not any("Join" in plan_of(side) for side in probed_sides)


@pytest.mark.parametrize("query", [browse.page_receipts, browse.search_receipts])
def test_pagination_limits_rows_before_shuffle_without_materializing_matches(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert (
        re.search(r"row_number\(\), \d+, Partial", plan) and "ExistingRDD" not in plan
    )


def test_filter_receipts_uses_single_scan_without_join(spark, small_dir, plan_of):
    plan = plan_of(browse.filter_receipts(spark, small_dir))
    assert "Join" not in plan and plan.count("ReadSchema") == 1


def test_unify_stages_assigns_ids_without_shuffle_or_sort(spark, small_dir, plan_of):
    plan = plan_of(unify_stages(*common.load_source_stages(spark, small_dir)))
    assert ") Exchange" not in plan and "Sort" not in plan


def test_top_items_limits_rows_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        reports.top_items_per_shop(spark, small_dir)
    )
