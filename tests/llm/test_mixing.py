"""Tests that entropy balancing meets each source's target using exponentially tilted sampling rates."""

import math
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    create_documents_df,
    read_table_rows,
    make_edge_case_rows,
    prose,
    split_words,
)
from tillroll.llm.mixing import mix_documents, compute_sampling_rates
from tillroll.llm.queries import rotating_weights, source_mix


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}, {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in sizes if source not in capped
        )
        over_cap = {
            source: 3 * size
            for source, size in sizes.items()
            if scale * weights[source] > 3 * size
        }
        if len(over_cap) == len(capped):
            return sizes, {
                source: capped.get(source, scale * weights[source]) for source in sizes
            }
        capped = over_cap


def assert_balanced(mixed_rows, input_rows, repeats=1):
    sizes, targets = expected_targets(input_rows)
    assert Counter((row.doc_id, row.size) for row in mixed_rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in input_rows
    )
    rows_by_source = defaultdict(list)
    for row in mixed_rows:
        rows_by_source[row.source].append(row)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
    for source, source_rows in rows_by_source.items():
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            targets[source], rel=2e-6
        )
        sampled_words = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_words - targets[source]) <= (repeats - 0.5) * max(
            row.size for row in source_rows
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if 1e-200 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_sample_dataset_sources_meet_targets(spark, medium_dir):
    mixed_rows = source_mix(spark, medium_dir).collect()
    assert_balanced(
        mixed_rows, read_table_rows(medium_dir, "documents", "doc_id", "text", "source")
    )
    assert all(row.taken == row.copies * row.size for row in mixed_rows)


def test_handles_edge_cases_with_skewed_capped_and_zero_word_sources(
    spark, as_if_large
):
    rows = [(doc_id, prose(doc_id, 5 + doc_id % 40), "hot") for doc_id in range(150)]
    rows += [*make_edge_case_rows(3000), (200, "tiny text", "c"), (201, "", "wordless")]
    corpus_df = create_documents_df(spark, rows)
    mixed_rows = compute_sampling_rates(corpus_df, rotating_weights).collect()
    assert_balanced(mixed_rows, rows, repeats=2)
    assert [row.copies for row in mixed_rows if row.source == "c"] == [3]

    sampled_df = mix_documents(corpus_df.repartition(3), rotating_weights)
    assert sampled_df.columns == corpus_df.columns
    expected = Counter(
        (row.doc_id, copy + 1, "extra")
        for row in mixed_rows
        for copy in range(row.copies)
    )
    assert (
        Counter((row.doc_id, row.copy, row.size) for row in sampled_df.collect())
        == expected
    )


def test_handles_explicit_weights_reduced_budget_and_long_text(spark):
    rows = [(doc_id, prose(doc_id, 1000), "ab"[doc_id % 2]) for doc_id in range(40)] + [
        (40, "x " * 600_000, "c")
    ]
    weights_df = spark.createDataFrame(
        [("a", 3), ("b", 1), ("absent", 5)], "source string, weight int"
    )
    rates_df = compute_sampling_rates(
        create_documents_df(spark, rows), weights_df, budget=1 / 16
    )
    copies_per_source = (
        rates_df.groupBy("source", "source_size").sum("copies").collect()
    )
    assert sorted(copies_per_source) == [
        ("a", 20_000, 30),
        ("b", 20_000, 10),
        ("c", 600_000, 0),
    ]


def test_handles_empty_input(spark):
    assert compute_sampling_rates(
        create_documents_df(spark, []), rotating_weights
    ).isEmpty()
