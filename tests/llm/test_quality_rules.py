"""Tests for document quality metrics and host filtering by smoothed failure rate."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tillroll.llm.measures import measure
from tillroll.llm.quality_rules import (
    extract_domain,
    drop_rejected,
    fit_prior,
    evaluate_documents,
)
from tillroll.llm.queries import QUALITY_VERDICTS_SQL, quality_verdicts

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def expected_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(covered),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aé😀#\u00a0  \n\r", max_size=40), min_size=1, max_size=5
    )
)
def test_metrics_match_reference_implementation(texts):
    metrics = measure(pa.array(texts, pa.string()))
    assert list(zip(*(metrics[name] for name in METRIC_COLUMNS))) == [
        expected_quality_metrics(text) for text in texts
    ]


def test_quality_verdicts_match_sql(spark, small_dir):
    assert_matches_sql(
        quality_verdicts(spark, small_dir), small_dir, QUALITY_VERDICTS_SQL
    )


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    documents_df = create_documents_df(spark, rows)
    expected = [
        (doc_id, *expected_quality_metrics(text), len(split_words(text)) >= 50)
        for doc_id, text, _ in rows
    ]
    assert_rows_equal(
        evaluate_documents(documents_df).select("doc_id", *METRIC_COLUMNS, "kept"),
        expected,
    )
    assert_rows_equal(
        drop_rejected(documents_df), documents_df.filter("length(text) > 100").collect()
    )


def test_smoothed_failure_rate_rejects_spam_host_and_keeps_small_host(
    spark, as_if_large
):
    url_counts = {f"https://site{i}.test/a": (18, 2) for i in range(30)}
    url_counts |= {
        "http://www.Spam.test": (3, 17),
        "http://m.spam.test": (3, 17),
        "http://small.test": (1, 2),
        None: (1, 9),
    }
    rows = [
        (text, url)
        for url, (n_passed, n_failed) in url_counts.items()
        for text in [prose(url, 60)] * n_passed + ["short"] * n_failed
    ]
    evaluated_df = evaluate_documents(
        create_documents_df(spark, [(n, *row) for n, row in enumerate(rows)]),
        host=extract_domain("source"),
    )
    passed_by_host = {
        row.host: row for row in evaluated_df.filter("size(failed_rules) = 0").collect()
    }
    assert [host for host, row in passed_by_host.items() if not row.kept] == [
        "spam.test"
    ]
    assert (
        0.1
        < passed_by_host["small.test"].host_failure_rate
        < 0.5
        < passed_by_host["spam.test"].host_failure_rate
        < 0.9
    )
    assert passed_by_host[None].host_failure_rate is None


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = random.Random(0)
    sizes = [rng.randint(5, 200) for _ in range(3000)]
    host_counts = [
        (size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes
    ]
    prior = fit_prior(
        spark.createDataFrame(host_counts, "documents bigint, failed bigint")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_handles_empty_input(spark):
    assert evaluate_documents(create_documents_df(spark, [])).isEmpty()
