"""Tests that injected and paraphrased benchmark items are detected and clean documents are kept. Items are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    create_df,
    read_table_rows,
    make_edge_case_rows,
    prose,
)
from tests.support.compare import assert_rows_equal
from tillroll.llm import decontamination, latent
from tillroll.llm.decontamination import (
    ContaminationCriteria,
    lcs_length,
    drop_contaminated,
    find_contamination,
)
from tillroll.llm.postings import Postings
from tillroll.llm.queries import benchmark_leaks


def create_benchmark_df(spark, rows):
    return create_df(
        spark, rows, item_id=pa.int64(), text=pa.string(), solution=pa.string()
    )


@settings(deadline=None)
@given(st.text("abc", max_size=12), st.text("abcd", max_size=20))
def test_lcs_length_matches_dynamic_programming(pattern, text):
    dp = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(pattern), len(text)):
        dp[i + 1, j + 1] = max(
            dp[i, j] + (pattern[i] == text[j]), dp[i, j + 1], dp[i + 1, j]
        )
    masks = [
        sum(
            1 << pos for pos, pattern_char in enumerate(pattern) if pattern_char == char
        )
        for char in text
    ]
    assert lcs_length(masks, len(pattern)) == dp[-1, -1]


def test_randomized_basis_approximates_exact_svd(spark):
    rng = np.random.default_rng(0)
    texts = [
        (rng.integers(0, 12, rng.integers(1, 200)) + 10 * (n % 5)).astype("<u2")
        for n in range(60)
    ]

    def count_terms(docs):
        starts = (
            (text, start)
            for text in docs
            for start in range(0, max(len(text) - 16, 1), 16)
        )
        return np.array(
            [
                np.bincount(text[start : start + 32], minlength=52)
                for text, start in starts
            ]
        )

    corpus_df = spark.createDataFrame(
        [(text.tobytes(),) for text in texts], "terms binary"
    ).repartition(3)
    idf, passage_count = latent.inverse_frequencies(corpus_df, 52)
    assert passage_count == len(count_terms(texts))
    assert np.allclose(
        idf[1:],
        np.log1p((passage_count + 1) / ((count_terms(texts) > 0).sum(axis=0) + 1))[1:],
    )
    queries = latent.Passages(pa.array([text.tobytes() for text in texts[:5]]), 52)
    basis = latent.latent_basis(corpus_df, idf, passage_count, queries, rank=5)
    blocks = [count_terms(docs) * idf for docs in (texts, texts[:5])]
    matrix = np.vstack(
        [
            block / np.linalg.norm(block, axis=1, keepdims=True) / len(block) ** 0.5
            for block in blocks
        ]
    )
    assert np.allclose(basis.T @ basis, np.eye(5), atol=1e-5)
    assert np.allclose(
        np.linalg.norm(matrix @ basis, axis=0), np.linalg.svd(matrix).S[:5], rtol=0.01
    )


def test_detects_leaks_in_sample_dataset(spark, medium_dir):
    def read_normalized_texts(table, id_column):
        rows = read_table_rows(medium_dir, table, id_column, "text")
        return {
            row_id: " ".join(re.findall(r"[^\W_]+", text.casefold()))
            for row_id, text in rows
        }

    items = read_normalized_texts("benchmark", "item_id")
    leaks = {
        doc_id: [str(item_id) for item_id in sorted(items) if items[item_id] in text]
        for doc_id, text in read_normalized_texts("documents", "doc_id").items()
    }
    expected = [
        (doc_id, bool(ids), len(ids), ",".join(ids), 1.0 * bool(ids))
        for doc_id, ids in leaks.items()
    ]
    assert sum(map(bool, leaks.values())) > 10
    assert_rows_equal(benchmark_leaks(spark, medium_dir), expected)


def test_latent_search_has_high_paraphrase_recall_against_exhaustive_search(
    spark, small_dir
):
    rng = random.Random(0)
    items = read_table_rows(small_dir, "benchmark", "item_id", "text")
    rows = []
    for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text"):
        words = text.split()
        paraphrase = items[doc_id % len(items)][1].split()
        for pos in rng.sample(range(len(paraphrase)), len(paraphrase) // 4):
            paraphrase[pos] = rng.choice(
                ["", rng.choice(words), f"{paraphrase[pos]} {rng.choice(words)}"]
            )
        pos = rng.randrange(len(words))
        rows.append((doc_id, " ".join(words[:pos] + paraphrase + words[pos:])))

    def find_pairs(criteria):
        matches_df = find_contamination(
            create_documents_df(spark, rows),
            create_benchmark_df(spark, items),
            criteria=criteria,
        )
        return set(matches_df.select("doc_id", "item_id").collect())

    ground_truth = find_pairs(ContaminationCriteria(min_cosine=-1))
    retrieved = find_pairs(ContaminationCriteria(rank=24, min_cosine=0.5))
    assert len(ground_truth) >= 195 and retrieved <= ground_truth
    assert len(retrieved) >= 0.97 * len(ground_truth)


def test_paraphrase_detection_uses_latent_search_by_default(spark, monkeypatch):
    item = prose("item", 60, 60).split()
    paraphrase = " ".join(
        "other" if pos % 5 == 0 else word for pos, word in enumerate(item)
    )
    corpus_df = create_documents_df(
        spark,
        [
            (1, f"{prose(1, 50)} {paraphrase}"),
            (2, " ".join(item[20:33])),
            (3, prose(3, 90)),
        ],
    )
    benchmark_df = create_benchmark_df(spark, [(1, " ".join(item))])
    assert_rows_equal(
        find_contamination(corpus_df, benchmark_df).select("doc_id", "quoted"),
        [(1, False), (2, True)],
    )

    monkeypatch.setattr(
        decontamination,
        "latent_basis",
        lambda _, idf, *args: np.zeros((len(idf), 1), np.float32),
    )
    assert_rows_equal(
        find_contamination(corpus_df, benchmark_df).select("doc_id", "quoted"),
        [(2, True)],
    )


def test_detects_all_quotes_from_large_benchmark(spark):
    items = [(n, prose(f"item {n}", 59 if n % 2 else 100)) for n in range(1500)]
    rows = [
        (
            n,
            " ".join(
                [
                    prose(n, 40 + n % 16),
                    *text.split()[n % 47 : n % 47 + 13],
                    prose(f"end {n}", 40),
                ]
            ),
        )
        for n, text in items[:200]
    ]
    matches_df = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert_rows_equal(
        matches_df.select("doc_id", "item_id", "quoted"),
        [(n, n, True) for n, _ in rows],
    )


@settings(deadline=None, max_examples=200)
@given(st.integers(0, 1 << 30), st.integers(8, 64), st.integers(3, 60))
def test_inverted_index_matches_exhaustive_search(seed, length, term_count):
    rng = np.random.default_rng(seed)
    item = rng.integers(1, term_count, length)
    idf = rng.uniform(0.7, 9, term_count).astype(np.float32)
    leaks = [
        item,
        item[:0],
        item[:13],
        item[-12:],
        *(item[rng.random(length) < rate] for rate in (0.4, 0.6, 0.8)),
    ]
    noise = [
        [rng.integers(0, term_count, rng.integers(0, 70)) for _ in range(2)]
        for _ in leaks
    ]
    texts = [
        np.concatenate([prefix, leak, suffix])
        for leak, (prefix, suffix) in zip(leaks, noise)
    ]
    texts += [item[:0], np.concatenate([np.zeros(26, int), item[:6]]), item[6:13]]

    def contains(text, phrase):
        return bytes(phrase.tolist()) in bytes(text.tolist())

    def compute_overlap(span):
        masks = [
            sum(1 << pos for pos in np.flatnonzero(item == term).tolist())
            for term in span
        ]
        idf_coverage = idf[item][np.isin(item, span)].sum(dtype=float) / idf[item].sum(
            dtype=float
        )
        return min(lcs_length(masks, length) / length, round(idf_coverage, 9))

    expected = []
    for row_idx, text in enumerate(texts):
        starts = range(0, max(len(text) - 16, 1), 16)
        max_overlap = max(
            compute_overlap(text[max(start - length, 0) : start + 32 + length])
            for start in starts
        )
        quoted = any(contains(text, item[i : i + 13]) for i in range(length - 12))
        answer_found = contains(text, item[-2:])
        if quoted or max_overlap >= (0.4 if answer_found else 0.6):
            expected.append((row_idx, max_overlap, quoted, answer_found))
    passages = latent.Passages(
        pa.array([text.astype("<u2").tobytes() for text in texts]), term_count
    )
    item_part = decontamination._ItemPart(0, item, item, item[-2:])
    assert (
        sorted(
            item_part.evidence(
                Postings(passages, term_count), True, idf, ContaminationCriteria()
            )
        )
        == expected
    )


def test_overlap_thresholds_apply_to_short_items(spark):
    words_10, words_15, words_5 = (
        [f"w{length}x{pos}" for pos in range(length)] for length in (10, 15, 5)
    )
    items = [
        (1, " ".join(words_10), "nine"),
        (2, " ".join(words_15), "forty two"),
        (3, " ".join(words_5)),
        (4, "ba be"),
    ]
    leaks = [
        words_10[:7],
        words_10[:5],
        [*words_15[:7], "forty two"],
        words_15[:7],
        words_5,
        words_5[:4],
        ["ba be"],
    ]
    rows = [
        (n, " ".join([prose(n, 400), *leak, prose(f"end {n}", 400)]))
        for n, leak in enumerate(leaks)
    ]
    # Add the words omitted above to other documents so that all words of an item have a similar IDF weight.
    rows += [
        (10 + n, " ".join(reversed(words_10[7:] + words_15[7:]))) for n in range(4)
    ]
    matches_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        answer="solution",
    )
    assert_rows_equal(matches_df.select("doc_id", "item_id"), [(0, 1), (2, 2), (4, 3)])


def test_handles_answers_edge_cases_and_multi_block_benchmark(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1500)
    question = prose("question", 30, 30).split()
    essay = prose("essay", 180, 180).split()
    partial_question = " ".join(
        word if pos % 2 else "other" for pos, word in enumerate(question)
    )
    items = [
        (1, " ".join(question), "forty two"),
        (2, " ".join(essay)),
        (3, None),
        (4, ""),
        (5, "ba be"),
    ]
    items += [(None, prose("twice", 20)), items[0]]
    rows = make_edge_case_rows() + [
        (1, f"{prose(1, 200_000)} «{' — '.join(question).upper()}»"),
        (2, f"{partial_question} {prose(2, 80)} Forty-two!"),
        (3, f"{partial_question} {prose(3, 80)} forty three"),
        (4, " ".join(essay[60:120])),
        (5, " ".join(question[:12])),
        (6, " ".join(question[12:24])),
        (7, " ".join(reversed(question))),
        (8, " ".join([prose(8, 40), *question[5:18], prose(-8, 40)])),
    ]
    matches_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        answer="solution",
    )
    expected = [
        (1, 1, False),
        (2, 1, True),
        (4, 2, False),
        (8, 1, False),
        (905, None, True),
    ]
    assert_rows_equal(matches_df.select("doc_id", "item_id", "answer_found"), expected)


def test_handles_empty_inputs(spark):
    corpus_df = create_documents_df(spark, [(1, prose(1, 40))])
    assert_rows_equal(
        drop_contaminated(corpus_df, create_benchmark_df(spark, [])),
        corpus_df.collect(),
    )
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, prose(1, 40))])
    ).isEmpty()
