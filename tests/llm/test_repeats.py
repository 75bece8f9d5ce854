"""Tests for the column-wise suffix index and repeated substring removal, checked against brute force."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    read_table_rows,
    make_edge_case_rows,
    prose,
)
from tests.support.compare import assert_rows_equal
from tillroll.llm import bwt, repeats
from tillroll.llm.queries import repeated_strings


def remove_repeats_brute_force(rows, min_length):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[offset : offset + min_length]
        for text in texts
        for offset in range(len(text) - min_length + 1)
    )
    for row, text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - min_length + 1):
            if window_counts[text[offset : offset + min_length]] > 1:
                repeat_mask[offset : offset + min_length] = True
        boundaries = (
            np.flatnonzero(np.diff(repeat_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in boundaries]
        yield row[0], len(text), int(repeat_mask.sum()), spans, np.frombuffer(
            text, np.uint8
        )[~repeat_mask].tobytes()


@pytest.mark.parametrize("alphabet", [1, 2, 5, 40])
@pytest.mark.parametrize("external", [False, True])
def test_suffix_index_matches_naive_sort(alphabet, external, tmp_path, monkeypatch):
    monkeypatch.setattr(bwt, "BLOCK_ROWS", 16)
    rng = random.Random(alphabet)
    strings = [
        [rng.randint(1, alphabet) for _ in range(rng.randint(1, 20))] for _ in range(12)
    ]
    strings.append(strings[0])
    starts = np.cumsum([0, *map(len, strings)])
    expected = sorted(
        (string[offset:], start + offset, string[offset - 1] if offset else 0)
        for start, string in zip(starts, strings)
        for offset in range(len(string) + 1)
    )
    blocks = list(
        bwt.iter_sorted_suffixes(
            np.concatenate(strings),
            np.diff(starts),
            str(tmp_path) if external else None,
        )
    )
    suffix_array, bwt_symbols, lcp_array = (
        np.concatenate(field).tolist() for field in zip(*blocks)
    )
    assert list(zip(suffix_array, bwt_symbols)) == [row[1:] for row in expected]
    assert lcp_array == [
        0,
        *(
            len(os.path.commonprefix([a[0], b[0]]))
            for a, b in zip(expected, expected[1:])
        ),
    ]
    assert (len(blocks) > 1) == external and not os.listdir(tmp_path)


def test_repeated_strings_match_brute_force(spark, small_dir):
    reference_rows = remove_repeats_brute_force(
        read_table_rows(small_dir, "documents", "doc_id", "text"), 400
    )
    expected = [
        (*fields, len(spans), hashlib.sha256(cleaned_bytes).hexdigest())
        for *fields, spans, cleaned_bytes in reference_rows
    ]
    assert_rows_equal(repeated_strings(spark, small_dir), expected)


def test_handles_edge_case_rows_and_repeats_at_length_threshold(spark):
    shared_text = prose("shared", 200).encode("ascii", "ignore").decode()
    rows = make_edge_case_rows(40_000) + [
        (1, f"A{shared_text[:400]}B"),
        (2, f"C{shared_text[:400]}D{shared_text[500:899]}E"),
        (3, f"F{shared_text[500:899]}G"),
        (4, "x" * 400),
        (5, "y" * 401),
        (6, "é" + "ab " * 900),
        (7, shared_text[:200]),
        (8, shared_text[200:400]),
    ]
    expected = list(remove_repeats_brute_force(rows, 400))
    assert [row[2] for row in expected[-8:]] == [400, 400, 0, 0, 401, 2700, 0, 0]
    assert_rows_equal(
        repeats.remove_repeated_substrings(create_documents_df(spark, rows)), expected
    )


@pytest.mark.parametrize("length", [23, 40])
def test_splitting_hot_anchors_matches_brute_force(
    spark, as_if_large, monkeypatch, length
):
    monkeypatch.setattr(repeats, "CROWD", 4)
    monkeypatch.setattr(repeats, "COLLECTION_BYTES", 2000)
    monkeypatch.setattr(bwt, "BLOCK_ROWS", 500)
    passage = prose("hot", 30)
    rows = [(n, f"{prose(n, 8)}{passage}{prose(-n, 8)}") for n in range(20)]
    rows += [
        (100 + n, passage[: 7 * n] + "!" + passage[7 * n + 1 :]) for n in range(20)
    ]
    rows += [(200 + n, prose(n + 0.5, 6) + " la" * (10 + n)) for n in range(12)] + [
        (300, prose("copy", 20))
    ] * 9
    assert_rows_equal(
        repeats.remove_repeated_substrings(create_documents_df(spark, rows), length),
        remove_repeats_brute_force(rows, length),
    )


def test_handles_empty_input(spark):
    assert repeats.remove_repeated_substrings(create_documents_df(spark, [])).isEmpty()
