"""Tests that license templates allow variation only in optional and replaceable text. Holder names are fictitious."""

import re

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    read_table_rows,
    make_edge_case_rows,
    prose,
)
from tests.support.compare import assert_rows_equal
from tillroll.llm.automata import Automaton
from tillroll.llm.licenses import LICENSE_PHRASES, scan_licenses
from tillroll.llm.queries import license_labels

ISC_LICENSE_TEXT = """# Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
# hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
# The software is provided "as is" and Example Works Ltd. disclaims all warranties with regard to this software
# including all implied warranties of merchantability and fitness. In no event shall the author be liable for any
# special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or
# profits, whether in an action of contract, negligence or other tortious action, arising out of or in connection
# with the use or performance of this software."""


def expected_license_mentions(text):
    words = [
        word.decode()
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    ]
    mentions = [
        (pos, label)
        for phrase, label in LICENSE_PHRASES.items()
        for pos, word in enumerate(words)
        if phrase.startswith(word)
        and words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [pos for pos, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(["a", "b", "c", "d", "ab", "bc", "cd", "da"]), max_size=12
    ).map("".join)
)
def test_automaton_matches_equivalent_regex(letters):
    template = """a <<beginOptional>> b <<beginOptional>> c <<endOptional>><<endOptional>>
        <<var;name="choice";match="d|c d">> <<var;name="free";match=".+">> b"""
    automaton = Automaton(template, {b"a": 1, b"b": 2, b"c": 3, b"d": 4})
    pattern = re.compile("a(bc?)?(d|cd).+b")
    token_ids = np.array([" abcd".index(letter) for letter in letters], int)
    starts, ends = automaton.matches(token_ids, np.full(len(token_ids), len(token_ids)))
    assert list(zip(starts, ends)) == [
        match.span() for match in pattern.finditer(letters)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "bc", "d", "x" * 45]), max_size=10).map(
            "".join
        ),
        max_size=3,
    )
)
@example(
    [
        "a" + "x" * 45 + "b" + "x" * 45 + "bc" + "x" * 90 + "bc" + "x" * 50 + "d",
        "axbc" + "x" * 51 + "d",
    ]
)
@example(["a" + "x" * 45, "bcd"])
def test_variable_region_is_bounded_only_by_pattern_and_document_end(texts):
    template = (
        'a <<var;name="free";match=".+">> b c <<var;name="bounded";match=".{0,99}">> d'
    )
    lengths = np.array([len(text) for text in texts], int)
    token_ids = np.array(["xabcd".index(letter) for letter in "".join(texts)], int)
    starts, _ = Automaton(template, {}).matches(
        token_ids, np.repeat(lengths.cumsum(), lengths)
    )
    # At most 50 space-separated one-letter words fit in 99 characters.
    expected = {
        row_idx
        for row_idx, text in enumerate(texts)
        if re.search("a.+bc.{0,50}d", text)
    }
    assert set(np.searchsorted(lengths.cumsum(), starts, "right")) == expected


def test_licenses_with_long_holder_lists_are_matched_separately(spark):
    text = ISC_LICENSE_TEXT.replace("Example Works Ltd.", prose(1, 41)).replace(
        "the author", prose(2, 5000)
    )
    prefix = text[: text.index("disclaims")]
    rows = [(1, text), (2, f"{text} {text}"), (3, f"{prefix} {text}"), (4, prefix)]
    word_count = expected_license_mentions(text)[0]
    matches_df = (
        scan_licenses(create_documents_df(spark, rows))
        .selectExpr("doc_id", "inline(matches)")
        .drop("is_phrase")
    )
    expected_starts = [
        (1, 0),
        (2, 0),
        (2, word_count),
        (3, expected_license_mentions(prefix)[0]),
    ]
    assert_rows_equal(
        matches_df,
        [
            (doc_id, "isc", first_word, word_count)
            for doc_id, first_word in expected_starts
        ],
    )


@pytest.mark.parametrize(
    "template",
    ["<<beginOptional>> a", "a <<endOptional>>", "<<beginOptional>>a<<endOptional>>"],
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError, match="template"):
        Automaton(template, {})


def test_template_matching_handles_edge_cases(spark, tmp_path):
    cases = {
        ISC_LICENSE_TEXT: ("isc", 1.0),
        ISC_LICENSE_TEXT.replace("with or without fee", "without fee"): ("", 0.0),
        "Released under the terms of the MIT licence": ("mit", 1.0),
        "licensed under a Creative Commons Attribution-ShareAlike 3.0 license": (
            "cc-by-sa-3.0",
            1.0,
        ),
        "Licensed under CC BY-NC 4.0. cc by cc-by": ("cc-by,cc-by-nc-4.0", 1.0),
        "the APACHE\nlicense is not the mit licenseé": ("apache", 0.5),
        "it ends with the mit": ("", 0.0),
        "license begins the next": ("", 0.0),
        prose(1, 200_000)
        + " licensed under the GNU General Public License v3": ("gpl,gpl-3.0", 1.0),
    }
    rows = [*enumerate(cases), *make_edge_case_rows(10)]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, *expected_license_mentions(text), *cases.get(text, ("", 0.0)))
        for doc_id, text, *_ in rows
    ]
    assert_rows_equal(license_labels(spark, str(tmp_path)), expected)


def test_detects_licenses_in_sample_dataset(spark, medium_dir):
    result = license_labels(spark, medium_dir).toArrow()
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        result.drop(["labels", "score"]),
        [(doc_id, *expected_license_mentions(text)) for doc_id, text in rows],
    )
    assert {"apache,apache-2.0", "gpl,gpl-3.0", "all-rights-reserved"} <= set(
        result["labels"].to_pylist()
    )


def test_handles_empty_input(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
