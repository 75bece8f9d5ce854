"""Detect license texts, notices and mentions in documents."""

from collections.abc import Mapping, Sequence
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.arrays import to_lists
from tillroll.llm.automata import Automaton
from tillroll.llm.words import NOT_ALPHANUMERIC, Columns, Words, map_texts

# Phrases that only mention a license family, mapped to that family's label.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_MATCH_LIST_TYPE = "array<struct<label: string, first_word: bigint, word_count: bigint, is_phrase: boolean>>"


def load_bundled_templates() -> list[tuple[str, str]]:
    """Load (label, template) pairs from ``license_templates`` and append the generated Creative Commons notices.

    Each file is named after its label and holds one template per license variant, separated by ``---`` lines.
    """
    paths = sorted(
        (files("tillroll.llm") / "license_templates").iterdir(),
        key=lambda path: path.name,
    )
    return [
        (path.name.removesuffix(".txt"), template)
        for path in paths
        for template in path.read_text(encoding="utf-8").split("\n---\n")
    ] + _build_creative_commons_templates()


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and all license ``matches``, sorted by start position.

    Each match has the ``label`` of its template or phrase, a zero-based ``first_word``, ``word_count`` and
    ``is_phrase``. A template (see :mod:`automata`) matches only where all its required words appear exactly.
    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. The scan needs no shuffle.

    Null or empty texts have no words and no matches; long texts are scanned in full. Matches may overlap, and phrases
    come first among matches with the same start. Rows with null or duplicate ids are scanned normally, and empty
    input produces an empty result.
    """
    patterns = [(label, phrase) for phrase, label in phrases.items()]
    patterns += load_bundled_templates() if templates is None else templates
    vocabulary: dict[bytes, int] = {}
    automata = [Automaton(pattern, vocabulary) for _, pattern in patterns]
    known_words = pa.array(list(vocabulary), pa.large_binary())
    labels = pa.array([label for label, _ in patterns])

    def scan_batch(texts: pa.Array) -> Columns:
        words = Words(texts, NOT_ALPHANUMERIC, lower_ascii=True)
        word_ids = words.look_up(known_words)
        text_ends = words.firsts[words.rows + 1]
        match_spans = [automaton.matches(word_ids, text_ends) for automaton in automata]
        pattern_ids = np.repeat(
            np.arange(len(match_spans)), [len(starts) for starts, _ in match_spans]
        )
        starts, ends = map(np.concatenate, zip(*match_spans))
        order = np.argsort(starts, kind="stable")
        pattern_ids, starts, ends = pattern_ids[order], starts[order], ends[order]
        rows = words.rows[starts]
        matches = pa.StructArray.from_arrays(
            [
                labels.take(pattern_ids),
                starts - words.firsts[rows],
                ends - starts,
                pattern_ids < len(phrases),
            ],
            ["label", "first_word", "word_count", "is_phrase"],
        )
        return {"n_words": words.counts, "matches": to_lists(len(texts), rows, matches)}

    return map_texts(
        documents.select("doc_id", "text"),
        scan_batch,
        f"n_words bigint, matches {_MATCH_LIST_TYPE}",
    )


def _build_creative_commons_templates() -> list[tuple[str, str]]:
    """Build a notice template for each common combination of Creative Commons terms and version."""
    term_patterns = {
        "nc": "nc|noncommercial|non commercial",
        "nd": "nd|noderivatives|noderivs|no derivatives",
        "sa": "sa|sharealike|share alike",
    }
    prefix = 'under <<var;name="article";match="a|the|">> <<var;name="by";match="cc by|creative commons attribution">>'
    return [
        (
            "-".join(["cc-by", *terms, version]),
            " ".join(
                [
                    prefix,
                    *(
                        f'<<var;name="{term}";match="{term_patterns[term]}">>'
                        for term in terms
                    ),
                    version,
                ]
            ),
        )
        for terms in ([], ["sa"], ["nd"], ["nc"], ["nc", "sa"], ["nc", "nd"])
        for version in ("3.0", "4.0")
    ]
