"""Detect documents that contain benchmark items, either verbatim or paraphrased.

Candidates are retrieved by latent semantic analysis (:mod:`latent`): document passages and item windows of the same
length are converted to TF-IDF vectors and projected with a truncated SVD. A passage is a candidate for an item if its
cosine similarity to any of the item's windows is high enough, or if its document quotes the item. An exact verification
step then measures how much of the item appears, in order, around each candidate and whether the answer is present; an
inverted index (:mod:`postings`) keeps this cheap. The vocabulary is limited to the benchmark's words, since no other
word can match during verification.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.arrays import extend_schema
from tillroll.llm.documents import doc_key, exclude_documents
from tillroll.llm.latent import (
    STRIDE,
    Passages,
    inverse_frequencies,
    latent_basis,
    term_dtype,
)
from tillroll.llm.postings import Postings
from tillroll.llm.steps import stored
from tillroll.llm.words import (
    NOT_ALPHANUMERIC,
    Columns,
    Words,
    binary_array,
    map_texts,
    slice_batches,
)

# The benchmark is processed in blocks of roughly this size to limit how much data is collected and broadcast.
BLOCK_BYTES = 1 << 20
# Longer items are split into evenly sized parts, each of which is matched independently.
PART_WORDS = 64
# If an item has no answer, this many trailing words are used instead, as in a completion task.
ANSWER_WORDS = 5

# Non-ASCII whitespace and punctuation from the Latin-1, General Punctuation and CJK blocks.
_UNICODE_PUNCTUATION_PATTERN = "[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]"
_PARTS_PER_PRODUCT = 48
# A passage needs only this fraction of the expected cosine similarity, because paraphrasing spreads an item over
# more text and term weights vary.
_COSINE_RATIO = 0.5
# An item's most frequent terms are assumed present, up to this fraction of the required weight. Only affects speed.
_GRANTED_FRACTION = 0.75
_ROUNDING_TOLERANCE = 1e-6
_EVIDENCE_SCHEMA = "overlap double, quoted boolean, answer_found boolean"


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds that determine whether a document contains a benchmark item.

    ``overlap`` is the smaller of two fractions: the item's words in its longest common subsequence with a passage's
    context, and the item's IDF weight found in that context. Common words alone therefore cannot produce a match.
    An item is ``quoted`` if ``quote_words`` of its words appear consecutively, which is a match at any overlap.

    An item with fewer than ``min_words`` words must appear in full and is then reported as ``quoted``. It is ignored
    if its words are so common that over ``max_chance_copies`` occurrences are expected in the corpus by chance.

    Passages are retrieved in a latent semantic space with ``rank`` dimensions. The cosine threshold is derived from
    the item's length and the required overlap, unless ``min_cosine`` is set. Retrieval can miss a paraphrased item,
    but never a quoted one; set ``min_cosine`` to -1 to verify every passage and measure retrieval recall.
    """

    rank: int = 128
    min_cosine: float | None = None
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    quote_words: int = 13
    min_words: int = 8
    max_chance_copies: float = 0.05

    def needed_overlap(
        self, quoted: np.ndarray, answer_found: np.ndarray
    ) -> np.ndarray:
        """Return each document's overlap threshold, given whether it quotes the item or contains the answer."""
        answer_threshold = min(self.min_overlap, self.min_overlap_with_answer)
        return np.where(
            quoted, 0.0, np.where(answer_found, answer_threshold, self.min_overlap)
        )

    def plausible_overlap(
        self, similarities: np.ndarray, item_length: int
    ) -> np.ndarray:
        """Return the highest overlap threshold at which each passage is retrieved, given its cosine similarity.

        ``item_length`` is in words. A ``p``-word passage containing a fraction ``s`` of a ``w``-word window has a
        cosine similarity of about ``s * sqrt(w / p)``.
        """
        if self.min_cosine is not None:
            return np.where(similarities >= self.min_cosine, 1.0, -1.0)
        return similarities / (
            _COSINE_RATIO * math.sqrt(min(item_length / (2 * STRIDE), 1))
        )


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    answer: str | None = None,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item.

    ``benchmark_df`` must have ``item_id``, ``text`` and, if given, the column named by ``answer``. The result has
    ``doc``, ``doc_id``, ``item_id``, ``overlap``, ``quoted`` and ``answer_found`` (see :class:`ContaminationCriteria`).
    Matching ignores case and punctuation.

    Null or empty texts and items never match, and long texts are not truncated. Duplicate rows in either input produce
    a single row, and null ids are allowed. Overlap thresholds are inclusive. An empty input gives an empty result.
    """
    answer_col = F.make_valid_utf8(answer) if answer else F.lit(None).cast("string")
    items_df = benchmark_df.select(
        "item_id", F.make_valid_utf8("text").alias("text"), answer_col.alias("answer")
    ).distinct()
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")) + 8)
        ).first()[0]
        or 1
    )
    block_count = math.ceil(total_bytes / BLOCK_BYTES)
    texts_df = documents_df.select(doc_key(), F.make_valid_utf8("text").alias("text"))
    block_dfs = (
        items_df.filter(F.pmod(F.xxhash64(*items_df.columns), block_count) == i)
        for i in range(block_count)
    )
    matches_df = reduce(
        DataFrame.union,
        (_search_benchmark_block(texts_df, df, criteria) for df in block_dfs),
    )
    aggregations = (
        F.max(name).alias(name) for name in ("overlap", "quoted", "answer_found")
    )
    return matches_df.groupBy(
        "doc", F.col("doc.doc_id").alias("doc_id"), "item_id"
    ).agg(*aggregations)


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    return exclude_documents(
        documents_df, stored(find_contamination(documents_df, benchmark_df, **options))
    )


def lcs_length(masks: list[int], pattern_length: int) -> int:
    """Return the length of the longest common subsequence of a pattern and a text (Crochemore et al., 2001).

    ``masks`` holds one bitmask per word of the text, marking the positions where that word occurs in the pattern.
    """
    unmatched = full_mask = (1 << pattern_length) - 1
    for mask in filter(None, masks):
        matched = unmatched & mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return pattern_length - unmatched.bit_count()


@dataclass
class _ItemPart:
    """Up to ``PART_WORDS`` terms of a benchmark item, together with the terms of its answer.

    ``item`` is the item's row index within its block. ``quotable`` extends into the next part so that it covers every
    quote starting in this one. ``is_short`` marks an item that must match in full.
    """

    item: int
    terms: np.ndarray
    quotable: np.ndarray
    answer: np.ndarray
    is_short: bool = False

    def evidence(
        self,
        postings: Postings,
        plausible_overlap: np.ndarray | float,
        idf: np.ndarray,
        criteria: ContaminationCriteria,
    ) -> Iterator[tuple[int, float, bool, bool]]:
        """Yield ``(row, max_overlap, quoted, answer_found)`` for each document that meets the criteria.

        A passage is verified only if its ``plausible_overlap`` reaches the threshold or its document quotes the item.
        """
        passages = postings.passages
        quote_starts = np.arange(len(self.quotable) - criteria.quote_words + 1)
        quoted = postings.texts_with(
            self.quotable[quote_starts[:, None] + np.arange(criteria.quote_words)]
        )
        answer_found = postings.texts_with(self.answer[None])
        thresholds = criteria.needed_overlap(quoted, answer_found)
        shares = idf[self.terms].astype(float) / idf[self.terms].sum(dtype=float)
        upper_bounds = self._weight_bounds(
            postings, shares, _GRANTED_FRACTION * thresholds[~quoted].min(initial=1)
        )
        retrieved = np.flatnonzero(
            (plausible_overlap >= thresholds[passages.rows]) | quoted[passages.rows]
        )
        candidates = retrieved[
            upper_bounds[retrieved] >= thresholds[passages.rows[retrieved]]
        ]
        for row, overlap in self._overlaps(
            passages, candidates, shares, thresholds
        ).items():
            if overlap >= thresholds[row]:
                yield row, overlap, quoted[row], answer_found[row]

    def whole_copies(
        self, postings: Postings
    ) -> Iterator[tuple[int, float, bool, bool]]:
        """Yield the same tuples as :meth:`evidence` for documents that contain all terms as an exact phrase."""
        answer_found = postings.texts_with(self.answer[None])
        for row in np.flatnonzero(postings.texts_with(self.terms[None])):
            yield row, 1.0, True, answer_found[row]

    def chance_copies(self, idf: np.ndarray, passage_count: int) -> float:
        """Estimate the number of exact matches if the words of the corpus were in random order."""
        frequencies = 1 / (2 * STRIDE * np.expm1(idf[self.terms], dtype=float))
        return passage_count * STRIDE * frequencies.prod()

    def _weight_bounds(
        self, postings: Postings, shares: np.ndarray, max_assumed_weight: float
    ) -> np.ndarray:
        """Return an upper bound on the matched IDF weight around each passage.

        The most frequent terms, up to a total of ``max_assumed_weight``, are assumed present without a lookup.
        """
        terms, inverse_indices = np.unique(self.terms, return_inverse=True)
        order = np.argsort(-postings.counts[terms])
        terms = terms[order]
        weights = np.bincount(inverse_indices, shares)[order]
        assumed_count = np.searchsorted(weights.cumsum(), max_assumed_weight)
        matched_weights = postings.weight_around(
            terms[assumed_count:], weights[assumed_count:], len(self.terms)
        )
        return matched_weights + (weights[:assumed_count].sum() + _ROUNDING_TOLERANCE)

    def _overlaps(
        self,
        passages: Passages,
        candidates: np.ndarray,
        shares: np.ndarray,
        thresholds: np.ndarray,
    ) -> dict[int, float]:
        """Return each document's maximum overlap around ``candidates``. Values that reach the threshold are exact."""
        if not len(candidates):
            return {}
        length = len(self.terms)
        # The last entry is a zero sentinel to which all larger term ids are clipped.
        position_masks = np.zeros(self.terms.max() + 2, "<u8")
        np.bitwise_or.at(
            position_masks,
            self.terms,
            np.uint64(1) << np.arange(length, dtype=np.uint64),
        )

        def sum_weights(masks: np.ndarray) -> np.ndarray:
            matched_bits = np.bitwise_or.reduce(masks, axis=-1, keepdims=True).view(
                np.uint8
            )
            return np.round(
                np.unpackbits(matched_bits, axis=-1, count=length, bitorder="little")
                @ shares,
                9,
            )

        # Spans that cross a document boundary can only overestimate the weight, so it is safe to trim them later.
        width = min(2 * (STRIDE + length), len(passages.terms))
        starts = np.clip(
            passages.heads[candidates] * STRIDE - length, 0, len(passages.terms) - width
        )
        weights = sum_weights(
            position_masks.take(
                sliding_window_view(passages.terms, width)[starts], mode="clip"
            )
        )
        eligible_indices = np.flatnonzero(
            weights >= thresholds[passages.rows[candidates]]
        )
        overlaps = defaultdict(float)
        for i in eligible_indices[np.argsort(-weights[eligible_indices])]:
            row = passages.rows[candidates[i]]
            start = passages.heads[candidates[i]] * STRIDE
            if weights[i] > overlaps[row]:
                doc_start, doc_end = passages.bounds[row : row + 2]
                span = passages.terms[
                    max(start - length, doc_start) : min(
                        start + 2 * STRIDE + length, doc_end
                    )
                ]
                masks = position_masks.take(span, mode="clip")
                matched_length = lcs_length(masks.tolist(), length)
                overlaps[row] = max(
                    overlaps[row],
                    min(matched_length / length, float(sum_weights(masks))),
                )
        return overlaps


def _search_benchmark_block(
    texts_df: DataFrame, block_df: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    """Search all documents for one block of benchmark items."""
    schema = StructType(
        [
            texts_df.schema["doc"],
            *extend_schema(block_df.select("item_id"), _EVIDENCE_SCHEMA),
        ]
    )
    items = block_df.toArrow().sort_by([("text", "ascending"), ("answer", "ascending")])
    item_ids = items["item_id"].combine_chunks()
    vocabulary, parts = _split_items_into_parts(items, criteria)
    if not parts:
        return texts_df.sparkSession.createDataFrame([], schema)
    term_count = len(vocabulary) + 1

    def pack_terms(terms: np.ndarray, counts: np.ndarray) -> pa.Array:
        return binary_array(
            terms.astype(term_dtype(term_count)),
            counts * term_dtype(term_count).itemsize,
        )

    def encode_texts(texts: pa.Array) -> Columns:
        words = _split_normalised_words(texts)
        return {"terms": pack_terms(words.look_up(vocabulary), words.counts)}

    corpus_df = stored(map_texts(texts_df, encode_texts, "terms binary"))
    idf, passage_count = inverse_frequencies(corpus_df, term_count)
    projection = window_vectors = window_offsets = None
    if criteria.min_cosine is None or criteria.min_cosine > -1:
        queries = pack_terms(
            np.concatenate([part.terms for part in parts]),
            np.array([len(part.terms) for part in parts]),
        )
        windows = Passages(queries, term_count)
        projection = idf[:, None] * latent_basis(
            corpus_df, idf, passage_count, windows, criteria.rank
        )
        window_vectors = _l2_normalise_rows(windows.times(projection))
        window_offsets = np.searchsorted(windows.rows, np.arange(len(parts) + 1))

    def estimate_overlaps(passages: Passages) -> Iterator[np.ndarray]:
        """For each part, yield every passage's plausible overlap, based on the part's most similar window."""
        passage_vectors = _l2_normalise_rows(passages.times(projection))
        for first_part in range(0, len(parts), _PARTS_PER_PRODUCT):
            starts = window_offsets[first_part : first_part + _PARTS_PER_PRODUCT + 1]
            similarities = window_vectors[starts[0] : starts[-1]] @ passage_vectors.T
            for i, part_similarities in enumerate(
                np.split(similarities, starts[1:-1] - starts[0]), first_part
            ):
                yield criteria.plausible_overlap(
                    part_similarities.max(axis=0), len(parts[i].terms)
                )

    def find_matches(passages: Passages) -> Iterator[tuple]:
        postings = Postings(passages, term_count)
        for part, plausible_overlap in zip(
            parts, repeat(1.0) if projection is None else estimate_overlaps(passages)
        ):
            if not part.is_short:
                yield from (
                    (part.item, *match)
                    for match in part.evidence(
                        postings, plausible_overlap, idf, criteria
                    )
                )
            elif part.chance_copies(idf, passage_count) <= criteria.max_chance_copies:
                yield from (
                    (part.item, *match) for match in part.whole_copies(postings)
                )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "terms"):
            if matches := list(find_matches(Passages(batch["terms"], term_count))):
                item_rows, doc_rows, *metrics = map(np.array, zip(*matches))
                yield pa.record_batch(
                    [batch["doc"].take(doc_rows), item_ids.take(item_rows), *metrics],
                    schema.names,
                )

    return corpus_df.mapInArrow(search_batches, schema)


def _split_items_into_parts(
    items: pa.Table, criteria: ContaminationCriteria
) -> tuple[pa.Array, list[_ItemPart]]:
    """Build a block's vocabulary and split its items into parts."""
    words = _split_normalised_words(
        pa.concat_arrays(
            [items["text"].combine_chunks(), items["answer"].combine_chunks()]
        )
    )
    vocabulary = pc.unique(words.as_array())
    terms = np.split(words.look_up(vocabulary), words.firsts[1:-1])
    parts = []
    for row, (item_terms, answer) in enumerate(
        zip(terms[: len(items)], terms[len(items) :])
    ):
        answer = answer if len(answer) else item_terms[-ANSWER_WORDS:]
        if 0 < len(item_terms) < criteria.min_words:
            parts.append(_ItemPart(row, item_terms, item_terms, answer, is_short=True))
        elif len(item_terms):
            for span in np.array_split(
                np.arange(len(item_terms)), math.ceil(len(item_terms) / PART_WORDS)
            ):
                parts.append(
                    _ItemPart(
                        row,
                        item_terms[span],
                        item_terms[span[0] : span[-1] + criteria.quote_words],
                        answer,
                    )
                )
    return vocabulary, parts


def _split_normalised_words(texts: pa.Array) -> Words:
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return Words(
        pc.replace_substring_regex(casefolded, _UNICODE_PUNCTUATION_PATTERN, " "),
        NOT_ALPHANUMERIC,
    )


def _l2_normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return (
        matrix
        / np.sqrt(np.maximum(np.einsum("ij,ij->i", matrix, matrix), 1e-18))[:, None]
    )
