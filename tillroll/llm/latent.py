"""Latent semantic analysis of corpus passages using TF-IDF and randomised SVD.

The corpus has a ``terms`` column with each text's term ids as packed integers, where 0 means out of vocabulary.
The passage matrix is never materialised. Each task multiplies its rows by a small dense matrix, and Spark sums the
partial products, whose size depends only on the vocabulary (Halko, Martinsson and Tropp, 2011).
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.arrays import from_matrix, to_matrix
from tillroll.llm.words import (
    byte_lengths,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)

# Passages are 2 * STRIDE words long and start every STRIDE words, so any span of STRIDE + 1 words fits within one.
STRIDE = 16
OVERSAMPLING = 8

_PRODUCT_SLICE_BYTES = 1 << 18
_ROWS_PER_SUM = 48
_VALUES_PER_CELL = 32


def term_dtype(term_count: int) -> np.dtype:
    """Return the dtype used to pack term ids below ``term_count``."""
    return np.dtype("<u2" if term_count <= 1 << 16 else "<u4")


class Passages:
    """The overlapping passages of a batch of texts, represented as rows of a sparse matrix.

    ``terms`` holds the texts, padded to whole strides; text ``r`` starts at ``bounds[r]``. Passage ``i`` belongs to
    text ``rows[i]`` and consists of the strides ``heads[i]`` and ``heads[i] + 1``.
    """

    def __init__(self, packed_terms: pa.Array, term_count: int):
        dtype = term_dtype(term_count)
        word_counts = byte_lengths(packed_terms) // dtype.itemsize
        stride_counts = np.maximum(-(-word_counts // STRIDE), 2)
        self.bounds = lengths_to_offsets(stride_counts) * STRIDE
        self.terms = np.zeros(self.bounds[-1], dtype)
        self.terms[concat_ranges(self.bounds[:-1], word_counts)] = np.frombuffer(
            b"".join(packed_terms.to_pylist()), dtype
        )
        passage_counts = (stride_counts - 1) * (word_counts > 0)
        self.heads = concat_ranges(self.bounds[:-1] // STRIDE, passage_counts)
        self.rows = np.repeat(np.arange(len(word_counts)), passage_counts)

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index, term id and count of each distinct term in each passage (COO format)."""
        strides = self.terms.reshape(-1, STRIDE).astype(np.uint32)
        terms = np.sort(
            np.hstack([strides[self.heads], strides[self.heads + 1]]), axis=1
        )
        is_run_start = np.ones(terms.shape, bool)
        is_run_start[:, 1:] = terms[:, 1:] != terms[:, :-1]
        run_starts = np.flatnonzero(is_run_start)
        return (
            run_starts // (2 * STRIDE),
            terms.ravel()[run_starts],
            np.diff(run_starts, append=terms.size),
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply the term-count matrix by a dense matrix with one row per term."""
        stride_sums = _sum_rows_by_index(dense, self.terms.reshape(-1, STRIDE))
        return stride_sums[self.heads] + stride_sums[self.heads + 1]

    def transposed_times(self, dense: np.ndarray, term_count: int) -> np.ndarray:
        """Multiply the transposed term-count matrix by a dense matrix with one row per passage."""
        by_stride = np.zeros(
            (len(self.terms) // STRIDE + 1, dense.shape[1]), np.float32
        )
        by_stride[self.heads] = dense
        by_stride[self.heads + 1] += dense
        # Pad each term's stride indices to whole rows; the padding index points to the trailing row of zeros.
        counts = np.bincount(self.terms, minlength=term_count)
        stride_indices = np.argsort(self.terms, kind="stable")[counts[0] :] // STRIDE
        present_terms = np.flatnonzero(counts[1:]) + 1
        row_offsets = lengths_to_offsets(-(-counts[present_terms] // STRIDE))
        padded_indices = np.full(row_offsets[-1] * STRIDE, -1)
        padded_indices[
            concat_ranges(row_offsets[:-1] * STRIDE, counts[present_terms])
        ] = stride_indices
        product = np.zeros((term_count, dense.shape[1]), np.float32)
        product[present_terms] = np.add.reduceat(
            _sum_rows_by_index(by_stride, padded_indices.reshape(-1, STRIDE)),
            row_offsets[:-1],
        )
        return product


def inverse_frequencies(corpus: DataFrame, term_count: int) -> tuple[np.ndarray, int]:
    """Return each term's smoothed passage-level IDF (0 for term 0) and the number of passages."""

    def count_frequencies(passages: Passages) -> np.ndarray:
        return np.append(
            np.bincount(passages.entries()[1], minlength=term_count),
            len(passages.heads),
        )

    *frequencies, passage_count = _sum_over_corpus(
        corpus, count_frequencies, term_count, (term_count + 1,)
    )
    idf = np.log1p((passage_count + 1) / (np.array(frequencies) + 1)).astype(np.float32)
    idf[0] = 0
    return idf, int(passage_count)


def latent_basis(
    corpus: DataFrame, idf: np.ndarray, passage_count: int, queries: Passages, rank: int
) -> np.ndarray:
    """Compute the top right singular vectors of the row-normalised TF-IDF passage matrix, as columns, in two passes.

    The passages in ``queries`` are included as rows, with the same total weight as the corpus. Otherwise the most
    common corpus words would dominate the few available dimensions and the queries would be indistinguishable.
    """

    def multiply_gram(dense: np.ndarray) -> np.ndarray:
        weighted = (idf[:, None] * dense).astype(np.float32)

        def compute_product(passages: Passages) -> np.ndarray:
            rows, terms, counts = passages.entries()
            squared_norms = np.bincount(
                rows, np.square(idf[terms] * counts), len(passages.heads)
            )
            projected = (
                passages.times(weighted)
                / np.maximum(squared_norms, 1e-9).astype(np.float32)[:, None]
            )
            return passages.transposed_times(projected, len(idf))

        corpus_product = _sum_over_corpus(
            corpus, compute_product, len(idf), dense.shape
        ) / max(passage_count, 1)
        return idf[:, None] * (
            corpus_product + compute_product(queries) / len(queries.heads)
        )

    random_vectors = np.random.default_rng(0).standard_normal(
        (len(idf), min(rank + OVERSAMPLING, len(idf)))
    )
    subspace, _ = np.linalg.qr(multiply_gram(random_vectors))
    return (
        np.linalg.svd(multiply_gram(subspace), full_matrices=False)
        .U[:, :rank]
        .astype(np.float32)
    )


def _sum_rows_by_index(dense: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``dense`` selected by each list in ``row_indices``."""
    sums = np.empty((len(row_indices), dense.shape[1]), np.float32)
    for offset in range(0, len(row_indices), _ROWS_PER_SUM):
        chunk = slice(offset, offset + _ROWS_PER_SUM)
        np.add.reduce(dense.take(row_indices[chunk].T, axis=0), axis=0, out=sums[chunk])
    return sums


def _sum_over_corpus(
    corpus: DataFrame,
    compute: Callable[[Passages], np.ndarray],
    term_count: int,
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``compute`` over all corpus slices. Each task emits one partial sum, split into cells that Spark aggregates."""
    size = math.prod(shape)
    cell_count = math.ceil(size / _VALUES_PER_CELL)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((cell_count, _VALUES_PER_CELL))
        for batch in slice_batches(batches, "terms", _PRODUCT_SLICE_BYTES):
            total.ravel()[:size] += compute(
                Passages(batch["terms"], term_count)
            ).ravel()
        nonzero_cells = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {"cell": nonzero_cells, "values": from_matrix(total[nonzero_cells])}
        )

    partial_sums = corpus.select("terms").mapInArrow(
        sum_partition, "cell bigint, values array<double>"
    )
    sums = F.array(
        *(F.sum(F.col("values")[index]) for index in range(_VALUES_PER_CELL))
    )
    cells = partial_sums.groupBy("cell").agg(sums.alias("values")).toArrow()
    total = np.zeros((cell_count, _VALUES_PER_CELL))
    if cells.num_rows:
        total[cells["cell"].to_numpy()] = to_matrix(cells["values"])
    return total.ravel()[:size].reshape(shape)
