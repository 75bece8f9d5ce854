"""Exact word, symbol and repetition metrics computed over full texts."""

import numpy as np
import pyarrow as pa

from tillroll.llm.words import WHITESPACE, Words, factorize

TEXT_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_lines bigint"

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = b"#*$%&|<>"
# Every code point in a word has exactly one byte that is neither whitespace nor a UTF-8 continuation byte.
_CHAR_START_BYTES = [
    byte for byte in range(256) if byte not in WHITESPACE and not 0x80 <= byte < 0xC0
]


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the metrics in ``TEXT_METRICS_SCHEMA`` for each text. All are 0 for a null or empty text."""
    words = Words(texts)
    return compute_word_metrics(
        texts, words, words.codes(), compute_byte_histogram(words)
    )


def compute_word_metrics(
    texts: pa.Array, words: Words, codes: np.ndarray, histogram: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the same metrics as :func:`measure` from precomputed words, word codes and byte counts."""
    line_counts, distinct_line_counts = _count_lines(texts, words)
    return {
        "n_words": words.counts,
        "word_chars": histogram[:, _CHAR_START_BYTES].sum(axis=1),
        "n_symbols": histogram[:, list(SYMBOLS)].sum(axis=1),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": words.per_text(_repeated_trigram_mask(words, codes)),
        "n_lines": line_counts,
    }


def compute_byte_histogram(words: Words) -> np.ndarray:
    """Count the occurrences of each of the 256 byte values in each text."""
    bin_indices = np.repeat(
        np.arange(len(words.counts)) << 8, np.diff(words.text_starts)
    )
    bin_indices += np.frombuffer(words.data, np.uint8)
    histogram = np.bincount(bin_indices, minlength=len(words.counts) << 8).reshape(
        -1, 256
    )
    histogram[:, ord("\n")] -= 1
    return histogram


def _count_lines(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = Words(texts, b"\n")
    nonblank = np.flatnonzero(
        np.searchsorted(words.starts, lines.ends)
        > np.searchsorted(words.starts, lines.starts)
    )
    _, first_indices = np.unique(
        (lines.codes() * len(texts) + lines.rows)[nonblank], return_index=True
    )
    return lines.per_text(nonblank), lines.per_text(nonblank[first_indices])


def _repeated_trigram_mask(words: Words, codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
    starts = np.flatnonzero(words.rows[:-2] == words.rows[2:])
    bigram_ids = factorize(codes[starts] * len(codes) + codes[starts + 1])
    trigram_ids = factorize(
        (bigram_ids * len(codes) + codes[starts + 2]) * len(words.counts)
        + words.rows[starts]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(codes), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask
