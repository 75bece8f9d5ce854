"""An interpretable quality classifier: one lookup table per text feature, plus a few for pairwise interactions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.arrays import from_matrix, extend_schema, to_matrix
from tillroll.llm.additive import AdditiveModel, fit_additive
from tillroll.llm.measures import compute_byte_histogram, compute_word_metrics
from tillroll.llm.steps import stored, materialize_and_count
from tillroll.llm.words import Words, map_texts

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = {
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "punctuation": b".,;:",
    "exclamations": b"!?",
    "not_ascii": bytes(range(0x80, 0x100)),
}
FEATURES = (
    "words",
    "word_length",
    "line_length",
    "short_words",
    "long_words",
    "distinct_words",
    "word_concentration",
    "repeated_words",
    "repeated_lines",
    "symbols",
    "byte_entropy",
    *_BYTE_CLASSES,
)


def extract_text_features(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features``, the ``FEATURES`` of each full text (all zeros for null or empty text)."""
    return stored(
        map_texts(
            documents.select("doc_id", "text"),
            _compute_feature_column,
            "features array<float>",
        )
    )


def train_quality_model(
    features: DataFrame, labels: DataFrame, max_rows: int = 200_000, **boosting_params
) -> AdditiveModel:
    """Train the model on the output of :func:`extract_text_features` and the 0/1 ``quality`` column of ``labels``.

    At most ``max_rows`` labelled rows, sampled by a hash of their id, are collected to the driver. Multiple labels for
    a document are averaged. Labels with a null id or quality, or with no matching document, are ignored. With no
    labels, the model always predicts 0.5. ``boosting_params`` are passed to :func:`additive.fit_additive`.
    """
    valid_labels = labels.filter(
        F.col("quality").isNotNull() & F.col("doc_id").isNotNull()
    )
    targets = valid_labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("label")
    )
    labelled, count = materialize_and_count(features.join(targets, "doc_id").distinct())
    if not count:
        return fit_additive(np.zeros((0, len(FEATURES))), np.zeros(0))
    # Prefilter on the hash to keep the input to the top-N small, regardless of the number of labels.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    sample = (
        labelled.filter(draw < 1.1 * max_rows / count)
        .orderBy(draw, "features")
        .limit(max_rows)
        .toArrow()
    )
    return fit_additive(
        to_matrix(sample["features"]), sample["label"].to_numpy(), **boosting_params
    )


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of good quality, for each row of :func:`extract_text_features`.

    Scores depend only on the text, so identical texts score the same. Null and empty texts are scored as having no
    words. Rows with a null or duplicate id are scored normally. Empty input gives empty output.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.probability(to_matrix(batch["features"])),
                }
            )

    return features.mapInArrow(
        score_batches, extend_schema(features.select("doc_id"), "score double")
    )


def _compute_feature_column(texts: pa.Array) -> dict[str, pa.Array]:
    words = Words(texts)
    codes = words.codes()
    histogram = compute_byte_histogram(words)
    lengths = words.ends - words.starts
    metrics = compute_word_metrics(texts, words, codes, histogram)
    per_word = 1 / np.maximum(words.counts, 1)
    per_line = 1 / np.maximum(metrics["n_lines"], 1)
    byte_freqs = histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)
    term_text_keys, term_counts = np.unique(
        codes * len(texts) + words.rows, return_counts=True
    )
    text_indices = term_text_keys % len(texts)
    features = {
        "words": words.counts,
        "word_length": metrics["word_chars"] * per_word,
        "line_length": words.counts * per_line,
        "short_words": words.per_text(lengths <= 3) * per_word,
        "long_words": words.per_text(lengths >= 15) * per_word,
        "distinct_words": np.bincount(text_indices, minlength=len(texts)) * per_word,
        "word_concentration": np.bincount(
            text_indices, term_counts * (term_counts - 1.0), len(texts)
        )
        * per_word**2,
        "repeated_words": metrics["n_repeat_words"] * per_word,
        "repeated_lines": metrics["n_dup_lines"] * per_line,
        "symbols": metrics["n_symbols"] * per_word,
        "byte_entropy": -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))).sum(
            axis=1
        ),
        **{
            name: byte_freqs[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
    }
    return {
        "features": from_matrix(
            np.column_stack([features[name] for name in FEATURES]).astype(np.float32)
        )
    }
