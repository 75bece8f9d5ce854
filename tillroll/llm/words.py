"""Executor-side text utilities: size-bounded Arrow batch slicing and tokenization into spans of a byte buffer."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.arrays import extend_schema
from tillroll.operators.skew import ensure_parallelism

# Word separator sets: ASCII whitespace, and all ASCII bytes except digits and lowercase letters.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

# Bytes of text processed by NumPy at a time. A longer text gets its own slice and is never truncated.
SLICE_BYTES = 1 << 20

Columns = Mapping[str, np.ndarray | pa.Array]


class Words:
    """A batch of texts tokenized into words. Null texts have no words.

    ``data`` holds the texts as UTF-8, each followed by a newline. Word ``i`` is ``data[starts[i]:ends[i]]`` and
    belongs to text ``rows[i]``. Text ``r`` has ``counts[r]`` words, starting at word index ``firsts[r]``.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower_ascii: bool = False
    ):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        data = b"\n".join([*texts.to_pylist(), b""])
        self.data = data.lower() if lower_ascii else data
        self.separators = separators
        self.text_starts = lengths_to_offsets(byte_lengths(texts) + 1)
        is_word_byte = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    def as_array(self) -> pa.Array:
        """Return all words as one binary array."""
        return binary_array(
            self.data.translate(None, self.separators), self.ends - self.starts
        )

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as integer codes."""
        return factorize(self.as_array())

    def look_up(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's 1-based index in ``vocabulary``, or 0 for out-of-vocabulary words."""
        return pc.index_in(self.as_array(), vocabulary).fill_null(-1).to_numpy() + 1

    def per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text."""
        return np.bincount(self.rows[selection], minlength=len(self.counts))


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def binary_array(data: bytes | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and the byte length of each value."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as 0-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``counts[i]`` values from ``starts[i]`` with stride ``step``."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + step * np.arange(
        offsets[-1]
    )


def doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that combine windows of ``width`` into windows of ``target_width`` by repeated doubling."""
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def cuts(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items with total size at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about ``limit`` bytes of the given string or binary column."""
    for batch in batches:
        for row_slice in cuts(byte_lengths(batch[column]), limit):
            yield batch[row_slice]


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Columns], added_schema: str
) -> DataFrame:
    """Replace the ``text`` column with the columns in ``added_schema``, applying ``func`` to one slice at a time."""
    passthrough = df.drop("text")
    schema = extend_schema(passthrough, added_schema)
    passthrough_cols = passthrough.columns

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            columns = {name: batch[name] for name in passthrough_cols} | dict(
                func(batch["text"])
            )
            yield pa.record_batch({name: columns[name] for name in schema.names})

    return ensure_parallelism(df).mapInArrow(process_batches, schema)
