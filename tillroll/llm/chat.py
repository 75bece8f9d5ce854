"""Format conversations as token ids with a loss mask for supervised training.

Texts and markers are never tokenized together. Each text is encoded separately, and the markers are inserted as
reserved ids that no text can produce. Control strings inside texts are also escaped, so the rendered text stays
unambiguous even if another tool re-tokenizes it.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.arrays import extend_schema, flatten_struct_lists
from tillroll.llm.documents import null_safe_join_key
from tillroll.llm.steps import materialize_and_count
from tillroll.llm.words import cuts, lengths_to_offsets, concat_ranges
from tillroll.operators.ordering import with_sliced_running_aggregates

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in word length, so long texts are encoded in chunks, split before a space if possible.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,8192}(?= |\Z)|.{8192}", re.DOTALL)
_SLICE_CHARS = 1 << 20
_PART_COLUMNS = ("conv_id", "part", "is_split")
_FORMATTED_SCHEMA = (
    "n_turns bigint, token_ids array<int>, loss_mask array<boolean>, text string"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings (special tokens) of a chat format.

    A conversation starts with ``begin``, and each turn is wrapped in its role's two ``markers``. For any other role,
    the three strings in ``other`` delimit the role name and the text. The loss mask covers the texts of
    ``trained_role``, plus their closing markers if ``train_on_end`` is set.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[RESP]", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained_role: str = "assistant"
    train_on_end: bool = False


class ChatCodec:
    """Combines a chat template with a tokenizer. Control strings are assigned ids after the last vocabulary id.

    ``vocab_path`` is a ``.tiktoken`` ranks file and defaults to ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.
    """

    def __init__(
        self, vocab_path: str | None = None, template: ChatTemplate = ChatTemplate()
    ):
        markers = (marker for pair in template.markers.values() for marker in pair)
        control_strings = list(
            dict.fromkeys([template.begin, *markers, *template.other])
        )
        start_markers = [
            template.begin,
            template.other[0],
            *(marker for marker, _ in template.markers.values()),
        ]
        first_chars = {control[:1] for control in control_strings}
        if "\\" in first_chars or any(
            len(control) < 2 or {*first_chars, "\\"} & set(control[1:])
            for control in control_strings
        ):
            raise ValueError(
                "a control string's first character, or a backslash, must not occur inside any of them"
            )
        if len(set(start_markers)) < len(start_markers):
            raise ValueError("every role needs an opening marker of its own")
        lines = (
            Path(
                vocab_path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
            )
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self.template = template
        self.first_reserved = max(ranks.values()) + 1
        self.reserved = {
            control: self.first_reserved + index
            for index, control in enumerate(control_strings)
        }
        self.encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.reserved,
        )
        regex_parts = [
            (re.escape(control[0]), re.escape(control[1:]))
            for control in control_strings
        ]
        self._bare = re.compile(
            "|".join(rf"{first}(?=\\*{rest})" for first, rest in regex_parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{first}\\(?=\\*{rest})" for first, rest in regex_parts)
        )

    def shared(self, spark: SparkSession) -> Callable[[], "ChatCodec"]:
        """Broadcast this codec and return a loader. Each worker unpickles it once and does not need this package."""
        codec_cache = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(self)})

        def load_codec() -> "ChatCodec":
            if "codec" not in codec_cache.value:
                codec_cache.value["codec"] = cloudpickle.loads(
                    codec_cache.value["pickled"]
                )
            return codec_cache.value["codec"]

        return load_codec

    def escape(self, text: str) -> str:
        """Put a backslash after the first character of every control string, escaped already or not."""
        return self._bare.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Undo :meth:`escape`."""
        return self._escaped.sub(lambda match: match[0][0], text)

    def assemble(
        self, roles: np.ndarray, texts: np.ndarray, is_first_turn: np.ndarray
    ) -> list[np.ndarray]:
        """Return the concatenated token ids of the turns, their loss mask and the turn offsets.

        Each turn has six segments, some of which may be empty. Segment offsets are prefix sums of their lengths, and
        the mask is a prefix sum over a difference array that marks the boundaries of the trained segments.
        """
        template = self.template
        empty_ids = np.zeros(0, np.uint32)
        is_custom_role = np.array([role not in template.markers for role in roles])
        role_names = [
            self._encode(role) if is_custom else empty_ids
            for role, is_custom in zip(roles, is_custom_role)
        ]
        contents = [self._encode(text) for text in texts]
        turn_markers = [template.markers.get(role, template.other) for role in roles]
        ones = np.ones(len(roles), np.int64)
        segments = [
            (is_first_turn, self.reserved[template.begin]),
            (ones, [self.reserved[markers[0]] for markers in turn_markers]),
            ([len(name) for name in role_names], np.concatenate(role_names)),
            (is_custom_role, self.reserved[template.other[1]]),
            ([len(content) for content in contents], np.concatenate(contents)),
            (ones, [self.reserved[markers[-1]] for markers in turn_markers]),
        ]
        lengths = np.column_stack([counts for counts, _ in segments])
        offsets = lengths_to_offsets(lengths.ravel())
        starts = offsets[:-1].reshape(lengths.shape)
        ids = np.empty(offsets[-1], np.int32)
        for index, (_, values) in enumerate(segments):
            ids[concat_ranges(starts[:, index], lengths[:, index])] = values

        content_starts, content_ends = starts[roles == template.trained_role, -2:].T
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[content_starts] += 1
        mask_deltas[content_ends + template.train_on_end] -= 1
        return [ids, np.cumsum(mask_deltas[:-1]) > 0, offsets[:: len(segments)]]

    def read_turns(self, ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Decode formatted token ids, yielding the role and original text of each turn."""
        role_by_id = {
            self.reserved[marker]: role
            for role, (marker, _) in self.template.markers.items()
        }
        marker_positions = iter(
            np.flatnonzero(
                (ids >= self.first_reserved)
                & (ids != self.reserved[self.template.begin])
            )
        )
        for position in marker_positions:
            role = role_by_id.get(ids[position])
            if role is None:
                name_start = position + 1
                position = next(marker_positions)
                role = self._decode(ids[name_start:position])
            yield role, self._decode(ids[position + 1 : next(marker_positions)])

    def read_trained(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Decode the original texts selected by the loss mask and concatenate them in order, with no separator."""
        boundaries = np.flatnonzero(
            np.diff(mask & (ids < self.first_reserved), prepend=False, append=False)
        )
        return "".join(
            self._decode(ids[start:end]) for start, end in boundaries.reshape(-1, 2)
        )

    def _encode(self, text: str) -> np.ndarray:
        chunks = _TEXT_CHUNK_PATTERN.findall(self.escape(text)) or [""]
        return np.concatenate(
            [
                np.array(self.encoding.encode_ordinary(chunk), np.uint32)
                for chunk in chunks
            ]
        )

    def _decode(self, ids: np.ndarray) -> str:
        return self.unescape(self.encoding.decode(ids.tolist()))


def format_conversations(
    turns_df: DataFrame, codec: ChatCodec, part_chars: int = 1 << 18
) -> DataFrame:
    """Format and tokenize conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``is_split``, ``n_turns``, ``token_ids``, ``loss_mask`` and ``text`` (the decoded
    ids). Most conversations produce one row, part 0. Those over ``part_chars`` characters are split at turn boundaries
    into parts with increasing numbers, so no conversation has to fit in a single task and none is truncated.

    Null texts and roles are treated as empty strings. Turns are ordered by ``turn``, nulls last, with ties broken by
    role and text; duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Empty
    input produces an empty result.
    """
    role, text = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    sized_df = turns_df.select("conv_id", "turn", role, text).withColumn(
        "size", F.length("role") + F.length("text") + 1
    )
    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct(F.isnull("turn").alias("is_last"), "turn", "role", "text")
        )
    )
    parts_df = (
        _with_parts(sized_df, part_chars)
        .groupBy(*_PART_COLUMNS)
        .agg(F.sum("size").alias("size"), sorted_turns.alias("turns"))
    )
    load_codec = codec.shared(turns_df.sparkSession)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in cuts(batch["size"].to_numpy(), _SLICE_CHARS):
                yield _format_batch(batch[row_slice], load_codec())

    return parts_df.mapInArrow(
        format_partition,
        extend_schema(parts_df.select(*_PART_COLUMNS), _FORMATTED_SCHEMA),
    )


def _with_parts(turns_df: DataFrame, part_chars: int) -> DataFrame:
    """Add ``part`` and ``is_split``, computing a running total of turn sizes only for oversized conversations."""
    keyed_df = turns_df.withColumn("key", null_safe_join_key("conv_id"))
    unsplit_columns = {"part": F.expr("0L"), "is_split": F.lit(False)}
    sizes_df = keyed_df.groupBy("key").agg(F.sum("size").alias("total"))
    oversized_df, oversized_count = materialize_and_count(
        sizes_df.filter(F.col("total") > part_chars)
    )
    if not oversized_count:
        return turns_df.withColumns(unsplit_columns)
    order_by = [F.asc_nulls_last("turn"), "role", "text"]
    cumulative_df = with_sliced_running_aggregates(
        keyed_df.join(oversized_df, "key", "left_semi"),
        ["key"],
        order_by,
        {"end": ("sum", "size")},
        {},
    )
    split_columns = {
        "part": F.floor((F.col("end") - F.col("size")) / part_chars),
        "is_split": F.lit(True),
    }
    unsplit_df = keyed_df.join(oversized_df, "key", "left_anti")
    return unsplit_df.withColumns(unsplit_columns).unionByName(
        cumulative_df.withColumns(split_columns).drop("end")
    )


def _format_batch(batch: pa.RecordBatch, codec: ChatCodec) -> pa.RecordBatch:
    row_indices, roles, texts = flatten_struct_lists(batch["turns"], "role", "text")
    is_first_turn = (np.diff(row_indices, prepend=-1) > 0) & (
        batch["part"].to_numpy()[row_indices] == 0
    )
    ids, mask, turn_offsets = codec.assemble(roles, texts, is_first_turn)
    turn_counts = np.bincount(row_indices)
    part_offsets = turn_offsets[lengths_to_offsets(turn_counts)].astype(np.int32)
    return pa.record_batch(
        {
            **{name: batch[name] for name in _PART_COLUMNS},
            "n_turns": turn_counts,
            "token_ids": pa.ListArray.from_arrays(part_offsets, ids),
            "loss_mask": pa.ListArray.from_arrays(part_offsets, mask),
            "text": [
                codec.encoding.decode(part.tolist())
                for part in np.split(ids, part_offsets[1:-1])
            ],
        }
    )
