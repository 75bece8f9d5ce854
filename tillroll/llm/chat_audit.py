"""Checksums of formatted conversations, decoded from their token ids, to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.arrays import extend_schema, with_columns
from tillroll.llm.chat import ChatCodec

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")
# Maps each digest column to the text column it hashes.
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "said", "loss_sha256": "trained"}
_OUTPUT_COLUMNS = (
    "conv_id",
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "formatted_chars",
    "n_tokens",
)
_ROWS_PER_BATCH = 4096


def decode_conversations(formatted_df: DataFrame, codec: ChatCodec) -> DataFrame:
    """Replace ``token_ids`` and ``loss_mask`` with their decoded text.

    ``said`` concatenates the role and text of all ``n_turns`` turns, with a newline after each role and each text.
    ``trained`` is the original text covered by the loss mask.
    """
    get_codec = codec.shared(formatted_df.sparkSession)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            token_ids = [row.values.to_numpy() for row in batch["token_ids"]]
            loss_masks = (
                row.values.to_numpy(zero_copy_only=False) for row in batch["loss_mask"]
            )
            turns = [
                [f"{role}\n{text}\n" for role, text in get_codec().read_turns(row)]
                for row in token_ids
            ]
            yield with_columns(
                batch.drop_columns(["token_ids", "loss_mask"]),
                n_turns=list(map(len, turns)),
                said=list(map("".join, turns)),
                trained=list(map(get_codec().read_trained, token_ids, loss_masks)),
            )

    tokens_df = formatted_df.drop("n_turns")
    decoded_schema = "n_turns bigint, said string, trained string"
    return tokens_df.mapInArrow(
        decode_batches,
        extend_schema(tokens_df.drop("token_ids", "loss_mask"), decoded_schema),
    )


def digest_conversations(formatted_df: DataFrame, codec: ChatCodec) -> DataFrame:
    """Return one row of sizes and SHA-256 digests per conversation from :func:`chat.format_conversations`.

    The digests cover the output of :func:`decode_conversations`. Hashing is sequential, so the text of a split
    conversation is streamed through a single task, a few parts at a time. No other text is shuffled.
    """
    size_cols = {
        "formatted_chars": F.length("text").cast("bigint"),
        "n_tokens": F.size("token_ids").cast("bigint"),
    }
    parts_df = decode_conversations(
        formatted_df.withColumns(size_cols).drop("text"), codec
    ).withColumns(
        {
            "loss_chars": F.length("trained").cast("bigint"),
            **{
                digest_col: F.sha2(text_col, 256)
                for digest_col, text_col in _DIGEST_SOURCE_COLUMNS.items()
            },
            **{
                text_col: F.when(F.col("is_split"), F.col(text_col))
                for text_col in _DIGEST_SOURCE_COLUMNS.values()
            },
        }
    )
    schema = parts_df.select(*_OUTPUT_COLUMNS).schema

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        conversations = (
            _combine_parts(parts) for _, parts in groupby(rows, itemgetter("conv_id"))
        )
        while output_rows := list(islice(conversations, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, to_arrow_schema(schema))

    return (
        parts_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(merge_partition, schema)
    )


def _combine_parts(parts: Iterator[dict]) -> dict:
    totals, hashers = dict.fromkeys(_COUNT_COLUMNS, 0), {
        name: hashlib.sha256() for name in _DIGEST_SOURCE_COLUMNS
    }
    for part in parts:
        if not part["is_split"]:
            return part
        totals = {name: total + part[name] for name, total in totals.items()}
        for digest_col, text_col in _DIGEST_SOURCE_COLUMNS.items():
            hashers[digest_col].update(part[text_col].encode())
    return {
        "conv_id": part["conv_id"],
        **totals,
        **{name: hasher.hexdigest() for name, hasher in hashers.items()},
    }
