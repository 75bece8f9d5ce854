"""Tests for text encoders and the jobs that persist embeddings."""

import json
import os
import uuid

import numpy as np
import pytest
from onnxruntime import InferenceSession
from tokenizers import Tokenizer, models, pre_tokenizers, processors
from tests.support.compare import assert_rows_equal, to_sorted_rows
from tests.support.tables import create_df, read_rows
from tillroll.cli import main
from tillroll.plans import encoding
from tillroll.queries.common import load_trigram_encoder
from tillroll.queries.expected import build_expected_sql
from tillroll.queries.unify import unify_receipt_lines
from tillroll.sources.tables import Table

NAMED_LINES_SQL = (
    f"SELECT * FROM ({build_expected_sql('purchase_lines')}) WHERE item IS NOT NULL"
)


@pytest.fixture(scope="module")
def weights(awkward_dir):
    return {
        row["gram"]: row["weights"] for row in read_rows(awkward_dir, "encoder_grams")
    }


def test_vector_append_is_idempotent_and_rejects_different_encoder(
    spark, awkward_dir, small_dir, tmp_path
):
    names_df = create_df(spark, "name string", [("Хлеб",), ("Хлеб",), (None,)])
    table = Table(spark, tmp_path)
    for source in ("first", "second"):
        stored_df = encoding.append_new_name_vectors(
            names_df, source, load_trigram_encoder(spark, awkward_dir), table
        )
        assert_rows_equal(stored_df.select("name", "first_source"), [("Хлеб", "first")])
    with pytest.raises(ValueError, match="holds vectors of"):
        encoding.append_new_name_vectors(
            names_df, "third", load_trigram_encoder(spark, small_dir), table
        )


def test_names_without_stored_vectors_are_reported_once(spark, tmp_path):
    lines_df = create_df(spark, "name string", [("a",), ("A",), ("A",), (None,)])
    vectors_df = create_df(
        spark, "name_vectors", [(2, "a", None, [2.0]), (1, "a", None, [1.0])]
    )
    unmatched_table = Table(spark, tmp_path / "missing")
    joined_df = encoding.join_stored_vectors(
        lines_df, vectors_df, Table(spark, tmp_path / "lines"), unmatched_table
    )
    assert_rows_equal(joined_df, [("a", 1, [1.0])])
    assert_rows_equal(unmatched_table.read(), [("A",)])


def encode_protobuf(*fields: tuple[int, int | bytes]) -> bytes:
    """Serialize fields as a protobuf message. Integer values and payload lengths must be below 16,384."""
    encoded = b""
    for field_number, value in fields:
        varint, payload = (
            (value, b"") if isinstance(value, int) else (len(value), value)
        )
        encoded += (
            bytes(
                [
                    field_number << 3 | 2 * isinstance(value, bytes),
                    varint & 127 | 128,
                    varint >> 7,
                ]
            )
            + payload
        )
    return encoded


def test_onnx_encoder_applies_prompts_and_does_not_truncate_long_texts(spark, tmp_path):
    # Stub model: a single ONNX Gather node that one-hot encodes five tokens.
    vocab = ["[CLS]", "group:", "tea", "milk", "?"]
    weights = encode_protobuf(
        (1, 5), (1, 5), (2, 1), (8, b"w"), (9, np.eye(5, dtype=np.float32).tobytes())
    )
    node = encode_protobuf((1, b"w"), (1, b"input_ids"), (2, b"out"), (4, b"Gather"))
    input_info, output_info = (
        encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, dtype)))))
        )
        for name, dtype in ((b"input_ids", 7), (b"out", 1))
    )
    graph = encode_protobuf(
        (1, node), (2, b"g"), (5, weights), (11, input_info), (12, output_info)
    )
    (tmp_path / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )
    tokenizer = Tokenizer(
        models.WordLevel({token: token_id for token_id, token in enumerate(vocab)}, "?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 0)]
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    token_counts = {
        "": [1, 0, 0, 0, 0],
        "tea milk": [1, 0, 1, 1, 0],
        "tea " * 1100 + "milk": [3, 0, 1100, 1, 0],
    }
    create_df(spark, "name string", zip(token_counts)).write.parquet(
        f"{tmp_path}/names"
    )

    def run_encode(*options):
        main(
            [
                "encode",
                f"{tmp_path}/names",
                "--model",
                str(tmp_path),
                "--table",
                f"{tmp_path}/vectors",
                *options,
            ]
        )
        vectors = dict(to_sorted_rows(Table(spark, tmp_path / "vectors").read()))
        return [vectors[text] for text in token_counts]

    unprompted_counts = np.array(list(token_counts.values()))
    prompted_counts = unprompted_counts + [0, 1, 0, 0, 0]
    np.testing.assert_allclose(
        run_encode(),
        unprompted_counts / unprompted_counts.sum(axis=1, keepdims=True),
        atol=1e-6,
    )
    (tmp_path / "config_sentence_transformers.json").write_text(
        json.dumps({"prompts": {"clustering": "group: "}})
    )
    (tmp_path / "modules.json").write_text(
        json.dumps([{"type": "sentence_transformers.models.Normalize"}])
    )
    for counts, options in (
        (prompted_counts, []),
        (unprompted_counts, ["--prompt", ""]),
    ):
        np.testing.assert_allclose(
            run_encode(*options),
            counts / np.linalg.norm(counts, axis=1)[:, None],
            atol=1e-6,
        )
    with pytest.raises(ValueError, match="no prompt 'query'; it has .'clustering'"):
        run_encode("--prompt", "query")
