"""Text embedding with a user-supplied pretrained sentence model."""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial
from hashlib import sha256
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import arrays
from tillroll.operators.skew import get_shuffle_partitions
from tillroll.sources import files

CLUSTERING_PROMPT = "clustering"
# Default token limit for models that do not specify one.
MAX_TOKENS = 512
# Model files up to this size are broadcast. A larger model must be loaded from the executors' own storage.
MAX_MODEL_BYTES = 512 << 20

_REQUIRED_FILES = ("model.onnx", "tokenizer.json")
_SETTINGS_FILES = (
    "config_sentence_transformers.json",
    "sentence_bert_config.json",
    "modules.json",
)


def scan_model_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files of an exported model as rows of ``file_name`` and ``content``."""
    files.require_paths(spark, folder)
    file_names = ",".join(_REQUIRED_FILES + _SETTINGS_FILES)
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"{{{file_names}}}")
        .load(folder)
    )
    return files_df.select("_metadata.file_name", "content")


class SentenceModel(Protocol):
    """Interface for a loaded model, compatible with ``sentence_transformers.SentenceTransformer``."""

    def encode(self, texts: list[str], prompt_name: str | None = None) -> np.ndarray:
        """Return an embedding matrix with one row per text."""


class ModelEncoder:
    """Runs a model on the executors. ``load_model`` is called once per Python worker, not per task."""

    def __init__(
        self,
        load_model: Callable[[], SentenceModel],
        name: str,
        prompt_name: str | None = CLUSTERING_PROMPT,
    ) -> None:
        self.load_model = load_model
        self.prompt_name = prompt_name
        self.identity = f"{name} with prompt {prompt_name}"

    @classmethod
    def from_onnx_files(
        cls, model_files_df: DataFrame, prompt_name: str | None = CLUSTERING_PROMPT
    ) -> "ModelEncoder":
        """Create an encoder from an exported model, given as rows of ``file_name`` and ``content``.

        Requires ``model.onnx`` and ``tokenizer.json``. Optional sentence-transformers config files set the prompts,
        token limit and normalisation. The default prompt is skipped if the model defines no prompts.
        """
        filtered_df = model_files_df.filter(
            F.col("file_name").isin(*_REQUIRED_FILES, *_SETTINGS_FILES)
        )
        if (
            filtered_df.agg(F.sum(F.length("content"))).first()[0] or 0
        ) > MAX_MODEL_BYTES:
            raise ValueError(
                "the model is too large to broadcast; give ModelEncoder a function that loads it"
            )
        contents = {
            name: bytes(content)
            for name, content in filtered_df.select("file_name", "content").collect()
        }
        if missing := [name for name in _REQUIRED_FILES if name not in contents]:
            raise FileNotFoundError(f"the model lacks {' and '.join(missing)}")
        model_config, bert_config, modules = (
            json.loads(contents.get(name, b"{}")) for name in _SETTINGS_FILES
        )
        prompts = model_config.get("prompts") or {}
        if not prompts and prompt_name == CLUSTERING_PROMPT:
            prompt_name = None
        if prompt_name is not None and prompt_name not in prompts:
            raise ValueError(
                f"the model has no prompt {prompt_name!r}; it has {sorted(prompts)}"
            )
        load_model = partial(
            OnnxSentenceModel,
            contents["model.onnx"],
            contents["tokenizer.json"].decode(),
            prompts,
            max_tokens=bert_config.get("max_seq_length", MAX_TOKENS),
            normalize=any(module["type"].endswith("Normalize") for module in modules),
        )
        digest = sha256(b"".join(content for _, content in sorted(contents.items())))
        return cls(load_model, f"onnx {digest.hexdigest()}", prompt_name)

    @cached_property
    def width(self) -> int:
        """The embedding dimension, inferred by encoding a single word."""
        return np.shape(
            self.load_model().encode(["width"], prompt_name=self.prompt_name)
        )[1]

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        """Add an ``embedding`` column. Repartition evenly first, since inference costs far more than a shuffle."""
        # Workers cache broadcast values across tasks, so a model stored in one is loaded only once per worker.
        model_cache = df.sparkSession.sparkContext.broadcast(
            {"loader": cloudpickle.dumps(self.load_model)}
        )
        prompt_name = self.prompt_name

        @F.arrow_udf("array<float>")
        def embed(batch: pa.Array) -> pa.Array:
            if "model" not in model_cache.value:
                model_cache.value["model"] = cloudpickle.loads(
                    model_cache.value["loader"]
                )()
            vectors = model_cache.value["model"].encode(
                batch.to_pylist(), prompt_name=prompt_name
            )
            return arrays.from_matrix(np.asarray(vectors, np.float32))

        return df.repartition(
            get_shuffle_partitions(df.sparkSession), column
        ).withColumn("embedding", embed(column))


class OnnxSentenceModel:
    """A transformer exported to ONNX, with mean pooling. Requires the ``model`` extra.

    Texts longer than ``max_tokens`` are encoded in multiple windows that are pooled together, so nothing is
    truncated.
    """

    def __init__(
        self,
        model_bytes: bytes,
        tokenizer_json: str,
        prompts: Mapping[str, str],
        max_tokens: int = MAX_TOKENS,
        normalize: bool = False,
        batch_size: int = 64,
    ) -> None:
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(
            model_bytes, options, providers=["CPUExecutionProvider"]
        )
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.window = max_tokens - self.tokenizer.num_special_tokens_to_add(False)
        self.prompts = prompts
        self.normalize = normalize
        self.batch_size = batch_size

    def encode(self, texts: list[str], prompt_name: str | None = None) -> np.ndarray:
        """Prepend the named prompt to each text and return its mean-pooled embedding, L2-normalised if enabled."""
        prompt = self.prompts[prompt_name] if prompt_name else ""
        windows = [
            (text_index, ids)
            for text_index, text in enumerate(texts)
            for ids in self._windows(prompt + text)
        ]
        # Batch windows of similar length to minimise padding.
        windows.sort(key=lambda window: len(window[1]))
        text_indices, token_ids = zip(*windows)
        batch_starts = range(0, len(windows), self.batch_size)
        sums = np.vstack(
            [
                self._token_sums(token_ids[start : start + self.batch_size])
                for start in batch_starts
            ]
        )
        pooled = arrays.sum_by_group(np.array(text_indices), sums, len(texts))
        scales = (
            np.linalg.norm(pooled, axis=1)
            if self.normalize
            else np.bincount(text_indices, list(map(len, token_ids)))
        )
        return pooled / np.maximum(scales, 1e-12)[:, None]

    def _windows(self, text: str) -> list[list[int]]:
        tokens = self.tokenizer.encode(text, add_special_tokens=False)
        tokens.truncate(self.window)
        tokens = self.tokenizer.post_process(tokens)
        return [window.ids for window in (tokens, *tokens.overflowing)]

    def _token_sums(self, windows: Sequence[list[int]]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = np.concatenate(windows)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        embeddings = self.session.run(
            None, {spec.name: inputs[spec.name] for spec in self.session.get_inputs()}
        )[0]
        return np.einsum("ijk,ij->ik", embeddings, mask.astype(embeddings.dtype))
