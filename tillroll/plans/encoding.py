"""Jobs that encode product names and store their vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.encoders import Encoder
from tillroll.encoders.models import CLUSTERING_PROMPT, ModelEncoder
from tillroll.operators import embedding
from tillroll.operators.labels import filter_labelled_lines
from tillroll.operators.ordering import top_rows
from tillroll.plans.outcome import JobResult, finish_job
from tillroll.session import run_concurrently
from tillroll.sources.scratch import configured
from tillroll.sources.tables import CommitMetadata, Table

# Compressed lines expand over tenfold in memory, so keep input splits small enough to sort without spilling.
_SORTABLE_SPLITS = {"spark.sql.files.maxPartitionBytes": "32m"}
_CATALOG_COLUMNS = (
    "item",
    "source_key",
    "timestamp",
    "brand_name",
    "item_price",
    "item_quantity",
    "item_type",
    "total",
)


def stage_embeddings(
    lines: DataFrame,
    encoder: Encoder,
    table: Table,
    metadata: CommitMetadata | None = None,
) -> JobResult:
    """Overwrite ``table`` with the named purchase lines and their vectors, and report the distinct name count.

    One vector per name is also stored separately, for :func:`read_name_vectors`.
    """
    names_table = Table(table.spark, f"{table.path}/_names")
    vectors = names_table.packed().replace(embedding.item_vectors(lines, encoder))
    metadata = {
        **(metadata or {}),
        "encoder": encoder.identity,
        "names": names_table.last_commit().folders,
    }
    with configured(table.spark, _SORTABLE_SPLITS):
        result = table.packed().replace(
            embedding.attach_in_runs(lines, vectors, encoder.width), metadata
        )
    return finish_job("stage_embedded", result, distinct_names=vectors.count())


def read_name_vectors(table: Table) -> DataFrame:
    """Read each ``item`` and its ``embeddings`` as written by :func:`stage_embeddings`, without scanning the lines."""
    return table.spark.read.parquet(
        *(f"{table.path}/_names/{folder}" for folder in table.note()["names"])
    )


def encode_with_model(
    names: DataFrame,
    model_files: DataFrame,
    table: Table,
    prompt_name: str | None = CLUSTERING_PROMPT,
) -> DataFrame:
    """Overwrite ``table`` with each distinct ``name`` and its ``embedding`` from an exported sentence model.

    For a model folder, get ``model_files`` from :func:`~tillroll.encoders.models.scan_model_folder`.
    """
    encoder = ModelEncoder.from_onnx_files(model_files, prompt_name)
    return table.replace(
        embedding.embed_texts(names, encoder, "name"), {"encoder": encoder.identity}
    )


def build_catalog(lines: DataFrame, encoder: Encoder, table: Table) -> DataFrame:
    """Overwrite ``table`` with one labelled line per name and its vector. Unlabelled names are excluded."""
    labelled = filter_labelled_lines(lines).select(*_CATALOG_COLUMNS)
    return table.replace(embedding.embedded_lines(labelled, encoder, one_per_name=True))


def append_new_name_vectors(
    names: DataFrame, source: str, encoder: Encoder, table: Table
) -> DataFrame:
    """Encode the ``name`` values missing from ``table`` and append them, tagged with their ``source``."""
    if table.exists():
        require_same_encoder(table, encoder)
        names = embedding.names_without_vectors(names, table.read(), "name")
    vectors = embedding.embed_texts(names, encoder, "name")
    tagged = vectors.select(
        "name", F.lit(source).alias("first_source"), *vectors.drop("name").columns
    )
    return table.append(tagged, {"encoder": encoder.identity})


def require_same_encoder(table: Table, encoder: Encoder) -> None:
    """Raise ``ValueError`` if the vectors in ``table`` were produced by a different encoder."""
    stored_identity = table.note().get("encoder")
    if stored_identity != encoder.identity:
        raise ValueError(
            f"{table.path} holds vectors of {stored_identity}, not of {encoder.identity}"
        )


def join_stored_vectors(
    lines: DataFrame, vectors: DataFrame, table: Table, unmatched_table: Table
) -> DataFrame:
    """Join lines to vectors by ``name``, overwriting ``table`` with matches and ``unmatched_table`` with other names.

    Vectors are deduplicated by name, keeping the smallest ``name_id``, so the join cannot duplicate lines.
    """
    deduped = top_rows(vectors, ["name"], ["name_id"], 1, "rank").select(
        "name", "name_id", "embedding"
    )
    matched, _ = run_concurrently(
        table.spark,
        lambda: table.replace(embedding.attach_embeddings(lines, deduped, "name")),
        lambda: unmatched_table.replace(
            embedding.names_without_vectors(lines, vectors, "name")
        ),
    )
    return matched
