"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
directory containing the ``documents`` and ``benchmark`` tables. Stages pass through all columns regardless of name,
accept nulls in any column, process texts without truncation, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.line_dedup import drop_repeated_lines
from tillroll.llm.mixing import mix_documents
from tillroll.llm.quality_rules import drop_rejected
from tillroll.llm.queries import read_table, rotating_weights
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.llm.steps import stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from a rejected source.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_rejected(docs, host="source")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first; drop documents with no lines left, and update ``n_chars``.

    Null and empty texts pass through unchanged. Duplicate rows remain identical so the next stage can deduplicate them.
    """
    deduped_df = drop_repeated_lines(docs, threshold=0.8, shingle_chars=9)
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster. All null and empty texts fall into one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, detected by latent semantic search and exact verification.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights, numbering the copies in ``copy``.

    Texts with no words are never sampled, and duplicate rows each get the same number of copies.
    """
    return mix_documents(docs, rotating_weights, budget=1.0, max_copies=3)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
