"""Queries that expose each operator as a function of ``(spark, data_dir)`` over a directory of Parquet tables."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_contamination
from tillroll.llm.html_extraction import extract_main_text
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.line_dedup import dedup_lines
from tillroll.llm.mixing import compute_sampling_rates
from tillroll.llm.quality_model import (
    score_quality,
    extract_text_features,
    train_quality_model,
)
from tillroll.llm.quality_rules import BASE_RULES, evaluate_documents
from tillroll.llm.repeats import remove_repeated_substrings
from tillroll.llm.simhash import assign_simhash_groups
from tillroll.operators.ordering import row_index

# Independent DuckDB reference implementation of ``quality_verdicts``.
QUALITY_VERDICTS_SQL = (
    files("tillroll.llm") / "sql" / "quality_verdicts.sql"
).read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rotating_weights(sources: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    ranked = row_index(sources.select("source"), [F.asc_nulls_last("source")], "rank")
    return ranked.select("source", (F.col("rank") % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix weighted by :func:`rotating_weights`."""
    rates = compute_sampling_rates(
        read_table(spark, data_dir, "documents"),
        rotating_weights,
        budget=1.0,
        max_copies=3,
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return rates.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and quality filter results, using its source as the host."""
    results = evaluate_documents(
        read_table(spark, data_dir, "documents"), host="source"
    )
    return results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", F.lit(list(BASE_RULES))).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *("host_failure_rate", "host_rejected"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = assign_simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained with 20% of the documents held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    features = extract_text_features(read_table(spark, data_dir, "documents"))
    model = train_quality_model(
        features, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return score_quality(features, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is in repeated substrings of 400+ bytes, and a digest of the remainder."""
    cleaned = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_length=400
    )
    num_spans = F.size("spans").cast("bigint").alias("n_spans")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_bytes", "n_removed", num_spans, digest)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(
        read_table(spark, data_dir, "documents"), threshold=0.8, shingle_chars=9
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum overlap with any item."""
    documents = read_table(spark, data_dir, "documents")
    matches = find_contamination(documents, read_table(spark, data_dir, "benchmark"))
    contamination = matches.groupBy("doc_id").agg(
        F.collect_set("item_id").alias("items"), F.max("overlap").alias("overlap")
    )
    items = F.coalesce("items", F.array())
    return (
        documents.select("doc_id")
        .join(contamination, "doc_id", "left")
        .select(
            "doc_id",
            (F.size(items) > 0).alias("contaminated"),
            F.size(items).cast("bigint").alias("n_items"),
            _join_sorted_distinct(items).alias("item_ids"),
            F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
        )
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document. ``score`` is 1 for a template match, 0.5 for a mention only, else 0."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    matches = F.col("matches")
    mentions = F.col("mentions")
    score = (
        F.when(F.size(matches) > F.size(mentions), 1.0)
        .when(F.size(mentions) > 0, 0.5)
        .otherwise(0.0)
    )
    return scanned.withColumn(
        "mentions", F.filter(matches, lambda match: match["is_phrase"])
    ).select(
        *("doc_id", "n_words"),
        F.size(mentions).cast("bigint").alias("n_base"),
        F.array_min(mentions["first_word"]).alias("first_word"),
        F.array_max(mentions["first_word"]).alias("last_word"),
        _join_sorted_distinct(mentions["label"]).alias("base_labels"),
        _join_sorted_distinct(matches["label"]).alias("labels"),
        score.alias("score"),
    )


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(
        F.sort_array(F.array_distinct(values)).cast("array<string>"), ","
    )
