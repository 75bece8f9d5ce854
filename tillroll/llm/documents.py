"""Keys for joining narrow result tables back to documents, regardless of the documents' ids or schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_key() -> Column:
    """Build the non-null ``doc`` key, which sorts by ``doc_id`` (nulls last) and is equal only for duplicate rows.

    The text hash distinguishes documents with duplicate or null ids and distributes them across partitions.
    """
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id, F.xxhash64("text").alias("text_hash")
    ).alias("doc")


def null_safe_join_key(col_name: str) -> Column:
    """Build a join key that treats null as a regular value."""
    return F.coalesce(F.concat(F.lit("="), F.col(col_name).cast("string")), F.lit(""))


def packed(documents_df: DataFrame) -> DataFrame:
    """Return the ``doc`` key and all columns nested in a ``row`` struct, avoiding clashes with temporary columns."""
    return documents_df.select(doc_key(), F.struct("*").alias("row"))


def exclude_documents(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose key appears in the ``doc`` column of ``excluded_df``."""
    return (
        packed(documents_df)
        .join(excluded_df.select("doc"), "doc", "left_anti")
        .select("row.*")
    )
