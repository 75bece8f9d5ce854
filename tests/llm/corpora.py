"""Helpers for building small test corpora. All text is synthetic, generated from random syllables."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba be bi bo ku ka le li lo mu na ne ré ri so ta ti vo za ül".split()
# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = "doc row id key size host root kept copy data score first cleaned numbers fingerprint _lane".split()


def prose(seed: object, word_count: int, line_words: int = 25) -> str:
    """Generate deterministic text with almost no repeated word trigrams."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, word_count, line_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(long_word_count: int = 200_000) -> list[tuple]:
    """Return (ID, text, source) rows: nulls in each column, blank and very long texts, and duplicate rows and IDs."""
    return [
        (900, None, "a"),
        (901, "", None),
        (902, " \t\r\n\n", "a"),
        (903, "één\u00a0woord 😀", "b"),
        (904, prose("long", long_word_count, line_words=long_word_count // 2), "b"),
        (905, prose("twice", 90), "a"),
        (905, prose("twice", 90), "a"),
        (906, prose("one", 70), None),
        (906, prose("other", 80), "b"),
        (None, prose("unnamed", 60), "a"),
        (None, None, None),
    ]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given columns, followed by ``CLASHING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(table).withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS}
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of ID, text and an optional source."""
    return create_df(
        spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string()
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def find_component_roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
