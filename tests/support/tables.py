"""Builders for small test input tables. All names, shops and tax IDs are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.functions.products import UNDETERMINED_CATEGORY
from tillroll.schemas import INPUT_SCHEMAS

POINTS_SCHEMA = "id bigint, vector array<float>"

ITEM_NAMES = [
    *["Пакет"] * 8,
    *(
        "Молоко",
        "молоко",
        "Молоко ",
        "МОЛОКО 2,5%",
        "Хлеб",
        'Сок "Сад", 1л',
        "a\\b_%",
        "две\nстроки",
    ),
    *("Йогурт", "Йогурт", "🍎 яблоко", "Ａ", "12345", "раз\x1fдва", " ", "", None),
]
CATEGORIES = [
    "Молочное",
    "Выпечка",
    "Для дома",
    "",
    UNDETERMINED_CATEGORY,
    UNDETERMINED_CATEGORY + " ",
    "не определена",
    None,
]
PRICES = [10.0, 10.0, 10.0, 11.5, 12.0, 9.25, 0.0, -0.0, -10.0, 1000.0, None]
QUANTITIES = [1.0, 1.0, 1.0, 2.0, 0.5, 0.0, 500.0, None]
TIMESTAMP_STRINGS = [
    *(
        "2024-01-31 23:59:59",
        "2024-01-31T23:30:00-03:30",
        "2024-02-01T01:00:00+03:00",
        "2024-03-10 02:30:00",
    ),
    *(
        "2024-02-29T12:00:00.000001Z",
        "2024-11-03 01:30:00.25",
        "2025-01-01T00:00:00+18:00",
    )
    * 2,
    *(
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        " 2024-01-01 10:00:00",
        "2024-01-01 10:00:00\n",
        "",
        None,
    ),
]


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2024-12-31 12:00."""
    return datetime(2024, 12, 31, 12) + timedelta(hours=hours)


def make_listing_row(
    key: str | None,
    brand_id: int | None = 1,
    created: str | None = "2024-05-01T10:00:00",
) -> tuple:
    return (key, brand_id, created, "0012", "ООО «Тест»")


def make_page_row(
    page_id: int,
    receipts: list | None,
    brands: Sequence = ((1, "Альфа", "Еда"),),
    **overrides,
) -> tuple:
    fields = {
        "run_id": 1,
        "page_num": page_id,
        "hours": page_id,
        "has_more": True,
    } | overrides
    metadata = (
        page_id,
        fields["run_id"],
        fields["page_num"],
        timestamp_at(fields["hours"]),
    )
    return (*metadata, receipts, list(brands), fields["has_more"])


def make_body_row(
    body_id: int, key: str | None, *names: str, hours: float | None = None
) -> tuple:
    return (
        body_id,
        key,
        timestamp_at(body_id if hours is None else hours),
        [(name, 10.0, 1.0) for name in names],
    )


def to_arrow(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Convert rows to an Arrow table. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_struct_array(pa.array(list(rows), pa.struct(arrow_schema)))


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        to_arrow(schema, rows), INPUT_SCHEMAS.get(schema, schema)
    )


def create_points_df(
    spark: SparkSession, ids: Sequence[int], vectors: np.ndarray
) -> DataFrame:
    return create_df(spark, POINTS_SCHEMA, zip(ids, vectors.tolist()))


def write_tables(
    folder: Path, tables: Mapping[str, list[tuple]], num_files: int = 3
) -> str:
    """Write each table as a directory of Parquet files so that scans and streams have multiple input splits."""
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(num_files):
            pq.write_table(
                to_arrow(name, rows[part::num_files]),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_points(data_dir: str) -> tuple[list[int], np.ndarray, dict[int, str | None]]:
    """Return the IDs, vectors and category by ID (None if undetermined) from ``name_vectors``."""
    rows = read_rows(data_dir, "name_vectors")
    category_by_id = {
        row["name_id"]: (
            None if row["category"] == UNDETERMINED_CATEGORY else row["category"]
        )
        for row in rows
    }
    return (
        list(category_by_id),
        np.array([row["embedding"] for row in rows]),
        category_by_id,
    )


def make_shuffled_ids(count: int) -> list[int]:
    return (np.random.default_rng(1).permutation(count) * 7).tolist()


def make_blobs(
    sizes: Sequence[int], num_dims: int, seed: int = 0, spread: float = 0.08
) -> np.ndarray:
    """Generate Gaussian clusters with random centres and increasing spread, rounded to float32 precision."""
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal(rng.normal(size=num_dims), spread * (1 + i / 3), (size, num_dims))
        for i, size in enumerate(sizes)
    ]
    return np.vstack(clusters).astype(np.float32).astype(np.float64)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all input tables from small value pools so that nulls, duplicates, ties and hot keys are common."""
    rng = random.Random(seed)
    choice = rng.choice
    receipt_keys = [*["hot"] * 12, *(f"k{i}" for i in range(28)), "K1", "", None]
    check_ids = [*[7] * 15, *range(-2, 32), None]
    timestamps = [
        timestamp_at(hours)
        for hours in (-7113.5, -30, 0, 0, 0.5, 12, 24, 24.0000001, 36, 500)
    ]
    owners = ["ООО «Торг»", "АО ТОРГ 100%", "ИП Ёлкин", "", None]

    def make_nullable_list(factory) -> list | None:
        return choice(
            [
                None,
                [],
                *[[choice([factory()] * 9 + [None]) for _ in range(rng.randint(1, 6))]]
                * 8,
            ]
        )

    def make_listing() -> tuple:
        return (
            choice(receipt_keys),
            choice([1, 1, 1, 2, 3, 9, None]),
            choice(TIMESTAMP_STRINGS),
            choice(["01", "1", None]),
            choice(owners),
        )

    def make_brand() -> tuple:
        return (
            choice([1, 1, 2, 3, 4, None]),
            choice(["Альфа", "Альфа", "Бета", None]),
            choice(["Еда", "Еда", None]),
        )

    def make_item() -> tuple:
        return (
            choice([*ITEM_NAMES, "Только в чеках"]),
            choice(PRICES),
            choice(QUANTITIES),
        )

    def make_request(request_id: int) -> tuple:
        dates = [None, None, None, date(2024, 2, 1), date(2024, 11, 3)]
        filters = (
            choice(dates),
            choice(dates),
            choice([None, None, "", "01"]),
            choice([None, "", "торг", "%", "ЁЛ"]),
        )
        search_text = choice(
            ["МОЛОКО", "пакет", "альф", "%", "\\", '"', "\x1f", "о\nх", "", None]
        )
        offsets = [None, None, 0, 1, 2, -1, 2**31 - 1]
        kind = ("list", "search")[request_id % 2]
        return (
            request_id,
            kind,
            *filters,
            choice(offsets),
            search_text,
            choice(offsets),
            choice([None, 1, 3, 5, 0, 2**31 - 1]),
        )

    has_more_values = [True] * 6 + [False, None]
    type_updates = [
        (i, choice(ITEM_NAMES), choice(CATEGORIES), choice(timestamps[:4]))
        for i in range(20)
    ]
    stored_names = [*sorted(set(ITEM_NAMES[:-4])), *(f"Сыр {i}" for i in range(200))]
    vectors = np.vstack(
        [make_blobs([70, 70, 4], 32, seed, 0.03) / 5, np.full((70, 32), 0.125)]
    )
    trigrams = sorted(
        {
            f" {name.lower()} "[i : i + 3]
            for name in ITEM_NAMES[:-5]
            for i in range(len(name))
        }
    )
    return {
        "receipt_pages": [
            (
                page_id,
                choice([1, *range(12)]),
                choice([0, 0, 1, 1, 2, 3, 5]),
                choice(timestamps),
            )
            + (
                make_nullable_list(make_listing),
                make_nullable_list(make_brand),
                choice(has_more_values),
            )
            for page_id in rng.sample(range(1000), 70)
        ],
        "fiscal_docs": [
            (
                body_id,
                choice([*receipt_keys[5:-9], "unlisted", None]),
                choice(timestamps),
                make_nullable_list(make_item),
            )
            for body_id in rng.sample(range(1000), 60)
        ],
        "check_headers": [
            (
                choice([*check_ids[10:], 90, 91]),
                choice(["А", "А", "а", "Б ", None]),
                choice(TIMESTAMP_STRINGS),
                choice(PRICES),
            )
            for _ in range(50)
        ],
        "check_lines": [
            *(
                (
                    choice(check_ids),
                    choice(ITEM_NAMES),
                    choice(CATEGORIES),
                    choice(PRICES),
                    choice(QUANTITIES),
                )
                for _ in range(500)
            ),
            *(
                (choice(check_ids), f"{i} сыр", choice(CATEGORIES), 5.0, 1.0)
                for i in range(60)
            ),
            *[(7, "Пакет", "Для дома", 10.0, 1.0)] * 100,
            *[(90, "Хлеб", None, 10.0, 1.0), (None, None, None, None, None)],
        ],
        "name_vectors": [
            (3 * i, name, choice(CATEGORIES), vector)
            for i, (name, vector) in enumerate(zip(stored_names, vectors.tolist()))
        ],
        "encoder_grams": [
            (trigram, [rng.uniform(-1, 1) for _ in range(64)]) for trigram in trigrams
        ],
        "type_updates": type_updates + type_updates[:5],
        "lookup_requests": [
            (request_id, choice([*receipt_keys, "unlisted", "nowhere"]))
            for request_id in range(60)
        ],
        "browse_requests": [make_request(request_id) for request_id in range(36)],
    }
