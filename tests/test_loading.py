"""Tests for raw delivery validation, using Python's JSON and CSV parsers as the reference."""

import gzip
import json

import pytest
from pyspark.errors import PySparkException
from tests.support.compare import assert_rows_equal
from tests.support.tables import create_df, write_tables
from tillroll.operators.inference import infer_json_paths
from tillroll.sources.tables import Table

# Synthetic JSON lines and CSV files, most of them intentionally malformed.
JSON_LINES = [
    *(
        None,
        "",
        " \t",
        "null",
        "[]",
        "5",
        '"text"',
        "{}",
        ' {"code": "busy"} ',
        "<html>",
        '{"key": "cut',
    ),
    *(
        '{"key": "a"} x',
        '{"key": "a"}{}',
        '{"key": "a"},{}',
        '{"key": "a"}]',
        '{"key": "a"},1]',
        "{'key': 'a'}",
    ),
    *(
        '{"key": 1}',
        '{"KEY": 1}',
        '{"key": {}}',
        '{"items": {}}',
        '{"items": "[]"}',
        '{"items": [[]]}',
    ),
    *(
        '{"items": [1]}',
        '{"items": [{"price": "1"}]}',
        '{"items": [{"price": true}]}',
        '{"a": NaN}',
        '{"a": 1,}',
    ),
    '{"key": null, "items": [null, {}, {"name": "\\u0427\\n\\"", "price": 1e2, "quantity": 3, "x": [[1.0]]}]}',
    '{"items": [{"price": 0.30000000000000004, "quantity": 123456789012345678901234567890}]}',
    *(
        '{"hasMore": 1}',
        '{"hasMore": null, "brands": [null]}',
        '{"receipts": [{"brandId": 1.0}]}',
    ),
    *(
        '{"receipts": [{"brandId": 9223372036854775808}]}',
        '{"receipts": [{"inn": 7}]}',
        '{"brands": [{"id": "1"}]}',
    ),
    '{"receipts": [null, {"key": "a", "brandId": -3}], "hasMore": true, "pageId": "unknown field"}',
]
LINES_HEADER = "check_id,name,category,price,count"
CSV_FILES = [
    *(
        "",
        "\n",
        LINES_HEADER,
        "check_id,name\n1,a\n",
        f"\n\n{LINES_HEADER}\n\n1,a,b,1,1\n\n",
    ),
    f'{LINES_HEADER}\r\n1,"a\r\nb ""c"", d\\",,-1.5,2\r\n"2",""," x ","",\r\n,,,,\r\n1,"""",🍎,0,0',
    f"{LINES_HEADER}\n1,a,b,1\n1,a,b,1,1,1\n1,a,b,1e3,1\n1,a,b,1.,1\n1.0,a,b,1,1\n 1,a,b,1,1\n \n",
    f'{LINES_HEADER}\n9223372036854775808,a,b,1,1\n-9223372036854775808,a,b,1,1\n1,a,b,"1\n",1\n""\n',
    '"count",extra,price,category,name,check_id\n1,x,2,c,"'
    + 'длинное ""имя"", ' * 5000
    + '",3\n',
    "sum,datetime,check_id,shop_name\n1.5,not a time,7,А\nx,,7,А\n",
]


@pytest.fixture(scope="module", params=["given", "damaged"])
def drops_dir(request, spark, medium_dir, tmp_path_factory):
    if request.param == "given":
        return medium_dir
    lines = [(feed, text) for feed in ("pages", "fiscal") for text in JSON_LINES]
    files = [(feed, text) for feed in ("headers", "lines") for text in CSV_FILES]
    rows_by_table = {"json_drops": lines, "csv_drops": files}
    tables = {
        name: [(row_id, *row) for row_id, row in enumerate(rows, -1)]
        for name, rows in rows_by_table.items()
    }
    return write_tables(tmp_path_factory.mktemp("drops"), tables)


def test_schema_inference_uses_literal_syntax_and_raises_on_deep_nesting(spark):
    def infer_paths(*texts):
        return infer_json_paths(
            create_df(
                spark, "feed string, raw_text string", [("f", text) for text in texts]
            )
        ).drop("feed")

    # Synthetic lines; the second is intentionally truncated.
    numeric_json = '{"12": [1.0, 1e2, -0, ' + "9" * 2000 + '], "a\\":1": "x\\":"}'
    expected = [
        ("12", "array", 2, 2),
        ("12[]", "float", 4, 2),
        ("12[]", "integer", 4, 2),
        ('a":1', "string", 2, 2),
    ]
    assert_rows_equal(
        infer_paths(numeric_json, '{"a": ' + "[" * 3000, numeric_json, '{"a": 01}'),
        expected,
    )
    with pytest.raises(PySparkException, match="nested more than"):
        infer_paths('{"key": 1, "a": ' + "[" * 12_000 + "]" * 12_000 + "}")
