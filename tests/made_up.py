"""Builders for small test tables. All games, studios and malformed values are synthetic."""

import csv
import io
import math
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gameshelf import schema

START_TIME = datetime(2025, 1, 1, tzinfo=UTC)

TABLE_SCHEMAS = {
    "game_catalog": schema.CATALOG_SCHEMA,
    "raw_catalog": schema.RAW_CATALOG_SCHEMA,
    "catalog_lines": schema.CATALOG_LINES_SCHEMA,
    "catalog_updates": schema.CATALOG_UPDATES_SCHEMA,
    "new_releases": schema.CATALOG_SCHEMA,
}


def game(**overrides):
    defaults = {
        "appid": 1,
        "name": "Pond Patrol",
        "release_date": date(2020, 5, 17),
        "english": 1,
        "developer": "Reed Works",
        "publisher": "Marsh Media",
        "platforms": "windows",
        "required_age": 0,
        "categories": "Solo",
        "genres": "Puzzle",
        "steamspy_tags": "Frogs",
        "achievements": 3,
        "positive_ratings": 40,
        "negative_ratings": 10,
        "average_playtime": 90,
        "median_playtime": 60,
        "owners": "0-15000",
        "price": 4.99,
    }
    return defaults | overrides


def make_raw_game(row_id, **overrides):
    row = game(**overrides)
    raw_values = {
        name: str(row[name])
        for name in schema.UNPARSED_COLUMNS
        if row[name] is not None
    }
    return {"row_id": row_id} | row | raw_values


def update(update_id, hour, delay=0, delisted=False, **overrides):
    changed_at = START_TIME + timedelta(hours=hour)
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(hours=delay),
    }
    return {"update_id": update_id, **timestamps, "delisted": delisted} | game(
        **overrides
    )


def to_csv_line(row, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(
        row[name] for name in schema.CATALOG_COLUMNS
    )
    return buffer.getvalue().removesuffix("\r\n")


def read_csv_folder(folder, expected_header):
    """Read the data rows of a folder's CSV files in filename order, using Python's built-in CSV reader."""
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file)
        assert header == expected_header
        rows += map(tuple, data_rows)
    return rows


def make_df(spark, rows, table_schema=schema.CATALOG_SCHEMA):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(table_schema)), table_schema
    )


def write_tables(folder, **tables):
    for name, table_schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(table_schema)
        )
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=100)
    return str(folder)


_DEVELOPER_NAME_VARIANTS = ["Reed Works", "reed  works ", "REED WORKS"]
_DEVELOPER_NAMES = [
    *_DEVELOPER_NAME_VARIANTS,
    "Fen, Ltd.",
    "Fen, Ltd.;Reed Works;;Reed Works",
    "Unknown",
    "",
    " ",
]
_BAD_RANGES = ["20-15", "1-2\n", "1-1234567890123", "3", ""]
# The same letter in NFC and NFD form, and two characters whose UTF-16 order is the reverse of their code point order.
_UNICODE_EDGE_CASES = ["\u00e9", "e\u0301", "\U0001d538", "\uffee"]
_COUNTS = [0, 0, 1, 2, 3, 4, 7, 10, 19, 100, 101, -3, 3_000_000_000]
_CHOICES = {
    "appid": [*range(1, 90), 5_000_000_000, -4],
    "name": [
        "Pond",
        "pond",
        "Pond ",
        "",
        " ",
        'Say "Hi, There" now',
        "back\\slash\\",
        "tab\there",
        *_UNICODE_EDGE_CASES,
    ],
    "release_date": [
        *(date(year, 1, 1) for year in (1970, 1990, 2019, 2020, 2020, 2022, 2024)),
        *(date(year, 12, 31) for year in (1989, 2020, 2021, 2023)),
    ],
    "english": [1, 1, 0, 2, -1],
    "developer": _DEVELOPER_NAMES,
    "publisher": [*_DEVELOPER_NAMES, "Marsh Media", "沼泽"],
    "platforms": [
        "windows",
        "windows;mac",
        "mac;windows",
        "Windows;windows",
        "linux;",
        "",
        ";",
    ],
    "required_age": [0, 16, 18],
    "categories": [
        "Solo",
        "Solo;Co-op",
        "Co-op;Solo;Solo;Saves",
        "solo; Solo",
        "",
        ";;",
    ],
    "genres": [
        "Puzzle",
        "Puzzle;Racing",
        "PUZZLE;puzzle;Épopée",
        "Racing; Racing;;",
        "棋盘;Puzzle",
        "",
        ";",
    ],
    "steamspy_tags": [
        "Frogs",
        "Frogs;Rain;frogs",
        "Rain;Mud; Mud",
        ";".join(f"Tag {i}" for i in range(140)),
        "",
    ],
    "achievements": [0, 1, 9, 10, 99, 100, 1000, -2],
    "positive_ratings": _COUNTS,
    "negative_ratings": _COUNTS,
    "average_playtime": [0, 5, 90, 777, 100_000, 100_001, -5],
    "median_playtime": [0, 60],
    "owners": [
        "0-15000",
        "0-0",
        "015-20",
        "15-20",
        "15-21",
        "9-1000000",
        "80-150",
        *_BAD_RANGES,
    ],
    "price": [0.0, 0.99, 4.99, 10.0, 10.01, 50.0, 50.01, -1.5, math.nan, math.inf],
}
_EDGE_CASE_NUMBERS = [
    "12.7",
    " 12 ",
    "12.0",
    "+5",
    "-3.9",
    "1e2",
    "1.25E1",
    "1,204",
    "n/a",
    "",
    "NaN",
    "1d",
    "1e999",
]
_NUMBER_TEXTS = [*_EDGE_CASE_NUMBERS, "1e19", "٣", "7\t"]
_TEXT_CHOICES = {
    "release_date": [
        "2019-1-5",
        "2021-02-29",
        "2020-02-29",
        " 2020-01-01",
        "2020-01-01 00:00:00",
        "soon",
        "",
        "𝔸𝔸𝔸𝔸𝔸",
    ],
    "positive_ratings": _NUMBER_TEXTS,
    "negative_ratings": _NUMBER_TEXTS,
    "price": [text for text in _NUMBER_TEXTS if text != "1e19"] + ["$4.99", "Infinity"],
}
