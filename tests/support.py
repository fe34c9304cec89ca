"""Helpers for building small test inputs and comparing results."""

import csv
import gzip
import io
import itertools
import math
import re
import zipfile
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from trimestra.schemas import INPUT_TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


class DataFolder:
    """A directory of test tables; each ``add`` call appends one Parquet file to a table."""

    def __init__(self, path):
        self.path = str(path)

    def add(self, table, rows):
        """Append rows, given as dicts or tuples of the leading columns; omitted columns are null."""
        fields = (field.split() for field in INPUT_TABLE_SCHEMAS[table].split(", "))
        schema = pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in fields}
        )
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        table_dir = Path(self.path, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        # Write then rename atomically so a running streaming query never reads a partial file.
        pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_incomplete")
        (table_dir / "_incomplete").rename(part_file)
        return self

    def add_history(self, amounts_by_company, first_year=2020):
        """Append consecutive quarterly expenses; ``...`` skips a quarter."""
        return self.add(
            "quarterly_expenses",
            [
                (
                    company_id,
                    f"{n % 4 + 1}T",
                    first_year + n // 4,
                    None,
                    to_decimal(amount),
                )
                for company_id, amounts in amounts_by_company.items()
                for n, amount in enumerate(amounts)
                if amount is not ...
            ],
        )


def to_decimal(amount):
    return None if amount is None else Decimal(str(amount))


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Return ZIP archive bytes for a mapping of member names to text, encoded as Latin-1."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("latin-1"))
    return buffer.getvalue()


def write_test_file(folder, name, content):
    """Write a file under a folder and return its path."""
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return str(path)


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_csv_rows(folder):
    """Read the rows of a folder's CSV part files in filename order, without Spark."""
    rows = []
    for part_file in sorted(Path(folder).glob("part-*")):
        opener = gzip.open if part_file.suffix == ".gz" else open
        with opener(part_file, "rt", encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_exported_rows(folder):
    """Read the rows of a reporting table's CSV export in path order, without Spark."""
    rows = []
    for part_file in sorted(Path(folder).glob("*/resultado_despesas.csv")):
        with open(part_file, encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file, delimiter=";")
    return rows


def run_duckdb_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as conn:
        for table in filter(
            lambda name: re.search(rf"\b{name}\b", query), INPUT_TABLE_SCHEMAS
        ):
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table)
        result = conn.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def values(df, *columns):
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [
        tuple(row[column] for column in columns or df.columns) for row in df.collect()
    ]


def _sort_key(row):
    exact_values = (
        value for value in row.values() if not isinstance(value, (float, list))
    )
    return [
        repr(value.normalize() if isinstance(value, Decimal) else value)
        for value in exact_values
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right


def assert_same_rows(df, expected):
    """Assert that columns and rows match, ignoring row order and comparing doubles with a tolerance."""
    actual = collect_rows(df)
    if expected:
        assert df.columns == list(expected[0])
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def settings(spark, overrides):
    """Override the Spark session config for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


# Simulate large inputs by disabling automatic broadcast joins and shuffle partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


class Stop(Exception):
    """Raised in tests to simulate a killed job."""


@contextmanager
def stopping(owner, name, calls_before=0, after_it_ran=False):
    """Patch a function or method to raise ``Stop`` after ``calls_before`` calls."""
    original = getattr(owner, name)
    call_counter = itertools.count()

    def crashing_wrapper(*args, **kwargs):
        if next(call_counter) < calls_before:
            return original(*args, **kwargs)
        if after_it_ran:
            original(*args, **kwargs)
        raise Stop("stopped by the test")

    with mock.patch.object(owner, name, crashing_wrapper):
        yield


def get_file_mtimes(folder):
    """Return the modification time of each part file under a folder, asserting at least one exists."""
    mtimes = {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}
    assert mtimes, f"{folder} holds no data"
    return mtimes
