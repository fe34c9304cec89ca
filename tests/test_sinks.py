"""Tests for CSV, JSON, delivery and partitioned table sinks. Edge-case strings are synthetic."""

import json
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import Stop, get_file_mtimes, collect_rows, stopping, values
from trimestra.operators.listing import LISTING_FIELD_MAP
from trimestra.plans import serving
from trimestra.sinks import change_log
from trimestra.sinks.tables import PartitionedTable, partition_by_period, replace_table

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        " a ",
        "007",
        "N/A",
        "NaN",
        "null",
        "\\N",
        "#x",
        "a,b",
        '"',
        '""',
        'a\\"b',
    ],
    *[
        "x\\",
        "\n",
        "a\rb",
        "a\r\nb",
        "\x00",
        "\ufeffx",
        "\x85\u2028",
        "🩺",
        "razao_social",
    ],
]


def test_json_lines_round_trip_served_values(spark, data, out_dir):
    data.add(
        "entities",
        [(n, None, text, None, "SP") for n, text in enumerate(EDGE_CASE_TEXTS)],
    )
    data.add_history(
        {n: ["9999999999999999.99", None] for n in range(len(EDGE_CASE_TEXTS))}
    )
    rows = collect_rows(serving.export_json_records(spark, data.path, out_dir))
    assert {row["razao_social"] for row in rows} == set(EDGE_CASE_TEXTS) - {None}
    for row in rows:
        record = json.loads(row["json_record"], parse_float=Decimal)
        assert list(record.items()) == [
            (key, row[name]) for key, name in LISTING_FIELD_MAP.items()
        ]
    part_files = Path(out_dir, "listing_records").glob("part-*")
    lines = [
        line for path in part_files for line in path.read_text("utf-8").splitlines()
    ]
    assert sorted(lines) == sorted(row["json_record"] for row in rows)


KEY_COLUMNS = ["id", "ano", "trimestre"]


def make_df(spark, *rows):
    return spark.createDataFrame(
        rows, "id int, ano string, trimestre string, value string"
    )


@pytest.fixture
def table(spark, out_dir):
    df = make_df(
        spark, (1, "2024", "1T", "a"), (2, "2024", "1T", "b"), (None, "N/A", "", "c")
    )
    partitioned_table = PartitionedTable.like(df, out_dir, partition_by_period())
    partitioned_table.replace(df)
    return partitioned_table


def test_upsert_rewrites_only_affected_partitions_and_matches_null_keys(spark, table):
    mtimes_before = get_file_mtimes(f"{table.folder}/part=2024-1T")
    updates_df = make_df(spark, (None, "N/A", "", "new"), (1, "2025", "1T", "d"))
    assert table.upsert(updates_df, KEY_COLUMNS) == ["2025-1T", "other-other"]
    assert sorted(values(table.read(), "value")) == [("a",), ("b",), ("d",), ("new",)]
    assert get_file_mtimes(f"{table.folder}/part=2024-1T") == mtimes_before


def test_upsert_recovers_rows_from_journal_after_interrupted_swap(spark, table):
    updates_df = make_df(spark, (1, "2024", "1T", "new"))
    with stopping(PartitionedTable, "replace_partitions"), pytest.raises(Stop):
        table.upsert(updates_df, KEY_COLUMNS)
    # Simulate the worst-case crash: the old partition is deleted but the new one is not yet in place.
    replace_table(updates_df.limit(0), f"{table.folder}/part=2024-1T")
    assert values(table.read(), "value") == [("c",)]
    table.upsert(updates_df, KEY_COLUMNS)
    assert sorted(values(table.read(), "value")) == [("b",), ("c",), ("new",)]


def test_change_log_is_idempotent_on_replay_and_stays_bounded(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(change_log, "BATCHES_PER_SNAPSHOT", 2)
    increments_df = spark.range(3, numPartitions=1).selectExpr(
        "nullif(id, 0) AS key", "1L AS total"
    )
    log = change_log.ChangeLog.like(increments_df, out_dir, ["key"])
    for batch_id in [0, 1, 2, 3, 3, 4, 4]:
        batch_df = increments_df.filter(f"key IS NULL OR key > {batch_id}")
        previous_df = log.look_up(batch_df.select("key"), before=batch_id)
        log.write(
            batch_df.union(previous_df)
            .groupBy("key")
            .agg(F.sum("total").alias("total")),
            batch_id,
        )
    assert dict(values(log.read())) == {None: 5, 1: 1, 2: 2}
    assert spark.read.parquet(out_dir).count() == 5
