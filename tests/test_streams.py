"""Streams give the batch result whatever the arrival order, batch borders and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import (
    Stop,
    assert_same_rows,
    write_test_file,
    settings,
    run_duckdb_sql,
    read_table_rows,
    values,
    make_zip,
)
from trimestra.plans import streams, streams_sql
from trimestra.storage import materialized
from trimestra.streaming import runner

STREAMED_TABLES = {
    streams.stream_consolidate_ledger: "ledger_lines",
    streams.stream_filing_arrivals: "ledger_lines",
    streams.stream_archive_ingest: "filing_archives",
    streams.stream_registry_latest: "registry_raw",
    streams.stream_state_totals: "quarterly_expenses",
    streams.stream_dedup_staged: "staged_expenses",
}


def get_batch_result(stream, data_dir):
    if stream is streams.stream_archive_ingest:
        return brute_force.stream_archive_ingest(data_dir)
    return run_duckdb_sql(data_dir, getattr(streams_sql, stream.__name__.upper()))


@contextmanager
def stored_but_not_acknowledged(spark, rows):
    with materialized(spark, rows) as batch:
        yield batch
    raise Stop("stopped by the test")


@pytest.mark.parametrize("stream", STREAMED_TABLES, ids=lambda stream: stream.__name__)
def test_shuffled_arrivals_and_a_replayed_batch(spark, odd_dir, data, out_dir, stream):
    table = STREAMED_TABLES[stream]
    rows = read_table_rows(odd_dir, table)
    random.Random(1).shuffle(rows)
    data.add("entities", read_table_rows(odd_dir, "entities"))
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        stream(spark, data.add(table, rows[0::3]).path, out_dir)
        with mock.patch.object(runner, "materialized", stored_but_not_acknowledged):
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                stream(spark, data.add(table, rows[1::3]).path, out_dir)
        result = stream(spark, data.add(table, rows[2::3]).path, out_dir)
    assert_same_rows(result, get_batch_result(stream, odd_dir))
    assert not spark.streams.active
    assert not any(spark.conf.get(key, None) for key in runner.STATE_SETTINGS)


@pytest.mark.parametrize(
    "stream", list(STREAMED_TABLES)[:4], ids=lambda stream: stream.__name__
)
def test_one_more_row_writes_only_a_few(spark, sample_dir, data, out_dir, stream):
    def written():
        return {
            (path, path.stat().st_mtime_ns) for path in Path(out_dir).rglob("*.parquet")
        }

    table = STREAMED_TABLES[stream]
    *rows, last = read_table_rows(sample_dir, table)
    last |= {"content": make_filing_archive("1000000;0;5"), "vl_saldo_final": "5"}
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert stream(spark, data.add(table, rows).path, out_dir).count() > 400
        before = written()
        stream(spark, data.add(table, [last]).path, out_dir)
    assert (
        1 <= sum(pq.read_metadata(path).num_rows for path, _ in written() - before) <= 3
    )


def make_filing_archive(line):
    return make_zip({"a.csv": f"REG_ANS;VL_SALDO_INICIAL;VALOR\n{line}"})


def test_a_correction_withdraws_its_predecessor_even_if_nothing_remains(
    spark, data, out_dir
):
    def publish(name, day, content):
        data.add(
            "filing_archives",
            [(f"https://a.test/{name}", datetime(2025, 5, day), content)],
        )
        return values(streams.stream_archive_ingest(spark, data.path, out_dir))

    assert publish("1T2025.zip", 2, make_filing_archive("7;0;5")) == [
        (7, "1T", "2025", 5, 1)
    ]
    # This correction is damaged on purpose.
    assert publish("1T2025_b.zip", 3, b"<html>") == [(7, "1T", "2025", 5, 1)]
    assert publish("1T2025_c.zip", 4, make_filing_archive("7;0;0")) == []
    failures = spark.read.parquet(f"{out_dir}/archive_failures")
    assert values(failures, "url") == [("https://a.test/1T2025_b.zip",)]


def test_archives_stream_from_a_mirror_folder_in_order_of_modification(
    spark, data, out_dir
):
    def publish(name, modified, line):
        path = write_test_file(
            data.path, f"filing_archives/a.test/2025/{name}", make_filing_archive(line)
        )
        os.utime(path, (modified, modified))
        return values(streams.stream_archive_ingest(spark, data.path, out_dir))

    assert publish("1T2025_b.zip", 1000, "7;0;5") == [(7, "1T", "2025", 5, 1)]
    assert publish("1T2025_a.zip", 2000, "8;0;6") == [(8, "1T", "2025", 6, 1)]


def test_a_stream_with_an_interval_keeps_running_until_it_is_stopped(
    spark, data, out_dir
):
    data.add("registry_raw", [(1, "a")])
    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            streams.stream_registry_latest, spark, data.path, out_dir, "1 second"
        )
        while not spark.streams.active and not job.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            data.add("registry_raw", [(2, "b")])
            query.processAllAvailable()
        finally:
            query.stop()
    assert sorted(values(job.result(), "cnpj")) == [("a",), ("b",)]
