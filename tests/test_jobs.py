"""Tests for batch job outputs, idempotency and crash recovery."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import (
    LARGE_DATA_CONF,
    Stop,
    assert_same_rows,
    read_csv_rows,
    read_exported_rows,
    get_file_mtimes,
    to_decimal,
    collect_rows,
    settings,
    run_duckdb_sql,
    stopping,
    read_table_rows,
    values,
    make_zip,
)
from trimestra.jobs import backfill, refresh
from trimestra.jobs.warehouse import read_mart, run_load
from trimestra.operators.columns import empty_table
from trimestra.plans import ingestion, ledger, warehouse, warehouse_sql
from trimestra.sinks.tables import PartitionedTable
from trimestra.sources.tables import read_table

SITE = "https://a.test/"


def add_site(data, archives):
    links = "".join(f"<a href={name}>" for name in [*archives, "0-gone.zip"])
    data.add(
        "listing_pages", [(SITE, SITE, "<a href=2025/>"), (f"{SITE}2025/", SITE, links)]
    )
    data.add(
        "filing_archives",
        [(f"{SITE}2025/{name}", None, archives[name]) for name in archives],
    )


def test_ingest_reports_failures_and_writes_no_csv_if_nothing_loads(
    spark, data, out_dir
):
    # Both archives are intentionally malformed.
    add_site(
        data, {"1T2025.zip": b"<html>", "2T2025.zip": make_zip({"a.csv": "REG_ANS\n1"})}
    )
    assert ingestion.ingest_latest_quarters(spark, data.path, out_dir).isEmpty()
    assert not Path(out_dir, "consolidado_despesas").exists()
    failures = values(spark.read.parquet(f"{out_dir}/archive_failures"), "error_kind")
    assert sorted(failures) == [("bad_archive",), ("missing_column",), ("not_stored",)]


def test_ingest_writes_header_only_csv_if_archive_member_has_no_rows(
    spark, data, out_dir
):
    add_site(
        data, {"1T2025.zip": make_zip({"a.csv": "REG_ANS;VL_SALDO_INICIAL;VALOR"})}
    )
    assert ingestion.ingest_latest_quarters(spark, data.path, out_dir).isEmpty()
    [part_file] = Path(out_dir, "consolidado_despesas").glob("part-*")
    header = (
        "cnpj,registro_ans,razao_social,trimestre,ano,valor_despesas,vl_saldo_inicial\n"
    )
    assert part_file.read_text() == header


def test_consolidation_preserves_cleaned_total(spark, odd_dir, out_dir):
    cleaned_total = sum(
        row.valor_despesas for row in ledger.clean_ledger(spark, odd_dir).collect()
    )
    ledger.consolidate_ledger(spark, odd_dir, out_dir)
    output_rows = read_csv_rows(f"{out_dir}/consolidado_despesas")
    assert (
        sum(to_decimal(row["valor_despesas"]) for row in output_rows) == cleaned_total
    )


def test_load_writes_valid_rows_and_quarantines_rejects_unchanged(
    spark, odd_dir, out_dir
):
    validated_df = warehouse.load_typed_expenses(spark, odd_dir, out_dir)
    stored_df = read_table(spark, out_dir, "quarterly_expenses")
    assert_same_rows(
        stored_df,
        collect_rows(
            validated_df.filter("reject_reason IS NULL").select(stored_df.columns)
        ),
    )
    reject_reasons = dict(values(validated_df, "row_id", "reject_reason"))
    source_rows = read_table_rows(odd_dir, "staged_expenses")
    annotated_rows = (
        row | {"reject_reason": reject_reasons[row["row_id"]]} for row in source_rows
    )
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantine/expenses")
    assert_same_rows(
        quarantined_df, [row for row in annotated_rows if row["reject_reason"]]
    )


def test_load_overwrites_existing_tables_and_leaves_no_orphan_rows(
    spark, sample_dir, odd_dir, out_dir
):
    warehouse.load_warehouse(spark, sample_dir, out_dir)
    expected = run_duckdb_sql(odd_dir, warehouse_sql.LOAD_WAREHOUSE)
    assert_same_rows(warehouse.load_warehouse(spark, odd_dir, out_dir), expected)
    assert read_table(spark, out_dir, "quarterly_expenses").count() == len(expected)
    assert warehouse.foreign_key_violations(spark, out_dir).isEmpty()


def test_csv_export_is_sorted_globally_and_parquet_within_files(
    spark, odd_dir, out_dir
):
    with settings(spark, LARGE_DATA_CONF):
        mart_df = warehouse.build_mart(spark, odd_dir, out_dir)
    export_dir = f"{out_dir}/resultado_despesas"
    keys = [
        (int(r["RegistroANS"]), int(r["Ano"]), r["Trimestre"])
        for r in read_exported_rows(export_dir)
    ]
    assert keys == sorted(values(mart_df, "registro_ans", "ano", "trimestre"))
    assert len(list(Path(export_dir).glob("*/*.csv"))) > 1
    for file in get_file_mtimes(f"{out_dir}/resultado_despesas.parquet"):
        ids = pq.read_table(file)["registro_ans"].to_pylist()
        assert ids == sorted(ids)


@pytest.mark.parametrize(
    "merge, statement",
    [
        (warehouse.upsert_quarterly_expenses, warehouse_sql.UPSERT_QUARTERLY_EXPENSES),
        (warehouse.upsert_registry, warehouse_sql.UPSERT_REGISTRY),
    ],
    ids=["expenses", "registry"],
)
def test_upsert_can_be_retried_after_crash(spark, odd_dir, out_dir, merge, statement):
    with stopping(PartitionedTable, "replace_partitions"), pytest.raises(Stop):
        merge(spark, odd_dir, out_dir)
    merged_df = merge(spark, odd_dir, out_dir)
    expected = run_duckdb_sql(
        odd_dir, f"SELECT * EXCLUDE (merge_action) FROM ({statement})"
    )
    assert_same_rows(merged_df.drop("merge_action"), expected)
    assert set(values(merged_df, "merge_action")) == {("kept",), ("unchanged",)}
    assert get_file_mtimes(f"{out_dir}/quarantine")


def test_reload_does_not_rewrite_other_partitions(spark, odd_dir, out_dir):
    first_run_rows = collect_rows(
        warehouse.reload_filed_quarters(spark, odd_dir, out_dir)
    )
    partition_mtimes = get_file_mtimes(
        f"{out_dir}/quarterly_expenses.parquet/part=2024-3T"
    )
    assert_same_rows(
        warehouse.reload_filed_quarters(spark, odd_dir, out_dir), first_run_rows
    )
    assert (
        get_file_mtimes(f"{out_dir}/quarterly_expenses.parquet/part=2024-3T")
        == partition_mtimes
    )


def test_warehouse_supports_in_place_upsert_and_reload(spark, data):
    data.add("registry_raw", [(1, "1", "A", None, "SP")])
    data.add("staged_expenses", [(1, None, 1, None, "1T", "2025", "1")])
    warehouse.load_warehouse(spark, data.path, data.path)
    data.add(
        "ledger_lines", [(1, "2T2025.zip", "a.csv", None, "1", None, None, "0", "30")]
    )
    warehouse.reload_filed_quarters(spark, data.path, data.path)
    data.add("staged_expenses", [(2, None, 1, None, "1T", "2025", "10")])
    warehouse.upsert_quarterly_expenses(spark, data.path, data.path)
    data.add("registry_raw", [(1, "1", "B", None, "SP", "2025-01-01")])
    warehouse.upsert_registry(spark, data.path, data.path)
    mart_df = warehouse.build_mart(spark, data.path, data.path)
    assert sorted(values(mart_df, "razao_social", "valor_despesas")) == [
        ("B", 10),
        ("B", 30),
    ]


def test_upsert_rejects_externally_written_table(spark, data):
    data.add("entities", [(1,)]).add("registry_raw", [(2,)])
    with pytest.raises(FileExistsError):
        warehouse.upsert_registry(spark, data.path, data.path)


def test_backfill_skips_completed_loads_and_retries_partial_load(
    spark, odd_dir, out_dir
):
    archives_df = read_table(spark, odd_dir, "filing_archives")
    with (
        mock.patch.object(
            backfill, "land_files", wraps=backfill.land_files
        ) as land_files_spy,
        stopping(backfill, "_manifest_rows", calls_before=1),
        pytest.raises(Stop),
    ):
        ingestion.backfill_archives(spark, odd_dir, out_dir, load_bytes=15_000)
    assert (
        sum(call.args[0].count() for call in land_files_spy.call_args_list)
        < archives_df.count()
    )
    completed_load_mtimes = get_file_mtimes(f"{out_dir}/lines/load=0")
    assert get_file_mtimes(f"{out_dir}/lines/load=1")
    for _ in range(2):
        manifest_df = backfill.run_backfill(archives_df, out_dir)
        assert_same_rows(manifest_df, brute_force.backfill_archives(odd_dir))
    assert_same_rows(
        backfill.read_lines(spark, out_dir), brute_force.scan_archive_lines(odd_dir)
    )
    assert get_file_mtimes(f"{out_dir}/lines/load=0") == completed_load_mtimes


def test_refresh_resumes_after_crash_and_restarts_after_success(
    spark, odd_dir, empty_dir, out_dir
):
    with stopping(refresh, "run_load"), pytest.raises(Stop):
        ingestion.refresh_mart_from_archives(spark, odd_dir, out_dir)
    stage_mtimes = get_file_mtimes(f"{out_dir}/stages")
    expected = brute_force.refresh_mart_from_archives(odd_dir)
    assert_same_rows(
        ingestion.refresh_mart_from_archives(spark, odd_dir, out_dir), expected
    )
    assert get_file_mtimes(f"{out_dir}/stages") == stage_mtimes
    assert len(read_exported_rows(f"{out_dir}/resultado_despesas")) == len(expected)
    assert ingestion.refresh_mart_from_archives(spark, empty_dir, out_dir).isEmpty()
    assert get_file_mtimes(f"{out_dir}/stages") != stage_mtimes
    # The last run had no readable archives, so the published tables must be unchanged.
    assert_same_rows(read_mart(spark, out_dir), expected)
    assert len(read_exported_rows(f"{out_dir}/resultado_despesas")) == len(expected)
