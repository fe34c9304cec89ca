"""Tests for loading deliveries and tracking changes between them. All files are synthetic."""

from pathlib import Path

import pytest

from tests.support import write_test_file, values
from trimestra.plans import deliveries


def write_delivery(data, folder, companies="", expenses="", statistics=""):
    files = {
        "tabela_cadastro_operadoras_limpo": ("RegistroANS,UF", companies),
        "consolidado_despesas": ("RegistroANS,Trimestre,Ano,ValorDespesas", expenses),
        "despesas_agregadas": ("RegistroANS,TotalDespesas", statistics),
    }
    for name, (header, records) in files.items():
        if records is not None:
            text = "\n".join([header, *records.split()])
            write_test_file(
                data.path, f"delivery_files/{folder}/{name}.csv", text.encode()
            )


def test_load_reports_rejected_rows_and_incomplete_deliveries(spark, data, out_dir):
    expenses = "1,1T,2025,x 1,1T,2025,5 01,1T,2025,6 2,1T,2025, 1,,2025,1 1,2T,25.0,1 1,2T,2025,1,5"
    write_delivery(data, "a/1", "1,SP 2,SP/BR 1.0,RJ", expenses, "2,9 3,1")
    write_delivery(data, "a/2", statistics=None)
    mart_df = deliveries.load_csv_files(spark, data.path, out_dir)
    actual = values(
        mart_df.orderBy("registro_ans"), "uf", "valor_despesas", "total_despesas"
    )
    assert actual == [("SP", 5, None), ("XX", None, 9)]

    def read_sorted_rows(name, *columns):
        return sorted(values(spark.read.parquet(f"{out_dir}/{name}"), *columns))

    reasons = "bad_amount bad_id bad_year null_key repeated_key too_long too_many_fields".split()
    assert read_sorted_rows("quarantine/deliveries", "reject_reason") == [
        (reason,) for reason in reasons
    ]
    assert read_sorted_rows("incomplete_deliveries") == [
        ("a/2", ["despesas_agregadas"])
    ]
    companies = read_sorted_rows(
        "delivered/tabela_cadastro_operadoras_limpo", "registro_ans", "uf"
    )
    assert companies == [(1, "SP"), (2, "XX"), (3, "XX")]


def test_tracks_restatements_and_company_versions(spark, data):
    write_delivery(data, "a/1", "1,SP 2,RJ", "1,1T,2025,5 2,1T,2025,1 1,4T,2024,3")
    write_delivery(data, "a/2", "1,MG", "1,1T,2025,7")
    write_delivery(data, "a/3", "9,AC", "1,1T,2025,9", statistics=None)
    write_delivery(data, "a/4", "1,MG 2,RJ", "1,1T,2025,5")
    assert sorted(values(deliveries.track_restatements(spark, data.path))) == [
        ("a", 1, "1T", 2025, "1", "4", 5, 5, 2, False),
        ("a", 1, "4T", 2024, "1", "1", 3, 3, 0, False),
        ("a", 2, "1T", 2025, "1", "1", 1, 1, 0, True),
    ]
    versions_df = deliveries.company_version_history(spark, data.path)
    assert sorted(
        values(versions_df, "registro_ans", "valid_from", "valid_to", "end_reason")
    ) == [
        (1, "1", "2", "changed"),
        (1, "2", None, None),
        (2, "1", "2", "removed"),
        (2, "4", None, None),
    ]
