"""Tests for serving queries over exported CSV files. All companies and files are synthetic."""

from collections import Counter
from itertools import product

import pytest

from tests import brute_force
from tests.support import LARGE_DATA_CONF, write_test_file, settings, values
from trimestra.plans import exports


def collect_panels(spark, data_dir):
    dashboard_df = exports.dashboard_from_exports(spark, data_dir).orderBy(
        "panel", "item_no"
    )
    items = values(dashboard_df, "panel", "label", "figure")
    return {
        panel: [item[1:] for item in items if item[0] == panel] for panel, *_ in items
    }


def test_companies_with_invalid_or_missing_ids_are_not_merged(spark, data):
    header = "RazaoSocial;UF;Ano;Trimestre;ValorDespesas;TotalDespesas"
    invalid_id_rows = ["A;SP;2018;1T;10;10;x", "B;RJ;2018;2T;500;500;s/n"]
    duplicate_id_rows = [
        "D;SP;2018;1T;4;1;7",
        "D;AC;2018;2T;6;2;7",
        "D;AC;2018;2T;2;3;7",
    ]
    csv_with_ids = "\n".join(
        [f"{header};RegistroANS", *invalid_id_rows, *duplicate_id_rows]
    )
    write_test_file(
        data.path, "export_files/a/resultado_despesas.csv", csv_with_ids.encode()
    )
    write_test_file(
        data.path,
        "export_files/b/resultado_despesas.csv",
        f"{header}\nC;MG;2018;1T;7;7".encode(),
    )
    assert collect_panels(spark, data.path) == {
        "growth": [("D", 50), ("A", 0), ("B", 0), ("C", 0)],
        "pie": [("A", 10), ("B", 500), ("D", 12), ("C", 7)],
        "states": [("RJ", 500), ("SP", 11), ("MG", 7), ("AC", 5)],
    }


def test_states_panel_sums_row_level_totals(spark, sample_dir):
    state_totals = Counter()
    for row in brute_force.load_mart_export(sample_dir):
        state_totals[row["uf"]] += row["total_despesas"] or 0
    del state_totals[None]
    expected = [
        (state, pytest.approx(float(total)))
        for state, total in state_totals.most_common(5)
    ]
    assert collect_panels(spark, sample_dir)["states"] == expected


def test_above_mean_results_are_ordered_by_row_number(spark, sample_dir):
    with settings(spark, LARGE_DATA_CONF):
        row_numbers = values(
            exports.above_mean_from_exports(spark, sample_dir), "row_no"
        )
    assert row_numbers == [(index + 1,) for index in range(len(row_numbers))]
