"""Tests for search, pagination and lookups with non-default parameters. Names are synthetic."""

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    collect_rows,
    settings,
    run_duckdb_sql,
    values,
)
from trimestra.operators.saved_searches import run_saved_searches
from trimestra.operators.served import ServedMart
from trimestra.plans import serving, serving_sql, warehouse
from trimestra.sources.tables import read_table, read_warehouse

LISTING_COLUMNS = "registro_ans", "ano", "trimestre"


@pytest.mark.parametrize(
    "q, expected",
    [
        ("VIDA$", {(1, "name")}),
        (r"r\$|[$]x", {(3, "name")}),
        ("a.b", {(3, "name")}),
        ("^4", {(4, "id"), (2, "cnpj")}),
        ("", {(company, "name") for company in (1, 2, 3, 4)}),
    ],
)
def test_search_patterns(spark, data, q, expected):
    names = {1: "Vida", 2: "Vida\n", 3: "R$ a\rb", 44: None}
    data.add(
        "entities", [(n, "4" if n == 2 else None, name) for n, name in names.items()]
    )
    data.add_history({company: [1] for company in [*names, 4]})
    matches_df = serving.search_mart(spark, data.path, q)
    assert set(values(matches_df, "registro_ans", "matched_on")) == expected


@pytest.mark.parametrize("q", ["S/A", '"b", c;\\', ".", "(", "7\n"])
def test_literal_search_treats_regex_metacharacters_as_text(spark, odd_dir, q):
    all_rows = values(
        serving.search_mart(spark, odd_dir, ""), "registro_ans", "razao_social", "cnpj"
    )
    expected = {
        (company,)
        for company, name, cnpj in all_rows
        if q.lower() in f"{name} {cnpj}".lower()
    }
    matches_df = serving.search_mart(spark, odd_dir, q, literal=True)
    assert set(values(matches_df, "registro_ans")) == expected


def test_pages_are_disjoint_and_complete(spark, odd_dir):
    matches = sorted(
        values(serving.search_mart(spark, odd_dir, "sa|7"), *LISTING_COLUMNS)
    )
    page_size = len(matches) // 3 + 1
    pages = [
        serving.list_page(spark, odd_dir, "sa|7", page, page_size)
        for page in (1, 2, 3, 4)
    ]
    assert [row for page in pages for row in values(page, *LISTING_COLUMNS)] == matches
    out_of_range_df = serving.list_page_envelope(spark, odd_dir, "sa|7", 4, page_size)
    assert values(out_of_range_df) == [(4, page_size, len(matches), 3, [])]


@pytest.mark.parametrize("page, page_size", [(0, 50), (1, 0), (-1, -1)])
def test_rejects_page_or_page_size_below_one(spark, odd_dir, page, page_size):
    with pytest.raises(ValueError, match="at least 1"):
        serving.list_page(spark, odd_dir, "", page, page_size)


def test_saved_search_join_fallback_matches_reference(spark, odd_dir):
    mart = ServedMart.from_warehouse(*read_warehouse(spark, odd_dir))
    searches_df = read_table(spark, odd_dir, "saved_searches")
    with settings(spark, LARGE_DATA_CONF):
        result_df = run_saved_searches(searches_df, mart, max_direct_terms=2)
        assert_same_rows(
            result_df, run_duckdb_sql(odd_dir, serving_sql.SAVED_SEARCH_PAGES)
        )


@pytest.mark.parametrize(
    "query", [serving.dashboard_feed, serving.list_page, serving.above_mean_score]
)
def test_mart_snapshot_matches_source_tables(spark, odd_dir, out_dir, query):
    warehouse.build_mart(spark, odd_dir, out_dir)
    assert_same_rows(
        query(spark, out_dir, snapshot=True), collect_rows(query(spark, odd_dir))
    )


def test_mart_snapshot_is_served_only_when_requested(spark, data):
    data.add("entities", []).add_history({1: [1]})
    warehouse.build_mart(spark, data.path, data.path)
    data.add_history({2: [10]})
    assert serving.search_mart(spark, data.path, "").count() == 2
    assert serving.search_mart(spark, data.path, "", snapshot=True).count() == 1
