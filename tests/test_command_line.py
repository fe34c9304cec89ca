"""End-to-end CLI tests, from ZIP ingestion through to query results.

The companies and files are synthetic, and the expected values were calculated by hand.
"""

import json

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    DataFolder,
    read_csv_rows,
    to_decimal,
    write_test_file,
    settings,
    values,
    make_zip,
)
from trimestra import cli
from trimestra.jobs.warehouse import read_mart
from trimestra.operators.growth import GROWTH_COL
from trimestra.plans import analytics, serving
from trimestra.schemas import STATISTIC_COLUMNS

SITE = "https://portal.test/"
HEADER = "REG_ANS;VL_SALDO_INICIAL;VL_SALDO_FINAL\n"
FILES = {
    "filing_archives/portal.test/2024/4T2024.zip": make_zip(
        {"old.csv": HEADER + "101;0;9999"}
    ),
    "filing_archives/portal.test/2025/1T2025.zip": make_zip(
        {
            "a.csv": HEADER
            + "101;10,00;60,50\n101;5,00;39,50\n102;7,00;-3,00\n103;0;1000,00\n"
            "104;0;0\n477;0;50,00\n101;1;2;3\n",
            "notes.txt": HEADER + "101;0;9999",
        }
    ),
    "filing_archives/portal.test/2025/2T2025.zip": make_zip(
        {"B.CSV": HEADER + "101;0;150,00\n103;0;900,00\n104;0;400,00\n"}
    ),
    "filing_archives/portal.test/2025/3T2025.zip": make_zip(
        {
            "c.csv": 'REG_ANS,VL_SALDO_INICIAL,VALOR\n101,0,"200,0"\n102,0,300\n103,0,200\n477,0,75\n'
        }
    ),
    "registry_files/portal.test/registry.csv": (
        "Registro_Operadora;CNPJ; Razao_Social ;Modalidade;UF;Data_Registro_ANS\n"
        "100;11222333000181;ALFA ANTIGA;Cooperativa;SP;2001-01-01\n"
        "101;11222333000181;ALFA SAÚDE;Cooperativa;SP;2020-05-01\n"
        "102;11444777000161;BETA;Seguradora;SP;2010-01-01\n"
        "103;00000000000191;GAMA;Cooperativa;RJ;bad-date\n"
        "104;11222333000182;DELTA;Autogestão;MG;2015-03-02\n"
        "105;11111111111111;SEM DESPESA;Autogestão;MG;2018-07-09\n"
    ).encode("latin-1"),
}


def run(entry_point, *args):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("sys.argv", ["trimestra", *args])
        entry_point()


@pytest.fixture(scope="module")
def published(tmp_path_factory):
    data = DataFolder(tmp_path_factory.mktemp("published"))
    pages = {
        "": "2024/ 2025/",
        "2024/": "4T2024.zip",
        "2025/": "1T2025.zip 2T2025.zip 3T2025.zip",
    }
    for page, links in pages.items():
        html = "".join(f'<a href="{link}">' for link in links.split())
        data.add("listing_pages", [(SITE + page, SITE, html)])
    for name, content in FILES.items():
        write_test_file(data.path, name, content)
    return data.path


@pytest.fixture(scope="module", params=["job by job", "in one run"])
def loaded(request, spark, published, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    dir_args = "--data-dir", published, "--out-dir", warehouse_dir
    if request.param == "in one run":
        run(cli.refresh, *dir_args)
    else:
        run(cli.ingest, *dir_args)
        consolidated_csv = f"{warehouse_dir}/consolidado_despesas"
        registry_dir = f"{published}/registry_files"
        run(
            cli.enrich,
            *dir_args,
            "--hand-off-csv",
            consolidated_csv,
            "--registry-dir",
            registry_dir,
        )
        run(
            cli.main,
            "load_delivery",
            "--data-dir",
            f"{warehouse_dir}/delivery",
            "--out-dir",
            warehouse_dir,
        )
    return warehouse_dir


def test_mart_totals_and_statistics(spark, loaded):
    mart_df = read_mart(spark, loaded)
    assert sum(row.valor_despesas for row in mart_df.collect()) == 3375
    assert set(values(mart_df, "razao_social", *STATISTIC_COLUMNS)) == {
        ("ALFA SAÚDE", 450, 150, 50),
        ("BETA", 300, 150, to_decimal("212.13")),
        ("GAMA", 2100, 700, to_decimal("435.89")),
        ("DELTA", 400, 400, 0),
        ("Operadora 477", None, None, None),
    }


def test_analytics_query_results(spark, loaded):
    growth = values(analytics.top_growth(spark, loaded), "registro_ans", GROWTH_COL)
    assert growth == [(101, 100), (477, 50), (104, 0), (103, -80)]
    states = values(analytics.top_states(spark, loaded))
    assert states == [
        ("RJ", 2100, 2100),
        ("SP", 750, 375),
        ("MG", 400, 400),
        ("XX", 125, 125),
    ]
    assert values(analytics.above_mean_ranking(spark, loaded)) == [
        (103, "GAMA", 2, 2100, 1)
    ]


def test_serving_query_results(spark, loaded):
    growth = values(
        serving.top_growth_keep_zero(spark, loaded), "registro_ans", GROWTH_COL
    )
    assert growth == [(101, 100), (477, 50), (102, 0), (104, 0), (103, -80)]
    states = values(serving.top_states_row_weighted(spark, loaded, snapshot=True))
    assert states == [
        ("RJ", 6300, 2100),
        ("SP", 1950, 390),
        ("MG", 400, 400),
        ("XX", 0, 0),
    ]
    assert values(serving.above_mean_score(spark, loaded)) == [
        (103, "GAMA", 2, 2100, 4100)
    ]
    second_page_df = serving.list_page(spark, loaded, "ALFA", page=2, page_size=2)
    assert values(second_page_df, "trimestre", "total") == [("3T", 3)]
    placeholder_df = serving.company_summary(spark, loaded, 477)
    assert values(placeholder_df) == [(477, "Operadora 477", "XX", 125)]
    assert serving.company_summary(spark, loaded, 105).isEmpty()


def test_results_are_printed_and_saved_without_overwriting(loaded, tmp_path, capsys):
    def save_history(file_format):
        query_args = "company_history", "--data-dir", loaded, "--company", "477"
        run(
            cli.main,
            *query_args,
            "--format",
            file_format,
            "--save",
            str(tmp_path / file_format),
        )
        return tmp_path / file_format

    assert [row["valor_despesas"] for row in read_csv_rows(save_history("csv"))] == [
        "50.00",
        "75.00",
    ]
    assert "75.00" in capsys.readouterr().out
    text = "".join(
        part.read_text() for part in sorted(save_history("json").glob("part-*"))
    )
    assert [json.loads(line)["trimestre"] for line in text.splitlines()] == ["1T", "3T"]
    with pytest.raises(SystemExit):
        save_history("csv")


def test_ranking_is_saved_in_rank_order(spark, odd_dir, out_dir):
    with settings(spark, LARGE_DATA_CONF):
        cli.main(
            [
                "above_mean_ranking",
                "--data-dir",
                odd_dir,
                "--format=csv",
                "--save",
                out_dir,
            ]
        )
    ranks = [int(row["ranking"]) for row in read_csv_rows(out_dir)]
    assert len(ranks) > 10 and ranks == sorted(ranks)


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        run(cli.main, "--help")
    assert cli.discover_queries().keys() <= set(capsys.readouterr().out.split())
