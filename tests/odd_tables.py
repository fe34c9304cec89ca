"""Small edge-case input tables with many nulls, ties, duplicates and malformed values.

All names, ids, tax ids and corrupt files here are synthetic test data.
"""

import csv
import io
import itertools
import random
import zipfile
from datetime import datetime

from tests.support import to_decimal, make_zip

COMPANY_IDS = [0, 1, 2, 3, 5, 10, 77, 477, 1477, -4, 2**40, *range(100, 125)]
NAMES = [
    None,
    "",
    " ",
    "Saúde",
    "SAUDE S/A",
    "Velha\n",
    'a "b", c;\\',
    "Bor\r\nx",
    "z🩺",
    "z￮",
]
TAX_IDS = [
    *[None, "", "isento", "191", "11.222.333/0001-81", "11222333000181"],
    *["477", "77\n", "9" * 21],
]
DATES = [
    None,
    "",
    "2020-01-01",
    "2024-02-29",
    "2023-02-29",
    "2024-2-3",
    "2025-01-01 00:00:00",
]
STATES = [None, "", "SP", "SP", "sp", "MG", "XX", "SP/BR", "🩺🩺", "RJ", "AC"]
CATEGORIES = [None, "", "Desconhecida", "Dental", "Dental"]
ID_TEXTS = [
    None,
    "",
    "s/n",
    "1",
    " 2 ",
    "003",
    "5.9",
    "1e1",
    "-4",
    ".5",
    "1,0",
    "9" * 20,
    "999",
]
BALANCES = [
    *[
        None,
        "",
        "0",
        "0,004",
        "1,005",
        "-3,00",
        "12.50",
        "1.234,56",
        "1,20E+03",
        " +7, ",
    ],
    *[
        "10,00",
        "10,00",
        ",5",
        "R$ 5,00",
        "NaN",
        "1\n",
        "١٢",
        "9" * 17,
        "9999999999999999,99",
    ],
]
AMOUNT_TEXTS = [
    None,
    "",
    "5.10",
    "5.100",
    "0",
    "-0.005",
    "0.02",
    "12,50",
    "inf",
    "1e+21",
    " 3e2 ",
]
FILE_NAMES = [
    *["4T2024.zip", "1T2025.zip", "2025-1T_b.ZIP", "2T2025.zip"],
    *["1t2025.zip", "9T2025.zip", "2T.zip"],
]
SITES = [f"https://{name}.test/dados/" for name in "abcd"]
TIMES = [
    None,
    datetime(2025, 1, 1),
    datetime(2025, 1, 1, 23, 59, 59),
    datetime(2024, 3, 10, 2, 30),
]


def _make_ledger_lines(choice):
    urls = [f"https://{site}.test/2019/{name}" for site in "ab" for name in FILE_NAMES]
    periods = [None, "", "1T", "1T2025", "9T2025x", "1t2025", "25"]
    column_values = [
        urls,
        ["a.csv", "b.csv"],
        TIMES,
        ID_TEXTS,
        [None, "", "1", "2"],
        [None, "1"],
    ]
    column_values += [
        BALANCES,
        BALANCES,
        TAX_IDS,
        NAMES,
        DATES,
        periods,
        [None, "", "2025", "20251", "25"],
    ]
    lines = [tuple(map(choice, column_values)) for _ in range(1500)]
    return [
        (line_id * 1000 - 5000, *line)
        for line_id, line in enumerate(lines + lines[:99])
    ]


def _make_quarterly_expenses(rng):
    amounts = [None, 0, "0.01", "0.02", -5, 100, 100, 200, 300, "300.01", 900]
    keys = itertools.product(
        COMPANY_IDS, ["1T", "2T", "3T", "4T", "N/A", ""], range(2021, 2025)
    )
    rows = [
        (
            *key,
            rng.choice([None, "1"]),
            to_decimal(rng.choice(amounts) if rng.random() > 0.02 else 9000),
        )
        for key in keys
        if rng.random() < (0.1 if key[0] % 5 == 3 else 0.85)
    ]
    return rng.sample(rows, len(rows))


def _make_csv_text(rng, column_values, delimiter):
    header = [
        name
        for name in rng.sample(list(column_values), len(column_values))
        if rng.random() < 0.9
    ]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    line_terminator = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer, delimiter=delimiter, quoting=quoting, lineterminator=line_terminator
    )
    writer.writerow(header)
    for _ in range(rng.choice([0, 3, 20, 20])):
        record = [rng.choice(column_values[name]) or "" for name in header]
        writer.writerow(rng.choice([record] * 6 + [[], record[:2], [*record, ""]]))
    return buffer.getvalue()


def _coerce_to_latin1(text):
    return text.encode("latin-1", "replace").decode("latin-1")


def _make_archive(rng):
    column_values = {"REG_ANS": ID_TEXTS, "DT_REGISTRO": DATES, "OUTRO": NAMES}
    column_values |= dict.fromkeys(
        ["VL_SALDO_INICIAL", "VL_SALDO_FINAL", "VALOR"], BALANCES
    )
    column_values |= dict.fromkeys(["CNPJ", "CNPJ_OPERADORA"], TAX_IDS[:6])
    column_values |= dict.fromkeys(["RAZAO_SOCIAL", "NM_RAZAO_SOCIAL"], NAMES)
    member_count = rng.choice([0, 2, 4, 5])
    names = rng.sample(
        ["a.csv", "dir/", "dir/B.CSV", "c.csv", "notes.txt"], member_count
    )
    members = {
        name: _coerce_to_latin1(_make_csv_text(rng, column_values, rng.choice(";,\t|")))
        for name in names
    }
    members |= rng.choice([{}, {}, {"empty.csv": ""}, {"damaged.csv": "intact"}])
    content = make_zip(members, zipfile.ZIP_STORED).replace(b"intact", b"broken")
    return rng.choice([content] * 12 + [None, b"", b"<html>", content[:-9]])


def _add_sites(data_folder, rng):
    for site in SITES:
        pages = [
            (site, site, "<a href=2024/></a><A HREF='2025/'></a><a href='2023/'></a>")
        ]
        for year in ("2024/", "2025/"):
            names = rng.sample(FILE_NAMES, 2 if year == "2025/" else 5)
            links = "".join(
                f'<a href="{rng.choice(["", "./", "../" + year])}{n}">' for n in names
            )
            pages.append((site + year, site, links * 2))
            available_names = [name for name in names if rng.random() < 0.9]
            archives = [
                (site + year + name, rng.choice(TIMES), _make_archive(rng))
                for name in available_names
            ]
            data_folder.add("filing_archives", archives)
        data_folder.add("listing_pages", [*pages, (site + "2023/", site, None)])


def _make_registry_files(rng):
    column_values = {
        "Registro_Operadora": ID_TEXTS + ["2", "5", "10"] * 3,
        " cnpj": TAX_IDS,
        "UF": STATES,
        "Razão_Social": NAMES,
        "modalidade": CATEGORIES,
        "DATA_REGISTRO_ANS": DATES,
    }
    csv_by_url = {
        f"{site}r.csv": _make_csv_text(rng, column_values, ";") for site in SITES
    }
    return [
        (url, text.encode("latin-1", "replace")) for url, text in csv_by_url.items()
    ]


def _make_export_files(rng):
    column_values = {
        "RegistroANS": ID_TEXTS,
        "CNPJ": TAX_IDS,
        " razaosocial ": NAMES,
        "UF": STATES,
        "Trimestre": ["1T", "N/A"],
        "ANO": ["2.018", "", "9" * 10],
        "ValorDespesas": BALANCES,
    }
    names = [
        "resultado_despesas.csv",
        "resultado_despesas_1.csv",
        "_x.csv",
        "a b%#?.csv.gz",
    ]
    folders = ["", "x/", "x/y/", "../z/"]
    paths = [folder + name for folder in folders for name in rng.sample(names, 3)]
    csv_by_path = {
        path: _make_csv_text(rng, column_values, rng.choice(";,\t|")) for path in paths
    }
    encodings = itertools.cycle(["utf-8", "utf-8-sig"])
    files = [(path, text.encode(next(encodings))) for path, text in csv_by_path.items()]
    return [*files, ("empty/resultado_despesas.csv", b"")]


def _make_delivery_files(rng):
    ids = ID_TEXTS[:7] + ["1", "2", "3", "4"] * 3
    states = ["SP"] * 9 + ["", "SP/BR"]
    amounts = AMOUNT_TEXTS + ["5.10", "7"] * 4
    column_values_by_table = {
        "tabela_cadastro_operadoras_limpo": {
            "RegistroANS": ids,
            " CNPJ": ["191"] * 20 + TAX_IDS[-2:],
            "razao_social": NAMES[-4:-3] * 9 + [""],
            "UF": states,
        },
        "consolidado_despesas": {
            "registro_ans": ids,
            "Trimestre": ["1T", "2T", "N/A"] * 3 + ["", "1º trimestre"],
            "ANO": ["2024"] * 6 + ["02024", "2024.0", ""],
            "ValorDespesas": amounts,
            "VL_SALDO_INICIAL": amounts,
            "UF": STATES,
        },
        "despesas_agregadas": {
            "RegistroANS": ids,
            "UF": states,
            "Total_Despesas": amounts,
        },
    }
    folders = [
        "",
        "solo/",
        *(f"{site}/{run}/" for site in ("x", "x/y") for run in range(8, 15)),
    ]
    return [
        (
            folder + table + rng.choice([".csv"] * 20 + [".csv.tmp", "/part-0.csv"]),
            _make_csv_text(rng, column_values, ",").encode(
                rng.choice(["utf-8", "utf-8-sig"])
            ),
        )
        for folder in folders
        for table, column_values in column_values_by_table.items()
    ]


def add_edge_case_tables(data_folder, seed=0):
    """Populate every input table of a ``DataFolder`` with edge-case rows."""
    rng = random.Random(seed)
    choice = rng.choice
    candidate_ids = [None, 4242, *COMPANY_IDS]
    tax_ids = TAX_IDS + [str(number) for number in range(1, 60)]
    company_values = [tax_ids, NAMES, CATEGORIES, STATES]
    staged_values = [
        TAX_IDS,
        candidate_ids,
        NAMES,
        [None, "", "1T", "1T", "4T", "N/A", "1º trimestre"],
    ]
    staged_values += [
        [None, "2024", "2024", "02024", "2025", "2024.0", "N/A"],
        AMOUNT_TEXTS,
        AMOUNT_TEXTS,
    ]
    routes = ["summary", "history", "Summary", None]
    requests = [
        (request_id, TIMES[1], choice(routes), choice(candidate_ids))
        for request_id in range(120)
    ]
    search_terms = [
        None,
        "",
        " ",
        "SA",
        "saúde",
        "s/a",
        "operadora",
        "7",
        "(",
        ".*",
        "🩺",
        "a\n1",
        "nada",
    ]
    pagination_values = [
        [None, 1, 1, 2, 3, 0, 2**31 - 1],
        [None, 1, 7, 15, -1, 2**31 - 1],
    ]
    data_folder.add("ledger_lines", _make_ledger_lines(choice))
    data_folder.add(
        "registry_raw",
        [tuple(map(choice, [candidate_ids, *company_values, DATES])) for _ in range(70)]
        * 2,
    )
    data_folder.add(
        "staged_expenses",
        [(row_id, *map(choice, staged_values)) for row_id in range(500)],
    )
    entity_ids = rng.sample(candidate_ids[1:], 30)
    data_folder.add(
        "entities",
        [
            (company_id, choice(TAX_IDS), *map(choice, company_values[1:]))
            for company_id in entity_ids
        ],
    )
    data_folder.add("quarterly_expenses", _make_quarterly_expenses(rng))
    data_folder.add("lookup_requests", requests + requests[:30])
    data_folder.add(
        "saved_searches",
        [
            (search_id, *map(choice, [search_terms, *pagination_values]))
            for search_id in range(60)
        ],
    )
    _add_sites(data_folder, rng)
    data_folder.add("registry_files", _make_registry_files(rng))
    data_folder.add("export_files", _make_export_files(rng))
    data_folder.add("delivery_files", _make_delivery_files(rng))
    return data_folder
