"""Pure-Python reference implementations of the file-based queries that SQL cannot express.

They share no code with the library. Each takes a data directory and returns a list of dicts.
"""

import csv
import io
import re
import statistics
import zipfile
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fnmatch import fnmatchcase
from html.parser import HTMLParser
from operator import itemgetter
from urllib.parse import urljoin

from tests.support import read_table_rows

ZERO = Decimal("0.00")
COMPANY_FIELDS = ["registro_ans", "cnpj", "razao_social", "modalidade", "uf"]
STATISTIC_FIELDS = ["total_despesas", "media_trimestral", "desvio_padrao"]
EXPORT_FIELDS = [
    *COMPANY_FIELDS,
    "trimestre",
    "ano",
    "valor_despesas",
    *STATISTIC_FIELDS,
]


def _group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _nulls_last_key(*values):
    return [(value is None, value) for value in values]


def _round_to_cents(value):
    return value.quantize(ZERO, ROUND_HALF_UP)


def _parse_number(text, limit):
    is_numeric = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    )
    return Decimal(text) if is_numeric and -limit <= Decimal(text) < limit else ZERO


def _parse_amount(text):
    return _round_to_cents(_parse_number(text, Decimal("9999999999999999.995")))


def _parse_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def _parse_period(url):
    filename = url.rpartition("/")[2]
    return tuple(
        [*re.findall(pattern, filename), "N/A"][0] for pattern in (r"\dT", r"20\d\d")
    )


def _parse_csv(text, delimiter=None):
    header_line = re.match(r"[\r\n]*([^\r\n]*)", text)[1]
    delimiter = delimiter or sorted(";,\t|", key=lambda sep: -header_line.count(sep))[0]
    records = [
        row
        for row in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        if row
    ]
    return delimiter, records[0] if records else [], records[1:]


def _iter_valid_records(header, records):
    for line_no, record in enumerate(records, start=1):
        if len(record) <= len(header):
            yield line_no, dict(
                reversed(list(zip(header, record + [""] * len(header))))
            )


def _first_non_empty(fields, *names):
    candidates = [fields[name] for name in names if name in fields]
    return [*filter(None, candidates), *candidates, None][0]


def _extract_hrefs(page):
    hrefs = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attributes):
            hrefs.extend(
                [value for name, value in attributes if (tag, name) == ("a", "href")][
                    :1
                ]
            )

    AnchorParser().feed((page["html"] or "").replace("&", "&amp;"))
    return list(filter(None, hrefs))


def _is_archive(href):
    return href.lower().endswith(".zip")


def _is_year(href):
    return bool(re.match(r"20\d\d", href))


def _is_filing_link(href):
    return _is_archive(href) or _is_year(href)


def extract_listing_links(data_dir):
    return [
        {
            "url": page["url"],
            "link_no": link_no,
            "href": href,
            "link_kind": "archive" if _is_archive(href) else "year",
            "target_url": urljoin(page["url"], href),
        }
        for page in read_table_rows(data_dir, "listing_pages")
        for link_no, href in enumerate(
            filter(_is_filing_link, _extract_hrefs(page)), start=1
        )
    ]


def select_latest_archives(data_dir):
    pages = {page["url"]: page for page in read_table_rows(data_dir, "listing_pages")}
    selected = []
    for site_url in (url for url, page in pages.items() if url == page["site_url"]):
        year_by_url = {}
        for year_href in sorted(filter(_is_year, _extract_hrefs(pages[site_url]))):
            year_url = urljoin(site_url, year_href)
            for href in filter(
                _is_archive, _extract_hrefs(pages.get(year_url, {"html": None}))
            ):
                year_by_url[urljoin(year_url, href)] = year_href
        latest = sorted(
            ((year, url) for url, year in year_by_url.items()), reverse=True
        )[:3]
        selected += [
            {
                "site_url": site_url,
                "pick_no": pick_no,
                "year_href": year,
                "archive_url": url,
            }
            for pick_no, (year, url) in enumerate(latest, start=1)
        ]
    return selected


def _read_archive_members(data_dir):
    """Yield ``(location, error kind or None, text)`` for each CSV member or corrupt archive."""
    for archive in read_table_rows(data_dir, "filing_archives"):
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(archive["content"] or b""))
        except zipfile.BadZipFile:
            yield {
                "url": archive["url"],
                "member_no": 0,
                "member_name": None,
            }, "bad_archive", ""
            continue
        for member_no, entry in enumerate(zip_file.infolist(), start=1):
            if not entry.filename.lower().endswith(".csv"):
                continue
            location = {
                "url": archive["url"],
                "member_no": member_no,
                "member_name": entry.filename,
            }
            try:
                text = zip_file.read(entry).decode("latin-1")
            except zipfile.BadZipFile:
                yield location, "bad_member", ""
                continue
            header = set(_parse_csv(text)[1])
            has_closing_balance = "VL_SALDO_FINAL" in header or "VALOR" in header
            has_required_columns = (
                has_closing_balance and {"REG_ANS", "VL_SALDO_INICIAL"} <= header
            )
            yield location, None if has_required_columns else "missing_column", text


def archive_scan_errors(data_dir):
    return [
        location | {"error_kind": error}
        for location, error, _ in _read_archive_members(data_dir)
        if error
    ]


def scan_archive_lines(data_dir):
    return [
        {
            **location,
            "line_no": line_no,
            "reg_ans": fields["REG_ANS"],
            "vl_saldo_inicial": fields["VL_SALDO_INICIAL"],
            "vl_saldo_final": _first_non_empty(fields, "VL_SALDO_FINAL", "VALOR"),
            "cnpj": _first_non_empty(fields, "CNPJ_OPERADORA", "CNPJ"),
            "razao_social": _first_non_empty(fields, "RAZAO_SOCIAL", "NM_RAZAO_SOCIAL"),
            "dt_registro": fields.get("DT_REGISTRO"),
        }
        for location, error, text in _read_archive_members(data_dir)
        if not error
        for line_no, fields in _iter_valid_records(*_parse_csv(text)[1:])
    ]


def archive_layout_report(data_dir):
    members = [
        (location["url"], *_parse_csv(text))
        for location, _, text in _read_archive_members(data_dir)
        if text
    ]
    report = []
    for (delimiter, header_names), group in _group_by(
        members, lambda m: (m[1], "|".join(m[2]))
    ).items():
        field_count_diffs = [
            len(row) - len(header) for *_, header, records in group for row in records
        ]
        report.append(
            {
                "delimiter": delimiter,
                "header_names": header_names,
                "member_count": len(group),
                "archive_count": len({url for url, *_ in group}),
                "record_count": len(field_count_diffs),
                "long_records": sum(diff > 0 for diff in field_count_diffs),
                "short_records": sum(diff < 0 for diff in field_count_diffs),
            }
        )
    return report


def _clean_lines(lines):
    for line in lines:
        opening, closing = (
            max(_parse_amount(line[name].replace(",", ".")), ZERO)
            for name in ("vl_saldo_inicial", "vl_saldo_final")
        )
        cnpj = (
            None
            if line["cnpj"] is None
            else re.sub("[^0-9]", "", line["cnpj"]).rjust(14, "0")
        )
        key = (int(_parse_number(line["reg_ans"], 2**63)), *_parse_period(line["url"]))
        if opening or closing:
            yield line | {
                "opening": opening,
                "closing": closing,
                "cnpj": cnpj,
                "key": key,
            }


def ingest_latest_quarters(data_dir):
    latest_urls = {
        archive["archive_url"] for archive in select_latest_archives(data_dir)
    }
    lines = list(
        _clean_lines(
            line for line in scan_archive_lines(data_dir) if line["url"] in latest_urls
        )
    )
    named_lines = [line for line in lines if line["razao_social"] is not None]
    for (*_, cnpj), group in _group_by(
        named_lines, itemgetter("url", "member_no", "cnpj")
    ).items():
        dated_lines = [
            dict(line) for line in group if cnpj and _parse_date(line["dt_registro"])
        ]
        for line in group:
            latest = max(
                dated_lines, key=lambda other: other["dt_registro"], default=line
            )
            line["razao_social"] = (
                latest["razao_social"] or "Razão Social Não Informada"
            )
    lines.sort(key=lambda line: line["url"], reverse=True)
    return [
        {
            "cnpj": next(filter(None, (line["cnpj"] for line in group)), None),
            "registro_ans": company_id,
            "razao_social": next(
                filter(None, (line["razao_social"] for line in group)), None
            ),
            "trimestre": quarter,
            "ano": year,
            "valor_despesas": sum(line["closing"] for line in group),
            "vl_saldo_inicial": sum(line["opening"] for line in group),
        }
        for (company_id, quarter, year), group in _group_by(
            lines, lambda line: line["key"]
        ).items()
    ]


def backfill_archives(data_dir):
    lines_by_url = _group_by(scan_archive_lines(data_dir), lambda line: line["url"])
    error_counts = Counter(error["url"] for error in archive_scan_errors(data_dir))
    statuses = [["empty", "failed"], ["loaded", "partial"]]
    return [
        {
            "url": url,
            "load_status": statuses[bool(lines_by_url[url])][url in error_counts],
            "line_count": len(lines_by_url[url]),
            "error_count": error_counts[url],
            "kept_lines": len(list(_clean_lines(lines_by_url[url]))),
            "valor_despesas": sum(
                (line["closing"] for line in _clean_lines(lines_by_url[url])), ZERO
            ),
        }
        for url in (
            archive["url"] for archive in read_table_rows(data_dir, "filing_archives")
        )
    ]


def stream_archive_ingest(data_dir):
    lines_by_url = _group_by(scan_archive_lines(data_dir), lambda line: line["url"])
    archives = read_table_rows(data_dir, "filing_archives")
    archives.sort(
        key=lambda archive: (archive["published_at"] or datetime.min, archive["url"])
    )
    urls = [archive["url"] for archive in archives if archive["url"] in lines_by_url]
    latest_urls = {(url.rpartition("/")[0], _parse_period(url)): url for url in urls}
    cleaned_lines = _clean_lines(
        line for url in latest_urls.values() for line in lines_by_url[url]
    )
    return [
        dict(zip(["registro_ans", "trimestre", "ano"], key))
        | {
            "valor_despesas": sum(line["closing"] for line in group),
            "line_count": len(group),
        }
        for key, group in _group_by(cleaned_lines, lambda line: line["key"]).items()
    ]


def scan_registry_csv(data_dir):
    rows = []
    for file in read_table_rows(data_dir, "registry_files"):
        _, header, records = _parse_csv(file["content"].decode("latin-1"), ";")
        rows += [
            {
                "url": file["url"],
                "registro_ans": fields.get("REGISTRO_OPERADORA") or None,
                "cnpj": fields.get("CNPJ") or None,
                "razao_social": fields.get("RAZÃO_SOCIAL")
                or fields.get("RAZAO_SOCIAL")
                or None,
                "modalidade": fields.get("MODALIDADE") or None,
                "uf": fields.get("UF") or None,
                "data_registro_ans": _parse_date(fields.get("DATA_REGISTRO_ANS")),
            }
            for _, fields in _iter_valid_records(
                [name.strip().upper() for name in header], records
            )
        ]
    return rows


def ingest_registry_files(data_dir):
    def latest_first_key(row):
        age = row["data_registro_ans"] and date.max - row["data_registro_ans"]
        return _nulls_last_key(age, *(row[name] for name in COMPANY_FIELDS))

    rows = scan_registry_csv(data_dir)
    for row in rows:
        is_numeric = re.fullmatch("[0-9]{1,18}", row["registro_ans"] or "")
        row["registro_ans"] = int(row["registro_ans"]) if is_numeric else None
    deduplicated = (
        min(group, key=latest_first_key)
        for group in _group_by(rows, lambda r: r["cnpj"]).values()
    )
    return [{name: row[name] for name in COMPANY_FIELDS} for row in deduplicated]


def refresh_mart_from_archives(data_dir):
    companies = {}
    for row in sorted(
        ingest_registry_files(data_dir), key=lambda row: _nulls_last_key(row["cnpj"])
    ):
        if len(row["cnpj"] or "") <= 20 and len(row["uf"] or "") <= 2:
            companies.setdefault(row["registro_ans"], row)
    mart = []
    expenses = ingest_latest_quarters(data_dir)
    for company_id, rows in _group_by(expenses, itemgetter("registro_ans")).items():
        placeholder = [
            company_id,
            "0" * 14,
            f"Operadora {company_id}",
            "Desconhecida",
            "XX",
        ]
        company = companies.get(company_id, dict(zip(COMPANY_FIELDS, placeholder)))
        amounts, stats = [row["valor_despesas"] for row in rows], [None] * 3
        if (
            company_id in companies
            and company["razao_social"]
            and company["uf"]
            and any(amounts)
        ):
            stddev = statistics.stdev(amounts) if len(amounts) > 1 else ZERO
            stats = list(
                map(_round_to_cents, [sum(amounts), statistics.mean(amounts), stddev])
            )
        mart += [
            company
            | {"trimestre": row["trimestre"], "ano": int(row["ano"])}
            | dict(
                zip(
                    ["valor_despesas", *STATISTIC_FIELDS],
                    [row["valor_despesas"], *stats],
                )
            )
            for row in rows
            if row["ano"] != "N/A"
        ]
    return mart


def _iter_export_records(file):
    delimiter, header, records = _parse_csv(file["content"].decode("utf-8-sig"))
    for line_no, fields in _iter_valid_records(
        [name.strip().lower() for name in header], records
    ):
        yield {"file_path": file["file_path"], "line_no": line_no}, delimiter, fields


def scan_sniffed_csv(data_dir):
    headers = [name.replace("_", "") for name in EXPORT_FIELDS]
    return [
        location
        | {"delimiter": delimiter}
        | {name: fields.get(name) or None for name in headers}
        for file in read_table_rows(data_dir, "export_files")
        for location, delimiter, fields in _iter_export_records(file)
    ]


def load_mart_export(data_dir):
    def cast_field(name, text):
        if text is None:
            return None
        number = text.replace(".", "").replace(",", ".")
        if name in ("registro_ans", "ano"):
            return int(_parse_number(number, 2**31 if name == "ano" else 2**63))
        return _parse_amount(number) if name in EXPORT_FIELDS[-4:] else text or None

    file_by_folder = {}
    for file in sorted(
        read_table_rows(data_dir, "export_files"), key=lambda file: file["file_path"]
    ):
        folder, _, name = file["file_path"].rpartition("/")
        if fnmatchcase(name, "resultado_despesas*.csv"):
            file_by_folder.setdefault(folder, file)
    return [
        location
        | {
            name: cast_field(name, fields.get(name.replace("_", "")))
            for name in EXPORT_FIELDS
        }
        for file in file_by_folder.values()
        for location, _, fields in _iter_export_records(file)
        if fields.get("razaosocial")
    ]


def _load_sorted_exports(data_dir):
    """Return export rows sorted by file and line, with ``uf`` as N/A if the file lacks that column."""
    files = read_table_rows(data_dir, "export_files")
    paths_with_uf = {
        loc["file_path"]
        for f in files
        for loc, _, row in _iter_export_records(f)
        if "uf" in row
    }
    rows = sorted(load_mart_export(data_dir), key=itemgetter("file_path", "line_no"))
    return [
        row if row["file_path"] in paths_with_uf else row | {"uf": "N/A"}
        for row in rows
    ]


def listing_from_exports(data_dir):
    columns = "registro_ans razao_social cnpj uf ano trimestre valor_despesas total_despesas".split()
    rows = _load_sorted_exports(data_dir)
    responses = []
    for search in read_table_rows(data_dir, "saved_searches"):
        page = 1 if search["page"] is None else search["page"]
        page_size = 50 if search["page_size"] is None else search["page_size"]
        matches = [
            {name: row[name] for name in columns}
            for row in rows
            for searchable in [
                (row["razao_social"].lower(), row["registro_ans"], row["cnpj"])
            ]
            if any(
                (search["q"] or "").lower() in str(text)
                for text in searchable
                if text is not None
            )
        ]
        result = [None] * 3
        if min(page, page_size) >= 1:
            result = (
                len(matches),
                -(-len(matches) // page_size),
                matches[(page - 1) * page_size : page * page_size],
            )
        request = {
            "search_id": search["search_id"],
            "page": page,
            "page_size": page_size,
        }
        responses.append(request | dict(zip(["total", "total_pages", "data"], result)))
    return responses


def lookups_from_exports(data_dir):
    return [
        {"registro_ans": company_id, "entry_no": entry_no}
        | {name: rows[0][name] for name in ("razao_social", "uf")}
        | {"total_despesas": sum(other["valor_despesas"] or ZERO for other in rows)}
        | {name: row[name] for name in ("ano", "trimestre")}
        | {
            name: row[name] or ZERO
            for name in ("valor_despesas", *STATISTIC_FIELDS[1:])
        }
        for company_id, rows in _group_by(
            _load_sorted_exports(data_dir), itemgetter("registro_ans")
        ).items()
        if company_id is not None
        for entry_no, row in enumerate(rows, start=1)
    ]


def above_mean_from_exports(data_dir):
    rows = load_mart_export(data_dir)
    total = sum(row["valor_despesas"] or 0 for row in rows)
    results = []
    for company_key, company_rows in _group_by(
        rows, itemgetter("registro_ans", "razao_social")
    ).items():
        amounts = [row["valor_despesas"] or ZERO for row in company_rows]
        if (count := sum(amount * len(rows) > total for amount in amounts)) >= 2:
            results.append(
                (*company_key, count, sum(amounts), count * 1000 + sum(amounts))
            )
    results.sort(key=lambda row: _nulls_last_key(-row[2], -row[3], *row[:2]))
    columns = ["row_no", "registro_ans", "razao_social", "trimestres_acima_media"]
    columns += ["total_despesas_acima_media", "ranking"]
    return [
        dict(zip(columns, (row_no, *row)))
        for row_no, row in enumerate(results, start=1)
    ]


_EXPENSE_KEY = ["registro_ans", "trimestre", "ano"]
# Maps each delivery file name to its (key columns, value columns).
_DELIVERED = {
    "tabela_cadastro_operadoras_limpo.csv": (COMPANY_FIELDS[:1], COMPANY_FIELDS[1:]),
    "consolidado_despesas.csv": (_EXPENSE_KEY, ["cnpj", "valor_despesas"]),
    "despesas_agregadas.csv": (COMPANY_FIELDS[:1], ["uf", *STATISTIC_FIELDS]),
}


def _cast_or_reject(name, text):
    if not text:
        return None
    if max_digits := {"registro_ans": 18, "ano": 9}.get(name):
        return int(text) if re.fullmatch(f"[0-9]{{1,{max_digits}}}", text) else ...
    if name in EXPORT_FIELDS[-4:]:
        is_valid = _parse_number(text, Decimal("9999999999999999.995")) is not ZERO
        return _parse_amount(text) if is_valid else ...
    return (
        text
        if len(text) <= {"cnpj": 20, "trimestre": 5, "uf": 2}.get(name, len(text))
        else ...
    )


def _load_deliveries(data_dir):
    """Return the valid companies, expenses and statistics of each complete delivery, indexed by key."""
    folders = defaultdict(dict)
    for file in read_table_rows(data_dir, "delivery_files"):
        folder, _, name = file["file_path"].rpartition("/")
        if name not in _DELIVERED:
            continue
        (key_cols, value_cols), valid_rows = _DELIVERED[name], folders[
            folder
        ].setdefault(name, {})
        _, header, records = _parse_csv(file["content"].decode("utf-8-sig"), ",")
        for _, fields in _iter_valid_records(
            [h.strip().lower().replace("_", "") for h in header], records
        ):
            row = {
                c: _cast_or_reject(c, fields.get(c.replace("_", "")))
                for c in key_cols + value_cols
            }
            if ... not in row.values() and None not in map(row.get, key_cols):
                valid_rows.setdefault(itemgetter(*key_cols)(row), row)
    return {
        name: itemgetter(*_DELIVERED)(datasets)
        for name, datasets in folders.items()
        if len(datasets) == 3
    }


def load_csv_files(data_dir):
    mart = []
    for delivery, (companies, expenses, stats) in _load_deliveries(data_dir).items():
        for (company_id, *_), expense in expenses.items():
            placeholder = [
                company_id,
                "0" * 14,
                f"Operadora {company_id}",
                "Desconhecida",
                "XX",
            ]
            company = companies.get(company_id, dict(zip(COMPANY_FIELDS, placeholder)))
            row = stats.get(company_id, {}) | expense | company
            mart.append(
                {"delivery": delivery} | {name: row.get(name) for name in EXPORT_FIELDS}
            )
    return mart


def _runs_by_installation(data_dir, dataset_index):
    """Return ``(installation, {run: dataset})`` pairs for the selected dataset, in run order."""
    installations = defaultdict(dict)
    for delivery, datasets in sorted(_load_deliveries(data_dir).items()):
        installation, _, run = delivery.rpartition("/")
        installations[installation][run] = datasets[dataset_index]
    return installations.items()


def track_restatements(data_dir):
    history = []
    for installation, runs in _runs_by_installation(data_dir, 1):
        last_run_by_period = {
            key[1:]: run for run, expenses in runs.items() for key in expenses
        }
        for key in set().union(*runs.values()):
            runs_with_key = [run for run in runs if key in runs[run]]
            amounts = [runs[run][key]["valor_despesas"] for run in runs_with_key]
            history.append(
                {
                    "installation": installation,
                    **dict(zip(_EXPENSE_KEY, key)),
                    "first_run": runs_with_key[0],
                    "last_run": runs_with_key[-1],
                    "first_amount": amounts[0],
                    "last_amount": amounts[-1],
                    "restatement_count": sum(
                        a != b for a, b in zip(amounts, amounts[1:])
                    ),
                    "is_withdrawn": last_run_by_period[key[1:]] != runs_with_key[-1],
                }
            )
    return history


def company_version_history(data_dir):
    versions = []
    for installation, runs in _runs_by_installation(data_dir, 0):
        current = {}
        for run, companies in runs.items():
            for company_id, version in list(current.items()):
                if (
                    company_id not in companies
                    or not companies[company_id].items() <= version.items()
                ):
                    reason = "changed" if company_id in companies else "removed"
                    current.pop(company_id).update(valid_to=run, end_reason=reason)
            for company_id in companies.keys() - current.keys():
                version_key = {
                    "installation": installation,
                    "registro_ans": company_id,
                    "valid_from": run,
                }
                current[company_id] = version_key | {
                    "valid_to": None,
                    **companies[company_id],
                    "end_reason": None,
                }
                versions.append(current[company_id])
    return versions
