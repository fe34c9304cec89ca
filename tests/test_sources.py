"""Tests for HTML, archive and CSV sources. All pages, names and corrupt files are synthetic."""

import csv
import io
from pathlib import Path
from unittest import mock
from zipfile import ZIP_BZIP2, ZIP_DEFLATED, ZIP_STORED

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from tests.support import to_decimal, write_test_file, read_table_rows, values, make_zip
from trimestra.plans import ingestion
from trimestra.sources import decoding, files
from trimestra.sources.archives import extract_ledger_lines, scan_archives
from trimestra.sources.tables import read_table

HEADER = "REG_ANS;VL_SALDO_INICIAL;VALOR\n"
COLUMNS = HEADER.strip().split(";")


def test_extracts_links_only_from_anchor_tags(spark, data):
    html = """
        <!-- <a href="comment.zip"> --> <link href="link.zip"> <abbr href="abbr.zip"> <a name=x>
        <script>document.write('<a href="script.zip">')</script> <img alt="<a href='alt.zip'>">
        <a title="href='title.zip' >" data-href="data.zip"\n HREF = 'one.zip' href="second.zip">
        <a title="<!--" href=two.ZIP> 1 < 2 <a href="it's.zip"><a href="2025.zip"> <a href=2025/>
        <a href="x.zip\n"> <!-- never closed <a href="late.zip">
    """
    data.add("listing_pages", [("https://a.test/", "https://a.test/", html)])
    links_df = ingestion.extract_listing_links(spark, data.path)
    assert values(links_df, "link_no", "href", "link_kind") == [
        (1, "one.zip", "archive"),
        (2, "two.ZIP", "archive"),
        (3, "it's.zip", "archive"),
        (4, "2025.zip", "archive"),
        (5, "2025/", "year"),
    ]


def test_extracts_link_at_end_of_large_page(spark, data):
    html = f"<!--{'x' * 10**6}--><p {'a=1 ' * 10**5}><a {'b ' * 10**5}href=last.zip>"
    data.add("listing_pages", [("https://a.test/", "https://a.test/", html)])
    assert values(ingestion.extract_listing_links(spark, data.path), "href") == [
        ("last.zip",)
    ]


def test_selects_latest_archives_from_large_listing(spark, data):
    site = "https://a.test/"
    links = "".join(f"<a href=./{n:06}.zip>" for n in range(100_000))
    root_page = (site, site, "<a href=2025/>" * 50)
    year_page = (f"{site}2025/", site, links * 2)
    data.add("listing_pages", [root_page, year_page])
    selected = values(
        ingestion.select_latest_archives(spark, data.path, 2), "pick_no", "archive_url"
    )
    assert selected == [(1, f"{site}2025/099999.zip"), (2, f"{site}2025/099998.zip")]
    assert len(ingestion.extract_listing_links(spark, data.path).toArrow()) == 200_050


def test_large_member_is_numbered_across_blocks_and_fully_dropped_if_corrupt(
    spark, data
):
    member = HEADER + "".join(
        f'{n};"line\nbreak";{"0" * 40}\n\n' for n in range(1, 60_001)
    )
    members = {"a.csv": member, "b.csv": member + "intact", "c.csv": "X" + member}
    archive = make_zip(members, ZIP_STORED)
    data.add(
        "filing_archives", [("u.zip", None, archive.replace(b"intact", b"broken"))]
    )
    lines_df = ingestion.scan_archive_lines(spark, data.path)
    assert (
        lines_df.count()
        == lines_df.filter("member_no = 1 AND reg_ans = line_no").count()
        == 60_000
    )
    failures = values(
        ingestion.archive_scan_errors(spark, data.path), "error_kind", "detail"
    )
    assert sorted(kind for kind, detail in failures if detail) == [
        "bad_member",
        "missing_column",
    ]
    layouts_df = ingestion.archive_layout_report(spark, data.path)
    assert values(layouts_df, "member_count", "record_count") == [(1, 60_000)] * 2


@pytest.mark.parametrize(
    "field", ["3" * 100, '"' + "3\n" * 50 + '"'], ids=["plain", "many lines"]
)
def test_decoded_batch_size_is_bounded_by_block_size(field):
    archive = make_zip({"a.csv": HEADER + f"1;2;{field}\n" * 100_000})
    file_batch = pa.record_batch({"source": ["u"], "content": [archive]})
    raw_batches = list(decoding.cut_archives([file_batch], headers_only=False))
    combined_batches = pa.Table.from_batches(raw_batches).combine_chunks().to_batches()
    parsed_batches = list(decoding.parse_blocks(combined_batches, COLUMNS))
    assert (
        max(batch.nbytes for batch in raw_batches + parsed_batches)
        < 3 * decoding.BLOCK_BYTES
    )


@examples(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(st.text('a;""\n\n\r ', max_size=60), st.integers(1, 12))
def test_block_splitting_preserves_records(body, block_bytes):
    file_batch = pa.record_batch(
        {"source": ["u"], "content": [f"h{';h' * 60}\n{body}".encode()]}
    )
    with mock.patch.object(decoding, "BLOCK_BYTES", block_bytes):
        raw_batches = decoding.cut_csv_files([file_batch], "utf-8", None, str)
        parsed_batches = list(decoding.parse_blocks(raw_batches, {"h"}))
    records = []
    for block in pa.Table.from_batches(parsed_batches).to_pylist():
        assert block["records_before"] == len(records)
        records += [
            fields[:n] for n, *fields in zip(block["field_counts"], *block["columns"])
        ]
    assert records == list(
        filter(None, csv.reader(io.StringIO(body, newline=""), delimiter=";"))
    )


def test_decoder_returns_only_requested_columns():
    file_batch = pa.record_batch(
        {"source": ["u"], "content": [b"a;label;b\n1;unused;2;3\n4"]}
    )
    [block] = decoding.parse_blocks(
        decoding.cut_csv_files([file_batch], "utf-8", None, str), {"a", "b"}
    )
    assert block["columns"].to_pylist() == [[["1", "4"], [], ["2", ""]]]
    assert block["field_counts"].to_pylist() == [[4, 1]]


def test_streamed_and_buffered_members_decode_identically():
    members = {
        "a.csv": HEADER + "1;2;3\n" * 9999,
        "b.csv": HEADER + "1;2;3\n" * 9999 + "intact",
    }
    archive = make_zip(members, ZIP_STORED).replace(b"intact", b"broken")
    file_batches = [pa.record_batch({"source": ["u"], "content": [archive]})]
    with mock.patch.object(decoding, "HELD_MEMBER_BYTES", 100):
        streamed = list(decoding.cut_archives(file_batches, headers_only=False))
    assert streamed == list(decoding.cut_archives(file_batches, headers_only=False))
    assert streamed[0]["error_kind"].to_pylist() == [None, "bad_member"]


@pytest.mark.parametrize("in_folder", [True, False], ids=["folder", "table"])
def test_large_member_is_parsed_in_parallel(spark, data, in_folder):
    records = "".join(f"{number};1;{'0' * 60}\n" for number in range(1, 200_001))
    large_zip = make_zip({"a.csv": HEADER + records}, ZIP_STORED)
    small_zip = make_zip({"a.csv": HEADER + "1;1;1"})
    data.add(
        "filing_archives",
        [("huge.zip", None, large_zip), ("small.zip", None, small_zip)],
    )
    archives_df = read_table(spark, data.path, "filing_archives")
    lines_df = extract_ledger_lines(
        scan_archives(files.land_files(archives_df) if in_folder else archives_df)
    )
    numbered_df = lines_df.filter("reg_ans = line_no")
    partition_sizes = [
        count for _, count in values(numbered_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 200_001
    assert len(partition_sizes) > spark.sparkContext.defaultParallelism / 2


@pytest.mark.parametrize("compression", [ZIP_STORED, ZIP_DEFLATED, ZIP_BZIP2])
def test_scan_tolerates_corruption_at_any_offset(tmp_path, compression):
    def decode_archive(**file_fields):
        batch = pa.RecordBatch.from_pylist([{"source": "u", **file_fields}])
        blocks = decoding.parse_blocks(
            decoding.cut_archives([batch], headers_only=False), COLUMNS
        )
        return [block.drop_columns("detail") for block in blocks]

    archive = make_zip({"a.csv": HEADER + "1;2;3", "é.csv": HEADER}, compression)
    for offset in range(len(archive)):
        prefix = archive[:offset]
        suffix = archive[offset + 1 :]
        for corrupted in (
            prefix,
            prefix + suffix,
            prefix + b"\x00" + suffix,
            prefix + b"\xff" + suffix,
        ):
            path = write_test_file(tmp_path, "damaged.zip", corrupted)
            assert decode_archive(content=corrupted) == decode_archive(
                path=f"file:{path}"
            )


def test_storage_error_is_not_reported_as_bad_archive(monkeypatch):
    class FailingStream(io.BytesIO):
        def read(self, *_):
            raise OSError("connection reset")

        readinto = read

    stream = decoding._ArrowFileAdapter(FailingStream(make_zip({"a.csv": HEADER})))
    monkeypatch.setattr(decoding.FileSystemCache, "open", lambda *_: stream)
    with pytest.raises(decoding.StorageError):
        list(decoding.cut_archives([pa.record_batch({"source": ["u"]})], False))


def test_derives_archive_url_from_mirror_path(spark, data):
    write_test_file(
        data.path,
        "filing_archives/a.test/20 25/1T%2025.zip",
        make_zip({"a.csv": HEADER + "1;2;3"}),
    )
    lines_df = ingestion.scan_archive_lines(spark, data.path)
    assert values(lines_df, "url", "vl_saldo_final") == [
        ("https://a.test/20 25/1T%2025.zip", "3")
    ]


def test_large_archive_members_are_split_across_tasks(spark, data, monkeypatch):
    members = {
        f"{number}.csv": f"{HEADER}{number};1;{'0' * 10_000}" for number in range(40)
    }
    archive_path = write_test_file(
        data.path, "filing_archives/a.test/large.zip", make_zip(members, ZIP_STORED)
    )
    write_test_file(data.path, "filing_archives/a.test/broken.zip", b"x" * 400_000)
    monkeypatch.setattr(files, "TASK_BYTES", 100_000)
    lines_df = ingestion.scan_archive_lines(spark, data.path)
    assert sorted(int(row.reg_ans) for row in lines_df.collect()) == list(range(40))
    assert ingestion.archive_scan_errors(spark, data.path).count() == 1
    split = {
        "source": ["u"],
        "path": [f"file:{archive_path}"],
        "share_no": [1],
        "share_count": [4],
    }
    [blocks] = decoding.cut_archives([pa.record_batch(split)], headers_only=True)
    assert blocks["member_no"].to_pylist() == list(range(1, 41, 4))


def test_land_files_preserves_content_and_prevents_path_traversal(
    spark, odd_dir, out_dir
):
    landed_df = files.land_files(read_table(spark, odd_dir, "export_files"), out_dir)
    paths = {
        row.file_path: Path(row.path.removeprefix("file:"))
        for row in landed_df.collect()
    }
    assert all(path.resolve().is_relative_to(out_dir) for path in paths.values())
    contents = {
        row["file_path"]: row["content"]
        for row in read_table_rows(odd_dir, "export_files")
    }
    assert {name: path.read_bytes() for name, path in paths.items()} == contents


def test_loads_exports_from_subdirectories_with_given_number_format(spark, data):
    write_test_file(
        data.path,
        "export_files/a/resultado_despesas.csv",
        b"RazaoSocial|ValorDespesas\nA|12.50",
    )
    write_test_file(
        data.path, "export_files/a/resultado_despesas_2.csv", b"\xff never opened"
    )
    for number_format, amount in {
        "brazilian": 1250,
        "decimal_point": to_decimal("12.5"),
    }.items():
        mart_df = ingestion.load_mart_export(spark, data.path, number_format)
        actual = values(mart_df, "file_path", "valor_despesas", "ano")
        assert actual == [("a/resultado_despesas.csv", amount, None)]
    with pytest.raises(ValueError, match="number_format"):
        ingestion.load_mart_export(spark, data.path, "roman")


def test_no_matching_export_returns_empty_df_with_schema(spark, data):
    write_test_file(data.path, "export_files/a/other.csv", b"x")
    mart_df = ingestion.load_mart_export(spark, data.path)
    assert mart_df.isEmpty() and ("valor_despesas", "decimal(18,2)") in mart_df.dtypes


def test_invalid_utf8_export_fails_job(spark, data):
    write_test_file(
        data.path, "export_files/resultado_despesas.csv", b"RazaoSocial\n\xff"
    )
    with pytest.raises(
        PythonException, match="resultado_despesas.csv is not valid utf-8"
    ):
        ingestion.load_mart_export(spark, data.path).collect()
