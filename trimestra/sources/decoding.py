"""Executor-side file handling: open, decompress and split files into records in Python tasks.

Files are streamed and split on record boundaries into size-bounded blocks that any task can parse.
All column and value rules are applied downstream in Spark. This module is pickled by value, so it
must not import from the rest of the package.
"""

import csv
import gzip
import io
import re
import sys
import zipfile
from collections.abc import Callable, Container, Iterable, Iterator
from itertools import chain, zip_longest
from typing import BinaryIO, TextIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Candidate delimiters for auto-detection, in tie-break order.
DELIMITERS = (";", ",", "\t", "|")
ARCHIVE_ENCODING = "latin-1"
BLOCK_BYTES = 256 << 10
_BLOCK_OVERHEAD_BYTES = 256
# Members up to this size are decompressed once and buffered in memory; larger ones stream twice.
HELD_MEMBER_BYTES = 32 << 20

TEXT_BLOCKS = pa.schema(
    {
        "source": pa.string(),
        "published_at": pa.timestamp("us"),
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "error_kind": pa.string(),
        "detail": pa.string(),
        "delimiter": pa.string(),
        "header": pa.list_(pa.string()),
        "records_before": pa.int64(),
        "text": pa.string(),
    }
)
# Records use a columnar layout: one list of values per header name, plus each record's field count.
_COLUMNS = pa.field("columns", pa.list_(pa.list_(pa.string())))
_FIELD_COUNTS = pa.field("field_counts", pa.list_(pa.int32()))
RECORD_BLOCKS = TEXT_BLOCKS.set(TEXT_BLOCKS.get_field_index("text"), _COLUMNS).append(
    _FIELD_COUNTS
)
STORED_FILES = pa.schema(
    {"source": pa.string(), "path": pa.string(), "size": pa.int64()}
)

Batches = Iterator[pa.RecordBatch]
BlockDecoder = Callable[[Batches], Batches]


class StorageError(Exception):
    """A file system failure. It does not imply a corrupt file, so the task must be retried."""


class _ArrowFileAdapter(io.BufferedReader):
    """Wraps an Arrow file to translate its errors for the ZIP reader.

    An invalid seek raises ``OSError``, as ``zipfile`` expects. A failed read raises
    ``StorageError`` so that it is not mistaken for a corrupt archive.
    """

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return super().seek(offset, whence)
        except pa.ArrowInvalid as error:
            raise OSError(str(error)) from error

    def read(self, size: int | None = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as error:
            raise StorageError(str(error)) from error


class FileSystemCache:
    """Opens Hadoop-style paths through Arrow, caching one connection per file system."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, host, uri_path = re.fullmatch(
            r"(?s)([^:]+):(?://([^/]*))?(.*)", path
        ).groups("")
        root = f"{'s3' if scheme == 's3a' else scheme}://{host}/"
        if root not in self._roots:
            self._roots[root] = fs.FileSystem.from_uri(root)
        file_system, prefix = self._roots[root]
        return file_system, prefix.rstrip("/") + uri_path

    def open(self, file: dict) -> BinaryIO | None:
        """Open a file from its ``path`` or ``content``, or return None if its download failed."""
        if file.get("path") is not None:
            file_system, path = self.locate(file["path"])
            return _ArrowFileAdapter(file_system.open_input_file(path), BLOCK_BYTES)
        return None if file.get("content") is None else io.BytesIO(file["content"])


def _iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows individually, so that only one file's content is copied at a time."""
    for batch in batches:
        for row_no in range(batch.num_rows):
            yield from batch.slice(row_no, 1).to_pylist()


def _blocks_to_batches(blocks: Iterable[dict]) -> Batches:
    buffer, buffered_bytes = [], 0
    for block in blocks:
        buffer.append(block)
        buffered_bytes += _BLOCK_OVERHEAD_BYTES + len(block.get("text", ""))
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, TEXT_BLOCKS)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, TEXT_BLOCKS)


def _parse_csv_records(lines: Iterable[str], delimiter: str) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return filter(None, csv.reader(lines, delimiter=delimiter))


def _find_record_ends(text: str, delimiter: str) -> np.ndarray:
    """Return the end offset of each complete, non-empty CSV record without parsing the text.

    Only an odd-length run of quotes can change the quoting state. After a delimiter or line break
    it toggles the state; anywhere else it resets the state to unquoted.
    """
    char_codes = np.frombuffer(f"\n{text} ".encode("latin-1", "replace"), np.uint8)
    is_newline = (char_codes == ord("\n")) | (char_codes == ord("\r"))
    before_run, run_end = (
        np.flatnonzero(np.diff(char_codes == ord('"'))).reshape(-1, 2).T
    )
    before_odd_run = before_run[(run_end - before_run) % 2 == 1]
    is_toggle = is_newline[before_odd_run] | (
        char_codes[before_odd_run] == ord(delimiter)
    )
    toggle_count = np.cumsum(is_toggle)
    toggles_since_reset = toggle_count - np.maximum.accumulate(
        np.where(is_toggle, 0, toggle_count)
    )
    is_quoted = np.append(False, toggles_since_reset % 2 == 1)
    line_ends = np.flatnonzero(is_newline[1:] & ~is_newline[:-1]) + 1
    return line_ends[~is_quoted[np.searchsorted(before_odd_run, line_ends)]]


def _split_on_record_boundaries(text: TextIO, delimiter: str) -> Iterator[dict]:
    """Split the remaining CSV text into one or more blocks, each with its record offset."""
    buffer = ""
    records_before = 0
    read_size = BLOCK_BYTES
    while len(chunk := text.read(read_size)) == read_size:
        buffer += chunk
        record_ends = _find_record_ends(buffer, delimiter)
        if len(record_ends):
            yield {"records_before": records_before, "text": buffer[: record_ends[-1]]}
            buffer = buffer[record_ends[-1] :]
            records_before = records_before + len(record_ends)
        read_size = max(BLOCK_BYTES, len(buffer))
    yield {"records_before": records_before, "text": buffer + chunk}


def _read_csv_blocks(
    stream: BinaryIO,
    encoding: str,
    delimiter: str | None = None,
    headers_only: bool = False,
) -> Iterator[dict]:
    """Read a CSV file as one or more blocks. ``header`` is None only for a zero-byte file."""
    text = io.TextIOWrapper(stream, encoding=encoding, newline="")
    header_line = next((line for line in text if line.strip("\r\n")), "")
    delimiter = delimiter or max(DELIMITERS, key=header_line.count)
    header = next(
        _parse_csv_records(chain([header_line], text), delimiter),
        [] if stream.tell() else None,
    )
    for block in (
        [{"records_before": 0}]
        if headers_only
        else _split_on_record_boundaries(text, delimiter)
    ):
        yield block | {"delimiter": delimiter, "header": header}


def _build_failure_block(kind: str, error: Exception) -> dict:
    """Build a failure block for corrupt data, re-raising storage and memory errors.

    Any other exception counts as corruption, because the ZIP codecs raise many different types.
    """
    if isinstance(error, (StorageError, MemoryError)):
        raise error
    return {
        "error_kind": kind,
        "detail": f"{type(error).__name__}: {error}",
        "records_before": 0,
    }


def _read_member_blocks(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, headers_only: bool
) -> Iterator[dict]:
    try:
        # Read to EOF first to verify the checksum, as a corrupt member must not yield any records.
        with archive.open(entry) as member:
            buffer = io.BytesIO(member.read(min(entry.file_size, HELD_MEMBER_BYTES)))
            while member.read(BLOCK_BYTES):
                buffer = None
    except Exception as error:
        yield _build_failure_block("bad_member", error)
        return
    with buffer or archive.open(entry) as member:
        yield from _read_csv_blocks(member, ARCHIVE_ENCODING, headers_only=headers_only)


def _read_archive_blocks(
    stream: BinaryIO, share_no: int, share_count: int, headers_only: bool
) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(stream)
    except Exception as error:
        failure = _build_failure_block("bad_archive", error)
        if share_no == 0:
            yield failure | {"member_no": 0}
        return
    for member_no, entry in enumerate(archive.infolist(), start=1):
        if member_no % share_count == share_no and entry.filename.lower().endswith(
            ".csv"
        ):
            for block in _read_member_blocks(archive, entry, headers_only):
                yield block | {"member_no": member_no, "member_name": entry.filename}


def cut_archives(files: Batches, headers_only: bool) -> Batches:
    """Split the CSV members of ZIP archives into text blocks, emitting one block per failure.

    A sharded archive appears in ``share_count`` rows, each of which reads one shard of its members.
    """

    def iter_blocks() -> Iterator[dict]:
        fs_cache = FileSystemCache()
        for file in _iter_rows(files):
            metadata = {
                "source": file["source"],
                "published_at": file.get("published_at"),
            }
            stream = fs_cache.open(file)
            if stream is None:
                error = FileNotFoundError("the archive was not downloaded")
                yield metadata | _build_failure_block("bad_archive", error) | {
                    "member_no": 0
                }
                continue
            with stream:
                shard = file.get("share_no", 0), file.get("share_count", 1)
                for block in _read_archive_blocks(stream, *shard, headers_only):
                    yield metadata | block

    return _blocks_to_batches(iter_blocks())


def cut_csv_files(
    files: Batches,
    encoding: str,
    delimiter: str | None,
    header_case: Callable[[str], str],
) -> Batches:
    """Split CSV files into text blocks with normalized headers. An unreadable file fails the task.

    Files are read as plain text unless their row has ``is_gzip`` set.
    """

    def iter_blocks() -> Iterator[dict]:
        fs_cache = FileSystemCache()
        for file in _iter_rows(files):
            try:
                with fs_cache.open(file) as raw_stream:
                    stream = (
                        gzip.open(raw_stream) if file.get("is_gzip") else raw_stream
                    )
                    for block in _read_csv_blocks(stream, encoding, delimiter):
                        header = [
                            header_case(name.strip()) for name in block["header"] or []
                        ]
                        yield block | {"source": file["source"], "header": header}
            except UnicodeDecodeError as error:
                raise ValueError(
                    f"{file['source']} is not valid {error.encoding}"
                ) from error

    return _blocks_to_batches(iter_blocks())


def _split_batches(batches: Batches) -> Batches:
    """Slice batches to limit memory use: a 64 MB Spark batch would take 1 GB as Python lists."""
    for batch in batches:
        rows_per_slice = batch.num_rows * BLOCK_BYTES // max(batch.nbytes, 1) + 1
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def _extract_columns(
    records: list[list[str]], header: list[str], wanted: Container[str]
) -> list[tuple]:
    """Transpose records to columns, padding short records with ''. Only ``wanted`` are filled."""
    columns = zip_longest(header, *records, fillvalue="") if wanted else ()
    return [
        column[1:] if name in wanted else () for name, column in zip(header, columns)
    ]


def parse_blocks(blocks: Batches, wanted: Container[str]) -> Batches:
    """Parse text blocks into record blocks with the ``wanted`` columns, skipping empty lines."""
    for batch in _split_batches(blocks):
        columns, field_counts = [], []
        for block in batch.select(["text", "delimiter", "header"]).to_pylist():
            lines = io.StringIO(block["text"], newline="")
            records = (
                list(_parse_csv_records(lines, block["delimiter"]))
                if block["text"]
                else []
            )
            columns.append(_extract_columns(records, block["header"] or [], wanted))
            field_counts.append(list(map(len, records)))
        parsed_arrays = [
            pa.array(columns, _COLUMNS.type),
            pa.array(field_counts, _FIELD_COUNTS.type),
        ]
        yield pa.record_batch(
            batch.drop_columns("text").columns + parsed_arrays, schema=RECORD_BLOCKS
        )


def cut_and_parse(
    files: Batches, cutter: BlockDecoder, wanted: Container[str]
) -> Batches:
    """Split files into blocks and parse them in the same task."""
    return parse_blocks(cutter(files), wanted)


def store_files(files: Batches, folder: str) -> Batches:
    """Write each row's ``content`` to a file under ``folder`` and yield its path and size.

    Each task attempt writes to its own subfolder, so a lost or speculative attempt cannot corrupt
    the output of the successful one.
    """
    attempt_dir = f"{folder}/{TaskContext.get().taskAttemptId()}"
    file_system, fs_path = FileSystemCache().locate(attempt_dir)
    file_system.create_dir(fs_path)
    for batch_no, batch in enumerate(files):
        entries = []
        for row_no, file in enumerate(_iter_rows([batch])):
            entry = {"source": file["source"], "size": 0}
            if file["content"] is not None:
                suffix = quote(file["source"].rpartition("/")[2])[-100:]
                file_name = f"{batch_no}-{row_no}-{suffix}"
                with file_system.open_output_stream(
                    f"{fs_path}/{file_name}", None
                ) as output_stream:
                    output_stream.write(file["content"])
                entry |= {
                    "path": f"{attempt_dir}/{file_name}",
                    "size": len(file["content"]),
                }
            entries.append(entry)
        yield pa.RecordBatch.from_pylist(entries, STORED_FILES)
