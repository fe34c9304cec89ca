"""Arrow and NumPy helpers for processing text in size-bounded blocks within a Spark task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 << 20

# Spark ends a batch only after a row exceeds this limit. Keeping it below BLOCK_BYTES means that
# a batch usually fits in one block.
_BATCH_BYTES = 3 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``max_size``; oversized items get their own."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = end_offsets[start] - sizes[start] + max_size
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for null."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return lengths.fill_null(0).to_numpy()


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``data``, split at ``offsets``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_bytes(values: pa.Array) -> np.ndarray:
    """Concatenate string or binary values into a single byte array."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:stop]


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode string or UTF-8 binary values, mapping null to "" and invalid bytes to U+FFFD."""
    values = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return [value.decode(errors="replace") for value in values]


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes with U+FFFD, since Unicode functions reject them."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(to_python_strings(texts))
    return texts


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield blocks with at most ``max_bytes`` of ``column``; an oversized row gets its own block."""
    for batch in batches:
        for block_slice in slice_by_size(value_lengths(batch[column]), max_bytes):
            yield batch[block_slice]


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size, unless it is already configured for the session.

    At Spark's default of 64 MB, off-heap buffers use a few hundred megabytes per task.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with batches roughly the size of one block."""
    _set_default_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def with_computed_columns(
    rows: DataFrame,
    column: str,
    output_schema: str,
    block_fn: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
) -> DataFrame:
    """Add the columns declared in ``output_schema``, replacing any with the same name.

    ``block_fn`` maps a block of ``column`` values to one array per output column. Only ``column``
    is transferred out of the JVM, and there is no shuffle.
    """
    _set_default_arrow_batch_size(rows.sparkSession)
    schema = StructType.fromDDL(output_schema)
    names = schema.names

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for block_slice in slice_by_size(value_lengths(values), BLOCK_BYTES):
                yield pa.StructArray.from_arrays(
                    list(block_fn(values[block_slice])), names
                )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    compute_udf = arrow_udf(compute, schema).asNondeterministic()
    struct_col = names[0]
    return rows.withColumn(struct_col, compute_udf(column)).withColumns(
        {name: col(struct_col)[name] for name in names}
    )


class TokenizedBlock(NamedTuple):
    """The dictionary-encoded words of a block of texts, in their original order."""

    distinct: pa.Array
    # Per word: its index in ``distinct`` and the index of the text that contains it.
    codes: np.ndarray
    owners: np.ndarray
    # Per text: its word count.
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedBlock:
    """Tokenize texts on ASCII whitespace. A null text produces no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().dictionary_encode()
    counts = value_lengths(word_lists).astype(np.int64)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    return TokenizedBlock(
        words.dictionary, words.indices.to_numpy(), text_indices, counts
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)
