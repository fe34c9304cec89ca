"""Exact deduplication by content-defined chunking, using only Spark SQL functions.

Each text is split into chunks and represented by its ``recipe``, the ordered list of its chunk ids.
The distinct chunks are shuffled once to verify that there are no id collisions. Equal recipes then
guarantee equal texts, so only the recipes need to be grouped and joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    explode_outer,
    get,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from trimestra.llm.tables import (
    filter_docs_by_verdict,
    releasing_shuffles,
    text_hash,
    text_or_empty,
)
from trimestra.operators.skew import salt_by_value, with_group_aggregates
from trimestra.storage import materialize

# Matches a line or sentence with its terminator, or a length-capped part of a longer one.
_SENTENCE_PATTERN = r"[^\n.]{1,4096}+[\n.]?+|[\n.]"
_DIGEST_BYTES = 32


def with_chunks(docs: DataFrame, chunk_bytes: int = 2048) -> DataFrame:
    """Add a ``chunks`` column that splits ``text`` into chunks of about ``chunk_bytes``.

    Each sentence's hash determines whether a chunk ends after it, with probability proportional to
    the sentence length. An edit therefore only affects adjacent chunk boundaries.
    """
    text = text_or_empty()
    # Only split valid UTF-8: a regex would read different invalid bytes as the same U+FFFD.
    split_text = when(
        is_valid_utf8(text), regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0)
    )
    sentences = col("chunks")

    def find_boundary(sentence: Column, index: Column) -> Column:
        is_boundary = pmod(xxhash64(sentence), chunk_bytes) < octet_length(sentence)
        return when(is_boundary | (index == size(sentences) - 1), index + 1)

    def build_chunk(stop: Column, index: Column) -> Column:
        start = coalesce(get("chunks.borders", index - 1), lit(0))
        return concat_ws("", F.slice("chunks.sentences", start + 1, stop - start))

    boundaries = array_compact(transform(sentences, find_boundary))
    return (
        docs.withColumn("chunks", split_text.otherwise(array(text)))
        .withColumn(
            "chunks", struct(sentences.alias("sentences"), boundaries.alias("borders"))
        )
        .withColumn("chunks", transform("chunks.borders", build_chunk))
    )


def _chunk_id(chunk: Column, id_bytes: int) -> Column:
    return unhex(substring(sha2(chunk, 256), 1, 2 * id_bytes))


def _find_collision_free_id_bytes(chunked_docs: DataFrame, id_bytes: int) -> int:
    """Double ``id_bytes`` until no two distinct chunks share an id, and return that width."""
    chunks = chunked_docs.select(explode_outer("chunks").alias("chunk")).distinct()
    while True:
        id_counts = chunks.groupBy(_chunk_id(col("chunk"), id_bytes)).count()
        with releasing_shuffles(chunked_docs.sparkSession):
            if not id_counts.filter("count > 1").count():
                return id_bytes
        if id_bytes >= _DIGEST_BYTES:
            raise RuntimeError("two different chunks have the same SHA-256 digest")
        id_bytes *= 2


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 2048, id_bytes: int = 12
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256, text_hash`` for each input row.

    Texts are compared byte for byte, with null treated as the empty string. Exactly one row per
    duplicate group is marked ``kept``: the one with the largest ``doc_id`` (nulls sort lowest),
    with ties broken arbitrarily. Other columns are ignored, and empty input gives empty output.
    ``chunk_bytes`` and ``id_bytes`` only affect performance.
    """
    chunked_docs = with_chunks(docs.select("doc_id", "text"), chunk_bytes)
    id_bytes = _find_collision_free_id_bytes(chunked_docs, id_bytes)
    recipes = materialize(
        chunked_docs.select(
            "doc_id",
            monotonically_increasing_id().alias("row_no"),
            transform("chunks", lambda chunk: _chunk_id(chunk, id_bytes)).alias(
                "recipe"
            ),
            sha2(text_or_empty(), 256).alias("text_sha256"),
            text_hash().alias("text_hash"),
        )
    )
    row_key = struct("doc_id", "row_no")
    has_duplicates = count("*") > 1
    group_aggs = {
        "keeper": when(has_duplicates, F.max(row_key)),
        "copies": when(has_duplicates, count("*")),
    }
    canonical_key = coalesce("keeper", row_key)
    return with_group_aggregates(
        recipes, ["recipe"], salt_by_value("row_no"), group_aggs
    ).select(
        "doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (canonical_key["row_no"] == col("row_no")).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as ``kept``, with all their columns."""
    return filter_docs_by_verdict(docs, find_exact_duplicates(docs), col("kept"))
