"""A k-nearest-neighbours (kNN) classifier for document quality.

Texts are converted to TF-IDF vectors and reduced with latent semantic analysis (LSA). The labelled
vectors are broadcast, and each batch of documents is compared against all of them.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from trimestra.llm import blocks

# Each word yields three features: the word, its shape, and the distance to its previous occurrence.
_WORD_TERMS = 512
_SHAPE_TERMS = 224
_GAP_TERMS = 32
_NUM_FEATURES = _WORD_TERMS + _SHAPE_TERMS + _GAP_TERMS
_WORD_SHAPE_PATTERNS = ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\pM]+", "a"), (r"\pN+", "0"))

_DOC_BATCH_SIZE = 256
_EXAMPLE_SCHEMA = "doc_id bigint, label double, weights binary"


@dataclass(frozen=True)
class KnnModel:
    """The LSA projection matrix, plus the training examples' unit-length embeddings and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's shape, such as ``Aa.`` for "Text." or ``A!!`` for "NOW!!"."""
    is_lower_alpha = pc.and_(pc.utf8_is_alpha(words), pc.utf8_is_lower(words))
    encoded = pc.if_else(is_lower_alpha, "a", words).dictionary_encode()
    shapes = encoded.dictionary
    for pattern, replacement in _WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    return blocks.hash_strings(shapes)[encoded.indices.to_numpy()]


def _bucket_repeat_distances(words: blocks.TokenizedBlock) -> np.ndarray:
    """Return the bit length of each word's distance to its previous occurrence, or 0 if none."""
    sorted_keys = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    )
    codes = sorted_keys >> 32
    positions = sorted_keys & 0xFFFFFFFF
    is_repeat = (np.diff(codes) == 0) & (np.diff(words.owners[positions]) == 0)
    buckets = np.zeros(len(positions), np.int64)
    buckets[positions[1:]] = np.frexp(np.diff(positions) * is_repeat)[1]
    return buckets


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return a matrix of square-rooted term counts, with one row per text."""
    words = blocks.split_words(blocks.sanitize_utf8(texts))
    word_features = blocks.hash_strings(pc.utf8_lower(words.distinct)) % _WORD_TERMS
    shape_features = _WORD_TERMS + _hash_word_shapes(words.distinct) % _SHAPE_TERMS
    terms = [
        features.astype(np.int64)[words.codes]
        for features in (word_features, shape_features)
    ]
    terms.append(_NUM_FEATURES - _GAP_TERMS + _bucket_repeat_distances(words))
    matrix_size = len(texts) * _NUM_FEATURES
    row_offsets = words.owners * _NUM_FEATURES
    counts = sum(
        np.bincount(row_offsets + term, minlength=matrix_size) for term in terms
    )
    return np.sqrt(counts.reshape(-1, _NUM_FEATURES), dtype=np.float32)


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _vectorize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks.iter_row_blocks(batches):
        weights = [row.tobytes() for row in compute_term_weights(block["text"])]
        yield block.drop_columns("text").append_column("weights", pa.array(weights))


def fit_knn_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 64
) -> KnnModel:
    """Fit a kNN model on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    At most ``max_examples`` are sampled by id hash, which bounds the data collected and broadcast.
    Other labels, null ids and texts without words are ignored. For duplicate ids, the labels are
    averaged and the lexicographically smallest text is used.
    """
    valid_labels = labels.select("doc_id", col("label").cast("double")).filter(
        "label IN (0, 1)"
    )
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = (
        labelled_docs.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("doc_id", col("doc_id").cast("bigint"))
        .transform(blocks.map_batches, _vectorize_examples, _EXAMPLE_SCHEMA)
        .toArrow()
        .sort_by("doc_id")
    )
    weights = blocks.concat_bytes(examples["weights"].combine_chunks()).view(np.float32)
    weights = weights.reshape(-1, _NUM_FEATURES)
    has_words = weights.any(axis=1)
    weights = weights[has_words]
    idf = 1 + np.log(
        (1 + len(weights)) / (1 + (weights > 0).sum(axis=0)), dtype=np.float32
    )
    tfidf = _l2_normalize_rows(weights * idf)
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = idf[:, None] * eigenvectors[:, eigenvalues > 1e-4][:, -dimensions:]
    example_labels = examples["label"].to_numpy()[has_words]
    return KnnModel(
        projection, _l2_normalize_rows(weights @ projection), example_labels
    )


def score_quality(
    docs: DataFrame, model: KnnModel, neighbours: int = 10, temperature: float = 0.05
) -> DataFrame:
    """Add ``quality_score`` in [0, 1]: the weighted mean label of the ``text``'s nearest examples.

    The nearest ``neighbours`` examples, including ties at the cutoff, are weighted by
    ``exp(cosine / temperature)``. Null texts and texts without words score 0; if the model has no
    examples, all others score 0.5. Texts are not truncated, duplicate rows are preserved, empty
    input gives empty output, and an existing ``quality_score`` is replaced. No shuffle is needed.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(astuple(model))

    def predict_batch(weights: np.ndarray) -> np.ndarray:
        projection, vectors, labels = broadcast_model.value
        if not len(labels):
            return np.full(len(weights), 0.5)
        cosines = _l2_normalize_rows(weights @ projection) @ vectors.T
        kth = max(len(labels) - neighbours, 0)
        is_neighbour = cosines >= np.partition(cosines, kth, axis=1)[:, [kth]]
        doc_idx, example_idx = np.divmod(np.flatnonzero(is_neighbour), len(labels))
        vote_weights = np.exp(
            (cosines[doc_idx, example_idx] - cosines.max(axis=1)[doc_idx]).astype(float)
            / temperature
        )
        return np.bincount(doc_idx, vote_weights * labels[example_idx]) / np.bincount(
            doc_idx, vote_weights
        )

    def score_texts(texts: pa.Array):
        weights = compute_term_weights(texts)
        batch_starts = range(0, len(weights), _DOC_BATCH_SIZE)
        scores = np.concatenate(
            [predict_batch(weights[i : i + _DOC_BATCH_SIZE]) for i in batch_starts]
        )
        return [scores * weights.any(axis=1)]

    return blocks.with_computed_columns(
        docs, "text", "quality_score double", score_texts
    )
