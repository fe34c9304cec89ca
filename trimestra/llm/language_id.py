"""Language identification with unigram models that marginalize over all segmentations.

All languages share one public subword vocabulary, and each has its own piece probabilities. Instead
of committing to one tokenization, the forward algorithm sums over every segmentation of a text, so
each language is scored on the pieces that fit it best. A uniform background model represents all
other languages.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trimestra.llm import blocks
from trimestra.llm.piece_lattice import Lattice, PieceTrie, build_piece_trie
from trimestra.storage import materialized

UNDETERMINED = "und"
# The broadcast model stores one value per (language, piece), so the number of labels is capped.
MAX_LANGUAGES = 1024

# Probability mass distributed uniformly, so that no text has zero probability in any language.
_SMOOTHING = 0.01
_LATTICE_BYTES = 256 << 10
_MAX_SCORES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """A log prior and a row of piece log probabilities for each language in ``names``."""

    names: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    trie: PieceTrie


def _uniform_log_probabilities(num_languages: int, num_pieces: int) -> np.ndarray:
    return np.full((num_languages, num_pieces), -np.log(num_pieces), np.float32)


def _split_normalized_words(texts: pa.Array) -> blocks.TokenizedBlock:
    """Split texts into words, each normalized to a space plus its lowercase letters, or empty."""
    words = blocks.split_words(blocks.sanitize_utf8(texts))
    lowered = pc.utf8_lower(words.distinct)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowered))
    letters = pc.replace_substring_regex(
        lowered.filter(has_non_alpha), r"[^\pL\pM]\PL*", " "
    )
    letters = pc.if_else(
        pc.match_substring_regex(letters, r"\pL"), pc.utf8_trim(letters, " "), ""
    )
    cleaned = pc.replace_with_mask(lowered, has_non_alpha, letters).dictionary_encode()
    prefixed = pc.binary_replace_slice(cleaned.dictionary, 0, 0, " ")
    distinct = pc.if_else(pc.equal(prefixed, " "), "", prefixed)
    return words._replace(
        distinct=distinct, codes=cleaned.indices.to_numpy()[words.codes]
    )


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for lang in pc.unique(batch["lang"]):
        yield lang.as_py(), batch.filter(pc.equal(batch["lang"], lang))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, docs in _split_by_language(batch):
            for block in blocks.iter_row_blocks([docs]):
                words = _split_normalized_words(block["text"])
                langs = pa.repeat(lang, len(words.distinct))
                counts = np.bincount(words.codes)
                yield pa.record_batch(
                    {"lang": langs, "word": words.distinct, "count": counts}
                )


def _run_em_step(word_counts: DataFrame, profiles: LanguageProfiles) -> np.ndarray:
    """Run one expectation-maximization (EM) step over the word counts of all languages."""
    names = profiles.names
    shape = profiles.log_probabilities.shape
    model = word_counts.sparkSession.sparkContext.broadcast(
        (profiles.trie, profiles.log_probabilities)
    )

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, log_probabilities = model.value
        totals: dict[int, np.ndarray] = {}
        for block in blocks.iter_row_blocks(batches, "word", _LATTICE_BYTES):
            for lang, rows in _split_by_language(block):
                lang_idx = names.index(lang)
                counts = rows["count"].to_numpy()
                expected = Lattice(rows["word"], trie).expected_counts(
                    log_probabilities[lang_idx], counts
                )
                totals[lang_idx] = totals.get(lang_idx, 0) + expected
        for lang_idx, expected in totals.items():
            piece_ids = np.flatnonzero(expected)
            yield pa.record_batch(
                {"cell": lang_idx * shape[1] + piece_ids, "used": expected[piece_ids]}
            )

    partial_counts = blocks.map_batches(
        word_counts, run_e_step, "cell bigint, used double"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("used").alias("used")).toArrow()
    )
    model.destroy()
    expected = np.zeros(shape)
    expected.flat[total_counts["cell"].to_numpy()] = total_counts["used"].to_numpy()
    probabilities = expected / np.maximum(expected.sum(axis=1, keepdims=True), 1)
    return np.log((1 - _SMOOTHING) * probabilities + _SMOOTHING / shape[1]).astype(
        np.float32
    )


def fit_profiles(
    docs: DataFrame, vocabulary: Sequence[bytes], steps: int = 3
) -> LanguageProfiles:
    """Fit profiles on the full ``text`` of rows with a non-null ``lang``, including duplicates.

    The texts are scanned once to compute word counts per language. The ``steps`` EM iterations
    start from a uniform distribution and read only those counts.
    """
    labelled = docs.select(col("lang").cast("string"), "text").dropna(subset="lang")
    doc_counts = sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    names = [name for name, _ in doc_counts]
    log_priors = np.log([count for _, count in doc_counts])
    trie, num_pieces = build_piece_trie(vocabulary)
    profiles = LanguageProfiles(
        names, log_priors, _uniform_log_probabilities(len(names), num_pieces), trie
    )

    partial_counts = blocks.map_batches(
        labelled, _count_words, "lang string, word string, count bigint"
    )
    counts = partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    with materialized(
        docs.sparkSession, counts.sortWithinPartitions("lang")
    ) as word_counts:
        for _ in range(steps):
            profiles = LanguageProfiles(
                names, log_priors, _run_em_step(word_counts, profiles), trie
            )
    return profiles


def _text_log_likelihoods(
    words: blocks.TokenizedBlock, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Return a log-likelihood matrix with one row per language and one column per text."""
    lengths = blocks.value_lengths(words.distinct)
    totals = []
    for lang_slice in blocks.slice_by_size(
        np.full(len(log_probabilities), len(lengths)), _MAX_SCORES_PER_BATCH
    ):
        lang_log_probs = log_probabilities[lang_slice]
        word_scores = np.zeros((len(lang_log_probs), len(lengths)))
        for span in blocks.slice_by_size(lengths, _LATTICE_BYTES):
            word_scores[:, span] = list(
                map(Lattice(words.distinct[span], trie).log_likelihoods, lang_log_probs)
            )
        totals += [
            np.bincount(words.owners, w[words.codes], len(words.counts))
            for w in word_scores
        ]
    return np.array(totals)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the most likely language of each full ``text`` as ``lang_pred``, with its ``lang_score``.

    The score is the posterior probability of that language, and is near 0 for a text in an unseen
    language. Ties resolve to the first name. Texts that are null or contain no letters get ``und``
    and 0, as do all texts if ``profiles`` has no languages. Duplicate rows are preserved, empty
    input gives empty output, and existing output columns are overwritten. No shuffle is required.
    """
    if not profiles.names:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED), "lang_score": lit(0.0)}
        )
    # Append the background model for all other languages, with the prior of a single document.
    names = pa.array(profiles.names)
    log_priors = np.append(profiles.log_priors, 0)
    fitted = profiles.log_probabilities
    log_probabilities = np.vstack(
        [fitted, _uniform_log_probabilities(1, fitted.shape[1])]
    )
    model = docs.sparkSession.sparkContext.broadcast((profiles.trie, log_probabilities))

    def predict(texts: pa.Array):
        words = _split_normalized_words(texts)
        log_joint = _text_log_likelihoods(words, *model.value) + log_priors[:, None]
        odds = np.exp(log_joint - log_joint.max(axis=0))
        posterior = odds[:-1].max(axis=0) / odds.sum(axis=0)
        word_lengths = blocks.value_lengths(words.distinct)[words.codes]
        has_letter = np.bincount(words.owners, word_lengths, len(texts)) > 0
        predictions = names.take(log_joint[:-1].argmax(axis=0))
        return pc.if_else(has_letter, predictions, UNDETERMINED), posterior * has_letter

    output_schema = "lang_pred string, lang_score double"
    return blocks.with_computed_columns(docs, "text", output_schema, predict)
