"""Corpus pipeline: quality and language filters, exact and near deduplication, batch packing.

Every stage takes a session, the previous stage's output, and the corpus directory. All but the
last return a subset of the input documents with the schema unchanged. Duplicate rows pass both
filters and are then deduplicated, nulls in columns other than ``text`` never cause a row to be
dropped, and empty input yields no batches. Tokenizer files are read from ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from trimestra.llm.bpe import encode_texts
from trimestra.llm.corpus import read_corpus
from trimestra.llm.exact_dedup import drop_exact_duplicates
from trimestra.llm.jaccard_join import drop_near_duplicates
from trimestra.llm.language_id import fit_profiles, identify_languages
from trimestra.llm.length_buckets import pack_into_batches
from trimestra.llm.quality_classifier import fit_knn_model, score_quality
from trimestra.llm.queries import BPE_TOKENIZER, MIN_QUALITY, MULTILINGUAL_VOCABULARY
from trimestra.llm.vocabularies import read_ranked_pieces, resolve_tokenizer_path
from trimestra.storage import drop_scratch_table, scratch_scope

MIN_LANGUAGE_SCORE = 0.5


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct of all columns, so scores cannot overwrite any of them."""
    return docs.select("text", struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with no words or a low score from a k-NN model fit on the labelled documents."""
    labels_df = read_corpus(spark, sf_dir, "labels").withColumnRenamed(
        "quality", "label"
    )
    scored_df = score_quality(
        _wrap_rows_in_struct(docs), fit_knn_model(read_corpus(spark, sf_dir), labels_df)
    )
    return scored_df.filter(col("quality_score") >= MIN_QUALITY).select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with no letters or no confident match to one of the labelled languages.

    If no document has a ``lang``, no profiles can be fit and the input is returned unfiltered.
    """
    profiles = fit_profiles(
        docs, read_ranked_pieces(resolve_tokenizer_path(MULTILINGUAL_VOCABULARY))
    )
    if not profiles.names:
        return docs
    predictions_df = identify_languages(_wrap_rows_in_struct(docs), profiles)
    return predictions_df.filter(col("lang_score") >= MIN_LANGUAGE_SCORE).select(
        "row.*"
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, percent=80)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode the documents and pack them into batches: one row per sequence, with its slot."""
    return pack_into_batches(
        encode_texts(docs, resolve_tokenizer_path(BPE_TOKENIZER), packed=True)
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output in shared storage.

    Once an output is written, the previous output and the stage's scratch tables are dropped, so
    shared storage never holds more than two versions of the corpus.
    """
    docs = source_df = read_corpus(spark, sf_dir)
    for _name, stage in STAGES:
        with scratch_scope(spark) as materialize:
            previous_df, docs = docs, materialize(stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            drop_scratch_table(previous_df)
    return docs
