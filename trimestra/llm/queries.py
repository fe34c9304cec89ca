"""Queries that run each operator on the full tables of a corpus, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2

from trimestra.llm.bpe import decode_tokens, encode_texts
from trimestra.llm.corpus import in_fold, read_corpus
from trimestra.llm.exact_dedup import find_exact_duplicates
from trimestra.llm.jaccard_join import find_similar_groups
from trimestra.llm.language_id import fit_profiles, identify_languages
from trimestra.llm.language_model import fit_on_encoded
from trimestra.llm.length_buckets import pack_into_batches
from trimestra.llm.lm_scoring import score_encoded
from trimestra.llm.main_text import extract_main_text
from trimestra.llm.quality_classifier import fit_knn_model, score_quality
from trimestra.llm.quality_rules import apply_quality_rules
from trimestra.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from trimestra.llm.vocabularies import read_ranked_pieces, resolve_tokenizer_path
from trimestra.llm.word_ids import encode_words, fit_vocabulary

BPE_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
MIN_QUALITY = 0.3

# Crawl policy rules as (host, path, verdict).
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    tokenizer_path = resolve_tokenizer_path(BPE_TOKENIZER, tokenizer_dir)
    encoded = encode_texts(read_corpus(spark, data_dir), tokenizer_path, packed=True)
    return decode_tokens(encoded, tokenizer_path).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6 of 7 folds."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(2, 7)
    vocabulary = fit_vocabulary(docs.filter(~held_out))
    encoded = encode_words(docs, vocabulary)
    model = fit_on_encoded(encoded.filter(~held_out), vocabulary)
    return score_encoded(encoded, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(vocabulary.unigrams.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by 90% Jaccard similarity on three-word shingles."""
    return find_similar_groups(read_corpus(spark, data_dir), width=3, percent=90).drop(
        "text_hash"
    )


def length_bucket_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the BPE-encoded documents into length-bucketed batches with a token budget."""
    tokenizer_path = resolve_tokenizer_path(BPE_TOKENIZER, tokenizer_dir)
    return pack_into_batches(
        encode_texts(read_corpus(spark, data_dir), tokenizer_path, packed=True)
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page as a single line."""
    articles = extract_main_text(read_corpus(spark, data_dir, "pages"), separator=" ")
    return articles.select("page_id", "url", "text", "n_chars")


def language_predictions(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with profiles trained on 4 of 5 folds."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(0, 5)
    vocabulary = read_ranked_pieces(
        resolve_tokenizer_path(MULTILINGUAL_VOCABULARY, tokenizer_dir)
    )
    return identify_languages(
        docs, fit_profiles(docs.filter(~held_out), vocabulary)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict under the crawl policy, and the matching rule."""
    verdicts = apply_url_rules(
        read_corpus(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and class with a model trained on 4 of 5 folds."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = read_corpus(spark, data_dir, "labels").withColumnRenamed(
        "quality", "label"
    )
    return score_quality(docs, fit_knn_model(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(read_corpus(spark, data_dir)).drop("text_hash")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and the results of threshold and outlier checks."""
    return apply_quality_rules(read_corpus(spark, data_dir))
