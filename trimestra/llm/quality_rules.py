"""Quality rules in pure Spark SQL: fixed thresholds, then robust multivariate outlier detection.

A single shuffle-free pass reduces each text to a few counts; later stages read only those counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    to_json,
    when,
    xxhash64,
)

from trimestra.llm.robust_distance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from trimestra.llm.tables import broadcast_if_small, text_or_empty
from trimestra.storage import materialize

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"

# The feature vector. Each feature is scaled so that a difference of ``_NOISE_SCALE`` is negligible.
_FEATURE_EXPRS = [
    "log10(n_words) / 4",
    "ln(word_chars / n_words) / 2",
    "sqrt(n_symbols / n_words)",
    "sqrt(n_capitals / word_chars)",
    "asin(sqrt(n_dup_lines / n_lines)) / 4",
    "asin(sqrt(n_repeat_words / n_words)) / 3",
]
_NOISE_SCALE = 0.06


def _adjacent_duplicates_sql(sorted_array: str, key_template: str) -> str:
    """Build SQL that keeps the elements of ``sorted_array`` whose key equals an adjacent one's."""
    key, prev_key, next_key = map(
        key_template.format,
        ("item", f"get({sorted_array}, i - 1)", f"get({sorted_array}, i + 1)"),
    )
    return (
        f"filter({sorted_array}, (item, i) -> {key} = {next_key} OR {key} = {prev_key})"
    )


def _with_repeated_word_count(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of ``words`` covered by a repeated trigram.

    Trigrams are first sorted as integers, with a hash in the high bits and the position in the low
    bits. Only those that share a hash are then compared as strings.
    """
    trigram_hashes = (
        "transform(sequence(0, size(words) - 3), i ->"
        " (xxhash64(words[i], words[i + 1], words[i + 2]) << 31) | i)"
    )
    candidate_starts = f"transform({_adjacent_duplicates_sql('hashed', '({} >> 31)')}, h -> int(h & {2**31 - 1}))"
    candidate_trigrams = (
        f"transform({candidate_starts}, i ->"
        " struct(concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS phrase, i AS start))"
    )
    repeated_starts = f"{_adjacent_duplicates_sql('windows', '{}.phrase')}.start"
    newly_covered = (
        "transform(starts, (start, i) -> least(3, start - get(starts, i - 1)))"
    )
    covered_count = f"coalesce(aggregate({newly_covered}, 0, (a, b) -> a + b), 0)"
    return (
        docs.withColumn(
            "hashed", when(size("words") > 3, sort_array(expr(trigram_hashes)))
        )
        .withColumn("windows", sort_array(expr(candidate_trigrams)))
        .withColumn("starts", sort_array(expr(repeated_starts)))
        .withColumn("n_repeat_words", expr(covered_count))
    )


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, lang, source``, ``COUNT_COLUMNS``, ``n_lines`` and ``n_capitals``."""
    text = text_or_empty()
    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
        "lines"
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("n_repeat_words"),
        "n_lines": size("lines"),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    return _with_repeated_word_count(
        docs.select("doc_id", "lang", "source", "text", words, lines)
    ).select(
        "doc_id",
        "lang",
        "source",
        *(c.cast("bigint").alias(name) for name, c in counts.items()),
    )


def _peer_group_key(*columns: str) -> Column:
    return xxhash64(to_json(array(lit(""), *(col(c).cast("string") for c in columns))))


def apply_quality_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support_fraction: float = 0.6,
    false_positive_rate: float = 1e-6,
    min_peers: int = 30,
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``distance`` per row.

    A text fails the base rules if it is null, has no words or fewer than ``min_words``, or has more
    than ``max_repeat_percent`` of its words in repeated trigrams. Other texts are compared with the
    most concentrated ``support_fraction`` of their peer group: the passing texts with the same
    ``lang`` and ``source``, falling back to the language and then the whole corpus if there are
    fewer than ``min_peers``. A text is rejected if its Mahalanobis ``distance`` is above the cutoff
    that normally distributed data would exceed at ``false_positive_rate``.

    A null language or source forms its own group. Without enough peers the distance is null and
    the text is kept. Duplicate rows are all counted and get the same result, other columns are
    ignored, and empty input gives empty output.
    """
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < max(min_words, 1)) | too_repetitive
    vector = when(~base_failed, array(*map(expr, _FEATURE_EXPRS)))
    stats = materialize(
        compute_text_counts(docs).withColumns(
            {"base_failed": base_failed, "vector": vector}
        )
    )

    num_features = len(_FEATURE_EXPRS)
    group_keys = [
        _peer_group_key("lang", "source"),
        _peer_group_key("lang"),
        _peer_group_key(),
    ]
    points = stats.filter("NOT base_failed").select(
        explode(array(group_keys)), "vector"
    )
    estimates = fit_robust_covariance(
        points.toDF("group", "vector"),
        num_features,
        support_fraction,
        _NOISE_SCALE**2,
        min_peers,
    )

    fitted_groups = broadcast_if_small(estimates.select("group"))
    for name, group_key in zip(["own", "language"], group_keys):
        stats = stats.join(fitted_groups.toDF(name), col(name) == group_key, "left")
    stats = stats.withColumn("group", coalesce("own", "language", group_keys[-1]))
    cutoff = chi_square_quantile(1 - false_positive_rate, num_features) ** 0.5
    is_outlier = coalesce(col("distance") > cutoff, lit(False))
    return (
        stats.join(broadcast_if_small(estimates), "group", "left")
        .withColumn(
            "distance", F.round(sqrt(squared_mahalanobis_distance(num_features)), 6)
        )
        .withColumn("kept", ~col("base_failed") & ~is_outlier)
        .select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance")
    )
