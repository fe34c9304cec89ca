"""URL allowlist and blocklist filtering by host and path, using only Spark SQL functions.

Each URL is expanded into candidate rule keys, which are looked up in a Bloom filter cascade built
over the keys of all pages. The lookup is exact, and pages are never joined or shuffled.
"""

import json
import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from trimestra.llm.bloom_cascade import build_cascade

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of ``(host, path, verdict)`` rules."""
    rules_json = json.dumps(
        [dict(zip(("host", "path", "verdict"), rule)) for rule in rules]
    )
    rows = from_json(
        lit(rules_json), "array<struct<host string, path string, verdict string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rows))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Validate rules and return ``key``, ``verdict`` and ``shape`` (label count, path length)."""
    rules = rules.dropna(subset=["host", "verdict"])
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK) & host.rlike("^[^/]+$") & ~path.rlike("^[^/]")
    )
    if (
        invalid_rule := rules.filter(~is_valid)
        .select("host", "path", "verdict")
        .first()
    ):
        raise ValueError(
            f"a rule needs a host, a path from '/' and a known verdict: {invalid_rule}"
        )
    shape = struct(
        size(split(host, r"\.")).alias("labels"), length(path).alias("length")
    )
    return rules.select(
        concat(host, path).alias("key"), "verdict", shape.alias("shape")
    )


def _candidate_join_keys(rules: DataFrame) -> Column:
    """Return a URL's candidate keys: a host suffix plus path prefix per distinct rule shape."""
    shapes_json = rules.agg(to_json(sort_array(collect_set("shape")))).first()[0]

    def build_key(shape: Column) -> Column:
        suffix = call_function(
            "substring_index", col("host"), lit("."), -shape["labels"]
        )
        return concat(suffix, left("path", shape["length"]))

    return transform(
        from_json(lit(shapes_json), "array<struct<labels int, length int>>"), build_key
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the page's path. The longest match takes precedence. Ties, including a
    rule listed with both verdicts, resolve to block and then to the lexicographically last key. If
    no rule matches, ``rule`` is null and the verdict is ``default``.

    Host matching is ASCII case-insensitive. A null URL, or one without ``://``, has an empty host
    and path. Rules with a null host or verdict are ignored, and a rule without a path matches every
    path. Duplicate rows are preserved, empty input gives empty output, and existing columns with
    the output names are overwritten. ``pages`` must not change before the result is evaluated,
    because the lookup is exact only for the keys it was built from.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _URL_PATTERN, n) for n in (1, 2)
    )
    pages = pages.withColumns({"host": _ascii_lower(host), "path": path})
    rules = _build_rule_keys(rules)
    candidate_keys = _candidate_join_keys(rules)
    rule_cascade = build_cascade(
        rules, pages.select(explode(candidate_keys).alias("key"))
    )
    block_cascade = build_cascade(rules.filter(col("verdict") == BLOCK), rules)

    def rule_priority(key: Column) -> Column:
        is_blocked = block_cascade.contains(key).alias("blocks")
        return struct(length(key).alias("length"), is_blocked, key.alias("key"))

    best_match = array_max(
        transform(F.filter(candidate_keys, rule_cascade.contains), rule_priority)
    )
    is_blocked = col("rule.blocks")
    verdict = when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    return pages.withColumn("rule", best_match).withColumns(
        {"rule": col("rule.key"), "verdict": verdict}
    )
