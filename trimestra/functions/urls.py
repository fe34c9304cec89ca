"""Functions for parsing and resolving URLs and paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    when,
)

_SCHEME_PATTERN = "[A-Za-z][A-Za-z0-9+.-]*+:"
_ORIGIN_PATTERN = f"(?:{_SCHEME_PATTERN})?+(?://[^/?#]*+)?+"
_URL_PARTS_PATTERN = f"(?s)^({_ORIGIN_PATTERN})([^?#]*+)(.*)"


def base_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def dir_name(path: Column) -> Column:
    """Return the part of the path before the last slash, or an empty string if it has no slash."""
    return regexp_extract(path, "(?s)^(.*)/", 1)


def absolute_url(page: Column, href: Column) -> Column:
    """Resolve ``href`` against the base URL ``page`` (RFC 3986, section 5.2.2)."""

    def extract_from_base(pattern: str) -> Column:
        return regexp_extract(page, pattern, 0)

    prefix = (
        when(href.rlike(f"^{_SCHEME_PATTERN}"), "")
        .when(href.startswith("//"), extract_from_base(f"^{_SCHEME_PATTERN}"))
        .when(href.startswith("/"), extract_from_base(f"^{_ORIGIN_PATTERN}"))
        .when(href.startswith("?"), extract_from_base("^[^?#]*"))
        .when(href.startswith("#") | (href == ""), extract_from_base("^[^#]*"))
        .otherwise(
            concat(extract_from_base(f"^{_ORIGIN_PATTERN}(?:[^?#]*(?=/))?"), lit("/"))
        )
    )
    return concat(prefix, href)


def _resolve_path_segment(path: Column, segment: Column) -> Column:
    return (
        when(segment == "/..", dir_name(path))
        .when(segment == "/.", path)
        .otherwise(concat(path, segment))
    )


def without_dot_segments(url: Column) -> Column:
    """Resolve the ``./`` and ``../`` segments in a URL's path (RFC 3986, section 5.2.4)."""
    origin, path, suffix = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    # A path that ends in a dot segment refers to a directory, so add a trailing slash.
    path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    segments = regexp_extract_all(path, lit("/[^/]*+|[^/]++"), 0)
    resolved = concat(
        origin, aggregate(segments, lit(""), _resolve_path_segment), suffix
    )
    return when(url.contains("/."), resolved).otherwise(url)
