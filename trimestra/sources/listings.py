"""Parse stored directory listings: a site's root links to year folders, which link to archives."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    desc,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    transform,
    when,
)

from trimestra.functions.urls import absolute_url, without_dot_segments

# Patterns for the hrefs of year folders and archives.
YEAR_LINK_PATTERN = "^20[0-9]{2}"
ARCHIVE_LINK_PATTERN = r"(?i:\.zip)\z"

_ATTRIBUTE_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE_PATTERN = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE_PATTERN})?+"
_HREF_PATTERN = r"href(?![^\s/>=])"
_TAG_END_PATTERN = rf"(?:[\s/]++|{_ATTRIBUTE_PATTERN})*+"
# Comments, scripts and other tags are consumed whole so that their contents never match as links.
# Only anchors populate the capture group, with the href value and any surrounding quotes.
_MARKUP_PATTERN = "(?is)" + "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        r"<script(?=[\s/>]).*?(?:</script|\z)",
        r"<style(?=[\s/>]).*?(?:</style|\z)",
        rf"<a(?=[\s/])(?:[\s/]++|(?!{_HREF_PATTERN}){_ATTRIBUTE_PATTERN})*+{_HREF_PATTERN}\s*+=\s*+({_ATTRIBUTE_VALUE_PATTERN}){_TAG_END_PATTERN}>",
        rf"<[a-z][^\s/>]*+{_TAG_END_PATTERN}",
    ]
)


def _extract_hrefs(pattern: str) -> Column:
    """Extract a page's unresolved href values that match ``pattern``, in document order."""
    quoted_hrefs = array_remove(regexp_extract_all("html", lit(_MARKUP_PATTERN), 1), "")
    hrefs = transform(
        quoted_hrefs, lambda href: regexp_replace(href, r"(?s)^([\"'])(.*)\1\z", "$2")
    )
    return F.filter(hrefs, lambda href: href.rlike(pattern))


def _resolve_hrefs(hrefs: Column) -> Column:
    """Resolve ``hrefs`` to absolute URLs against the page's URL."""
    absolute_urls = transform(hrefs, lambda href: absolute_url(col("url"), href))
    return transform(absolute_urls, without_dot_segments)


def extract_links(pages: DataFrame, pattern: str) -> DataFrame:
    """Return one row per href matching ``pattern``, with its page position and resolved URL."""
    return (
        pages.select("url", _extract_hrefs(pattern).alias("href"))
        .withColumn("target_url", _resolve_hrefs(col("href")))
        .selectExpr("url", "posexplode(arrays_zip(href, target_url)) AS (place, link)")
        .selectExpr("url", "place + 1 AS link_no", "link.*")
    )


def extract_filing_links(pages: DataFrame) -> DataFrame:
    """Return the links to archives and year folders, classified by ``link_kind``."""
    link_kind = when(col("href").rlike(ARCHIVE_LINK_PATTERN), "archive").otherwise(
        "year"
    )
    return extract_links(pages, f"{YEAR_LINK_PATTERN}|{ARCHIVE_LINK_PATTERN}").select(
        "url", "link_no", "href", link_kind.alias("link_kind"), "target_url"
    )


def get_latest_archives(pages: DataFrame, count: int = 3) -> DataFrame:
    """Return the latest ``count`` archives for each site.

    Archives are ranked by year href, then by URL, both in descending lexicographic order. Only a
    page's top ``count`` archives can rank in the site's top ``count``, so there are at most that
    many candidates per link on the root page.
    """
    root_pages = pages.filter(col("url") == col("site_url"))
    year_links = extract_links(root_pages, YEAR_LINK_PATTERN).selectExpr(
        "url AS site_url", "href AS year_href", "target_url AS url"
    )
    sorted_urls = sort_array(
        array_distinct(_resolve_hrefs(_extract_hrefs(ARCHIVE_LINK_PATTERN))), asc=False
    )
    archives = pages.select(
        "url", explode(F.slice(sorted_urls, 1, count)).alias("archive_url")
    )
    site_window = Window.partitionBy("site_url").orderBy(
        desc("year_href"), desc("archive_url")
    )
    return (
        year_links.join(archives, "url")
        .repartition("site_url")
        .groupBy("site_url", "archive_url")
        .agg(F.max("year_href").alias("year_href"))
        .withColumn("pick_no", row_number().over(site_window))
        .filter(col("pick_no") <= count)
        .select("site_url", "pick_no", "year_href", "archive_url")
    )
