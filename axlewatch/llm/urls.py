"""Column expressions for parsing URLs and extracting the aliases a page declares."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

from axlewatch.llm.text import ascii_lower

# Also match comments and scripts so that tags inside them are skipped.
_LINK_OR_META_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def _extract_url_part(url: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(url, pattern, 1), lit(""))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return ascii_lower(_extract_url_part(url, r"://([^/?#]*)"))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Both host and path are empty if the URL is null or has no ``://``.
    """
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def url_without_scheme(url: Column) -> Column:
    """Return host, path and query as a scheme-independent page key, or null if there is no host."""
    path = coalesce(nullif(url_path(url), lit("")), lit("/"))
    return concat(
        nullif(extract_host(url), lit("")),
        path,
        _extract_url_part(url, r"://[^?#]*([^#]*)"),
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL."""
    link_path = _extract_url_part(link, r"^([^?#]*)")
    base_dir = regexp_replace(url_path(base), r"/[^/]*\z", "")
    path = (
        when(link_path == "", url_path(base))
        .when(link.startswith("/"), link_path)
        .otherwise(concat(base_dir, lit("/"), link_path))
    )
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(
            link.startswith("//"), concat(_extract_url_part(base, r"^([^:]*:)"), link)
        )
        .when(
            (link == "") | link.startswith("#"),
            concat(_extract_url_part(base, "^([^#]*)"), link),
        )
        .otherwise(
            concat(
                _extract_url_part(base, r"(?s)^(.*?://[^/?#]*)"),
                _remove_dot_segments(path),
                _extract_url_part(link, r"(?s)^[^?#]*(.*)"),
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", F.slice(acc, 1, greatest(size(acc) - 1, lit(1))))
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = _extract_url_part(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""")
    unquoted = btrim(value, lit("\"' \t\r\n"))
    return replace(unquoted, lit("&amp;"), lit("&"))


def extract_canonical_and_refresh_links(pages: DataFrame) -> DataFrame:
    """Return ``source`` and ``target`` URLs of each canonical link and meta refresh in ``html``."""
    tag = col("tag")
    is_canonical = tag.rlike(r"""(?is)^link.*\srel\s*=\s*["']?\s*canonical\b""")
    is_refresh = tag.rlike(r"""(?is)^meta.*\shttp-equiv\s*=\s*["']?\s*refresh\b""")
    refresh_url = _extract_url_part(
        _extract_attribute(tag, "content"), r"""(?is)[;,]\s*(?:url\s*=\s*)?["']?(.*)"""
    )
    link = when(is_canonical, _extract_attribute(tag, "href")).otherwise(refresh_url)
    return (
        pages.select(
            "url", explode(regexp_extract_all("html", lit(_LINK_OR_META_PATTERN), 1))
        )
        .toDF("source", "tag")
        .filter(is_canonical | is_refresh)
        .select("source", link.alias("link"))
        .filter(col("link") != "")
        .select("source", resolve_url(col("source"), col("link")).alias("target"))
    )
