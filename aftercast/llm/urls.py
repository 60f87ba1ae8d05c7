"""Column expressions for parsing, normalizing and resolving URLs, and for extracting alias URLs from HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER_PATTERN = "^(utm_[a-z]+|gclid|fbclid)="

# Also match comments and scripts so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL_LINK_PATTERN = (
    r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*\shref\s*=\s*["']?\s*([^"'\s]+)"""
)
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return translate(
        regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, fragment and tracking parameters, which do not identify the page. Null if there is no host."""
    parameters = split(regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    query = array_join(
        F.filter(parameters, lambda param: ~param.rlike(_TRACKING_PARAMETER_PATTERN)),
        "&",
    )
    host_and_path = concat(url_host(url), greatest(url_path(url), lit("/")))
    return when(
        url_host(url) != "", concat_ws("?", host_and_path, when(query != "", query))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, "/[^/]*$", "")
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat_ws("/", acc, segment))
        )

    segments = split(substr(regexp_replace(path, r"(/\.\.?)$", "$1/"), lit(2)), "/")
    return aggregate(segments, lit(""), apply_segment)


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against the ``base`` URL and return the absolute URL."""
    scheme = substring_index(base, "//", 1)
    base_path = greatest(url_path(base), lit("/"))
    path, query_and_fragment = (
        regexp_extract(link, "(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    merged_path = concat(regexp_extract(base_path, "(?s)^.*/", 0), path)
    full_path = (
        when(path == "", base_path)
        .when(path.startswith("/"), path)
        .otherwise(merged_path)
    )
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(scheme, link))
        .when(link.startswith("#"), base)
        .otherwise(
            concat(
                scheme,
                lit("//"),
                url_host(base),
                _remove_dot_segments(full_path),
                query_and_fragment,
            )
        )
    )


def extract_alias_urls(url: Column, html: Column) -> Column:
    """Extract the absolute target URLs of a page's ``<link rel=canonical>`` and ``<meta http-equiv=refresh>`` tags."""

    def extract_target(tag: Column) -> Column:
        raw_target = concat(
            regexp_extract(tag, _CANONICAL_LINK_PATTERN, 1),
            regexp_extract(tag, _META_REFRESH_PATTERN, 1),
        )
        return replace(raw_target, lit("&amp;"), lit("&"))

    targets = array_remove(
        transform(regexp_extract_all(html, lit(_TAG_PATTERN), 1), extract_target), ""
    )
    return transform(targets, lambda link: resolve_url(url, link))
