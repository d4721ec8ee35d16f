"""Column expressions for parsing URLs and extracting canonical and meta refresh links from HTML.

An *address* is a URL with the scheme and fragment removed and the host lowercased, such as
`example.com/en/page?id=7`.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    concat,
    greatest,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from ledgerloom.functions.text import trim_whitespace

# Tracking query parameters, which identify the traffic source and do not affect page content.
_TRACKING_PARAMETER = r"(?i)(?<=[?&])(?:utm_\w+|fbclid|gclid|msclkid)=[^&]*(?:&|\z)"

# Also match comments and scripts, so that tags inside them are skipped.
_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_TAG = (
    r"""(?is)\Alink(?=.*?\srel\s*=\s*["']?\s*canonical\b).*?\shref\s*=\s*["']?\s*"""
)
_REFRESH_TAG = (
    r"""(?is)\Ameta(?=.*?\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?\s*"""
)
_TARGET_URL = r"""([^"'\s]+)"""


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def address(url: Column) -> Column:
    """Return the part of a URL after the first `://` as an address, or null if it has no `://`."""
    authority = regexp_extract(url, r"://([^/?#]*)", 1)
    path_and_query = regexp_extract(url, r"://[^/?#]*([^#]*)", 1)
    return when(url.contains("://"), concat(lower_ascii(authority), path_and_query))


def host(page_address: Column) -> Column:
    """Return the host of an address, including any port, or an empty string for null."""
    return coalesce(regexp_extract(page_address, r"\A[^/?]*", 0), lit(""))


def path(page_address: Column) -> Column:
    """Return the path of an address, or an empty string for null."""
    return coalesce(regexp_extract(page_address, r"\A[^/?]*([^?]*)", 1), lit(""))


def get_domain_suffixes(page_address: Column) -> Column:
    """Return an array of the host and all its parent domains."""
    hostname = host(page_address)
    depths = sequence(lit(1), regexp_count(hostname, lit(r"\.")) + 1)
    return transform(
        depths,
        lambda depth: call_function("substring_index", hostname, lit("."), -depth),
    )


def canonicalize_url(page_address: Column) -> Column:
    """Normalize an address to the form that sites typically redirect to or declare as canonical.

    Strips a leading `www.` or `m.`, a default port, tracking parameters, an index file name and a
    trailing slash.
    """
    normalized = page_address
    for pattern, replacement in (
        (r"\A(?:www|m)\.(?=[^/?.]+\.)", ""),
        (r"\A([^/?]*):(?:80|443)(?=[/?]|\z)", "$1"),
        (_TRACKING_PARAMETER, ""),
        (r"[?&]\z", ""),
        (r"\A([^?]*?)/(?:index\.(?:html?|php))?(?=\?|\z)", "$1"),
    ):
        normalized = regexp_replace(normalized, pattern, replacement)
    return normalized


def extract_declared_links(html: Column) -> Column:
    """Extract canonical and meta refresh links as structs of unresolved `location` and `kind`."""

    def parse_link(tag: Column) -> Column:
        tag_patterns = (_CANONICAL_TAG, _REFRESH_TAG)
        matches = (
            regexp_extract(tag, pattern + _TARGET_URL, 1) for pattern in tag_patterns
        )
        return struct(
            replace(concat(*matches), lit("&amp;"), lit("&")).alias("location"),
            when(tag.ilike("link%"), "canonical").otherwise("refresh").alias("kind"),
        )

    links = transform(regexp_extract_all(html, lit(_TAG), 1), parse_link)
    return F.filter(links, lambda link: link.location != "")


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve `href` against the address `base`. Return null unless it is an HTTP(S) link."""
    link = substring_index(trim_whitespace(href), "#", 1)
    base_dir = regexp_replace(path(base), r"/[^/]*\z", "")
    target = (
        when(link.rlike(r"(?i)\Ahttps?://"), address(link))
        .when(link.startswith("//"), address(concat(lit(":"), link)))
        .when(link.startswith("/"), concat(host(base), link))
        .when(link.startswith("?"), concat(host(base), path(base), link))
        .when(
            ~link.rlike(r"\A(?:[\w+.-]+:|\z)"),
            concat(host(base), base_dir, lit("/"), link),
        )
    )
    return when(base.isNotNull(), _remove_dot_segments(target))


def _remove_dot_segments(target: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    host_and_path = regexp_replace(
        substring_index(target, "?", 1), r"(/\.\.?)\z", "$1/"
    )
    segments = aggregate(
        split(host_and_path, "/"), array().cast("array<string>"), apply_segment
    )
    return concat(array_join(segments, "/"), regexp_extract(target, r"(?s)\?.*", 0))
