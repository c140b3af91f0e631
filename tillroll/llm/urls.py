"""The parts of URLs, and the other addresses that a page declares for itself. All are built-in expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    when,
)

from tillroll.functions.logic import to_column

# Comments and scripts are matched only to be skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET_PATTERN = (
    r"""(?i)^\s*+[\d.]++\s*+[;,]\s*+(?:url\s*+=\s*+)?['"]?([^'"]*)"""
)


def ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased. Empty if nothing does."""
    return ascii_lower(_extract_or_empty(url, r"://([^/?#]*)"))


def extract_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``. Empty if nothing does."""
    return _extract_or_empty(url, r"://[^/?#]*([^?#]*)")


def normalise_url(url: Column | str) -> Column:
    """``://host/path?query``: what the spellings of one resource have in common. Null without a host."""
    host = extract_host(url)
    path = regexp_replace(extract_path(url), r"^\z", "/")
    return when(
        host != "",
        concat(lit("://"), host, path, _extract_or_empty(url, r"://[^?#]*([^#]*)")),
    )


def extract_canonical_and_refresh_urls(html: Column | str) -> Column:
    """The array of a page's canonical links and refresh redirects, as written."""

    def reference(tag: Column) -> Column:
        is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.rlike("(?i)^meta") & (
            lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        redirect = _extract_or_empty(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN
        )
        written = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, redirect
        )
        return replace(btrim(written, lit(" \t\r\n")), lit("&amp;"), lit("&"))

    tags = F.filter(
        regexp_extract_all(html, lit(_TAG_PATTERN), 1),
        lambda tag: tag.rlike("(?i)canonical|refresh"),
    )
    return F.filter(transform(tags, reference), lambda found: found != "")


def resolve_url(reference: Column | str, base: Column | str) -> Column:
    """The absolute URL that a reference means on the page at ``base``, as in RFC 3986, section 5.2."""
    reference = to_column(reference)
    path, rest = _extract_or_empty(reference, r"^([^?#]*)"), _extract_or_empty(
        reference, r"(?s)([?#].*)"
    )
    folder = regexp_replace(
        _extract_or_empty(extract_path(base), r"(?s)^(.*/)"), r"^\z", "/"
    )
    merged = (
        when(path == "", extract_path(base))
        .when(path.startswith("/"), path)
        .otherwise(concat(folder, path))
    )
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*+:"), reference)
        .when(
            reference.startswith("//"),
            concat(_extract_or_empty(base, r"^([^:]*:)"), reference),
        )
        .when(reference.rlike(r"^(#|\z)"), to_column(base))
        .otherwise(
            concat(
                _extract_or_empty(base, r"(?s)^(.*?://[^/?#]*)"),
                _remove_dot_segments(merged),
                rest,
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def step(so_far: Column, segment: Column) -> Column:
        parent = _extract_or_empty(so_far, r"(?s)^(.*)/")
        return (
            when(segment == "/..", parent)
            .when(segment == "/.", so_far)
            .otherwise(concat(so_far, segment))
        )

    segments = regexp_extract_all(
        regexp_replace(path, r"(/\.\.?)\z", "$1/"), lit("/[^/]*"), 0
    )
    return aggregate(segments, lit(""), step)


def _extract_attribute(tag: Column, name: str) -> Column:
    return _extract_or_empty(
        tag, rf"""(?i)\s{name}\s*+=\s*+["']?+((?<=")[^"]*|(?<=')[^']*|\S*)"""
    )


def _extract_or_empty(text: Column | str, pattern: str) -> Column:
    return coalesce(regexp_extract(text, pattern, 1), lit(""))
