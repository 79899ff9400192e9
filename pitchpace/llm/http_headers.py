"""Column expressions for URLs and for the header blocks of WARC records and HTTP messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    btrim,
    char,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    size,
    sort_array,
    split,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
)

from pitchpace.functions.sql import let

# Headers that a 304 response must not update (RFC 9111, section 3.2): those that describe the
# stored body, and hop-by-hop headers.
FIXED_FIELDS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

# Tracking query parameters, which do not affect the returned content.
_TRACKING_PARAMETER = r"^(utm_[a-z]+|gclid|fbclid)(=|$)"

_ORIGIN = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*"
_ESCAPE = "%[0-9A-Fa-f]{2}"


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is empty.

    Lowercases the scheme and host and sorts the query parameters. Removes angle brackets,
    credentials, default ports, the fragment and tracking parameters. An empty path becomes a slash.
    Percent-encoding and dot segments are normalized per RFC 3986, section 6.2.2.
    """

    def canonicalize(cleaned_url: Column) -> Column:
        origin = regexp_replace(
            lower(regexp_extract(cleaned_url, _ORIGIN, 0)), "//.*@", "//"
        )
        origin = regexp_replace(origin, r"^(?:(http:.*):80|(https:.*):443)$", "$1$2")
        path = regexp_extract(cleaned_url, f"(?:{_ORIGIN})?([^?#]*)", 1)
        path = when((path == "") & (origin != ""), "/").otherwise(
            let(path, _remove_dot_segments)
        )
        parameters = split(regexp_extract(cleaned_url, r"^[^?#]*\?([^#]*)", 1), "&")
        parameters = F.filter(
            parameters, lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER)
        )
        query = array_join(sort_array(parameters), "&")
        return regexp_substr(concat(origin, path, lit("?"), query), lit(r"(?s)^.*[^?]"))

    return let(let(btrim(url, lit("<> \t")), _normalize_percent_encoding), canonicalize)


def get_header(headers: Column, name: str) -> Column:
    """Return a header's first value, or null if it is missing or empty. Names are case-insensitive."""
    pattern = rf"\n(?i:{name}):(?:[ \t]|\r?\n[ \t])*+([^\r\n]*[^\s])"
    return get(regexp_extract_all(headers, lit(pattern), 1), 0)


def get_status_code(headers: Column) -> Column:
    return regexp_extract(headers, r"^HTTP/\S+ +(\d{3})\b", 1).try_cast("int")


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Append the updatable fields of ``new_headers``, dropping stored fields with the same name."""
    hop_by_hop = split(
        lower(coalesce(get_header(new_headers, "connection"), lit(""))), r"\s*,\s*"
    )
    updates = _fields_except(new_headers, concat(lit(list(FIXED_FIELDS)), hop_by_hop))
    status_line = regexp_extract(stored_headers, r"^[^\r\n]*", 0)

    def apply_updates(updates: Column) -> Column:
        unchanged = _fields_except(stored_headers, transform(updates, _header_name))
        return concat_ws("\r\n", status_line, unchanged, updates)

    return let(updates, apply_updates)


def _normalize_percent_encoding(url: Column) -> Column:
    """Decode unreserved characters and uppercase the hex digits of all other escapes."""

    def normalize_escape(part: Column) -> Column:
        hex_digits = upper(substring(part, 2, 2))
        character = char(conv(hex_digits, 16, 10).try_cast("int"))
        escape = concat(lit("%"), hex_digits)
        normalized = when(character.rlike("[A-Za-z0-9._~-]"), character).otherwise(
            escape
        )
        rest = substr(part, lit(4))
        return when(part.rlike(f"^{_ESCAPE}"), concat(normalized, rest)).otherwise(part)

    parts = transform(split(url, f"(?={_ESCAPE})"), normalize_escape)
    return when(url.contains("%"), array_join(parts, "")).otherwise(url)


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        child = array_append(acc, segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    segments = split(substr(regexp_replace(path, r"/\.\.?\z", "$0/"), lit(2)), "/")
    resolved = aggregate(
        segments, array(lit("")).cast("array<string>"), resolve_segment
    )
    has_dots = path.startswith("/") & path.contains("/.")
    return when(has_dots, array_join(resolved, "/")).otherwise(path)


def _fields_except(headers: Column, excluded: Column) -> Column:
    """Return the non-excluded fields after the start line, each with its folded continuation lines."""
    pattern = r"\n([^\s:]+:[^\r\n]*(?:\r?\n[ \t][^\r\n]*)*+)"
    lines = regexp_extract_all(coalesce(headers, lit("")), lit(pattern), 1)
    return let(
        excluded,
        lambda names: F.filter(
            lines, lambda line: ~array_contains(names, _header_name(line))
        ),
    )


def _header_name(line: Column) -> Column:
    return lower(substring_index(line, ":", 1))
