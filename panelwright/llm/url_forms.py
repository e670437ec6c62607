"""URL host and path canonicalisation, based on RFC 3986, section 6."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.llm.columns import let

# Matches a "%" that doesn't start an escape for a letter, a digit, one of -._~ or a non-ASCII byte.
_LITERAL_PERCENT = (
    r"(?i)%(?!2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e|[89a-f][0-9a-f])"
)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def canonical_host(authority: Column) -> Column:
    """Lowercase the host, decode unnecessary escapes, and strip userinfo, port and empty labels."""
    host = F.regexp_replace(F.substring_index(authority, "@", -1), r":[0-9]*+\z", "")
    return F.btrim(
        F.regexp_replace(lower_ascii(_percent_decode(host)), r"\.{2,}", "."), F.lit(".")
    )


def canonical_path(path: Column) -> Column:
    """Make the path absolute, decode unnecessary escapes, and resolve empty and dot segments."""

    def resolve_dots(decoded: Column) -> Column:
        return F.when(
            decoded.rlike(r"/\.\.?(?:/|\z)"), _remove_dot_segments(decoded)
        ).otherwise(decoded)

    return let(
        F.regexp_replace(F.concat(F.lit("/"), _percent_decode(path)), "/{2,}", "/"),
        resolve_dots,
    )


def _percent_decode(text: Column) -> Column:
    """Percent-decode text, except for characters such as `/` whose meaning changes when decoded."""
    escaped = F.replace(
        F.regexp_replace(text, _LITERAL_PERCENT, "%25"), F.lit("+"), F.lit("%2B")
    )
    return F.url_decode(escaped)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        last_segment_length = F.length(F.substring_index(acc, "/", -1))
        return (
            F.when(
                segment == "..", F.left(acc, F.length(acc) - last_segment_length - 1)
            )
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    terminated_path = F.regexp_replace(path, r"/\.\.?\z", "$0/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )
