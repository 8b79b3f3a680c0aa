"""Column functions for hosts and request targets.

All are built-in Spark expressions, so they stay inside whole-stage codegen and
never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_BLANKS = " \t\n\r\x0b\x0c"  # ASCII white space trimmed from hosts


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Host without its port: a bracketed IPv6 literal through its first "]" (all of
# it if unclosed), otherwise the text before the first ":".
_HOST_PART = r"^(\[[^\]]*\]?|[^:]*)"


def strip_port(host: Column | str) -> Column:
    """Remove a port from a raw host value.

    A bracketed IPv6 literal keeps everything through its first ``]``; any other
    value keeps the text before its first ``:``.  No trimming or case change;
    null stays null.  Applying it twice gives the same result as once.
    """
    return F.regexp_extract(_c(host), _HOST_PART, 1)


def clean_host(host: Column | str) -> Column:
    """Canonical host: trimmed, ASCII lower case, port removed, one trailing dot dropped.

    Empty results become null so callers can drop them with a null filter.
    Each step uses the previous one once, so the expression stays linear in size.
    """
    h = F.translate(F.trim(_c(host), F.lit(_BLANKS)), _UPPER, _LOWER)
    h = F.regexp_replace(strip_port(h), r"\.\z", "")
    return F.nullif(h, F.lit(""))


def url_path(url: Column | str) -> Column:
    """The path part of a request target.

    An absolute ``http(s)://`` form (any case) loses its scheme and authority,
    keeping the ``/`` that follows; everything from the first ``#`` is cut.
    """
    u = _c(url)
    absolute = F.lower(F.substring(u, 1, 4)) == "http"
    p = F.when(absolute, F.regexp_replace(u, r"(?i)^https?://[^/]*", "")).otherwise(u)
    return F.substring_index(p, "#", 1)


def split_path(path: Column | str) -> Column:
    """Split a path into segments.

    Splits on ``/``, drops empty pieces, then cuts each remaining piece at its
    first ``?``.  So ``/a/?x=1`` gives ``[a, '']`` and ``/a?u=/b/c`` gives
    ``[a, b, c]``.  Case, escapes and Unicode are kept.
    """
    pieces = F.filter(F.split(_c(path), "/"), lambda x: x != "")
    return F.transform(pieces, lambda x: F.substring_index(x, "?", 1))


def join_segments(segs: Column | str) -> Column:
    """Slash-joined text of a segment array; an empty segment keeps its separators."""
    return F.array_join(_c(segs), "/")
