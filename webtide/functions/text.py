"""Column functions for message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(value: Column | str) -> Column:
    """Binary as UTF-8 text, invalid sequences replaced by U+FFFD; null stays null."""
    c = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(c.cast("string"))


def is_utf8(value: Column | str) -> Column:
    c = F.col(value) if isinstance(value, str) else value
    return F.is_valid_utf8(c.cast("string"))


def space_tokens(text: Column | str) -> Column:
    """Split on the single space only: empty tokens kept, tabs and newlines kept."""
    c = F.col(text) if isinstance(text, str) else text
    return F.split(c, " ", -1)
