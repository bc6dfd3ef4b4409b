"""Normalisation of sector and container names into database-name tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_token(name: Column) -> Column:
    """'-' becomes '_' and the result is lower-cased; nothing is trimmed."""
    return F.lower(F.translate(name, "-", "_"))


def equals_loosely(value: Column, wanted: str) -> Column:
    """Case-insensitive equality that ignores trailing spaces on both sides.

    Leading spaces still count, and a NULL value never matches.
    """
    return F.lower(F.rtrim(value)) == F.lower(F.rtrim(F.lit(wanted)))


def strip_space(value: Column) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks)."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")
