"""Helpers for `||`-delimited fields, which hold one value per flight segment of an itinerary."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "||"


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def read_list(field: str) -> Column:
    """Split a delimited field into untrimmed elements. Null or empty input gives an empty array."""
    text = F.col(field)
    return F.when(text != "", F.split(text, re.escape(SEPARATOR))).otherwise(F.array())


def list_length(field: str) -> Column:
    """Count the elements of a delimited field without splitting it."""
    text = F.col(field)
    separator_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(SEPARATOR))
    )
    return F.when(
        text != "", (separator_bytes / len(SEPARATOR)).cast("int") + 1
    ).otherwise(0)


def get_element(elements: Column | str, position: Column | int) -> Column:
    """Return the element at 1-based `position` (negative from the end); null if empty or missing."""
    return null_if_empty(F.try_element_at(elements, F.lit(position)))


def get_first_element(field: str) -> Column:
    """Return the first element of a delimited field without splitting the rest."""
    return null_if_empty(F.substring_index(field, SEPARATOR, 1))
