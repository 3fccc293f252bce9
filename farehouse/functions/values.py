"""Parse exported strings as numbers, booleans and dates; malformed values become null.

Spark's casts are both too lenient (`yes`, `NaN`, `12d`, `2024-3`) and too strict (`947.6` as an
integer), so each parser validates the format first. This also keeps malformed values from reaching
the cast, where each would incur the cost of a JVM exception.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *[+-]?\d+(?:\.\d*)? *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_DATE_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d(?:\z|[T ])"


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an `int` or `bigint`, truncating any fraction. Out-of-range values become null."""
    return F.when(
        text.rlike(_INTEGER_PATTERN),
        F.substring_index(text, ".", 1).try_cast(data_type),
    )


def parse_float(text: Column) -> Column:
    """Parse to the nearest 32-bit float. Non-finite values become null."""
    value = text.try_cast("float")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_boolean(text: Column) -> Column:
    """Parse exactly `true` or `false`, ignoring ASCII case. Whitespace is not trimmed."""
    return F.when(text.rlike(r"(?i)\Afalse\z"), False).when(
        text.rlike(r"(?i)\Atrue\z"), True
    )


def parse_date(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` date, ignoring any trailing time component."""
    return F.when(
        text.rlike(_DATE_PATTERN), F.substring(F.ltrim(text), 1, 10).try_cast("date")
    )


def tidy_code(text: Column) -> Column:
    """Normalize a code by trimming spaces and uppercasing ASCII letters."""
    return F.translate(F.trim(text), ascii_lowercase, ascii_uppercase)


def parse_as_sql(text: str, data_type: str) -> str:
    """Return the SQL equivalent of `parse_as` for catalog views; `text` is a SQL expression."""
    match data_type:
        case "string":
            return text
        case "int" | "bigint":
            cast_expr = f"try_cast(substring_index({text}, '.', 1) AS {data_type})"
            return f"if({text} RLIKE r'{_INTEGER_PATTERN}', {cast_expr}, NULL)"
        case "float":
            cast_expr = f"try_cast({text} AS float)"
            is_finite = f"abs({cast_expr}) < double('inf')"
            return f"if({text} RLIKE r'{_DECIMAL_PATTERN}' AND {is_finite}, {cast_expr}, NULL)"
        case "boolean":
            return rf"if({text} RLIKE r'(?i)\A(?:true|false)\z', boolean({text}), NULL)"
    raise ValueError(f"Exported text cannot be read as {data_type} in a view")


def parse_as(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type`. Strings are returned unchanged."""
    match data_type:
        case "string":
            return text
        case "int" | "bigint":
            return parse_integer(text, data_type)
        case "float":
            return parse_float(text)
        case "boolean":
            return parse_boolean(text)
        case "date":
            return parse_date(text)
    raise ValueError(f"Exported text cannot be read as {data_type}")
