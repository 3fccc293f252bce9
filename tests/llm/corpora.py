"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "block content copies digest hash key kept label length row row_key score size".split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "ÉCOLE   école \x00 😀 İ"),
    (9005, "x" * 70_000),
    (None, "a text that has no id at all"),
    (9006, "one id for two different texts here"),
    (9006, "and this is the second of those"),
    (9007, "a whole row that was delivered twice"),
    (9007, "a whole row that was delivered twice"),
    (-(2**63), "the least id"),
    (2**63 - 1, "The LEAST id"),
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list, num_edits: int, vocab_size: int = 5000
) -> list[str]:
    """Return a copy of `original` with `num_edits` random insertions, deletions or substitutions."""
    result = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(result) + 1)
        num_removed, num_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        result[position : position + num_removed] = random_words(
            rng, num_added, vocab_size
        )
    return result


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text[, source])` rows, adding `COLLIDING_COLUMN_NAMES`."""
    fields = [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ["text", "source"]),
    ]
    schema = pa.schema(
        fields + [(name, pa.string()) for name in COLLIDING_COLUMN_NAMES]
    )
    extra_columns = dict.fromkeys(COLLIDING_COLUMN_NAMES, "extra")
    records = [dict(zip(schema.names, row)) | extra_columns for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching the order of `tests.support.rows`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
