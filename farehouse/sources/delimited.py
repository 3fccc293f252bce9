"""Read and parse CSV export files line by line.

Spark's CSV reader drops empty lines and cannot distinguish an empty field from a missing one. The
bronze layer must account for every line, so files are read as text, which Spark still splits by
byte range, and the lines are parsed into fields here.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import starmap
from typing import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from farehouse.schema import BRONZE_SCHEMA, RAW_SCHEMA
from farehouse.sources.storage import literal

HEADER = ",".join(RAW_SCHEMA)
NULL_MARKER = r"\N"

# Matches one CSV field: either double-quoted text, or text that does not start with a quote.
_QUOTED_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_QUOTED_LINE_PATTERN = (
    rf"\A{_QUOTED_FIELD_PATTERN}(?:,{_QUOTED_FIELD_PATTERN}){{{len(RAW_SCHEMA) - 1}}}\z"
)


def is_header(line: Column) -> Column:
    """Return whether a line matches the header, ignoring ASCII case."""
    return (F.octet_length(line) == len(HEADER)) & line.rlike(rf"(?i)\A{HEADER}\z")


def _read_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    block_start = F.col("_metadata.file_block_start")
    escaped_paths = (
        literal(paths) if isinstance(paths, str) else list(map(literal, paths))
    )
    return spark.read.text(escaped_paths, recursiveFileLookup=True).select(
        file_path.alias("source_file"),
        F.col("value").alias("line_text"),
        F.xxhash64(file_path, block_start).alias("block"),
        (block_start > 0).alias("further_in"),
    )


def read_all_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read every line of the files as `source_file` and `line_text`."""
    return _read_text(spark, paths).select("source_file", "line_text")


def read_data_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Like `read_all_lines`, but skip the first line of each file regardless of its content.

    A task reads its blocks sequentially, so a file's first line is the first row of the block at
    offset zero. This needs one scan and no shuffle, and sends only one integer per line to the
    Python worker.
    """
    equals_previous_udf = F.arrow_udf(
        _equals_previous, BooleanType()
    ).asNondeterministic()
    return (
        _read_text(spark, paths)
        .withColumn("continues_block", equals_previous_udf("block"))
        .filter(F.col("continues_block") | F.col("further_in"))
        .select("source_file", "line_text")
    )


def data_lines_sql(table_name: str) -> str:
    """Build SQL that selects the same lines as `read_data_lines` from a text table, as `value`.

    It needs no Python UDF, so any session can run it. Only the first block of each file is shuffled.
    """
    return f"""
        SELECT value FROM {table_name} WHERE _metadata.file_block_start > 0
        UNION ALL
        SELECT value FROM (
            SELECT value, row_number() OVER (PARTITION BY file ORDER BY place) AS line_no
            FROM (
                SELECT value, _metadata.file_path AS file, monotonically_increasing_id() AS place
                FROM {table_name} WHERE _metadata.file_block_start = 0
            )
        ) WHERE line_no > 1
    """


def _equals_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield whether each value equals the previous one, or null for the first value of a task."""
    previous = pa.nulls(1, pa.int64())
    for batch in batches:
        yield pc.equal(batch, pa.concat_arrays([previous, batch[:-1]]))
        previous = batch[-1:]


def count_data_lines(spark: SparkSession, paths: str | list[str]) -> int:
    """Count the rows `read_data_lines` would return, without locating each file's first line."""
    block_counts_df = _read_text(spark, paths).groupBy("block", "further_in").count()
    return (
        block_counts_df.selectExpr("sum(count - int(NOT further_in))").first()[0] or 0
    )


def field_count(line: Column) -> Column:
    """Return the number of fields in a line when split on every comma."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1


def _fields_to_columns(
    lines_df: DataFrame, fields: Column, null_values: Mapping[str, list[str]]
) -> DataFrame:
    """Replace `line_text` with one column per field, mapping each field's `null_values` to null."""

    def build_column_expr(index: int, name: str) -> str:
        expr = f"get(fields, {index})"
        for null_value in null_values.get(name, ()):
            expr = f"nullif({expr}, r'{null_value}')"
        return f"{expr} AS {name}"

    other_columns = [name for name in lines_df.columns if name != "line_text"]
    return lines_df.withColumn("fields", fields).selectExpr(
        *other_columns, *starmap(build_column_expr, enumerate(RAW_SCHEMA))
    )


def split_fields(lines_df: DataFrame) -> DataFrame:
    """Replace `line_text` with string columns, splitting on every comma, even inside quotes.

    Missing fields are null, extra fields are dropped and empty ones stay empty. The null marker
    becomes null here for string fields; for other types it becomes null when the later cast fails.
    """
    null_values = {
        name: [NULL_MARKER]
        for name, data_type in BRONZE_SCHEMA.items()
        if data_type == "string"
    }
    return _fields_to_columns(
        lines_df, F.split("line_text", ",", len(RAW_SCHEMA) + 1), null_values
    )


def is_quoted_csv(line: Column) -> Column:
    """Return whether a line is well-formed quoted CSV with exactly the expected number of fields."""
    has_all_fields = field_count(line) == len(RAW_SCHEMA)
    return F.when(line.contains('"'), line.rlike(_QUOTED_LINE_PATTERN)).otherwise(
        has_all_fields
    )


def split_quoted_fields(lines_df: DataFrame) -> DataFrame:
    """Replace `line_text` with string columns, honouring double quotes.

    Lines must satisfy `is_quoted_csv`. Empty values and the null marker become null, quoted or not.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    line = F.col("line_text")
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}),")
    )
    values = F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )
    return _fields_to_columns(
        lines_df, values, dict.fromkeys(RAW_SCHEMA, ["", NULL_MARKER])
    )
