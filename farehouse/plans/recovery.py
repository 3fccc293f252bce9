"""Reprocess quarantined records by fixing unambiguous formatting errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.quotes import row_digest
from farehouse.functions.values import tidy_code
from farehouse.operators.merge import delete
from farehouse.operators.ranking import first_per_group
from farehouse.plans.loads import DUPLICATE_REASON, rejection_reason
from farehouse.plans.silver import raw_to_silver
from farehouse.schema import ARRIVAL_ORDER, DATE_FIELDS, SILVER_SCHEMA
from farehouse.sources.scratch import materialized
from farehouse.sources.table import Table

_MONTH_FIRST_DATE_PATTERN = r"\A *(\d\d)/(\d\d)/(\d{4}) *\z"


def _to_iso_date(day: Column) -> Column:
    return F.regexp_replace(day, _MONTH_FIRST_DATE_PATTERN, "$3-$1-$2")


def _strip_currency_symbol(fare: Column) -> Column:
    return F.regexp_replace(fare, r"\A *\$", "")


_FIELD_CLEANERS = {
    **dict.fromkeys(DATE_FIELDS, _to_iso_date),
    **dict.fromkeys(["startingairport", "destinationairport"], tidy_code),
    **dict.fromkeys(["basefare", "totalfare"], _strip_currency_symbol),
}


def clean_raw_fields(raw_df: DataFrame) -> DataFrame:
    """Normalize values like `03/25/2024`, ` lax` and `$99.50` for silver. Missing values are not imputed."""
    return raw_df.withColumns(
        {field: cleaner(F.col(field)) for field, cleaner in _FIELD_CLEANERS.items()}
    )


def recover(quarantine: Table, accepted: Table) -> None:
    """Move records that pass validation after cleaning from quarantine to the accepted table.

    Duplicates of an accepted quote or of an earlier cleaned record stay in quarantine. Records are
    appended before they are deleted, so a failure between the two steps loses no data and the next
    run completes the move.
    """
    invalid_df = quarantine.read().filter(F.col("reason") != DUPLICATE_REASON)
    with materialized(raw_to_silver(clean_raw_fields(invalid_df))) as cleaned_df:
        valid_df = cleaned_df.filter(rejection_reason().isNull()).withColumn(
            "digest", row_digest(SILVER_SCHEMA)
        )
        partitions = accepted.layout.partitions_of(valid_df)
        deduplicated_df = first_per_group(valid_df, ["digest"], ARRIVAL_ORDER)
        accepted.append(
            deduplicated_df.join(accepted.read(partitions), "digest", "left_anti")
        )
        recovered_df = valid_df.join(
            accepted.read(partitions), "record_id", "left_semi"
        )
        delete(quarantine, recovered_df, ["record_id"])
