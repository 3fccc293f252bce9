"""Star schema of quotes for reporting tools: one fact table and four dimensions.

Surrogate keys are generated rather than hashed, since 64-bit hashes would collide across billions
of itineraries. The dimension and fact tables are append-only.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.plans.inspection import union_tables_by_name
from farehouse.plans.lease import exclusive_run
from farehouse.schema import SILVER_SCHEMA, Schema
from farehouse.sources.table import RowCountMismatch, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dimension:
    """A dimension with one row per distinct combination of the given silver columns."""

    name: str
    columns: tuple[str, ...]

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def schema(self) -> Schema:
        return {self.id: "bigint"} | {
            name: SILVER_SCHEMA[name] for name in self.columns
        }

    def member(self) -> Column:
        """Return the natural key as a null-safe struct join key. Nulls do not match empty strings."""
        return F.struct(*self.columns).alias("member")


DIMENSIONS = (
    Dimension("itinerary", ("legid", "flight_date", "travelduration", "isnonstop")),
    Dimension("route", ("startingairport", "destinationairport")),
    Dimension("airline", ("segmentsairlinecode", "segmentsairlinename")),
    Dimension(
        "product",
        ("farebasiscode", "segmentscabincode", "isbasiceconomy", "isrefundable"),
    ),
)
MEASURES = ("search_date", "basefare", "totalfare", "seatsremaining")
FACT_SCHEMA: Schema = {
    "load_no": "int",
    **{name: SILVER_SCHEMA[name] for name in MEASURES},
    **{dimension.id: "bigint" for dimension in DIMENSIONS},
}


@dataclass(frozen=True)
class StarSchema:
    """The `fact_quote` and `dim_<name>` Parquet tables under `folder`."""

    spark: SparkSession
    folder: str

    def facts(self) -> Table:
        return Table(self.spark, f"{self.folder}/fact_quote", FACT_SCHEMA)

    def members(self, dimension: Dimension) -> Table:
        return Table(
            self.spark, f"{self.folder}/dim_{dimension.name}", dimension.schema
        )

    def load(self, silver: DataFrame, batch_id: str) -> int:
        """Append one fact per silver row, unless `batch_id` has already been loaded.

        Returns the batch's 1-based load number. Dimension rows are committed before the facts that
        reference them, so an interrupted load preserves referential integrity and can be retried.
        Raises RowCountMismatch, without committing any facts, unless each fact matches exactly one
        row in every dimension.
        """
        with exclusive_run(self.spark, self.folder):
            fact_table = self.facts()
            if fact_table.has_applied(batch_id):
                log.info("Delivery %s is already in %s", batch_id, fact_table.path)
                return fact_table.version.batches[batch_id]
            load_no = len(fact_table.version.batches) + 1
            self._add_members(silver)
            staged = fact_table.stage(
                self._with_ids(silver).withColumn("load_no", F.lit(load_no))
            )
            if (fact_count := fact_table.scan(staged).count()) != (
                source_count := silver.count()
            ):
                raise RowCountMismatch(
                    f"Read {source_count} quotes but made {fact_count} facts"
                )
            self.check(fact_table.scan(staged))
            fact_table.commit(fact_table.version.plus(staged), {batch_id: load_no})
            return load_no

    def check(self, facts_df: DataFrame) -> None:
        """Raise RowCountMismatch unless each foreign key in `facts_df` matches exactly one dimension row."""

        def union_fact_and_dimension_keys(dimension: Dimension) -> DataFrame:
            dimension_keys_df = (
                self.members(dimension).read().selectExpr(dimension.id, "1")
            )
            return facts_df.selectExpr(f"{dimension.id} AS id", "0 AS members").union(
                dimension_keys_df
            )

        keys_df = union_tables_by_name(
            {
                dimension.name: union_fact_and_dimension_keys(dimension)
                for dimension in DIMENSIONS
            }
        )
        key_counts_df = keys_df.groupBy("table_name", "id").agg(
            F.sum("members").alias("members")
        )
        if violation := key_counts_df.filter(F.col("members") != 1).first():
            raise RowCountMismatch(
                f"{violation.table_name} {violation.id} has {violation.members} members"
            )

    def quotes(self) -> DataFrame:
        """Return every fact joined to the surrogate key and attributes of each dimension."""
        joined_df = self.facts().read()
        for dimension in DIMENSIONS:
            joined_df = joined_df.join(self.members(dimension).read(), dimension.id)
        dimension_columns = (
            name for dimension in DIMENSIONS for name in dimension.schema
        )
        return joined_df.select("load_no", *MEASURES, *dimension_columns)

    def _add_members(self, silver: DataFrame) -> None:
        """Append new dimension rows, with surrogate keys above the current maximum.

        Keys are generated in the task that writes the rows, so a retry cannot create duplicate keys.
        """

        @inheritable_thread_target(self.spark)
        def load_dimension(dimension: Dimension) -> None:
            table = self.members(dimension)
            natural_key = dimension.member()
            existing_df = table.read()
            first_id = (existing_df.agg(F.max(dimension.id)).first()[0] or 0) + 1
            surrogate_key = (F.monotonically_increasing_id() + first_id).alias(
                dimension.id
            )
            new_df = (
                silver.select(natural_key)
                .distinct()
                .join(existing_df.select(natural_key), "member", "anti")
            )
            table.append(
                new_df.hint("rebalance", "member").select(surrogate_key, "member.*")
            )

        with ThreadPoolExecutor(len(DIMENSIONS)) as pool:
            list(pool.map(load_dimension, DIMENSIONS))

    def _with_ids(self, silver: DataFrame) -> DataFrame:
        # Join the itinerary dimension last: that join shuffles, and the rows are narrow by then.
        for dimension in reversed(DIMENSIONS):
            key_lookup_df = (
                self.members(dimension).read().select(dimension.member(), dimension.id)
            )
            silver = silver.withColumn("member", dimension.member()).join(
                key_lookup_df, "member", "left"
            )
        return silver
