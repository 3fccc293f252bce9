"""Medallion layers that track the source export of each silver row, so a bad load can be rolled back.

Each withdrawal is recorded in a write-ahead log before it is applied. Every load and withdrawal
ends by applying any pending log entries, so either operation resumes an interrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.merge import delete
from farehouse.plans.bronze import find_exports, land_exports, require_source
from farehouse.plans.gold import SummarySpec, build_gold
from farehouse.plans.lease import exclusive_run
from farehouse.plans.loads import load_new_files
from farehouse.plans.silver import silver_snapshot, silver_table
from farehouse.schema import SILVER_SCHEMA
from farehouse.sources.snapshot import Snapshot
from farehouse.sources.storage import Storage
from farehouse.sources.table import Table, WrongKindOfTable

log = logging.getLogger(__name__)

# Batch key under which silver and the withdrawal log store their latest withdrawal sequence number.
_WITHDRAWALS_KEY = "withdrawals"


@dataclass(frozen=True)
class TracedLayers:
    """Bronze, silver and gold layers under `folder`, with withdrawn exports kept in `withdrawn`."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        if silver_snapshot(self.spark, f"{self.folder}/silver").exists:
            raise WrongKindOfTable(
                f"The silver rows in {self.folder} do not name their exports"
            )

    @property
    def bronze_folder(self) -> str:
        return f"{self.folder}/bronze"

    def silver(self) -> Table:
        """Return the silver table, with an `export_name` lineage column.

        Rows are stored in read order, so each export spans few files.
        """
        schema = {**SILVER_SCHEMA, "export_name": "string"}
        return silver_table(self.spark, f"{self.folder}/silver", schema=schema)

    def gold(self, summary: SummarySpec) -> Snapshot:
        return summary.table(self.spark, f"{self.folder}/gold")

    def withdrawn(self) -> set[str]:
        """Return the names of the withdrawn exports, which are excluded from future loads."""
        return {row.name for row in self._record().read().collect()}

    def load(self, source: str) -> list[str]:
        """Load new, non-withdrawn exports through all three layers and return their names."""
        require_source(self.spark, source)
        with exclusive_run(self.spark, self.folder):
            landed_names = land_exports(
                self.spark, source, self.bronze_folder, self.withdrawn()
            )
            self._catch_up()
        return landed_names

    def withdraw(self, export_names: Collection[str]) -> None:
        """Roll back the given exports from all layers, as if they had never been ingested.

        The exports are moved to `withdrawn/exports`. Only the silver files that contain their rows
        are rewritten, and no other export is re-read. Raises FileNotFoundError, without making any
        changes, if an export was never ingested.
        """
        with exclusive_run(self.spark, self.folder):
            new_names = set(export_names) - self.withdrawn()
            if (
                unknown_names := new_names
                - find_exports(self.spark, self.bronze_folder).keys()
            ):
                raise FileNotFoundError(
                    f"These exports never landed: {', '.join(sorted(unknown_names))}"
                )
            if new_names:
                withdrawal_log = self._record()
                sequence_no = (
                    withdrawal_log.version.batches.get(_WITHDRAWALS_KEY, -1) + 1
                )
                withdrawal_log.append(
                    self._texts("name", new_names).coalesce(1),
                    {_WITHDRAWALS_KEY: sequence_no},
                )
            self._catch_up()

    def _catch_up(self) -> None:
        silver = self.silver()
        # Load before applying withdrawals, since an interrupted load needs all its files to resume.
        load_new_files(silver, self.bronze_folder)
        sequence_no = self._record().version.batches.get(_WITHDRAWALS_KEY, -1)
        if not silver.has_applied(_WITHDRAWALS_KEY, sequence_no):
            withdrawn_names = self.withdrawn()
            self._set_aside(withdrawn_names)
            withdrawn_df = self._texts("export_name", withdrawn_names)
            delete(
                silver, withdrawn_df, ["export_name"], {_WITHDRAWALS_KEY: sequence_no}
            )
        silver.prune()
        build_gold(silver.read(), f"{self.folder}/gold")

    def _set_aside(self, export_names: set[str]) -> None:
        storage = Storage(self.spark, self.folder)
        for name in sorted(
            export_names & find_exports(self.spark, self.bronze_folder).keys()
        ):
            storage.move(
                f"{self.bronze_folder}/{name}",
                f"{self.folder}/withdrawn/exports/{name}",
            )
            log.info("Withdrew %s from %s", name, self.bronze_folder)

    def _record(self) -> Table:
        return Table(self.spark, f"{self.folder}/withdrawn/record", {"name": "string"})

    def _texts(self, column: str, values: Collection[str]) -> DataFrame:
        return self.spark.createDataFrame(pa.table({column: sorted(values)}))
