"""The daily job: load CSV exports through bronze and silver into the three gold tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from time import sleep

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans.bronze import (
    BRONZE_VIEW_NAME,
    build_bronze,
    read_bronze,
    require_source,
)
from farehouse.plans.gold import DAILY_SUMMARIES, SummarySpec, build_gold
from farehouse.plans.lease import exclusive_run
from farehouse.plans.silver import SILVER_TABLE_NAME, build_silver, silver_snapshot
from farehouse.sources.snapshot import Snapshot
from farehouse.sources.table import WrongKindOfTable, is_table

log = logging.getLogger(__name__)

RowCounts = dict[str, int]


class LayerFailed(RuntimeError):
    """Raised when a layer exhausts its retries. Downstream layers are not run."""

    def __init__(self, layer: str, attempts: int, cause: Exception):
        super().__init__(
            f"The {layer} layer failed after {attempts} attempt(s): {cause}"
        )
        self.layer = layer


@dataclass(frozen=True)
class Layers:
    """The bronze, silver and gold tables under one output `folder`."""

    spark: SparkSession
    folder: str

    @property
    def bronze_folder(self) -> str:
        return f"{self.folder}/bronze"

    @property
    def gold_folder(self) -> str:
        return f"{self.folder}/gold"

    def bronze(self) -> DataFrame:
        return read_bronze(self.spark, self.bronze_folder)

    def silver(self) -> Snapshot:
        return silver_snapshot(self.spark, f"{self.folder}/silver")

    def gold(self, summary: SummarySpec) -> Snapshot:
        return summary.table(self.spark, self.gold_folder)

    def tables(self) -> dict[str, DataFrame]:
        """Return the current contents of all five tables, keyed by table name."""
        snapshot_dfs = {name: table.read() for name, table in self._built().items()}
        return {BRONZE_VIEW_NAME: self.bronze(), **snapshot_dfs}

    def locations(self) -> dict[str, str]:
        """Return the storage paths of all five tables, keyed by table name."""
        snapshot_paths = {name: table.path for name, table in self._built().items()}
        return {BRONZE_VIEW_NAME: self.bronze_folder, **snapshot_paths}

    def _built(self) -> dict[str, Snapshot]:
        gold_tables = {summary.name: self.gold(summary) for summary in DAILY_SUMMARIES}
        return {SILVER_TABLE_NAME: self.silver(), **gold_tables}


@dataclass(frozen=True)
class DailyJob:
    """Builds the `layers` from the exports in `source`, a directory or a single file.

    Every layer is idempotent, so an interrupted run can be resumed by rerunning the job.
    """

    source: str
    layers: Layers
    refresh_silver: bool = False
    time_zone: str | None = None
    retries: int = 3
    retry_delay_seconds: float = 300.0

    def run(self) -> RowCounts:
        """Run bronze, silver and gold in order and return the row count of each stored table.

        Before anything is written, raises FileNotFoundError if the source is missing,
        WrongKindOfTable if the silver table is loaded incrementally, and RunInProgress if another
        run holds the lease on the output. Raises LayerFailed if a layer exhausts its retries.
        """
        spark = self.layers.spark
        output_dir = self.layers.folder
        require_source(spark, self.source)
        if is_table(spark, self.layers.silver().path):
            raise WrongKindOfTable(
                f"The silver in {output_dir} grows by loads and is not rebuilt"
            )
        with exclusive_run(spark, output_dir) as run_number:
            log.info("Starting run %d on %s", run_number, output_dir)
            return (
                self._attempt("bronze", self.run_bronze)
                | self._attempt("silver", self.run_silver)
                | self._attempt("gold", self.run_gold)
            )

    def run_bronze(self) -> RowCounts:
        layers = self.layers
        return {
            BRONZE_VIEW_NAME: build_bronze(
                layers.spark, self.source, layers.bronze_folder
            )
        }

    def run_silver(self) -> RowCounts:
        bronze_df = self.layers.bronze()
        silver_table = self.layers.silver()
        return {
            SILVER_TABLE_NAME: build_silver(
                bronze_df, silver_table, self.refresh_silver, self.time_zone
            )
        }

    def run_gold(self) -> RowCounts:
        return build_gold(self.layers.silver().read(), self.layers.gold_folder)

    def _attempt(self, layer: str, build: Callable[[], RowCounts]) -> RowCounts:
        attempts = 0
        while True:
            attempts += 1
            try:
                return build()
            except Exception as error:
                if attempts > self.retries:
                    raise LayerFailed(layer, attempts, error) from error
                log.exception(
                    "The %s layer failed on attempt %d; trying again", layer, attempts
                )
                sleep(self.retry_delay_seconds)
