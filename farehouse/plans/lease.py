"""Lease-based locking that prevents concurrent runs on an output directory."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from farehouse.sources.storage import Storage

log = logging.getLogger(__name__)

LEASE_SECONDS = 120.0


class RunInProgress(RuntimeError):
    """Raised when another run holds the lease on the output directory."""


@contextmanager
def exclusive_run(
    spark: SparkSession, output: str, lease_seconds: float = LEASE_SECONDS
) -> Iterator[int]:
    """Hold an exclusive lease on `output` for the duration of the block and yield the run number.

    A run acquires the lease by atomically creating the next numbered marker file, and renews it
    from a heartbeat thread. The lease is released when the run ends. If the process is killed, it
    expires `lease_seconds` after the last renewal, so stale locks need no manual cleanup.
    """
    storage = Storage(spark, output)

    def marker_path(run_no: int, event: str) -> str:
        return f"{output}/_runs/{run_no:010d}.{event}"

    marker_names = storage.names(f"{output}/_runs")
    last_run_no = max((int(name.partition(".")[0]) for name in marker_names), default=0)
    is_lease_held = (
        last_run_no > 0
        and not storage.exists(marker_path(last_run_no, "ended"))
        and time.time() - storage.modified_at(marker_path(last_run_no, "started"))
        < lease_seconds
    )
    run_no = last_run_no + 1
    if is_lease_held or not storage.claim(marker_path(run_no, "started")):
        raise RunInProgress(f"Another run is still active on {output}")

    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 8):
            try:
                storage.renew(marker_path(run_no, "started"))
            except Py4JError:
                log.warning("Could not renew the lease on %s", output, exc_info=True)

    threading.Thread(target=renew_lease, name="lease-renewal", daemon=True).start()
    try:
        yield run_no
    finally:
        stop_event.set()
        storage.claim(marker_path(run_no, "ended"))
