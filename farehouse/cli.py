"""Build, maintain and query layers of airline fare quotes."""

from __future__ import annotations

import logging
import sys
import textwrap
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farehouse.models import expected_fare
from farehouse.plans import gold, loads, silver
from farehouse.plans.compaction import TARGET_FILE_BYTES, compact
from farehouse.plans.daily import DailyJob, LayerFailed, Layers, RowCounts
from farehouse.plans.distances import fill_distances, filled_distances_table
from farehouse.plans.lease import RunInProgress
from farehouse.plans.recovery import recover
from farehouse.plans.retention import archive_table, archive_expired_days
from farehouse.plans.star import StarSchema
from farehouse.plans.withdrawal import TracedLayers
from farehouse.registry import discover_queries
from farehouse.schema import AIRPORTS_SCHEMA, FEED_SCHEMA, to_ddl
from farehouse.session import build_session, local_session
from farehouse.sources.snapshot import Snapshot, open_table_or_snapshot
from farehouse.sources.table import RowCountMismatch, Table, WrongKindOfTable
from farehouse.streaming import alerts, batches, ingest, summaries

LAYOUTS = {
    layout.name: layout
    for layout in (silver.BY_SEARCH_DATE, silver.BY_SEARCH_WEEK, silver.BY_FLIGHT_MONTH)
}
STREAMS = {
    "silver": ingest.ingest_silver,
    "unique-quotes": ingest.deduplicate,
    "current-fares": ingest.keep_current_fares,
    "airline-prices": summaries.keep_airline_prices,
    "frequent-routes": summaries.keep_frequent_routes,
    "route-weeks": summaries.keep_route_weeks,
    "price-drops": alerts.alert_on_price_drops,
    "bargains": alerts.alert_on_bargains,
}
# Failures whose message says all that the caller needs, so that no traceback is shown.
_EXPECTED_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    LayerFailed,
    RowCountMismatch,
    RunInProgress,
    WrongKindOfTable,
)


def _daily(args: Namespace) -> None:
    """Take CSV exports through bronze and silver to the gold tables."""
    job = DailyJob(
        args.source,
        Layers(_get_or_create_session(args), args.output),
        refresh_silver=args.refresh_silver,
        time_zone=args.time_zone,
        retries=args.retries,
        retry_delay_seconds=args.retry_delay,
    )
    _print_counts(job.run())


def _gold(args: Namespace) -> None:
    """Rebuild the gold tables from any silver table, such as one kept by `load` or `merge`."""
    _print_counts(gold.build_gold(_open_table(args).read(), args.output))


def _sql(args: Namespace) -> None:
    """Run SQL on the five tables that the daily job has built."""
    spark = _get_or_create_session(args)
    for name, rows in Layers(spark, args.output).tables().items():
        rows.createOrReplaceTempView(name)
    _save_or_show(spark.sql(args.statement), args)


def _load(args: Namespace) -> None:
    """Append the exports that are new to a silver table divided by search date."""
    table = loads.incremental_table(_get_or_create_session(args), args.table)
    print(*loads.load_new_files(table, args.source), sep="\n")


def _trace(args: Namespace) -> None:
    """Take new exports through to gold, in layers from which `withdraw` can remove them again."""
    print(
        *TracedLayers(_get_or_create_session(args), args.output).load(args.source),
        sep="\n",
    )


def _withdraw(args: Namespace) -> None:
    """Take exports out of the layers that `trace` has built, and keep them out of later loads."""
    TracedLayers(_get_or_create_session(args), args.output).withdraw(args.names)


def _star(args: Namespace) -> None:
    """Add the quotes of a silver table to a star schema, once for each name of a delivery."""
    load_no = StarSchema(_get_or_create_session(args), args.output).load(
        _open_table(args).read(), args.delivery
    )
    print(f"{args.delivery} is load {load_no}")


def _fill(args: Namespace) -> None:
    """Copy a silver table with an estimate beside each missing trip distance."""
    spark = _get_or_create_session(args)
    airports = spark.read.schema(to_ddl(AIRPORTS_SCHEMA)).parquet(args.airports)
    filled = filled_distances_table(spark, args.output)
    filled.replace(fill_distances(_open_table(args).read(), airports))
    filled.prune()


def _validate(args: Namespace) -> None:
    """Add the valid, unrepeated quotes of a delivery to a table, and the rest to a quarantine."""
    spark = _get_or_create_session(args)
    accepted = loads.validated_table(spark, args.table)
    loads.load_validated(
        _read_feed(args), accepted, loads.quarantine_table(spark, args.quarantine)
    )


def _recover(args: Namespace) -> None:
    """Mend what `validate` has quarantined, and accept the records that are then valid."""
    with _open_table_for_update(
        args, args.quarantine
    ) as quarantine, _open_table_for_update(args, args.table) as accepted:
        recover(quarantine, accepted)


def _merge(args: Namespace) -> None:
    """Merge new and corrected quotes into a silver table."""
    quarantine = loads.quarantine_table(_get_or_create_session(args), args.quarantine)
    with _open_table_for_update(args, args.table) as table:
        loads.upsert_quotes(table, _read_feed(args), quarantine)


def _restate(args: Namespace) -> None:
    """Replace whole search days of a silver table by a new delivery."""
    with _open_table_for_update(args, args.table) as table:
        days = loads.overwrite_search_days(
            table, loads.get_backfill_rows(_read_feed(args), args.since)
        )
    print(*sorted(days), sep="\n")


def _compact(args: Namespace) -> None:
    """Rewrite a table into few files."""
    with _open_table_for_update(args, args.table) as table:
        compact(table, LAYOUTS.get(args.by), args.file_bytes)


def _retire(args: Namespace) -> None:
    """Move old search days from a silver table to an archive of daily totals."""
    with _open_table_for_update(args, args.table) as table:
        held = archive_expired_days(
            table,
            archive_table(_get_or_create_session(args), args.archive),
            args.before,
        )
    print(f"{held} bytes remain in the folders that `unused` lists")


def _train(args: Namespace) -> None:
    """Learn expected fares from a silver table and save the model."""
    expected_fare.train(_open_table(args).read(), args.model)


def _score(args: Namespace) -> None:
    """Give each delivered quote its expected fare and flag likely pricing mistakes."""
    model = expected_fare.FareModel.load(_get_or_create_session(args), args.model)
    scored = expected_fare.score_mistakes(model, silver.raw_to_silver(_read_feed(args)))
    _save_or_show(scored.select(*expected_fare.MISTAKE_REPORT_COLUMNS), args)


def _show(args: Namespace) -> None:
    """Show or export the current rows of a table."""
    _save_or_show(_open_table(args).read(), args)


def _unused(args: Namespace) -> None:
    """List the folders of a table that its current version no longer reads."""
    print(*_open_table(args).unused_folders(), sep="\n")


def _stream(args: Namespace) -> None:
    """Keep a table current from the files that arrive in a folder."""
    spark = _get_or_create_session(args)
    job = STREAMS[args.job]
    if args.job == "bargains":
        job = partial(job, silver=Table.open(spark, args.silver).read())
    watch = batches.watch_exports if args.job == "silver" else batches.watch_feed
    stream = job(watch(spark, args.input, args.files_per_batch), args.output)
    if args.every:
        stream.start(processingTime=f"{args.every} seconds").awaitTermination()
    else:
        stream.catch_up()


def _query(args: Namespace) -> None:
    """Run a named query on a data folder."""
    _save_or_show(
        discover_queries()[args.name](_get_or_create_session(args), args.data), args
    )


def _list(args: Namespace) -> None:
    """List the named queries, with what each does and why."""
    for name, query in discover_queries().items():
        purpose = textwrap.fill(" ".join(query.__doc__.split()))
        print(name, textwrap.indent(purpose, "    "), sep="\n")


def _get_or_create_session(args: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or (
        local_session(args.local) if args.local else build_session()
    )


def _open_table(args: Namespace) -> Snapshot | Table:
    return open_table_or_snapshot(_get_or_create_session(args), args.table)


@contextmanager
def _open_table_for_update(args: Namespace, path: str) -> Iterator[Table]:
    """A table to change. What the change replaces is moved out of readers' sight afterwards."""
    table = open_table_or_snapshot(_get_or_create_session(args), path)
    if isinstance(table, Snapshot):
        raise WrongKindOfTable(
            f"{path} is only ever rebuilt whole; `load` makes a table to edit"
        )
    yield table
    table.prune()


def _read_feed(args: Namespace) -> DataFrame:
    """The delivered records, with a `source_file` for the tables that keep one."""
    records = (
        _get_or_create_session(args).read.schema(to_ddl(FEED_SCHEMA)).parquet(args.feed)
    )
    return records.selectExpr("*", "_metadata.file_path AS source_file")


def _print_counts(row_counts: RowCounts) -> None:
    for name, row_count in row_counts.items():
        print(f"{name}\t{row_count}")


def _save_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.save:
        rows.write.parquet(args.save)
    else:
        rows.show(args.rows, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="farehouse", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, without spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[Namespace], None], **folders: str) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name, meaning in folders.items():
            sub.add_argument(f"--{name}", required=True, metavar="PATH", help=meaning)
        return sub

    def with_result(sub: ArgumentParser) -> ArgumentParser:
        sub.add_argument("--rows", type=int, default=20, help="how many rows to show")
        sub.add_argument(
            "--save", metavar="PATH", help="write all rows to this new Parquet folder"
        )
        return sub

    source = "a CSV file or a folder of them"
    layers = "the folder of the three layers"
    table = "the folder of the table"
    feed = "Parquet files of delivered records"
    quarantine = "the table of rejected records"
    model = "the folder of the fare model"

    daily = command(_daily, source=source, output=layers)
    daily.add_argument(
        "--refresh-silver", action="store_true", help="rebuild an existing silver"
    )
    daily.add_argument(
        "--time-zone", help="the zone of departure and arrival times (default UTC)"
    )
    daily.add_argument("--retries", type=int, default=DailyJob.retries)
    daily.add_argument(
        "--retry-delay",
        type=float,
        default=DailyJob.retry_delay_seconds,
        metavar="SECONDS",
    )
    with_result(command(_sql, output=layers)).add_argument("statement")
    command(_load, source=source, table=table)
    command(_gold, table=table, output="the folder of the gold tables")
    command(_trace, source=source, output=layers)
    withdraw = command(_withdraw, output=layers)
    withdraw.add_argument(
        "names", nargs="+", metavar="NAME", help="an export, as `trace` named it"
    )
    star = command(_star, table=table, output="the folder of the facts and dimensions")
    star.add_argument(
        "--delivery", required=True, metavar="NAME", help="what to call these quotes"
    )
    command(
        _fill,
        table=table,
        airports="the Parquet lookup",
        output="the folder of the copy",
    )
    command(_validate, feed=feed, table=table, quarantine=quarantine)
    command(_recover, table=table, quarantine=quarantine)
    command(_merge, feed=feed, table=table, quarantine=quarantine)
    restate = command(_restate, feed=feed, table=table)
    restate.add_argument(
        "--since", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    compaction = command(_compact, table=table)
    compaction.add_argument(
        "--by", choices=LAYOUTS, help="a new layout for a table of quotes"
    )
    compaction.add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)
    retire = command(_retire, table=table, archive="the table of daily totals")
    retire.add_argument(
        "--before", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    command(_train, table=table, model=model)
    with_result(command(_score, feed=feed, model=model))
    with_result(command(_show, table=table))
    command(_unused, table=table)
    stream = command(
        _stream, input="the folder to watch", output="the folder of the result"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep running at this pace"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--silver", metavar="PATH", help="the history that defines a bargain"
    )
    query = with_result(command(_query, data="the data folder"))
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    command(_list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _stream and args.job == "bargains" and not args.silver:
        parser.error("the bargains stream needs --silver")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    try:
        args.run(args)
    except _EXPECTED_ERRORS as error:
        print(f"farehouse: {error}", file=sys.stderr)
        return 1
    return 0
