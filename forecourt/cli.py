"""The command line: one sub-command per job, for a scheduler to call."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from forecourt.jobs.archive import PriceArchive
from forecourt.jobs.outputs import EXPORTS, Outputs
from forecourt.jobs.publish import publish, rebuild, update
from forecourt.jobs.refresh import (
    ChecksFailed,
    raise_on_errors,
    run_checks,
    staged_tables,
)
from forecourt.jobs.sync import RawStore
from forecourt.market import Market
from forecourt.queries.catalogue import QUERIES
from forecourt.session import build_session
from forecourt.sources import raw
from forecourt.sources.files import Folder
from forecourt.sources.versions import Versioned
from forecourt.streaming import hikes, marts, monitors, sessions
from forecourt.streaming.ingest import follow, ingest
from forecourt.streaming.runner import await_all

log = logging.getLogger("forecourt")

_STREAMS_WITH_STATIONS = {
    "latest": marts.maintain_latest,
    "daily": marts.maintain_daily,
    "health": monitors.maintain_feed_health,
    "sliding": monitors.maintain_sliding_prices,
}
_STREAMS = {
    **_STREAMS_WITH_STATIONS,
    "hikes": hikes.maintain_hike_alerts,
    "sessions": sessions.maintain_sessions,
}

_LOCATIONS = {
    "landing": "where the feed's responses land",
    "raw": "where the raw station table and price log lie",
    "output": "where the results are stored",
    "checkpoint": "where the stream records its progress",
}
_FLAGS = {
    "quarantine": "leave out the raw rows that would fail a blocking check",
    "named": "also publish the staged and derived tables under SQL names in the catalog",
    "free": "delete what this run has written as soon as it is replaced",
}


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge landed responses into the raw tables."""
    store = RawStore(spark, args.raw)
    if args.seed:
        store.seed(args.seed)
    store.sync(args.landing)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge responses into the raw tables as a stream, reading each file once."""
    await_all(*ingest(spark, args.landing, args.raw, args.checkpoint, args.every))


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, and update the derived tables after each batch. Nothing is checked or exported."""
    outputs = Outputs(spark, args.output, args.named)
    await_all(
        *follow(
            args.landing,
            RawStore(spark, args.raw),
            outputs,
            args.checkpoint,
            args.every,
            args.free,
        )
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild, check and export the derived tables. Fails if a check errs."""
    rebuild(
        args.raw, Outputs(spark, args.output, args.named), args.quarantine
    ).raise_if_blocked()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync, set bad rows aside and update from the rest."""
    publish(
        args.landing, RawStore(spark, args.raw), Outputs(spark, args.output, args.named)
    ).raise_if_blocked()


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """As refresh, from only what has changed in the synced raw tables. The quarantine stays as it was."""
    update(
        RawStore(spark, args.raw), Outputs(spark, args.output, args.named)
    ).raise_if_blocked()


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all checks on the raw and the stored tables. Fails on errors, not on warnings."""
    _require_checks(
        Market(spark, args.raw), Outputs(spark, args.output), args.quarantine
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the dashboard's CSV exports with the stored tables, if they and their sources pass the checks."""
    outputs = Outputs(spark, args.output)
    _require_checks(Market(spark, args.raw), outputs, outputs.quarantines())
    for name in EXPORTS:
        outputs.export(name)


def _require_checks(market: Market, outputs: Outputs, quarantine: bool) -> None:
    stored = {name: table.read() for name, table in outputs.tables.items()}
    raise_on_errors(
        run_checks(
            staged_tables(market.raw_stations, market.raw_prices, quarantine) | stored
        )
    )


def _locate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders of the current CSV exports."""
    for snapshot in Outputs(spark, args.output).exports.values():
        print(snapshot.folder())


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the typed price history by month."""
    PriceArchive(spark, args.output).store(Market(spark, args.raw).prices, args.months)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain one table from the files of a Parquet price log that only grows. For a synced one, use follow."""
    lookups = (
        [Market(spark, args.raw).stations]
        if args.table in _STREAMS_WITH_STATIONS
        else []
    )
    reports = raw.stream_table(spark, args.raw, raw.PRICES)
    await_all(
        _STREAMS[args.table](
            reports, *lookups, args.output, args.checkpoint, args.every
        )
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or write it to a new Parquet folder."""
    result = QUERIES[args.name](spark, args.raw)
    if args.to:
        result.write.parquet(args.to)
    else:
        result.show(truncate=40)


def _obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the superseded files of the tables and exports in a location. Nothing is deleted."""
    for folder in (args.location, f"{args.location}/exports"):
        for name in Folder(spark, folder).names():
            for path in Versioned(spark, f"{folder}/{name}").obsolete_paths(args.keep):
                print(path)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Fuel-price analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run, *locations: str, switches: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in locations:
            sub.add_argument(f"--{name}", required=True, help=_LOCATIONS[name])
        for name in switches:
            sub.add_argument(f"--{name}", action="store_true", help=_FLAGS[name])
        if "checkpoint" in locations:
            sub.add_argument(
                "--every",
                help="keep running, with a batch at this interval, like '5 minutes'",
            )
        return sub

    command(_sync, "landing", "raw").add_argument(
        "--seed", help="raw tables to start from on the first run"
    )
    command(_ingest, "landing", "raw", "checkpoint")
    command(
        _follow, "landing", "raw", "output", "checkpoint", switches=["named", "free"]
    )
    command(_refresh, "raw", "output", switches=["quarantine", "named"])
    command(_publish, "landing", "raw", "output", switches=["named"])
    command(_update, "raw", "output", switches=["named"])
    command(_check, "raw", "output", switches=["quarantine"])
    command(_export, "raw", "output")
    command(_locate, "output")
    command(_archive, "raw", "output").add_argument(
        "--months", nargs="+", help="replace only these, like 2026-05"
    )
    command(_stream, "raw", "output", "checkpoint").add_argument(
        "table", choices=_STREAMS
    )

    query = command(_query, "raw")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--to", help="a folder that does not exist yet")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {inspect.getdoc(run).splitlines()[0]}"
        for name, run in QUERIES.items()
    )

    obsolete = command(_obsolete)
    obsolete.add_argument("location")
    obsolete.add_argument(
        "--keep",
        type=int,
        default=100,
        help="how many versions of each table stay readable",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return 1 if failed checks blocked it."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except ChecksFailed as failure:
        log.error("Blocked by failed checks: %s", failure)
        return 1
    return 0
