"""Run one job against a catalog: `python -m nightsky CATALOG COMMAND [options]`.

Each subcommand is a function below. Its parameters after `catalog` become its CLI arguments.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from nightsky.functions.dates import as_date
from nightsky.plans import cleanup, detect, images, ingest, measure, publish, runs
from nightsky.plans.scope import Scope
from nightsky.session import build_session
from nightsky.sources.catalog import Backlog, Catalog
from nightsky.sources.schemas import INPUT_TABLES, TABLES
from nightsky.sources.scratch import temporary_tables
from nightsky.sources.tables import read_table, stream_table
from nightsky.streaming import detections, pointings

_STAGES = {
    "project": images.project,
    "stack": images.stack,
    "preview": images.preview,
    "measure": measure.measure,
    "score": measure.score,
}

# Stream name -> (streaming job, landing tables it reads).
_STREAMS = {
    "exposures": (pointings.ingest_pointings, ["pointing_feed"]),
    "coverage": (detections.night_coverage, ["detections"]),
    "alerts": (detections.outburst_alerts, ["detections", "photometry"]),
    "updates": (detections.ephemeris_updates, ["detections"]),
    "runs": (detections.observing_runs, ["detections"]),
    "status": (detections.target_status, ["detections"]),
}

_OPTIONS = {
    "folder": {"help": "the folder of delivered tables, each named <table>.parquet"},
    "path": {"help": "a folder of files"},
    "also": {
        "nargs": "+",
        "choices": list(INPUT_TABLES),
        "metavar": "TABLE",
        "help": "further tables to import",
    },
    "date": {"type": as_date, "help": "a UTC date, as YYYY-MM-DD"},
    "start": {"type": as_date, "help": "the first date of the ephemeris"},
    "stop": {"type": as_date, "help": "the last date of the ephemeris"},
    "targets": {"nargs": "+", "help": "designations"},
    "force": {"action": "store_true", "help": "include finished work"},
    "stage": {"choices": list(_STAGES)},
    "job": {"choices": list(_STREAMS)},
    "interval": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "rescore_days": {
        "type": int,
        "help": "also replace the scores of this many following days",
    },
    "base_url": {"help": "the address of the web pages that the report links to"},
    "title": {"help": "the name in the report's heading"},
    "user": {"help": "address the report to this user instead of the channel"},
    "destination": {
        "help": "the folder that the web pages read; later jobs publish there too"
    },
    "arcmin": {"type": float, "help": "the side of a cutout"},
    "clean": {"nargs": "*", "choices": runs.CLEANABLE, "help": "what to delete first"},
    "error_boxes": {
        "action": "store_true",
        "help": "also store the exposures that only the uncertainty reaches",
    },
    "dry_run": {"action": "store_true", "help": "only print the message"},
}

_COMMANDS: dict[str, Callable] = {}


def _command(job: Callable) -> Callable:
    _COMMANDS[job.__name__.replace("_", "-")] = job
    return job


def _read_input_tables(
    catalog: Catalog, folder: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(catalog.spark, folder, name) for name in table_names]


@_command
def import_tables(catalog, folder, also=()):
    """Import input tables into the catalog, partitioned by night."""
    ingest.import_tables(catalog, folder, also)


@_command
def load_pointings(catalog, folder, date=None):
    """Load the pointing feed into the exposures table."""
    ingest.load_pointings(
        catalog, *_read_input_tables(catalog, folder, "pointing_feed"), date
    )


@_command
def load_ephemerides(catalog, folder, targets=None, start=None, stop=None):
    """Load the ephemeris feed and register new targets."""
    ingest.load_ephemerides(
        catalog,
        *_read_input_tables(catalog, folder, "ephemeris_feed"),
        targets,
        start,
        stop,
    )


@_command
def load_cutout_files(catalog, path):
    """Load a folder of FITS cutouts."""
    ingest.load_cutout_files(catalog, path)


@_command
def process_downloads(catalog, path):
    """Load a folder of FITS cutouts, and align, stack, measure and score them."""
    runs.process_downloads(catalog, path)


@_command
def search(catalog, targets=None, date=None, error_boxes=False):
    """Find the exposures that cover the targets."""
    detect.search(catalog, Scope.of(catalog, targets, date), error_boxes=error_boxes)


@_command
def cut_out(catalog, folder, targets=None, date=None, force=False):
    """Extract cutouts of the detections from the image tiles."""
    images.cut_out(
        catalog,
        *_read_input_tables(catalog, folder, "image_tiles"),
        Scope.of(catalog, targets, date),
        force,
    )


@_command
def recut(catalog, folder, arcmin=5.0, targets=None):
    """Regenerate the cutouts at a new size and rebuild all downstream products."""
    runs.recut(
        catalog,
        *_read_input_tables(catalog, folder, "image_tiles"),
        arcmin,
        Scope.of(catalog, targets),
    )


@_command
def run_stage(catalog, stage, targets=None, date=None, force=False):
    """Run a single stage downstream of cutout extraction."""
    _STAGES[stage](catalog, Scope.of(catalog, targets, date).located(catalog), force)


@_command
def daily(catalog, folder, base_url=None, title=publish.DEFAULT_TITLE):
    """Run the daily job, including the report if a base URL is given."""
    runs.daily_run(
        catalog,
        *_read_input_tables(catalog, folder, "pointing_feed", "image_tiles"),
        base_url,
        title,
    )


@_command
def resume(catalog, folder):
    """Process pending work left by earlier runs."""
    runs.finish_pending(catalog, *_read_input_tables(catalog, folder, "image_tiles"))


@_command
def reprocess(catalog, folder, date, rescore_days=0):
    """Reprocess one date from its corrected pointings."""
    runs.reprocess_night(
        catalog,
        *_read_input_tables(catalog, folder, "pointing_feed", "image_tiles"),
        date,
        rescore_days,
    )


@_command
def add_targets(catalog, folder, targets=None, start=None, stop=None):
    """Backfill new targets over the whole archive."""
    runs.add_targets(
        catalog,
        *_read_input_tables(catalog, folder, "ephemeris_feed", "image_tiles"),
        targets,
        start,
        stop,
    )


@_command
def refresh_targets(
    catalog,
    folder,
    targets=None,
    start=None,
    stop=None,
    clean=("ephemerides", "detections"),
    error_boxes=False,
):
    """Rerun the search for existing targets with revised ephemerides."""
    feeds = _read_input_tables(catalog, folder, "ephemeris_feed", "image_tiles")
    runs.refresh_targets(catalog, *feeds, targets, start, stop, clean, error_boxes)


@_command
def purge(catalog, targets):
    """Delete the targets' ephemerides, detections and photometry."""
    cleanup.purge_targets(catalog, Scope.of(catalog, targets))


@_command
def clean_ephemerides(catalog, targets):
    """Delete only the targets' ephemerides."""
    cleanup.clean_ephemerides(catalog, Scope.of(catalog, targets))


@_command
def clean_detections(catalog, targets):
    """Delete only the targets' detections and their photometry."""
    cleanup.clean_detections(catalog, Scope.of(catalog, targets))


@_command
def clean(catalog):
    """Delete orphaned products whose detection no longer exists."""
    cleanup.remove_orphans(catalog).groupBy("kind", "action").count().show()


@_command
def audit(catalog):
    """Audit the catalog, store the results and print the count per problem type."""
    cleanup.run_audit(catalog).groupBy("problem").count().show()


@_command
def pending(catalog, targets=None, date=None, force=False):
    """Print the number of pending items per stage."""
    images.list_pending_work(catalog, Scope.of(catalog, targets, date), force).groupBy(
        "stage"
    ).count().show()


@_command
def compact(catalog):
    """Compact night partitions that have accumulated many small files."""
    for name in TABLES:
        catalog.compact(name)


@_command
def unused_folders(catalog):
    """Print the folders that the current tables no longer reference."""
    print(*catalog.unused_folders(), sep="\n")


@_command
def site(catalog, destination=None):
    """Refresh the website's snapshot, sky maps and previews."""
    publish.publish_site(catalog, destination)


@_command
def snapshot(catalog):
    """Fully rebuild the website's snapshot table."""
    publish.publish_snapshot(catalog)


@_command
def sky_maps(catalog, date=None):
    """Rebuild the three sky maps."""
    publish.publish_sky_maps(catalog, Scope.of(catalog, date=date).nights)


@_command
def previews(catalog, targets=None, date=None, force=False):
    """Generate and publish previews of the stored stacks."""
    images.preview(catalog, Scope.of(catalog, targets, date), force)
    publish.refresh_site(catalog, Backlog.PREVIEWS)


@_command
def publish_night(catalog, date):
    """Publish all website data for one date."""
    publish.publish_night(catalog, date)


@_command
def export(catalog, path, targets=None):
    """Write light curves as CSV files into a new folder."""
    publish.export_lightcurves(catalog, path, Scope.of(catalog, targets))


@_command
def report(
    catalog, base_url, title=publish.DEFAULT_TITLE, date=None, user=None, dry_run=False
):
    """Write one night's chat message to the outbox and print it."""
    for message in publish.send_report(
        catalog, base_url, title, date, user, dry_run
    ).take(1):
        print(message.payload)


@_command
def archive_reports(catalog, base_url, title=publish.DEFAULT_TITLE, date=None):
    """Archive the chat message for each night."""
    publish.archive_reports(catalog, base_url, title, date)


@_command
def stream(catalog, job, folder, interval=None):
    """Run a streaming job that updates a live table from files in a landing folder."""
    start_query, table_names = _STREAMS[job]
    start_query(
        catalog,
        *(stream_table(catalog.spark, folder, name) for name in table_names),
        interval=interval,
    ).awaitTermination()


@_command
def stream_daily(catalog, folder, interval=None):
    """Run the daily job incrementally as new pointings arrive."""
    feed = stream_table(catalog.spark, folder, "pointing_feed")
    query = pointings.daily_run(
        catalog,
        feed,
        lambda: read_table(catalog.spark, folder, "image_tiles"),
        interval,
    )
    query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nightsky", description="Run one job against a catalog."
    )
    parser.add_argument("catalog", help="the catalog's folder")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for param in list(inspect.signature(job).parameters.values())[1:]:
            if param.default is param.empty:
                subparser.add_argument(param.name, **_OPTIONS[param.name])
            else:
                flag = "--" + param.name.replace("_", "-")
                subparser.add_argument(
                    flag, default=param.default, **_OPTIONS[param.name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = _COMMANDS[options.pop("command")]
    with temporary_tables():
        job(Catalog(build_session(), options.pop("catalog")), **options)
