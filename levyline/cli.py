"""Command-line interface. Run ``python -m levyline --help`` to list the commands."""

import argparse
import logging
from collections.abc import Sequence

from levyline.plans import catalog
from levyline.runs import Run
from levyline.session import build_session
from levyline.settings import Settings
from levyline.sources.exports import export_tables
from levyline.streaming.loads import watch_folder
from levyline.warehouse.layout import Warehouse
from levyline.warehouse.load import rebuild_from_raw_zone, run_load
from levyline.warehouse.status import superseded_folders


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the Spark session provided by ``spark-submit``, or in a local session."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("levyline").setLevel(logging.INFO)
    settings = Settings.from_file(args.config) if "config" in args else None
    spark = build_session()
    match args.command:
        case "load":
            run_load(spark, settings, args.run, args.allow_backfill)
        case "rebuild":
            rebuild_from_raw_zone(spark, settings, args.run or Run.now())
        case "export":
            export_tables(Warehouse(spark, settings).store, args.tables, args.folder)
        case "watch":
            stream_writer = watch_folder(spark, settings, args.allow_backfill)
            stream_writer.trigger(processingTime=args.every).start().awaitTermination()
        case "superseded":
            print(*superseded_folders(Warehouse(spark, settings).store), sep="\n")
        case "job":
            result = catalog.jobs()[args.name](spark, args.data_dir)
            if args.save:
                result.write.parquet(args.save)
            else:
                result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="levyline")
    subparsers = parser.add_subparsers(dest="command", required=True)
    load = subparsers.add_parser("load", help="load the new input files")
    rebuild = subparsers.add_parser(
        "rebuild", help="build the curated tables anew from the raw zone"
    )
    export = subparsers.add_parser("export", help="write curated tables as CSV")
    watch = subparsers.add_parser(
        "watch", help="keep loading the files that arrive in the input folder"
    )
    superseded = subparsers.add_parser(
        "superseded", help="list the table versions that are no longer needed"
    )
    job = subparsers.add_parser(
        "job", help="run one job over a folder of Parquet tables"
    )
    for subparser in (load, rebuild, export, watch, superseded):
        subparser.add_argument(
            "--config", required=True, help="a JSON or YAML settings file"
        )
    for subparser in (load, rebuild):
        subparser.add_argument(
            "--run-time",
            dest="run",
            type=Run.at,
            help="an ISO-8601 time; repeat it to resume a failed run",
        )
    for subparser in (load, watch):
        subparser.add_argument(
            "--allow-backfill",
            action="store_true",
            help="admit years below the watermark",
        )
    watch.add_argument(
        "--every", default="1 minute", help="how often to look for new files"
    )
    export.add_argument("tables", nargs="+", metavar="table")
    export.add_argument("folder", help="each table goes to a subfolder of its name")
    job.add_argument("name", choices=sorted(catalog.jobs()), metavar="name")
    job.add_argument("data_dir")
    job.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet instead of showing it",
    )
    return parser
