"""The command line: one command per job, for a scheduler or a person to call."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from chartlake import commands
from chartlake.jobs.medallion import STAGES
from chartlake.quality.faults import QualityError
from chartlake.quality.gate import DEFAULT_THRESHOLDS
from chartlake.registry import all_queries
from chartlake.schemas import CORE_REGIONS
from chartlake.session import start_session

log = logging.getLogger(__name__)

# The exit status when a gate refuses the data, so that a scheduler can tell it from a crash.
EXIT_REJECTED = 3


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:28} {_get_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("chartlake").setLevel(logging.INFO)
    spark = start_session(f"chartlake {options.command}", dict(options.conf))
    try:
        options.run(spark, options)
    except QualityError as error:
        log.error("%s", error)
        return EXIT_REJECTED
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chartlake",
        description="Build and query a lake of trending-video charts.",
        epilog="A TABLE is a Parquet path if it has a slash, and otherwise a catalog name.",
    )
    choices = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    choices.add_parser("list", help="List the ready-made queries.")

    def command(run: Callable, *option_groups: Callable) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        summary = _get_docstring_summary(run)
        own = choices.add_parser(name, help=summary, description=inspect.getdoc(run))
        own.set_defaults(run=run)
        own.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            help="a Spark setting, KEY=VALUE",
        )
        for add_options in option_groups:
            add_options(own)
        return own

    query = command(commands.query)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds the source tables"
    )
    query.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the whole result"
    )

    land = command(commands.land, _lake)
    land.add_argument(
        "--calls", required=True, metavar="TABLE", help="the log of service calls"
    )

    for load_files in (commands.load_exports, commands.load_polls):
        loader = command(load_files, _lake)
        loader.add_argument(
            "--files", required=True, metavar="FOLDER", help="has region= folders"
        )

    command(commands.categories, _lake, _category_sources)

    silver = command(commands.silver, _lake, _silver_table, _bronze_sources)
    modes = ("rebuild", "strict", "upsert")
    silver.add_argument(
        "--mode", choices=modes, required=True, help="how stored rows are treated"
    )

    single = command(commands.single_source, _lake, _silver_table, _unseen)
    single.add_argument(
        "--bronze", required=True, metavar="TABLE", help="flat or nested"
    )
    single.add_argument("--regions", nargs="+", default=CORE_REGIONS)

    quality = command(commands.quality, _lake, _stored_table, _silver_sources, _limits)
    checked = {
        "metavar": ("TABLE", "COLUMN"),
        "help": "a table and its critical columns",
    }
    quality.add_argument("--check", action="append", nargs="+", default=[], **checked)
    quality.add_argument(
        "--ranged", metavar="COLUMN", help="must be from 0 to --max-views there"
    )

    command(commands.gold, _lake, _stored_table, _silver_sources)
    command(commands.refresh_daily, _lake, _stored_table, _silver_sources)

    channels = command(commands.refresh_channels, _lake)
    channels.add_argument(
        "--batch", required=True, metavar="TABLE", help="the new Silver rows"
    )
    channels.add_argument(
        "--number", required=True, type=int, help="the batch's, counted from 1"
    )

    medallion = command(
        commands.medallion, _lake, _bronze_sources, _category_sources, _limits
    )
    medallion.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    _unseen(medallion)

    command(commands.compact, _lake, _stored_table)
    command(commands.backfill, _lake, _silver_table, _bronze_sources)

    replay = command(commands.replay, _lake, _silver_table)
    replay.add_argument(
        "--load", required=True, help="the job name that quarantined the rows"
    )

    purge = command(commands.purge, _lake, _stored_table)
    purge.add_argument(
        "--videos", required=True, metavar="TABLE", help="has a column video_id"
    )
    purge.add_argument(
        "--categories", metavar="TABLE", help="in place of the lake's own"
    )

    stream = command(commands.stream, _lake)
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument(
        "--inbox", required=True, nargs="+", help="a folder or pattern per source"
    )
    stream.add_argument("--polls-as", choices=("parquet", "json"), default="parquet")
    stream.add_argument(
        "--batch-bytes", type=int, help="cut a backlog into batches of this size"
    )
    return parser


def _lake(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--lake", required=True, metavar="FOLDER", help="the root of the lake"
    )
    parser.add_argument(
        "--database", default="chartlake", help="where tables are registered"
    )
    parser.add_argument(
        "--job-name", help="files the run's records; command and time if unset"
    )
    parser.add_argument(
        "--run-at", type=_instant, default=datetime.now(UTC), help="an ISO time"
    )


def _stored_table(parser: argparse.ArgumentParser) -> None:
    _silver_table(parser, commands.STORED_LAYOUTS)


def _silver_table(
    parser: argparse.ArgumentParser, layouts: dict = commands.SILVER_LAYOUTS
) -> None:
    parser.add_argument(
        "--by", choices=layouts, default="region-day", help="Silver's layout"
    )
    parser.add_argument(
        "--table", help="Silver's name in the lake, if not the layout's usual one"
    )


def _bronze_sources(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--flat", metavar="TABLE", help="records of the flat export")
    parser.add_argument("--responses", metavar="TABLE", help="polled charts")
    parser.add_argument(
        "--exports", metavar="FOLDER", help="CSV files in region= folders"
    )
    parser.add_argument(
        "--polls", metavar="FOLDER", help="JSON files in region=/date= folders"
    )


def _unseen(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--unseen", action="store_true", help="read only the folders' new files"
    )


def _category_sources(parser: argparse.ArgumentParser) -> None:
    either = parser.add_mutually_exclusive_group(required=True)
    either.add_argument(
        "--notices", metavar="TABLE", help="category files with their bodies"
    )
    either.add_argument(
        "--lists", metavar="FOLDER", help="category files in region= folders"
    )


def _silver_sources(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--statistics", metavar="TABLE", help="in place of the lake's own"
    )
    parser.add_argument(
        "--categories", metavar="TABLE", help="in place of the lake's own"
    )


def _limits(parser: argparse.ArgumentParser) -> None:
    for name, default in vars(DEFAULT_THRESHOLDS).items():
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag, type=type(default), default=default, help=f"{default} if unset"
        )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)
