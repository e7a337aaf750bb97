"""Publish datasets as versioned Parquet tables, and query, compare and check them."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gleanery.catalog.discovery import SEARCH_SCHEMA, has_facets, search
from gleanery.catalog.extractions import RECIPES
from gleanery.catalog.registration import register
from gleanery.jobs import get_job_options, discover_jobs
from gleanery.listings.crawl import Crawl
from gleanery.listings.records import LISTINGS
from gleanery.operators.changes import count_changes
from gleanery.plans.audit import audit_dataset
from gleanery.plans.dataset import Dataset, RunSummary, TooFewRecords
from gleanery.plans.reader import (
    diff_datasets,
    export_geoparquet,
    query_dataset,
    resolve,
)
from gleanery.plans.recipe import Recipe
from gleanery.session import build_session
from gleanery.sources.api import extract_file_records
from gleanery.sources.files import Folder, join_path
from gleanery.sources.json_files import SourceUnavailable, is_url, read_records
from gleanery.sources.versioned import ConcurrentWrite, VersionNotFound
from gleanery.sources.web import FetchPolicy, HttpSource, parse_headers

_DATASET_HELP = f"one of {', '.join(RECIPES)}, or the path of a TOML recipe"
_REF_HELP = "a dataset as id, id@YYYYMMDD or id@vNUMBER"
_INDEX_HELP = "the folder of the central index"
_ROOT_HELP = "the folder that holds all datasets"
# Failures that a message explains better than a traceback does.
_EXPECTED_FAILURES = (
    AnalysisException,
    ConcurrentWrite,
    FileExistsError,
    SourceUnavailable,
    TooFewRecords,
    VersionNotFound,
)


def _recipe(name: str) -> Recipe:
    try:
        return RECIPES.get(name) or Recipe.from_toml(
            Path(name).read_text(encoding="utf-8")
        )
    except (OSError, KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"expected {_DATASET_HELP}: {error!r}"
        ) from error


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made job on a folder of input tables."""
    job = discover_jobs()[args.name]
    return job(
        spark,
        args.data_dir,
        **{o.name: getattr(args, o.name) for o in get_job_options(job)},
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> RunSummary:
    """Extract a dataset from its source and publish it as a new version."""
    summary = args.dataset.publish(spark, args.root, args.time, args.source)
    if args.index:
        _register(spark, args)
    return summary


def _register(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Enter a published dataset in an index, or bring its entry up to date."""
    return register([Dataset(spark, args.dataset.manifest, args.root)], args.index)


def _export(spark: SparkSession, args: argparse.Namespace) -> str:
    """Hand a version of a dataset with a geometry to mapping tools, as GeoParquet."""
    return f"{export_geoparquet(spark, args.root, args.ref, args.location).count()} rows exported"


def _crawl(spark: SparkSession, args: argparse.Namespace) -> RunSummary:
    """Crawl a live listings API, area by area and tile by tile, and publish what is found."""
    policy = FetchPolicy(parse_headers(args.header), args.rate_limit, tries=args.tries)
    crawl = Crawl(Dataset(spark, LISTINGS, args.root), policy, args.waves)
    if args.resume:
        crawl.resume(crawl.areas.read(), HttpSource(args.tiles_url))
    else:
        coverage = read_records(spark, args.coverage)
        areas = crawl.search_areas(
            coverage, HttpSource(args.areas_url), args.search_step
        )
        crawl.start(areas, HttpSource(args.tiles_url))
    return crawl.publish(args.time)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL on a published dataset, which is the table `data`."""
    return query_dataset(spark, args.root, args.ref, args.sql, as_of=args.as_of)


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the versions of a published dataset."""
    table, _ = resolve(spark, args.root, args.ref)
    return table.history().orderBy("snapshot_id")


def _diff(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the rows that differ between two versions."""
    changes = diff_datasets(spark, args.root, args.old, args.new, args.keys)
    return count_changes(changes) if args.counts else changes


def _restore(spark: SparkSession, args: argparse.Namespace) -> RunSummary:
    """Make an earlier version current again."""
    dataset = Dataset(spark, args.dataset.manifest, args.root)
    return dataset.summarize(dataset.table.restore(args.version, at=args.time))


def _expire(spark: SparkSession, args: argparse.Namespace) -> str:
    """Apply a dataset's retention, and list the data that may now be deleted."""
    return "\n".join(
        Dataset(spark, args.dataset.manifest, args.root).expire_old_versions()
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check a published dataset against its manifest."""
    boxes = read_records(spark, args.coverage) if args.coverage else None
    return audit_dataset(
        Dataset(spark, args.dataset.manifest, args.root), args.time, boxes
    )


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find datasets in a registry by keyword, category or place."""
    location = args.registry
    if not is_url(location) and Folder(spark, location).exists("datasets"):
        location = join_path(location, "datasets")
    if args.records_path:
        entries = extract_file_records(
            spark, location, args.records_path, SEARCH_SCHEMA
        )
    else:
        entries = read_records(spark, location, SEARCH_SCHEMA)
    entries = entries.filter(has_facets(args.category, args.geography))
    return (
        search(entries, args.terms)
        if args.terms
        else entries.select("id", "name", "category")
    )


def _add_job_commands(
    parser: argparse.ArgumentParser, output: argparse.ArgumentParser
) -> None:
    """Give `parser` a command for each ready-made job, with a flag for each of its options."""
    parser.set_defaults(action=_job)
    names = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, job in discover_jobs().items():
        purpose = inspect.getdoc(job)
        summary = purpose.partition("\n")[0].replace("%", "%%")
        own = names.add_parser(
            name, parents=[output], help=summary, description=purpose
        )
        own.add_argument("data_dir", help="the folder of input tables")
        for option in get_job_options(job):
            kind, *_ = typing.get_args(option.annotation) or [option.annotation]
            own.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=datetime.fromisoformat if kind is datetime else kind,
                nargs="+" if isinstance(option.default, tuple) else None,
                default=option.default,
                help="default: %(default)s",
            )


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--save", metavar="FOLDER", help="write a whole result as Parquet"
    )
    output.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="or show this much"
    )
    moment = {"type": datetime.fromisoformat, "metavar": "ISO_TIME"}
    shared = argparse.ArgumentParser(add_help=False, parents=[output])
    shared.add_argument(
        "--time", **moment, default=datetime.now(UTC), help="instead of now"
    )
    parser = argparse.ArgumentParser("gleanery", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, **positional: str) -> Callable:
        name = action.__name__.lstrip("_")
        purpose = action.__doc__
        own = commands.add_parser(
            name, parents=[shared], help=purpose, description=purpose
        )
        own.set_defaults(action=action)
        for argument, meaning in positional.items():
            own.add_argument(
                argument, type=_recipe if argument == "dataset" else str, help=meaning
            )
        return own.add_argument

    _add_job_commands(
        commands.add_parser("job", help=_job.__doc__, description=_job.__doc__), output
    )
    add = command(_publish, dataset=_DATASET_HELP, root=_ROOT_HELP)
    add(
        "--source",
        help="a URL, JSON files or *.parquet, instead of the recipe's source",
    )
    add("--index", help=f"{_INDEX_HELP}, to register the dataset in")
    command(_register, dataset=_DATASET_HELP, root=_ROOT_HELP, index=_INDEX_HELP)
    command(
        _export,
        root=_ROOT_HELP,
        ref=_REF_HELP,
        location="a new folder, or that of an earlier export",
    )
    add = command(
        _crawl, coverage="a table of countries and their boxes", root=_ROOT_HELP
    )
    add("--areas-url", required=True)
    add("--tiles-url", required=True)
    add("--header", action="append", default=[], metavar="NAME:VALUE")
    add("--rate-limit", type=float, help="requests per second, over the whole cluster")
    add("--tries", type=int, default=3)
    add(
        "--search-step",
        type=Decimal,
        help="search for areas in boxes of this many degrees",
    )
    add("--waves", type=int, default=1, help="store the answers in this many parts")
    add(
        "--resume",
        action="store_true",
        help="request only what the last crawl still lacks",
    )
    add = command(_query, root=_ROOT_HELP, ref=_REF_HELP, sql="a query")
    add("--as-of", **moment, help="read the version that was current then")
    command(_history, root=_ROOT_HELP, ref="a dataset's id")
    add = command(_diff, root=_ROOT_HELP, old=_REF_HELP, new=_REF_HELP)
    add("--keys", nargs="+", default=[], help="match rows by these columns")
    add("--counts", action="store_true", help="only count the changes of each kind")
    add = command(_restore, dataset=_DATASET_HELP, root=_ROOT_HELP)
    add("version", type=int)
    command(_expire, dataset=_DATASET_HELP, root=_ROOT_HELP)
    add = command(_audit, dataset=_DATASET_HELP, root=_ROOT_HELP)
    add(
        "--coverage",
        help="a table of countries and the boxes that their rows must lie in",
    )
    add = command(
        _search, registry=f"{_INDEX_HELP}, or entries as JSON files or *.parquet"
    )
    add("--records-path", help="where the entries lie in a wrapped document")
    add("terms", nargs="*")
    add("--category")
    add("--geography")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, in `spark` or in a session of the library's own."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result = args.action(spark or build_session(), args)
    except _EXPECTED_FAILURES as failure:
        raise SystemExit(f"gleanery: {failure}") from failure
    if not isinstance(result, DataFrame):
        print(result)
    elif args.save:
        result.write.parquet(args.save, compression="zstd")
    else:
        result.show(args.show, truncate=False)
