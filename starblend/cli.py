"""Command-line interface: ``run`` and ``exports`` run the full pipeline; ``job`` runs one job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starblend import queries
from starblend.analytics.serving import MAX_SHOWCASE_USERS, showcase
from starblend.models.tuning import parameter_grid
from starblend.plans.end_to_end import run_end_to_end, run_from_exports
from starblend.reporting import logger, log_metrics
from starblend.session import build_session
from starblend.settings import (
    DEFAULT_LIST_LENGTH,
    FactorSettings,
    RunSettings,
    require_count,
)
from starblend.sources.tables import StoredTable

_MAX_DISPLAY_ROWS = 200


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``starblend.queries`` functions that take ``data_dir``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public and "data_dir" in inspect.signature(function).parameters:
                jobs[name] = function
    return jobs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starblend", description="Review analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    run = commands.add_parser(
        "run", help="train, recommend to every active user and export"
    )
    run.add_argument(
        "data_dir", help="folder with reviews, product_meta and maybe stop_words"
    )
    run.add_argument(
        "output_dir", help="folder for stages, recommendations and reports"
    )
    run.add_argument(
        "--list-length", type=int, default=DEFAULT_LIST_LENGTH, help="1 to 10"
    )
    run.add_argument(
        "--sample-size", type=int, help="use only this many reviews, from the start"
    )
    run.add_argument(
        "--min-ratings", type=int, default=1, help="drop sparser users and products"
    )
    run.add_argument(
        "--tune", action="store_true", help="choose among eight recommender settings"
    )
    run.add_argument("--no-reports", action="store_true", help="skip the report tables")
    run.add_argument(
        "--showcase", type=int, default=0, help="print this many users' lists"
    )

    exports = commands.add_parser("exports", help="the same, from raw JSON Lines files")
    exports.add_argument("reviews", help="file, folder or pattern of the review export")
    exports.add_argument(
        "products", help="file, folder or pattern of the catalogue export"
    )
    exports.add_argument(
        "output_dir", help="folder for staging, recommendations and reports"
    )

    job = commands.add_parser("job", help="run one job and print or store its result")
    job.add_argument("name", choices=sorted(available_jobs()), metavar="name")
    job.add_argument("data_dir", help="folder with the input tables")
    job.add_argument(
        "--run-dir", help="where to keep trained stages, or find earlier ones"
    )
    job.add_argument("--output-dir", help="where a job that writes tables puts them")
    job.add_argument(
        "--save-as", help="store the result as a table here instead of printing it"
    )

    commands.add_parser("jobs", help="list the jobs")
    return parser


def _run(parser: argparse.ArgumentParser, options: argparse.Namespace) -> None:
    try:
        require_count("showcase", options.showcase, low=0, high=MAX_SHOWCASE_USERS)
        settings = RunSettings(
            sample_size=options.sample_size,
            min_ratings=options.min_ratings,
            factors=parameter_grid() if options.tune else (FactorSettings(),),
            list_length=options.list_length,
        )
    except ValueError as error:
        parser.error(str(error))
    dirs = (options.data_dir, options.output_dir)
    run = run_end_to_end(
        build_session(), *dirs, settings, reports=not options.no_reports
    ).run
    if options.showcase:
        sample = showcase(
            run.model, run.ratings, options.showcase, settings.list_length
        )
        sample.orderBy("user_id", "section", "position").show(_MAX_DISPLAY_ROWS)


def _run_job(parser: argparse.ArgumentParser, options: argparse.Namespace) -> None:
    job = available_jobs()[options.name]
    dirs = {"run_dir": options.run_dir, "output_dir": options.output_dir}
    job_kwargs = {name: path for name, path in dirs.items() if path}
    for name in job_kwargs.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{options.name} takes no --{name.replace('_', '-')}")
    result = job(build_session(), options.data_dir, **job_kwargs)
    if options.save_as:
        table = StoredTable(result.sparkSession, options.save_as)
        table.replace(result)
        log_metrics(options.name, result=table.parts()[0])
    else:
        result.show(_MAX_DISPLAY_ROWS)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting before Spark starts if the arguments are invalid."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    if options.command == "run":
        _run(parser, options)
    elif options.command == "exports":
        run_from_exports(
            build_session(), options.reviews, options.products, options.output_dir
        )
    elif options.command == "job":
        _run_job(parser, options)
    else:
        for name, job in sorted(available_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
