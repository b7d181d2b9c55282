"""The command line: rebalance or load text files, or run any job over a folder of tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from counterweight import plans, streaming
from counterweight.plans import text_files
from counterweight.recipe import CHOICES, CONVERGING, Recipe
from counterweight.session import build_session
from counterweight.sources.files import require_disjoint_paths
from counterweight.sources.stored import write_table
from counterweight.sources.tables import LABEL

Jobs = dict[str, Callable[..., DataFrame]]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    _execute(_build_parser(), argv)


def run_job_command(jobs: Jobs, argv: Sequence[str] | None = None) -> None:
    """Execute ``run`` as a standalone command, using ``jobs`` instead of :func:`get_jobs`."""
    parser = argparse.ArgumentParser()
    _add_job_arguments(parser, jobs)
    _execute(parser, argv)


def get_jobs() -> Jobs:
    """Return the batch and streaming jobs for the modelling tables."""
    names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if module.name != "inputs"
    ]
    modules = [importlib.import_module(f"{plans.__name__}.{name}") for name in names]
    return discover_jobs(*modules, streaming)


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public ``(spark, data_dir)`` functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and function.__module__.startswith(module.__name__)
        and "data_dir" in inspect.signature(function).parameters
    }


def _execute(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("counterweight").setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except (ValueError, FileExistsError) as exc:
        parser.exit(2, f"{parser.prog}: error: {exc}\n")


def _oversample(spark: SparkSession, options: argparse.Namespace) -> None:
    recipe = Recipe(
        **{field.name: getattr(options, field.name) for field in fields(Recipe)}
    )
    if options.features is not None:
        text_files.rebalance_delimited(
            spark,
            options.input,
            options.output,
            options.features,
            options.delimiter or " ",
            recipe=recipe,
            single_file=options.single_file,
            partitions=options.partitions,
            quarantine=options.quarantine,
        )
    else:
        text_files.rebalance_csv(
            spark,
            options.input,
            options.output,
            recipe.fraction,
            recipe.k,
            options.delimiter or ",",
            label_col=options.label,
            drop_cols=options.drop,
            recipe=recipe,
            single_file=options.single_file,
            partitions=options.partitions,
            quarantine=options.quarantine,
        )


def _load_points(spark: SparkSession, options: argparse.Namespace) -> None:
    require_disjoint_paths(spark, options.input, options.output, options.quarantine)
    if options.features is not None:
        points = text_files.read_delimited_points(
            spark,
            options.input,
            options.features,
            options.delimiter or " ",
            partitions=options.partitions,
            quarantine=options.quarantine,
        )
    else:
        points = text_files.read_csv_points(
            spark,
            options.input,
            options.delimiter or ",",
            label_col=options.label,
            drop_cols=options.drop,
            partitions=options.partitions,
            quarantine=options.quarantine,
        )
    write_table(points, options.output).show(truncate=80)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    require_disjoint_paths(spark, options.data_dir, options.output)
    job = options.offered[options.job]
    paths = {
        "output": f"{options.output}/stored",
        "quarantine": f"{options.output}/quarantine",
    }
    path_params = paths.keys() & inspect.signature(job).parameters
    result = job(spark, options.data_dir, **{name: paths[name] for name in path_params})
    write_table(result, f"{options.output}/result").show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "input", help="text files, or a .parquet table with one row per line"
    )
    common.add_argument("output", help="a folder; earlier output in it is replaced")
    common.add_argument(
        "--delimiter", help="default: a comma, or a space with --features"
    )
    common.add_argument("--label", default=LABEL, help="the label column (%(default)s)")
    common.add_argument(
        "--drop", nargs="*", default=text_files.ID_COLUMNS, help="identifier columns"
    )
    common.add_argument(
        "--features",
        type=int,
        help="read lines of a label and this many features, with no header",
    )
    common.add_argument(
        "--partitions", type=int, help="spread the minority over so many partitions"
    )
    common.add_argument(
        "--quarantine", help="a folder for the records that cannot be used"
    )

    parser = argparse.ArgumentParser(prog="counterweight", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    oversample = commands.add_parser(
        "oversample", parents=[common], help="rebalance text files"
    )
    oversample.set_defaults(command=_oversample, **vars(CONVERGING))
    oversample.add_argument(
        "--fraction", type=float, help="share of points used as seeds (%(default)s)"
    )
    oversample.add_argument(
        "-k", "--k", type=int, help="neighbours to choose from (%(default)s)"
    )
    oversample.add_argument(
        "--threshold",
        type=float,
        help="class ratio below which rows are added (%(default)s)",
    )
    oversample.add_argument(
        "--stretch",
        type=float,
        help="above 1, accept neighbours that much farther away",
    )
    oversample.add_argument("--seed", type=int, help="random seed (%(default)s)")
    for name, choices in CHOICES.items():
        oversample.add_argument(
            f"--{name.replace('_', '-')}", choices=choices, help="(%(default)s)"
        )
    oversample.add_argument(
        "--single-file", action="store_true", help="write one part file"
    )

    points = commands.add_parser(
        "points", parents=[common], help="store the minority rows as vectors"
    )
    points.set_defaults(command=_load_points)

    _add_job_arguments(
        commands.add_parser("run", help="run a job over the modelling tables"),
        get_jobs(),
    )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, jobs: Jobs) -> None:
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser.set_defaults(command=_run_job, offered=jobs)
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of those listed below"
    )
    parser.add_argument("data_dir", help="the folder that holds the tables")
    parser.add_argument(
        "output", help="a folder for the result and for what the job stores"
    )
