"""Command-line interface: ``python -m shelfcast <job> --input <folder> --output <folder>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from shelfcast import plans
from shelfcast.session import build_session
from shelfcast.settings import DEFAULTS, PRUNING_RULES, Horizon, Settings
from shelfcast.sources.folders import Folder
from shelfcast.streaming import jobs as streaming_jobs

Job = Callable[..., DataFrame]

_TREE_OPTIONS = ("trees", "learning_rate", "rows_per_task")


def get_available_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions in job modules whose first parameters are ``spark, input_dir``."""
    modules = [
        import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in (*modules, streaming_jobs)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments and attach the run configuration as ``settings``."""
    jobs = get_available_jobs()
    summaries = [
        f"  {name}: {inspect.getdoc(jobs[name]).splitlines()[0]}"
        for name in sorted(jobs)
    ]
    parser = argparse.ArgumentParser(
        prog="shelfcast",
        description="Weekly retail demand forecasting on Spark.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add_arg = parser.add_argument
    add_arg("job", choices=jobs, metavar="job", help="one of the jobs below")
    add_arg("--input", required=True, help="folder of the input tables")
    add_arg(
        "--output",
        help="folder for the results; without it, the first rows are shown and nothing is kept",
    )
    add_arg(
        "--table",
        action="append",
        default=[],
        nargs=2,
        metavar=("NAME", "FILE"),
        help="read table NAME from FILE",
    )
    add_arg(
        "--model-dir", help="model registry, for the jobs that can use a saved model"
    )
    add_arg(
        "--start",
        type=date.fromisoformat,
        default=DEFAULTS.horizon.start,
        help="first Monday to forecast",
    )
    add_arg(
        "--weeks",
        type=int,
        default=DEFAULTS.horizon.weeks,
        help="number of weeks to forecast",
    )
    add_arg(
        "--active-quarter",
        type=int,
        default=DEFAULTS.active_quarter,
        help="forecast the pairs that sold in it",
    )
    add_arg("--active-year", type=int, help="count only this year's active quarter")
    add_arg(
        "--row-limit",
        type=int,
        default=DEFAULTS.row_limit,
        help="drop zero forecasts above this many rows",
    )
    add_arg(
        "--trials",
        type=int,
        default=DEFAULTS.search.trials,
        help="number of tree settings to try",
    )
    add_arg(
        "--pruning",
        choices=PRUNING_RULES,
        default=DEFAULTS.search.pruning,
        help="when trials are compared",
    )
    add_arg(
        "--trees",
        type=int,
        default=DEFAULTS.trees.trees,
        help="number of trees, for the jobs that do not search",
    )
    add_arg(
        "--learning-rate",
        type=float,
        default=DEFAULTS.trees.learning_rate,
        help="weight of each of those trees",
    )
    add_arg(
        "--rows-per-task",
        type=int,
        default=DEFAULTS.trees.rows_per_task,
        help="training rows in a task of a fit",
    )
    add_arg(
        "--label-horizons",
        type=int,
        default=DEFAULTS.sale_chance_horizons,
        help="past horizons for sale chances",
    )
    add_arg(
        "--origin",
        type=date.fromisoformat,
        action="append",
        default=[],
        help="a Monday of the operating cycle",
    )
    add_arg("--seed", type=int, default=DEFAULTS.seed, help="fixes every random choice")
    add_arg(
        "--poll-interval",
        help="keep a stream running, looking for new files this often, such as '5 minutes'",
    )
    args = parser.parse_args(argv)
    if (
        args.model_dir
        and "model_dir" not in inspect.signature(jobs[args.job]).parameters
    ):
        parser.error(f"{args.job} does not use a saved model")
    try:
        args.settings = _settings(args)
    except ValueError as error:
        parser.error(str(error))
    return args


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. With ``--output``, write the result to ``<output>/<job>`` unless the job writes its own."""
    job = get_available_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    optional_kwargs = {
        "output_dir": args.output,
        "model_dir": args.model_dir,
        "settings": args.settings,
    }
    result = job(
        spark,
        args.input,
        **{
            name: value for name, value in optional_kwargs.items() if name in job_params
        },
    )
    if args.output is None or "output_dir" in job_params:
        return result
    return (Folder(spark, args.output) / args.job).write_table(result)


def main() -> None:
    """Run a job from the command line and show the first rows of its result."""
    args = parse_arguments()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    with build_session() as spark:
        run_job(spark, args).show(truncate=40)


def _settings(args: argparse.Namespace) -> Settings:
    return Settings(
        horizon=Horizon(args.start, args.weeks),
        active_quarter=args.active_quarter,
        active_year=args.active_year,
        row_limit=args.row_limit,
        seed=args.seed,
        search=replace(DEFAULTS.search, trials=args.trials, pruning=args.pruning),
        trees=replace(
            DEFAULTS.trees, **{name: getattr(args, name) for name in _TREE_OPTIONS}
        ),
        sale_chance_horizons=args.label_horizons,
        cycle_origins=tuple(args.origin),
        feed_poll_interval=args.poll_interval,
        table_files=dict(args.table),
    )
