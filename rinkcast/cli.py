"""The command line: forecast from two folders of CSV files, or run any job on stored tables."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rinkcast import plans, streaming
from rinkcast.plans.forecasts import forecast, forecast_by_name
from rinkcast.plans.seasons import read_downloads
from rinkcast.session import build_session
from rinkcast.settings import DEFAULTS, MODEL_TYPES, MODELS_PER_TYPE, Settings
from rinkcast.sources.store import read_stored_table, replace_table


def _is_job(function: object) -> bool:
    if not inspect.isfunction(function) or function.__name__.startswith("_"):
        return False
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public job functions that take ``(spark, data_dir)`` and return a DataFrame."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, _is_job)
        if function.__module__ == module.__name__
    }


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    common.add_argument("--current-year", type=int, default=DEFAULTS.current_year)
    common.add_argument("--first-season", type=int, default=DEFAULTS.first_season)
    common.add_argument(
        "--weights", type=json.loads, default=DEFAULTS.weights, help="as JSON"
    )
    common.add_argument("--seed", type=int, default=DEFAULTS.seed)
    common.add_argument(
        "--extra-metric", action="append", default=[], help="a further column"
    )
    common.add_argument("--season-as-feature", action="store_true")
    common.add_argument("--id-as-feature", action="store_true")

    parser = argparse.ArgumentParser(prog="rinkcast", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs")

    run_parser = commands.add_parser(
        "run", parents=[common], help="run one job on stored tables"
    )
    run_parser.add_argument("job", choices=sorted(find_jobs()), metavar="job")
    run_parser.add_argument("data_dir", help="folder of the input tables")
    run_parser.add_argument(
        "--output", help="folder for the job's tables and, as 'result', its rows"
    )

    forecast_parser = commands.add_parser(
        "forecast", parents=[common], help="forecast from CSV files"
    )
    forecast_parser.add_argument(
        "situation_dir", help="folder of the statistics provider's files"
    )
    forecast_parser.add_argument(
        "box_dir", help="folder of the box-score provider's files"
    )
    forecast_parser.add_argument(
        "output", help="folder for models, predictions and the leaderboard"
    )
    forecast_parser.add_argument(
        "--models-per-type", type=int, help="members per lookback and family"
    )
    forecast_parser.add_argument(
        "--run-id", help="name of the run; give it again to resume a stopped one"
    )
    mode = forecast_parser.add_mutually_exclusive_group()
    mode.add_argument(
        "--by-name", action="store_true", help="identify players by name and team"
    )
    mode.add_argument(
        "--keep-models", action="store_true", help="score with all stored models"
    )
    return parser


def _run_job(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    job = find_jobs()[args.job]
    options = {"output_dir": args.output, "settings": settings}
    kwargs = {
        name: options[name]
        for name in inspect.signature(job).parameters
        if name in options
    }
    result = job(spark, args.data_dir, **kwargs)
    if not args.output:
        return result
    replace_table(result, f"{args.output}/result")
    return read_stored_table(spark, f"{args.output}/result")


def _forecast(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    dirs = args.situation_dir, args.box_dir, args.output
    archive = read_downloads(
        spark, *dirs, settings, loose_headers=True, by_name=args.by_name
    )
    counts = dict.fromkeys(MODEL_TYPES, args.models_per_type or MODELS_PER_TYPE)
    if args.by_name:
        return forecast_by_name(archive, args.output, counts, run_id=args.run_id)
    counts = counts if args.models_per_type else None
    return forecast(
        archive, args.output, counts, retrain=not args.keep_models, run_id=args.run_id
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(find_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    settings = Settings(
        args.current_year,
        args.first_season,
        args.weights,
        seed=args.seed,
        extra_metrics=tuple(args.extra_metric),
        season_as_feature=args.season_as_feature,
        id_as_feature=args.id_as_feature,
    )
    command = _run_job if args.command == "run" else _forecast
    result = command(build_session(args.master), args, settings)
    (result.orderBy("place") if "place" in result.columns else result).show(truncate=60)
