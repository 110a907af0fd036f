"""Command-line interface to list jobs, run a job, or train on your own table."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from slopewise.jobs import all_jobs
from slopewise.operators.evaluation import with_mse
from slopewise.operators.fitting import last_visits
from slopewise.operators.preparation import assemble, from_columns, from_vectors
from slopewise.operators.recording import fit_and_record
from slopewise.optimizers import OPTIMIZERS
from slopewise.storage.tables import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The master and all other Spark configuration come from ``spark-submit``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in all_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        runner = (
            _build_job_runner(args)
            if args.command == "run"
            else _build_fit_runner(args)
        )
    except (TypeError, ValueError) as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("slopewise").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("slopewise")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = runner(spark)
    if args.output:
        result = Workspace(spark, args.output).table("result").replace(result)
    result.show(args.show, truncate=False)


def _build_job_runner(args: argparse.Namespace) -> Callable[[SparkSession], DataFrame]:
    job = all_jobs()[args.job]
    job_kwargs = dict(args.settings)
    signature = inspect.signature(job)
    if "output_dir" in signature.parameters:
        job_kwargs["output_dir"] = args.output
    signature.bind(None, args.data, **job_kwargs)
    return lambda spark: job(spark, args.data, **job_kwargs)


def _build_fit_runner(args: argparse.Namespace) -> Callable[[SparkSession], DataFrame]:
    optimizer = OPTIMIZERS[args.optimizer](**dict(args.settings))
    if args.width and len(args.features) > 1:
        raise ValueError("--width goes with a single feature column that holds lists")

    def train(spark: SparkSession) -> DataFrame:
        input_df = spark.read.parquet(args.table)
        if args.width:
            examples = assemble(input_df, args.features[0], args.label, args.row_id)
            training = from_vectors(examples, args.width, args.repeats)
        else:
            training = from_columns(
                input_df,
                args.features,
                args.label,
                args.row_id,
                has_repeats=args.repeats,
            )
        final_weights_df = last_visits(fit_and_record(training, optimizer, args.output))
        return with_mse(training, final_weights_df).select(
            "run", "step", "epoch", "weights", "mse"
        )

    return train


def _parse_setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="slopewise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show what each job does")

    run_parser = subparsers.add_parser(
        "run", help="run a job on a folder of input tables"
    )
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")

    fit_parser = subparsers.add_parser("fit", help="train on any Parquet table")
    fit_parser.add_argument("optimizer", choices=OPTIMIZERS)
    fit_parser.add_argument("--table", required=True, help="the path of the table")
    fit_parser.add_argument(
        "--features",
        required=True,
        nargs="+",
        help="numeric columns, or one column of lists",
    )
    fit_parser.add_argument(
        "--width",
        type=int,
        help="the length of the lists, if the features are in one column",
    )
    fit_parser.add_argument("--label", default="label", help="the column to predict")
    fit_parser.add_argument(
        "--row-id",
        default="row_id",
        help="the column that sets blocks and visiting order",
    )
    fit_parser.add_argument(
        "--repeats", action="store_true", help="the table may hold a row more than once"
    )

    for subparser in (run_parser, fit_parser):
        subparser.add_argument(
            "--output", help="the folder for the stored tables and the table 'result'"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        subparser.add_argument(
            "--set",
            dest="settings",
            type=_parse_setting,
            nargs="+",
            default=[],
            metavar="NAME=JSON",
            help="parameters of the job or the optimizer",
        )
    return parser
