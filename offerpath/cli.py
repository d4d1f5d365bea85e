"""Train a model from log files, serve requests from it, or run a ready-made query."""

import argparse
import logging
from collections.abc import Sequence

from offerpath.checks import InputError
from offerpath.operators.exploration import DEFAULT_EXPLORATION, Exploration
from offerpath.operators.values import FitSettings
from offerpath.plans.serving import serve_from_files
from offerpath.plans.training import JOB_SETTINGS, train_from_folder
from offerpath.queries.index import all_queries
from offerpath.session import build_session
from offerpath.sources.exports import find_latest_export
from offerpath.sources.tables import Table


def _run_train(args: argparse.Namespace) -> str:
    spark = build_session("offerpath-train")
    settings = FitSettings(discount=args.discount, depth=args.depth)
    train_from_folder(spark, args.import_folder, args.model_path, settings)
    return find_latest_export(spark, args.model_path)


def _run_serve(args: argparse.Namespace) -> str:
    exploration = Exploration(rate=args.exploration_rate, seed=args.seed)
    requests = build_session("offerpath-serve").read.parquet(args.requests)
    slates = serve_from_files(
        requests, args.model_path, args.output_folder, exploration
    )
    return slates.versions.newest().folder


def _run_query(args: argparse.Namespace) -> str:
    spark = build_session(f"offerpath-{args.name}")
    output_table = Table(spark, args.output_path)
    output_table.replace(all_queries()[args.name](spark, args.tables))
    return output_table.versions.newest().folder


def _list_queries(args: argparse.Namespace) -> str:
    return "\n".join(
        f"{name}: {query.__doc__}" for name, query in all_queries().items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offerpath", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    train = subparsers.add_parser(
        "train", help="fit a folder of log files and export the model as CSV"
    )
    train.add_argument("import_folder", help="folder of pipe-separated log files")
    train.add_argument("model_path", help="where to export the model")
    train.add_argument("--depth", type=int, default=JOB_SETTINGS.depth)
    train.add_argument("--discount", type=float, default=JOB_SETTINGS.discount)
    train.set_defaults(job=_run_train)

    serve = subparsers.add_parser(
        "serve", help="answer a table of requests from a model's CSV files"
    )
    serve.add_argument(
        "model_path", help="an export, a folder of CSV files or one file"
    )
    serve.add_argument(
        "requests", help="Parquet table with request_id, state and amount"
    )
    serve.add_argument(
        "output_folder", help="where to write the slates and rejected records"
    )
    serve.add_argument(
        "--exploration-rate", type=float, default=DEFAULT_EXPLORATION.rate
    )
    serve.add_argument("--seed", type=int, default=DEFAULT_EXPLORATION.seed)
    serve.set_defaults(job=_run_serve)

    query = subparsers.add_parser(
        "query", help="run a ready-made query and store its result as Parquet"
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("tables", help="folder of the shop's Parquet tables")
    query.add_argument("output_path", help="where to write the result")
    query.set_defaults(job=_run_query)

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        job=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Jobs print their output directory."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        print(args.job(args))
    except InputError as error:
        parser.exit(1, f"offerpath: {error}\n")
