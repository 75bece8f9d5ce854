"""Command-line interface: build stages, encode names, import logs, or run one query over a folder of input tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.encoders.models import CLUSTERING_PROMPT, ModelEncoder, scan_model_folder
from tillroll.encoders.trigrams import TrigramEncoder
from tillroll.plans.encoding import encode_with_model
from tillroll.plans.importing import TILL_TIME_FORMATS, import_logs
from tillroll.plans.stages import STAGES, RawFiles, run_all_stages
from tillroll.queries import (
    browse,
    categorize,
    enrich,
    geometry,
    ingest,
    labels,
    quality,
    reports,
    streams,
    unify,
)
from tillroll.session import build_session
from tillroll.sources.tables import Table

_QUERY_MODULES = (
    ingest,
    unify,
    browse,
    labels,
    quality,
    reports,
    enrich,
    geometry,
    categorize,
    streams,
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, defaulting to ``sys.argv``. Job reports are logged to standard error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    args.run(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Receipt analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the queries").set_defaults(
        run=_list_queries
    )

    query_parser = subparsers.add_parser(
        "query", help="run one query over a folder of input tables"
    )
    query_parser.add_argument("name", choices=available_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, some rows are shown",
    )
    query_parser.set_defaults(run=_run_query)

    stages_parser = subparsers.add_parser(
        "stages", help="build or resume a stage and all that it needs"
    )
    for name in ("page-log", "body-log", "check-headers", "check-lines"):
        stages_parser.add_argument(f"--{name}", help="gzip file, or folder of them")
    stages_parser.add_argument(
        "--storage", required=True, help="folder of the stage tables"
    )
    stages_parser.add_argument(
        "--until",
        default="cleaned",
        choices=STAGES,
        help="the wanted stage (default: cleaned)",
    )
    encoder_group = stages_parser.add_mutually_exclusive_group()
    encoder_group.add_argument("--trigrams", help="Parquet table of trigram weights")
    encoder_group.add_argument(
        "--model", help="folder with model.onnx and tokenizer.json"
    )
    stages_parser.add_argument(
        "--approximate", action="store_true", help="cluster from approximate neighbours"
    )
    stages_parser.add_argument(
        "--rebuild",
        nargs="+",
        default=(),
        choices=STAGES,
        help="build these stages anew",
    )
    stages_parser.set_defaults(run=_run_stages)

    encode_parser = subparsers.add_parser(
        "encode",
        help="encode the distinct values of a column 'name' with a sentence model",
    )
    encode_parser.add_argument("names", help="Parquet file or folder")
    encode_parser.add_argument(
        "--model", required=True, help="folder with model.onnx and tokenizer.json"
    )
    encode_parser.add_argument(
        "--table", required=True, help="folder of the table of vectors"
    )
    encode_parser.set_defaults(run=_encode)
    for subparser in (stages_parser, encode_parser):
        subparser.add_argument(
            "--prompt",
            default=CLUSTERING_PROMPT,
            help="the model's prompt by name; '' for none",
        )

    import_parser = subparsers.add_parser(
        "import", help="keep each receipt's last listing and body from two plain logs"
    )
    for name in ("page-log", "body-log"):
        import_parser.add_argument(
            f"--{name}", required=True, help="gzip file, or folder of them"
        )
    import_parser.add_argument(
        "--table", required=True, help="folder of the table of receipts"
    )
    import_parser.add_argument(
        "--time-formats",
        nargs="*",
        default=TILL_TIME_FORMATS,
        help="formats besides ISO text",
    )
    import_parser.set_defaults(run=_import_logs)
    return parser


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in available_queries().items():
        print(f"{name:30}{query.__doc__}")


def _run_query(args: argparse.Namespace) -> None:
    result = available_queries()[args.name](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _run_stages(args: argparse.Namespace) -> None:
    spark, encoder = build_session(), None
    if args.model:
        encoder = ModelEncoder.from_onnx_files(
            scan_model_folder(spark, args.model), args.prompt or None
        )
    elif args.trigrams:
        encoder = TrigramEncoder(spark.read.parquet(args.trigrams))
    raw_files = RawFiles(
        args.page_log, args.body_log, args.check_headers, args.check_lines
    )
    exact = not args.approximate
    run_all_stages(
        spark, raw_files, args.storage, encoder, args.rebuild, args.until, exact
    ).rows.show()


def _encode(args: argparse.Namespace) -> None:
    spark = build_session()
    names = spark.read.parquet(args.names)
    model_files = scan_model_folder(spark, args.model)
    encode_with_model(names, model_files, Table(spark, args.table), args.prompt or None)


def _import_logs(args: argparse.Namespace) -> None:
    import_logs(
        args.page_log,
        args.body_log,
        Table(build_session(), args.table),
        args.time_formats,
    )
