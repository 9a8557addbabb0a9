"""Command-line interface with one subcommand per job. Each subcommand writes a report and prints it."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from fairsketch.functions.hashing import DEFAULT_PRIME
from fairsketch.jobs import formats
from fairsketch.jobs.clustering import run_audit, run_comparison
from fairsketch.jobs.item_stream import run_distinct_report, run_sketch_report
from fairsketch.operators.sketch_spec import SketchSpec
from fairsketch.runtime import resolve_run_dir
from fairsketch.session import session_builder
from fairsketch.sources.reports import read_report
from fairsketch.sources.streams import is_socket, stream_lines

LOGGER = logging.getLogger("fairsketch")

# Default polling interval for socket sources.
SOCKET_INTERVAL = "50 milliseconds"


def _int_at_least(minimum: int) -> Callable[[str], int]:
    def integer(text: str) -> int:
        if int(text) < minimum:
            raise argparse.ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return integer


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output",
        help="folder for report and state (default: a new one under spark.checkpoint.dir)",
    )
    seed_parser = argparse.ArgumentParser(add_help=False)
    seed_parser.add_argument(
        "--seed", type=int, default=1, help="seed of all random choices"
    )

    points_parser = argparse.ArgumentParser(
        add_help=False, parents=[common_parser, seed_parser]
    )
    points_parser.add_argument(
        "path", help="a text file of lines x1,...,xd,label, or a folder of such files"
    )
    points_parser.add_argument(
        "partitions", metavar="L", type=_int_at_least(1), help="number of partitions"
    )
    points_parser.add_argument(
        "k", metavar="K", type=_int_at_least(1), help="number of clusters"
    )
    points_parser.add_argument(
        "iterations", metavar="M", type=_int_at_least(0), help="number of iterations"
    )
    points_parser.add_argument(
        "--dim",
        type=_int_at_least(1),
        help="coordinates per point (default: as on most lines)",
    )

    stream_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    stream_parser.add_argument(
        "source",
        help="tcp://host:port, or a folder of text files, with one integer per line",
    )
    stream_parser.add_argument(
        "threshold",
        metavar="T",
        type=_int_at_least(1),
        help="stop once this many items are in",
    )
    stream_parser.add_argument(
        "--interval",
        help="wait for more files, polling at this pace, such as '1 second'",
    )
    stream_parser.add_argument(
        "--timeout", type=float, help="report after this many seconds at the latest"
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=_int_at_least(1),
        help="files in one batch (default: all new ones)",
    )

    parser = argparse.ArgumentParser(
        prog="fairsketch", description="Fair clustering and stream frequency jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    subparsers.add_parser(
        "audit",
        parents=[points_parser],
        help="train k-means and audit how it serves each group",
    )
    subparsers.add_parser(
        "compare", parents=[points_parser], help="compare standard and fair k-means"
    )
    subparsers.add_parser(
        "distinct",
        parents=[stream_parser],
        help="length, distinct count and maximum of a stream",
    )
    sketch_parser = subparsers.add_parser(
        "sketch",
        parents=[stream_parser, seed_parser],
        help="score both sketches on a stream's heavy hitters",
    )
    sketch_parser.add_argument(
        "depth", metavar="D", type=_int_at_least(1), help="rows of each sketch"
    )
    sketch_parser.add_argument(
        "width", metavar="W", type=_int_at_least(1), help="buckets per row"
    )
    sketch_parser.add_argument(
        "k",
        metavar="K",
        type=_int_at_least(1),
        help="rank down to which items are heavy hitters",
    )
    sketch_parser.add_argument(
        "--prime",
        type=_int_at_least(2),
        default=DEFAULT_PRIME,
        help="modulus of the hash functions",
    )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace, output_dir: str) -> None:
    if args.job in ("audit", "compare"):
        job_fn = run_audit if args.job == "audit" else run_comparison
        job_fn(
            spark,
            args.path,
            args.partitions,
            args.k,
            args.iterations,
            args.seed,
            output_dir,
            args.dim,
        )
        return
    is_socket_source = is_socket(args.source)
    source = stream_lines(spark, args.source, args.files_per_batch)
    stream_options = {
        "interval": args.interval or (SOCKET_INTERVAL if is_socket_source else None),
        "timeout": args.timeout,
    }
    if args.job == "distinct":
        run_distinct_report(spark, source, args.threshold, output_dir, **stream_options)
        return
    spec = SketchSpec.draw(args.depth, args.width, args.seed, prime=args.prime)
    source_label = (
        formats.PORT.format(urlsplit(args.source).port)
        if is_socket_source
        else formats.SOURCE.format(args.source)
    )
    run_sketch_report(
        spark,
        source,
        args.threshold,
        spec,
        args.k,
        output_dir,
        source_label,
        **stream_options,
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    LOGGER.setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(f"fairsketch {args.job}").getOrCreate()
    )
    output_dir = resolve_run_dir(spark, args.job, args.output)
    LOGGER.info("Writing to %s", output_dir)
    try:
        run_job(spark, args, output_dir)
    except (ValueError, AnalysisException) as exc:
        parser.exit(1, f"{parser.prog}: error: {exc}\n")
    for line in read_report(spark, output_dir):
        print(line)
