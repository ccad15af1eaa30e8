"""Run a corpus job on a data directory and save the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoplake.llm import queries
from shoplake.session import build_session

JOBS = (
    queries.quality_classifier,
    queries.lm_scoring,
    queries.line_dedup,
    queries.jaccard_join,
    queries.substring_dedup,
    queries.suffix_array_dedup,
    queries.document_fingerprints,
    queries.exact_top_k,
    queries.bpe_round_trip,
    queries.best_fit_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="python -m shoplake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument(
            "--data", required=True, help="folder of NAME.parquet tables"
        )
        subparser.add_argument(
            "--save", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.job(spark, args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
