"""``python -m caskledger.llm``: apply corpus operators to a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from caskledger.llm import queries
from caskledger.session import build_session
from caskledger.storage.outputs import OutputFolder
from caskledger.storage.scratch import passing_scratch

QUERIES = {
    query.__name__: query
    for query in (
        queries.warc_round_trip,
        queries.url_verdicts,
        queries.quality_scores,
        queries.language_model_scores,
        queries.simhash_components,
        queries.repeated_substrings,
        queries.benchmark_leaks,
        queries.personal_data_spans,
        queries.domain_mixing_rates,
        queries.nearest_embeddings,
    )
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="python -m caskledger.llm",
        description="Apply corpus operators, with their production settings, to Parquet tables.",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "names", nargs="+", choices=QUERIES, metavar="NAME", help="see below"
    )
    parser.add_argument(
        "--tables-dir", required=True, help="folder of documents.parquet and so on"
    )
    parser.add_argument(
        "--results-dir", required=True, help="gets a Parquet folder per name"
    )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run each query, overwrite its previous output and immediately clean up its scratch tables."""
    results = OutputFolder(spark, args.results_dir)
    for name in args.names:
        with passing_scratch(spark):
            results.write(name, QUERIES[name](spark, args.tables_dir))
        print(results.folder / name)


def main() -> None:
    args = parse_arguments()
    with build_session() as spark:
        run(spark, args)


if __name__ == "__main__":
    main()
