"""Run one corpus job and write its result as Parquet: ``python -m tallyhouse.llm JOB --source ... --output ...``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import queries
from tallyhouse.session import build_session

_JOBS = (
    queries.repetition_verdicts,
    queries.jaccard_groups,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.document_token_counts,
    queries.encoding_digests,
    queries.shard_manifest,
    queries.page_texts,
    queries.chat_texts,
    queries.warc_conversion,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tallyhouse.llm")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in _JOBS:
        summary = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name}", required=parameter.default is parameter.empty
            )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    job(spark or build_session(f"tallyhouse {job.__name__}"), **options).write.parquet(
        output
    )


if __name__ == "__main__":
    main()
