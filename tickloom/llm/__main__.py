"""Command-line entry point that runs a corpus job and writes its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.__main__ import SESSION_OPTIONS
from tickloom.llm.credentials import secret_scan
from tickloom.llm.decontamination import benchmark_contamination
from tickloom.llm.extraction import page_main_text
from tickloom.llm.hard_negatives import embedding_hard_negatives
from tickloom.llm.language_model import pseudo_likelihood_scores
from tickloom.llm.near_duplicates import near_duplicate_groups
from tickloom.llm.neighbours import embedding_neighbours
from tickloom.llm.quantization import embedding_codes
from tickloom.llm.sharding import document_shards
from tickloom.llm.token_counts import document_token_counts
from tickloom.llm.tokens import sequence_packing, token_file_round_trip
from tickloom.llm.toxicity import toxicity_scores

JOBS = [
    page_main_text,
    pseudo_likelihood_scores,
    toxicity_scores,
    near_duplicate_groups,
    benchmark_contamination,
    secret_scan,
    embedding_neighbours,
    embedding_hard_negatives,
    embedding_codes,
    document_shards,
    document_token_counts,
    sequence_packing,
    token_file_round_trip,
]

JOB_OPTIONS = {
    "tokenizer_dir": {
        "help": "folder of the tokenizer files, in place of $TOKENIZER_DIR"
    },
    "token_dir": {"help": "new folder in which to keep the token files"},
    "cache_dir": {"help": "folder that keeps token counts from run to run"},
    "anchor_every": {"type": int, "help": "take as anchors the ids that this divides"},
    "map_dir": {"help": "folder that keeps the versions of the slot map"},
    "shards": {"type": int, "help": "number of shards"},
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tickloom.llm", description="Corpus preparation on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        for parameter in filter(
            JOB_OPTIONS.__contains__, inspect.signature(job).parameters
        ):
            command.add_argument(
                f"--{parameter.replace('_', '-')}", **JOB_OPTIONS[parameter]
            )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession()
    spark = (
        spark
        or SparkSession.builder.appName(args.job.__name__)
        .config(map=SESSION_OPTIONS)
        .getOrCreate()
    )
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in JOB_OPTIONS and value is not None
    }
    args.job(spark, args.data_dir, **job_kwargs).write.parquet(args.output)


if __name__ == "__main__":
    main()
