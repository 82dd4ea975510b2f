"""The corpus pipeline: from raw documents to deduplicated, decontaminated training tokens."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tiercast.llm import stages
from tiercast.runtime import scratch_folder, session_builder

STAGES = [
    ("quality", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("repeated_passages", stages.cut_repeated_passages),
    ("decontamination", stages.drop_benchmark_leaks),
    ("tokens", stages.tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the session's shared scratch directory."""
    return stages.run_stages(spark, STAGES, sf_dir, scratch_folder(spark, "corpus"))


def main() -> None:
    """Run the pipeline from the command line, writing each stage's table to the output directory."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with the documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the tables of the stages"
    )
    args = parser.parse_args()
    stages.run_stages(
        session_builder("corpus pipeline").getOrCreate(),
        STAGES,
        args.data_dir,
        args.output,
    )


if __name__ == "__main__":
    main()
