"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR TARGET

reads ``DATA_DIR/documents.parquet`` and writes one row per sequence to ``TARGET``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import stages
from orderlens.llm.packing import assemble_sequences
from orderlens.llm.tables import read_corpus_table
from orderlens.session import build_session, materialize_as_table

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("near_duplicates", stages.drop_near_duplicates),
    ("secret_scan", stages.mask_secrets),
    ("source_mixing", stages.balance_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet on shared storage."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize_as_table(stage(spark, df, sf_dir))
    return df


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(args.target)


if __name__ == "__main__":
    main()
