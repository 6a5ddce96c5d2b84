"""From raw documents to packed training sequences, in four stages.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
Its result is materialized to shared storage and read back, so losing an executor requires
recomputing at most part of one stage.

The first three stages preserve all input columns. Empty input produces empty output, and text is
never truncated, regardless of length.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tripledger.llm.decontamination import drop_contaminated
from tripledger.llm.minhash import MinHash
from tripledger.llm.near_duplicates import drop_near_duplicates
from tripledger.llm.quality import drop_low_quality
from tripledger.llm.queries import (
    MIN_QUALITY_SCORE,
    packed_pieces,
    quality_model,
    read_table,
)
from tripledger.runtime import session_builder, staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier trained on the labels in ``sf_dir``.

    Only the text is scored, so null and duplicate IDs have no effect. Null text is scored as empty.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir), MIN_QUALITY_SCORE)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each near-duplicate group.

    Identical rows are kept once. Texts that are null or have no words do not match each other.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    The whole document is dropped because the text around a test question often leaks its answer.
    Only the text is checked, and null or empty text is considered clean.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences, returning one row per piece with its IDs.

    Rows with null or duplicate IDs are included. Null or empty text yields only the end token ID.
    """
    return packed_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(session_builder("corpus").getOrCreate(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
