"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage. The first four only filter rows and
preserve all columns. Null text is treated as empty text, which the quality rules reject. Duplicate
rows pass through the two filters and are reduced to one row by exact deduplication. Empty input
produces empty output.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from feedwarden.llm.exact_dedup import drop_exact_duplicates
from feedwarden.llm.quality import drop_low_quality
from feedwarden.llm.queries import token_pieces, fit_toxicity_model
from feedwarden.llm.simhash import drop_near_duplicates
from feedwarden.llm.toxicity import drop_toxic
from feedwarden.sources.formats import read_table, write_and_reread, write_files
from feedwarden.sources.storage import Storage
from feedwarden.workspace import new_work_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the `labels` table in `sf_dir`."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each piece with its position and token ids."""
    return token_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table, materializing each output to shared storage."""
    storage, previous_dir = Storage(spark), None
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = storage.claim(new_work_folder(spark, name))
        docs = write_and_reread(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir:
            storage.discard(previous_dir)
        previous_dir = stage_dir
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline and write the packed pieces to a new Parquet folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output")
    options = parser.parse_args(arguments)
    write_files(
        run(SparkSession.builder.getOrCreate(), options.tables),
        "parquet",
        options.output,
    )


if __name__ == "__main__":
    main()
