"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last return rows of ``documents``.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillframe.llm import jaccard, jobs, language_id, mixing, packing, quality
from tillframe.session import build_session, materialize, scratch_scope

# Upsampling would undo the preceding deduplication, so the mixing stage only downsamples.
MAX_RATE = 1.0


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are short, repetitive, or dissimilar to the trusted documents."""
    return quality.filter_by_quality(docs, jobs.fit_quality(docs, sf_dir))


def keep_wanted_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only documents confidently identified as one of the mixture's target languages."""
    model = jobs.fit_languages(docs, sf_dir)
    return language_id.filter_by_language(
        docs, model, col("source"), accepted=jobs.TARGET_WEIGHTS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return jaccard.drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents just enough to reach each domain's target token share."""
    return mixing.resample(docs, jobs.fit_mixture(docs, sf_dir, max_rate=MAX_RATE))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into power-of-two-length sequences and assign batch ids."""
    return packing.bucket_chunks(jobs.build_token_chunks(docs))


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_wanted_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
