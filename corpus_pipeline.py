"""Build sharded training data from a raw corpus: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the output of the previous stage, and the data directory with the auxiliary tables.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.decontamination import find_leaks
from tickerloom.llm.jaccard import drop_near_duplicates
from tickerloom.llm.mixing import mix_sources, explode_epochs, assign_cyclic_weights
from tickerloom.llm.quality import fit_quality_model, score_quality
from tickerloom.llm.sharding import assign_shards, write_shards
from tickerloom.llm.tables import read_corpus_table
from tickerloom.session import build_session, new_scratch_path
from tickerloom.warehouse.files import HadoopFiles

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or the likelihood ratio threshold, including null and empty texts."""
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where("kept").select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID in each group and a single row per ID."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop only the rows whose text contains a benchmark item."""
    scanned_df = find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return scanned_df.where(F.size("leaks") == 0).select(DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to match its weight. Upsampling produces duplicate rows."""
    return explode_epochs(mix_sources(docs, assign_cyclic_weights(docs))).select(
        DOCUMENT_COLUMNS
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to a shard."""
    return assign_shards(docs.select(DOCUMENT_COLUMNS))


STAGES = [
    ("quality_rules", keep_good_prose),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory for the next stage.

    Extra input columns are dropped, and a stage with empty input returns an empty result.
    """
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages and write the shards. Fail fast if the output directory already exists."""
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into shards of training data."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if HadoopFiles(spark).exists(args.output_dir):
        parser.error(f"{args.output_dir} exists already")
    write_shards(run(spark, args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
