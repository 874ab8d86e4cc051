"""Convert raw documents to token shards: filter, deduplicate, decontaminate, mix and tokenize.

    spark-submit corpus_pipeline.py DATA_FOLDER STORE_FOLDER

The data folder holds the tables described in :mod:`cellmeter.llm.plans`. Each stage consumes the
full output of the previous one. Results are materialized as Parquet under
``spark.checkpoint.dir``, so losing an executor only requires recomputing part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm import plans
from cellmeter.llm.decontamination import drop_contaminated
from cellmeter.llm.frames import materialize_to_storage
from cellmeter.llm.jaccard import drop_near_duplicates
from cellmeter.llm.mixing import apply_mix, assign_cyclic_weights
from cellmeter.llm.quality_classifier import filter_by_quality
from cellmeter.session import get_or_create_session
from cellmeter.sources.scratch import tidy_afterwards


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop any document it rejects."""
    model = plans.train_quality_model(docs, plans.read_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, model, plans.QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item."""
    return drop_contaminated(docs, plans.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its weight. Repeated documents keep their ID."""
    mixed_docs = apply_mix(docs, assign_cyclic_weights(docs, plans.WEIGHT_CYCLE))
    return mixed_docs.withColumn("n_chars", F.length("text").cast("long"))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write the token store, then read back and return each document's location and checksum."""
    return plans.store_and_verify(docs, store)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_store", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing the tokens to ``store`` or a scratch directory.

    Null texts are treated as empty, and the mix stage drops all texts without words. Null IDs and
    sources are ordinary values, repeated rows count as duplicates, extra columns pass through,
    and an empty table produces an empty store.
    """
    docs = plans.read_table(spark, sf_dir, "documents")
    *selection_stages, (_, write_stage) = STAGES
    for _, stage in selection_stages:
        docs = materialize_to_storage(stage(spark, docs, sf_dir))
    return materialize_to_storage(write_stage(spark, docs, sf_dir, store))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a token store."
    )
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("store", help="new folder for the token store")
    args = parser.parse_args()
    spark = get_or_create_session("corpus pipeline")
    with tidy_afterwards(spark):
        written_docs = run(spark, args.data, args.store)
        doc_count, token_count = written_docs.select(
            F.count("*"), F.zeroifnull(F.sum("n_tokens"))
        ).first()
    print(f"{args.store}: {doc_count} documents, {token_count} tokens")


if __name__ == "__main__":
    main()
