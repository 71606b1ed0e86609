"""Convert raw documents to token files: language filtering, near-deduplication, decontamination, mixing, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input schema, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.llm.decontamination import drop_leaks, find_leaks
from lakedock.llm.language import filter_by_language
from lakedock.llm.mixing import CorpusMixer
from lakedock.llm.near_duplicates import find_duplicate_clusters, select_representatives
from lakedock.llm.queries import (
    train_language_model,
    cyclic_weights,
    tokenize_documents,
)
from lakedock.llm.scratch import workspace
from lakedock.session import build_session
from lakedock.sources.inputs import Inputs


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier and drop texts that are null, contain no letters or have no confident match.

    Ids and labels only affect training, so rows are not dropped for having null or duplicate ones.
    If there are no labels to train on, the result is empty.
    """
    return filter_by_language(docs, train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) per near-duplicate cluster. Null and empty texts are duplicates."""
    return select_representatives(docs, find_duplicate_clusters(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a ``benchmark`` item. Other rows are kept, including nulls and duplicates."""
    return drop_leaks(docs, find_leaks(docs, Inputs(spark, sf_dir).read("benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the source weights, using the input word count as the budget.

    Null counts as a source, duplicate rows are sampled independently, and rows with no words are never sampled.
    """
    mixer = CorpusMixer(docs, F.array("source"))
    return mixer.mix(mixer.targets(cyclic_weights(mixer.source_sizes)))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, as packed token ids and return a manifest of them.

    A null or empty text is encoded as just the end token.
    """
    return tokenize_documents(docs, folder)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, checkpointing to Parquet between them, and return the token file manifest.

    Token files are written to ``folder``, which defaults to a new subfolder of the shared folder.
    """
    *upstream_stages, (_, final_stage) = PIPELINE_STAGES
    docs = Inputs(spark, sf_dir).read("documents")
    with workspace(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir, folder)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "inputs", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token files")
    args = parser.parse_args(argv)
    manifest_df = run_pipeline(build_session(), args.inputs, args.output)
    manifest_df.agg(
        F.count("*").alias("documents"), F.zeroifnull(F.sum("n_tokens")).alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
