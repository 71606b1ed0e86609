"""Entry points that run each operator with production settings, given ``(spark, data_dir)``.

``data_dir`` contains the Parquet datasets ``documents``, ``benchmark`` and ``embeddings``, and is never modified.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.llm import (
    decontamination,
    language,
    secret_scan,
    sharding,
    token_files,
    top_k,
)
from lakedock.llm.line_chunks import remove_repeated_chunks
from lakedock.llm.mixing import CorpusMixer
from lakedock.llm.near_duplicates import find_duplicate_clusters
from lakedock.llm.quotas import Source
from lakedock.llm.repeats import remove_repeats
from lakedock.llm.scratch import new_scratch_path
from lakedock.sources.inputs import Inputs

SHARDS = tuple(f"shard-{index:03d}" for index in range(64))
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# DuckDB equivalent of nearest_vectors.
NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    scores AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scores
    QUALIFY rank <= 5
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a weighted Jaccard threshold of 0.8 over five-word shingles."""
    return find_duplicate_clusters(_read_documents(spark, data_dir)).drop("digest")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by known format, and list all findings as kind:start:end."""
    docs = _read_documents(spark, data_dir)

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(spans, ",")

    return secret_scan.scan_secrets(docs, secret_scan.get_frequent_words(docs)).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_FORMATS
        ),
        F.sha2(
            format_findings(filter_findings(*secret_scan.SECRET_FORMATS)), 256
        ).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
        F.array_min("findings.guess_bits").alias("weakest_bits"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors by inner product for every 50th embedding, excluding itself."""
    vectors = top_k.quantize_embeddings(
        Inputs(spark, data_dir).read("embeddings"), scale=256
    )
    return top_k.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as packed token ids, and return each document's location, length and checksum."""
    return tokenize_documents(_read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing up to 20% of the item's words to differ."""
    docs = _read_documents(spark, data_dir)
    return decontamination.flag_leaks(
        docs,
        decontamination.find_leaks(docs, Inputs(spark, data_dir).read("benchmark")),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards, and return each stored document's shard and size."""
    stored = sharding.write_shards(
        _read_documents(spark, data_dir), new_scratch_path(spark), SHARDS
    )
    return stored.select(
        "doc_id",
        "shard",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using a model trained with 25% of the documents held out."""
    docs = _read_documents(spark, data_dir)
    predictions = language.identify_languages(docs, train_language_model(docs))
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any line chunks that occur earlier in the corpus."""
    cleaned = remove_repeated_chunks(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_chunks", F.size("removed").alias("n_removed_chunks"), "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, with its source's size and target."""
    mixer = CorpusMixer(
        _read_documents(spark, data_dir), F.array("source"), carry=["doc_id", "source"]
    )
    sizes = mixer.source_sizes
    targets = mixer.targets(cyclic_weights(sizes))
    source_stats = pa.table(
        [list(sizes), list(sizes.values()), [targets[source] for source in sizes]],
        schema=pa.schema(
            {"name": pa.string(), "source_size": pa.int64(), "target": pa.float64()}
        ),
    )
    planned = mixer.plan(targets).select(
        "document.*", "size", F.size("uses").alias("copies")
    )
    joined = planned.join(
        F.broadcast(spark.createDataFrame(source_stats)),
        F.col("source").eqNullSafe(F.col("name")),
    )
    return joined.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes in each document covered by repeated 200-byte substrings, and hash the remaining bytes."""
    return remove_repeats(_read_documents(spark, data_dir), length=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train a language identification model on the labelled documents, excluding the holdout set."""
    return language.train(docs.filter(~_is_held_out()))


def cyclic_weights(sources: Iterable[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2, 3, 1, ... to the sources sorted by name, with the null source last."""
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)),
            cycle((1, 2, 3)),
        )
    )


def tokenize_documents(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and return their document metadata. Paths default to a scratch path and $TOKENIZER_DIR."""
    output_dir = output_dir or new_scratch_path(docs.sparkSession)
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_token_files(
        docs, output_dir, tokenizer_file, END_ID, by_word=True
    )
    return token_files.read_token_files(docs.sparkSession, output_dir, with_ids=False)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("documents")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
