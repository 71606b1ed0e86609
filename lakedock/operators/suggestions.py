"""Content-based classification of files whose names match no routing pattern."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock.catalog import Catalog
from lakedock.model import OBJECT_ID, PLAIN
from lakedock.operators.routing import route_objects
from lakedock.operators.sniffing import parse_data_records, sniff_dialect
from lakedock.session import checkpoint

NUM_FOLDS = 3
# Feature hashing bounds the model size at NUM_FEATURES times the number of entities.
NUM_FEATURES = 1 << 13
SMOOTHING = 0.01
# Values whose shape exceeds this length are treated as free text.
MAX_SHAPE_LENGTH = 24


def suggest_entities(objects: DataFrame, catalog: Catalog) -> DataFrame:
    """Suggest a table for each non-empty file that is unrouted or routed to a plain CSV entity.

    Routed files are the training data for a naive Bayes model. Files are assigned to folds by content
    hash, and each fold is scored by a model trained on the others. This prevents leakage from a file or
    its duplicates, so accuracy on routed files indicates how reliable the other suggestions are.
    """
    plain_table_ids = [
        entity.table_id for entity in catalog.entities if entity.preproc == PLAIN
    ]
    files = route_objects(objects, catalog).filter(
        F.col("table_id").isNull() | F.col("table_id").isin(plain_table_ids)
    )
    files = files.filter(F.length("content") > 0).withColumns(
        {
            "routed_table_id": F.col("table_id"),
            "fold": F.pmod(F.xxhash64("content"), NUM_FOLDS),
        }
    )
    features = sniff_dialect(files).select(
        *OBJECT_ID, "routed_table_id", "fold", _extract_features().alias("traits")
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    features = checkpoint(hashing_tf.transform(features).drop("traits"))

    # Safe to collect: at most one row per fold and entity.
    fold_labels = (
        features.select("fold", "routed_table_id").dropna().distinct().collect()
    )
    fallback_label = min((label for _, label in fold_labels), default=None)
    predictions = (
        _score_fold(
            features,
            fold,
            sorted({label for label_fold, label in fold_labels if label_fold != fold}),
            fallback_label,
        )
        for fold in range(NUM_FOLDS)
    )
    return reduce(DataFrame.unionByName, predictions)


def _score_fold(
    features: DataFrame, fold: int, labels: list[int], fallback_label: int | None
) -> DataFrame:
    """Score one fold. If the other folds have no training data, predict ``fallback_label`` with no confidence."""
    files = features.filter(F.col("fold") == fold)
    suggestion = F.lit(fallback_label)
    confidence = F.lit(None if fallback_label is None else 0)
    if labels:
        classes = F.lit(labels).cast("array<bigint>")
        training_data = features.filter(
            (F.col("fold") != fold) & F.col("routed_table_id").isNotNull()
        )
        training_data = training_data.withColumn(
            "label", F.array_position(classes, F.col("routed_table_id")) - 1
        )
        files = NaiveBayes(smoothing=SMOOTHING).fit(training_data).transform(files)
        suggestion = F.get(classes, F.col("prediction").cast("int"))
        confidence = F.round(F.array_max(vector_to_array(F.col("probability"))), 6)
    return files.select(
        *OBJECT_ID,
        "routed_table_id",
        suggestion.cast("bigint").alias("suggested_table_id"),
        confidence.cast("double").alias("confidence"),
    )


def _extract_features() -> Column:
    """Build feature tokens from a sniffed file's delimiter, header names and per-column value shapes."""

    def build_tokens(prefix: str, values: Column) -> Column:
        return F.transform(
            values, lambda value, index: F.concat_ws(":", F.lit(prefix), index, value)
        )

    def collapse_free_text(shape: Column) -> Column:
        return F.when(F.length(shape) > MAX_SHAPE_LENGTH, "text").otherwise(shape)

    records = parse_data_records(_value_shape(F.col("text")))
    shapes = F.flatten(
        F.transform(
            records,
            lambda record: build_tokens(
                "shape", F.transform(record, collapse_free_text)
            ),
        )
    )
    dialect = F.array(F.concat_ws(":", F.lit("delimiter"), "delimiter"))
    return F.flatten(
        F.array_compact(
            F.array(
                dialect, build_tokens("name", F.col("header")), F.array_distinct(shapes)
            )
        )
    )


def _value_shape(text: Column) -> Column:
    """Reduce text to its character pattern: 'Row 12' becomes 'a99', and '2025-03-01' becomes '9999-99-99'."""
    return F.translate(
        F.regexp_replace(text, r"[\p{L}\p{M} ]+", "a"), "012345678", "999999999"
    )
