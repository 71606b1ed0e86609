"""Expressions over columns whose names come from the catalog and may contain special characters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Options for Spark's JSON functions, which otherwise truncate timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    return F.col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    return [quoted_col(name) for name in names]


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in order, ignoring duplicate names."""
    return df.selectExpr(*map(quoted, dict.fromkeys(names)))


def add_missing_columns(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Add the columns that exist only in ``reference_df`` as typed nulls."""
    missing_fields = [
        field for field in reference_df.schema if field.name not in df.columns
    ]
    return df.select(
        "*",
        *(
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in missing_fields
        ),
    )


def row_struct(names: Iterable[str]) -> Column:
    """Combine the columns into a struct. Struct comparison is field by field and null-safe."""
    return F.expr(f"struct({', '.join(map(quoted, names))})")


def row_digest(df: DataFrame) -> Column:
    """Compute a SHA-256 hash of all columns, so wide rows can be compared without shuffling them."""
    # Adding 0 normalizes -0.0 to 0.0, so equal values serialize identically.
    values = (
        quoted_col(name) + 0 if dtype == "double" else quoted_col(name)
        for name, dtype in df.dtypes
    )
    return F.unhex(F.sha2(F.to_json(F.struct(*values), LOSSLESS_JSON_OPTIONS), 256))


def has_non_null_key(keys: Iterable[str]) -> Column:
    """Return true if all key columns are non-null. Only these rows can match in a merge."""
    return F.expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def changed_columns(other: str, names: Iterable[str]) -> Column:
    """Return the names of columns that differ from the struct column ``other``, using null-safe equality."""
    return matching_names(
        {
            name: F.expr(f"NOT {quoted(name)} <=> {quoted(other)}.{quoted(name)}")
            for name in names
        }
    )


def differs_from(other: str, names: Iterable[str]) -> Column:
    """Return true if any column in ``names`` differs from its field in the struct column ``other``."""
    return ~F.expr(
        " AND ".join(
            f"{quoted(name)} <=> {quoted(other)}.{quoted(name)}" for name in names
        )
        or "true"
    )


def first_match(branches: Iterable[tuple[Column, Column]], data_type: str) -> Column:
    """Build a CASE WHEN expression that returns the first matching branch's value, or null if none match."""
    case_expr = None
    for condition, value in branches:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return (F.lit(None) if case_expr is None else case_expr).cast(data_type)


def bisect_right(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements <= ``value`` in an ascending array of length ``size``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(size.bit_length()))]),
        F.lit(0),
        advance,
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so Catalyst does not inline it into every filter that uses it."""
    return F.explode(F.array(expr))
