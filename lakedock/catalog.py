"""Metadata for every job: the entity catalog (one row per target table) and attribute catalog (one row per column)."""

from __future__ import annotations

import logging
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lakedock.functions.columns import quoted
from lakedock.functions.delimited import Dialect
from lakedock.functions.encodings import standard_encoding
from lakedock.functions.patterns import to_spark_regex
from lakedock.functions.values import spark_type, type_name
from lakedock.model import HISTORY, OVERWRITE, PREPROCESSORS, WORKBOOK

log = logging.getLogger(__name__)

# Catalogs are configuration that is compiled into expressions and broadcast, so their size is capped.
MAX_ENTITIES = 10_000
MAX_ATTRIBUTES = 500_000


@dataclass(frozen=True)
class Entity:
    """A target table and the settings used to match and read its source files."""

    table_id: int
    database_nm: str
    table_nm: str
    pattern: str | None
    preproc: str | None
    scd_type: str | None
    has_header: bool
    delimiter: str
    encoding: str | None

    @property
    def name(self) -> str:
        return f"{self.database_nm}.{self.table_nm}"

    @property
    def keeps_history(self) -> bool:
        return self.scd_type == HISTORY

    @property
    def is_readable(self) -> bool:
        return self.preproc in PREPROCESSORS and self.encoding is not None

    @property
    def dialect(self) -> Dialect:
        """The dialect of the entity's extracted CSVs. Workbooks are converted to the default dialect."""
        if self.preproc == WORKBOOK:
            return Dialect(has_header=self.has_header)
        return Dialect(self.delimiter, self.encoding, self.has_header)


@dataclass(frozen=True)
class Layout:
    """An entity's schema: (name, type name) pairs in file order, merge keys and change-tracked columns."""

    columns: list[tuple[str, str]]
    keys: list[str]
    tracked: list[str]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quoted(name)} {spark_type(type_nm)}" for name, type_nm in self.columns
        )


class Catalog:
    """The entity and attribute catalogs, with defaults applied and names normalized.

    An entity whose scd_type is null cannot be loaded, unless a ``default_scd_type`` is given.
    """

    def __init__(
        self,
        entity_catalog: DataFrame,
        attribute_catalog: DataFrame,
        default_scd_type: str | None = None,
    ):
        self.spark = entity_catalog.sparkSession
        self._default_scd_type = default_scd_type
        self._entity_catalog = entity_catalog
        self._attribute_catalog = attribute_catalog

    @cached_property
    def entity_rows(self) -> DataFrame:
        return self._entity_catalog.select(
            "table_id",
            "database_nm",
            "table_nm",
            F.col("file_pattern").alias("pattern"),
            "preproc",
            F.coalesce("scd_type", F.lit(self._default_scd_type)).alias("scd_type"),
            F.expr("header_row IS TRUE AS has_header"),
            F.expr("coalesce(nullif(delim_cd, ''), ',') AS delimiter"),
            standard_encoding(F.col("file_encd")).alias("encoding"),
        )

    @cached_property
    def attribute_rows(self) -> DataFrame:
        """One row per column; ``position`` is a contiguous, 1-based index within each entity."""
        return self._attribute_catalog.select(
            "table_id",
            "ordinal_pos",
            F.row_number()
            .over(Window.partitionBy("table_id").orderBy("ordinal_pos"))
            .alias("position"),
            "col_nm",
            type_name(F.col("data_type")).alias("type_nm"),
            F.expr("nullable IS NOT FALSE AS is_nullable"),
            F.expr("primary_key_ind IS TRUE AS is_key"),
            F.expr("scd_col_ind IS TRUE AS is_tracked"),
        )

    @cached_property
    def column_lists(self) -> DataFrame:
        """One row per table_id in the attribute catalog, with an ordered ``columns`` array."""
        attribute = F.struct(
            "position", "col_nm", "type_nm", "is_nullable", "is_key", "is_tracked"
        )
        return self.attribute_rows.groupBy("table_id").agg(
            F.sort_array(F.collect_list(attribute)).alias("columns")
        )

    @cached_property
    def entities(self) -> list[Entity]:
        """All entities sorted by table_id, which determines routing precedence."""
        rows = sorted(
            _collect_with_limit(self.entity_rows, MAX_ENTITIES),
            key=lambda row: row.table_id,
        )
        return [
            Entity(
                **{**row.asDict(), "pattern": to_spark_regex(self.spark, row.pattern)}
            )
            for row in rows
        ]

    def broadcast(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame with at most one row per catalog row. Raise if a catalog is too large."""
        _ = self.entities, self._attributes
        return F.broadcast(df)

    def entity(self, name: str) -> Entity:
        """Look up an entity by its ``database.table`` name."""
        for entity in self.entities:
            if entity.name == name:
                return entity
        raise LookupError(f"the entity catalog has no table {name}")

    def layout(self, entity: Entity) -> Layout:
        attributes = self._attributes.get(entity.table_id, [])
        return Layout(
            columns=[(row.col_nm, row.type_nm) for row in attributes],
            keys=[row.col_nm for row in attributes if row.is_key],
            tracked=[row.col_nm for row in attributes if row.is_tracked],
        )

    def problems(self, entity: Entity) -> list[str]:
        """Return the validation errors that prevent loading the entity, or an empty list if it is valid."""
        layout = self.layout(entity)
        checks = {
            "no_pattern": entity.pattern is None,
            "unknown_preproc": entity.preproc not in PREPROCESSORS,
            "unknown_scd_type": entity.scd_type not in (OVERWRITE, HISTORY),
            "unknown_encoding": entity.encoding is None,
            "no_columns": not layout.columns,
            "no_key": layout.columns and not layout.keys,
            "no_tracked_column": layout.columns
            and entity.keeps_history
            and not layout.tracked,
            "repeated_column": len({name.lower() for name, _ in layout.columns})
            < len(layout.columns),
        }
        return [problem for problem, failed in checks.items() if failed]

    def validate(self) -> None:
        """Log a warning for each invalid entity, before a run picks up files that were awaiting a fix."""
        for entity in self.entities:
            if problems := self.problems(entity):
                log.warning(
                    "the files of %s cannot be loaded: %s",
                    entity.name,
                    ", ".join(problems),
                )

    @property
    def orphaned_ids(self) -> set[int]:
        """The table_ids that have columns but no entity."""
        return self._attributes.keys() - {entity.table_id for entity in self.entities}

    @cached_property
    def _attributes(self) -> dict[int, list[Row]]:
        attributes_by_table = defaultdict(list)
        rows = _collect_with_limit(self.attribute_rows.drop("position"), MAX_ATTRIBUTES)
        for row in sorted(rows, key=lambda row: row.ordinal_pos):
            attributes_by_table[row.table_id].append(row)
        return dict(attributes_by_table)


def target_table() -> Column:
    """Return the qualified ``database.table`` name of an entity row."""
    return F.concat_ws(".", "database_nm", "table_nm").alias("target_table")


def _collect_with_limit(catalog_df: DataFrame, limit: int) -> list[Row]:
    rows = catalog_df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"a catalog of more than {limit} rows must be split over several jobs"
        )
    return rows
