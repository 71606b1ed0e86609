"""Infer draft catalog entries for feeds that deliver files but have no entity yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock.catalog import Catalog
from lakedock.functions.columns import evaluate_once, first_match
from lakedock.functions.encodings import starts_with
from lakedock.functions.values import PARSED_TYPES, parse_value
from lakedock.model import OBJECT_ID, OVERWRITE, PLAIN, UNZIP, WORKBOOK
from lakedock.operators.keys import infer_primary_keys
from lakedock.operators.routing import route_objects
from lakedock.operators.sniffing import parse_data_records, is_binary, sniff_dialect
from lakedock.operators.unpack import csv_dialect, unpack_files, with_content
from lakedock.session import checkpoint
from lakedock.skew import broadcast_if_small, skew_join
from lakedock.sources.storage import scratch_folder, scratch_table

# Minimum fractions of values that must parse as a type, or be non-null in a key. Below 1 to tolerate dirty data.
TYPE_MATCH_THRESHOLD = 0.9
KEY_COMPLETENESS_THRESHOLD = 0.98

_LAYOUT_COLUMNS = ["preproc", "delimiter", "width", "header"]


def draft_catalog(objects: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per column of each unrouted feed, with inferred entity and attribute catalog fields.

    A feed is a group of files with the same name prefix and extension. Its draft uses the most common CSV
    layout, which ``fitting_csvs`` out of ``csvs`` match. The primary key and its confidence metrics come
    from ``infer_primary_keys``. If the header matches an existing entity, ``known_table_id`` identifies
    it, meaning the files are misnamed rather than a new feed.

    A feed with no tabular data produces a single row, with the most common reason in ``not_drafted``.
    """
    spark = objects.sparkSession
    with scratch_folder(spark) as tmp_dir, scratch_table(
        spark, _sniff_unrouted_csvs(objects, catalog, tmp_dir)
    ) as chunks:
        feeds = checkpoint(_infer_feed_layouts(chunks))
        matches_layout = F.struct(*_LAYOUT_COLUMNS) == F.col("usual.layout")
        matching_files = (
            skew_join(chunks.filter("is_first"), feeds, ["file_pattern"])
            .filter(matches_layout)
            .select("file", "width")
        )
        records = chunks.drop("width").join(broadcast_if_small(matching_files), "file")
        records = records.selectExpr(
            "file_pattern AS feed", "file", "width", "explode(records) AS values"
        )
        counts = checkpoint(_column_counts(records))
        is_key_candidate = (
            F.col("filled") >= KEY_COMPLETENESS_THRESHOLD * F.col("rows")
        ) & (_infer_data_type() != "double")
        positions = F.sort_array(F.collect_list("ordinal_pos")).alias("positions")
        keys = infer_primary_keys(
            records, counts.filter(is_key_candidate).groupBy("feed").agg(positions)
        )

    known_headers = (
        catalog.column_lists.join(catalog.entity_rows, "table_id", "left_semi")
        .groupBy(
            F.transform("columns.col_nm", lambda name: F.trim(F.lower(name))).alias(
                "header"
            )
        )
        .agg(F.min("table_id").alias("known_table_id"))
    )
    is_key = F.expr("array_contains(key, ordinal_pos) IS TRUE")
    drafts = (
        feeds.selectExpr(
            "file_pattern AS feed", "table_nm", "csvs", "usual.*", "usual.layout.*"
        )
        .withColumn("ordinal_pos", F.explode(F.sequence(F.lit(1), "width")))
        .join(counts, ["feed", "ordinal_pos"], "left")
        .join(keys, "feed", "left")
        .join(known_headers, "header", "left")
        .select(
            F.col("feed").alias("file_pattern"),
            *("table_nm", "csvs", "fitting_csvs", "known_table_id", "preproc"),
            F.lit(OVERWRITE).alias("scd_type"),
            F.col("header").isNotNull().alias("header_row"),
            F.col("delimiter").alias("delim_cd"),
            F.coalesce("encoding", F.lit("UTF-8")).alias("file_encd"),
            "ordinal_pos",
            F.expr(
                "coalesce(get(header, ordinal_pos - 1), concat('column_', ordinal_pos)) AS col_nm"
            ),
            _infer_data_type().alias("data_type"),
            (~is_key & F.expr("(filled < rows) IS NOT FALSE")).alias("nullable"),
            is_key.alias("primary_key_ind"),
            *("key_uniqueness", "key_stability"),
        )
    )
    skipped_feeds = feeds.filter("usual IS NULL").select(
        "file_pattern", "table_nm", "csvs", "not_drafted"
    )
    return drafts.unionByName(skipped_feeds, allowMissingColumns=True)


def _sniff_unrouted_csvs(
    objects: DataFrame, catalog: Catalog, tmp_dir: str
) -> DataFrame:
    """Unpack unrouted files into CSV chunks and detect their dialect. Zips and workbooks are identified by content."""
    content, file = F.col("content"), F.col("file")
    preproc = (
        F.when(~starts_with(content, b"PK\x03\x04"), PLAIN)
        .when(F.contains(content, F.lit(b"xl/workbook.xml")), WORKBOOK)
        .otherwise(UNZIP)
    )
    words = F.regexp_extract_all(
        F.lower(F.regexp_extract(file, r"^[0-9]*([^0-9.]*)", 1)), F.lit(r"\p{L}+"), 0
    )
    files = route_objects(objects, catalog).filter(F.col("table_id").isNull())
    files = files.select(
        _feed_pattern(file).alias("file_pattern"),
        F.coalesce(
            F.nullif(F.array_join(words, "_"), F.lit("")), F.lit("unnamed")
        ).alias("table_nm"),
        preproc.alias("preproc"),
        F.xxhash64(*OBJECT_ID).alias("file"),
        "content",
    )
    default_dialect = csv_dialect(
        F.lit(","), F.lit(None).cast("string"), skip_header=F.lit(True)
    )
    chunks = sniff_dialect(
        with_content(unpack_files(files, F.col("preproc"), tmp_dir, default_dialect))
    )
    text = F.col("text")
    is_first_chunk = F.col("skip") == 1
    reason = (
        F.when(F.col("error").isNotNull(), "damaged")
        .when(text.isNull(), "no CSV inside")
        .when(is_binary(text), "not text")
        .when(~text.rlike(r"\S"), "empty")
        .when(F.col("delimiter").isNull(), "one column, or an unusual delimiter")
    )
    return (
        chunks.withColumn("header", F.when(is_first_chunk, F.col("header")))
        .withColumn("records", evaluate_once(parse_data_records(text)))
        .select(
            *(
                "file_pattern",
                "table_nm",
                "preproc",
                "delimiter",
                "header",
                "encoding",
                "records",
            ),
            F.xxhash64("file", "member_no").alias("file"),
            F.array_size(F.coalesce("header", F.get("records", 0))).alias("width"),
            (is_first_chunk & reason.isNull()).alias("is_first"),
            reason.alias("reason"),
        )
    )


def _infer_feed_layouts(chunks: DataFrame) -> DataFrame:
    """Return each feed's tabular CSV count and most common layout (``usual``), or the reason it has none."""
    layouts = chunks.filter("is_first").groupBy(
        "file_pattern", F.struct(*_LAYOUT_COLUMNS).alias("layout")
    )
    most_common_layouts = (
        layouts.agg(
            F.count("*").alias("fitting_csvs"),
            F.mode("encoding", deterministic=True).alias("encoding"),
        )
        .groupBy("file_pattern")
        .agg(
            F.sum("fitting_csvs").alias("csvs"),
            F.max(F.struct("fitting_csvs", "layout", "encoding")).alias("usual"),
        )
    )
    reason = F.mode("reason", deterministic=True).alias("not_drafted")
    feeds = chunks.groupBy("file_pattern").agg(
        F.min("table_nm").alias("table_nm"), reason
    )
    return feeds.join(most_common_layouts, "file_pattern", "left").fillna(0, ["csvs"])


def _feed_pattern(file: Column) -> Column:
    """Derive a feed's regex from a file name, e.g. 'sales_0301_v2.csv' becomes '^sales_[0-9].*\\.csv$'."""

    def escape_group(group: int) -> Column:
        matched = F.regexp_extract(
            file,
            r"(?s)^([0-9]*)([^0-9]*)(?:([0-9]).*?(\.[A-Za-z][A-Za-z0-9]*)?)?\z",
            group,
        )
        return F.regexp_replace(matched, r"[\\.^$*+?()\[\]{}|]", r"\\$0")

    leading_digits = F.when(escape_group(1) != "", "[0-9]+")
    variable_part = F.when(escape_group(3) != "", "[0-9].*")
    return F.concat_ws(
        "",
        F.lit("^"),
        leading_digits,
        escape_group(2),
        variable_part,
        escape_group(4),
        F.lit("$"),
    )


def _column_counts(records: DataFrame) -> DataFrame:
    """Count rows, non-null values and values that parse as each type, per feed and column."""
    value = F.get("values", F.col("ordinal_pos") - 1)
    return (
        records.withColumn("ordinal_pos", F.explode(F.sequence(F.lit(1), "width")))
        .groupBy("feed", "ordinal_pos")
        .agg(
            F.count("*").alias("rows"),
            F.count(value).alias("filled"),
            *(
                F.count(parse_value(value, type_name)).alias(type_name)
                for type_name in PARSED_TYPES
            ),
        )
    )


def _infer_data_type() -> Column:
    """Infer the narrowest type that meets TYPE_MATCH_THRESHOLD. Integer is chosen only if no value needs a long."""
    matches = {
        name: (F.col(name) > 0)
        & (F.col(name) >= TYPE_MATCH_THRESHOLD * F.col("filled"))
        for name in PARSED_TYPES
    }
    matches["integer"] &= F.col("integer") == F.col("long")
    return F.coalesce(
        first_match(((cond, F.lit(name)) for name, cond in matches.items()), "string"),
        F.lit("string"),
    )
