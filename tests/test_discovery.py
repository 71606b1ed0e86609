from itertools import product

from pyspark.sql import functions as F

from lakedock import model
from lakedock.catalog import Catalog
from lakedock.operators.drafting import draft_catalog
from lakedock.operators.records import read_typed_rows
from lakedock.operators.suggestions import suggest_entities
from lakedock.queries import discovery
from lakedock.sources.inputs import Inputs
from tests.helpers import (
    assert_same_rows,
    attribute_rows,
    make_catalog,
    day,
    entity_row,
    make_df,
    object_row,
    make_zip,
)


def objects(spark, contents):
    return make_df(
        spark,
        model.LANDED_OBJECTS_SCHEMA,
        [object_row(name, content) for name, content in contents.items()],
    )


def draft_to_catalog(drafts, table_nm):
    """Build a single-entity catalog from the draft of the largest feed with the given table name."""
    table_drafts = drafts.filter(F.col("table_nm") == table_nm)
    feed_df = table_drafts.filter(
        F.col("file_pattern")
        == table_drafts.orderBy(F.desc("csvs")).first().file_pattern
    )
    feed_df = feed_df.withColumns(
        {"table_id": F.lit(1), "database_nm": F.lit("new"), "scd_col_ind": F.lit(False)}
    )
    return Catalog(feed_df.filter("ordinal_pos = 1"), feed_df)


def test_suggestions_match_routing_on_held_out_files(spark, data_dir):
    rows = discovery.suggest_entity(spark, data_dir).collect()
    routed = [row for row in rows if row.routed_table_id is not None]
    assert (
        sum(row.suggested_table_id == row.routed_table_id for row in routed)
        >= 0.95 * len(routed)
        >= 500
    )
    assert {row.suggested_table_id for row in rows} <= {
        row.routed_table_id for row in routed
    }
    assert all(0 <= row.confidence <= 1 for row in rows)


def test_suggestions_do_not_depend_on_folders_or_row_order(spark, small_data_dir):
    inputs = Inputs(spark, small_data_dir)
    prefixed_df = (
        inputs.objects()
        .withColumn("key_path", F.expr("'x/' || key_path"))
        .repartition(5)
    )
    actual = suggest_entities(prefixed_df, inputs.catalog()).withColumn(
        "key_path", F.expr("substr(key_path, 3)")
    )
    assert_same_rows(actual, discovery.suggest_entity(spark, small_data_dir))


def test_duplicate_files_do_not_increase_confidence(spark):
    catalog = make_catalog(spark, [entity_row(7, "items")])
    duplicates_df = objects(
        spark, {**{f"items_{i}": b"a,b\n1,2\n" for i in range(10)}, "items_empty": b""}
    )
    assert (
        suggest_entities(duplicates_df, catalog)
        .select("suggested_table_id", "confidence")
        .collect()
        == [(7, 0.0)] * 10
    )
    (unmatched,) = suggest_entities(
        objects(spark, {"scan.bin": b"\xff\xfe\x00\xd8\x00"}), catalog
    ).collect()
    assert unmatched.suggested_table_id is None


def test_drafts_recover_entities_removed_from_catalog(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    catalog = inputs.catalog()
    drafts = spark.createDataFrame(
        draft_catalog(inputs.objects(), make_catalog(spark, [])).toArrow()
    )
    table_by_feed = {"cast": "cast_credits", "boxoffice": "box_office"}
    for feed in ("reviews", "movies", "venues", *table_by_feed):
        entity = catalog.entity(f"film.{table_by_feed.get(feed, feed)}")
        draft = draft_to_catalog(drafts, feed)
        (inferred_entity,) = draft.entities
        assert (inferred_entity.preproc, inferred_entity.dialect) == (
            entity.preproc,
            entity.dialect,
        )
        columns = zip(
            draft.layout(inferred_entity).columns,
            catalog.layout(entity).columns,
            strict=True,
        )
        for (inferred_name, inferred_type), (name, type_nm) in columns:
            assert inferred_name == name or not entity.has_header
            assert (
                inferred_type == type_nm
                or (inferred_type, type_nm) == ("long", "integer")
                or name == "fee"
            )
    table_by_feed["crew"] = "crew_credits"
    for feed in ("reviews", "movies", "genres", *table_by_feed):
        draft = draft_to_catalog(drafts, feed)
        layouts = catalog.layout(
            catalog.entity(f"film.{table_by_feed.get(feed, feed)}")
        ), draft.layout(draft.entities[0])
        expected_key, inferred_key = (
            [name in layout.keys for name, _ in layout.columns] for layout in layouts
        )
        assert inferred_key == expected_key, feed


def test_infers_composite_keys_and_keys_across_files(spark):
    def to_csv(rows):
        return "\n".join(
            ["note,a,b,c,d", *(",".join(map(str, row)) for row in rows)]
        ).encode()

    contents = {
        "wide_1.csv": to_csv(("x", *values) for values in product(range(4), repeat=4))
    }
    contents |= {
        f"single_{i}.csv": to_csv([("xy"[i % 2], 1, 1, i, 1)]) for i in range(20)
    }
    keys = draft_catalog(objects(spark, contents), make_catalog(spark, [])).filter(
        "primary_key_ind"
    )
    expected = {
        ("single", "c", 1.0, 1.0),
        *(("wide", name, 1.0, 1.0) for name in "abcd"),
    }
    assert (
        set(
            keys.select(
                "table_nm", "col_nm", "key_uniqueness", "key_stability"
            ).collect()
        )
        == expected
    )


def test_draft_catalog_parses_its_source_feed(spark):
    header = "Shop;Day ;Takings;Note\n"
    contents = {
        "sales (eu)_01.txt": f"{header}1;2025-03-01;1.5;é\n1;2025-03-02;2;\n".encode(
            "latin-1"
        ),
        "sales (eu)_02_v2.txt": f'{header}2;2025-03-01;3;"a,b,c,d,e,f,g,h"\n'.encode(),
        "Copy of items_1.zip": make_zip({"a.csv": "ID,name\n1,a\n"}),
        "items_1.csv": b"id,name\n1,a\n",
        "notes 1.txt": b"nothing tabular here",
        "scan_1.bin": b"\x00,\x01,\xff",
    }
    catalog = make_catalog(
        spark,
        [entity_row(7, "items")],
        attribute_rows(7, {"id": "long", "name": "string"}),
    )
    drafts = draft_catalog(objects(spark, contents), catalog)
    assert set(
        drafts.select("table_nm", "known_table_id", "not_drafted").collect()
    ) == {
        ("sales_eu", None, None),
        ("copy_of_items", 7, None),
        ("notes", None, "one column, or an unusual delimiter"),
        ("scan", None, "not text"),
    }

    draft = draft_to_catalog(drafts, "sales_eu")
    assert draft.layout(draft.entities[0]).keys == ["shop", "day"]
    sales_df = read_typed_rows(objects(spark, contents), draft, "new.sales_eu").select(
        "shop", "day", "takings", "note"
    )
    first_day = day(0).date()
    second_day = day(1).date()
    assert sorted(sales_df.collect()) == [
        (1, first_day, 1.5, "é"),
        (1, second_day, 2.0, None),
        (2, first_day, 3.0, "a,b,c,d,e,f,g,h"),
    ]
