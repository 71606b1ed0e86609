import io
import random
import zipfile
from contextlib import suppress
from functools import partial

import pytest

from lakedock import model
from lakedock.functions.delimited import split_records
from lakedock.functions.encodings import decode_text
from lakedock.plans import unpacking
from lakedock.plans.preparation import stage_csvs
from lakedock.sources import blobs, containers
from lakedock.sources.inputs import Inputs
from lakedock.sources.pieces import (
    planned_pieces,
    read_piece,
    split_on_record_boundaries,
    scan_range,
)
from tests.helpers import evaluate, make_df, object_row, make_zip


def build_workbook(sheet_data, shared_strings=""):
    """Build an XLSX workbook whose first sheet is stored second and referenced by an absolute path."""
    return make_zip(
        {
            "_rels/.rels": '<R><R Id="a" Type="x/officeDocument" Target="xl/book.xml"/></R>',
            "xl/book.xml": '<w xmlns="m" xmlns:r="r"><sheets><sheet r:id="two"/><sheet r:id="one"/></sheets></w>',
            "xl/_rels/book.xml.rels": (
                '<R><R Id="one" Type="x/worksheet" Target="sheet1.xml"/>'
                '<R Id="two" Type="x/worksheet" Target="/xl/sheet2.xml"/>'
                '<R Id="s" Type="x/sharedStrings" Target="strings.xml"/></R>'
            ),
            "xl/sheet1.xml": '<s xmlns="m"><sheetData><row><c><v>0</v></c></row></sheetData></s>',
            "xl/sheet2.xml": f'<s xmlns="m"><sheetData>{sheet_data}</sheetData></s>',
            "xl/strings.xml": f'<sst xmlns="m">{shared_strings}</sst>',
        }
    )


def read_zip_members(content):
    return {
        name: b"".join(chunks)
        for name, chunks in containers.zip_members(io.BytesIO(content))
    }


def read_first_sheet(content):
    return b"".join(containers.first_sheet_as_csv(io.BytesIO(content)))


def objects(spark, contents):
    return make_df(
        spark,
        model.LANDED_OBJECTS_SCHEMA,
        [object_row(name, content) for name, content in contents.items()],
    )


def test_xlsx_to_csv_preserves_cell_text_and_column_position():
    content = build_workbook(
        '<row><c r="B1" t="s"><v>0</v></c><c><f>1+1</f><v>2.50</v></c><c r="E1" t="s"><v>1</v></c></row>'
        '<row><c r="A2"/></row>'
        '<row><c r="AB9" t="inlineStr"><is><t> a_x000D_\nb </t></is></c></row>',
        '<si><r><t>say </t></r><r><t>"hi"</t></r><rPh><t>hint</t></rPh></si><si><t/></si>',
    )
    assert (
        read_first_sheet(content).decode()
        == ',"say ""hi""","2.50"\n' + "," * 27 + '" a\r\nb "\n'
    )


@pytest.mark.parametrize(
    "content",
    [
        b"",
        make_zip({"a.csv": "1"}),
        build_workbook("<row>"),
        build_workbook('<row><c t="s"><v>3</v></c></row>'),
    ],
)
def test_invalid_workbook_raises_corrupt_file_error(content):
    with pytest.raises(containers.CorruptFileError):
        read_first_sheet(content)


@pytest.mark.parametrize(
    "compression",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_random_corruption_raises_only_corrupt_file_error(compression):
    # Synthetic data: a workbook with randomly overwritten bytes.
    valid_workbook = make_zip(
        read_zip_members(build_workbook("<row><c><v>1</v></c></row>")), compression
    )
    rng = random.Random(5)
    for _ in range(1500):
        content = bytearray(valid_workbook)
        for _ in range(rng.randint(1, 3)):
            content[rng.randrange(len(content))] = rng.randrange(256)
        with suppress(containers.CorruptFileError):
            read_first_sheet(content)


def test_reader_bug_is_not_reported_as_file_corruption(monkeypatch):
    monkeypatch.setattr(containers, "_csv_line", lambda cells: cells["no such column"])
    with pytest.raises(KeyError):
        read_first_sheet(build_workbook("<row><c><v>1</v></c></row>"))


def test_members_too_large_to_inline_are_staged_as_files(spark, warehouse, tiny_pieces):
    contents = {"small": b"1", "large": b"x" * 3_000_000, "empty": b""}
    staged_rows = unpacking.stage_zip_members(
        warehouse, objects(spark, {"a.zip": make_zip(contents)})
    ).collect()
    assert {
        row.member_name: blobs.open_file(row.content, row.location).read()
        for row in staged_rows
    } == contents
    assert [row.member_name for row in staged_rows if row.location] == ["large"]


@pytest.mark.parametrize(
    ("encoding", "codec", "delimiter"),
    [
        ("UTF-8", "utf-8", ","),
        ("ISO-8859-1", "latin-1", "é"),
        ("UTF-16", "utf-16", "||"),
        ("UTF-32", "utf-32-be", ";"),
    ],
)
def test_splitting_preserves_records_with_arbitrary_quoting(
    spark, encoding, codec, delimiter
):
    # Synthetic data: random quotes and line endings, plus characters whose encodings contain such bytes.
    rng = random.Random(0)
    tokens = [
        delimiter,
        delimiter,
        '"',
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "ab",
        "é",
        "😀",
        "\ufeff",
        "\u220a",
    ]
    files = [
        "".join(rng.choices(tokens, k=rng.randrange(40))).encode(codec, "ignore")
        for _ in range(400)
    ]
    file_pieces = [
        list(
            split_on_record_boundaries(
                iter(partial(io.BytesIO(file).read, 3), b""), delimiter, encoding, 9
            )
        )
        for file in files
    ]
    contents = files + [piece for pieces in file_pieces for piece, _ in pieces]
    parsed_records = evaluate(
        spark,
        "binary",
        contents,
        lambda data: split_records(decode_text(data, encoding), delimiter),
    )
    records_by_content = dict(zip(contents, parsed_records))
    assert sum(map(len, file_pieces)) > 2 * len(files)
    for file, pieces in zip(files, file_pieces):
        assert [
            record for piece, _ in pieces for record in records_by_content[piece]
        ] == records_by_content[file]
        assert all(len(records_by_content[piece]) == count for piece, count in pieces)


@pytest.mark.parametrize(
    ("encoding", "codec", "delimiter"),
    [
        ("UTF-8", "utf-8", ","),
        ("ISO-8859-1", "latin-1", "é"),
        ("UTF-16", "utf-16", "||"),
        ("UTF-32", "utf-32-be", ";"),
    ],
)
def test_independent_byte_range_scans_preserve_records(
    spark, tmp_path, encoding, codec, delimiter
):
    def split_file(file, range_size):
        (path := tmp_path / "file.csv").write_bytes(file)
        source = (path.as_uri(), {"delimiter": delimiter, "encoding": encoding})
        scans = []
        scan_results = (
            scan_range(*source, offset, offset + range_size)
            for offset in range(0, len(file) or 1, range_size)
        )
        for start, *quote_state_results in filter(None, scan_results):
            outside_quotes, inside_quotes = (
                result and dict(zip(("cut", "whole", "rest"), result))
                for result in quote_state_results
            )
            scans.append(
                {"start": start, "outside": outside_quotes, "inside": inside_quotes}
            )
        split_plan = planned_pieces(scans, len(file), True)
        return [
            (read_piece(*source, start, end), skip, rows_before)
            for _, skip, rows_before, start, end in split_plan
        ]

    # Synthetic data: random quotes and line endings, plus characters whose encodings contain such bytes.
    rng = random.Random(0)
    tokens = [
        delimiter,
        delimiter,
        '"',
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "ab",
        "é",
        "😀",
        "\ufeff",
        "\u220a",
    ]
    files = [
        "".join(rng.choices(tokens, k=rng.randrange(60))).encode(codec, "ignore")
        for _ in range(400)
    ]
    file_pieces = [split_file(file, rng.randint(1, 40)) for file in files] + [
        split_file(file, 3) for file in files
    ]
    files *= 2
    contents = files + [piece for pieces in file_pieces for piece, _, _ in pieces]
    parsed_records = evaluate(
        spark,
        "binary",
        contents,
        lambda data: split_records(decode_text(data, encoding), delimiter),
    )
    records_by_content = dict(zip(contents, parsed_records))
    assert sum(map(len, file_pieces)) > 2 * len(files)
    for file, pieces in zip(files, file_pieces):
        rows = []
        for piece, skip, rows_before in pieces:
            assert rows_before == len(rows)
            rows += records_by_content[piece][skip:]
        assert rows == records_by_content[file][1:]


def test_stored_file_is_split_across_multiple_tasks(
    spark, warehouse, small_data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(blobs, "PIECE_BYTES", 100)
    entity = (
        Inputs(spark, small_data_dir).catalog(model.OVERWRITE).entity("film.reviews")
    )
    lines = [f'{n},"one\n""two"",\nthree"' for n in range(200)]
    size = (path := tmp_path / "file.csv").write_bytes(
        "\n".join(["id,text", *lines]).encode()
    )
    schema = "table_id long, content binary, size long, location string"
    pieces_df = stage_csvs(
        warehouse,
        [entity],
        make_df(spark, schema, [(entity.table_id, None, size, path.as_uri())]),
    )
    assert len(pieces_df.inputFiles()) > 1

    records_col = split_records(decode_text(pieces_df["content"], "UTF-8"), ",")
    piece_rows = pieces_df.select("rows_before", "skip", records_col).collect()
    indexed_records = [
        row
        for rows_before, skip, records in piece_rows
        for row in enumerate(records[skip:], rows_before)
    ]
    assert sorted(indexed_records) == list(enumerate(lines))


def test_staging_skips_members_of_corrupt_zips_and_prevents_path_traversal(
    spark, warehouse, tmp_path
):
    # Synthetic data: a zip with one corrupted byte, and member names that attempt path traversal (Zip Slip).
    bad_checksum_zip = make_zip(
        {"good.csv": "fine", "bad.csv": "hello"}, zipfile.ZIP_STORED
    ).replace(b"hello", b"jello")
    contents = {
        "a.ZIP": make_zip({"dir/": "", "../../../../escape.csv": "1", "/é.txt": ""}),
        "b.zip": bad_checksum_zip,
        "empty.zip": make_zip({}),
        "nothing.zip": b"",
        "c.jar": make_zip({"x": "1"}),
    }
    staged_df = unpacking.stage_zip_members(warehouse, objects(spark, contents))
    assert sorted(
        staged_df.select(
            "key_path", "member_no", "member_name", "content", "status"
        ).collect()
    ) == [
        ("land/a.ZIP", 1, "../../../../escape.csv", b"1", "ok"),
        ("land/a.ZIP", 2, "/é.txt", b"", "ok"),
        ("land/b.zip", 0, None, None, "damaged"),
        ("land/nothing.zip", 0, None, None, "damaged"),
    ]
    assert not list(tmp_path.rglob("escape.csv"))


def test_nested_zips_are_extracted_up_to_max_depth(spark, warehouse):
    def make_nested_zip(depth, members):
        return make_zip(
            members if depth == 1 else {"in.Zip": make_nested_zip(depth - 1, members)}
        )

    innermost_members = {
        "a.csv": "1",
        "sound.zip": make_zip({"b.csv": "2"}),
        "cut.zip": b"PK",
        "hollow.zip": make_zip({}),
    }
    contents = {
        "seven.zip": make_nested_zip(7, innermost_members),
        "eight.zip": make_nested_zip(8, innermost_members),
        "broken.zip": b"PK",
    }
    staged_rows = unpacking.stage_nested_members(
        warehouse, objects(spark, contents)
    ).collect()
    assert sorted(
        (row.key_path, len(row.member_path), row.member_path[-1], row.status)
        for row in staged_rows
    ) == [
        ("land/eight.zip", 8, "a.csv", "ok"),
        ("land/eight.zip", 8, "cut.zip", "damaged"),
        ("land/eight.zip", 8, "hollow.zip", "too_deep"),
        ("land/eight.zip", 8, "sound.zip", "too_deep"),
        ("land/seven.zip", 7, "a.csv", "ok"),
        ("land/seven.zip", 7, "cut.zip", "damaged"),
        ("land/seven.zip", 8, "b.csv", "ok"),
    ]
    assert all(
        row.content == innermost_members[row.member_path[-1]]
        for row in staged_rows
        if row.status != "ok"
    )


def test_members_map_to_source_zip_when_batches_are_split_by_size(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(blobs, "BATCH_BYTES", 25)
    contents = {
        f"{number}.zip": make_zip({"a": f"land/{number}.zip"}) for number in range(50)
    }
    staged_rows = unpacking.stage_zip_members(
        warehouse, objects(spark, contents).coalesce(1)
    ).collect()
    assert len(staged_rows) == 50
    assert all(row.content.decode() == row.key_path for row in staged_rows)
