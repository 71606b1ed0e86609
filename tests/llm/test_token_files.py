import json
import random
import zlib
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakedock.llm.encoders import TextEncoder, WordEncoder
from lakedock.llm.packed_ids import (
    PackedReader,
    PackedWriter,
    pack,
    unpack,
    required_bit_width,
)
from lakedock.llm.token_files import MANIFEST, read_token_files, write_token_files
from tests.helpers import assert_same_rows, collect_dicts
from tests.llm.corpora import documents, edge_case_rows, random_text


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_is_little_endian_and_unpacks_from_any_index(width):
    ids = np.random.default_rng(width).integers(2**width, size=43, dtype=np.uint32)
    packed = pack(ids, width)
    expected_int = sum(int(value) << width * i for i, value in enumerate(ids))
    assert packed.tobytes() == expected_int.to_bytes((43 * width + 7) // 8, "little")
    for start in (0, 1, 38, 43):
        assert (
            unpack(packed, width, 43 - start, start * width).tolist()
            == ids[start:].tolist()
        )


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert [required_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError):
        pack(np.array([8]), 3)


def test_reader_reads_ranges_across_blocks_and_rejects_truncated_file():
    ids = np.arange(30, dtype=np.uint32) * 41
    sink = pa.BufferOutputStream()
    writer = PackedWriter(sink, 11)
    writer.add_block(pa.array([None, 7]), ids[:13], np.array([1, 12]))
    writer.add_block(pa.array([9]), ids[13:], np.array([17]))
    assert writer.finish() == (3, 30)
    content = sink.getvalue()
    reader = PackedReader(pa.BufferReader(content))
    assert (
        reader.doc_ids.to_pylist() == [None, 7, 9]
        and reader.document(1).tolist() == ids[1:13].tolist()
    )
    for start, end in combinations_with_replacement(range(31), 2):
        assert reader.ids(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        reader.ids(0, 31)
    with pytest.raises(ValueError):
        PackedReader(pa.BufferReader(content[:-1]))


def test_word_encoder_matches_text_encoder(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    rng = random.Random(0)
    parts = [*map(chr, range(0x180)), *"The ét. " * 150, *",!#'\u0301" * 10]
    texts = pa.array(
        "".join(rng.choices(parts, k=rng.randrange(300))) for _ in range(1_000)
    )
    actual = WordEncoder(tokenizer, {}).encode(texts[1:])
    expected = TextEncoder(tokenizer).encode(texts[1:])
    assert all(map(np.array_equal, actual, expected))


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_files_round_trip(
    spark, spread_out, tmp_path, tokenizer_dir, name, by_word
):
    rng = random.Random(0)
    parts = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\u0301'sS.1e語ΣİΟ😀\x00",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    rows = [
        (rng.randrange(-50, 500), "".join(rng.choices(parts, k=40))) for _ in range(400)
    ] + edge_case_rows()
    write_token_files(
        documents(spark, rows), str(tmp_path), f"{tokenizer_dir}/{name}", 1, by_word
    )

    stored = sorted(
        collect_dicts(read_token_files(spark, str(tmp_path))),
        key=lambda row: row["start"],
    )
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    encodings = tokenizer.encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    expected = [
        {"doc_id": row[0], "ids": [*encoding.ids, 1]}
        for row, encoding in zip(rows, encodings)
    ]
    assert_same_rows(
        [{"doc_id": row["doc_id"], "ids": row["ids"]} for row in stored], expected
    )
    assert [row["doc_id"] for row in stored] == sorted(
        (row[0] for row in rows), key=lambda n: (n is not None, n)
    )
    assert [row["start"] for row in stored] == list(
        accumulate((row["n_tokens"] for row in stored[:-1]), initial=0)
    )
    assert all(
        row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4")) for row in stored
    )
    assert len(json.loads((tmp_path / MANIFEST).read_text())["files"]) > 1


def test_smaller_target_file_size_writes_more_files_with_same_ids(
    spark, tmp_path, tokenizer_dir
):
    docs = documents(spark, [(n, random_text(n, 100)[:250]) for n in range(200)])
    for name, size, file_count in (("one", 1 << 20, 1), ("many", 10_000, 5)):
        write_token_files(
            docs,
            str(tmp_path / name),
            f"{tokenizer_dir}/word_bpe_49k.json",
            1,
            file_text_bytes=size,
        )
        assert (
            len(json.loads((tmp_path / name / MANIFEST).read_text())["files"])
            == file_count
        )
    assert_same_rows(
        *(read_token_files(spark, str(tmp_path / name)) for name in ("one", "many"))
    )


def test_orphan_files_are_ignored_and_existing_corpus_is_not_overwritten(
    spark, tmp_path, tokenizer_dir
):
    (tmp_path / "ids-000000-lost.bin").write_bytes(b"half a block")
    args = str(tmp_path), f"{tokenizer_dir}/word_bpe_49k.json", 1
    write_token_files(documents(spark, []), *args)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "text")]), *args)


def test_by_word_rejects_tokenizer_that_encodes_whitespace(
    spark, tmp_path, tokenizer_dir
):
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            documents(spark, []),
            str(tmp_path),
            f"{tokenizer_dir}/byte_bpe_50k.json",
            1,
            by_word=True,
        )
