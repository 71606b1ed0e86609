"""Write a corpus as bit-packed token ids in ``doc_id`` order, and read it back.

The output directory holds one ``packed_ids`` file per id range and a manifest that lists them in order. Each task
attempt writes a uniquely named file, and the manifest is committed last, listing only the successful attempts.
A failed or duplicate attempt therefore leaves at most an orphan file that is never read.
"""

from __future__ import annotations

import json
import math
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakedock.llm.encoders import TextEncoder, WordEncoder
from lakedock.llm.packed_ids import PackedReader, PackedWriter, required_bit_width
from lakedock.llm.scratch import use_small_batches
from lakedock.llm.texts import iter_blocks, doc_id, sanitized_text
from lakedock.session import shuffle_partitions
from lakedock.sources import storage

MANIFEST = "manifest.json"
FILE_TEXT_BYTES = 256 << 20

_FILES_PER_TASK = 2


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_id: int,
    by_word: bool = False,
    file_text_bytes: int = FILE_TEXT_BYTES,
) -> None:
    """Tokenize each text without truncation, append ``eos_id``, and write the token ids to ``output_dir``.

    ``output_dir`` must not already contain a corpus. ``tokenizer_file`` is loaded with the tokenizers library, on
    the driver only. ``by_word`` selects the faster ``WordEncoder``, which produces the same ids but does not support
    every tokenizer. On average, each file (and so each task) covers at most ``file_text_bytes`` of text, even if
    the session has few shuffle partitions.

    A null or empty text is encoded as just ``eos_id``. Null doc ids sort first. Rows with duplicate ids are all
    written, ordered by text hash. Other columns are ignored, and empty input produces a manifest with no files.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word:
        # Fail fast on an unsupported tokenizer, before any task starts.
        WordEncoder(tokenizer, {})
    if storage.exists(spark, f"{output_dir}/{MANIFEST}"):
        raise FileExistsError(f"{output_dir} holds token files already")
    bit_width = required_bit_width(max(eos_id, *tokenizer.get_vocab().values()) + 1)
    # Each worker process unpickles a broadcast once, so its tasks share the cache of encoded words.
    encoder_state = spark.sparkContext.broadcast((tokenizer, {}))
    uri = storage.to_arrow_uri(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = (
            WordEncoder(*encoder_state.value)
            if by_word
            else TextEncoder(encoder_state.value[0])
        )
        partition_id = TaskContext.get().partitionId()
        name = f"ids-{partition_id:06d}-{uuid.uuid4().hex}.bin"
        file_system, path = FileSystem.from_uri(uri)
        file_system.create_dir(path)
        with file_system.open_output_stream(f"{path}/{name}") as sink:
            writer = PackedWriter(sink, bit_width)
            for block in iter_blocks(chain([first_batch], batches)):
                ids, offsets = encoder.encode(block["text"])
                writer.add_block(
                    block["doc_id"],
                    np.insert(ids, offsets[1:], eos_id),
                    np.diff(offsets) + 1,
                )
            num_docs, num_tokens = writer.finish()
        yield pa.record_batch(
            {
                "number": [partition_id],
                "name": [name],
                "documents": [num_docs],
                "tokens": [num_tokens],
            }
        )

    keyed_df = docs.select(doc_id(), sanitized_text()).withColumn(
        "tie", F.xxhash64("text")
    )
    sorted_df = _range_partition(keyed_df, file_text_bytes, "doc_id", "tie")
    use_small_batches(spark)
    # Safe to collect: at most one row per task.
    file_stats = sorted(
        sorted_df.mapInArrow(
            write_partition, "number long, name string, documents long, tokens long"
        ).collect()
    )
    encoder_state.destroy()
    starts = accumulate((file.tokens for file in file_stats), initial=0)
    files = [
        {
            "name": file.name,
            "start": start,
            "documents": file.documents,
            "tokens": file.tokens,
        }
        for file, start in zip(file_stats, starts)
    ]
    storage.publish_text(
        spark,
        f"{output_dir}/{MANIFEST}",
        json.dumps({"width": bit_width, "end_id": eos_id, "files": files}),
    )


def read_token_files(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Return one row per document, using only the files in ``input_dir``.

    The columns are doc_id, start (token offset in the corpus), n_tokens (including the EOS token), ids_crc32
    (checksum of the token ids as little-endian 32-bit integers) and, if ``with_ids`` is set, the token ``ids``.
    """
    files = json.loads(storage.read_text(spark, f"{input_dir}/{MANIFEST}"))["files"]
    uri = storage.to_arrow_uri(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{path}/{file['name']}") as source:
                yield from _read_document_batches(
                    PackedReader(source), file["start"], with_ids
                )

    files_df = spark.createDataFrame(
        pa.Table.from_pylist(
            files, pa.schema({"name": pa.string(), "start": pa.int64()})
        )
    )
    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    return files_df.repartition(
        max(1, math.ceil(len(files) / _FILES_PER_TASK))
    ).mapInArrow(read_partition, schema)


def _range_partition(
    df: DataFrame, bytes_per_partition: int, *sort_cols: str
) -> DataFrame:
    """Range-partition and sort the rows, sized by text bytes. If the session default suffices, AQE may coalesce."""
    (total_bytes,) = df.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    num_partitions = math.ceil(total_bytes / bytes_per_partition)
    partition_args = (
        [num_partitions] if num_partitions > shuffle_partitions(df.sparkSession) else []
    )
    return df.repartitionByRange(*partition_args, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def _read_document_batches(
    reader: PackedReader, file_start: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for start_doc, end_doc in pairwise(
        np.searchsorted(reader.starts, reader.block_firsts)
    ):
        starts = reader.starts[start_doc : end_doc + 1]
        ids, offsets = reader.ids(starts[0], starts[-1]), starts - starts[0]
        columns = {
            "doc_id": reader.doc_ids[start_doc:end_doc],
            "start": starts[:-1] + file_start,
            "n_tokens": np.diff(starts),
            "ids_crc32": [
                zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.view(np.int32)
            )
        yield pa.record_batch(columns)
