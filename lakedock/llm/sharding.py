"""Consistent sharding with a permutation-based lookup table (Maglev hashing, Eisenbud et al., NSDI 2016).

Each shard has its own preference list over the slots of a prime-sized table. Shards claim their next preferred
free slot in round-robin order, so their slot counts differ by at most one, and adding or removing a
shard moves few documents between the other shards.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedock.functions.columns import quoted_col

TABLE_SLOTS = 65_537
# The lookup table is broadcast, so its size is capped. The size is independent of the number of documents.
MAX_TABLE_SLOTS = 1 << 22

Shards = Sequence[str] | Mapping[str, float]


def build_lookup_table(shards: Shards, num_slots: int = TABLE_SLOTS) -> list[str]:
    """Return the shard for each slot. ``shards`` lists names or maps names to weights; order does not matter."""
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not weights or min(weights.values()) <= 0:
        raise ValueError("give at least one shard, and only positive weights")
    if not max(len(weights), 2) <= num_slots <= MAX_TABLE_SLOTS or not _is_prime(
        num_slots
    ):
        raise ValueError(
            f"slots must be a prime between the number of shards and {MAX_TABLE_SLOTS}"
        )

    table: list[str | None] = [None] * num_slots
    preferences = {name: _slot_permutation(name, num_slots) for name in weights}
    # Weighted round-robin: a shard with twice the weight is scheduled twice as often.
    heap = sorted((1 / weight, name, 1) for name, weight in weights.items())
    for _ in range(num_slots):
        _, name, turn = heap[0]
        table[next(slot for slot in preferences[name] if table[slot] is None)] = name
        heapq.heapreplace(heap, ((turn + 1) / weights[name], name, turn + 1))
    return table


def assign_shards(
    docs: DataFrame,
    shards: Shards,
    num_slots: int = TABLE_SLOTS,
    shard_col: str = "shard",
) -> DataFrame:
    """Add a shard column, using one hash and one lookup per row and no shuffle.

    The shard key is ``doc_id``, so rows with the same id get the same shard regardless of their text. Rows with
    a null id fall back to their text, even if it is null. All rows and columns are preserved, except that an
    existing column named ``shard_col`` is replaced. Empty input produces no rows.
    """
    table = pa.table(
        {
            "slot": pa.array(range(num_slots), pa.int64()),
            "owner": build_lookup_table(shards, num_slots),
        }
    )
    key_hash = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(
        F.xxhash64(F.col("doc_id").cast("long"))
    )
    return (
        docs.drop(quoted_col(shard_col))
        .select(
            F.struct("*").alias("row"), F.pmod(key_hash, F.lit(num_slots)).alias("slot")
        )
        .join(F.broadcast(docs.sparkSession.createDataFrame(table)), "slot", "left")
        .select("row.*", F.col("owner").alias(shard_col))
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: Shards,
    num_slots: int = TABLE_SLOTS,
    shard_col: str = "shard",
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory as Parquet partitioned by shard, and read it back.

    A shard that is too large for one task is split across several.
    """
    sharded = assign_shards(docs, shards, num_slots, shard_col)
    sharded.hint("rebalance", quoted_col(shard_col)).write.parquet(
        output_dir, partitionBy=shard_col, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def _slot_permutation(shard_name: str, num_slots: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. Any stride visits every slot because ``num_slots`` is prime."""
    seed = hashlib.sha256(shard_name.encode()).digest()
    offset = int.from_bytes(seed[:8]) % num_slots
    stride = int.from_bytes(seed[8:16]) % (num_slots - 1) + 1
    return ((offset + step * stride) % num_slots for step in range(num_slots))


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))
