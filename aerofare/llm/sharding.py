"""Placing documents on shards through a lookup table.

The table has a prime number of slots. Every shard ranks all slots in an order
of its own, a permutation made from two hashes of its name, and the shards take
turns claiming their best free slot until none is left. Shards thus hold almost
equally many slots, and adding or removing one moves few documents besides
those it gains or loses. A document's slot is a hash of its id, so placing it
is one lookup in a table of fixed size, which is broadcast.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aerofare.sources.tables import read_table

# A prime far above the number of shards keeps their shares within about one percent.
SLOTS = 65_537


def _hash(name: str, purpose: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{purpose}:{name}".encode(), digest_size=8).digest())


def claim_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that holds each slot. ``slots`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need distinct names, at least one and at most one per slot")
    at = [_hash(s, "offset") % slots for s in shards]
    step = [_hash(s, "skip") % (slots - 1) + 1 for s in shards]
    owner, left = [-1] * slots, slots
    while left:
        for k in range(len(shards)):
            while owner[at[k]] >= 0:
                at[k] = (at[k] + step[k]) % slots
            owner[at[k]] = k
            left -= 1
            if not left:
                break
    return owner


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a key; rows without one are spread by their position in the input."""
    position = F.xxhash64(F.monotonically_increasing_id())
    return F.pmod(F.when(key.isNull(), position).otherwise(F.xxhash64(key)), F.lit(slots)).cast("int")


def place(docs: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Return doc_id, slot and shard for every row of ``docs``, of which only doc_id is read.

    Equal ids land on the same shard. Rows with a null doc_id are spread evenly
    by their position, so that they can't fill one shard. The lookup table has ``slots`` rows whatever the input size.
    """
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[k]) for slot, k in enumerate(claim_slots(shards, slots))], "slot int, shard string")
    return (docs.select("doc_id", slot_of(F.col("doc_id"), slots).alias("slot"))
            .join(F.broadcast(table), "slot").select("doc_id", "slot", "shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document among 64."""
    return place(read_table(spark, folder, "documents"), [f"shard-{k:03d}" for k in range(64)])
