"""Placing documents on shards through a lookup table that barely changes with the shards.

Every shard has its own order of preference over the slots of a table whose size is prime.
The shards take turns, each claiming its most preferred slot that is still free, until the
table is full.  Slots are thus dealt evenly, and when a shard joins or leaves, most slots
keep their owner.  The table has a fixed size and is broadcast, so a row finds its shard in
constant time and no row is shuffled.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime far above the number of shards; it bounds the broadcast.
SLOTS = 65537
SHARDS = tuple(f"shard-{n:04d}" for n in range(256))


def lookup_table(shards: tuple[str, ...], slots: int = SLOTS) -> list[int]:
    """The position in ``shards`` of each slot's owner; ``slots`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need different names, and at least one and at most as many as slots")
    next_slot, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        next_slot.append(int.from_bytes(digest[:8], "big") % slots)
        steps.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    table = [-1] * slots
    free = slots
    while free:
        for shard, step in enumerate(steps):
            slot = next_slot[shard]
            while table[slot] >= 0:
                slot = (slot + step) % slots
            table[slot] = shard
            next_slot[shard] = (slot + step) % slots
            free -= 1
            if not free:
                break
    return table


def place_on_shards(docs: DataFrame, shards: tuple[str, ...] = SHARDS, id_column: str = "doc_id",
                    slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``slot`` and ``shard``, which replace columns of those names.

    Rows with equal ids share a shard; rows with a NULL id share one too.
    """
    spark = docs.sparkSession
    names = [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, slots))]
    table = spark.createDataFrame(names, "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(id_column).cast("string")), F.lit(slots)).cast("int")
    return docs.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot")
