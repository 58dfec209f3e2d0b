"""Placement of documents into shards through a permutation-filled lookup table.

Every shard orders the slots of a prime-sized table by a permutation of its
own.  The shards take turns, each claiming the first slot of its order that is
still free, until the table is full.  Shards get equal numbers of slots (give
or take one), and when a shard joins or leaves, most slots keep their owner, so
few documents move.  A document is placed by one lookup of its hashed id.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SLOTS = 65_537  # a prime, far above the number of shards
SHARDS = 64


def fill_table(shards: list[str], slots: int = TABLE_SLOTS) -> list[int]:
    """The owner of every slot, as a position in ``shards``.

    ``slots`` must be a prime, so that every step size visits all slots.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards need distinct names, at least one and at most one per slot")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner = [-1] * slots
    free = slots
    while free:
        for i in range(min(len(shards), free)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            owner[at[i]] = i
        free -= min(len(shards), free)
    return owner


def place_in_shards(docs: DataFrame, shards: list[str] | None = None, slots: int = TABLE_SLOTS) -> DataFrame:
    """``docs`` with the column ``shard``, the name of the shard that holds the row.

    Rows with the same ``doc_id`` go to the same shard; rows without an id are
    spread by their text.  The table of slots has a fixed size and is
    broadcast.  A column ``shard`` that ``docs`` already has is replaced.
    """
    shards = shards or [f"shard-{i:05d}" for i in range(SHARDS)]
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    table = docs.sparkSession.range(1).select(F.posexplode(owners).alias("_slot", "_owner"))
    table = table.select("_slot", F.get(names, F.col("_owner").cast("int")).alias("shard"))
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    slot = F.pmod(key, F.lit(slots)).cast("int")
    kept = [c for c in docs.columns if c != "shard"]
    return docs.select(*kept, slot.alias("_slot")).join(F.broadcast(table), "_slot").select(*kept, "shard")
