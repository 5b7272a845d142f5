"""Balance shards by byte size using fixed virtual slots and a versioned slot-to-shard map.

Documents are assigned to slots by text hash, so identical texts share a shard. The exception is a
hot slot that exceeds the target shard size on its own: its documents are redistributed across all
slots by ID hash. Slot assignments never change afterwards. Rebalancing updates the map, and only
the reassigned slots move to a different shard.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, pmod, when, xxhash64

from tablevec.llm.frames import text_or_empty
from tablevec.storage import Journal

NUM_SLOTS = 4096


def record_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 for null) plus one byte for a separator."""
    return octet_length(text_or_empty()).cast("long") + 1


@dataclass(frozen=True)
class SlotMap:
    """A mapping of virtual slots to shards, plus the hot slots that are redistributed by ID."""

    shards: int
    shard_of_slot: list[int]
    spread_slots: list[int]

    @classmethod
    def plan(
        cls, documents: DataFrame, num_shards: int, num_slots: int = NUM_SLOTS
    ) -> SlotMap:
        """Build a map by greedily assigning slots, largest first, to the least-loaded shard."""
        _validate_shard_count(num_shards, num_slots)
        slot_sizes = _compute_slot_sizes(documents, num_slots, [])
        hot_slots = np.flatnonzero(slot_sizes > slot_sizes.sum() / num_shards).tolist()
        if hot_slots:
            slot_sizes = _compute_slot_sizes(documents, num_slots, hot_slots)
        return cls(
            num_shards,
            _rebalance_slots(np.full(num_slots, num_shards), slot_sizes, num_shards),
            hot_slots,
        )

    def rebalanced(
        self, documents: DataFrame, num_shards: int | None = None
    ) -> SlotMap:
        """Return a copy of this map rebalanced for `documents`, optionally with a new shard count."""
        num_shards = self.shards if num_shards is None else num_shards
        num_slots = len(self.shard_of_slot)
        _validate_shard_count(num_shards, num_slots)
        slot_sizes = _compute_slot_sizes(documents, num_slots, self.spread_slots)
        slot_to_shard = _rebalance_slots(
            np.array(self.shard_of_slot), slot_sizes, num_shards
        )
        return replace(self, shards=num_shards, shard_of_slot=slot_to_shard)

    def assign(self, documents: DataFrame) -> DataFrame:
        """Add the `virtual_slot` and `shard` columns without a shuffle.

        Every row is assigned, even with a null ID or text. Duplicate rows are kept and co-located.
        """
        slot = _assign_slot(len(self.shard_of_slot), self.spread_slots)
        shard_lookup = lit(np.array(self.shard_of_slot, np.int32))
        slotted_df = documents.withColumn("virtual_slot", slot)
        return slotted_df.withColumn("shard", shard_lookup[col("virtual_slot")])

    def save(self, spark: SparkSession, folder: str) -> int:
        """Save the map as the next version in `folder` and return the version number."""
        journal = Journal(spark, folder)
        journal.append(asdict(self))
        return journal.version()

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> SlotMap:
        """Load the given version of a saved map, defaulting to the latest."""
        return cls(**Journal(spark, folder).read(version))


def write_shards(
    documents: DataFrame, folder: str, num_shards: int, num_slots: int = NUM_SLOTS
) -> DataFrame:
    """Write the documents as a new version of the shards in `folder` and read them back.

    The first run creates a slot map and later runs rebalance the latest one. Version `n` stores its
    map in `maps` and its rows in `version-n/shard=...`, sorted by slot and ID. Multiple tasks write
    to each shard.
    """
    spark = documents.sparkSession
    maps_path = f"{folder}/maps"
    if Journal(spark, maps_path).version():
        slot_map = SlotMap.load(spark, maps_path).rebalanced(documents, num_shards)
    else:
        slot_map = SlotMap.plan(documents, num_shards, num_slots)
    path = f"{folder}/version-{slot_map.save(spark, maps_path)}"
    sort_cols = ["shard", "virtual_slot", "doc_id"]
    sharded_df = (
        slot_map.assign(documents)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    sharded_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return spark.read.schema(sharded_df.schema).parquet(path)


def _validate_shard_count(num_shards: int, num_slots: int) -> None:
    if not 1 <= num_shards <= num_slots:
        raise ValueError(
            f"{num_slots} slots can fill 1 to {num_slots} shards, not {num_shards}"
        )


def _assign_slot(num_slots: int, hot_slots: list[int]) -> Column:
    slot_by_text = pmod(xxhash64(text_or_empty()), lit(num_slots)).cast("int")
    slot_by_id = pmod(xxhash64(col("doc_id").cast("long")), lit(num_slots)).cast("int")
    return (
        when(slot_by_text.isin(hot_slots), slot_by_id).otherwise(slot_by_text)
        if hot_slots
        else slot_by_text
    )


def _compute_slot_sizes(
    documents: DataFrame, num_slots: int, hot_slots: list[int]
) -> np.ndarray:
    record_sizes_df = documents.select(
        _assign_slot(num_slots, hot_slots).alias("slot"), record_size().alias("size")
    )
    slot_sizes = np.zeros(num_slots, np.int64)
    for slot, size in record_sizes_df.groupBy("slot").sum("size").collect():
        slot_sizes[slot] = size
    return slot_sizes


def _rebalance_slots(
    slot_to_shard: np.ndarray, slot_sizes: np.ndarray, num_shards: int
) -> list[int]:
    """Assign slots that have no valid shard, then move slots until no move improves the balance."""
    loads = np.bincount(slot_to_shard, slot_sizes, num_shards)[:num_shards]
    unassigned_slots = np.flatnonzero(slot_to_shard >= num_shards)
    for slot in unassigned_slots[
        np.argsort(-slot_sizes[unassigned_slots], kind="stable")
    ]:
        # Assign empty slots round-robin so that future documents are also evenly distributed.
        slot_to_shard[slot] = loads.argmin() if slot_sizes[slot] else slot % num_shards
        loads[slot_to_shard[slot]] += slot_sizes[slot]
    while True:
        least_loaded = loads.argmin()
        # Moving a slot to the least-loaded shard reduces the sum of squared loads by 2 * gain.
        gain = slot_sizes * (loads[slot_to_shard] - loads[least_loaded] - slot_sizes)
        slot = gain.argmax()
        if gain[slot] <= 0:
            return slot_to_shard.tolist()
        loads[slot_to_shard[slot]] -= slot_sizes[slot]
        loads[least_loaded] += slot_sizes[slot]
        slot_to_shard[slot] = least_loaded
