"""Size-balanced sharding using a fixed set of virtual slots.

Records are hashed to slots independently of the number of shards, and a small versioned map assigns
slots to shards. Rebalancing updates a few map entries, so only the records in those slots move.
Records are processed with Spark built-in functions only; Python receives one total per slot.
"""

from __future__ import annotations

import heapq
import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from starmart.llm.frames import column
from starmart.operators.ordered import add_running_columns
from starmart.sources.files import HadoopFolder
from starmart.sources.scratch import materialize

VIRTUAL_SLOTS = 4096


@dataclass(frozen=True)
class RecordShape:
    """Names of the columns holding a record's key, size in bytes and optional co-location group.

    Null keys and groups are treated as ordinary values. A null size counts as 0.
    """

    key: str
    size: str
    group: str | None = None

    @property
    def key_hash(self) -> Column:
        return xxhash64(column(self.key))

    @property
    def group_hash(self) -> Column:
        return xxhash64(column(self.group or self.key))


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping. Slots map to -1 until the first rebalance.

    Records in a group share one slot unless the group is larger than a whole shard. The hashes of
    oversized groups are stored in ``spread_groups``, and their records are hashed by key instead.
    There are always fewer oversized groups than shards.
    """

    version: int
    shards: int
    shard_of_slot: tuple[int, ...]
    spread_groups: tuple[int, ...] = ()

    @classmethod
    def blank(cls, num_slots: int = VIRTUAL_SLOTS) -> SlotMap:
        return cls(0, 0, (-1,) * num_slots)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> SlotMap:
        """Load a published version (the latest by default), or a blank map if there are none."""
        storage = HadoopFolder(spark, folder)
        if version is None:
            version = sum(entry.endswith(".json") for entry in storage.entries())
        if version == 0:
            return cls.blank()
        fields = json.loads(storage.read_text(_slot_map_file_name(version)))
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in fields.items()}
        )

    def publish(self, spark: SparkSession, folder: str) -> None:
        """Write this version atomically. Raises ``FileExistsError`` if it is already published."""
        HadoopFolder(spark, folder).publish_text(
            _slot_map_file_name(self.version), json.dumps(asdict(self))
        )

    def slot(self, key_hash: Column, group_hash: Column) -> Column:
        routing_hash = when(group_hash.isin(*self.spread_groups), key_hash).otherwise(
            group_hash
        )
        return pmod(routing_hash, lit(len(self.shard_of_slot))).cast("int")

    def shard(self, slot: Column) -> Column:
        return get(from_json(lit(json.dumps(self.shard_of_slot)), "array<int>"), slot)

    def moved_since(self, previous: SlotMap) -> list[int]:
        """Return the slots whose shard assignment differs from ``previous``."""
        pairs = zip(self.shard_of_slot, previous.shard_of_slot, strict=True)
        return [
            slot
            for slot, (new_shard, old_shard) in enumerate(pairs)
            if new_shard != old_shard
        ]


def rebalance(
    records: DataFrame,
    columns: RecordShape,
    current_map: SlotMap,
    num_shards: int,
    tolerance: float = 0.01,
) -> SlotMap:
    """Return the next version of the map, with bytes balanced across ``num_shards`` shards.

    Slots are moved off a shard only if it exceeds the target size by more than ``tolerance``.
    Duplicate records all count toward the size. With no records, slots are distributed evenly.
    """
    if not 1 <= num_shards <= len(current_map.shard_of_slot):
        raise ValueError(
            f"cannot fill {num_shards} shards from {len(current_map.shard_of_slot)} slots"
        )
    size = coalesce(column(columns.size).cast("bigint"), lit(0))
    sizes_df = materialize(
        records.select(columns.key_hash, columns.group_hash, size).toDF(
            "key", "group", "size"
        )
    )
    total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 0
    group_sizes_df = sizes_df.groupBy("group").agg(F.sum("size").alias("size"))
    oversized = (
        group_sizes_df.filter(col("size") > total_bytes / num_shards)
        .orderBy("group")
        .take(num_shards)
    )
    draft_map = replace(
        current_map, spread_groups=tuple(row.group for row in oversized)
    )
    slot_bytes = (
        sizes_df.groupBy(draft_map.slot(col("key"), col("group"))).sum("size").collect()
    )
    assignments = _reassign_slots(
        current_map.shard_of_slot, Counter(dict(slot_bytes)), num_shards, tolerance
    )
    return replace(
        draft_map,
        version=current_map.version + 1,
        shards=num_shards,
        shard_of_slot=assignments,
    )


def assign_shards(
    records: DataFrame, columns: RecordShape, slot_map: SlotMap
) -> DataFrame:
    """Add or overwrite the ``virtual_slot`` and ``shard`` columns without a shuffle."""
    slot = slot_map.slot(columns.key_hash, columns.group_hash)
    return records.withColumns({"virtual_slot": slot, "shard": slot_map.shard(slot)})


def add_shard_positions(sharded_df: DataFrame, key: str) -> DataFrame:
    """Add a contiguous, zero-based ``position`` within each shard, ordered by slot and ``key``.

    Records with equal keys get consecutive positions. No single task processes an entire shard.
    """
    packed_df = sharded_df.select("shard", "virtual_slot", column(key), struct("*"))
    sort_cols = ["virtual_slot", "key"]
    numbered_df = add_running_columns(
        packed_df.toDF("shard", *sort_cols, "record"),
        ["shard"],
        sort_cols,
        position="place",
    )
    return numbered_df.select(
        *[
            col("record")[name].alias(name)
            for name in sharded_df.columns
            if name != "position"
        ],
        (col("place") - 1).cast("bigint").alias("position"),
    )


def write_shards(sharded_df: DataFrame, key: str, folder: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot, so a moved slot is cheap to read."""
    sort_cols = ["shard", "virtual_slot", column(key)]
    sorted_df = sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _reassign_slots(
    old_assignments: tuple[int, ...],
    slot_bytes: Mapping[int, int],
    num_shards: int,
    tolerance: float,
) -> tuple[int, ...]:
    """Evict excess slots from overloaded shards, then assign free slots to the least-loaded shards."""
    assignments = {
        slot: shard
        for slot, shard in enumerate(old_assignments)
        if 0 <= shard < num_shards
    }
    loads = [0] * num_shards
    for slot, shard in assignments.items():
        loads[shard] += slot_bytes[slot]
    target_load = sum(slot_bytes.values()) / num_shards
    overloaded = {
        shard
        for shard, load in enumerate(loads)
        if load > target_load * (1 + tolerance)
    }
    largest_first = sorted(
        range(len(old_assignments)), key=lambda slot: -slot_bytes[slot]
    )
    for slot in largest_first:
        shard = assignments.get(slot)
        if shard in overloaded and 0 < slot_bytes[slot] <= loads[shard] - target_load:
            loads[assignments.pop(slot)] -= slot_bytes[slot]

    unassigned = [slot for slot in largest_first if slot not in assignments]
    assignments |= _assign_to_lightest_shards(
        {slot: slot_bytes[slot] for slot in unassigned if slot_bytes[slot]}, loads
    )
    # Use empty slots to balance the slot counts, so future records are also distributed evenly.
    slot_counts = Counter(assignments.values())
    empty_slots = {slot: 1 for slot in unassigned if not slot_bytes[slot]}
    assignments |= _assign_to_lightest_shards(
        empty_slots, [slot_counts[shard] for shard in range(num_shards)]
    )
    return tuple(assignments[slot] for slot in range(len(old_assignments)))


def _assign_to_lightest_shards(
    weights: Mapping[int, int], loads: list[int]
) -> dict[int, int]:
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    assignments = {}
    for slot, weight in weights.items():
        load, assignments[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + weight, assignments[slot]))
    return assignments


def _slot_map_file_name(version: int) -> str:
    return f"slots-{version:08d}.json"
