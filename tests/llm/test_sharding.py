from collections import Counter

import pyarrow as pa
import pytest

from starmart.llm.sharding import (
    RecordShape,
    SlotMap,
    assign_shards,
    add_shard_positions,
    rebalance,
    write_shards,
)
from tests.llm.support import table
from tests.support import collect_sorted

RECORD_SHAPE = RecordShape("record", "bytes", group="family")


def records(spark, rows):
    return table(spark, rows, record=pa.int64(), bytes=pa.int64(), family=pa.string())


def shard_bytes(records_df, slot_map):
    return dict(
        assign_shards(records_df, RECORD_SHAPE, slot_map)
        .groupBy("shard")
        .sum("bytes")
        .collect()
    )


def test_groups_are_colocated_unless_too_large_for_one_shard(spark, capsys):
    records_df = records(
        spark, [(n, 1 + n % 90, str(n % 700) if n % 3 else "hot") for n in range(9000)]
    )
    slot_map = rebalance(records_df, RECORD_SHAPE, SlotMap.blank(), 8)
    sizes = shard_bytes(records_df, slot_map)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.01 * min(
        sizes.values()
    )

    assigned_df = assign_shards(records_df, RECORD_SHAPE, slot_map)
    shard_counts = Counter(
        family for family, _ in set(collect_sorted(assigned_df, "family", "shard"))
    )
    assert shard_counts.pop("hot") == 8 and set(shard_counts.values()) == {1}
    add_shard_positions(assigned_df, "record").explain()
    assert not {"Python", "Arrow", "Pandas"} & set(capsys.readouterr().out.split())


def test_rebalance_moves_few_slots_and_keeps_all_versions_readable(spark, tmp_path):
    records_df = records(spark, [(n, 10 + n % 7, str(n)) for n in range(20_000)])
    map_dir = str(tmp_path)
    for num_shards in (8, 8, 9, 4):
        rebalance(
            records_df, RECORD_SHAPE, SlotMap.load(spark, map_dir), num_shards
        ).publish(spark, map_dir)
    initial, unchanged, scaled_up, scaled_down = (
        SlotMap.load(spark, map_dir, version) for version in (1, 2, 3, 4)
    )

    assert unchanged.moved_since(initial) == []
    assert len(scaled_up.moved_since(unchanged)) <= 4096 / 9
    assert {
        scaled_up.shard_of_slot[slot] for slot in scaled_down.moved_since(scaled_up)
    } == {4, 5, 6, 7, 8}
    for slot_map in (scaled_up, scaled_down):
        sizes = shard_bytes(records_df, slot_map).values()
        assert len(sizes) == slot_map.shards and max(sizes) < 1.02 * min(sizes)
    with pytest.raises(FileExistsError):
        scaled_up.publish(spark, map_dir)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (None, None, None),
            (1, 10**15, "a"),
            (1, 10**15, "a"),
            (2, 0, ""),
            (3, 5, None),
        ],
    ],
)
def test_edge_case_records_get_contiguous_positions_and_keep_columns(spark, rows):
    input_df = records(spark, rows)
    assigned_df = assign_shards(
        input_df, RECORD_SHAPE, rebalance(input_df, RECORD_SHAPE, SlotMap.blank(64), 2)
    )
    numbered_df = add_shard_positions(assigned_df, "record")
    positions = collect_sorted(numbered_df, "shard", "position")
    counts = Counter(shard for shard, _ in positions)
    assert positions == [
        (shard, n) for shard in sorted(counts) for n in range(counts[shard])
    ]
    added_columns = "shard", "virtual_slot", "position"
    assert collect_sorted(numbered_df.drop(*added_columns)) == collect_sorted(
        input_df.drop(*added_columns)
    )


def test_written_shards_contain_all_records(spark, tmp_path):
    input_df = records(spark, [(n, 5, str(n)) for n in range(200)])
    assigned_df = assign_shards(
        input_df, RECORD_SHAPE, rebalance(input_df, RECORD_SHAPE, SlotMap.blank(), 4)
    )
    write_shards(assigned_df, "record", str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(stored_df, "record", "shard") == collect_sorted(
        assigned_df, "record", "shard"
    )
