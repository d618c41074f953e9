"""Test that shards are balanced and complete, and that rebalancing limits data movement."""

from collections import Counter, defaultdict

import pytest

from tests.comparing import to_sorted_tuples
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from varve.llm.sharding import (
    SlotMaps,
    assign_shards,
    read_shards,
    records_to_move,
    write_shards,
)
from varve.runtime.session import default_settings

ROWS = [
    (doc_id, f"text {doc_id % 2500} " * (1 + doc_id % 2500 % 17))
    for doc_id in range(3000)
]


def get_shard_sizes(docs, slot_map):
    sizes = Counter()
    for shard, text in to_sorted_tuples(assign_shards(docs, slot_map), "shard", "text"):
        sizes[shard] += len((text or "").encode()) + 1
    assert sorted(sizes) == list(range(slot_map.shards))
    return sizes.values()


def assert_shards_balanced(docs, slot_map, tolerance=0.011):
    sizes = get_shard_sizes(docs, slot_map)
    assert max(sizes) - min(sizes) <= tolerance * sum(sizes) / len(sizes)


def test_written_shards_contain_all_rows_at_contiguous_positions(spark, folder):
    docs = with_conflicting_columns(documents(spark, ROWS + make_edge_case_rows()))
    slot_map = SlotMaps(folder / "maps").create(docs, shards=3)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_shards(docs, slot_map, folder / "shards")
    stored = read_shards(folder / "shards")
    assert to_sorted_tuples(stored, "doc_id", "text", "file") == to_sorted_tuples(
        docs, "doc_id", "text", "file"
    )
    positions_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for shard, position, text in to_sorted_tuples(stored, "shard", "position", "text"):
        positions_by_shard[shard].append(position)
        shards_by_text[text].add(shard)
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert_shards_balanced(docs, slot_map, 0.001)


def test_duplicates_exceeding_shard_size_are_split_across_shards(spark, folder):
    docs = documents(
        spark, ROWS + [(doc_id, "the same text " * 9) for doc_id in range(5000, 6500)]
    )
    slot_map = SlotMaps(folder).create(docs, shards=8)
    assert len(slot_map.spread) == 1
    assert_shards_balanced(docs, slot_map)


def test_rebalancing_moves_few_slots_and_keeps_all_versions(spark, folder):
    docs = documents(spark, ROWS)
    maps = SlotMaps(folder)
    initial = maps.create(docs, shards=8)
    assert maps.rebalance(docs) == initial

    scaled_up = maps.rebalance(docs, shards=9)
    assert_shards_balanced(docs, scaled_up)
    assert len(scaled_up.moved_since(initial)) < 4096 / 9

    scaled_down = maps.rebalance(docs, shards=8)
    assert_shards_balanced(docs, scaled_down)

    skewed_docs = documents(spark, ROWS + [(7000, "a long late text " * 900)])
    rebalanced = maps.rebalance(skewed_docs)
    assert_shards_balanced(skewed_docs, rebalanced)
    assert len(rebalanced.moved_since(scaled_down)) < 100
    assert [maps.read(version) for version in maps.versions()] == [
        initial,
        scaled_up,
        scaled_down,
        rebalanced,
    ]


def test_adding_shard_moves_only_rows_assigned_to_it(spark, folder, capsys):
    docs = with_conflicting_columns(documents(spark, ROWS + make_edge_case_rows()))
    maps = SlotMaps(folder / "maps")
    initial = maps.create(docs, shards=3)
    write_shards(docs, initial, folder / "shards")
    assert records_to_move(folder / "shards", initial).isEmpty()

    scaled_up = maps.rebalance(docs, shards=4)
    before, after = (
        to_sorted_tuples(assign_shards(docs, slot_map), "doc_id", "text", "shard")
        for slot_map in (initial, scaled_up)
    )
    expected = [
        (*old, new[2]) for old, new in zip(before, after, strict=True) if old != new
    ]
    reassigned = records_to_move(folder / "shards", scaled_up)
    assert (
        to_sorted_tuples(reassigned, "doc_id", "text", "from_shard", "shard")
        == expected
    )
    assert {row[3] for row in expected} == {3}
    reassigned.explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [In(virtual_slot" in plan and "Exchange" not in plan

    with pytest.raises(ValueError, match="different slots"):
        records_to_move(
            folder / "shards",
            SlotMaps(folder / "other").create(docs, shards=3, slots=64),
        )


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_fewer_rows_than_shards(spark, folder, rows):
    docs = documents(spark, rows)
    write_shards(
        docs, SlotMaps(folder / "maps").create(docs, shards=8), folder / "shards"
    )
    assert to_sorted_tuples(read_shards(folder / "shards"), "doc_id", "text") == rows
