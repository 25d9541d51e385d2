from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from feedloom.plans.evolve import PARENT_ID, ROW_ID, EvolvingStore
from feedloom.sinks.bucketed import BucketedTable
from tests.support import assert_same_rows, records


def test_merge_evolves_schema_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    def make_batch(payloads_by_seq):
        return records(spark, *payloads_by_seq.values()).withColumn(
            "seq", lit(list(payloads_by_seq))[col("seq")].cast("bigint")
        )

    store = EvolvingStore(spark, str(tmp_path), n_buckets=4)
    initial_payloads = {
        10: {"id": 1, "n": 1, "flag": True, "lines": [{"q": 1, "fees": [{"f": 1}]}]},
        11: {"id": "1", "n": 2, "flag": False, "lines": [{"q": 2}]},
        12: {"id": 900_000, "n": 3, "Van": "a"},
    }
    store.merge(make_batch(initial_payloads), 1)
    second_batch = make_batch(
        {
            20: '{"id": 1.0, "n": 0.5, "flag": "maybe", "van": 7, "gifts": [{"g": 9}]}',
            5: {"id": "1"},
        }
    )
    assert sorted(map(str, store.merge(second_batch, 2))) == [
        "added integer column 'g' of 'thing_gifts'",
        "added integer column 'van' of 'thing'",
        "added table 'thing_gifts'",
        "widened boolean to text column 'flag' of 'thing'",
        "widened integer to number column 'n' of 'thing'",
    ]

    def fail_on_child_merge(table, *args, original_merge=BucketedTable.merge):
        if "flag" not in table.schema.names:
            raise InterruptedError
        original_merge(table, *args)

    third_batch = make_batch({30: {"id": 1, "n": 0.25, "van": 8, "gifts": [{"g": 8}]}})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BucketedTable, "merge", fail_on_child_merge)
        store.merge(third_batch, 3)
    assert store.merge(third_batch, 3) == []

    [entity] = store.entities()
    root, lines, fees, gifts = (
        store.table(entity, name).read() for name in entity.tables
    )
    expected = [
        ("1", 0.25, None, None, 8),
        ("1", 2.0, "false", None, None),
        ("900000", 3.0, None, "a", None),
    ]
    assert_same_rows(root.select("id", "n", "flag", "Van", "van_2"), expected)
    assert_same_rows(
        lines.join(root, lines[PARENT_ID] == root[ROW_ID]).select("q", "n"), [(2, 2.0)]
    )
    assert_same_rows(
        gifts.join(root, gifts[PARENT_ID] == root[ROW_ID]).select("g", "n"), [(8, 0.25)]
    )
    assert fees.isEmpty()


def test_small_entity_writes_one_file_per_table_regardless_of_shuffle_partitions(
    spark, tmp_path
):
    store = EvolvingStore(spark, str(tmp_path))
    store.merge(
        records(spark, *({"id": f"k{n}", "lines": [{"q": n}]} for n in range(100))), 1
    )

    [entity] = store.entities()
    tables = [store.table(entity, name).read() for name in entity.tables]
    assert [(table.count(), len(table.inputFiles())) for table in tables] == [
        (100, 1),
        (100, 1),
    ]


def test_growing_entity_is_rebucketed_without_data_loss_on_interruption(
    spark, tmp_path, monkeypatch
):
    def make_batch(first_seq, ids):
        df = records(
            spark, *({"id": f"k{n}", "lines": [{"q": first_seq}]} for n in ids)
        )
        return df.withColumn("seq", col("seq") + first_seq)

    def fail_on_child_merge(table, *args, original_merge=BucketedTable.merge):
        if "id" not in table.schema.names:
            raise InterruptedError
        original_merge(table, *args)

    store = EvolvingStore(spark, str(tmp_path))
    store.merge(make_batch(100, range(40)), 1)
    second_batch = make_batch(200, [0, 40]).union(make_batch(0, [1]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("feedloom.plans.evolve._BYTES_PER_BUCKET", 2_048)
        patch.setattr(BucketedTable, "merge", fail_on_child_merge)
        store.merge(second_batch, 2)
    store.merge(second_batch, 2)

    [entity] = store.entities()
    files_before = set(store.table(entity, "thing_lines").read().inputFiles())
    store.merge(make_batch(300, [2]), 3)

    root, lines = (store.table(entity, name).read() for name in entity.tables)
    assert len(files_before) > 1 and len(files_before - set(lines.inputFiles())) == 1
    expected = [(f"k{n}", {0: 200, 2: 300, 40: 200}.get(n, 100)) for n in range(41)]
    assert_same_rows(
        lines.join(root, lines[PARENT_ID] == root[ROW_ID], "full").select("id", "q"),
        expected,
    )
