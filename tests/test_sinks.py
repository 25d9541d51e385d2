from __future__ import annotations

import csv
import uuid

import pytest
from pyspark.sql.functions import col

from feedloom.bounded import create_small_df
from feedloom.errors import ResourceUnavailableError
from feedloom.files import CommitLog
from feedloom.queries.loads import replace_table, table_scan
from feedloom.sinks.bucketed import KEYS_PER_RANGE, BucketedTable, key_range_id
from feedloom.sinks.catalog import CatalogDestination
from feedloom.sinks.destination import load_family
from feedloom.sinks.partitioned import PartitionedTable
from feedloom.sources.catalog import SparkCatalog, base_tables
from feedloom.sources.landed import read_table
from tests.support import assert_same_rows, collect_rows


def test_replace_table_reuses_location_even_if_missing_from_catalog(
    spark, small_dir, tmp_path
):
    initial_rows = collect_rows(replace_table(spark, small_dir, str(tmp_path)))
    assert_same_rows(replace_table(spark, small_dir, str(tmp_path)), initial_rows)
    new_destination = CatalogDestination(spark, "forgetful", f"{tmp_path}/catalog")
    new_destination.check()
    assert collect_rows(new_destination.replace_table(spark.range(1), "cashin")) == [
        (0,)
    ]


def test_table_scan_requires_listed_base_table(spark, small_dir):
    with pytest.raises(
        ResourceUnavailableError, match="there is .*public.stock_balance_records"
    ):
        table_scan(spark, small_dir, schema="no_such_schema")
    for schema, name, _ in (
        read_table(spark, small_dir, "stored_tables")
        .filter("table_type = 'VIEW'")
        .collect()
    ):
        with pytest.raises(ResourceUnavailableError, match="isn't a base table"):
            table_scan(spark, small_dir, schema, name)


def test_spark_catalog_base_tables_exclude_views(spark, tmp_path):
    destination = CatalogDestination(spark, "listed", str(tmp_path))
    destination.check()
    destination.replace({"b": spark.range(2), "a": spark.range(1)})
    spark.sql("CREATE VIEW listed.v AS SELECT * FROM listed.a")
    catalog = SparkCatalog(spark)
    assert [name for schema, name in base_tables(catalog) if schema == "listed"] == [
        "a",
        "b",
    ]
    assert catalog.count("listed", "b") == 2


PARTITIONED_SCHEMA = "id int, value string, part int"


@pytest.fixture
def partitioned(spark, tmp_path):
    df = create_small_df(
        spark,
        [(1, "stays", 0), (2, "moves", 1), (None, "old", 2), (4, "beside", 2)],
        PARTITIONED_SCHEMA,
    )
    table = PartitionedTable(spark, str(tmp_path), df.schema, "part")
    table.create(df)
    return table


BATCH_ROWS = [(2, "moved", 3), (None, "new", 2)]
EXPECTED_MERGED_ROWS = [(1, "stays", 0), (4, "beside", 2), *BATCH_ROWS]


def test_merge_rewrites_only_affected_partitions_and_clears_empty_ones(
    spark, partitioned, tmp_path
):
    unaffected_files = sorted(tmp_path.glob("part=0/*"))
    batch = create_small_df(spark, BATCH_ROWS, PARTITIONED_SCHEMA)
    for affected_partitions in ({1, 2, 3}, {2, 3}):
        assert partitioned.merge(batch, batch.select("id")) == affected_partitions
        assert_same_rows(spark.read.parquet(str(tmp_path)), EXPECTED_MERGED_ROWS)
    assert sorted(tmp_path.glob("part=0/*")) == unaffected_files


def test_merge_interrupted_during_partition_swap_recovers_from_journal(
    spark, partitioned, tmp_path, monkeypatch
):
    def truncate_partition_and_fail(*_):
        spark.range(0).selectExpr("int(id)").write.mode("overwrite").parquet(
            f"{tmp_path}/part=2"
        )
        raise InterruptedError

    batch = create_small_df(spark, BATCH_ROWS, PARTITIONED_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_write", truncate_partition_and_fail)
        partitioned.merge(batch, batch.select("id"))
    partitioned.merge(batch, batch.select("id"))
    assert_same_rows(partitioned.read(), EXPECTED_MERGED_ROWS)


def test_bucketed_merge_rewrites_only_affected_buckets_and_is_invisible_until_commit(
    spark, tmp_path, monkeypatch
):
    initial_df = spark.range(0, 40 * KEYS_PER_RANGE, KEYS_PER_RANGE // 4).selectExpr(
        "id", "1 AS value"
    )
    BucketedTable(
        spark, str(tmp_path), initial_df.schema, key_range_id(col("id")), n_buckets=5
    ).create(initial_df)
    batch = spark.range(2).selectExpr("id", "0.5D AS value", "'new' AS note")
    table = BucketedTable(spark, str(tmp_path), batch.schema, key_range_id(col("id")))
    files_before = set(table.read().inputFiles())

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(CommitLog, "add", None)
        table.merge(batch, batch.select("id"))
    assert collect_rows(table.read().groupBy("value", "note").count()) == [
        (1.0, None, 160)
    ]

    for _ in range(3):
        table.merge(batch, batch.select("id"))
    assert_same_rows(
        table.read().groupBy("value", "note").count(),
        [(1.0, None, 159), (0.5, "new", 2)],
    )
    assert (len(files_before), len(files_before - set(table.read().inputFiles()))) == (
        5,
        1,
    )
