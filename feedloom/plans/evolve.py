"""Incrementally merge batches of schemaless records into each entity's tables, with schema evolution.

A merge reads only its batch and the stored buckets containing the batch's keys. New fields become columns, new
arrays become tables, and column types are widened as needed: integer to number, anything to text.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    lit,
    posexplode,
    substring_index,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from feedloom.bounded import collect_bounded, create_empty_df
from feedloom.files import HadoopPath, CommitLog
from feedloom.functions import json_values as J
from feedloom.functions.names import (
    safe_folder_name,
    deduplicate_names,
    check_name_collisions,
)
from feedloom.operators.dedup import keep_last
from feedloom.operators.family import of_entity, stage_by_entity, staged_bytes
from feedloom.operators.layout import TableLayout, plan_tables, take_census
from feedloom.operators.ordinals import RANGE_COLUMN
from feedloom.operators.records import ARRIVAL_ORDER_COLUMNS, key_as_string
from feedloom.rules import DEDUP_LAST_KEYS, Rules, detect_key
from feedloom.session import map_concurrently
from feedloom.sinks.bucketed import RESERVED_NAMES, BucketedTable, key_range_id
from feedloom.workspace import Scratch

log = logging.getLogger(__name__)

# Metadata columns added to every table: the record's key and arrival order, the row ID and the parent row ID.
RECORD_KEY = "__key__"
SEQ = "__seq__"
POSITION = "__position__"
ROW_ID = "__row_id__"
PARENT_ID = "__parent_id__"

_METADATA_SCHEMA = StructType(
    [
        StructField(RECORD_KEY, StringType()),
        StructField(SEQ, LongType()),
        StructField(POSITION, IntegerType()),
        StructField(ROW_ID, StringType()),
        StructField(PARENT_ID, StringType()),
    ]
)
# Stored types from narrowest to widest, each mapped to the JSON types it accepts and its Spark type.
_STORED_TYPES = {
    "integer": ({"integer"}, LongType()),
    "number": ({"integer", "number"}, DoubleType()),
    "boolean": ({"boolean"}, BooleanType()),
    "text": ({"integer", "number", "boolean", "string"}, StringType()),
}
_RAW_RULES = Rules(date_columns=())
# Target size summed over an entity's tables. Each bucket a merge touches costs one task and one file per table.
_BYTES_PER_BUCKET = 16 * 2**20


@dataclass
class StoredColumn:
    """A column's type, the first batch that had a value for it, and its physical name."""

    stored_type: str
    since_batch: int
    stored_name: str


@dataclass(frozen=True)
class SchemaChange:
    """An added table, added column or widened column. ``before`` is None for additions."""

    entity: str
    table_name: str
    column_name: str | None = None
    before: str | None = None
    after: str | None = None

    def __str__(self) -> str:
        if self.column_name is None:
            return f"added table {self.table_name!r}"
        action = f"widened {self.before} to" if self.before else "added"
        return (
            f"{action} {self.after} column {self.column_name!r} of {self.table_name!r}"
        )


@dataclass
class StoredEntity:
    """An entity's key, detected from its first batch, and each table's columns indexed by source name."""

    name: str
    key: str | None
    n_buckets: int
    tables: dict[str, dict[str, StoredColumn]] = field(default_factory=dict)

    def absorb(self, layout: TableLayout, batch_id: int) -> list[SchemaChange]:
        """Evolve one table's schema to fit a batch, adding or widening columns, and return the changes."""
        changes = (
            [] if layout.name in self.tables else [SchemaChange(self.name, layout.name)]
        )
        columns = self.tables.setdefault(layout.name, {})
        observed_types = {
            name: types
            for name, info in layout.fields.items()
            if (types := info.types & J.SPARK_TYPES.keys())
        }
        new_names = [name for name in observed_types if name not in columns]
        used_names = [
            *_METADATA_SCHEMA.names,
            *RESERVED_NAMES,
            *(column.stored_name for column in columns.values()),
        ]
        for name, stored_name in zip(
            new_names, deduplicate_names(new_names, used_names), strict=True
        ):
            columns[name] = StoredColumn(
                _narrowest_stored_type(observed_types[name]), batch_id, stored_name
            )
            changes.append(
                SchemaChange(
                    self.name, layout.name, name, None, columns[name].stored_type
                )
            )
        for name, json_types in observed_types.items():
            old_type = columns[name].stored_type
            if (
                new_type := _narrowest_stored_type(
                    json_types | _STORED_TYPES[old_type][0]
                )
            ) != old_type:
                columns[name].stored_type = new_type
                changes.append(
                    SchemaChange(self.name, layout.name, name, old_type, new_type)
                )
        return changes

    def grow_to(self, n_bytes: int) -> bool:
        """Double the bucket count until ``n_bytes`` fits, and return whether the count increased."""
        old_n_buckets = self.n_buckets
        while self.n_buckets * _BYTES_PER_BUCKET < n_bytes:
            self.n_buckets *= 2
        return self.n_buckets > old_n_buckets


def _narrowest_stored_type(json_types: Collection[str]) -> str:
    return next(
        name
        for name, (accepted_types, _) in _STORED_TYPES.items()
        if accepted_types.issuperset(json_types)
    )


class EvolvingStore:
    """Typed root and child tables for any number of entities, stored under one directory.

    A child's :data:`PARENT_ID` uniquely references its parent's :data:`ROW_ID`. Names preserve dots and case;
    a physical name gets a numeric suffix only if it would be ambiguous in Spark.

    Unless ``n_buckets`` is set, an entity's bucket count doubles as it grows. Only a merge that increases the
    count rewrites all of the entity's rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = HadoopPath(spark, path)
        self._n_buckets = n_buckets

    def entities(self) -> list[StoredEntity]:
        return list(
            filter(
                None,
                (self._described(self.folder / name) for name in self.folder.names()),
            )
        )

    def table(self, entity: StoredEntity, name: str) -> BucketedTable:
        fields = [
            StructField(c.stored_name, _STORED_TYPES[c.stored_type][1])
            for c in entity.tables[name].values()
        ]
        path = (
            self.folder
            / safe_folder_name(entity.name)
            / "tables"
            / safe_folder_name(name)
        )
        schema = StructType([*fields, *_METADATA_SCHEMA])
        bucket_key = key_range_id(substring_index(RECORD_KEY, "/", 1))
        return BucketedTable(
            self.spark,
            str(path),
            schema,
            bucket_key,
            entity.n_buckets,
            least_buckets=entity.n_buckets,
        )

    def merge(self, records: DataFrame, batch_id: int) -> list[SchemaChange]:
        """Upsert a batch of records for any number of entities, then log and return the schema changes.

        The latest record per key by arrival order is kept with its descendants, regardless of batch. An entity
        without a key keeps every record. Merges are idempotent, so rerun the same batch after an interruption.
        """
        with Scratch(self.spark) as scratch:
            staged = stage_by_entity(records, scratch)
            entity_names = collect_bounded(
                staged.select("entity").distinct(), "entities"
            )
            scans = {name: of_entity(staged, name) for (name,) in entity_names}
            # Scan each entity separately: a single scan would pack the largest entity's files into the fewest tasks.
            profiles = take_census(
                reduce(DataFrame.union, scans.values(), staged.limit(0)).withColumn(
                    RANGE_COLUMN, lit(0)
                )
            )

            def merge_entity(name: str) -> list[SchemaChange]:
                layouts = plan_tables(name, profiles[name], _RAW_RULES)
                entity, changes = self._evolve(
                    layouts, batch_id, staged_bytes(staged, name)
                )
                self._merge_rows(entity, layouts, scans[name], scratch)
                return changes

            changes = [
                change
                for result in map_concurrently(self.spark, merge_entity, profiles)
                for change in result
            ]
        for change in changes:
            log.info("batch %d, %s: %s", batch_id, change.entity, change)
        return changes

    @staticmethod
    def _described(folder: HadoopPath) -> StoredEntity | None:
        if not (metadata := CommitLog(folder / "schemas").latest()):
            return None
        for columns in metadata["tables"].values():
            columns |= {
                name: StoredColumn(**column) for name, column in columns.items()
            }
        return StoredEntity(**metadata)

    def _evolve(
        self, layouts: list[TableLayout], batch_id: int, n_bytes: int
    ) -> tuple[StoredEntity, list[SchemaChange]]:
        root, *children = layouts
        check_name_collisions(
            [f"{c.parent.name}: {c.source.name}" for c in children],
            [c.name for c in children],
            "arrays",
        )
        folder = self.folder / safe_folder_name(root.name)
        key = detect_key(DEDUP_LAST_KEYS, root.name, root.fields)
        entity = self._described(folder) or StoredEntity(
            root.name, key, self._n_buckets or 1
        )
        changes = [
            change for layout in layouts for change in entity.absorb(layout, batch_id)
        ]
        has_grown = not self._n_buckets and entity.grow_to(
            n_bytes + (folder.size() if folder.exists() else 0)
        )
        if changes or has_grown:
            CommitLog(folder / "schemas").add(asdict(entity))
        return entity, changes

    def _merge_rows(
        self,
        entity: StoredEntity,
        layouts: list[TableLayout],
        records: DataFrame,
        scratch: Scratch,
    ) -> None:
        row_id = concat_ws("/", *ARRIVAL_ORDER_COLUMNS)
        root = self.table(entity, entity.name)
        key = key_as_string(lit(entity.key)) if entity.key else row_id
        null_parent_id = lit(None).cast("string")
        keyed = records.select(
            key, *ARRIVAL_ORDER_COLUMNS, row_id, null_parent_id, "record"
        ).toDF(*_METADATA_SCHEMA.names, "record")
        buckets, upserts = root.buckets_of(keyed) if root.n_buckets > 1 else {0}, keyed
        if entity.key:
            # Stored rows are ranked on metadata alone. Incoming rows win ties so that a retried merge reapplies them.
            combined = (
                root.read(buckets)
                .select(*_METADATA_SCHEMA.names)
                .unionByName(keyed, allowMissingColumns=True)
            )
            candidates = combined.withColumn("is_new", isnotnull("record"))
            upserts = (
                keep_last(candidates, [RECORD_KEY], [SEQ, POSITION, "is_new"])
                .filter("is_new")
                .drop("is_new")
            )
            upserts = scratch.stage(upserts, "winners")

        def merge_table(name: str) -> None:
            table = self.table(entity, name)
            layout = next((item for item in layouts if item.name == name), None)
            df = create_empty_df(self.spark, table.schema)
            if layout:
                cols = (
                    _extract_typed_value(layout, source, target.dataType)
                    for source, target in zip(entity.tables[name], table.schema)
                )
                df = (
                    _extract_table_rows(layout, upserts)
                    .select(*cols, *_METADATA_SCHEMA.names)
                    .toDF(*table.schema.names)
                )
            table.merge(df, upserts.select(RECORD_KEY), buckets)

        map_concurrently(self.spark, merge_table, entity.tables)


def _extract_typed_value(layout: TableLayout, name: str, data_type: DataType) -> Column:
    """Extract a column from ``record`` as ``data_type``. Arrays, objects and columns not in the batch yield null."""
    if name not in layout.fields:
        return lit(None).cast(data_type)
    field_info = layout.fields[name]
    record = col("record")
    if len(field_info.paths) == 1 and field_info.types <= {*J.SPARK_TYPES, None}:
        return J.get_path(record, min(field_info.paths), data_type.simpleString())
    value = field_info.raw(record)
    return when(~(J.is_object(value) | J.is_array(value)), value).cast(data_type)


def _extract_table_rows(layout: TableLayout, root_df: DataFrame) -> DataFrame:
    """Return the metadata columns and JSON ``record`` for each row of a table, exploding arrays for child tables."""
    if not layout.parent:
        return root_df
    elements = posexplode(J.elements(layout.source.raw(col("record")))).alias(
        "place", "element"
    )
    children = (
        _extract_table_rows(layout.parent, root_df)
        .select(*_METADATA_SCHEMA.names, elements)
        .filter(J.is_object(col("element")))
    )
    id_cols = concat_ws("/", ROW_ID, "place"), ROW_ID
    return children.select(RECORD_KEY, SEQ, POSITION, *id_cols, "element").toDF(
        *root_df.columns
    )
