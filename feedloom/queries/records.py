"""Jobs that apply the cleaning rules, individually and combined, to the schemaless record log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from feedloom.bounded import create_small_df
from feedloom.operators import records as R
from feedloom.operators.family import split_records
from feedloom.operators.long_forms import (
    LongForm,
    build_link_long_form,
    build_cell_long_form,
)
from feedloom.operators.schema import (
    Member,
    count_types,
    describe_schema,
    infer_schemas,
    read_typed,
    validate,
)
from feedloom.operators.tables import flatten_structs, objects_to_json
from feedloom.plans.transform import transform_records
from feedloom.quality.profiles import stored_names
from feedloom.quality.rule_audits import converted_dates
from feedloom.queries import output_folder
from feedloom.session import map_concurrently
from feedloom.sinks.destination import with_distinct_names
from feedloom.sinks.folder import FolderDestination
from feedloom.sinks.tables import write_table
from feedloom.sources.landed import read_log, read_records
from feedloom.workspace import Scratch, stage

PAYMENT_MEMBERS = (
    Member("cashin_id", "integer", required=True),
    Member("person_id", "integer"),
    Member("amount", "number"),
    Member("Payment Type", "string"),
    Member("posted", "boolean"),
)


def infer_record_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the inferred type of every field path per entity, and write each entity's Spark schema as JSON."""
    type_counts = stage(count_types(read_records(spark, data_dir)), "type-counts")
    schemas = [
        (entity, schema.json()) for entity, schema in infer_schemas(type_counts).items()
    ]
    schemas_df = create_small_df(spark, schemas, "entity string, schema_json string")
    write_table(schemas_df, output_folder(spark, output_dir, "schemas"))
    return describe_schema(type_counts)


def infer_records(
    spark: SparkSession, data_dir: str, entity: str = "order"
) -> DataFrame:
    """Return an entity's records as a flat, typed table with dotted column names and arrays as JSON strings."""
    records = read_records(spark, data_dir).filter(col("entity") == entity)
    schema = infer_schemas(count_types(records)).get(entity, StructType())
    return objects_to_json(
        flatten_structs(read_typed(records, schema, "seq")), arrays_too=True
    )


def read_declared_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every payment payload, write valid records to a typed table and quarantine the rest."""
    folder = output_folder(spark, output_dir, "payments")
    checked_df = validate(
        read_log(spark, data_dir).filter("entity = 'cashin'").select("seq", "payload"),
        PAYMENT_MEMBERS,
    )
    is_valid = col("verdict") == "ok"
    checked_df = stage(
        checked_df.withColumn("payload", when(~is_valid, col("payload"))), "validated"
    )
    valid_df = write_table(
        checked_df.filter(is_valid).drop("payload", "verdict", "bad_members"),
        f"{folder}/cashin",
    )
    invalid_df = write_table(checked_df.filter(~is_valid), f"{folder}/quarantine")
    return invalid_df.drop("payload").unionByName(
        valid_df.withColumn("verdict", lit("ok")), allowMissingColumns=True
    )


def detect_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the deduplication and join keys of each entity."""
    return R.detect_keys(read_records(spark, data_dir))


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per entity and detected key, with its occurrence count."""
    return R.dedup_first(read_records(spark, data_dir)).select(
        "seq", "entity", "key_name", "payload", "n_copies"
    )


def dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records that are equal as JSON values, keeping the first occurrence."""
    deduplicated_df = R.dedup_records(
        read_records(spark, data_dir), R.log_arrival_order()
    )
    return deduplicated_df.select("seq", "entity", "payload", "n_copies", "last_seq")


def dedup_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per entity and detected key. Entities without a key keep all records."""
    return R.dedup_last(read_records(spark, data_dir)).select(
        "seq", "entity", "key_name", "payload", "n_replaced"
    )


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to active records. Entities that do not use the active state keep all records."""
    filtered_df = R.filter_active(read_records(spark, data_dir))
    return filtered_df.select(
        "seq", "entity", "filter_on", R.field("state", "string").alias("state")
    )


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the records without their entity's sparse columns, and return the kept and dropped columns per record.

    Also writes a ``columns`` table with each column's null fraction and whether it was dropped.
    """
    records = read_records(spark, data_dir).drop("payload")
    folder = output_folder(spark, output_dir, "pruned")
    profile = write_table(R.null_profile(records), f"{folder}/columns")
    pruned_df = write_table(
        R.drop_sparse_columns(records, profile=profile), f"{folder}/records"
    )
    return pruned_df.select("seq", "entity", "kept_columns", "lost_columns")


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed values of every string column with a date-like name."""
    return converted_dates(read_records(spark, data_dir))


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source column to its normalized name, flagging name collisions."""
    return stored_names(read_records(spark, data_dir))


def _write_families(
    spark: SparkSession, long_form: LongForm, output_dir: str | None
) -> DataFrame:
    """Write each family as typed tables and return the long-form rows. Colliding names get a numeric suffix."""
    destination = FolderDestination(spark, output_folder(spark, output_dir, "families"))
    map_concurrently(
        spark,
        lambda tables: destination.replace(with_distinct_names(tables)),
        long_form.families,
    )
    return long_form.rows


def normalize_nested(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write entities with arrays as flat parent and child tables, and return each child row with its foreign key."""
    scratch = Scratch(spark)
    families = split_records(read_records(spark, data_dir), scratch).values()
    nested_families = [family for family in families if family.children]
    return _write_families(
        spark, build_link_long_form(spark, nested_families, scratch), output_dir
    )


def transform_entity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    entity: str = "order",
) -> DataFrame:
    """Write an entity's cleaned family as typed tables and return it in long form, one row per cell."""
    records = read_records(spark, data_dir).filter(col("entity") == entity)
    scratch = Scratch(spark)
    families = [
        result.family for result in transform_records(records, scratch).values()
    ]
    return _write_families(
        spark, build_cell_long_form(spark, families, scratch), output_dir
    )
