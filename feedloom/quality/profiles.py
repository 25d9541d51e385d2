"""Column profiles of schemaless records.

Each profile is a single pass with map-side aggregation by entity and column, so shuffle size grows
with the number of columns rather than the number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    shiftrightunsigned,
    sort_array,
    trunc,
    when,
    xxhash64,
)

from feedloom.functions import json_values as J
from feedloom.functions.names import stored_name_of
from feedloom.operators.cells import explode_cells, explode_non_null_cells
from feedloom.operators.records import ARRIVAL_ORDER_COLUMNS, entity_total

JSON_KINDS = ("string", "number", "boolean", "object", "array")

# A sketch of 2^14 registers has a standard error of 0.8%, and it counts small sets exactly.
_SKETCH_BITS = 14


def shape_profile(records: DataFrame) -> DataFrame:
    """Count values by JSON type for each entity and top-level field, and classify the field's ``shape``."""
    fields = records.select(
        "entity", explode(J.members(col("record"))).alias("member_name", "value")
    )
    kinds = fields.select(
        "entity", "member_name", J.json_kind(col("value")).alias("kind")
    )
    counts = kinds.groupBy("entity", "member_name").agg(
        *(count_if(col("kind") == kind).alias(f"n_{kind}") for kind in JSON_KINDS)
    )
    shape = (
        when(col("n_array") > 0, "any_array")
        .when(col("n_object") > 0, "any_object")
        .when(col("n_number") + col("n_boolean") > 0, "scalar")
        .when(col("n_string") > 0, "all_string")
        .otherwise("all_null")
    )
    return counts.withColumn("shape", shape)


def stored_names(records: DataFrame) -> DataFrame:
    """Return the ``stored_name``, name collision flag (``collides``) and non-null count per entity and column."""
    cells = explode_cells(records, "entity").filter(isnotnull("column_name"))
    columns = cells.groupBy("entity", "column_name").agg(
        count_if(J.is_not_null(col("value"))).alias("n_filled")
    )
    name_mapping = columns.withColumn("stored_name", stored_name_of(col("column_name")))
    collides = count("*").over(Window.partitionBy("entity", "stored_name")) > 1
    return name_mapping.select(
        "entity", "column_name", "stored_name", collides.alias("collides"), "n_filled"
    )


def column_cardinality(records: DataFrame) -> DataFrame:
    """Count scalar values per entity and column, and estimate their cardinality with HyperLogLog."""
    value = col("value")
    scalars = explode_non_null_cells(records, "entity").filter(~J.is_array(value))
    estimate = hll_sketch_estimate(hll_sketch_agg("identity", _SKETCH_BITS))
    return (
        scalars.withColumn("identity", J.equality_key(value))
        .groupBy("entity", "column_name")
        .agg(
            count("*").alias("n_values"),
            least(estimate, count("*")).alias("approx_distinct"),
        )
    )


def in_sample(fraction: float, seed: int) -> Column:
    """Return a Bernoulli sampling predicate that hashes the seed and arrival order, independent of partitioning."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), *ARRIVAL_ORDER_COLUMNS), 11)
        < fraction * 2**53
    )


def sampled_null_profile(
    records: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Compute ``null_ratio`` per entity and column on a deterministic sample. Only sampled records are exploded."""
    is_sampled = in_sample(fraction, seed)
    masked = records.select(
        "entity",
        is_sampled.alias("sampled"),
        when(is_sampled, col("record")).alias("record"),
    )
    counts = (
        explode_cells(masked, "entity", "sampled")
        .groupBy("entity", "column_name")
        .agg(
            entity_total(count_if("opens_record")).alias("n_records"),
            entity_total(count_if(expr("opens_record AND sampled"))).alias("n_sampled"),
            count_if(J.is_not_null(col("value"))).alias("n_filled"),
        )
    )
    return counts.filter(isnotnull("column_name")).selectExpr(
        "entity",
        "column_name",
        "n_records",
        "n_sampled",
        "(n_sampled - n_filled) / n_sampled AS null_ratio",
    )


def schema_drift(records: DataFrame) -> DataFrame:
    """Return the columns whose JSON types changed since the entity's previous month with records.

    ``change_type`` is ``added``, ``removed`` or ``retyped``. Months are derived from ``received_at``.
    """
    month = trunc(col("received_at").cast("date"), "month").alias("month")
    cells = explode_cells(records, "entity", month).withColumn(
        "kind", J.json_kind(col("value"))
    )
    kinds = nullif(array_join(sort_array(collect_list("kind")), ","), lit(""))
    distinct_kinds = cells.select("entity", "month", "column_name", "kind").distinct()
    monthly = distinct_kinds.groupBy("entity", "month", "column_name").agg(
        kinds.alias("kinds")
    )

    # Emit each month's types twice: as new_kinds for that month and as old_kinds for the next.
    months = sort_array(collect_set("month").over(Window.partitionBy("entity")))
    sides = monthly.withColumn("months", months).selectExpr(
        "entity",
        "column_name",
        """inline(array(
            struct(nullif(month, months[0]) AS drift_month, NULL AS old_kinds, kinds AS new_kinds),
            struct(get(months, int(array_position(months, month))) AS drift_month,
                   kinds AS old_kinds, NULL AS new_kinds)
        ))""",
    )
    compared = (
        sides.filter("drift_month IS NOT NULL")
        .groupBy("entity", "drift_month", "column_name")
        .agg(
            F.max("old_kinds").alias("old_kinds"), F.max("new_kinds").alias("new_kinds")
        )
    )
    change_type = (
        when(isnull("old_kinds"), "added")
        .when(isnull("new_kinds"), "removed")
        .otherwise("retyped")
    )
    return compared.filter("old_kinds IS DISTINCT FROM new_kinds").withColumn(
        "change_type", change_type
    )


def column_registry(records: DataFrame) -> DataFrame:
    """Return cell counts and first and last arrival times per entity, column and JSON type. Supports streaming."""
    cells = explode_non_null_cells(records, "entity", "seq", "received_at")
    return cells.groupBy(
        "entity", "column_name", J.json_kind(col("value")).alias("json_kind")
    ).agg(
        count("*").alias("n_cells"),
        F.min("seq").alias("first_seq"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
