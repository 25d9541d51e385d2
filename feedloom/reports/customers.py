"""Reports on customer snapshots: change detection, version history, head offices and duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lag,
    max_by,
    struct,
    when,
)

from feedloom.bounded import collect_bounded, create_small_df
from feedloom.operators.dedup import keep_last
from feedloom.operators.graph import (
    connected_components,
    edges_by_shared_value,
    find_roots,
)
from feedloom.workspace import Scratch

COMPARED_FIELDS = (
    "parent_person_id",
    "code",
    "tax_no",
    "person_name",
    "state",
    "address.region",
    "address.city",
    "phones",
)
VERSIONED_FIELDS = ("person_name", "state", "address.region", "address.city")
IDENTIFIERS = ("code", "tax_no")


def snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the distinct snapshot dates in ascending order."""
    dates = collect_bounded(
        snapshots.select("snapshot_date").distinct(), "snapshot dates"
    )
    return sorted(day for (day,) in dates)


def _get_person_snapshots(
    snapshots: DataFrame, dates: Sequence[date], fields: Sequence[str]
) -> DataFrame:
    """Return the latest row per person for each of the given snapshot dates."""
    rows = snapshots.filter(
        isnotnull("person_id") & col("snapshot_date").isin(list(dates))
    )
    return keep_last(
        rows.select("person_id", "snapshot_date", "seq", *fields),
        ["person_id", "snapshot_date"],
    )


def _leaf_name(path: str) -> str:
    return path.rpartition(".")[2]


def latest_changes(
    snapshots: DataFrame, fields: Sequence[str] = COMPARED_FIELDS
) -> DataFrame:
    """Return the persons ``added``, ``removed`` or ``changed`` between the two latest snapshots.

    The old and new rows are selected in one aggregation, so there is a single shuffle and no join.
    """
    dates = snapshot_dates(snapshots)[-2:]
    rows = snapshots.filter(isnotnull("person_id") & col("snapshot_date").isin(dates))
    is_new = col("snapshot_date").isin(dates[-1:])
    row = struct("seq", *fields)
    row_pairs = rows.groupBy("person_id").agg(
        max_by(row, when(~is_new, col("seq"))).alias("old"),
        max_by(row, when(is_new, col("seq"))).alias("new"),
    )
    old, new = col("old"), col("new")
    diff_cols = concat_ws(
        ",",
        *(
            when(~old[name].eqNullSafe(new[name]), name)
            for name in map(_leaf_name, fields)
        ),
    )
    change_type = (
        when(isnull(old), "added")
        .when(isnull(new), "removed")
        .when(diff_cols != "", "changed")
    )
    return row_pairs.select(
        "person_id",
        change_type.alias("change_type"),
        when(change_type == "changed", diff_cols).alias("changed_fields"),
        old["seq"].alias("old_seq"),
        new["seq"].alias("new_seq"),
    ).filter(isnotnull("change_type"))


def version_history(
    snapshots: DataFrame, fields: Sequence[str] = VERSIONED_FIELDS
) -> DataFrame:
    """Build an SCD Type 2 history: each row spans consecutive snapshots where a person is present and unchanged.

    ``valid_to`` is the date of the first snapshot after that span, or null for the current version.
    Rows are deduplicated to one per person and snapshot before any window function is applied.
    """
    dates = snapshot_dates(snapshots)
    field_names = list(map(_leaf_name, fields))
    date_pairs = zip(dates, [*dates[1:], None], strict=False)
    calendar = create_small_df(
        snapshots.sparkSession, date_pairs, "snapshot_date date, next_date date"
    )
    rows = _get_person_snapshots(snapshots, dates, fields).join(
        broadcast(calendar), "snapshot_date"
    )

    window = Window.partitionBy("person_id").orderBy("snapshot_date")
    values = struct(*field_names)
    same_version = (lag("next_date").over(window) == col("snapshot_date")) & (
        lag(values).over(window) == values
    )
    flagged = rows.withColumn("starts_version", when(same_version, 0).otherwise(1))
    numbered = flagged.withColumn(
        "version_no", F.sum("starts_version").over(window).cast("int")
    )
    versions = numbered.groupBy("person_id", "version_no", *field_names).agg(
        F.min("snapshot_date").alias("valid_from"),
        max_by("next_date", "snapshot_date").alias("valid_to"),
    )
    return versions.select(
        "person_id", "valid_from", "valid_to", "version_no", *field_names
    )


def head_offices(snapshots: DataFrame) -> DataFrame:
    """Return the hierarchy root and depth of each person in the latest snapshot.

    ``outcome`` is ``rooted``, ``dangling`` if the root references an unknown parent, or ``loop`` if the
    parent chain has no root because of a cycle.
    """
    scratch = Scratch(snapshots.sparkSession)
    latest = _get_person_snapshots(
        snapshots, snapshot_dates(snapshots)[-1:], ["parent_person_id"]
    )
    persons = scratch.stage(
        latest.selectExpr("person_id AS node", "parent_person_id"), "persons"
    )
    parent_lookup = persons.selectExpr("node AS parent_person_id", "node AS parent")
    node_roots = find_roots(
        persons.join(parent_lookup, "parent_person_id", "left"), scratch
    )

    root_outcomes = persons.selectExpr(
        "node AS root", "if(parent_person_id IS NULL, 'rooted', 'dangling') AS outcome"
    )
    return node_roots.join(root_outcomes, "root", "left").selectExpr(
        "node AS person_id",
        "nvl(outcome, 'loop') AS outcome",
        "root AS root_id",
        "depth",
    )


def duplicate_clusters(
    snapshots: DataFrame, identifiers: Sequence[str] = IDENTIFIERS
) -> DataFrame:
    """Cluster persons by shared identifiers and return each person's cluster ID and size.

    The cluster ID is the smallest person ID in the cluster. Matches are transitive. Null and empty
    identifiers are ignored.
    """
    scratch = Scratch(snapshots.sparkSession)
    rows = snapshots.filter(isnotnull("person_id")).withColumnRenamed(
        "person_id", "node"
    )
    identifier_values = rows.unpivot("node", list(identifiers), "kind", "text").filter(
        col("text") != ""
    )
    edges = edges_by_shared_value(
        identifier_values.select("node", concat_ws(":", "kind", "text").alias("value"))
    )
    components = connected_components(edges, scratch)

    all_nodes = rows.select("node").distinct().join(components, "node", "left")
    members = scratch.stage(
        all_nodes.selectExpr("node AS person_id", "nvl(component, node) AS component"),
        "members",
    )
    clusters = members.groupBy("component").agg(
        F.min("person_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return members.join(scratch.stage(clusters, "clusters"), "component").drop(
        "component"
    )
