"""Transform an entity's raw records into a cleaned root table and its child tables.

After the steps in :mod:`feedloom.plans.cleaning`, date columns are parsed and arrays are split into child
tables. Child tables are not cleaned.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from feedloom.operators import tables
from feedloom.operators.family import Family, of_entities, stage_by_entity
from feedloom.operators.layout import plan_tables, take_census
from feedloom.operators.nesting import split_table
from feedloom.operators.ordinals import with_order_range
from feedloom.operators.records import keep_last_per_key, with_known_key_name
from feedloom.plans.cleaning import (
    Cleaning,
    mark_active,
    passing_records,
    plan_cleanings,
)
from feedloom.rules import DEFAULT_RULES, Rules
from feedloom.session import run_concurrently
from feedloom.workspace import Scratch, stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransformResult:
    """One entity's output tables and counts of the records removed during cleaning."""

    family: Family
    cleaning: Cleaning

    @property
    def n_inactive(self) -> int:
        return self.cleaning.n_records - self.cleaning.n_active

    @property
    def n_duplicates(self) -> int:
        return self.cleaning.n_active - self.family.root.n_rows


def transform_records(
    records: DataFrame,
    scratch: Scratch,
    rules: Rules = DEFAULT_RULES,
    unique_by: Mapping[str, str | None] | None = None,
) -> dict[str, TransformResult]:
    """Clean the schemaless records of any number of entities and split them into tables.

    Root column statistics determine the filters, columns and keys. Only entities that may have duplicates
    are shuffled; ``unique_by`` lets an entity skip the shuffle by naming a key known to be unique.
    The remaining records are fully traversed once to infer their tables and types.
    """
    staged = stage_by_entity(mark_active(records, rules), scratch, "is_active")
    steps = partial(plan_cleanings, staged, rules), partial(
        with_order_range, staged, "seq"
    )
    cleaning_plans, ranged_df = run_concurrently(records.sparkSession, *steps)
    cleaned_df = filtered_df = passing_records(ranged_df, cleaning_plans)
    sources = dict.fromkeys(cleaning_plans, filtered_df)

    unique_by = unique_by or {}
    keys = {
        name: plan.key
        for name, plan in cleaning_plans.items()
        if plan.may_have_duplicates(unique_by.get(name))
    }
    if keys:
        keyed_df = with_known_key_name(of_entities(filtered_df, list(keys)), keys)
        latest = stage_by_entity(keep_last_per_key(keyed_df, rules), scratch)
        cleaned_df = of_entities(
            filtered_df, [name for name in cleaning_plans if name not in keys]
        ).unionByName(latest)
        sources |= dict.fromkeys(keys, latest)

    results = {}
    stats = take_census(
        cleaned_df, {entity: plan.columns for entity, plan in cleaning_plans.items()}
    )
    for entity, plan in cleaning_plans.items():
        layouts = plan_tables(
            entity, stats[entity], rules, plan.columns, unique_by=plan.key
        )
        result = results[entity] = TransformResult(
            Family(sources[entity], layouts, rules), plan
        )
        counts = plan.n_records, result.n_inactive, result.n_duplicates
        log.info(
            "%s: of %d records, removed %d as inactive and %d as duplicates",
            entity,
            *counts,
        )
    return results


def transform_table(
    df: DataFrame,
    name: str,
    order: Sequence[str] = ("seq",),
    rules: Rules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Clean and split a table that is already typed. ``order`` lists the columns that define arrival order."""
    cleaned_df = (
        df.transform(tables.flatten_structs)
        .transform(tables.filter_active, rules)
        .transform(tables.drop_sparse_columns, rules)
        .transform(tables.dedup_last, name, order, rules)
        .transform(tables.coerce_dates, rules)
    )
    # Materialize the cleaned root so that deduplication isn't recomputed for every output table.
    output_tables = split_table(
        stage(cleaned_df, "cleaned"), name, order, rules, check_keys=True
    )
    return {
        table: tables.objects_to_json(table_df)
        for table, table_df in output_tables.items()
    }
